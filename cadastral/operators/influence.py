"""Influence of owners: what a company controls through others, near and far.

A company passes its influence on to its owners in equal parts, damped at each
step.  Each round moves only what the round before added, so companies whose
holdings end soon drop out, and only chains and ownership cycles keep going.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, Observation
from pyspark.sql import functions as F

from cadastral.session import checkpoint_root


def owner_influence(edges: DataFrame, damping: float = 0.85, tolerance: float = 0.0005) -> DataFrame:
    """``cnpj, influence`` of every company on an edge of ``edges(owner_cnpj, owned_cnpj)``.

    Influence is 1 plus ``damping`` times the sum, over the companies owned, of their influence
    divided by their number of owners.  Self edges do not count.

    Rounds end when none adds more than ``tolerance`` to any company.  What would still
    follow is then at most that share of the company's influence: adding 1 everywhere and
    passing it on forever gives the influence itself."""
    checkpoint_root(edges.sparkSession)
    links = edges.where("owner_cnpj <> owned_cnpj").select("owner_cnpj", "owned_cnpj").distinct()
    owners = links.groupBy("owned_cnpj").agg((F.lit(damping) / F.count("*")).alias("part"))
    links = links.join(owners, "owned_cnpj").checkpoint()
    added = links.select(F.explode(F.array("owner_cnpj", "owned_cnpj")).alias("cnpj")).distinct().withColumn("gain", F.lit(1.0))
    rounds = [added.checkpoint()]
    while True:
        seen = Observation()
        added = (rounds[-1].join(links, F.col("cnpj") == F.col("owned_cnpj"))
                 .groupBy(F.col("owner_cnpj").alias("cnpj")).agg(F.sum(F.col("gain") * F.col("part")).alias("gain"))
                 .observe(seen, F.max("gain").alias("most")).checkpoint())
        rounds.append(added)
        if (seen.get["most"] or 0.0) <= tolerance:
            break
    return reduce(DataFrame.unionAll, rounds).groupBy("cnpj").agg(F.sum("gain").alias("influence"))
