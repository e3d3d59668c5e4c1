"""Nearest sources in a directed graph, and what they say about companies.

A breadth-first search runs from all sources at once and keeps one row per
node: its distance to the nearest source and, among equally near ones, the
smallest.  The work of a level follows the edges that leave it, and no (source,
node) pairs are built.  Every level is checkpointed into the shared checkpoint
folder, so a lost executor costs one level.  The search ends when a level finds
nothing new; no round limit cuts it short.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, Observation
from pyspark.sql import functions as F

from cadastral.functions import numeric_code_equals
from cadastral.session import checkpoint_root

FOREIGN_TYPE = 3


def nearest_sources(edges: DataFrame, sources: DataFrame) -> DataFrame:
    """``node, steps, source`` for every node that ``edges(src, dst)`` lead to from ``sources(node)``.

    Sources themselves have 0 steps.  Null nodes, repeats and loops do not matter."""
    checkpoint_root(edges.sparkSession)
    edges = edges.where("src <> dst").distinct().checkpoint()
    frontier = (sources.where("node IS NOT NULL").select("node").distinct()
                .withColumn("source", F.col("node")).checkpoint())
    levels = [frontier.withColumn("steps", F.lit(0))]
    seen = frontier.select("node")
    while True:
        step = (frontier.join(edges, frontier.node == edges.src)
                .groupBy(F.col("dst").alias("node")).agg(F.min("source").alias("source"))
                .join(seen, "node", "left_anti"))
        size = Observation()
        frontier = step.observe(size, F.count(F.lit(1)).alias("rows")).checkpoint()
        if not size.get["rows"]:
            return reduce(DataFrame.unionByName, levels).select("node", "steps", "source")
        levels.append(frontier.withColumn("steps", F.lit(len(levels))))
        seen = seen.unionByName(frontier.select("node"))


def ownership_depth_distribution(edges: DataFrame) -> DataFrame:
    """How many owned companies sit at each distance below their nearest
    ultimate owner (an owner nobody owns): ``levels, companies``.  ``edges``
    are those of ``corporate_ownership_edges``."""
    links = edges.where("owner_cnpj <> owned_cnpj").select(F.col("owner_cnpj").alias("src"),
                                                           F.col("owned_cnpj").alias("dst"))
    roots = links.select(F.col("src").alias("node")).join(links.select(F.col("dst").alias("node")), "node", "left_anti")
    return (nearest_sources(links, roots).where("steps > 0").groupBy(F.col("steps").alias("levels"))
            .agg(F.count(F.lit(1)).alias("companies")))


def foreign_control(socios: DataFrame, edges: DataFrame) -> DataFrame:
    """Companies with a foreign partner, and those they own over any chain:
    ``cnpj, levels, source`` with the shortest chain's length and start."""
    held = socios.where(numeric_code_equals("identificador_de_socio", FOREIGN_TYPE))
    found = nearest_sources(edges.select(F.col("owner_cnpj").alias("src"), F.col("owned_cnpj").alias("dst")),
                            held.select(F.col("cnpj_basico").alias("node")))
    return found.select(F.col("node").alias("cnpj"), F.col("steps").alias("levels"), "source")


def target_exposure(gold: DataFrame, people: DataFrame) -> DataFrame:
    """The nearest target company of every company linked to one through shared
    partners: ``cnpj, steps, nearest_target``.  ``people`` are the rows of
    ``persons``.

    Companies and persons are both nodes, so a person with very many companies
    makes as many edges as rows, not pairs of companies.  A link between two
    companies is two steps of the search.  People with a single company, who are
    most, link nothing and are left out; the others get short numbers."""
    checkpoint_root(people.sparkSession)
    company = F.concat(F.lit("c"), F.col("cnpj"))
    linking = (people.groupBy("documento", "nome").agg(F.min("cnpj").alias("first"), F.max("cnpj").alias("last"))
               .where("first <> last").select("documento", "nome", F.monotonically_increasing_id().alias("number")).checkpoint())
    there = people.join(linking, ["documento", "nome"]).select(
        company.alias("src"), F.concat(F.lit("p"), F.col("number")).alias("dst"))
    edges = there.unionAll(there.select(F.col("dst").alias("src"), F.col("src").alias("dst")))
    targets = gold.where("doc_alvo").select(company.alias("node"))
    return (nearest_sources(edges, targets).where(F.col("node").startswith("c"))
            .select(F.substr("node", F.lit(2)).alias("cnpj"), (F.col("steps") / 2).cast("int").alias("steps"),
                    F.substr("source", F.lit(2)).alias("nearest_target")))
