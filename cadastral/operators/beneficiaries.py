"""The people behind companies: who ultimately holds a large part of each.

A company belongs to its holders in equal parts, and a part held by a company
belongs to that company's holders in turn, over any number of steps and around
any circle.

What passes between companies is summed by doubling: one round covers all chains
of twice the length.  Only few companies have very many corporate owners, but
much of the graph hangs below them, and pairing all companies below with all
owners above would grow with the square of the register.  Flows therefore stop at
such a wide company, whose own people are worked out once and shared by all.

A company's people are then looked up only where they can matter: whoever holds
the wanted part must hold some of it through one of the company's largest sources.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Observation, Window
from pyspark.sql import functions as F

from cadastral.functions import lenient_int, person_name
from cadastral.operators.ownership import ownership_rows
from cadastral.operators.reach import nearest_sources
from cadastral.session import checkpoint_root

NATURAL_TYPES = (2, 3)  # person, foreign partner
ROUNDING = 1e-6         # a sum this little below the wanted part still counts
NEGLIGIBLE = 1e-12      # a flow this small is not followed further


def _join_person(left: DataFrame, right: DataFrame, key: str, how: str) -> DataFrame:
    """Join on ``key``, document (where missing is a value) and name; the right side's three come out as ``r_*``."""
    right = right.withColumnsRenamed({name: f"r_{name}" for name in (key, "documento", "nome")})
    return left.join(right, (F.col(key) == F.col(f"r_{key}")) & F.col("documento").eqNullSafe(F.col("r_documento"))
                     & (F.col("nome") == F.col("r_nome")), how)


def passed_on(nodes: DataFrame, links: DataFrame) -> DataFrame:
    """``cnpj, via, mass``: what of each company in ``nodes(cnpj)`` passes through company ``via``, itself included.

    ``links(cnpj, owner, part)`` say which part of a company passes to an owner in one step."""
    flow = (nodes.select("cnpj", F.col("cnpj").alias("via"), F.lit(1.0).alias("mass"), F.lit(0.0).alias("step"))
            .unionAll(links.select("cnpj", "owner", F.lit(0.0), "part"))
            .groupBy("cnpj", "via").agg(F.sum("mass").alias("mass"), F.sum("step").alias("step")).checkpoint())
    while True:
        onward = flow.where(F.col("step") > NEGLIGIBLE).select(
            F.col("cnpj").alias("via"), F.col("via").alias("next"), F.col("step").alias("on"))
        seen = Observation()
        flow = (flow.join(onward, "via").select("cnpj", F.col("next").alias("via"), (F.col("mass") * F.col("on")).alias("mass"),
                                                (F.col("step") * F.col("on")).alias("step"))
                .unionAll(flow.select("cnpj", "via", "mass", F.lit(0.0)))
                .groupBy("cnpj", "via").agg(F.sum("mass").alias("mass"), F.sum("step").alias("step"))
                .observe(seen, F.max("step").alias("most")).checkpoint())
        if (seen.get["most"] or 0.0) <= NEGLIGIBLE:
            return flow.where("mass > 0").select("cnpj", "via", "mass")


def _large_shares(flows: DataFrame, pools: DataFrame, least: float) -> DataFrame:
    """``cnpj, documento, nome, share`` of at least ``least``, from ``flows(cnpj, via, mass)`` into ``pools(via, person, share)``."""
    tops = pools.groupBy("via").agg(F.max("share").alias("top"))
    smallest_first = Window.partitionBy("cnpj").orderBy("most", "via").rowsBetween(Window.unboundedPreceding, 0)
    ranked = (flows.join(tops, "via").withColumn("most", F.col("mass") * F.col("top"))
              .withColumn("large", F.sum("most").over(smallest_first) >= least - NEGLIGIBLE)
              .select("cnpj", "via", "mass", "large").checkpoint())
    held = F.sum(F.col("mass") * F.col("share")).alias("share")
    main = ranked.where("large").join(pools, "via").groupBy("cnpj", "documento", "nome").agg(held).checkpoint()
    wanted = main.drop("share").join(ranked.where("not large"), "cnpj")
    rest = (_join_person(wanted, pools, "via", "inner")
            .select("cnpj", "documento", "nome", (F.col("mass") * F.col("share")).alias("share")))
    return main.unionAll(rest).groupBy("cnpj", "documento", "nome").agg(F.sum("share").alias("share")).where(F.col("share") >= least)


def beneficial_owners(socios: DataFrame, min_share: float = 0.25, wide: int = 100) -> DataFrame:
    """``cnpj, documento, nome, share, direct``: people who hold ``min_share`` or more of a company.

    Holders are persons and foreign partners with a name, told apart by document (which may be missing)
    and levelled name, and the companies of :func:`ownership_rows`; repeated rows count once.  ``share``
    sums a person's parts over all chains, and ``direct`` says whether the company itself lists them.
    What ends at a company without holders, or circles among companies only, belongs to nobody.

    Companies with over ``wide`` corporate owners are worked out once for all below them; the result
    does not depend on it."""
    checkpoint_root(socios.sparkSession)
    least = min_share - ROUNDING
    named = (lenient_int("identificador_de_socio").isin(*NATURAL_TYPES) & F.col("cnpj_basico").isNotNull()
             & F.col("nome_do_socio_ou_razao_social").isNotNull())
    people = (socios.where(named).select(F.col("cnpj_basico").alias("cnpj"), F.col("cnpj_cpf_do_socio").alias("documento"),
                                         person_name("nome_do_socio_ou_razao_social").alias("nome")).distinct().checkpoint())
    owners = ownership_rows(socios).select(F.col("owned_cnpj").alias("cnpj"), F.col("owner_cnpj").alias("owner")).distinct().checkpoint()
    counts = (people.groupBy("cnpj").agg(F.count("*").alias("holders"), F.lit(0).alias("corporate"))
              .unionAll(owners.groupBy("cnpj").agg(F.count("*"), F.count("*")))
              .groupBy("cnpj").agg((1 / F.sum("holders")).alias("part"), F.sum("corporate").alias("corporate")).checkpoint())

    # a company that no person stands behind passes nothing on
    manned = owners.select(F.col("owner").alias("node")).join(people.select(F.col("cnpj").alias("node")), "node", "left_semi")
    behind = nearest_sources(owners.select(F.col("owner").alias("src"), F.col("cnpj").alias("dst")), manned)
    links = owners.join(behind.select(F.col("node").alias("owner")), "owner").join(counts, "cnpj").checkpoint()
    nodes = links.select(F.explode(F.array("cnpj", "owner")).alias("cnpj")).distinct().checkpoint()

    linked = people.join(nodes, "cnpj", "left_semi").join(counts, "cnpj").select(
        F.col("cnpj").alias("via"), "documento", "nome", F.col("part").alias("share"), "corporate").checkpoint()
    hubs = links.where(F.col("corporate") > wide).select("cnpj").distinct().checkpoint()
    at_hub = hubs.withColumnRenamed("cnpj", "via")
    flows = passed_on(nodes, links.where(F.col("corporate") <= wide))
    above = (links.where(F.col("corporate") > wide).select(F.col("cnpj").alias("hub"), F.col("owner").alias("cnpj"), "part")
             .join(flows, "cnpj").groupBy("hub", "via").agg(F.sum(F.col("part") * F.col("mass")).alias("mass")).checkpoint())
    between = passed_on(hubs, above.join(at_hub, "via").select(F.col("hub").alias("cnpj"), F.col("via").alias("owner"),
                                                               F.col("mass").alias("part")))
    own = hubs.select(F.col("cnpj").alias("hub"), F.col("cnpj").alias("via"), F.lit(1.0).alias("mass"))
    of_hubs = (above.join(at_hub, "via", "left_anti").select("hub", "via", "mass").unionAll(own).join(linked, "via")
               .groupBy(F.col("hub").alias("via"), "documento", "nome").agg(F.sum(F.col("mass") * F.col("share")).alias("share")))
    pools = linked.drop("corporate").join(at_hub, "via", "left_anti").unionByName(of_hubs).checkpoint()
    through = (flows.join(at_hub, "via").select(F.col("cnpj").alias("start"), F.col("via").alias("cnpj"), F.col("mass").alias("first"))
               .join(between, "cnpj").groupBy(F.col("start").alias("cnpj"), "via").agg(F.sum(F.col("first") * F.col("mass")).alias("mass")))
    chained = _large_shares(flows.join(at_hub, "via", "left_anti").select("cnpj", "via", "mass").unionAll(through), pools, least)

    plain = (counts.where(F.col("part") >= least).join(nodes, "cnpj", "left_anti").join(people, "cnpj")
             .select("cnpj", "documento", "nome", F.col("part").alias("share"), F.lit(True).alias("direct")))
    listed = people.join(nodes, "cnpj", "left_semi")
    return plain.unionAll(
        _join_person(chained, listed, "cnpj", "left")
        .select("cnpj", "documento", "nome", "share", F.col("r_cnpj").isNotNull().alias("direct")))
