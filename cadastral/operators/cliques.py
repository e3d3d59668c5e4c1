"""Close-knit company groups: chains of triangles in the network of shared partners.

Three companies that all share partners with each other form a triangle, and triangles
with a common link belong together.  To find triangles without looking at all pairs
around a hub, every link points from the company with fewer links to the one
with more; even the largest hub then has few links that lead away from it.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cadastral.operators.ownership import ownership_groups
from cadastral.session import checkpoint_root

SIDES = (("x", "y"), ("x", "z"), ("y", "z"))


def triangles(links: DataFrame) -> DataFrame:
    """``x, y, z`` of all companies that are linked pairwise in ``links(cnpj_a, cnpj_b)``, ``x < y < z``."""
    degree = (links.select(F.explode(F.array("cnpj_a", "cnpj_b")).alias("cnpj")).groupBy("cnpj").agg(F.count("*").alias("links")))
    ranks = [degree.select(F.col("cnpj").alias(f"cnpj_{side}"), F.struct("links", "cnpj").alias(side)) for side in "ab"]
    directed = (links.join(ranks[0], "cnpj_a").join(ranks[1], "cnpj_b")
                .select(F.least("a", "b").alias("low"), F.greatest("a", "b").alias("high")).checkpoint())
    corners = (directed.select("low", F.col("high").alias("one")).join(directed.select("low", F.col("high").alias("other")), "low")
               .where("one < other"))
    closed = corners.join(directed.select(F.col("low").alias("one"), F.col("high").alias("other")), ["one", "other"])
    three = F.sort_array(F.array("low.cnpj", "one.cnpj", "other.cnpj"))
    return closed.select(three.alias("t")).select(*[F.col("t")[i].alias(name) for i, name in enumerate("xyz")])


def _link(a: str, b: str) -> Column:
    """A link as one text, whose order is that of the links: keys cannot hold the character between them."""
    return F.concat(a, F.lit("\0"), b)


def close_knit_groups(interlocks: DataFrame, min_shared: int = 2) -> DataFrame:
    """Groups of companies held together by triangles of links with ``min_shared`` or more shared people.

    ``interlocks(cnpj_a, cnpj_b, shared_people)`` are all company pairs with a common partner.
    One row per group and company: the group's smallest link ``group_a, group_b``, ``cnpj``,
    ``group_size``, and ``triangles``, how many of the group's triangles hold the company.
    Triangles with a common link, directly or over others, form a group."""
    checkpoint_root(interlocks.sparkSession)
    links = interlocks.where(F.col("shared_people") >= min_shared).select("cnpj_a", "cnpj_b").checkpoint()
    found = triangles(links).select("x", "y", "z", *[_link(*side).alias("".join(side)) for side in SIDES]).checkpoint()
    joined = found.select(F.explode(F.array(*[F.struct(F.col("xy").alias("owner_cnpj"), F.col(other).alias("owned_cnpj"))
                                              for other in ("xz", "yz")])).alias("edge")).select("edge.*")
    groups = ownership_groups(joined).select(F.col("cnpj").alias("xy"), F.col("group_id").alias("group"))
    members = (found.join(groups, "xy").select("group", F.explode(F.array("x", "y", "z")).alias("cnpj"))
               .groupBy("group", "cnpj").agg(F.count("*").alias("triangles")))
    sizes = members.groupBy("group").agg(F.count("*").alias("group_size"))
    ends = F.split("group", "\0")
    return members.join(sizes, "group").select(ends[0].alias("group_a"), ends[1].alias("group_b"), "cnpj", "group_size", "triangles")
