"""Mixing sources to target weights, as DataFrame operations only.

A token budget is handed down a tree, for example domain, language, source.  A
node shares its budget among its children by weight.  A child that has too few
tokens gives up what it can't fill, and its siblings take that over, before
anything goes back to the level above.  Each leaf then takes documents from
shuffled passes over its own documents until its budget is spent.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import Window as W

from cadastral.llm.frames import stored

_SLICES = 1 << 16  # slices of a leaf's shuffled order, of which only one is ever sorted


def _share_out(nodes: DataFrame, parent: list[str]) -> DataFrame:
    """Share ``given`` among the siblings in ``nodes(*parent, weight, capacity, given)`` as ``budget``.

    Each gets ``min(capacity, level * weight)``, with the one level at which
    the parent's budget is spent.  Siblings run short in the order of capacity
    by weight, so running sums show who does."""
    family = W.partitionBy(*parent)
    shorter = family.orderBy("limit")
    nodes = nodes.withColumn("limit", F.col("capacity") / F.col("weight"))
    # what the family takes if everyone is raised to this node's limit
    taken = F.sum("capacity").over(shorter) + F.col("limit") * (F.sum("weight").over(family)
                                                                - F.sum("weight").over(shorter))
    nodes = nodes.withColumn("short", taken <= F.col("given"))
    spent = F.sum(F.when(F.col("short"), F.col("capacity")).otherwise(0)).over(family)
    others = F.sum(F.when(F.col("short"), 0).otherwise(F.col("weight"))).over(family)
    fair = F.least("capacity", (F.col("given") - spent) * F.col("weight") / F.nullif(others, F.lit(0)))
    return nodes.withColumn("budget", F.when(F.col("short"), F.col("capacity")).otherwise(fair))


def leaf_budgets(leaves: DataFrame, levels: list[str], weights: dict[str, dict[str, float]],
                 budget_share: float, max_epochs: float) -> DataFrame:
    """Token budgets for ``leaves(*levels, tokens)``, as ``(*levels, tokens, budget)``.

    The total is ``budget_share`` of all tokens; a leaf can fill ``tokens *
    max_epochs``.  ``weights`` holds by level the weight of each node name
    among its siblings; a name that isn't listed weighs 1."""
    given, weight_of = None, {}
    for level in levels:
        weight_of[level] = F.lit(1.0)
        for name, value in weights.get(level, {}).items():
            weight_of[level] = F.when(F.col(level) == name, float(value)).otherwise(weight_of[level])
    # what lies below a node of weight zero gives nothing, so it is no capacity of the nodes above either
    drawable = leaves.where(F.least(*weight_of.values(), F.lit(1.0)) > 0)
    for depth, level in enumerate(levels, 1):
        parent, here = levels[:depth - 1], levels[:depth]
        nodes = (drawable.groupBy(*here).agg(F.sum("tokens").alias("tokens"))
                 .withColumn("capacity", F.col("tokens") * F.lit(float(max_epochs))).withColumn("weight", weight_of[level])
                 .where("capacity > 0"))
        if given is None:  # the tree's top
            total = leaves.groupBy().agg(F.sum("tokens").alias("total"))
            nodes = nodes.withColumn("given", F.lit(budget_share) * total.scalar())
        else:
            nodes = nodes.join(given, parent)
        given = _share_out(nodes, parent).select(*here, F.col("budget").alias("given"))
    return leaves.join(given.withColumnRenamed("given", "budget"), levels)


def mix_sources(docs: DataFrame, levels: dict[str, Column], weights: dict[str, dict[str, float]], tokens: Column,
                budget_share: float = 0.5, max_epochs: float = 2.0, seed: int = 42,
                epoch: str | None = "epoch") -> DataFrame:
    """Documents drawn so that the leaves of a tree hold tokens by weight.

    ``levels`` names the tree's levels from the top, each with the expression
    of a document's node.  ``weights`` and the budget are those of
    ``leaf_budgets``.  ``tokens`` measures a document.  Returns the columns of
    ``docs`` and the pass, from 0, in a column named ``epoch`` (None: no such
    column): a document comes once for each pass that reached it.

    A pass holds all documents of the leaf in an order seeded by ``seed`` and
    the pass.  The leaf takes its whole passes, and of the last one the longest
    start that fits the budget.  A null node counts as the node ``''``.
    Documents without tokens cost nothing and are drawn by their place in the
    order.  Nodes without positive weight, and leaves without tokens, give
    nothing.  Rows with one ``doc_id`` are drawn together.  An empty table
    gives an empty result."""
    names = [f"level_{name}" for name in levels]
    weights = {f"level_{level}": of for level, of in weights.items()}
    keyed = docs.select(F.struct("*").alias("doc"), F.col("doc_id").alias("id"),
                        *[F.coalesce(node.cast("string"), F.lit("")).alias(name)
                          for name, node in zip(names, levels.values())],
                        F.coalesce(tokens, F.lit(0)).cast("long").alias("tokens"))
    sizes = stored(keyed.drop("doc"), "sizes")
    leaves = stored(sizes.groupBy(*names).agg(F.sum("tokens").alias("tokens")), "leaves")
    whole = F.floor(F.col("budget") / F.col("tokens"))
    plan = stored(leaf_budgets(leaves, names, weights, budget_share, max_epochs)
                  .select(*names, whole.alias("whole"), (F.col("budget") - whole * F.col("tokens")).alias("rest")),
                  "budgets")

    # Where does the last pass end?  Sums per slice of the order lead to the
    # slice, and only that slice is sorted, so a leaf of any size is cut by many tasks.
    order = F.xxhash64(F.lit(seed), "whole", "id")
    place = F.pmod("order", F.lit(_SLICES))
    placed = sizes.join(plan, names).withColumn("order", order).withColumn("slice", place)
    slices = placed.groupBy(*names, "slice", "rest").agg(F.sum("tokens").alias("sum"))
    before = F.sum("sum").over(W.partitionBy(*names).orderBy("slice")) - F.col("sum")
    ends = (slices.withColumn("before", before).where("before <= rest AND before + sum > rest")
            .select(*names, "slice", "before"))
    upto = F.sum("tokens").over(W.partitionBy(*names).orderBy("order")) + F.col("before")
    cuts = (placed.join(ends, [*names, "slice"]).withColumn("upto", upto).groupBy(*names)
            .agg(F.first("slice").alias("slice"),
                 F.max(F.when(F.col("upto") <= F.col("rest"), F.col("order"))).alias("cut")))
    plan = stored(plan.join(cuts, names), "cuts")

    drawn = keyed.join(plan, names).withColumn("order", order)
    reached = (place < F.col("slice")) | ((place == F.col("slice")) & F.coalesce(F.col("order") <= F.col("cut"),
                                                                               F.lit(False)))
    passes = F.col("whole") + F.when(reached & (F.col("rest") > 0), 1).otherwise(0)
    drawn = drawn.withColumn("passes", passes).where("passes > 0").select(
        "doc", F.explode(F.sequence(F.lit(0), F.col("passes").cast("int") - 1)).alias("pass"))
    return drawn.select("doc.*", *([F.col("pass").alias(epoch)] if epoch else []))
