"""Exact top-k search by inner product, with a table of pivot distances.

The distances of every vector to a few fixed pivots are computed once, and
vectors with the same nearest pivot are stored together in blocks.  A query's
first block gives it ``k`` scores to beat.  By the triangle inequality, its
distances to the pivots and a block's ranges of them bound every score in that
block from above, and blocks that cannot reach the query's scores are skipped.
In the others, one matrix product in short floats, widened by its rounding
error, tells which few candidates need an exact score.
"""

from __future__ import annotations

from itertools import accumulate
from math import ceil

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import Window as W

from cadastral.llm.frames import map_rows, stored

_CANDIDATES, _QUERIES = 32768, 1024  # most vectors in a block
_BLOCKS = 96  # tables too small for full blocks are dealt into about this many
_AT_ONCE = 256  # queries, or thousands of exact scores, worked on at a time


def _matrix(rows: pa.ListArray, width: int) -> np.ndarray:
    """Vectors as rows; shorter ones are filled up with zeros."""
    out = np.zeros((len(rows), width), dtype="i8")
    out[np.arange(width) < rows.value_lengths().to_numpy()[:, None]] = rows.flatten().to_numpy()
    return out


def _distances(vectors: np.ndarray, pivots: np.ndarray) -> np.ndarray:
    return np.sqrt(np.stack([((vectors - pivot).astype("f8") ** 2).sum(axis=1) for pivot in pivots], axis=1))


def _norms(vectors: np.ndarray) -> np.ndarray:
    return np.sqrt((vectors.astype("f8") ** 2).sum(axis=1))


def within_reach(queries: np.ndarray, query_table: np.ndarray, floors: np.ndarray, vectors: np.ndarray,
                 table: np.ndarray) -> np.ndarray:
    """Which queries may have a score of at least their floor in a block of vectors, by the distances to the pivots."""
    apart = np.maximum(table.min(axis=0) - query_table, query_table - table.max(axis=0)).max(axis=1).clip(0)
    squares = _norms(queries) ** 2 + _norms(vectors).max() ** 2
    return (squares - apart ** 2) / 2 + 1 + 1e-9 * squares >= floors  # rounding must not lose a candidate


def best_of_block(queries: np.ndarray, query_ids: np.ndarray, floors: np.ndarray, vectors: np.ndarray,
                  ids: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """``query ids, vector ids, scores`` of each query's ``k`` best in one block of vectors, its own row left out.

    Scores below a query's floor may be missing."""
    slack = (vectors.shape[1] + 8) * 2.0 ** -23  # of the product of both lengths: the rounding error, and as much again
    lengths, own_lengths = _norms(vectors), _norms(queries)
    upper = (np.column_stack([queries, slack * own_lengths]).astype("f4")
             @ np.column_stack([vectors, lengths]).astype("f4").T)
    shared = np.flatnonzero(np.isin(ids, query_ids))
    upper[:, shared] = np.where(query_ids[:, None] == ids[shared], -np.inf, upper[:, shared])
    heaps = max(16 * k, 256)
    if len(ids) >= 2 * heaps:  # k heaps have a best score of at least the k-th best of these
        tops = upper[:, :len(ids) // heaps * heaps].reshape(len(upper), -1, heaps).max(axis=1)
        reached = np.partition(tops, heaps - k, axis=1)[:, heaps - k]
        floors = np.maximum(floors, reached - 3 * slack * own_lengths * lengths.max())
    rows, columns = np.nonzero((upper >= floors.astype("f4")[:, None]) & (upper > -np.inf))
    step = _AT_ONCE << 10
    scores = np.concatenate([np.zeros(0, "i8"), *[
        np.einsum("ij,ij->i", queries[rows[at:at + step]].astype("i8"), vectors[columns[at:at + step]].astype("i8"))
        for at in range(0, len(rows), step)]])
    order = np.lexsort((ids[columns], -scores, rows))
    rows, columns, scores = rows[order], columns[order], scores[order]
    kept = np.arange(len(rows)) - np.searchsorted(rows, rows) < k
    return query_ids[rows[kept]], ids[columns[kept]], scores[kept]


def nearest(vectors: DataFrame, is_query: Column, k: int = 10, scale: int = 1024, pivots: int = 24) -> DataFrame:
    """The ``k`` rows with the highest inner product for every query row of ``vectors(vec_id, embedding)``.

    Components count as ``floor(scale * x)``, so scores are whole numbers and
    exact.  Returns ``query_id, rank`` (from 1)``, vec_id, score``, ties to the
    smaller ``vec_id``; fewer rows if there are fewer others.

    Rows without id, null vectors and vectors with a null or non-finite
    component take no part.  Shorter vectors are filled up with zeros.  A row is
    never its own neighbour; equal vectors under other ids are.  Scores must
    fit 64 bits.  Other columns are ignored.  An empty table gives an empty
    result.

    Queries and candidates meet block by block, so no task holds more than two
    blocks, however many of either there are."""
    whole = F.transform("embedding", lambda x: F.floor(F.lit(scale) * x.cast("double")))
    finite = F.forall("embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) != float("inf")))
    usable = stored(vectors.where(F.col("vec_id").isNotNull() & F.col("embedding").isNotNull())
                    .where(finite).select(F.col("vec_id").cast("long").alias("vec_id"), whole.alias("vector"),
                                          F.coalesce(is_query, F.lit(False)).alias("is_query")), "vectors")
    rows, width, low, high = usable.agg(F.count("*"), F.max(F.size("vector")), F.min(F.array_min("vector")),
                                        F.max(F.array_max("vector"))).first()
    width = width or 0
    kind = next(name for name in ("i2", "i4", "i8") if np.iinfo(name).min <= (low or 0) and (high or 0) <= np.iinfo(name).max)
    chosen = usable.orderBy(F.xxhash64("vec_id"), "vec_id").limit(pivots).select("vector").collect()
    centres = _matrix(pa.array([row.vector for row in chosen], pa.list_(pa.int64())), width)

    def locate(batch: pa.RecordBatch) -> dict:
        whole = _matrix(batch.column("vector"), width)
        table = _distances(whole, centres)
        return {"vec_id": batch.column("vec_id"), "is_query": batch.column("is_query"), "pivot": table.argmin(axis=1),
                "vector": [row.tobytes() for row in whole.astype(kind)], "distances": [row.tobytes() for row in table]}

    located = stored(map_rows(usable, locate, "vec_id long, is_query boolean, pivot long, vector binary, distances binary",
                              rows=4096), "pivot-distances")
    sizes = {row.pivot: row for row in located.groupBy("pivot").agg(F.count("*").alias("all"), F.count_if("is_query").alias("asked"))
             .collect()}

    def dealt(most: int, column: str) -> tuple[Column, Column, int]:
        """``(block of a row, first block of its pivot, number of blocks)``"""
        parts = [ceil(sizes[pivot][column] / most) or 1 if pivot in sizes else 0 for pivot in range(max(1, len(chosen)))]
        first, own = (F.element_at(F.lit(numbers).cast("array<long>"), (F.col("pivot") + 1).cast("int"))
                      for numbers in ([0, *accumulate(parts)][:-1], parts))
        return first + F.pmod(F.xxhash64("vec_id"), own), first, sum(parts)

    block, home, count = dealt(min(_CANDIDATES, max(1024, ceil(rows / _BLOCKS))), "all")
    query_block, _, _ = dealt(_QUERIES, "asked")
    lists = [F.collect_list(F.struct("vec_id", "vector", "distances")).alias("rows")]
    candidates = located.groupBy(block.alias("block")).agg(*lists).repartition(max(1, count), "block")

    def search(batch: pa.RecordBatch) -> dict:
        found = []
        for row in range(batch.num_rows):
            asked, others = (batch.column(name)[row].values for name in ("queries", "rows"))
            (query_ids, queries, query_table), (ids, block, table) = (
                (part.field("vec_id").to_numpy(), np.frombuffer(b"".join(part.field("vector").to_pylist()), kind).reshape(-1, width),
                 np.frombuffer(b"".join(part.field("distances").to_pylist())).reshape(-1, len(centres))) for part in (asked, others))
            floors = asked.field("floor").to_numpy(zero_copy_only=False).astype("f8")
            floors = np.where(np.isnan(floors), -np.inf, floors)
            open_ = np.flatnonzero(within_reach(queries, query_table, floors, block, table))
            for at in range(0, len(open_), _AT_ONCE):
                part = open_[at:at + _AT_ONCE]
                found.append(best_of_block(queries[part], query_ids[part], floors[part], block, ids, k))
        return dict(zip(("query_id", "vec_id", "score"), map(np.concatenate, zip(*found)))) if found else {
            "query_id": [], "vec_id": [], "score": []}

    def best(queries: DataFrame, blocks: Column) -> DataFrame:
        """The ``k`` best of each query in ``blocks``."""
        packed = (queries.groupBy(query_block.alias("query_block"), home.alias("home"))
                  .agg(F.collect_list(F.struct("vec_id", "vector", "distances", "floor")).alias("queries"))
                  .select(F.explode(blocks).alias("block"), "queries").repartition(max(1, count), "block"))
        found = map_rows(packed.join(candidates, "block").select("queries", "rows"), search,
                         "query_id long, vec_id long, score long", rows=1)
        order = W.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
        return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)

    queries = located.where("is_query")
    first = best(queries.withColumn("floor", F.lit(None).cast("double")), F.array("home"))
    floors = first.where(F.col("rank") == k).select(F.col("query_id").alias("vec_id"), F.col("score").cast("double").alias("floor"))
    return (best(queries.join(floors, "vec_id", "left"), F.sequence(F.lit(0), F.lit(max(1, count) - 1)).cast("array<long>"))
            .select("query_id", "rank", "vec_id", "score"))
