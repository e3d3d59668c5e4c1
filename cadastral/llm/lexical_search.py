"""Ranked lexical search: the best documents for each query text, by weighted shared terms.

Documents that match the same terms of a query share an upper limit for their
score.  So every task groups its documents by the mask of matched terms, one bit
per term, and scores the groups in descending order of that limit.  It stops at the
first group that cannot reach the tenth-best score found so far, which it
carries from one batch of documents to the next.
"""

from __future__ import annotations

import math
from collections import Counter
from collections.abc import Iterator
from itertools import batched

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cadastral.llm.frames import map_rows, stored

# A-Z become lower-case; all other ASCII characters but letters and digits end a term.
_LEVEL = bytes(code + 32 if 65 <= code <= 90 else code if code >= 128 or chr(code).isalnum() else 32 for code in range(256))
_NO_ID = np.iinfo("i8").max


def terms(text: str | None) -> list[bytes]:
    """The terms of a text: runs of ASCII letters, digits and all characters beyond ASCII."""
    return (text or "").encode().translate(_LEVEL).split()


class Query:
    """One query's terms with their weights, and its best documents so far."""

    def __init__(self, numbers: np.ndarray, weights: np.ndarray, k: int):
        self.numbers, self.weights, self.k = numbers, weights, k
        self.scores, self.ids = np.zeros(0, "i8"), np.zeros(0, "i8")

    def offer(self, scores: np.ndarray, ids: np.ndarray) -> None:
        """Keep the ``k`` best of the documents so far and these, equal scores by id."""
        scores, ids = np.concatenate([self.scores, scores]), np.concatenate([self.ids, ids])
        order = np.lexsort((ids, -scores))[:self.k]
        self.scores, self.ids = scores[order], ids[order]

    def worst(self) -> int:
        """The score that a document must reach to get among the best."""
        return int(self.scores[-1]) if len(self.scores) == self.k else 1


class Block:
    """A batch of documents: their ids, length factors, and the counts of all queries' terms in them."""

    def __init__(self, ids: np.ndarray, factors: np.ndarray, docs: np.ndarray, numbers: np.ndarray, counts: np.ndarray,
                 vocabulary: int):
        self.ids, self.factors = ids, factors
        order = np.argsort(numbers, kind="stable")
        self.docs, self.counts = docs[order], counts[order]
        self.starts = np.searchsorted(numbers[order], np.arange(vocabulary + 1))
        self.shortest = int(factors.min()) if len(factors) else 0

    def term(self, number: int) -> tuple[np.ndarray, np.ndarray]:
        """The documents that hold a term, and how often."""
        part = slice(self.starts[number], self.starts[number + 1])
        return self.docs[part], self.counts[part]

    def search(self, query: Query) -> None:
        """Score the documents that could get among the query's best."""
        size = len(query.numbers)
        matched = np.zeros((len(self.ids), (size + 7) // 8), "u1")
        parts = np.zeros((size, len(self.ids)), "i8")
        limits = np.zeros(8 * matched.shape[1], "i8")
        for bit, (number, weight) in enumerate(zip(query.numbers, query.weights)):
            docs, counts = self.term(number)
            if len(docs):
                matched[docs, bit >> 3] |= np.uint8(1 << (bit & 7))
                parts[bit, docs] = weight * ((1_000_000_000 * counts) // (1000 * counts + 8 * self.factors[docs]))
                most = int(counts.max())
                limits[bit] = weight * (1_000_000_000 * most // (1000 * most + 8 * self.shortest))
        masks, group = np.unique(matched.view(f"V{matched.shape[1]}").ravel(), return_inverse=True)
        bits = np.unpackbits(masks.view("u1").reshape(len(masks), -1), axis=1, bitorder="little")
        best = bits @ limits
        members = np.argsort(group, kind="stable")
        ends = np.cumsum(np.bincount(group, minlength=len(masks)))
        order, done, step = np.argsort(-best, kind="stable"), 0, 16
        while done < len(order) and best[order[done]] >= query.worst():
            chosen = np.concatenate([members[(ends[mask - 1] if mask else 0):ends[mask]] for mask in order[done:done + step]])
            scores = parts[:, chosen].sum(axis=0)
            query.offer(scores[scores > 0], self.ids[chosen][scores > 0])
            done, step = done + step, step * 2


def _postings(docs: DataFrame, number: dict[bytes, int]) -> DataFrame:
    """``doc_id, n, numbers, counts`` of every document with terms: how often it holds those in ``number``."""
    known = docs.sparkSession.sparkContext.broadcast(number)

    def count(batch: pa.RecordBatch) -> dict:
        sizes, numbers, counts = [], [], []
        for text in batch.column("text").to_pylist():
            words = terms(text)
            found = Counter(filter(known.value.__contains__, words))
            sizes.append(len(words))
            numbers.append([known.value[word] for word in found])
            counts.append(list(found.values()))
        return {"doc_id": batch.column("doc_id"), "n": sizes, "numbers": numbers, "counts": counts}

    return map_rows(docs.select("doc_id", "text"), count, "doc_id long, n long, numbers array<long>, counts array<long>").where("n > 0")


def _search_block(docs: DataFrame, rows: list, k: int) -> DataFrame:
    """``query, doc_id, score``: the best documents of each task for the queries ``rows(query, text)``."""
    wanted = [sorted(set(terms(row.text))) for row in rows]
    number = {term: i for i, term in enumerate(sorted({term for query in wanted for term in query}))}
    postings = stored(_postings(docs, number), "postings")
    documents, length = postings.agg(F.count("*"), F.sum("n")).first()
    held = dict(postings.select(F.explode("numbers").alias("number")).groupBy("number").count().collect())
    weight = np.array([math.floor(1000 * math.log((2 * documents + 2) / (2 * held.get(i, 0) + 1))) for i in range(len(number))], "i8")
    queries = [(row.query, np.array([number[term] for term in query], "i8")) for row, query in zip(rows, wanted) if query]

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        searches = [(name, Query(numbers, weight[numbers], k)) for name, numbers in queries]
        for batch in batches:
            for start in range(0, batch.num_rows, 4096):
                part = batch.slice(start, 4096)
                n = part.column("n").to_numpy()
                lists = part.column("numbers")
                block = Block(part.column("doc_id").fill_null(_NO_ID).to_numpy(), 10 + (90 * n * documents) // length,
                              np.repeat(np.arange(len(n)), lists.value_lengths().to_numpy()), lists.flatten().to_numpy(),
                              part.column("counts").flatten().to_numpy(), len(number))
                for _, query in searches:
                    block.search(query)
        for name, query in searches:
            if len(query.ids):
                yield pa.RecordBatch.from_pydict({"query": pa.array([name] * len(query.ids), pa.int64()),
                                                  "doc_id": query.ids, "score": query.scores})

    return postings.mapInArrow(search, "query long, doc_id long, score long")


def lexical_search(docs: DataFrame, items: DataFrame, k: int = 10, block: int = 2000) -> DataFrame:
    """The ``k`` best of ``docs(doc_id, text)`` for each of ``items(item_id, text)``: ``item_id, rank, doc_id, score``.

    A document scores for each distinct term it shares with the item: more for rare
    terms, for repeats, and for short documents.  With ``N`` documents that have
    terms, ``L`` terms in them, ``n`` in this one, ``df`` documents with the term and ``tf``
    occurrences here, a term adds ``floor(1000*ln((2N+2)/(2df+1))) * (10**9*tf div (1000*tf + 8*m))``,
    where ``m`` is ``10 + 90*n*N div L``.  Equal scores rank by ``doc_id``.

    Items are read in blocks of ``block`` rows; each block is one pass over all documents,
    so no task or driver holds more queries than that.  Null texts have no terms, and
    an item without terms has no rows.  Every row of a table counts by itself, also
    where ids repeat; documents without id rank last among equals.  Other columns
    are ignored.  An empty table gives an empty result."""
    spark = docs.sparkSession
    numbered = stored(items.select(F.monotonically_increasing_id().alias("query"), "item_id", "text"), "queries")
    found = spark.createDataFrame([], "query long, doc_id long, score long")
    for rows in batched(numbered.select("query", "text").coalesce(1).toLocalIterator(), block):
        found = found.unionByName(stored(_search_block(docs, rows, k), "matches"))
    rank = F.row_number().over(Window.partitionBy("query").orderBy(F.desc("score"), "doc_id"))
    return (found.withColumn("rank", rank).where(F.col("rank") <= k).join(numbered.select("query", "item_id"), "query")
            .select("item_id", "rank", F.when(F.col("doc_id") != int(_NO_ID), F.col("doc_id")).alias("doc_id"), "score"))
