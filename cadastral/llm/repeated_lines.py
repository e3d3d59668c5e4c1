"""Line deduplication: a line that many documents hold stays in one of them.

Most lines of a corpus occur once, and moving all of them around to find the
repeated ones would be a waste.  So the hashes of the lines first pass through two
Bloom filters: one for lines seen once, one for lines that the first had
already.  Only lines that the second filter knows are sent on, counted exactly,
and given the document that keeps them.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cadastral.llm.frames import map_rows, stored

_PARTS = 1 << 10  # each filter is cut into parts that tasks fill independently


def line_key(line: bytes, min_chars: int) -> bytes | None:
    """128-bit hash of a line without the space around it, A-Z lower-cased; None if shorter than ``min_chars``."""
    key = line.strip().lower()
    if len(key) < min_chars or not key.isascii() and len(key.decode()) < min_chars:
        return None
    return xxhash.xxh3_128_digest(key)


class _Probes:
    """Where hashes stand in a filter of ``2**bits`` bits: the part, and ``count`` bits inside it."""

    def __init__(self, bits: int, count: int = 4):
        self.size, self.count = (1 << bits) // _PARTS, count

    def part(self, keys: np.ndarray) -> np.ndarray:
        return (keys >> np.uint64(54)).astype("i4")

    def inside(self, keys: np.ndarray) -> np.ndarray:
        step = (keys >> np.uint64(29)) | np.uint64(1)
        places = keys[:, None] + np.arange(self.count, dtype="u8") * step[:, None]
        return (places % np.uint64(self.size)).astype("i8")


def _has(bits: np.ndarray, places: np.ndarray) -> np.ndarray:
    return ((bits[places >> 3] >> (places & 7).astype("u1")) & 1).all(axis=1)


def _add(bits: np.ndarray, places: np.ndarray) -> None:
    np.bitwise_or.at(bits, places.ravel() >> 3, np.left_shift(1, places.ravel() & 7).astype("u1"))


def _numbers(digests: pa.Array) -> np.ndarray:
    """The first half of each 16-byte digest."""
    joined = b"".join(digests.to_pylist())
    return np.frombuffer(joined, "<u8")[::2]


def seen_twice(keys: DataFrame, bits: int) -> np.ndarray:
    """Bloom filter of the line hashes that at least two rows of ``keys(keys array<binary>)`` hold.

    It lacks none of them; other hashes pass it rarely while it is not full.
    Every task fills parts of the filters, reading the hashes as a stream, so neither
    a task nor the result needs more memory on more data."""
    probes = _Probes(bits)

    def dealt(batch: pa.RecordBatch) -> dict:
        numbers = np.sort(_numbers(batch.column("keys").flatten()))
        first = np.ones(len(numbers), dtype=bool)
        first[1:] = numbers[1:] != numbers[:-1]
        # twice is as good as many times
        numbers = numbers[first | np.append(False, first[:-1])]
        cuts = np.searchsorted(probes.part(numbers), np.arange(_PARTS + 1))
        return {"part": range(_PARTS), "numbers": [numbers[a:b].tobytes() for a, b in zip(cuts, cuts[1:])]}

    def fill(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        current, once, twice = None, None, None
        for batch in batches:
            for part, blob in zip(batch.column("part").to_pylist(), batch.column("numbers").to_pylist()):
                if part != current:
                    if current is not None:
                        yield pa.RecordBatch.from_pydict({"part": [current], "bits": [twice.tobytes()]})
                    current, once, twice = part, np.zeros(probes.size // 8, "u1"), np.zeros(probes.size // 8, "u1")
                numbers = np.frombuffer(blob, "<u8")
                repeated = np.append(False, numbers[1:] == numbers[:-1])
                places = probes.inside(numbers)
                _add(twice, places[repeated | _has(once, places)])
                _add(once, places)
        if current is not None:
            yield pa.RecordBatch.from_pydict({"part": [current], "bits": [twice.tobytes()]})

    parts = (map_rows(keys, dealt, "part long, numbers binary", rows=1 << 20)
             .repartition("part").sortWithinPartitions("part").mapInArrow(fill, "part long, bits binary"))
    result = np.zeros((_PARTS, probes.size // 8), "u1")
    for row in parts.collect():
        result[row.part] = np.frombuffer(row.bits, "u1")
    return result


def remove_repeated_lines(docs: DataFrame, min_chars: int = 20, min_documents: int = 3, bits: int = 28) -> DataFrame:
    """``doc_id, n_lines, n_dropped, kept`` for every row of ``docs(doc_id, text)``.

    A line counts by its key: the line without the ASCII white space around it,
    A-Z lower-cased.  Keys of ``min_chars`` or more characters that
    ``min_documents`` or more documents hold lose all their lines except in the
    largest ``doc_id`` with the key.  ``kept`` is the text of the other lines.

    Each of the two filters has ``2**bits`` bits (32 MB) at any size of the
    corpus.  When it holds over some 100 million lines it lets more unrepeated
    lines pass, 16 bytes each; the result stays the same.

    A null or empty text is one empty line.  Rows with one ``doc_id`` are one
    document and keep or lose a line together; rows without id are one document
    that comes before all others.  Other columns are ignored.  An empty table gives
    an empty result."""
    source = docs.select("doc_id", "text")

    def distinct_keys(batch: pa.RecordBatch) -> dict:
        found = [{line_key(line, min_chars) for line in (text or "").encode().split(b"\n")} - {None}
                 for text in batch.column("text").to_pylist()]
        return {"doc_id": batch.column("doc_id"), "keys": [sorted(keys) for keys in found]}

    keys = stored(map_rows(source, distinct_keys, "doc_id long, keys array<binary>", rows=1 << 20), "line-keys")
    shared = docs.sparkSession.sparkContext.broadcast(seen_twice(keys.select("keys"), bits))
    probes = _Probes(bits)

    def suspects(batch: pa.RecordBatch) -> dict:
        lists = batch.column("keys")
        numbers = _numbers(lists.flatten())
        parts, places = probes.part(numbers), probes.inside(numbers)
        twice = ((shared.value[parts[:, None], places >> 3] >> (places & 7).astype("u1")) & 1).all(axis=1)
        chosen = pa.array(np.flatnonzero(twice))
        rows = pa.array(np.repeat(np.arange(len(lists)), lists.value_lengths().to_numpy()))
        return {"doc_id": batch.column("doc_id").take(rows.take(chosen)), "key": lists.flatten().take(chosen)}

    held = stored(map_rows(keys, suspects, "doc_id long, key binary", rows=1 << 16), "repeated-line-keys")
    repeated = stored(held.distinct().groupBy("key").agg(F.count("*").alias("documents"), F.max("doc_id").alias("keeper"))
                      .where(F.col("documents") >= min_documents).select("key", "keeper"), "repeated-lines")
    dropped = (held.join(repeated, "key").where(~F.col("doc_id").eqNullSafe(F.col("keeper")))
               .groupBy(F.col("doc_id").alias("holder")).agg(F.collect_set("key").alias("dropped")))

    def keep(batch: pa.RecordBatch) -> dict:
        n_lines, n_dropped, kept = [], [], []
        for text, gone in zip(batch.column("text").to_pylist(), batch.column("dropped").to_pylist()):
            lines = (text or "").encode().split(b"\n")
            left = lines
            if gone:
                gone = set(gone)
                left = [line for line in lines if line_key(line, min_chars) not in gone]
            n_lines.append(len(lines))
            n_dropped.append(len(lines) - len(left))
            kept.append(b"\n".join(left).decode())
        return {"doc_id": batch.column("doc_id"), "n_lines": n_lines, "n_dropped": n_dropped, "kept": kept}

    both = source.join(dropped, F.col("doc_id").eqNullSafe(F.col("holder")), "left").drop("holder")
    return map_rows(both, keep, "doc_id long, n_lines long, n_dropped long, kept string")
