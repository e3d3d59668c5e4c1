"""SimHash near-duplicates: groups of documents whose fingerprints almost agree.

Comparing every pair of fingerprints is out of the question.  Two fingerprints
within ``distance`` bits of each other meet in the middle: some value lies
within half the distance of both.  So every distinct fingerprint is sent to all
values in the ball of half the radius around it, and fingerprints that arrive
at the same value are neighbours.
"""

from __future__ import annotations

from itertools import combinations

import numpy as np
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import Window as W

from cadastral.llm.components import connected_components
from cadastral.llm.frames import map_rows, stored

BITS = 64


def fingerprint(text: str, shingle: int) -> int:
    """64-bit SimHash of the word shingles of a whole text, as a signed integer.

    Words are split at ASCII white space and A-Z lower-cased.  A bit is set if
    over half the shingles' XXH64 values (seed 42) have it; a text without
    words has fingerprint 0; one with fewer words than a shingle is one shingle."""
    words = text.encode().lower().split()
    if not words:
        return 0
    if len(words) <= shingle:
        shingles = [b" ".join(words)]
    else:
        shingles = map(b" ".join, zip(*[words[i:] for i in range(shingle)]))
    hashes = np.array([xxhash.xxh64_intdigest(s, 42) for s in shingles], dtype="<u8")
    counts = np.zeros(BITS, dtype=np.int64)
    for start in range(0, len(hashes), 1 << 16):
        part = np.unpackbits(hashes[start:start + (1 << 16)].view(np.uint8), bitorder="little")
        counts += part.reshape(-1, BITS).sum(axis=0, dtype=np.int32)
    bits = np.packbits(counts * 2 > len(hashes), bitorder="little")
    return int(bits.view("<i8")[0])


def _masks(bits: int) -> list[int]:
    """All values with exactly ``bits`` bits set, as signed integers."""
    values = [sum(1 << i for i in chosen) for chosen in combinations(range(BITS), bits)]
    return [value - (1 << BITS) if value >> (BITS - 1) else value for value in values]


def fingerprint_links(prints: DataFrame, distance: int) -> DataFrame:
    """Links ``(a, b)`` that connect all distinct values of ``prints(print)`` within ``distance`` bits.

    Not every close pair is listed, but any two are connected, and every link
    is a close pair.  One value of the ball is reached by few fingerprints, no
    matter how large the table is, since the fingerprints are distinct."""
    inner, outer = distance // 2, (distance + 1) // 2
    variants = [F.array(*[F.lit(mask).cast("long") for mask in _masks(bits)]) for bits in range(outer + 1)]
    sent = prints.distinct().select("print", F.posexplode(F.array(*variants)).alias("bits", "masks"))
    sent = sent.select("print", (F.col("bits") <= inner).alias("near"), F.explode("masks").alias("mask"))
    met = sent.select("print", "near", F.col("print").bitwiseXOR(F.col("mask")).alias("variant"))
    # all who arrive link to one who came at most half-way, so a link spans at most the distance
    centre = F.min(F.when(F.col("near"), F.col("print"))).over(W.partitionBy("variant"))
    return (met.withColumn("centre", centre).where("centre <> print")
            .select(F.col("print").alias("a"), F.col("centre").alias("b")).distinct()
            .where(F.bit_count(F.col("a").bitwiseXOR(F.col("b"))) <= distance))


def _labelled(docs: DataFrame, order: Column, shingle: int, distance: int) -> tuple[DataFrame, DataFrame]:
    """The numbers in ``docs`` with each text's ``print``, and ``(print, first, component)`` of each fingerprint.

    ``first`` is the smallest value of ``order`` among the fingerprint's rows."""
    others = [name for name in docs.columns if name != "text"]

    def batch(rows) -> dict:
        return {name: rows.column(name) for name in others} | {
            "print": [fingerprint(text or "", shingle) for text in rows.column("text").to_pylist()]}

    schema = ", ".join(f"{name} long" for name in [*others, "print"])
    prints = stored(map_rows(docs, batch, schema), "fingerprints")
    first = prints.groupBy("print").agg(F.min(order).alias("first"))
    groups = connected_components(fingerprint_links(prints.select("print"), distance))
    return prints, (first.join(groups.withColumnRenamed("node", "print"), "print", "left")
                    .select("print", "first", F.coalesce("component", "print").alias("component")))


def one_of_each_group(docs: DataFrame, shingle: int = 3, distance: int = 2) -> DataFrame:
    """One row of every group of near-duplicates in ``docs(doc_id, text)`` (same columns as ``docs``).

    It is a row with the group's smallest ``doc_id``; rows without id come last.
    Rows are told apart by a key of their own, so null and repeated ids neither
    lose a group nor keep two rows of it."""
    keyed = stored(docs.select(F.struct("*").alias("doc"), F.monotonically_increasing_id().alias("row")), "keyed")
    order = F.struct(F.col("doc_id").isNull().alias("unnamed"), "doc_id", "row")
    _, named = _labelled(keyed.select("row", "doc.doc_id", "doc.text"), order, shingle, distance)
    chosen = named.groupBy("component").agg(F.min("first")["row"].alias("row"))
    return keyed.join(chosen, "row", "left_semi").select("doc.*")


def near_duplicates(docs: DataFrame, shingle: int = 3, distance: int = 2) -> DataFrame:
    """``doc_id, fingerprint, component_id`` for every row of ``docs(doc_id, text)``.

    ``fingerprint`` is 16 lower-case hex digits.  ``component_id`` is the
    smallest ``doc_id`` reachable over fingerprints that differ in at most
    ``distance`` bits, the document's own included.  Null and blank texts have
    fingerprint zero and are linked like any other.  Repeated rows stay; a null
    ``doc_id`` gets the component of its fingerprint.  Other columns are
    ignored.  An empty table gives an empty result."""
    prints, named = _labelled(docs.select("doc_id", "text"), F.col("doc_id"), shingle, distance)
    smallest = named.groupBy("component").agg(F.min("first").alias("component_id"))
    labels = named.join(smallest, "component").select("print", "component_id")
    return (prints.join(labels, "print")
            .select("doc_id", F.lower(F.lpad(F.hex("print"), 16, "0")).alias("fingerprint"), "component_id"))
