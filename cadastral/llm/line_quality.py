"""Quality rules for documents: text statistics and cross-document line frequency.

A page's menus, notices and licence lines come back in many documents of the
same host.  The operator hashes every normalised line, counts per host the
distinct documents that carry it, drops the lines that too large a share of them
carries, and rejects documents of which little is left.

Copies of one document also share their lines, but they are not boilerplate.
Exact copies have one text hash and count once.  So do near copies, found by a
sketch: the smallest word hash in each of 64 ranges, in four groups.  An edited
copy keeps most groups whole, while a page with a tenth of own words among the
site's lines changes nearly all of them.
"""

from __future__ import annotations

import string

import numpy as np
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cadastral.llm.frames import map_rows, stored

SYMBOLS = "#*$%&|<>"
SPACES = " \t\n\v\f\r"

_FEATURES = ("doc_id long, host string, text_hash long, n_words long, word_chars long, n_symbols long, "
             "n_dup_lines long, n_repeat_words long, lines array<long>, line_words array<long>, sketch array<long>")


def repeated_words(words: list[bytes]) -> int:
    """Words inside a three-word window that occurs twice or more."""
    windows = list(zip(words, words[1:], words[2:]))
    if len(set(windows)) == len(windows):
        return 0
    seen, twice = set(), set()
    for window in windows:
        (twice if window in seen else seen).add(window)
    covered = end = 0
    for i, window in enumerate(windows):
        if window in twice:
            covered += i + 3 - max(i, end)
            end = i + 3
    return covered


def line_hash(line: bytes) -> int:
    """Hash of a line, its case and spacing levelled: what ``line_hash_column`` computes."""
    value = xxhash.xxh64_intdigest(b" ".join(line.lower().split()), 42)
    return value - (1 << 64) if value >> 63 else value


def line_hash_column(line: Column) -> Column:
    """``line_hash`` as a column expression."""
    lower = F.translate(line, string.ascii_uppercase, string.ascii_lowercase)
    return F.xxhash64(F.trim(F.regexp_replace(lower, r"[ \x09-\x0D]+", " ")))


def word_sketch(words: set[bytes]) -> list[int]:
    """Four hashes of a text's words, of which a near copy has at least one in common with the original.

    Texts under 50 different words have none: there a single edit is no small one."""
    if len(words) < 50:
        return []
    hashes = np.sort(np.fromiter(map(xxhash.xxh64_intdigest, words), "u8", count=len(words)))
    ranges, first = np.unique(hashes >> np.uint64(58), return_index=True)
    return [xxhash.xxh64_intdigest(hashes[first[ranges // 16 == group]].tobytes(), group) - (1 << 63) for group in range(4)]


def text_features(text: str) -> dict:
    """Statistics and sketch of one whole text, and hash and length of its distinct lines."""
    data = text.encode()
    words = data.split()
    lines = data.split(b"\n")
    filled = [line for line in lines if line.strip()]
    sizes: dict[int, int] = {}
    for line in filled:
        key = line_hash(line)
        sizes[key] = sizes.get(key, 0) + len(line.split())
    return {
        "n_words": len(words),
        "word_chars": len(text) - sum(map(text.count, SPACES)),
        "n_symbols": sum(map(text.count, SYMBOLS)),
        "n_dup_lines": len(filled) - len(set(filled)),
        "n_repeat_words": repeated_words(words),
        "lines": list(sizes),
        "line_words": list(sizes.values()),
        "sketch": word_sketch(set(data.lower().split())),
    }


def _feature_batch(batch) -> dict:
    rows = [text_features(text or "") for text in batch.column("text").to_pylist()]
    columns = {name: [row[name] for row in rows] for name in (rows[0] if rows else {})}
    return columns | {name: batch.column(name) for name in ("doc_id", "host", "text_hash")}


def distinct_documents(features: DataFrame) -> DataFrame:
    """``(row, host, document)``: copies and near copies have the same ``document``.

    It is the sketch hash that most rows share, or the text's own hash if no other row shares any."""
    hashes = features.select("row", F.explode("sketch").alias("part"))
    common = hashes.groupBy("part").agg(F.count("*").alias("rows")).where("rows > 1")
    copied = hashes.join(common, "part").groupBy("row").agg(F.max(F.struct("rows", "part"))["part"].alias("original"))
    return (features.select("row", "host", "text_hash").join(copied, "row", "left")
            .select("row", "host", F.coalesce("original", "text_hash").alias("document")))


def line_quality(docs: DataFrame, host: Column, max_share: float = 0.05, min_documents: int = 10,
                 min_left: float = 0.3, min_words: int = 50, max_repeated: float = 0.5) -> DataFrame:
    """One row per document: its statistics, the lines to drop, and the verdict.

    ``docs`` needs ``doc_id`` and ``text``; other columns are ignored, whatever
    their names.  ``host`` is the expression that names a document's host.

    - ``base_failed``: fewer than ``min_words`` words, or more than the share
      ``max_repeated`` of them inside repeated three-word windows;
    - ``dropped_lines``: hashes (``line_hash``) of the document's lines that
      over the share ``max_share`` of its host's distinct documents carry, and
      at least ``min_documents``; copies and near copies count as one;
    - ``kept``: false if ``base_failed``, or if dropping those lines leaves
      under the share ``min_left`` of the words.

    A null text counts as empty and fails.  Documents without a host form one
    host.  Repeated rows get one row each.  ``text_hash`` (xxhash64 of the
    text, 42 for null) tells apart rows that share a ``doc_id``.
    An empty table gives an empty result."""
    source = docs.select("doc_id", F.coalesce(host, F.lit("")).alias("host"), "text",
                         F.xxhash64("text").alias("text_hash"))
    features = stored(map_rows(source, _feature_batch, _FEATURES)
                      .withColumn("row", F.monotonically_increasing_id()), "lines")
    lines = (features.select("row", "host", "text_hash", F.explode(F.arrays_zip("lines", "line_words")).alias("line"))
             .select("row", "host", "text_hash", "line.*"))
    documents = stored(distinct_documents(features), "distinct-documents")
    limits = (documents.select("host", "document").distinct().groupBy("host")
              .agg(F.greatest(F.lit(min_documents), F.floor(max_share * F.count("*")) + 1).alias("least")))
    # few lines are in many texts; only for those are near copies told apart
    frequent = (lines.groupBy("host", "lines", "text_hash").agg(F.count("*").alias("copies"))
                .groupBy("host", "lines").agg(F.count("*").alias("texts"))
                .where(F.col("texts") >= min_documents).join(limits, "host").where("texts >= least").select("host", "lines"))
    shared = stored(lines.drop("text_hash").join(frequent, ["host", "lines"]), "shared-lines")
    common = (shared.join(documents.drop("host"), "row").select("host", "lines", "document").distinct()
              .groupBy("host", "lines").agg(F.count("*").alias("documents"))
              .join(limits, "host").where("documents >= least").select("host", "lines"))
    dropped = (shared.join(common, ["host", "lines"])
               .groupBy("row").agg(F.collect_list("lines").alias("dropped_lines"),
                                   F.sum("line_words").alias("dropped_words")))
    failed = (F.col("n_words") < min_words) | (F.col("n_repeat_words") > max_repeated * F.col("n_words"))
    left = F.col("n_words") - F.coalesce("dropped_words", F.lit(0))
    return (features.drop("lines", "line_words", "sketch").join(dropped, "row", "left")
            .withColumn("base_failed", failed)
            .select("doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed",
                    (~F.col("base_failed") & (left >= min_left * F.col("n_words"))).alias("kept"),
                    F.coalesce("dropped_lines", F.array().cast("array<long>")).alias("dropped_lines"), "text_hash"))


def cleaned(docs: DataFrame, verdict: DataFrame) -> DataFrame:
    """The kept documents with their boilerplate lines taken out (same columns as ``docs``).

    ``n_chars``, where there is one, follows the new text.  Documents without
    such lines keep their text as it is."""
    kept = (verdict.where("kept").select(F.col("doc_id").alias("id"), "text_hash", "dropped_lines")
            .dropDuplicates(["id", "text_hash"]))
    keyed = docs.select(F.struct("*").alias("doc"), "doc_id", F.xxhash64("text").alias("hash"))
    both = keyed.join(kept, F.col("doc_id").eqNullSafe(F.col("id")) & (F.col("hash") == F.col("text_hash")))
    left = F.filter(F.split("doc.text", "\n"), lambda line: ~F.array_contains("dropped_lines", line_hash_column(line)))
    text = F.when(F.size("dropped_lines") > 0, F.array_join(left, "\n")).otherwise(F.col("doc.text"))
    fresh = {"text": text, "n_chars": F.length(text).cast("long")}
    return both.select(*[fresh.get(name, F.col(f"doc.`{name}`")).alias(name) for name in docs.columns])
