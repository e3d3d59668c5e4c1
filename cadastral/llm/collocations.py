"""Phrase mining: word sequences that occur together far more often than their parts would.

Counting every phrase of a corpus at once takes a suffix tree larger than any
memory.  The tree is therefore cut vertically: suffixes are dealt into groups by
their first two words, as many groups as the memory budget of one group asks
for.  Each group's subtree, truncated at the longest phrase, is built by itself,
and all counts in it follow from the totals of its leaves.
"""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cadastral.llm.frames import map_rows, stored

# A-Z become lower-case, what ends a piece becomes a line feed, a tab a space.
_LEVEL = bytes.maketrans(b"ABCDEFGHIJKLMNOPQRSTUVWXYZ.,;:!?\x0b\x0c\r\t", b"abcdefghijklmnopqrstuvwxyz" + b"\n" * 9 + b" ")
_END = b"\n"
_FILTER_BITS = 28
_SLICE = 8 << 20  # bytes of text numbered at a time; words and suffixes take some ten times that


def numbered_words(texts: list[bytes]) -> tuple[np.ndarray, list[bytes]]:
    """``(codes, words)`` of all texts in order; code -1 marks the end of a piece."""
    data = b"\n".join(texts).translate(_LEVEL).replace(b"\n", b" \n ")
    coded = pc.split_pattern(pa.array([data], pa.large_binary()), b" ").flatten().dictionary_encode()
    words = coded.dictionary.to_pylist()
    new = np.full(len(words), -1)
    real = [i for i, word in enumerate(words) if word not in (b"", _END)]
    new[real] = np.arange(len(real))
    codes = coded.indices.to_numpy()
    if b"" in words:
        codes = codes[codes != words.index(b"")]
    return new[codes], [words[i] for i in real]


def word_id(word: bytes, lang: str) -> int:
    """What ``xxhash64(lang, word)`` gives in SQL, unsigned: a word's number within its language."""
    return xxhash.xxh64_intdigest(word, xxhash.xxh64_intdigest(lang, 42))


def _by_language(batch: pa.RecordBatch) -> dict[str, list[bytes]]:
    texts: dict[str, list[bytes]] = {}
    for lang, text in zip(batch.column("lang").to_pylist(), batch.column("text").to_pylist()):
        texts.setdefault(lang, []).append((text or "").encode())
    return texts


def word_counts(docs: DataFrame) -> DataFrame:
    """``lang, word, n`` over ``docs(lang, text)``; the empty word counts all words of its language."""

    def count(batch: pa.RecordBatch) -> dict:
        langs, words, counts = [], [], []
        for lang, texts in _by_language(batch).items():
            codes, names = numbered_words(texts)
            times = np.bincount(codes[codes >= 0], minlength=len(names))
            langs += [lang] * (len(names) + 1)
            words += [b"", *names]
            counts += [int(times.sum()), *times.tolist()]
        return {"lang": langs, "word": pa.array(words, pa.binary()).cast("string"), "n": counts}

    return (map_rows(docs, count, "lang string, word string, n long", rows=1 << 20, size=_SLICE)
            .groupBy("lang", "word").agg(F.sum("n").alias("n")))


def _frequent_filter(words: DataFrame) -> np.ndarray:
    """A bit for each word in ``words(id)``: fixed in size, and a rare word that hits one does no harm."""
    place = F.pmod("id", F.lit(1 << _FILTER_BITS)) + 1
    parts = (words.groupBy(F.bitmap_bucket_number(place).alias("part"))
             .agg(F.bitmap_construct_agg(F.bitmap_bit_position(place)).alias("bits")))
    size = 4096
    bits = np.zeros(((1 << _FILTER_BITS) // (8 * size), size), "u1")
    for row in parts.collect():
        bits[row.part - 1] = np.frombuffer(row.bits, "u1")
    return bits.ravel()


def _subtrees(codes: np.ndarray, ids: np.ndarray, groups: int) -> list[tuple]:
    """Subtrees of the three-word suffixes of ``codes`` (0: none), packed by group.

    Each is ``(group, first words, second words, leaves per pair, third words, leaf totals)``."""
    size = len(ids)
    first, second, third = codes[:-2], codes[1:-1], codes[2:]
    inner = (first > 0) & (second > 0)
    leaves, totals = np.unique((first * size + second)[inner] * size + third[inner], return_counts=True)
    pairs, start, fan = np.unique(leaves // size, return_index=True, return_counts=True)
    firsts, seconds = ids[pairs // size], ids[pairs % size]
    dealt = ((firsts * np.uint64(0x9E3779B97F4A7C15) + seconds) * np.uint64(0xD6E8FEB86659FD93) >> np.uint64(20)) % np.uint64(groups)
    order = np.argsort(dealt, kind="stable")
    fans = fan[order]
    ends = np.cumsum(fans)
    moved = np.repeat(start[order] - ends + fans, fans) + np.arange(len(leaves))
    thirds, totals = ids[leaves[moved] % size], totals[moved].astype("u4")
    names, begins = np.unique(dealt[order], return_index=True)
    packed = []
    for group, a, b in zip(names.tolist(), begins, [*begins[1:], len(order)]):
        low, high = ends[a] - fans[a], ends[b - 1]
        packed.append((group, firsts[order[a:b]].tobytes(), seconds[order[a:b]].tobytes(), fans[a:b].astype("u4").tobytes(),
                       thirds[low:high].tobytes(), totals[low:high].tobytes()))
    return packed


def _starts(*columns: np.ndarray) -> np.ndarray:
    """Where the sorted rows of ``columns`` change."""
    new = np.ones(len(columns[0]), dtype=bool)
    new[1:] = np.logical_or.reduce([column[1:] != column[:-1] for column in columns])
    return np.flatnonzero(new)


def phrase_counts(docs: DataFrame, words: DataFrame, min_count: int, group_suffixes: int) -> DataFrame:
    """``first, second, third, n`` of all phrases of two words (``third`` is 0) and three with ``n >= min_count``.

    ``words(id, n)`` are the words with that count; no other can be in such a phrase."""
    total = words.agg(F.sum("n")).first()[0] or 0
    groups = max(1, math.ceil(total / group_suffixes))
    frequent = docs.sparkSession.sparkContext.broadcast(_frequent_filter(words))

    def suffixes(batch: pa.RecordBatch) -> dict:
        packed = []
        for lang, texts in _by_language(batch).items():
            codes, names = numbered_words(texts)
            ids = np.fromiter((word_id(name, lang) for name in names), "u8", len(names))
            place = ids & np.uint64((1 << _FILTER_BITS) - 1)
            kept = ((frequent.value[place >> np.uint64(3)] >> (place & np.uint64(7)).astype("u1")) & 1).astype(bool)
            codes = np.append(np.where(kept, np.cumsum(kept), 0), 0)[codes]  # rare words end a phrase, as -1 does
            packed += _subtrees(np.append(codes, [0, 0]), np.append(np.uint64(0), ids[kept]), groups)
        return dict(zip(("group", "firsts", "seconds", "fans", "thirds", "totals"), zip(*packed))) if packed else dict.fromkeys(
            ("group", "firsts", "seconds", "fans", "thirds", "totals"), ())

    def count(table: pa.Table) -> pa.Table:
        def column(name: str, kind: str) -> np.ndarray:
            return np.frombuffer(b"".join(table.column(name).to_pylist()), kind)
        firsts, seconds = column("firsts", "u8"), column("seconds", "u8")
        order = np.lexsort((seconds, firsts))
        firsts, seconds = firsts[order], seconds[order]
        starts = _starts(firsts, seconds)
        firsts, seconds = firsts[starts], seconds[starts]
        # leaves carry their pair's place among these, which takes a quarter of the pair itself
        pair = np.empty(len(order), "u4")
        pair[order] = np.repeat(np.arange(len(starts), dtype="u4"), np.diff(np.append(starts, len(order))))
        pair, thirds, totals = np.repeat(pair, column("fans", "u4")), column("thirds", "u8"), column("totals", "u4")
        order = np.lexsort((thirds, pair))
        pair, thirds, totals = pair[order], thirds[order], totals[order]
        leaves, pairs = _starts(pair, thirds), _starts(pair)
        found = [(pairs, np.add.reduceat(totals, pairs, dtype="i8"), np.zeros(len(pairs), "u8")),
                 (leaves, np.add.reduceat(totals, leaves, dtype="i8"), thirds[leaves])]
        rows = []
        for level, (at, n, last) in enumerate(found):
            enough = (n >= min_count) & ((last > 0) | (level == 0))
            rows.append((firsts[pair[at[enough]]], seconds[pair[at[enough]]], last[enough], n[enough]))
        columns = [np.concatenate(parts).astype("i8") for parts in zip(*rows)]
        return pa.table(dict(zip(("first", "second", "third", "n"), columns)))

    return (map_rows(docs, suffixes, "group long, firsts binary, seconds binary, fans binary, thirds binary, totals binary",
                     rows=1 << 20, size=_SLICE)
            .groupBy("group").applyInArrow(count, "first long, second long, third long, n long"))


def _top(rows: DataFrame, by: str, spread: Column, order: list[Column], k: int) -> DataFrame:
    """The first ``k`` rows of each ``by``, as ``rank``; first within slices, so that no task sorts a whole group."""
    slices = rows.withColumn("slice", F.pmod(F.xxhash64(spread), F.lit(256)))
    few = slices.withColumn("rank", F.row_number().over(Window.partitionBy(by, "slice").orderBy(*order))).where(F.col("rank") <= k)
    return (few.withColumn("rank", F.row_number().over(Window.partitionBy(by).orderBy(*order)))
            .where(F.col("rank") <= k).drop("slice"))


def collocations(docs: DataFrame, min_count: int = 10, max_share: float = 0.5, k: int = 2000,
                 group_suffixes: int = 1 << 20) -> DataFrame:
    """The ``k`` strongest phrases of each language in ``docs(lang, text)``: ``lang, rank, phrase, a, l, r, n, score``.

    Phrases have two or three words, stand within a piece of text between
    punctuation marks or line ends, and occur ``a >= min_count`` times.  The score is
    ``a*a / (l*r)`` in millionths, rounded down, where ``l`` and ``r`` count the two parts at the
    cut that gives the lowest score (the first such cut).  ``n`` is the number of
    words in the language.  A phrase is left out if a longer one with at least
    ``max_share`` of its count contains it.  Equal scores rank by count, then by phrase.

    ``group_suffixes`` bounds the suffixes whose subtree one task builds at a time.
    Words are told apart by 64-bit hashes.  Null texts have no words, a null
    ``lang`` counts as ``und``, repeated rows count each time, and other columns are
    ignored.  An empty table gives an empty result."""
    source = docs.select(F.coalesce("lang", F.lit("und")).alias("lang"), "text")
    counts = stored(word_counts(source).where((F.col("n") >= min_count) | (F.col("word") == ""))
                    .withColumn("id", F.xxhash64("lang", "word")), "word-counts")
    words = counts.where("word <> ''").select("id", "lang", "word", "n")
    found = stored(phrase_counts(source, words, min_count, group_suffixes), "phrase-counts")
    pairs, triples = found.where("third = 0").drop("third"), found.where("third <> 0")

    def part(table: DataFrame, columns: dict[str, str]) -> DataFrame:
        return table.select(*[F.col(old).alias(new) for old, new in columns.items()])

    def score(left: str, right: str) -> Column:
        a, l, r = (F.col(name).cast("decimal(15,0)") for name in ("n", left, right))
        return F.call_function("div", F.lit(1000000).cast("decimal(7,0)") * (a * a), l * r)

    longer = (triples.select(F.explode(F.array(F.struct("first", "second"),
                                               F.struct(F.col("second").alias("first"), F.col("third").alias("second"))))
                             .alias("pair"), "n").groupBy("pair.first", "pair.second").agg(F.max("n").alias("longer")))
    heads, tails = (part(words, {"id": name, "n": f"n_{name}"}) for name in ("first", "second"))
    two = (pairs.join(longer, ["first", "second"], "left").where(F.expr(f"longer IS NULL OR longer < {max_share} * n"))
           .join(heads, "first").join(tails, "second")
           .select("first", "second", F.lit(0).cast("long").alias("third"), F.col("n").alias("a"), F.col("n_first").alias("l"),
                   F.col("n_second").alias("r"), score("n_first", "n_second").alias("score")))
    three = (triples.join(heads, "first").join(part(words, {"id": "third", "n": "n_third"}), "third")
             .join(part(pairs, {"first": "first", "second": "second", "n": "n_front"}), ["first", "second"])
             .join(part(pairs, {"first": "second", "second": "third", "n": "n_back"}), ["second", "third"])
             .withColumn("early", score("n_first", "n_back")).withColumn("late", score("n_front", "n_third"))
             .withColumn("cut", F.when(F.col("early") <= F.col("late"), F.struct(F.col("n_first").alias("l"), F.col("n_back").alias("r"), F.col("early").alias("score")))
                         .otherwise(F.struct(F.col("n_front").alias("l"), F.col("n_third").alias("r"), F.col("late").alias("score"))))
             .select("first", "second", "third", F.col("n").alias("a"), "cut.*"))
    names = two.unionByName(three)
    names = names.join(part(words, {"id": "first", "lang": "lang", "word": "one"}), "first")
    names = names.join(part(words, {"id": "second", "word": "two"}), "second")
    names = names.join(part(words, {"id": "third", "word": "three"}), "third", "left")
    phrases = names.select("lang", F.concat_ws(" ", "one", "two", "three").alias("phrase"), "a", "l", "r", "score")
    best = _top(phrases, "lang", F.col("phrase"), [F.desc("score"), F.desc("a"), F.asc("phrase")], k)
    totals = counts.where("word = ''").select("lang", "n")
    return best.join(totals, "lang").select("lang", F.col("rank").cast("long").alias("rank"), "phrase", "a", "l", "r", "n", "score")
