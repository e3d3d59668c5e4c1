"""Token ids in compressed files that can be read document by document.

Each file block holds the documents of a stretch of ids and a small grammar.
Following Re-Pair, frequent pairs of neighbouring ids are replaced by new
symbols, again and again, until that no longer pays.  A document is a list of
symbols of its own, and each rule's expansion length is stored, so any token is
found without expanding what precedes it.
"""

from __future__ import annotations

import os
import re
from codecs import charmap_decode
from functools import lru_cache
from operator import add
from zlib import crc32

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import Window as W
from tokenizers import Tokenizer
from tokenizers.pre_tokenizers import CharDelimiterSplit

from cadastral.llm.frames import map_rows
from cadastral.llm.parts import cut, lay_out

_BLOCK = 1024  # documents
_CELLS = 1 << 20  # pairs are first counted by a hash, to tell apart only those that can be frequent
_SCHEMA = ("shard long, block long, n_tokens long, doc_ids array<long>, symbol_ends array<long>, token_ends array<long>, "
           "rules binary, rule_lengths binary, symbols binary")
# The visible character that stands for each byte in byte-level vocabularies.
_VISIBLE = [*range(33, 127), *range(161, 173), *range(174, 256)]
_BYTES = "".join(chr(byte if byte in _VISIBLE else 256 + sum(other not in _VISIBLE for other in range(byte)))
                 for byte in range(256))
# Letters of common scripts, up to the end or an ASCII character that is no letter.  Other words are left to the tokenizer.
_LETTERS = ("A-Za-z\xc0-\xd6\xd8-\xf6\xf8-\u024f\u0391-\u03a1\u03a3-\u03ce\u0400-\u0481\u048a-\u0513\u05d0-\u05ea"
            "\u0621-\u063a\u0641-\u064a\u3041-\u3096\u30a1-\u30fa\u4e00-\u9fa5\uac00-\ud7a3")
_END = "\ud800"  # closes each part; no text holds it
_WORD = rf" [{_LETTERS}]++(?=[\0-@\[-`{{-\x7f{_END}])"
_FIRST, _REST = re.compile(f"({_WORD}|)[^{_END}]*{_END}"), re.compile(f"(?:{_WORD}|)([^{_END}]*){_END}")


def compress(ids: np.ndarray, ends: np.ndarray, first_symbol: int, min_count: int = 64,
             min_gain: float = 0.02) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Replace frequent pairs: ``(symbols, ends, rules)`` for ``ids`` of documents that end at ``ends``.

    Rule ``i`` is the pair that symbol ``first_symbol + i`` stands for.  Each round
    replaces all pairs found at least ``min_count`` times, where two overlap the
    left one, and the last round is the one that saves less than ``min_gain``."""
    symbols = ids.astype("i8")
    last = np.zeros(len(symbols), dtype=bool)  # pairs don't cross documents
    last[ends[ends > 0] - 1] = True
    rules = [np.zeros((0, 2), dtype="i8")]
    count = 0
    while len(symbols) > min_count:
        pairs = symbols[:-1] << 32 | symbols[1:]
        cells = (pairs * 0x9E3779B1 >> 32) & (_CELLS - 1)  # of both ids
        often = np.flatnonzero(~last[:-1])
        often = often[np.bincount(cells[often], minlength=_CELLS)[cells[often]] >= min_count]
        coded = pa.array(pairs[often]).dictionary_encode()
        distinct, which = coded.dictionary.to_numpy(), coded.indices.to_numpy()
        frequent = np.bincount(which, minlength=len(distinct))[which] >= min_count
        if not frequent.any():
            break
        at, which = often[frequent], which[frequent]
        # of overlapping places take every second one, from the left
        run = np.flatnonzero(np.diff(at, prepend=-2) != 1)
        position = np.arange(len(at)) - np.repeat(run, np.diff(run, append=len(at)))
        at, which = at[position % 2 == 0], which[position % 2 == 0]
        if len(at) < min_gain * len(symbols):
            break
        used = np.zeros(len(distinct), dtype=bool)
        used[which] = True
        rules.append(np.stack([distinct[used] >> 32, distinct[used] & 0xFFFFFFFF], axis=1))
        symbols[at] = first_symbol + count + (np.cumsum(used) - 1)[which]
        last[at] |= last[at + 1]
        count += len(rules[-1])
        kept = np.ones(len(symbols), dtype=bool)
        kept[at + 1] = False
        symbols, last = symbols[kept], last[kept]
    closed = np.concatenate([[0], np.flatnonzero(last) + 1])
    filled = np.cumsum(np.diff(ends, prepend=0) > 0)  # documents without ids end where the one before does
    return symbols, closed[filled], np.concatenate(rules)


def expansion_lengths(rules: np.ndarray, first_symbol: int) -> np.ndarray:
    """How many ids each rule stands for."""
    lengths = np.ones(len(rules), dtype="i8")
    for i, pair in enumerate(rules.tolist()):
        lengths[i] = sum(lengths[part - first_symbol] if part >= first_symbol else 1 for part in pair)
    return lengths


def expand(symbols: np.ndarray, rules: np.ndarray, first_symbol: int) -> bytes:
    """The ids that ``symbols`` stand for, as little-endian 32-bit integers."""
    used, codes = np.unique(np.concatenate([symbols, rules.ravel()]), return_inverse=True)
    known = {symbol: symbol.to_bytes(4, "little") for symbol in used.tolist() if symbol < first_symbol}
    for i, (left, right) in enumerate(rules.tolist()):
        known[first_symbol + i] = known[left] + known[right]
    blobs = [known[symbol] for symbol in used.tolist()]
    return lay_out(blobs, codes[:len(symbols)], np.array([0, len(symbols)]))[0].as_py()


def expand_range(symbols: np.ndarray, rules: np.ndarray, lengths: np.ndarray, first_symbol: int,
                 start: int, stop: int) -> list[int]:
    """The ids from place ``start`` up to ``stop`` among those ``symbols`` stand for.

    ``lengths`` are the rules' expansion lengths.  They tell which symbols lie outside the range; these stay as they are."""
    symbols = symbols.astype("i8")
    sizes = np.ones(len(symbols), dtype="i8")
    sizes[symbols >= first_symbol] = lengths[symbols[symbols >= first_symbol] - first_symbol]
    ends = np.cumsum(sizes)
    begin = int(np.searchsorted(ends, start, "right"))
    place = int(ends[begin - 1]) if begin else 0
    open_symbols = symbols[begin:int(np.searchsorted(ends, stop)) + 1][::-1].tolist()
    ids = []
    while open_symbols and place < stop:
        symbol = open_symbols.pop()
        size = int(lengths[symbol - first_symbol]) if symbol >= first_symbol else 1
        if place + size <= start:
            place += size
        elif symbol < first_symbol:
            ids.append(symbol)
            place += 1
        else:
            open_symbols += rules[symbol - first_symbol][::-1].tolist()
    return ids


class Encoder:
    """Encodes parts of texts with one byte-level tokenizer; remembers what it has met.

    Splitting a part takes the tokenizer longer than finding the tokens.  So a word's
    letters, which are never split, are encoded apart from what follows them."""

    def __init__(self, tokenizer: str) -> None:
        os.environ["TOKENIZERS_PARALLELISM"] = "false"  # Spark runs the tasks in parallel
        self.general, self.unsplit = Tokenizer.from_str(tokenizer), Tokenizer.from_str(tokenizer)
        self.general.encode_special_tokens = self.unsplit.encode_special_tokens = True
        self.unsplit.pre_tokenizer = CharDelimiterSplit(" ")
        splitter = self.general.pre_tokenizer
        self.by_words = (self.general.normalizer is None and getattr(splitter, "use_regex", False)
                         and not splitter.add_prefix_space)
        tokens = sorted(self.general.get_vocab().items(), key=lambda entry: entry[1])
        self.opening = np.array([token[:1] == _BYTES[32] for token, _ in tokens])
        self.known = {"": b""}

    def encode(self, parts: list[str]) -> list[bytes]:
        """The ids of each part, as little-endian 32-bit integers."""
        if len(self.known) > 500_000:
            self.known = {"": b""}
        known = self.known
        letters, rests = [""] * len(parts), parts
        if self.by_words:
            joined = _END.join([*parts, ""])
            letters, rests = _FIRST.findall(joined), _REST.findall(joined)
        rest = list(set(rests).difference(known))
        known.update((part, np.array(one.ids, "<u4").tobytes())
                     for part, one in zip(rest, self.general.encode_batch_fast(rest, add_special_tokens=False)))
        words = list(set(letters).difference(known))
        for start in range(0, len(words), 1000):
            some = words[start:start + 1000]
            visible = charmap_decode("".join(some).encode(), "strict", _BYTES)[0].replace(_BYTES[32], " " + _BYTES[32])
            ids = np.array(self.unsplit.encode(visible, add_special_tokens=False).ids, "<u4")
            starts = np.flatnonzero(self.opening[ids]) * 4  # only a word's first token has a space
            data = ids.tobytes()
            known.update((word, data[begin:end]) for word, begin, end in
                         zip(some, starts.tolist(), [*starts[1:].tolist(), len(data)]))
        return list(map(add, map(known.get, letters), map(known.get, rests)))


@lru_cache(maxsize=1)
def _encoder(tokenizer: str) -> Encoder:
    """A Python worker keeps it for its next task."""
    return Encoder(tokenizer)


def write_tokens(docs: DataFrame, tokenizer: str, path: str, end_id: int) -> None:
    """Encode ``docs(doc_id, text)`` and write the ids to ``path`` in ascending order of ``doc_id``.

    ``tokenizer`` is the JSON text of a byte-level tokenizer; special tokens in a
    text are ordinary text.  ``end_id`` closes each document.  Null texts count as
    empty and hold only that id.  Repeated rows are written each; rows without id
    come first.  An empty table gives files without rows."""
    state = {"blocks": 0}  # anew in each task

    def block(rows) -> dict:
        encoder = _encoder(tokenizer)
        parts, codes, starts = cut(rows.column("text").fill_null(""))
        texts = lay_out(encoder.encode(parts), codes, starts)
        ends = np.frombuffer(texts.buffers()[1], "i4").astype("i8")[1:] // 4
        ids = np.insert(np.frombuffer(texts.buffers()[2], "<u4", count=ends[-1]), ends, end_id)
        ends = ends + np.arange(1, len(ends) + 1)
        first_symbol = max(encoder.general.get_vocab_size(), end_id + 1)
        symbols, symbol_ends, rules = compress(ids, ends, first_symbol)
        state["blocks"] += 1
        narrow = "<u2" if first_symbol + len(rules) <= 1 << 16 else "<u4"
        return {"shard": [TaskContext.get().partitionId()], "block": [state["blocks"]], "n_tokens": [len(ids)],
                "doc_ids": [rows.column("doc_id").to_pylist()], "symbol_ends": [symbol_ends], "token_ends": [ends],
                "rules": [np.insert(rules.ravel(), 0, first_symbol).astype("<u4").tobytes()],
                "rule_lengths": [expansion_lengths(rules, first_symbol).astype("<u4").tobytes()],
                "symbols": [symbols.astype(narrow).tobytes()]}

    ordered = docs.select("doc_id", "text").repartitionByRange("doc_id").sortWithinPartitions("doc_id")
    map_rows(ordered, block, _SCHEMA, rows=_BLOCK).write.parquet(path)


def read_tokens(spark: SparkSession, path: str) -> DataFrame:
    """``doc_id, start, n_tokens, ids_crc32, ids`` of every document in the files at ``path``.

    ``start`` counts the ids of all documents before it."""
    blocks = spark.read.parquet(path)
    # sums over shards, then within each: no task sees all blocks
    shards = blocks.groupBy("shard").agg(F.sum("n_tokens").alias("sum"))
    before = shards.select("shard", (F.sum("sum").over(W.orderBy("shard")) - F.col("sum")).alias("before"))
    inside = F.sum("n_tokens").over(W.partitionBy("shard").orderBy("block")) - F.col("n_tokens")
    starts = (blocks.select("shard", "block", inside.alias("inside")).join(before, "shard")
              .select("shard", "block", (F.col("before") + F.col("inside")).alias("start")))

    def documents(rows) -> dict:
        row = rows.to_pylist()[0]
        first_symbol, *_ = header = np.frombuffer(row["rules"], "<u4").astype("i8")
        count = row["symbol_ends"][-1]
        symbols = np.frombuffer(row["symbols"], "<u2" if len(row["symbols"]) == 2 * count else "<u4").astype("i8")
        ids = expand(symbols, header[1:].reshape(-1, 2), int(first_symbol))
        ends = np.array(row["token_ends"])
        starts = ends - np.diff(ends, prepend=0)
        texts = [ids[4 * start:4 * end] for start, end in zip(starts.tolist(), ends.tolist())]
        return {"doc_id": row["doc_ids"], "start": row["start"] + starts, "n_tokens": ends - starts,
                "ids_crc32": [crc32(text) for text in texts], "ids": pa.array(texts, pa.binary())}

    return map_rows(blocks.join(starts, ["shard", "block"]), documents,
                    "doc_id long, start long, n_tokens long, ids_crc32 long, ids binary", rows=1)


def read_ranges(spark: SparkSession, path: str, wanted: DataFrame) -> DataFrame:
    """``doc_id, first, ids`` for every row of ``wanted(doc_id, first, stop)``: a document's ids from ``first`` up to ``stop``.

    Places count from 0 in each document; a null ``first`` is its beginning, a null
    ``stop`` its end.  Only blocks with such documents are read, and of those only
    the symbols that the ranges need are expanded.  A document that was written
    repeatedly is read as often, one that is missing gives no row."""
    blocks = spark.read.parquet(path)
    asked = wanted.select(F.col("doc_id").alias("id"), F.greatest(F.lit(0), "first").cast("long").alias("first"),
                          F.col("stop").cast("long").alias("stop"))
    found = (blocks.select("shard", "block", F.posexplode("doc_ids").alias("document", "doc_id"))
             .join(asked, F.col("doc_id").eqNullSafe(F.col("id")))
             .groupBy("shard", "block").agg(F.collect_list(F.struct("document", "first", "stop")).alias("ranges")))

    def ranges(rows) -> dict:
        row = rows.to_pylist()[0]
        header, lengths = np.frombuffer(row["rules"], "<u4"), np.frombuffer(row["rule_lengths"], "<u4")
        ends, token_ends = [0, *row["symbol_ends"]], [0, *row["token_ends"]]
        symbols = np.frombuffer(row["symbols"], "<u2" if len(row["symbols"]) == 2 * ends[-1] else "<u4")
        out: dict[str, list] = {"doc_id": [], "first": [], "ids": []}
        for one in row["ranges"]:
            i = one["document"]
            size = token_ends[i + 1] - token_ends[i]
            stop = size if one["stop"] is None else min(one["stop"], size)
            ids = expand_range(symbols[ends[i]:ends[i + 1]], header[1:].reshape(-1, 2), lengths, int(header[0]),
                               one["first"], stop)
            out["doc_id"].append(row["doc_ids"][i])
            out["first"].append(one["first"])
            out["ids"].append(np.array(ids, "<u4").tobytes())
        return out

    return map_rows(blocks.join(found, ["shard", "block"]), ranges, "doc_id long, first long, ids binary", rows=1)
