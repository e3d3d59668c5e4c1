"""Removing passages that an earlier document already has, byte by byte.

Every string of ``length`` bytes that also stands in a document with a smaller id
is found through a logarithmic family of sparse suffix arrays.  A batch of
suffixes is sorted, scanned against the sorted levels that exist, and what is
new becomes a level of its own; levels of equal size merge.  The order is that
of fingerprints, since only equal beginnings count.

Most suffixes never enter the arrays one by one.  Neighbouring windows of a text
share an anchor (see ``windows``), and a run of them is one suffix, with one
fingerprint for all its bytes.  Only where runs with one anchor differ, as at
the edges of a repeated passage, are they compared window by window.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from math import ceil

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cadastral.llm.frames import map_rows, stored
from cadastral.llm.windows import Windows

_GRAIN = 20  # bytes of an anchor
_ROWS = 1024  # documents read at a time
_BYTES = 2 << 20  # and bytes, of which each takes some 80 in memory
_SHARE = 32 << 20  # bytes of text whose suffixes one task indexes
_LAST = (1 << 63) - 1  # stands for a missing id

Marks = tuple[np.ndarray, np.ndarray]  # documents, fingerprints


class SuffixLevels:
    """Sorted arrays of suffixes, each with the smallest document that has it."""

    def __init__(self):
        self.levels: list[tuple[np.ndarray, np.ndarray, np.ndarray]] = []

    def add(self, prints: np.ndarray, anchors: np.ndarray, docs: np.ndarray) -> Marks:
        """Index a batch.  Returns the suffixes, new or old, that turn out to have an earlier document."""
        order = np.lexsort((docs, prints))
        batch = prints[order], anchors[order], docs[order]
        first = np.ones(len(order), dtype=bool)
        first[1:] = batch[0][1:] != batch[0][:-1]
        owner = batch[2][np.flatnonzero(first)][np.cumsum(first) - 1]
        late = batch[2] > owner
        found = [(batch[2][late], batch[0][late])]
        batch = tuple(part[first] for part in batch)
        for known, anchor, doc in self.levels:
            place = np.minimum(np.searchsorted(known, batch[0]), len(known) - 1)
            same = (known[place] == batch[0]) & (anchor[place] == batch[1])
            at, other = place[same], batch[2][same]
            found.append((np.maximum(doc[at], other)[doc[at] != other], known[at][doc[at] != other]))
            doc[at] = np.minimum(doc[at], other)
            batch = tuple(part[~same] for part in batch)
        if len(batch[0]):
            self.levels.append(batch)
        while len(self.levels) > 1 and len(self.levels[-2][0]) < 2 * len(self.levels[-1][0]):
            self._merge()
        return tuple(map(np.concatenate, zip(*found)))

    def _merge(self) -> None:
        both = tuple(map(np.concatenate, zip(self.levels.pop(), self.levels.pop())))
        order = np.argsort(both[0], kind="stable")
        self.levels.append(tuple(part[order] for part in both))

    def contested(self) -> Marks:
        """The suffixes whose anchor other suffixes have too."""
        while len(self.levels) > 1:
            self._merge()
        if not self.levels:
            return np.zeros(0, "i8"), np.zeros(0, "u8")
        prints, anchors, docs = self.levels[0]
        _, which, times = np.unique(anchors, return_inverse=True, return_counts=True)
        return docs[times[which] > 1], prints[times[which] > 1]


def _planes(values: np.ndarray) -> bytes:
    """Integers with their highest bytes together, which compresses well in a shuffle."""
    return values.view(np.uint8).reshape(-1, 8).T.tobytes()


def _from_planes(data: bytes, kind: str) -> np.ndarray:
    return np.ascontiguousarray(np.frombuffer(data, np.uint8).reshape(8, -1).T).view(kind).ravel()


def _by_document(marks: Marks) -> dict[int, bytes]:
    order = np.argsort(marks[0], kind="stable")
    docs, prints = marks[0][order], marks[1][order]
    cuts = np.flatnonzero(np.diff(docs, prepend=-1 - _LAST)) if len(docs) else np.zeros(0, "i8")
    return {int(docs[start]): prints[start:end].tobytes() for start, end in zip(cuts, [*cuts[1:], len(docs)])}


def _index(batches: DataFrame, unpack: Callable, tasks: int, rows: int, contested: bool = False) -> DataFrame:
    """``(key, late, open)``: by document, suffixes that an earlier one has, and contested ones.

    Each partition of ``batches`` gets all suffixes with the anchors it is
    responsible for, ``rows`` batches at a time, and keeps one family of levels.
    Its finds travel packed to the partitions that put them together by document."""
    def run(sent: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        family = SuffixLevels()

        def out(marks: Marks, kind: str) -> pa.RecordBatch:
            split = list(_split(marks[0] % tasks))
            return pa.RecordBatch.from_pydict({
                "part": pa.array([part for part, _ in split], pa.int64()), "kind": pa.array([kind] * len(split), pa.string()),
                "keys": pa.array([_planes(marks[0][at]) for _, at in split], pa.binary()),
                "prints": pa.array([marks[1][at].tobytes() for _, at in split], pa.binary())})

        for batch in sent:
            for start in range(0, batch.num_rows, rows):
                part = batch.slice(start, rows).to_pylist()
                for row in part:
                    if row["late"] is not None:  # found before it came here
                        yield out((_from_planes(row["keys"], "i8"), np.frombuffer(row["late"], "u8")), "late")
                part = [row for row in part if row["late"] is None]
                if part:
                    yield out(family.add(*unpack(part)), "late")
        if contested:
            yield out(family.contested(), "open")

    def gather(sent: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found = {kind: [(np.zeros(0, "i8"), np.zeros(0, "u8"))] for kind in ("late", "open")}
        for batch in sent:
            for row in batch.to_pylist():
                found[row["kind"]].append((_from_planes(row["keys"], "i8"), np.frombuffer(row["prints"], "u8")))
        late, still_open = (_by_document(tuple(map(np.concatenate, zip(*marks)))) for marks in found.values())
        keys = sorted(late.keys() | still_open.keys())
        yield pa.RecordBatch.from_pydict({"key": pa.array(keys, pa.int64()),
                                          "late": pa.array(map(late.get, keys), pa.binary()),
                                          "open": pa.array(map(still_open.get, keys), pa.binary())})

    found = batches.mapInArrow(run, "part long, kind string, keys binary, prints binary")
    return stored(found.repartition(tasks, "part").mapInArrow(gather, "key long, late binary, open binary"), "repeats")


def _split(shards: np.ndarray) -> Iterator[tuple[int, np.ndarray]]:
    order = np.argsort(shards, kind="stable")
    cuts = np.flatnonzero(np.diff(shards[order], prepend=-1))
    for start, end in zip(cuts, [*cuts[1:], len(order)]):
        yield int(shards[order[start]]), order[start:end]


def _texts(rows) -> list[bytes]:
    return [(text or "").encode() for text in rows.column("text").to_pylist()]


def _marks(rows, name: str) -> tuple[np.ndarray, np.ndarray]:
    """The fingerprints in a column of binaries, and the row each belongs to."""
    joined = [data or b"" for data in rows.column(name).to_pylist()]
    return np.frombuffer(b"".join(joined), "u8"), np.repeat(np.arange(len(joined)), [len(part) // 8 for part in joined])


def _among(prints: np.ndarray, rows: np.ndarray, marks: np.ndarray, marked_rows: np.ndarray) -> np.ndarray:
    """Which fingerprints are marked in their own row."""
    step = np.uint64(0x9E3779B97F4A7C15)
    marks = np.sort(marks + marked_rows.astype("u8") * step)
    if not len(marks):
        return np.zeros(len(prints), dtype=bool)
    wanted = prints + rows.astype("u8") * step
    return marks[np.minimum(np.searchsorted(marks, wanted), len(marks) - 1)] == wanted


def remove_repeated_passages(docs: DataFrame, length: int = 50) -> DataFrame:
    """``doc_id, n_bytes, n_removed, n_spans, kept`` for every row of ``docs(doc_id, text)``.

    A byte is removed if a string of ``length`` bytes covers it that also stands
    in a document with a smaller id.  Strings are judged on the whole input, may
    overlap and never cross documents.  ``n_spans`` counts the removed stretches,
    and ``kept`` holds the remaining bytes, which may end inside a character.

    Null texts count as empty.  Rows with the same id don't take from each other.
    Rows without id come last.  Other columns are ignored.  An empty table gives
    an empty result."""
    keyed = docs.select("doc_id", "text", F.coalesce("doc_id", F.lit(_LAST)).alias("key"))
    tasks = ceil((docs.agg(F.sum(F.octet_length("text")).alias("size")).first().size or 1) / _SHARE)
    shards = np.uint64(16 * tasks)
    names = ("shard", "late", "prints", "anchors", "keys")

    def runs(rows) -> dict:
        windows = Windows(_texts(rows), length, _GRAIN)
        keys = rows.column("key").to_numpy()[windows.text[windows.runs]]
        anchors, prints = windows.anchors[windows.runs], windows.run_prints()
        # one entry for each suffix and batch, so a passage in very many documents stays small
        order = np.lexsort((keys, prints))
        new = np.ones(len(order), dtype=bool)
        new[1:] = prints[order[1:]] != prints[order[:-1]]
        late = order[keys[order] > keys[order[np.flatnonzero(new)]][np.cumsum(new) - 1]]
        order = order[new]
        packed = [(shard, None, *(_planes(part[order[at]]) for part in (prints, anchors, keys)))
                  for shard, at in _split((anchors[order] % shards).astype("i8"))]
        if len(late):
            packed.append((packed[0][0], prints[late].tobytes(), None, None, _planes(keys[late])))
        return {name: [row[i] for row in packed] for i, name in enumerate(names)}

    def unpack_runs(rows: list[dict]):
        return [np.concatenate([_from_planes(row[name], kind) for row in rows])
                for name, kind in (("prints", "u8"), ("anchors", "u8"), ("keys", "i8"))]

    sent = map_rows(keyed.select("key", "text"), runs, "shard long, late binary, prints binary, anchors binary, "
                                                       "keys binary", rows=_ROWS, size=_BYTES)
    whole = _index(sent.repartition(tasks, "shard"), unpack_runs, tasks, rows=128, contested=True)

    def contexts(rows) -> dict:
        """The bytes under contested runs."""
        windows = Windows(_texts(rows), length, _GRAIN)
        run_text = windows.text[windows.runs]
        chosen = np.flatnonzero(_among(windows.run_prints(), run_text, *_marks(rows, "open")))
        keys, starts = rows.column("key").to_numpy()[run_text[chosen]], windows.at[windows.runs[chosen]]
        ends, data = starts + windows.run_sizes[chosen] + length - 1, windows.data.tobytes()
        split = list(_split((windows.anchors[windows.runs[chosen]] % shards).astype("i8")))
        return {"shard": [shard for shard, _ in split], "keys": [_planes(keys[at]) for _, at in split],
                "late": [None] * len(split),
                "contexts": [[data[starts[i]:ends[i]] for i in at] for _, at in split]}

    def unpack_contexts(rows: list[dict]):
        windows = Windows([context for row in rows for context in row["contexts"]], length, _GRAIN)
        keys = np.concatenate([_from_planes(row["keys"], "i8") for row in rows])
        return windows.prints(windows.at, length), windows.anchors, keys[windows.text]

    disputed = keyed.select("key", "text").join(whole.where("open IS NOT NULL").select("key", "open"), "key")
    sent = map_rows(disputed, contexts, "shard long, late binary, keys binary, contexts array<binary>",
                    rows=_ROWS, size=_BYTES)
    single = _index(sent.repartition(tasks, "shard"), unpack_contexts, tasks, rows=16)

    def cut(rows) -> dict:
        windows = Windows(_texts(rows), length, _GRAIN)
        run_text, prints = windows.text[windows.runs], windows.run_prints()
        repeated = np.repeat(_among(prints, run_text, *_marks(rows, "late")), windows.run_sizes)
        at = np.flatnonzero(np.repeat(_among(prints, run_text, *_marks(rows, "open")), windows.run_sizes))
        repeated[at] |= _among(windows.prints(windows.at[at], length), windows.text[at], *_marks(rows, "late_windows"))
        size = len(windows.data)
        starts = windows.at[repeated]
        covered = np.cumsum(np.bincount(starts, minlength=size + 1) - np.bincount(starts + length, minlength=size + 1)) > 0
        ends = [*windows.starts[1:].tolist(), size]
        out = {"doc_id": rows.column("doc_id"), "n_bytes": [], "n_removed": [], "n_spans": [], "kept": []}
        for start, end in zip(windows.starts.tolist(), ends):
            gone = covered[start:end]
            out["n_bytes"].append(end - start)
            out["n_removed"].append(int(gone.sum()))
            out["n_spans"].append(int(gone[:1].sum() + (gone[1:] & ~gone[:-1]).sum()))
            out["kept"].append(windows.data[start:end][~gone].tobytes())
        return out

    marked = (keyed.join(whole, "key", "left")
              .join(single.select("key", F.col("late").alias("late_windows")), "key", "left").drop("key"))
    return map_rows(marked, cut, "doc_id long, n_bytes long, n_removed long, n_spans long, kept binary",
                    rows=_ROWS, size=_BYTES)
