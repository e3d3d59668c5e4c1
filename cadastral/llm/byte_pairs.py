"""Byte-level BPE: text to token ids and back, by recursive SQL over the words of a partition.

A text falls into words that are encoded independently, and most of a
partition's words repeat.  So each distinct word is encoded once: DuckDB holds
its bytes as rows (word, position, token), joins neighbours with the table of
merges, and contracts every word's leftmost pair of lowest rank, again and
again, until no pair is left.  An ordered aggregation turns ids into bytes.
"""

from __future__ import annotations

import base64
import heapq
import os

import duckdb
import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame

from cadastral.llm.frames import map_rows
from cadastral.llm.parts import SPACE, cut, lay_out

_WORDS = (r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+"
          rf"| ?[^{SPACE}\p{{L}}\p{{N}}]+|[{SPACE}]+(?![^{SPACE}])|[{SPACE}]+")
_WORDS_PER_QUERY = 20_000  # each leaves some 50 rows of intermediate states
_LONG = 256  # bytes; longer words would take a round per merge, so they use a queue

ENCODE_SQL = """
WITH RECURSIVE states AS (
    SELECT word, pos, id, true AS open FROM symbols
    UNION ALL
    (WITH pairs AS (
         SELECT word, pos, id,
                CASE WHEN lead(word) OVER row_order = word THEN lead(id) OVER row_order END AS right_id,
                lead(pos) OVER row_order AS right_pos
         FROM states WHERE open WINDOW row_order AS (ORDER BY word, pos)),
     best AS (
         SELECT word, min((m.id::BIGINT << 32) + (pos::BIGINT << 16) + right_pos) AS best
         FROM pairs p JOIN merges m ON m.left_id = p.id AND m.right_id = p.right_id GROUP BY word)
     SELECT s.word, s.pos, CASE WHEN s.pos = ((best >> 16) & 65535) THEN (best >> 32)::INTEGER ELSE s.id END,
            best IS NOT NULL
     FROM states s LEFT JOIN best b USING (word)
     WHERE s.open AND (best IS NULL OR s.pos <> (best & 65535))))
SELECT word, list(id ORDER BY pos) AS ids, list(bytes ORDER BY pos) AS decoded
FROM states JOIN tokens USING (id) WHERE NOT open GROUP BY word ORDER BY word
"""


def read_ranks(path: str) -> dict[bytes, int]:
    """Tokens and their ids from a file of base64 tokens and ranks."""
    with open(path, "rb") as lines:
        return {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}


class Encoder:
    """Encodes texts with one vocabulary; remembers the words it has met."""

    def __init__(self, ranks: dict[bytes, int]):
        self.ranks = ranks
        self.bytes_of = {rank: token for token, rank in ranks.items()}
        self.words = regex.compile(_WORDS)
        self.known: dict[str, tuple[bytes, bytes]] = {}
        merges = [(ranks[token[:i]], ranks[token[i:]], rank) for token, rank in ranks.items()
                  for i in range(1, len(token)) if token[:i] in ranks and token[i:] in ranks]
        self.database = duckdb.connect(config={"threads": 1, "memory_limit": "250MB"})
        self._load("merges", dict(zip(("left_id", "right_id", "id"), np.array(merges, "i4").reshape(-1, 3).T)))
        self._load("tokens", {"id": np.array(list(ranks.values()), "i4"), "bytes": pa.array(list(ranks), pa.binary())})
        self.byte_ids = np.array([ranks[bytes([value])] for value in range(256)], "i4")

    def _load(self, name: str, columns: dict) -> None:
        self.database.register("loaded", pa.table(columns))
        self.database.execute(f"CREATE OR REPLACE TABLE {name} AS SELECT * FROM loaded")
        self.database.unregister("loaded")

    def _contract(self, words: list[bytes]) -> list[tuple[bytes, bytes]]:
        """Ids of each word, and the bytes they stand for, by the recursive query."""
        lengths = np.array([len(word) for word in words])
        starts = np.cumsum(lengths) - lengths
        self._load("symbols", {"word": np.repeat(np.arange(len(words), dtype="i4"), lengths),
                               "pos": (np.arange(lengths.sum()) - np.repeat(starts, lengths)).astype("i4"),
                               "id": self.byte_ids[np.frombuffer(b"".join(words), np.uint8)]})
        found = self.database.sql(ENCODE_SQL).to_arrow_table().combine_chunks()
        ids, decoded = found["ids"].chunk(0), found["decoded"].chunk(0)
        ends = ids.offsets.to_numpy()
        letters = decoded.values.cast(pa.large_binary())
        places = np.frombuffer(letters.buffers()[1], "i8")[decoded.offsets.to_numpy() + letters.offset]
        id_bytes, letter_bytes = ids.values.to_numpy().astype("<u4").tobytes(), letters.buffers()[2].to_pybytes()
        return [(id_bytes[4 * i:4 * j], letter_bytes[k:n]) for i, j, k, n in
                zip(ends.tolist(), ends[1:].tolist(), places.tolist(), places[1:].tolist())]

    def _contract_long(self, word: bytes) -> tuple[bytes, bytes]:
        """The same contraction for one very long word, the next pair taken from a queue."""
        parts = [word[i:i + 1] for i in range(len(word))]
        after, before = list(range(1, len(word) + 1)), list(range(-1, len(word) - 1))

        def pair(i: int):
            joined = parts[i] + parts[after[i]] if i >= 0 and after[i] < len(parts) else b""
            return [(self.ranks[joined], i, joined)] if joined in self.ranks else []

        queue = [found for i in range(len(parts)) for found in pair(i)]
        heapq.heapify(queue)
        while queue:
            _, i, joined = heapq.heappop(queue)
            right = after[i]
            if not parts[i] or right >= len(parts) or parts[i] + parts[right] != joined:
                continue  # one of the two has changed since
            parts[i], parts[right] = joined, b""
            after[i] = after[right]
            if after[i] < len(parts):
                before[after[i]] = i
            for found in pair(before[i]) + pair(i):
                heapq.heappush(queue, found)
        return self._listed([self.ranks[part] for part in parts if part])

    def _listed(self, ids: list[int]) -> tuple[bytes, bytes]:
        return np.array(ids, "<u4").tobytes(), b"".join(self.bytes_of[token] for token in ids)

    def learn(self, words: set[str]) -> None:
        """Encode the words that are new."""
        if len(self.known) > 300_000:
            self.known.clear()  # bounds the memory; they are encoded again when they come back
        short = []
        for word in words:
            if word in self.known:
                continue
            data = word.encode()
            if data in self.ranks:  # a whole word that is a token is never split
                self.known[word] = self._listed([self.ranks[data]])
            elif len(data) > _LONG:
                self.known[word] = self._contract_long(data)
            else:
                short.append(word)
        for start in range(0, len(short), _WORDS_PER_QUERY):
            part = short[start:start + _WORDS_PER_QUERY]
            self.known.update(zip(part, self._contract([word.encode() for word in part])))

    def encode(self, texts: pa.StringArray) -> tuple[pa.BinaryArray, pa.BinaryArray]:
        """For each text its ids as little-endian 32-bit integers, and those ids decoded."""
        parts, codes, starts = cut(texts)
        words = [self.words.findall(part) for part in parts]
        self.learn({word for part in words for word in part})
        return tuple(lay_out([b"".join([self.known[word][which] for word in part]) for part in words], codes, starts)
                     for which in (0, 1))


def byte_pairs(docs: DataFrame, ranks: dict[bytes, int]) -> DataFrame:
    """Token ids of every row of ``docs(doc_id, text)``, and the text decoded from them.

    Returns ``doc_id``, ``ids`` (little-endian unsigned 32-bit integers) and
    ``decoded`` (the bytes the ids stand for).  ``ranks`` is a vocabulary as
    ``read_ranks`` gives it: every single byte, and merged tokens by rank.
    Special tokens are ordinary text.

    Null and empty texts have no ids.  Repeated rows get one row each.  Other
    columns are ignored.  An empty table gives an empty result."""
    encoders: list[Encoder] = []  # one in each task

    def batch(rows) -> dict:
        if not encoders:
            encoders.append(Encoder(ranks))
        ids, decoded = encoders[0].encode(rows.column("text").fill_null(""))
        return {"doc_id": rows.column("doc_id"), "ids": ids, "decoded": decoded}

    return map_rows(docs.select("doc_id", "text"), batch, "doc_id long, ids binary, decoded binary", rows=2048)


def vocabulary_path(name: str) -> str:
    """A file of the vocabulary folder that the environment variable TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)
