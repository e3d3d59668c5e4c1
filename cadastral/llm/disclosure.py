"""Personal data, and the words that give it away.

Removing an e-mail address or a phone number hides a person only if no other
words point to the same person.  How far words do is measured on the corpus.
With P(e) and P(e|t) the shares of documents that name the entity e, among all
and among those with the term t, e carries -log2 P(e) bits and t reveals
log2(P(e|t) / P(e)) of them.  A term that reveals more than an agreed part is
marked wherever it occurs, and removed along with the entity.

Copies and near copies of a document repeat its words without confirming them, so
they count as one witness.  An entity that most documents name is no secret.
"""

from __future__ import annotations

import re
import string

import numpy as np
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cadastral.llm.frames import map_rows, stored
from cadastral.llm.line_quality import distinct_documents, word_sketch
from cadastral.llm.spans import Span, digest, masked

KINDS = ("email", "ip", "card", "phone", "term")

_HOST = re.compile(r"[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
_IP = re.compile(r"(?<![0-9])[0-9]++(?:\.[0-9]+){3}")
_CARD = re.compile(r"[0-9](?:[ -]?[0-9]){11,}")
_PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")
_WORD = re.compile(r"\S+")
_EDGES = string.punctuation + "“”„«»¿¡…"
_LOCAL = frozenset(string.ascii_letters + string.digits + "._%+-")

_FILTER_BITS = 1 << 23  # size of the candidate filter sent to every task: 1 MB for any corpus

_FINDINGS = ("doc_id long, text_hash long, n_email long, n_ip long, n_card long, n_phone long, base_sha256 string, "
             "kinds array<long>, starts array<long>, ends array<long>, entities array<long>, terms array<long>, "
             "sketch array<long>")


def _emails(text: str) -> list[Span]:
    """Addresses, found from each ``@``, so that long runs of letters cost nothing."""
    spans, end, at = [], 0, text.find("@")
    while at >= 0:
        start = at
        while start > end and text[start - 1] in _LOCAL:
            start -= 1
        host = _HOST.match(text, at + 1) if start < at else None
        if host:
            end = host.end()
            spans.append(("email", start, end))
        at = text.find("@", host.end() if host else at + 1)
    return spans


def _luhn(digits: str) -> bool:
    total = sum(int(d) for d in digits[-1::-2])
    return (total + sum(sum(divmod(2 * int(d), 10)) for d in digits[-2::-2])) % 10 == 0


def _digits(text: str) -> str:
    return "".join(char for char in text if "0" <= char <= "9")


def personal_data(text: str) -> list[Span]:
    """E-mail addresses, IP addresses, card numbers and phone numbers of a whole text."""
    spans = _emails(text)
    for match in _IP.finditer(text):
        if all(len(part.lstrip("0")) <= 3 and int(part.lstrip("0") or 0) <= 255 for part in match[0].split(".")):
            spans.append(("ip", match.start(), match.end()))
    for match in _CARD.finditer(text):
        digits = _digits(match[0])
        if len(digits) <= 19 and _luhn(digits):
            spans.append(("card", match.start(), match.end()))
    if "+" in text:
        spans += [("phone", match.start(), match.end()) for match in _PHONE.finditer(text)
                  if 9 <= len(_digits(match[0])) <= 15]
    return spans


def _key(value: str) -> int:
    return xxhash.xxh64_intdigest(value.encode(), 42) - (1 << 63)


def _without(text: str, spans: list[Span]) -> str:
    """The text with spaces in place of the spans, so that all other words keep their places."""
    parts, end = [], 0
    for _, start, stop in sorted(spans, key=lambda span: span[1]):
        parts += [text[end:start], " " * (stop - max(start, end))]
        end = max(end, stop)
    return "".join(parts) + text[end:]


def text_findings(text: str) -> dict:
    """Personal data of a text and, if it has any, the text's different words."""
    spans = personal_data(text)
    words = set(_without(text, spans).lower().split()) if spans else set()
    return {"base_sha256": digest(spans, KINDS),
            **{f"n_{kind}": sum(span[0] == kind for span in spans) for kind in KINDS[:4]},
            "kinds": [KINDS.index(span[0]) for span in spans], "starts": [span[1] for span in spans],
            "ends": [span[2] for span in spans],
            "entities": list({_key(text[start:end].lower()) for _, start, end in spans}),
            "terms": [_key(word) for word in {word.strip(_EDGES) for word in words} if word],
            "sketch": word_sketch({word.encode() for word in words})}


def _bit_filter(terms: DataFrame) -> bytes:
    """A filter of fixed size that all of ``terms(term)`` pass, and others by chance."""
    bit = F.pmod("term", F.lit(_FILTER_BITS))
    cells = (terms.groupBy(F.floor(bit / 32).cast("int").alias("cell"))
             .agg(F.bit_or(F.expr("shiftleft(1L, int(pmod(term, 32)))")).alias("bits"))
             .toPandas())  # at most one row for each 32 bits of the filter
    bits = np.zeros(_FILTER_BITS // 32, dtype="<u4")
    bits[cells["cell"].to_numpy(dtype=int)] = cells["bits"].to_numpy(dtype="u8").astype("u4")
    return bits.tobytes()


def _passing(words: list[str], packed: bytes) -> tuple[np.ndarray, np.ndarray]:
    """The words' keys, and which of them pass the filter."""
    keys = np.fromiter(map(_key, words), dtype="i8", count=len(words))
    place = keys % _FILTER_BITS
    return keys, np.frombuffer(packed, "<u4")[place // 32] >> (place % 32).astype("u4") & 1 == 1


def _document_counts(docs: DataFrame, terms: DataFrame) -> DataFrame:
    """In how many of all documents each of ``terms(term)`` occurs, as ``(term, documents)``.

    Tasks count what passes the terms' filter; the join drops what passed by chance."""
    packed = _bit_filter(terms)

    def batch(rows) -> dict:
        words: dict[str, int] = {}
        for text in rows.column("text").to_pylist():
            for word in {word.strip(_EDGES) for word in set((text or "").lower().split())}:
                words[word] = words.get(word, 0) + 1
        keys, passed = _passing(list(words), packed)
        return {"term": keys[passed], "documents": np.fromiter(words.values(), "i8", count=len(words))[passed]}

    counted = map_rows(docs.select("text"), batch, "term long, documents long", rows=2048)
    return counted.groupBy("term").agg(F.sum("documents").alias("documents")).join(terms, "term")


def _places(docs: DataFrame, terms: DataFrame) -> DataFrame:
    """Where each of ``terms(term)`` stands, outside personal data: ``doc_id, text_hash, start, end``."""
    packed = _bit_filter(terms)

    def batch(rows) -> dict:
        texts = [text or "" for text in rows.column("text").to_pylist()]
        own = [set(text.lower().split()) for text in texts]
        words = list(set().union(*own))
        keys, passed = _passing([word.strip(_EDGES) for word in words], packed)
        wanted = {words[i] for i in np.flatnonzero(passed)}
        plain = {words[i].strip(_EDGES): keys[i] for i in np.flatnonzero(passed)}
        found = []
        for i, text in enumerate(texts):
            if not wanted.isdisjoint(own[i]):
                for match in _WORD.finditer(_without(text, personal_data(text))):
                    word = match[0].strip(_EDGES)
                    if word and word.lower() in plain:
                        start = match.start() + match[0].index(word)
                        found.append((i, plain[word.lower()], start, start + len(word)))
        row, term, start, end = zip(*found) if found else ((), (), (), ())
        return {"doc_id": rows.column("doc_id").take(row) if row else [],
                "text_hash": rows.column("text_hash").take(row) if row else [], "term": term, "start": start, "end": end}

    return (map_rows(docs, batch, "doc_id long, text_hash long, term long, start long, end long")
            .join(terms, "term").drop("term"))


def telling_terms(docs: DataFrame, found: DataFrame, threshold: float, min_witnesses: int, min_certainty: float,
                  min_bits: float) -> DataFrame:
    """``term``: hashes of the words that reveal an entity, as :func:`disclosure_scan` defines it."""
    naming = found.where(F.size("entities") > 0)
    witnesses = stored(distinct_documents(naming.withColumn("host", F.lit(""))).select("row", "document"), "witnesses")
    total = found.count()
    # by witness first, so that an entity which many documents share is counted by many tasks
    entities = (naming.select("row", F.explode("entities").alias("entity")).join(witnesses, "row"))
    known = (entities.groupBy("entity", "document").agg(F.count("*").alias("rows"))
             .groupBy("entity").agg(F.sum("rows").alias("with_entity"), F.count("*").alias("witnesses"))
             .withColumn("information", -F.log2(F.col("with_entity") / F.lit(total)))
             .where((F.col("witnesses") >= min_witnesses) & (F.col("information") >= min_bits)))
    named = stored(entities.join(known.select("entity", "information"), "entity"), "named")
    terms = naming.join(named.select("row").distinct(), "row").select("row", F.explode("terms").alias("term"))
    often = stored(terms.groupBy("term").agg(F.count("*").alias("near")).where(F.col("near") >= min_witnesses), "near-terms")
    # a word that mostly stands in documents without any such entity reveals none
    counts = stored(_document_counts(docs, often).withColumn("documents", F.greatest("documents", "near"))
                    .where(F.col("near") >= min_certainty * F.col("documents")).select("term", "documents"), "term-counts")
    together = (terms.join(counts, "term").join(named, "row")
                .groupBy("entity", "term", "document", "information", "documents").agg(F.count("*").alias("rows"))
                .groupBy("entity", "term", "information", "documents")
                .agg(F.sum("rows").alias("both"), F.count("*").alias("witnesses")))
    certainty = F.col("both") / F.col("documents")
    return (together.where((F.col("witnesses") >= min_witnesses) & (certainty >= min_certainty)
                           & (F.log2(certainty) + F.col("information") >= threshold * F.col("information")))
            .select("term").distinct())


def disclosure_scan(docs: DataFrame, threshold: float = 0.8, min_witnesses: int = 3, min_certainty: float = 0.5,
                    min_bits: float = 1.0) -> DataFrame:
    """Personal data in every row of ``docs(doc_id, text)``, and terms that reveal it.

    Returns ``doc_id``, the number of items per kind, ``base_sha256`` (a digest
    of them), ``spans``: items and revealing terms as ``kind:start:end`` in
    code points, and ``text_hash`` (xxhash64 of the text, 42 for null), which
    tells apart rows that share a ``doc_id``.

    Terms are all words, levelled in case and without outer punctuation.  One is
    marked wherever it occurs if it reveals at least the part ``threshold`` of
    some entity's information, and at least the share ``min_certainty`` of the
    documents with the term name the entity, ``min_witnesses`` of them
    different.  Entities with under ``min_bits`` of information (1: named in over
    half of all documents) reveal nobody.

    Null texts count as empty and have no finds.  Null ids are kept.  Repeated
    rows get one row each.  Other columns are ignored.  An empty table gives an
    empty result."""
    texts = docs.select("doc_id", "text", F.xxhash64("text").alias("text_hash"))

    def batch(rows) -> dict:
        found = [text_findings(text or "") for text in rows.column("text").to_pylist()]
        return {name: [one[name] for one in found] for name in (found[0] if found else {})} | {
            name: rows.column(name) for name in ("doc_id", "text_hash")}

    found = stored(map_rows(texts, batch, _FINDINGS).withColumn("row", F.monotonically_increasing_id()), "findings")
    terms = stored(telling_terms(texts, found, threshold, min_witnesses, min_certainty, min_bits), "telling-terms")
    marked = (_places(texts, terms).groupBy(F.col("doc_id").alias("id"), F.col("text_hash").alias("hash"))
              .agg(F.collect_set(F.struct("start", F.lit(4).cast("long").alias("kind"), "end")).alias("marked")))
    base = F.transform(F.arrays_zip("starts", "kinds", "ends"), lambda span: F.struct(
        span["starts"].alias("start"), span["kinds"].alias("kind"), span["ends"].alias("end")))
    names = F.array(*map(F.lit, KINDS))
    spans = F.transform(F.array_sort(F.concat(base, F.coalesce("marked", F.array().cast(
        "array<struct<start:bigint,kind:bigint,end:bigint>>")))), lambda span: F.concat_ws(
            ":", names[span["kind"].cast("int")], span["start"], span["end"]))
    return (found.join(marked, F.col("doc_id").eqNullSafe(F.col("id")) & (F.col("text_hash") == F.col("hash")), "left")
            .select("doc_id", "n_email", "n_ip", "n_card", "n_phone", "base_sha256",
                    F.array_join(spans, ",").alias("spans"), "text_hash"))


def without_personal_data(docs: DataFrame, findings: DataFrame) -> DataFrame:
    """All documents, each of their ``findings`` (of :func:`disclosure_scan`) replaced by its kind in brackets.

    Same columns as ``docs``.  Null texts stay null.  ``n_chars``, where there is one, follows the new text."""
    @F.pandas_udf("string")
    def mask(texts, spans):
        return texts.combine(spans, lambda text, marks: masked(text, [
            (kind, int(start), int(end)) for kind, start, end in (mark.split(":") for mark in marks.split(","))]))

    found = (findings.where("spans <> ''").select(F.col("doc_id").alias("id"), F.col("text_hash").alias("hash"), "spans")
             .dropDuplicates(["id", "hash"]))
    keyed = docs.select(F.struct("*").alias("doc"), "doc_id", F.xxhash64("text").alias("text_hash"))
    both = keyed.join(found, F.col("doc_id").eqNullSafe(F.col("id")) & (F.col("text_hash") == F.col("hash")), "left")
    text = F.when(F.col("spans").isNull(), F.col("doc.text")).otherwise(
        mask(F.coalesce("doc.text", F.lit("")), F.coalesce("spans", F.lit("email:0:0"))))
    fresh = {"text": F.col("new_text"), "n_chars": F.length("new_text").cast("long")}
    return both.withColumn("new_text", text).select(*[
        fresh.get(name, F.col(f"doc.`{name}`")).alias(name) for name in docs.columns])
