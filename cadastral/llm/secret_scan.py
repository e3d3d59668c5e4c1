"""Secret scan: known credential forms, and strings too random to be words.

Random keys have no fixed form, but their characters are spread evenly.  For
every candidate string the scan slides a window over each run of one character
class and keeps the window's Shannon entropy up to date from the counts of the
character that enters and the one that leaves.  Windows at or above the class's
threshold are marked, unless the string is on the allow list or reads like words.
"""

from __future__ import annotations

import re
from math import log2

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cadastral.llm.frames import map_rows
from cadastral.llm.spans import Span, digest, listing, masked

KINDS = ("assign", "access", "hex", "entropy")

_ASSIGN = re.compile(r"""(?:[pP][aA][sS][sS](?:[wW][oO][rR][dD]|[wW][dD])|[sS][eE][cC][rR][eE][tT]|[tT][oO][kK][eE][nN]"""
                     r"""|[aA][pP][iI]_?[kK][eE][yY])["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)""")
_ACCESS = re.compile(r"AKIA[A-Z0-9]+")
_HEX = re.compile(r"[0-9a-f]{16,}")
_CANDIDATE = re.compile(r"[A-Za-z0-9+/_=-]{16,}")

# Character classes with the window length and the bits per character from
# which a window counts as random: 98 of 100 windows of random characters of the
# class reach it.
CLASSES = (("hex", re.compile(r"[0-9A-Fa-f]{16,}"), 16, 2.75),
           ("base32", re.compile(r"[A-Z2-7]{16,}"), 16, 3.15),
           ("lower-case letters and digits", re.compile(r"[a-z0-9]{16,}"), 16, 3.2),
           ("letters", re.compile(r"[A-Za-z]{16,}"), 16, 3.3),
           ("base64", re.compile(r"[A-Za-z0-9+/_-]{16,}"), 16, 3.45))

# Strings that look random but are no secrets: one letter case only (long
# words), identifiers joined from words (also in camel case, with acronyms),
# UUIDs, and digits alone.
_WORDS = r"(?:[A-Z]+|[a-z]*(?:[A-Z]{1,5}[a-z]{2,}|As|At|By|In|Is|Of|On|Or|To)*)[0-9]{0,4}"
ALLOWED = (r"[0-9]+", r"[a-z]+", r"[A-Z]+", rf"{_WORDS}(?:[_/-]+{_WORDS})*=*",
           r"[0-9A-Fa-f]{8}(?:-[0-9A-Fa-f]{4}){3}-[0-9A-Fa-f]{12}")


# The letter pairs that words are mostly made of; two random letters are one of them in a fifth of cases.
WORD_PAIRS = frozenset("""
th he in er an re on at en nd ti es or te of ed is it al ar st to nt ng se ha as ou io le ve co me de hi ri ro ic ne
ea ra ce li ch ll be ma si om ur ca el ta la ns di fo ho pe ec pr no ct us ac ot il tr ly nc et ut ss so rs un lo wa ge
ie wh ee wi em ad ol rt po we na ul ni ts mo ow pa im mi ai sh ir su id os iv ia am fi ci vi pl ig tu ev ld ry mp fe bl
ab gh ty op wo sa ay ex ke fr oo av ag if ap gr od bo sp rd do uc bu ei ov by rm ep cr sc ip pt ub um up qu ck ey ew wn
cl au dr bs gi rk ef lt
""".split())
_LETTERS = re.compile("[A-Za-z]{2,}")
_RUNS = re.compile("[A-Z]*[a-z]+|[A-Z]+")
_UNIT = re.compile("(?<=[0-9])(?:x(?=[0-9])|[GKMT]B)")  # as in 1920x1080 or 16GB


def reads_like_words(string: str) -> bool:
    """Whether a string is made of words and numbers, in whatever way they are joined.

    It is if its letters stand in runs of three and a half or more on average, and at least three in five
    neighbours among them are :data:`WORD_PAIRS`.  A capital after a small letter begins a run.  Strings whose letters all are hexadecimal digits say nothing; of dates and sizes, joined by separators, hardly any
    letters are left."""
    string = _UNIT.sub("", string)
    runs = _RUNS.findall(string)
    letters = [part.lower() for part in _LETTERS.findall(string)]
    if not set("".join(letters)) - set("abcdef"):
        return sum(map(str.isalpha, string)) < 4 and not string.isalnum()
    pairs = [part[i:i + 2] for part in letters for i in range(len(part) - 1)]
    return (2 * sum(map(len, runs)) >= 7 * len(runs)
            and 5 * sum(pair in WORD_PAIRS for pair in pairs) >= 3 * len(pairs))


def _whole_parts(text: str, start: int, end: int) -> str:
    """A range of ``text`` with the letters and digits around it, so that words at its ends are whole."""
    while start and text[start - 1].isalnum():
        start -= 1
    while end < len(text) and text[end].isalnum():
        end += 1
    return text[start:end]


def known_secrets(text: str) -> list[Span]:
    """Credentials of known form: assignments, access keys, long hexadecimal strings."""
    spans = [("assign", m.start(), m.end()) for m in _ASSIGN.finditer(text) if m.end(1) - m.start(1) >= 12]
    if "AKIA" in text:
        spans += [("access", m.start(), m.end()) for m in _ACCESS.finditer(text) if m.end() - m.start() >= 18]
    return spans + [("hex", m.start(), m.end()) for m in _HEX.finditer(text)]


def random_runs(run: str, window: int, threshold: float) -> list[tuple[int, int]]:
    """Merged ranges of ``run`` covered by windows with at least ``threshold`` bits per character."""
    share = [0.0] + [n / window * log2(window / n) for n in range(1, window + 1)]
    counts = dict.fromkeys(run, 0)
    bits, found = 0.0, []
    for i, char in enumerate(run):
        bits += share[counts[char] + 1] - share[counts[char]]
        counts[char] += 1
        start = i + 1 - window
        if start > 0:
            gone = run[start - 1]
            bits += share[counts[gone] - 1] - share[counts[gone]]
            counts[gone] -= 1
        if start >= 0 and bits >= threshold - 1e-9:
            if found and start <= found[-1][1]:
                found[-1] = (found[-1][0], i + 1)
            else:
                found.append((start, i + 1))
    return found


def random_strings(text: str, allowed: re.Pattern) -> list[Span]:
    """Ranges of ``text`` whose characters are spread like those of a random key."""
    spans = []
    for candidate in _CANDIDATE.finditer(text):
        if allowed.fullmatch(candidate[0]):
            continue
        ranges = sorted((candidate.start() + m.start() + start, candidate.start() + m.start() + end)
                        for _, form, window, threshold in CLASSES for m in form.finditer(candidate[0])
                        if not allowed.fullmatch(m[0]) for start, end in random_runs(m[0], window, threshold))
        merged: list[tuple[int, int]] = []
        for start, end in ranges:  # ranges of several classes may overlap
            if merged and start <= merged[-1][1]:
                merged[-1] = (merged[-1][0], max(end, merged[-1][1]))
            else:
                merged.append((start, end))
        spans += [("entropy", start, end) for start, end in merged if not reads_like_words(_whole_parts(text, start, end))]
    return spans


def _allow_list(more: tuple[str, ...]) -> re.Pattern:
    return re.compile("|".join(f"(?:{form})" for form in (*ALLOWED, *more)))


def secret_scan(docs: DataFrame, allow: tuple[str, ...] = ()) -> DataFrame:
    """Secrets in every row of ``docs(doc_id, text)``.

    Returns ``doc_id``, the number of finds per known form, ``base_sha256`` (a
    digest of those) and ``spans``: all finds as ``kind:start:end`` in code
    points.  ``allow`` adds regular expressions of whole strings that the
    entropy scan leaves alone; known forms are always reported.

    Null texts count as empty and have no finds.  Repeated rows get one row
    each.  Other columns are ignored.  An empty table gives an empty result."""
    allowed = _allow_list(allow)

    def batch(rows) -> dict:
        texts = [text or "" for text in rows.column("text").to_pylist()]
        known = [known_secrets(text) for text in texts]
        return {"doc_id": rows.column("doc_id"),
                **{f"n_{kind}": [sum(span[0] == kind for span in spans) for spans in known] for kind in KINDS[:3]},
                "base_sha256": [digest(spans, KINDS) for spans in known],
                "spans": [listing(spans + random_strings(text, allowed), KINDS) for text, spans in zip(texts, known)]}

    return map_rows(docs.select("doc_id", "text"), batch, "doc_id long, n_assign long, n_access long, n_hex long, "
                                                          "base_sha256 string, spans string")


def without_secrets(docs: DataFrame, allow: tuple[str, ...] = ()) -> DataFrame:
    """All documents, every secret replaced by its kind in brackets (same columns as ``docs``).

    Null texts stay null.  ``n_chars``, where there is one, follows the new text."""
    allowed = _allow_list(allow)

    @F.pandas_udf("string")
    def mask(texts):
        return texts.map(lambda text: text and masked(text, known_secrets(text) + random_strings(text, allowed)),
                         na_action="ignore")

    masked_docs = docs.withColumn("text", mask("text"))
    if "n_chars" not in docs.columns:
        return masked_docs
    return masked_docs.withColumn("n_chars", F.length("text").cast("long"))
