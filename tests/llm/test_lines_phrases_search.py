"""Repeated lines, phrases and ranked search against brute force, on small made-up texts."""

import math
import random
import re
from collections import Counter, defaultdict

import pytest

from cadastral.llm import collocations, lexical_search, repeated_lines

SPACES = " \t\n\v\f\r"
LOWER = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def kept_texts(docs, min_chars=20, min_documents=3):
    """``(doc_id, lines, dropped, kept text)`` of every row."""
    def key(line):
        return line.strip(SPACES).translate(LOWER)
    holders = defaultdict(set)
    for doc_id, text in docs:
        for line in (text or "").split("\n"):
            holders[key(line)].add(doc_id)
    rows = []
    for doc_id, text in docs:
        lines = (text or "").split("\n")
        kept = [line for line in lines if len(key(line)) < min_chars or len(holders[key(line)]) < min_documents
                or doc_id == max(holders[key(line)], key=lambda i: (i is not None, i))]
        rows.append((doc_id, len(lines), len(lines) - len(kept), "\n".join(kept)))
    return rows


def best_phrases(docs, min_count=10, k=2000):
    """The ranked phrases of all languages, with exact integer arithmetic."""
    counts, total = defaultdict(Counter), Counter()
    for lang, text in docs:
        for piece in re.split(r"[.,;:!?\x0A-\x0D]", (text or "").translate(LOWER)):
            words = re.findall(r"[^\x20\x09]+", piece)
            total[lang or "und"] += len(words)
            for size in (1, 2, 3):
                counts[lang or "und"].update(tuple(words[i:i + size]) for i in range(len(words) - size + 1))
    rows = []
    for lang, f in counts.items():
        found = {phrase: a for phrase, a in f.items() if len(phrase) > 1 and a >= min_count}
        longest = Counter()
        for phrase, a in found.items():
            for part in {phrase[:2], phrase[1:]} - {phrase}:
                longest[part] = max(longest[part], a)
        ranked = []
        for phrase, a in found.items():
            if len(phrase) == 2 and 100 * longest[phrase] >= 50 * a:
                continue
            score, cut = min((1000000 * a * a // (f[phrase[:c]] * f[phrase[c:]]), c) for c in range(1, len(phrase)))
            ranked.append((-score, -a, " ".join(phrase).encode(), f[phrase[:cut]], f[phrase[cut:]]))
        rows += [(lang, rank, name.decode(), -a, left, right, total[lang], -score)
                 for rank, (score, a, name, left, right) in enumerate(sorted(ranked)[:k], 1)]
    return rows


def best_documents(docs, items, k=10):
    """``(item_id, rank, doc_id, score)`` by scoring every document for every item."""
    def terms(text):
        return re.findall(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+", (text or "").translate(LOWER))
    bags = [(doc_id, Counter(terms(text))) for doc_id, text in docs]
    sizes = [bag.total() for _, bag in bags if bag]
    held, rows = Counter(term for _, bag in bags for term in bag), []
    for item_id, text in items:
        scores = []
        for doc_id, bag in bags:
            if bag:
                m = 10 + 90 * bag.total() * len(sizes) // sum(sizes)
                score = sum(math.floor(1000 * math.log((2 * len(sizes) + 2) / (2 * held[term] + 1)))
                            * (10**9 * bag[term] // (1000 * bag[term] + 8 * m)) for term in set(terms(text)) if bag[term])
                if score > 0:
                    scores.append((-score, doc_id is None, doc_id or 0, doc_id))
        rows += [(item_id, rank, best[3], -best[0]) for rank, best in enumerate(sorted(scores)[:k], 1)]
    return rows


def sentences(seed, count):
    """Made-up lines of few words, so that lines and phrases repeat."""
    rng = random.Random(seed)
    words = ["The", "grant", "été", "Lake", "of", "new", "york", "city", "hall", "x1", "und", "sehr", "-"]
    return [" ".join(rng.choices(words, k=rng.randint(0, 7))) + rng.choice(["", ".", " ,", "!"]) for _ in range(count)]


@pytest.fixture(scope="module")
def rows():
    """Documents with copies, null and repeated ids, null, empty and long texts."""
    rng = random.Random(3)
    pool = sentences(1, 60) + ["  A line that MANY pages share \r", "a line that many pages share", "éééé ééééé ééééé éé é", ""]
    texts = ["\n".join(rng.choices(pool, k=rng.randint(1, 12))) for _ in range(400)]
    texts += [None, "", "\n", "new york city hall, " * 20000, texts[0], texts[0]]
    ids = [*range(len(texts) - 3), 5, None, None]
    return [(doc_id, text, ["en", "de", None][i % 3]) for i, (doc_id, text) in enumerate(zip(ids, texts))]


@pytest.fixture(scope="module")
def docs(spark, rows):
    """The documents with columns named like ones that the operators use."""
    return spark.createDataFrame([(*row, "x", 1.5, 7) for row in rows], "doc_id long, text string, lang string, word string, "
                                                                        "n double, key long").repartition(5)


def plain(df):
    return sorted(map(tuple, df.collect()), key=repr)


def test_repeated_lines(docs, rows):
    found = repeated_lines.remove_repeated_lines(docs, bits=20)
    assert plain(found) == sorted(kept_texts([row[:2] for row in rows]), key=repr)
    assert found.agg({"n_dropped": "sum"}).first()[0] > 50


def test_full_filters_change_no_result(docs, rows):
    assert plain(repeated_lines.remove_repeated_lines(docs, bits=13)) == sorted(kept_texts([row[:2] for row in rows]), key=repr)


def test_collocations(docs, rows):
    expected = best_phrases([(lang, text) for _, text, lang in rows])
    assert len(expected) > 100
    assert plain(collocations.collocations(docs)) == sorted(expected, key=repr)
    assert plain(collocations.collocations(docs, k=5, group_suffixes=100)) == sorted(
        best_phrases([(lang, text) for _, text, lang in rows], k=5), key=repr)


def test_lexical_search(spark, docs, rows):
    items = [(1, "new york"), (2, "The été of lake, und sehr x1 Grant?"), (3, None), (4, "unheard"), (1, "city city HALL"),
             (None, " ".join(sentences(2, 30)))]
    table = spark.createDataFrame([(*item, 0) for item in items], "item_id long, text string, query long")
    expected = sorted(best_documents([row[:2] for row in rows], items), key=repr)
    assert plain(lexical_search.lexical_search(docs, table)) == expected
    assert plain(lexical_search.lexical_search(docs, table, block=2)) == expected


def test_empty_tables(spark, docs):
    none, items = docs.limit(0), spark.createDataFrame([(1, "new york")], "item_id long, text string")
    assert repeated_lines.remove_repeated_lines(none).count() == 0
    assert collocations.collocations(none).count() == 0
    assert lexical_search.lexical_search(none, items).count() == 0
    assert lexical_search.lexical_search(docs, items.limit(0)).count() == 0


def test_phrases_are_counted_in_small_slices_of_text(spark, monkeypatch):
    from cadastral.llm import collocations
    sizes, mapped = [], collocations.map_rows
    monkeypatch.setattr(collocations, "map_rows", lambda *given, size=32 << 20, **more: sizes.append(size) or mapped(
        *given, size=size, **more))
    docs = spark.createDataFrame([("en", "red fox, red fox")] * 5, "lang string, text string")
    assert [row.phrase for row in collocations.collocations(docs).collect()] == ["red fox"]
    assert sizes and max(sizes) <= 8 << 20
