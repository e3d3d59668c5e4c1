"""Page text and neighbour search on small made-up rows."""

import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from cadastral.llm import nearest, page_text

PAGE = ("<html><head><title>T</title><style>p{}</style></head><body><nav><a href='/'>Home</a></nav><div class='ad'>Buy"
        "</div><article><header><h1>Head &amp; <b>line</b></h1></header><p>First\n  part<p>Second <i>part</i>"
        "<div class='comments'><p>Nice!</p></div><script>var x='<p>';</script></article><footer>F</footer></body>")


def test_page_text(spark):
    rows = [(1, "http://a.example/1", PAGE), (1, "http://a.example/1", PAGE), (2, None, None), (3, "x", ""),
            (4, "http://b.example/", "no markup &lt;here&gt; 1 < 2")]
    # pages without an article element: what all pages of the host share is its template
    rows += [(10 + i, f"http://c.example/{i}", f"<div>Welcome</div><p>Story {i}</p><div>Bye</div>") for i in range(6)]
    pages = spark.createDataFrame([(*row, "clash") for row in rows], "page_id long, url string, html string, host string")
    found = page_text.page_text(pages)
    texts = {row.page_id: row.text for row in found.collect()}
    assert found.count() == len(rows)
    assert texts[1] == "Head & line\nFirst part\nSecond part"
    assert (texts[2], texts[3], texts[4], texts[12]) == ("", "", "no markup <here> 1 < 2", "Story 2")
    assert page_text.page_text(pages.limit(0)).count() == 0


@pytest.mark.parametrize("before, after", [
    ("<div class='content-sidebar-wrap'>", "</div>"), ("<div class='page no-sidebar'>", "</div>"),
    ("<section class='widget'>", "<div class='ad'>Buy</div></section>"), ("<main><div id='social'>", "</div></main>"),
    ("", "<div class='related'><article>Other story</article></div>")])
def test_wrappers_named_like_asides_keep_the_article(before, after):
    story = "<p>A story that is told at some length.</p>" * 3
    want = "\n".join(["A story that is told at some length."] * 3)
    assert page_text.main_text(f"<body>{before}<article>{story}</article>{after}</body>", set()) == want
    if "-" in before:  # whole names only
        assert page_text.main_text(f"<body>{before}{story}{after}</body>", set()) == want


STORY, LONG = "<p>The story, told in a few words.</p>", "<p>" + "A reader has much to say. " * 20 + "</p>"


@pytest.mark.parametrize("page", [
    f"<article>{STORY}</article><div id='comments'><article>{LONG}</article></div>",
    f"<main>{STORY}<section class='comments-area'><article>{LONG}</article></section></main>",
    f"<article>{STORY}<article class='comment-body'>{LONG}</article></article>",
    f"<div>{STORY}</div><div id='comments'><article>{LONG}</article></div>",
    f"<div>{STORY}</div>" + "<article><h2>Other story</h2></article>" * 3,
    f"<main><div>{STORY}</div>" + "<article><h2>Other story</h2></article>" * 3 + "</main>",
    f"<article><div class='share-buttons'>Share</div>{STORY}<div class='related-posts'>{LONG}</div><div class='cookie-banner'>OK?</div></article>"])
def test_only_the_story_is_read(page):
    assert page_text.main_text(f"<html><body class='comments-open'>{page}</body></html>", set()) == "The story, told in a few words."


def test_template_inside_articles_goes_and_copies_of_a_story_stay(spark):
    body = "<article><h1>{0}</h1><div class='x'>Read by millions</div><p>Told {0}</p><div>Call us</div></article>"
    rows = [(i, f"http://a.example/{i}", body.format(f"story {i}")) for i in range(6)]
    rows += [(100 + i, f"http://b.example/{i}", body.format("one story")) for i in range(30)]  # too few stories for a template
    found = {row.page_id: row.text for row in page_text.page_text(
        spark.createDataFrame(rows, "page_id long, url string, html string")).collect()}
    assert found[3] == "story 3\nTold story 3"
    assert found[104] == "one story\nRead by millions\nTold one story\nCall us"


@pytest.mark.parametrize("k", [1, 4, 500])
def test_neighbours_equal_brute_force(spark, k):
    rng = np.random.default_rng(3)
    rows = [(i, [float(x) for x in rng.normal(size=6) / 3]) for i in range(300)]
    rows += [(300 + i, rows[i][1]) for i in range(20)]  # ties
    odd = [(900, None), (901, [None] * 6), (902, [math.nan] * 6), (1000, [math.inf] * 6), (None, [1.0] * 6)]
    vectors = spark.createDataFrame([(*row, 0) for row in rows + odd], "vec_id long, embedding array<double>, score int")
    whole = {i: np.floor(1024 * np.array(x)).astype("i8") for i, x in rows}
    want = [(q, rank, i, -score) for q in whole if q % 50 == 0 for rank, (score, i) in enumerate(
        sorted((-int(whole[q] @ x), i) for i, x in whole.items() if i != q)[:k], 1)]
    found = nearest.nearest(vectors, F.col("vec_id") % 50 == 0, k=k, pivots=5)
    assert sorted(map(tuple, found.collect())) == sorted(want)
    assert nearest.nearest(vectors.limit(0), F.lit(True)).count() == 0


def test_blocks_out_of_reach_are_skipped_and_others_give_the_exact_best():
    rng = np.random.default_rng(5)
    near, far = (rng.integers(-90, 90, (3000, 8)) + shift for shift in (500, -500))
    near[1000:1040] = near[7]  # ties
    ids, queries = np.arange(3000), near[:20]
    pivots = np.array([near[0], far[0]])
    tables = [nearest._distances(block, pivots) for block in (queries, near, far)]
    floors = np.full(20, 1000000.0)
    assert nearest.within_reach(queries, tables[0], floors, near, tables[1]).all()
    assert not nearest.within_reach(queries, tables[0], floors, far, tables[2]).any()
    found = nearest.best_of_block(queries, ids[:20], floors, near, ids, 10)
    want = [(q, i, -score) for q in range(20) for score, i in sorted((-int(near[q] @ near[i]), i) for i in range(3000) if i != q)[:10]]
    assert list(zip(*(part.tolist() for part in found))) == want
