"""Main text of web pages, with the template deduced from the pages of each host.

Pages of one host come from one template: the same tags and phrases around
changing content.  Tokens (tags with their attributes' names, and text blocks)
that occur equally often on every page of the host share an occurrence vector
and form an equivalence class.  Classes that are large, frequent and in the same
order on every page make up the template; what lies between their tokens are
slots.  A page's text is what its content slots hold.  Pages that tell the same
story count once, so that a story with many copies does not become template.
"""

from __future__ import annotations

import html
import re
from collections.abc import Iterator

import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cadastral.llm.frames import map_rows, stored

_TOKEN = re.compile(
    r"<!--.*?(?:-->|\Z)|<(?P<raw>script|style|noscript|template|textarea|title|iframe|svg)\b[^>]*>.*?(?:</(?P=raw)\s*>|\Z)"
    r"""|<(?P<end>/?)(?P<tag>[a-z][a-z0-9:-]*)(?P<attributes>(?:[^>"']|"[^"]*"|'[^']*')*)>|<[!?][^>]*>|[^<]+|<""",
    re.IGNORECASE | re.DOTALL)
_NAMES = re.compile(r"""\b(?:class|id|role)\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s"'>]+))""", re.IGNORECASE)

# Elements that run on within a block of text.
INLINE = frozenset("a abbr b bdi bdo big br cite code data del dfn em font i ins kbd label mark q s samp small span "
                   "strike strong sub sup time tt u var wbr".split())
VOID = frozenset("area base br col embed hr img input link meta source track wbr".split())
# Elements, and whole names in class, id or role, that hold anything but the article.
ASIDE = frozenset("aside button dialog footer form head menu nav select".split())
ASIDE_NAMES = frozenset(
    "ad ads advert advertisement adverts banner breadcrumb breadcrumbs comment comments complementary consent "
    "contentinfo cookie cookies copyright disqus footer login menu modal nav navbar navigation newsletter notice popup "
    "promo recommended related search share sharing sidebar social sponsor sponsored subscribe toolbar widget".split())
# First parts of names of elements that never hold the story, though what they hold may be article elements.
REMARKS = frozenset("comment comments disqus recommended related replies respond".split())
CONTENT = frozenset(["article", "main"])


def _key(kind: str, value: str) -> int:
    return xxhash.xxh64_intdigest(f"{kind}{value}".encode(), 42) - (1 << 63)


def _names(token: re.Match) -> str:
    """Class, id and role of a tag, in lower case."""
    return " ".join(filter(None, (name for found in _NAMES.findall(token["attributes"]) for name in found))).lower()


def _starts_with(names: str, words: frozenset[str]) -> bool:
    return any(re.split("[-_]", name)[0] in words for name in names.split())


def _articles(tokens: list[re.Match]) -> set[int]:
    """Where the page's main articles start: article and main elements at least half as long as the longest.

    Readers' comments and related stories are none, however long."""
    lengths, open_at = {}, []
    remarks, depth = "", 0
    for token in tokens:
        tag = (token["tag"] or "").lower()
        if tag and remarks:
            depth += (tag == remarks) * (-1 if token["end"] else 1)
            remarks = remarks if depth else ""
        elif tag and not token["end"] and tag not in INLINE | VOID | {"html", "body"} and _starts_with(_names(token), REMARKS):
            remarks, depth = tag, 1
        if tag in CONTENT and not token["end"]:
            if not remarks:
                open_at.append((tag, token.start()))
        elif tag in CONTENT and tag in (name for name, _ in open_at):
            while open_at:  # the end closes what was left open inside, too
                name, start = open_at.pop()
                lengths[start] = token.end() - start
                if name == tag:
                    break
    lengths.update((start, tokens[-1].end() - start) for _, start in open_at)
    return {start for start, length in lengths.items() if 2 * length >= max(lengths.values())}


def page_tokens(source: str) -> Iterator[tuple[str, str, int | None]]:
    """``(kind, value, place)`` for the tags (``tag``) and text blocks (``text``) of a page, asides left out.

    ``place`` is the number of the article element around it, 0 for the rest of a main element, else None.
    A main article is read wherever it stands, also in a wrapper named like an aside."""
    parts: list[str] = []
    inside: list[str] = []
    aside, depth, number = "", 0, 0

    def place() -> int | None:
        return number if "article" in inside else 0 if inside else None

    tokens = list(_TOKEN.finditer(source))
    articles = _articles(tokens)
    for token in tokens:
        tag = (token["tag"] or "").lower()
        if not tag:
            if not token["raw"] and not (token[0][0] == "<" and len(token[0]) > 1) and not aside:
                parts.append(token[0])
            continue
        if aside:  # skip to the element's end; an article after an unclosed menu ends it too
            depth += (tag == aside) * (-1 if token["end"] else 1)
            if depth > 0 and token.start() not in articles and not (
                    tag in CONTENT and not token["end"] and aside in ASIDE and not inside):
                continue
            aside = ""
            if token["end"]:
                continue
        if tag == "br":
            parts.append(" ")
        if tag in INLINE and tag != "span":  # a span may be an advert
            continue
        names = _names(token)
        if tag not in INLINE:
            text = " ".join(html.unescape("".join(parts)).split())
            parts = []
            if text:
                yield "text", text, place()
            yield "tag", f"{token['end']}{tag} {names}", place()
        if token["end"]:
            if tag in CONTENT and inside:
                inside.pop()
        elif tag not in VOID and token.start() not in articles and (tag in ASIDE or (tag == "header" and not inside)
                                  or (tag not in ("html", "body") and not ASIDE_NAMES.isdisjoint(names.split()))
                                  or (inside and tag not in INLINE and _starts_with(names, ASIDE_NAMES))):
            aside, depth = tag, 1
        elif tag in CONTENT:
            number += tag == "article" and "article" not in inside
            inside.append(tag)
    text = " ".join(html.unescape("".join(parts)).split())
    if text:
        yield "text", text, place()


def story_blocks(blocks: list[tuple[str, int | None]]) -> list[str]:
    """The blocks, of ``(text, place)``, of the slots that hold the page's story.

    Article and main elements hold it, if there are any.  Several articles that are each
    shorter than the text around them are cards for other stories."""
    content = [(text, place) for text, place in blocks if place is not None]
    if not content:
        return [text for text, _ in blocks]
    sizes: dict[int, int] = {}
    for text, place in content:
        sizes[place] = sizes.get(place, 0) + len(text)
    around = [text for text, place in blocks if place == (0 if 0 in sizes else None)]
    cards = [size for place, size in sizes.items() if place]
    if len(cards) > 1 and sum(map(len, around)) > max(cards):
        return around
    return [text for text, _ in content]


def main_text(source: str, template: set[int]) -> str:
    """The story of a page without its host's template, one block per line."""
    blocks = [(text, place) for kind, text, place in page_tokens(source) if kind == "text"]
    return "\n".join(story_blocks([block for block in blocks if _key("text", block[0]) not in template]))


def _occurrences(batch) -> dict:
    rows: dict[str, list] = {name: [] for name in ("page", "host", "story", "token", "count", "place")}
    for page, host, source in zip(*(batch.column(name).to_pylist() for name in ("page", "host", "html"))):
        seen: dict[int, list[int]] = {}
        tokens = list(page_tokens(source or ""))
        for place, (kind, value, _) in enumerate(tokens):
            seen.setdefault(_key(kind, value), [0, place])[0] += 1
        story = _key("story", "\n".join(story_blocks([(value, place) for kind, value, place in tokens if kind == "text"])))
        rows["page"] += [page] * len(seen)
        rows["host"] += [host] * len(seen)
        rows["story"] += [story] * len(seen)
        rows["token"] += seen
        rows["count"] += [count for count, _ in seen.values()]
        rows["place"] += [place for _, place in seen.values()]
    return rows


def host_templates(pages: DataFrame, min_pages: int, min_share: float, min_tokens: int) -> DataFrame:
    """``(host, template)``: the tokens of each host's valid classes, from ``pages(page, host, html)``.

    Occurrence vectors are compared by a sum of hashes over the pages, so a host
    with any number of pages is counted by many tasks."""
    every = stored(map_rows(pages, _occurrences, "page long, host string, story long, token long, count long, place long",
                            rows=512), "tokens")
    told = every.groupBy("host", "story").agg(F.min("page").alias("page")).drop("story")
    tokens = every.drop("story").join(told, ["host", "page"])
    sizes = tokens.select("host", "page").distinct().groupBy("host").agg(F.count("*").alias("pages"))
    vector = F.sum(F.xxhash64("page", "count").cast("decimal(20,0)")).cast("string")
    classes = (tokens.groupBy("host", "token").agg(vector.alias("vector"), F.count("*").alias("on")).join(sizes, "host")
               .where((F.col("on") >= min_pages) & (F.col("on") >= min_share * F.col("pages"))))
    large = (classes.groupBy("host", "vector").agg(F.count("*").alias("tokens"), F.collect_list("token").alias("members"))
             .where(F.col("tokens") >= min_tokens))  # a class is no larger than a page
    members = large.select("host", "vector", F.explode("members").alias("token"))
    # valid: the class's tokens come in one order on all pages
    order = F.transform(F.array_sort(F.collect_list(F.struct("place", "token"))), lambda one: one["token"])
    valid = (tokens.join(members, ["host", "token"]).groupBy("host", "vector", "page").agg(F.hash(order).alias("order"))
             .groupBy("host", "vector").agg(F.min("order").alias("low"), F.max("order").alias("high"))
             .where("low = high").select("host", "vector"))
    return large.join(valid, ["host", "vector"]).groupBy("host").agg(F.flatten(F.collect_list("members")).alias("template"))


def page_text(pages: DataFrame, min_pages: int = 5, min_share: float = 0.8, min_tokens: int = 3) -> DataFrame:
    """``page_id, url, text`` for every row of ``pages(page_id, url, html)``.

    ``text`` holds the article's blocks in page order, one per line, with
    character references decoded and white space levelled.  Menus, headers,
    footers, sidebars, notices, adverts, forms, scripts, styles and comments are
    left out, and so is the host's template, which consists of classes of at
    least ``min_tokens`` tokens on at least ``min_pages`` pages and the share
    ``min_share`` of the host's pages.

    Null and empty pages give an empty text.  Pages without a host form one
    host.  Repeated rows get one row each.  Other columns are ignored.  An empty
    table gives an empty result."""
    host = F.lower(F.regexp_extract(F.coalesce("url", F.lit("")), r"^[A-Za-z][A-Za-z0-9+.-]*://([^/?#]*)", 1))
    keyed = pages.select("page_id", "url", "html", host.alias("host"))
    templates = host_templates(keyed.select(F.xxhash64("page_id", "url").alias("page"), "host", "html"),
                               min_pages, min_share, min_tokens)

    def batch(rows) -> dict:
        sources, known = rows.column("html").to_pylist(), rows.column("template").to_pylist()
        return {"page_id": rows.column("page_id"), "url": rows.column("url"),
                "text": [main_text(source or "", set(template or ())) for source, template in zip(sources, known)]}

    return map_rows(keyed.join(stored(templates, "templates"), "host", "left"), batch,
                    "page_id long, url string, text string")
