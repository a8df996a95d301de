"""Main text of web pages, with a style tree per site.

The element trees of all pages of a host are merged: elements with the same
path of tags and classes are one node. A node matters if pages fill it in
differing ways, so its importance is the entropy, over the pages that have it,
of its content or of its presentation (the child elements), as a share of the
most it could be. What a site repeats everywhere carries little. Branches far
less important than their page as a whole are removed, besides those whose tag,
role or class already says that they are menus, adverts and the like.

The tree is a table of counts per host and path, gathered and reduced by
Spark; sites of any size add one row per distinct content of a path.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass, field
from html import unescape
from itertools import chain

import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickerlens.llm.columns import ROWS_PER_SLICE, join_small, text_function

TOKEN = re.compile(
    r"<!--.*?(?:-->|\Z)|<svg\b[^>]*/>|<(script|style|title|textarea|noscript|template|svg|iframe)\b[^>]*>.*?(?:</\1\s*>|\Z)"
    r"""|<(/?)([a-z][^\s/>]*)((?:"[^"]*"|'[^']*'|[^'">])*)>|<[!?][^>]*>""",
    re.IGNORECASE | re.DOTALL,
)
NAMES = re.compile(r"""\b(?:class|id|role)\s*=\s*("[^"]*"|'[^']*'|[^\s"'>]+)""", re.IGNORECASE)
NAME_PARTS = re.compile(r"[a-z]+")

VOID = set("area base br col embed hr img input link meta param source track wbr".split())
INLINE = set("a abbr b bdi bdo big cite code data del dfn em font i ins kbd label mark q s samp small span strike strong sub sup time tt u var wbr".split())
#: Elements that hold no article text, and words in a class, id or role that say the same.
ASIDE_TAGS = set("nav header footer aside form button select dialog menu".split())
ASIDE_NAMES = set(
    "ad ads adv advert advertisement advertising banner breadcrumb breadcrumbs comment comments complementary contentinfo "
    "cookie cookies consent disqus footer header menu nav navbar navigation newsletter notice notices popup promo promoted "
    "related search share sharing sidebar social sponsor sponsored subscribe toolbar widget".split()
)
ARTICLE_TAGS = {"article", "main"}
#: Words that also name subjects of articles, such as market share or social history.
VAGUE_NAMES = set("banner header newsletter notice notices promo promoted related search share sharing social toolbar widget".split())
#: Elements that a name alone never marks, and names that tell a page's state instead of what an element is.
UNMARKED_TAGS = ARTICLE_TAGS | {"html", "body"}
STATES = re.compile(r"\b(?:no|has|with|without)[-_][a-z]+|\b[a-z]+[-_](?:open|closed|enabled|disabled)\b")

LEAST_IMPORTANCE = 0.3
#: Pages of full importance added to those that have an element: the fewer pages, the less certain that it is noise.
PRIOR_PAGES = 0.5


@dataclass(eq=False)
class Mark:
    """An element whose name says that it is side matter, and whether it may be the page's text all the same."""

    doubtful: bool = False
    characters: int = 0


@dataclass(eq=False)
class Branch:
    """One element of a page: a hash of its path, its child tags and the marks by name of it and the elements around it."""

    path: int
    aside: bool
    article: bool
    parent: Branch | None = None
    depth: int = 0
    marks: tuple[Mark, ...] = ()
    children: list[str] = field(default_factory=list)


def parse(html: str | None) -> list[tuple[Branch | None, str]]:
    """The page as (element, text) parts in order; block boundaries are parts of one space.

    Missing end tags are closed by their parents, or by the next paragraph or
    list item.
    """
    html, parts, at = html or "", [], 0
    stack = [Branch(0, False, False)]
    tags = [""]
    open_tags: Counter = Counter()  # pages may nest thousands of elements

    def close(keep: int) -> None:
        open_tags.subtract(tags[keep:])
        del stack[keep:], tags[keep:]

    def text(until: int) -> None:
        if until > at:
            parts.append((stack[-1], unescape(html[at:until])))

    for token in TOKEN.finditer(html):
        text(token.start())
        at = token.end()
        tag = (token[3] or "").lower()
        if not tag:
            continue
        if tag not in INLINE:
            parts.append((stack[-1], " "))
        if token[2]:
            if open_tags[tag]:
                keep = len(tags) - 1
                while tags[keep] != tag:
                    keep -= 1
                close(keep)
            continue
        if tag not in INLINE:
            # A new block ends an open paragraph; a list item or cell ends the one before it.
            for closed, inside in (("p", ("td", "th", "button")), (tag if tag in ("li", "dt", "dd", "tr", "td", "th", "option") else "", ("ul", "ol", "dl", "table"))):
                for k in range(len(tags) - 1, 0, -1) if open_tags[closed] else ():
                    if tags[k] == closed:
                        close(k)
                        break
                    if tags[k] in inside:
                        break
        parent = stack[-1]
        parent.children.append(tag)
        if tag in VOID or token[4].endswith("/"):
            continue
        names = NAME_PARTS.findall(" ".join(NAMES.findall(token[4])).lower()) if token[4] else []
        in_article = parent.article or tag in ARTICLE_TAGS
        aside = parent.aside or tag in ASIDE_TAGS and not (tag == "header" and in_article)
        marks = parent.marks
        if tag in ARTICLE_TAGS:
            for mark in marks:
                mark.doubtful = True
        if tag not in UNMARKED_TAGS and not ASIDE_NAMES.isdisjoint(names):
            telling = NAME_PARTS.findall(STATES.sub(" ", " ".join(NAMES.findall(token[4])).lower()))
            if found := ASIDE_NAMES.intersection(telling):
                marks = (*marks, Mark(doubtful=found <= VAGUE_NAMES))
        path = xxhash.xxh64_intdigest(f"{parent.path}/{'.'.join([tag, *names])}") >> 1
        stack.append(Branch(path, aside, in_article, parent, parent.depth + 1, marks))
        tags.append(tag)
        open_tags[tag] += 1
    text(len(html))
    return parts


def _unmarked(parts: list[tuple[Branch, str]]) -> list[tuple[Branch, str]]:
    """The parts outside marked elements. A doubtful mark doesn't count if its element holds more text than is left without it."""
    marks = dict.fromkeys(chain.from_iterable(b.marks for b, _ in parts))
    if not marks:
        return parts
    for branch, text in parts:
        for mark in branch.marks:
            mark.characters += len(text)
    void: set[Mark] = set()
    clear = [(b, t) for b, t in parts if not b.marks]
    for mark in marks:  # outer elements come before those in them
        if mark.doubtful and mark.characters > sum(len(t) for _, t in clear):
            void.add(mark)
            clear = [(b, t) for b, t in parts if void.issuperset(b.marks)]
    return clear


def _outside(parts: list[tuple[Branch, str]], noise: set[int]) -> list[tuple[Branch, str]]:
    """The parts that lie in no element with one of the ``noise`` paths."""
    removed: dict[Branch | None, bool] = {None: False}

    def gone(branch: Branch) -> bool:
        above = []
        while branch not in removed:
            above.append(branch)
            branch = branch.parent
        found = removed[branch]
        for inner in reversed(above):
            found = removed[inner] = found or inner.path in noise
        return found

    return [(b, t) for b, t in parts if not gone(b)] if noise else parts


def main_text(html: str | None, noise: set[int]) -> str:
    """Text of the page's article, or of the whole page if that has more, without side matter and ``noise`` paths."""
    parts = _outside(_unmarked([(b, t) for b, t in parse(html) if not b.aside]), noise)
    articles = [(b, t) for b, t in parts if b.article]
    if 2 * sum(len(t.strip()) for _, t in articles) >= sum(len(t.strip()) for _, t in parts):
        parts = articles or parts
    return " ".join("".join(t for _, t in parts).split())


def host(url: str | None) -> str:
    return re.sub(r"^[a-z]+://|[/?#:].*$", "", (url or "").lower())


def _features(html: str | None) -> Iterator[tuple[int, bool, str, int]]:
    """Per path of a page, and whether it is an outermost one: a hash of all its text, and one of its child elements."""
    inside: dict[Branch, list[str | Branch]] = {}
    for branch, item in parse(html):
        while branch not in inside and branch.parent:
            inside[branch] = [item]
            item, branch = branch, branch.parent
        inside.setdefault(branch, []).append(item)
    contents: dict[Branch, str] = {}
    texts: dict[tuple[int, bool], list[str]] = {}
    styles: dict[tuple[int, bool], list[str]] = {}
    for branch in sorted(inside, key=lambda b: -b.depth):  # from the leaves up
        parts = [contents[i] if isinstance(i, Branch) else " ".join(i.split()) for i in inside[branch]]
        contents[branch] = xxhash.xxh64_hexdigest(" ".join(filter(None, parts))) if any(parts) else ""
    for branch in inside:
        if branch.parent:
            texts.setdefault((branch.path, branch.depth == 1), []).append(contents[branch])
            styles.setdefault((branch.path, branch.depth == 1), []).append(",".join(branch.children))
    for kind, found in (("content", texts), ("style", styles)):
        for path, values in found.items():
            yield *path, kind, xxhash.xxh64_intdigest("|".join(values)) >> 1


def style_tree(pages: DataFrame) -> DataFrame:
    """(host, path, outermost, pages, importance) of the merged elements of each host of ``pages`` (url, html)."""

    def gather(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start in range(0, batch.num_rows, ROWS_PER_SLICE):
                seen: Counter = Counter()
                for url, html in zip(*(c.to_pylist() for c in batch.slice(start, ROWS_PER_SLICE).columns), strict=True):
                    site = host(url)
                    seen.update((site, *feature) for feature in _features(html))
                columns = list(zip(*seen, strict=True)) or [(), (), (), (), ()]
                kinds = (pa.string(), pa.int64(), pa.bool_(), pa.string(), pa.int64())
                arrays = [pa.array(c, k) for c, k in zip(columns, kinds, strict=True)]
                yield pa.RecordBatch.from_arrays([*arrays, pa.array(seen.values(), pa.int64())], names=["host", "path", "outermost", "kind", "value", "n"])

    variants = (
        pages.select("url", "html")
        .mapInArrow(gather, "host string, path bigint, outermost boolean, kind string, value bigint, n bigint")
        .groupBy("host", "path", "outermost", "kind", "value")
        .agg(F.sum("n").alias("n"))
    )
    entropy = F.when(F.col("pages") > 1, 1 - F.col("repeats") / (F.col("pages") * F.ln("pages"))).otherwise(1.0)
    return (
        variants.groupBy("host", "path", "outermost", "kind")
        .agg(F.sum("n").alias("pages"), F.sum(F.col("n") * F.ln("n")).alias("repeats"))
        .groupBy("host", "path", "outermost")
        .agg(F.max("pages").alias("pages"), F.max((F.col("pages") * entropy + PRIOR_PAGES) / (F.col("pages") + PRIOR_PAGES)).alias("importance"))
    )


def noise_paths(pages: DataFrame) -> DataFrame:
    """(site, noise): per host, the paths that matter far less than its pages as a whole."""
    tree = style_tree(pages).checkpoint()
    whole = tree.where("outermost").groupBy("host").agg(F.max("importance").alias("whole"))
    return (
        tree.join(whole, "host")
        .where(F.col("importance") < LEAST_IMPORTANCE * F.col("whole"))
        .groupBy(F.col("host").alias("site"))
        .agg(F.collect_list("path").alias("noise"))
        .checkpoint()
    )


def extract(pages: DataFrame) -> DataFrame:
    """page_id, url and text of every row of ``pages`` (page_id, url, html).

    Character references are decoded, white space runs and block boundaries
    become one space. The text is empty for null or empty html and for pages
    without an article; pages with a null url form one host; repeated rows are
    extracted alike.
    """

    @F.arrow_udf("string")
    def site(urls: pa.Array) -> pa.Array:
        return pa.array([host(u) for u in urls.to_pylist()], pa.string())

    def texts(rows: list) -> pa.Array:
        return pa.array([main_text(r["html"], set(r["noise"] or ())) for r in rows], pa.string())

    rows = pages.select("page_id", "url", "html", site(F.col("url")).alias("site"))
    found = join_small(rows, noise_paths(pages), "site", F.size("noise"))
    return found.select("page_id", "url", text_function(texts, "string")(F.struct("html", "noise")).alias("text"))
