"""Main text of web pages, by agreement between the pages of a host.

Pages of one host mostly share a template. Each page proposes the container that holds its
text; the proposals are counted for each host by the container's generalised path; and every
page is then read again at the winning path. A page of which that path misses a part is read at
its own one.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass, field
from hashlib import blake2b
from html import unescape

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidewater.llm.url_filter import url_host

#: Comments, declarations, elements whose content is no text, and tags with their attributes. Only a
#: quote right after an equals sign starts a quoted value, which may hold a closing bracket.
TOKEN = re.compile(
    r"<!--.*?(?:-->|\Z)|<[!?][^>]*>"
    r"|<(script|style|noscript|template|textarea|select|iframe|svg|title|object|canvas|math)\b[^>]*>.*?(?:</\1\s*>|\Z)"
    r"|<(/?)([a-z][^\s/>]*)((?:=\s*+(?>\"[^\"]*\"|'[^']*')|[^>])*+)(?:>|\Z)", re.S | re.I)
MARKS = re.compile(r"\b(?:class|id|role)\s*=\s*(?:\"([^\"]*)\"|'([^']*)'|([^\s>]+))", re.I)
CLASS = re.compile(r"\bclass\s*=\s*(?:\"([^\"]*)\"|'([^']*)'|([^\s>]+))", re.I)
VOID = set("area base br col embed hr img input link meta param source track wbr".split())
INLINE = set("a abbr acronym b bdi bdo big cite code data del dfn em font i ins kbd label mark q s samp small span strike strong sub sup time tt u var".split())
CONTAINERS = set("article body div main section td".split())
#: Elements that never belong to the article.
ASIDE = set("nav footer aside form button dialog menu".split())
#: Parts of class names, ids and roles of menus, notices, adverts and reader comments.
ASIDE_WORDS = set((
    "ad ads advert adverts advertisement advertisements advertising banner banners breadcrumb breadcrumbs comment comments commentlist complementary "
    "contentinfo cookie cookies consent disclaimer discussion disqus footer legal login masthead menu modal nav navbar navigation newsletter "
    "notice notices notification pagination pager popup promo promoted promotion recommended related replies reply respond share sharing "
    "sidebar signup social sponsor sponsored subscribe tags toolbar topbar widget widgets").split())
#: Those of them that can name a long text which is still no article.
REMARK_WORDS = set("comment comments commentlist contentinfo consent cookie cookies disclaimer discussion disqus footer legal replies reply respond".split())
WORD = re.compile(r"[a-z]+")


@dataclass
class Node:
    """An open element: its tag, whether its text is left out, the container and the aside that it is or lies in, and whether it is in a link or an article."""

    tag: str
    hidden: bool
    path: str
    index: int
    aside: int = 0
    link: bool = False
    article: bool = False


@dataclass
class Aside:
    """An element taken for no part of the article: the aside around it, its place in the page, and what it holds."""

    parent: int
    place: int
    may_wrap: bool
    remarks: bool
    plain: int = 0
    headed: bool = False


@dataclass
class Page:
    """Text pieces as (container index, text, starts a block, in a link), the containers as (path, parent, tag), and the containers of main headings.

    A path is a digest of its steps, so that its length doesn't grow with the depth.
    """

    pieces: list[tuple[int, str, bool, bool]] = field(default_factory=list)
    containers: list[tuple[str, int, str]] = field(default_factory=lambda: [("", -1, "")])
    headings: list[int] = field(default_factory=list)


def _mark_words(attributes: str) -> list[str]:
    return WORD.findall(" ".join(filter(None, (part for found in MARKS.findall(attributes) for part in found))).lower())


def _is_aside(tag: str, words: list[str], inside_article: bool) -> bool:
    if tag in ASIDE or tag == "header" and not inside_article:
        return True
    return bool(words) and tag not in ("html", "body", "article", "main") and not ASIDE_WORDS.isdisjoint(words)


def _wrappers(asides: list[Aside]) -> frozenset[int]:
    """Places of the asides that hold most of the page's text outside links, and so the article.

    Long reader comments and legal texts do so too; they count only with a main heading in them.
    """
    for aside in reversed(asides[1:]):  # inner ones come after their parents
        asides[aside.parent].plain += aside.plain
        asides[aside.parent].headed |= aside.headed
    return frozenset(a.place for a in asides[1:] if a.may_wrap and 2 * a.plain > asides[0].plain and (a.headed or not a.remarks))


def read_page(html: str, wrappers: frozenset[int] | None = None) -> Page:
    """Split a page into text pieces and containers; menus, adverts and the like are left out.

    Elements that start at one of the places ``wrappers`` stay; by default they are looked for.
    """
    page, stack, at, broken = Page(), [Node("", False, "", 0)], 0, True
    asides = [Aside(-1, -1, False, False)]
    opened: Counter[str] = Counter()

    def close(depth: int) -> None:
        opened.subtract(node.tag for node in stack[depth:])
        del stack[depth:]

    for token in TOKEN.finditer(html):
        if token.start() > at:
            top = stack[-1]
            if not top.link:
                asides[top.aside].plain += len(html[at:token.start()].strip())
            if not top.hidden:
                page.pieces.append((top.index, html[at:token.start()], broken, top.link))
                broken = False
        at = token.end()
        closing, tag, attributes = token.group(2), (token.group(3) or "").lower(), token.group(4) or ""
        if not tag:
            continue
        broken |= tag not in INLINE
        if closing:
            for depth in range(len(stack) - 1, 0, -1) if opened[tag] else ():
                if stack[depth].tag == tag:
                    close(depth)
                    break
                if tag in INLINE and stack[depth].tag not in INLINE:
                    break
            continue
        if tag in VOID or attributes.endswith("/") and tag not in CONTAINERS:
            continue
        if tag not in INLINE:  # a new block ends an open paragraph and the inline elements in it
            for depth in range(len(stack) - 1, 0, -1):
                if stack[depth].tag == "p":
                    close(depth)
                    break
                if stack[depth].tag not in INLINE:
                    break
        top = stack[-1]
        words = _mark_words(attributes)
        is_aside = token.start() not in (wrappers or ()) and _is_aside(tag, words, top.article)
        hidden, path, index, aside = top.hidden or is_aside, top.path, top.index, top.aside
        if is_aside:
            aside = len(asides)
            asides.append(Aside(top.aside, token.start(), tag == "form" or tag not in ASIDE and tag != "header", not REMARK_WORDS.isdisjoint(words)))
        if tag in ("h1", "main") or tag == "article" and REMARK_WORDS.isdisjoint(words):
            asides[aside].headed = True
        if tag == "h1" and not hidden:
            page.headings.append(index)
        if tag in CONTAINERS and not hidden:
            names = " ".join(filter(None, CLASS.findall(attributes)[0])) if "class" in attributes.lower() and CLASS.search(attributes) else ""
            kinds = sorted({re.sub(r"\d+", "#", name) for name in names.lower().split()})
            path = blake2b(f"{path}>{'.'.join([tag, *kinds])}".encode(errors="replace"), digest_size=12).hexdigest()
            index = len(page.containers)
            page.containers.append((path, top.index, tag))
        opened[tag] += 1
        stack.append(Node(tag, hidden, path, index, aside, top.link or tag == "a", top.article or tag in ("article", "main")))
    if at < len(html):
        asides[stack[-1].aside].plain += len(html[at:].strip())
        if not stack[-1].hidden:
            page.pieces.append((stack[-1].index, html[at:], broken, stack[-1].link))
    found = _wrappers(asides) if wrappers is None else None
    return read_page(html, found) if found else page


def best_path(page: Page) -> str:
    """Generalised path of the container that holds the whole article.

    From the innermost container with four fifths of the page's text, the search goes outwards
    until nothing but links is left outside, or to the nearest <main>, or without one to the
    nearest <article> with all main headings.
    """
    held, plain, headings = ([0] * len(page.containers) for _ in range(3))
    for index, text, _, link in page.pieces:
        held[index] += len(text.strip())
        plain[index] += 0 if link else len(text.strip())
    for index in page.headings:
        headings[index] += 1
    for index in range(len(held) - 1, 0, -1):  # children come after their parents
        for sums in (held, plain, headings):
            sums[page.containers[index][1]] += sums[index]
    at = next((i for i in range(len(held) - 1, 0, -1) if held[i] and 5 * held[i] >= 4 * held[0]), 0)
    outwards = [at]
    while outwards[-1]:
        outwards.append(page.containers[outwards[-1]][1])
    tags = {i: page.containers[i][2] for i in outwards}
    whole = next(i for i in outwards if plain[i] == plain[0])
    article = next((i for i in outwards if tags[i] == "article" and headings[i] and headings[i] == headings[0]), 0)
    return page.containers[max(whole, next((i for i in outwards if tags[i] == "main"), article))][0]


def _inside(page: Page, path: str) -> list[bool]:
    """Whether each container has that path or lies in one that has."""
    inside = [False] * len(page.containers)
    for index, (own, parent, _) in enumerate(page.containers):
        inside[index] = own == path or parent >= 0 and inside[parent]
    return inside


def text_at(page: Page, path: str) -> str:
    """Text of all containers with that path, blocks in page order and joined by one space."""
    inside = _inside(page, path)
    out = "".join((" " if broken else "") + text for index, text, broken, _ in page.pieces if inside[index])
    return " ".join(unescape(out).split())


def article_text(page: Page, host_path: str | None) -> str:
    """Text at the host's path, or at the page's own one if that holds a tenth more or a main heading more."""
    own_path = best_path(page)
    own = text_at(page, own_path)
    if not host_path or host_path == own_path:
        return own
    text, at_host, at_own = text_at(page, host_path), _inside(page, host_path), _inside(page, own_path)
    return own if 10 * len(own) >= 11 * len(text) or any(at_own[i] and not at_host[i] for i in page.headings) else text


def _proposals(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        paths = [best_path(read_page(html.as_py())) for html in batch.column(1)]
        yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(paths, pa.string())], names=["host", "path"])


def _texts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for at in range(0, len(batch), 200):
            part = batch.slice(at, 200)
            texts = []
            for html, path in zip(part.column(2), part.column(3)):
                texts.append(article_text(read_page(html.as_py() or ""), path.as_py()))
            yield pa.RecordBatch.from_arrays([part.column(0), part.column(1), pa.array(texts, pa.string())], names=["page_id", "url", "text"])


def host_paths(pages: DataFrame) -> DataFrame:
    """(host, path): the container path that most pages of the host propose."""
    proposals = (pages.filter("html is not null").select(url_host(F.col("url")).alias("host"), F.col("html").cast("string"))
                 .mapInArrow(_proposals, "host string, path string").filter("path <> ''"))
    votes = proposals.groupBy("host", "path").count()
    return votes.groupBy("host").agg(F.max_by("path", F.struct("count", "path")).alias("path"))


def extract_text(pages: DataFrame, max_broadcast_rows: int = 1_000_000) -> DataFrame:
    """Main text of every page: page_id, url, text and n_chars.

    Menus, page headers, footers, sidebars, notices, adverts, forms, scripts, styles and reader
    comments are left out; character references are decoded; white space inside a block becomes
    one space. An element that holds most of a page's text is no such part, whatever its name. A page
    whose own best container holds clearly more than the winning one of its host is read at its
    own, so pages with a NULL or unusual URL have a text too. NULL or empty html gives an empty text;
    repeated rows give equal rows; other columns are ignored. The winning paths are
    broadcast if there are at most ``max_broadcast_rows`` hosts.
    """
    winners = host_paths(pages)
    if pages.select(F.approx_count_distinct(url_host(F.col("url")), 0.02)).first()[0] <= 0.9 * max_broadcast_rows:
        winners = F.broadcast(winners)
    rows = pages.select("page_id", "url", F.col("html").cast("string"), url_host(F.col("url")).alias("host")).join(winners, "host", "left")
    return (rows.select("page_id", "url", "html", "path").mapInArrow(_texts, "page_id long, url string, text string")
            .withColumn("n_chars", F.length("text").cast("long")))
