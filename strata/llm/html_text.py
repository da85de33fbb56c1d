"""The main text of web pages.

A page is read as flat blocks of text. Each has its number of words and the
share of them inside links, the same of the blocks before and after, whether it
ends like a sentence, and what the containers around it are called. A decision
tree, trained on the small table of labelled blocks below, tells which blocks
belong to the article.
"""

from __future__ import annotations

import html
import re
from functools import lru_cache
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from strata.sources.tables import read_table

MAIN, UNKNOWN, ASIDE = 1, 0, -1
#: Inside an <article>; aside by a name only, which may tell of the layout around an article.
ARTICLE, NAMED = 2, -2

_TOKENS = re.compile(
    r"<!--.*?(?:-->|\Z)|<(script|style|noscript|template|iframe|svg|textarea|select|button|object)\b.*?(?:</\1\s*>|\Z)"
    r"|<(/?)([a-z][a-z0-9:-]*)((?:=\s*\"[^\"]*\"|=\s*'[^']*'|[^>])*+)(?:>|\Z)|<[!?/][^>]*(?:>|\Z)", re.I | re.S)
_NAMES = re.compile(r"\b(?:class|id|role)\s*=\s*(\"[^\"]*\"|'[^']*'|[^\s>]+)", re.I)
#: The id of an article's section is a target for links and tells its subject.
_ANCHOR = re.compile(r"\bid\s*=\s*(?:\"[^\"]*\"|'[^']*'|[^\s>]+)", re.I)
_ASIDE_NAMES = re.compile(
    r"(?<![a-z])(?:ads?|adverts?|advertisements?|advertising|banners?|breadcrumbs?|comments?|complementary|consent|contentinfo|cookies?|copyright|disqus|footers?|gdpr"
    r"|legal|login|masthead|menus?|modal|nav|navbar|navigation|newsletters?|notices?|pagination|popups?|promos?|promoted|recommended|related|replies|search|share|sharing"
    r"|sidebars?|signup|social|sponsors?|sponsored|subscribe|subscription|tags|toolbar|topbar|widgets?)(?![a-z])", re.I)
#: Containers whose articles are comments or teasers of other pages.
_OTHER_ARTICLES = re.compile(r"(?<![a-z])(?:comments?|disqus|promoted|recommended|related|replies|sponsored)(?![a-z])", re.I)
_MAIN_NAMES = re.compile(r"(?<![a-z])(?:article|articlebody|content|entry|main|post|story)(?![a-z])", re.I)
_ASIDE_TAGS = {"nav", "footer", "aside", "form", "menu", "dialog", "head"}
_INLINE = {
    "a", "abbr", "b", "bdi", "bdo", "big", "br", "cite", "code", "data", "del", "dfn", "em", "font", "i", "img", "ins", "kbd", "label", "mark", "q", "s", "samp",
    "small", "span", "strike", "strong", "sub", "sup", "time", "tt", "u", "var", "wbr"}
_VOID = {"area", "base", "br", "col", "embed", "hr", "img", "input", "link", "meta", "param", "source", "track", "wbr"}
#: Tags whose containers have a say; the end of others changes nothing.
_CONTAINERS = _ASIDE_TAGS | {"article", "main", "section", "div", "header", "ul", "ol", "table", "td", "figure", "details"}

#: Labelled blocks: words, links (share of words inside them), the same of the
#: block before and of the one after, whether the block ends like a sentence,
#: whether the next one does, place (1 in an article, -1 in a menu, footer,
#: advert or the like, 0 unknown), and whether the block is main text.
#: The last ones are the unknown ones that are not, as they would be in an article.
LABELLED = [
    (60, 0.0, 45, 0.0, 70, 0.0, 1, 0, 0, 1), (35, 0.1, 50, 0.0, 40, 0.0, 0, 1, 0, 1), (28, 0.0, 6, 0.0, 40, 0.1, 1, 1, 0, 1), (120, 0.05, 8, 0.0, 3, 1.0, 1, 0, 0, 1),
    (45, 0.0, 30, 0.0, 5, 0.0, 0, 0, 0, 1), (33, 0.0, 60, 0.0, 0, 0.0, 1, 0, 0, 1), (24, 0.0, 25, 0.0, 4, 1.0, 1, 0, 0, 1), (80, 0.2, 0, 0.0, 2, 1.0, 0, 0, 0, 1),
    (26, 0.0, 3, 1.0, 3, 0.0, 1, 0, 0, 1), (22, 0.1, 4, 0.0, 20, 0.0, 1, 0, 0, 1), (90, 0.0, 90, 0.0, 1, 1.0, 0, 0, 0, 1), (40, 0.3, 12, 0.0, 8, 0.0, 1, 1, 0, 1),
    (7, 0.0, 2, 1.0, 55, 0.0, 0, 0, 0, 1), (5, 0.0, 60, 0.0, 48, 0.0, 0, 1, 0, 1), (9, 0.0, 70, 0.0, 64, 0.1, 0, 1, 0, 1), (12, 0.0, 40, 0.0, 33, 0.0, 0, 0, 0, 1),
    (1, 1.0, 1, 1.0, 1, 1.0, 0, 0, 0, 0), (2, 1.0, 0, 0.0, 2, 1.0, 0, 0, 0, 0), (3, 1.0, 80, 0.0, 3, 1.0, 0, 0, 0, 0), (25, 0.9, 2, 1.0, 30, 0.8, 0, 0, 0, 0),
    (40, 0.7, 3, 1.0, 50, 0.7, 0, 0, 0, 0), (4, 0.0, 1, 1.0, 2, 1.0, 0, 0, 0, 0), (6, 0.0, 3, 1.0, 0, 0.0, 0, 0, 0, 0), (8, 0.2, 5, 0.0, 4, 0.0, 0, 0, 0, 0),
    (3, 0.0, 60, 0.0, 0, 0.0, 0, 0, 0, 0), (2, 0.0, 40, 0.0, 0, 0.0, 0, 0, 0, 0), (4, 0.0, 50, 0.0, 2, 1.0, 0, 0, 0, 0), (6, 0.0, 45, 0.0, 3, 0.0, 0, 0, 0, 0),
    (3, 0.0, 0, 0.0, 1, 1.0, 0, 0, 0, 0), (10, 0.5, 60, 0.0, 0, 0.0, 0, 0, 0, 0), (5, 0.0, 7, 0.0, 6, 0.0, 0, 0, 0, 0), (18, 0.6, 20, 0.6, 16, 0.7, 0, 0, 0, 0),
    (8, 0.0, 3, 0.0, 9, 0.0, 1, 1, 0, 1), (5, 0.0, 8, 0.0, 0, 0.0, 1, 0, 0, 1), (4, 0.0, 12, 0.0, 6, 0.0, 1, 1, 0, 1), (7, 0.2, 5, 0.0, 1, 1.0, 1, 0, 0, 1),
    (3, 0.0, 0, 0.0, 8, 0.0, 0, 1, 0, 1), (2, 0.0, 1, 1.0, 6, 0.0, 0, 1, 0, 1), (3, 1.0, 2, 1.0, 7, 0.0, 0, 1, 0, 0), (6, 0.8, 9, 0.0, 4, 0.0, 1, 1, 0, 0),
    (3, 0.0, 2, 1.0, 5, 0.0, 0, 1, 0, 1), (4, 0.0, 1, 1.0, 4, 0.0, 0, 1, 0, 1), (5, 0.0, 0, 0.0, 5, 0.0, 0, 1, 0, 1), (6, 0.0, 5, 0.0, 4, 0.0, 0, 0, 0, 0),
    (3, 0.0, 2, 1.0, 60, 0.0, 0, 0, 0, 1), (4, 0.0, 0, 0.0, 48, 0.0, 0, 0, 0, 1), (2, 0.0, 8, 0.0, 35, 0.0, 0, 0, 0, 1), (50, 0.0, 9, 0.0, 60, 0.0, 1, 1, 1, 1),
    (1, 0.0, 60, 0.0, 12, 0.0, 0, 0, 1, 1), (2, 0.0, 15, 0.0, 0, 0.0, 0, 0, 1, 1), (9, 0.0, 1, 1.0, 30, 0.0, 0, 1, 1, 1), (4, 1.0, 30, 0.0, 25, 0.0, 0, 0, 1, 1),
    (30, 0.6, 30, 0.0, 9, 0.0, 1, 1, 1, 1), (3, 0.0, 1, 1.0, 4, 0.0, 0, 0, 1, 1), (14, 0.0, 10, 0.0, 2, 1.0, 1, 0, 1, 1), (60, 0.0, 40, 0.0, 50, 0.0, 1, 1, -1, 0),
    (12, 0.0, 1, 1.0, 9, 0.0, 1, 1, -1, 0), (1, 1.0, 1, 1.0, 1, 1.0, 0, 0, -1, 0), (20, 0.0, 70, 0.0, 0, 0.0, 1, 0, -1, 0), (35, 0.1, 35, 0.0, 30, 0.0, 1, 1, -1, 0),
    (8, 0.0, 60, 0.0, 45, 0.0, 0, 0, -1, 0), (5, 0.0, 5, 0.0, 40, 0.0, 0, 1, -1, 0), (90, 0.0, 3, 0.0, 80, 0.0, 1, 1, -1, 0), (1, 1.0, 1, 1.0, 1, 1.0, 0, 0, 1, 1),
    (2, 1.0, 0, 0.0, 2, 1.0, 0, 0, 1, 1), (3, 1.0, 80, 0.0, 3, 1.0, 0, 0, 1, 1), (25, 0.9, 2, 1.0, 30, 0.8, 0, 0, 1, 1), (40, 0.7, 3, 1.0, 50, 0.7, 0, 0, 1, 1),
    (4, 0.0, 1, 1.0, 2, 1.0, 0, 0, 1, 1), (6, 0.0, 3, 1.0, 0, 0.0, 0, 0, 1, 1), (8, 0.2, 5, 0.0, 4, 0.0, 0, 0, 1, 1), (3, 0.0, 60, 0.0, 0, 0.0, 0, 0, 1, 1),
    (2, 0.0, 40, 0.0, 0, 0.0, 0, 0, 1, 1), (4, 0.0, 50, 0.0, 2, 1.0, 0, 0, 1, 1), (6, 0.0, 45, 0.0, 3, 0.0, 0, 0, 1, 1), (3, 0.0, 0, 0.0, 1, 1.0, 0, 0, 1, 1),
    (10, 0.5, 60, 0.0, 0, 0.0, 0, 0, 1, 1), (5, 0.0, 7, 0.0, 6, 0.0, 0, 0, 1, 1), (18, 0.6, 20, 0.6, 16, 0.7, 0, 0, 1, 1), (3, 1.0, 2, 1.0, 7, 0.0, 0, 1, 1, 1),
    (6, 0.8, 9, 0.0, 4, 0.0, 1, 1, 1, 1), (6, 0.0, 5, 0.0, 4, 0.0, 0, 0, 1, 1),
]
_SENTENCE = re.compile(r"[.!?\u2026\u3002\uff01\uff1f][\"')\]\u201d\u2019\u00bb]*\Z")


class Block(NamedTuple):
    text: str
    words: int
    links: float
    place: int


def _place(tag: str, attributes: str, outside: int) -> int:
    """Where a container lies, from its tag, its names and what is around it."""
    if tag == "main":
        return MAIN
    if tag in ("body", "html"):
        return outside
    if tag == "article":
        return ASIDE if outside == ASIDE else ARTICLE
    if tag == "section" and outside == ARTICLE and not _OTHER_ARTICLES.search(attributes):
        attributes = _ANCHOR.sub("", attributes)
    names = " ".join(_NAMES.findall(attributes)) if "=" in attributes else ""
    if tag in _ASIDE_TAGS or tag == "header" and outside < MAIN:
        return ASIDE
    if names and _ASIDE_NAMES.search(names):
        return ASIDE if outside in (ARTICLE, ASIDE) or _OTHER_ARTICLES.search(names) else NAMED
    if outside == UNKNOWN and names and _MAIN_NAMES.search(names):
        return MAIN
    return outside


def text_blocks(page: str) -> list[Block]:
    """The blocks of a page in order, with character references decoded and
    white space made into single spaces. Tags may be left open or cut off."""
    blocks: list[Block] = []
    parts: list[str] = []
    linked: list[str] = []
    open_tags: list[tuple[str, int]] = []
    place, in_link, at = UNKNOWN, False, 0

    def close() -> None:
        text = " ".join(html.unescape("".join(parts)).split())
        if text:
            words = text.count(" ") + 1
            inside = len(html.unescape(" ".join(linked)).split())
            blocks.append(Block(text, words, min(1.0, inside / words), max(ASIDE, min(MAIN, place))))
        parts.clear()
        linked.clear()

    for token in _TOKENS.finditer(page):
        text = page[at : token.start()]
        if text:
            parts.append(text)
            if in_link:
                linked.append(text)
        at = token.end()
        tag = token[3]
        if not tag:
            continue
        tag, ends = tag.lower(), bool(token[2])
        if tag == "a":
            in_link = not ends
        elif tag == "br":
            parts.append(" ")
        if tag in _INLINE:
            continue
        close()
        if tag in _CONTAINERS:
            if not ends:
                open_tags.append((tag, place))
                wraps = tag == "form" and 2 * (page.find("</form", at) - at) > len(page)  # some sites put the whole page in one
                place = place if wraps else _place(tag, token[4], place)
            elif any(name == tag for name, _ in open_tags):
                while open_tags:
                    name, place = open_tags.pop()
                    if name == tag:
                        break
    parts.append(page[at:])
    close()
    return blocks


def _impurity(rows: list[tuple]) -> float:
    share = sum(r[-1] for r in rows) / len(rows)
    return len(rows) * share * (1 - share)


def grow_tree(rows: list[tuple], least: int = 1) -> tuple | int:
    """A decision tree over labelled rows: the label of a leaf, or (feature,
    threshold, tree up to it, tree above it). Splits halve the distance between
    two values and leave as little mixture as possible."""
    if not _impurity(rows):
        return rows[0][-1]
    best = None
    for feature in range(len(rows[0]) - 1):
        values = sorted({r[feature] for r in rows})
        for low, high in zip(values, values[1:]):
            sides = [r for r in rows if r[feature] <= low], [r for r in rows if r[feature] > low]
            mixed = sum(map(_impurity, sides))
            if min(map(len, sides)) >= least and (best is None or mixed < best[0] - 1e-12):
                best = mixed, feature, (low + high) / 2, *sides
    if best is None:
        return round(sum(r[-1] for r in rows) / len(rows))
    return best[1], best[2], grow_tree(best[3], least), grow_tree(best[4], least)


@lru_cache(maxsize=1)
def _tree() -> tuple | int:
    return grow_tree(LABELLED)


def _is_main(row: tuple) -> bool:
    node = _tree()
    while isinstance(node, tuple):
        node = node[2] if row[node[0]] <= node[1] else node[3]
    return bool(node)


def main_text(page: str | None) -> str:
    """The article's blocks, an empty line between them; '' if there are none."""
    blocks = text_blocks(page or "")
    around = [(0, 0.0), *((b.words, b.links) for b in blocks), (0, 0.0)]
    ends = [*(_SENTENCE.search(b.text, max(0, len(b.text) - 9)) is not None for b in blocks), False]
    return "\n\n".join(
        b.text for k, b in enumerate(blocks)
        if _is_main((b.words, b.links, *around[k], *around[k + 2], ends[k], ends[k + 1], b.place)))


def extract_main_text(pages: DataFrame) -> DataFrame:
    """``pages`` with a column ``text``, the main text of ``html``. Pages that
    are null, empty or without an article have an empty text."""
    def extract(column: pa.Array) -> pa.Array:
        return pa.array([main_text(page.as_py()) for page in column], pa.string())

    return pages.withColumn("text", F.arrow_udf(extract, "string")(F.col("html")))


def page_texts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The main text of every page: page_id, url, text and n_chars."""
    pages = read_table(spark, tables_dir, "pages").select("page_id", "url", "html")
    return extract_main_text(pages).select("page_id", "url", "text", F.char_length("text").cast("long").alias("n_chars"))
