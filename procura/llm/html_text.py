"""Main text of web pages, from their markup and from what neighbouring pages share.

Pages of a site repeat the same lines around different articles. Each page is
paired with the page of its host whose address path is nearest to its own and
that is not a copy of it: print versions and the like lie next to each other and
share the article too. The text lines of both are aligned by their longest common
subsequence, and lines that they share are deleted. Lines in marked articles are
never deleted.
"""

from __future__ import annotations

import re
from bisect import bisect_left
from collections import Counter
from collections.abc import Iterator
from html import unescape

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import BooleanType, StructField, StructType

from procura.llm.storage import stored
from procura.llm.words import in_steps

# Elements whose content is never text of the page.
HIDDEN = {"script", "style", "noscript", "template", "iframe", "svg", "head", "object", "canvas", "math"}
# Elements around the text.
ASIDE = {"nav", "footer", "aside", "button", "select", "menu", "dialog", "header"}
# Names of classes, ids and roles that mark reader comments, wherever they stand.
COMMENTS = {"comment", "comments", "disqus", "disqus_thread", "respond"}
# Names that mark other things around the text.
ASIDE_NAMES = COMMENTS | {
    "ad", "ads", "adsbygoogle", "advert", "advertisement", "banner", "breadcrumb", "breadcrumbs", "complementary",
    "contentinfo", "cookie", "cookies", "footer", "header", "menu", "modal", "nav", "navbar", "navigation", "newsletter",
    "notice", "popup", "promo", "related", "search", "share", "sharing", "sidebar", "social", "sponsored", "subscribe"}
# Of these, words that never name the frame around a page's text.
NEVER_FRAME = COMMENTS | {"ads", "advert", "advertisement", "cookie", "cookies", "newsletter", "notice", "popup", "promo", "sponsored"}
# Words that in an article's longer names often describe its own parts, like "entry-header" or "market-share".
OWN_WORDS = {"ad", "footer", "header", "related", "search", "share"}
# Longer names with such words that still mark something else.
ASIDE_IN_ARTICLE = {
    "ad-banner", "ad-container", "ad-slot", "ad-wrapper", "related-articles", "related-posts", "related-stories",
    "share-buttons", "share-links", "sharedaddy"}
HEADINGS = {"h1", "h2", "h3", "h4", "h5", "h6"}
# Elements that hold others; only their longer names are taken apart inside an article.
CONTAINERS = {"div", "form", "li", "ol", "section", "table", "ul"}
ARTICLE = {"article", "main"}
BLOCKS = {
    "address", "article", "blockquote", "body", "dd", "div", "dl", "dt", "fieldset", "figcaption", "figure", "h1", "h2",
    "h3", "h4", "h5", "h6", "hr", "html", "li", "main", "ol", "p", "pre", "section", "table", "td", "th", "tr", "ul"}
VOID = {"area", "base", "br", "col", "embed", "hr", "img", "input", "link", "meta", "source", "track", "wbr"}

# Characters that a line may have and still be a mere label, as in menus.
LABEL = 20
BY_PATH = ["host", "path", "page_id"]
SHOWN = ["host", "path", "lines", "weight"]

# Tags may lack their end; whoever reads them decides what that means. Nothing here is ever read twice.
_TOKEN = re.compile(r"<!--.*?(?:-->|\Z)|<(/?)([a-zA-Z][^\s/>]*+)((?:[^>\"']++|\"[^\"]*+\"|'[^']*+')*+)(>?)|<[!?][^>]*+>?", re.S)
_WITHOUT_QUOTES = re.compile(r"<!--.*?(?:-->|\Z)|<(/?)([a-zA-Z][^\s/>]*+)([^>]*+)(>?)|<[!?][^>]*+>?", re.S)
_NAMED = re.compile(r"(?<![^\s\"'])(class|id|role)\s*=\s*(?:\"([^\"]*)\"|'([^']*)'|([^\s>]+))", re.I)
_RAW = {name: re.compile(rf"</{name}\s*>", re.I) for name in ("script", "style", "noscript", "template", "iframe", "textarea", "title")}
_WORD = re.compile(r"[-_]+")


FIRM, LOOSE = 2, 1


def _is_aside(name: str, attributes: str, in_article: bool) -> int:
    """Whether an element is no text of the page: ``FIRM`` if surely, ``LOOSE`` if only in case it holds little, else 0.

    A longer name with a telling word, like "content-sidebar-wrap", may also belong to the frame around everything.
    """
    if name == "header" and in_article:  # an article's own header is its headline
        return 0
    if name in ASIDE:
        return FIRM
    loose = LOOSE if name == "form" else 0  # some sites put the whole page into one
    if not attributes or name in ("body", "html", "main"):
        return loose
    named = {found[1].lower(): (found[2] or found[3] or found[4] or "").lower().split() for found in _NAMED.finditer(attributes)}
    ids = named.pop("id", [])
    names = {x for given in named.values() for x in given}
    if name == "section" or "section" in names:  # such ids are often made from a heading's words
        names |= COMMENTS.intersection(ids)
    elif name not in HEADINGS:
        names.update(ids)
    if name == "article":
        return 0 if names.isdisjoint(COMMENTS) else FIRM
    if not names.isdisjoint(ASIDE_NAMES - {"header"} if in_article else ASIDE_NAMES):
        return FIRM
    if in_article and not names.isdisjoint(ASIDE_IN_ARTICLE):
        return FIRM
    if in_article and name not in CONTAINERS:
        return loose
    telling = ASIDE_NAMES - OWN_WORDS if in_article else ASIDE_NAMES
    for x in names:
        words = _WORD.split(x)
        # Names like "has-sidebar" tell what the frame around the text has beside it.
        if words[0] not in ("has", "no", "with") and not telling.isdisjoint((words[0], words[-1]) if in_article else words):
            return LOOSE if NEVER_FRAME.isdisjoint((words[0], words[-1])) else FIRM
    return loose


class _Loose:
    """An open or closed element that is left out unless it turns out to hold the page's text."""

    def __init__(self, around: _Loose | None, in_article: bool):
        self.around, self.in_article, self.weight, self.kept = around, in_article, 0, False


def text_lines(html: str | None) -> list[tuple[str, int]]:
    """Text blocks of a page with white space made single, each with the number of its outermost article, or 0.

    Content of menus, forms, notices and the like is left out. Where only a part
    of a name speaks for that, an element stays if it holds the main element, an
    article's headline, or more than half of the page's text. An element that is
    never closed ends with the element around it, and a tag without an end is text.
    """
    html = html or ""
    found_lines: list[tuple[str, int, _Loose | None]] = []
    parts: list[str] = []
    # Open elements, each with whether it is left out, and the innermost loose one around it.
    path: list[tuple[str, bool, _Loose | None]] = []
    still_open: Counter[str] = Counter()
    all_loose: list[_Loose] = []
    loose: _Loose | None = None
    hidden = article = number = at = 0
    token = _TOKEN

    def close() -> None:
        if parts:
            line = " ".join(unescape("".join(parts)).split())
            if line:
                found_lines.append((line, number if article else 0, loose))
            parts.clear()

    while found := token.search(html, at):
        if found[2] and not found[4]:
            if token is _WITHOUT_QUOTES:
                break
            token = _WITHOUT_QUOTES  # a quotation mark is missing, so the others can't be relied on
            continue
        if not hidden and found.start() > at:
            parts.append(html[at:found.start()])
        at, name = found.end(), (found[2] or "").lower()
        if not name:
            continue
        if name in BLOCKS or name in ASIDE or name in HIDDEN:
            close()
        elif name == "br" and not hidden:
            parts.append(" ")
        if found[1]:
            while still_open[name]:
                open_name, was_hidden, around = path.pop()
                still_open[open_name] -= 1
                hidden -= was_hidden
                article -= open_name in ARTICLE
                if around is not loose:
                    close()
                    loose = around
                if open_name == name:
                    break
        elif name in _RAW:
            ending = _RAW[name].search(html, at)
            at = ending.end() if ending else len(html)
        elif name not in VOID and not found[3].endswith("/"):
            aside = FIRM if name in HIDDEN else _is_aside(name, found[3], article > 0)
            path.append((name, aside == FIRM, loose))
            still_open[name] += 1
            hidden += aside == FIRM
            if aside == LOOSE:
                close()
                loose = _Loose(loose, article > 0)
                all_loose.append(loose)
            elif loose and not hidden and (name == "main" or name == "h1" and loose.in_article):
                loose.kept = True
            if name in ARTICLE:
                number += not article
                article += 1
    if not hidden:
        parts.append(html[at:])
    close()

    for line, _, within in found_lines:
        if within:
            within.weight += max(len(line) - LABEL, 0)
    total = sum(max(len(line) - LABEL, 0) for line, _, _ in found_lines)
    for element in reversed(all_loose):  # inner elements come after those around them
        element.kept |= 2 * element.weight > total
        if element.around:
            element.around.weight += element.weight
            element.around.kept |= element.kept
    for element in all_loose:
        element.kept &= element.around is None or element.around.kept
    return [(line, article_number) for line, article_number, within in found_lines if within is None or within.kept]


def _article_alone(lines: list[tuple[str, int]]) -> bool:
    """Whether an article holds more text than all that is outside; teasers for other pages are marked as articles too."""
    sizes = {0: 0}
    for line, number in lines:
        sizes[number] = sizes.get(number, 0) + len(line)
    return max(sizes.values()) > sizes[0]


def common_lines(page: list[int], other: list[int]) -> list[int]:
    """Places in ``page`` of a longest common subsequence with ``other``."""
    same = next((n for n, (x, y) in enumerate(zip(page, other)) if x != y), min(len(page), len(other)))
    if same:  # equal beginnings belong to some longest one, and so do equal ends
        return [*range(same), *(same + n for n in common_lines(page[same:], other[same:]))]
    ends_alike = next((n for n, (x, y) in enumerate(zip(reversed(page), reversed(other))) if x != y), min(len(page), len(other)))
    if ends_alike:
        left = len(page) - ends_alike
        return [*common_lines(page[:left], other[:len(other) - ends_alike]), *range(left, len(page))]
    places: dict[int, list[int]] = {}
    for n, line in enumerate(other):
        places.setdefault(line, []).append(n)
    ends: list[int] = []  # least place in other where a subsequence of each length ends
    nodes: list[tuple] = []
    for n, line in enumerate(page):
        for m in reversed(places.get(line, ())):
            length = bisect_left(ends, m)
            node = (n, nodes[length - 1] if length else None)
            if length == len(ends):
                ends.append(m)
                nodes.append(node)
            else:
                ends[length], nodes[length] = m, node
    node, out = nodes[-1] if nodes else None, []
    while node:
        out.append(node[0])
        node = node[1]
    return out[::-1]


def _outline(lines: list[tuple[str, int]]) -> tuple[np.ndarray, int, bool]:
    """Hashes of a page's lines, its weight, and whether an article is its whole text anyway.

    The lines of such an article have no hashes. The low 16 bits of a hash are the
    line's weight: its characters beyond ``LABEL``.
    """
    alone = _article_alone(lines)
    weights = np.array([min(max(len(line) - LABEL, 0), 0xFFFF) for line, _ in lines], np.uint64)
    shown = np.array([not (alone and inside) for _, inside in lines], bool)
    texts = np.array([line for (line, _), x in zip(lines, shown) if x], object)
    hashes = pd.util.hash_array(texts, categorize=False) if len(texts) else np.empty(0, np.uint64)
    return ((hashes & ~np.uint64(0xFFFF)) | weights[shown]).view(np.int64), int(weights.sum()), alone


def _nearest(pages: DataFrame, marked: str, backwards: bool) -> Column:
    """The nearest page before each page (after it, if ``backwards``) in its range for which ``marked`` holds."""
    order = [F.col(c).desc() if backwards else F.col(c).asc() for c in BY_PATH]
    seen = Window.partitionBy("range").orderBy(*order).rowsBetween(Window.unboundedPreceding, -1)
    return F.last(F.when(F.expr(marked), F.struct(*SHOWN)), ignorenulls=True).over(seen)


def _neighbours(pages: DataFrame, before: str, after: str) -> DataFrame:
    """Each page beside the nearest page before it for which ``before`` holds, and after it for which ``after`` does.

    Pages are sorted in ranges, so a large host spreads over many tasks. What
    lies in another range comes from a table with a row per range.
    """
    shown, place = F.struct(*SHOWN), F.struct(*BY_PATH)
    ends = pages.groupBy("range").agg(
        F.max_by(F.when(F.expr(before), shown), F.when(F.expr(before), place)).alias("last"),
        F.min_by(F.when(F.expr(after), shown), F.when(F.expr(after), place)).alias("first"))
    up, down = (Window.orderBy(x).rowsBetween(Window.unboundedPreceding, -1) for x in (F.asc("range"), F.desc("range")))
    ends = ends.select("range", F.last("last", ignorenulls=True).over(up).alias("earlier"),
                       F.last("first", ignorenulls=True).over(down).alias("later"))
    near = pages.withColumns({"before": _nearest(pages, before, False), "after": _nearest(pages, after, True)})
    return near.join(F.broadcast(ends), "range").withColumns(
        {"before": F.coalesce("before", "earlier"), "after": F.coalesce("after", "later")}).select(*pages.columns, "before", "after")


def _is_copy(page: list[int], weight: int, other: list[int], other_weight: int, shared: list[int]) -> bool:
    """Whether two pages share most of the text of one of them, where labels weigh nothing, or are equal."""
    both = sum(page[n] & 0xFFFF for n in shared)
    return 2 * both > min(weight, other_weight) or \
        len(page) == len(other) == len(shared) and both == weight == other_weight


def _with_copies(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Whether a page is the first and the last of a run of copies."""
    def apart(row: tuple, other: dict | None) -> bool:
        if other is None or other["host"] != row.host:
            return True
        page, lines = list(row.lines), list(other["lines"])
        return not _is_copy(page, row.weight, lines, other["weight"], common_lines(page, lines))

    for batch in batches:
        rows = list(batch.itertuples())
        yield batch.drop(columns=["before", "after"]).assign(
            starts=[apart(row, row.before) for row in rows], ends=[apart(row, row.after) for row in rows])


def _shared_lines(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    def nearness(path: str, other: dict) -> int:
        return next((n for n, (a, b) in enumerate(zip(path, other["path"])) if a != b), min(len(path), len(other["path"])))

    for batch in batches:
        rows = []
        for row in batch.itertuples():
            page = list(row.lines)
            near = [other for other in (row.before, row.after) if other is not None and other["host"] == row.host]
            for other in sorted(near, key=lambda other: -nearness(row.path, other)):
                lines = list(other["lines"])
                shared = common_lines(page, lines)
                # A page that has nothing of its own is no frame around another text either.
                if len(shared) < len(page) and not _is_copy(page, row.weight, lines, other["weight"], shared):
                    rows.append((row.page_id, shared))
                    break
        yield pd.DataFrame(rows, columns=["page_id", "shared"])


def main_text(pages: DataFrame) -> DataFrame:
    """``(page_id, url, text)``: the article of each page, with an empty line between blocks.

    ``pages`` has ``page_id``, ``url`` and ``html``; the whole page is read. Its
    text is every block outside menus, headers, footers, sidebars, notices,
    adverts, forms and comments, without the lines that the nearest page of the
    host shares which is not a copy. If all others are copies, or as good as
    copies because long lines of the frame outweigh the text, nothing is taken
    away. Blocks in marked articles always stay, and are the whole text
    if one article holds more than all that is left outside. A null
    or empty page has an empty text, a null address belongs to the host of
    pages without one, and repeated rows give repeated results.
    """
    own = pages.select(F.col("page_id").cast("long"), F.col("url").cast("string"), F.col("html").cast("string"))

    def outline(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in in_steps(batches, "html"):
            lines, weights, alone = zip(*(_outline(text_lines(html)) for html in batch.column("html").to_pylist()))
            yield pa.RecordBatch.from_arrays(
                [batch.column("page_id"), batch.column("url"), pa.array(lines, pa.list_(pa.int64())),
                 pa.array(weights, pa.int64()), pa.array(alone, pa.bool_())],
                names=["page_id", "url", "lines", "weight", "alone"])

    address = F.coalesce("url", F.lit(""))
    outlines = own.mapInArrow(outline, "page_id long, url string, lines array<long>, weight long, alone boolean").select(
        "page_id", F.lower(F.regexp_extract(address, "^[a-zA-Z]+://([^/?#]*)", 1)).alias("host"),
        F.regexp_extract(address, "^[a-zA-Z]+://[^/?#]*([^?#]*)", 1).alias("path"), "lines", "weight", "alone")
    ordered = stored(outlines.repartitionByRange(*BY_PATH).withColumn("range", F.spark_partition_id()), "outlines")
    runs = stored(_neighbours(ordered, "true", "true").mapInPandas(
        _with_copies, StructType([*ordered.schema, StructField("starts", BooleanType()), StructField("ends", BooleanType())])), "runs")
    shared = _neighbours(runs, "ends", "starts").where("not alone") \
        .mapInPandas(_shared_lines, "page_id long, shared array<int>").dropDuplicates(["page_id"])

    def article(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in in_steps(batches, "html"):
            texts = []
            for html, gone in zip(batch.column("html").to_pylist(), batch.column("shared").to_pylist()):
                lines = text_lines(html)
                gone = set(() if gone is None else gone)
                left = [line for n, line in enumerate(lines) if line[1] or n not in gone]
                alone = _article_alone(left)
                texts.append("\n\n".join(line for line, inside in left if inside or not alone))
            yield pa.RecordBatch.from_arrays([batch.column("page_id"), batch.column("url"), pa.array(texts, pa.string())],
                                             names=["page_id", "url", "text"])

    return own.join(shared, "page_id", "left").mapInArrow(article, "page_id long, url string, text string")
