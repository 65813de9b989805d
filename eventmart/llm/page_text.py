"""Main text of web pages, by markup and by comparing pages with near URLs.

A page is read as lines, one for each block of its markup. Lines in elements that never hold
an article (menus, footers, forms, adverts and the like) go. If the page marks its article, only
the lines in it count. Every page is compared with its neighbours in URL order on the same host:
the longest common subsequence of their lines is the site's template and is deleted. Markup
protects what articles may share: paragraphs, headings, lists, quotes and tables of a marked article stay.
Pages that mark an article are compared with each other, and so are those that don't.
Neighbours with the same URL or the same lines are copies of the page and say nothing about the
template, so each page is compared with the nearest other page before and after its copies.

Only hashes of lines are sorted by URL. Each task compares the pages of its range, and the pages
at the edges of ranges are compared afterwards, so a host may have any share of all pages.
"""

from __future__ import annotations

import hashlib
from bisect import bisect_left
from collections import Counter, defaultdict
from collections.abc import Iterator
from html.parser import HTMLParser

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eventmart.llm.frames import table
from eventmart.llm.url_filter import host_and_path
from eventmart.sources.lake import stored

ARTICLE = {"article", "main"}
VOID = {"area", "base", "br", "col", "embed", "hr", "img", "input", "link", "meta", "param", "source", "track", "wbr"}
INLINE = {"a", "abbr", "b", "bdi", "bdo", "cite", "code", "data", "del", "dfn", "em", "font", "i", "ins", "kbd", "mark", "q", "s", "samp",
          "small", "span", "strike", "strong", "sub", "sup", "time", "tt", "u", "var", "wbr", "img", "br"}
# Elements without article text.
FURNITURE = {"aside", "button", "canvas", "dialog", "footer", "form", "head", "iframe", "menu", "nav", "noscript", "object", "script",
             "select", "style", "svg", "template", "textarea", "title"}
# Class names, ids and roles that mark such elements, alone or followed by parts of COMPOUNDS or a number.
FURNITURE_NAMES = {"ad", "ads", "advert", "adverts", "advertisement", "banner", "breadcrumb", "breadcrumbs", "comment", "comments",
                   "complementary", "consent", "contentinfo", "cookie", "cookies", "disqus", "footer", "menu", "modal", "nav", "navbar",
                   "navigation", "newsletter", "notice", "notices", "popup", "promo", "related", "replies", "search", "share", "sidebar",
                   "social", "sponsor", "sponsored", "subscribe", "widget"}
COMPOUNDS = {"area", "articles", "bar", "block", "bottom", "box", "button", "buttons", "container", "content", "form", "header", "icon", "icons",
             "inner", "item", "items", "left", "link", "links", "list", "message", "overlay", "panel", "posts", "right", "section", "signup", "slot",
             "stories", "title", "toggle", "top", "unit", "wrap", "wrapper"}
HEADINGS = {"h1", "h2", "h3", "h4", "h5", "h6"}
# Elements before which an open paragraph ends.
ENDS_PARAGRAPH = {"address", "article", "aside", "blockquote", "center", "dd", "details", "dialog", "dir", "div", "dl", "dt", "fieldset", "figcaption",
                  "figure", "footer", "form", *HEADINGS, "header", "hgroup", "hr", "li", "main", "menu", "nav", "ol", "p", "pre", "search", "section",
                  "summary", "table", "ul"}
CELLS = {"td", "th"}
# What an open paragraph outside of them is not ended by.
SCOPES = {"button", "caption", "object", "table", "template", *CELLS}
LISTS = {"article", "aside", "blockquote", "details", "dl", "fieldset", "figure", "footer", "form", "header", "main", "menu", "nav", "ol", "section", "ul", *SCOPES}
# Elements that may lack an end tag: which open ones end before the next, and within what.
SIBLINGS = {"li": ({"li"}, LISTS), "dt": ({"dt", "dd"}, LISTS), "dd": ({"dt", "dd"}, LISTS), "td": (CELLS, {"table"}), "th": (CELLS, {"table"}),
            "tr": ({"tr"}, {"table"}), **dict.fromkeys(("tbody", "tfoot"), ({"thead", "tbody"}, {"table"}))}
# Elements that hold an article's text.
TEXT_BLOCKS = {"blockquote", "caption", "dd", "dt", "figcaption", *HEADINGS, "li", "p", "pre", *CELLS}
# Most copies of a page that are written in one batch.
COPIES_AT_ONCE = 1000
IN_HEAD = {"base", "head", "link", "meta", "noscript", "script", "style", "template", "title"}


def named_furniture(tag: str, attrs: list[tuple[str, str | None]], in_article: bool) -> bool:
    """Whether an element's class, role or id marks it as furniture. Ids of headings, and in an
    article those of all but plain ``div`` elements, are targets of links and say nothing."""
    given = {key: (value or "").lower().split() for key, value in attrs if key in ("class", "id", "role")}
    if tag in HEADINGS or in_article and (tag != "div" or "section" in given.get("class", ())):
        given.pop("id", None)
    for name in (name for names in given.values() for name in names):
        first, *rest = name.replace("_", "-").split("-")
        if first in FURNITURE_NAMES and all(not part or part[0].isdigit() or part in COMPOUNDS or part in FURNITURE_NAMES for part in rest):
            return True
    return False


class _Lines(HTMLParser):
    """Reads a page into lines: (text, whether it lies in the article, and in a text block). Elements without an end
    tag end as HTML has it: at the next sibling or block, or with their parent."""

    def __init__(self) -> None:
        super().__init__(convert_charrefs=True)
        self.lines: list[tuple[str, bool, bool]] = []
        self.text: list[str] = []
        # Open elements: (tag, whether it is furniture, whether it is an article).
        self.open: list[tuple[str, bool, bool]] = []
        self.tags: Counter[str] = Counter()
        self.skipped = self.article = 0

    def end_line(self) -> None:
        line = " ".join("".join(self.text).split())
        if line:
            self.lines.append((line, self.article > 0, any(self.tags[tag] for tag in TEXT_BLOCKS)))
        self.text.clear()

    def begin(self, tag: str, furniture: bool, article: bool) -> None:
        self.open.append((tag, furniture, article))
        self.tags[tag] += 1
        self.skipped += furniture
        self.article += article

    def end(self, tags: set[str], within: set[str] = frozenset()) -> None:
        """End the innermost open element of ``tags`` with all that is open in it, unless it lies
        outside an element of ``within``. Only its own end tag ends an article."""
        if not any(self.tags[tag] for tag in tags):
            return
        for at in range(len(self.open) - 1, -1, -1):
            tag, _, article = self.open[at]
            if tag in tags:
                for gone, furniture, inside in self.open[at:]:
                    self.tags[gone] -= 1
                    self.skipped -= furniture
                    self.article -= inside
                del self.open[at:]
                return
            if tag in within or article and not tags & ARTICLE:
                return

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        if tag == "br":
            self.text.append(" ")
        if tag not in INLINE:
            self.end_line()
        if tag not in IN_HEAD:
            self.end({"head"})
        if tag in ENDS_PARAGRAPH:
            self.end({"p"}, SCOPES)
        if tag in HEADINGS and self.open and self.open[-1][0] in HEADINGS:
            self.end(HEADINGS)
        if tag in SIBLINGS:
            self.end(*SIBLINGS[tag])
        if tag in VOID:
            return
        furniture = (tag in FURNITURE or tag == "header" and not self.article
                     or tag not in ("html", "body") and named_furniture(tag, attrs, self.article > 0))
        article = tag in ARTICLE and not furniture
        if article and self.skipped:  # an element before it was left open
            self.open = [(name, False, inside) for name, _, inside in self.open]
            self.skipped = 0
        if furniture and not self.skipped:
            self.end_line()
        if tag not in INLINE or furniture or self.skipped:
            self.begin(tag, furniture, article)

    def handle_startendtag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        self.handle_starttag(tag, attrs)
        if tag not in VOID:
            self.handle_endtag(tag)

    def handle_endtag(self, tag: str) -> None:
        if tag not in INLINE:
            self.end_line()
            self.end({tag}, SCOPES - {tag} if tag not in ("caption", "tbody", "tfoot", "thead", "tr", "table") else {"table"} - {tag})
        elif self.tags[tag]:
            # Blocks that were begun in it stay open.
            at = max(at for at, (name, _, _) in enumerate(self.open) if name == tag)
            self.skipped -= self.open.pop(at)[1]
            self.tags[tag] -= 1

    def handle_data(self, data: str) -> None:
        if not self.skipped:
            self.text.append(data)


def judged_lines(html: str | None) -> tuple[list[tuple[str, bool]], bool]:
    """A page's lines outside its furniture, each with whether it stays even if neighbours share it, and
    whether they are those of a marked article. An article without text blocks keeps all its lines."""
    reader = _Lines()
    reader.feed(html or "")
    reader.close()
    reader.end_line()
    article = [(line, block) for line, inside, block in reader.lines if inside]
    if not article:
        return [(line, False) for line, _, _ in reader.lines], False
    plain = not any(block for _, block in article)
    return [(line, block or plain) for line, block in article], True


def page_lines(html: str | None) -> tuple[list[str], bool]:
    """A page's lines outside its furniture, and whether they are those of a marked article."""
    lines, marked = judged_lines(html)
    return [line for line, _ in lines], marked


def common_lines(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Indices in ``a`` of a longest common subsequence of two arrays of line hashes.

    Takes each line of ``a`` to its places in ``b`` and finds the longest rising run of places.
    """
    places = defaultdict(list)
    for place in range(len(b) - 1, -1, -1):
        places[b[place]].append(place)
    ends: list[int] = []
    tails: list[tuple | None] = []
    for i, line in enumerate(a):
        for place in places.get(line, ()):
            k = bisect_left(ends, place)
            link = (i, tails[k - 1] if k else None)
            if k == len(ends):
                ends.append(place)
                tails.append(link)
            else:
                ends[k], tails[k] = place, link
    found, link = [], tails[-1] if tails else None
    while link:
        found.append(link[0])
        link = link[1]
    return np.array(found[::-1], np.int64)


def template_lines(own: bytes, other: bytes | None) -> set[int]:
    """Lines of a page, given as packed hashes, that its neighbour shares; none if there is no
    neighbour or the two are equal."""
    if not other or own == other:
        return set()
    return set(common_lines(*(np.frombuffer(lines, np.uint64).tolist() for lines in (own, other))).tolist())


def _hashed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Map (page, html, host, path, address) to the hashes of a page's lines and whether it marks its article."""
    for batch in batches:
        packed, marked = [], []
        for html in batch.column(1):
            lines, article = page_lines(html.as_py())
            packed.append(b"".join(hashlib.blake2b(line.encode("utf-8", "replace"), digest_size=8).digest() for line in lines))
            marked.append(article)
        yield pa.RecordBatch.from_arrays([batch.column(0), *batch.columns[2:], pa.array(packed, pa.binary()), pa.array(marked, pa.bool_())],
                                         ["page", "host", "path", "address", "lines", "marked"])


def copies(a: dict, b: dict) -> bool:
    """Whether two neighbours have the same URL or the same lines."""
    return a["host"] == b["host"] and (a["address"] == b["address"] or a["lines"] == b["lines"])


def lines_beside(page: dict, other: dict | None) -> bytes | None:
    """The lines of a neighbour on the same host."""
    return other["lines"] if other and other["host"] == page["host"] else None


def _compared(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Compare the pages of a sorted range with the nearest ones that are no copies. Pages whose
    copies reach an end of the range keep their lines, and the range's last row tells its ends."""
    first = before = last = None  # the first page, the page before the current copies, the newest page
    after_first = None
    pages: dict[bytes, list[int]] = defaultdict(list)

    def done(after: dict | None) -> Iterator[pa.RecordBatch]:
        head, tail = before is None, after is None
        for lines, same in pages.items():
            shared = sorted(template_lines(lines, lines_beside(last, before)) | template_lines(lines, lines_beside(last, after)))
            if shared or head or tail:
                row = {"shared": shared, "lines": lines if head or tail else None, "head": head, "tail": tail, "range": last["range"]}
                for at in range(0, len(same), COPIES_AT_ONCE):
                    yield pa.RecordBatch.from_pylist([{"page": page, **row} for page in same[at:at + COPIES_AT_ONCE]], _COMPARED)

    for batch in batches:
        for page in batch.to_pylist():
            first = first or page
            if last and not copies(last, page):
                yield from done(page)
                after_first = after_first or page
                before = last
                pages.clear()
            pages[page["lines"]].append(page["page"])
            last = page
    if last:
        yield from done(None)
        ends = {"first": first, "last": last, "before": lines_beside(last, before), "after": lines_beside(first, after_first), "whole": before is None}
        yield pa.RecordBatch.from_pylist([{"range": last["range"], "ends": ends}], _COMPARED)


_PAGE = pa.struct([("host", pa.string()), ("address", pa.int64()), ("lines", pa.binary())])
_COMPARED = pa.schema([("page", pa.int64()), ("shared", pa.list_(pa.int32())), ("lines", pa.binary()), ("head", pa.bool_()), ("tail", pa.bool_()), ("range", pa.int32()),
                       ("ends", pa.struct([("first", _PAGE), ("last", _PAGE), ("before", pa.binary()), ("after", pa.binary()), ("whole", pa.bool_())]))])


def lines_outside(ranges: list[dict], near: str, far: str, inner: str) -> list[bytes | None]:
    """For each range in turn, the nearest lines in earlier ones that are no copies of its ``near``
    page. ``far`` is a range's other end, and ``inner`` what lies before the copies there."""
    found, end, beyond = [], None, None
    for ends in ranges:
        found.append(beyond if end and copies(end, ends[near]) else lines_beside(ends[near], end))
        end, beyond = ends[far], found[-1] if ends["whole"] else ends[inner]
    return found


def _at_ends(outside: Broadcast):
    """Compare pages at the ends of ranges with those that ``outside`` has for their range."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = []
            for r in batch.to_pylist():
                before, after = outside.value[r["range"]]
                shared = {*r["shared"], *template_lines(r["lines"], before if r["head"] else None), *template_lines(r["lines"], after if r["tail"] else None)}
                rows.append({"page": r["page"], "shared": sorted(shared)})
            yield pa.RecordBatch.from_pylist(rows, pa.schema([("page", pa.int64()), ("shared", pa.list_(pa.int32()))]))

    return run


def template_of_pages(pages: DataFrame) -> DataFrame:
    """``page`` and ``shared``, the indices of its template lines, for pages that have any.

    ``pages`` has the columns ``page`` (a long that tells pages apart), ``url`` and ``html``.
    """
    host, path = host_and_path(F.col("url"))
    hashed = stored(pages.select("page", "html", host.alias("host"), path.alias("path"), F.xxhash64("url").alias("address"))
                    .mapInArrow(_hashed, "page long, host string, path string, address long, lines binary, marked boolean")
                    .where("length(lines) > 0 AND host != ''").withColumn("host", F.concat_ws(" ", "host", "marked")).drop("marked"), "page-lines")
    order = ["host", "path", "address", "page"]
    end = "struct<host:string,address:long,lines:binary>"
    compared = stored(hashed.repartitionByRange(*order).sortWithinPartitions(*order).select("page", "host", "address", "lines", F.spark_partition_id().alias("range"))
                      .mapInArrow(_compared, "page long, shared array<int>, lines binary, head boolean, tail boolean, range int, "
                                  f"ends struct<first:{end},last:{end},before:binary,after:binary,whole:boolean>"), "compared-pages")
    # The driver sees one row per range.
    ranges = {r.range: r.ends.asDict(recursive=True) for r in compared.where("ends IS NOT NULL").select("range", "ends").orderBy("range").collect()}
    before = lines_outside(list(ranges.values()), "first", "last", "before")
    after = lines_outside(list(ranges.values())[::-1], "last", "first", "after")[::-1]
    outside = pages.sparkSession.sparkContext.broadcast(dict(zip(ranges, zip(before, after))))
    ends = compared.where("head OR tail").select("page", "shared", "lines", "head", "tail", "range").mapInArrow(_at_ends(outside), "page long, shared array<int>")
    return compared.where("NOT (head OR tail)").select("page", "shared").union(ends).where(F.size("shared") > 0)


def main_text(pages: DataFrame, id_column: str = "page_id", url_column: str = "url", html_column: str = "html") -> DataFrame:
    """The main text of every page.

    Returns one row per row of ``pages``: ``page_id``, ``url`` and ``text``: its blocks in page
    order, joined by newlines, with character references decoded and white space inside a block
    turned into one space; empty if there is none, as for null and blank pages. A page without a
    URL or host has no neighbours and is judged by its markup. Repeated rows get the same text.
    Other columns are ignored.
    """
    rows = pages.select(F.col(id_column).cast("long").alias("page_id"), F.col(url_column).cast("string").alias("url"), F.col(html_column).cast("string").alias("html"))
    rows = rows.withColumn("page", F.xxhash64("page_id", "url", "html"))
    template = template_of_pages(rows).groupBy("page").agg(F.flatten(F.collect_set("shared")).alias("shared"))

    def texts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = []
            for html, shared in zip(batch.column(2), batch.column(3)):
                gone = set(shared.as_py() or ())
                found.append("\n".join(line for i, (line, stays) in enumerate(judged_lines(html.as_py())[0]) if stays or i not in gone))
            yield pa.RecordBatch.from_arrays([batch.column(0), batch.column(1), pa.array(found, pa.string())], ["page_id", "url", "text"])

    return rows.join(template, "page", "left").select("page_id", "url", "html", "shared").mapInArrow(texts, "page_id long, url string, text string")


def page_main_texts(spark: SparkSession, root: str) -> DataFrame:
    """Main text of every page and its length."""
    return main_text(table(spark, root, "pages")).withColumn("n_chars", F.length("text").cast("long"))
