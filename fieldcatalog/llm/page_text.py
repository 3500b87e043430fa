"""Main text of web pages.

Pages of one site share their template. A page is paired with the one whose URL
path is nearest on the same host and that isn't a copy of it, the text lines of
both are aligned by their longest common subsequence, and lines they share are
template and go. A page that has only copies beside it keeps its lines.
Markup then judges what is left: text inside an article is never taken for
template, and menus, headers, footers, sidebars, notices, adverts, forms and
comments go even if their words differ from page to page.
"""

from __future__ import annotations

import html
import re
from collections.abc import Iterator
from functools import reduce

import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from fieldcatalog.llm.url_rules import url_host, url_path
from fieldcatalog.operators.numbering import number_rows
from fieldcatalog.operators.scan import exclusive_scan
from fieldcatalog.session import materialize
from fieldcatalog.sources.tables import read_table

TAG = re.compile(r"<!--.*?(?:-->|$)|<[!?][^>]*>|<(/?)([a-zA-Z][^\s/>]*)((?:[^>\"']|\"[^\"]*\"|'[^']*')*)>", re.S)
NAMED = re.compile(r"\b(?:class|id|role)\s*=\s*(?:\"([^\"]*)\"|'([^']*)'|([^\s>]+))", re.I)
#: Elements whose content isn't shown as text.
HIDDEN = {"script", "style", "noscript", "template", "textarea", "title", "svg", "iframe", "object"}
#: Elements around the main text.
AROUND = {"nav", "header", "footer", "aside", "form", "menu", "dialog", "button", "select", "head"}
ARTICLE = {"article", "main"}
#: Pages are copies if lines with this share of their characters are the same.
COPY = 0.9
#: Longer lines count as so many characters in that share; one less than a power of two.
LONGEST = 0xFFFF
VOID = {"area", "base", "br", "col", "embed", "hr", "img", "input", "link", "meta", "param", "source", "track", "wbr"}
INLINE = {
    "a", "abbr", "acronym", "b", "bdi", "bdo", "big", "br", "cite", "code", "data", "del", "dfn", "em", "font", "i", "img", "ins", "kbd",
    "label", "mark", "q", "s", "samp", "small", "span", "strike", "strong", "sub", "sup", "time", "tt", "u", "var", "wbr",
}
#: Words in class, id or role that name parts around the main text.
PARTS = re.compile(
    r"(?:^|[\s_-])(?:ad|ads|advert|adverts|advertisement|sponsored|promo|banner|nav|navbar|navigation|menu|breadcrumbs?|header|masthead|footer|"
    r"sidebar|aside|cookies?|consent|notice|popup|modal|newsletter|subscribe|signup|login|search|share|sharing|social|related|comments?|replies|disqus|"
    r"contentinfo|complementary)(?:$|[\s_-])",
    re.I,
)


def page_lines(page: str | None) -> list[tuple[str, bool, bool]]:
    """(text, in an article, around) of every block; ``around`` holds for text
    that is marked as a part around the main text, also within an article.
    White space and line breaks in a block become one space, character
    references are decoded, empty blocks are left out."""
    lines: list[tuple[str, bool, bool]] = []
    text: tuple[list[str], list[str]] = [], []  # main text, and parts around it
    stack: list[tuple[str, bool, bool]] = []  # element, around the text, in an article
    around = article = False
    at, page = 0, page or ""

    def close() -> None:
        for part, outer in zip(text, (False, True)):
            if line := " ".join(html.unescape("".join(part)).split()):
                lines.append((line, article and not outer, outer))
            part.clear()

    while True:
        tag = TAG.search(page, at)
        text[around].append(page[at : tag.start() if tag else len(page)])
        if not tag:
            break
        at = tag.end()
        name = (tag[2] or "").lower()
        if not name:
            continue
        if name not in INLINE and name not in HIDDEN:
            close()
        elif name == "br":
            text[around].append(" ")
        if tag[1]:
            for k in range(len(stack) - 1, -1, -1):
                if stack[k][0] == name:
                    del stack[k:]
                    break
            around, article = stack[-1][1:] if stack else (False, False)
        elif name in HIDDEN:
            end = re.compile(rf"</{re.escape(name)}\s*>", re.I).search(page, at)
            at = end.end() if end else len(page)
        elif name not in VOID and not tag[3].endswith("/"):
            named = " ".join(a or b or c for a, b, c in NAMED.findall(tag[3]))
            # An article's own header holds its title.
            around = around or name in AROUND and not (name == "header" and article) or bool(named and name not in ("html", "body", *ARTICLE) and PARTS.search(named))
            article = article or name in ARTICLE
            stack.append((name, around, article))
    close()
    return lines


def shared_lines(own: list[int], other: list[int]) -> set[int]:
    """Positions in ``own`` of a longest common subsequence. Each row of the
    comparison is one integer whose zero bits mark where it grows."""
    where: dict[int, int] = {}
    for j, x in enumerate(other):
        where[x] = where.get(x, 0) | 1 << j
    full = (1 << len(other)) - 1
    rows = [full]
    for x in own:
        v = rows[-1]
        u = v & where.get(x, 0)
        rows.append((v + u | v - u) & full)
    i, j, shared = len(own), len(other), set()
    while i and j:
        bit = 1 << (j - 1)
        if rows[i] & bit:
            j -= 1
        elif not rows[i - 1] & bit:
            i -= 1
        else:
            i, j = i - 1, j - 1
            shared.add(i)
    return shared


def _marks(lines: list[tuple[str, bool, bool]]) -> list[int]:
    """A number for each line outside an article and one for the whole article:
    a hash, and in the lowest bits the length. Parts around the main text have
    length 0, as they don't tell copies from other pages."""
    number = lambda text, size, seed=0: (xxhash.xxh3_64_intdigest(text, seed) & ~LONGEST | min(size, LONGEST)) - 2**63
    article = "\n".join(t for t, inside, _ in lines if inside)
    marks = [number(t, 0 if around else len(t)) for t, inside, around in lines if not inside]
    return marks + [number(article, len(article), 1)] if article else marks


def main_text(page: str | None, neighbour: list[int] | None) -> str:
    """Text of the page without the lines shared with the neighbouring page,
    given by its marks, and without parts marked as around the text. If there
    is an article, it is the text, and whole."""
    lines = page_lines(page)
    shared = shared_lines(_marks(lines), neighbour or [])
    outside = [(t, around) for t, inside, around in lines if not inside]
    left = [t for k, (t, around) in enumerate(outside) if k not in shared and not around]
    return "\n".join([t for t, inside, _ in lines if inside] or left)


def _alike(a: Column, b: Column) -> Column:
    """Whether two pages, given by their marks, are copies of each other."""
    chars = lambda marks: F.aggregate(marks, F.lit(0).cast("long"), lambda n, x: n + x.bitwiseAND(F.lit(LONGEST).cast("long")))
    return F.coalesce(chars(F.array_intersect(a, b)) >= COPY * chars(F.array_union(a, b)), F.lit(False))


def neighbours(pages: DataFrame, marks: DataFrame) -> DataFrame:
    """(page_id, marks): for every page with marks those of the next page on
    its host, in the order of URL paths, that isn't a copy of it, or else of
    the last such page before. Pages whose host has no other are left out.

    Copies follow each other in runs of any length, so the search goes from
    run to run."""
    keys = pages.where("page_id is not null").select("page_id", url_host(F.col("url")).alias("host"), url_path(F.col("url")).alias("path")).dropDuplicates(["page_id"])
    numbered = number_rows(keys, [F.col("host"), F.col("path"), F.col("page_id")]).select("position", "host", "page_id")
    order = materialize(numbered.where("host is not null").join(marks, "page_id", "left"), "page-order")
    before = order.select((F.col("position") + 1).alias("position"), "host", F.col("marks").alias("_before"))
    start = F.when(~_alike(F.col("marks"), F.col("_before")), F.col("position"))
    starts = order.join(before, ["position", "host"], "left").select("position", "host", start.alias("start"), (-F.col("position")).alias("back"))
    runs = exclusive_scan(exclusive_scan(starts, ["host"], "position", {"begun": ("start", "max")}), ["host"], "back", {"next": ("start", "min")})
    runs = materialize(runs.select("position", "next", (F.greatest("start", "begun") - 1).alias("previous")), "page-runs")

    left, found = order.where("marks is not null"), []
    for way in ("next", "previous"):
        steps = runs.select("position", F.col(way).alias("at"))
        others = order.join(steps, "position").select("host", F.col("position").alias("at"), F.col("marks").alias("others"), F.col("at").alias("on"))
        trying = left.join(steps, "position")
        while True:
            tried = trying.join(others, ["host", "at"]).withColumn("alike", _alike(F.col("marks"), F.col("others")))
            # The next step needs a page's own marks, the result those of its neighbour.
            tried = materialize(tried.select("position", "host", "page_id", "on", "alike", F.when(F.col("alike"), F.col("marks")).otherwise(F.col("others")).alias("marks")), "neighbours")
            if tried.isEmpty():
                break
            found.append(tried.where("not alike").select("page_id", "marks"))
            trying = tried.where("alike").select("position", "host", "page_id", "marks", F.col("on").alias("at"))
        left = reduce(lambda pages, some: pages.join(some, "page_id", "left_anti"), found, left)
    return reduce(DataFrame.union, found, order.select("page_id", "marks").limit(0))


def page_texts(pages: DataFrame) -> DataFrame:
    """(page_id, url, text, n_chars) of every row; null or empty pages have
    an empty text, repeated rows stay."""

    def mark(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            marks = [_marks(page_lines(p)) for p in batch.column(1).to_pylist()]
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(marks, pa.list_(pa.int64()))], names=["page_id", "marks"])

    def extract(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = [main_text(p, m) for p, m in zip(batch.column(2).to_pylist(), batch.column(3).to_pylist())]
            yield pa.RecordBatch.from_arrays([batch.column(0), batch.column(1), pa.array(texts, pa.string())], names=["page_id", "url", "text"])

    kind = pages.schema["page_id"].dataType.simpleString()
    marked = pages.select("page_id", "html").mapInArrow(mark, f"page_id {kind}, marks array<long>").where(F.size("marks") > 0)
    # The marks of all pages are too many to send to every task.
    beside = neighbours(pages, marked.dropDuplicates(["page_id"])).select(F.col("page_id").alias("_page"), "marks").hint("merge")
    rows = pages.select("page_id", "url", "html").join(beside, F.col("page_id") == F.col("_page"), "left").select("page_id", "url", "html", "marks")
    return rows.mapInArrow(extract, f"page_id {kind}, url string, text string").withColumn("n_chars", F.length("text").cast("long"))


def page_texts_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Main text of every page."""
    return page_texts(read_table(spark, data_dir, "pages"))
