"""Main text of web pages: elements that recur across a host's pages are its template.

Each page is parsed once into text blocks and the elements around them, each with
a hash of its content and the blocks that it covers.  Spark counts on how many
different articles of a host an element occurs; one that occurs on many of them is
template, and its blocks go.  Many means ``MANY_ARTICLES``, whatever the size of the
host, or most articles of a small host.  Texts below ``TELLING_WORDS`` recur by
chance ("Yes."), and articles quote the same paragraphs: within an article only
containers (``CONTAINERS``) go by number, while a short text, paragraph, heading or
list item must stand on most of the host's articles.
Copies of one article count once (pages are told apart by their two longest blocks),
so an article published under many addresses isn't mistaken for a template.
Elements that are page furniture by their tag, role or a whole class name give no
text.  If all of a page's article and main elements stand in furniture (a form
around the whole page, a class that only sounds like it), the elements around
them are no furniture; beside another article they are teasers or comments.

Tags are read as browsers do: a quote opens a value only after ``=``, and a tag or
value that never ends takes the rest of the page.  Parsing is linear in the page's
length, however long it is or deeply its elements are nested.

Recurring elements are joined to the pages by host and element, so a host may have
any number of them.

Null, empty and tag-free pages are parsed like any other; a page without text
yields an empty string.  Pages without a host have no template.  Repeated rows
each give their own result.
"""

from __future__ import annotations

import html
import re
import zlib
from collections import Counter
from collections.abc import Iterator
from itertools import accumulate

import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from claimweave.llm.shared import read_table, text_or_empty, written

MIN_PAGES = 4
MIN_SHARE = 0.7
MANY_ARTICLES = 10
TELLING_WORDS = 5

SILENT = {"script", "style", "noscript", "template", "svg", "math", "iframe", "object", "canvas",
          "head", "title", "textarea"}
FURNITURE = {"nav", "footer", "aside", "form", "menu", "dialog", "button", "select"}
FURNITURE_ROLES = {"navigation", "banner", "contentinfo", "complementary", "search", "dialog", "alert",
                   "alertdialog", "menu", "menubar", "form"}
FURNITURE_NAMES = {"ad", "ads", "advert", "adverts", "advertisement", "banner", "sponsor", "sponsored", "promo",
                   "cookie", "cookies", "consent", "gdpr", "notice", "popup", "modal", "overlay", "nav", "navbar",
                   "navigation", "menu", "breadcrumb", "breadcrumbs", "sidebar", "footer", "comment", "comments",
                   "disqus", "respond", "reply", "share", "sharing", "social", "newsletter", "subscribe", "signup",
                   "login", "related", "recommended", "widget", "pagination", "site-header", "site-footer", "site-navigation",
                   "main-navigation", "cookie-banner", "cookie-notice", "related-posts", "share-buttons", "comments-area"}
ARTICLES = {"article", "main"}
VOID = {"area", "base", "br", "col", "embed", "hr", "img", "input", "link", "meta", "source", "track", "wbr"}
INLINE = {"a", "abbr", "acronym", "b", "bdi", "bdo", "big", "cite", "code", "data", "del", "dfn", "em", "font", "i",
          "ins", "kbd", "label", "mark", "q", "rp", "rt", "ruby", "s", "samp", "small", "span", "strike", "strong",
          "sub", "sup", "time", "tt", "u", "var"}
#: An opening tag of the key ends an open element of the values.
ENDS = {"li": {"li"}, "dt": {"dt", "dd"}, "dd": {"dt", "dd"}, "tr": {"tr", "td", "th"}, "td": {"td", "th"},
        "th": {"td", "th"}, "option": {"option"}}
SCOPES = {"ul", "ol", "dl", "table", "article", "section", "div", "body"}

#: Elements of an article that are template if enough articles share them.
CONTAINERS = {"div", "section", "aside"}

TAG = re.compile(r"""<!--.*?(?:-->|\Z)|<[!?][^>]*+(?:>|\Z)|<(/?)([a-zA-Z][^\s/>]*+)
    ((?:[^>=]++|=\s*+(?:"[^"]*+(?:"|\Z)|'[^']*+(?:'|\Z))?+)*+)(?:>|\Z)""", re.S | re.X)
ATTRIBUTE = re.compile(r"""([^\s/=>]++)(?:\s*+=\s*+(?:"([^"]*+)(?:"|\Z)|'([^']*+)(?:'|\Z)|([^\s>]*+)))?+""")


class Element:
    """An open or closed element; the flags of its parent are handed down when it opens."""

    __slots__ = ("tag", "parent", "silent", "furniture", "in_furniture", "has_article", "in_article", "words", "hash",
                 "digest", "first", "last", "left_out")

    def __init__(self, tag: str, parent: Element | None, silent: bool, furniture: bool, first: int):
        self.tag, self.parent, self.silent, self.furniture, self.has_article = tag, parent, silent, furniture, False
        self.in_furniture = furniture or parent is not None and parent.in_furniture
        self.in_article = tag in ARTICLES or parent is not None and parent.in_article
        self.words, self.hash, self.digest, self.first, self.last, self.left_out = 0, xxhash.xxh64(tag), 0, first, first, False


def _is_furniture(tag: str, attributes: str, in_article: bool) -> bool:
    if tag in FURNITURE or tag == "header" and not in_article:
        return True
    if not attributes or tag in ("html", "body"):
        return False
    for name, *values in ATTRIBUTE.findall(attributes):
        name, value = name.lower(), "".join(values).lower()
        if name == "hidden" or name == "aria-hidden" and value == "true" or name == "role" and value in FURNITURE_ROLES:
            return True
        if name in ("class", "id") and FURNITURE_NAMES.intersection(value.split()):
            return True
    return False


def parse_page(page: str) -> tuple[list[str], list[tuple[int, int, int]]]:
    """Text blocks of a page in order, and its elements: marked hash, first and last block."""
    found: list[tuple[str, Element | None]] = []
    elements: list[Element] = []  # in order of their opening tags, so parents come first
    stack: list[Element] = []
    open_tags: Counter[str] = Counter()
    text: list[str] = []
    free_article = False  # an article or main element outside all furniture

    def end_block() -> None:
        if text:
            words = " ".join(html.unescape("".join(text)).split())
            text.clear()
            if words:
                found.append((words, stack[-1] if stack else None))
                if stack:
                    stack[-1].hash.update(words)
                    stack[-1].words += words.count(" ") + 1

    def close(depth: int) -> None:
        while len(stack) > depth:
            element = stack.pop()
            open_tags[element.tag] -= 1
            element.last = len(found)
            element.digest = element.hash.intdigest() - (1 << 63)
            if stack:  # furniture that changes from page to page doesn't tell the elements around it apart
                own = element.tag.encode() if element.furniture and not element.has_article else \
                    element.digest.to_bytes(8, "little", signed=True)
                stack[-1].hash.update(own)
                stack[-1].words += element.words

    def last(tags: set[str], within: set[str] = frozenset()) -> int:
        if any(open_tags[tag] for tag in tags):
            for depth in range(len(stack) - 1, -1, -1):
                if stack[depth].tag in tags:
                    return depth
                if stack[depth].tag in within:
                    break
        return -1

    at, size = 0, len(page)
    while at < size:
        match = TAG.search(page, at)
        stop = match.start() if match else size
        if stop > at and not (stack and stack[-1].silent):
            text.append(page[at:stop])
        if not match:
            break
        at = match.end()
        closing, tag, attributes = match[1], (match[2] or "").lower(), match[3]
        if not tag:
            continue
        if tag in VOID:
            text.append(" ")
            if tag == "hr":
                end_block()
            continue
        if closing:
            depth = last({tag})
            if depth >= 0:
                end_block()
                close(depth)
            elif tag not in INLINE:
                end_block()
            continue
        above = stack[-1] if stack else None
        within = above is not None and above.silent
        silent = within or tag in SILENT
        furniture = not silent and _is_furniture(tag, attributes, above is not None and above.in_article)
        if tag in INLINE and (within or not furniture):
            continue
        end_block()
        if tag in ("script", "style", "textarea", "title"):  # their content is no markup
            end = re.compile(f"</{tag}", re.I).search(page, at)
            at = end.start() if end else size
        if tag not in INLINE:
            depth = last(ENDS[tag], SCOPES) if tag in ENDS else last({"p"}, SCOPES)
            if depth >= 0:
                close(depth)
        if not attributes.endswith("/") or tag not in ("svg", "math"):
            element = Element(tag, stack[-1] if stack else None, silent, furniture, len(found))
            stack.append(element)
            elements.append(element)
            open_tags[tag] += 1
            if tag in ARTICLES and not silent:
                free_article = free_article or not element.in_furniture
                while element and not element.has_article:
                    element.has_article, element = True, element.parent
    end_block()
    close(0)

    for element in elements:
        element.left_out = element.furniture and (free_article or not element.has_article) \
            or element.parent is not None and element.parent.left_out
    kept = [around is None or not around.left_out for _, around in found]
    number = list(accumulate(kept, initial=0))  # how many kept blocks stand before each block

    def marked(element: Element) -> int:
        """The hash; its lowest bit tells whether a number of articles alone makes the element template."""
        telling = element.words >= TELLING_WORDS and element.tag in CONTAINERS if element.in_article else \
            free_article or element.words >= TELLING_WORDS
        return element.digest & ~1 | telling

    return [words for (words, _), keep in zip(found, kept) if keep], [
        (marked(e), number[e.first], number[e.last] - 1) for e in elements
        if e.tag not in ("html", "body") and number[e.first] < number[e.last]]


ELEMENTS = pa.list_(pa.struct([("hash", pa.int64()), ("first", pa.int32()), ("last", pa.int32())]))
PARSED = ("page_id long, url string, article long, blocks binary, "
          "elements array<struct<hash: long, first: int, last: int>>")


def _parse(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        pages = [parse_page(page.as_py()) for page in batch.column(2)]
        longest = (sorted(blocks, key=len)[-2:] for blocks, _ in pages)
        article = [xxhash.xxh64_intdigest("\n".join(texts)) - (1 << 63) for texts in longest]
        elements = pa.array([[dict(zip(("hash", "first", "last"), e)) for e in found] for _, found in pages], ELEMENTS)
        packed = pa.array([zlib.compress("\n".join(blocks).encode(), 1) for blocks, _ in pages], pa.binary())
        yield pa.RecordBatch.from_arrays([batch.column(0), batch.column(1), pa.array(article, pa.int64()), packed, elements],
                                         names=["page_id", "url", "article", "blocks", "elements"])


def _join_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Unpacks each page's blocks (a block holds no line break) and leaves out the ranges of its template elements."""
    for batch in batches:
        texts = []
        for packed, cuts in zip(batch.column(2), batch.column(3).to_pylist()):
            text = zlib.decompress(packed.as_py()).decode()
            if cuts:
                blocks, kept, at = text.split("\n"), [], 0
                for cut in cuts:  # in order of their first blocks
                    kept += blocks[at:cut["first"]]
                    at = max(at, cut["last"] + 1)
                text = "\n".join(kept + blocks[at:])
            texts.append(text)
        yield pa.RecordBatch.from_arrays([batch.column(0), batch.column(1), pa.array(texts, pa.string())], names=["page_id", "url", "text"])


def template_elements(parsed: DataFrame) -> DataFrame:
    """``host`` (its hash) and ``hash``: the elements that recur on many of its articles."""
    known = parsed.where(F.col("host").isNotNull())
    articles = known.select("host", "article").distinct().groupBy("host").agg(F.count("*").alias("n_articles"))
    elements = known.select("host", "article", F.explode(F.array_distinct("elements.hash")).alias("hash"))
    counted = elements.distinct().groupBy("host", "hash").agg(F.count("*").alias("n")).where(F.col("n") >= MIN_PAGES)
    many = (F.col("n") >= MANY_ARTICLES) & (F.col("hash").bitwiseAND(F.lit(1)) == 1)
    return counted.join(articles, "host").where(many | (F.col("n") >= MIN_SHARE * F.col("n_articles"))).select("host", "hash")


def extract(pages: DataFrame) -> DataFrame:
    """``page_id``, ``url`` and the main ``text`` of each page.

    Texts are shuffled once, packed, and without hashes: the template elements of a
    page reach it as the numbers of the blocks that they cover.
    """
    raw = pages.select(F.col("page_id").cast("long"), F.col("url").cast("string"), text_or_empty("html").alias("html"))
    host = F.regexp_extract("url", r"^[A-Za-z][\w+.-]*://(?:[^/?#@]*@)?([^/?#:]*)", 1)
    parsed = written(raw.mapInArrow(_parse, PARSED).withColumns({
        "host": F.when(host != "", F.xxhash64(host)), "row": F.monotonically_increasing_id()}), "page-blocks")
    # Once written, the templates have a known size: Spark broadcasts them if they are small.
    elements = parsed.select("row", "host", F.inline("elements"))
    found = elements.join(written(template_elements(parsed), "page-templates"), ["host", "hash"]).groupBy("row").agg(
        F.sort_array(F.collect_set(F.struct("first", "last"))).alias("cuts"))  # at most the elements of one page
    return parsed.select("row", "page_id", "url", "blocks").join(found, "row", "left").select(
        "page_id", "url", "blocks", "cuts").mapInArrow(_join_blocks, "page_id long, url string, text string")


def page_texts(spark: SparkSession, folder: str) -> DataFrame:
    """Main text of every page."""
    return extract(read_table(spark, folder, "pages")).withColumn("n_chars", F.length("text").cast("long"))
