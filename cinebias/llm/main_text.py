"""The main text of web pages: site templates and page furniture removed.

A page is read into a tree of elements. Spark counts for each host on how many
distinct pages the same subtree occurs; whole blocks that recur on many pages of the
host are its template and are deleted. What stands inside an <article> or <main> is
never template, however often it recurs. Elements whose role says that they aren't the
article (menus, footers, forms, adverts, notices, comments) go too, also where a
site has too few pages to show its template. A form or marked element around the
article stays, without its controls. What is left is joined block by
block.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from html.parser import HTMLParser

import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cinebias.llm.scratch import written

VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
BLOCKS = frozenset("address article aside blockquote body center dd details dialog dir div dl dt fieldset figcaption figure footer form h1 h2 h3 h4 h5 h6 header hgroup html li "
                   "main menu nav ol option p pre section summary table tbody td tfoot th thead tr ul".split())
# What may be a site's template: whole blocks, but no heading by itself.
TEMPLATE = BLOCKS - set("html h1 h2 h3 h4 h5 h6".split())
NEVER_TEXT = frozenset("head script style noscript template svg math iframe object canvas audio video nav footer aside button select textarea dialog menu".split())
ROLES = frozenset("navigation banner contentinfo complementary search form dialog alertdialog alert menu menubar toolbar".split())
# Words of class and id attributes that mark something other than the article.
FURNITURE = frozenset("ad ads advert adverts advertisement advertising banner sponsor sponsored promo promotion nav navbar navigation menu breadcrumb breadcrumbs sidebar footer masthead "
                      "cookie cookies consent gdpr notice notices popup modal overlay newsletter subscribe subscription signup login comment comments disqus respond replies share sharing "
                      "social related recommended pagination pager toolbar widget skip".split())
# Start tags that end an open element of these names.
CLOSES = {"li": {"li"}, "dt": {"dt", "dd"}, "dd": {"dt", "dd"}, "tr": {"tr", "td", "th"}, "td": {"td", "th"}, "th": {"td", "th"}, "option": {"option"}}
_WORD = re.compile(r"[A-Za-z][a-z]*|[A-Z]+")
_SPACE = re.compile(r"\s+")


class Element:
    __slots__ = ("name", "attrs", "parts")

    def __init__(self, name: str, attrs: dict):
        self.name, self.attrs, self.parts = name, attrs, []


class _Tree(HTMLParser):
    """Builds elements, closing those that HTML lets authors leave open."""

    def __init__(self):
        super().__init__(convert_charrefs=True)
        self.root = Element("#page", {})
        self.open = [self.root]

    def _close(self, names, until=("table", "ul", "ol", "dl", "div", "article", "section", "td", "th")):
        for at in range(len(self.open) - 1, 0, -1):
            if self.open[at].name in names:
                del self.open[at:]
                return
            if self.open[at].name in until:
                return

    def handle_starttag(self, name, attrs):
        if name in BLOCKS:
            self._close({"p"})
        if name in CLOSES:
            self._close(CLOSES[name], ("table", "ul", "ol", "dl", "select"))
        element = Element(name, {k: v or "" for k, v in attrs})
        self.open[-1].parts.append(element)
        if name not in VOID:
            self.open.append(element)

    def handle_startendtag(self, name, attrs):
        self.handle_starttag(name, attrs)
        if name not in VOID and name not in ("svg", "math"):
            return  # HTML ignores the slash of other elements
        if name not in VOID:
            self.open.pop()

    def handle_endtag(self, name):
        for at in range(len(self.open) - 1, 0, -1):
            if self.open[at].name == name:
                del self.open[at:]
                return

    def handle_data(self, text):
        self.open[-1].parts.append(text)


def parse(html: str | None) -> Element:
    tree = _Tree()
    tree.feed(html or "")
    tree.close()
    return tree.root


def _never_text(element: Element) -> bool:
    attrs = element.attrs
    return element.name in NEVER_TEXT or attrs.get("role", "").lower() in ROLES or "hidden" in attrs or attrs.get("aria-hidden") == "true"


def _marked(element: Element) -> bool:
    """True for forms and for elements whose class or id has a word for furniture; both may still wrap the article."""
    if element.name in ("html", "body", "main", "article"):
        return False
    return element.name == "form" or any(w.lower() in FURNITURE for key in ("class", "id") if key in element.attrs for w in _WORD.findall(element.attrs[key]))


def wrappers(root: Element) -> set[int]:
    """The ids of marked elements that hold the article.

    Without an <article> or <main>, the article is the largest text outside links,
    where each text belongs to the innermost marked element around it. So many
    small comments don't outweigh it.
    """
    outer: dict[int, int] = {}
    own, articles = {0: 0}, []
    stack = [(root, 0)]
    while stack:
        element, around = stack.pop()
        if element.name in ("article", "main"):
            articles.append(around)
        if _marked(element):
            outer[id(element)] = around
            around = id(element)
        for part in element.parts:
            if isinstance(part, str):
                own[around] = own.get(around, 0) + len(part.strip())
            elif part.name not in ("a", "header") and not _never_text(part):
                stack.append((part, around))
    found = set()
    for around in articles or [max(own, key=own.get)]:
        while around and around not in found:
            found.add(around)
            around = outer[around]
    return found


def furniture(element: Element, in_article: bool, in_form: bool, holders: set[int]) -> bool:
    """True if the element's name, role or class says that it isn't article text; ``holders`` are the page's wrappers."""
    if _never_text(element) or element.name == "label" and in_form:
        return True
    if element.name == "header":
        return not in_article
    return id(element) not in holders and _marked(element)


def subtrees(root: Element) -> list[tuple[int, Element]]:
    """Every block outside an <article> or <main> that holds text, with a hash of its names, classes and text."""
    done: dict[int, int] = {}
    order, stack = [], [(root, False)]
    while stack:
        element, inside = stack.pop()
        order.append((element, inside))
        inside = inside or element.name in ("article", "main")
        stack += [(x, inside) for x in element.parts if isinstance(x, Element)]
    text = set()
    for element, _ in reversed(order):
        digest = xxhash.xxh64(f"{element.name} {element.attrs.get('class', '')}")
        for part in element.parts:
            if isinstance(part, str):
                words = " ".join(part.split())
                if words:
                    text.add(id(element))
                    digest.update("\1" + words)
            else:
                digest.update(b"\2" + done[id(part)].to_bytes(8, "little"))
                if id(part) in text:
                    text.add(id(element))
        done[id(element)] = digest.intdigest()
    return [(done[id(e)] - (1 << 63), e) for e, inside in order if id(e) in text and not inside and e.name in TEMPLATE]


def article(root: Element, template: set[int]) -> str:
    """The text outside templates and furniture: blocks in page order, an empty line between them."""
    gone = {id(e) for h, e in subtrees(root) if h in template} if template else set()
    blocks: list[str] = []
    line: list[str] = []

    def end_block():
        words = _SPACE.sub(" ", "".join(line)).strip()
        if words:
            blocks.append(words)
        line.clear()

    holders = wrappers(root)
    stack: list = [(root, False, False)]
    while stack:
        part, inside, form = stack.pop()
        if part is None:
            end_block()
        elif isinstance(part, str):
            line.append(part)
        elif part.name == "br":
            line.append(" ")
        elif id(part) in gone or furniture(part, inside, form, holders):
            line.append(" ")
        else:
            inside, form = inside or part.name in ("article", "main"), form or part.name == "form"
            if part.name in BLOCKS:
                end_block()
                stack.append((None, inside, form))
            stack += [(x, inside, form) for x in reversed(part.parts)]
    end_block()
    return "\n\n".join(blocks)


def host(url: Column) -> Column:
    """The lower-case host name of an address; empty if it has none."""
    return F.lower(F.regexp_extract(F.coalesce(url, F.lit("")), r"^[A-Za-z][A-Za-z0-9+.-]*://(?:[^/?#@]*@)?([^/?#:]*)", 1))


def _subtree_rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """(host, subtree, page) for every subtree of a page, and once without a subtree.

    ``page`` is a hash of the text outside furniture, so copies of a page under
    other addresses, with other links or scripts, are the same page.
    """
    for batch in batches:
        hosts, trees, pages = [], [], []
        for name, html in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist()):
            root = parse(html)
            found = [None, *{h for h, _ in subtrees(root)}]
            hosts += [name] * len(found)
            trees += found
            pages += [xxhash.xxh64_intdigest(article(root, set()).encode("utf-8", "surrogatepass")) - (1 << 63)] * len(found)
        yield pa.record_batch([pa.array(hosts, pa.string()), pa.array(trees, pa.int64()), pa.array(pages, pa.int64())], ["host", "subtree", "page"])


def templates(pages: DataFrame, min_pages: int = 10, min_share: float = 0.1) -> DataFrame:
    """(host, subtree): subtrees on at least ``min_pages`` distinct pages and ``min_share`` of all distinct pages of their host."""
    named = pages.select(host(F.col("url")).alias("host"), "html").where("host <> ''")
    counts = named.mapInArrow(_subtree_rows, "host STRING, subtree LONG, page LONG").groupBy("host", "subtree").agg(F.countDistinct("page").alias("pages"))
    counts = written(counts.where(F.col("pages") >= min_pages), "subtrees")
    sizes = counts.where("subtree is null").select("host", F.col("pages").alias("all"))
    return counts.where("subtree is not null").join(sizes, "host").where(F.col("pages") >= min_share * F.col("all")).select("host", "subtree")


def main_text(pages: DataFrame, min_pages: int = 10, min_share: float = 0.1) -> DataFrame:
    """page_id, url and ``text`` of every page.

    A null or empty page has an empty text. Pages without a host have no template.
    Repeated rows are each returned, and further columns are ignored. A host's
    template has at most 1 / min_share subtrees for each one of a page, so it
    travels with the page.
    """
    known = written(templates(pages, min_pages, min_share).groupBy("host").agg(F.collect_set("subtree").alias("template")).withColumnRenamed("host", "site"), "templates")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            html, template = batch.column(2).to_pylist(), batch.column(3).to_pylist()
            texts = [article(parse(page), set(t or ())) for page, t in zip(html, template)]
            yield pa.record_batch([batch.column(0), batch.column(1), pa.array(texts, pa.string())], ["page_id", "url", "text"])

    rows = pages.select("page_id", "url", "html").join(known, host(F.col("url")) == F.col("site"), "left")
    return rows.select("page_id", "url", "html", "template").mapInArrow(run, "page_id LONG, url STRING, text STRING")


def page_articles(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The main text of every page and its length."""
    return main_text(spark.read.parquet(f"{sf_dir}/pages.parquet")).select("page_id", "url", "text", F.char_length("text").cast("long").alias("n_chars"))
