"""Main text of web pages, by wrappers inferred from the pages of each host.

A page is a stream of tags and text slots. The streams of one host are aligned
one after the other into a wrapper, a regular expression without alternatives:
equal neighbours become a repeated group, parts that only some pages have become
optional, and texts become slots. A wrapper is kept as a tree of groups, each with
its number of pages, so two wrappers align like two pages do, and a host's pages can be
aligned in many tasks and then together. Spark counts the texts of every slot.

The wrapper tells a host's template from its contents: a text that stays the
same while the pages differ belongs to the template, also inside an ``article``.
Menus, page headers and footers, sidebars, notices, adverts, forms and comments
are told by element or by name, wherever they stand.
"""

from __future__ import annotations

import json
import re
import zlib
from collections.abc import Iterator
from functools import lru_cache
from html import unescape

import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

_UNSEEN = re.compile(r"<!--.*?(?:-->|\Z)|<(script|style|noscript|template|title|textarea)\b.*?(?:</\1\s*>|\Z)", re.S | re.I)
# A quote opens a value only after an equals sign. A tag that never closes ends where the next one
# begins, so no stretch of a page is read twice.
_TAG = re.compile(r"<(/?)([a-zA-Z][\w:-]*+)((?:=\s*+(?:\"[^\"]*+\"|'[^']*+')|[^<>])*+)(?:>|(?=<)|\Z)|<[!?][^>]*+(?:>|\Z)")
_NAMED = re.compile(r"\b(?:class|id|role)\s*=\s*(?:\"([^\"]*)\"|'([^']*)'|([^\s>]+))", re.I)

#: Elements inside a line of text; they neither end a block nor form a group.
INLINE = frozenset("a abbr acronym b bdi bdo big cite code data del dfn em font i ins kbd label mark q s samp small span strike strong sub sup time tt u var wbr".split())
VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
MAIN = frozenset(("article", "main"))
ASIDE = frozenset("nav footer aside form head dialog select button iframe menu".split())
#: Words in a class, id or role that tell parts other than the main text.
ASIDE_WORDS = frozenset((
    "ad ads advert adverts advertisement advertising banner breadcrumb breadcrumbs comment comments cookie cookies consent disclaimer footer "
    "menu modal nav navbar navigation newsletter notice notices popup promo promoted related share sharing sidebar social sponsor sponsored subscribe").split())
#: Words that may stand beside those: "comment-list" and "site-footer" are such parts, but "comments-open" and "no-sidebar" tell how a page is set.
PART_WORDS = frozenset((
    "area article articles bar block bottom box button buttons container entry form global header icons inner item items link links list main media message "
    "overlay page panel post posts primary secondary section signup site slot top unit widget widgets wrap wrapper x").split())
#: Elements that hold a page or its main text, whatever their names say.
_NEVER_ASIDE = MAIN | {"html", "body"}
#: A text belongs to the template if this share of the pages with its group have it, and so many
#: different pages: two may quote each other, and copies of one page say nothing. Pages can break off, so not all need it.
TEMPLATE_PERCENT, LEAST_PAGES = 80, 3
#: Elements nested deeper than this count as siblings, as they do in browsers.
DEEPEST = 512
#: Parts that a host's pages are dealt into when they meet its template.
DEALS = 64
HEADINGS = frozenset(("h1", "h2", "h3", "h4", "h5", "h6"))
#: Elements that end when a sibling begins, as their end tag may be left out.
_ENDS_ITSELF = {"p": frozenset("p div ul ol dl table h1 h2 h3 h4 h5 h6 article section header footer nav aside form blockquote pre main".split()),
                "li": frozenset(("li",)), "tr": frozenset(("tr",)), "td": frozenset(("td", "th", "tr")), "th": frozenset(("td", "th", "tr")), "dd": frozenset(("dd", "dt")), "dt": frozenset(("dd", "dt"))}


@lru_cache(1 << 16)
def names_aside(name: str) -> bool:
    """Whether a single class, id or role, as a whole, names a part beside the main text."""
    words = set(filter(None, re.split(r"[^a-z]+", name.lower())))
    return not ASIDE_WORDS.isdisjoint(words) and words <= ASIDE_WORDS | PART_WORDS


def blocks(html: str) -> list[tuple[tuple[str, ...], str]]:
    """(path, text) of every block of text of a page, in page order.

    A path lists the open elements, each with an asterisk if it is not main
    text. White space in a block becomes one space. Missing end tags and a page
    that breaks off are accepted.
    """
    html = _UNSEEN.sub(lambda m: " " if m[0][:4] == "<!--" else "", html)
    out: list = []
    stack: list[str] = []
    text: list[str] = []
    at = 0

    def end() -> None:
        if joined := " ".join(unescape("".join(text)).split()):
            out.append((tuple(stack), joined))
        text.clear()

    for tag in _TAG.finditer(html):
        text.append(html[at:tag.start()])
        at = tag.end()
        name = (tag[2] or "").lower()
        aside = False
        if not tag[1] and tag[3] and name not in _NEVER_ASIDE:
            aside = any(names_aside(x) for m in _NAMED.findall(tag[3]) for x in "".join(m).split())
        if name == "br":
            text.append(" ")
        if not name or name in VOID and name != "hr" or name in INLINE and not aside and not (tag[1] and f"{name}*" in stack[-1:]):
            continue
        end()
        if tag[1]:
            for k in range(len(stack) - 1, -1, -1):
                if stack[k].rstrip("*") == name:
                    del stack[k:]
                    break
        elif name not in VOID:
            while stack and name in _ENDS_ITSELF.get(stack[-1].rstrip("*"), ()):
                stack.pop()
            del stack[DEEPEST - 1:]
            page_header = name == "header" and not any(s.rstrip("*") in MAIN for s in stack)
            stack.append(name + "*" if aside or name in ASIDE or page_header else name)
    text.append(html[at:])
    end()
    return out


# A group of a wrapper is [name, pages, repeated, optional, inner groups].

def page_wrapper(page: list[tuple[tuple[str, ...], str]]) -> list:
    """The wrapper of a single page."""
    root = ["", 1, False, False, []]
    opened: list = [root]
    before: tuple = ()
    for path, _ in page:
        same = 0
        while same < min(len(path), len(before)) and path[same] == before[same]:
            same += 1
        same = min(same, len(path) - 1) if path and path == before else same
        del opened[same + 1:]
        for name in path[same:]:
            inner = opened[-1][4]
            if inner and inner[-1][0] == name:  # an equal neighbour: the group repeats
                inner[-1][2] = True
            else:
                inner.append([name, 1, False, False, []])
            opened.append(inner[-1])
        before = path
    return root


def align(a: list, b: list) -> list:
    """The wrapper that covers all pages of both. Groups that only one has become
    optional; equal groups are aligned in turn."""
    inner, at = [], 0
    for group in a[4]:
        names = [g[0] for g in b[4][at:]]
        if group[0] in names:
            found = at + names.index(group[0])
            inner += [[*g[:3], True, g[4]] for g in b[4][at:found]]
            inner.append(align(group, b[4][found]))
            at = found + 1
        else:
            inner.append([*group[:3], True, group[4]])
    inner += [[*g[:3], True, g[4]] for g in b[4][at:]]
    merged: list = []
    for group in inner:  # neighbours that have become equal repeat as well
        if merged and merged[-1][0] == group[0]:
            merged[-1] = align(merged[-1], group)
            merged[-1][2] = True
        else:
            merged.append(group)
    return [a[0], a[1] + b[1], a[2] or b[2], a[3] or b[3], merged]


def place(*parts: str) -> int:
    """Names a group by its path, or a text at its place in a page by path and text."""
    return int.from_bytes(xxhash.xxh3_64_digest("\n".join(parts).encode("utf-8", "surrogatepass")), "big", signed=True)


def group_pages(wrapper: list, above: tuple[str, ...] = ()) -> dict[int, int]:
    """Pages per group of a wrapper. Of groups with the same path, that on most pages counts."""
    pages: dict[int, int] = {place(" ".join(above)): wrapper[1]}
    for group in wrapper[4]:
        for name, n in group_pages(group, (*above, group[0])).items():
            pages[name] = max(n, pages.get(name, 0))
    return pages


def beside(path: tuple[str, ...]) -> bool:
    """Whether a block is in a part beside the main text."""
    return any(name.endswith("*") for name in path)


def main_blocks(html: str) -> list[tuple[int, bool, str]]:
    """(place, whether it is a heading, text) of each block that may be main text. If
    the page has ``article`` or ``main`` elements, these are only what they hold."""
    page = [(p, t) for p, t in blocks(html) if not beside(p)]
    return [(place(" ".join(p), t), bool(p) and p[-1] in HEADINGS, t) for p, t in [b for b in page if not MAIN.isdisjoint(b[0])] or page]


def without_template(page: list[tuple[int, bool, str]], template: frozenset[int]) -> str:
    """The blocks that are not in the template of the page's host. A heading that all
    pages share stays if the text below it does, as "Ingredients" does in a recipe."""
    kept: list[str] = []
    below = False
    for name, heading, text in reversed(page):
        if name not in template:
            below = True
        elif not heading or not below:
            below = False
            continue
        kept.append(text)
    return "\n\n".join(reversed(kept))


def page_text(html: str, template: frozenset[int] = frozenset()) -> str:
    """The main text of a page, given the places of its host's template texts."""
    return without_template(main_blocks(html), template)


_WRAPPER = pa.schema([("host", pa.string()), ("part", pa.int32()), ("wrapper", pa.string())])
#: Hosts whose wrappers a task holds before it passes them on.
_HELD = 5_000


def _wrappers(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Partial wrappers of the hosts that a task meets."""
    held: dict[str, list] = {}

    def flush() -> pa.RecordBatch:
        wrappers = [json.dumps(w) for w in held.values()]
        rows = [list(held), [zlib.crc32(w.encode()) % 64 for w in wrappers], wrappers]
        held.clear()
        return pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(rows, _WRAPPER)], schema=_WRAPPER)

    for batch in batches:
        for host, html in zip(batch.column("host").to_pylist(), batch.column("html").to_pylist()):
            wrapper = page_wrapper(blocks(html or ""))
            held[host] = align(held[host], wrapper) if host in held else wrapper
        if len(held) > _HELD:
            yield flush()
    yield flush()


def _together(table: pa.Table) -> pa.Table:
    """Align partial wrappers of one host."""
    first, *rest = sorted(table.column("wrapper").to_pylist())
    wrapper = json.loads(first)
    for other in rest:
        wrapper = align(wrapper, json.loads(other))
    return pa.Table.from_arrays([table.column("host")[:1], table.column("part")[:1], pa.array([json.dumps(wrapper)])], schema=_WRAPPER)


def host_of(url: Column) -> Column:
    return F.lower(F.regexp_extract(F.coalesce(url.cast("string"), F.lit("")), r"^\w+://([^/?#]*)", 1))


def host_wrappers(pages: DataFrame) -> DataFrame:
    """One row per host: host and its wrapper, as JSON. ``pages`` needs url and html."""
    kind = "host string, part int, wrapper string"
    partial = pages.select(host_of(F.col("url")).alias("host"), F.col("html").cast("string").alias("html")).mapInArrow(_wrappers, kind)
    # A large host has a partial wrapper per task; they are aligned in two steps.
    return partial.groupBy("host", "part").applyInArrow(_together, kind).groupBy("host").applyInArrow(_together, kind).select("host", "wrapper")


def _group_rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        rows = [(host, group, n) for host, w in zip(batch.column("host").to_pylist(), batch.column("wrapper").to_pylist()) for group, n in group_pages(json.loads(w)).items()]
        yield pa.RecordBatch.from_pylist([{"host": h, "group": g, "pages": n} for h, g, n in rows], pa.schema([("host", pa.string()), ("group", pa.int64()), ("pages", pa.int64())]))


def _text_rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Each different text of each page: its group, its place and a hash of the page's texts."""
    for batch in batches:
        hosts, groups, places, pages = [], [], [], []
        for host, html in zip(batch.column("host").to_pylist(), batch.column("html").to_pylist()):
            page = [(p, t) for p, t in blocks(html or "") if not beside(p)]
            found = {place(" ".join(p), t): place(" ".join(p)) for p, t in page}
            hosts += [host] * len(found)
            groups += found.values()
            places += found
            pages += [zlib.crc32("\n".join(t for _, t in page).encode("utf-8", "surrogatepass"))] * len(found)
        yield pa.RecordBatch.from_arrays([pa.array(hosts, pa.string()), *(pa.array(c, pa.int64()) for c in (groups, places, pages))], ["host", "group", "place", "page"])


def host_templates(pages: DataFrame) -> DataFrame:
    """One row per host that has template texts: host and ``template``, their places.

    ``pages`` needs url and html. Every text is counted, however many a host has; the
    host's wrapper tells how many pages have the group that a text is in.
    """
    rows = pages.select(host_of(F.col("url")).alias("host"), F.col("html").cast("string").alias("html"))
    counts = rows.mapInArrow(_text_rows, "host string, group long, place long, page long")
    counts = counts.groupBy("host", "group", "place", "page").agg(F.count("*").alias("n"))
    counts = counts.groupBy("host", "group", "place").agg(F.sum("n").alias("n"), F.count("*").alias("different")).where(F.col("different") >= LEAST_PAGES)
    groups = host_wrappers(pages).mapInArrow(_group_rows, "host string, group long, pages long")
    fixed = counts.join(groups, ["host", "group"]).where(100 * F.col("n") >= TEMPLATE_PERCENT * F.col("pages"))
    return fixed.groupBy("host").agg(F.collect_list("place").alias("template"))


_BLOCKS = "page_id long, url string, host string, places array<long>, headings array<boolean>, texts array<string>"


def _page_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        pages = [main_blocks(html or "") for html in batch.column("html").to_pylist()]
        lists = [pa.array([[b[k] for b in page] for page in pages], pa.list_(kind)) for k, kind in enumerate((pa.int64(), pa.bool_(), pa.string()))]
        yield pa.RecordBatch.from_arrays([*(batch.column(c) for c in ("page_id", "url", "host")), *lists], ["page_id", "url", "host", "places", "headings", "texts"])


def _texts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        places, headings, texts, templates = (batch.column(c).to_pylist() for c in ("places", "headings", "texts", "template"))
        found = [without_template(list(zip(*page)), frozenset(template or ())) for *page, template in zip(places, headings, texts, templates)]
        yield pa.RecordBatch.from_arrays([batch.column("page_id"), batch.column("url"), pa.array(found, pa.string())], ["page_id", "url", "text"])


def main_texts(pages: DataFrame) -> DataFrame:
    """One row per row of ``pages``: page_id, url and the main text, its blocks
    joined by an empty line.

    ``pages`` needs page_id, url and html. A null or empty html gives an empty
    text; pages without a url share one wrapper.
    """
    pages = pages.select(F.col("page_id").cast("long").alias("page_id"), F.col("url").cast("string").alias("url"), F.col("html").cast("string").alias("html"))
    found = pages.withColumn("host", host_of(F.col("url"))).mapInArrow(_page_blocks, _BLOCKS)
    # One host may have a third of all pages, so each host's pages are dealt to many tasks.
    found = found.withColumn("deal", F.pmod(F.xxhash64("page_id", "url"), F.lit(DEALS)))
    templates = host_templates(pages).withColumn("deal", F.explode(F.sequence(F.lit(0).cast("long"), F.lit(DEALS - 1).cast("long"))))
    return (found.join(templates, ["host", "deal"], "left").select("page_id", "url", "places", "headings", "texts", "template")
            .mapInArrow(_texts, "page_id long, url string, text string"))
