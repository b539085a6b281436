"""Main text of web pages, with the page templates of each host inferred from its own pages."""

from __future__ import annotations

import json
import re
from collections import Counter
from collections.abc import Iterable, Iterator
from difflib import SequenceMatcher
from functools import lru_cache, reduce
from html import unescape
from typing import NamedTuple

import pandas as pd
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from textyard.llm.keys import row_columns, whole_row
from textyard.llm.urls import url_host
from textyard.sources.tables import read_table

MIN_PAGES = 3
LONGEST_GROUP = 6
BROADCAST_BYTES = 32 << 20
_HOSTS_HELD = 2_000
_MERGE_WIDTH = 64
_DEPTH = 60
_INNERMOST = 4

_ATTRIBUTES = r"""((?:[^>"']|"[^"]*"|'[^']*')*+)"""
_TAG = re.compile(
    rf"<!--.*?(?:-->|\Z)|<(script|style|title|textarea)\b{_ATTRIBUTES}>.*?(?:</\1\s*>|\Z)"
    rf"|<(/?)([a-z][a-z0-9-]*+){_ATTRIBUTES}>|<(/?)([a-z][a-z0-9-]*+)([^>]*+)>|<[!?/][^>]*+>",
    re.IGNORECASE | re.DOTALL,
)
_NAMES = re.compile(r"""\b(?:class|id|role|itemprop)\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s"'>]+))""", re.IGNORECASE)
_ATTRIBUTE = re.compile(r"""([^\s"'>/=]+)(?:\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s"'>]+)))?""")
_HEADING = re.compile(r"(?:^|[>:])h[1-6](?: [^>]*)?$")
_PARTS = re.compile(r"[A-Z]?[a-z]+|[A-Z]+")

_BLOCKS = frozenset(
    "address article aside blockquote body button caption center dd details dialog dir div dl dt fieldset figcaption "
    "figure footer form h1 h2 h3 h4 h5 h6 head header hr html iframe legend li main menu nav noscript object ol option "
    "p pre section select summary svg table tbody td template tfoot th thead tr ul video audio canvas".split()
)
_CLOSES = {"li": {"li"}, "dt": {"dt", "dd"}, "dd": {"dt", "dd"}, "tr": {"tr", "td", "th"}, "td": {"td", "th"}}
_CLOSES |= {"th": _CLOSES["td"], "option": {"option"}}
_IN_ARTICLE = ("main:", "covered:")
# Their classes and ids say what a text is about, as generated ids of headings do.
_TEXTS = frozenset("h1 h2 h3 h4 h5 h6 p li dt dd blockquote pre figcaption".split())
_LISTS = frozenset("ul ol dl table select menu".split())

# Elements and words of class, id and role that mark what is not the article.
_NEVER = frozenset("head noscript template iframe svg button select object video audio canvas dialog".split())
_AROUND = frozenset(
    "nav menu navbar navigation breadcrumb breadcrumbs header masthead form search login signup newsletter subscribe "
    "ad ads advert adverts advertisement advertising banner promo sponsor sponsored notice cookie cookies consent gdpr "
    "popup modal overlay share sharing social [hidden]".split()
)
_BESIDE = frozenset(
    "aside sidebar footer comment comments disqus replies discussion related recommended complementary".split()
)
# Words of _BESIDE that also name the layout of what holds both the article and the rest.
_LAYOUT = frozenset("aside sidebar footer complementary".split())
_ABOUT_LAYOUT = frozenset("with has no without".split())


class Block(NamedTuple):
    """A run of text between two block-level tags; ``linked`` if all of it is link text."""

    path: tuple[str, ...]
    text: str
    linked: bool


@lru_cache(1 << 14)
def _key(name: str, attributes: str) -> str:
    """An element's name with the words of its class, id and role, and ``[hidden]`` if it is not shown."""
    names = " ".join(filter(None, (x for m in _NAMES.finditer(attributes) for x in m.groups())))
    given = {m[1].lower(): m[2] or m[3] or m[4] or "" for m in _ATTRIBUTE.finditer(attributes)}
    hidden = ["[hidden]"] * ("hidden" in given or given.get("aria-hidden", "").lower() == "true")
    return " ".join([name, *(w.lower() for w in _PARTS.findall(names)), *hidden])


def blocks(html: str | None) -> list[Block]:
    """Text blocks of a page in order, entities decoded and white space folded."""
    found: list[Block] = []
    names: list[str] = []
    paths: list[tuple[str, ...]] = [()]
    n_open: Counter[str] = Counter()
    parts: list[str] = []
    in_link, plain, at = False, False, 0
    html = html or ""

    def end_block() -> None:
        text = " ".join(unescape("".join(parts)).split())
        if text:
            found.append(Block(paths[-1], text, not plain))
        parts.clear()

    for tag in _TAG.finditer(html):
        start = tag.start()
        if start > at:
            parts.append(html[at:start])
            plain = plain or not in_link and not parts[-1].isspace()
        at = tag.end()
        name = tag[4] or tag[7]
        if not name:
            continue
        name = name.lower()
        closing = tag[3] or tag[6]
        if name not in _BLOCKS:
            if name == "a":
                in_link = not closing
            elif name == "br" or name == "img":
                parts.append(" ")
            continue
        if parts:
            end_block()
        plain = in_link = False
        keep = len(names)
        if closing:
            if n_open[name]:
                keep -= 1
                while names[keep] != name:
                    keep -= 1
        elif name != "hr":
            closes = _CLOSES.get(name, ())
            for i in range(keep - 1, -1, -1) if n_open["p"] or any(n_open[x] for x in closes) else ():
                if names[i] == "p" or names[i] in closes:
                    keep = i
                elif names[i] in _LISTS or name not in _CLOSES:
                    break
        if keep < len(names):
            n_open.subtract(names[keep:])
            del names[keep:], paths[keep + 1 :]
        if not closing and name != "hr":
            attributes = tag[5] or tag[8]
            names.append(name)
            n_open[name] += 1
            path = (*paths[-1], _key(name, attributes) if attributes else name)
            paths.append(path if len(path) <= _DEPTH else _shortened(path))
    if at < len(html):
        parts.append(html[at:])
        plain = plain or not in_link
    if parts:
        end_block()
    return found


class Place(NamedTuple):
    """Where an element stands; ``layout`` is ``over`` below a layout word and ``lifted`` in an article below one."""

    area: str = "open"
    beside: bool = False
    layout: str = ""


@lru_cache(1 << 14)
def _enter(place: Place, key: str) -> Place:
    name, *words = key.split(" ")
    if name in ("html", "body"):
        # Their words describe the layout of the page.
        return place
    if name in _TEXTS:
        words = [w for w in words if w == "[hidden]"]
    marks = {name, *words}
    if _ABOUT_LAYOUT & set(words):
        marks &= {name, "[hidden]"}
    if name in _NEVER or name in _BESIDE or marks & (_BESIDE - _LAYOUT):
        return place._replace(beside=True)
    if marks & _LAYOUT:
        return place._replace(beside=True) if place.layout == "lifted" else place._replace(layout="over")
    if name == "main":
        return place._replace(area="main", layout="")
    if name == "article" or "main" in words and "role" not in words:
        # An article ends a menu or form that was never closed.
        return place._replace(area="main", layout=place.layout and "lifted")
    if marks & _AROUND - ({"header"} if place.area == "main" else set()):
        return place._replace(area="aside")
    return place


def _shortened(path: tuple[str, ...]) -> tuple[str, ...]:
    """``path`` without elements far from its end that make no difference to its :func:`shape`."""
    place, seen = Place(), {Place(): 0}
    for i, key in enumerate(path[:-_INNERMOST], 1):
        place = _enter(place, key)
        if place in seen:
            return path[: seen[place]] + path[i:]
        seen[place] = i
    return path


@lru_cache(1 << 14)
def role(path: tuple[str, ...]) -> str:
    """``main`` inside an article, ``aside`` in what surrounds or accompanies one, else ``open``.

    An article inside an element named after a sidebar or footer is ``covered``:
    that element may be the sidebar, or the layout around the page's article.
    """
    place = reduce(_enter, path, Place())
    if place.beside or place.layout == "over":
        return "aside"
    return "covered" if place.area == "main" and place.layout else place.area


@lru_cache(1 << 14)
def shape(path: tuple[str, ...], linked: bool) -> str:
    """What the slots of a wrapper are aligned by: the innermost elements, after their role unless that is ``open``."""
    place = role(path)
    if place == "open" and linked and path and path[-1].startswith("li"):
        place = "aside"
    inner = ">".join(path[-_INNERMOST:])
    return inner if place == "open" else f"{place}:{inner}"


def _digest(text: str) -> int:
    return xxhash.xxh3_64_intdigest(text) >> 1


class Item(NamedTuple):
    """A step of a wrapper: a text slot, or a group of steps; ``text`` is its digest while all pages agree."""

    shape: str
    text: int | None
    optional: bool
    repeated: bool
    group: tuple


def _merge_item(a: Item, b: Item, repeated: bool = False) -> Item:
    return Item(
        a.shape,
        a.text if a.text == b.text else None,
        a.optional or b.optional,
        a.repeated or b.repeated or repeated,
        tuple(_merge_item(x, y) for x, y in zip(a.group, b.group)),
    )


def fold(items: list[Item]) -> list[Item]:
    """Turn steps, and groups of up to ``LONGEST_GROUP`` steps, that follow themselves into repeated ones."""
    for length in range(1, LONGEST_GROUP + 1):
        out: list[Item] = []
        i = 0
        while i < len(items):
            group = items[i : i + length]
            shapes = [x.shape for x in group]
            following = i + length
            while len(group) == length and [x.shape for x in items[following : following + length]] == shapes:
                group = [_merge_item(x, y) for x, y in zip(group, items[following : following + length])]
                following += length
            if following == i + length:
                out.append(items[i])
                i += 1
                continue
            if length == 1:
                out.append(group[0]._replace(repeated=True))
            else:
                out.append(Item("(" + " ".join(shapes) + ")", None, False, True, tuple(group)))
            i = following
        items = out
    return items


def align(wrapper: list[Item], page: list[Item]) -> list[Item]:
    """Generalize ``wrapper`` so that it also fits ``page``.

    Steps in line are merged: differing texts become slots, and a repetition on
    either side repeats. Steps that only one side has become optional.
    """
    shapes, others = [x.shape for x in wrapper], [x.shape for x in page]
    if shapes == others:
        return [_merge_item(a, b) for a, b in zip(wrapper, page)]
    out: list[Item] = []
    for kind, a, b, c, d in SequenceMatcher(None, shapes, others, autojunk=False).get_opcodes():
        if kind == "equal":
            out += [_merge_item(x, y) for x, y in zip(wrapper[a:b], page[c:d])]
        else:
            out += [x._replace(optional=True) for x in (*wrapper[a:b], *page[c:d])]
    return fold(out)


def page_items(html: str | None) -> list[Item]:
    """A page as a wrapper that fits just this page."""
    return _page_items(blocks(html))


def _page_items(found: list[Block]) -> list[Item]:
    return fold([Item(shape(b.path, b.linked), _digest(b.text), False, False, ()) for b in found])


def pattern(wrapper: Iterable[Item]) -> str:
    """The wrapper as a union-free regular expression over text slots, for people to read."""
    def step(item: Item) -> str:
        inner = f"({pattern(item.group)})" if item.group else f"<{item.shape}>"
        mark = {(1, 1): "*", (1, 0): "?", (0, 1): "+"}.get((item.optional, item.repeated), "")
        return inner + mark

    return " ".join(map(step, wrapper))


def article_slots(wrapper: Iterable[Item]) -> set[int]:
    """Digests of the shapes of the slots that hold the article.

    These are the slots inside an article or main element. A site without such
    elements, or with all of them ``covered``, has its articles in the slots
    outside of menus, headers, footers, sidebars, notices, adverts, forms,
    comments and lists of links.
    """

    def shapes(items: Iterable[Item]) -> Iterator[str]:
        for item in items:
            if item.group:
                yield from shapes(item.group)
            else:
                yield item.shape

    found = set(shapes(wrapper))
    marked = {x for x in found if x.startswith("main:")}
    return {_digest(x) for x in marked or found if not x.startswith("aside:")}


def template_texts(wrapper: Iterable[Item]) -> list[int]:
    """Digests of the texts that every page of the wrapper has, but for headings amid the text of the articles."""
    items = list(wrapper)
    own = [i for i, x in enumerate(items) if x.text is None and not x.shape.startswith("aside:")]
    amid = range(own[0], own[-1]) if own else ()
    return [
        x.text
        for i, x in enumerate(items)
        if x.text is not None and not x.optional and not (i in amid and _HEADING.search(x.shape))
    ]


def _article_texts(found: list[Block]) -> dict[int, int]:
    """Digest and length of the texts of a page that may be its article."""
    return {_digest(b.text): len(b.text) for b in found if not shape(b.path, b.linked).startswith("aside:")}


def different(articles: Iterable[dict[int, int]]) -> list[dict[int, int]]:
    """Up to ``MIN_PAGES`` articles of which no two have half of their text in common."""
    kept: list[dict[int, int]] = []
    for article in articles:
        if len(kept) == MIN_PAGES:
            break
        size = sum(article.values())
        common = (sum(n for x, n in article.items() if x in other) for other in kept)
        if article and all(2 * n < max(size, sum(other.values())) for n, other in zip(common, kept)):
            kept.append(article)
    return kept


def _pack(items: list[Item]) -> str:
    return json.dumps(items, separators=(",", ":"))


def _unpack(text: str) -> list[Item]:
    def item(shape, digest, optional, repeated, group) -> Item:
        return Item(shape, digest, optional, repeated, tuple(item(*x) for x in group))

    return [item(*x) for x in json.loads(text)]


_PARTIAL = pa.schema(
    [("host", pa.string()), ("wrapper", pa.string()), ("pages", pa.int64()), ("articles", pa.string())]
)
_PARTIAL_DDL = "host string, wrapper string, pages long, articles string"


def _pack_articles(articles: list[dict[int, int]]) -> str:
    return json.dumps([list(x.items()) for x in articles], separators=(",", ":"))


def _unpack_articles(text: str) -> list[dict[int, int]]:
    return [dict(x) for x in json.loads(text)]


def _partial_wrappers(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """One wrapper per host of a partition (more if the partition has very many hosts)."""
    held: dict[str, tuple[list[Item], int, list[dict[int, int]]]] = {}

    def give() -> pa.RecordBatch:
        rows = [(host, _pack(x), pages, _pack_articles(articles)) for host, (x, pages, articles) in held.items()]
        held.clear()
        columns = zip(*rows) if rows else [()] * len(_PARTIAL)
        return pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(columns, _PARTIAL)], schema=_PARTIAL)

    for batch in batches:
        for host, html in zip(batch["host"].to_pylist(), batch["html"]):
            found = blocks(html.as_py())
            page = _page_items(found)
            wrapper, pages, articles = held.get(host, (page, 0, []))
            if len(articles) < MIN_PAGES:
                articles = different([*articles, _article_texts(found)])
            held[host] = align(wrapper, page), pages + 1, articles
            if len(held) >= _HOSTS_HELD:
                yield give()
    yield give()


def _merge_wrappers(rows: pd.DataFrame) -> pd.DataFrame:
    rows = rows.sort_values(["pages", "wrapper"], ascending=[False, True])
    wrapper, *others = map(_unpack, rows["wrapper"])
    for other in others:
        wrapper = align(wrapper, other)
    articles = different(x for packed in rows["articles"] for x in _unpack_articles(packed))
    return pd.DataFrame(
        {
            "host": rows["host"].iloc[:1],
            "wrapper": _pack(wrapper),
            "pages": int(rows["pages"].sum()),
            "articles": _pack_articles(articles),
        }
    )


def infer_wrappers(pages: DataFrame) -> DataFrame:
    """``(host, wrapper, pages, articles)``: the template of every host, from all of its pages in ``pages(host, html)``.

    ``articles`` has the texts of up to ``MIN_PAGES`` :func:`different` pages.

    Wrappers are merged inside each partition first, then in groups of
    partitions, then per host; so a host with a large share of all pages costs
    a few rows per partition.
    """
    partial = pages.select("host", "html").mapInArrow(_partial_wrappers, _PARTIAL_DDL)
    part = F.pmod(F.xxhash64("wrapper"), F.lit(_MERGE_WIDTH))
    return partial.groupBy("host", part).applyInPandas(
        lambda rows: _merge_wrappers(rows), _PARTIAL_DDL
    ).groupBy("host").applyInPandas(_merge_wrappers, _PARTIAL_DDL)


def main_text(html: str | None, slots: Iterable[int] = (), template: Iterable[int] = ()) -> str:
    """The article of a page, its text blocks set apart by empty lines.

    ``slots`` are the :func:`article_slots` of the site's wrapper. A page that
    fills none of them is read by the wrapper that fits just this page. Texts in
    ``template`` are left out unless they stand inside an article element.
    """
    found = [(shape(b.path, b.linked), b) for b in blocks(html)]

    def filled(wanted: set[int]) -> list[tuple[str, Block]]:
        return [(x, b) for x, b in found if _digest(x) in wanted]

    held = filled(set(slots)) or filled(article_slots(_page_items([b for _, b in found])))
    known = set(template)
    return "\n\n".join([b.text for x, b in held if x.startswith(_IN_ARTICLE) or not known or _digest(b.text) not in known])


def extract_text(pages: DataFrame) -> DataFrame:
    """``pages(url, html, ...)`` with ``text``, the main text of the whole page.

    The wrapper of a page's host tells which text slots hold the article, and
    which texts belong to the site. NULL and empty pages, and pages without an
    article, have an empty text. URLs without a host share one wrapper. A host's
    texts count as template only if at least ``MIN_PAGES`` of its pages have
    different articles; copies of a page count once.
    """

    @F.pandas_udf("slots array<long>, template array<long>")
    def learned(wrappers: pd.Series, articles: pd.Series) -> pd.DataFrame:
        def read(wrapper: str, known: str) -> tuple[list[int], list[int]]:
            items = _unpack(wrapper)
            differs = len(_unpack_articles(known)) >= MIN_PAGES
            return sorted(article_slots(items)), template_texts(items) if differs else []

        return pd.DataFrame([read(*x) for x in zip(wrappers, articles)], columns=["slots", "template"])

    site = url_host(F.col("url"))
    wrappers = infer_wrappers(pages.select(site.alias("host"), "html"))
    sites = wrappers.select("host", learned("wrapper", "articles").alias("site_wrapper")).checkpoint()
    held = F.size("site_wrapper.slots") + F.size("site_wrapper.template")
    size = sites.agg(F.sum(F.length("host") + 8 * held)).first()[0] or 0
    if size <= BROADCAST_BYTES:
        sites = F.broadcast(sites)

    @F.pandas_udf("string")
    def extract(htmls: pd.Series, slots: pd.Series, templates: pd.Series) -> pd.Series:
        return pd.Series([main_text(*x) for x in zip(htmls, slots, templates)], dtype=object)

    text = extract(F.col("row")["html"], F.col("site_wrapper.slots"), F.col("site_wrapper.template"))
    return (
        pages.select(whole_row(), site.alias("site"))
        .join(sites, F.col("site") == F.col("host"), "left")
        .select(*row_columns(pages, "text"), text.alias("text"))
    )


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Main text of every crawled page."""
    texts = extract_text(read_table(spark, data_dir, "pages", ["page_id", "url", "html"]))
    return texts.select("page_id", "url", "text", F.length("text").cast("long").alias("n_chars"))
