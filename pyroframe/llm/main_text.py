"""The main text of web pages, found by what changes from page to page of a site.

Each page is reduced to its frame, the tree of elements that hold others, and to the blocks
of text in them. The frames of a host's pages are aligned with its most common frame by
simple tree matching. Parts whose text is the same on all pages are template, parts whose
text varies are slots. The main text lies in the smallest part that holds all text of the
slots; menus, adverts and the like, known by their element or class, are no slots unless
they hold most of the text that varies.
"""

from __future__ import annotations

import html
import re
from collections.abc import Iterable, Iterator
from dataclasses import dataclass, field
from functools import lru_cache

import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pyroframe.llm.files import kept, table

FRAME = frozenset("article aside body div footer form header main nav section td".split())
BLOCKS = FRAME | frozenset("address blockquote dd dl dt fieldset figcaption figure h1 h2 h3 h4 h5 h6 head hr html li ol p pre table tbody tfoot th thead tr ul".split())
ASIDE = frozenset("aside dialog footer form head nav".split())
OWN = frozenset("article body main".split())  # never aside by themselves
ASIDE_CLASSES = frozenset("""ad ads advert advertisement adverts banner breadcrumb breadcrumbs comment comments consent cookie
    cookies disqus footer masthead menu nav navbar navigation newsletter notice popup promo promoted related share sharing sidebar
    social sponsor sponsored subscribe widget""".split())
UNSEEN = "script|style|noscript|template|title|textarea|select|button|iframe|svg|object"
# As in browsers, a quote holds a value together only right behind the equals sign.
_TOKEN = re.compile(
    rf"""<!--.*?(?:-->|\Z)|<({UNSEEN})\b.*?(?:</\1\s*>|\Z)|<(/?)([a-z][a-z0-9]*)((?:=\s*"[^"]*"|=\s*'[^']*'|[^>])*+)(?:>|\Z)|<[!?/][^>]*>""",
    re.DOTALL | re.IGNORECASE)
_NAMES = re.compile(r"""\b(?:class|id|role)\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s"'>]+))""", re.IGNORECASE)


@dataclass
class Part:
    """An element of a page's frame; neighbours with the same label are one part. The label
    begins with ``-`` where the element or a class suggests that the part is aside."""

    label: str
    parent: int
    children: list[int] = field(default_factory=list)


@dataclass
class Page:
    """The parts of a page, the first being the page itself, and its blocks of text, each
    with the part it lies in and how much of it is no link."""

    parts: list[Part]
    blocks: list[tuple[int, str, int]]

    def frame(self) -> str:
        """The parts as text: for each the number of its parent and its label."""
        return "\n".join(f"{p.parent} {p.label}" for p in self.parts)


def _label(name: str, attributes: str) -> str:
    """The element with the words of its class, id and role, any of which may mark it as aside."""
    names = re.findall(r"[a-z]+", " ".join("".join(m) for m in _NAMES.findall(attributes)).lower()) if "=" in attributes else []
    marked = name not in OWN and (name in ASIDE or not ASIDE_CLASSES.isdisjoint(names))
    return "-" * marked + " ".join([name, *names])


def read_page(source: str) -> Page:
    """Cut a page into parts and blocks. Elements may be left open; white space within a
    block becomes one space, and character references are decoded."""
    parts, blocks = [Part("page", -1)], []
    open_: list[tuple[str, int]] = [("", 0)]
    words: list[str] = []
    linked, in_link, at = 0, False, 0

    def end_block() -> None:
        nonlocal linked
        text = " ".join(html.unescape("".join(words)).split())
        if text:
            blocks.append((open_[-1][1], text, max(0, len(text) - linked)))
        words.clear()
        linked = 0

    for token in _TOKEN.finditer(source):
        if token.start() > at:
            words.append(source[at:token.start()])
            linked += in_link * (token.start() - at)
        at = token.end()
        name = (token[3] or "").lower()
        if name == "a":
            in_link = not token[2]
        elif name == "br":
            words.append(" ")
        elif name in BLOCKS:
            end_block()
            if name in FRAME or name in ASIDE:
                if token[2]:
                    depth = next((i for i in range(len(open_) - 1, 0, -1) if open_[i][0] == name), len(open_))
                    del open_[depth:]
                    continue
                if name == "body":
                    del open_[1:]
                above, label = open_[-1][1], _label(name, token[4])
                last = parts[above].children[-1] if parts[above].children else -1
                if last < 0 or parts[last].label != label:
                    last = len(parts)
                    parts.append(Part(label, above))
                    parts[above].children.append(last)
                open_.append((name, last))
    words.append(source[at:])
    end_block()
    return Page(parts, blocks)


@lru_cache(maxsize=4096)
def _tree(frame: str) -> tuple[list[str], list[list[int]], list[int]]:
    """The labels, children and parents of a frame's parts."""
    lines = [line.split(" ", 1) for line in frame.split("\n")]
    parents, children = [int(parent) for parent, _ in lines], [[] for _ in lines]
    for i, parent in enumerate(parents[1:], 1):
        children[parent].append(i)
    return [label for _, label in lines], children, parents


@lru_cache(maxsize=16_384)
def aligned(frame: str, reference: str) -> dict[int, int]:
    """The parts of a frame that match parts of the reference, by simple tree matching: the
    most pairs of equal labels that keep the order of siblings and lie below matched parts."""
    if frame == reference:
        return {i: i for i in range(frame.count("\n") + 1)}
    (mine, below, _), (theirs, under, _) = _tree(frame), _tree(reference)
    known: dict[tuple[int, int], tuple[int, list[tuple[int, int]]]] = {}

    def matched(left: list[int], right: list[int]) -> tuple[int, list[tuple[int, int]]]:
        """The best pairs of siblings, and how many parts they match with those below."""
        best = [[0] * (len(right) + 1) for _ in range(len(left) + 1)]
        for i, x in enumerate(left):
            for j, y in enumerate(right):
                best[i + 1][j + 1] = max(best[i][j + 1], best[i + 1][j], best[i][j] + (known[x, y][0] if mine[x] == theirs[y] else 0))
        pairs, i, j = [], len(left), len(right)
        while i and j:
            if best[i][j] == best[i - 1][j]:
                i -= 1
            elif best[i][j] == best[i][j - 1]:
                j -= 1
            else:
                i, j = i - 1, j - 1
                pairs.append((left[i], right[j]))
        return 1 + best[-1][-1], pairs

    waiting = [(0, 0)]  # pages nest too deeply for recursion
    while waiting:
        a, b = waiting[-1]
        if (a, b) in known:
            waiting.pop()
        elif inner := [(x, y) for x in below[a] for y in under[b] if mine[x] == theirs[y] and (x, y) not in known]:
            waiting += inner
        else:
            known[a, b] = matched(below[a], under[b])
    found, todo = {}, [(0, 0)]
    while todo:
        a, b = todo.pop()
        found[a] = b
        todo += known[a, b][1]
    return found


def _described(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """A row for each page and part with text of its own: how much of it, and its hash. Only
    the row of part 0, the page itself, has the frame; ``shape`` stands for it in the others."""
    kinds = {"host": pa.string(), "shape": pa.int64(), "frame": pa.string(), "part": pa.int32(), "size": pa.int64(), "words": pa.int64()}
    for batch in batches:
        rows: list[tuple] = []
        for host, source in zip(*(c.to_pylist() for c in batch.columns)):
            page = read_page(source or "")
            frame, texts = page.frame(), {}
            shape = xxhash.xxh64_intdigest(frame) >> 1
            for part, text, free in page.blocks:
                size, words = texts.get(part, (0, ""))
                texts[part] = size + free, words + text
            rows += [(host, shape, frame, 0, 0, 0)] + [(host, shape, None, part, size, xxhash.xxh64_intdigest(words) >> 1) for part, (size, words) in texts.items() if part]
        yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows) if rows else [()] * len(kinds), kinds.values())], list(kinds))


def _placed(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """For each part of a frame that matches one of the reference, that part's number."""
    for batch in batches:
        for host, shape, frame, reference in zip(*(c.to_pylist() for c in batch.columns)):
            pairs = aligned(frame, reference)
            yield pa.RecordBatch.from_arrays([pa.array([host] * len(pairs), pa.string()), pa.array([shape] * len(pairs), pa.int64()),
                                              pa.array(pairs.keys(), pa.int32()), pa.array(pairs.values(), pa.int32())], ["host", "shape", "part", "place"])


def wrappers(pages: DataFrame) -> DataFrame:
    """For each host its most common frame, as ``reference``, and the ``slots``: the parts of
    it with text, the size of that text over all pages, and whether several pages have it
    and all the same.

    ``pages`` has ``host`` and ``html``.
    """
    counted = kept(pages.select("host", "html").mapInArrow(_described, "host string, shape bigint, frame string, part int, size bigint, words bigint")
                   .groupBy("host", "shape", "part")
                   .agg(F.count(F.lit(1)).alias("pages"), F.min("frame").alias("frame"), F.sum("size").alias("size"), F.min("words").alias("least"), F.max("words").alias("most")), "page-parts")
    frames = counted.where("part = 0")
    common = kept(frames.groupBy("host").agg(F.max_by("frame", F.struct("pages", "frame")).alias("reference")), "host-frames")
    places = frames.join(common, "host").select("host", "shape", "frame", "reference").mapInArrow(_placed, "host string, shape bigint, part int, place int")
    parts = (counted.drop("frame").join(places, ["host", "shape", "part"]).groupBy("host", F.col("place").alias("part"))
             .agg(F.sum("size").alias("size"), ((F.min("least") == F.max("most")) & (F.sum("pages") > 1)).alias("same")))
    return parts.groupBy("host").agg(F.collect_list(F.struct("part", "size", "same")).alias("slots")).join(common, "host")


def _held(sizes: Iterable[tuple[int, int]], parents: list[int]) -> list[int]:
    """The size of the text in each part, with that of the parts below it."""
    held = [0] * len(parents)
    for part, size in sizes:
        while part >= 0:
            held[part] += size
            part = parents[part]
    return held


def parts_aside(frame: str, sizes: list[tuple[int, int]]) -> list[bool]:
    """Which parts of a frame are aside, those inside others included. A marked part is not if
    it holds most of the text, unless most text of article and main elements lies elsewhere."""
    labels, _, parents = _tree(frame)
    own = [False] * len(labels)
    for i, label in enumerate(labels):
        own[i] = label.split(" ")[0] in ("article", "main") or i > 0 and own[parents[i]]
    held, articles = _held(sizes, parents), _held([s for s in sizes if own[s[0]]], parents)
    aside = [False] * len(labels)
    for i, label in enumerate(labels[1:], 1):
        most = 2 * held[i] > held[0] and 2 * articles[i] >= articles[0]
        aside[i] = aside[parents[i]] or label.startswith("-") and not most
    return aside


@lru_cache(maxsize=16_384)
def layout(reference: str, slots: tuple[tuple[int, int, int], ...]) -> tuple[list[bool], list[bool], list[bool]]:
    """For each part of a frame whether it is aside, whether it lies in the main part, and
    whether it is template.

    The main part is the smallest that holds all text of the slots that are not aside, or the
    article or main element around it. Where nothing varies, as on a single page, all parts
    with text are slots and none is template.
    """
    labels, children, parents = _tree(reference)
    texts = [(part, size) for part, size, _ in slots]
    varying = [(part, size) for part, size, same in slots if not same]
    aside = parts_aside(reference, varying if any(size for _, size in varying) else texts)
    live = [(part, size) for part, size in varying if size and not aside[part]]
    template = [False] * len(labels)
    for part, _, same in slots:
        template[part] = bool(same and live)
    held = _held(live or [t for t in texts if not aside[t[0]]], parents)
    main = 0
    while labels[main].split(" ")[0] not in ("article", "main") and held[0] and (inner := [c for c in children[main] if held[c] == held[0]]):
        main = inner[0]
    inside = [i == main for i in range(len(labels))]
    for i, parent in enumerate(parents[1:], 1):
        inside[i] = inside[i] or inside[parent]
    return aside, inside, template


def page_text(page: Page, reference: str, slots: tuple[tuple[int, int, int], ...]) -> str:
    """The blocks of the page in the main part, without those aside and the template. A part
    that the host's frame does not have stays too, outside the main part if it is not all links."""
    frame = page.frame()
    found, (aside, inside, template) = aligned(frame, reference), layout(reference, slots)
    sizes: dict[int, int] = {}
    for part, _, free in page.blocks:
        sizes[part] = sizes.get(part, 0) + free
    mine = parts_aside(frame, list(sizes.items())) if len(found) < len(page.parts) else []
    gone, within = [False] * len(page.parts), [False] * len(page.parts)
    for i, part in enumerate(page.parts):
        if i in found:
            gone[i], within[i] = aside[found[i]], inside[found[i]]
        else:
            gone[i], within[i] = gone[part.parent] or mine[i], within[part.parent]
    stays = [not gone[i] and (not template[found[i]] and within[i] if i in found else within[i] or sizes.get(i, 0) > 0) for i in range(len(gone))]
    return "\n\n".join(text for part, text, _ in page.blocks if stays[part])


def main_texts(pages: DataFrame, url_column: str = "url", html_column: str = "html") -> DataFrame:
    """All rows and columns but the html, with the main ``text`` of each page behind them.

    Blocks are parted by an empty line. A page without html has the empty text, and pages
    without an address count as one host.
    """
    host = F.lower(F.coalesce(F.regexp_extract(url_column, r"^(?:[^/?#]*:)?//([^/?#]*)", 1), F.lit("")))
    rows = pages.select(F.struct(*[c for c in pages.columns if c != html_column]).alias("row"), host.alias("host"), F.col(html_column).alias("html"))
    joined = rows.join(wrappers(rows), "host").select("row", "html", "reference", F.transform("slots", lambda s: F.array(s["part"].cast("bigint"), s["size"], s["same"].cast("bigint"))).alias("slots"))

    def extract(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = []
            for source, reference, slots in zip(*(c.to_pylist() for c in batch.columns[1:])):
                texts.append(page_text(read_page(source or ""), reference, tuple(map(tuple, slots))))
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(texts, pa.string())], ["row", "text"])

    found = joined.mapInArrow(extract, f"row {joined.schema['row'].dataType.simpleString()}, text string")
    return found.select(*[F.col("row")[c].alias(c) for c in pages.columns if c not in (html_column, "text")], "text")


def page_texts(spark: SparkSession, folder: str) -> DataFrame:
    """The main text of every page and its number of characters."""
    texts = main_texts(table(spark, folder, "pages").select("page_id", "url", "html"))
    return texts.withColumn("n_chars", F.length("text").cast("bigint"))
