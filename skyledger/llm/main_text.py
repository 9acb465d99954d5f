"""The main text of web pages: text density per block, smoothed and clustered."""

from __future__ import annotations

import math
import re
from collections import defaultdict
from collections.abc import Iterator
from dataclasses import dataclass, field
from html.parser import HTMLParser
from os.path import commonprefix

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame

# Elements that start and end a block of text.
BLOCKS = frozenset("""address article aside blockquote body caption center dd details dialog div dl dt fieldset
figcaption figure footer form h1 h2 h3 h4 h5 h6 header hr html li main menu nav ol p pre section summary table tbody
td tfoot th thead title tr ul""".split())
# Elements without an end tag.
VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
# Elements whose text is never part of an article.
DROPPED = frozenset("""aside button canvas datalist dialog footer form head iframe menu nav noscript object script
select style svg template textarea title""".split())
# Words in class, id or role that mark menus, notices, adverts and reader comments.
MARKS = frozenset("""ad ads advert advertisement adverts advertising banner breadcrumb breadcrumbs comment comments
complementary consent contentinfo cookie cookies copyright disqus footer gdpr masthead menu nav navbar navigation
newsletter notice notices pager pagination popup promo promoted promotion related replies reply respond search share
sharing sidebar social sponsor sponsored subscribe subscription toolbar widget""".split())
# Elements nested deeper than this count as parts of their ancestor; their text is kept.
MAX_DEPTH = 256
CONTENT = frozenset(("article", "main"))
UNMARKED = frozenset(("html", "body", *CONTENT))
HEADINGS = frozenset(("h1", "h2", "h3", "h4", "h5", "h6"))
# End tags may be left out: which open elements a start tag ends, and the elements that shield those around them.
_FRAMES = ("ul", "ol", "table", "div", "article", "section")
ENDS = {
    **dict.fromkeys(("p", *HEADINGS), (("p",), _FRAMES)),
    "li": (("li",), _FRAMES),
    **dict.fromkeys(("dt", "dd"), (("dt", "dd"), ("dl", "table"))),
    "option": (("option",), ("select", "datalist", "optgroup")),
    "optgroup": (("option", "optgroup"), ("select",)),
    **dict.fromkeys(("thead", "tbody", "tfoot"), (("caption", "thead", "tbody", "tfoot", "tr"), ("table",))),
    "tr": (("caption", "tr"), ("table",)),
    **dict.fromkeys(("td", "th"), (("td", "th"), ("table", "tr"))),
}
# A tag that the end of the page cuts off.
_CUT_TAG = re.compile(r"<[/!?a-zA-Z][^<>]*\Z")
_WORD = re.compile(r"[A-Z]?[a-z]+|[A-Z]+|\d+")


@dataclass
class Element:
    """An open element. ``path`` numbers it and its ancestors; ``mark`` is the innermost marked one."""
    tag: str
    path: tuple[int, ...]
    dropped: bool
    mark: int = 0


@dataclass
class Block:
    """A line of the page: the text between two block borders, and the tags inside it."""
    path: tuple[int, ...]
    dropped: bool
    mark: int
    parts: list[str] = field(default_factory=list)
    tags: int = 0
    linked: int = 0
    tag: str = ""

    def text(self) -> str:
        return " ".join("".join(self.parts).split())


class PageReader(HTMLParser):
    """Collects the blocks of a page from the parser's stream of tags and text."""

    def __init__(self, use_marks: bool = True):
        super().__init__(convert_charrefs=True)
        self.use_marks = use_marks
        self.open: list[Element] = [Element("", (), False)]
        self.places: dict[str, list[int]] = defaultdict(list)  # of each tag: its indexes in open
        self.count = 0
        self.links = 0
        self.content: dict[int, str] = {}  # article and main elements by number
        self.marks: list[tuple[int, tuple[int, ...]]] = [(0, ())]  # marked elements: the marked one around it, path
        self.blocks: list[Block] = []
        self._new_block()

    def _new_block(self) -> None:
        top = self.open[-1]
        if self.blocks and not self.blocks[-1].parts:
            self.blocks.pop()
        self.blocks.append(Block(top.path, top.dropped, top.mark, tag=top.tag))

    def _drops(self, tag: str, attrs: list[tuple[str, str | None]]) -> bool:
        if tag in DROPPED:
            return True
        inside = any(self.places[t] for t in CONTENT)
        if tag == "header" and not inside:
            return True
        return self.use_marks and tag not in UNMARKED and any(
            name == "hidden" or (name == "aria-hidden" and value == "true") for name, value in attrs)

    def _marked(self, tag: str, attrs: list[tuple[str, str | None]]) -> bool:
        # Headings are often named after their own text, and a marked word in a sentence is a part of it.
        return self.use_marks and tag in BLOCKS and tag not in UNMARKED and tag not in HEADINGS and any(
            name in ("class", "id", "role") and value and any(w.lower() in MARKS for w in _WORD.findall(value))
            for name, value in attrs)

    def _borders(self) -> bool:
        """Whether the open element is set aside otherwise than the last block."""
        top, last = self.open[-1], self.blocks[-1]
        return (top.dropped, top.mark) != (last.dropped, last.mark)

    def handle_starttag(self, tag, attrs):
        block = tag in BLOCKS
        if tag in ENDS:
            ended, shields = ENDS[tag]
            shield = max(self._last(t) for t in shields)
            self._close(min((i for t in ended if (i := self._last(t)) > shield), default=0))
        self.count += 1
        if tag in CONTENT:
            self.content[self.count] = tag
        if tag not in VOID:
            top = self.open[-1]
            deeper = block and len(top.path) < MAX_DEPTH
            path = (*top.path, self.count) if deeper else top.path
            dropped, mark = top.dropped or self._drops(tag, attrs), top.mark
            if not dropped and self._marked(tag, attrs):
                self.marks.append((mark, path))
                mark = len(self.marks) - 1
            self.places[tag].append(len(self.open))
            self.open.append(Element(tag, path, dropped, mark))
            self.links += tag == "a"
        if block or self._borders():
            self._new_block()
        elif tag == "br":
            self.blocks[-1].parts.append(" ")
        self.blocks[-1].tags += 1

    def handle_startendtag(self, tag, attrs):
        self.handle_starttag(tag, attrs)
        if tag not in VOID:
            self.handle_endtag(tag)

    def _last(self, tag: str) -> int:
        """Where the innermost open element of this tag is; 0 if there is none."""
        places = self.places.get(tag)
        return places[-1] if places else 0

    def _close(self, place: int) -> bool:
        """End the open element at ``place`` and all inside it; 0 is none."""
        if not place:
            return False
        for element in self.open[place:]:
            self.places[element.tag].pop()
            self.links -= element.tag == "a"
        del self.open[place:]
        return True

    def handle_endtag(self, tag):
        closed = self._close(self._last(tag))
        if closed and (tag in BLOCKS or self._borders()):
            self._new_block()
        self.blocks[-1].tags += 1

    def handle_data(self, data):
        block = self.blocks[-1]
        block.parts.append(data)
        if self.links:
            block.linked += len(data)


def smoothed(ratios: np.ndarray, sigma: float) -> np.ndarray:
    """``ratios`` after a Gaussian filter, normalised at the ends."""
    reach = math.ceil(3 * sigma)
    kernel = np.exp(-0.5 * (np.arange(-reach, reach + 1) / sigma) ** 2)
    full = np.convolve(ratios, kernel)[reach:reach + len(ratios)]
    return full / np.convolve(np.ones(len(ratios)), kernel)[reach:reach + len(ratios)]


def dense_weights(blocks: list[tuple[Block, str]], sigma: float) -> np.ndarray:
    """The text density of the blocks in the dense cluster, and 0 for all others."""
    ratios = np.array([max(0, len(t) - b.linked) / max(1, b.tags) for b, t in blocks])
    smooth = smoothed(ratios, sigma)
    return np.where(smooth >= min(smooth.std(), smooth.max()), ratios, 0.0)


def without_marked(reader: PageReader, blocks: list[tuple[Block, str]], sigma: float) -> list[tuple[Block, str]]:
    """Leave out marked elements, but not one that holds most of the page's dense text.

    Adverts and reader comments can be longer than the article beside them. So such a
    one is left out if the page has a single article or main element beside it, or
    several with a quarter of the dense text.
    """
    own: list[list[tuple[Block, float]]] = [[] for _ in reader.marks]
    for (b, _), w in zip(blocks, dense_weights(blocks, sigma)):
        own[b.mark].append((b, w))
    held = [sum(w for _, w in inside) for inside in own]
    for mark in range(len(held) - 1, 0, -1):
        held[reader.marks[mark][0]] += held[mark]
    kept = [True]
    for (around, path), weight in zip(reader.marks[1:], held[1:]):
        stays = kept[around] and weight > held[0] / 2
        if stays:
            beside: dict[int, float] = defaultdict(float)
            for b, w in own[around]:
                apart = b.path[len(commonprefix([b.path, path])):]
                if article := next((n for n in apart if n in reader.content), None):
                    beside[article] += w
            stays = len(beside) != 1 and sum(beside.values()) < held[0] / 4
        kept.append(stays)
    return [(b, t) for b, t in blocks if kept[b.mark]]


def main_text(html: str | None, sigma: float = 1.0) -> str:
    """The article of a page, one line per block; empty if there is none.

    Blocks inside menus, forms, notices and the like are set aside, unless an element
    that is only named like one holds most of the page's dense text. For every
    other block, the characters outside links per tag are smoothed over its
    neighbours; blocks above the page's standard deviation form the dense
    cluster. The article is the article or main element around most of that cluster,
    or without one the smallest element around the whole cluster. All its blocks are
    kept, short paragraphs and headings included.
    """
    # A page of which nothing is left is read again without looking at marks and hidden elements.
    return _main_text(html, sigma, True) or _main_text(html, sigma, False) if html else ""


def _main_text(html: str, sigma: float, use_marks: bool) -> str:
    reader = PageReader(use_marks)
    reader.feed(_CUT_TAG.sub("", html))
    reader.close()
    blocks = [(b, t) for b in reader.blocks if not b.dropped and (t := b.text())]
    if blocks and len(reader.marks) > 1:
        blocks = without_marked(reader, blocks, sigma)
    if not blocks:
        return ""
    weight = dense_weights(blocks, sigma)
    if not weight.sum():
        return ""
    held: dict[tuple[int, ...], float] = {}
    for (b, _), w in zip(blocks, weight):
        if w:
            for depth in range(len(b.path) + 1):
                held[b.path[:depth]] = held.get(b.path[:depth], 0.0) + w
    most = 0.75 * weight.sum()
    region = max((path for path, w in held.items() if w >= most), key=len)
    named = {reader.content[number]: depth for depth, number in reversed([*enumerate(region, 1)])
             if number in reader.content}
    if named:  # the outermost article, as one inside it is a part of it
        region = region[:named.get("article") or named["main"]]
        if "article" in named:
            return "\n".join(titled_article(reader, blocks, region))
    else:
        region = commonprefix([b.path for (b, _), w in zip(blocks, weight) if w])
        if len(blocks) > 1 and sum(b.path[:len(region)] == region for b, _ in blocks) == 1:
            region = region[:-1]  # one long paragraph: take its neighbours too
    return "\n".join(t for b, t in blocks if b.path[:len(region)] == region)


def titled_article(reader: PageReader, blocks: list[tuple[Block, str]], region: tuple[int, ...]) -> list[str]:
    """The blocks of an article, with the main heading that stands before it in its main element."""
    main = next((d for d, n in enumerate(region, 1) if reader.content.get(n) == "main"), 0)
    inside = [b.path[:len(region)] == region for b, _ in blocks]
    first = inside.index(True)

    def titles(block: Block) -> bool:
        own = block.path[main:]
        return block.tag == "h1" and block.path[:main] == region[:main] and not any(n in reader.content for n in own)

    return [t for i, (b, t) in enumerate(blocks) if inside[i] or main and i < first and titles(b)]


def extract_main_text(pages: DataFrame, sigma: float = 1.0) -> DataFrame:
    """Add ``text`` and ``n_chars`` (its code points) to ``page_id`` and ``url``.

    ``pages`` needs ``page_id``, ``url`` and ``html``; other columns are ignored.
    Null, empty and unparsable pages give an empty text. Every page is read whole,
    on its own, so there is no shuffle and repeated rows are simply repeated.
    """
    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            texts = [main_text(h, sigma) for h in batch["html"]]
            yield pd.DataFrame({"page_id": batch["page_id"], "url": batch["url"], "text": texts,
                                "n_chars": [len(t) for t in texts]})

    return pages.select("page_id", "url", "html").mapInPandas(
        run, "page_id long, url string, text string, n_chars long")
