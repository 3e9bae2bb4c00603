"""The main text of web pages: flat blocks of text, told from menus, adverts and comments by
their length, their links, their neighbours and the kind of region they lie in.

A decision tree, trained on the blocks of :mod:`encore.llm.labelled_pages`, makes the choice.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass
from functools import lru_cache
from html import unescape

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F

from encore.llm.labelled_pages import MAIN, labelled_pages

# Elements that start and end a line of their own on a page.
_BLOCKS = frozenset("""address article aside blockquote body caption center dd details dialog div dl dt fieldset
    figcaption figure footer form h1 h2 h3 h4 h5 h6 head header hr html legend li main menu nav ol p pre section
    summary table tbody tfoot thead tr ul""".split())
_HEADINGS = frozenset(["h1", "h2", "h3", "h4", "h5", "h6"])
_CELLS = frozenset(["td", "th", "br"])
# Elements whose content is never text to read.
_UNSEEN = frozenset("audio button canvas datalist math object select svg template video".split())
# Comments, elements that hold no markup, declarations and tags; what is left open runs to the end of the page.
_MARKUP = re.compile(r"""<!--.*?(?:-->|\Z)
    | <(iframe|noscript|script|style|textarea|title)\b[^>]*+(?:>.*?(?:</\1\s*+>|\Z)|\Z)
    | <(?P<end>/?)(?P<tag>[a-z][^\s/>]*+)(?P<attributes>(?:[^>=]++|=\s*+(?:"[^"]*+"|'[^']*+')?+)*+)(?:>|\Z)
    | <[!?/][^>]*+(?:>|\Z)""", re.I | re.S | re.X)
# Elements, and words in the class or id of an element, that tell what a region holds.
_ASIDE_ELEMENTS = frozenset(["aside", "dialog", "footer", "header", "menu", "nav"])
_ASIDE_WORDS = frozenset("""ad ads advert advertisement adverts alert author banner breadcrumb breadcrumbs byline comment
    commentlist comments consent cookie cookies copyright disclaimer footer gdpr header legal login masthead menu meta modal
    nav navbar navigation navigator newsletter notice overlay pager pagination popup promo promotion recommended related
    replies reply respond reviews search share sharing sidebar signup skip social sponsor sponsored subscribe tags teaser
    toolbar topbar tracking trending widget widgets""".split())
_MAIN_WORDS = frozenset("article body content entry main page post story text wrapper".split())
_ASIDE, _UNKNOWN, _ARTICLE = -1, 0, 1
_NAMES = re.compile(r"""\b(?:class|id|role)\s*=\s*("[^"]*"|'[^']*'|[^\s>]+)""", re.I)
_NAME_WORDS = re.compile(r"[A-Z]?[a-z]+|[A-Z]+")


@dataclass(slots=True)
class Block:
    """A stretch of text on lines of its own."""

    text: str
    words: int
    linked: int      # words in links
    region: int      # _ASIDE, _UNKNOWN or _ARTICLE
    heading: bool
    marked: bool     # labelled as main text

    @property
    def link_density(self) -> float:
        return self.linked / self.words


class _Reader:
    """Cuts a page into blocks.  Elements left open end with the one around them."""

    def __init__(self, html: str) -> None:
        self.blocks: list[Block] = []
        self._open: list[tuple[str, int, bool]] = []  # element, its region, whether labelled
        self._count: Counter = Counter()              # open elements by name
        self._unseen = 0                              # open elements without text to read
        self._parts: list[str] = []
        self._linked = 0
        self._heading = False
        at = 0
        for markup in _MARKUP.finditer(html):
            if markup.start() > at:
                self._text(html[at:markup.start()])
            at = markup.end()
            if markup["tag"]:
                tag = markup["tag"].lower()
                if markup["end"]:
                    self._end(tag)
                else:
                    self._start(tag, markup["attributes"])
        self._text(html[at:])
        self._end_block()

    def _start(self, tag: str, attributes: str) -> None:
        if tag in _BLOCKS:
            self._end_block()
            if self._open and (self._open[-1][0] == "p" or self._open[-1][0] == tag == "li"):
                self._close(self._open[-1][0])
            self._heading = tag in _HEADINGS
        elif tag in _CELLS:
            self._parts.append(" ")
        elif tag == "a" and self._count["a"]:
            self._close("a")
        if tag == "a" or tag in _UNSEEN or tag in _BLOCKS and tag != "hr":
            _, region, marked = self._open[-1] if self._open else ("", _UNKNOWN, False)
            self._open.append((tag, _region(tag, attributes, region), marked or MAIN in attributes.split()))
            self._count[tag] += 1
            self._unseen += tag in _UNSEEN

    def _end(self, tag: str) -> None:
        if tag in _BLOCKS:
            self._end_block()
        if self._count[tag]:
            self._close(tag)

    def _close(self, tag: str) -> None:
        name = ""
        while name != tag:
            name = self._open.pop()[0]
            self._count[name] -= 1
            self._unseen -= name in _UNSEEN

    def _text(self, text: str) -> None:
        if not self._unseen:
            text = unescape(text)
            self._parts.append(text)
            if self._count["a"]:
                self._linked += len(text.split())

    def _end_block(self) -> None:
        words = "".join(self._parts).split()
        if words:
            _, region, marked = self._open[-1] if self._open else ("", _UNKNOWN, False)
            self.blocks.append(Block(" ".join(words), len(words), min(self._linked, len(words)), region, self._heading, marked))
        self._parts, self._linked, self._heading = [], 0, False


def _region(tag: str, attributes: str, around: int) -> int:
    """What an element holds, given the region around it."""
    if around == _ASIDE or tag in ("html", "body", "a"):
        return around
    names = {w.lower() for value in _NAMES.findall(attributes) for w in _NAME_WORDS.findall(value)} if attributes else set()
    if names & _ASIDE_WORDS and not names & _MAIN_WORDS or "hidden" in attributes.split():
        return _ASIDE
    if tag in ("article", "main"):
        return _ARTICLE
    if tag in _ASIDE_ELEMENTS and not (tag == "header" and around == _ARTICLE):
        return _ASIDE
    return around


def blocks(html: str | None) -> list[Block]:
    """The blocks of a page in page order; none for null."""
    return _Reader(html or "").blocks


def _features(page: list[Block]) -> np.ndarray:
    """Per block: words and link density of the one before, itself and the one after, its region,
    and whether it is a heading."""
    own = np.array([(b.words, b.link_density) for b in page], float).reshape(-1, 2)
    padded = np.vstack([np.zeros((1, 2)), own, np.zeros((1, 2))])
    place = np.array([(b.region, b.heading) for b in page], float).reshape(-1, 2)
    return np.hstack([padded[:-2], own, padded[2:], place])


@dataclass(frozen=True)
class Tree:
    """A decision: the share of main text in a leaf, or a feature and the two sides of a limit."""

    share: float
    feature: int = -1
    limit: float = 0.0
    low: Tree | None = None
    high: Tree | None = None

    def choose(self, features: np.ndarray) -> np.ndarray:
        """Which rows are main text."""
        if self.low is None or self.high is None:
            return np.full(len(features), self.share >= 0.5)
        is_low = features[:, self.feature] <= self.limit
        chosen = np.empty(len(features), bool)
        chosen[is_low], chosen[~is_low] = self.low.choose(features[is_low]), self.high.choose(features[~is_low])
        return chosen


def grow(features: np.ndarray, labels: np.ndarray, depth: int = 6, least: int = 3) -> Tree:
    """A tree that splits where it parts the labels best (by Gini impurity), with at least
    ``least`` rows on each side."""
    share = float(labels.mean())
    best = (share * (1 - share) * len(labels), -1, 0.0)
    for feature in range(features.shape[1]) if depth and 0 < share < 1 else ():
        values = np.unique(features[:, feature])
        for limit in (values[:-1] + values[1:]) / 2:
            is_low = features[:, feature] <= limit
            sides = labels[is_low], labels[~is_low]
            if min(map(len, sides)) >= least:
                mixed = sum(s.mean() * (1 - s.mean()) * len(s) for s in sides)
                best = min(best, (round(float(mixed), 9), feature, float(limit)))
    _, feature, limit = best
    if feature < 0:
        return Tree(share)
    is_low = features[:, feature] <= limit
    return Tree(share, feature, limit, *(grow(features[s], labels[s], depth - 1, least) for s in (is_low, ~is_low)))


@lru_cache(maxsize=1)
def trained_tree() -> Tree:
    """The tree for the labelled pages, the same in every process."""
    pages = [blocks(page) for page in labelled_pages()]
    return grow(np.vstack([_features(p) for p in pages]), np.array([b.marked for p in pages for b in p]))


def text_of(html: str | None, tree: Tree) -> str:
    """The main text of one page: its blocks, one a line."""
    page = blocks(html)
    return "\n".join(b.text for b, is_main in zip(page, tree.choose(_features(page))) if is_main)


def main_text(html: Column) -> Column:
    """The article of each page; empty for null and for pages without one.  Character references
    are decoded, and white space inside a block becomes one space."""
    tree = trained_tree()

    @F.arrow_udf("string")
    def extracted(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for pages in batches:
            yield pa.array([text_of(page.as_py(), tree) for page in pages], pa.string())
    return extracted(html)
