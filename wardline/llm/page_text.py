"""Main text of web pages by a maximum-scoring subsequence.

A page becomes a sequence of text blocks with the tags between them.  Words
score by the kind of place they stand in, positive where text usually belongs
to the article, and tags cost something: little if they usually stand inside an
article, much if they usually stand at its edge or outside.  One linear scan
finds the contiguous run of blocks with the highest sum.  Blocks in menus,
adverts, forms, comments and the like are left out of the run and add nothing.

All weights are log odds counted on labelled pages (``page_examples``, or the
caller's own).
"""

from __future__ import annotations

import html
import math
import re
from collections import Counter
from collections.abc import Iterable, Iterator, Set
from dataclasses import dataclass, field
from functools import lru_cache

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf

from wardline.llm.page_examples import LABELLED_PAGES

# A comment, an element whose content is no text, or a tag with its attributes.
_SKIPPED = (r"<!--.*?(?:-->|\Z)"
            r"|<(?P<raw>script|style|noscript|template|textarea|svg|iframe|object|title)\b[^>]*+(?:(?<=/)>|>.*?(?:</(?P=raw)\s*>|\Z))"
            r"|<[!?][^>]*+>")
_TAG = r"|<(?P<close>/?)(?P<name>[a-z][^\s/>]*+)"
# A quote opens a value only after "=", and closes it only where the tag can go on or end.
_VALUE_END = r"(?=\s|/?>|[\w:.@-]++\s*+=\s*+[\"'])"
_VALUE = rf"\"[^\"]*+\"{_VALUE_END}|'[^']*+'{_VALUE_END}|[^\s>\"'][^\s>]*+"
_MARKUP = re.compile(_SKIPPED + _TAG + rf"(?P<attributes>(?:[^>=]++|=\s*+(?:{_VALUE})?+)*+)(?:>|(?P<open>\Z))", re.IGNORECASE | re.DOTALL)
# The same with quotes as plain characters; what no ">" follows is text up to the next comment.
_UNQUOTED_MARKUP = re.compile(_SKIPPED + _TAG + r"(?P<attributes>[^>]*+)>|(?P<open></?[a-z][^>]*?(?=<!--|\Z))", re.IGNORECASE | re.DOTALL)
_LABELS = re.compile(r"\b(class|id|role)\s*=\s*(\"[^\"]*\"|'[^']*'|[^\s\"'>]+)", re.IGNORECASE)
_ATTRIBUTE = re.compile(r"([^\s=/\"'>]+)(?:\s*=\s*(\"[^\"]*\"|'[^']*'|[^\s\"'>]+))?")
_PART = re.compile(r"[A-Z]?[a-z]+|[A-Z]+")
# Names such as "has-sidebar" describe the layout around a part, not the part itself.
_LAYOUT = re.compile(r"\b(?:has|no|with|without)[-_]+[\w-]+", re.IGNORECASE)

BLOCK_TAGS = frozenset(
    "address article aside blockquote body caption center dd details dialog div dl dt fieldset figcaption figure footer "
    "form h1 h2 h3 h4 h5 h6 head header hr html legend li main menu nav ol option p pre section select summary table "
    "tbody tfoot thead tr ul".split())
SPACE_TAGS = frozenset("br td th img input button wbr".split())
VOID_TAGS = frozenset("area base br col embed hr img input link meta source track wbr".split())
# Elements and class, id or role names that hold no main text anywhere.
SIDE_TAGS = frozenset("aside button dialog footer form head menu nav select".split())
SIDE_LABELS = frozenset(
    "ad ads advert advertisement advertising advertisements sponsor sponsored promo promotion banner menu nav navbar "
    "navigation breadcrumb breadcrumbs sidebar aside complementary cookie cookies consent gdpr notice popup modal overlay "
    "newsletter subscribe signup login search share sharing social related recommended recommendations comment comments "
    "disqus respond widget toolbar pagination pager copyright contentinfo skip".split())
# The same outside an article; inside one they hold its title or its end note.
EDGE_LABELS = frozenset("header footer masthead topbar".split())
TEXT_LABELS = frozenset("article content entry post story main text".split())
# Elements whose id is often made from their own words.
HEADINGS = frozenset("h1 h2 h3 h4 h5 h6 p".split())


@dataclass
class Block:
    text: str
    place: str  # "article", "plain", "outside" (the page marks its article elsewhere) or "side"
    tags: list[str]  # the tags since the block before
    start: int


@dataclass(frozen=True)
class _Side:
    """An open element marked as a side part, and those around it."""

    start: int
    around: _Side | None
    depth: int


@dataclass
class _Open:
    """What the open elements say about the text inside them."""

    name: str
    side: _Side | None
    article: bool


class _Wrappers:
    """The side marks around the page's own article: those of the articles with the fewest."""

    def __init__(self) -> None:
        self.depth, self.found = math.inf, []

    def add(self, side: _Side | None) -> None:
        depth = side.depth if side else 0
        if depth < self.depth:
            self.depth, self.found = depth, []
        if side and depth == self.depth:
            self.found.append(side)

    def starts(self) -> set[int]:
        starts = set()
        for side in self.found:
            while side and side.start not in starts:
                starts.add(side.start)
                side = side.around
        return starts


def _hidden(attributes: str) -> bool:
    """Whether an element is hidden by an attribute of that name, by its style or for screen readers."""
    low = attributes.lower()
    if "hidden" not in low and "none" not in low:
        return False
    for name, value in _ATTRIBUTE.findall(low):
        value = value.strip("\"'").strip()
        if name == "hidden" or name == "aria-hidden" and value == "true" or name == "style" and re.search(r"display\s*:\s*none", value):
            return True
    return False


def _labels(name: str, attributes: str) -> tuple[set[str], set[str]]:
    """What an element's class, id and role say about it: as a side part, and as a text.

    Names count in parts ("cookie-notice"), but for articles and elements named as
    text only as a whole: there "category-search" says what the text is about.
    So it is with the id of a heading.
    """
    whole, parts = set(), set()
    for kind, value in _LABELS.findall(attributes):
        value = _LAYOUT.sub(" ", value)
        names = {n.lower() for n in value.strip("\"'").split()}
        whole |= names
        parts |= names if kind.lower() == "id" and name in HEADINGS else {p.lower() for p in _PART.findall(value)}
    return whole if name in ("article", "main") or whole & TEXT_LABELS else parts, parts


def _markup(page: str) -> Iterator[re.Match]:
    """Everything in a page that is no text, in time linear in its length.

    If its quotes leave a tag open to the end of the page, quotes count as plain
    characters from there on, so that the text after the tag is not lost.
    """
    for found in _MARKUP.finditer(page):
        if found["open"] is not None:
            yield from (f for f in _UNQUOTED_MARKUP.finditer(page, found.start()) if f["open"] is None)
            return
        yield found


def _article_mark(page: str) -> str | None:
    """How this page marks its article: by the element, by ``main``, by a label, or not at all."""
    low = page.lower()
    possible = [name for name in ("article", "main") if "<" + name in low]
    if not possible:
        return None
    # The string may also stand in a comment or a script, so look for the element itself.
    seen = set()
    for found in _markup(page):
        name = (found["name"] or "").lower()
        if name in possible and not found["close"]:
            if name == possible[0]:
                return name
            seen.add(name)
    return "main" if seen else None


def page_blocks(page: str) -> list[Block]:
    """The text blocks of a page, references decoded and white space collapsed.

    A form or a layout element around the page's article is no side part,
    whatever its name.  On pages that don't mark their article this holds if
    they have no text outside side parts: for what is around an element
    labelled as text, or else for forms around paragraphs.
    """
    mark = _article_mark(page)
    around = {kind: _Wrappers() for kind in ("article", "main", "label", "form")}
    blocks = list(_read_blocks(page, mark, frozenset(), around))
    if mark:
        wrappers = around["article"].starts() | around["main"].starts()
    elif all(b.place == "side" for b in blocks):
        wrappers = around["label"].starts() or around["form"].starts()
    else:
        wrappers = set()
    return list(_read_blocks(page, mark, wrappers, around)) if wrappers else blocks


def _read_blocks(page: str, mark: str | None, wrappers: Set[int], around: dict[str, _Wrappers]) -> Iterator[Block]:
    """The blocks if the elements that start at ``wrappers`` are no side parts; notes what is ``around`` articles."""
    stack, held = [_Open("", None, False)], Counter()
    parts: list[str] = []
    tags: list[str] = []
    at = start = 0

    def block() -> Iterator[Block]:
        text = " ".join(html.unescape("".join(parts)).split())
        parts.clear()
        if text:
            top = stack[-1]
            place = "side" if top.side else "article" if top.article else "outside" if mark else "plain"
            yield Block(text, place, tags[:], start)
            tags.clear()

    def close(name: str) -> None:
        if held[name]:
            while True:
                last = stack.pop()
                held[last.name] -= 1
                if last.name == name:
                    return

    for found in _markup(page):
        if found.start() > at:
            if not parts:
                start = at
            parts.append(page[at:found.start()])
        at = found.end()
        name = (found["name"] or "").lower()
        if not name:
            continue
        breaks = name in BLOCK_TAGS
        if breaks:
            yield from block()
        elif name in SPACE_TAGS:
            parts.append(" ")
        if found["close"]:
            if breaks and not (name == "p" and not held["p"]):
                tags.append(("in/" if stack[-1].article else "/") + name)
            close(name)
            continue
        if breaks and stack[-1].name == "p" or name == stack[-1].name == "li":
            close(stack[-1].name)
        top, attributes = stack[-1], found["attributes"]
        asides, labels = _labels(name, attributes) if attributes and name not in ("html", "body") else (set(), set())
        article = top.article or name == mark
        marked = name in SIDE_TAGS or bool(asides & SIDE_LABELS) or bool(attributes and _hidden(attributes))
        marked = marked or not article and (name == "header" or bool(asides & EDGE_LABELS))
        marked = marked and found.start() not in wrappers
        side = _Side(found.start(), top.side, top.side.depth + 1 if top.side else 1) if marked else top.side
        article = article or not mark and not side and bool(labels & TEXT_LABELS)
        if name == "main" or name == "article" and not marked:
            around[name].add(side)
        elif labels & TEXT_LABELS and not marked:
            around["label"].add(side)
        elif name in ("p", "h1") and side and not marked and _only_in_a_form(page, side):
            around["form"].add(side)
        if breaks:
            tags.append(("in" if top.article else "") + ("side" if side and not top.side else name))
        if name not in VOID_TAGS and (breaks or marked):
            stack.append(_Open(name, side, article))
            held[name] += 1
    if at < len(page):
        if not parts:
            start = at
        parts.append(page[at:])
    yield from block()


def _only_in_a_form(page: str, side: _Side) -> bool:
    return side.around is None and page[side.start:side.start + 5].lower() == "<form"


@dataclass(frozen=True)
class PageWeights:
    words: dict[str, float] = field(default_factory=dict)
    tags: dict[str, float] = field(default_factory=dict)
    other_tag: float = 1.0
    other_inner_tag: float = 0.05  # inside an article

    def cost(self, tag: str) -> float:
        return self.tags.get(tag, self.other_inner_tag if tag.startswith("in") else self.other_tag)


def fit_weights(labelled: Iterable[list[tuple[str, bool]]]) -> PageWeights:
    """Count, on pages given as (html part, is main text), where article words and tags stand.

    A place's word weight is the log odds that a word there belongs to the main
    text.  A tag's cost is the log odds that the main text does not go on
    across it, and never below a twentieth of a word.  Tags that the labelled
    pages don't have inside an article cost what all tags there do together.
    """
    inside, outside, through, across = Counter(), Counter(), Counter(), Counter()
    for parts in labelled:
        bounds, length = [], 0
        for part, is_text in parts:
            length += len(part)
            bounds.append((length, is_text))
        before = False
        for block in page_blocks("".join(part for part, _ in parts)):
            kept = next(is_text for end, is_text in bounds if block.start < end)
            (inside if kept else outside)[block.place] += len(block.text.split())
            if block.place != "side":
                for tag in block.tags:
                    (through if kept and before else across)[tag] += 1
                before = kept
    words = {p: max(-3.0, min(3.0, math.log((inside[p] + 1) / (outside[p] + 1)))) for p in inside | outside}

    def cost(names: Iterable[str]) -> float:
        stops, goes_on = (sum(counted[t] for t in names) for counted in (across, through))
        return max(0.05, min(6.0, math.log((stops + 1) / (goes_on + 1))))

    tags = {t: cost([t]) for t in through | across}
    return PageWeights(words, tags, other_inner_tag=cost([t for t in tags if t.startswith("in")]))


@lru_cache(maxsize=1)
def default_weights() -> PageWeights:
    return fit_weights(LABELLED_PAGES)


def main_text(page: str | None, weights: PageWeights | None = None) -> str:
    """The blocks of the best-scoring run, joined by an empty line; empty if no block scores above zero."""
    weights = weights or default_weights()
    blocks = [b for b in page_blocks(page or "") if b.place != "side"]
    best = total = 0.0
    first = chosen_from = chosen_to = 0
    for i, block in enumerate(blocks):
        total -= sum(map(weights.cost, block.tags))
        if total <= 0:
            total, first = 0.0, i
        total += weights.words.get(block.place, 0.0) * len(block.text.split())
        if total > best:
            best, chosen_from, chosen_to = total, first, i + 1
    return "\n\n".join(b.text for b in blocks[chosen_from:chosen_to])


def extracted_text(page: Column, weights: PageWeights | None = None) -> Column:
    """The main text of an HTML column; a null page has an empty one."""
    fitted = weights or default_weights()

    @arrow_udf("string")
    def extract(pages: pa.Array) -> pa.Array:
        return pa.array([main_text(p.as_py(), fitted) for p in pages], pa.string())

    return extract(page)


def extract_pages(pages: DataFrame, weights: PageWeights | None = None, id_col: str = "page_id",
                  url_col: str = "url", html_col: str = "html") -> DataFrame:
    """One row per page: ``page_id, url, text, n_chars`` (characters of the text)."""
    return (pages.select(F.col(id_col).alias("page_id"), F.col(url_col).alias("url"),
                         extracted_text(F.col(html_col), weights).alias("text"))
            .withColumn("n_chars", F.length("text").cast("long")))
