"""Main text of web pages by the distribution of text over blocks.

Markup is stripped, which leaves one line per block element.  Text lengths are
summed over sliding windows of lines; where the sum surges an article begins, and
where it dives to nothing for good the article ends.  All lines in between belong
to it, as does everything inside an article element.  Page furniture (menus, forms,
adverts and the like) is left out.  A class, id or role that sounds like furniture
counts only if the element does not hold the page's text itself.  Elements named as
reader comments are left out however much text they hold.
"""

from __future__ import annotations

import html
import re
from collections.abc import Iterator
from typing import NamedTuple

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lexicount.sources.tables import read_table

WINDOW = 3
# Elements whose content is never article text.
FURNITURE = {
    "title", "script", "style", "noscript", "template", "svg", "canvas", "iframe", "object",
    "nav", "header", "footer", "aside", "form", "button", "select", "textarea", "dialog", "menu",
}
# Elements whose content is read as text up to their own end tag.
RAW = {"script", "style", "textarea", "title", "noscript", "iframe", "template"}
VOID = {"area", "base", "br", "col", "embed", "hr", "img", "input", "link", "meta", "source", "track", "wbr"}
INLINE = {
    "a", "abbr", "b", "bdi", "bdo", "big", "cite", "code", "data", "del", "dfn", "em", "font", "i", "img", "ins",
    "kbd", "label", "mark", "q", "s", "samp", "small", "span", "strike", "strong", "sub", "sup", "time", "tt", "u",
    "var", "wbr",
}
# Words in a class, id or role that name page furniture.
NAMED = re.compile(
    r"(?<![a-z])(ad|ads|advert\w*|adsense|banner|sponsor\w*|promo\w*|cookie\w*|consent|gdpr|notice\w*|popup|modal|"
    r"newsletter|subscribe|sidebar|menu|nav|navbar|navigation|breadcrumb\w*|header|footer|masthead|topbar|comment\w*|"
    r"disqus|replies|respond|related|recommend\w*|share|sharing|social|widget\w*|pagination|pager|toolbar|search|"
    r"login|signup|contentinfo|complementary|hidden)(?![a-z])",
    re.I,
)
TOKEN = re.compile(r"<!--.*?(?:-->|\Z)|<(/?)([a-zA-Z][^\s/>]*)((?:[^>\"']|\"[^\"]*\"|'[^']*')*)(?:>|\Z)|<[!?][^>]*(?:>|\Z)", re.S)
# Those of them that name reader comments.
COMMENTS = re.compile(r"(?<![a-z])(comment\w*|disqus|replies|respond)(?![a-z])", re.I)
# Names that speak of an element's layout or state, or of an article's own heading.
LAYOUT = re.compile(
    r"(?<![\w-])(?:(?:has|with|without|no|overflow)-[\w-]+|comments?-(?:open|closed|enabled|disabled)|"
    r"(?:entry|post|article|story|content)-header[\w-]*)",
    re.I,
)
# An opening tag ends open elements of these kinds, up to the nearest element that may hold them.
IMPLIED_END = {
    "li": ({"li"}, {"ul", "ol"}),
    "dt": ({"dt", "dd"}, {"dl"}),
    "dd": ({"dt", "dd"}, {"dl"}),
    "tr": ({"tr"}, {"table"}),
    "td": ({"td", "th"}, {"tr", "table"}),
    "th": ({"td", "th"}, {"tr", "table"}),
}
HEADINGS = {"h1", "h2", "h3", "h4", "h5", "h6"}
ATTRIBUTE = re.compile(r"(?:\s|^)(class|id|role)\s*=\s*(\"[^\"]*\"|'[^']*'|[^\s>]+)|\s(hidden)(?=[\s=/]|$)", re.I)


class Element(NamedTuple):
    """An open element, with what holds for all text inside it."""

    tag: str
    dropped: bool = False
    link: bool = False
    article: bool = False
    heading: bool = False
    named: int = 0


class Named(NamedTuple):
    """An element that sounds like furniture; ``outer`` is the number of the next one around it, or 0."""

    outer: int
    article: bool
    comments: bool


class Block(NamedTuple):
    """One line: pieces of text with their length outside links and the innermost furniture name around them."""

    pieces: list[tuple[str, int, int]]
    article: bool = False
    heading: bool = False

    def visible(self, furniture: list[int]) -> tuple[str, int]:
        """The text outside furniture, and the length of it that is not links."""
        seen = [(text, plain) for text, plain, named in self.pieces if not furniture[named]]
        return " ".join("".join(text for text, _ in seen).split()), sum(plain for _, plain in seen)


def _furniture_names(tag: str, attributes: str) -> tuple[bool, bool]:
    """Whether an element sounds like furniture, and whether like reader comments."""
    found = comments = False
    if tag in ("html", "body") or not attributes:
        return False, False
    for name, value, hidden in ATTRIBUTE.findall(attributes):
        if name.lower() == "id" and tag in HEADINGS:
            continue
        names = LAYOUT.sub("", value.strip("\"'"))
        comments |= bool(COMMENTS.search(names))
        found |= bool(hidden or NAMED.search(names))
    return (comments if tag in ("main", "article") else found), comments


class OpenElements:
    """The stack of open elements, which finds the innermost one of a kind at once."""

    def __init__(self) -> None:
        self.stack = [Element("")]
        self.places: dict[str, list[int]] = {"": [0]}

    def push(self, element: Element) -> None:
        for kind in (element.tag, *([] if element.tag in INLINE else [""])):
            self.places.setdefault(kind, []).append(len(self.stack))
        self.stack.append(element)

    def innermost(self, tags: set[str]) -> int:
        return max((self.places[tag][-1] for tag in tags if self.places.get(tag)), default=0)

    def end(self, tags: set[str], limits: set[str]) -> bool:
        """End the innermost open element of ``tags``, with all inside it, unless a limit comes first.

        The limit "" stands for all elements but inline ones.  Returns whether
        that was the end of an article.
        """
        at = self.innermost(tags)
        if not at or self.innermost(limits - tags) > at:
            return False
        article = self.stack[at].article and not self.stack[at - 1].article
        for element in self.stack[at:]:
            self.places[element.tag].pop()
            if element.tag not in INLINE:
                self.places[""].pop()
        del self.stack[at:]
        return article


def page_blocks(page: str) -> tuple[list[Block], list[Named], set[int]]:
    """All blocks in page order, the elements that sound like furniture, and which of them may be.

    An element with an article inside is none, except for reader comments.
    Certain furniture outside an article leaves ``WINDOW`` empty blocks.
    """
    blocks: list[Block] = []
    pieces: list[tuple[str, int, int]] = []
    named = [Named(0, False, False)]
    holders = {0}
    elements = OpenElements()
    stack = elements.stack
    gap = [Block([])] * WINDOW
    at = 0

    def add(raw: str) -> None:
        here = stack[-1]
        if raw and not here.dropped:
            decoded = html.unescape(raw)
            pieces.append((decoded, 0 if here.link else len(decoded.strip()), here.named))

    def end_block() -> None:
        if any(text.strip() for text, _, _ in pieces):
            blocks.append(Block(pieces.copy(), stack[-1].article, stack[-1].heading))
        pieces.clear()

    def close(tags: set[str], limits: set[str]) -> None:
        if elements.end(tags, limits):
            blocks.extend(gap)

    while token := TOKEN.search(page, at):
        add(page[at : token.start()])
        at = token.end()
        closing, tag, attributes = token.group(1), (token.group(2) or "").lower(), token.group(3) or ""
        if not tag:
            continue
        if tag == "br":
            add(" ")
            continue
        if tag not in INLINE:
            end_block()
        if closing:
            close({tag}, {""} if tag in INLINE else set())
            continue
        if tag in VOID or re.search(r"(?:^|[\s\"'])/$", attributes):
            continue
        if tag not in INLINE:
            close({"p"}, {"table", "button", "object"})
            if tag in IMPLIED_END:
                close(*IMPLIED_END[tag])
        here = stack[-1]
        dropped = tag in FURNITURE and not (tag == "header" and here.article)
        if dropped and not (here.dropped or here.article):
            blocks.extend(gap)
        if tag in RAW:
            end = re.compile(rf"</{tag}\b[^>]*(?:>|\Z)", re.I).search(page, at)
            at = end.end() if end else len(page)
            continue
        inside, article = here.named, here.article
        if not (dropped or here.dropped):
            furniture, comments = _furniture_names(tag, attributes)
            comments |= named[inside].comments
            if furniture:
                named.append(Named(inside, article, comments))
                inside = len(named) - 1
            if tag in ("article", "main") and not comments:
                around = inside
                while around not in holders:
                    holders.add(around)
                    around = named[around].outer
                if not article:
                    blocks.extend(gap)
                article = True
        elements.push(
            Element(tag, here.dropped or dropped, here.link or tag == "a", article, here.heading or tag in HEADINGS, inside)
        )
    add(page[at:])
    end_block()
    return blocks, named, set(range(len(named))) - holders


def window_sums(lengths: list[int]) -> list[int]:
    return [sum(lengths[max(0, i - WINDOW + 1) : i + 1]) for i in range(len(lengths))]


def outermost_furniture(named: list[Named], furniture: set[int]) -> list[int]:
    """For each named element the outermost one of ``furniture`` that it is in or is itself, or 0."""
    found = [0]
    for i in range(1, len(named)):
        found.append(found[named[i].outer] or (i if i in furniture else 0))
    return found


def wrappers(blocks: list[Block], named: list[Named], hidden: list[int]) -> dict[int, int]:
    """Outermost furniture that may hold the page's text, with the length in its densest window.

    Its densest window has over five times the text of any outside furniture.  Next
    to an article element that has text, only elements inside it are asked, and
    reader comments never are.
    """
    outside, inside, has_article = [], {}, False
    for i, block in enumerate(blocks):
        plain = 0
        for _, length, name in block.pieces:
            if not hidden[name]:
                plain += length
            elif not named[name].comments:
                held = inside.setdefault(hidden[name], {})
                held[i] = held.get(i, 0) + length
        outside.append(plain)
        has_article |= block.article and plain > 0
    least = 5 * max(window_sums(outside), default=0)
    peaks = {i: max(window_sums([*held.values()])) for i, held in inside.items() if named[i].article or not has_article}
    return {i: peak for i, peak in peaks.items() if peak > least}


def page_furniture(blocks: list[Block], named: list[Named], furniture: set[int]) -> list[int]:
    """For each of ``named`` the outermost element of furniture that it is or lies in, or 0.

    Wrappers of the page's text are no furniture.  From the densest one the search
    goes on towards its longest line: the further in, the less text is left inside
    and the more is outside, so halving finds the last wrapper.
    """
    while found := wrappers(blocks, named, hidden := outermost_furniture(named, furniture)):
        densest = max(found, key=found.get)
        pieces = (piece for block in blocks for piece in block.pieces)
        inner = max((length, name) for _, length, name in pieces if hidden[name] == densest and not named[name].comments)[1]
        chain = []
        while inner:
            chain.append(inner)
            inner = named[inner].outer
        chain = [i for i in reversed(chain) if i in furniture]
        low, high = 1, len(chain)
        while low < high:
            middle = (low + high + 1) // 2
            if chain[middle - 1] in wrappers(blocks, named, outermost_furniture(named, furniture - {*chain[: middle - 1]})):
                low = middle
            else:
                high = middle - 1
        furniture = furniture - {*chain[:low]}
    return hidden


def main_text(page: str | None) -> str:
    """The article of a page, one line per block; empty if there is none.

    Each stretch between two dives to zero is a candidate.  It counts as article
    text if its densest window holds at least a fifth of the page's densest.  The
    article reaches from the first such stretch, with the headings right before
    it, to the last one.
    """
    blocks, named, candidates = page_blocks(page or "")
    furniture = page_furniture(blocks, named, candidates)
    lines: list[tuple[str, int, Block]] = []
    for block in blocks:
        text, plain = block.visible(furniture)
        if text or not block.pieces:
            lines.append((text, plain, block))
        elif not block.article:
            lines.extend([("", 0, block)] * WINDOW)
    sums = window_sums([plain for _, plain, _ in lines])
    stretches: list[list[int]] = []
    for i, total in enumerate(sums):
        if total and (i == 0 or not sums[i - 1]):
            stretches.append([total, i, i])
        elif total:
            stretches[-1] = [max(stretches[-1][0], total), stretches[-1][1], i]
    highest = max((peak for peak, _, _ in stretches), default=0)
    dense = [(start, end) for peak, start, end in stretches if 5 * peak >= highest]
    start, end = (dense[0][0], dense[-1][1]) if dense else (0, -1)
    while start > 0 and lines[start - 1][0] and lines[start - 1][2].heading:
        start -= 1
    return "\n".join(text for i, (text, _, block) in enumerate(lines) if text and (start <= i <= end or block.article))


def extract_pages(pages: DataFrame, id_col: str = "page_id", html_col: str = "html") -> DataFrame:
    """Add ``text`` and its length ``n_chars`` to ``page_id, url`` of every page.

    NULL, empty and text-free pages get an empty text.  Repeated rows are
    extracted once each; broken markup and pages cut short keep the text they have.
    """

    def extract(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            texts = [main_text(page) for page in batch.pop("html")]
            yield batch.assign(text=texts, n_chars=[len(t) for t in texts])

    rows = pages.select(F.col(id_col).alias("page_id"), "url", F.col(html_col).alias("html"))
    kinds = [f"{f.name} {f.dataType.simpleString()}" for f in rows.schema.fields[:2]]
    return rows.mapInPandas(extract, ", ".join([*kinds, "text string", "n_chars bigint"]))


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """The main text of every page."""
    return extract_pages(read_table(spark, data_dir, "pages"))
