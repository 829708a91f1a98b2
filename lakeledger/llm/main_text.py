"""The main text of web pages, found as the best-scoring stretch of each page.

Elements that never hold the article, such as menus, forms and comments, are
taken out first.  Of what is left, every word scores and every tag costs; a linear
scan finds the stretch with the highest sum.  Pages that mark their article
themselves teach how much: a tag costs the more, the more often it stands at an
article's edge rather than within.  Other pages are then cut by what was learnt.
"""

from __future__ import annotations

import dataclasses
import html
import re
from collections.abc import Iterable, Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lakeledger.llm.text import rows_of

# The most words that a tag may cost, and what one costs that no marked article tells of.
LARGEST_COST, UNKNOWN_COST = 25.0, 0.25

# Elements after which a new block of text begins.
BLOCKS = frozenset(
    "address article aside blockquote body center dd details dialog div dl dt fieldset figcaption figure footer form h1 h2 h3 h4 h5 h6 "
    "header hr html li main menu nav ol p pre section summary table tbody td tfoot th thead tr ul".split()
)
# Elements without an end tag.
EMPTY = frozenset("area base br col embed hr img input link meta source track wbr".split())
# Elements whose content is not markup.
RAW = frozenset("script style textarea title xmp".split())
# Elements that hold no article text.
FURNITURE = frozenset("aside button dialog footer form head iframe nav noscript script select style svg template textarea title".split())
# Words of a class, an id or a role that say the same of any element.
FURNITURE_NAMES = frozenset(
    "ad ads advert advertisement adverts banner breadcrumb breadcrumbs comment comments contentinfo cookie cookies disclaimer disqus "
    "footer masthead menu modal nav navbar navigation newsletter notice notices pagination popup promo related replies share sharing "
    "sidebar social sponsor sponsored subscribe toolbar widget".split()
)
ARTICLES = frozenset(("article", "main"))
# Elements within a line of text.  Tags of any other name count as one kind.
INLINE = frozenset("a abbr b bdi bdo cite code data del dfn em font i ins kbd label mark q s samp small span strong sub sup time u var".split())
KNOWN = BLOCKS | EMPTY | RAW | FURNITURE | INLINE

_MARKUP = re.compile(
    r"<!--.*?(?:-->|\Z)|<(/?)([a-zA-Z][a-zA-Z0-9:-]*)((?:[^>\"']|\"[^\"]*\"|'[^']*')*+)>|<(/?)([a-zA-Z][a-zA-Z0-9:-]*)([^>]*)(?:>|\Z)|<[!?][^>]*(?:>|\Z)",
    re.DOTALL,
)
_NAMES = re.compile(r"""\b(?:class|id|role)\s*=\s*("[^"]*"|'[^']*'|[^\s>]+)""", re.IGNORECASE)


@dataclasses.dataclass
class Block:
    """A run of text, with the tags since the one before it and the article it stands in.

    ``tags`` are those between articles and furniture, ``inner`` those in an article, ``hidden`` those of furniture.
    """

    text: str
    tags: list[str]
    inner: list[str]
    hidden: list[str]
    linked: int
    article: int
    furniture: bool


def _is_furniture(name: str, attributes: str, in_article: bool) -> bool:
    if name in FURNITURE or (name == "header" and not in_article):
        return True
    if not attributes or name in ARTICLES or name in ("html", "body"):
        return False
    return any(word in FURNITURE_NAMES for found in _NAMES.findall(attributes) for word in re.split(r"[^a-z]+", found.lower()))


def read_blocks(page: str | None) -> list[Block]:
    """The blocks of a page in order, those without text left out; a null page has none."""
    page, blocks, pieces, linked = page or "", [], [], 0
    tags: tuple[list[str], list[str], list[str]] = ([], [], [])
    # Open elements: name, whether furniture began here, the article they stand in.
    open_tags: list[tuple[str, bool, int]] = []
    # How many are open of each name, so that an end tag without a start costs nothing.
    open_names: dict[str, int] = {}
    hidden, articles, article, at = 0, 0, 0, 0

    def close_block() -> None:
        nonlocal tags, pieces, linked
        text = " ".join("".join(pieces).split())
        if text:
            blocks.append(Block(text, *tags, linked, article, hidden > 0))
            tags = ([], [], [])
        pieces, linked = [], 0

    def add(raw: str) -> None:
        nonlocal linked
        text = html.unescape(raw) if "&" in raw else raw
        pieces.append(text)
        if any(name == "a" for name, _, _ in open_tags[-3:]):
            linked += len(text.split())

    def note_tag(name: str, end: str = "") -> None:
        place = 2 if hidden else 1 if article and name not in ARTICLES else 0
        tags[place].append(end + (name if name in KNOWN else "other"))

    while match := _MARKUP.search(page, at):
        if match.start() > at:
            add(page[at : match.start()])
        at = match.end()
        name = (match[2] or match[5] or "").lower()
        if not name:
            continue
        if match[1] or match[4]:
            if name in BLOCKS:
                close_block()
            note_tag(name, "/")
            if open_names.get(name):
                depth = next(i for i in range(len(open_tags) - 1, -1, -1) if open_tags[i][0] == name)
                ended = open_tags[depth:]
                if any(began for _, began, _ in ended):
                    close_block()
                hidden -= sum(began for _, began, _ in ended)
                article = ended[0][2]
                for closed, _, _ in ended:
                    open_names[closed] -= 1
                del open_tags[depth:]
            continue
        furniture = _is_furniture(name, match[3] or match[6] or "", article > 0)
        if name in BLOCKS or furniture:
            close_block()
        if name == "br":
            pieces.append(" ")
        if name in RAW:
            end = re.compile(rf"</{name}\b", re.IGNORECASE).search(page, at)
            at = end.start() if end else len(page)
        if name not in EMPTY:
            open_tags.append((name, furniture, article))
            open_names[name] = open_names.get(name, 0) + 1
            hidden += furniture
            if name in ARTICLES and not hidden:
                articles += 1
                article = articles
        note_tag(name)
    add(page[at:])
    close_block()
    return blocks


@dataclasses.dataclass(frozen=True)
class PageWeights:
    """The score of a plain and of a linked word, and the cost of each tag in words."""

    plain: float
    linked: float
    tags: dict[str, float]

    def cost(self, tag: str) -> float:
        return self.tags.get(tag, UNKNOWN_COST)

    def main_text(self, page: str | None) -> str:
        """The blocks of the best stretch, one to a line."""
        blocks, gaps, gap = [], [], []
        for block in read_blocks(page):
            gap += [self.cost(tag) for tag in block.tags] + [self.cost("article " + tag) for tag in block.inner]
            if not block.furniture:
                blocks.append(block)
                gaps.append(gap)
                gap = []
        best, total, start, stretch = 0.0, 0.0, 0, (0, 0)
        for i, block in enumerate(blocks):
            words = len(block.text.split())
            linked = min(words, block.linked)
            total -= sum(gaps[i])
            if total <= 0:
                total, start = 0.0, i
            total += (words - linked) * self.plain + linked * self.linked
            if total > best:
                best, stretch = total, (start, i + 1)
        # Short blocks at either end belong to it if no tag between them is likelier at an edge than within.
        first, end = stretch
        while 0 < first < end and max(gaps[first], default=0) < 1:
            first -= 1
        while 0 < end < len(blocks) and max(gaps[end], default=0) < 1:
            end += 1
        return "\n".join(block.text for block in blocks[first:end])


def _count_page(blocks: list[Block], seen: dict[str, list[int]]) -> None:
    """Adds one marked page to ``seen``: per tag how often it stood at an article's edge and within, per kind of word how many outside and inside."""
    before = 0
    tags: list[str] = []
    hidden: list[str] = []
    for block in blocks:
        tags += [*block.tags, *block.inner, *("article " + tag for tag in block.inner)]
        hidden += block.hidden
        if block.furniture and block.article:
            continue
        if block.article != before:
            tags += hidden  # Furniture within an article doesn't part its text, that beside it does.
        if block.article or before:
            for tag in tags:
                seen.setdefault(tag, [0, 0])[block.article == before] += 1
        before, tags, hidden = block.article, [], []
        linked = min(block.linked, len(block.text.split()))
        seen.setdefault("#linked", [0, 0])[block.article > 0] += linked
        seen.setdefault("#plain", [0, 0])[block.article > 0] += len(block.text.split()) - linked
    if before:
        seen.setdefault("/article", [0, 0])[0] += 1


def fit_page_weights(pages: DataFrame, html_column: str = "html") -> PageWeights:
    """Learns from all pages that mark an article; without any, all tags cost the same."""

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen: dict[str, list[int]] = {}
        for (page,) in rows_of(batches):
            blocks = read_blocks(page)
            if any(block.article for block in blocks):
                _count_page(blocks, seen)
        rows = [(tag, *counts) for tag, counts in seen.items()]
        yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows) if rows else [()] * 3, (pa.string(), pa.int64(), pa.int64()))], ["tag", "outside", "inside"])

    seen = pages.select(F.col(html_column)).mapInArrow(run, "tag string, outside long, inside long").groupBy("tag").sum("outside", "inside")
    # At most four rows for each known element.
    counts = {tag: (outside, inside) for tag, outside, inside in seen.collect()}
    costs = {tag: min(LARGEST_COST, (edge + UNKNOWN_COST) / (within + 1)) for tag, (edge, within) in counts.items() if tag[0] != "#"}
    plain, linked = ((inside + 1) / (outside + inside + 2) for outside, inside in (counts.get(kind, (0, 0)) for kind in ("#plain", "#linked")))
    return PageWeights(plain, linked, costs)


def main_text(weights: PageWeights, html_column: Column | str = "html") -> Column:
    """The main text of each page; empty for null pages and pages without any."""

    @F.arrow_udf("string")
    def extract(parts: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for part in parts:
            yield pa.array([weights.main_text(page) for (page,) in rows_of([pa.record_batch([part], ["page"])])], pa.string())

    return extract(html_column)
