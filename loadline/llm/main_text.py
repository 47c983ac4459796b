"""Main text of web pages by tag-path ratios.

A page is read as text blocks, each under the path of block elements that hold it. Per path,
text length and punctuation per block are fused into one score, smoothed over neighbouring paths in
page order. Blocks whose path scores above the page's threshold are content. The nearest element that
holds all content brings back its headings and lists, which are too short to score. If a page marks an
article, nothing outside it counts. Names such as "comments" take an element out as long as other text
remains; names that articles use too, such as "alert", only lower the score of its paths.
"""

from __future__ import annotations

import math
import re
from collections import Counter
from collections.abc import Container, Iterator
from html.parser import HTMLParser

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from loadline.llm.batches import small_batches, texts

#: Elements that start and end a text block.
BLOCK_TAGS = frozenset(
    "address article aside blockquote body caption center dd details dialog div dl dt fieldset figcaption figure "
    "footer form h1 h2 h3 h4 h5 h6 header hgroup hr html legend li main menu nav ol p pre search section summary "
    "table tbody td tfoot th thead tr ul".split()
)
VOID_TAGS = frozenset("area base br col embed hr img input link meta param source track wbr".split())
#: Elements whose text is never part of an article.
DROPPED_TAGS = frozenset(
    "script style noscript template title svg canvas iframe object select textarea button nav aside footer form menu "
    "dialog search".split()
)
#: An opening tag closes an open element of these kinds first, up to the named containers.
IMPLIED_ENDS = {
    "li": ({"li"}, {"ul", "ol", "menu"}),
    "dt": ({"dt", "dd"}, {"dl"}),
    "dd": ({"dt", "dd"}, {"dl"}),
    "tr": ({"tr"}, {"table"}),
    "td": ({"td", "th"}, {"tr", "table"}),
    "th": ({"td", "th"}, {"tr", "table"}),
}


def _names(words: str) -> re.Pattern[str]:
    return re.compile(rf"(?:^|[\s_-])(?:{words})(?:$|[\s_-])", re.IGNORECASE)


#: Words in class, id or role that mark menus, adverts, comments and the like.
BOILERPLATE_NAMES = _names(
    r"ads?|advert\w*|adsense|breadcrumbs?|comments?|cookies?|consent|disqus|footer|gdpr|masthead|menu|modal|nav|navbar|"
    r"navigation|newsletter|pagination|popup|replies|respond|sidebar|signup|sponsor\w*|subscribe|toolbar|"
    r"complementary|contentinfo"
)
#: Words that may do so, but also name parts of articles.
DOUBTFUL_NAMES = _names(r"alert|banner|notices?|promo\w*|related|share|sharing|social|widget")
#: What such a name takes off the score of a path, which is a logarithm.
DOUBT = math.log(2)
ARTICLE_TAGS = ("article", "main")
ABOVE_PARAGRAPH = BLOCK_TAGS - {"p"}
NOTHING: frozenset[str] = frozenset()
HEADINGS = frozenset("h1 h2 h3 h4 h5 h6".split())
#: Besides headings, elements whose text belongs to the article around it however short it is.
SHORT_TEXTS = frozenset("li dt dd blockquote pre figcaption caption th td".split())
ENDS_OF_PATHS = HEADINGS | SHORT_TEXTS | {"p", "ul", "ol", "dl"}
#: Score of a short line without punctuation: its length.
SHORT_LINE = 25
PUNCTUATION = re.compile(r"[.,;:!?…、。！，？]")


class _Page(HTMLParser):
    """Text blocks outside boilerplate, each with the number of the block element that holds it, in page order.

    Elements are numbered from 1 as they open; 0 is the page. Lists tell each element's parent, its path
    (the tags above it, as a number), and the nearest heading, short text, doubtful or named element around it.
    """

    def __init__(self) -> None:
        super().__init__(convert_charrefs=True)
        self.blocks: list[tuple[int, str]] = []
        self.tags, self.parent, self.path = [""], [0], [0]
        self.heading, self.short, self.doubtful, self.named, self.article, self.main = ([0] for _ in range(6))
        self._paths: dict[tuple[int, str, bool], int] = {}
        self._open: list[tuple[str, int, bool]] = []  # tag, element, dropped
        self._opened: Counter[str] = Counter()  # open elements by tag
        self._text: list[str] = []

    def _element(self, tag: str, above: int, names: str) -> int:
        number = len(self.tags)
        doubtful = bool(names and DOUBTFUL_NAMES.search(names))
        self.tags.append(tag)
        self.parent.append(above)
        self.path.append(self._paths.setdefault((self.path[above], tag, doubtful), len(self._paths) + 1))
        for nearest, here in ((self.heading, tag in HEADINGS), (self.short, tag in SHORT_TEXTS), (self.doubtful, doubtful)):
            nearest.append(number if here else nearest[above])
        named = bool(names and BOILERPLATE_NAMES.search(names))
        for outermost, here in ((self.named, named), (self.article, tag == "article"), (self.main, tag == "main")):
            outermost.append(outermost[above] or (number if here else 0))
        return number

    def _end_block(self) -> None:
        if self._text:
            text = " ".join("".join(self._text).split())
            self._text = []
            if text:
                self.blocks.append((self._open[-1][1] if self._open else 0, text))

    def _close(self, kinds: Container[str], within: Container[str]) -> None:
        """Close the nearest open element of ``kinds`` unless one of ``within`` stands before it."""
        if not any(self._opened[k] for k in kinds):
            return
        for at in range(len(self._open) - 1, -1, -1):
            tag = self._open[at][0]
            if tag in kinds:
                self._opened.subtract(t for t, *_ in self._open[at:])
                del self._open[at:]
                return
            if tag in within:
                return

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        if tag == "br":
            self._text.append(" ")
        if tag in BLOCK_TAGS:
            self._end_block()
            self._close(("p",), ABOVE_PARAGRAPH)
            if tag in IMPLIED_ENDS:
                self._close(*IMPLIED_ENDS[tag])
        if tag in VOID_TAGS:
            return
        element, dropped = self._open[-1][1:] if self._open else (0, False)
        names = ""
        if attrs and tag not in ("html", "body", *ARTICLE_TAGS):
            names = " ".join(v or "" for k, v in attrs if k in ("class", "id", "role"))
        dropped = (
            dropped
            or tag in DROPPED_TAGS
            or (tag == "header" and not (self.article[element] or self.main[element]))
            or any(k == "hidden" for k, _ in attrs)
            or bool(names and tag not in BLOCK_TAGS and BOILERPLATE_NAMES.search(names))
        )
        if tag in BLOCK_TAGS:
            element = self._element(tag, element, names)
        self._open.append((tag, element, dropped))
        self._opened[tag] += 1

    def handle_startendtag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        self.handle_starttag(tag, attrs)

    def handle_endtag(self, tag: str) -> None:
        if tag in BLOCK_TAGS:
            self._end_block()
        self._close((tag,), NOTHING if tag in BLOCK_TAGS else BLOCK_TAGS)

    def handle_data(self, data: str) -> None:
        if not (self._open and self._open[-1][2]):
            self._text.append(data)

    def close(self) -> None:
        super().close()
        self._end_block()

    def common(self, elements: list[int]) -> int:
        """The nearest element that holds all of ``elements``."""
        last = list(range(len(self.tags)))  # the last element inside each
        for number in range(len(last) - 1, 0, -1):
            above = self.parent[number]
            last[above] = max(last[above], last[number])
        found = elements[0]
        for number in elements[1:]:
            while not found <= number <= last[found]:
                found = self.parent[found]
        return found


Block = tuple[int, str]


def _path_scores(page: _Page, blocks: list[Block]) -> dict[int, float]:
    """Smoothed logarithm of each path's ratio: text length times punctuation, both per block."""
    length: dict[int, int] = {}
    marks: dict[int, int] = {}
    count: dict[int, int] = {}
    for element, text in blocks:
        path = page.path[element]
        length[path] = length.get(path, 0) + len(text)
        marks[path] = marks.get(path, 0) + len(PUNCTUATION.findall(text))
        count[path] = count.get(path, 0) + 1
    paths = list(length)
    # Logarithms keep a long text from lifting the adverts beside it.
    raw = [math.log(length[p] / count[p] * (1 + marks[p] / count[p])) for p in paths]
    last = len(paths) - 1
    return {p: 0.125 * raw[max(i - 1, 0)] + 0.75 * raw[i] + 0.125 * raw[min(i + 1, last)] for i, p in enumerate(paths)}


def _content(page: _Page, blocks: list[Block]) -> list[bool]:
    """Which blocks have a path that scores over a third of the way from a short line to the page's usual text."""
    by_path = _path_scores(page, blocks)
    scores = [by_path[page.path[e]] for e, _ in blocks]
    usual = sum(s * len(text) for s, (_, text) in zip(scores, blocks)) / sum(len(text) for _, text in blocks)
    short = math.log(SHORT_LINE)
    least = short + (usual - short) / 3
    return [
        s - DOUBT >= least if page.doubtful[e] else usual <= short or s >= least for s, (e, _) in zip(scores, blocks)
    ]


def _in_article(page: _Page, blocks: list[Block]) -> list[Block]:
    """The blocks of the page's article: its largest one, others at least half as long, and what ``main`` adds to it."""
    part = [page.article[e] or page.main[e] for e, _ in blocks]
    held: Counter[int] = Counter()
    for p, (_, text) in zip(part, blocks):
        held[p] += len(text) if p else 0
    best = max(held, key=held.__getitem__)
    if not best:
        return blocks
    kept = {p for p in held if p and 2 * held[p] >= held[best]} | ({page.main[best]} - {0})
    return [b for p, b in zip(part, blocks) if p in kept]


def main_text(html: str) -> str:
    """The article of one page: its blocks in page order with an empty line between them; empty if there is none."""
    page = _Page()
    page.feed(html)
    page.close()
    # Elements that call themselves boilerplate go, unless nothing else on the page reads like text.
    blocks = [b for b in page.blocks if not page.named[b[0]]]
    if not any(len(text) > SHORT_LINE and PUNCTUATION.search(text) for _, text in blocks):
        blocks = page.blocks if any(len(text) > 4 * SHORT_LINE for _, text in page.blocks) else blocks
    if not blocks:
        return ""
    blocks = _in_article(page, blocks)
    kept = _content(page, blocks)

    def holder(element: int) -> int:
        """The element around the paragraph, heading, list or the like that ``element`` is part of."""
        while page.tags[element] in ENDS_OF_PATHS:
            element = page.parent[element]
        return element

    content = [holder(e) for (e, _), k in zip(blocks, kept) if k]
    above = page.common(content) if content else 0
    # Elements are numbered as they open, so those around a block and after ``above`` are inside it.
    heads = [page.heading[e] > above and not page.doubtful[e] for e, _ in blocks]
    shorts = [page.short[e] > above and not page.doubtful[e] for e, _ in blocks]
    started = False
    for i, content_block in enumerate(kept):  # a list before any heading or content is a menu
        started = started or content_block or heads[i]
        kept[i] = content_block or (started and shorts[i])
    followed = False
    for i in reversed(range(len(kept))):  # a heading needs text below it
        kept[i] = kept[i] or (followed and heads[i])
        followed = followed or kept[i]
    return "\n\n".join(text for (_, text), k in zip(blocks, kept) if k)


def extract_main_text(pages: DataFrame, html: str = "html", text: str = "text") -> DataFrame:
    """Add the main text of each page as column ``text`` (replacing one of that name).

    One row per input row, other columns unchanged, repeated rows included. A null or empty page,
    or one without an article, gives an empty text. The ``html`` column itself is dropped.
    """
    small_batches(pages.sparkSession)
    kept = [c for c in pages.columns if c not in (html, text)]
    source = pages.select(*(F.col(f"`{c}`") for c in kept), F.col(f"`{html}`").cast("string").alias(html))
    schema = source.drop(html).withColumn(text, F.lit("")).schema

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for b in batches:
            found = pa.array([main_text(h) for h in texts(b.column(len(kept)))], pa.string())
            yield pa.RecordBatch.from_arrays([*b.columns[:-1], found], names=[*kept, text])

    return source.mapInArrow(run, schema)


def page_texts(spark: SparkSession, root: str) -> DataFrame:
    """Main text of every stored page with its length in code points."""
    pages = spark.read.parquet(f"{root}/pages.parquet").select("page_id", "url", "html")
    return extract_main_text(pages).withColumn("n_chars", F.length("text").cast("long"))
