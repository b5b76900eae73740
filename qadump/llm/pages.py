"""Main text of web pages by tag-path ratios.

A page's text falls into blocks, each with the path of elements that leads to
it.  Per path, the length, punctuation and links of its blocks are added up
and fused to one weight; weights are smoothed over the path tree, so a short
heading or last line shares the weight of the region it stands in; the region
that holds most of a page's weight is its article.  Of a page without an article
element, paths that hold nothing but links are left out too.
"""

from __future__ import annotations

import html
import math
import re
from collections import Counter
from collections.abc import Iterator
from itertools import accumulate

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

# A comment, a start or end tag (name, attributes), or a declaration.  Quotes
# enclose a ">" only after "="; a tag that the page's end cuts off is dropped.
MARKUP = re.compile(
    r"""<!--(?:-?>|.*?(?:--!?>|\Z))|<(/?)([a-zA-Z][^\s/>]*)((?:=\s*(?:"[^"]*"|'[^']*')|[^>])*+)(?:>|\Z)|<[!?/][^>]*(?:>|\Z)""",
    re.DOTALL,
)
LABELS = re.compile(r"""\b(?:class|id|role)\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s>]+))""", re.IGNORECASE)
LABEL_WORD = re.compile(r"[A-Z]?[a-z]+|[A-Z]+")
PUNCTUATION = re.compile(r"[.,;:!?…。，、；：！？]")

# Elements that start and end a block of text; all others stand within one.
BLOCKS = set(
    "address article aside blockquote body button caption center dd details dialog div dl dt fieldset figcaption figure footer form "
    "h1 h2 h3 h4 h5 h6 head header hgroup html legend li main menu nav noscript ol option p pre search section select summary "
    "table tbody td template tfoot th thead tr ul".split()
)
VOID = set("area base br col embed hr img input link meta param source track wbr".split())
# Elements whose content is no markup.
RAW = set("iframe noembed noframes script style textarea title xmp".split())
# Start tags that end an open element, up to the element that bounds the search.
CELLS = set("button caption object table td template th".split())
ENDS = {
    "a": ({"a"}, CELLS),
    "li": ({"li"}, {"ul", "ol", "menu"}),
    "dt": ({"dt", "dd"}, {"dl"}),
    "dd": ({"dt", "dd"}, {"dl"}),
    "tr": ({"tr"}, {"table"}),
    "td": ({"td", "th"}, {"tr", "table"}),
    "th": ({"td", "th"}, {"tr", "table"}),
    "option": ({"option"}, {"select"}),
}

# Elements, and words of class, id and role, that mark what is no article text.
ASIDE_TAGS = set("aside button dialog footer form head menu nav noscript search select template svg canvas object audio video".split())
ASIDE_WORDS = set(
    "ad ads advert advertisement adverts advertising banner breadcrumb breadcrumbs complementary consent contentinfo cookie cookies footer "
    "login menu modal nav navbar navigation newsletter notice notices pagination popup search share sharing sidebar signup social "
    "subscribe toolbar widget".split()
)
# Words that mark even an article element as something else: a reader's comment or a teaser.
READER_WORDS = set("comment comments disqus promo promotion related replies reply sponsor sponsored".split())
# Page headers are left out; the header of an article holds its title.
HEADERS = {"header", "masthead"}
ARTICLES = {"article", "main"}

ARTICLE_WEIGHT = 1000.0  # text in an article element outweighs text outside
MOST_DEPTH = 64  # blocks within more blocks than this share a path
REGION_SHARE = 0.6  # of a page's weight that its main region holds at least


class _Open:
    """The elements open at a place of a page; inline ones only if they matter for their text."""

    def __init__(self):
        self.elements: list[tuple[str, tuple[str, ...], bool]] = []  # tag, path, whether its text is left out
        self.count = Counter()

    @property
    def path(self) -> tuple[str, ...]:
        return self.elements[-1][1] if self.elements else ()

    @property
    def left_out(self) -> bool:
        return bool(self.elements) and self.elements[-1][2]

    def start(self, tag: str, attributes: str, aside: bool) -> None:
        path = self.path
        if tag in BLOCKS and len(path) < MOST_DEPTH:
            path += (".".join([tag, *sorted(set(_labels(attributes)))]),)
        self.elements.append((tag, path, aside or self.left_out))
        self.count[tag] += 1

    def end(self, tags: set[str], bounds: set[str] = frozenset()) -> None:
        """End the innermost element of these tags and all within it, unless a bound lies between."""
        if any(self.count[tag] for tag in tags):
            for i in range(len(self.elements) - 1, -1, -1):
                if self.elements[i][0] in tags:
                    self.count.subtract(tag for tag, _, _ in self.elements[i:])
                    del self.elements[i:]
                    return
                if self.elements[i][0] in bounds:
                    return


def blocks(page: str) -> Iterator[tuple[tuple[str, ...], str, int]]:
    """Path, text and characters in links of every block outside page furniture, in page order."""
    open_elements, words, linked, at = _Open(), [], 0, 0
    while at <= len(page):
        found = MARKUP.search(page, at)
        text = page[at : found.start() if found else len(page)]
        if text and not open_elements.left_out:
            words.append(html.unescape(text))
            linked += len(words[-1]) if open_elements.count["a"] else 0
        at = found.end() if found else len(page) + 1
        tag = (found[2] or "").lower() if found else ""
        if found and not tag:
            continue
        if tag == "br":
            words.append(" ")
            continue
        ends, attributes = bool(found and found[1]), found[3] if found else ""
        if tag in RAW and not ends:
            end = re.compile(rf"</{tag}(?=[\s/>])[^>]*(?:>|\Z)", re.IGNORECASE).search(page, at)
            at = end.end() if end else len(page) + 1
            if end:
                continue
        aside = not ends and _is_aside(tag, attributes, open_elements)
        if not found or at > len(page) or tag in BLOCKS or tag == "hr" or aside or open_elements.left_out:
            if text := " ".join("".join(words).split()):
                yield open_elements.path, text, min(linked, len(text))
            words, linked = [], 0
        if ends:
            open_elements.end({tag}, set() if tag in BLOCKS else CELLS | {"p"})
        elif tag in BLOCKS or tag == "a" or aside or (open_elements.left_out and tag not in VOID):
            open_elements.end(*ENDS.get(tag, ({"p"}, CELLS)))
            if tag not in VOID:
                open_elements.start(tag, attributes, aside)


def _labels(attributes: str) -> list[str]:
    return [value.lower() for found in LABELS.findall(attributes) for value in "".join(found).split()] if "=" in attributes else []


def _is_aside(tag: str, attributes: str, open_elements: _Open) -> bool:
    """Whether an element starts page furniture rather than article text."""
    if tag in ASIDE_TAGS:
        return True
    words = {word.lower() for found in LABELS.findall(attributes) for word in LABEL_WORD.findall("".join(found))} if "=" in attributes else set()
    if words & (READER_WORDS if tag in {"html", "body", *ARTICLES} else ASIDE_WORDS | READER_WORDS):
        return tag not in {"html", "body"}
    return bool(HEADERS & {tag, *words}) and not any(open_elements.count[name] for name in ARTICLES)


def path_weights(found: list[tuple[tuple[str, ...], str, int]]) -> dict[tuple[str, ...], float]:
    """Per path, its blocks' text length and punctuation per block, less links, times the number of blocks."""
    count, length, marks, links = Counter(), Counter(), Counter(), Counter()
    for path, text, linked in found:
        count[path] += 1
        length[path] += len(text)
        marks[path] += len(PUNCTUATION.findall(text))
        links[path] += linked
    weights = {}
    for path, n in count.items():
        prose = 1 - links[path] / length[path]
        weight = math.sqrt(length[path] / n) * (1 + marks[path] / n) * n * prose
        weights[path] = weight * (ARTICLE_WEIGHT if any(_tag(label) in ARTICLES for label in path) else 1)
    return weights


def _tag(label: str) -> str:
    return label.partition(".")[0]


def main_region(weights: dict[tuple[str, ...], float]) -> tuple[str, ...]:
    """The path under which a page's article stands.

    A region's weight is that of all paths below it.  Of the regions with at
    least REGION_SHARE of the page's weight, the outermost article or main
    element wins, else the innermost region.
    """
    regions = Counter()
    for path, weight in weights.items():
        for region in accumulate((label,) for label in path[:-1]):
            regions[region] += weight
    least = REGION_SHARE * sum(weights.values())
    heavy = sorted((region for region, weight in regions.items() if weight >= least), key=len)
    for tag in ("article", "main"):
        for region in heavy:
            if _tag(region[-1]) == tag:
                return region
    return heavy[-1] if heavy else ()


def main_text(page: str | None) -> str:
    """The article of a page: its blocks in page order, joined by empty lines; "" if it has none."""
    found = list(blocks(page or ""))
    weights = path_weights(found)
    region = main_region(weights)
    whole = any(_tag(label) in ARTICLES for label in region)
    kept = (
        text for path, text, _ in found
        if (path[: len(region)] == region and (whole or weights[path] > 0)) or (path and _tag(path[-1]) == "h1")
    )
    return "\n\n".join(kept)


def extract_text(pages: DataFrame) -> DataFrame:
    """Main text of every page: page_id, url, text and n_chars, its code points.

    Pages without html or without article text give an empty text; repeated
    rows are kept, and further columns are ignored.  One page is in memory at
    a time beside its batch.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = [main_text(page.as_py()) for page in batch["html"]]
            columns = [batch["page_id"], batch["url"], pa.array(texts, pa.string()), pa.array(map(len, texts), pa.int64())]
            yield pa.RecordBatch.from_arrays(columns, ["page_id", "url", "text", "n_chars"])

    kind = pages.schema["page_id"].dataType.simpleString()
    return pages.select("page_id", "url", "html").mapInArrow(run, f"page_id {kind}, url string, text string, n_chars long")


def extract_pages(spark: SparkSession, folder: str) -> DataFrame:
    """Main text of all pages of a landing folder."""
    return extract_text(spark.read.parquet(f"{folder}/pages.parquet"))
