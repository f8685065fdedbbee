"""Extracts the main text of web pages by two passes over their blocks.

A page is cut into blocks of text at its block elements.  The first pass
decides what a block's own words tell: many links make it boilerplate, and
enough words with many stop words among them make it content.  Blocks that
are too short for that, or long but poor in stop words such as tables, stay
open.  The second pass gives each of them the label of the nearest decided
block.

Elements that say what they are, such as menus, footers, forms and blocks
named as adverts or comments, are boilerplate from the start.
"""

from __future__ import annotations

import re
from bisect import bisect_left
from collections import Counter
from collections.abc import Iterator
from html.parser import HTMLParser
from itertools import chain
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from regiocusto.session import ship_package
from regiocusto.tables import load

# A block with a larger share of its characters in links is boilerplate.
MOST_LINKED = 0.5
# A block of so many words, so large a share of them stop words, is content.
LEAST_WORDS = 10
LEAST_STOPS = 0.15

# The most frequent function words of each language.
STOP_WORDS = {
    "en": "the of and to a in is that it was for on are as with his they be at one have this from or had by but not what "
          "all were we when your can said there an which their if will he she you i",
    "de": "der die und in den von zu das mit sich des auf für ist im dem nicht ein eine als auch es an werden aus er hat "
          "dass sie nach wird bei einer um am sind noch wie einem über so zum war ich wir",
    "fr": "de la le et les des en un du une que est pour qui dans a par plus pas au sur ne se ce il sont la mais comme ou "
          "avec son sa ses aux elle nous vous je on cette été",
    "es": "de la que el en y a los se del las un por con no una su para es al lo como más o pero sus le ha me si sin sobre "
          "este ya entre cuando todo esta ser son",
    "pt": "de a o que e do da em um para é com não uma os no se na por mais as dos como mas foi ao ele das tem à seu sua ou "
          "ser quando muito há nos já está eu também",
}
STOPS = {lang: frozenset(words.split()) for lang, words in STOP_WORDS.items()}

BLOCKS = frozenset(
    "address article aside blockquote body caption center dd details dialog div dl dt fieldset figcaption figure footer form "
    "h1 h2 h3 h4 h5 h6 header hr legend li main menu nav ol p pre section summary table tbody td tfoot th thead tr ul".split())
HEADINGS = frozenset(("h1", "h2", "h3", "h4", "h5", "h6"))
# Elements whose text is not part of the page's prose.
SILENT = frozenset("button canvas datalist head iframe math noscript object option script select style svg template textarea title".split())
PARTS = frozenset("article aside details dialog div footer form header main menu nav section table ul ol".split())
BOILERPLATE = frozenset("aside dialog footer menu nav".split())
# Words by which pages name such parts in classes, ids and roles; the first group is for readers' comments.
NAMED = re.compile(
    r"(?:^|\s)(?:(?:site|page|global|top|left|right|secondary)[-_])?"
    r"(?:(comments?|disqus\w*|repl(?:y|ies)|responses)|ads?|advert\w*|alert|banner|breadcrumbs?|complementary|consent|contentinfo|cookies?|"
    r"footer|gdpr|masthead|menu|modal|nav|navbar|navigation|newsletter|notices?|popup|promo\w*|recommend\w*|related|search|share|"
    r"sharing|sidebar|skyscraper|social|sponsor\w*|subscribe|subscription|toolbar|widget)(?:[-_]\S*)?(?=\s|$)", re.IGNORECASE)


class Block(NamedTuple):
    """A block's text, the characters of it that lie in links, and where it lies."""

    text: str
    linked: int
    heading: bool
    part: int
    boilerplate: bool
    article: bool


class BlockReader(HTMLParser):
    """Cuts a page into blocks; unclosed elements end with the element around them."""

    def __init__(self):
        super().__init__(convert_charrefs=True)
        self.blocks: list[Block] = []
        self.texts: list[str] = []
        self.linked: list[str] = []
        self.link = self.heading = False
        self.silent: str | None = None
        # Open parts of the page as (element, number, boilerplate, article, comments).
        self.parts = [("", 0, False, False, False)]
        self.count = 0

    def end_block(self) -> None:
        text = " ".join("".join(self.texts).split())
        if text:
            _, part, boilerplate, article, _ = self.parts[-1]
            linked = len(" ".join("".join(self.linked).split()))
            self.blocks.append(Block(text, linked, self.heading, part, boilerplate, article))
        self.texts, self.linked = [], []

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        if self.silent:
            # A part of the body ends a head that was never closed.
            if self.silent not in ("head", "title") or tag not in BLOCKS:
                return
            self.silent = None
        if tag in SILENT:
            self.silent = tag
            return
        if tag == "br":
            self.texts.append(" ")
        elif tag == "a":
            self.link = True
        elif tag in BLOCKS:
            self.end_block()
            self.link, self.heading = False, tag in HEADINGS
            if tag in PARTS:
                self.open_part(tag, " ".join(v for k, v in attrs if v and k in ("class", "id", "role")))

    def open_part(self, tag: str, names: str) -> None:
        _, part, boilerplate, article, comments = self.parts[-1]
        named = NAMED.search(names)
        main = tag in ("article", "main") and not named and not comments
        # A form right under the body may hold the whole page, a header within an article its headline.
        told = named or tag in BOILERPLATE or (tag == "form" and len(self.parts) > 1) or (tag == "header" and not article)
        if told or main:
            self.count += 1
            part, boilerplate, article = self.count, not main, main
            comments = comments or bool(named and named[1])
        self.parts.append((tag, part, boilerplate, article, comments))

    def handle_endtag(self, tag: str) -> None:
        if self.silent:
            if tag == self.silent:
                self.silent = None
            return
        if tag == "a":
            self.link = False
        elif tag in BLOCKS:
            self.end_block()
            self.heading = False
            if tag in PARTS:
                for i in range(len(self.parts) - 1, 0, -1):
                    if self.parts[i][0] == tag:
                        del self.parts[i:]
                        break

    def handle_data(self, data: str) -> None:
        if not self.silent:
            self.texts.append(data)
            if self.link:
                self.linked.append(data)


def read_blocks(html: str) -> list[Block]:
    reader = BlockReader()
    reader.feed(html)
    reader.close()
    reader.end_block()
    return reader.blocks


def first_labels(blocks: list[Block]) -> list[bool | None]:
    """What each block's own words tell: content, boilerplate, or None where they don't tell.

    Stop words are those of the language that has most of them in the page.
    """
    words = [b.text.lower().split() for b in blocks]
    seen = Counter(chain.from_iterable(own for own, b in zip(words, blocks, strict=True) if not b.boilerplate))
    stops = max(STOPS.values(), key=lambda s: sum(map(seen.__getitem__, s)))
    labels: list[bool | None] = []
    for own, block in zip(words, blocks, strict=True):
        if block.boilerplate or block.linked > MOST_LINKED * len(block.text):
            labels.append(False)
        elif len(own) >= LEAST_WORDS and sum(map(stops.__contains__, own)) >= LEAST_STOPS * len(own):
            labels.append(True)
        else:
            labels.append(None)
    return labels


def nearest_label(decided: list[int], labels: list[bool | None], at: int, heading: bool) -> bool | None:
    """Label of the decided block nearest to ``at``, of two as near the one before; a heading goes with what follows."""
    i = bisect_left(decided, at)
    after = decided[i] if i < len(decided) else None
    before = decided[i - 1] if i else None
    if after is None and before is None:
        return None
    if before is None or (after is not None and (heading or after - at < at - before)):
        return labels[after]
    return labels[before]


def content_blocks(blocks: list[Block]) -> list[str]:
    """The texts of the blocks that are content after both passes.

    The blocks of an article look for decided ones among themselves first; an
    article without any is content, and so is a page without any.
    """
    labels = first_labels(blocks)
    decided = [i for i, label in enumerate(labels) if label is not None]
    own: dict[int, list[int]] = {}
    for i in decided:
        own.setdefault(blocks[i].part, []).append(i)
    kept = []
    for i, block in enumerate(blocks):
        label = labels[i]
        if label is None:
            label = nearest_label(own.get(block.part, []) if block.article else decided, labels, i, block.heading)
        if label is None or label:
            kept.append(block.text)
    return kept


def main_text(html: str | None) -> str:
    """The main text of one page, its blocks parted by an empty line; empty for a null or empty page."""
    return "\n\n".join(content_blocks(read_blocks(html))) if html else ""


def extract_main_text(pages: DataFrame) -> DataFrame:
    """The main text of each page, as (page_id, url, text, n_chars).

    White space within a block becomes one space, character references are
    decoded, and ``n_chars`` counts characters.  Pages without content, null
    and empty ones included, have an empty text.  Repeated rows stay repeated.
    """
    ship_package(pages.sparkSession)

    def extract(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = pa.array([main_text(html) for html in batch.column(2).to_pylist()], pa.string())
            yield pa.RecordBatch.from_arrays([batch.column(0), batch.column(1), texts], ["page_id", "url", "text"])

    kinds = {c: pages.schema[c].dataType.simpleString() for c in ("page_id", "url")}
    found = pages.select("page_id", "url", "html").mapInArrow(extract, f"page_id {kinds['page_id']}, url {kinds['url']}, text string")
    return found.withColumn("n_chars", F.length("text").cast("long"))


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the main text of every page."""
    return extract_main_text(load(spark, data_dir, "pages"))
