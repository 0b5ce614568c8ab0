"""Extract the main text of web pages by comparing each with its nearest neighbour.

Pages that lie next to each other by URL come from one template. The text
lines of every page are aligned with those of the nearest page of its host by
longest common subsequence; lines on both are template and go. Inside an
article, where pages also quote and mirror each other, only elements with a
class or role of their own go, and only if the other page repeats all their
text: notices and teasers do, paragraphs do not. Text in menus, adverts and the
like goes even if no neighbour repeats it.
"""

from __future__ import annotations

import re
from bisect import bisect_left
from collections import Counter
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from html.parser import HTMLParser
from itertools import accumulate
from os.path import commonprefix

import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from listpulse.llm.tables import read_table, stored
from listpulse.llm.url_filter import host_and_path

CONTENT, PLAIN, FURNITURE = "content", "plain", "furniture"

CONTENT_TAGS = frozenset(("article", "main"))
FURNITURE_TAGS = frozenset(
    "nav footer aside form script style head noscript template iframe object svg select textarea button dialog menu".split()
)
VOID_TAGS = frozenset("area base br col embed hr img input link meta source track wbr".split())
# Tags that leave the text around them in one line.
INLINE_TAGS = frozenset(
    "a abbr b bdi bdo big cite code data del dfn em font i img ins kbd label mark q s samp small span strike strong sub sup "
    "time tt u var wbr".split()
)
# An opening tag also ends an open one of these that stands beside it.
SELF_ENDING = {"p": None, "li": "li", "dt": "dd dt", "dd": "dd dt", "tr": "tr", "td": "td th", "th": "td th", "option": "option"}
# A class, id or role names furniture if all its words are among these: cookie-notice does, has-sidebar says too little.
FURNITURE_WORDS = frozenset(
    "ad ads advert adverts advertisement advertising banner breadcrumb breadcrumbs comment comments commentlist consent cookie "
    "cookies disqus footer login menu modal nav navbar navigation newsletter notice paywall popup promo recommended related "
    "search share sharing sidebar signup social sponsor sponsored subscribe widget".split()
)
HEADER_WORDS = frozenset(("header", "masthead", "topbar"))
WORD = re.compile(r"[a-z]+")


@dataclass
class Line:
    kind: str
    text: str


@dataclass
class _Open:
    tag: str
    kind: str
    # Where the lines of a named element of an article begin.
    start: int | None


class PageLines(HTMLParser):
    """The text lines of a page in order, each with the kind of the elements around it.

    ``named`` has the first line and the end of each block in an article that has a class or role.
    """

    def __init__(self, html: str):
        super().__init__(convert_charrefs=True)
        self.lines: list[Line] = []
        self.named: list[tuple[int, int]] = []
        self.parts: list[str] = []
        self.open: list[_Open] = []
        self.kind = PLAIN
        self.feed(html)
        self.close()
        self._end_line()
        self._close_from(0)

    def _end_line(self) -> None:
        text = " ".join("".join(self.parts).split())
        self.parts.clear()
        if text:
            self.lines.append(Line(self.kind, text))

    def _kind_of(self, tag: str, attributes: Sequence[tuple[str, str | None]]) -> str:
        if tag in CONTENT_TAGS:
            # A menu that was never closed does not swallow the article.
            return CONTENT
        if self.kind == FURNITURE or tag in FURNITURE_TAGS:
            return FURNITURE
        # Inside an article ids are targets of links and say what a section is about.
        naming = ("class", "role") if self.kind == CONTENT else ("class", "id", "role")
        names = [set(WORD.findall(n)) for name, value in attributes if name in naming for n in (value or "").lower().split()]
        if tag not in ("html", "body") and any(n and n <= FURNITURE_WORDS for n in names):
            return FURNITURE
        # Inside an article a header holds its title.
        if self.kind != CONTENT and (tag == "header" or any(n and n <= HEADER_WORDS for n in names)):
            return FURNITURE
        return self.kind

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        if tag in VOID_TAGS:
            if tag not in INLINE_TAGS:
                self._end_line()
            return
        if tag not in INLINE_TAGS:
            self._end_line()
            self._end_beside(tag)
        kind = self._kind_of(tag, attrs)
        if kind != self.kind:
            self._end_line()
        in_article = kind == self.kind == CONTENT and tag not in CONTENT_TAGS | INLINE_TAGS
        named = in_article and any(name in ("class", "role") and value for name, value in attrs)
        self.open.append(_Open(tag, self.kind, len(self.lines) if named else None))
        self.kind = kind

    def handle_startendtag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        if tag not in INLINE_TAGS:
            self._end_line()

    def _close_from(self, place: int) -> None:
        """Close the open elements from ``place`` on."""
        closed = self.open[place:]
        if closed:
            self.kind = closed[0].kind
            self.named += [(element.start, len(self.lines)) for element in closed if element.start is not None]
            del self.open[place:]

    def _end_beside(self, tag: str) -> None:
        """Close what an opening block tag ends without saying so."""
        ended = {"p", *(SELF_ENDING.get(tag) or "").split()}
        for i in range(len(self.open) - 1, -1, -1):
            if self.open[i].tag in ended:
                self._close_from(i)
                return
            if self.open[i].tag not in INLINE_TAGS:
                return

    def handle_endtag(self, tag: str) -> None:
        if tag not in INLINE_TAGS:
            self._end_line()
        for i in range(len(self.open) - 1, -1, -1):
            if self.open[i].tag == tag:
                if self.open[i].kind != self.kind:
                    self._end_line()
                self._close_from(i)
                return

    def handle_data(self, data: str) -> None:
        if self.kind != FURNITURE:
            self.parts.append(data)


def shared_lines(own: Sequence[int], other: Sequence[int]) -> list[int]:
    """Places in ``own`` of its longest common subsequence with ``other``; the n-th copy of a line meets the n-th."""

    def labelled(lines: Sequence[int]) -> list[tuple[int, int]]:
        seen: Counter[int] = Counter()
        out = []
        for line in lines:
            out.append((line, seen[line]))
            seen[line] += 1
        return out

    places = {line: i for i, line in enumerate(labelled(other))}
    tails: list[int] = []
    chain: list[int] = []
    before: dict[int, int | None] = {}
    for i, line in enumerate(labelled(own)):
        place = places.get(line)
        if place is None:
            continue
        at = bisect_left(tails, place)
        before[i] = chain[at - 1] if at else None
        tails[at : at + 1], chain[at : at + 1] = [place], [i]
    found, i = [], chain[-1] if chain else None
    while i is not None:
        found.append(i)
        i = before[i]
    return found[::-1]


def _line_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        lines = [
            [xxhash.xxh3_64_intdigest(line.text) - 2**63 for line in PageLines(html or "").lines]
            for html in batch.column("html").to_pylist()
        ]
        kept = batch.select([n for n in batch.schema.names if n != "html"])
        yield kept.append_column("lines", pa.array(lines, pa.list_(pa.int64())))


def with_neighbours(pages: DataFrame) -> DataFrame:
    """Add ``before`` and ``after``: the pages next to each by path within its host.

    The pages are sorted over many tasks, so that one large host is split, and
    each task gets the last page of the task before it and the first of the next.
    """
    order = ["host", "path", "page_id"]
    ranged = stored(pages.repartitionByRange(*order).sortWithinPartitions(*order).withColumn("part", F.spark_partition_id()), "pages-by-url")
    page = F.struct(*order, "lines")
    # One row for each task.
    ends = ranged.groupBy("part").agg(F.min_by(page, F.struct(*order)).alias("first"), F.max_by(page, F.struct(*order)).alias("last"))
    by_part = Window.orderBy("part")
    guests = ends.select(F.lead("part").over(by_part).alias("part"), F.col("last").alias("page")).unionByName(
        ends.select(F.lag("part").over(by_part).alias("part"), F.col("first").alias("page"))
    )
    rows = ranged.select("part", page.alias("page"), F.lit(False).alias("guest")).unionByName(
        guests.where("part IS NOT NULL").select("part", "page", F.lit(True).alias("guest"))
    )
    by_url = Window.partitionBy("part").orderBy("page.host", "page.path", "page.page_id")
    beside = rows.select("page", "guest", F.lag("page").over(by_url).alias("before"), F.lead("page").over(by_url).alias("after"))
    return beside.where("NOT guest").select("page", "before", "after")


def _template_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        rows = []
        for row in batch.to_pylist():
            page = row["page"]
            # A neighbour with the very same lines is a copy and says nothing about the template.
            near = [p for p in (row["before"], row["after"]) if p and p["host"] == page["host"] and p["lines"] != page["lines"]]
            if near and page["lines"]:
                nearest = max(near, key=lambda p: len(commonprefix((p["path"], page["path"]))))
                rows.append((page["page_id"], shared_lines(page["lines"], nearest["lines"])))
        ids, shared = zip(*rows) if rows else ((), ())
        yield pa.RecordBatch.from_arrays([pa.array(ids, pa.int64()), pa.array(shared, pa.list_(pa.int32()))], ["template_id", "template"])


def repeated_blocks(page: PageLines, template: set[int]) -> set[int]:
    """The lines of those named blocks in the page's article that lie in the template as a whole."""
    article = [i for i, line in enumerate(page.lines) if line.kind == CONTENT]
    if 2 * len(template.intersection(article)) > len(article):
        # The other page mirrors the article.
        return set()
    repeated = list(accumulate((i in template for i in range(len(page.lines))), initial=0))
    found: set[int] = set()
    done = 0
    for start, end in sorted(page.named, key=lambda block: (block[0], -block[1])):
        if start >= done and repeated[end] - repeated[start] == end - start:
            found.update(range(start, end))
            done = end
    return found


def main_text(html: str, template: Sequence[int] = ()) -> str:
    """The lines of the page's article, or else its plain lines, without those of the template."""
    page = PageLines(html)
    dropped = set(template)
    kinds = {line.kind for line in page.lines}
    if CONTENT in kinds:
        kinds, dropped = {CONTENT}, repeated_blocks(page, dropped)
    return " ".join(line.text for i, line in enumerate(page.lines) if line.kind in kinds and i not in dropped)


def _text_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        pages = zip(batch.column("html").to_pylist(), batch.column("template").to_pylist())
        texts = [main_text(html or "", template or ()) for html, template in pages]
        kept = batch.select([n for n in batch.schema.names if n not in ("html", "template")])
        yield kept.append_column("text", pa.array(texts, pa.string())).append_column("n_chars", pa.array(map(len, texts), pa.int64()))


def extract_text(pages: DataFrame) -> DataFrame:
    """``(page_id, url, text, n_chars)`` for every row of ``pages``.

    A null page counts as empty and has an empty text. Pages without a host or
    an id have no neighbours, so only their markup decides. Rows that share an
    id are taken to be copies.
    """
    host, path = host_and_path(F.col("url"))
    rows = pages.select(F.col("page_id").cast("bigint"), F.col("url").cast("string"), F.col("html").cast("string"))
    lines = rows.select("page_id", host.alias("host"), path.alias("path"), "html").where("page_id IS NOT NULL AND host != ''")
    lines = lines.mapInArrow(_line_batches, "page_id long, host string, path string, lines array<long>").dropDuplicates(["page_id"])
    templates = with_neighbours(lines).mapInArrow(_template_batches, "template_id long, template array<int>")
    joined = rows.join(templates, F.col("page_id") == F.col("template_id"), "left").select("page_id", "url", "html", "template")
    return joined.mapInArrow(_text_batches, "page_id long, url string, text string, n_chars long")


def page_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Extract the main text of every page."""
    return extract_text(read_table(spark, tables_dir, "pages"))
