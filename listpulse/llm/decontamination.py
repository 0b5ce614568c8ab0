"""Find benchmark items inside documents by size-partitioned MinHash containment search.

An item is short, a document may be long, so the MinHash signatures of the two
would hardly ever agree. Items are therefore partitioned by size, and for each
size the documents are cut into overlapping stretches only a little longer
than the items (the idea of LSH Ensemble, Zhu et al., 2016, with the documents
partitioned too). A stretch that holds most of an item agrees with it in many
minima; each agreement makes a candidate, which the exact containment of the
item's shingles then verifies.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from listpulse.llm.tables import read_table
from listpulse.llm.text_arrays import shingles, slices, words

SHINGLE_WORDS = 5
MIN_CONTAINMENT = 0.8
# At this many minima, a contained item is missed with a chance of one in a million.
MINIMA = 48
# Characters of items searched at once; more items are searched in turns.
BLOCK_CHARS = 16_000_000

_ORDERS = np.random.default_rng(7).integers(1, 2**63, MINIMA, np.uint64) * np.uint64(2) + np.uint64(1)


def _minima(values: np.ndarray, starts: np.ndarray) -> np.ndarray:
    """For each order the least value of every stretch that begins at ``starts``."""
    return np.stack([np.minimum.reduceat(values * order, starts) for order in _ORDERS])


class ItemIndex:
    """Minima of benchmark items, by size class; class ``c`` has items of 2^c up to 2^(c+1) - 1 shingles."""

    FILTER_BITS = 18

    def __init__(self, items: list[tuple[int, str]]):
        self.ids, self.shingles = [], []
        # Items of fewer words than a shingle are one shingle of their own length.
        self.short: dict[int, dict[int, list[int]]] = defaultdict(lambda: defaultdict(list))
        for item_id, text in items:
            values = np.unique(shingles([text], SHINGLE_WORDS)[0])
            n_words = len(words([text])[0])
            if len(values):
                self.ids.append(item_id)
                self.shingles.append(values)
            elif n_words:
                self.short[n_words][int(shingles([text], n_words)[0][0])].append(item_id)
        self.short = {n: dict(found) for n, found in self.short.items()}
        classes: dict[int, dict[int, set[int]]] = defaultdict(lambda: defaultdict(set))
        for i, values in enumerate(self.shingles):
            for minimum in _minima(values, np.array([0]))[:, 0].tolist():
                classes[len(values).bit_length() - 1][minimum].add(i)
        self.classes = {c: dict(found) for c, found in sorted(classes.items())}
        # A minimum whose first bits no item shares needs no look-up.
        self.filters = {}
        for c, found in self.classes.items():
            bits = np.zeros(1 << self.FILTER_BITS, bool)
            bits[self._bucket(np.array(list(found), np.uint64))] = True
            self.filters[c] = bits

    def _bucket(self, minima: np.ndarray) -> np.ndarray:
        # Minima are small numbers, so their high bits say little.
        return (minima * np.uint64(0xD6E8FEB86659FD93)) >> np.uint64(64 - self.FILTER_BITS)

    def candidates(self, values: np.ndarray, bounds: np.ndarray) -> set[tuple[int, int]]:
        """Pairs ``(text, item)`` of texts whose shingles lie between ``bounds``."""
        found: set[tuple[int, int]] = set()
        lengths = np.diff(bounds)
        own = np.flatnonzero(lengths)
        minima = blocks = None
        for c, known in self.classes.items():
            size = 1 << c
            if minima is None:
                counts = -(-lengths[own] // size)
                first = np.cumsum(counts) - counts
                inside = np.arange(counts.sum()) - np.repeat(first, counts)
                minima = _minima(values, np.repeat(bounds[own], counts) + inside * size)
            else:
                # Blocks of this size are unions of the smaller ones.
                counts = -(-lengths[own] // size)
                before = np.cumsum(blocks) - blocks
                first = np.cumsum(counts) - counts
                inside = np.arange(counts.sum()) - np.repeat(first, counts)
                starts = np.repeat(before, counts) + inside * (size // last_size)
                minima = np.minimum.reduceat(minima, starts, axis=1)
            blocks, last_size = counts, size
            text_of = np.repeat(own, counts)
            # An item of this class lies within three neighbouring blocks.
            stretch = minima.copy()
            for step in (1, 2):
                same = text_of[step:] == text_of[:-step]
                np.minimum(stretch[:, :-step], np.where(same, minima[:, step:], ~np.uint64(0)), out=stretch[:, :-step])
            for k, at in zip(*np.nonzero(self.filters[c][self._bucket(stretch)])):
                found.update((int(text_of[at]), item) for item in known.get(int(stretch[k, at]), ()))
        return found

    def search(self, texts: list[str]) -> Iterator[tuple[int, int, float]]:
        """``(text, item id, containment)`` for the items that the texts contain."""
        for part in slices([len(t) for t in texts]):
            for n_words, known in self.short.items():
                values, bounds = shingles(texts[part], n_words)
                at = np.flatnonzero(np.isin(values, np.fromiter(known, np.uint64)))
                text_of = np.searchsorted(bounds, at, "right") - 1
                for text, value in sorted(set(zip(text_of.tolist(), values[at].tolist()))):
                    for item_id in known[value]:
                        yield part.start + text, item_id, 1.0
            if not self.ids:
                continue
            values, bounds = shingles(texts[part], SHINGLE_WORDS)
            if not len(values):
                continue
            for text, item in sorted(self.candidates(values, bounds)):
                own = values[bounds[text] : bounds[text + 1]]
                containment = np.isin(self.shingles[item], own).mean()
                if containment >= MIN_CONTAINMENT:
                    yield part.start + text, self.ids[item], float(containment)


def item_blocks(benchmark: DataFrame, block_chars: int = BLOCK_CHARS) -> Iterator[list[tuple[int, str]]]:
    """The distinct items with a text, in blocks of about ``block_chars`` characters."""
    items = benchmark.select(F.col("item_id").cast("bigint"), F.col("text").cast("string")).where("text IS NOT NULL").distinct()
    total = items.agg(F.sum(F.length("text").cast("bigint"))).first()[0] or 0
    n_blocks = -(-total // block_chars)
    for block in range(n_blocks):
        own = F.pmod(F.xxhash64("item_id", "text"), F.lit(n_blocks)) == block
        yield [tuple(row) for row in items.where(own).collect()]


def _texts(batch: pa.RecordBatch) -> list[str]:
    return [text or "" for text in batch.column("text").cast(pa.string()).to_pylist()]


def _leak_batches(index):
    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = list(index.value.search(_texts(batch)))
            at, items, shares = zip(*rows) if rows else ((), (), ())
            columns = [batch.column("doc_id").take(pa.array(at, pa.int64())), pa.array(items, pa.int64()), pa.array(shares, pa.float64())]
            yield pa.RecordBatch.from_arrays(columns, ["doc_id", "item_id", "containment"])

    return find


def find_leaks(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """``(doc_id, item_id, containment)``: items of which a document has 0.8 of the 5-word shingles or more.

    Every whole text is searched. Null texts contain nothing. Items of fewer
    than five words must occur word for word; items without a word are never
    found. Repeated documents are reported each, equal items once.
    """
    spark = docs.sparkSession
    rows = docs.select(F.col("doc_id").cast("bigint"), "text")
    schema = "doc_id long, item_id long, containment double"
    found = [
        rows.mapInArrow(_leak_batches(spark.sparkContext.broadcast(ItemIndex(items))), schema)
        for items in item_blocks(benchmark)
    ]
    return reduce(DataFrame.unionByName, found) if found else spark.createDataFrame([], schema)


def _clean_batches(index):
    def keep(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            clean = np.ones(batch.num_rows, bool)
            clean[[at for at, _, _ in index.value.search(_texts(batch))]] = False
            yield batch.filter(pa.array(clean))

    return keep


def drop_leaks(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """The rows of ``docs`` that contain no benchmark item, with all their columns."""
    for items in item_blocks(benchmark):
        index = docs.sparkSession.sparkContext.broadcast(ItemIndex(items))
        docs = docs.mapInArrow(_clean_batches(index), docs.schema)
    return docs


def leak_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Search every document of the corpus for the items of the benchmark."""
    return find_leaks(read_table(spark, tables_dir, "documents"), read_table(spark, tables_dir, "benchmark"))
