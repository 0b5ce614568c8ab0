"""Group documents whose SimHash fingerprints differ in few bits, by multi-index hashing.

A fingerprint has 64 bits, each set if most hashes of a text's word shingles
set it, so texts that share most shingles differ in few bits. It is cut into
three segments. Two fingerprints that differ in up to four bits differ in at
most one bit of the first or of the second segment, or agree in the third
(Norouzi et al., "Fast Exact Search in Hamming Space with Multi-Index
Hashing", 2014). Every fingerprint is therefore stored under its own segment
values and looked up under the values one bit away; fingerprints that meet are
compared in full.

Only distinct fingerprints are compared, and of the links found at once only
those that keep the same fingerprints connected are passed on. A segment value
shared by very many fingerprints is split over tasks.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from itertools import accumulate

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from listpulse.llm.tables import read_table, stored, whole_text
from listpulse.operators.components import connected_components

SHINGLE_WORDS = 4
HASH_SEED = 42
MAX_DISTANCE = 4
# First bit, width and lookup radius of each segment; the radii suit a distance of 4.
SEGMENTS = ((0, 21, 1), (21, 21, 1), (42, 22, 0))
# Bytes of a text whose words are hashed at once.
TEXT_BLOCK = 1 << 20
# Fingerprints that one task compares with each other under one segment value.
CELL_SIZE = 50_000
# Fingerprint pairs compared at once.
PAIR_SLICE = 1 << 21

_SPACE = re.compile(rb"[\x20\x09-\x0D]")


def word_blocks(text: bytes) -> Iterator[list[bytes]]:
    """The words of a text, block by block; each block repeats the words that a shingle may still need."""
    start, kept = 0, []
    while start < len(text):
        gap = _SPACE.search(text, start + TEXT_BLOCK)
        end = gap.start() if gap else len(text)
        words = kept + text[start:end].split()
        yield words
        start, kept = end, words[1 - SHINGLE_WORDS :]


def shingle_hashes(words: list[bytes], size: int = SHINGLE_WORDS) -> np.ndarray:
    joined = b" ".join(words)
    ends = list(accumulate(len(w) + 1 for w in words))
    starts = [0, *ends[:-size]]
    return np.fromiter(
        (xxhash.xxh64_intdigest(joined[a : b - 1], HASH_SEED) for a, b in zip(starts, ends[size - 1 :])), np.uint64
    )


def fingerprint(text: str) -> int:
    """The SimHash of a text's lower-case word shingles; 0 for a text without words."""
    ones, total, words = np.zeros(64, np.int64), 0, []
    # Lower-casing bytes leaves letters beyond ASCII alone.
    for words in word_blocks(text.encode("utf-8", "replace").lower()):
        if len(words) >= SHINGLE_WORDS:
            hashes = shingle_hashes(words)
            ones += np.unpackbits(hashes.view(np.uint8), bitorder="little").reshape(-1, 64).sum(axis=0, dtype=np.int64)
            total += len(hashes)
    if not total and words:
        return int(xxhash.xxh64_intdigest(b" ".join(words), HASH_SEED))
    return int(np.packbits(2 * ones > total, bitorder="little").view(np.uint64)[0])


def _fingerprint_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        prints = np.fromiter((fingerprint(t.as_py()) for t in batch.column("text")), np.uint64, batch.num_rows)
        yield pa.RecordBatch.from_arrays(
            [batch.column("doc_id"), pa.array(prints.view(np.int64))], ["doc_id", "fingerprint"]
        )


def fingerprints(docs: DataFrame) -> DataFrame:
    """``(doc_id, fingerprint)`` of every row, the 64 bits as a signed number."""
    texts = docs.select(F.col("doc_id").cast("bigint").alias("doc_id"), whole_text().alias("text"))
    return texts.mapInArrow(_fingerprint_batches, "doc_id long, fingerprint long")


def segment_keys(number: int) -> Column:
    """``(key, home)`` of a fingerprint in one segment: where it is stored (``home``) and where it looks for others.

    A lookup sets one more bit. If two values differ in one bit, one of them
    lacks it, so its lookup finds the other.
    """
    first, width, radius = SEGMENTS[number]
    value = F.shiftrightunsigned("fingerprint", first).bitwiseAND((1 << width) - 1)

    def entry(own: Column, home: bool) -> Column:
        return F.struct((own * len(SEGMENTS) + number).alias("key"), F.lit(home).alias("home"))

    if not radius:
        return F.array(entry(value, True))
    unset = F.filter(F.array(*[F.lit(1 << i).cast("bigint") for i in range(width)]), lambda bit: value.bitwiseAND(bit) == 0)
    return F.concat(F.array(entry(value, True)), F.transform(unset, lambda bit: entry(value + bit, False)))


def segment_entries(prints: DataFrame) -> DataFrame:
    """``(key, home, fingerprint)`` for every place in the index where a fingerprint is stored or looked up."""
    keys = F.concat(*[segment_keys(number) for number in range(len(SEGMENTS))])
    return prints.select(F.explode(keys).alias("entry"), "fingerprint").select("entry.*", "fingerprint")


def spread_hot_keys(entries: DataFrame, cell_size: int = CELL_SIZE) -> DataFrame:
    """Add ``cell``: entries of one key that must be compared share a cell of bounded size.

    The entries of a very common segment value are dealt into parts, and every
    two parts meet in a cell of their own.
    """
    hot = entries.groupBy("key").agg(F.ceil(F.count(F.lit(1)) / cell_size).alias("parts")).where("parts > 1")
    hot = stored(hot, "simhash-hot-segments")
    own = F.pmod(F.xxhash64("fingerprint"), F.col("parts"))
    other = F.explode(F.sequence(F.lit(0).cast("bigint"), F.coalesce("parts", F.lit(1)) - 1))
    dealt = entries.join(hot, "key", "left").select("*", F.coalesce(own, F.lit(0)).alias("own"), other.alias("other"))
    cell = F.greatest("own", "other") * F.coalesce("parts", F.lit(1)) + F.least("own", "other")
    return dealt.select("key", cell.alias("cell"), "home", "fingerprint")


def spanning_links(a: np.ndarray, b: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Links from nodes to the least node each is connected to by the given links."""
    nodes, ends = np.unique(np.concatenate((a, b)), return_inverse=True)
    a, b = ends[: len(a)], ends[len(a) :]
    least = np.arange(len(nodes))
    while (apart := least[a] != least[b]).any():
        one, other = least[a[apart]], least[b[apart]]
        np.minimum.at(least, np.maximum(one, other), np.minimum(one, other))
        while not np.array_equal(further := least[least], least):
            least = further
    linked = least != np.arange(len(nodes))
    return nodes[linked], nodes[least[linked]]


def near_links(groups: np.ndarray, home: np.ndarray, prints: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Links between near fingerprints of the same group.

    Rows are sorted by group, stored fingerprints first. Each row is compared
    with the stored ones before it.
    """
    starts = np.flatnonzero(np.concatenate(([True], groups[1:] != groups[:-1])))
    sizes = np.diff(np.append(starts, len(groups)))
    first = np.repeat(starts, sizes)
    n_home = np.repeat(np.add.reduceat(home.astype(np.int64), starts), sizes)
    others = np.minimum(np.arange(len(groups)) - first, n_home)
    rows = np.flatnonzero(others)
    until = np.cumsum(others[rows])
    done = 0
    while done < len(rows):
        before = until[done - 1] if done else 0
        end = max(done + 1, int(np.searchsorted(until, before + PAIR_SLICE, "right")))
        part = rows[done:end]
        one = np.repeat(part, others[part])
        other = np.arange(len(one)) - np.repeat(until[done:end] - others[part] - before, others[part]) + first[one]
        near = np.bitwise_count(prints[one] ^ prints[other]) <= MAX_DISTANCE
        if near.any():
            yield spanning_links(prints[one[near]], prints[other[near]])
        done = end


def _link_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Compare sorted entries; the last group of a batch waits for the rest of it."""

    def compared(entries: pa.Table) -> Iterator[pa.RecordBatch]:
        home, prints = entries.column("home").to_numpy(), entries.column("fingerprint").to_numpy().view(np.uint64)
        key, cell = entries.column("key").to_numpy(), entries.column("cell").to_numpy()
        groups = np.cumsum(np.concatenate(([0], (key[1:] != key[:-1]) | (cell[1:] != cell[:-1]))))
        for a, b in near_links(groups, home, prints):
            yield pa.RecordBatch.from_arrays([pa.array(a.view(np.int64)), pa.array(b.view(np.int64))], ["a", "b"])

    waiting, n_waiting = [], 0
    for batch in batches:
        if not batch.num_rows:
            continue
        waiting.append(batch)
        n_waiting += batch.num_rows
        if n_waiting < CELL_SIZE:
            continue
        entries = pa.Table.from_batches(waiting)
        key, cell = entries.column("key").to_numpy(), entries.column("cell").to_numpy()
        ends = np.flatnonzero((key != key[-1]) | (cell != cell[-1]))
        if len(ends):
            yield from compared(entries.slice(0, ends[-1] + 1))
            entries = entries.slice(ends[-1] + 1)
        waiting, n_waiting = entries.to_batches(), entries.num_rows
    if waiting:
        yield from compared(pa.Table.from_batches(waiting))


def fingerprint_links(prints: DataFrame, cell_size: int = CELL_SIZE) -> DataFrame:
    """Links ``(a, b)`` that connect all near ones of distinct fingerprints."""
    cells = spread_hot_keys(segment_entries(prints), cell_size)
    ordered = cells.repartition("key", "cell").sortWithinPartitions("key", "cell", F.desc("home"))
    return ordered.mapInArrow(_link_batches, "a long, b long")


def simhash_groups(docs: DataFrame) -> DataFrame:
    """``(doc_id, fingerprint, component_id)`` for every row of ``docs``.

    Documents are linked if their fingerprints differ in at most four bits;
    ``component_id`` is the least id among all that links lead to. A null text
    counts as empty, and texts without words share the fingerprint 0. Rows that
    share an id are placed each by its own text. Rows without an id get the
    component of their fingerprint too; it is null if no linked row has an id.
    """
    by_row = stored(fingerprints(docs), "simhash-fingerprints")
    prints = stored(by_row.groupBy("fingerprint").agg(F.min("doc_id").alias("first_id")), "simhash-distinct")
    links = stored(fingerprint_links(prints.select("fingerprint")), "simhash-links")
    components = connected_components(links, "a", "b").withColumnRenamed("node", "fingerprint")
    linked = prints.join(components, "fingerprint")
    least = linked.groupBy("component").agg(F.min("first_id").alias("component_id"))
    linked = linked.join(least, "component").select("fingerprint", "component_id")
    placed = prints.join(linked, "fingerprint", "left").select(
        "fingerprint", F.coalesce("component_id", "first_id").alias("component_id")
    )
    return by_row.join(placed, "fingerprint").select(
        "doc_id", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"), "component_id"
    )


def simhash_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Fingerprints of all documents of the corpus, and the components they form."""
    return simhash_groups(read_table(spark, tables_dir, "documents"))
