"""Group near-duplicate documents by Order MinHash and banded alignment.

Equal texts are found by a digest. Every distinct text is reduced to
occurrence-labelled shingles: the n-th copy of a shingle in a text differs from
the first. Each of several random orders samples the text's two least shingles
and keeps them in text order (Order MinHash, Marcais et al., 2019), so texts
agree in many samples only if they share shingles in the same order.

Texts with equal samples meet in a group. A group never forms all its pairs:
its members are compared with its centre, the one that most others agree with,
then with a centre of those that are still apart, and likewise within the finer
groups that agree in several samples.

Many texts that fill in one template share samples, yet few of them are links,
and centres settle little. Texts of groups that stay apart meet again by their
rarest shingles. Two texts that share shingles at the least similarity cannot
differ in all of these (prefix filtering, Chaudhuri et al., 2006), so no such
pair is lost.

An alignment of the words within a band decides which pairs are links: shared
shingles in the same order anchor it, and the words between two anchors are
aligned one by one. A changed word so costs one word, not the five shingles
around it. Connected links make a class.
"""

from __future__ import annotations

from bisect import bisect_left
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from listpulse.llm.tables import read_table, stored, whole_text
from listpulse.llm.text_arrays import mixed, slices, word_groups, words
from listpulse.operators.components import by_sorting, connected_components

SHINGLE_WORDS = 5
MIN_SIMILARITY = 0.8
# Texts that share 0.8 of their shingles agree in a sample with a chance of about 0.6. If every tenth word
# differs they share 0.4 of them, and agree in one of all samples with a chance of about 0.95.
SAMPLES = 16
# Neighbouring samples that must agree in a group.
GROUPINGS = (1, 2, 4)
# Centres that each group gets in turn, the later ones from what no earlier one reached.
ROUNDS = 3
# Shingles are counted by their first bits. Any counts give a right result; good ones give few pairs.
COUNT_BITS = 20

_ORDERS = np.random.default_rng(11).integers(1, 2**63, SAMPLES, np.uint64) * np.uint64(2) + np.uint64(1)
_LAST = ~np.uint64(0)


def labelled_shingles(texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
    """Shingles that are distinct within each text, and the texts' bounds among them."""
    return labelled(*words(texts))


def labelled(hashes: np.ndarray, word_bounds: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The same for texts whose words are hashed already."""
    values, bounds = word_groups(hashes, word_bounds, SHINGLE_WORDS)
    if not len(values):
        return values, bounds
    text_of = np.repeat(np.arange(len(bounds) - 1, dtype=np.uint64), np.diff(bounds))
    keys = values ^ mixed(text_of + np.uint64(1))
    ordered = np.sort(keys)
    repeated = np.unique(ordered[1:][ordered[1:] == ordered[:-1]])
    if len(repeated):
        near = np.minimum(np.searchsorted(repeated, keys), len(repeated) - 1)
        at = np.flatnonzero(repeated[near] == keys)
        at = at[np.argsort(keys[at], kind="stable")]
        first = np.flatnonzero(np.concatenate(([True], keys[at][1:] != keys[at][:-1])))
        nth = np.arange(len(at)) - np.repeat(first, np.diff(np.append(first, len(at))))
        values[at] = np.where(nth > 0, mixed(values[at] + nth.astype(np.uint64)), values[at])
    return values, bounds


def order_samples(values: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """One row for each text with shingles: a number for the two least shingles, in text order, of each order."""
    counts = np.diff(bounds)
    starts, counts = bounds[:-1][counts > 0], counts[counts > 0]
    samples = np.empty((len(starts), SAMPLES), np.uint64)
    for i, order in enumerate(_ORDERS):
        ranks = values * order
        places = []
        for _ in range(2):
            least = np.minimum.reduceat(ranks, starts)
            found = np.flatnonzero(ranks == np.repeat(least, counts))
            # One place for each text, should two shingles share a rank.
            place = found[np.searchsorted(found, starts)]
            ranks[place] = _LAST
            places.append(place)
        early, late = np.minimum(*places), np.maximum(*places)
        samples[:, i] = mixed(values[early] * np.uint64(3) + mixed(values[late]) + order)
    return samples


def _sample_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        ids, keys, texts = (batch.column(c).to_pylist() for c in ("doc_id", "digest", "text"))
        for part in slices([len(t) for t in texts]):
            values, bounds = labelled_shingles(texts[part])
            samples = order_samples(values, bounds) if len(values) else np.zeros((0, SAMPLES), np.uint64)
            has = np.diff(bounds) > 0
            offsets = np.concatenate(([0], np.cumsum(has * SAMPLES))).astype(np.int32)
            lists = pa.ListArray.from_arrays(pa.array(offsets), pa.array(samples.ravel().view(np.int64)))
            yield pa.RecordBatch.from_arrays(
                [pa.array(ids[part], pa.int64()), pa.array(keys[part], pa.binary()), lists], ["doc_id", "digest", "samples"]
            )


def _places(values: np.ndarray) -> np.ndarray:
    return (values >> np.uint64(64 - COUNT_BITS)).astype(np.int64)


def _count_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    counts = np.zeros(1 << COUNT_BITS, np.int64)
    for batch in batches:
        texts = batch.column("text").to_pylist()
        for part in slices([len(t) for t in texts]):
            counts += np.bincount(_places(labelled_shingles(texts[part])[0]), minlength=len(counts))
    at = np.flatnonzero(counts)
    yield pa.RecordBatch.from_arrays([pa.array(at), pa.array(counts[at])], ["place", "n"])


def rarest_shingles(values: np.ndarray, bounds: np.ndarray, counts: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """``(text, rank, shingle)`` of the rarest shingles of each text, as many as a similar text may lack, and one more."""
    lengths = np.diff(bounds)
    text_of = np.repeat(np.arange(len(lengths)), lengths)
    ordered = values[np.lexsort((values, counts[_places(values)], text_of))]
    rank = np.arange(len(values)) - np.repeat(bounds[:-1], lengths)
    rare = rank <= lengths[text_of] * (1 - MIN_SIMILARITY) + 1e-6
    return text_of[rare], rank[rare], ordered[rare]


def _rare_batches(counts: Broadcast):
    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = batch.column("text").to_pylist()
            for part in slices([len(t) for t in texts]):
                values, bounds = labelled_shingles(texts[part])
                text, rank, shingle = rarest_shingles(values, bounds, counts.value)
                own = batch.select(["member", "component"]).take(pa.array(text + part.start))
                size = np.diff(bounds)[text].astype(np.int32)
                columns = [*own.columns, pa.array(shingle.view(np.int64)), pa.array(rank.astype(np.int32)), pa.array(size)]
                yield pa.RecordBatch.from_arrays(columns, ["member", "component", "shingle", "rank", "size"])

    return find


class Wording(NamedTuple):
    """The hashed words of one text, and its labelled shingles."""

    words: np.ndarray
    shingles: np.ndarray


def wordings(texts: list[str]) -> Iterator[Wording]:
    hashes, word_bounds = words(texts)
    values, bounds = labelled(hashes, word_bounds)
    for i in range(len(texts)):
        yield Wording(hashes[word_bounds[i] : word_bounds[i + 1]], values[bounds[i] : bounds[i + 1]])


def anchors(one: np.ndarray, other: np.ndarray, band: float) -> tuple[np.ndarray, np.ndarray]:
    """Places of the longest chain of shared shingles that rises in both texts, none displaced beyond ``band``."""
    _, at_one, at_other = np.intersect1d(one, other, assume_unique=True, return_indices=True)
    near = np.abs(at_one - at_other) <= band
    at_one, at_other = at_one[near], at_other[near]
    order = np.argsort(at_one)
    at_one, at_other = at_one[order], at_other[order]
    if (np.diff(at_other) > 0).all():
        return at_one, at_other
    tails: list[int] = []
    length = np.empty(len(at_other), np.int64)
    for i, place in enumerate(at_other.tolist()):
        at = bisect_left(tails, place)
        tails[at : at + 1] = [place]
        length[i] = at
    chain, wanted = [], len(tails) - 1
    limit = len(one) + len(other)
    for i in range(len(length) - 1, -1, -1):
        if length[i] == wanted and at_other[i] < limit:
            chain.append(i)
            wanted, limit = wanted - 1, at_other[i]
    return at_one[chain[::-1]], at_other[chain[::-1]]


def common_words(one: list[int], other: list[int]) -> int:
    """Length of the longest common subsequence; each bit of a number stands for a word of ``one``."""
    places: dict[int, int] = {}
    for i, word in enumerate(one):
        places[word] = places.get(word, 0) | 1 << i
    every = (1 << len(one)) - 1
    free = every
    for word in other:
        met = free & places.get(word, 0)
        free = (free + met | free - met) & every
    return len(one) - free.bit_count()


def similarity(one: Wording, other: Wording) -> float:
    """Aligned words as a share of all, 0 if it must stay below ``MIN_SIMILARITY`` or no shingle is shared.

    As many words may stay unaligned as the least similarity allows, and no
    shared shingle can be displaced by more than that. Where a phrase repeats at
    once, the n-th copies meet and a few words around them may count as unaligned.
    """
    total = len(one.words) + len(other.words)
    needed = total * MIN_SIMILARITY / (1 + MIN_SIMILARITY) - 1e-9
    if min(len(one.words), len(other.words)) < needed:
        return 0.0
    at_one, at_other = anchors(one.shingles, other.shingles, total - 2 * needed)
    if not len(at_one):
        return 0.0
    # An anchor covers its own words up to the next anchor; what is left between the two is a gap.
    steps = np.diff(at_one, append=len(one.words)), np.diff(at_other, append=len(other.words))
    covered = np.minimum(SHINGLE_WORDS, np.minimum(*steps))
    gaps = [(0, at_one[0], 0, at_other[0])]
    for i in np.flatnonzero(np.minimum(*steps) > SHINGLE_WORDS):
        start, start_other = at_one[i] + SHINGLE_WORDS, at_other[i] + SHINGLE_WORDS
        gaps.append((start, at_one[i] + steps[0][i], start_other, at_other[i] + steps[1][i]))
    aligned = int(covered.sum())
    if aligned + sum(min(b - a, d - c) for a, b, c, d in gaps) < needed:
        return 0.0
    if aligned < needed and shared_at_most(one.words, other.words) < needed:
        return 0.0
    aligned += sum(common_words(one.words[a:b].tolist(), other.words[c:d].tolist()) for a, b, c, d in gaps)
    return aligned / (total - aligned) if aligned >= needed else 0.0


def shared_at_most(one: np.ndarray, other: np.ndarray) -> int:
    """Words on both sides in any order, repeats included."""
    _, codes = np.unique(np.concatenate((one, other)), return_inverse=True)
    counts = [np.bincount(side, minlength=codes.max() + 1) for side in (codes[: len(one)], codes[len(one) :])]
    return int(np.minimum(*counts).sum())


def _link_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    centre_id = centre = None
    for batch in batches:
        a, b, texts = (batch.column(c).to_pylist() for c in ("a", "b", "text_a"))
        links = []
        for part in slices([len(t) for t in texts]):
            for row, wording in enumerate(wordings(texts[part]), part.start):
                if b[row] != centre_id:
                    centre_id, centre = b[row], next(wordings([batch.column("text_b")[row].as_py()]))
                if similarity(wording, centre):
                    links.append(row)
        yield batch.select(["a", "b"]).take(pa.array(links, pa.int64()))


def _digest() -> Column:
    return F.unhex(F.md5(F.col("text").cast("binary")))


def sample_groups(texts: DataFrame) -> DataFrame:
    """``(key, member, agreement)``: texts of ``(doc_id, samples)`` that share neighbouring samples with others.

    ``agreement`` is high for a text that others are copies of: it sits in the largest groups.
    """
    keys = [
        F.xxhash64(F.lit(n), F.lit(i), *[F.col("samples")[i + k] for k in range(n)])
        for n in GROUPINGS
        for i in range(0, SAMPLES, n)
    ]
    members = texts.where(F.size("samples") > 0).select(F.col("doc_id").alias("member"), F.explode(F.array(*keys)).alias("key"))
    sizes = members.groupBy("key").agg(F.count(F.lit(1)).alias("size")).where("size > 1")
    members = stored(members.join(by_sorting(sizes), "key"), "near-duplicate-groups")
    agreement = members.groupBy("member").agg(F.sum("size").alias("agreement"))
    return stored(members.join(by_sorting(agreement), "member").select("key", "member", "agreement"), "near-duplicate-members")


def next_centres(groups: DataFrame, centres: DataFrame | None, links: DataFrame | None) -> DataFrame:
    """``(key, b)``: in each group the member of highest agreement that no earlier centre is linked to."""
    if centres is not None:
        linked = centres.join(by_sorting(links), "b").select("key", F.col("a").alias("member"))
        reached = linked.unionByName(centres.withColumnRenamed("b", "member")).distinct()
        groups = groups.join(by_sorting(reached), ["key", "member"], "left_anti")
    return groups.groupBy("key").agg(F.max_by("member", F.struct("agreement", -F.col("member"))).alias("b"))


def unsettled_texts(groups: DataFrame, links: DataFrame) -> DataFrame:
    """``(member, component)``: texts of groups that links leave apart, where two members may never have met."""
    components = connected_components(links, "a", "b")
    placed = groups.join(by_sorting(components), F.col("member") == F.col("node"), "left").select(
        "key", "member", F.coalesce("component", "member").alias("component")
    )
    placed = stored(placed, "near-duplicate-components")
    # In a group of three, the centres meet everyone.
    apart = placed.groupBy("key").agg(F.count(F.lit(1)).alias("n"), F.min("component").alias("lo"), F.max("component").alias("hi"))
    return placed.join(by_sorting(apart.where("n > 3 AND lo < hi").select("key")), "key", "left_semi").select("member", "component").distinct()


def rare_pairs(texts: DataFrame) -> DataFrame:
    """``(a, b)``: all pairs of ``(member, component, text)`` that may be links between components."""
    spark = texts.sparkSession
    found = texts.select("text").mapInArrow(_count_batches, "place long, n long").groupBy("place").agg(F.sum("n").alias("n")).toArrow()
    counts = np.zeros(1 << COUNT_BITS, np.int64)
    counts[found.column("place").to_numpy()] = found.column("n").to_numpy()
    schema = "member long, component long, shingle long, rank int, size int"
    rare = stored(texts.mapInArrow(_rare_batches(spark.sparkContext.broadcast(counts)), schema), "rare-shingles")
    # Of two similar texts, the shorter one shares a shingle among still fewer.
    needed = 2 * MIN_SIMILARITY / (1 + MIN_SIMILARITY)
    short = rare.where(F.col("rank") <= F.col("size") * (1 - needed) + 1e-6)
    one, other = rare.alias("one"), short.alias("other")
    spare = lambda side: F.col(f"{side}.size") - (F.col("one.size") + F.col("other.size")) * (needed / 2) + 1e-6
    may_link = (
        (F.col("one.shingle") == F.col("other.shingle"))
        & (F.col("one.component") != F.col("other.component"))
        & (F.struct("other.size", "other.member") < F.struct("one.size", "one.member"))
        & (F.col("one.rank") <= spare("one"))
        & (F.col("other.rank") <= spare("other"))
    )
    return one.join(by_sorting(other), may_link).select(F.col("one.member").alias("a"), F.col("other.member").alias("b")).distinct()


def text_links(distinct: DataFrame, docs: DataFrame, rounds: int = ROUNDS) -> DataFrame:
    """Links ``(a, b)`` that connect all near-duplicate texts, each named by its document."""
    groups = sample_groups(distinct)
    # Only texts with company travel again; of rows that share an id, the same one as everywhere.
    wanted = by_sorting(groups.select("member").distinct())
    own = docs.join(wanted, F.col("doc_id") == F.col("member")).groupBy("member").agg(F.min_by("text", _digest()).alias("text"))
    own = stored(own, "near-duplicate-texts")
    first = own.select(F.col("member").alias("a"), F.col("text").alias("text_a"))
    second = own.select(F.col("member").alias("b"), F.col("text").alias("text_b"))

    def linked(pairs: DataFrame) -> DataFrame:
        compared = pairs.join(by_sorting(first), "a").join(by_sorting(second), "b").select("a", "b", "text_a", "text_b")
        return stored(compared.mapInArrow(_link_batches, "a long, b long"), "near-duplicate-links")

    links = centres = None
    for _ in range(rounds):
        chosen = stored(next_centres(groups, centres, links), "near-duplicate-centres")
        pairs = groups.join(by_sorting(chosen), "key").where("member != b").select(F.col("member").alias("a"), "b").distinct()
        found = linked(pairs)
        links = found if links is None else links.unionByName(found)
        centres = chosen if centres is None else centres.unionByName(chosen)
    unsettled = stored(unsettled_texts(groups, links).join(by_sorting(own), "member").select("member", "component", "text"), "unsettled-texts")
    return links.unionByName(linked(rare_pairs(unsettled)))


def near_duplicates(docs: DataFrame) -> DataFrame:
    """``(doc_id, class_id)`` for every distinct non-null ``doc_id``.

    ``class_id`` is the least id of a document's class. Documents share a class
    if their texts are equal, or connected through texts that align in 0.8 of
    their words and share a run of five. Pairs that share 0.8 of their 5-word shingles are
    found however many others fill in the same template; pairs changed in more places are found
    by their samples and the centres of their groups. A null text counts as empty; texts of
    fewer than five words have only equal ones for company. Of rows that share an id, one with the
    least digest stands for all.
    """
    rows = docs.where("doc_id IS NOT NULL").select(F.col("doc_id").cast("bigint"), whole_text().alias("text"))
    sampled = rows.select("doc_id", _digest().alias("digest"), "text").mapInArrow(
        _sample_batches, "doc_id long, digest binary, samples array<long>"
    )
    all_texts = stored(sampled, "order-samples")
    by_id = all_texts.groupBy("doc_id").agg(F.min("digest").alias("digest"))
    equal = all_texts.join(by_sorting(by_id), ["doc_id", "digest"], "left_semi").groupBy("digest").agg(
        F.min_by("samples", "doc_id").alias("samples"), F.min("doc_id").alias("doc_id")
    )
    distinct = stored(equal, "distinct-texts")
    links = text_links(distinct, rows)
    components = connected_components(links, "a", "b")
    classes = (
        distinct.select("digest", F.col("doc_id").alias("first_id"))
        .join(by_sorting(components), F.col("first_id") == F.col("node"), "left")
        .select("digest", F.coalesce("component", "first_id").alias("class_id"))
    )
    return by_id.join(by_sorting(classes), "digest").select("doc_id", "class_id")


def keep_one_of_each(docs: DataFrame) -> DataFrame:
    """One row of ``docs`` for each class of near duplicates, with all its columns.

    Rows without an id cannot be told apart and all stay.
    """
    kept = near_duplicates(docs).where("doc_id = class_id").select(F.col("doc_id").alias("kept_id"))
    named = docs.join(by_sorting(kept), docs["doc_id"] == kept["kept_id"], "left_semi")
    return named.dropDuplicates(["doc_id"]).unionByName(docs.where("doc_id IS NULL"))


def near_duplicate_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Classes of near duplicates over all documents of the corpus."""
    return near_duplicates(read_table(spark, tables_dir, "documents").select("doc_id", "text"))
