"""Pack tokenised documents into training sequences of fixed length.

Token counts are whole numbers up to the sequence length, so a histogram says
all there is to know about a corpus of any size. The packing plan is made from
the histogram alone, by linear grouping (after Fernandez de la Vega and
Lueker, 1981): large lengths are rounded up within groups of equal size, the
few rounded sizes are combined into well-filled configurations, actual
documents take the places, and small ones go where they fit best. The plan
speaks of the n-th document of a length; Spark numbers the documents and
looks up their places.
"""

from __future__ import annotations

import os
from collections import Counter, defaultdict
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from zlib import crc32

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from listpulse.llm.tables import read_table, stored, whole_text

SEQUENCE_LENGTH = 4096
END_OF_TEXT = 1
VOCABULARY = "word_bpe_49k.json"
# Words whose ids a task remembers; beyond that it starts anew.
REMEMBERED_WORDS = 800_000

PIECE_SCHEMA = "doc_id long, piece int, start long, length long, ids_crc32 long, part int, nth long"


class WordIds(dict):
    """Token ids of words, as little-endian bytes, four for each; a new word is tokenised when first asked for."""

    # How byte-level vocabularies write bytes: printable ones as themselves, others from U+0100 on.
    PRINTABLE = (*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100))
    WRITTEN = {b: 0x100 + i for i, b in enumerate(sorted(set(range(0x100)) - set(PRINTABLE)))}

    def __init__(self, tokenizer):
        super().__init__({"": b""})
        self.tokenizer, self.model = tokenizer, tokenizer.model

    def __missing__(self, word: str) -> bytes:
        # Composed Latin letters have nothing to normalise but case; lowering this one adds a mark.
        latin = max(word) < "\u0250" and "İ" not in word
        if latin and word[-1] in ",." and word[:-1].isalpha():
            # A run of letters and the comma or full stop after it are tokenised apart.
            ids = self[word[:-1]] + self[word[-1]]
        elif latin and word.isalpha():
            lower = word.lower()
            written = lower if lower.isascii() else lower.encode().decode("latin-1").translate(self.WRITTEN)
            ids = b"".join([token.id.to_bytes(4, "little") for token in self.model.tokenize(written)])
        else:
            ids = np.array(self.tokenizer.encode(word, add_special_tokens=False).ids, "<u4").tobytes()
        self[word] = ids
        return ids


class WordTokenizer:
    """Token ids of texts, for a vocabulary that never joins what a space or line break parts.

    Most words of a corpus repeat, so each distinct word is tokenised once.
    """

    def __init__(self, path: str):
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_file(path)
        self.words = WordIds(self.tokenizer)

    def ids(self, text: str) -> bytes:
        if len(self.words) > REMEMBERED_WORDS:
            self.words = WordIds(self.tokenizer)
        return b"".join(map(self.words.__getitem__, text.replace("\n", " ").split(" ")))


def _piece_batches(path: str, size: int):
    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokenizer, part = WordTokenizer(path), TaskContext.get().partitionId()
        seen: Counter[int] = Counter()
        for batch in batches:
            rows = []
            for doc_id, text in zip(batch.column("doc_id").to_pylist(), batch.column("text")):
                ids = tokenizer.ids(text.as_py()) + END_OF_TEXT.to_bytes(4, "little")
                for piece, start in enumerate(range(0, len(ids) // 4, size)):
                    own = ids[4 * start : 4 * (start + size)]
                    length = len(own) // 4
                    rows.append((doc_id, piece, start, length, crc32(own), part, seen[length]))
                    seen[length] += 1
            types = (pa.int64(), pa.int32(), pa.int64(), pa.int64(), pa.int64(), pa.int32(), pa.int64())
            names = ("doc_id", "piece", "start", "length", "ids_crc32", "part", "nth")
            columns = list(zip(*rows)) or [()] * len(names)
            yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, types)], list(names))

    return cut


def token_pieces(docs: DataFrame, tokenizer_path: str, size: int = SEQUENCE_LENGTH) -> DataFrame:
    """The pieces of each whole text, with ``nth``: their number among those of equal length in ``part``."""
    rows = docs.select(F.col("doc_id").cast("bigint"), whole_text().alias("text"))
    return rows.mapInArrow(_piece_batches(tokenizer_path, size), PIECE_SCHEMA)


@dataclass(frozen=True)
class Grouping:
    """Settings of a plan; none depends on the size of the corpus."""

    large_share: float  # of a sequence; longer pieces are planned by configuration
    groups: int


# Few groups leave larger gaps for small documents, many fill the sequences better without them.
GROUPINGS = (Grouping(1 / 4, 16), Grouping(1 / 2, 48), Grouping(1 / 8, 200))


class Sequences:
    """Sequences being filled, kept as runs of neighbouring numbers with equal free space."""

    def __init__(self, size: int):
        self.size, self.count = size, 0
        self.free: dict[int, list[tuple[int, int]]] = defaultdict(list)  # free space: (first, how many)
        self.spaces = 0  # bit i: some sequence has i free
        # (length, first document of it, first sequence, offset): the next documents go to the next sequences.
        self.places: list[tuple[int, int, int, int]] = []
        self.used: Counter[int] = Counter()

    def open(self, how_many: int) -> tuple[int, int]:
        self.count += how_many
        return self.count - how_many, how_many

    def release(self, space: int, first: int, how_many: int) -> None:
        self.free[space].append((first, how_many))
        self.spaces |= 1 << space

    def put(self, length: int, first: int, how_many: int, space: int) -> None:
        """One document of ``length`` into each of the sequences, which have ``space`` free."""
        self.places.append((length, self.used[length], first, self.size - space))
        self.used[length] += how_many

    def best_fit(self, length: int, how_many: int) -> None:
        while how_many:
            fitting = self.spaces >> length
            if not fitting:
                self.release(self.size, *self.open(-(-how_many // (self.size // length))))
                continue
            space = length + (fitting & -fitting).bit_length() - 1
            first, run = self.free[space].pop()
            if not self.free[space]:
                self.spaces &= ~(1 << space)
            taken = min(run, how_many)
            self.put(length, first, taken, space)
            if run > taken:
                self.release(space, first + taken, run - taken)
            self.release(space - length, first, taken)
            how_many -= taken


def fullest_configuration(sizes: list[int], counts: list[int], capacity: int) -> list[int]:
    """How many of each size, within their counts, fill the capacity best; larger sizes first."""
    reached = {0: (-1, 0, 0)}  # sum: (index of the last size, how many of it, sum before)
    for i, (size, count) in enumerate(zip(sizes, counts)):
        for total in sorted(reached):
            for n in range(1, min(count, (capacity - total) // size) + 1):
                reached.setdefault(total + n * size, (i, n, total))
        if capacity in reached:
            break
    chosen, total = [0] * len(sizes), max(reached)
    while total:
        i, n, total = reached[total]
        chosen[i] += n
    return chosen


def packing_plan(
    histogram: dict[int, int], size: int = SEQUENCE_LENGTH, groupings: Sequence[Grouping] = GROUPINGS
) -> Sequences:
    """Of the plans by each grouping, the one with the fewest sequences."""
    return min((grouped_plan(histogram, size, g) for g in groupings), key=lambda plan: plan.count)


def grouped_plan(histogram: dict[int, int], size: int, grouping: Grouping) -> Sequences:
    """Places for all documents of a histogram of lengths from 1 to ``size``."""
    sequences = Sequences(size)
    large = sorted((length for length in histogram if length > size * grouping.large_share), reverse=True)
    # Groups of equal cardinality, largest documents first; each is rounded up to its longest.
    cardinality = max(1, -(-sum(histogram[length] for length in large) // grouping.groups))
    groups: list[list[list[int]]] = [[]]
    room = cardinality
    for length in large:
        left = histogram[length]
        while left:
            if not room:
                groups.append([])
                room = cardinality
            taken = min(left, room)
            groups[-1].append([length, taken])
            left, room = left - taken, room - taken
    groups = [g for g in groups if g]
    sizes = [g[0][0] for g in groups]
    counts = [sum(n for _, n in g) for g in groups]
    while any(counts):
        # The longest group still open leads the configuration; what fits best beside it follows.
        lead = next(i for i, n in enumerate(counts) if n)
        rest = [n - (i == lead) for i, n in enumerate(counts)]
        chosen = fullest_configuration(sizes, rest, size - sizes[lead])
        chosen[lead] += 1
        times = min(n // c for n, c in zip(counts, chosen) if c)
        runs = [(*sequences.open(times), size)]
        for i, n in enumerate(chosen):
            counts[i] -= n * times
            for _ in range(n):
                runs = _substitute(sequences, runs, groups[i])
        for first, run, space in runs:
            sequences.release(space, first, run)
    for length in sorted(set(histogram) - set(large), reverse=True):
        sequences.best_fit(length, histogram[length])
    return sequences


def _substitute(sequences: Sequences, runs: list[tuple[int, int, int]], group: list[list[int]]) -> list[tuple[int, int, int]]:
    """Give every sequence of the runs the group's next actual document."""
    after = []
    for first, run, space in runs:
        while run:
            length, left = group[0]
            taken = min(run, left)
            sequences.put(length, first, taken, space)
            after.append((first, taken, space - length))
            first, run = first + taken, run - taken
            group[0][1] -= taken
            if not group[0][1]:
                group.pop(0)
    return after


def _place_batches(plan):
    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        lengths, firsts, sequences, offsets = plan.value
        keys = lengths << 44 | firsts
        for batch in batches:
            nth = batch.column("nth").to_numpy()
            at = np.searchsorted(keys, batch.column("length").to_numpy() << 44 | nth, "right") - 1
            kept = batch.select([n for n in batch.schema.names if n != "nth"])
            yield kept.append_column("sequence_id", pa.array(sequences[at] + nth - firsts[at])).append_column(
                "offset", pa.array(offsets[at])
            )

    return place


def pack(
    docs: DataFrame, tokenizer_path: str, size: int = SEQUENCE_LENGTH, groupings: Sequence[Grouping] = GROUPINGS
) -> DataFrame:
    """``(doc_id, piece, start, length, ids_crc32, sequence_id, offset)`` for every piece of every row.

    A document is its token ids and an end mark; a null text has the mark only.
    Documents longer than ``size`` are cut into pieces of ``size``, the last one
    shorter. Repeated rows are packed each. Sequences are gapless from offset 0.
    """
    pieces = stored(token_pieces(docs, tokenizer_path, size), "token-pieces")
    per_part = pieces.groupBy("length", "part").agg(F.count(F.lit(1)).alias("n"))
    histogram = {r["length"]: r["n"] for r in per_part.groupBy("length").agg(F.sum("n").alias("n")).collect()}
    places = np.array(sorted(packing_plan(histogram, size, groupings).places), np.int64).reshape(-1, 4)
    plan = docs.sparkSession.sparkContext.broadcast(tuple(places.T.copy()))
    earlier = Window.partitionBy("length").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    starts = per_part.select("length", "part", F.coalesce(F.sum("n").over(earlier), F.lit(0)).alias("before"))
    numbered = pieces.join(starts, ["length", "part"]).select(
        "doc_id", "piece", "start", "length", "ids_crc32", (F.col("before") + F.col("nth")).alias("nth")
    )
    schema = "doc_id long, piece int, start long, length long, ids_crc32 long, sequence_id long, offset long"
    return numbered.mapInArrow(_place_batches(plan), schema)


def vocabulary_path(folder: str | None = None) -> str:
    """The vocabulary file in ``folder``, by default that of TOKENIZER_DIR."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], VOCABULARY)


def packing_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Pack every document of the corpus."""
    return pack(read_table(spark, tables_dir, "documents").select("doc_id", "text"), vocabulary_path())
