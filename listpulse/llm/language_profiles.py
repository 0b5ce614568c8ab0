"""Predict languages by comparing ranks of frequent character n-grams.

A language's profile is the list of its most frequent n-grams in the training
documents, a document's profile that of its own. The language whose profile
has the same n-grams at the nearest ranks wins (Cavnar and Trenkle, 1994).
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import cache

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from listpulse.llm.tables import read_table
from listpulse.llm.text_arrays import code_points, slices

PROFILE_SIZE = 300
FOLDS = 5
UNDETERMINED = "und"
BOUNDARY = 1  # stands for anything between two words
BITS = 21  # of a code point


@cache
def _letters() -> np.ndarray:
    """For each code point its lower-case letter, or BOUNDARY."""
    fold = lambda c: ord(c.lower()[0]) if c.isalpha() else BOUNDARY
    return np.fromiter((fold(chr(i)) for i in range(0x110000)), np.int64, 0x110000)


def grams(text: str) -> np.ndarray:
    """One, two and three neighbouring letters of ``text`` as numbers, word boundaries included."""
    letters = _letters()[code_points(f" {text} ")]
    inside = letters != BOUNDARY
    # Of neighbouring boundaries keep the first.
    letters = letters[inside | np.concatenate(([True], inside[:-1]))]
    pairs = letters[:-1] << BITS | letters[1:]
    triples = pairs[:-1] << BITS | letters[2:]
    return np.concatenate((letters[letters != BOUNDARY], pairs, triples))


def most_frequent(text: str, size: int) -> np.ndarray:
    """The document's profile; empty if it has no letter. Ties rank by code point."""
    found, counts = np.unique(grams(text), return_counts=True)
    return found[np.argsort(-counts, kind="stable")[:size]] if len(found) > 1 else found[:0]


def _count_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        table = pa.Table.from_batches([batch]).sort_by("lang")
        langs, texts = table["lang"].to_pylist(), table["text"].to_pylist()
        for part in slices([len(t) for t in texts]):
            for lang in sorted(set(langs[part])):
                own = " ".join(t for t, code in zip(texts[part], langs[part]) if code == lang)
                found, counts = np.unique(grams(own), return_counts=True)
                yield pa.RecordBatch.from_arrays(
                    [pa.array([lang] * len(found)), pa.array(found), pa.array(counts)], ["lang", "gram", "n"]
                )


def language_profiles(training: DataFrame, size: int = PROFILE_SIZE) -> DataFrame:
    """``(lang, gram, rank)``: the ``size`` most frequent n-grams of each language over all its texts."""
    rows = training.where(F.col("lang").isNotNull() & F.col("text").isNotNull()).select(
        F.col("lang").cast("string"), F.col("text").cast("string")
    )
    counts = rows.mapInArrow(_count_batches, "lang string, gram long, n long")
    counts = counts.groupBy("lang", "gram").agg(F.sum("n").alias("n"))
    rank = F.row_number().over(Window.partitionBy("lang").orderBy(F.desc("n"), "gram"))
    return counts.select("lang", "gram", rank.alias("rank")).where(F.col("rank") <= size)


class RankComparison:
    """Out-of-place distances between a document's profile and every language's."""

    def __init__(self, profiles: list[tuple[str, int, int]], size: int):
        self.size = size
        self.langs = sorted({lang for lang, _, _ in profiles})
        self.known = np.array(sorted({gram for _, gram, _ in profiles}), np.int64)
        self.ranks = np.full((len(self.known) + 1, len(self.langs)), -1)
        columns = {lang: i for i, lang in enumerate(self.langs)}
        for lang, gram, rank in profiles:
            self.ranks[np.searchsorted(self.known, gram), columns[lang]] = rank - 1

    def predict(self, text: str | None) -> tuple[str, float]:
        own = most_frequent(text, self.size) if text and self.langs else ()
        if len(own) == 0:
            return UNDETERMINED, 0.0
        at = np.searchsorted(self.known, own)
        at[self.known[np.minimum(at, len(self.known) - 1)] != own] = len(self.known)
        ranks = self.ranks[at]
        away = np.abs(ranks - np.arange(len(own))[:, None])
        distances = np.where(ranks < 0, self.size, away).mean(0) / self.size
        best = int(distances.argmin())
        return self.langs[best], float(1 - distances[best])


def _predict_batches(comparison):
    def predict(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [comparison.value.predict(text.as_py()) for text in batch.column("text")]
            langs, scores = zip(*found) if found else ((), ())
            kept = batch.select([n for n in batch.schema.names if n != "text"])
            yield kept.append_column("lang_pred", pa.array(langs, pa.string())).append_column(
                "score", pa.array(scores, pa.float64())
            )

    return predict


def held_out(doc_id: str = "doc_id", folds: int = FOLDS) -> Column:
    """Whether a document is kept from training: one in ``folds``, by a checksum of its id."""
    return F.crc32(F.col(doc_id).cast("string").cast("binary")) % folds == 0


def identify_languages(docs: DataFrame, size: int = PROFILE_SIZE) -> DataFrame:
    """``(doc_id, held_out, lang_pred, score)`` for every row of ``docs``.

    Profiles come from the rows that are not held out and have a language and
    a text. ``score`` is 1 less the distance as a share of the largest one. A
    text that is null or has no letter, or any text if nothing was learned, is
    ``und`` with score 0. Equal distances fall to the first language code. The
    profiles that go to the tasks hold ``size`` rows for each language.
    """
    profiles = language_profiles(docs.where(~held_out()), size).collect()
    comparison = docs.sparkSession.sparkContext.broadcast(RankComparison([tuple(p) for p in profiles], size))
    rows = docs.select(
        F.col("doc_id").cast("bigint"), F.coalesce(held_out(), F.lit(False)).alias("held_out"), F.col("text").cast("string")
    )
    return rows.mapInArrow(_predict_batches(comparison), "doc_id long, held_out boolean, lang_pred string, score double")


def language_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Predict the language of every document of the corpus."""
    return identify_languages(read_table(spark, tables_dir, "documents").select("doc_id", "text", "lang"))
