"""Reject documents whose text statistics are robust multivariate outliers.

Each text is reduced to a vector of transformed statistics. Per language and
source a minimum-covariance-determinant (MCD) estimate finds the centre and the
covariance of the most concentrated three quarters of the rows; documents far
from it by Mahalanobis distance are rejected, as are those that fail two plain
base rules.

The estimate uses every row, yet no group of rows ever meets in one task:
vectors are counted in the cells of a fixed grid, with their exact sums and
products, and the estimate runs over the cells, of which a group has at most
``product of levels`` however many documents it holds.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass, replace

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from listpulse.llm.tables import read_table, stored

MIN_WORDS = 50
MAX_REPEATED_PERCENT = 50

WHITE_SPACE = b" \t\n\v\f\r"
SYMBOLS = b"#*$%&|<>"
CAPITALS = bytes(range(ord("A"), ord("Z") + 1))
CONTINUATION_BYTES = bytes(range(0x80, 0xC0))

COUNTS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "n_lines", "n_capitals")


@dataclass(frozen=True)
class Feature:
    """A transformed statistic; ``spread`` is the least standard deviation that its estimate may have."""

    name: str
    value: Column
    spread: float
    low: float
    step: float
    levels: int


def features() -> list[Feature]:
    share = lambda part, whole: F.sqrt(F.col(part) / F.greatest(F.col(whole), F.lit(1)))
    return [
        Feature("symbols", share("n_symbols", "word_chars"), 0.03, 0.0, 0.03, 16),
        Feature("word_length", F.log(F.col("word_chars") / F.greatest(F.col("n_words"), F.lit(1))), 0.12, 0.6, 0.1, 24),
        Feature("capitals", share("n_capitals", "word_chars"), 0.06, 0.0, 0.05, 16),
        Feature("repeated_lines", share("n_dup_lines", "n_lines"), 0.2, 0.0, 0.1, 11),
    ]


@dataclass(frozen=True)
class Fit:
    """Settings of the robust estimate."""

    core_share: float = 0.75  # of the rows that the determinant is minimised over
    min_rows: int = 100  # a smaller group takes the estimate of its whole language
    starts: int = 12  # random starts beside the one from medians
    max_distance: float = 6.0  # robust standard deviations


def _repeated_words(words: list[bytes]) -> int:
    """Words in three-word windows that occur at least twice in the text."""
    windows = list(zip(words, words[1:], words[2:]))
    if len(set(windows)) == len(windows):
        return 0
    counts = Counter(windows)
    covered = bytearray(len(words))
    for i, window in enumerate(windows):
        if counts[window] > 1:
            covered[i : i + 3] = b"\1\1\1"
    return sum(covered)


def count_text(text: bytes) -> tuple[int, ...]:
    """The values of ``COUNTS`` for one UTF-8 text. Words are split at ASCII white space only."""
    words = text.split()
    lines = [line for line in text.split(b"\n") if line.strip(WHITE_SPACE)]
    return (
        len(words),
        len(text.translate(None, WHITE_SPACE + CONTINUATION_BYTES)),
        len(text) - len(text.translate(None, SYMBOLS)),
        len(lines) - len(set(lines)),
        _repeated_words(words),
        len(lines),
        len(text) - len(text.translate(None, CAPITALS)),
    )


def _count_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        counts = [count_text(text.as_py() or b"") for text in batch.column("text")]
        columns = [pa.array(c, pa.int64()) for c in zip(*counts)] or [pa.array([], pa.int64()) for _ in COUNTS]
        names = [n for n in batch.schema.names if n != "text"]
        yield pa.RecordBatch.from_arrays([*(batch.column(n) for n in names), *columns], names=[*names, *COUNTS])


def text_counts(docs: DataFrame) -> DataFrame:
    """``(doc_id, lang, source)`` and the counts of each whole text; a null text has no words."""
    rows = docs.select(
        F.col("doc_id").cast("bigint"), F.col("lang").cast("string"), F.col("source").cast("string"),
        F.col("text").cast("string").cast("binary").alias("text"),
    )
    schema = "doc_id long, lang string, source string, " + ", ".join(f"{c} long" for c in COUNTS)
    return rows.mapInArrow(_count_batches, schema)


def base_failed() -> Column:
    return (F.col("n_words") < MIN_WORDS) | (100 * F.col("n_repeat_words") > MAX_REPEATED_PERCENT * F.col("n_words"))


def grid_cells(vectors: DataFrame, by: list[str]) -> DataFrame:
    """Rows, sums and sums of products of the vectors in each grid cell of each group."""
    own = features()
    x = [F.col(f.name) for f in own]
    cell = F.lit(0)
    for f, value in zip(own, x):
        level = F.floor((value - f.low) / f.step).cast("int")
        cell = cell * f.levels + F.least(F.greatest(level, F.lit(0)), F.lit(f.levels - 1))
    p = range(len(x))
    return vectors.groupBy(*by, cell.alias("cell")).agg(
        F.count(F.lit(1)).alias("n"),
        *[F.sum(x[i]).alias(f"s{i}") for i in p],
        *[F.sum(x[i] * x[j]).alias(f"s{i}_{j}") for i in p for j in p if i <= j],
    )


def chi_square_quantile(p: int, z: float) -> float:
    """Wilson-Hilferty approximation; ``z`` is the quantile of the standard normal."""
    return p * (1 - 2 / (9 * p) + z * (2 / (9 * p)) ** 0.5) ** 3


def _distances(means: np.ndarray, centre: np.ndarray, covariance: np.ndarray) -> np.ndarray:
    away = means - centre
    return np.einsum("ij,ij->i", away @ np.linalg.inv(covariance), away)


def _moments(weights: np.ndarray, sums: np.ndarray, products: np.ndarray, floor: np.ndarray):
    total = weights.sum()
    centre = weights @ sums / total
    covariance = np.tensordot(weights, products, 1) / total - np.outer(centre, centre)
    return centre, covariance + floor


def minimum_covariance(
    n: np.ndarray, sums: np.ndarray, products: np.ndarray, spread: np.ndarray, fit: Fit
) -> tuple[np.ndarray, np.ndarray]:
    """Robust centre and covariance of cells with ``n`` rows, vector sums and product sums.

    From several starts, concentration steps keep the cells nearest to the
    current estimate until they hold the core share of the rows; the core of
    smallest determinant wins. Its covariance is scaled so that the median
    distance is that of a normal distribution.
    """
    means, mean_products = sums / n[:, None], products / n[:, None, None]
    floor = np.diag(spread**2)
    core = fit.core_share * n.sum()

    def nearest(distance: np.ndarray) -> np.ndarray:
        order = np.argsort(distance, kind="stable")
        before = np.cumsum(n[order]) - n[order]
        weights = np.zeros(len(n))
        weights[order] = np.clip(core - before, 0, n[order])
        return weights

    def median(values: np.ndarray) -> float:
        order = np.argsort(values, kind="stable")
        return values[order][np.searchsorted(np.cumsum(n[order]), n.sum() / 2)]

    random = np.random.default_rng(0)
    middle = np.array([median(column) for column in means.T])
    starts = [nearest((((means - middle) / spread) ** 2).sum(1))]
    for _ in range(fit.starts):
        chosen = random.choice(len(n), size=min(len(n), means.shape[1] + 1), replace=False, p=n / n.sum()) if (
            len(n) > means.shape[1] + 1
        ) else np.arange(len(n))
        weights = np.zeros(len(n))
        weights[chosen] = n[chosen]
        starts.append(weights)
    best = None
    for weights in starts:
        determinant = np.inf
        while True:
            centre, covariance = _moments(weights, means, mean_products, floor)
            now = np.linalg.det(covariance)
            settled = now >= determinant * (1 - 1e-9) and weights.sum() >= core * (1 - 1e-9)
            if settled:
                break
            determinant = now if weights.sum() >= core * (1 - 1e-9) else np.inf
            weights = nearest(_distances(means, centre, covariance))
        if best is None or now < best[0]:
            best = (now, centre, covariance)
    _, centre, covariance = best
    scale = median(_distances(means, centre, covariance)) / chi_square_quantile(means.shape[1], 0.0)
    return centre, covariance * max(scale, 1.0)


def _estimator(fit: Fit, by: list[str]):
    spread = np.array([f.spread for f in features()])
    p = len(spread)

    def estimate(cells: pd.DataFrame) -> pd.DataFrame:
        cells = cells.sort_values("cell")
        n = cells["n"].to_numpy(float)
        if n.sum() < fit.min_rows:
            return pd.DataFrame(columns=[*by, "centre", "inverse"])
        sums = cells[[f"s{i}" for i in range(p)]].to_numpy(float)
        products = np.empty((len(cells), p, p))
        for i in range(p):
            for j in range(i, p):
                products[:, i, j] = products[:, j, i] = cells[f"s{i}_{j}"]
        centre, covariance = minimum_covariance(n, sums, products, spread, fit)
        row = {c: cells[c].iloc[0] for c in by} | {"centre": centre, "inverse": np.linalg.inv(covariance).ravel()}
        return pd.DataFrame([row])

    return estimate


def estimates(vectors: DataFrame, by: list[str], fit: Fit) -> DataFrame:
    """``centre`` and ``inverse`` covariance of each group with enough rows."""
    schema = ", ".join(f"{c} string" for c in by) + ", centre array<double>, inverse array<double>"
    return grid_cells(vectors, by).groupBy(*by).applyInPandas(_estimator(fit, by), schema)


def judge(docs: DataFrame, fit: Fit = Fit()) -> DataFrame:
    """Per document: its counts, ``base_failed``, its robust ``distance`` and whether it is ``kept``.

    A null text counts as empty and fails the base rules. Null languages and
    sources form groups like any other value. A group below ``fit.min_rows``
    takes its language's estimate, a language below it that of the whole corpus.
    ``distance`` is null only if no document passes the base rules. Repeated
    rows are judged alike, each in its own row.
    """
    counts = stored(text_counts(docs), "text-counts")
    own = features()
    vectors = counts.select("*", F.lit("all").alias("corpus"), base_failed().alias("base_failed"), *[f.value.alias(f.name) for f in own])
    sound = vectors.where(~F.col("base_failed"))
    joined = vectors
    everything = replace(fit, min_rows=1)
    for level, (by, own_fit) in enumerate(((["lang", "source"], fit), (["lang"], fit), (["corpus"], everything))):
        found = estimates(sound, by, own_fit).select(
            *[F.col(c).alias(f"{c}_{level}") for c in by], F.struct("centre", "inverse").alias(f"estimate_{level}")
        )
        same = [F.col(c).eqNullSafe(F.col(f"{c}_{level}")) for c in by]
        joined = joined.join(found, same, "left")
    estimate = F.coalesce("estimate_0", "estimate_1", "estimate_2")
    p = range(len(own))
    away = [F.col(f.name) - estimate["centre"][i] for i, f in enumerate(own)]
    squared = sum((away[i] * away[j] * estimate["inverse"][i * len(own) + j] for i in p for j in p), F.lit(0.0))
    distance = F.when(estimate.isNotNull(), F.sqrt(F.greatest(squared, F.lit(0.0))))
    near = F.coalesce(distance <= fit.max_distance, F.lit(True))
    return joined.select(
        "doc_id", *COUNTS[:5], "base_failed", (~F.col("base_failed") & near).alias("kept"), distance.alias("distance")
    )


def keep_sound_documents(docs: DataFrame, fit: Fit = Fit()) -> DataFrame:
    """The rows of ``docs`` that ``judge`` keeps, with all their columns.

    Rows that share an id, or have none, stay together if any of them is kept.
    """
    kept = judge(docs, fit).where("kept").select(F.col("doc_id").alias("kept_id")).distinct()
    return docs.join(kept, docs["doc_id"].cast("bigint").eqNullSafe(kept["kept_id"]), "left_semi")


def quality_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Judge every document of the corpus."""
    return judge(read_table(spark, tables_dir, "documents"))
