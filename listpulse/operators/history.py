"""Operators over the scrape history: de-duplication, grids, roll-ups and gaps.

The history holds one row per landed sample ``(snapshot_ts, metric, series,
value, ingested_at)``, with re-delivered copies and late rows. Most reports
read ``distinct_history``: the distinct ``(snapshot_ts, metric, series,
value)`` rows. A *healthy instant* is a ``snapshot_ts`` holding an
``exporter_up`` row of value 1.

Grouped families omit zero-valued series, so trend reports work on a *grid*:
every series a metric ever had, at every healthy instant, with 0 where the
series is absent. The grid is by definition the product of its two dimensions;
both are deduplicated aggregates (series per metric, healthy instants), and its
size is the number of series times the number of scrapes, whatever the size of
the server's tables. Spark picks the join strategy from their measured sizes.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Iterable

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

SAMPLE_KEY = ("snapshot_ts", "metric", "series")
HEALTH_METRICS = ("exporter_up", "scrape_duration_seconds")


def distinct_history(history: DataFrame) -> DataFrame:
    """Distinct ``(snapshot_ts, metric, series, value)`` rows; ``ingested_at`` ignored."""
    return history.select(*SAMPLE_KEY, "value").distinct()


def healthy_instants(h: DataFrame) -> DataFrame:
    """``snapshot_ts`` of every instant with an ``exporter_up`` row of value 1."""
    return (
        h.where((F.col("metric") == "exporter_up") & (F.col("value") == 1.0))
        .select("snapshot_ts")
        .distinct()
    )


def _metric_filter(metrics: Iterable[str] | None, exclude: Iterable[str] | None):
    cond = F.lit(True)
    if metrics is not None:
        cond = cond & F.col("metric").isin(list(metrics))
    if exclude is not None:
        cond = cond & ~F.col("metric").isin(list(exclude))
    return cond


def metric_grid(
    h: DataFrame,
    metrics: Iterable[str] | None = None,
    exclude: Iterable[str] | None = HEALTH_METRICS,
    series_filter=None,
) -> DataFrame:
    """Dense grid ``(snapshot_ts, metric, series, value)`` over healthy instants.

    Every series of a selected metric found anywhere in ``h``, at every healthy
    instant, with the largest value of that key or 0 when absent.
    """
    cond = _metric_filter(metrics, exclude)
    if series_filter is not None:
        cond = cond & series_filter
    rows = h.where(cond)
    instants = healthy_instants(h)
    series = rows.select("metric", "series").distinct()
    values = rows.groupBy(*SAMPLE_KEY).agg(F.max("value").alias("present"))
    return (
        series.crossJoin(instants)
        .join(values, list(SAMPLE_KEY), "left")
        .select(*SAMPLE_KEY, F.coalesce("present", F.lit(0.0)).alias("value"))
    )


def numbered_values(h: DataFrame, metric: str, series_filter=None) -> DataFrame:
    """Stored rows of ``metric`` at healthy instants, with ``n``, the number of their instant from 1.

    A series without a row at some instant was 0 there. Windows over ranges of
    ``n`` see such gaps, so they need no row for each series and instant.
    """
    cond = F.col("metric") == metric
    if series_filter is not None:
        cond = cond & series_filter
    # One row per scrape, whatever the size of the data.
    numbers = healthy_instants(h).select("snapshot_ts", F.row_number().over(Window.orderBy("snapshot_ts")).alias("n"))
    return h.where(cond).groupBy(*SAMPLE_KEY).agg(F.max("value").alias("value")).join(numbers, "snapshot_ts")


def history_dedup(history: DataFrame) -> DataFrame:
    """One row per ``(snapshot_ts, metric, series)``: largest value, earliest ``ingested_at``."""
    return history.groupBy(*SAMPLE_KEY).agg(
        F.max("value").alias("value"), F.min("ingested_at").alias("ingested_at")
    )


def healthy_family_values(h: DataFrame, metric: str) -> DataFrame:
    """``(snapshot_ts, value BIGINT)`` of an unlabelled family at each healthy instant.

    Used for families whose source table is not at hand: the history still
    holds what each healthy scrape reported.
    """
    return (
        h.where((F.col("metric") == metric) & (F.col("series") == ""))
        .join(healthy_instants(h), "snapshot_ts", "left_semi")
        .groupBy("snapshot_ts")
        .agg(F.max("value").cast("bigint").alias("value"))
    )


def history_downsample_daily(h: DataFrame) -> DataFrame:
    """Per day and series at healthy instants: min, max, last value and number of instants."""
    rows = h.join(healthy_instants(h), "snapshot_ts", "left_semi").withColumn(
        "day", F.to_date("snapshot_ts")
    )
    return rows.groupBy("day", "metric", "series").agg(
        F.min("value").alias("min_value"),
        F.max("value").alias("max_value"),
        # Latest instant first, largest value first among rows of that instant.
        F.max_by("value", F.struct("snapshot_ts", "value")).alias("last_value"),
        F.count_distinct("snapshot_ts").alias("n_points"),
    )


def history_rate_of_change(h: DataFrame) -> DataFrame:
    """Change of every series between consecutive healthy instants, on the grid."""
    grid = metric_grid(h)
    w = Window.partitionBy("metric", "series").orderBy("snapshot_ts")
    return (
        grid.select(
            *SAMPLE_KEY,
            F.lag("snapshot_ts").over(w).alias("prev_snapshot_ts"),
            (F.col("value") - F.lag("value").over(w)).alias("delta"),
        )
        .where(F.col("prev_snapshot_ts").isNotNull())
    )


def _ordered_instants(h: DataFrame) -> DataFrame:
    """Healthy instants with the previous healthy instant, ``(snapshot_ts, prev_snapshot_ts)``.

    The instant dimension has one row per scrape, a size set by the scrape
    schedule and never by the data volume, so one ordered window over it is cheap.
    """
    w = Window.orderBy("snapshot_ts")
    return healthy_instants(h).select("snapshot_ts", F.lag("snapshot_ts").over(w).alias("prev_snapshot_ts"))


def history_series_gaps(h: DataFrame) -> DataFrame:
    """Series present at one healthy instant and missing at the next healthy instant."""
    instants = _ordered_instants(h).where(F.col("prev_snapshot_ts").isNotNull())
    present = h.select(*SAMPLE_KEY).distinct()
    expected = present.join(
        instants.select(
            F.col("prev_snapshot_ts").alias("snapshot_ts"), F.col("snapshot_ts").alias("next_ts")
        ),
        "snapshot_ts",
    )
    return expected.join(
        present.select(F.col("snapshot_ts").alias("next_ts"), "metric", "series"),
        ["next_ts", "metric", "series"],
        "left_anti",
    ).select(
        F.col("next_ts").alias("snapshot_ts"), "metric", "series", F.col("snapshot_ts").alias("prev_snapshot_ts")
    )


def scrape_outcomes(h: DataFrame) -> DataFrame:
    """``(snapshot_ts, up)`` per instant holding an ``exporter_up`` row; up if any row is 1."""
    return (
        h.where(F.col("metric") == "exporter_up")
        .groupBy("snapshot_ts")
        .agg(F.max(F.col("value") == 1.0).alias("up"))
    )


def failed_scrape_intervals(h: DataFrame) -> DataFrame:
    """Maximal runs of consecutive failed instants: ``(start_ts, end_ts, n_failed)``.

    A run is numbered by the count of healthy instants before it (a running sum
    over the instant dimension); instants without any ``exporter_up`` row are
    not in that dimension and so neither break nor extend a run.
    """
    w = Window.orderBy("snapshot_ts").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    runs = scrape_outcomes(h).select(
        "snapshot_ts", "up", F.sum(F.col("up").cast("int")).over(w).alias("healthy_before")
    )
    return (
        runs.where(~F.col("up"))
        .groupBy("healthy_before")
        .agg(
            F.min("snapshot_ts").alias("start_ts"),
            F.max("snapshot_ts").alias("end_ts"),
            F.count(F.lit(1)).alias("n_failed"),
        )
        .select("start_ts", "end_ts", "n_failed")
    )


def scrape_availability_daily(h: DataFrame) -> DataFrame:
    """Per day with an ``exporter_up`` row: instants, healthy instants and their share."""
    return (
        scrape_outcomes(h)
        .groupBy(F.to_date("snapshot_ts").alias("day"))
        .agg(F.count(F.lit(1)).alias("n_runs"), F.count_if("up").alias("n_up"))
        .select("day", "n_runs", "n_up", (F.col("n_up") / F.col("n_runs")).cast("double").alias("availability"))
    )


def snapshot_series_cardinality(h: DataFrame) -> DataFrame:
    """Distinct series per metric in each stored instant, healthy or not."""
    return h.groupBy("snapshot_ts", "metric").agg(F.count_distinct("series").alias("n_series"))


def history_retention_cut(as_of: dt.datetime, retention_days: int) -> dt.datetime:
    return as_of - dt.timedelta(days=retention_days)
