"""Alert conditions over the scrape history.

Each alert returns its firing rows as ``(snapshot_ts, metric, series, value)``.
Growth and spike alerts look back over healthy instants only, so failed scrapes
neither break nor extend a trend. A series without a row was 0 at that instant;
as counts are never negative, only stored rows can fire.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from listpulse.functions.labels import unescaped_label
from listpulse.operators.history import SAMPLE_KEY, metric_grid, numbered_values

ALERT_COLUMNS = ("snapshot_ts", "metric", "series", "value")


def threshold(h: DataFrame, metric: str, predicate: Column) -> DataFrame:
    """Rows of ``metric`` whose value satisfies ``predicate``; repeated rows fire once."""
    return h.where((F.col("metric") == metric) & predicate).select(*ALERT_COLUMNS).distinct()


def exporter_down(h: DataFrame) -> DataFrame:
    return threshold(h, "exporter_up", F.col("value") == 0.0)


def lists_in_emergency(h: DataFrame) -> DataFrame:
    return threshold(h, "lists_emergency_total", F.col("value") > 0.0)


def growth(h: DataFrame, metric: str, series_filter: Column | None = None, steps: int = 2) -> DataFrame:
    """Values that rose strictly at each of the last ``steps`` healthy instants."""
    rows = numbered_values(h, metric, series_filter)
    by_instant = Window.partitionBy("metric", "series").orderBy("n")
    earlier = [F.coalesce(F.max("value").over(by_instant.rangeBetween(-k, -k)), F.lit(0.0)) for k in range(1, steps + 1)]
    traced = rows.select(*ALERT_COLUMNS, "n", F.array("value", *earlier).alias("trace"))
    rising = F.col("n") > steps
    for k in range(steps):
        rising = rising & (F.col("trace")[k] > F.col("trace")[k + 1])
    return traced.where(rising).select(*ALERT_COLUMNS)


def held_requests_growth(h: DataFrame, steps: int = 2) -> DataFrame:
    return growth(h, "pending_requests_total", F.col("series").contains('type="held_message"'), steps)


def expired_tokens_growth(h: DataFrame, steps: int = 2) -> DataFrame:
    return growth(h, "pending_tokens_expired_total", None, steps)


def workflow_states_growth(h: DataFrame, steps: int = 2) -> DataFrame:
    return growth(h, "workflow_states_total", None, steps)


def spike(h: DataFrame, metric: str, lookback: int = 5, factor: float = 2.0) -> DataFrame:
    """Values strictly above ``factor`` times the mean over the previous ``lookback`` healthy instants.

    Needs a full lookback; a mean of 0 fires on any positive value.
    """
    window = Window.partitionBy("metric", "series").orderBy("n").rangeBetween(-lookback, -1)
    mean = F.coalesce(F.sum("value").over(window), F.lit(0.0)) / F.lit(float(lookback))
    return (
        numbered_values(h, metric)
        .select(*ALERT_COLUMNS, "n", mean.alias("mean"))
        .where((F.col("n") > lookback) & (F.col("value") > F.lit(float(factor)) * F.col("mean")))
        .select(*ALERT_COLUMNS)
    )


def bounce_spike(h: DataFrame, lookback: int = 5, factor: float = 2.0) -> DataFrame:
    return spike(h, "bouncing_members_total", lookback, factor)


def bounce_anomaly_scores(h: DataFrame, baseline: int = 28, min_points: int = 8) -> DataFrame:
    """Per list and healthy scrape, the deviation of bouncing members from the list's baseline.

    The baseline of a scrape is the mean and sample standard deviation of the
    list's previous ``baseline`` grid values (trailing, so a scrape never scores
    against itself). ``z_score`` is ``(value - mean) / std``; it is NULL until
    ``min_points`` earlier values exist or when the baseline is flat.
    ``list_id`` is read back from the series text.
    """
    grid = metric_grid(h, metrics=["bouncing_members_total"], exclude=None)
    w = Window.partitionBy("metric", "series").orderBy("snapshot_ts").rowsBetween(-baseline, -1)
    scored = grid.select(
        *SAMPLE_KEY,
        "value",
        F.count("value").over(w).alias("n_baseline"),
        F.avg("value").over(w).alias("baseline_mean"),
        F.stddev_samp("value").over(w).alias("baseline_std"),
    )
    enough = (F.col("n_baseline") >= min_points) & (F.col("baseline_std") > 0)
    return scored.select(
        "snapshot_ts",
        unescaped_label(F.regexp_extract("series", r'list_id="((?:[^"\\]|\\.)*)"', 1)).alias("list_id"),
        "series",
        "value",
        "n_baseline",
        F.when(F.col("n_baseline") >= min_points, F.col("baseline_mean")).alias("baseline_mean"),
        F.when(F.col("n_baseline") >= min_points, F.col("baseline_std")).alias("baseline_std"),
        F.when(enough, (F.col("value") - F.col("baseline_mean")) / F.col("baseline_std")).alias("z_score"),
    )
