"""Confirmation-token reports: expiry ages and a daily backfill of the token counts."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from listpulse.functions.timefns import ntz, whole_days_between

# Age buckets of expired tokens: (label, first day, last day); None is open-ended.
AGE_BUCKETS: tuple[tuple[str, int, int | None], ...] = (
    ("0-6d", 0, 6),
    ("7-29d", 7, 29),
    ("30-364d", 30, 364),
    ("365d+", 365, None),
)


def expired_tokens_by_age(pended: DataFrame, as_of: dt.datetime) -> DataFrame:
    """Tokens expired at or before ``as_of``, per age bucket in whole days."""
    t = ntz(as_of)
    age = whole_days_between(F.col("expiration_date"), t)
    bucket = None
    for label, lo, hi in AGE_BUCKETS:
        cond = age >= lo if hi is None else age.between(lo, hi)
        bucket = F.when(cond, F.lit(label)) if bucket is None else bucket.when(cond, F.lit(label))
    return (
        pended.where(F.col("expiration_date") <= t)
        .groupBy(bucket.alias("bucket"))
        .agg(F.count(F.lit(1)).alias("n_tokens"))
    )


def pending_tokens_backfill(
    spark: SparkSession, pended: DataFrame, first_day: dt.date, last_day: dt.date
) -> DataFrame:
    """Pending and expired token counts as a scrape at each midnight from ``first_day`` to ``last_day``.

    A token is expired at midnight ``d`` exactly when the first midnight at or
    after its expiry is on or before ``d``. Tokens are counted per that day
    (clamped to the range, plus one bucket past it), so the token table is
    scanned once and only a per-day histogram is summed; days with no change
    still get their row from the day range.
    """
    n_days = (last_day - first_day).days + 1
    expires_by = F.date_add(F.to_date(F.col("expiration_date") - F.expr("INTERVAL 1 MICROSECOND")), 1)
    first = F.lit(first_day)
    beyond = F.lit(last_day + dt.timedelta(days=1))
    per_day = (
        pended.where(F.col("expiration_date").isNotNull())
        .groupBy(F.least(F.greatest(expires_by, first), beyond).alias("day"))
        .agg(F.count(F.lit(1)).alias("n"))
    )
    days = spark.range(n_days + 1).select(F.date_add(first, F.col("id").cast("int")).alias("day"))
    w_cum = Window.orderBy("day").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    w_all = Window.orderBy("day").rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    filled = days.join(per_day, "day", "left").select("day", F.coalesce("n", F.lit(0)).alias("n"))
    return (
        filled.select(
            "day",
            F.sum("n").over(w_cum).alias("expired"),
            F.sum("n").over(w_all).alias("total"),
        )
        .where(F.col("day") <= F.lit(last_day))
        .select("day", (F.col("total") - F.col("expired")).cast("bigint").alias("pending"),
                F.col("expired").cast("bigint").alias("expired"))
    )
