"""Counts of earlier years, from the creation and verification times that rows carry.

Every row counts from the first instant at or after its time. So each table is
read once, its rows are counted by that first instant, and a running sum over
these few counts gives the value at every instant.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from listpulse.functions.labels import series_text
from listpulse.functions.timefns import ntz, to_datetime
from listpulse.sources.tables import Tables


def month_starts(first: dt.date, last: dt.date) -> list[dt.datetime]:
    """Midnight of the first day of every month from ``first`` to ``last``, both included."""
    months = range(first.year * 12 + first.month - 1, last.year * 12 + last.month)
    return [dt.datetime(month // 12, month % 12 + 1, 1) for month in months]


def first_instant_at_or_after(time: Column, instants: Sequence[dt.datetime], start: int = 0) -> Column:
    """The place of that instant among the sorted ``instants``, their number if there is none; null for a null time.

    The comparisons halve the instants each time, so their number hardly matters.
    """
    if not instants:
        return F.lit(start)
    middle = len(instants) // 2
    return (
        F.when(time > ntz(instants[middle]), first_instant_at_or_after(time, instants[middle + 1 :], start + middle + 1))
        .when(time.isNotNull(), first_instant_at_or_after(time, instants[:middle], start))
    )


def _new_rows(table: DataFrame, families: dict[str, str], instants: Sequence[dt.datetime], series: Column) -> DataFrame:
    """``(metric, series, place, n)``: rows by the first instant that counts them, for each family and its time column."""
    events = F.array(*[
        F.struct(F.lit(metric).alias("metric"), first_instant_at_or_after(F.col(time), instants).alias("place"))
        for metric, time in families.items()
    ])
    counted = table.select(series.alias("series"), F.explode(events).alias("event")).select("series", "event.*")
    return counted.where(F.col("place") < len(instants)).groupBy("metric", "series", "place").agg(F.count(F.lit(1)).alias("n"))


def backfilled_history(tables: Tables, instants: Sequence[dt.datetime | str]) -> DataFrame:
    """``(snapshot_ts, metric, series, value)`` of lists, users and addresses as they were at ``instants``.

    Rows without a time never count, and rows deleted since are unknown. The
    unlabelled families have a row at every instant, lists only for hosts that
    have one by then.
    """
    instants = sorted({to_datetime(t) for t in instants})
    if not instants:
        raise ValueError("no instants to fill")
    unlabelled = {
        "mail_user": {"users_total": "created_on"},
        "address": {"addresses_total": "registered_on", "addresses_verified_total": "verified_on"},
    }
    new = _new_rows(tables["mailinglist"], {"lists_total": "created_at"}, instants, series_text({"domain": "mail_host"}))
    for table, families in unlabelled.items():
        new = new.unionByName(_new_rows(tables[table], families, instants, F.lit("")))
        for metric in families:
            zero = [F.lit(metric).alias("metric"), F.lit("").alias("series"), F.lit(0).alias("place"), F.lit(0).cast("bigint").alias("n")]
            new = new.unionByName(tables[table].sparkSession.range(1).select(*zero))
    steps = new.groupBy("metric", "series", "place").agg(F.sum("n").alias("n"))
    in_time = Window.partitionBy("metric", "series").orderBy("place")
    # Each sum holds until the next instant with new rows.
    until = F.coalesce(F.lead("place").over(in_time), F.lit(len(instants))) - 1
    sums = steps.select("metric", "series", "place", until.alias("until"), F.sum("n").over(in_time).alias("value"))
    held = sums.select("metric", "series", "value", F.explode(F.sequence("place", "until")).alias("place"))
    snapshot_ts = F.element_at(F.array(*[ntz(t) for t in instants]), F.col("place") + 1)
    return held.select(snapshot_ts.alias("snapshot_ts"), "metric", "series", F.col("value").cast("double").alias("value"))
