"""Bounce-event counts maintained continuously as events arrive.

Events may arrive in any order and years late; every one counts in its own
group. See ``state_tables`` for how the counts stay exact across restarts.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from listpulse.functions.labels import flag_text, label_text
from listpulse.streaming.sources import read_table_stream
from listpulse.streaming.state_tables import append_counts, read_counts


def _start(
    events: DataFrame, key: list[Column], count: str, out_path: str, checkpoint_path: str, available_now: bool
) -> StreamingQuery:
    writer = events.writeStream.foreachBatch(append_counts(out_path, key, count)).option(
        "checkpointLocation", checkpoint_path
    )
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start()


def start_bounce_events_total(
    spark: SparkSession,
    source_path: str,
    out_path: str,
    checkpoint_path: str,
    available_now: bool = True,
    max_files_per_trigger: int | None = None,
) -> StreamingQuery:
    """Bounce events per list and processed flag, as ``bounce_events_total`` defines them."""
    events = read_table_stream(spark, "bounceevent", source_path, max_files_per_trigger)
    key = [label_text("list_id").alias("list_id"), flag_text("processed").alias("processed")]
    return _start(events, key, "value", out_path, checkpoint_path, available_now)


def read_bounce_events_total(spark: SparkSession, out_path: str) -> DataFrame:
    return read_counts(spark, out_path, ["list_id", "processed"], "value")


def start_bounce_events_hourly(
    spark: SparkSession,
    source_path: str,
    out_path: str,
    checkpoint_path: str,
    available_now: bool = True,
    max_files_per_trigger: int | None = None,
) -> StreamingQuery:
    """Bounce events per list and hour of ``event_time``, late events included."""
    events = read_table_stream(spark, "bounceevent", source_path, max_files_per_trigger)
    hour = F.date_trunc("hour", "event_time").cast("timestamp_ntz").alias("hour")
    return _start(events, [label_text("list_id").alias("list_id"), hour], "n_events", out_path, checkpoint_path, available_now)


def read_bounce_events_hourly(spark: SparkSession, out_path: str) -> DataFrame:
    return read_counts(spark, out_path, ["list_id", "hour"], "n_events")
