"""Bounce-spike alerts raised continuously as scrape rows arrive.

Each micro-batch appends its relevant rows (the bouncing-member family and the
health family) to a landing table, then re-evaluates the spike condition only
from the earliest instant the batch touches, reading only rows from the
lookback instant before it (each landing file holds the narrow time range of
one batch, so the filter skips older files by their Parquet statistics). An
alert at instant ``t`` depends on ``t`` and the ``lookback`` healthy instants
before it, so earlier alerts cannot change. The re-evaluated alerts are appended with the batch id and the
instant they start from; a reader takes each alert from the latest batch whose
start covers it. Late rows can thus raise or withdraw alerts, and a replayed
batch only repeats identical rows.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from listpulse.operators import alerts
from listpulse.operators.history import distinct_history, healthy_instants
from listpulse.sources.tables import read_if_exists
from listpulse.streaming.sources import read_table_stream

SPIKE_METRIC = "bouncing_members_total"


def _evaluate(spark: SparkSession, out_path: str, lookback: int, factor: float) -> Callable[[DataFrame, int], None]:
    landing_path = f"{out_path}/landing"

    def on_batch(batch: DataFrame, batch_id: int) -> None:
        rows = batch.where(F.col("metric").isin(SPIKE_METRIC, "exporter_up"))
        rows.withColumn("batch_id", F.lit(batch_id).cast("bigint")).write.mode("append").parquet(landing_path)
        first = rows.agg(F.min("snapshot_ts").alias("t")).first()["t"]
        if first is None:
            return
        landing = spark.read.parquet(landing_path)
        # The lookback-th healthy instant before the batch's earliest instant.
        before = (
            healthy_instants(distinct_history(landing.where(F.col("snapshot_ts") < F.lit(first))))
            .orderBy(F.desc("snapshot_ts"))
            .limit(lookback)
            .agg(F.min("snapshot_ts").alias("t"))
            .first()["t"]
        )
        if before is not None:
            landing = landing.where(F.col("snapshot_ts") >= F.lit(before))
        scope = distinct_history(landing)
        fired = alerts.spike(scope, SPIKE_METRIC, lookback, factor).where(F.col("snapshot_ts") >= F.lit(first))
        fired.withColumn("batch_id", F.lit(batch_id).cast("bigint")).write.mode("append").parquet(
            f"{out_path}/alerts"
        )
        spark.createDataFrame([(batch_id, first)], "batch_id bigint, from_ts timestamp_ntz").write.mode(
            "append"
        ).parquet(f"{out_path}/cuts")

    return on_batch


def start_bounce_spike(
    spark: SparkSession,
    source_path: str,
    out_path: str,
    checkpoint_path: str,
    lookback: int = 5,
    factor: float = 2.0,
    available_now: bool = True,
    max_files_per_trigger: int | None = None,
) -> StreamingQuery:
    rows = read_table_stream(spark, "scrape_history", source_path, max_files_per_trigger)
    writer = (
        rows.writeStream.foreachBatch(_evaluate(spark, out_path, lookback, factor))
        .option("checkpointLocation", checkpoint_path)
    )
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start()


def read_spike_alerts(spark: SparkSession, out_path: str) -> DataFrame:
    """Current alerts: each from the latest batch whose evaluation covers its instant."""
    cuts = spark.read.parquet(f"{out_path}/cuts").distinct()
    later = Window.orderBy(F.desc("batch_id")).rowsBetween(Window.unboundedPreceding, -1)
    # For every batch, the earliest instant re-evaluated by any later batch.
    superseded_from = cuts.select("batch_id", F.min("from_ts").over(later).alias("superseded_from"))
    fired = read_if_exists(spark, f"{out_path}/alerts")
    if fired is None:
        return spark.createDataFrame([], "snapshot_ts timestamp_ntz, metric string, series string, value double")
    return (
        fired.join(superseded_from, "batch_id")
        .where(F.col("superseded_from").isNull() | (F.col("snapshot_ts") < F.col("superseded_from")))
        .select("snapshot_ts", "metric", "series", "value")
        .distinct()
    )
