"""Continuous ingest of arriving scrape rows into a de-duplicated history.

Rows arrive in landing order, re-delivered and late, by minutes or by years.
Each micro-batch drops its own repeats and the rows that the history already
holds for the same days, and appends the rest. A batch replayed after a stop
finds its rows stored and adds nothing. No state is kept in the stream.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from listpulse.operators.history import SAMPLE_KEY
from listpulse.sources.tables import read_if_exists
from listpulse.streaming.sources import read_table_stream

STORED_ROW = [*SAMPLE_KEY, "value"]


def _append_new(out_path: str) -> Callable[[DataFrame, int], None]:
    def write(batch: DataFrame, batch_id: int) -> None:
        rows = batch.select(F.to_date("snapshot_ts").alias("day"), *STORED_ROW).distinct()
        history = read_if_exists(batch.sparkSession, out_path)
        if history is not None:
            # The days are partitions, so only those of the batch are read.
            same_days = history.join(rows.select("day").distinct(), "day", "left_semi")
            rows = rows.join(same_days, ["day", *STORED_ROW], "left_anti")
        rows.write.mode("append").partitionBy("day").parquet(out_path)

    return write


def start_history_ingest(
    spark: SparkSession,
    source_path: str,
    out_path: str,
    checkpoint_path: str,
    available_now: bool = True,
    max_files_per_trigger: int | None = None,
) -> StreamingQuery:
    rows = read_table_stream(spark, "scrape_history", source_path, max_files_per_trigger)
    writer = rows.writeStream.foreachBatch(_append_new(out_path)).option("checkpointLocation", checkpoint_path)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start()


def read_ingested_history(spark: SparkSession, out_path: str) -> DataFrame:
    """One row per ``(snapshot_ts, metric, series)``, the largest value if rows disagree."""
    return spark.read.parquet(out_path).groupBy(*SAMPLE_KEY).agg(F.max("value").alias("value"))
