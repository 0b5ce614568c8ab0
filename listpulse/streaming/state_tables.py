"""Counts kept up to date by streaming jobs, without state in the stream.

Counts add up, so each micro-batch appends the counts of its own rows with its
batch id, and a reader sums them. A batch replayed after a restart appends the
same counts under the same id, which the reader takes once: the table is
exactly-once without deleting or rewriting anything, and rows may be years late.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery


def append_counts(path: str, key: Sequence[Column], count: str) -> Callable[[DataFrame, int], None]:
    def write(batch: DataFrame, batch_id: int) -> None:
        counts = batch.groupBy(*key).agg(F.count(F.lit(1)).alias(count))
        counts.withColumn("batch_id", F.lit(batch_id).cast("bigint")).write.mode("append").parquet(path)

    return write


def read_counts(spark: SparkSession, path: str, key: Sequence[str], count: str) -> DataFrame:
    """The count of each key over all batches."""
    by_batch = spark.read.parquet(path).groupBy(*key, "batch_id").agg(F.max(count).alias(count))
    return by_batch.groupBy(*key).agg(F.sum(count).cast("bigint").alias(count))


def run_to_completion(query: StreamingQuery) -> None:
    """Wait for an available-now query to drain its source and stop."""
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()
