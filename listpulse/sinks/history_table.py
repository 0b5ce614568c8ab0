"""The snapshot history: plain Parquet, one folder for each run that wrote to it.

``run=<id>`` holds the rows of one append, ``rewrite=<id>`` all rows as they
were at a rewrite; both are partitioned by day. Spark leaves a ``_SUCCESS`` file
in a folder once all of it is written, and readers open only folders that have
one, so an interrupted write is never seen. The latest run that holds an instant
decides it as a whole. A rewrite leaves out superseded runs and expired
instants; readers need nothing older than the latest one. Nothing is changed or
deleted in place. One job at a time may write.
"""

from __future__ import annotations

import datetime as dt
import time

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from listpulse.functions.timefns import ntz, to_datetime


def finished_runs(spark: SparkSession, path: str, kind: str = "run") -> list[int]:
    """Ids of the completely written folders of one kind, oldest first."""
    pattern = spark._jvm.org.apache.hadoop.fs.Path(f"{path.rstrip('/')}/{kind}=*/_SUCCESS")
    marks = pattern.getFileSystem(spark._jsc.hadoopConfiguration()).globStatus(pattern) or []
    return sorted(int(mark.getPath().getParent().getName().partition("=")[2]) for mark in marks)


def _write(rows: DataFrame, path: str, kind: str, run_id: int | None) -> int:
    """Write one file per day, larger days in several."""
    spark = rows.sparkSession
    newest = max([0, *finished_runs(spark, path), *finished_runs(spark, path, "rewrite")])
    run_id = run_id if run_id is not None else max(time.time_ns() // 1000, newest + 1)
    by_day = rows.withColumn("day", F.to_date("snapshot_ts")).hint("rebalance", "day")
    by_day.write.partitionBy("day").parquet(f"{path.rstrip('/')}/{kind}={run_id}")
    return run_id


def append_snapshot(snapshot: DataFrame, path: str, run_id: int | None = None) -> int:
    """Add the instants of ``snapshot`` to the history at ``path``, replacing those it holds; returns the run id.

    ``run_id`` orders runs; by default it is the wall clock in microseconds.
    """
    return _write(snapshot, path, "run", run_id)


def add_new_instants(snapshot: DataFrame, path: str) -> int | None:
    """Add only instants that the history does not hold yet; stored ones stay as they are.

    Returns the run id, or None if nothing was new.
    """
    spark = snapshot.sparkSession
    if finished_runs(spark, path) or finished_runs(spark, path, "rewrite"):
        stored = read_history(spark, path).select("snapshot_ts").distinct()
        snapshot = snapshot.join(stored, "snapshot_ts", "left_anti")
    return None if snapshot.isEmpty() else append_snapshot(snapshot, path)


def _between(start: dt.datetime | str | None, end: dt.datetime | str | None) -> Column:
    """The range by instant, and by day so that other days' folders stay closed."""
    cond = F.lit(True)
    if start is not None:
        start = to_datetime(start)
        cond = cond & (F.col("snapshot_ts") >= ntz(start)) & (F.col("day") >= F.lit(start.date()))
    if end is not None:
        end = to_datetime(end)
        cond = cond & (F.col("snapshot_ts") < ntz(end)) & (F.col("day") <= F.lit(end.date()))
    return cond


def read_history(
    spark: SparkSession,
    path: str,
    start: dt.datetime | str | None = None,
    end: dt.datetime | str | None = None,
) -> DataFrame:
    """Rows with ``start <= snapshot_ts < end``, each instant from the latest finished run that holds it."""
    base = path.rstrip("/")
    rewrites = finished_runs(spark, base, "rewrite")[-1:]
    runs = [run for run in finished_runs(spark, base) if not rewrites or run > rewrites[0]]
    if not rewrites and not runs:
        raise ValueError(f"no snapshot history at {path}")
    parts = [spark.read.parquet(f"{base}/rewrite={run}").withColumn("run", F.lit(run)) for run in rewrites]
    if runs:
        parts.append(spark.read.option("basePath", base).parquet(*[f"{base}/run={run}" for run in runs]))
    rows = parts[0] if len(parts) == 1 else parts[0].unionByName(parts[1], allowMissingColumns=True)
    rows = rows.where(_between(start, end))
    if rewrites and not runs:
        return rows.drop("run", "day")
    latest = rows.groupBy("snapshot_ts").agg(F.max("run").alias("run"))
    return rows.join(latest, ["snapshot_ts", "run"], "left_semi").drop("run", "day")


def rewrite_history(spark: SparkSession, path: str, cutoff: dt.datetime | str | None = None) -> int:
    """Gather the history in one file per day, larger days in several; returns the id of the rewrite.

    Instants before ``cutoff`` are left out. Values stay as they are, and
    rewriting again changes nothing.
    """
    return _write(read_history(spark, path, start=cutoff), path, "rewrite", None)
