"""The history table: append, replace an instant by rerunning it, ignore interrupted writes."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from listpulse.sinks.history_table import add_new_instants, append_snapshot, finished_runs, read_history, rewrite_history

SCHEMA = "snapshot_ts timestamp_ntz, metric string, series string, value double"


def _snap(spark, ts, value):
    return spark.createDataFrame(
        [(ts, "domains_total", "", float(value)), (ts, "bans_total", 'scope="site"', float(value) * 2)], SCHEMA)


def _interrupted(rows, folder):
    """Files as a write leaves them that stopped before its end."""
    writer = rows.withColumn("day", F.to_date("snapshot_ts")).write.partitionBy("day")
    writer.option("mapreduce.fileoutputcommitter.marksuccessfuljobs", "false").parquet(folder)


def _rows(df):
    return sorted((r["snapshot_ts"], r["metric"], r["value"]) for r in df.collect())


def test_rerun_replaces_instant_and_keeps_others(spark, scratch):
    t1, t2, t3 = dt.datetime(2026, 11, 30), dt.datetime(2026, 12, 1), dt.datetime(2026, 12, 2)
    append_snapshot(_snap(spark, t1, 1), scratch, run_id=10)
    append_snapshot(_snap(spark, t2, 5), scratch, run_id=11)
    _interrupted(_snap(spark, t2, 99).where(F.col("metric") == "domains_total"), f"{scratch}/run=12")
    assert _rows(read_history(spark, scratch)) == _rows(_snap(spark, t1, 1).union(_snap(spark, t2, 5)))
    append_snapshot(_snap(spark, t2, 7), scratch, run_id=13)
    first = _rows(read_history(spark, scratch))
    assert first == _rows(_snap(spark, t1, 1).union(_snap(spark, t2, 7)))
    append_snapshot(_snap(spark, t3, 3), scratch, run_id=14)
    assert _rows(read_history(spark, scratch, end=t3)) == first
    assert _rows(read_history(spark, scratch, start=t2, end=t3)) == _rows(_snap(spark, t2, 7))


def _daily_rows(spark):
    rows = [(dt.datetime(2026, 10, d, 6), "m", "", 1.0 * d, dt.datetime(2026, 10, d, 7)) for d in range(25, 32)]
    return rows, spark.createDataFrame(rows, SCHEMA + ", ingested_at timestamp_ntz")


def test_rewrite_leaves_expired_instants_out_of_the_files(spark, scratch):
    rows, history = _daily_rows(spark)
    append_snapshot(history, scratch)
    cutoff = dt.datetime(2026, 10, 28, 6)
    version = rewrite_history(spark, scratch, cutoff)
    expected = [r for r in rows if r[0] >= cutoff]
    assert sorted(tuple(r) for r in read_history(spark, scratch).collect()) == expected
    files = spark.read.parquet(f"{scratch}/rewrite={version}")
    assert sorted(tuple(r) for r in files.drop("day").collect()) == expected
    # One file for each day.
    assert len(files.inputFiles()) == len(expected)


def test_interrupted_rewrite_leaves_the_old_version_in_use(spark, scratch):
    rows, history = _daily_rows(spark)
    append_snapshot(history, scratch)
    first = rewrite_history(spark, scratch)
    _interrupted(history.limit(1), f"{scratch}/rewrite={first + 1}")
    assert sorted(tuple(r) for r in read_history(spark, scratch).collect()) == rows


def test_appends_after_a_rewrite_replace_and_add_instants(spark, scratch):
    t1, t2, t3 = dt.datetime(2026, 11, 30), dt.datetime(2026, 12, 1), dt.datetime(2026, 12, 2)
    append_snapshot(_snap(spark, t1, 1), scratch)
    append_snapshot(_snap(spark, t2, 2), scratch)
    rewrite_history(spark, scratch)
    append_snapshot(_snap(spark, t2, 7), scratch)
    append_snapshot(_snap(spark, t3, 3), scratch)
    expected = _rows(_snap(spark, t1, 1).union(_snap(spark, t2, 7)).union(_snap(spark, t3, 3)))
    assert _rows(read_history(spark, scratch)) == expected
    rewrite_history(spark, scratch)
    assert _rows(read_history(spark, scratch)) == expected
    assert _rows(read_history(spark, scratch, start=t2, end=t3)) == _rows(_snap(spark, t2, 7))


def test_a_read_opens_only_days_in_range(spark, scratch):
    append_snapshot(_snap(spark, dt.datetime(2026, 11, 30), 1), scratch, run_id=1)
    append_snapshot(_snap(spark, dt.datetime(2026, 12, 1), 2), scratch, run_id=2)
    plan = read_history(spark, scratch, start=dt.datetime(2026, 12, 1))._jdf.queryExecution().toString()
    scans = [line for line in plan.splitlines() if "PartitionFilters" in line]
    assert scans and all("day#" in line and ">= 2026-12-01" in line for line in scans)


def test_new_instants_leave_stored_ones_alone(spark, scratch):
    t1, t2 = dt.datetime(2026, 11, 30), dt.datetime(2026, 12, 1)
    add_new_instants(_snap(spark, t1, 1), scratch)
    add_new_instants(_snap(spark, t1, 9).union(_snap(spark, t2, 2)), scratch)
    expected = _rows(_snap(spark, t1, 1).union(_snap(spark, t2, 2)))
    assert _rows(read_history(spark, scratch)) == expected
    assert add_new_instants(_snap(spark, t2, 9), scratch) is None and len(finished_runs(spark, scratch)) == 2
    rewrite_history(spark, scratch)
    assert add_new_instants(_snap(spark, t1, 9), scratch) is None
    assert _rows(read_history(spark, scratch)) == expected
