"""Streams fed in several arrivals with restarts give the batch result."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from listpulse.operators import alerts, counts, history
from listpulse.streaming.bounce_counts import (
    read_bounce_events_hourly,
    read_bounce_events_total,
    start_bounce_events_hourly,
    start_bounce_events_total,
)
from listpulse.streaming.bounce_spike import read_spike_alerts, start_bounce_spike
from listpulse.streaming.history_ingest import read_ingested_history, start_history_ingest
from listpulse.streaming.state_tables import run_to_completion
from listpulse.sources.tables import parquet_tables


def _same(a, b):
    return a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0


def _arrive_in_order(spark, df, order_col, landing, parts, run):
    bounds = df.agg(F.percentile_approx(order_col, [i / parts for i in range(1, parts)]).alias("q")).first()["q"]
    edges = [None, *bounds, None]
    for lo, hi in zip(edges, edges[1:]):
        cond = F.lit(True)
        if lo is not None:
            cond = cond & (F.col(order_col) > F.lit(lo))
        if hi is not None:
            cond = cond & (F.col(order_col) <= F.lit(hi))
        df.where(cond).write.mode("append").parquet(landing)
        run_to_completion(run(landing))


def test_bounce_counts_survive_restarts_and_late_events(spark, data_root, scratch):
    events = parquet_tables(spark, str(data_root / "sf0.001"))["bounceevent"]
    # Arrival order is by id, unrelated to event time: late events are mixed in.
    _arrive_in_order(spark, events, "id", f"{scratch}/landing", 3,
                     lambda src: start_bounce_events_total(spark, src, f"{scratch}/out", f"{scratch}/cp"))
    assert _same(read_bounce_events_total(spark, f"{scratch}/out"), counts.bounce_events_total(events))


def test_hourly_bounces_count_late_events_in_their_hour(spark, data_root, scratch):
    events = parquet_tables(spark, str(data_root / "sf0.001"))["bounceevent"]
    _arrive_in_order(spark, events, "id", f"{scratch}/landing", 3,
                     lambda src: start_bounce_events_hourly(spark, src, f"{scratch}/out", f"{scratch}/cp"))
    batch = events.groupBy(
        F.coalesce("list_id", F.lit("None")).alias("list_id"), F.date_trunc("hour", "event_time").cast("timestamp_ntz").alias("hour")
    ).agg(F.count(F.lit(1)).alias("n_events"))
    assert _same(read_bounce_events_hourly(spark, f"{scratch}/out"), batch)


def test_history_ingest_is_exactly_once(spark, data_root, scratch):
    raw = parquet_tables(spark, str(data_root / "sf0.001"))["scrape_history"]
    _arrive_in_order(spark, raw, "ingested_at", f"{scratch}/landing", 4,
                     lambda src: start_history_ingest(spark, src, f"{scratch}/out", f"{scratch}/cp"))
    expected = history.history_dedup(raw).drop("ingested_at")
    assert _same(read_ingested_history(spark, f"{scratch}/out"), expected)


def test_streaming_spike_matches_batch_alerts(spark, data_root, scratch):
    raw = parquet_tables(spark, str(data_root / "sf0.01"))["scrape_history"]
    _arrive_in_order(spark, raw, "ingested_at", f"{scratch}/landing", 3,
                     lambda src: start_bounce_spike(spark, src, f"{scratch}/out", f"{scratch}/cp",
                                                    max_files_per_trigger=2))
    expected = alerts.bounce_spike(history.distinct_history(raw))
    assert expected.count() > 0
    assert _same(read_spike_alerts(spark, f"{scratch}/out"), expected)


def test_spike_alert_withdrawn_by_late_rows(spark, scratch):
    """A late healthy scrape raises the mean and withdraws an alert already issued."""
    rows = []
    base = dt.datetime(2026, 11, 1)
    for i in range(7):
        ts = base + dt.timedelta(hours=6 * i)
        rows.append((ts, "exporter_up", "", 1.0, ts))
        rows.append((ts, "bouncing_members_total", 'list_id="x"', 10.0 if i == 6 else 1.0, ts))
    schema = "snapshot_ts timestamp_ntz, metric string, series string, value double, ingested_at timestamp_ntz"
    first = spark.createDataFrame(rows, schema)
    first.write.mode("append").parquet(f"{scratch}/landing")
    start = lambda: start_bounce_spike(spark, f"{scratch}/landing", f"{scratch}/out", f"{scratch}/cp")
    run_to_completion(start())
    assert read_spike_alerts(spark, f"{scratch}/out").count() == 1
    # Made-up late rows: a big value at an instant inside the lookback window.
    late_ts = base + dt.timedelta(hours=6 * 5 + 1)
    late = spark.createDataFrame([
        (late_ts, "exporter_up", "", 1.0, base + dt.timedelta(days=3)),
        (late_ts, "bouncing_members_total", 'list_id="x"', 40.0, base + dt.timedelta(days=3)),
    ], schema)
    late.write.mode("append").parquet(f"{scratch}/landing")
    run_to_completion(start())
    got = read_spike_alerts(spark, f"{scratch}/out")
    expected = alerts.bounce_spike(history.distinct_history(first.unionByName(late)))
    assert _same(got, expected)
    assert got.where(F.col("value") == 10.0).count() == 0


def _history_rows(spark, days, value=1.0):
    newest = dt.datetime(2026, 11, 30)
    rows = [(newest - dt.timedelta(days=d), "m", "", value, newest) for d in days]
    return spark.createDataFrame(rows, "snapshot_ts timestamp_ntz, metric string, series string, value double, ingested_at timestamp_ntz")


def test_history_rows_count_however_late(spark, scratch):
    for days in ([0], [5, 7, 400], [400, 0]):
        _history_rows(spark, days).write.mode("append").parquet(f"{scratch}/landing")
        run_to_completion(start_history_ingest(spark, f"{scratch}/landing", f"{scratch}/out", f"{scratch}/cp"))
    assert read_ingested_history(spark, f"{scratch}/out").count() == 4
    assert spark.read.parquet(f"{scratch}/out").count() == 4


def test_stream_ignores_a_sibling_folder(spark, data_root, scratch):
    events = parquet_tables(spark, str(data_root / "sf0.001"))["bounceevent"]
    events.limit(1).write.parquet(f"{scratch}/events")
    events.limit(5).write.parquet(f"{scratch}/events_old")
    run_to_completion(start_bounce_events_total(spark, f"{scratch}/events", f"{scratch}/out", f"{scratch}/cp"))
    assert read_bounce_events_total(spark, f"{scratch}/out").agg(F.sum("value")).first()[0] == 1
