"""A guarded scrape keeps finished families and reports the exporter down on failure."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from listpulse.plans.catalog import FAMILY_POSITION
from listpulse.plans.snapshot import build_snapshot, run_scrape
from listpulse.sources.tables import parquet_tables

AS_OF = dt.datetime(2026, 12, 1)


def _metrics(df):
    return {r["metric"] for r in df.select("metric").distinct().collect()}


def test_success_reports_up_and_duration(spark, data_root, scratch):
    tables = parquet_tables(spark, str(data_root / "sf0.001"))
    run = run_scrape(spark, tables, AS_OF, {"everyone": []}, out_path=scratch)
    assert run.up and run.duration_seconds is not None and run.duration_seconds > 0
    assert "scrape_duration_seconds" in _metrics(run.rows)
    assert "scrape_duration_seconds" not in _metrics(run.samples)
    up = run.samples.where(F.col("metric") == "exporter_up").collect()
    assert [r["value"] for r in up] == [1.0]
    expected = build_snapshot(spark, tables, AS_OF, {"everyone": []})
    assert run.samples.exceptAll(expected).count() == 0 and expected.exceptAll(run.samples).count() == 0
    written = spark.read.parquet(f"{scratch}/snapshot")
    assert written.count() == run.rows.count()


def test_missing_list_table_keeps_families_before_it(spark, data_root, scratch):
    tables = parquet_tables(spark, str(data_root / "sf0.001")).only(
        ["mail_domain", "membership", "address", "mail_user", "list_request", "bounceevent",
         "ban", "headermatch", "pended", "workflowstate"])
    run = run_scrape(spark, tables, AS_OF, out_path=scratch)
    assert not run.up and run.failed_family == "lists_total" and run.duration_seconds is None
    rows = {(r["metric"], r["value"]) for r in run.samples.collect()}
    assert rows == {("domains_total", 40.0), ("exporter_up", 0.0)}


def test_missing_bounce_table_stops_before_bounce_events(spark, data_root, scratch):
    tables = parquet_tables(spark, str(data_root / "sf0.001")).only(
        ["mail_domain", "mailinglist", "membership", "address", "mail_user", "list_request",
         "ban", "headermatch", "pended", "workflowstate"])
    run = run_scrape(spark, tables, AS_OF, out_path=scratch)
    got = _metrics(run.samples)
    before = {m for m, p in FAMILY_POSITION.items() if p < FAMILY_POSITION["bounce_events_total"]}
    assert got == (before - {"content_filters_total", "acceptable_aliases_total"}) | {"exporter_up"}
    assert "scrape_duration_seconds" not in _metrics(run.rows)
