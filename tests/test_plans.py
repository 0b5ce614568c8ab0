"""Plan shape: JVM-side only, pruned scans, pushed filters and shared scans."""

from __future__ import annotations

import contextlib
import datetime as dt
import io

from listpulse.operators import alerts, counts, subscribers
from listpulse.operators.filters import FilterSet
from listpulse.operators.history import distinct_history
from listpulse.plans.snapshot import build_snapshot
from listpulse.sources.tables import parquet_tables


def _plan(df, mode: str = "simple") -> str:
    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        df.explain(mode=mode)
    return out.getvalue()


def test_snapshot_runs_without_python_and_scans_each_table_once(spark, data_root):
    tables = parquet_tables(spark, str(data_root / "sf0.001"))
    snap = build_snapshot(spark, tables, dt.datetime(2026, 12, 1), {"everyone": [], "some": ["x"]})
    plan = _plan(snap)
    assert "EvalPython" not in plan and "PythonUDF" not in plan
    formatted = _plan(snap, "formatted")
    scans = [line for line in formatted.splitlines() if line.startswith("Location:")]
    # Fused families share one scan (pended, address, membership); the filtered
    # count reads membership and address once more, for any number of filters.
    assert sum("pended.parquet" in s for s in scans) == 1
    assert sum("address.parquet" in s for s in scans) == 2
    assert sum("membership.parquet" in s for s in scans) == 2


def test_filters_and_columns_reach_the_scan(spark, data_root):
    membership = parquet_tables(spark, str(data_root / "sf0.001"))["membership"]
    formatted = _plan(counts.bouncing_members_total(membership), "formatted")
    assert "PushedFilters: [IsNotNull(role), IsNotNull(bounce_score), EqualTo(role,1), GreaterThan(bounce_score,0)]" in formatted
    assert "ReadSchema: struct<list_id:string,role:int,bounce_score:int>" in formatted


def test_alerts_need_no_product_of_series_and_instants(spark, data_root):
    h = distinct_history(parquet_tables(spark, str(data_root / "sf0.001"))["scrape_history"])
    for alert in (alerts.held_requests_growth, alerts.expired_tokens_growth, alerts.workflow_states_growth, alerts.bounce_spike):
        plan = _plan(alert(h))
        assert "NestedLoop" not in plan and "Cartesian" not in plan


def test_filtered_counts_copy_no_memberships(spark, data_root):
    tables = parquet_tables(spark, str(data_root / "sf0.001"))
    filters = FilterSet.of(spark, {"all": [], "some": ["x"], "more": ["x", "y"]})
    for count in (subscribers.filtered_member_counts, subscribers.approx_filtered_member_counts):
        plan = _plan(count(spark, tables["membership"], tables["address"], filters))
        # The only generated rows are the result's, above the last aggregate.
        assert "Window" not in plan and plan.count("Generate") <= 1
        assert "Generate" not in plan[plan.index("Aggregate"):]
