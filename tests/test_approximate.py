"""Approximate distinct counts stay within their bounds on every group."""

from __future__ import annotations

from pyspark.sql import functions as F

from listpulse.operators import subscribers
from listpulse.operators.filters import FilterSet
from listpulse.sources.tables import parquet_tables


def test_per_list_estimates_within_five_percent(spark, data_root):
    t = parquet_tables(spark, str(data_root / "sf0.1"))
    q = subscribers.qualifying_memberships(t["membership"], t["address"]).where(F.col("list_id").isNotNull())
    exact = {r["list_id"]: r["n"] for r in q.groupBy("list_id").agg(F.count_distinct("email").alias("n")).collect()}
    est = {r["list_id"]: r["estimate"] for r in subscribers.approx_subscribers_per_list(t["membership"], t["address"]).collect()}
    assert set(est) == set(exact)
    assert all(est[k] >= 1 and abs(est[k] - n) <= 0.05 * n for k, n in exact.items())


def test_filter_estimates_within_two_percent_and_stable(spark, data_root):
    t = parquet_tables(spark, str(data_root / "sf0.1"))
    filters = FilterSet.of(spark, {"all": [], "some": ["announce.lists.harbor.example.org"]})
    exact = {r["filter"]: r["value"] for r in
             subscribers.filtered_member_counts(spark, t["membership"], t["address"], filters).collect()}
    runs = [{r["filter"]: r["value"] for r in
             subscribers.approx_filtered_member_counts(spark, t["membership"], t["address"], filters).collect()}
            for _ in range(2)]
    assert runs[0] == runs[1]
    assert all(abs(runs[0][k] - v) <= 0.02 * v for k, v in exact.items())
