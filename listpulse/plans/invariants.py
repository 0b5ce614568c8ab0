"""Laws every correct snapshot keeps, checked as Spark aggregates.

Each check is one small aggregate over the snapshot or a server table; the
result is ``(check_name, passed)`` per check.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from listpulse.functions.labels import unescaped_label
from listpulse.operators.filters import FilterSet
from listpulse.sources.tables import Tables


def _check(name: str, df: DataFrame, passed) -> DataFrame:
    return df.select(F.lit(name).alias("check_name"), F.coalesce(passed, F.lit(False)).alias("passed"))


def snapshot_invariants(snapshot: DataFrame, tables: Tables, filters: FilterSet) -> DataFrame:
    """``(check_name, passed)`` for the laws of one snapshot.

    - members_sum: members_total sums to the membership row count
    - verified_le_total: addresses_verified_total <= addresses_total
    - tokens_split: pending plus expired tokens equal tokens with an expiry
    - filter_monotone: no filter counts more than a filter with no exclusions
    - unique_series: no (metric, series) twice
    - requests_le_rows: pending_requests_total sums to at most the request rows
    """
    spark = snapshot.sparkSession
    # Every scalar the checks need, as (fact, v) rows folded by one aggregate.
    facts = (
        snapshot.where(F.col("metric").isin(
            "members_total", "addresses_verified_total", "addresses_total",
            "pending_tokens_total", "pending_tokens_expired_total", "pending_requests_total"))
        .select(F.col("metric").alias("fact"), "value")
        .unionByName(tables["membership"].select(F.lit("membership_rows").alias("fact"), F.lit(1.0).alias("value")))
        .unionByName(tables["list_request"].select(F.lit("request_rows").alias("fact"), F.lit(1.0).alias("value")))
        .unionByName(tables["pended"].where(F.col("expiration_date").isNotNull())
                     .select(F.lit("tokens_with_expiry").alias("fact"), F.lit(1.0).alias("value")))
    )

    def total(fact: str):
        return F.coalesce(F.sum(F.when(F.col("fact") == fact, F.col("value"))), F.lit(0.0))

    sums = facts.agg(
        total("members_total").alias("members"),
        total("membership_rows").alias("membership_rows"),
        total("addresses_verified_total").alias("verified"),
        total("addresses_total").alias("addresses"),
        total("pending_tokens_total").alias("pending"),
        total("pending_tokens_expired_total").alias("expired"),
        total("tokens_with_expiry").alias("tokens"),
        total("pending_requests_total").alias("requests"),
        total("request_rows").alias("request_rows"),
    )
    checks = [
        _check("members_sum", sums, F.col("members") == F.col("membership_rows")),
        _check("verified_le_total", sums, F.col("verified") <= F.col("addresses")),
        _check("tokens_split", sums, (F.col("pending") + F.col("expired")) == F.col("tokens")),
        _check("requests_le_rows", sums, F.col("requests") <= F.col("request_rows")),
    ]
    keys = snapshot.agg(
        F.count(F.lit(1)).alias("n"), F.count_distinct("metric", "series").alias("n_distinct")
    )
    checks.append(_check("unique_series", keys, F.col("n") == F.col("n_distinct")))
    counted = snapshot.where(F.col("metric") == "filtered_members_total").select(
        unescaped_label(F.regexp_extract("series", r'(?s)^filter="(.*)"$', 1)).alias("filter"), "value"
    )
    excluding = filters.exclusions.select("filter", F.lit(True).alias("excludes")).distinct()
    # Every configured filter needs a count, and none may exceed that of a filter without exclusions.
    by_filter = filters.names_frame(spark).join(excluding, "filter", "left").join(counted, "filter", "left")
    monotone = by_filter.agg(
        F.count_if(F.col("value").isNull()).alias("missing"),
        F.max(F.when(F.col("excludes").isNull(), F.col("value"))).alias("unfiltered"),
        F.max(F.when(F.col("excludes"), F.col("value"))).alias("filtered"),
    )
    within = F.coalesce(F.col("filtered") <= F.col("unfiltered"), F.lit(True))
    checks.append(_check("filter_monotone", monotone, (F.col("missing") == 0) & within))
    out = checks[0]
    for c in checks[1:]:
        out = out.unionByName(c)
    return out
