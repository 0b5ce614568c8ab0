"""Each law of a snapshot is reported as broken by a snapshot that breaks it."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from listpulse.operators.filters import FilterSet
from listpulse.plans.invariants import snapshot_invariants
from listpulse.plans.snapshot import build_snapshot
from rows import tables

AS_OF = dt.datetime(2026, 12, 1)
EVERYONE, SOME = 'say "all"', "some"


@pytest.fixture(scope="module")
def scraped(spark):
    server = tables(
        spark,
        mailinglist=[{"id": 1, "list_id": "news", "mail_host": "a.org"}],
        membership=[{"id": 1, "list_id": "news", "role": 1, "address_id": 1}],
        address=[{"id": 1, "email": "a@x.de", "verified_on": AS_OF}],
        list_request=[{"id": 1, "mailing_list_id": 1, "request_type": 1}],
        pended=[{"id": 1, "expiration_date": AS_OF}],
    )
    filters = FilterSet.of(spark, {EVERYONE: [], SOME: ["news"]})
    return build_snapshot(spark, server, AS_OF, filters).cache(), server, filters


def broken(snapshot, server, filters):
    return {r["check_name"] for r in snapshot_invariants(snapshot, server, filters).collect() if not r["passed"]}


def raised(snapshot, metric, series=""):
    hit = (F.col("metric") == metric) & F.col("series").contains(series)
    return snapshot.withColumn("value", F.when(hit, F.col("value") + 5).otherwise(F.col("value")))


def test_a_correct_snapshot_breaks_nothing(scraped):
    assert broken(*scraped) == set()


@pytest.mark.parametrize(
    ("check", "change"),
    [
        ("members_sum", lambda s: raised(s, "members_total")),
        ("verified_le_total", lambda s: raised(s, "addresses_verified_total")),
        ("tokens_split", lambda s: raised(s, "pending_tokens_total")),
        ("requests_le_rows", lambda s: raised(s, "pending_requests_total")),
        ("filter_monotone", lambda s: raised(s, "filtered_members_total", SOME)),
        ("filter_monotone", lambda s: s.where(~F.col("series").contains(SOME))),
        ("unique_series", lambda s: s.unionByName(s.where("metric = 'users_total'"))),
    ],
)
def test_each_law_can_fail(scraped, check, change):
    snapshot, server, filters = scraped
    assert broken(change(snapshot), server, filters) == {check}
