"""Edge cases of the measurements on hand-built rows."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from listpulse.operators import counts, subscribers, timestamps
from listpulse.operators.filters import FilterSet
from listpulse.plans.snapshot import build_snapshot
from rows import table, tables

AS_OF = dt.datetime(2024, 1, 16)


def collect(df, *cols):
    return sorted(tuple(r[c] for c in cols) for r in df.collect())


def test_empty_tables_give_scalar_zeros_only(spark):
    snap = build_snapshot(spark, tables(spark), AS_OF)
    rows = {(r["metric"], r["series"]): r["value"] for r in snap.collect()}
    scalars = {"domains_total", "users_total", "lists_emergency_total", "addresses_total",
               "addresses_verified_total", "pending_tokens_total", "pending_tokens_expired_total"}
    assert {m for m, _ in rows} == scalars | {"exporter_up"}
    assert all(v == 0 for (m, _), v in rows.items() if m != "exporter_up")
    assert all(s == "" for _, s in rows)


def test_null_step_is_labelled_none(spark):
    df = counts.workflow_states_total(table(spark, "workflowstate", [{"token": "t1", "step": None}]))
    assert collect(df, "step", "value") == [("None", 1)]


def test_unknown_and_null_roles_keep_their_own_rows(spark):
    df = counts.members_total(table(spark, "membership", [
        {"id": 1, "list_id": "news", "role": 1}, {"id": 2, "list_id": "news", "role": 9},
        {"id": 3, "list_id": "news", "role": None}, {"id": 4, "list_id": None, "role": 2},
    ]))
    assert collect(df, "list_id", "role", "value") == [
        ("None", "owner", 1), ("news", "9", 1), ("news", "None", 1), ("news", "member", 1)]


def test_null_processed_merges_with_false(spark):
    df = counts.bounce_events_total(table(spark, "bounceevent", [
        {"id": 1, "list_id": "news", "processed": True},
        {"id": 2, "list_id": "news", "processed": False},
        {"id": 3, "list_id": "news", "processed": None},
    ]))
    assert collect(df, "list_id", "processed", "value") == [("news", "false", 2), ("news", "true", 1)]


def test_token_expiry_boundary(spark):
    us = dt.timedelta(microseconds=1)
    pended = table(spark, "pended", [
        {"id": 1, "expiration_date": AS_OF - us}, {"id": 2, "expiration_date": AS_OF},
        {"id": 3, "expiration_date": AS_OF + us}, {"id": 4, "expiration_date": None},
    ])
    assert counts.pending_tokens_total(pended, AS_OF).first()["value"] == 1
    assert counts.pending_tokens_expired_total(pended, AS_OF).first()["value"] == 2


def test_epoch_seconds_keep_fraction_in_any_session_zone(spark):
    lists = table(spark, "mailinglist", [
        {"id": 1, "list_id": "a", "last_post_at": dt.datetime(2024, 1, 1, 0, 0, 0, 250000)},
        {"id": 2, "list_id": "b", "last_post_at": None},
    ])
    before = spark.conf.get("spark.sql.session.timeZone")
    try:
        for zone in ("UTC", "America/New_York", "Asia/Kolkata"):
            spark.conf.set("spark.sql.session.timeZone", zone)
            got = collect(timestamps.list_last_post_timestamp(lists), "list_id", "value")
            assert got == [("a", 1704067200.25), ("b", 0.0)]
    finally:
        spark.conf.set("spark.sql.session.timeZone", before)


def test_bouncing_needs_role_one_and_positive_score(spark):
    df = counts.bouncing_members_total(table(spark, "membership", [
        {"id": 1, "list_id": "news", "role": 1, "bounce_score": 1},
        {"id": 2, "list_id": "news", "role": 1, "bounce_score": 0},
        {"id": 3, "list_id": "news", "role": 1, "bounce_score": None},
        {"id": 4, "list_id": "news", "role": 2, "bounce_score": 5},
    ]))
    assert collect(df, "list_id", "value") == [("news", 1)]


def test_ban_scope_treats_empty_string_as_list(spark):
    df = counts.bans_total(table(spark, "ban", [
        {"id": 1, "email": "x", "list_id": None}, {"id": 2, "email": "y", "list_id": ""},
        {"id": 3, "email": "z", "list_id": "news"},
    ]))
    assert collect(df, "scope", "value") == [("list", 2), ("site", 1)]


def test_label_escaping_in_series(spark):
    hm = table(spark, "headermatch", [{"id": 1, "mailing_list_id": 1, "pattern": "p", "position": 0,
                                       "header": 'a"b\\c\nd'}])
    snap = build_snapshot(spark, tables(spark, headermatch=[hm.first().asDict()]), AS_OF)
    series = snap.where(F.col("metric") == "header_matches_total").first()["series"]
    assert series == 'header="a\\"b\\\\c\\nd"'


# Subscriber cases: a membership (list, role) per address.
SUBSCRIBERS = [
    (1, "a@x.org", True, [("news", 1), ("dev", 1)]),
    (2, "b@x.org", True, [("allow", 1)]),
    (3, "c@x.org", True, [("allow", 1), ("news", 1)]),
    (4, "d@x.org", False, [("news", 1)]),
    (5, "e@localhost", True, [("news", 1)]),
    (6, "a@x.org", True, [("news", 1)]),
    (7, "A@x.org", True, [("news", 1)]),
    (8, "f@x.org", True, [("news", 2)]),
    (9, "g@x.org", True, [(None, 1)]),
]


def _subscriber_tables(spark):
    address = [{"id": i, "email": e, "verified_on": dt.datetime(2023, 1, 1) if v else None}
               for i, e, v, _ in SUBSCRIBERS]
    members, mid = [], 0
    for i, _, _, ms in SUBSCRIBERS:
        for lid, role in ms:
            mid += 1
            members.append({"id": mid, "list_id": lid, "role": role, "address_id": i})
    members.append({"id": 99, "list_id": "news", "role": 1, "address_id": None})
    return table(spark, "membership", members), table(spark, "address", address)


def test_filtered_members_worked_cases(spark):
    membership, address = _subscriber_tables(spark)
    filters = FilterSet.of(spark, {
        "none": [], "absent": ["absent"], "allow": ["allow"], "all": ["allow", "news", "dev"]})
    got = dict(collect(subscribers.filtered_member_counts(spark, membership, address, filters), "filter", "value"))
    assert got == {"none": 5, "absent": 4, "allow": 3, "all": 0}


def test_approx_filtered_members_exact_on_small_sets(spark):
    membership, address = _subscriber_tables(spark)
    filters = FilterSet.of(spark, {
        "none": [], "absent": ["absent"], "allow": ["allow"], "all": ["allow", "news", "dev"]})
    got = dict(collect(subscribers.approx_filtered_member_counts(spark, membership, address, filters),
                       "filter", "value"))
    assert got == {"none": 5.0, "absent": 4.0, "allow": 3.0, "all": 0.0}


def test_list_exclusion_impact_matches_filter_drop(spark):
    membership, address = _subscriber_tables(spark)
    impact = {r["list_id"]: (r["n_subscribers"], r["n_exclusive"])
              for r in subscribers.list_exclusion_impact(membership, address).collect()}
    # news: a, c, A; exclusive: A only (a is also on dev, c on allow).
    assert impact == {"news": (3, 1), "dev": (1, 0), "allow": (2, 1)}
    filters = FilterSet.of(spark, {"none": [], "no_news": ["news"], "absent": ["absent"]})
    got = dict(collect(subscribers.filtered_member_counts(spark, membership, address, filters), "filter", "value"))
    assert got["absent"] - got["no_news"] == impact["news"][1]


def test_no_filters_no_family(spark):
    snap = build_snapshot(spark, tables(spark), AS_OF, {})
    assert snap.where(F.col("metric") == "filtered_members_total").count() == 0
