"""Reports on one small server, with results worked out by hand."""

from __future__ import annotations

import datetime as dt

import pytest

from listpulse.operators import counts, lists, quality, tokens
from rows import table

HELD, SUBSCRIPTION = 1, 2
MEMBER, OWNER, MODERATOR = 1, 2, 3


@pytest.fixture(scope="module")
def server(spark):
    rows = {
        "mailinglist": [
            {"id": 1, "list_id": "news", "mail_host": "a.org"},
            {"id": 2, "list_id": "dev", "mail_host": "a.org"},
            {"id": 3, "list_id": "idle", "mail_host": "b.org"},
        ],
        "list_request": [
            {"id": 1, "mailing_list_id": 1, "request_type": HELD},
            {"id": 2, "mailing_list_id": 1, "request_type": HELD},
            {"id": 3, "mailing_list_id": 1, "request_type": SUBSCRIPTION},
            {"id": 4, "mailing_list_id": 2, "request_type": 7},
            {"id": 5, "mailing_list_id": 9, "request_type": HELD},  # no such list
            {"id": 6, "mailing_list_id": None, "request_type": HELD},
            {"id": 7, "mailing_list_id": 2, "request_type": None},
        ],
        "membership": [
            {"id": 1, "list_id": "news", "role": MEMBER, "address_id": 1, "bounce_score": 3},
            {"id": 2, "list_id": "news", "role": MEMBER, "address_id": 2, "bounce_score": 0},
            {"id": 3, "list_id": "news", "role": OWNER, "address_id": 1},
            {"id": 4, "list_id": "news", "role": MODERATOR, "address_id": 1},
            {"id": 5, "list_id": "dev", "role": MEMBER, "address_id": 8, "bounce_score": None},
            {"id": 6, "list_id": "dev", "role": MODERATOR, "address_id": 2},
            {"id": 7, "list_id": None, "role": MEMBER, "address_id": None},
        ],
        "address": [{"id": 1, "email": "Ann@x.de"}, {"id": 2, "email": "ann@x.de"}, {"id": 3, "email": "ann@x.de"}],
    }
    return {name: table(spark, name, own) for name, own in rows.items()}


def found(df, *columns):
    return {tuple(row[c] for c in columns) for row in df.collect()}


def test_requests_count_for_existing_lists_only(server):
    got = counts.pending_requests_total(server["list_request"], server["mailinglist"])
    assert found(got, "list_id", "type", "value") == {
        ("news", "held_message", 2), ("news", "subscription", 1), ("dev", "7", 1), ("dev", "None", 1),
    }
    assert found(quality.orphan_requests(server["list_request"], server["mailinglist"]), "id") == {(5,), (6,)}


def test_hosts(server):
    got = lists.domain_rollup(server["mailinglist"], server["membership"], server["list_request"])
    assert {tuple(row) for row in got.collect()} == {("a.org", 2, 3, 1, 2), ("b.org", 1, 0, 0, 0)}


def test_owners_and_moderators(server):
    got = lists.lists_without_owner(server["mailinglist"], server["membership"])
    assert found(got, "list_id", "moderators") == {("dev", 1), ("idle", 0)}
    load = lists.moderation_load_per_list(server["mailinglist"], server["list_request"], server["membership"])
    # One person owns and moderates the list.
    assert ("news", 2, 1) in {(row["list_id"], row["held"], row["moderators"]) for row in load.collect()}


def test_largest_lists(server):
    top = lists.top_lists_by_members(server["membership"], k=1).first()
    assert (top["rank"], top["list_id"], top["members"]) == (1, "news", 2)
    assert found(lists.top_bouncing_lists(server["membership"]), "list_id", "bouncing") == {("news", 1)}


def test_address_quality(server):
    assert found(quality.orphan_memberships(server["membership"], server["address"]), "id") == {(5,)}
    assert found(quality.duplicate_emails(server["address"]), "email", "n_rows") == {("ann@x.de", 2)}
    assert found(quality.email_case_collisions(server["address"]), "n_spellings", "n_rows") == {(2, 3)}


def test_tokens_at_each_midnight(spark):
    at = dt.datetime(2026, 5, 2)
    pended = table(spark, "pended", [
        {"id": i, "expiration_date": t} for i, t in enumerate([at, at + dt.timedelta(microseconds=1), at - dt.timedelta(days=40), None])
    ])
    got = tokens.pending_tokens_backfill(spark, pended, dt.date(2026, 5, 1), dt.date(2026, 5, 3))
    assert sorted(tuple(row)[1:] for row in got.collect()) == [(0, 3), (1, 2), (2, 1)]
