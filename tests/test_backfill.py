"""Backfilled counts: instants on the edge, missing times, and instants that are already stored."""

from __future__ import annotations

import datetime as dt

import pytest
from rows import tables

from listpulse.operators.backfill import backfilled_history, month_starts
from listpulse.sinks.history_table import add_new_instants, append_snapshot, read_history

T = [dt.datetime(2020, m, 1) for m in (1, 2, 3)]
SECOND = dt.timedelta(seconds=1)


def _server(spark):
    return tables(
        spark,
        mailinglist=[{"id": i, "mail_host": host, "created_at": t} for i, (host, t) in enumerate(
            [("a", T[0]), ("a", T[1] + SECOND), ("b", T[2]), ("b", None), (None, T[0] - SECOND), ("c", T[2] + SECOND)])],
        address=[{"id": 1, "registered_on": T[1], "verified_on": T[2]}, {"id": 2, "registered_on": T[1] + SECOND}],
    )


def test_rows_count_from_the_first_instant_after_them(spark):
    found = {(r["snapshot_ts"], r["metric"], r["series"]): r["value"] for r in backfilled_history(_server(spark), T[::-1]).collect()}
    host = {h: ("lists_total", f'domain="{h}"') for h in ("a", "b", "c", "None")}
    expected = {(t, *host["None"]): 1 for t in T} | {(T[0], *host["a"]): 1, (T[1], *host["a"]): 1, (T[2], *host["a"]): 2, (T[2], *host["b"]): 1}
    for metric, values in {"users_total": (0, 0, 0), "addresses_total": (0, 1, 2), "addresses_verified_total": (0, 0, 1)}.items():
        expected |= {(t, metric, ""): value for t, value in zip(T, values)}
    assert found == expected


def test_stored_instants_stay_unchanged(spark, scratch):
    stored = spark.createDataFrame([(T[1], "users_total", "", 7.0)], "snapshot_ts timestamp_ntz, metric string, series string, value double")
    append_snapshot(stored, scratch)
    for _ in range(2):
        add_new_instants(backfilled_history(_server(spark), T), scratch)
        rows = read_history(spark, scratch).collect()
        assert [tuple(r) for r in rows if r["snapshot_ts"] == T[1]] == [(T[1], "users_total", "", 7.0)]
        assert {r["snapshot_ts"] for r in rows} == set(T) and len(rows) == 1 + 5 + 7 - 1


def test_month_starts():
    assert month_starts(dt.date(2019, 12, 5), dt.date(2020, 2, 1)) == [dt.datetime(2019, 12, 1), T[0], T[1]]
    assert len(month_starts(dt.date(2012, 1, 1), dt.date(2026, 9, 1))) == 177
    with pytest.raises(ValueError):
        backfilled_history({}, [])
