"""Randomised checks against brute-force Python versions of the same rules."""

from __future__ import annotations

import datetime as dt
import re

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from listpulse.operators import alerts, counts, subscribers
from listpulse.operators.filters import FilterSet
from listpulse.operators.history import distinct_history
from rows import table

LISTS = ["news", "dev", "allow", None]
EMAILS = ["a@x.org", "A@x.org", "b@y.net", "c@localhost", "d@e\n.f", None]
SETTINGS = settings(max_examples=12, deadline=None, suppress_health_check=list(HealthCheck))

memberships = st.lists(
    st.tuples(st.sampled_from(LISTS), st.sampled_from([1, 1, 2, 9, None]), st.integers(1, 8) | st.none()),
    max_size=25)
addresses = st.lists(st.tuples(st.sampled_from(EMAILS), st.booleans()), min_size=8, max_size=8)
filter_sets = st.dictionaries(
    st.sampled_from(["f1", "f2", "f3", "f4"]),
    st.lists(st.sampled_from(["news", "dev", "allow", "ghost"]), max_size=3), max_size=4)


def _brute_filtered(members, addrs, filters):
    verified = {i + 1: e for i, (e, v) in enumerate(addrs)
                if v and e is not None and re.search(r"@.+\.", e, re.S)}
    out = {}
    for name, excluded in filters.items():
        kept = set()
        for lid, role, aid in members:
            if role != 1 or aid is None or aid not in verified:
                continue
            if excluded and (lid is None or lid in excluded):
                continue
            kept.add(verified[aid])
        out[name] = len(kept)
    return out


@SETTINGS
@given(memberships, addresses, filter_sets)
def test_filtered_count_matches_brute_force(spark, members, addrs, filters):
    membership = table(spark, "membership", [
        {"id": i, "list_id": lid, "role": role, "address_id": aid} for i, (lid, role, aid) in enumerate(members)])
    address = table(spark, "address", [
        {"id": i + 1, "email": e, "verified_on": dt.datetime(2026, 1, 1) if v else None} for i, (e, v) in enumerate(addrs)])
    fs = FilterSet.of(spark, filters)
    got = {r["filter"]: r["value"] for r in subscribers.filtered_member_counts(spark, membership, address, fs).collect()}
    assert got == _brute_filtered(members, addrs, filters)
    # Excluding more never counts more.
    for name, excluded in filters.items():
        if excluded:
            assert got[name] <= _brute_filtered(members, addrs, {"x": []})["x"]


@SETTINGS
@given(memberships, st.integers(1, 6))
def test_members_total_sums_to_rows_for_any_partitioning(spark, members, parts):
    membership = table(spark, "membership", [
        {"id": i, "list_id": lid, "role": role} for i, (lid, role, _) in enumerate(members)]).repartition(parts)
    rows = counts.members_total(membership).collect()
    assert sum(r["value"] for r in rows) == len(members)
    assert len({(r["list_id"], r["role"]) for r in rows}) == len(rows)


series_values = st.lists(st.lists(st.integers(0, 6), min_size=3, max_size=3), min_size=1, max_size=12)


def _history_rows(values_per_instant, down):
    base = dt.datetime(2026, 11, 1)
    rows = []
    for i, values in enumerate(values_per_instant):
        ts = base + dt.timedelta(hours=6 * i)
        rows.append((ts, "exporter_up", "", 0.0 if i in down else 1.0, ts))
        for k, v in enumerate(values):
            if v:  # grouped families omit zero-valued series
                rows.append((ts, "workflow_states_total", f'step="s{k}"', float(v), ts))
                rows.append((ts, "bouncing_members_total", f'list_id="l{k}"', float(v), ts))
    return rows


@SETTINGS
@given(series_values, st.sets(st.integers(0, 11), max_size=3))
def test_growth_and_spike_match_brute_force(spark, values, down):
    rows = _history_rows(values, down)
    h = distinct_history(spark.createDataFrame(
        rows, "snapshot_ts timestamp_ntz, metric string, series string, value double, ingested_at timestamp_ntz"))
    healthy = [i for i in range(len(values)) if i not in down]
    base = dt.datetime(2026, 11, 1)
    exp_growth, exp_spike = set(), set()
    present = {k for vs in values for k, v in enumerate(vs) if v}
    for k in present:
        grid = [(i, float(values[i][k])) for i in healthy]
        for j in range(2, len(grid)):
            if grid[j][1] > grid[j - 1][1] > grid[j - 2][1]:
                exp_growth.add((base + dt.timedelta(hours=6 * grid[j][0]), f'step="s{k}"'))
        for j in range(5, len(grid)):
            mean = sum(v for _, v in grid[j - 5:j]) / 5
            if grid[j][1] > 2 * mean:
                exp_spike.add((base + dt.timedelta(hours=6 * grid[j][0]), f'list_id="l{k}"'))
    got_growth = {(r["snapshot_ts"], r["series"]) for r in alerts.workflow_states_growth(h).collect()}
    got_spike = {(r["snapshot_ts"], r["series"]) for r in alerts.bounce_spike(h).collect()}
    assert got_growth == exp_growth
    assert got_spike == exp_spike
