"""Levels of a series against a search over all cuts."""

from __future__ import annotations

import datetime as dt
import random
from itertools import combinations

from listpulse.operators.change_points import level_starts, series_levels, whole_numbers


def _every_cut(values: list[int]) -> list[int]:
    penalty, best = max(values) - min(values), None
    for n in range(len(values)):
        for cuts in combinations(range(1, len(values)), n):
            cost = 0
            for a, b in zip((0, *cuts), (*cuts, len(values))):
                level = sorted(values[a:b])[(b - a - 1) // 2]
                cost += penalty + sum(abs(v - level) for v in values[a:b])
            best = min(best or (cost, n, cuts), (cost, n, cuts))
    return [0, *best[2]]


def test_cheapest_cut():
    draw = random.Random(3)
    for _ in range(300):
        values = draw.choices((0, 1, 2, 5, 9), k=draw.randint(1, 10))
        assert level_starts(values) == _every_cut(values), values
    steady = [3] * 40 + [90] * 40 + [4] * 40
    assert level_starts(steady) == [0, 40, 80]


def test_whole_numbers_are_exact():
    assert whole_numbers([0.5, 2.0, -0.25]) == [2, 8, -1]
    first, second = whole_numbers([1_700_000_000.1, 1_700_000_000.2])
    assert isinstance(first, int) and first < second


def test_levels_of_stored_series(spark):
    at = [dt.datetime(2026, 11, 1) + dt.timedelta(hours=6 * i) for i in range(12)]
    rows = [(t, "exporter_up", "", 1.0) for t in at] + [(t, "m", "a", 8.5) for t in at[6:]] + [(at[0], "n", "", 0.0)]
    h = spark.createDataFrame([*rows, *rows[:5]], "snapshot_ts timestamp_ntz, metric string, series string, value double")
    found = sorted(tuple(r) for r in series_levels(h).collect())
    assert found == [("m", "a", at[0], at[5], 6, 0.0, None), ("m", "a", at[6], at[11], 6, 8.5, 8.5), ("n", "", at[0], at[11], 12, 0.0, None)]
