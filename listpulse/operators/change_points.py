"""Lasting levels of measured series, by exact splitting.

A series is cut into levels. Each costs what its values deviate from their
median, plus the spread of the whole series, so a new level must last to pay.
A table of best cuts from each instant to the end gives the cheapest cut.
Series are independent; each has one value for each healthy scrape.
"""

from __future__ import annotations

from collections.abc import Sequence
from fractions import Fraction
from heapq import heappush, heappushpop
from math import lcm

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from listpulse.operators.history import metric_grid

LEVELS = ("metric string, series string, start_ts timestamp_ntz, end_ts timestamp_ntz, n_instants bigint, "
          "level double, change double")  # fmt: skip


def whole_numbers(values: Sequence[float]) -> list[int]:
    """The values on a common scale on which all are whole, so that equal costs compare equal."""
    exact = [Fraction(v) for v in values]
    scale = lcm(*[v.denominator for v in exact])
    return [int(v * scale) for v in exact]


def level_starts(values: Sequence[int]) -> list[int]:
    """Where the levels of the cheapest cut begin.

    Of equally cheap cuts, the one with the fewest levels counts, then the one
    whose second level starts earliest, then the third.
    """
    n, penalty = len(values), max(values) - min(values)
    # Cost of the rest from each place on, its number of levels, and where the next one starts.
    best: list[tuple[int, int, int]] = [(0, 0, n)] * (n + 1)
    for start in range(n - 1, -1, -1):
        # The smaller half (negated, as its largest value is needed) and the larger half of the level's values.
        lower: list[int] = []
        upper: list[int] = []
        spread, found = 0, None
        for end in range(start, n):
            value = values[end]
            # A new value adds its distance to the median, or to the nearer of two middle values.
            if len(lower) > len(upper):
                spread += abs(value + lower[0])
                heappush(upper, -heappushpop(lower, -value))
            else:
                spread += max(-lower[0] - value, value - upper[0], 0) if lower else 0
                heappush(lower, -heappushpop(upper, value))
            if found is not None and spread + penalty > found[0]:
                break
            rest = best[end + 1]
            option = (spread + penalty + rest[0], 1 + rest[1], end + 1)
            if found is None or option < found:
                found = option
        best[start] = found
    starts, at = [], 0
    while at < n:
        starts.append(at)
        at = best[at][2]
    return starts


def _levels(key: tuple, rows: pd.DataFrame) -> pd.DataFrame:
    rows = rows.sort_values("snapshot_ts", ignore_index=True)
    starts = level_starts(whole_numbers(rows["value"].tolist()))
    found, before = [], None
    for start, end in zip(starts, [*starts[1:], len(rows)]):
        level = sorted(rows["value"][start:end])[(end - start - 1) // 2]
        change = None if before is None else level - before
        found.append((*key, rows["snapshot_ts"][start], rows["snapshot_ts"][end - 1], end - start, level, change))
        before = level
    return pd.DataFrame(found, columns=[column.split()[0] for column in LEVELS.split(", ")])


def series_levels(h: DataFrame) -> DataFrame:
    """``(metric, series, start_ts, end_ts, n_instants, level, change)`` of every series of the history."""
    grid = metric_grid(h).select("metric", "series", "snapshot_ts", F.col("value").cast("double").alias("value"))
    return grid.groupBy("metric", "series").applyInPandas(_levels, LEVELS)
