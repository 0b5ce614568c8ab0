"""Bounce anomaly scores agree with a direct trailing mean and deviation per list."""

from __future__ import annotations

import datetime as dt
import statistics

from listpulse.operators.alerts import bounce_anomaly_scores
from listpulse.operators.history import distinct_history


def test_scores_match_trailing_baseline(spark):
    base = dt.datetime(2026, 10, 1)
    values = {"l1": [3, 4, 3, 5, 4, 3, 4, 5, 4, 30, 4, 3], "l2": [0, 0, 1, 0, 0, 2, 0, 0, 0, 0, 9, 0]}
    rows = []
    for i in range(12):
        ts = base + dt.timedelta(hours=6 * i)
        rows.append((ts, "exporter_up", "", 1.0, ts))
        for lid, vs in values.items():
            if vs[i]:
                rows.append((ts, "bouncing_members_total", f'list_id="{lid}"', float(vs[i]), ts))
    h = distinct_history(spark.createDataFrame(
        rows, "snapshot_ts timestamp_ntz, metric string, series string, value double, ingested_at timestamp_ntz"))
    got = {(r["list_id"], r["snapshot_ts"]): r for r in bounce_anomaly_scores(h, baseline=6, min_points=4).collect()}
    assert len(got) == 24
    for lid, vs in values.items():
        for i, v in enumerate(vs):
            r = got[(lid, base + dt.timedelta(hours=6 * i))]
            prev = [float(x) for x in vs[max(0, i - 6):i]]
            assert r["value"] == v and r["n_baseline"] == len(prev)
            if len(prev) < 4:
                assert r["z_score"] is None and r["baseline_mean"] is None
                continue
            mean, std = statistics.fmean(prev), statistics.stdev(prev)
            assert abs(r["baseline_mean"] - mean) < 1e-9
            if std == 0:
                assert r["z_score"] is None
            else:
                assert abs(r["z_score"] - (v - mean) / std) < 1e-9
    spike = got[("l1", base + dt.timedelta(hours=6 * 9))]
    assert spike["z_score"] > 10
