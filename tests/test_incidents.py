"""Incidents against a plain walk over each alert's evaluated instants."""

from __future__ import annotations

import datetime as dt
import random

from listpulse.operators import incidents

SCHEMA = "snapshot_ts timestamp_ntz, metric string, series string, value double"


def _at(i: int) -> dt.datetime:
    return dt.datetime(2026, 11, 1) + dt.timedelta(hours=6 * i)


def _walk(name: str, firing: dict, evaluated: list) -> set[tuple]:
    """Incidents of one alert from its firing values by ``(metric, series)`` and instant."""
    found = set()
    for key, values in firing.items():
        run: list = []
        for t in [*evaluated, None]:
            if t in values:
                run.append(t)
            elif run:
                found.add((name, *key, run[0], run[-1], len(run), max(values[x] for x in run), run[-1] == evaluated[-1]))
                run = []
    return found


def test_incidents_match_a_walk(spark):
    draw = random.Random(2)
    rows = []
    for i in range(80):
        if draw.random() < 0.1:
            continue
        up = draw.random() > 0.2
        rows.append((_at(i), "exporter_up", "", float(up)))
        if draw.random() < 0.7:
            rows.append((_at(i), "lists_emergency_total", "", float(draw.choice((0, 0, 1, 2)))))
        for series in 'list_id="a"', 'list_id="b"':
            rows.append((_at(i), "bouncing_members_total", series, float(draw.choice((1, 2, 9, 9)))))
            rows.append((_at(i), "pending_requests_total", f'{series},type="held_message"', float(i % 7)))
    # Repeated rows change nothing.
    h = spark.createDataFrame([*rows, *rows[::3]], SCHEMA)
    expected = set()
    for name, alert in incidents.ALERTS.items():
        firing: dict = {}
        for t, metric, series, value in alert(h).collect():
            firing.setdefault((metric, series), {})[t] = value
        metric = incidents.EVERY_SCRAPE_OF.get(name)
        evaluated = {t for t, m, _, v in rows if (m == metric if metric else (m, v) == ("exporter_up", 1.0))}
        expected |= _walk(name, firing, sorted(evaluated))
    found = [tuple(r) for r in incidents.alert_incidents(h).collect()]
    assert len(found) == len(expected) > 30 and set(found) == expected


def test_a_failed_scrape_splits_only_alerts_that_look_at_it(spark):
    up = [1, 1, 0, 1, 1]
    rows = [(_at(i), "exporter_up", "", float(u)) for i, u in enumerate(up)]
    rows += [(_at(i), "pending_tokens_expired_total", "", 1.0 + i) for i, u in enumerate(up) if u]
    found = {r["alert"]: r for r in incidents.alert_incidents(spark.createDataFrame(rows, SCHEMA)).collect()}
    growth = found["alert_expired_tokens_growth"]
    assert (growth["start_ts"], growth["end_ts"], growth["n_firing"], growth["ongoing"]) == (_at(3), _at(4), 2, True)
    assert found["alert_exporter_down"]["ongoing"] is False
    assert incidents.alert_incidents(spark.createDataFrame([], SCHEMA)).count() == 0
