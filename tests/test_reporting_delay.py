"""Reporting delays over hours with many, failed and no scrapes, against a plain search."""

from __future__ import annotations

import datetime as dt
import random

from rows import table

from listpulse.operators.bounces import bounce_reporting_delay

START = dt.datetime(2026, 11, 1)


def test_delays_match_a_plain_search(spark):
    draw = random.Random(8)
    moments = lambda n: [START + dt.timedelta(minutes=10 * draw.randrange(600), microseconds=draw.choice((0, 0, 1))) for _ in range(n)]
    scrapes = {t: draw.random() < 0.5 for t in moments(90)}
    events = [{"id": i, "list_id": None if i % 7 == 0 else "a", "event_time": t} for i, t in enumerate(moments(300))]
    events += [{"id": 900, "event_time": START - dt.timedelta(days=400)}, {"id": 901, "event_time": START + dt.timedelta(days=40)}, events[0]]
    history = [{"snapshot_ts": t, "metric": "exporter_up", "series": "", "value": float(up)} for t, up in scrapes.items()]
    history += [*history[:9], {"snapshot_ts": START, "metric": "domains_total", "series": "", "value": 1.0}]
    found = bounce_reporting_delay(table(spark, "bounceevent", events), table(spark, "scrape_history", history)).collect()
    assert len(found) == 302
    for row in found:
        at = row["event_time"]
        seen = min((t for t, up in scrapes.items() if up and t >= at), default=None)
        missed = sum(not up and t >= at and (seen is None or t < seen) for t, up in scrapes.items())
        delay = None if seen is None else (seen - at).total_seconds()
        assert (row["seen_ts"], row["delay_seconds"], row["missed_scrapes"]) == (seen, delay, missed)


def test_no_scrapes_at_all(spark):
    row = bounce_reporting_delay(table(spark, "bounceevent", [{"id": 1, "event_time": START}]), table(spark, "scrape_history", [])).first()
    assert tuple(row) == (1, None, START, None, None, 0)
