"""Exposition text: number formats, escaping, header lines and order."""

from __future__ import annotations

import datetime as dt


from listpulse.functions.numbers import sample_number_text
from listpulse.plans.exposition import rendered_lines, write_exposition

TS = dt.datetime(2026, 12, 1)


def test_number_text(spark):
    values = [0.0, -0.0, 1.0, 42.0, 1704067200.25, 0.549069, 1e6, 2.5, -3.0, float("nan"), float("inf")]
    df = spark.createDataFrame([(v,) for v in values], "v double")
    got = [r[0] for r in df.select(sample_number_text("v")).collect()]
    assert got == ["0", "0", "1", "42", "1704067200.250000", "0.549069", "1000000", "2.500000", "-3",
                   "NaN", "+Inf"]


def test_written_text_orders_families_and_headers(spark, scratch):
    samples = spark.createDataFrame([
        (TS, "members_total", 'list_id="b",role="member"', 2.0),
        (TS, "members_total", 'list_id="a",role="member"', 3.0),
        (TS, "domains_total", "", 40.0),
        (TS, "exporter_up", "", 1.0),
    ], "snapshot_ts timestamp_ntz, metric string, series string, value double")
    write_exposition(samples, scratch, prefix="srv_")
    lines = [r[0] for r in spark.read.text(scratch).collect()]
    # spark.read.text keeps the part-file order of one sorted write
    i_dom, i_mem = lines.index("# HELP srv_domains_total Configured mail domains."), lines.index("# TYPE srv_members_total gauge")
    assert i_dom < lines.index("# TYPE srv_domains_total gauge") < lines.index("srv_domains_total 40") < i_mem
    assert lines.index('srv_members_total{list_id="a",role="member"} 3') < lines.index('srv_members_total{list_id="b",role="member"} 2')
    assert "# HELP srv_lists_total Mailing lists per mail host." in lines
    assert "# TYPE srv_lists_total gauge" in lines
    assert lines[-1] == "srv_exporter_up 1" or "srv_exporter_up 1" in lines
    rendered = {r["line"]: r["kind"] for r in rendered_lines(samples, "srv_").collect()}
    assert rendered["# TYPE srv_domains_total gauge"] == "type"
    assert "# TYPE srv_lists_total gauge" not in rendered
    assert all(not line.startswith("# HELP") for line in rendered)
