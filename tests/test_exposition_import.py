"""Imported exposition text: what is read, what is set aside, and that a second import adds nothing."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from listpulse.functions.labels import series_text
from listpulse.plans.exposition import exposition_lines
from listpulse.sinks.history_table import finished_runs, read_history
from listpulse.sources.exposition import import_exposition, label_names, label_values, parsed_lines, text_lines

T1, T2 = dt.datetime(2026, 11, 30), dt.datetime(2026, 12, 1)


def _lines(spark, *rows):
    return spark.createDataFrame(list(rows), "snapshot_ts timestamp_ntz, line string")


@pytest.mark.parametrize("line, expected", [
    ("p_up 1", ("up", "", 1.0)),
    ("p_up -1.5E-3", ("up", "", -0.0015)),
    ("p_up +Inf", ("up", "", float("inf"))),
    ('p_m{a="x, y=\\"1\\"} 2",b_2=""} 3', ("m", 'a="x, y=\\"1\\"} 2",b_2=""', 3.0)),
    ('p_m{a=" é\t"} 0', ("m", 'a=" é\t"', 0.0)),
    ('p_m{a="' + "x" * 50_000 + '"} 1', ("m", 'a="' + "x" * 50_000 + '"', 1.0)),
    ('p_m{a="' + "\\n" * 20_000 + '"} 1', ("m", 'a="' + "\\n" * 20_000 + '"', 1.0)),
    ("up 1", None), ("p_ 1", None), ("p_up", None), ("p_up  1", None), ("p_up 1 ", None), ("p_up one", None),
    ("p_m{} 1", None), ('p_m{a="x",} 1', None), ('p_m{a="cut', None), ('p_m{a="x"b="y"} 1', None), (" # note", None),
    ('p_m{a="x\\"} 1', None), ("p_up 1\r", None),
])
def test_line_forms(spark, line, expected):
    row = parsed_lines(_lines(spark, (T1, line)), "p_").first()
    assert ((row["metric"], row["series"], row["value"]) if row["metric"] is not None else None) == expected


def test_comments_empty_and_missing_lines_carry_nothing(spark):
    assert parsed_lines(_lines(spark, (T1, ""), (T1, "# TYPE p_up gauge"), (T1, None), (None, "p_up 1")), "p_").count() == 0


def test_labels_come_back_unescaped(spark):
    values = ["a\"b\\c,\nd", "\\n", "\\", "", "x\\\"y", " é\0"]
    rows = spark.createDataFrame([(v, "1") for v in values], "header string, b string")
    found = rows.select("header", series_text({"header": "header", "b": "b"}).alias("s")).select(
        "header", label_names("s").alias("names"), label_values("s").alias("values")
    )
    assert all(r["names"] == ["b", "header"] and r["values"] == ["1", r["header"]] for r in found.collect())
    assert rows.select(label_names(F.lit("")).alias("n")).first()["n"] == []


def test_importing_again_adds_nothing(spark, scratch):
    lines = _lines(spark, (T1, "p_up 1"), (T1, "p_up 2"), (T1, "broken"), (T1, "broken"), (T2, 'p_m{a="x"} 4'), (T2, "broken"))
    for _ in range(2):
        import_exposition(lines, f"{scratch}/history", f"{scratch}/quarantine", "p_")
        assert sorted(tuple(r) for r in read_history(spark, f"{scratch}/history").collect()) == [
            (T1, "up", "", 2.0), (T2, "m", 'a="x"', 4.0)]
        assert sorted(tuple(r) for r in spark.read.parquet(f"{scratch}/quarantine").collect()) == [(T1, "broken"), (T2, "broken")]
    assert len(finished_runs(spark, f"{scratch}/history")) == 1


def test_written_text_reads_back(spark, data_root, scratch):
    """What the library writes it also reads: the samples of a stored scrape, through text and back."""
    stored = spark.read.parquet(str(data_root / "sf0.001" / "scrape_history.parquet"))
    samples = stored.where((F.col("snapshot_ts") == stored.agg(F.max("snapshot_ts")).first()[0]) & (F.col("value") % 1 == 0))
    samples = samples.select("metric", "series", "value").distinct()
    text = exposition_lines(samples, "p_").agg(F.array_join(F.collect_list("line"), "\n").alias("text"))
    parsed = parsed_lines(text_lines(text.select(F.lit(T1).cast("timestamp_ntz").alias("snapshot_ts"), "text")), "p_")
    assert sorted(map(tuple, parsed.select("metric", "series", "value").collect())) == sorted(map(tuple, samples.collect()))
