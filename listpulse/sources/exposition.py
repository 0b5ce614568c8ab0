"""Load exposition text of earlier scrapes into the snapshot history.

A readable line is a sample: the metric, its labels in braces if it has any, a
space and a number. Comments and empty lines carry nothing. Everything else is
set aside with its instant, so that no line gets lost unseen.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from listpulse.functions.labels import unescaped_label
from listpulse.operators.history import SAMPLE_KEY
from listpulse.session import work_path
from listpulse.sinks.history_table import add_new_instants
from listpulse.sources.tables import read_if_exists

METRIC = r"[a-zA-Z_:][a-zA-Z0-9_:]*+"
# Quotes and backslashes inside a value are escaped; possessive, so long values need no backtracking.
LABEL_VALUE = r'"([^"\\]*+(?:\\[^\n][^"\\]*+)*+)"'
LABEL = rf"([a-zA-Z_][a-zA-Z0-9_]*+)={LABEL_VALUE}"
NUMBER = r"[+-]?(?:[0-9]++(?:\.[0-9]*+)?|\.[0-9]++)(?:[eE][+-]?[0-9]++)?|[+-]?Inf(?:inity)?|NaN"
_GROUPLESS_LABEL = LABEL.replace("([a", "(?:[a").replace('"([', '"(?:[')
SAMPLE = rf"\A({METRIC})(?:\{{({_GROUPLESS_LABEL}(?:,{_GROUPLESS_LABEL})*+)\}})? ({NUMBER})\z"


def text_lines(texts: DataFrame) -> DataFrame:
    """``(snapshot_ts, line)`` from whole texts ``(snapshot_ts, text)``; only a newline ends a line."""
    return texts.select("snapshot_ts", F.explode(F.split("text", "\n")).alias("line"))


def label_names(series: Column | str) -> Column:
    """The label names of a series text, in its order; empty for an unlabelled series."""
    return F.regexp_extract_all(series, F.lit(LABEL), F.lit(1))


def label_values(series: Column | str) -> Column:
    """The label values of a series text as they were before escaping."""
    return F.transform(F.regexp_extract_all(series, F.lit(LABEL), F.lit(2)), unescaped_label)


def parsed_lines(lines: DataFrame, prefix: str = "") -> DataFrame:
    """``(snapshot_ts, line, metric, series, value)`` of every line that is no comment and not empty.

    ``metric`` comes without ``prefix``; it is null for unreadable lines, and so
    for samples whose metric lacks the prefix. Rows without instant or line are dropped.
    """
    sample = [F.regexp_extract("line", SAMPLE, group) for group in (1, 2, 3)]
    lines = lines.where("snapshot_ts IS NOT NULL AND line != '' AND NOT startswith(line, '#')")
    named = lines.select("snapshot_ts", "line", *[c.alias(name) for c, name in zip(sample, ("name", "series", "number"))])
    readable = F.startswith("name", F.lit(prefix)) & (F.length("name") > len(prefix))
    return named.select(
        "snapshot_ts",
        "line",
        F.when(readable, F.substring("name", len(prefix) + 1, 1_000_000)).alias("metric"),
        F.when(readable, F.col("series")).alias("series"),
        F.when(readable, F.col("number")).cast("double").alias("value"),
    )


def import_exposition(lines: DataFrame, history_path: str, quarantine_path: str, prefix: str = "") -> None:
    """Add the samples of ``(snapshot_ts, line)`` to the history, and unreadable lines to the quarantine.

    If lines disagree on a sample, the largest value counts. Instants that the
    history holds stay as they are, and lines in quarantine are not added again,
    so importing a text twice changes nothing.
    """
    spark = lines.sparkSession
    staged = work_path(spark, "exposition-import")
    parsed_lines(lines, prefix).write.parquet(staged)
    parsed = spark.read.parquet(staged)
    broken = parsed.where("metric IS NULL").select("snapshot_ts", "line").distinct()
    known = read_if_exists(spark, quarantine_path)
    if known is not None:
        broken = broken.join(known, ["snapshot_ts", "line"], "left_anti")
    # First the lines set aside: if the import stops here, the next one still finds all samples new.
    broken.write.mode("append").parquet(quarantine_path)
    samples = parsed.where("metric IS NOT NULL").groupBy(*SAMPLE_KEY).agg(F.max("value").alias("value"))
    add_new_instants(samples, history_path)
