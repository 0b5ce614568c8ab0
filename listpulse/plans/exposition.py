"""Render snapshot samples as metrics exposition text.

Rendering is a Spark job over a snapshot of any size: each sample becomes one
line, and header lines come from the small family catalog. Lines carry sort
keys (family position, kind, series) instead of line numbers, so the text is
ordered by one distributed sort and the part files concatenate in order.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from listpulse.functions.numbers import sample_number_text
from listpulse.plans.catalog import FAMILY_HELP, FAMILY_POSITION

KIND_HELP, KIND_TYPE, KIND_SAMPLE = 0, 1, 2
KIND_NAMES = {KIND_HELP: "help", KIND_TYPE: "type", KIND_SAMPLE: "sample"}


def sample_lines(samples: DataFrame, prefix: str = "") -> DataFrame:
    """``(metric, kind, line)`` sample lines: ``P + metric + {series} + ' ' + number``."""
    name = F.concat(F.lit(prefix), F.col("metric"))
    labels = F.when(F.col("series") == "", F.lit("")).otherwise(F.concat(F.lit("{"), F.col("series"), F.lit("}")))
    return samples.select(
        "metric",
        F.lit("sample").alias("kind"),
        F.concat(name, labels, F.lit(" "), sample_number_text("value")).alias("line"),
        "series",
    )


def _catalog_frame(spark: SparkSession) -> DataFrame:
    rows = [(name, pos, FAMILY_HELP[name]) for name, pos in FAMILY_POSITION.items()]
    return spark.createDataFrame(rows, "metric string, family_pos int, help string")


def exposition_lines(samples: DataFrame, prefix: str = "", help_for_all: bool = True) -> DataFrame:
    """All lines with sort keys: ``(family_pos, kind_order, series, metric, kind, line)``.

    Every catalog family gets ``# HELP`` and ``# TYPE`` lines when
    ``help_for_all``, even without samples; metrics outside the catalog get
    headers when they have samples, and sort after the catalog.
    """
    spark = samples.sparkSession
    catalog = _catalog_frame(spark)
    present = samples.select("metric").distinct()
    if help_for_all:
        families = catalog.join(present, "metric", "full_outer")
    else:
        families = present.join(catalog, "metric", "left")
    families = families.select(
        "metric",
        F.coalesce("family_pos", F.lit(len(FAMILY_POSITION))).alias("family_pos"),
        F.coalesce("help", F.concat(F.lit("Samples of "), F.col("metric"), F.lit("."))).alias("help"),
    )
    full = F.concat(F.lit(prefix), F.col("metric"))
    headers = families.select(
        "metric",
        "family_pos",
        F.explode(
            F.array(
                F.struct(F.lit(KIND_HELP).alias("k"), F.lit("help").alias("kind"),
                         F.concat(F.lit("# HELP "), full, F.lit(" "), F.col("help")).alias("line")),
                F.struct(F.lit(KIND_TYPE).alias("k"), F.lit("type").alias("kind"),
                         F.concat(F.lit("# TYPE "), full, F.lit(" gauge")).alias("line")),
            )
        ).alias("h"),
    ).select("family_pos", F.col("h.k").alias("kind_order"), F.lit("").alias("series"), "metric",
             F.col("h.kind").alias("kind"), F.col("h.line").alias("line"))
    body = (
        sample_lines(samples, prefix)
        .join(F.broadcast(families.select("metric", "family_pos")), "metric")
        .select("family_pos", F.lit(KIND_SAMPLE).alias("kind_order"), "series", "metric", "kind", "line")
    )
    return headers.unionByName(body)


def write_exposition(samples: DataFrame, path: str, prefix: str = "") -> None:
    """Write the text: families in catalog order, HELP and TYPE before samples."""
    (
        exposition_lines(samples, prefix)
        .orderBy("family_pos", "kind_order", "series")
        .select("line")
        .write.mode("errorifexists")
        .text(path)
    )


def rendered_lines(samples: DataFrame, prefix: str = "") -> DataFrame:
    """``(metric, kind, line)`` of TYPE and sample lines for the metrics present."""
    lines = exposition_lines(samples, prefix, help_for_all=False)
    return lines.where(F.col("kind") != "help").select("metric", "kind", "line")
