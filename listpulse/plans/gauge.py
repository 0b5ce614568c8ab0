"""Turn any grouped or scalar result into labelled gauge samples."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from listpulse.functions.labels import series_text

SAMPLE_COLUMNS = ("metric", "series", "value")


def gauge(
    df: DataFrame,
    metric: str,
    labels: Sequence[str] | Mapping[str, Column | str] = (),
    value: Column | str = "value",
) -> DataFrame:
    """``(metric, series, value DOUBLE)`` samples of ``df``.

    ``labels`` names label columns of ``df``, or maps label names to columns
    or expressions. Values become label text (NULL as ``None``), are escaped,
    and are joined as ``name="value"`` pairs sorted by name; a scalar result
    has the series ``''``.
    """
    if not isinstance(labels, Mapping):
        labels = {name: F.col(name) for name in labels}
    v = F.col(value) if isinstance(value, str) else value
    return df.select(
        F.lit(metric).alias("metric"),
        series_text(labels).alias("series"),
        v.cast("double").alias("value"),
    )
