"""Sample numbers as exposition text."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from listpulse.functions.labels import col_of


def sample_number_text(c: Column | str) -> Column:
    """A whole value as an integer without a decimal point, any other with six decimals.

    ``0`` prints as ``0``, ``1704067200.25`` as ``1704067200.250000``. NaN and
    infinities use the exposition spellings.
    """
    v = col_of(c).cast("double")
    return (
        F.when(F.isnan(v), F.lit("NaN"))
        .when(v == F.lit(float("inf")), F.lit("+Inf"))
        .when(v == F.lit(float("-inf")), F.lit("-Inf"))
        .when(v == F.lit(0.0), F.lit("0"))
        .when(v == F.round(v, 0), F.format_string("%.0f", v))
        .otherwise(v.cast("decimal(38,6)").cast("string"))
    )
