"""Per-list activity timestamps as Unix epoch seconds.

Both families come from one scan of ``mailinglist``: one row per list row, no
grouping, NULL timestamps as 0, the microsecond fraction kept.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from listpulse.functions.labels import label_text
from listpulse.functions.timefns import epoch_seconds


def list_epochs(mailinglist: DataFrame) -> DataFrame:
    """``(list_id, last_post_epoch, created_epoch)``, one row per list row."""
    return mailinglist.select(
        label_text("list_id").alias("list_id"),
        F.coalesce(epoch_seconds(F.col("last_post_at")), F.lit(0.0)).alias("last_post_epoch"),
        F.coalesce(epoch_seconds(F.col("created_at")), F.lit(0.0)).alias("created_epoch"),
    )


def list_last_post_timestamp(mailinglist: DataFrame) -> DataFrame:
    """Time of each list's last post; 0 if it never posted."""
    return list_epochs(mailinglist).select("list_id", F.col("last_post_epoch").alias("value"))


def list_created_timestamp(mailinglist: DataFrame) -> DataFrame:
    """Time each list was created; 0 if unknown."""
    return list_epochs(mailinglist).select("list_id", F.col("created_epoch").alias("value"))
