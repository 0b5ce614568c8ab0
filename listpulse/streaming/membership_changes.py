"""Members and bouncing members per list, kept current from a feed of membership changes.

A change carries a membership's id, a version and its whole row, or says that
the membership is deleted. The highest version of an id decides, in whatever
order changes arrive. The stream keeps what each membership counts for at
present; a change that is newer takes that back and counts the new row. Each
micro-batch appends the sums of these differences, so no batch reads the
memberships again, and a reader adds up a few rows per list.

The state holds compressed blocks of neighbouring ids: large enough that the work
on a block outweighs the handling of it, and of the same size however many
memberships there are. Blocks cannot change their size under a checkpoint.
"""

from __future__ import annotations

from collections.abc import Iterator

import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout

from listpulse.functions.labels import ROLE_MEMBER, label_text, role_name
from listpulse.plans.gauge import gauge

CHANGES = "id bigint, version bigint, deleted boolean, list_id string, role int, bounce_score int"
DIFFERENCES = "list_id string, role string, n bigint, n_bouncing bigint"
BLOCK_IDS = 16384


def _differences(key: tuple, changes: Iterator[pd.DataFrame], state: GroupState) -> Iterator[pd.DataFrame]:
    """What the changes of one block of ids add to each list and role.

    The state is an Arrow table of the block's memberships as they are counted;
    deleted ones stay with their version, as older changes may still arrive.
    """
    counted = pa.ipc.open_stream(state.get[0]).read_pandas().assign(sign=-1) if state.exists else None
    newest = counted
    for batch in changes:
        arrived = batch.drop(columns="block").assign(sign=1)
        both = arrived if newest is None else pd.concat([newest, arrived], ignore_index=True)
        # Of equal versions the counted one stays, as it comes first.
        newest = both.sort_values("version", ascending=False, kind="stable").drop_duplicates("id")
    changed = newest[newest["sign"] == 1]
    if not len(changed):
        return
    table = pa.Table.from_pandas(newest.drop(columns="sign"), preserve_index=False)
    sink = pa.BufferOutputStream()
    with pa.ipc.new_stream(sink, table.schema, options=pa.ipc.IpcWriteOptions(compression="zstd")) as writer:
        writer.write_table(table)
    state.update((sink.getvalue().to_pybytes(),))
    moves = changed if counted is None else pd.concat([counted[counted["id"].isin(changed["id"])], changed])
    moves = moves[~moves["deleted"]]
    sums = moves.assign(n=moves["sign"], n_bouncing=moves["sign"] * moves["bouncing"]).groupby(["list_id", "role"], as_index=False)
    yield sums[["n", "n_bouncing"]].sum()


def _append_sums(out_path: str):
    def write(batch: DataFrame, batch_id: int) -> None:
        sums = batch.groupBy("list_id", "role").agg(F.sum("n").alias("n"), F.sum("n_bouncing").alias("n_bouncing"))
        # A batch replayed after a stop writes the same sums under the same id.
        sums.withColumn("batch_id", F.lit(batch_id).cast("bigint")).write.mode("append").parquet(out_path)

    return write


def start_membership_counts(
    spark: SparkSession,
    source_path: str,
    out_path: str,
    checkpoint_path: str,
    available_now: bool = True,
    max_files_per_trigger: int | None = None,
) -> StreamingQuery:
    """Follow the Parquet files of changes at ``source_path``; columns as in ``CHANGES``, further ones are ignored.

    Changes without id or version are left out. Of changes that share both, one counts.
    """
    reader = spark.readStream.schema(CHANGES)
    if max_files_per_trigger is not None:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    is_bouncing = (F.col("role") == ROLE_MEMBER) & (F.col("bounce_score") > 0)
    changes = reader.parquet(source_path).where("id IS NOT NULL AND version IS NOT NULL").select(
        F.floor(F.col("id") / BLOCK_IDS).alias("block"), "id", "version", F.coalesce("deleted", F.lit(False)).alias("deleted"),
        label_text("list_id").alias("list_id"), role_name("role").alias("role"), F.coalesce(is_bouncing, F.lit(False)).alias("bouncing"),
    )
    differences = (
        changes.groupBy("block")
        .applyInPandasWithState(_differences, DIFFERENCES, "counted binary", "update", GroupStateTimeout.NoTimeout)
        .writeStream.outputMode("update")
        .foreachBatch(_append_sums(out_path))
        .option("checkpointLocation", checkpoint_path)
    )
    trigger = {"availableNow": True} if available_now else {"processingTime": "1 minute"}
    return differences.trigger(**trigger).start()


def read_membership_counts(spark: SparkSession, out_path: str) -> DataFrame:
    """``(metric, series, value)`` of ``members_total`` and ``bouncing_members_total``; emptied groups have no row."""
    once = spark.read.parquet(out_path).groupBy("list_id", "role", "batch_id").agg(F.max("n").alias("n"), F.max("n_bouncing").alias("n_bouncing"))
    now = once.groupBy("list_id", "role").agg(F.sum("n").alias("n"), F.sum("n_bouncing").alias("n_bouncing"))
    return gauge(now.where("n > 0"), "members_total", ["list_id", "role"], "n").unionByName(
        gauge(now.where("n_bouncing > 0"), "bouncing_members_total", ["list_id"], "n_bouncing")
    )
