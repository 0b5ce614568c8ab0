"""Counts from a change feed: versions in any order, deletions, and a restart."""

from __future__ import annotations

from listpulse.streaming.membership_changes import CHANGES, read_membership_counts, start_membership_counts
from listpulse.streaming.state_tables import run_to_completion


def _feed(spark, scratch, *rows):
    spark.createDataFrame(list(rows), CHANGES).write.mode("append").parquet(f"{scratch}/landing")
    run_to_completion(start_membership_counts(spark, f"{scratch}/landing", f"{scratch}/out", f"{scratch}/checkpoint"))
    rows = [(r["metric"].split("_")[0], r["series"].replace("list_id=", "").replace("role=", "").replace('"', ""), r["value"])
            for r in read_membership_counts(spark, f"{scratch}/out").collect()]
    assert len(rows) == len({r[:2] for r in rows})
    return {r[:2]: r[2] for r in rows}


def test_the_highest_version_decides(spark, scratch):
    found = _feed(spark, scratch, (1, 2, False, "a", 1, 5), (1, 1, False, "a", 4, 0), (2, 7, False, "a", 1, None), (3, 1, None, None, None, 1),
                  (None, 1, False, "a", 1, 0), (4, None, False, "a", 1, 0))
    first = {("members", "a,member"): 2, ("bouncing", "a"): 1, ("members", "None,None"): 1}
    assert found == first
    # After a restart: old versions and repeated changes add nothing.
    assert _feed(spark, scratch, (1, 1, False, "b", 2, 0), (2, 7, False, "a", 1, None), (2, 6, True, None, None, None)) == first
    # A move to another list, a deletion, and a membership that stops bouncing.
    found = _feed(spark, scratch, (2, 8, False, "b", 2, 0), (3, 2, True, None, None, None), (1, 3, False, "a", 1, 0))
    assert found == {("members", "a,member"): 1, ("members", "b,owner"): 1}
    # A change older than the deletion arrives last.
    assert _feed(spark, scratch, (3, 1, False, "c", 1, 9)) == found


def test_a_replayed_batch_counts_once(spark, scratch):
    found = _feed(spark, scratch, (1, 1, False, "a", 1, 5), (2, 1, False, "a", 1, 0))
    spark.read.parquet(f"{scratch}/out").write.mode("append").parquet(f"{scratch}/replayed")
    spark.read.parquet(f"{scratch}/replayed").write.mode("append").parquet(f"{scratch}/out")
    assert _feed(spark, scratch, (3, 1, False, "a", 2, 0)) == {**found, ("members", "a,owner"): 1}


def test_many_memberships_share_a_state(spark, scratch):
    feed = spark.range(30_000).selectExpr("id", "1L AS version", "false AS deleted", "'a' AS list_id", "1 AS role", "0 AS bounce_score")
    feed.write.parquet(f"{scratch}/landing")
    query = start_membership_counts(spark, f"{scratch}/landing", f"{scratch}/out", f"{scratch}/checkpoint")
    run_to_completion(query)
    assert max(p["stateOperators"][0]["numRowsTotal"] for p in query.recentProgress if p["stateOperators"]) == 2
    assert [r["value"] for r in read_membership_counts(spark, f"{scratch}/out").collect()] == [30_000]
