"""Audience overlap between lists: shared subscribers per pair, and clusters of lists.

Both reports read qualifying memberships (see ``subscribers``): regular
members whose address is verified and passes the subscriber pattern, each
subscriber identified by the exact e-mail text.

``list_overlap_pairs`` is the off-diagonal of ``M^T M``, where ``M`` is the
0/1 subscriber-by-list matrix. It is computed as a blocked sparse product so
that no step pairs up one subscriber's lists row by row in a shuffle:

1. list ids are hashed into ``n_blocks`` blocks; each e-mail's distinct lists
   are gathered per block, one row per (e-mail, block), with map-side partial
   sets so repeated memberships collapse before the shuffle;
2. an equi-join on the e-mail matches each e-mail's block rows with each
   other (``block_i < block_j``; a block with itself only when it holds two or
   more of the e-mail's lists), so an e-mail yields at most
   ``n_blocks * (n_blocks + 1) / 2`` rows however many lists it is on;
3. identical (lists in block i, lists in block j) rows are counted together,
   with map-side partial counts: e-mails sharing the same lists are expanded
   once, and a heavy e-mail's block rows hash to different tasks;
4. the weighted rows are exploded into list pairs and summed per pair, again
   with map-side partial sums.

``list_overlap_components`` links two lists sharing at least ``min_shared``
subscribers and labels every list with the smallest list id of its connected
component (see ``components``). A list with fewer subscribers than that can
have no link, so it is left out before any pairing.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from listpulse.operators.components import connected_components
from listpulse.operators.subscribers import qualifying_memberships

# Number of list blocks; bounds the rows one e-mail produces at the pairing step.
DEFAULT_BLOCKS = 32
# Shared subscribers that link two lists into one cluster.
DEFAULT_MIN_SHARED = 25


def _lists_per_block(membership: DataFrame, address: DataFrame, n_blocks: int) -> DataFrame:
    """``(email, block, lists)``: an e-mail's distinct non-NULL lists in each block, sorted."""
    return (
        qualifying_memberships(membership, address)
        .where(F.col("list_id").isNotNull())
        .groupBy("email", F.pmod(F.xxhash64("list_id"), F.lit(n_blocks)).alias("block"))
        .agg(F.array_sort(F.collect_set("list_id")).alias("lists"))
    )


def _block_pairs(per_block: DataFrame) -> DataFrame:
    """``(lists_i, lists_j, weight)``: e-mails per distinct pair of block rows.

    ``lists_j`` is NULL for the pairs inside one block, which are read from
    ``lists_i`` alone.
    """
    left = per_block.alias("l")
    right = per_block.alias("r")
    matched = left.join(
        right,
        (F.col("l.email") == F.col("r.email"))
        & (
            (F.col("l.block") < F.col("r.block"))
            | ((F.col("l.block") == F.col("r.block")) & (F.size(F.col("l.lists")) > 1))
        ),
    ).select(
        F.col("l.lists").alias("lists_i"),
        F.when(F.col("l.block") != F.col("r.block"), F.col("r.lists")).alias("lists_j"),
    )
    return matched.groupBy("lists_i", "lists_j").agg(F.count(F.lit(1)).alias("weight"))


def list_overlap_pairs(membership: DataFrame, address: DataFrame, n_blocks: int = DEFAULT_BLOCKS) -> DataFrame:
    """``(list_a, list_b, shared)``: distinct subscribers on both lists, for pairs sharing any.

    ``list_a < list_b`` in byte order; NULL list ids take no part.
    """
    if n_blocks < 1:
        raise ValueError("n_blocks must be at least 1")
    weighted = _block_pairs(_lists_per_block(membership, address, n_blocks))
    inside = F.col("lists_j").isNull()
    one = weighted.select(F.explode("lists_i").alias("one"), F.coalesce("lists_j", "lists_i").alias("others"), inside.alias("inside"), "weight")
    pairs = one.select("one", F.explode("others").alias("other"), "inside", "weight").where("NOT inside OR one < other")
    return pairs.groupBy(F.least("one", "other").alias("list_a"), F.greatest("one", "other").alias("list_b")).agg(
        F.sum("weight").cast("bigint").alias("shared")
    )


def list_overlap_components(
    membership: DataFrame,
    address: DataFrame,
    min_shared: int = DEFAULT_MIN_SHARED,
    n_blocks: int = DEFAULT_BLOCKS,
) -> DataFrame:
    """``(list_id, component, size)`` for every non-NULL list of a qualifying membership.

    Two lists are linked when at least ``min_shared`` distinct subscribers are
    on both; ``component`` is the smallest list id (byte order) reachable
    through links, the list itself when unlinked, and ``size`` counts the lists
    of the component.
    """
    sizes = (
        qualifying_memberships(membership, address)
        .where(F.col("list_id").isNotNull())
        .groupBy("list_id")
        .agg(F.count_distinct("email").alias("subscribers"))
    )
    linkable = sizes.where(F.col("subscribers") >= min_shared).select("list_id")
    pairs = list_overlap_pairs(membership.join(linkable, "list_id", "left_semi"), address, n_blocks)
    found = connected_components(pairs.where(F.col("shared") >= min_shared), "list_a", "list_b")
    labelled = sizes.join(found, F.col("list_id") == F.col("node"), "left").select(
        "list_id", F.coalesce("component", "list_id").alias("component")
    )
    counts = labelled.groupBy("component").agg(F.count(F.lit(1)).alias("size"))
    return labelled.join(counts, "component").select("list_id", "component", F.col("size").cast("bigint"))
