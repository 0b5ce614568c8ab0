"""Subscriber counts: distinct verified subscriber e-mails, exact and approximate.

A qualifying membership has role 1 and an ``address_id`` that joins an address
row with a verification time and an e-mail passing the subscriber pattern.
Subscribers are identified by the exact e-mail text.

Plans are built for skew: a list or an e-mail holding a third of all rows
never lands whole in one task. Every step is either an equi-join (skewed keys
are split by adaptive execution) or an aggregation with a map-side partial
step, and no step emits pairs of rows within a group.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from listpulse.functions.emails import is_subscriber_email
from listpulse.functions.labels import ROLE_MEMBER, label_text
from listpulse.operators.filters import FilterSet

# Approximate distinct counts use the DataSketches HLL sketch (log2 of its
# bucket count). Small sets stay exact coupon lists inside the sketch, so a
# list of 11 subscribers counts 11; large ones have a relative standard error
# of about 1.04 / sqrt(2 ** lg_k): 0.4 % per filter, 0.8 % per list.
APPROX_FILTER_LG_K = 16
APPROX_PER_LIST_LG_K = 14


def _distinct_estimate(c: str, lg_k: int):
    return F.hll_sketch_estimate(F.hll_sketch_agg(c, lg_k))


def qualifying_memberships(membership: DataFrame, address: DataFrame) -> DataFrame:
    """``(email, list_id)`` per qualifying membership row; list_id may be NULL."""
    members = membership.where(
        (F.col("role") == ROLE_MEMBER) & F.col("address_id").isNotNull()
    ).select("address_id", "list_id")
    verified = address.where(
        F.col("verified_on").isNotNull() & is_subscriber_email("email")
    ).select(F.col("id").alias("address_id"), "email")
    return members.join(verified, "address_id").select("email", "list_id")


def subscriber_lists(membership: DataFrame, address: DataFrame) -> DataFrame:
    """Distinct ``(email, list_id)`` pairs of qualifying memberships."""
    return qualifying_memberships(membership, address).distinct()


def _kept_by_filter(membership: DataFrame, address: DataFrame, filters: FilterSet) -> tuple[DataFrame, list[Column]]:
    """Qualifying memberships, and for each filter whether it keeps one.

    An empty exclusion set keeps everything; any other drops its lists and a
    NULL list_id. Each list meets its exclusions once, for any number of filters.
    """
    excluders = (
        filters.exclusions.where(F.col("list_id").isNotNull())
        .groupBy("list_id")
        .agg(F.collect_set("filter").alias("excluded_by"))
    )
    # At most one row for each configured name.
    excluding = {r["filter"] for r in filters.exclusions.select("filter").distinct().collect()}
    rows = qualifying_memberships(membership, address).join(excluders, "list_id", "left")
    dropped = lambda name: F.coalesce(F.array_contains("excluded_by", name), F.lit(False))
    kept = [
        F.col("list_id").isNotNull() & ~dropped(name) if name in excluding else F.lit(True) for name in filters.names
    ]
    return rows, kept


def _row_per_filter(totals: DataFrame, names: Sequence[str], value_type: str) -> DataFrame:
    """Turn the single row of ``totals``, one column for each filter, into a row for each."""
    values = [F.struct(F.lit(name).alias("filter"), F.col(f"f{i}").cast(value_type).alias("value")) for i, name in enumerate(names)]
    return totals.select(F.inline(F.array(*values)))


def filtered_member_counts(
    spark: SparkSession, membership: DataFrame, address: DataFrame, filters: FilterSet
) -> DataFrame:
    """Per filter, distinct subscriber e-mails on at least one list outside its exclusions.

    Exclusion acts on memberships before de-duplication. Each filter gives one
    row, 0 included. After the joins the rows are shuffled once, by e-mail,
    with one flag for each filter that map-side aggregation combines.
    """
    if not filters.names:
        return spark.createDataFrame([], "filter string, value bigint")
    rows, kept = _kept_by_filter(membership, address, filters)
    per_email = rows.groupBy("email").agg(*[F.bool_or(k).alias(f"f{i}") for i, k in enumerate(kept)])
    totals = per_email.agg(*[F.count_if(f"f{i}").alias(f"f{i}") for i in range(len(kept))])
    return _row_per_filter(totals, filters.names, "bigint")


def approx_filtered_member_counts(
    spark: SparkSession, membership: DataFrame, address: DataFrame, filters: FilterSet,
    lg_k: int = APPROX_FILTER_LG_K,
) -> DataFrame:
    """Per filter, an estimate of ``filtered_member_counts``; exactly 0 when nothing is kept.

    One sketch for each filter absorbs repeated e-mails map-side, so after the
    joins only sketches are shuffled.
    """
    if not filters.names:
        return spark.createDataFrame([], "filter string, value double")
    rows, kept = _kept_by_filter(membership, address, filters)
    emails = rows.select(*[F.when(k, F.col("email")).alias(f"f{i}") for i, k in enumerate(kept)])
    totals = emails.agg(*[F.coalesce(_distinct_estimate(f"f{i}", lg_k), F.lit(0)).alias(f"f{i}") for i in range(len(kept))])
    return _row_per_filter(totals, filters.names, "double")


def approx_subscribers_per_list(
    membership: DataFrame, address: DataFrame, lg_k: int = APPROX_PER_LIST_LG_K
) -> DataFrame:
    """``(list_id, estimate)``: approximate distinct subscriber e-mails per non-NULL list.

    One HLL sketch per list, built map-side; a sketch stays a small exact
    coupon set until its list grows large, so most lists cost a few bytes.
    """
    return (
        qualifying_memberships(membership, address)
        .where(F.col("list_id").isNotNull())
        .groupBy("list_id")
        .agg(_distinct_estimate("email", lg_k).cast("double").alias("estimate"))
    )


def list_exclusion_impact(membership: DataFrame, address: DataFrame) -> DataFrame:
    """``(list_id, n_subscribers, n_exclusive)`` per non-NULL list of a qualifying membership.

    ``n_exclusive`` counts subscribers whose every qualifying membership is on
    this list (a NULL list counts as another list): the drop of the filtered
    count when only this list is excluded. An e-mail on one list has exactly one
    distinct pair, so its list is the minimum of its pairs; no join back to the
    pairs is needed.
    """
    pairs = subscriber_lists(membership, address)
    subscribers = (
        pairs.where(F.col("list_id").isNotNull())
        .groupBy("list_id")
        .agg(F.count(F.lit(1)).alias("n_subscribers"))
    )
    exclusive = (
        pairs.groupBy("email")
        .agg(F.count(F.lit(1)).alias("n_pairs"), F.min("list_id").alias("only_list"))
        .where((F.col("n_pairs") == 1) & F.col("only_list").isNotNull())
        .groupBy(F.col("only_list").alias("list_id"))
        .agg(F.count(F.lit(1)).alias("n_exclusive"))
    )
    return subscribers.join(exclusive, "list_id", "left").select(
        "list_id", "n_subscribers", F.coalesce("n_exclusive", F.lit(0)).cast("bigint").alias("n_exclusive")
    )


def subscriber_list_counts(membership: DataFrame, address: DataFrame) -> DataFrame:
    """``(n_lists, n_subscribers)``: how many distinct subscribers are on exactly n non-NULL lists.

    Shows how much of the audience sits on many lists, which is what the named
    filters are meant to discount. Pairs are de-duplicated per (e-mail, list),
    counted per e-mail, then per count; all three steps are partial aggregations.
    """
    per_email = (
        subscriber_lists(membership, address)
        .where(F.col("list_id").isNotNull())
        .groupBy("email")
        .agg(F.count(F.lit(1)).alias("n_lists"))
    )
    return per_email.groupBy("n_lists").agg(F.count(F.lit(1)).alias("n_subscribers"))


def unverified_members(membership: DataFrame, address: DataFrame) -> DataFrame:
    """Per list, regular memberships matched to an address record never verified.

    Only unverified address keys take part in the join, and the result is
    counted per list label with a map-side partial step.
    """
    members = membership.where(
        (F.col("role") == ROLE_MEMBER) & F.col("address_id").isNotNull()
    ).select("address_id", "list_id")
    unverified = address.where(F.col("verified_on").isNull() & F.col("id").isNotNull()).select(
        F.col("id").alias("address_id")
    )
    return (
        members.join(unverified, "address_id")
        .groupBy(label_text("list_id").alias("list_id"))
        .agg(F.count(F.lit(1)).alias("n_rows"))
    )
