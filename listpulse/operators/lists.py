"""Per-list and per-host reports.

Membership, request, bounce and ban rows are always counted per list key
first (an aggregation with a map-side partial step), and only those per-list
rows are joined to the list table. A list holding a third of all memberships
therefore never sends its rows through a join.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from listpulse.functions.labels import (
    ROLE_MEMBER,
    ROLE_MODERATOR,
    ROLE_OWNER,
    label_text,
)
from listpulse.functions.timefns import epoch_seconds, ntz, whole_days_between
from listpulse.operators.counts import held_requests_per_list_key


def _role_counts_per_list(membership: DataFrame) -> DataFrame:
    role = F.col("role")
    return (
        membership.where(F.col("list_id").isNotNull())
        .groupBy("list_id")
        .agg(
            F.count_if(role == 1).alias("members"),
            F.count_if(role == 2).alias("owners"),
            F.count_if(role == 3).alias("moderators"),
            F.count_if(role == 4).alias("nonmembers"),
            F.count_if((role == ROLE_MEMBER) & (F.col("bounce_score") > 0)).alias("bouncing"),
        )
    )


def _rows_per_list(df: DataFrame, name: str) -> DataFrame:
    return df.where(F.col("list_id").isNotNull()).groupBy("list_id").agg(F.count(F.lit(1)).alias(name))


def _zero(c: str) -> F.Column:
    return F.coalesce(F.col(c), F.lit(0)).cast("bigint").alias(c)


def list_activity_profile(
    mailinglist: DataFrame,
    membership: DataFrame,
    list_request: DataFrame,
    bounceevent: DataFrame,
    ban: DataFrame,
) -> DataFrame:
    """One row per list row: members by role, bouncing, held requests, bounces, bans, times."""
    lists = mailinglist.select(F.col("id").alias("list_pk"), "list_id", "last_post_at", "created_at")
    held = held_requests_per_list_key(list_request).withColumnRenamed("mailing_list_id", "list_pk")
    out = (
        lists.join(_role_counts_per_list(membership), "list_id", "left")
        .join(held.withColumnRenamed("n_held", "held_requests"), "list_pk", "left")
        .join(_rows_per_list(bounceevent, "bounce_events"), "list_id", "left")
        .join(_rows_per_list(ban, "bans"), "list_id", "left")
    )
    return out.select(
        "list_pk",
        "list_id",
        *[_zero(c) for c in ("members", "owners", "moderators", "nonmembers", "bouncing",
                             "held_requests", "bounce_events", "bans")],
        F.coalesce(epoch_seconds(F.col("last_post_at")), F.lit(0.0)).alias("last_post_epoch"),
        F.coalesce(epoch_seconds(F.col("created_at")), F.lit(0.0)).alias("created_epoch"),
    )


def domain_rollup(mailinglist: DataFrame, membership: DataFrame, list_request: DataFrame) -> DataFrame:
    """Per mail host: lists, regular memberships, bouncing members and held requests."""
    per_list = (
        membership.where((F.col("role") == ROLE_MEMBER) & F.col("list_id").isNotNull())
        .groupBy("list_id")
        .agg(F.count(F.lit(1)).alias("n_members"), F.count_if(F.col("bounce_score") > 0).alias("n_bouncing"))
    )
    held = held_requests_per_list_key(list_request).withColumnRenamed("mailing_list_id", "id")
    return (
        mailinglist.select("id", "list_id", label_text("mail_host").alias("domain"))
        .join(per_list, "list_id", "left")
        .join(held, "id", "left")
        .groupBy("domain")
        .agg(
            F.count(F.lit(1)).alias("n_lists"),
            F.coalesce(F.sum("n_members"), F.lit(0)).cast("bigint").alias("n_members"),
            F.coalesce(F.sum("n_bouncing"), F.lit(0)).cast("bigint").alias("n_bouncing"),
            F.coalesce(F.sum("n_held"), F.lit(0)).cast("bigint").alias("n_held"),
        )
    )


def lists_per_domain_full(mail_domain: DataFrame, mailinglist: DataFrame) -> DataFrame:
    """Lists per configured domain, 0 for domains without lists; exact host match."""
    per_host = (
        mailinglist.where(F.col("mail_host").isNotNull())
        .groupBy("mail_host")
        .agg(F.count(F.lit(1)).alias("n_lists"))
    )
    return mail_domain.select(F.col("id").alias("domain_id"), "mail_host").join(
        per_host, "mail_host", "left"
    ).select("domain_id", "mail_host", _zero("n_lists"))


def dormant_lists(mailinglist: DataFrame, as_of: dt.datetime, quiet_days: int = 365) -> DataFrame:
    """Lists that never posted or whose last post is over ``quiet_days`` days before ``as_of``."""
    t = ntz(as_of)
    cut = ntz(as_of - dt.timedelta(days=quiet_days))
    return (
        mailinglist.where(F.col("last_post_at").isNull() | (F.col("last_post_at") < cut))
        .select(
            F.col("id").alias("list_pk"),
            "list_id",
            "last_post_at",
            whole_days_between(F.col("last_post_at"), t).alias("days_silent"),
        )
        .distinct()
    )


def lists_without_owner(mailinglist: DataFrame, membership: DataFrame) -> DataFrame:
    """Lists with no owner membership, with their moderator membership rows."""
    owned = membership.where((F.col("role") == ROLE_OWNER) & F.col("list_id").isNotNull()).select("list_id").distinct()
    moderators = (
        membership.where((F.col("role") == ROLE_MODERATOR) & F.col("list_id").isNotNull())
        .groupBy("list_id")
        .agg(F.count(F.lit(1)).alias("moderators"))
    )
    lists = mailinglist.select(F.col("id").alias("list_pk"), "list_id").distinct()
    with_id = lists.where(F.col("list_id").isNotNull()).join(owned, "list_id", "left_anti")
    without_id = lists.where(F.col("list_id").isNull())
    return (
        with_id.unionByName(without_id)
        .join(moderators, "list_id", "left")
        .select("list_pk", "list_id", _zero("moderators"))
    )


def moderation_load_per_list(mailinglist: DataFrame, list_request: DataFrame, membership: DataFrame) -> DataFrame:
    """Held messages per list against the people able to moderate it (owners and moderators)."""
    held = held_requests_per_list_key(list_request).withColumnRenamed("mailing_list_id", "list_pk")
    moderators = (
        membership.where(F.col("role").isin(ROLE_OWNER, ROLE_MODERATOR) & F.col("list_id").isNotNull())
        .groupBy("list_id")
        .agg(F.count_distinct("address_id").alias("moderators"))
    )
    return (
        mailinglist.select(F.col("id").alias("list_pk"), "list_id")
        .distinct()
        .join(held, "list_pk")
        .join(moderators, "list_id", "left")
        .select(
            "list_pk",
            "list_id",
            F.col("n_held").alias("held"),
            _zero("moderators"),
        )
        .withColumn(
            "load",
            F.when(F.col("moderators") == 0, F.col("held").cast("double")).otherwise(
                F.col("held").cast("double") / F.col("moderators").cast("double")
            ),
        )
    )


def top_lists(counts: DataFrame, value: str, k: int) -> DataFrame:
    """The ``k`` lists with the highest ``value``, ties by list_id; ``rank`` 1 to k.

    The ordered limit keeps at most ``k`` rows per task before merging, so
    only ``k`` rows per task ever move.
    """
    top = counts.orderBy(F.desc(value), F.asc("list_id")).limit(k)
    w = Window.orderBy(F.desc(value), F.asc("list_id"))
    return top.select(F.row_number().over(w).alias("rank"), "list_id", value)


def top_lists_by_members(membership: DataFrame, k: int = 10) -> DataFrame:
    counts = (
        membership.where((F.col("role") == ROLE_MEMBER) & F.col("list_id").isNotNull())
        .groupBy("list_id")
        .agg(F.count(F.lit(1)).alias("members"))
    )
    return top_lists(counts, "members", k)


def top_bouncing_lists(membership: DataFrame, k: int = 10) -> DataFrame:
    counts = (
        membership.where(
            (F.col("role") == ROLE_MEMBER) & (F.col("bounce_score") > 0) & F.col("list_id").isNotNull()
        )
        .groupBy("list_id")
        .agg(F.count(F.lit(1)).alias("bouncing"))
    )
    return top_lists(counts, "bouncing", k)
