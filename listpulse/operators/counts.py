"""Count measurements over the server tables.

Each function takes DataFrames and returns its label columns followed by
``value`` (``BIGINT``). Scalar counts always give one row, 0 on an empty table;
grouped counts give rows only for groups that occur. Label values are label
text (NULL as ``None``) and are formed before grouping, so series stay unique.

Where several measurements read one table, a shared aggregate computes them in
one scan and one shuffle (``membership_role_counts``, ``address_counts``,
``token_counts``, ``list_host_counts``); the snapshot builds each of these once
and Spark reuses its exchange for every family derived from it.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from listpulse.functions.labels import (
    REQUEST_HELD_MESSAGE,
    ROLE_MEMBER,
    flag_text,
    label_text,
    request_type_name,
    role_name,
)
from listpulse.functions.timefns import ntz


def count_rows(df: DataFrame) -> DataFrame:
    """One row: every stored row counted, repeated rows included."""
    return df.agg(F.count(F.lit(1)).alias("value"))


def list_host_counts(mailinglist: DataFrame) -> DataFrame:
    """Per mail host label: list rows and lists in emergency moderation."""
    return mailinglist.groupBy(label_text("mail_host").alias("domain")).agg(
        F.count(F.lit(1)).alias("value"),
        F.count_if(F.col("emergency")).alias("n_emergency"),
    )


def lists_total(mailinglist: DataFrame, host_counts: DataFrame | None = None) -> DataFrame:
    """Lists per mail host, labelled ``domain``; hosts without lists give no row."""
    host_counts = list_host_counts(mailinglist) if host_counts is None else host_counts
    return host_counts.select("domain", "value")


def lists_emergency_total(mailinglist: DataFrame, host_counts: DataFrame | None = None) -> DataFrame:
    """Lists whose emergency flag is true; false and NULL are not counted."""
    if host_counts is None:
        return mailinglist.agg(F.count_if(F.col("emergency")).alias("value"))
    return host_counts.agg(F.coalesce(F.sum("n_emergency"), F.lit(0)).cast("bigint").alias("value"))


def membership_role_counts(membership: DataFrame) -> DataFrame:
    """Per (list label, role code): membership rows and those with a positive bounce score."""
    return membership.groupBy(label_text("list_id").alias("list_id"), F.col("role")).agg(
        F.count(F.lit(1)).alias("n"),
        F.count_if(F.col("bounce_score") > 0).alias("n_bouncing"),
    )


def members_total(membership: DataFrame, role_counts: DataFrame | None = None) -> DataFrame:
    """Membership rows per list and role, all roles, no de-duplication.

    The role decode is one-to-one (unknown codes keep their digits, NULL is
    ``None``), so it is applied to the aggregated rows.
    """
    role_counts = membership_role_counts(membership) if role_counts is None else role_counts
    return role_counts.select("list_id", role_name("role").alias("role"), F.col("n").alias("value"))


def bouncing_members_total(membership: DataFrame, role_counts: DataFrame | None = None) -> DataFrame:
    """Regular members (role 1) with a bounce score above 0, per list."""
    if role_counts is None:
        return (
            membership.where((F.col("role") == ROLE_MEMBER) & (F.col("bounce_score") > 0))
            .groupBy(label_text("list_id").alias("list_id"))
            .agg(F.count(F.lit(1)).alias("value"))
        )
    return role_counts.where((F.col("role") == ROLE_MEMBER) & (F.col("n_bouncing") > 0)).select(
        "list_id", F.col("n_bouncing").alias("value")
    )


def pending_requests_total(list_request: DataFrame, mailinglist: DataFrame) -> DataFrame:
    """Moderation requests per list and type, for requests whose list exists.

    Requests are first counted per (list key, type), so the join sees one row
    per group however many requests pile up on one list.
    """
    per_key = (
        list_request.where(F.col("mailing_list_id").isNotNull())
        .groupBy("mailing_list_id", "request_type")
        .agg(F.count(F.lit(1)).alias("n"))
    )
    lists = mailinglist.where(F.col("id").isNotNull()).select(
        F.col("id").alias("mailing_list_id"), label_text("list_id").alias("list_id")
    )
    return (
        per_key.join(lists, "mailing_list_id")
        .groupBy("list_id", request_type_name("request_type").alias("type"))
        .agg(F.sum("n").cast("bigint").alias("value"))
    )


def bounce_events_total(bounceevent: DataFrame) -> DataFrame:
    """Bounce events per list and processed flag; NULL and false form one ``false`` row."""
    return bounceevent.groupBy(
        label_text("list_id").alias("list_id"), flag_text("processed").alias("processed")
    ).agg(F.count(F.lit(1)).alias("value"))


def bans_total(ban: DataFrame) -> DataFrame:
    """Bans per scope: ``site`` when list_id is NULL, otherwise ``list`` (the empty string too)."""
    scope = F.when(F.col("list_id").isNull(), F.lit("site")).otherwise(F.lit("list"))
    return ban.groupBy(scope.alias("scope")).agg(F.count(F.lit(1)).alias("value"))


def header_matches_total(headermatch: DataFrame) -> DataFrame:
    """Header-match rules per exact header text across all lists; NULL as ``None``."""
    return headermatch.groupBy(label_text("header").alias("header")).agg(
        F.count(F.lit(1)).alias("value")
    )


def address_counts(address: DataFrame) -> DataFrame:
    """One row: address rows and address rows with a verification time."""
    return address.agg(
        F.count(F.lit(1)).alias("n_addresses"), F.count("verified_on").alias("n_verified")
    )


def addresses_total(address: DataFrame, counts: DataFrame | None = None) -> DataFrame:
    counts = address_counts(address) if counts is None else counts
    return counts.select(F.col("n_addresses").alias("value"))


def addresses_verified_total(address: DataFrame, counts: DataFrame | None = None) -> DataFrame:
    counts = address_counts(address) if counts is None else counts
    return counts.select(F.col("n_verified").alias("value"))


def token_counts(pended: DataFrame, as_of: dt.datetime) -> DataFrame:
    """One row: tokens expiring strictly after ``as_of`` and those expiring at or before it.

    A NULL expiry is in neither count; ``as_of`` only moves the boundary.
    """
    t = ntz(as_of)
    return pended.agg(
        F.count_if(F.col("expiration_date") > t).alias("n_pending"),
        F.count_if(F.col("expiration_date") <= t).alias("n_expired"),
    )


def pending_tokens_total(pended: DataFrame, as_of: dt.datetime, counts: DataFrame | None = None) -> DataFrame:
    counts = token_counts(pended, as_of) if counts is None else counts
    return counts.select(F.col("n_pending").alias("value"))


def pending_tokens_expired_total(
    pended: DataFrame, as_of: dt.datetime, counts: DataFrame | None = None
) -> DataFrame:
    counts = token_counts(pended, as_of) if counts is None else counts
    return counts.select(F.col("n_expired").alias("value"))


def workflow_states_total(workflowstate: DataFrame) -> DataFrame:
    """Workflow states per exact step text, active or not; NULL as ``None``."""
    return workflowstate.groupBy(label_text("step").alias("step")).agg(
        F.count(F.lit(1)).alias("value")
    )


def held_requests_per_list_key(list_request: DataFrame) -> DataFrame:
    """Held-message requests per list key (``mailing_list_id``)."""
    return (
        list_request.where(
            (F.col("request_type") == REQUEST_HELD_MESSAGE) & F.col("mailing_list_id").isNotNull()
        )
        .groupBy("mailing_list_id")
        .agg(F.count(F.lit(1)).alias("n_held"))
    )
