"""Data-quality reports: orphans, duplicates, malformed e-mails, unknown codes."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from listpulse.functions.emails import is_subscriber_email
from listpulse.functions.labels import REQUEST_TYPE_NAMES, ROLE_NAMES, label_text


def orphan_requests(list_request: DataFrame, mailinglist: DataFrame) -> DataFrame:
    """Requests whose list key is NULL or names no list; they vanish from request counts."""
    ids = mailinglist.where(F.col("id").isNotNull()).select(F.col("id").alias("mailing_list_id")).distinct()
    return (
        list_request.join(ids, "mailing_list_id", "left_anti")
        .select("id", "mailing_list_id", "request_type")
        .distinct()
    )


def orphan_memberships(membership: DataFrame, address: DataFrame) -> DataFrame:
    """Memberships whose non-NULL address key names no address record."""
    ids = address.where(F.col("id").isNotNull()).select(F.col("id").alias("address_id")).distinct()
    return (
        membership.where(F.col("address_id").isNotNull())
        .join(ids, "address_id", "left_anti")
        .select("id", "list_id", "address_id")
        .distinct()
    )


def duplicate_emails(address: DataFrame) -> DataFrame:
    """E-mail texts (exact) stored on more than one address record."""
    return (
        address.where(F.col("email").isNotNull())
        .groupBy("email")
        .agg(F.count(F.lit(1)).alias("n_rows"), F.min("id").alias("min_id"))
        .where(F.col("n_rows") > 1)
    )


def email_case_collisions(address: DataFrame) -> DataFrame:
    """Lower-cased e-mails with at least two distinct exact spellings."""
    return (
        address.where(F.col("email").isNotNull())
        .groupBy(F.lower("email").alias("folded"))
        .agg(F.count_distinct("email").alias("n_spellings"), F.count(F.lit(1)).alias("n_rows"))
        .where(F.col("n_spellings") >= 2)
    )


def malformed_emails(address: DataFrame) -> DataFrame:
    """Address records whose e-mail is NULL or fails the subscriber pattern."""
    reason = F.when(F.col("email").isNull(), F.lit("null")).when(
        ~is_subscriber_email("email"), F.lit("pattern")
    )
    return address.select("id", "email", reason.alias("reason")).where(F.col("reason").isNotNull())


def _unknown_codes(df: DataFrame, column: str, known: dict[int, str], field: str) -> DataFrame:
    return (
        df.where(F.col(column).isNull() | ~F.col(column).isin(list(known)))
        .groupBy(label_text(column).alias("code"))
        .agg(F.count(F.lit(1)).alias("n_rows"))
        .select(F.lit(field).alias("field"), "code", "n_rows")
    )


def unknown_enum_codes(membership: DataFrame, list_request: DataFrame) -> DataFrame:
    """Role and request-type codes outside the known enumerations, with their frequency."""
    return _unknown_codes(membership, "role", ROLE_NAMES, "role").unionByName(
        _unknown_codes(list_request, "request_type", REQUEST_TYPE_NAMES, "request_type")
    )


def duplicate_membership_rows(membership: DataFrame) -> DataFrame:
    """Membership rows stored more than once, identical in every column (NULLs equal)."""
    return (
        membership.groupBy(*membership.columns)
        .agg(F.count(F.lit(1)).alias("copies"))
        .where(F.col("copies") > 1)
        .select("id", "list_id", "copies")
    )


def users_without_addresses(mail_user: DataFrame, address: DataFrame) -> DataFrame:
    """User records that own no address record."""
    owners = address.where(F.col("user_id").isNotNull()).select(F.col("user_id").alias("id")).distinct()
    return mail_user.join(owners, "id", "left_anti").select("id", "display_name").distinct()


_EDGE_SPACE = r"^\s+|\s+$"


def header_rule_variants(headermatch: DataFrame) -> DataFrame:
    """Header names written in more than one spelling (case, surrounding white space)."""
    return (
        headermatch.where(F.col("header").isNotNull())
        .groupBy(F.lower(F.regexp_replace("header", _EDGE_SPACE, "")).alias("normalized"))
        .agg(F.count_distinct("header").alias("n_spellings"), F.count(F.lit(1)).alias("n_rules"))
        .where(F.col("n_spellings") >= 2)
    )


def membership_dedup(membership: DataFrame) -> DataFrame:
    """Distinct membership rows, every column as stored."""
    return membership.distinct()
