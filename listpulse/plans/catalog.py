"""The ordered catalog of measurement families a scrape computes.

A family has a name, help text, its label names and a function from the scrape
context to its labelled result. The catalog order is the order in which a
scrape computes and reports families. The context builds each shared
aggregate once, so families that read the same table share one scan.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Callable
from dataclasses import dataclass
from functools import cached_property

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from listpulse.functions.labels import ROLE_MEMBER, role_name, series_text
from listpulse.operators import counts, subscribers, timestamps
from listpulse.operators.filters import FilterSet
from listpulse.sources.tables import Tables


@dataclass
class ScrapeContext:
    """Tables, instant and filters of one scrape, with its shared aggregates."""

    spark: SparkSession
    tables: Tables
    as_of: dt.datetime
    filters: FilterSet

    @cached_property
    def host_counts(self) -> DataFrame:
        return counts.list_host_counts(self.tables["mailinglist"])

    @cached_property
    def role_counts(self) -> DataFrame:
        return counts.membership_role_counts(self.tables["membership"])

    @cached_property
    def address_counts(self) -> DataFrame:
        return counts.address_counts(self.tables["address"])

    @cached_property
    def token_counts(self) -> DataFrame:
        return counts.token_counts(self.tables["pended"], self.as_of)

    @cached_property
    def list_epochs(self) -> DataFrame:
        return timestamps.list_epochs(self.tables["mailinglist"])


@dataclass(frozen=True)
class Family:
    name: str
    help: str
    labels: tuple[str, ...]
    compute: Callable[[ScrapeContext], DataFrame]
    # Families over tables an export may lack appear only when the table opens.
    optional_table: str | None = None


FAMILIES: tuple[Family, ...] = (
    Family("domains_total", "Configured mail domains.", (),
           lambda c: counts.count_rows(c.tables["mail_domain"])),
    Family("lists_total", "Mailing lists per mail host.", ("domain",),
           lambda c: counts.lists_total(c.tables["mailinglist"], c.host_counts)),
    Family("members_total", "Membership rows per list and role.", ("list_id", "role"),
           lambda c: counts.members_total(c.tables["membership"], c.role_counts)),
    Family("users_total", "User records.", (),
           lambda c: counts.count_rows(c.tables["mail_user"])),
    Family("pending_requests_total", "Moderation requests per list and type.", ("list_id", "type"),
           lambda c: counts.pending_requests_total(c.tables["list_request"], c.tables["mailinglist"])),
    Family("bouncing_members_total", "Regular members with a positive bounce score, per list.", ("list_id",),
           lambda c: counts.bouncing_members_total(c.tables["membership"], c.role_counts)),
    Family("bounce_events_total", "Bounce events per list and processed flag.", ("list_id", "processed"),
           lambda c: counts.bounce_events_total(c.tables["bounceevent"])),
    Family("bans_total", "Bans per scope, site-wide or list.", ("scope",),
           lambda c: counts.bans_total(c.tables["ban"])),
    Family("header_matches_total", "Header-match rules per header name.", ("header",),
           lambda c: counts.header_matches_total(c.tables["headermatch"])),
    Family("content_filters_total", "Content-filter rules.", (),
           lambda c: counts.count_rows(c.tables["contentfilter"]), optional_table="contentfilter"),
    Family("acceptable_aliases_total", "Acceptable alias entries.", (),
           lambda c: counts.count_rows(c.tables["acceptablealias"]), optional_table="acceptablealias"),
    Family("lists_emergency_total", "Lists in emergency moderation.", (),
           lambda c: counts.lists_emergency_total(c.tables["mailinglist"], c.host_counts)),
    Family("addresses_total", "Stored e-mail address records.", (),
           lambda c: counts.addresses_total(c.tables["address"], c.address_counts)),
    Family("addresses_verified_total", "Address records with a verification time.", (),
           lambda c: counts.addresses_verified_total(c.tables["address"], c.address_counts)),
    Family("pending_tokens_total", "Confirmation tokens not yet expired.", (),
           lambda c: counts.pending_tokens_total(c.tables["pended"], c.as_of, c.token_counts)),
    Family("pending_tokens_expired_total", "Expired confirmation tokens still stored.", (),
           lambda c: counts.pending_tokens_expired_total(c.tables["pended"], c.as_of, c.token_counts)),
    Family("messages_total", "Messages in the message store.", (),
           lambda c: counts.count_rows(c.tables["message"]), optional_table="message"),
    Family("workflow_states_total", "Stored subscription workflow states per step.", ("step",),
           lambda c: counts.workflow_states_total(c.tables["workflowstate"])),
    Family("list_last_post_timestamp", "Unix time of each list's last post, 0 if it never posted.", ("list_id",),
           lambda c: c.list_epochs.select("list_id", c.list_epochs["last_post_epoch"].alias("value"))),
    Family("list_created_timestamp", "Unix time of each list's creation, 0 if unknown.", ("list_id",),
           lambda c: c.list_epochs.select("list_id", c.list_epochs["created_epoch"].alias("value"))),
    Family("filtered_members_total",
           "Distinct verified subscriber e-mails on at least one list outside the filter's exclusions.",
           ("filter",),
           lambda c: subscribers.filtered_member_counts(
               c.spark, c.tables["membership"], c.tables["address"], c.filters)),
)

HEALTH_FAMILIES: tuple[tuple[str, str], ...] = (
    ("exporter_up", "Whether the scrape succeeded (1) or failed (0)."),
    ("scrape_duration_seconds", "Wall time of the scrape in seconds."),
)

FAMILY_POSITION: dict[str, int] = {
    **{f.name: i for i, f in enumerate(FAMILIES)},
    **{name: len(FAMILIES) + i for i, (name, _) in enumerate(HEALTH_FAMILIES)},
}

FAMILY_HELP: dict[str, str] = {**{f.name: f.help for f in FAMILIES}, **dict(HEALTH_FAMILIES)}


def _sample(metric: str, labels: dict[str, Column], value: Column, keep: Column | None = None) -> Column:
    s = F.struct(
        F.lit(metric).alias("metric"),
        series_text(labels).alias("series"),
        value.cast("double").alias("value"),
    )
    return s if keep is None else F.when(keep, s)


def _explode_samples(df: DataFrame, samples: list[Column]) -> DataFrame:
    """Several families from the rows of one aggregate, in one plan branch.

    Deriving each family in its own union branch would let the optimiser prune
    each branch's columns differently and scan the table once per family; one
    branch that emits several samples per row keeps a single scan and shuffle.
    """
    return (
        df.select(F.explode(F.array(*samples)).alias("s"))
        .where(F.col("s").isNotNull())
        .select("s.metric", "s.series", "s.value")
    )


def _membership_samples(c: ScrapeContext) -> DataFrame:
    rc = c.role_counts
    return _explode_samples(rc, [
        _sample("members_total", {"list_id": F.col("list_id"), "role": role_name("role")}, F.col("n")),
        _sample("bouncing_members_total", {"list_id": F.col("list_id")}, F.col("n_bouncing"),
                (F.col("role") == ROLE_MEMBER) & (F.col("n_bouncing") > 0)),
    ])


def _address_samples(c: ScrapeContext) -> DataFrame:
    return _explode_samples(c.address_counts, [
        _sample("addresses_total", {}, F.col("n_addresses")),
        _sample("addresses_verified_total", {}, F.col("n_verified")),
    ])


def _token_samples(c: ScrapeContext) -> DataFrame:
    return _explode_samples(c.token_counts, [
        _sample("pending_tokens_total", {}, F.col("n_pending")),
        _sample("pending_tokens_expired_total", {}, F.col("n_expired")),
    ])


def _list_time_samples(c: ScrapeContext) -> DataFrame:
    return _explode_samples(c.list_epochs, [
        _sample("list_last_post_timestamp", {"list_id": F.col("list_id")}, F.col("last_post_epoch")),
        _sample("list_created_timestamp", {"list_id": F.col("list_id")}, F.col("created_epoch")),
    ])


# Families computed together from one scan in a full snapshot.
SHARED_SCANS: tuple[tuple[tuple[str, ...], Callable[[ScrapeContext], DataFrame]], ...] = (
    (("members_total", "bouncing_members_total"), _membership_samples),
    (("addresses_total", "addresses_verified_total"), _address_samples),
    (("pending_tokens_total", "pending_tokens_expired_total"), _token_samples),
    (("list_last_post_timestamp", "list_created_timestamp"), _list_time_samples),
)
