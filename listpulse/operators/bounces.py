"""Bounce reports: score distribution, daily events, backlog, reporting delay, bans that apply."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from listpulse.functions.labels import ROLE_MEMBER, flag_text, label_text
from listpulse.functions.timefns import micros_between
from listpulse.operators.history import scrape_outcomes


def bounce_score_histogram(membership: DataFrame) -> DataFrame:
    """Regular memberships per bounce score; NULL is its own row."""
    return (
        membership.where(F.col("role") == ROLE_MEMBER)
        .groupBy("bounce_score")
        .agg(F.count(F.lit(1)).alias("n_rows"))
    )


def bounce_events_daily(bounceevent: DataFrame) -> DataFrame:
    """Bounce events per calendar day of ``event_time`` and processed flag."""
    return bounceevent.groupBy(
        F.to_date("event_time").alias("day"), flag_text("processed").alias("processed")
    ).agg(F.count(F.lit(1)).alias("n_events"))


def unprocessed_bounce_backlog(bounceevent: DataFrame) -> DataFrame:
    """Per list, bounce events not processed (false or NULL) and the oldest of them."""
    return (
        bounceevent.where(~F.coalesce(F.col("processed"), F.lit(False)))
        .groupBy(label_text("list_id").alias("list_id"))
        .agg(F.count(F.lit(1)).alias("n_unprocessed"), F.min("event_time").alias("oldest_event"))
    )


# A pattern that must end in "@" and a plain domain, and has nothing that could make this end optional.
DOMAIN_PATTERN = r"^(?!.*(?:\||\(\?|\\Q)).*@((?:[A-Za-z0-9-]|\\[.-])+)\$?$"


# What a pattern must begin with: letters as they are, none of them optional or repeated.
START_PATTERN = r"(?s)^(?!.*(?:\||\(\?|\\Q))\^((?:[A-Za-z0-9_@-]|\\[._@+-]){0,12})(?![*?{+])"


def _folded(text: Column) -> Column:
    """Equal for texts that differ in case only; upper case first, as some letters share only that."""
    return F.lower(F.upper(F.translate(text, "\u0130", "I")))


def _pattern_hits(addresses: DataFrame, bans: DataFrame) -> DataFrame:
    """``(address_id, email, ban_id, ban_list)`` for every regular expression that an address matches as a whole.

    Most patterns ban a domain, or names that begin alike: they meet only the
    addresses with that domain and beginning. What a pattern looks like decides,
    not how many there are; patterns that require neither have to be tested
    against every address. Equal patterns and equal addresses are tested once.
    The list server writes named groups in its own way; a pattern that cannot be
    read matches nothing.
    """
    matches = F.expr("email RLIKE pattern")
    plain = F.regexp_replace("ban_email", r"\(\?P<\w+>", "(")
    literal = lambda shape: _folded(F.replace(F.regexp_extract("ban_email", shape, 1), F.lit("\\"), F.lit("")))
    rules = bans.select("ban_email").distinct().select(
        "ban_email",
        # Java's own reading; null for a text that is no pattern.
        F.try_reflect(F.lit("java.util.regex.Pattern"), F.lit("compile"), F.concat(F.lit("(?iu)\\A(?:"), plain, F.lit(")\\z"))).alias("pattern"),
        literal(DOMAIN_PATTERN).alias("domain"), literal(START_PATTERN).alias("start"),
    ).where("pattern IS NOT NULL")
    placed = rules.withColumns({"by_domain": F.col("domain") != "", "size": F.length("start")})
    anchored = placed.where("by_domain OR size > 0")
    # At most two for each length of a beginning.
    forms = F.broadcast(anchored.select("by_domain", "size").distinct())
    emails = addresses.select("email").distinct()
    keyed = emails.join(forms).select(
        "email", "by_domain", "size",
        F.when(F.col("by_domain"), _folded(F.substring_index("email", "@", -1))).otherwise("").alias("domain"),
        F.substring(_folded(F.col("email")), F.lit(1), F.col("size")).alias("start"),
    )
    hits = keyed.join(anchored, ["by_domain", "size", "domain", "start"]).where(matches).select("email", "ban_email")
    others = emails.join(placed.where("NOT by_domain AND size = 0"), matches).select("email", "ban_email")
    found = hits.unionByName(others).join(bans, "ban_email")
    return addresses.join(found, "email").select("address_id", "email", "ban_id", "ban_list")


def banned_members_present(membership: DataFrame, address: DataFrame, ban: DataFrame) -> DataFrame:
    """``(membership_id, ban_id, list_id, email)`` for each ban that applies and matches.

    A ban applies when it is site-wide (NULL list_id) or names the membership's
    list. A ban e-mail starting with ``^`` is a regular expression matching the
    whole address, ignoring case; any other must equal the address ignoring case.
    Bans meet addresses first, and only the addresses they hit meet memberships.
    """
    addresses = address.where(F.col("email").isNotNull()).select(F.col("id").alias("address_id"), "email")
    bans = ban.select(F.col("id").alias("ban_id"), F.col("email").alias("ban_email"), F.col("list_id").alias("ban_list"))
    is_pattern = F.startswith("ban_email", F.lit("^"))
    equal = addresses.withColumn("folded", F.lower("email")).join(
        bans.where(~is_pattern).withColumn("folded", F.lower("ban_email")), "folded"
    )
    hits = equal.select("address_id", "email", "ban_id", "ban_list").unionByName(
        _pattern_hits(addresses, bans.where(is_pattern))
    )
    members = membership.select(F.col("id").alias("membership_id"), "list_id", "address_id")
    applies = F.col("ban_list").isNull() | (F.col("ban_list") == F.col("list_id"))
    return members.join(hits, "address_id").where(applies).select("membership_id", "ban_id", "list_id", "email").distinct()


def bounce_events_by_recipient_domain(bounceevent: DataFrame) -> DataFrame:
    """Bounce events per recipient domain and processed flag.

    The domain is the lower-cased text after the last ``@`` of the bounced
    e-mail; an e-mail that is NULL or has no ``@`` is labelled ``None``. A
    spike concentrated on one domain points at that provider rather than at
    the list server.
    """
    email = F.col("email")
    domain = F.when(email.contains("@"), F.lower(F.substring_index(email, "@", -1)))
    return bounceevent.groupBy(
        label_text(domain).alias("domain"), flag_text("processed").alias("processed")
    ).agg(F.count(F.lit(1)).alias("n_events"))


def _hourly_scrapes(times: DataFrame, h: DataFrame) -> DataFrame:
    """For every hour with a scrape or one of ``times``: its scrapes, and what comes after it.

    A scrape is ``(at, up, failed_before)``, the last being the number of failed
    scrapes before it. ``later`` is the first scrape after the hour, ``later_up``
    the first healthy one. One row for each hour, whatever the number of events.
    """
    scrapes = scrape_outcomes(h).withColumnRenamed("snapshot_ts", "at")
    before = Window.orderBy("at").rowsBetween(Window.unboundedPreceding, -1)
    scrapes = scrapes.withColumn("failed_before", F.coalesce(F.sum((~F.col("up")).cast("bigint")).over(before), F.lit(0)))
    scrape = F.struct("at", "up", "failed_before")
    hourly = scrapes.groupBy(F.date_trunc("hour", "at").alias("hour")).agg(
        F.array_sort(F.collect_list(scrape)).alias("scrapes"),
        F.min(scrape).alias("first"),
        F.min(F.when(F.col("up"), scrape)).alias("first_up"),
    )
    after = Window.orderBy("hour").rowsBetween(1, Window.unboundedFollowing)
    hours = times.select(F.date_trunc("hour", "event_time").alias("hour")).distinct()
    return hours.join(hourly, "hour", "full_outer").select(
        "hour", "scrapes", F.min("first").over(after).alias("later"), F.min("first_up").over(after).alias("later_up")
    )


def bounce_reporting_delay(bounceevent: DataFrame, h: DataFrame) -> DataFrame:
    """``(event_id, list_id, event_time, seen_ts, delay_seconds, missed_scrapes)`` for each bounce event.

    ``seen_ts`` is the first healthy scrape at or after the event, null if there
    is none yet; ``missed_scrapes`` counts the failed ones up to then. Events meet
    the scrapes of their own hour in an equal join, so none meets them all.
    """
    events = bounceevent.dropDuplicates(["id"]).select(F.col("id").alias("event_id"), "list_id", "event_time")
    n_failed = scrape_outcomes(h).agg(F.count_if(~F.col("up")).alias("n_failed"))
    placed = events.withColumn("hour", F.date_trunc("hour", "event_time")).join(_hourly_scrapes(bounceevent, h), "hour", "left")
    following = F.filter("scrapes", lambda s: s["at"] >= F.col("event_time"))
    healthy = F.filter(following, lambda s: s["up"])
    found = placed.select(
        "event_id", "list_id", "event_time",
        F.coalesce(F.get(following, F.lit(0)), "later").alias("next"), F.coalesce(F.get(healthy, F.lit(0)), "later_up").alias("seen"),
    )
    # A single row.
    until = F.coalesce("seen.failed_before", "n_failed")
    return found.join(F.broadcast(n_failed)).select(
        "event_id", "list_id", "event_time",
        F.col("seen.at").alias("seen_ts"),
        (micros_between(F.col("event_time"), F.col("seen.at")) / F.lit(1e6)).alias("delay_seconds"),
        F.coalesce(until - F.col("next.failed_before"), F.lit(0)).cast("bigint").alias("missed_scrapes"),
    )
