"""E-mail addresses one typing error apart.

An edit touches one place of a text, so all blocks of letters but one are the
same in both texts. Every text is entered in an index once without each of its
blocks, and only texts that share an entry are compared. Blocks lie closer
together at the front, as addresses end in a domain that says little. Texts of
large groups, which agree in all that is typical of them, are entered once more
without each single letter.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

# Where the blocks of a text begin and end, in sixths of its length.
BLOCKS = ((0, 1), (1, 2), (2, 3), (3, 6))
# Up to this size all members of a group are compared with each other.
SMALL_GROUP = 64


def _without_block(block: tuple[int, int], length: Column) -> Column:
    """The hash of the e-mail without the block, which lies as in a text of ``length`` letters."""
    start, end = (F.floor(length * sixths / 6).cast("int") for sixths in block)
    return F.xxhash64(F.lit(block[0]), F.left("email", start), F.right("email", length - end))


def block_entries(texts: DataFrame) -> DataFrame:
    """``(rest, email, verified)``: each text without each block, as long as it is and as if a letter had been added."""
    rests = [_without_block(block, F.length("email") - added) for block in BLOCKS for added in (0, 1)]
    return texts.select(F.explode(F.array_distinct(F.array(*rests))).alias("rest"), "email", "verified")


def letter_entries(texts: DataFrame) -> DataFrame:
    """``(rest, email, verified)``: each text as it is, and without each of its letters."""

    def without(place: Column) -> Column:
        return F.xxhash64(F.concat(F.left("email", place - 1), F.right("email", F.length("email") - place)))

    rests = F.transform(F.sequence(F.lit(0), F.length("email")), without)
    return texts.select(F.explode(F.array_distinct(rests)).alias("rest"), "email", "verified")


def _twins_within(entries: DataFrame, last: int) -> DataFrame:
    """Twins with the same rest, each text compared with those up to ``last`` places behind it."""
    behind = Window.partitionBy("rest").orderBy("email").rowsBetween(1, last)
    # Two lists, as a list of pairs would have each text shuffled twice.
    others = [F.collect_list(name).over(behind).alias(alias) for name, alias in (("email", "twin"), ("verified", "twin_verified"))]
    pairs = entries.select("rest", "email", "verified", *others).select("email", "verified", F.inline(F.arrays_zip("twin", "twin_verified")))
    return pairs.where(F.levenshtein("email", "twin", 1) == 1).select("email", "twin", F.col("verified").alias("email_verified"), "twin_verified")


def typo_twins(address: DataFrame) -> DataFrame:
    """``(email, twin, email_verified, twin_verified)`` for each pair of lower-case e-mails one edit apart.

    An edit inserts, deletes or replaces one character. ``email`` is the smaller
    text in byte order. An e-mail counts as verified if any of its rows is.
    Null e-mails have no twins.
    """
    texts = (
        address.where("email IS NOT NULL")
        .groupBy(F.lower("email").alias("email"))
        .agg(F.max(F.col("verified_on").isNotNull()).alias("verified"))
    )
    entries = block_entries(texts)
    members = F.count(F.lit(1)).over(Window.partitionBy("rest"))
    crowded = entries.withColumn("members", members).where(F.col("members") > SMALL_GROUP).select("email", "verified").distinct()
    near = _twins_within(entries, SMALL_GROUP - 1).unionByName(_twins_within(letter_entries(crowded), Window.unboundedFollowing))
    # Texts are sorted within a group, so each pair comes in one order.
    return near.distinct()
