"""Recognise known licence texts by the digest of their canonical form.

Texts are compared after removing what copies of one licence differ in: case,
punctuation, line breaks, lines that name a holder and equivalent spellings.
Equal canonical texts have equal digests, so one hash join finds them however
many texts are known. A document is looked up as a whole; its paragraphs and
lines are looked up too, since works often state their licence in a notice.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from listpulse.llm.licence_texts import KNOWN_DIGESTS, KNOWN_TEXTS
from listpulse.llm.tables import read_table, whole_text

# Lines that only name the holder of the rights: a year, a sign, a blank to fill in or a name follows. A line of the
# licence itself may start with the same word after re-wrapping ("copyright notice and this permission notice").
HOLDER_LINE = (
    r"(?m)^[^\p{L}\p{N}\n(©]*(?:"
    r"(?i:copyright)[ \t]*(?:\([cC]\)|©|[0-9<\[{]|(?i:by)\b)[^\n]*"
    r"|(?:\([cC]\)|©)[ \t]*(?:[0-9<\[{]|(?i:copyright)\b)[^\n]*"
    r"|(?:Copyright|COPYRIGHT)(?! and\b)(?: (?!(?i:licen[cs]e|notice|holder|owner|law))(?:\p{Lu}[^\s]*|and|of))+[ \t]*"
    r"|(?i:all rights reserved)[^\p{L}\p{N}\n]*)$"
)
# (written, canonical), in lower case and without punctuation.
EQUIVALENT_SPELLINGS = (
    ("licence", "license"),
    ("sub license", "sublicense"),
    ("non infringement", "noninfringement"),
    ("merchantibility", "merchantability"),
    ("organisation", "organization"),
    ("favour", "favor"),
    ("whilst", "while"),
    ("https", "http"),
)


def canonical(text: Column) -> Column:
    """A text without case, punctuation and holders, with its line breaks."""
    plain = F.lower(F.regexp_replace(F.regexp_replace(text, r"\r\n?", "\n"), HOLDER_LINE, ""))
    return F.regexp_replace(plain, r"[^\p{L}\p{N}\n]+", " ")


def digest(plain: Column) -> Column:
    """The digest of a canonical text or a part of one, wherever its lines break."""
    plain = F.trim(F.regexp_replace(plain, r"\s+", " "))
    for written, usual in EQUIVALENT_SPELLINGS:
        plain = F.replace(plain, F.lit(written), F.lit(usual))
    return F.sha2(plain, 256)


def known_digests(spark: SparkSession, texts: Sequence[tuple[str, str]], digests: Mapping[str, str]) -> DataFrame:
    """``(known_digest, known)``: the licence of each canonical text, given as a text or by its digest."""
    table = spark.createDataFrame(list(texts), "licence string, text string")
    table = table.select("licence", digest(canonical(F.col("text"))).alias("known_digest"))
    listed = spark.createDataFrame([(licence, value) for value, licence in digests.items()], table.schema)
    return table.unionByName(listed).groupBy("known_digest").agg(F.min("licence").alias("known"))


def find_licences(
    docs: DataFrame, texts: Sequence[tuple[str, str]] = KNOWN_TEXTS, digests: Mapping[str, str] = KNOWN_DIGESTS
) -> DataFrame:
    """``(doc_id, text_sha256, licence, stated)`` for every row of ``docs``.

    ``text_sha256`` is the digest of the canonical text; ``licence`` is set if
    the whole text is a known one; ``stated`` lists the licences that single
    paragraphs or lines name. Null texts count as empty: they have the digest of
    the empty text and no licence. Repeated rows all stay.
    """
    plain = docs.select("doc_id", canonical(whole_text()).alias("plain"))
    parts = F.array_distinct(F.concat(F.split("plain", r"\n\s*\n"), F.split("plain", r"\n")))
    # The text's own digest is taken before its parts become rows, not again for each of them.
    texts_once = plain.select("doc_id", digest(F.col("plain")).alias("text_sha256"), F.concat(F.array(F.lit(None).cast("string")), parts).alias("parts"))
    # No text is without parts; the outer form spares Spark a filter that would work out the parts a second time.
    rows = texts_once.select("doc_id", "text_sha256", F.explode_outer("parts").alias("part"))
    # The null part stands for the text as a whole. The known texts come from the caller's program and are few.
    looked_up = rows.withColumn("known_digest", F.coalesce(digest(F.col("part")), "text_sha256")).join(
        F.broadcast(known_digests(docs.sparkSession, texts, digests)), "known_digest", "left"
    )
    # Nearly all parts name nothing and end here, before the rows of a text meet again.
    found = looked_up.where("part IS NULL OR known IS NOT NULL").groupBy("doc_id", "text_sha256").agg(
        F.count_if(F.col("part").isNull()).cast("int").alias("copies"),
        F.max(F.when(F.col("part").isNull(), F.col("known"))).alias("licence"),
        F.array_sort(F.collect_set(F.when(F.col("part").isNotNull(), F.col("known")))).alias("stated"),
    )
    return found.select("doc_id", "text_sha256", "licence", "stated", F.explode(F.sequence(F.lit(1), "copies")).alias("copy")).drop("copy")


def licence_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Look up every document of the corpus among the known licence texts."""
    return find_licences(read_table(spark, tables_dir, "documents").select("doc_id", "text"))
