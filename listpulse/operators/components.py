"""Connected components of a graph given as a table of links.

Alternating large-star and small-star steps (Kiveris et al., "Connected
Components in MapReduce and Beyond", 2014) rewire the links, never growing
their number, until every component is a star around its smallest node; that
takes O(log^2 n) rounds. Each step is written under the shared work folder,
which keeps the plan short and lets a lost executor recompute one step only.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from listpulse.session import work_path


def by_sorting(table: DataFrame) -> DataFrame:
    """Join ``table`` by sorting, never by a broadcast.

    A compressed file of ids or texts can look small enough to broadcast while its
    rows take many times that on Spark's driver, which has to hold them.
    """
    return table.hint("merge")


def _canonical(pairs: DataFrame, lo: str, hi: str) -> DataFrame:
    """Distinct undirected links ``(a, b)`` with ``a < b``; self-links dropped."""
    return (
        pairs.select(F.least(lo, hi).alias("a"), F.greatest(lo, hi).alias("b"))
        .where(F.col("a") != F.col("b"))
        .distinct()
    )


def _large_star(links: DataFrame) -> DataFrame:
    """Join every node's larger neighbours to the smallest node of its neighbourhood."""
    both = links.select(F.col("a").alias("u"), F.col("b").alias("v")).unionByName(
        links.select(F.col("b").alias("u"), F.col("a").alias("v"))
    )
    smallest = both.groupBy("u").agg(F.min("v").alias("v")).select("u", F.least("u", "v").alias("m"))
    # Every link (a, b) is a larger neighbour b of its smaller end a.
    return _canonical(links.join(by_sorting(smallest), F.col("a") == F.col("u")), "m", "b")


def _small_star(links: DataFrame) -> DataFrame:
    """Join every node and its smaller neighbours to the smallest of those neighbours."""
    smallest = links.groupBy(F.col("b").alias("u")).agg(F.min("a").alias("m"))
    rewired = links.join(by_sorting(smallest), F.col("b") == F.col("u")).select(F.col("m").alias("x"), F.col("a").alias("y"))
    centre = smallest.select(F.col("m").alias("x"), F.col("u").alias("y"))
    return _canonical(rewired.unionByName(centre), "x", "y")


def _fingerprint(links: DataFrame) -> tuple:
    """Equal for equal sets of links; two independent hashes make a chance match negligible."""
    hashes = [F.xxhash64("a", "b"), F.xxhash64("b", "a")]
    return tuple(links.agg(F.count(F.lit(1)), *[F.bit_xor(h) for h in hashes]).first())


def connected_components(links: DataFrame, left: str, right: str) -> DataFrame:
    """``(node, component)`` for every node of a link to another: the smallest node it can reach."""
    spark = links.sparkSession
    base = work_path(spark, "components")

    def written(df: DataFrame, name: str) -> DataFrame:
        path = f"{base}/{name}"
        df.write.parquet(path)
        return spark.read.schema(df.schema).parquet(path)

    edges = written(_canonical(links, left, right), "links")
    before, now, step = None, _fingerprint(edges), 0
    while now[0] and now != before:
        step += 1
        large = written(_large_star(edges), f"large-{step}")
        edges = written(_small_star(large), f"small-{step}")
        before, now = now, _fingerprint(edges)
    leaves = edges.select(F.col("b").alias("node"), F.col("a").alias("component"))
    return leaves.unionByName(edges.select(F.col("a").alias("node"), F.col("a").alias("component"))).distinct()
