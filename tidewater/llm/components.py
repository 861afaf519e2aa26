"""Connected components of a link table."""

from __future__ import annotations

from pyspark.sql import DataFrame, Row
from pyspark.sql import functions as F

from tidewater.llm.store import stored


def components(links: DataFrame) -> DataFrame:
    """(id, component): the smallest id that each linked id can reach.

    ``links`` has a and b, in any direction. Each round hangs every neighbour of an id on the
    smallest id around it, first the larger neighbours, then the smaller ones, until only stars
    are left. Rounds grow with the logarithm of the longest chain. Groups are only reduced to
    their minimum, so no neighbourhood is collected.
    """
    edges = stored(links.filter("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct(), "links")
    before = _mark(edges)
    while True:
        both = edges.select("a", "b").union(edges.select("b", "a"))
        lowest = both.groupBy("a").agg(F.least(F.col("a"), F.min("b")).alias("low"))
        larger = both.filter("b > a").join(lowest, "a").select(F.col("b").alias("a"), F.col("low").alias("b"))
        larger = stored(larger.filter("a <> b").distinct(), "links")
        lowest = larger.groupBy("a").agg(F.min("b").alias("low"))
        smaller = larger.join(lowest, "a").select(F.when(F.col("b") == F.col("low"), F.col("a")).otherwise(F.col("b")).alias("a"), F.col("low").alias("b"))
        after = stored(smaller.filter("a <> b").distinct(), "links")
        now = _mark(after)
        if now == before:
            return after.groupBy("a").agg(F.min("b").alias("component")).select(F.col("a").alias("id"), "component").union(
                after.select("b", "b").distinct())
        edges, before = after, now


def _mark(links: DataFrame) -> Row:
    """Count and sum of hashes, by which two tables of distinct links are compared."""
    return links.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
