"""Removal of repeated runs of three lines, found by overlapping windows."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidewater.llm.columns import bound

WIDTH = 3


def _lines(text: Column) -> Column:
    return F.split(text, "\n")


def _solid(lines: Column) -> Column:
    """(at, line) of the lines that are not blank, trimmed."""
    return F.filter(F.transform(lines, lambda line, i: F.struct(i.alias("at"), F.trim(line, F.lit(" \t\r\x0b\x0c")).alias("line"))),
                    lambda x: x.line != "")


def repeated_windows(docs: DataFrame) -> DataFrame:
    """Windows (doc_id, start) that occur earlier: in a smaller doc_id, or further up.

    A window is three consecutive lines, blank ones left out; ``start`` counts such lines from
    0. Only two 64-bit hashes of each window are moved.
    """
    def hashed(lines: Column) -> Column:
        starts = F.when(F.size(lines) >= WIDTH, F.sequence(F.lit(0), F.size(lines) - WIDTH))
        three = lambda i: F.slice(lines, i + 1, WIDTH)
        return F.transform(starts, lambda i: F.struct(i.alias("start"), F.xxhash64(three(i)).alias("h"), F.xxhash64(F.lit(7), three(i)).alias("g")))

    lines = F.transform(_solid(_lines(F.col("text"))), lambda x: x.line)
    windows = (docs.filter("doc_id is not null").select("doc_id", F.explode(bound(lines, hashed)).alias("w"))
               .select("doc_id", "w.*"))
    place = F.struct("doc_id", "start")
    first = windows.groupBy("h", "g").agg(F.min(place).alias("first"), F.max(place).alias("last")).filter("first < last")
    return windows.join(first.drop("last"), ["h", "g"]).filter(place > F.col("first")).select("doc_id", "start")


def dedup_lines(docs: DataFrame) -> DataFrame:
    """Cut every later occurrence of three consecutive lines out of ``text``.

    Repeated windows may overlap; all lines that any of them covers go, and blank lines stay.
    Adds n_lines and n_removed. Texts with fewer than three non-blank lines hold no window and
    stay as they are, like NULL texts; a text may end up empty. Rows without doc_id are left
    alone; rows that repeat a doc_id and text are treated alike. Other columns are kept.
    """
    starts = repeated_windows(docs).groupBy("doc_id").agg(F.collect_set("start").alias("__starts"))

    def cut(lines: Column) -> Column:
        """(n_removed, text) of the lines that no repeated window covers."""
        covered = bound(F.transform(_solid(lines), lambda x: x.at),
                        lambda places: F.array_distinct(F.flatten(F.transform("__starts", lambda s: F.slice(places, s + 1, WIDTH)))))
        kept = F.array_except(F.sequence(F.lit(0), F.size(lines) - 1), covered)
        return bound(kept, lambda at: F.struct((F.size(lines) - F.size(at)).alias("n"),
                                               F.array_join(F.transform(at, lambda i: F.get(lines, i)), "\n").alias("text")))

    return (docs.join(starts, "doc_id", "left")
            .withColumn("__cut", F.when(F.col("__starts").isNotNull(), bound(_lines(F.col("text")), cut)))
            .withColumn("n_lines", F.when(F.col("text").isNull(), 0).otherwise(F.size(_lines(F.col("text")))).cast("long"))
            .withColumn("n_removed", F.coalesce("__cut.n", F.lit(0)).cast("long"))
            .withColumn("text", F.coalesce("__cut.text", "text"))
            .select(*docs.columns, *[c for c in ("n_lines", "n_removed") if c not in docs.columns]))
