"""Exact ranks and cumulative shares over whole columns, without a single-task window.

A window partitioned only by feature would send a whole column to one task. Instead:

1. count rows per distinct (group, value) -- map-side combining collapses repeats, so a
   value held by a third of all rows is still one row;
2. cut each group's distinct values into range buckets at approximate quantiles;
3. total the rows per bucket and turn those totals into offsets (a tiny table);
4. run the ordered window inside each (group, bucket) and add the bucket offset.

The result is exact: the approximate quantiles only decide how work is spread.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tidewater.session import shared_dir


#: Distinct values that one range bucket holds on average.
BUCKET_VALUES = 100_000


def value_positions(long: DataFrame, keys: list[str], value: str, buckets: int | None = None,
                    count: str | None = None) -> DataFrame:
    """For each distinct (keys, value): cnt, rows_before (rows of the group with a smaller value)
    and total (rows of the group). NULL values are ignored.

    The number of buckets follows the distinct values of the largest group, so that a task's
    share stays the same as data grows; ``buckets`` sets it directly. ``count`` names a column
    that says how often a row stands.
    """
    shared_dir(long.sparkSession)
    counts = (long.where(F.col(value).isNotNull()).groupBy(*keys, value)
              .agg((F.sum(count) if count else F.count(F.lit(1))).alias("cnt")).checkpoint(eager=True))
    if buckets is None:
        largest = counts.groupBy(*keys).count().agg(F.max("count")).first()[0] or 0
        buckets = -(-largest // BUCKET_VALUES)
    if buckets <= 1:
        bucketed = counts.withColumn("__b", F.lit(0))
    else:
        probs = [i / buckets for i in range(1, buckets)]
        bounds = counts.groupBy(*keys).agg(F.percentile_approx(value, probs, max(1000, 10 * buckets)).alias("__bounds"))
        # one row per group with a short array of limits
        bucketed = counts.join(F.broadcast(bounds), keys).withColumn(
            "__b", F.size(F.filter("__bounds", lambda b: b < F.col(value)))).drop("__bounds")
    offsets = bucketed.groupBy(*keys, "__b").agg(F.sum("cnt").alias("__bn"))
    wb = Window.partitionBy(*keys).orderBy("__b")
    offsets = offsets.select(
        *keys, "__b",
        (F.sum("__bn").over(wb) - F.col("__bn")).alias("__off"),
        F.sum("__bn").over(Window.partitionBy(*keys)).alias("total"),
    )
    joined = bucketed.join(F.broadcast(offsets), keys + ["__b"])
    wv = Window.partitionBy(*keys, "__b").orderBy(value).rowsBetween(Window.unboundedPreceding, -1)
    return joined.select(
        *keys, value, "cnt",
        (F.col("__off") + F.coalesce(F.sum("cnt").over(wv), F.lit(0))).cast("long").alias("rows_before"),
        F.col("total").cast("long").alias("total"),
    )


def average_ranks(long: DataFrame, keys: list[str], value: str, buckets: int | None = None,
                  count: str | None = None) -> DataFrame:
    """Rank of each distinct (keys, value), ties sharing the mean of their positions."""
    pos = value_positions(long, keys, value, buckets, count)
    return pos.withColumn("avg_rank", F.col("rows_before") + (F.col("cnt") + 1) / F.lit(2.0))


def global_row_number(df: DataFrame, order: list, name: str = "row_number", partitions: int | None = None) -> DataFrame:
    """1-based position of every row of ``df`` under the total order ``order``.

    Range-partitions by the order (sampled boundaries), numbers rows inside each sorted
    partition, and adds the counts of all earlier partitions. The numbered frame is
    checkpointed so that both uses see the same partitioning.
    """
    shared_dir(df.sparkSession)
    n_parts = partitions or int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    ranged = df.repartitionByRange(n_parts, *order).sortWithinPartitions(*order)
    numbered = ranged.withColumn("__pid", F.spark_partition_id()).withColumn(
        "__local", F.monotonically_increasing_id())
    numbered = numbered.checkpoint(eager=True)
    sizes = numbered.groupBy("__pid").agg(F.count(F.lit(1)).alias("__size"), F.min("__local").alias("__first"))
    sizes = sizes.select("__pid", "__first",
                         (F.sum("__size").over(Window.orderBy("__pid")) - F.col("__size")).alias("__before"))
    out = numbered.join(F.broadcast(sizes), "__pid")
    return out.withColumn(name, (F.col("__before") + F.col("__local") - F.col("__first") + 1).cast("long")) \
        .drop("__pid", "__local", "__first", "__before")
