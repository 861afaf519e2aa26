"""Column profiles: missing values, distinct values, frequency tables, top values.

Every profile reads its input once. Per-column counts come from one wide aggregate (no
shuffle beyond the partial/final split); distinct counts unpivot the columns and group by
(column, value), which map-side combining keeps small even for constant columns.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tidewater.functions.columns import is_missing


def _as_text(c: str, dtype: T.DataType):
    col = F.col(f"`{c}`")
    if isinstance(dtype, (T.DoubleType, T.FloatType)):
        # -0.0 and 0.0 are one value
        col = col + F.lit(0.0)
    return col.cast("string")


def missing_counts(df: DataFrame, table: str | None = None) -> DataFrame:
    """One row per column: position, rows, n_present, n_missing.

    Missing means NULL, NaN or ''. One aggregate pass, then an unpivot of its single row.
    """
    fields = df.schema.fields
    aggs = [F.count(F.lit(1)).alias("__rows")]
    for i, f in enumerate(fields):
        aggs.append(F.count_if(is_missing(f"`{f.name}`", f.dataType)).alias(f"__m{i}"))
    one = df.agg(*aggs)
    stack = ", ".join(f"'{f.name}', {i + 1}, __m{i}" for i, f in enumerate(fields))
    out = one.selectExpr("__rows AS rows", f"stack({len(fields)}, {stack}) AS (column, position, n_missing)")
    out = out.select(
        F.col("column"), F.col("position").cast("int").alias("position"), F.col("rows"),
        (F.col("rows") - F.col("n_missing")).alias("n_present"), F.col("n_missing"),
    )
    if table is not None:
        out = out.select(F.lit(table).alias("table"), "*")
    return out


def percent(n, total, digits: int = 2):
    """100 * n / total, rounded half-even."""
    return F.bround(F.try_divide(F.lit(100.0) * n, total), digits)


def column_profile(df: DataFrame) -> DataFrame:
    """Per column: position, n_present, n_missing, pct_missing (NULL when none), n_distinct.

    Columns are cast to text and unpivoted, then grouped by (column, value): the partial
    aggregate collapses repeats before the shuffle.
    """
    fields = df.schema.fields
    n = len(fields)
    parts = []
    for i, f in enumerate(fields):
        parts.append(f"'{f.name}'")
        parts.append(str(i + 1))
        parts.append(f"CASE WHEN __x{i} THEN NULL ELSE __v{i} END")
    cols = []
    for i, f in enumerate(fields):
        cols.append(_as_text(f.name, f.dataType).alias(f"__v{i}"))
        cols.append(is_missing(f"`{f.name}`", f.dataType).alias(f"__x{i}"))
    long = df.select(*cols).selectExpr(f"stack({n}, {', '.join(parts)}) AS (column, position, value)")
    per_value = long.groupBy("column", "position", "value").agg(F.count(F.lit(1)).alias("cnt"))
    prof = per_value.groupBy("column", "position").agg(
        F.sum(F.when(F.col("value").isNotNull(), F.col("cnt")).otherwise(0)).alias("n_present"),
        F.sum(F.when(F.col("value").isNull(), F.col("cnt")).otherwise(0)).alias("n_missing"),
        F.count("value").alias("n_distinct"),
    )
    names = df.sparkSession.createDataFrame([(f.name, i + 1) for i, f in enumerate(fields)], "column string, position int")
    prof = names.join(prof.drop("position"), "column", "left").na.fill(0)  # an empty table has its columns too
    rows = F.col("n_present") + F.col("n_missing")
    return prof.select(
        F.col("column"), F.col("position").cast("int").alias("position"),
        F.col("n_present").cast("long").alias("n_present"),
        F.col("n_missing").cast("long").alias("n_missing"),
        F.when(F.col("n_missing") > 0, percent(F.col("n_missing"), rows)).alias("pct_missing"),
        F.col("n_distinct").cast("long").alias("n_distinct"),
    )


def value_counts(df: DataFrame, columns: list[str], total=None) -> DataFrame:
    """Frequency table of each column: (column, value, n, pct, rank).

    NULL and '' values get no row but stay in the denominator, which is the row count of
    ``df`` unless ``total`` is given. rank orders values by n descending, then value.
    """
    if total is None:
        total = df.agg(F.count(F.lit(1))).scalar()
    stack = ", ".join(f"'{c}', CAST(`{c}` AS STRING)" for c in columns)
    long = df.selectExpr(f"stack({len(columns)}, {stack}) AS (column, value)")
    long = long.where(F.col("value").isNotNull() & (F.col("value") != ""))
    counts = long.groupBy("column", "value").agg(F.count(F.lit(1)).alias("n"))
    w = Window.partitionBy("column").orderBy(F.col("n").desc(), F.col("value").asc())
    return counts.select(
        "column", "value", "n", percent(F.col("n"), total).alias("pct"),
        F.row_number().over(w).cast("int").alias("rank"),
    )


def top_values(df: DataFrame, column: str, k: int) -> DataFrame:
    """The ``k`` most frequent non-NULL values of ``column`` (ties by value): (value, n)."""
    counts = df.where(F.col(column).isNotNull()).groupBy(F.col(column).alias("value")).agg(
        F.count(F.lit(1)).alias("n"))
    return counts.orderBy(F.col("n").desc(), F.col("value").asc()).limit(k)


def collapse_rare(df: DataFrame, column: str, k: int, out: str | None = None, other: str = "Other") -> DataFrame:
    """Keep the ``k`` most frequent values of ``column``; all others, NULL included, become ``other``.

    The kept list has at most ``k`` rows, so it is broadcast.
    """
    out = out or column
    kept = top_values(df, column, k).select(F.col("value").alias("__kept"))
    joined = df.join(F.broadcast(kept), F.col(column) == F.col("__kept"), "left")
    result = joined.withColumn(out, F.coalesce(F.col("__kept"), F.lit(other))).drop("__kept")
    return result


def approx_cardinality(tables: dict[str, DataFrame], rsd: float = 0.01) -> DataFrame:
    """HyperLogLog++ distinct counts of every column of each table: (table, column, approx_distinct).

    The tables are unpivoted to (table, column, value) and grouped by (table, column), so one
    sketch buffer layout serves all columns and only one sketch per group and task is
    shuffled. ``rsd`` is the relative standard deviation of each estimate.
    """
    parts = []
    for name, df in tables.items():
        stack = ", ".join(f"'{f.name}', CAST(`{f.name}` AS STRING)" for f in df.schema.fields)
        parts.append(df.selectExpr(f"'{name}' AS table", f"stack({len(df.columns)}, {stack}) AS (column, value)"))
    long = parts[0]
    for p in parts[1:]:
        long = long.unionByName(p)
    return long.groupBy("table", "column").agg(
        F.approx_count_distinct("value", rsd).cast("long").alias("approx_distinct"))
