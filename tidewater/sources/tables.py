"""Reading and writing tables.

Inputs are Parquet files named after their table inside a data folder. CSV input (the raw
export format of both workloads) is read with options that keep quoted newlines and doubled
quotes intact, and is best converted to Parquet once, since a multi-line CSV file cannot be
split across tasks.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tidewater.sources.schemas import SCHEMAS


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read table ``name`` from ``data_dir`` with its declared schema."""
    path = f"{data_dir.rstrip('/')}/{name}.parquet"
    schema = SCHEMAS.get(name)
    reader = spark.read.schema(schema) if schema is not None else spark.read
    return reader.parquet(path)


def read_csv(
    spark: SparkSession,
    path: str,
    schema: T.StructType | None = None,
    keep_blank: bool = False,
) -> DataFrame:
    """Read a headed CSV export.

    Quoted fields may hold commas, doubled quotes and newlines. Blank fields are NULL, unless
    ``keep_blank`` is set, in which case blank string fields are read as ``''``.
    """
    reader = spark.read.options(header=True, multiLine=True, escape='"', quote='"', mode="FAILFAST")
    if schema is not None:
        reader = reader.schema(schema)
    else:
        reader = reader.option("inferSchema", True)
    df = reader.csv(path)
    if keep_blank:
        strings = [f.name for f in df.schema.fields if isinstance(f.dataType, T.StringType)]
        df = df.fillna("", subset=strings)
    return df


def write_table(df: DataFrame, path: str, fmt: str = "parquet", partition_by: list[str] | None = None,
                **options: str) -> None:
    """Store ``df`` at ``path``; fails if something is already stored there."""
    writer = df.write.mode("errorifexists").format(fmt).options(**options)
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.save(path)


def read_stored(spark: SparkSession, path: str, columns: list[str] | None = None, fmt: str = "parquet") -> DataFrame:
    """Scan a stored table, optionally restoring a column order (partition columns come last)."""
    df = spark.read.format(fmt).load(path)
    return df.select(*columns) if columns else df


def nan_to_null(df: DataFrame) -> DataFrame:
    """Replace NaN by NULL in every floating-point column, so NaN never counts as a value."""
    cols = []
    for f in df.schema.fields:
        if isinstance(f.dataType, (T.DoubleType, T.FloatType)):
            cols.append(F.nanvl(F.col(f.name), F.lit(None).cast(f.dataType)).alias(f.name))
        else:
            cols.append(F.col(f.name))
    return df.select(*cols)
