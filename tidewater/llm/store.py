"""Intermediate tables in the cluster's shared folder, and table access for the corpus jobs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tidewater.session import fresh_path


def stored(df: DataFrame, kind: str) -> DataFrame:
    """Write ``df`` below ``spark.checkpoint.dir`` and read it back.

    The result no longer depends on earlier shuffles, so a lost executor costs a reread
    instead of a recomputation, and later steps scan only the columns they need.
    """
    path = fresh_path(df.sparkSession, f"corpus/{kind}")
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read corpus table ``name`` from ``data_dir``."""
    return spark.read.parquet(f"{data_dir.rstrip('/')}/{name}.parquet")


def spread(df: DataFrame) -> DataFrame:
    """``df`` over all cores, for costly work on tables that Spark reads in fewer tasks than that."""
    cores = df.sparkSession.sparkContext.defaultParallelism
    return df if df.rdd.getNumPartitions() >= cores else df.repartition(cores)
