"""Readers and writers."""

import os
import tempfile

import pandas as pd
import pytest
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tidewater.operators.text import tfidf_with
from tidewater.sources.tables import nan_to_null, read_csv, write_table


def test_csv_keeps_quoted_newlines_and_quotes(spark):
    folder = tempfile.mkdtemp(prefix="csv-")
    path = os.path.join(folder, "messages.csv")
    with open(path, "w") as fh:
        fh.write('id,message,genre\n1,"a, ""quoted""\nline",direct\n2,,news\n')
    schema = T.StructType([T.StructField("id", T.LongType()), T.StructField("message", T.StringType()),
                           T.StructField("genre", T.StringType())])
    rows = {r["id"]: r for r in read_csv(spark, path, schema).collect()}
    assert rows[1]["message"] == 'a, "quoted"\nline' and rows[2]["message"] is None
    rows = {r["id"]: r for r in read_csv(spark, path, schema, keep_blank=True).collect()}
    assert rows[2]["message"] == ""


def test_write_refuses_to_overwrite(spark):
    path = tempfile.mkdtemp(prefix="tbl-") + "/t"
    df = spark.range(3)
    write_table(df, path)
    with pytest.raises(Exception):
        write_table(df, path)


def test_nan_becomes_null(spark):
    df = spark.createDataFrame([(float("nan"), "x"), (1.0, "y")], "d double, s string")
    assert [r["d"] for r in nan_to_null(df).orderBy("s").collect()] == [None, 1.0]


def test_custom_tokenizer_pandas_udf(spark):
    @F.pandas_udf(T.ArrayType(T.StringType()))
    def split_on_dash(s: pd.Series) -> pd.Series:
        return s.fillna("").map(lambda t: [w for w in t.split("-") if w])

    df = spark.createDataFrame([(1, "a-b"), (2, "a")], "id bigint, text string")
    rows = tfidf_with(df, "id", "text", split_on_dash).collect()
    assert sorted((r["id"], r["term"]) for r in rows) == [(1, "a"), (1, "b"), (2, "a")]
