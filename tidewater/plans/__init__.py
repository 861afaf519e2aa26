"""The named analyses. Each is a function of ``(spark, data_dir)`` returning a DataFrame;
``data_dir`` holds one Parquet file per input table."""
