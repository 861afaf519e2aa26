"""Calendar analyses: the typed calendar table and daily availability and price series."""

from __future__ import annotations

import logging

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tidewater.functions.columns import as_of_date, iso_date, parse_money, weekday_name
from tidewater.operators.features import DEFAULT_AS_OF
from tidewater.session import fresh_path
from tidewater.sources.tables import read_stored, read_table, write_table

log = logging.getLogger(__name__)

CLEAN_COLUMNS = ["listing_id", "date", "available", "price", "weekday", "minimum_nights", "maximum_nights"]


def days_after(as_of: str) -> Column:
    """The date lies after ``as_of``. Dates are ISO text, so the text comparison, which reaches the
    Parquet scan, keeps all rows that the parsed date keeps."""
    day = as_of_date(as_of)
    return (F.col("date") > F.lit(day.isoformat())) & (iso_date("date") > F.lit(day))


def typed_calendar(calendar: DataFrame, carry: list[str] | None = None) -> DataFrame:
    """Parsed date, boolean availability, DECIMAL(18,2) price and weekday; repeats kept.

    ``carry`` names extra input columns to pass through in front.
    """
    date = iso_date("date")
    return calendar.select(
        *(carry or []), "listing_id", date.alias("date"),
        F.when(F.col("available") == "t", F.lit(True)).when(F.col("available") == "f", F.lit(False)).alias("available"),
        parse_money("price").alias("price"),
        weekday_name(date).alias("weekday"),
        "minimum_nights", "maximum_nights",
    )


def unparsed_prices(calendar: DataFrame) -> DataFrame:
    """One row: the number of price texts present but not readable as money."""
    return calendar.agg(F.count_if(F.col("price").isNotNull() & parse_money("price").isNull()).alias("unparsed_price"))


def store_clean_calendar(calendar: DataFrame, path: str) -> int:
    """Write the typed calendar partitioned by date; returns the number of price texts that
    did not parse (a second aggregate that reads only the price column).

    Rows are gathered by date first, so that a date gets few files; adaptive execution splits
    dates that are too large for one task and joins small ones."""
    write_table(typed_calendar(calendar).hint("rebalance", F.col("date")), path, partition_by=["date"])
    n_bad = int(unparsed_prices(calendar).first()["unparsed_price"])
    log.info("clean_calendar: %d price texts did not parse", n_bad)
    return n_bad


def clean_calendar(spark: SparkSession, data_dir: str, path: str | None = None) -> DataFrame:
    """Store the typed calendar partitioned by date and return the stored table."""
    target = path or fresh_path(spark, "clean_calendar")
    store_clean_calendar(read_table(spark, data_dir, "calendar"), target)
    return read_stored(spark, target, CLEAN_COLUMNS)


def daily_availability(calendar: DataFrame, as_of: str = DEFAULT_AS_OF) -> DataFrame:
    """Available listing-days per future date (date > as_of), with weekday."""
    date = iso_date("date")
    rows = calendar.where((F.col("available") == "t") & days_after(as_of))
    return rows.groupBy(date.alias("date")).agg(F.count(F.lit(1)).alias("n_available")).select(
        "date", weekday_name("date").alias("weekday"), F.col("n_available").cast("long").alias("n_available"))


def calendar_daily_availability(spark: SparkSession, data_dir: str, as_of: str = DEFAULT_AS_OF) -> DataFrame:
    """Number of available listing-days for each future date."""
    return daily_availability(read_table(spark, data_dir, "calendar"), as_of)


def daily_price(calendar: DataFrame, listings: DataFrame, as_of: str = DEFAULT_AS_OF,
                guests: int = 2) -> DataFrame:
    """Mean price (truncated) per future date of available days of listings for ``guests``.

    The listing condition is a semi-join: listing ids are unique, so it keeps calendar rows
    as they are, and only the matching ids travel.
    """
    date = iso_date("date")
    price = parse_money("price")
    rows = calendar.where((F.col("available") == "t") & days_after(as_of))
    rows = rows.select("listing_id", date.alias("date"), price.alias("price")).where(F.col("price").isNotNull())
    hosts = listings.where(F.col("accommodates") == guests).select(F.col("id").alias("listing_id"))
    kept = rows.join(hosts, "listing_id", "left_semi")
    return kept.groupBy("date").agg(F.expr("sum(price) div count(1)").alias("avg_price"), F.count(F.lit(1)).alias("n")).select(
        "date", weekday_name("date").alias("weekday"), "avg_price",
        F.col("n").cast("long").alias("n"))


def calendar_daily_price(spark: SparkSession, data_dir: str, as_of: str = DEFAULT_AS_OF) -> DataFrame:
    """Mean nightly price per future date of available two-guest listings."""
    return daily_price(read_table(spark, data_dir, "calendar"), read_table(spark, data_dir, "listings"), as_of)


def weekday_price(calendar: DataFrame, as_of: str = DEFAULT_AS_OF) -> DataFrame:
    """Per weekday of future available days: days counted, mean and median price."""
    date = iso_date("date")
    rows = calendar.where((F.col("available") == "t") & days_after(as_of))
    rows = rows.select(weekday_name(date).alias("weekday"), F.dayofweek(date).alias("__dow"),
                       parse_money("price").cast("double").alias("price")).where(F.col("price").isNotNull())
    return rows.groupBy("weekday", "__dow").agg(
        F.count(F.lit(1)).alias("n"), F.avg("price").alias("mean_price"),
        F.percentile("price", 0.5).alias("median_price")).select(
        "weekday", F.col("__dow").cast("int").alias("day_of_week"), F.col("n").cast("long").alias("n"),
        "mean_price", "median_price")


def calendar_weekday_price(spark: SparkSession, data_dir: str, as_of: str = DEFAULT_AS_OF) -> DataFrame:
    """Weekday price profile of future available listing-days (weekend premium)."""
    return weekday_price(read_table(spark, data_dir, "calendar"), as_of)


def occupancy_by_area(calendar: DataFrame, listings: DataFrame, as_of: str = DEFAULT_AS_OF) -> DataFrame:
    """Per area and week (Monday start) of future dates: listing-days, available days and
    the booked share (1 - available / days).

    Calendar days are first totalled per listing and week, so only those partial counts meet
    the listings table in the join, and calendar rows of unknown listings drop out there.
    """
    date = iso_date("date")
    future = calendar.where(days_after(as_of)).select(
        "listing_id", F.date_trunc("week", date).cast("date").alias("week"),
        (F.col("available") == "t").cast("int").alias("__avail"))
    per_listing = future.groupBy("listing_id", "week").agg(
        F.count(F.lit(1)).alias("__days"), F.sum("__avail").alias("__available"))
    areas = listings.where(F.col("neighbourhood_cleansed").isNotNull()).select(
        F.col("id").alias("listing_id"), F.col("neighbourhood_cleansed").alias("neighbourhood"))
    joined = per_listing.join(areas, "listing_id")
    out = joined.groupBy("neighbourhood", "week").agg(F.sum("__days").alias("days"),
                                                      F.sum("__available").alias("available_days"))
    return out.select("neighbourhood", "week", F.col("days").cast("long").alias("days"),
                      F.col("available_days").cast("long").alias("available_days"),
                      (1.0 - F.col("available_days") / F.col("days")).alias("booked_share"))


def calendar_occupancy_by_area(spark: SparkSession, data_dir: str, as_of: str = DEFAULT_AS_OF) -> DataFrame:
    """Booked share of future listing-days per area and week."""
    return occupancy_by_area(read_table(spark, data_dir, "calendar"), read_table(spark, data_dir, "listings"), as_of)


def monthly_earnings(calendar: DataFrame, listings: DataFrame, as_of: str = DEFAULT_AS_OF) -> DataFrame:
    """Per area and month of future nights: listings, booked nights and what they earn.

    A night is one listing and date, however many rows repeat it. It is booked if any row says so
    and earns the lowest price of those rows. Nights are summed per listing and month before they
    meet the listings table.
    """
    booked = F.col("available") == "f"
    nights = calendar.where(days_after(as_of)).groupBy("listing_id", iso_date("date").alias("date")).agg(
        F.max(booked).alias("booked"), F.min(F.when(booked, parse_money("price"))).alias("price"))
    per_listing = nights.groupBy("listing_id", F.trunc("date", "month").alias("month")).agg(
        F.count_if("booked").alias("booked"), F.count_if(F.col("booked") & F.col("price").isNull()).alias("unpriced"),
        F.coalesce(F.sum("price"), F.lit(0)).cast("decimal(28,2)").alias("earned"))
    areas = listings.select(F.col("id").alias("listing_id"), F.col("neighbourhood_cleansed").alias("neighbourhood"))
    out = per_listing.join(areas, "listing_id").groupBy("neighbourhood", "month").agg(
        F.count(F.lit(1)).alias("n_listings"), F.sum("booked").alias("booked_nights"),
        F.sum("unpriced").alias("unpriced_nights"), F.sum("earned").cast("decimal(28,2)").alias("earnings"))
    return out.withColumn("earnings_per_listing", F.col("earnings").cast("double") / F.col("n_listings"))


def area_monthly_earnings(spark: SparkSession, data_dir: str, as_of: str = DEFAULT_AS_OF) -> DataFrame:
    """Estimated earnings of homes per area and month from their booked future nights."""
    return monthly_earnings(read_table(spark, data_dir, "calendar"), read_table(spark, data_dir, "listings"), as_of)


def free_stretches(calendar: DataFrame, listings: DataFrame, as_of: str = DEFAULT_AS_OF) -> DataFrame:
    """Runs of free future nights that guests can book, with length and total price.

    A night is one listing and date, however many rows repeat it. It is free if all its rows say
    so, costs their lowest price and asks for their longest minimum stay. A run can be booked if
    a stay that starts on one of its nights fits into it. total_price is NULL if a night has none.
    """
    minimum = F.coalesce(F.max("minimum_nights"), F.lit(1)).cast("long")
    nights = (calendar.where(days_after(as_of)).join(listings.select(F.col("id").alias("listing_id")), "listing_id", "left_semi")
              .groupBy("listing_id", iso_date("date").alias("date"))
              .agg(F.bool_and(F.col("available") == "t").alias("free"), F.min(parse_money("price")).alias("price"), minimum.alias("minimum"))
              .where("free"))
    # consecutive dates keep the same distance from their position in the listing
    position = F.row_number().over(Window.partitionBy("listing_id").orderBy("date"))
    day = F.unix_date("date")
    runs = nights.withColumn("run", day - position).groupBy("listing_id", "run").agg(
        F.min("date").alias("first_night"), F.max("date").alias("last_night"), F.count(F.lit(1)).cast("int").alias("nights"),
        F.when(F.count("price") == F.count(F.lit(1)), F.sum("price")).cast("decimal(28,2)").alias("total_price"),
        F.min(day + F.col("minimum")).alias("earliest_end"))
    return runs.where(F.col("earliest_end") <= F.unix_date("last_night") + 1).select(
        "listing_id", "first_night", "last_night", "nights", "total_price")


def bookable_stays(spark: SparkSession, data_dir: str, as_of: str = DEFAULT_AS_OF) -> DataFrame:
    """Each home's stretches of free future nights that guests can book."""
    return free_stretches(read_table(spark, data_dir, "calendar"), read_table(spark, data_dir, "listings"), as_of)
