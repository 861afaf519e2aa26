"""Listing analyses: price summaries and rankings, maps, profiles and frequency tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tidewater.operators import describe as D
from tidewater.operators import features as FT
from tidewater.operators import profile as P
from tidewater.operators.audit import audit_rentals
from tidewater.operators.histogram import histogram
from tidewater.session import fresh_path
from tidewater.sources.tables import read_table, write_table

AS_OF = FT.DEFAULT_AS_OF


def _listings(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "listings")


def price_describe(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count, mean, sample deviation, extremes and quartiles of listing price."""
    return D.describe(_listings(spark, data_dir), "price")


def area_price_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Price statistics per area (neighbourhood_cleansed)."""
    return D.describe_by(_listings(spark, data_dir), "neighbourhood_cleansed", "price", "neighbourhood")


def area_price_ranking(spark: SparkSession, data_dir: str, min_count: int = 100, k: int = 10) -> DataFrame:
    """The k cheapest and k dearest areas by median price among areas with more than
    ``min_count`` priced listings."""
    summary = area_price_summary(spark, data_dir)
    return D.rank_by_median(summary, "neighbourhood", k=k, more_than=min_count)


def approx_area_price_quantiles(spark: SparkSession, data_dir: str, accuracy: int = 10000) -> DataFrame:
    """Sketch quartiles of price per area, for areas too large for exact quartiles."""
    return D.approx_quartiles(_listings(spark, data_dir), "neighbourhood_cleansed", "price",
                              "neighbourhood", accuracy)


def prepare_listing_features(spark: SparkSession, data_dir: str, as_of: str = AS_OF) -> DataFrame:
    """Analysis-ready listings: recoded flags, explicit 'NA', collapsed rare levels, day counts."""
    return FT.prepare_listings(_listings(spark, data_dir), as_of)


def price_box_by_category(spark: SparkSession, data_dir: str, as_of: str = AS_OF) -> DataFrame:
    """Quartiles and whiskers of price for each value of each qualitative feature."""
    prepared = FT.prepare_listings(_listings(spark, data_dir), as_of)
    stack = ", ".join(f"'{c}', `{c}`" for c in FT.QUALITATIVE)
    long = prepared.selectExpr("price", f"stack({len(FT.QUALITATIVE)}, {stack}) AS (variable, value)")
    return D.box_stats(long, ["variable", "value"], "price")


def listing_centroid(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean latitude and longitude of the listings, each over its own non-NULL values."""
    df = _listings(spark, data_dir)
    return df.agg(
        F.avg("latitude").alias("mean_latitude"), F.avg("longitude").alias("mean_longitude"),
        F.count("latitude").alias("n_latitude"), F.count("longitude").alias("n_longitude"))


def _cells(listings: DataFrame, label, name: str, cell: float) -> DataFrame:
    """Listings with finite coordinates per label and square grid cell."""
    finite = (F.abs("latitude") < F.lit(float("inf"))) & (F.abs("longitude") < F.lit(float("inf")))
    return listings.where(finite).groupBy(
        F.coalesce(label, F.lit("NA")).alias(name),
        F.floor(F.col("latitude") / F.lit(cell)).cast("long").alias("cell_lat"),
        F.floor(F.col("longitude") / F.lit(cell)).cast("long").alias("cell_lon"),
    ).agg(F.count(F.lit(1)).alias("n"))


def listing_density_grid(spark: SparkSession, data_dir: str, cell: float = 0.015625) -> DataFrame:
    """Listings per square grid cell, per host type and for all hosts.

    Counts per (host type, cell) come from one aggregate; the 'all' rows re-aggregate that
    small result instead of scanning the listings again.
    """
    per_type = _cells(_listings(spark, data_dir), FT.recode("host_is_superhost", "super host", "normal host"), "host_type", cell)
    all_hosts = per_type.groupBy("cell_lat", "cell_lon").agg(F.sum("n").alias("n")).select(
        F.lit("all").alias("host_type"), "cell_lat", "cell_lon", F.col("n").cast("long").alias("n"))
    return per_type.unionByName(all_hosts)


def host_identity_map(spark: SparkSession, data_dir: str, cell: float = 0.015625) -> DataFrame:
    """Listings per square grid cell of verified, unverified and unknown ('NA') hosts."""
    return _cells(_listings(spark, data_dir), FT.recode("host_identity_verified", "verified", "unverified"), "host_identity", cell)


def host_tenure_histogram(spark: SparkSession, data_dir: str, as_of: str = AS_OF, bins: int = 50) -> DataFrame:
    """50-bin histograms of days on site and days since first and last review."""
    prepared = FT.prepare_listings(_listings(spark, data_dir), as_of)
    stack = ", ".join(f"'{c}', `{c}`" for c in FT.DAY_FEATURES)
    long = prepared.selectExpr(f"stack({len(FT.DAY_FEATURES)}, {stack}) AS (variable, x)")
    return histogram(long, "x", bins, key="variable")


def listing_column_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Present, missing, percent missing and distinct values of every listings column."""
    return P.column_profile(_listings(spark, data_dir))


def raw_table_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Missing-value profile of the calendar, reviews and area tables, as read."""
    parts = []
    for name in ("calendar", "reviews", "neighbourhoods"):
        counts = P.missing_counts(read_table(spark, data_dir, name), table=name)
        parts.append(counts.select(
            "table", "column", "rows", "n_present", "n_missing",
            F.coalesce(P.percent(F.col("n_missing"), F.col("rows")), F.lit(0.0)).alias("pct_missing")))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def most_missing_columns(spark: SparkSession, data_dir: str, k: int = 3) -> DataFrame:
    """The three listings columns with most missing values."""
    return FT.most_missing_columns(_listings(spark, data_dir), k)


def missing_summary(spark: SparkSession, data_dir: str, threshold: float = 0.8) -> DataFrame:
    """Columns of listings, how many have gaps, and which are more than 80% missing."""
    counts = P.missing_counts(_listings(spark, data_dir))
    over = F.col("n_missing") > F.lit(threshold) * F.col("rows")
    return counts.agg(
        F.count(F.lit(1)).cast("int").alias("n_columns"),
        F.count_if(F.col("n_missing") > 0).cast("int").alias("n_with_missing"),
        F.count_if(over).cast("int").alias("n_over_threshold"),
        F.sort_array(F.collect_list(F.when(over, F.col("column")))).alias("over_threshold"),
    )


def listing_column_roles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quantitative, qualitative or excluded role of each listings column."""
    listings = _listings(spark, data_dir)
    return FT.column_roles(listings, FT.most_missing_columns(listings)).select("column", "role")


def dataset_size(spark: SparkSession, data_dir: str) -> DataFrame:
    """Listing rows and columns, distinct reviewed listings and distinct areas."""
    listings = _listings(spark, data_dir)
    reviews = read_table(spark, data_dir, "reviews")
    n_cols = len(listings.columns)
    areas = listings.agg(
        F.count(F.lit(1)).alias("n_listings"),
        F.count_distinct("neighbourhood_cleansed").alias("n_areas"),
        F.max(F.col("neighbourhood_cleansed").isNull().cast("int")).alias("__has_null"))
    reviewed = reviews.agg(F.count_distinct("listing_id").alias("n_reviewed"))
    return areas.select(
        F.col("n_listings").cast("long").alias("n_listings"), F.lit(n_cols).cast("int").alias("n_columns"),
        reviewed.scalar().cast("long").alias("n_reviewed"),
        F.col("n_areas").cast("long").alias("n_areas"),
        (F.col("n_areas") + F.coalesce(F.col("__has_null"), F.lit(0))).cast("long").alias("n_areas_with_null"))


VALUE_COUNT_COLUMNS = ["neighbourhood", "neighbourhood_cleansed", "room_type", "property_type",
                       "bathrooms_text", "host_is_superhost", "host_identity_verified"]


def listing_value_counts(spark: SparkSession, data_dir: str, columns: list[str] | None = None) -> DataFrame:
    """Count and percent of all listings per value of chosen columns, ranked."""
    return P.value_counts(_listings(spark, data_dir), columns or VALUE_COUNT_COLUMNS)


def top_area_shares(spark: SparkSession, data_dir: str, k: int = 10) -> DataFrame:
    """The ten most common raw and cleansed area names, with shares of the top-ten total."""
    counts = P.value_counts(_listings(spark, data_dir), ["neighbourhood", "neighbourhood_cleansed"], total=F.lit(1))
    top = counts.where(F.col("rank") <= k)
    share = P.percent(F.col("n"), F.sum("n").over(Window.partitionBy("column")))
    return top.select("column", "rank", "value", "n", share.alias("share"))


def approx_column_cardinality(spark: SparkSession, data_dir: str, rsd: float = 0.01) -> DataFrame:
    """Approximate distinct values of every column of reviews and calendar."""
    tables = {t: read_table(spark, data_dir, t) for t in ("reviews", "calendar")}
    return P.approx_cardinality(tables, rsd)


def most_reviewed_listings(spark: SparkSession, data_dir: str, k: int = 10) -> DataFrame:
    """The ten listings with most reviews, with host, area and coordinates.

    Reviews are counted per listing before the join, so a listing holding a large share of
    all reviews is one row by the time it meets the listings table.
    """
    reviews = read_table(spark, data_dir, "reviews")
    listings = _listings(spark, data_dir).where(
        F.col("host_name").isNotNull() & F.col("neighbourhood_cleansed").isNotNull())
    per_listing = reviews.groupBy("listing_id").agg(F.count(F.lit(1)).alias("n_reviews"))
    matched = per_listing.join(
        listings.select(F.col("id").alias("listing_id"), "host_name",
                        F.col("neighbourhood_cleansed").alias("neighbourhood"), "latitude", "longitude"),
        "listing_id")
    order = [F.col("n_reviews").desc(), F.col("listing_id").asc()]
    top = matched.orderBy(*order).limit(k)
    return top.select("listing_id", "host_name", "neighbourhood", "latitude", "longitude",
                      F.col("n_reviews").cast("long").alias("n_reviews"),
                      F.row_number().over(Window.orderBy(*order)).cast("int").alias("rank"))


def portfolios(listings: DataFrame, reviews: DataFrame) -> DataFrame:
    """What each host runs: listings, areas, the area with most of them, median price and reviews.

    Reviews are counted once per id and summed per listing before they meet the listings.
    """
    per_listing = reviews.select("listing_id", "id").distinct().groupBy(F.col("listing_id").alias("id")).agg(F.count(F.lit(1)).alias("reviews"))
    homes = listings.select("id", "host_id", "host_name", F.col("neighbourhood_cleansed").alias("area"),
                            F.nanvl("price", F.lit(None).cast("double")).alias("price")).join(per_listing, "id", "left")
    hosts = homes.groupBy("host_id").agg(
        F.count(F.lit(1)).alias("n_listings"), F.min(F.when(F.col("host_name").isNotNull(), F.struct("id", "host_name")))["host_name"].alias("host_name"),
        F.percentile("price", 0.5).alias("median_price"), F.coalesce(F.sum("reviews"), F.lit(0)).alias("n_reviews"))
    areas = homes.groupBy("host_id", "area").agg(F.count(F.lit(1)).alias("n")).groupBy("host_id").agg(
        F.count("area").alias("n_areas"), F.min(F.struct(-F.col("n"), "area"))["area"].alias("main_area"))
    return hosts.join(areas, "host_id").select("host_id", "host_name", "n_listings", "n_areas", "main_area", "median_price", "n_reviews")


def host_portfolios(spark: SparkSession, data_dir: str) -> DataFrame:
    """Homes, areas, typical price and reviews of every host, to find professional ones."""
    return portfolios(_listings(spark, data_dir), read_table(spark, data_dir, "reviews"))


def rental_data_audit(spark: SparkSession, data_dir: str, path: str | None = None) -> DataFrame:
    """Rows checked and failed for nine checks of the rental tables against each other.

    What fails is stored at ``path`` (by default below the shared folder) by the name of its check.
    """
    tables = [read_table(spark, data_dir, name) for name in ("listings", "calendar", "reviews", "neighbourhoods")]
    totals, failing = audit_rentals(*tables)
    write_table(failing, path or fresh_path(spark, "rental_data_audit"), partition_by=["check"])
    return totals
