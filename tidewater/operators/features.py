"""Analysis-ready listings: recoded flags, explicit missing categories, collapsed rare levels,
parsed dates and day counts, and the column roles that drive the price analysis."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tidewater.functions.columns import days_between, us_date
from tidewater.operators.profile import collapse_rare, missing_counts

DEFAULT_AS_OF = "2022-12-20"
BLANK_DATE = "1/1/2014"

# Qualitative features of the price analysis, in report order.
QUALITATIVE = [
    "host_response_time", "host_type", "host_identity", "host_profile_pic", "bathrooms_text_clean",
    "room_type", "property_type", "instant_bookable_", "has_availability_", "neighbourhood",
    "host_neighbourhood", "host_verifications",
]

DAY_FEATURES = ["days_on_site", "days_from_first_review", "days_from_last_review"]

PREPARED_COLUMNS = [
    "id", "host_id", "price", "neighbourhood", "host_type", "host_identity", "host_profile_pic",
    "instant_bookable_", "has_availability_", "property_type", "bathrooms_text_clean", "room_type",
    "host_response_time", "host_neighbourhood", "host_verifications", "days_on_site",
    "days_from_first_review", "days_from_last_review", "accommodates", "beds", "latitude", "longitude",
]

# Identifier and coordinate columns, never treated as quantities.
NOT_QUANTITATIVE = ["id", "scrape_id", "host_id", "latitude", "longitude"]
# Free-text and date columns, never treated as categories.
FREE_TEXT = ["description", "neighborhood_overview", "host_about"]
DATE_TEXT = ["host_since", "first_review", "last_review", "last_scraped", "calendar_last_scraped"]


def recode(c: str, when_t: str, when_f: str) -> Column:
    """Two labels for 't' and 'f'; anything else stays NULL (and later becomes 'NA')."""
    return F.when(F.col(c) == "t", F.lit(when_t)).when(F.col(c) == "f", F.lit(when_f))


def prepare_listings(listings: DataFrame, as_of: str = DEFAULT_AS_OF, keep_all: bool = False) -> DataFrame:
    """Analysis-ready listings (one row per listing).

    With ``keep_all`` the raw listings columns are kept beside the prepared ones (raw
    columns whose names clash with prepared ones are replaced).
    """
    df = listings
    df = collapse_rare(df, "property_type", 10, out="__property_type")
    df = collapse_rare(df, "bathrooms_text", 8, out="bathrooms_text_clean")
    derived = {
        "neighbourhood": F.col("neighbourhood_cleansed"),
        "host_type": recode("host_is_superhost", "super host", "normal host"),
        "host_identity": recode("host_identity_verified", "verified", "unverified"),
        "host_profile_pic": recode("host_has_profile_pic", "true", "false"),
        "instant_bookable_": recode("instant_bookable", "true", "false"),
        "has_availability_": recode("has_availability", "true", "false"),
        "property_type": F.col("__property_type"),
        "days_on_site": days_between(us_date("host_since", BLANK_DATE), as_of),
        "days_from_first_review": days_between(us_date("first_review", BLANK_DATE), as_of),
        "days_from_last_review": days_between(us_date("last_review", BLANK_DATE), as_of),
    }
    df = df.withColumns(derived).drop("__property_type")
    string_out = [c for c in PREPARED_COLUMNS if c not in DAY_FEATURES and c not in (
        "id", "host_id", "price", "accommodates", "beds", "latitude", "longitude")]
    df = df.withColumns({c: F.coalesce(F.col(c), F.lit("NA")) for c in string_out})
    if keep_all:
        return df
    return df.select(*PREPARED_COLUMNS)


def column_roles(listings: DataFrame, most_missing: DataFrame) -> DataFrame:
    """Role of each listings column: 'quantitative', 'qualitative' or 'excluded'.

    Roles come from the declared types and names; the columns in ``most_missing`` (a
    three-row frame with a ``column`` field) are excluded whatever their type.
    """
    spark = listings.sparkSession
    rows = [(f.name, i + 1, f.dataType.simpleString()) for i, f in enumerate(listings.schema.fields)]
    cols = spark.createDataFrame(rows, "column string, position int, type string")
    dropped = most_missing.select(F.col("column").alias("__dropped"))
    joined = cols.join(F.broadcast(dropped), F.col("column") == F.col("__dropped"), "left")
    name = F.col("column")
    numeric = F.col("type").isin("int", "bigint", "double")
    qualitative = ((F.col("type") == "string") & ~name.contains("url") & ~name.contains("name")
                   & ~name.isin(*FREE_TEXT) & ~name.isin(*DATE_TEXT))
    role = (F.when(F.col("__dropped").isNotNull(), F.lit("excluded"))
            .when(numeric & ~name.isin(*NOT_QUANTITATIVE), F.lit("quantitative"))
            .when(qualitative, F.lit("qualitative"))
            .otherwise(F.lit("excluded")))
    return joined.select("column", role.alias("role"), "position")


def most_missing_columns(df: DataFrame, k: int = 3) -> DataFrame:
    """The ``k`` columns with most missing values (n_missing > 0), ranked."""
    counts = missing_counts(df).where(F.col("n_missing") > 0)
    top = counts.orderBy(F.col("n_missing").desc(), F.col("column").asc()).limit(k)
    from pyspark.sql import Window
    w = Window.orderBy(F.col("n_missing").desc(), F.col("column").asc())
    return top.select(F.row_number().over(w).cast("int").alias("rank"), "column", "n_missing")


def numeric_candidates(listings: DataFrame) -> list[str]:
    """Numeric listings columns that may be quantitative features (by declared type)."""
    return [f.name for f in listings.schema.fields
            if isinstance(f.dataType, (T.IntegerType, T.LongType, T.DoubleType))
            and f.name not in NOT_QUANTITATIVE]


def feature_names(listings: DataFrame) -> list[str]:
    """Names of the numeric features of the price analysis: the quantitative columns (numeric,
    not identifiers or coordinates, not among the three most missing columns), the three day
    counts and price, each once. Only the three dropped names are collected."""
    dropped = {r["column"] for r in most_missing_columns(listings).collect()}
    quantitative = [c for c in numeric_candidates(listings) if c not in dropped]
    return list(dict.fromkeys(quantitative + DAY_FEATURES + ["price"]))


def numeric_features_long(listings: DataFrame, as_of: str = DEFAULT_AS_OF,
                          names: list[str] | None = None) -> DataFrame:
    """Long table (id, feature, x) of the numeric features; NULL and NaN are dropped."""
    names = names or feature_names(listings)
    prepared = prepare_listings(listings, as_of, keep_all=True)
    stack = ", ".join(f"'{c}', CAST(`{c}` AS DOUBLE)" for c in names)
    long = prepared.selectExpr("id", f"stack({len(names)}, {stack}) AS (feature, x)")
    return long.where(F.col("x").isNotNull() & ~F.isnan("x"))


def feature_list(listings: DataFrame, names: list[str] | None = None) -> DataFrame:
    """The numeric feature names as a one-column frame (bounded by the column count)."""
    names = names or feature_names(listings)
    return listings.sparkSession.createDataFrame([(c,) for c in names], "feature string")
