"""Statistical analyses of listing features: correlations, rank correlation with price,
analysis of variance, target-rank encoding, normality tests and distribution fits."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidewater.operators import features as FT
from tidewater.operators import fits as FI
from tidewater.operators import stats as ST
from tidewater.operators.histogram import density_histogram
from tidewater.session import shared_dir
from tidewater.sources.tables import read_table

AS_OF = FT.DEFAULT_AS_OF


def _listings(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "listings")


def _moments(long: DataFrame, feats: DataFrame) -> DataFrame:
    """Moments per feature, with a row (n = 0) for a feature that has no present value."""
    mom = ST.moments(long)
    return feats.join(mom, "feature", "left").withColumn("n", F.coalesce(F.col("n"), F.lit(0)).cast("long"))


def _feature_inputs(spark: SparkSession, data_dir: str, as_of: str,
                    reuse: bool = False) -> tuple[DataFrame, DataFrame]:
    """The long feature table and its moments. With ``reuse`` (several tests read them) both
    are checkpointed, so the listings are scanned and prepared once."""
    listings = _listings(spark, data_dir)
    names = FT.feature_names(listings)
    long = FT.numeric_features_long(listings, as_of, names)
    if reuse:
        shared_dir(spark)
        long = long.checkpoint(eager=True)
    mom = _moments(long, FT.feature_list(listings, names))
    return long, (mom.checkpoint(eager=True) if reuse else mom)


# ---------------------------------------------------------------- correlations

def correlation_matrix(spark: SparkSession, data_dir: str, as_of: str = AS_OF) -> DataFrame:
    """Pearson r of every ordered pair of numeric features, pairwise complete."""
    listings = _listings(spark, data_dir)
    prepared = FT.prepare_listings(listings, as_of, keep_all=True)
    return ST.correlation_matrix(prepared, FT.feature_names(listings))


def correlation_edges(spark: SparkSession, data_dir: str, drop_perfect: bool = False,
                      as_of: str = AS_OF) -> DataFrame:
    """Strongly correlated pairs (|r| >= 0.7) in both directions, without self-pairs."""
    return ST.correlation_edges(correlation_matrix(spark, data_dir, as_of), 0.7, drop_perfect)


def correlation_network(spark: SparkSession, data_dir: str, as_of: str = AS_OF) -> DataFrame:
    """Number and names of strongly correlated partners per feature."""
    return ST.correlation_degree(correlation_edges(spark, data_dir, False, as_of))


# ----------------------------------------------------------- categorical analysis

def _qualitative_long(prepared: DataFrame) -> DataFrame:
    stack = ", ".join(f"'{c}', `{c}`" for c in FT.QUALITATIVE)
    return prepared.selectExpr("id", "price", f"stack({len(FT.QUALITATIVE)}, {stack}) AS (feature, value)")


def _anova_all(spark: SparkSession, data_dir: str, as_of: str) -> DataFrame:
    """ANOVA per qualitative feature, with a row (k = 0, n = 0) for a feature left with no
    complete row."""
    prepared = FT.prepare_listings(_listings(spark, data_dir), as_of)
    res = ST.anova(_qualitative_long(prepared))
    names = spark.createDataFrame([(f,) for f in FT.QUALITATIVE], "feature string")
    return names.join(res, "feature", "left").select(
        "feature", F.coalesce(F.col("k"), F.lit(0)).cast("int").alias("k"),
        F.coalesce(F.col("n"), F.lit(0)).cast("long").alias("n"), "f", "p", "log_p")


def anova_by_category(spark: SparkSession, data_dir: str, as_of: str = AS_OF) -> DataFrame:
    """One-way ANOVA of price across the values of each qualitative feature."""
    res = ST.rank_rows(_anova_all(spark, data_dir, as_of), [F.col("p").asc_nulls_last(), F.col("feature").asc()])
    return res.select("feature", "k", "n", "f", "p", "rank")


def category_disparity(spark: SparkSession, data_dir: str, as_of: str = AS_OF) -> DataFrame:
    """-ln p of each feature's ANOVA, from the log of the F tail so it stays finite."""
    res = _anova_all(spark, data_dir, as_of).select("feature", (-F.col("log_p")).alias("disparity"))
    return ST.rank_rows(res, [F.col("disparity").desc_nulls_last(), F.col("feature").asc()])


def target_encode(prepared: DataFrame) -> DataFrame:
    """id plus ``<feature>_E``, the rank of the value's mean price, for each qualitative feature.

    Level ranks come from one grouped aggregate over all features, checkpointed once (one
    row per feature and value), so the twelve joins read it instead of recomputing it; each
    feature then joins its own slice.
    """
    shared_dir(prepared.sparkSession)
    levels = ST.target_rank_levels(_qualitative_long(prepared)).checkpoint(eager=True)
    out = prepared.select("id", *FT.QUALITATIVE)
    for f in FT.QUALITATIVE:
        lv = levels.where(F.col("feature") == f).select(F.col("value").alias(f"__v_{f}"),
                                                        F.col("level_rank").alias(f"{f}_E"))
        out = out.join(lv, out[f] == lv[f"__v_{f}"], "left").drop(f"__v_{f}")
    return out.select("id", *[f"{f}_E" for f in FT.QUALITATIVE])


def target_rank_encoding(spark: SparkSession, data_dir: str, as_of: str = AS_OF) -> DataFrame:
    """Each qualitative feature encoded as the rank of its value's mean price."""
    prepared = FT.prepare_listings(_listings(spark, data_dir), as_of)
    return target_encode(prepared)


def spearman_with_price(spark: SparkSession, data_dir: str, as_of: str = AS_OF) -> DataFrame:
    """Spearman rank correlation of each feature (and each encoded category) with price."""
    listings = _listings(spark, data_dir)
    names = [c for c in FT.feature_names(listings) if c != "price"]
    prepared = FT.prepare_listings(listings, as_of, keep_all=True).withColumn("price", F.nanvl("price", F.lit(None).cast("double")))
    stack = ", ".join(f"'{c}', CAST(`{c}` AS DOUBLE)" for c in names)
    numeric = prepared.selectExpr("price AS y", f"stack({len(names)}, {stack}) AS (feature, x)").where(~F.isnan("x"))
    categories = _qualitative_long(prepared)
    counted = categories.groupBy("feature", "value", F.col("price").alias("y")).agg(F.count(F.lit(1)).alias("n"))
    encoded = counted.join(ST.target_rank_levels(categories), ["feature", "value"]).select(
        F.concat("feature", F.lit("_E")).alias("feature"), F.col("level_rank").cast("double").alias("x"), "y", "n")
    rho = ST.spearman(numeric.withColumn("n", F.lit(1)).unionByName(encoded), count="n")
    enc_cols = [f"{f}_E" for f in FT.QUALITATIVE]
    all_names = spark.createDataFrame([(c,) for c in names + enc_cols],
                                      "feature string")
    res = all_names.join(rho, "feature", "left").select(
        "feature", F.coalesce(F.col("n"), F.lit(0)).cast("long").alias("n"), "rho")
    # equal correlations computed in a different order differ in the last bits; rank on a
    # rounded key so that they tie and fall back to the feature name
    return ST.rank_rows(res, [F.round("rho", 12).asc_nulls_last(), F.col("feature").asc()])


# --------------------------------------------------------------- normality

def shapiro_wilk(spark: SparkSession, data_dir: str, as_of: str = AS_OF) -> DataFrame:
    """Shapiro-Wilk W and p-value per numeric feature."""
    long, mom = _feature_inputs(spark, data_dir, as_of)
    return ST.shapiro_wilk(long, mom)


def dagostino_k2(spark: SparkSession, data_dir: str, as_of: str = AS_OF) -> DataFrame:
    """D'Agostino-Pearson omnibus test per numeric feature."""
    _, mom = _feature_inputs(spark, data_dir, as_of)
    return ST.dagostino_k2(mom)


def chi_square_uniform(spark: SparkSession, data_dir: str, as_of: str = AS_OF) -> DataFrame:
    """Chi-square test that a feature's values, read as counts, are all equal."""
    _, mom = _feature_inputs(spark, data_dir, as_of)
    return ST.chi_square_uniform(mom)


def lilliefors(spark: SparkSession, data_dir: str, as_of: str = AS_OF) -> DataFrame:
    """Lilliefors test per numeric feature."""
    long, mom = _feature_inputs(spark, data_dir, as_of)
    return ST.lilliefors(long, mom)


def jarque_bera(spark: SparkSession, data_dir: str, as_of: str = AS_OF) -> DataFrame:
    """Jarque-Bera test per numeric feature."""
    _, mom = _feature_inputs(spark, data_dir, as_of)
    return ST.jarque_bera(mom)


def ks_normal(spark: SparkSession, data_dir: str, mu: float = 0.0, sigma: float = 1.0,
              as_of: str = AS_OF) -> DataFrame:
    """Two-sided KS test of each feature's raw values against N(mu, sigma)."""
    long, mom = _feature_inputs(spark, data_dir, as_of)
    return ST.ks_normal(long, mom, mu, sigma)


def normality_report(spark: SparkSession, data_dir: str, alpha: float = 0.05, as_of: str = AS_OF) -> DataFrame:
    """Six pass/fail flags per feature: true when the test does not reject at ``alpha``."""
    long, mom = _feature_inputs(spark, data_dir, as_of, reuse=True)
    passed = lambda p: F.coalesce(p > alpha, F.lit(False))
    sw = ST.shapiro_wilk(long, mom).select("feature", passed(F.col("p")).alias("shapiro"))
    dk = ST.dagostino_k2(mom).select("feature", passed(F.col("p")).alias("dagostino"))
    cs = ST.chi_square_uniform(mom).select("feature", passed(F.col("p")).alias("chi_square"))
    lf = ST.lilliefors(long, mom).select(
        "feature", (passed(F.col("p")) | F.coalesce(F.col("above_0_1"), F.lit(False))).alias("lilliefors"))
    jb = ST.jarque_bera(mom).select("feature", passed(F.col("p")).alias("jarque_bera"))
    ks = ST.ks_normal(long, mom).select("feature", passed(F.col("p")).alias("ks_normal"))
    out = mom.select("feature", "n")
    for part in (sw, dk, cs, lf, jb, ks):
        out = out.join(part, "feature", "left")
    flags = ["shapiro", "dagostino", "chi_square", "lilliefors", "jarque_bera", "ks_normal"]
    return out.select("feature", "n", *[F.coalesce(F.col(c), F.lit(False)).alias(c) for c in flags])


# -------------------------------------------------------------------- fits

def feature_density_histogram(spark: SparkSession, data_dir: str, as_of: str = AS_OF) -> DataFrame:
    """Density histogram of price and every numeric feature, to hold the fitted curves against."""
    return density_histogram(FT.numeric_features_long(_listings(spark, data_dir), as_of), "feature", "x")


def fit_normal(spark: SparkSession, data_dir: str, as_of: str = AS_OF) -> DataFrame:
    """Maximum-likelihood normal fit per numeric feature."""
    _, mom = _feature_inputs(spark, data_dir, as_of)
    return FI.fit_normal(mom)


def fit_lognormal(spark: SparkSession, data_dir: str, as_of: str = AS_OF) -> DataFrame:
    """Three-parameter log-normal fit per numeric feature."""
    long, mom = _feature_inputs(spark, data_dir, as_of)
    return FI.fit_lognormal(long, mom)


def fit_johnson_su(spark: SparkSession, data_dir: str, as_of: str = AS_OF) -> DataFrame:
    """Four-parameter Johnson SU fit per numeric feature."""
    long, mom = _feature_inputs(spark, data_dir, as_of)
    return FI.fit_johnson_su(long, mom)


def price_distribution_fit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Normal, log-normal and Johnson SU fits of price compared by AIC."""
    listings = _listings(spark, data_dir)
    long = listings.select(F.lit("price").alias("feature"), F.col("id"),
                           F.nanvl(F.col("price"), F.lit(None).cast("double")).alias("x")).where(
        F.col("x").isNotNull())
    mom = spark.createDataFrame([("price",)], "feature string").join(ST.moments(long), "feature", "left") \
        .withColumn("n", F.coalesce(F.col("n"), F.lit(0)).cast("long"))
    parts = [
        FI.fit_normal(mom).select(F.lit("normal").alias("family"), F.lit(2).alias("k"), "loglik"),
        FI.fit_lognormal(long, mom).select(F.lit("lognormal").alias("family"), F.lit(3).alias("k"), "loglik"),
        FI.fit_johnson_su(long, mom).select(F.lit("johnson_su").alias("family"), F.lit(4).alias("k"), "loglik"),
    ]
    out = parts[0].unionByName(parts[1]).unionByName(parts[2])
    out = out.select("family", F.col("k").cast("int").alias("k"), "loglik",
                     (2 * F.col("k") - 2 * F.col("loglik")).alias("aic"))
    return ST.rank_rows(out, [F.col("aic").asc_nulls_last(), F.col("family").asc()])
