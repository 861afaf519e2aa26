"""Checks of the rental tables against each other."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidewater.functions.columns import iso_date
from tidewater.session import shared_dir


def _judged(rows: DataFrame, size: Column, detail: Column, failed: dict[str, Column]) -> tuple[DataFrame, DataFrame]:
    """Totals (check, n_checked, n_failed) and what fails (check, listing_id, detail, n). ``failed`` gives
    the number of failures that each row stands for."""
    counts = [F.coalesce(F.sum(n), F.lit(0)).cast("long").alias(check) for check, n in failed.items()]
    stack = ", ".join(f"'{check}', {check}" for check in failed)
    totals = rows.agg(F.coalesce(F.sum(size), F.lit(0)).cast("long").alias("n_checked"), *counts).selectExpr(
        f"stack({len(failed)}, {stack}) AS (check, n_failed)", "n_checked").select("check", "n_checked", "n_failed")
    found = F.array_compact(F.array(*[F.when(n > 0, F.struct(F.lit(check).alias("check"), n.cast("long").alias("n"))) for check, n in failed.items()]))
    failing = rows.select("listing_id", detail.cast("string").alias("detail"), F.explode(found).alias("f")).select("f.check", "listing_id", "detail", "f.n")
    return totals, failing


def audit_rentals(listings: DataFrame, calendar: DataFrame, reviews: DataFrame, areas: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Nine checks: totals per check, and the rows that fail with the name of their check.

    Equal rows are counted once with their number, so copies and hot listings are small before
    they meet the listings.
    """
    shared_dir(listings.sparkSession)
    known = listings.select(F.col("id").alias("listing_id"), iso_date("calendar_last_scraped").alias("scraped"), F.lit(True).alias("known"))
    counted = lambda df: df.groupBy(*df.columns).agg(F.count(F.lit(1)).alias("n"))
    days = counted(calendar).join(known, "listing_id", "left").checkpoint(eager=True)
    notes = counted(reviews).select("listing_id", "id", "n").join(known, "listing_id", "left").checkpoint(eager=True)
    state = F.struct("available", "price")
    nights = days.groupBy("listing_id", "date").agg(F.min(state).alias("low"), F.max(state).alias("high"))
    homes = (listings.select(F.col("id").alias("listing_id"), "number_of_reviews", F.col("neighbourhood_cleansed").alias("neighbourhood"))
             .join(days.select("listing_id").distinct().withColumn("in_calendar", F.lit(True)), "listing_id", "left")
             .join(notes.select("listing_id", "id").distinct().groupBy("listing_id").agg(F.count(F.lit(1)).alias("n_reviews")), "listing_id", "left")
             .join(areas.select("neighbourhood").distinct().withColumn("in_areas", F.lit(True)), "neighbourhood", "left"))
    rows_if = lambda failed: F.when(failed, F.col("n")).otherwise(0)
    one_if = lambda failed: F.when(failed, 1).otherwise(0)
    parts = [
        _judged(days, F.col("n"), F.col("date"), {
            "calendar_unknown_listing": rows_if(F.col("known").isNull()), "calendar_repeated": F.col("n") - 1,
            "calendar_stale": rows_if(iso_date("date") < F.col("scraped"))}),
        _judged(nights, F.lit(1), F.col("date"), {"calendar_conflict": one_if(~F.col("low").eqNullSafe(F.col("high")))}),
        _judged(notes, F.col("n"), F.col("id"), {
            "reviews_unknown_listing": rows_if(F.col("known").isNull()), "reviews_repeated": F.col("n") - 1}),
        _judged(homes, F.lit(1), F.col("neighbourhood"), {
            "listing_without_calendar": one_if(F.col("in_calendar").isNull()),
            "listing_review_count": one_if(~F.col("number_of_reviews").eqNullSafe(F.coalesce("n_reviews", F.lit(0)))),
            "listing_unknown_area": one_if(F.col("in_areas").isNull())})]
    totals, failing = zip(*parts)
    return reduce(DataFrame.unionByName, totals), reduce(DataFrame.unionByName, failing)
