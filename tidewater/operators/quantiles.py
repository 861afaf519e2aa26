"""Exact quantiles of groups of any size.

A group's quantile lies between two neighbouring places in sorted order. To find the values at
those places without sorting or holding the group, a sketch brackets each place between two values
with a known error; rows below the bracket are counted and only those inside are looked at
again. Each round leaves a few thousandths of the rows, until few enough are left to count by value.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tidewater.session import shared_dir

#: Rows of a group that one task may hold; larger ones are narrowed first.
HELD_ROWS = 5_000_000
#: The sketch misplaces a value by at most one part in ACCURACY of the rows.
ACCURACY = 1000


def quantiles(df: DataFrame, keys: list[str], value: str, shares: list[float], held: int = HELD_ROWS) -> DataFrame:
    """(keys, n, quantiles): exact quantiles of the non-NULL ``value`` of each group, linear between places.

    With no group larger than ``held`` rows, this is Spark's ``percentile``.
    """
    rows = df.select(*keys, F.col(value).cast("double").alias("__v")).where(F.col("__v").isNotNull())
    sizes = rows.groupBy(*keys).agg(F.count(F.lit(1)).alias("n"))
    if (sizes.agg(F.max("n")).first()[0] or 0) <= held:
        return rows.groupBy(*keys).agg(F.count(F.lit(1)).alias("n"), F.percentile("__v", F.array(*map(F.lit, shares))).alias("quantiles"))
    places = _places(sizes, shares).withColumns({"__low": F.lit(float("-inf")), "__high": F.lit(float("inf"))})
    shared_dir(df.sparkSession)
    return _interpolated(_values_at(rows, places.checkpoint(), keys, held), keys, len(shares))


def _places(sizes: DataFrame, shares: list[float]) -> DataFrame:
    """One row for each place in sorted order that a quantile needs: ``__at`` from 0, and its weight."""
    exact = [F.lit(s) * (F.col("n") - 1) for s in shares]
    both = [F.struct(F.lit(i).alias("__share"), at.cast("long").alias("__at"), weight.alias("__weight")) for i, e in enumerate(exact)
            for at, weight in ((F.floor(e), 1 - (e - F.floor(e))), (F.least(F.floor(e) + 1, F.col("n") - 1), e - F.floor(e)))]
    return sizes.withColumn("__place", F.explode(F.array(*both))).select("*", "__place.*").drop("__place")


def _inside(rows: DataFrame, places: DataFrame, keys: list[str]) -> DataFrame:
    """Rows with the places of their group; there are a few places for each group, so that side is small."""
    return rows.join(places, keys) if keys else rows.join(F.broadcast(places))


def _values_at(rows: DataFrame, places: DataFrame, keys: list[str], held: int) -> DataFrame:
    """``places`` with the value ``__v`` found at each."""
    same = [*keys, "__at"]
    fits = (F.col("__v") >= F.col("__low")) & (F.col("__v") <= F.col("__high"))
    wanted = places.select(*same, "__low", "__high").distinct()
    while True:
        # equal values count once with their number, so a frequent value doesn't fill a task
        found = _inside(rows, wanted, keys).groupBy(*same, "__low", "__high").agg(
            F.count_if(F.col("__v") < F.col("__low")).alias("__below"), F.count_if(fits).alias("__rows"),
            F.percentile_approx(F.when(fits, F.col("__v")), F.array(*[F.lit(i / ACCURACY) for i in range(0, ACCURACY + 1, 4)]), F.lit(4 * ACCURACY)).alias("__marks")).checkpoint()
        step = F.floor((F.col("__at") - F.col("__below")) * (ACCURACY // 4) / F.col("__rows")).cast("int")
        last = ACCURACY // 4
        low = F.when(step > 1, F.get("__marks", step - 1)).otherwise(F.col("__low"))
        high = F.when(step + 2 < last, F.get("__marks", step + 2)).otherwise(F.col("__high"))
        # frequent values may hold more rows than that; then the bracket stays as it is
        wide = (F.col("__rows") > held) & ((low > F.col("__low")) | (high < F.col("__high")))
        if found.where(wide).isEmpty():
            break
        wanted = found.select(*same, F.when(wide, low).otherwise(F.col("__low")).alias("__low"), F.when(wide, high).otherwise(F.col("__high")).alias("__high"))
    counted = _inside(rows, found.drop("__marks"), keys).where(fits).groupBy(*same, "__below", "__v").agg(F.count(F.lit(1)).alias("__n"))
    through = F.col("__below") + F.sum("__n").over(Window.partitionBy(*same).orderBy("__v"))
    values = counted.withColumn("__through", through).where(F.col("__through") > F.col("__at")).groupBy(*same).agg(F.min("__v").alias("__v"))
    return places.join(values, same)


def _interpolated(places: DataFrame, keys: list[str], count: int) -> DataFrame:
    """Neighbouring values weighted by how near the quantile is to each."""
    def part(share: int) -> Column:
        mine = F.col("__share") == share
        return F.sum(F.when(mine & (F.col("__weight") > 0), F.col("__v") * F.col("__weight")))
    return places.groupBy(*keys, "n").agg(F.array(*[part(i) for i in range(count)]).alias("quantiles"))
