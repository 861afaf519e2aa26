"""Mixing sources to target sizes by entropy balancing.

Each document gets a rate, the expected number of its copies. Among all rates that meet the
targets, the chosen ones keep the mix closest to the corpus, measured by relative entropy over
words. Its dual is convex, and its solution tilts rates exponentially: the rate is the
exponential of a sum of multipliers, one for each margin (such as source or language) that the
document belongs to. Newton steps on aggregated sizes find them.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tidewater.llm.store import stored

MAX_COPIES = 3
#: Documents with more than this part of their group's words are rounded one after another.
LARGE_SHARE = 1 / 5000


def word_count(text):
    """Number of words: runs without spaces and control characters 9 to 13; 0 for NULL."""
    return F.coalesce(F.regexp_count(text, F.lit(r"[^\x20\x09-\x0D]+")), F.lit(0)).cast("long")


def weighted_targets(sizes: DataFrame, group: str, weights: tuple[float, ...] = (1, 2, 3)) -> DataFrame:
    """Split the corpus's total size between groups by weight.

    ``sizes`` has ``group`` and size (one row for each group). Groups in code point order, NULL
    last, get the weights in turn. No target exceeds ``MAX_COPIES`` times the group's size; the
    excess goes to the others by weight. Adds target.
    """
    everything, before = Window.partitionBy(), Window.orderBy("limit_ratio", "rank").rowsBetween(Window.unboundedPreceding, -1)
    ranked = sizes.withColumn("rank", F.row_number().over(Window.orderBy(F.col(group).asc_nulls_last())) - 1)
    ranked = ranked.withColumn("weight", F.get(F.lit(list(map(float, weights))), F.col("rank") % len(weights)))
    ranked = ranked.withColumn("limit_ratio", MAX_COPIES * F.col("size") / F.col("weight"))
    # what a unit of weight gets if just the groups with a smaller limit ratio are at their limit
    left = F.sum("size").over(everything) - MAX_COPIES * F.coalesce(F.sum("size").over(before), F.lit(0))
    unit = left / (F.sum("weight").over(everything) - F.coalesce(F.sum("weight").over(before), F.lit(0.0)))
    ranked = ranked.withColumn("unit", unit)
    level = F.min_by(F.when(F.col("unit") <= F.col("limit_ratio"), F.col("unit")),
                     F.when(F.col("unit") <= F.col("limit_ratio"), F.struct("limit_ratio", "rank"))).over(everything)
    target = F.least(MAX_COPIES * F.col("size").cast("double"), F.coalesce(level, F.lit(0.0)) * F.col("weight"))
    return ranked.withColumn("target", target).select(group, "size", "target")


def balanced_rates(cells: DataFrame, margins: dict[str, DataFrame], tolerance: float = 1e-6, max_steps: int = 50) -> DataFrame:
    """Rates of all cells that bring every margin to its targets.

    ``cells`` has one row for each combination of margin values, with its size in words.
    ``margins`` maps a column of ``cells`` to its targets (that column and target). Adds rate,
    at most ``MAX_COPIES``. Within a margin the dual's Hessian is diagonal, so a Newton step is
    one grouped sum; margins take turns. Raises an error if the targets contradict each other.
    """
    state = cells.withColumn("tilt", F.lit(0.0))
    for name, targets in margins.items():
        goal = targets.select(F.col(name).alias("__level"), F.col("target").alias(f"__{name}"))
        state = state.join(goal, F.col(name).eqNullSafe(F.col("__level")), "left").drop("__level")
    state = stored(state, "balance")
    for _ in range(max_steps):
        off = []
        for name in margins:
            level, goal = Window.partitionBy(name), F.col(f"__{name}")
            rate = F.least(F.exp("tilt"), F.lit(float(MAX_COPIES)))
            reached, slope = F.sum(F.col("size") * rate).over(level), F.sum(F.when(F.exp("tilt") <= MAX_COPIES, F.col("size") * rate)).over(level)
            # an upward step is bounded: the sum of exponentials would carry it beyond the target, onto the plateau of the limit
            step = F.when((goal > 0) & (slope > 0), F.least((goal - reached) / slope, F.when(goal > reached, F.log(goal / reached))))
            state = state.withColumns({"__step": F.coalesce(step, F.lit(0.0)), f"__off_{name}": F.when(goal > 0, F.abs(reached / goal - 1))})
            state = state.withColumn("tilt", F.col("tilt") + F.col("__step")).drop("__step")
            off.append(F.coalesce(F.max(f"__off_{name}"), F.lit(0.0)))
        state = stored(state, "balance")
        worst = state.agg(F.greatest(*off, F.lit(0.0))).first()[0]
        state = state.drop(*[f"__off_{name}" for name in margins])
        if worst <= tolerance:
            break
    else:
        raise ValueError(f"targets are not reached after {max_steps} steps; the largest error is {worst:.2%}")
    empty = F.lit(False)
    for name in margins:
        empty = empty | (F.coalesce(F.col(f"__{name}"), F.lit(0.0)) <= 0)
    rate = F.when(empty, 0.0).otherwise(F.least(F.exp("tilt"), F.lit(float(MAX_COPIES))))
    return state.withColumn("rate", rate).drop("tilt", *[f"__{name}" for name in margins])


def round_copies(docs: DataFrame, group: str) -> DataFrame:
    """Turn rates into whole copies that keep each group's words near their expected sum.

    ``docs`` has doc_id, ``group``, size and rate. Large documents, of which a group can hold
    only a few thousand, are rounded from the largest to the smallest, each making up for what
    the ones before it took too much or too little. What remains after them goes to the rest,
    rounded by a hash of doc_id, so reruns agree. Adds copies, from 0 to ``MAX_COPIES``.
    """
    sums = docs.groupBy(group).agg(F.sum("size").alias("total"))
    marked = _match(docs, sums, group).withColumn("large", F.col("size") > F.col("total") * LARGE_SHARE)
    ordered = F.sort_array(F.collect_list(F.when(F.col("large"), F.struct("size", F.xxhash64("doc_id").alias("h"), "doc_id", "rate"))), asc=False)

    def take(state, doc):
        owed = state.owed + doc.rate * doc["size"]
        copies = F.greatest(F.lit(0), F.least(F.lit(MAX_COPIES), F.round(owed / doc["size"]).cast("int")))
        return F.struct((owed - copies * doc["size"]).alias("owed"),
                        F.concat(state.taken, F.array(F.struct(doc.doc_id.alias("doc_id"), copies.alias("copies")))).alias("taken"))

    start = F.struct(F.lit(0.0).alias("owed"), F.array().cast("array<struct<doc_id:bigint,copies:int>>").alias("taken"))
    rest = F.coalesce(F.sum(F.when(~F.col("large"), F.col("size") * F.col("rate"))), F.lit(0.0))
    groups = stored(marked.groupBy(group).agg(ordered.alias("docs"), rest.alias("rest"))
                    .select(group, "rest", F.aggregate("docs", start, take).alias("s")).select(group, "rest", "s.owed", "s.taken"), "rounding")
    large = groups.select(F.explode("taken").alias("t")).select("t.doc_id", F.col("t.copies").alias("__copies")).groupBy("doc_id").agg(F.max("__copies").alias("__copies"))
    scale = groups.select(group, F.when(F.col("rest") > 0, F.greatest(F.lit(0.0), 1 + F.col("owed") / F.col("rest"))).otherwise(1.0).alias("scale"))
    chance = F.pmod(F.xxhash64("doc_id", F.lit(11)), F.lit(1 << 30)) / (1 << 30)
    small = F.floor(F.least(F.lit(float(MAX_COPIES)), F.col("rate") * F.col("scale")) + chance)
    return (_match(marked, scale, group).join(large, "doc_id", "left")
            .withColumn("copies", F.least(F.lit(MAX_COPIES), F.when(F.col("large"), F.coalesce("__copies", F.lit(0))).otherwise(small)).cast("int"))
            .drop("__copies", "scale", "total", "large"))


def _match(docs: DataFrame, groups: DataFrame, group: str) -> DataFrame:
    """Join one row for each group to its documents; NULL is a group like any other.

    The group goes into a composite key, since a plain join drops NULL keys.
    """
    key = lambda c: F.struct(c.isNull().alias("n"), F.coalesce(c.cast("string"), F.lit("")).alias("v"))
    right = groups.withColumn("__key", key(F.col(group))).drop(group)
    return docs.withColumn("__key", key(F.col(group))).join(right, "__key").drop("__key")


def mix_sources(docs: DataFrame, group: str = "source", weights: tuple[float, ...] = (1, 2, 3)) -> DataFrame:
    """Copies of each document that bring every source's words to its weighted target.

    Returns doc_id, ``group``, size, source_size, target and copies. NULL texts have size 0 and
    no copy; a NULL source counts as a source. An empty table gives an empty result.
    """
    sizes = stored(docs.select("doc_id", group, word_count(F.col("text")).alias("size")), "sizes")
    cells = sizes.groupBy(group).agg(F.sum("size").alias("size"))
    targets = stored(weighted_targets(cells, group, weights), "targets")
    rates = balanced_rates(targets.select(group, "size"), {group: targets})
    rated = _match(_match(sizes, rates.select(group, "rate"), group), targets.select(group, F.col("size").alias("source_size"), "target"), group)
    return round_copies(rated, group).drop("rate").withColumn("copies", F.when(F.col("size") > 0, F.col("copies")).otherwise(0))
