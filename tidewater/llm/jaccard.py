"""Exact Jaccard similarity join of documents on word shingles, and groups of near duplicates.

Two sets that are similar enough must share one of their rarest elements, so only a short
prefix of each set, in a common order from rare to frequent, is joined. Length, position and
suffix filters drop most pairs inside that join; each remaining pair is verified once, on the
whole sets.

Where many documents share a rare element, comparing all their pairs would grow with the square
of the group. There, each is first compared with a few of the group only. Links found that way
join most of the group, and afterwards just pairs that are not yet in one group are compared, so
the groups are exact. The suffix filter runs inside the join, so pairs that it drops are never
written.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tidewater.llm.bitmap import bitmap, may_hold
from tidewater.llm.components import components
from tidewater.llm.counters import counted
from tidewater.llm.store import stored
from tidewater.llm.words import mix, shingle_sets, text_slices, word_hashes

#: Shingle frequencies are counted in this many counters. The order only has to be the same everywhere.
COUNTERS = 1 << 18
#: The suffix filter keeps whether a set holds an odd number of elements of each class, in columns of
#: 64 bits. Every element that just one of two sets holds changes one bit.
CLASSES = 256
PARITIES = [f"parity_{i}" for i in range(CLASSES // 64)]
#: Classes of the finer profile that candidate pairs are compared by before their sets are read.
PROFILE = 128
#: With more than CROWD documents to one rare element, each is first compared with PIVOTS of them.
CROWD, PIVOTS = 40, 4


def _sets(batch: pa.RecordBatch, size: int) -> Iterator[tuple[int, np.ndarray]]:
    for part, data, offsets in text_slices(batch, "text"):
        yield from zip(part.column("doc_id").to_pylist(), shingle_sets(*word_hashes(data, offsets), size))


def _place(elements: np.ndarray) -> np.ndarray:
    return (elements >> np.uint64(46)).astype(np.int64)


def shingle_frequencies(texts: DataFrame, size: int) -> np.ndarray:
    """Counts of shingle hashes over all texts, in a table of fixed size (1 MB)."""
    found = counted(texts, COUNTERS, lambda batch: (_place(elements) for _, elements in _sets(batch, size)))
    return np.minimum(found, 2**31 - 1).astype(np.int32)


def _prefixes(size: int, percent: int, frequencies):
    """n, a digest of the set, its prefix in rare-first order, and its parities and sizes by class."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        often = frequencies.value
        names = ["doc_id", "n", "digest", *PARITIES, "profile", "prefix"]
        types = [pa.int64(), pa.int32(), pa.int64(), *[pa.int64()] * len(PARITIES), pa.binary(), pa.list_(pa.int64())]
        for batch in batches:
            rows = []
            for doc_id, elements in _sets(batch, size):
                n = len(elements)
                digest = mix(mix(elements).sum(keepdims=True) + np.uint64(n)).view(np.int64)
                length = n - -(-percent * n // 100) + 1 if n else 0
                order = np.lexsort((elements, often[_place(elements)]))
                odd = np.bincount((elements & np.uint64(CLASSES - 1)).astype(np.int64), minlength=CLASSES) & 1
                parities = np.packbits(odd.astype(np.uint8), bitorder="little").view(np.int64)
                profile = np.minimum(np.bincount((elements >> np.uint64(8) & np.uint64(PROFILE - 1)).astype(np.int64), minlength=PROFILE), 255).astype(np.uint8)
                rows.append((doc_id, n, digest[0], *parities, profile.tobytes(), elements[order[:length]].view(np.int64)))
                if len(rows) == 1000:
                    yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows), types)], names=names)
                    rows = []
            if rows:
                yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows), types)], names=names)
    return run


def _whole_sets(size: int, wanted):
    """Sets of the documents in the bitmap ``wanted``."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            batch = batch.filter(pa.array(may_hold(wanted.value, batch.column("doc_id").to_numpy(zero_copy_only=False))))
            for part, data, offsets in text_slices(batch, "text"):
                sets = [found.view(np.int64) for found in shingle_sets(*word_hashes(data, offsets), size)]
                yield pa.RecordBatch.from_arrays([part.column("doc_id"), pa.array(sets, pa.list_(pa.int64()))], names=["id", "elements"])
    return run


def _apart() -> Column:
    """At least so many elements are in just one of the sets ``x`` and ``y``."""
    first, *others = [F.bit_count(F.col(f"x.{c}").bitwiseXOR(F.col(f"y.{c}"))) for c in PARITIES]
    return sum(others, first)


def _may_be_similar(percent: int) -> Column:
    """Length, position and suffix filter for entries ``x`` and ``y`` with a common element.

    A pair may meet at several elements. At the first in order, all common elements are still to
    come, so it is enough that similar pairs pass the position filter there.
    """
    n_x, n_y, at_x, at_y = (F.col(c) for c in ("x.n", "y.n", "x.at", "y.at"))
    needed = F.ceil(percent * (n_x + n_y) / (100 + percent))  # common elements that the threshold asks for
    return ((100 * F.least(n_x, n_y) >= percent * F.greatest(n_x, n_y)) & (F.least(n_x - at_x, n_y - at_y) >= needed)
            & (_apart() <= n_x + n_y - 2 * needed))


def _close(percent: int):
    """Pairs whose profiles allow the similarity. Counts stop at 255, which only brings profiles closer."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            a, b = (np.frombuffer(b"".join(batch.column(c).to_pylist()), np.uint8).reshape(-1, PROFILE).astype(np.int16) for c in ("p_a", "p_b"))
            n = batch.column("n").to_numpy()
            keep = np.abs(a - b).sum(1) <= n - 2 * -(-percent * n // (100 + percent))
            yield batch.select(["a", "b"]).filter(pa.array(keep))
    return run


def _verified(pairs: DataFrame, sets: DataFrame, texts: DataFrame, size: int, percent: int) -> DataFrame:
    """Pairs (a, b) of documents whose whole sets are similar enough."""
    profiles = sets.select("doc_id", "n", "profile").dropDuplicates(["doc_id"])
    x, y = (profiles.select(F.col("doc_id").alias(c), F.col("n").alias(f"n_{c}"), F.col("profile").alias(f"p_{c}")) for c in "ab")
    pairs = pairs.distinct().join(x, "a").join(y, "b").select("a", "b", (F.col("n_a") + F.col("n_b")).cast("long").alias("n"), "p_a", "p_b")
    pairs = stored(pairs.mapInArrow(_close(percent), "a long, b long"), "pairs")
    asked = pairs.select(F.explode(F.array("a", "b")).alias("id")).distinct()
    wanted = texts.sparkSession.sparkContext.broadcast(bitmap(asked, "id"))
    whole = stored(texts.mapInArrow(_whole_sets(size, wanted), "id long, elements array<long>").dropDuplicates(["id"]), "sets")
    both = (pairs.join(whole.select(F.col("id").alias("a"), F.col("elements").alias("e_a")), "a")
            .join(whole.select(F.col("id").alias("b"), F.col("elements").alias("e_b")), "b"))
    shared = both.select("a", "b", F.size(F.array_intersect("e_a", "e_b")).alias("s"), (F.size("e_a") + F.size("e_b")).alias("n"))
    return stored(shared.filter(100 * F.col("s") >= percent * (F.col("n") - F.col("s"))).select("a", "b"), "similar")


def similar_groups(docs: DataFrame, size: int, percent: int) -> DataFrame:
    """(doc_id, n_shingles, id, component): the smallest doc_id with the same set, and that of its group."""
    texts = docs.filter("doc_id is not null").select("doc_id", F.col("text"))
    frequencies = docs.sparkSession.sparkContext.broadcast(shingle_frequencies(texts, size))
    sets = stored(texts.mapInArrow(_prefixes(size, percent, frequencies), f"doc_id long, n int, digest long, {', '.join(f'{c} long' for c in PARITIES)}, profile binary, prefix array<long>"), "prefixes")
    features = ["n", *PARITIES]
    first = stored(sets.filter("n > 0").groupBy("digest").agg(F.min("doc_id").alias("id"), *[F.first(c).alias(c) for c in features]), "first")
    # equal sets have equal entries, of which one stays; elements of just one set can't link
    entries = (sets.select("digest", F.posexplode("prefix").alias("at", "element")).repartition("element")
               .dropDuplicates(["element", "digest"]).withColumn("crowd", F.count("*").over(Window.partitionBy("element"))).filter("crowd > 1"))
    entries = stored(stored(entries, "entries").join(first, "digest").drop("digest"), "entries")

    def similar(x: DataFrame, y: DataFrame, also: Column) -> DataFrame:
        pairs = x.alias("x").join(y.alias("y"), (F.col("x.element") == F.col("y.element")) & also & _may_be_similar(percent))
        return _verified(pairs.select(F.least("x.id", "y.id").alias("a"), F.greatest("x.id", "y.id").alias("b")), sets, texts, size, percent)

    crowded = entries.filter(F.col("crowd") > CROWD)
    links, held, apart = None, entries, F.lit(True)
    if not crowded.isEmpty():
        entry = F.struct("id", *features, "at", "element")
        pivots = crowded.groupBy("element").agg(F.array(*[F.min_by(entry, F.xxhash64("id", F.lit(i))) for i in range(PIVOTS)]).alias("x"))
        links = similar(pivots.select(F.explode(F.array_distinct("x")).alias("x")).select("x.*"), crowded, F.col("x.id") != F.col("y.id"))
        held = entries.join(stored(components(links), "groups"), "id", "left").withColumn("component", F.coalesce("component", "id"))
        apart = F.col("x.component") != F.col("y.component")
    found = similar(held, held, (F.col("x.id") < F.col("y.id")) & apart)
    groups = stored(components(found if links is None else links.union(found)), "groups")
    return (sets.select("doc_id", F.col("n").cast("long").alias("n_shingles"), F.when(F.col("n") > 0, F.col("digest")).alias("digest"))
            .join(first, "digest", "left").withColumn("id", F.coalesce("id", "doc_id")).drop("digest").join(groups, "id", "left"))


def duplicate_groups(docs: DataFrame, size: int = 5, percent: int = 80) -> DataFrame:
    """One row for each document: doc_id, n_shingles and component_id.

    Documents are linked if the Jaccard similarity of their sets of ``size``-word shingles is
    ``percent`` or more; component_id is the smallest doc_id that links reach. Letter case A-Z is
    ignored. Texts with fewer words form one shingle; texts without words, and NULL, link with
    nothing. Rows without doc_id are left out. Rows that repeat a doc_id get a row each; if their
    texts differ, one of them is compared. Other columns are ignored.
    """
    return similar_groups(docs, size, percent).select("doc_id", "n_shingles", F.coalesce("component", "id").alias("component_id"))


def drop_near_duplicates(docs: DataFrame, size: int = 5, percent: int = 80) -> DataFrame:
    """``docs`` with the smallest doc_id of each group of near duplicates."""
    copies = duplicate_groups(docs, size, percent).filter("doc_id <> component_id").select("doc_id").distinct()
    return docs.join(copies, "doc_id", "left_anti")
