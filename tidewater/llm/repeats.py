"""Maximal repeated byte strings across documents, from sampled suffix arrays.

Sorting every suffix of a corpus would move each text many times over. Instead, suffixes are
sampled by content: of every ``min_bytes`` consecutive bytes, the ``SEED``-byte substring with
the smallest hash is an anchor, so equal strings hold equal anchors at equal places. Places
whose whole surroundings are equal are found by a hash of these. For anchors with different
surroundings, Spark brings the bytes around them together. There, the suffixes that start at the
anchor are sorted; a stack scan over their common prefixes yields the tree of
prefix intervals; and each interval is split wherever its left sides differ. What remains are
groups of all places that share one string which no neighbouring byte extends.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from itertools import groupby
from operator import itemgetter

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tidewater.llm.bitmap import bitmap, may_hold
from tidewater.llm.spans import cut_spans
from tidewater.llm.store import stored
from tidewater.llm.words import mix, powers, text_slices

SEED = 24
_VALUES = np.random.Generator(np.random.PCG64(3)).integers(1, 2**63, 256, dtype=np.uint64)
_LOW = np.uint64(0xFFFFFFFF)


def anchors_of(data: np.ndarray, window: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Places and hashes of the anchors of one text, and hashes of their surroundings.

    In every ``window`` bytes, the anchor is the last ``SEED``-byte substring among those with the
    smallest hash. Its surroundings reach ``window`` bytes forward from its start and as far back
    as such a window can.
    """
    if len(data) < window:
        return np.zeros(0, np.int64), np.zeros(0, np.uint64), np.zeros(0, np.uint64)
    n, r, h = len(data) - SEED + 1, powers(SEED), _VALUES[data]
    for length in (1, 2, 4):
        h = h[:-length] * r[length] + h[length:]
    eight = h
    h = mix((eight[:-8] * r[8] + eight[8:])[:n] * r[8] + eight[16:16 + n])
    lowest, reach, span = (h & ~_LOW) | (_LOW - np.arange(n, dtype=np.uint64)), 1, window - SEED + 1
    while reach < span:
        step = min(reach, span - reach)
        lowest = np.minimum(lowest[:-step], lowest[step:])
        reach += step
    places = (_LOW - (lowest[np.flatnonzero(np.diff(lowest, prepend=~lowest[:1]))] & _LOW)).astype(np.int64)
    around = mix(np.minimum(places, window - SEED).astype(np.uint64) * np.uint64(2 * window) + np.minimum(len(data) - places, window).astype(np.uint64))
    for step in [*range(SEED - window, window - SEED, SEED), window - SEED]:  # overlapping seeds cover every byte
        around = mix(around + h[np.clip(places + step, 0, n - 1)])
    return places, h[places], around


def _anchors(window: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part, data, offsets in text_slices(batch, "text"):
                places, anchors, around = zip(*(anchors_of(data[a:b], window) for a, b in zip(offsets[:-1], offsets[1:])))
                ids = np.repeat(part.column("doc_id").to_numpy(zero_copy_only=False), [len(p) for p in places])
                yield pa.RecordBatch.from_arrays(
                    [pa.array(np.concatenate(anchors).view(np.int64)), pa.array(np.concatenate(around).view(np.int64)), pa.array(ids),
                     pa.array(np.concatenate(places).astype(np.int32))], names=["anchor", "around", "doc_id", "place"])
    return run


def _contexts(window: int, wanted):
    """The bytes around each wanted anchor: backwards from it, and forwards from its first byte."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part, data, offsets in text_slices(batch, "text"):
                anchors, ids, places, before, after = [], [], [], [], []
                for doc_id, a, b in zip(part.column("doc_id").to_pylist(), offsets[:-1], offsets[1:]):
                    at, found, _ = anchors_of(data[a:b], window)
                    keep = may_hold(wanted.value, found)
                    text, at = data[a:b].tobytes(), at[keep]
                    anchors.append(found[keep])
                    ids += [doc_id] * len(at)
                    places.append(at)
                    before += [text[max(0, p - window + SEED):p][::-1] for p in at.tolist()]
                    after += [text[p:p + window] for p in at.tolist()]
                yield pa.RecordBatch.from_arrays(
                    [pa.array(np.concatenate(anchors).view(np.int64)), pa.array(ids, pa.int64()), pa.array(np.concatenate(places)),
                     pa.array(after, pa.binary()), pa.array(before, pa.binary())], names=["anchor", "doc_id", "place", "after", "before"])
    return run


def common_prefix(a: bytes, b: bytes) -> int:
    """Length of the longest common prefix."""
    n = min(len(a), len(b))
    differing = int.from_bytes(a[:n], "big") ^ int.from_bytes(b[:n], "big")
    return n - (differing.bit_length() + 7) // 8


def prefix_intervals(shared: list[int], least: int) -> Iterator[tuple[int, int, int]]:
    """Nodes (from, to, depth) of the common-prefix interval tree of sorted strings.

    ``shared[i]`` is the common prefix of strings i and i + 1. Only nodes at least ``least``
    deep are given; ``to`` is exclusive.
    """
    stack: list[tuple[int, int]] = []
    for i, depth in enumerate([*shared, -1]):
        start = i
        while stack and stack[-1][0] > depth:
            deep, start = stack.pop()
            if deep >= least:
                yield start, i + 1, deep
        if not stack or stack[-1][0] < depth:
            stack.append((depth, start))


def repeat_groups(rows: list[tuple[bytes, bytes]], min_bytes: int) -> Iterator[tuple[list[int], int, int]]:
    """Groups (members, bytes before the anchor, bytes after) of one anchor's distinct contexts.

    ``rows`` holds (after, before) in sorted order. A group's string is as long as its members
    allow on both sides, at least ``min_bytes``.
    """
    shared = [common_prefix(a[0], b[0]) for a, b in zip(rows, rows[1:])]
    longest = max(len(before) for _, before in rows)
    for start, end, after in prefix_intervals(shared, max(1, min_bytes - longest)):
        order = sorted(range(start, end), key=lambda i: rows[i][1])
        left = [common_prefix(rows[a][1], rows[b][1]) for a, b in zip(order, order[1:])]
        for a, b, before in prefix_intervals(left, max(0, min_bytes - after)):
            members = order[a:b]
            if min(shared[min(members):max(members)]) == after:  # else a deeper interval holds them all
                yield members, before, after


def _repeats(min_bytes: int, later_only: bool):
    def later(contexts: list, firsts: list) -> Iterator[tuple]:
        """One span for each place with an earlier copy: all its repeats hold the anchor, so they form one run."""
        reach: dict[int, tuple[int, int]] = {}
        for members, before, after in repeat_groups(contexts, min_bytes):
            earliest = min(members, key=firsts.__getitem__)
            for i in members:
                if i != earliest:
                    a, b = reach.get(i, (0, 0))
                    reach[i] = max(a, before), max(b, after)
        for i, (before, after) in reach.items():
            yield 0, firsts[i][0], firsts[i][1] - before, firsts[i][1] + after, False

    def of_anchor(rows: Iterator[tuple]) -> Iterator[tuple]:
        contexts, firsts = [], []
        for context, same in groupby(rows, key=itemgetter(3, 4)):  # copies of a whole context are known already
            contexts.append(context)
            firsts.append(next(same)[1:3])
        if len(contexts) > 1 and later_only:
            yield from later(contexts, firsts)
        elif len(contexts) > 1:
            for members, before, after in repeat_groups(contexts, min_bytes):
                earliest = min(firsts[i] for i in members)
                text = contexts[members[0]][1][:before][::-1] + contexts[members[0]][0][:after]
                repeat = int.from_bytes(hashlib.blake2b(text, digest_size=8).digest(), "big", signed=True)
                for i in members:
                    doc_id, place = firsts[i]
                    yield repeat, doc_id, place - before, place + after, firsts[i] == earliest

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        names, types = ["repeat", "doc_id", "start", "end", "earliest"], [pa.int64(), pa.int64(), pa.int64(), pa.int64(), pa.bool_()]
        stream = (row for batch in batches for row in zip(*(column.to_pylist() for column in batch.columns)))
        out = []
        for _, rows in groupby(stream, key=itemgetter(0)):
            for row in of_anchor(rows):
                out.append(row)
                if len(out) >= 20_000:
                    yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*out), types)], names=names)
                    out = []
        if out:
            yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*out), types)], names=names)
    return run


def repeated_strings(docs: DataFrame, min_bytes: int = 100, later_only: bool = False) -> DataFrame:
    """All places of every repeated string around an anchor.

    Returns repeat (64-bit digest of the string), doc_id, start, end (half-open, in UTF-8 bytes) and
    earliest (whether it is the first place by doc_id, then position). Strings reach up to
    ``min_bytes`` beyond their anchor (an end may lie behind the text's); a longer repeat is a chain of overlapping ones. Every
    string of ``min_bytes`` that occurs twice lies within one of them.
    """
    if min_bytes < 2 * SEED:
        raise ValueError(f"min_bytes must be at least {2 * SEED}")
    texts = docs.filter("doc_id is not null and text is not null").select("doc_id", F.col("text").cast("binary").alias("text"))
    anchors = texts.mapInArrow(_anchors(min_bytes), "anchor long, around long, doc_id long, place int")
    order = Window.partitionBy("anchor").orderBy("around", "doc_id", "place")
    last, following = (shift("around").over(order) for shift in (F.lag, F.lead))
    twice = stored(anchors.withColumns({"copy": F.coalesce(last == F.col("around"), F.lit(False)), "copied": F.coalesce(following == F.col("around"), F.lit(False)),
                                        "twice": last.isNotNull() | following.isNotNull()}).filter("twice").drop("twice"), "anchors")
    whole = twice.filter("copy or copied").select(
        F.col("around").alias("repeat"), "doc_id", F.greatest(F.lit(0), F.col("place") - min_bytes + SEED).cast("long").alias("start"),
        (F.col("place") + min_bytes).cast("long").alias("end"), (~F.col("copy")).alias("earliest"))
    differing = twice.groupBy("anchor").agg(F.min("around").alias("a"), F.max("around").alias("b")).filter("a < b")
    wanted = docs.sparkSession.sparkContext.broadcast(bitmap(differing, "anchor"))
    contexts = texts.mapInArrow(_contexts(min_bytes, wanted), "anchor long, doc_id long, place long, after binary, before binary")
    partial = (contexts.repartition("anchor").sortWithinPartitions("anchor", "after", "before", "doc_id", "place")
               .mapInArrow(_repeats(min_bytes, later_only), "repeat long, doc_id long, start long, end long, earliest boolean"))
    return whole.union(partial)


def dedup_strings(docs: DataFrame, min_bytes: int = 100) -> DataFrame:
    """Cut out every byte covered by a ``min_bytes``-long string that also starts earlier.

    Earlier means in a smaller doc_id, or further up in the same document; overlapping places
    count, and strings are judged on the texts as given. Returns the columns of ``cut_spans``.
    NULL texts count as empty. Rows without doc_id lose nothing and cause no loss elsewhere.
    Rows with the same doc_id and text count as one document. Other columns are ignored.
    """
    return cut_spans(docs, repeated_strings(docs, min_bytes, later_only=True).filter("not earliest").select("doc_id", "start", "end"))
