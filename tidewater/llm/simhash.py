"""Near duplicates by SimHash: documents whose 64-bit fingerprints differ in a few bits.

Fingerprints of similar texts are close, so groups come from comparing fingerprints, not texts.
Distinct fingerprints are laid out in tiles by the population counts of their two halves.
Changing one bit changes one of these counts by one, so two tiles whose counts differ by more than
the radius in total hold no links and are skipped. All other tile pairs are compared in full with
exclusive-or and bit counts, which makes the links exact. From each tile pair only enough links
are returned to connect what is linked in it, so a dense group doesn't become all its pairs.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import product

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidewater.llm.components import components
from tidewater.llm.store import stored

#: Fingerprints in one tile at most, and pairs of them compared at once.
TILE, COMPARED = 16384, 1 << 18
#: Shingles hashed before their bits are added up.
HASHED = 1 << 16
_SPACE = bytes([9, 10, 11, 12, 13])
_LOWER = bytes(b + 32 if 65 <= b <= 90 else 32 if b in _SPACE else b for b in range(256))


def fingerprint(text: bytes, size: int = 3, seed: int = 42) -> int:
    """SimHash of a UTF-8 text: each bit is 1 if it is set in over half the shingle hashes.

    Shingles are ``size`` words in a row, joined by spaces, counted as often as they occur, with A-Z
    in lower case. A text with fewer words is one shingle; one without words gives 0.
    """
    words = [w for w in text.translate(_LOWER).split(b" ") if w]
    if not words:
        return 0
    joined = b" ".join(words)
    ends = np.cumsum(np.fromiter(map(len, words), np.int64, len(words)) + 1) - 1
    starts = np.concatenate([[0], ends[:-1] + 1])
    n = max(len(words) - size + 1, 1)
    starts, ends = starts[:n].tolist(), ends[-n:].tolist()
    ones = np.zeros(64, np.int64)
    for at in range(0, n, HASHED):
        pairs = zip(starts[at:at + HASHED], ends[at:at + HASHED])
        hashes = np.fromiter((xxhash.xxh64_intdigest(joined[a:b], seed) for a, b in pairs), np.uint64)
        ones += np.unpackbits(hashes.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little").sum(0, dtype=np.int64)
    return int.from_bytes(np.packbits(2 * ones > n, bitorder="little").tobytes(), "little")


def _fingerprints(size: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = batch.column("text").cast(pa.large_binary())
            found = np.array([fingerprint(t.as_py() or b"", size) for t in texts], np.uint64)
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(found.view(np.int64))], names=["doc_id", "bits"])
    return run


def _united(parent: np.ndarray, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Join the groups of each a and b. ``parent`` holds the smallest member known of each one's group."""
    while True:
        top_a, top_b = parent[a], parent[b]
        apart = top_a != top_b
        if not apart.any():
            return parent
        a, b, top_a, top_b = a[apart], b[apart], top_a[apart], top_b[apart]
        np.minimum.at(parent, np.maximum(top_a, top_b), np.minimum(top_a, top_b))
        while (parent != parent[parent]).any():
            parent = parent[parent]


def tile_links(x: np.ndarray, y: np.ndarray, radius: int) -> np.ndarray:
    """Pairs of fingerprints that connect whatever is linked between two tiles."""
    both = np.concatenate([x, y])
    parent = np.arange(len(both))
    strip = max(COMPARED // max(len(y), 1), 1)
    for at in range(0, len(x), strip):
        a, b = np.nonzero(np.bitwise_count(x[at:at + strip, None] ^ y) <= radius)
        parent = _united(parent, a + at, b + len(x))
    linked = np.flatnonzero((parent != np.arange(len(both))) & (both != both[parent]))
    return np.stack([both[linked], both[parent[linked]]])


def _compared(radius: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for x, y in zip(batch.column("x"), batch.column("y")):
                links = tile_links(np.frombuffer(x.as_py(), np.uint64), np.frombuffer(y.as_py(), np.uint64), radius)
                yield pa.RecordBatch.from_arrays([pa.array(side.view(np.int64)) for side in links], names=["a", "b"])
    return run


def _tiled(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Rows sorted by tile as one row of packed fingerprints for each tile."""
    tile, held = None, []
    def packed() -> pa.RecordBatch:
        return pa.RecordBatch.from_arrays([pa.array([tile], pa.int32()), pa.array([np.concatenate(held).tobytes()], pa.binary())], names=["counts", "bits"])
    for batch in batches:
        counts, bits = batch.column("counts").to_numpy(), batch.column("bits").to_numpy()
        cuts = np.flatnonzero(np.diff(counts)) + 1
        for start, end in zip([0, *cuts], [*cuts, len(counts)]):
            for at in range(start, end, TILE):
                part = bits[at:min(at + TILE, end)]
                if held and (counts[at] != tile or sum(map(len, held)) + len(part) > TILE):
                    yield packed()
                    held = []
                tile = counts[at]
                held.append(part)
    if held:
        yield packed()


def close_fingerprints(bits: DataFrame, radius: int = 2) -> DataFrame:
    """Links (a, b) that connect all distinct 64-bit values in ``bits`` which differ in ``radius`` bits or fewer.

    Two linked values may be connected by way of others only.
    """
    # population counts of both halves, 0 to 32, side by side
    halves = [F.bit_count("bits") - F.bit_count(F.col("bits").bitwiseAND(2**32 - 1)), F.bit_count(F.col("bits").bitwiseAND(2**32 - 1))]
    tiles = stored(bits.select((64 * halves[0] + halves[1]).cast("int").alias("counts"), "bits").repartition("counts")
                   .sortWithinPartitions("counts").mapInArrow(_tiled, "counts int, bits binary"), "tiles")
    # of two opposite steps one is enough; a tile also meets those of its own counts, itself included
    steps = [64 * a + b for a, b in product(range(radius + 1), range(-radius, radius + 1)) if a + abs(b) <= radius and (a, b) >= (0, 0)]
    x = tiles.select(F.explode(F.array([F.col("counts") + step for step in steps])).alias("counts"), F.col("bits").alias("x"))
    pairs = x.join(tiles.withColumnRenamed("bits", "y"), "counts").select("x", "y")
    # tiles in the middle meet most others, so their pairs are dealt out anew
    return pairs.repartition(F.xxhash64("x", "y")).mapInArrow(_compared(radius), "a long, b long")


def simhash_groups(docs: DataFrame, size: int = 5, radius: int = 3) -> DataFrame:
    """One row for each document: doc_id, fingerprint (16 hex digits) and component_id.

    Documents are linked if their fingerprints over ``size``-word shingles differ in ``radius`` bits
    or fewer; component_id is the smallest doc_id that links reach. Letter case A-Z is ignored.
    Texts without words, and NULL, have fingerprint 0 and are linked like any other. Rows without
    doc_id are left out, and rows that repeat one get a row each, which links of either reach. Other
    columns are ignored.
    """
    texts = docs.filter("doc_id is not null").select(F.col("doc_id").cast("long").alias("doc_id"), "text")
    prints = stored(texts.mapInArrow(_fingerprints(size), "doc_id long, bits long"), "fingerprints")
    first = stored(prints.groupBy("bits").agg(F.min("doc_id").alias("id")), "first")
    a, b = (first.select(F.col("bits").alias(c), F.col("id").alias(f"id_{c}")) for c in "ab")
    links = close_fingerprints(first.select("bits"), radius).distinct().join(a, "a").join(b, "b").select(F.col("id_a").alias("a"), F.col("id_b").alias("b"))
    groups = components(links)
    named = first.join(groups, "id", "left").select("bits", F.coalesce("component", "id").alias("component_id"))
    return prints.join(named, "bits").select("doc_id", F.lower(F.lpad(F.hex("bits"), 16, "0")).alias("fingerprint"), "component_id")
