"""Hard negatives for contrastive training: other-label vectors that score close below a positive.

Each vector is rotated and written as a few one-bit codes: the signs of what the codes before it
left over, with the alignment of vector and code stored beside them. Population counts of an
anchor's bit planes against these codes give an estimate of every inner product, and by the
Cauchy-Schwarz inequality the length of the leftover bounds its error. Only pairs whose interval
can still matter are scored, in whole numbers, so the result is exact.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tidewater.llm.store import stored

#: One-bit codes of a vector, and bits to which an anchor's rotated components are rounded. More of
#: either narrow the intervals.
CODES, PLANES = 4, 5
#: Rows in one block of rows or anchors, at least and at most.
LEAST_BLOCK, LARGEST_BLOCK = 4096, 65536
#: Anchors compared with a block at once, and pairs scored at once.
STRIP, SCORED = 32, 1 << 16
CODED = "vec_id long, label int, vector array<long>, codes array<long>, alignments array<double>, rest double, length double"
SCORES = "anchor_id long, wanted int, vec_id long, score long"


@lru_cache(maxsize=4)
def _rotation(width: int) -> np.ndarray:
    """A random orthogonal matrix, the same in every process."""
    return np.linalg.qr(np.random.Generator(np.random.PCG64(11)).standard_normal((width, width)))[0]


def _rotated(vectors: np.ndarray) -> np.ndarray:
    width = max(-(-vectors.shape[1] // 64) * 64, 64)
    return np.pad(vectors.astype(np.float64), ((0, 0), (0, width - vectors.shape[1]))) @ _rotation(width)


def _words(bits: np.ndarray) -> np.ndarray:
    """Rows of bits as rows of 64-bit words."""
    return np.packbits(bits, axis=-1, bitorder="little").view(np.uint64)


def _matrix(column: pa.ChunkedArray | pa.Array, kind=np.int64) -> np.ndarray:
    """A list column with lists of one length as a matrix."""
    column = column.combine_chunks() if isinstance(column, pa.ChunkedArray) else column
    return column.flatten().to_numpy(zero_copy_only=False).astype(kind, copy=False).reshape(len(column), -1)


def _coded(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Add the one-bit codes of each vector, their alignments, the leftover's length and the codes' own."""
    for batch in batches:
        if not len(batch):
            continue
        turned = _rotated(_matrix(batch.column("vector")))
        rest, codes, alignments = turned, [], []
        for _ in range(CODES):
            signs = np.where(rest > 0, 1.0, -1.0) / np.sqrt(turned.shape[1])
            along = (rest * signs).sum(1)
            rest = rest - along[:, None] * signs
            codes.append(_words(signs > 0))
            alignments.append(along)
        lists = [pa.FixedSizeListArray.from_arrays(pa.array(m.reshape(-1)), m.shape[1]).cast(pa.list_(kind))
                 for m, kind in ((np.hstack(codes).view(np.int64), pa.int64()), (np.stack(alignments, 1), pa.float64()))]
        yield pa.RecordBatch.from_arrays([*batch.columns, *lists, pa.array(np.linalg.norm(rest, axis=1)), pa.array(np.linalg.norm(turned - rest, axis=1))],
                                         names=[*batch.schema.names, "codes", "alignments", "rest", "length"])


def _intervals(anchors: np.ndarray, rows: dict[str, np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
    """Lowest and highest possible inner product of each anchor with each row."""
    turned = _rotated(anchors)
    width = turned.shape[1]
    low = turned.min(1, keepdims=True)
    step = np.maximum((turned.max(1, keepdims=True) - low) / (2**PLANES - 1), 1e-30)
    levels = np.rint((turned - low) / step).astype(np.int64)
    lost = np.linalg.norm(turned - low - step * levels, axis=1)
    planes = [_words((levels >> j & 1).astype(bool)) for j in range(PLANES)]
    total = (low * width + step * levels.sum(1, keepdims=True)).astype(np.float32)
    estimate = np.zeros((len(anchors), len(rows["rest"])), np.float32)
    for code, along in zip(np.split(rows["codes"], CODES, 1), rows["alignments"].T):
        inner = np.zeros(estimate.shape, np.int32)
        for word in range(width // 64):
            for j, plane in enumerate(planes):
                inner += np.bitwise_count(plane[:, word, None] & code[:, word]).astype(np.int32) << j
        ones = np.bitwise_count(code).sum(1, dtype=np.int64)
        estimate += (2 * (low * ones + step * inner) - total).astype(np.float32) * (along / np.sqrt(width)).astype(np.float32)
    size = np.linalg.norm(turned, axis=1)
    error = np.outer(size, rows["rest"]) + np.outer(lost, rows["length"]) + 1e-4 * np.outer(size, rows["rest"] + rows["length"]) + 1e-3
    return estimate - error, estimate + error


def _scores(anchors: np.ndarray, vectors: np.ndarray, i: np.ndarray, j: np.ndarray) -> np.ndarray:
    """Whole-number inner products of the pairs (i, j)."""
    parts = [np.einsum("nd,nd->n", anchors[i[at:at + SCORED]], vectors[j[at:at + SCORED]]) for at in range(0, len(i), SCORED)]
    return np.concatenate([np.zeros(0, np.int64), *parts])


def _kth_highest(values: np.ndarray, k: int) -> np.ndarray:
    """The k-th highest value of each row, or minus infinity where there are fewer."""
    n = values.shape[1]
    return np.partition(values, n - k, axis=1)[:, n - k, None] if n >= k else np.full((len(values), 1), -np.inf)


def _best(i: np.ndarray, ids: np.ndarray, scores: np.ndarray, k: int) -> np.ndarray:
    """Places of the first k entries of each i, by score and then id."""
    order = np.lexsort((ids, -scores, i))
    sorted_i = i[order]
    return order[np.arange(len(order)) - np.searchsorted(sorted_i, sorted_i) < k]


def _block(table: pa.Table) -> dict[str, np.ndarray]:
    lists = {"vector": np.int64, "codes": np.uint64, "alignments": np.float64}
    order = np.argsort(table.column("label").to_numpy(), kind="stable")
    return {c: (_matrix(table.column(c)).view(lists[c]) if c in ("vector", "codes") else _matrix(table.column(c), lists[c]) if c in lists
                else table.column(c).to_numpy())[order] for c in ("vec_id", "label", "vector", "codes", "alignments", "rest", "length")}


def _table(found: list[tuple[np.ndarray, ...]]) -> pa.Table:
    columns = [np.concatenate(c) for c in zip(*found)] if found else [np.zeros(0, np.int64)] * 4
    return pa.table([pa.array(c, t) for c, t in zip(columns, (pa.int64(), pa.int32(), pa.int64(), pa.int64()))], names=["anchor_id", "wanted", "vec_id", "score"])


def _positives(k: int):
    """The k best other rows of each anchor's label in one block of rows."""
    def run(anchors: pa.Table, block: pa.Table) -> pa.Table:
        if not len(anchors) or not len(block):
            return _table([])
        rows, found = _block(block), []
        ids, labels, vectors = anchors.column("vec_id").to_numpy(), anchors.column("label").to_numpy(), _matrix(anchors.column("vector"))
        for label in np.unique(labels):
            first, last = (np.searchsorted(rows["label"], label, side) for side in ("left", "right"))
            same = {c: v[first:last] for c, v in rows.items()}
            mine = np.flatnonzero(labels == label)
            for at in range(0, len(mine) if last > first else 0, STRIP):
                strip = mine[at:at + STRIP]
                low, high = _intervals(vectors[strip], same)
                itself = ids[strip][:, None] == same["vec_id"]
                low[itself] = -np.inf
                i, j = np.nonzero((high >= _kth_highest(low, k)) & ~itself)
                scores = _scores(vectors[strip], same["vector"], i, j)
                kept = _best(i, same["vec_id"][j], scores, k)
                found.append((ids[strip][i[kept]], np.zeros(len(kept), np.int32), same["vec_id"][j[kept]], scores[kept]))
        return _table(found)
    return run


def _negatives(k: int):
    """For each anchor and each of its score ranges, the k best rows of other labels in one block."""
    def run(anchors: pa.Table, block: pa.Table) -> pa.Table:
        if not len(anchors) or not len(block):
            return _table([])
        rows, found = _block(block), []
        ids, labels, vectors = anchors.column("vec_id").to_numpy(), anchors.column("label").to_numpy(), _matrix(anchors.column("vector"))
        ranges = anchors.column("ranges").to_pylist()
        for at in range(0, len(ids), STRIP):
            strip = slice(at, at + STRIP)
            low, high = _intervals(vectors[strip], rows)
            other = labels[strip][:, None] != rows["label"]
            asked = ranges[strip]
            wanted = np.zeros(low.shape, bool)
            bounds = []
            for n in range(max(map(len, asked))):
                # anchors with fewer ranges get an empty one
                least, most = (np.array([r[n][side] if n < len(r) else empty for r in asked], np.int64)[:, None] for side, empty in (("least", 1), ("most", 0)))
                certain = np.where(other & (low >= least) & (high <= most), low, -np.inf)
                wanted |= other & (high >= np.maximum(least, _kth_highest(certain, k))) & (low <= most) & (least <= most)
                bounds.append((least[:, 0], most[:, 0]))
            i, j = np.nonzero(wanted)
            scores = _scores(vectors[strip], rows["vector"], i, j)
            for n, (least, most) in enumerate(bounds):
                fits = np.flatnonzero((scores >= least[i]) & (scores <= most[i]))
                kept = fits[_best(i[fits], rows["vec_id"][j[fits]], scores[fits], k)]
                found.append((ids[strip][i[kept]], np.full(len(kept), n, np.int32), rows["vec_id"][j[kept]], scores[kept]))
        return _table(found)
    return run


def _compared(anchors: DataFrame, rows: DataFrame, blocks: int, strips: int, best) -> DataFrame:
    """Run ``best`` on every block of anchors with every block of rows."""
    place = F.xxhash64("vec_id")
    row_blocks = rows.withColumn("block", F.pmod(place, F.lit(blocks))).withColumn("strip", F.explode(F.sequence(F.lit(0), F.lit(strips - 1))))
    anchor_blocks = anchors.withColumn("strip", F.pmod(place, F.lit(strips)).cast("int")).withColumn("block", F.explode(F.sequence(F.lit(0).cast("long"), F.lit(blocks - 1).cast("long"))))
    return anchor_blocks.groupBy("block", "strip").cogroup(row_blocks.groupBy("block", "strip")).applyInArrow(best, SCORES)


def _first(found: DataFrame, k: int) -> DataFrame:
    """The k best of what the blocks found for each anchor and range, with their rank."""
    order = Window.partitionBy("anchor_id", "wanted").orderBy(F.desc("score"), "vec_id")
    return found.withColumn("rank", F.row_number().over(order)).filter(F.col("rank") <= k)


def mine_hard_negatives(vectors: DataFrame, every: int = 50, positives: int = 5, negatives: int = 3, scale: int = 256,
                        least_percent: int = 50, most_percent: int = 95) -> DataFrame:
    """Anchor, positive and hard negative rows: anchor_id, positive_id, rank, negative_id, positive_score, negative_score.

    ``vectors`` has vec_id, embedding (array of numbers) and label. Components x become
    floor(scale * x), and a score is the inner product of two such vectors, exact as long as it
    fits 63 bits. Anchors are the rows whose vec_id is divisible by ``every``; an anchor's positives
    are its ``positives`` best other rows of the same label. For each, the ``negatives`` best rows of
    other labels follow whose score is ``least_percent`` to ``most_percent`` of the positive's. Ties
    go to the smaller vec_id; pairs without a negative have no row.

    Rows with a NULL vec_id, label or vector, or with a component that is NULL, NaN or infinite,
    take no part. Shorter vectors are filled up with zeros. Of rows that repeat a vec_id, the one
    with the smallest label, then vector, counts. Other columns are ignored.
    """
    spark = vectors.sparkSession
    whole = F.transform("embedding", lambda x: F.floor(x.cast("double") * scale))
    usable = F.forall("embedding", lambda x: x.isNotNull() & (F.abs(x.cast("double")) < float("inf")))
    rows = vectors.filter(F.col("vec_id").isNotNull() & F.col("label").isNotNull() & usable).select(
        F.col("vec_id").cast("long").alias("vec_id"), F.struct(F.col("label").cast("int").alias("label"), whole.alias("vector")).alias("row"))
    rows = stored(rows.groupBy("vec_id").agg(F.min("row").alias("row")).select("vec_id", "row.*"), "vectors")
    is_anchor = F.col("vec_id") % every == 0
    size = rows.agg(F.count("*").alias("n"), F.count_if(is_anchor).alias("anchors"), F.max(F.size("vector")).alias("width")).first()
    width = max(size.width or 0, 1)
    same = F.slice(F.concat("vector", F.array_repeat(F.lit(0).cast("long"), width)), 1, width)
    rows = stored(rows.withColumn("vector", same).mapInArrow(_coded, CODED), "coded")

    block = min(max(-(-size.n // spark.sparkContext.defaultParallelism), LEAST_BLOCK), LARGEST_BLOCK)
    blocks, strips = max(-(-size.n // block), 1), max(-(-size.anchors // LARGEST_BLOCK), 1)
    anchors = stored(rows.filter(is_anchor).select("vec_id", "label", "vector"), "anchors")
    best = stored(_first(_compared(anchors, rows, blocks, strips, _positives(positives)), positives)
                  .select("anchor_id", F.col("vec_id").alias("positive_id"), F.col("score").alias("positive_score"), (F.col("rank") - 1).alias("wanted")), "positives")
    least = F.ceil(F.lit(least_percent).cast("decimal(20,0)") * F.col("positive_score") / 100).cast("long")
    most = F.floor(F.lit(most_percent).cast("decimal(20,0)") * F.col("positive_score") / 100).cast("long")
    ranges = best.groupBy(F.col("anchor_id").alias("vec_id")).agg(F.sort_array(F.collect_list(F.struct("wanted", least.alias("least"), most.alias("most")))).alias("ranges"))
    found = _first(_compared(anchors.join(ranges, "vec_id"), rows, blocks, strips, _negatives(negatives)), negatives)
    return found.join(best, ["anchor_id", "wanted"]).select(
        "anchor_id", "positive_id", F.col("rank").cast("int").alias("rank"), F.col("vec_id").alias("negative_id"), "positive_score", F.col("score").alias("negative_score"))
