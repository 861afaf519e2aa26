"""Counter tables of fixed size that tasks fill and Spark adds up."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

PARTS = 64
SCHEMA = "part int, counts binary"


def _rows(parts) -> Iterator[pa.RecordBatch]:
    rows = [(i, counts.astype(np.int64).tobytes()) for i, counts in parts]
    if rows:
        yield pa.RecordBatch.from_arrays([pa.array([r[0] for r in rows], pa.int32()), pa.array([r[1] for r in rows], pa.binary())], names=["part", "counts"])


def _summed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    total: dict[int, np.ndarray] = {}
    for batch in batches:
        for part, counts in zip(batch.column(0).to_pylist(), batch.column(1)):
            total[part] = total.get(part, 0) + np.frombuffer(counts.as_py(), np.int64)
    yield from _rows(total.items())


def counted(rows: DataFrame, size: int, places: Callable[[pa.RecordBatch], Iterator[np.ndarray]]) -> np.ndarray:
    """How often each place from 0 to ``size - 1`` occurs in what ``places`` yields for the batches.

    ``size`` is a multiple of ``PARTS`` and fixes what tasks send and the driver receives.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(size, np.int64)
        for batch in batches:
            for found in places(batch):
                np.add.at(total, found, 1)
        yield from _rows(enumerate(np.split(total, PARTS)))

    out = np.zeros((PARTS, size // PARTS), np.int64)
    for row in rows.mapInArrow(run, SCHEMA).repartition("part").mapInArrow(_summed, SCHEMA).toLocalIterator():
        out[row.part] = np.frombuffer(row.counts, np.int64)
    return out.reshape(-1)
