"""Cutting byte spans out of documents."""

from __future__ import annotations

import hashlib
from collections.abc import Iterable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

CUT_SCHEMA = ("doc_id long, n_bytes long, n_removed long, n_spans long, kept_sha256 string, "
              "removed array<struct<start:long,end:long>>, kept binary")


def merged(spans: list[tuple[int, int]]) -> list[tuple[int, int]]:
    """Maximal runs covered by half-open spans; touching spans join."""
    out: list[tuple[int, int]] = []
    for start, end in sorted(spans):
        if out and start <= out[-1][1]:
            out[-1] = (out[-1][0], max(end, out[-1][1]))
        else:
            out.append((start, end))
    return out


def cut_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Cut the spans in the third and fourth column (starts, ends) out of the text beside them."""
    names = ["doc_id", "n_bytes", "n_removed", "n_spans", "kept_sha256", "removed", "kept"]
    runs_type = pa.list_(pa.struct([("start", pa.int64()), ("end", pa.int64())]))
    types = [pa.int64(), pa.int64(), pa.int64(), pa.int64(), pa.string(), runs_type, pa.binary()]
    for batch in batches:
        for at in range(0, len(batch), 256):
            rows = []
            part = batch.slice(at, 256)
            for doc_id, text, starts, ends in zip(*(part.column(i) for i in range(4))):
                data = text.as_py() or b""
                runs = merged([(start, min(end, len(data))) for start, end in zip(starts.as_py() or (), ends.as_py() or ())])
                pieces, last = [], 0
                for start, end in runs:
                    pieces.append(data[last:start])
                    last = end
                kept = b"".join([*pieces, data[last:]]) if runs else data
                rows.append((doc_id.as_py(), len(data), len(data) - len(kept), len(runs), hashlib.sha256(kept).hexdigest(),
                             [{"start": s, "end": e} for s, e in runs], kept))
            yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows), types)], names=names)


def cut_spans(docs: DataFrame, spans: DataFrame) -> DataFrame:
    """Remove ``spans`` (doc_id, start, end: half-open, in UTF-8 bytes) from ``docs`` (doc_id, text).

    Returns one row for each row of ``docs``: doc_id, n_bytes, n_removed, n_spans (maximal
    removed runs), kept_sha256, removed (those runs, at original offsets) and kept (the
    remaining bytes; a run may end inside a character).
    """
    by_doc = spans.groupBy("doc_id").agg(F.collect_list(F.struct("start", "end")).alias("spans"))
    rows = docs.select("doc_id", F.col("text").cast("binary").alias("text")).join(by_doc, "doc_id", "left")
    return rows.select("doc_id", "text", "spans.start", "spans.end").mapInArrow(cut_batches, CUT_SCHEMA)
