"""Removal of sentences and lines that an earlier document, or the same one, already holds."""

from __future__ import annotations

import hashlib
import re
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidewater.llm.spans import CUT_SCHEMA, cut_batches

#: A unit ends with the white space at a line break, or after a full stop, question or exclamation mark.
UNIT = re.compile(rb"\s*[^\n]*?(?:\n\s*|[.!?]\s+|\Z)")


def units_of(text: bytes) -> list[tuple[int, int, list[bytes]]]:
    """(start, end, lower-case words) of each unit. The units cover the text without gaps."""
    return [(found.start(), found.end(), found.group().lower().split()) for found in UNIT.finditer(text) if found.group()]


def _digests(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    def packed(ids: list[int], numbers: list[int], digests: list[bytes]) -> pa.RecordBatch:
        return pa.RecordBatch.from_arrays([pa.array(ids, pa.int64()), pa.array(numbers, pa.int32()), pa.array(digests, pa.binary())],
                                          names=["doc_id", "number", "digest"])

    for batch in batches:
        ids, numbers, digests = [], [], []
        for doc_id, text in zip(batch.column(0), batch.column(1)):
            found = [hashlib.blake2b(b" ".join(words), digest_size=16).digest() for _, _, words in units_of(text.as_py())]
            ids += [doc_id.as_py()] * len(found)
            numbers += range(len(found))
            digests += found
            if len(ids) > 20_000:
                yield packed(ids, numbers, digests)
                ids, numbers, digests = [], [], []
        if ids:
            yield packed(ids, numbers, digests)


def first_units(docs: DataFrame) -> DataFrame:
    """(doc_id, numbers): the units of each document that occur neither in a smaller doc_id nor further up.

    Digests ignore ASCII letter case and the amount of white space.
    """
    texts = docs.filter("doc_id is not null and text is not null").select("doc_id", F.col("text").cast("binary"))
    units = texts.mapInArrow(_digests, "doc_id long, number int, digest binary")
    first = units.groupBy("digest").agg(F.min(F.struct("doc_id", "number")).alias("first"))
    return first.groupBy("first.doc_id").agg(F.collect_list("first.number").alias("numbers"))


def repeated_spans(text: bytes, first: set[int], min_words: int) -> list[tuple[int, int]]:
    """Spans of the units not in ``first``, but for short ones that stand alone among new text.

    Units are taken in runs without a new unit in between. A run goes if it has a unit of at
    least ``min_words`` words, or starts or ends the text.
    """
    spans, units, at = [], units_of(text), 0
    while at < len(units):
        end = at
        while end < len(units) and end not in first:
            end += 1
        if end > at and (at == 0 or end == len(units) or any(len(words) >= min_words for _, _, words in units[at:end])):
            spans.append((units[at][0], units[end - 1][1]))
        at = end + 1
    return spans


def _cut_repeated(min_words: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(0, len(batch), 256):
                part = batch.slice(at, 256)
                starts, ends = [], []
                for doc_id, text, first in zip(*part.columns):
                    known = doc_id.is_valid and text.is_valid
                    spans = repeated_spans(text.as_py(), set(first.as_py() or ()), min_words) if known else []
                    starts.append([start for start, _ in spans])
                    ends.append([end for _, end in spans])
                offsets = pa.list_(pa.int64())
                yield from cut_batches([pa.RecordBatch.from_arrays([part.column(0), part.column(1), pa.array(starts, offsets), pa.array(ends, offsets)],
                                                                   names=["doc_id", "text", "start", "end"])])
    return run


def dedup_units(docs: DataFrame, min_words: int = 6) -> DataFrame:
    """Keep the earliest occurrence of each repeated sentence or line and cut out the others.

    Units shorter than ``min_words`` are too common to tell a copy by themselves. A repeated one
    goes only together with a longer repeated unit beside it, or at the start or end of the text.

    Returns the columns of ``cut_spans`` and the remaining text. Order is by doc_id, then
    position. NULL and empty texts stay empty; rows without doc_id neither lose text nor cause
    a loss elsewhere; rows that repeat a doc_id with the same text count as one document.
    Other columns are ignored.
    """
    rows = docs.select("doc_id", F.col("text").cast("binary").alias("text")).join(first_units(docs), "doc_id", "left")
    return (rows.select("doc_id", "text", "numbers").mapInArrow(_cut_repeated(min_words), CUT_SCHEMA)
            .withColumn("text", F.col("kept").cast("string")).drop("kept"))
