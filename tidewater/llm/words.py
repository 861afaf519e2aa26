"""Words, 64-bit word hashes and shingle sets of Arrow text batches, computed with NumPy.

Words are runs of bytes other than the space and the control characters 9 to 13. Every
function works on a bounded slice of the incoming batch, so memory follows the longest text,
not the batch.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

SLICE_BYTES = 2 << 20
_ODD = np.uint64(0x9E3779B97F4A7C15)
_BYTE_VALUES = np.random.Generator(np.random.PCG64(20)).integers(1, 2**63, 256, dtype=np.uint64)
_SPACE = np.zeros(256, bool)
_SPACE[[9, 10, 11, 12, 13, 32]] = True
_LETTER = np.array([b >= 128 or chr(b).isalnum() for b in range(256)])
_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[65:91] += 32


def mix(h: np.ndarray) -> np.ndarray:
    """Spread every input bit over all 64 bits."""
    h = h ^ (h >> np.uint64(32))
    h = h * np.uint64(0xD6E8FEB86659FD93)
    h = h ^ (h >> np.uint64(32))
    h = h * np.uint64(0xD6E8FEB86659FD93)
    return h ^ (h >> np.uint64(32))


def powers(n: int) -> np.ndarray:
    """The first ``n`` powers of the hash multiplier, modulo 2**64."""
    out = np.full(max(n, 1), _ODD, np.uint64)
    out[0] = 1
    return np.multiply.accumulate(out)


def text_slices(batch: pa.RecordBatch, column: str, limit: int = SLICE_BYTES) -> Iterator[tuple[pa.RecordBatch, np.ndarray, np.ndarray]]:
    """Cut a batch into slices of about ``limit`` bytes of text (one text at least).

    Yields the slice, its texts as one byte array, and the offset of each text in it. NULL
    texts are empty.
    """
    texts = batch.column(column).cast(pa.large_binary()).fill_null(b"")
    buffers = texts.buffers()
    offsets = np.frombuffer(buffers[1], np.int64)[texts.offset:texts.offset + len(texts) + 1]
    data = np.frombuffer(buffers[2], np.uint8) if buffers[2] is not None and buffers[2].size else np.zeros(0, np.uint8)
    at = 0
    while at < len(texts):
        to = max(at + 1, int(np.searchsorted(offsets, offsets[at] + limit, "right")) - 1)
        yield batch.slice(at, to - at), data[offsets[at]:offsets[to]], offsets[at:to + 1] - offsets[at]
        at = to


def word_hashes(data: np.ndarray, offsets: np.ndarray, lower: bool = True, heads: tuple[int, ...] = ()) -> tuple[np.ndarray, ...]:
    """Hash of every word, in text order, and the position of each text's first word in that list.

    With ``lower``, case A-Z is ignored. For each number in ``heads``, an array follows with the
    hashes of the words' first so many bytes; for 0, of whole words without ASCII punctuation.
    """
    none = np.zeros(0, np.uint64)
    if not len(data):
        return none, np.zeros(len(offsets), np.int64), *(none for _ in heads)
    solid = ~_SPACE[data]
    first = solid.copy()
    first[1:] &= ~solid[:-1]
    begin = offsets[:-1][offsets[:-1] < len(data)]
    first[begin] = solid[begin]
    starts = np.flatnonzero(first)
    bounds = np.searchsorted(starts, offsets)
    if not len(starts):
        return none, bounds, *(none for _ in heads)
    lengths = np.diff(np.append(starts, len(data)))
    place = np.arange(starts[0], len(data)) - np.repeat(starts, lengths)
    values = _BYTE_VALUES[_LOWER[data] if lower else data] * solid
    values = values[starts[0]:] * powers(int(lengths.max()))[place]
    hashed = lambda v: mix(np.add.reduceat(v, starts - starts[0]))
    return hashed(values), bounds, *(hashed(values * (place < n if n else _LETTER[data[starts[0]:]])) + np.uint64(n) for n in heads)


def shingle_sets(hashes: np.ndarray, bounds: np.ndarray, size: int) -> Iterator[np.ndarray]:
    """Sorted distinct hashes of each text's ``size``-word shingles.

    A text with fewer words has its whole word sequence as one shingle; one without words has
    an empty set.
    """
    n = len(hashes) - size + 1
    whole = np.zeros(max(n, 0), np.uint64)
    for i in range(size if n > 0 else 0):
        whole = whole * _ODD + hashes[i:i + n]
    whole = mix(whole)
    for start, end in zip(bounds[:-1], bounds[1:]):
        if end - start >= size:
            yield np.unique(whole[start:end - size + 1])
        elif end > start:
            short = np.array([end - start], np.uint64)
            for i in range(start, end):
                short = short * _ODD + hashes[i:i + 1]
            yield mix(short)
        else:
            yield np.zeros(0, np.uint64)
