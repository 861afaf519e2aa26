"""Which tokens of two tokenizers stand for the same text, and how firmly each pair is linked.

Both tokenizers cut the same bytes. Wherever they cut at the same place a group ends, and tokens
whose byte ranges overlap are linked. How many documents of the corpus hold a pair of linked ids
tells a habitual match from a chance one.

The pairs of a corpus don't fit in memory, so they are counted outside it. Tasks write runs: the
sorted pairs of a few megabytes of text with their number of documents, compressed, and split by
the first token's id into parts. For each part, one task merges all runs with a heap. Pairs come
out ordered by first id, so a pair's count and the highest count of its first id are known when
that id is done, and go back to each run at once. What is needed for each document stays
with its run, so a frequent token makes no part large.
"""

from __future__ import annotations

import hashlib
import heapq
import json
import re
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import sentencepiece
import tiktoken
import zstandard
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidewater.llm.store import spread, stored

#: Bytes of text, and documents, in one run; texts tokenized at once. One text at least.
RUN_BYTES, RUN_DOCS, SLICE_BYTES = 8 << 20, 1 << 16, 1 << 20
#: Text of the corpus for each part, and the number of parts at least and at most.
PART_BYTES, LEAST_PARTS, MOST_PARTS = 32 << 20, 32, 4096
#: How byte-level BPE cuts text before merging: contractions, words, numbers, signs and white space.
WORDS = r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"
DOCUMENT = "doc_id long, n_a long, n_b long, n_groups long, n_links long, groups_sha256 string"
RUNS = f"run long, part int, data binary, docs array<struct<{DOCUMENT.replace(' ', ':').replace(',:', ',')}>>"
DOC_TYPE = pa.struct([("doc_id", pa.int64()), *((c, pa.int64()) for c in ("n_a", "n_b", "n_groups", "n_links")), ("groups_sha256", pa.string())])


@lru_cache(maxsize=2)
def byte_level_bpe(path: str) -> tuple[tiktoken.Encoding, list[bytes]]:
    """Encoding and token bytes of a byte-level BPE tokenizer file whose ids follow its merges."""
    with open(path, encoding="utf-8") as file:
        spec = json.load(file)
    vocabulary, merges = spec["model"]["vocab"], spec["model"]["merges"]
    ids = [vocabulary[m.replace(" ", "") if isinstance(m, str) else "".join(m)] for m in merges]
    if spec["normalizer"] or spec["pre_tokenizer"]["type"] != "ByteLevel" or spec["pre_tokenizer"]["add_prefix_space"] or any(a >= b for a, b in zip(ids, ids[1:])):
        raise ValueError(f"{path} is not a plain byte-level BPE tokenizer with ids in the order of its merges")
    # printable characters stand for their own byte, the others for those left over, from 256 on
    shown = [b for b in range(256) if 33 <= b <= 126 or 161 <= b <= 172 or b >= 174]
    byte_of = {chr(b): b for b in shown} | {chr(256 + i): b for i, b in enumerate(sorted(set(range(256)) - set(shown)))}
    special = {t["content"] for t in spec["added_tokens"]}
    ranks = {bytes(byte_of[c] for c in token): i for token, i in vocabulary.items() if token not in special}
    tokens = [b""] * (max(vocabulary.values()) + 1)
    for token, i in ranks.items():
        tokens[i] = token
    return tiktoken.Encoding("corpus", pat_str=WORDS, mergeable_ranks=ranks, special_tokens={}), tokens


@lru_cache(maxsize=2)
def sentence_pieces(path: str) -> tuple[sentencepiece.SentencePieceProcessor, list[bytes]]:
    """Processor and token bytes of a SentencePiece model."""
    model = sentencepiece.SentencePieceProcessor(model_file=path)
    pieces = [model.id_to_piece(i) for i in range(model.get_piece_size())]
    return model, [bytes([int(p[3:5], 16)]) if re.fullmatch("<0x[0-9A-F]{2}>", p) else p.replace("▁", " ").encode() for p in pieces]


@lru_cache(maxsize=2)
def _tables(path_a: str, path_b: str) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Token lengths of both, and ids as text: those of a followed by , or |, then of b by , or ;."""
    a, b = byte_level_bpe(path_a)[1], sentence_pieces(path_b)[1]
    shown = np.array([b"%d%s" % (i, mark) for tokens, last in ((a, b"|"), (b, b";")) for mark in (b",", last) for i in range(len(tokens))], object)
    return np.array([len(t) for t in a]), np.array([len(t) for t in b]), shown


def _tokens(texts: list[bytes], path_a: str, path_b: str) -> list[tuple[np.ndarray, np.ndarray] | None]:
    """Ids of both tokenizers for each text, or None where either changes the text or it is empty."""
    (encoding, bytes_a), (model, bytes_b) = byte_level_bpe(path_a), sentence_pieces(path_b)
    plain = [text.decode(errors="replace") for text in texts]
    out = []
    for text, string, ids_b in zip(texts, plain, model.encode(plain, num_threads=1)):
        ids_a = encoding.encode_ordinary(" " + string) if text else []
        same = text and b"".join([bytes_b[i] for i in ids_b]) == b" " + text == b"".join([bytes_a[i] for i in ids_a])
        out.append((np.array(ids_a), np.array(ids_b)) if same else None)
    return out


def align(texts: list[bytes], path_a: str, path_b: str) -> tuple[list[tuple], np.ndarray]:
    """n_a, n_b, n_groups, n_links and groups_sha256 of each text, and all links as (text << 48 | a << 24 | b).

    Groups are written as ``a1,a2|b1;a3|b2,b3``, ids in decimal, before they are hashed.
    """
    found = _tokens(texts, path_a, path_b)
    docs = [(0, 0, 0, 0, "")] * len(texts)
    held = [i for i, f in enumerate(found) if f]
    if not held:
        return docs, np.zeros(0, np.uint64)
    length_a, length_b, shown = _tables(path_a, path_b)
    a, b = (np.concatenate([found[i][side] for i in held]) for side in (0, 1))
    marks = []
    for ids, length in ((a, length_a), (b, length_b)):
        marks.append(np.zeros(length_a[a].sum() + 1, bool))
        marks[-1][np.cumsum(length[ids])] = True
    cuts = np.flatnonzero(marks[0] | marks[1])
    # between two cuts lies the overlap of just one token of each, which is a link
    end_a, end_b = marks[0][cuts], marks[1][cuts]
    link_a, link_b = np.cumsum(end_a) - end_a, np.cumsum(end_b) - end_b
    both = end_a & end_b
    group = np.cumsum(both) - both
    through_a, through_b = link_a[both] + 1, link_b[both] + 1
    pieces = np.empty(len(a) + len(b), object)
    pieces[np.arange(len(a)) + np.append(0, through_b)[group[end_a]]] = shown[a + len(length_a) * both[end_a]]
    pieces[np.arange(len(b)) + through_a[group[end_b]]] = shown[2 * len(length_a) + b + len(length_b) * both[end_b]]
    n_a, n_b = (np.array([len(found[i][side]) for i in held]) for side in (0, 1))
    last = np.searchsorted(through_a, np.cumsum(n_a))  # the last group of each text
    n_groups = np.diff(last, prepend=-1)
    n_links = n_a + n_b - n_groups
    at = 0
    for i, *counts in zip(held, n_a.tolist(), n_b.tolist(), n_groups.tolist(), n_links.tolist()):
        to = at + counts[0] + counts[1]
        docs[i] = (*counts, hashlib.sha256(b"".join(pieces[at:to].tolist())[:-1]).hexdigest())
        at = to
    text = np.repeat(np.array(held, np.uint64), n_links)
    return docs, text << np.uint64(48) | a[link_a].astype(np.uint64) << np.uint64(24) | b[link_b].astype(np.uint64)


def _packed(*arrays: np.ndarray) -> bytes:
    return zstandard.compress(b"".join(len(x).to_bytes(8, "little") + x.tobytes() for x in arrays), 1)


def _unpacked(data: bytes, *types) -> list[np.ndarray]:
    raw, at, out = zstandard.decompress(data), 0, []
    for kind in types:
        n = int.from_bytes(raw[at:at + 8], "little")
        out.append(np.frombuffer(raw, kind, n, at + 8))
        at += 8 + n * out[-1].itemsize
    return out


def _by_part(pairs: np.ndarray, parts: int) -> tuple[np.ndarray, np.ndarray]:
    """Order of sorted pairs by part, and where each part starts and the last one ends."""
    part = (pairs >> np.uint64(24)) % np.uint64(parts)
    order = np.argsort(part, kind="stable")
    return order, np.searchsorted(part[order], np.arange(parts + 1))


def _run(number: int, docs: list[tuple], links: list[np.ndarray], parts: int) -> pa.RecordBatch:
    """One row with the documents of a run, and one for each part that holds pairs of it."""
    keys = np.concatenate([np.zeros(0, np.uint64), *links])
    keys.sort()
    first = np.flatnonzero(np.diff(keys, prepend=~keys[:1]))  # of each pair and document
    times, keys = np.diff(np.append(first, len(keys))), keys[first]
    pairs = keys >> np.uint64(16)
    start = np.flatnonzero(np.diff(pairs, prepend=~pairs[:1]))
    held, pairs = np.diff(np.append(start, len(pairs))).astype(np.uint32), pairs[start]
    order, bounds = _by_part(pairs, parts)
    rows = [(number, -1, _packed(pairs, held, keys.astype(np.uint16), times.astype(np.uint32)),
             [dict(zip(("doc_id", "n_a", "n_b", "n_groups", "n_links", "groups_sha256"), d)) for d in docs])]
    for part, (a, b) in enumerate(zip(bounds, bounds[1:])):
        if b > a:
            rows.append((number, part, _packed(pairs[order[a:b]], held[order[a:b]]), None))
    types = (pa.int64(), pa.int32(), pa.binary(), pa.list_(DOC_TYPE))
    return pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows), types)], names=["run", "part", "data", "docs"])


def _runs(path_a: str, path_b: str, parts: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        number = TaskContext.get().partitionId() << 32
        docs, links, held, texts, ids, waiting = [], [], 0, [], [], 0

        def add() -> None:
            nonlocal texts, ids, held, waiting
            found, keys = align(texts, path_a, path_b)
            # from text, a, b to a, b, document
            links.append(keys << np.uint64(16) | (keys >> np.uint64(48)) + np.uint64(len(docs)))
            docs.extend((i, *d) for i, d in zip(ids, found))
            texts, ids, held, waiting = [], [], held + waiting, 0

        for batch in batches:
            for doc_id, text in zip(batch.column("doc_id").to_pylist(), batch.column("text").cast(pa.large_binary())):
                text = text.as_py() or b""
                texts.append(text)
                ids.append(doc_id)
                waiting += len(text)
                full = len(docs) + len(ids) == RUN_DOCS or held + waiting >= RUN_BYTES
                if full or waiting >= SLICE_BYTES:
                    add()
                if full:
                    yield _run(number, docs, links, parts)
                    number, docs, links, held = number + 1, [], [], 0
        if texts:
            add()
        if docs:
            yield _run(number, docs, links, parts)
    return run


def _merged(part: pa.Table) -> pa.Table:
    """For each run, twice the corpus-wide count of each of its pairs, plus 1 where no pair of the first id has more."""
    runs, heap = [], []
    for data in part.column("data"):
        pairs, held = _unpacked(data.as_py(), np.uint64, np.uint32)
        ids = pairs >> np.uint64(24)
        starts = np.flatnonzero(np.diff(ids, prepend=~ids[:1]))
        runs.append((pairs, held, ids[starts].tolist(), [*starts.tolist(), len(ids)], np.empty(len(pairs), np.int64)))
        heap.append((runs[-1][2][0], len(runs) - 1, 0))
    heapq.heapify(heap)
    while heap:
        first, spans = heap[0][0], []
        while heap and heap[0][0] == first:
            _, run, at = heap[0]
            _, _, ids, starts, _ = runs[run]
            spans.append((run, starts[at], starts[at + 1]))
            if at + 1 < len(ids):
                heapq.heapreplace(heap, (ids[at + 1], run, at + 1))
            else:
                heapq.heappop(heap)
        pairs, place = np.unique(np.concatenate([runs[r][0][a:b] for r, a, b in spans]), return_inverse=True)
        counts = np.zeros(len(pairs), np.int64)
        np.add.at(counts, place, np.concatenate([runs[r][1][a:b] for r, a, b in spans]))
        known, done = (2 * counts + (counts == counts.max()))[place], 0
        for r, a, b in spans:
            runs[r][4][a:b] = known[done:done + b - a]
            done += b - a
    return pa.table([part.column("run"), part.column("part"), pa.array([_packed(r[4]) for r in runs], pa.binary()), pa.nulls(len(part), pa.list_(DOC_TYPE))], names=["run", "part", "data", "docs"])


def _finished(parts: int):
    """One row for each document of a run, with what the merged counts add up to over its links."""
    def run(table: pa.Table) -> pa.Table:
        rows = dict(zip(table.column("part").to_pylist(), range(len(table))))
        own = rows.pop(-1)
        pairs, held, docs, times = _unpacked(table.column("data")[own].as_py(), np.uint64, np.uint32, np.uint16, np.uint32)
        known = np.empty(len(pairs), np.int64)
        known[_by_part(pairs, parts)[0]] = np.concatenate([np.zeros(0, np.int64), *(_unpacked(table.column("data")[rows[p]].as_py(), np.int64)[0] for p in sorted(rows))])
        known = np.repeat(known, held)
        described = table.column("docs")[own].values
        best, total = np.zeros((2, len(described)), np.int64)
        np.add.at(best, docs, (known & 1) * times)
        np.add.at(total, docs, (known >> 1) * times)
        return pa.table([*described.flatten(), pa.array(best), pa.array(total)], names=[f.name for f in DOC_TYPE] + ["n_best", "count_sum"])
    return run


def align_tokenizers(docs: DataFrame, path_a: str, path_b: str) -> DataFrame:
    """One row for each row of ``docs``: how its tokens in two tokenizers match.

    ``path_a`` is a byte-level BPE file (JSON) that gets the text after a space, ``path_b`` a
    SentencePiece model that adds the space itself; each executor reads both. Returns doc_id, n_a and
    n_b (tokens), n_groups (stretches between common cuts), n_links (overlapping tokens), n_best
    (links whose pair of ids is the most frequent one of its first id in the corpus, ties
    included), count_sum (over all links, the number of documents that hold the pair) and
    groups_sha256 (of ``a1,a2|b1;a3|b2,b3``).

    Texts that are NULL or empty, or that either tokenizer changes, have no tokens: all counts are 0
    and groups_sha256 is empty. Special tokens in a text are plain text. Rows with a NULL or
    repeated doc_id are documents of their own. Other columns are ignored.
    """
    texts = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text")
    size = texts.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    parts = min(max(size // PART_BYTES, LEAST_PARTS), MOST_PARTS)
    runs = stored(spread(texts).mapInArrow(_runs(path_a, path_b, parts), RUNS), "runs")
    counted = runs.filter("part >= 0").groupBy("part").applyInArrow(_merged, RUNS)
    return runs.filter("part < 0").union(counted).groupBy("run").applyInArrow(_finished(parts), f"{DOCUMENT}, n_best long, count_sum long").select(
        "doc_id", "n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum", "groups_sha256")
