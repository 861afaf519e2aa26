"""Hard negatives, SimHash groups and tokenizer alignment against brute force, on rows made up for the tests."""

import hashlib
import os
import random
import re
from collections import Counter, defaultdict

import numpy as np
import pytest
import xxhash

from tidewater.llm import simhash, token_alignment
from tidewater.llm.hard_negatives import mine_hard_negatives
from tidewater.llm.simhash import close_fingerprints, simhash_groups
from tidewater.llm.token_alignment import align_tokenizers, byte_level_bpe, sentence_pieces

VECTORS = "vec_id long, embedding array<float>, label int, score string"


def expected_negatives(rows, every=5, positives=5, negatives=3):
    """All scores of every anchor, in order."""
    scored = {i: ([int(np.floor(256 * float(np.float32(x)))) for x in v], label) for i, v, label, _ in rows}
    out = []
    for a, (anchor, label) in scored.items():
        if a % every:
            continue
        others = sorted((-sum(x * y for x, y in zip(anchor, v)), i, other) for i, (v, other) in scored.items() if i != a)
        for p, positive, _ in [o for o in others if o[2] == label][:positives]:
            fits = [(n, i) for n, i, other in others if other != label and 50 * -p <= 100 * -n <= 95 * -p][:negatives]
            out += [(a, positive, rank, i, -p, -n) for rank, (n, i) in enumerate(fits, 1)]
    return sorted(out)


@pytest.mark.parametrize("width", [3, 64, 100])
def test_hard_negatives_match_all_scores(spark, width):
    rng = np.random.default_rng(width)
    centres = rng.normal(size=(6, width))
    rows = [(i, (centres[rng.integers(6)] + 0.4 * rng.normal(size=width)).tolist(), int(rng.integers(4)), "x") for i in range(300)]
    rows += [(300 + i, rows[5][1], i % 3, None) for i in range(40)]  # one vector many times, so scores tie
    odd = [(400, None, 1, "x"), (405, [1.0] * width, None, "x"), (410, [float("nan")] * width, 1, "x"), (415, [float("inf")] * width, 1, "x"),
           (420, [None] * width, 1, "x"), (None, [1.0] * width, 1, "x"), (5, [9.0] * width, 9, "x")]  # the last repeats an id with a higher label
    found = mine_hard_negatives(spark.createDataFrame(rows + odd, VECTORS), every=5)
    expected = expected_negatives(rows)
    assert sorted(map(tuple, found.collect())) == expected and len(expected) > 50


def test_hard_negatives_of_few_rows(spark):
    empty = spark.createDataFrame([], VECTORS)
    assert mine_hard_negatives(empty).count() == 0
    rows = [(0, [1.0, 1.0], 1, ""), (1, [1.0, 1.0], 1, ""), (2, [1.0], 2, ""), (3, [], 2, "")]  # shorter ones end in zeros
    assert [tuple(r) for r in mine_hard_negatives(spark.createDataFrame(rows, VECTORS)).collect()] == [(0, 1, 1, 2, 131072, 65536)]


def plain_fingerprint(text, size):
    words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    if not words:
        return 0
    hashes = [xxhash.xxh64_intdigest(" ".join(words[i:i + size]).encode(), 42) for i in range(max(len(words) - size + 1, 1))]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


@pytest.mark.parametrize("size,radius", [(3, 2), (5, 3)])
def test_simhash_groups_match_all_pairs(spark, size, radius):
    rng, texts = random.Random(size), []
    for _ in range(12):
        words = ["".join(rng.choices("abcdeéß日", k=5)) for _ in range(300)]
        for _ in range(12):
            texts.append(" \t".join(words))
            words[rng.randrange(300)] = "Edit"
    texts += [None, "", " \n", "One", "ONE", "two words", texts[0], "x " * 70000]
    prints = [plain_fingerprint(t, size) for t in texts]
    group = list(range(len(texts)))
    while True:
        new = [min(group[b] for b, y in enumerate(prints) if (x ^ y).bit_count() <= radius) for x in prints]
        if new == group:
            break
        group = new
    docs = spark.createDataFrame([(i, t, "b", 1) for i, t in enumerate(texts)] + [(None, "none", "b", 1), (3, texts[3], "b", 1)], "doc_id long, text string, bits string, component int")
    found = sorted(map(tuple, simhash_groups(docs, size, radius).collect()))
    assert found == sorted([(i, f"{p:016x}", g) for i, (p, g) in enumerate(zip(prints, group))] + [(3, f"{prints[3]:016x}", group[3])])
    assert len(set(group)) < len(texts) - 60
    assert simhash_groups(docs.limit(0)).count() == 0


def test_dense_fingerprints_return_few_links(spark, monkeypatch):
    monkeypatch.setattr(simhash, "TILE", 64)
    close = sorted({1 << a | 1 << b for a in range(40) for b in range(40)})  # all within four bits
    links = close_fingerprints(spark.createDataFrame([(b,) for b in close], "bits long"), radius=4)
    reached, grown = {close[0]}, 0
    pairs = [tuple(r) for r in links.collect()]
    while len(reached) > grown:
        grown = len(reached)
        reached |= {x for p in pairs if reached & set(p) for x in p}
    assert reached == set(close) and len(pairs) < len(close) ** 2 / 20


def tokenizer_files():
    folder = os.environ.get("TOKENIZER_DIR")
    if not folder:
        pytest.skip("TOKENIZER_DIR is not set")
    return f"{folder}/byte_bpe_50k.json", f"{folder}/piece_bpe_32k.model"


def expected_alignment(texts, path_a, path_b):
    """Links from comparing the byte ranges of tokens one by one."""
    (encoding, bytes_a), (model, bytes_b) = byte_level_bpe(path_a), sentence_pieces(path_b)
    documents, counts = [], Counter()
    for text in texts:
        ids = [encoding.encode_ordinary(" " + text), model.encode(text)] if text else [[], []]
        if any(b"".join(table[i] for i in side) != (" " + (text or "")).encode() for table, side in zip((bytes_a, bytes_b), ids)):
            ids = [[], []]
        spans = []
        for table, side in zip((bytes_a, bytes_b), ids):
            at = 0
            spans.append([(at, at := at + len(table[i]), i) for i in side])
        links = [(a, b) for s, e, a in spans[0] for t, f, b in spans[1] if s < f and t < e]
        common = sorted({e for _, e, _ in spans[0]} & {e for _, e, _ in spans[1]})
        groups = [defaultdict(list), defaultdict(list)]
        for side, held in zip(spans, groups):
            for _, e, i in side:
                held[min(c for c in common if c >= e)].append(str(i))
        written = ";".join(",".join(groups[0][c]) + "|" + ",".join(groups[1][c]) for c in common)
        counts.update(set(links))
        documents.append((ids, links, len(common), written))
    highest = defaultdict(int)
    for (a, _), n in counts.items():
        highest[a] = max(highest[a], n)
    return [(i, len(ids[0]), len(ids[1]), groups, len(links), sum(counts[p] == highest[p[0]] for p in links), sum(counts[p] for p in links),
             hashlib.sha256(written.encode()).hexdigest() if links else "") for i, (ids, links, groups, written) in enumerate(documents)]


def test_tokenizers_are_aligned_as_by_comparing_all_ranges(spark):
    files = tokenizer_files()
    rng = random.Random(5)
    pieces = ["the ", "there", " is", "1234 ", "naïve ", "日本語", "\n\n", "  ", "<|endoftext|>", "</s>", "unbelievable ", "don't ", "😀", "\t", "▁", "Zürich "]
    texts = ["".join(rng.choices(pieces, k=rng.randint(1, 40))) for _ in range(150)] + [None, "", " ", "\0", "x" * 3000, "the there"]
    docs = spark.createDataFrame([(i, t, 7, "b") for i, t in enumerate(texts)], "doc_id long, text string, run int, data string").repartition(5)
    expected = expected_alignment(texts, *files)
    assert sum(r[1] > 0 for r in expected) > 50
    assert sorted(map(tuple, align_tokenizers(docs, *files).collect())) == expected


def test_alignment_of_missing_ids_and_texts(spark):
    files = tokenizer_files()
    docs = spark.createDataFrame([(None, "one text"), (1, "one text"), (1, None)], "doc_id long, text string")
    found = {(r.doc_id, r.n_a, r.count_sum) for r in align_tokenizers(docs, *files).collect()}
    assert found == {(None, 2, 4), (1, 2, 4), (1, 0, 0)}
    nothing = align_tokenizers(docs.filter("text is null"), *files).collect()
    assert [tuple(r) for r in nothing] == [(1, 0, 0, 0, 0, 0, 0, "")]
    assert align_tokenizers(docs.limit(0), *files).count() == 0


def test_runs_split_anywhere_give_the_same_links():
    files = tokenizer_files()
    texts = [b"one text", b"", b"another text, a longer one", b"text"]
    whole, links = token_alignment.align(texts, *files)
    parts = [token_alignment.align([t], *files) for t in texts]
    assert whole == [docs[0] for docs, _ in parts]
    assert (links & np.uint64(2**48 - 1)).tolist() == np.concatenate([p for _, p in parts]).tolist()
