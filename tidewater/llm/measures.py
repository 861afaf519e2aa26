"""Counts that describe the form of a text, for a batch of texts at once."""

from __future__ import annotations

import numpy as np

from tidewater.llm.words import _ODD, _SPACE, mix, word_hashes

_SYMBOL = np.zeros(256, bool)
_SYMBOL[list(b"#*$%&|<>")] = True
_CAPITAL = np.zeros(256, bool)
_CAPITAL[65:91] = True
_MARK = np.zeros(256, bool)
_MARK[list(b"!?")] = True

NAMES = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "n_capitals", "n_marks", "n_lines"]


def _per_text(flags: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    return np.diff(np.concatenate([[0], np.cumsum(flags, dtype=np.int64)])[offsets])


def _repeated_words(hashes: np.ndarray) -> int:
    """Words that lie in a three-word window which occurs twice or more."""
    if len(hashes) < 4:
        return 0
    windows = mix((hashes[:-2] * _ODD + hashes[1:-1]) * _ODD + hashes[2:])
    order = np.argsort(windows)
    same = windows[order[1:]] == windows[order[:-1]]
    if not same.any():
        return 0
    twice = np.zeros(len(hashes) + 2, bool)
    for places in (order[1:][same], order[:-1][same]):
        for shift in range(3):
            twice[places + shift] = True
    return int(twice.sum())


def _repeated_lines(text: bytes) -> tuple[int, int]:
    """Lines with a word that equal an earlier line, and lines with a word."""
    lines = [line for line in text.split(b"\n") if line.split(None, 1)]
    return len(lines) - len(set(lines)), len(lines)


def text_measures(data: np.ndarray, offsets: np.ndarray) -> dict[str, np.ndarray]:
    """The counts named in ``NAMES`` for each text of a slice; all 0 for an empty text.

    word_chars counts code points inside words, n_symbols the characters ``#*$%&|<>``,
    n_dup_lines lines that equal an earlier one, n_repeat_words words in repeated three-word
    windows, n_capitals A-Z, n_marks exclamation and question marks.
    """
    hashes, bounds = word_hashes(data, offsets, lower=False)
    lines = [_repeated_lines(data[a:b].tobytes()) for a, b in zip(offsets[:-1], offsets[1:])]
    return {
        "n_words": np.diff(bounds).astype(np.int64),
        "word_chars": _per_text(~_SPACE[data] & ((data & 0xC0) != 0x80), offsets),
        "n_symbols": _per_text(_SYMBOL[data], offsets),
        "n_dup_lines": np.array([d for d, _ in lines], np.int64),
        "n_repeat_words": np.array([_repeated_words(hashes[a:b]) for a, b in zip(bounds[:-1], bounds[1:])], np.int64),
        "n_capitals": _per_text(_CAPITAL[data], offsets),
        "n_marks": _per_text(_MARK[data], offsets),
        "n_lines": np.array([n for _, n in lines], np.int64),
    }
