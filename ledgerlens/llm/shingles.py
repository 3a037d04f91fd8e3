"""Hashed words and word shingles of many texts at once."""

from __future__ import annotations

import numpy as np

from ledgerlens.llm.buffers import BYTE_VALUES, SpanHashes, mix


def hashed_words(data: np.ndarray, offsets: np.ndarray, lower: bool = True) -> tuple[np.ndarray, ...]:
    """Per word (a run of characters other than white space): hash, row, first and end byte.
    ``lower`` makes A-Z lower-case first."""
    if lower:
        data = np.where((data >= 65) & (data <= 90), data + 32, data)
    inside = (data != 32) & ((data < 9) | (data > 13))
    breaks = np.zeros(len(data) + 1, bool)
    breaks[offsets] = True
    begin = np.flatnonzero(inside & (breaks[:-1] | ~np.r_[False, inside[:-1]]))
    end = np.flatnonzero(inside & (breaks[1:] | ~np.r_[inside[1:], False])) + 1
    hashes = SpanHashes(BYTE_VALUES[data])(begin, end)
    return hashes, np.searchsorted(offsets, begin, side="right") - 1, begin, end


def shingle_sets(data: np.ndarray, offsets: np.ndarray, width: int) -> tuple[np.ndarray, np.ndarray]:
    """The distinct hashed ``width``-word shingles of every row, ascending, and their rows.
    A row of fewer words has one shingle of all of them; a row without words has none."""
    words, row, _, _ = hashed_words(data, offsets)
    sums = SpanHashes(words)
    full = sums.windows(width)
    same = row[: len(full)] == row[width - 1 : width - 1 + len(full)] if len(full) else np.zeros(0, bool)
    counts = np.bincount(row, minlength=len(offsets) - 1)
    few = np.flatnonzero((counts > 0) & (counts < width))
    first = np.cumsum(counts) - counts
    hashes = np.r_[full[same], sums(first[few], first[few] + counts[few])]
    rows = np.r_[row[: len(full)][same], few]
    order = np.lexsort((hashes, rows))
    hashes, rows = hashes[order], rows[order]
    new = np.r_[True, (hashes[1:] != hashes[:-1]) | (rows[1:] != rows[:-1])] if len(rows) else np.zeros(0, bool)
    return hashes[new], rows[new]


def set_keys(hashes: np.ndarray, rows: np.ndarray, n_rows: int) -> np.ndarray:
    """A 64-bit hash of every row's whole set."""
    total = np.zeros(n_rows, np.uint64)
    np.add.at(total, rows, mix(hashes ^ np.uint64(0xA5A5A5A5A5A5A5A5)))
    return mix(total)
