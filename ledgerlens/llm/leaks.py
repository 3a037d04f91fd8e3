"""Benchmark passages inside documents, exact or edited.

Items and documents are compared as sequences of words.  Around every word of a
document a window of an item's size is a possible leak if it holds enough of the
items' word pairs: an edit breaks two at most.  Such windows and all items are
embedded by repeated CGK random walks, which turn few edits into few differing
positions; windows that agree with an item on some sampled positions are candidates,
and their true edit distance decides.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import cached_property, reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerlens.llm.buffers import SpanHashes, mix, slices, utf8
from ledgerlens.llm.shingles import hashed_words

#: Random walks, samples of positions per walk, and positions per sample.  With a
#: quarter of the words edited, these find over 99 % of the leaks (see the tests).
WALKS, SAMPLES, POSITIONS = 6, 12, 2

#: ASCII punctuation counts as white space.
PLAIN = np.array([32 if chr(b) in "!\"#$%&'()*+,-./:;<=>?@[\\]^_`{|}~" else b for b in range(256)], np.uint8)

PAIR_SLOTS = 1 << 22
LEAK = "struct<item_id:long,start:long,end:long,distance:int,item_words:int>"


def _pairs(words: np.ndarray) -> np.ndarray:
    return (mix(words[:-1] * np.uint64(3) + mix(words[1:])) >> np.uint64(42)).astype(np.int64)


@dataclass(frozen=True)
class SizeClass:
    """Items of similar length, their allowed edits, and what a window needs to qualify."""

    items: list[int]
    width: int
    least_pairs: int


class Items:
    """A block of benchmark items, ready to be searched for."""

    def __init__(self, ids: list[int], texts: list[str], share: float, min_words: int) -> None:
        data, offsets = utf8(pa.array(texts, pa.string()))
        words, row, _, _ = hashed_words(PLAIN[data], offsets)
        kept = [(i, words[row == r]) for r, i in enumerate(ids)]
        kept = sorted(((i, w) for i, w in kept if len(w) >= min_words), key=lambda x: (len(x[1]), x[0]))
        self.ids, self.words = [i for i, _ in kept], [w for _, w in kept]
        self.edits = [int(share * len(w)) for w in self.words]
        self.classes: list[SizeClass] = []
        at = 0
        while at < len(self.words):
            end = at
            while end < len(self.words) and len(self.words[end]) <= 1.2 * len(self.words[at]):
                end += 1
            members = list(range(at, end))
            self.classes.append(SizeClass(members, max(len(self.words[i]) + self.edits[i] for i in members),
                                          max(1, min(len(self.words[i]) - 1 - 2 * self.edits[i] for i in members))))
            at = end

    @cached_property
    def pairs(self) -> np.ndarray:
        """Per slot of word pairs one bit for each size class whose items hold such a pair; classes share bits beyond 64."""
        held = np.zeros(PAIR_SLOTS, np.uint64)
        for c, group in enumerate(self.classes):
            for i in group.items:
                held[_pairs(self.words[i])] |= np.uint64(1 << c % 64)
        return held

    @cached_property
    def signed(self) -> list[list[tuple[np.ndarray, np.ndarray]]]:
        """Per size class its items' signatures, each sorted, with the order of the items."""
        out = []
        for group in self.classes:
            sizes = np.array([len(self.words[i]) for i in group.items])
            ends = np.cumsum(sizes)
            found = signatures(np.concatenate([self.words[i] for i in group.items]), ends - sizes, ends, int(sizes.min()))
            out.append([(x[order], order) for x in found for order in [np.argsort(x, kind="stable")]])
        return out


def embeddings(words: np.ndarray, begin: np.ndarray, end: np.ndarray, steps: int, walk: int) -> np.ndarray:
    """The CGK random walk over every span: per step the word it stands on, then it stays
    or moves on, as a random bit of that word and step says.  Past its end a span is 0."""
    seeds = np.random.default_rng(walk).integers(1, 1 << 63, steps, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
    padded, at, out = np.append(words, np.uint64(0)), begin.copy(), np.empty((steps, len(begin)), np.uint64)
    for step, seed in enumerate(seeds):
        out[step] = np.where(at < end, padded[np.minimum(at, len(words))], np.uint64(0))
        at = at + (mix(out[step] * seed) >> np.uint64(63)).astype(np.int64)
    return out


def signatures(words: np.ndarray, begin: np.ndarray, end: np.ndarray, length: int) -> Iterator[np.ndarray]:
    """One hash per span for every sample of positions of every walk."""
    for walk in range(WALKS):
        embedded = embeddings(words, begin, end, 2 * length, walk)
        random = np.random.default_rng([walk, 1])
        for _ in range(SAMPLES):
            places = random.choice(2 * length, POSITIONS, replace=False)
            yield reduce(lambda h, p: mix(h + embedded[p]), places, np.zeros(len(begin), np.uint64))


def closest_stretch(item: list[int], words: list[int]) -> tuple[int, int, int]:
    """(edit distance, start, end) of the stretch of ``words`` closest to ``item``."""
    before = [(0, j) for j in range(len(words) + 1)]
    for i, x in enumerate(item, 1):
        row = [(i, 0)]
        for j, y in enumerate(words, 1):
            d, s = before[j - 1]
            best = (d + (x != y), s)
            if before[j][0] + 1 < best[0]:
                best = (before[j][0] + 1, before[j][1])
            if row[-1][0] + 1 < best[0]:
                best = (row[-1][0] + 1, row[-1][1])
            row.append(best)
        before = row
    distance, end = min((d, j) for j, (d, _) in enumerate(before))
    return distance, before[end][1], end


def spread(low: np.ndarray, high: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Every position from ``low`` up to ``high`` of many ranges, with the index of its range."""
    n = high - low
    which = np.repeat(np.arange(len(n)), n)
    return which, np.arange(len(which)) + np.repeat(low - np.cumsum(n) + n, n)


def find_leaks(data: np.ndarray, offsets: np.ndarray, items: Items) -> list[list[dict]]:
    """Per row the leaks of its whole text, with byte offsets."""
    out: list[list[dict]] = [[] for _ in range(len(offsets) - 1)]
    words, row, first, last = hashed_words(PLAIN[data], offsets)
    if len(words) < 2:
        return out
    row_end = np.searchsorted(row, row, side="right")
    spans = SpanHashes(words)
    seen: dict[tuple[int, int], tuple[int, int, int]] = {}  # texts of repeated words ask the same again and again
    held = np.where(row[1:] == row[:-1], items.pairs[_pairs(words)], np.uint64(0))
    for c, group in enumerate(items.classes):
        known = np.r_[0, np.cumsum(held & np.uint64(1 << c % 64) != 0)]
        reach = np.minimum(np.arange(len(words)) + group.width, row_end)
        begin = np.flatnonzero(known[np.maximum(reach - 1, 0)] - known[np.minimum(np.arange(len(words)), len(known) - 1)] >= group.least_pairs)
        if len(begin) == 0:
            continue
        same = mix(spans(begin, reach[begin]) + row[begin].astype(np.uint64))
        # a window that a text repeats is searched once, and its hits hold wherever it stands
        _, one, window = np.unique(same, return_index=True, return_inverse=True)
        places = begin[np.argsort(window, kind="stable")]
        edges = np.r_[0, np.cumsum(np.bincount(window))]
        begin = begin[one]
        length = min(len(items.words[i]) for i in group.items)
        hits = []
        for mine, (wanted, order) in zip(signatures(words, begin, reach[begin], length), items.signed[c], strict=True):
            low, high = (np.searchsorted(wanted, mine, side=s) for s in ("left", "right"))
            w, at = spread(low, high)
            hits.append(order[at] * len(begin) + w)
        hit_item, w = np.divmod(np.unique(np.concatenate(hits)), len(begin))
        which, at = spread(edges[w], edges[w + 1])
        starts, hit_item = places[at], hit_item[which]
        order = np.lexsort((starts, hit_item))
        starts, hit_item = starts[order], hit_item[order]
        bounds = np.searchsorted(hit_item, np.arange(len(group.items) + 1))
        for i in np.flatnonzero(np.diff(bounds)):
            item, own, at = group.items[i], starts[bounds[i] : bounds[i + 1]], 0
            edits, size = items.edits[item], len(items.words[item])
            while at < len(own):
                start = int(own[at])
                left = max(start - edits - size // 2, int(np.searchsorted(row, row[start])))
                # an item may begin anywhere in the window, so it may end a whole window later
                right = min(start + 2 * (size + edits), int(row_end[start]))
                asked = item, int(spans(np.array([left]), np.array([right]))[0])
                if asked not in seen:
                    wanted, there = items.words[item].tolist(), words[left:right].tolist()
                    # at most ``edits`` of the item's words can be missing
                    enough = sum(map(set(there).__contains__, wanted)) >= size - edits
                    seen[asked] = closest_stretch(wanted, there) if enough else (size, 0, 0)
                distance, a, b = seen[asked]
                # the stretch around a start covers the next starts too
                covered = start + size // 2
                if distance <= edits and b > a:
                    covered = max(left + b, start + 1)
                    base = offsets[row[start]]
                    out[row[start]].append({"item_id": items.ids[item], "start": int(first[left + a] - base),
                                            "end": int(last[left + b - 1] - base), "distance": distance, "item_words": size})
                at += int(np.searchsorted(own[at:], covered))
    return out


def _leak_column(text: str, items: Items) -> Column:
    kind = pa.list_(pa.struct([("item_id", pa.int64()), ("start", pa.int64()), ("end", pa.int64()),
                               ("distance", pa.int32()), ("item_words", pa.int32())]))

    @F.arrow_udf(f"array<{LEAK}>")
    def search(columns: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for column in columns:
            found = [x for part in slices(pa.record_batch([column], ["text"]), "text")
                     for x in find_leaks(*utf8(part.column(0)), items)]
            yield pa.array(found, kind)

    return search(F.col(text))


def benchmark_leaks(docs: DataFrame, benchmark: DataFrame, share: float = 0.25, min_words: int = 6, block: int = 20_000) -> DataFrame:
    """``docs`` (doc_id, text, ...) with an array column ``leaks``: every stretch of the text
    within ``share`` of an item's words of edits from that item of ``benchmark`` (item_id, text).

    A leak has ``item_id``, ``start`` and ``end`` (bytes of the UTF-8 text), ``distance``
    and ``item_words``.  Words are compared without punctuation and with A-Z in lower
    case.  Items of fewer than ``min_words`` words (null and empty ones too) say too
    little to prove a leak and are not searched for.  Items go to the tasks in blocks of
    ``block``, so that a large benchmark needs more passes, not more memory.  Repeated
    rows repeat their leaks.  A column of ``docs`` named ``leaks`` is replaced.
    """
    wanted = benchmark.where("item_id IS NOT NULL AND text IS NOT NULL").select(F.col("item_id").cast("long"), "text").distinct()
    blocks = max(1, -(-wanted.count() // block))
    part = F.pmod(F.xxhash64("item_id", "text"), F.lit(blocks))
    columns = []
    for i in range(blocks):
        rows = wanted.where(part == i).orderBy("item_id", "text").collect()
        columns.append(_leak_column("text", Items([r[0] for r in rows], [r[1] for r in rows], share, min_words)))
    return docs.withColumn("leaks", F.concat(*columns))
