"""Packing of documents into token sequences, in order, by dynamic programming.

The documents of a partition form one stream of tokens.  Sequences are windows of
the stream that end at the end of a document or a sentence; the chosen cuts
minimise padding plus a penalty for every document that is cut.  A window's
padding is linear in its start, so a monotone queue finds each best start in
constant time.  Windows whose size is a power of two need no padding, and are looked
up beside the queue.
"""

from __future__ import annotations

from collections import defaultdict, deque
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerlens.llm.tokens import encode, encoding, vocabulary_path

PIECES = pa.schema([
    ("doc_id", pa.int64()), ("start", pa.int64()), ("length", pa.int64()), ("ids", pa.binary()),
    ("doc_tokens", pa.int64()), ("sequence_id", pa.int64()), ("offset", pa.int64()),
])

#: Tokens whose cuts are chosen together; bounds a task's memory.
STREAM_TOKENS = 400_000


@lru_cache(maxsize=2)
def _sentence_ends(path: str, end_id: int) -> np.ndarray:
    """Which token ids close a sentence or a line."""
    enc = encoding(path)
    ends = np.zeros(max(enc.n_vocab, end_id + 1) + 1, bool)
    for token in enc.token_byte_values():
        ends[enc.encode_single_token(token)] = token.rstrip(b"\"')").endswith((b".", b"!", b"?", b"\n"))
    return ends


def unpadded_starts(places: np.ndarray, length: int) -> dict[int, list[int]]:
    """For the index of a cut, those of the cuts a power of two below ``length`` before it, longest window first."""
    starts: dict[int, list[int]] = defaultdict(list)
    for size in (1 << k for k in reversed(range((length - 1).bit_length()))):
        before = np.searchsorted(places, places - size)
        for j in np.flatnonzero(places[before] == places - size).tolist():
            starts[j].append(int(before[j]))
    return starts


def choose_cuts(places: np.ndarray, penalties: np.ndarray, length: int) -> list[int]:
    """The cheapest windows of at most ``length`` over the stream up to ``places[-1]``.

    ``places`` are the allowed cuts in order, 0 first, no two further apart than
    ``length``; a window costs its padding, which is none at a power of two, plus the
    penalty of its end.  Returns the indexes of the chosen cuts, first and last included;
    of equal costs the longest window wins.
    """
    position, penalty = places.tolist(), penalties.tolist()
    unpadded = unpadded_starts(places, length)
    best, back = [0] * len(position), [0] * len(position)
    queue: deque[tuple[float, int]] = deque([(0, 0)])
    for j in range(1, len(position)):
        here = position[j]
        while here - position[queue[0][1]] > length:
            queue.popleft()
        cost, back[j] = queue[0]
        cost += length - here
        for i in unpadded.get(j, ()):
            if best[i] < cost:
                cost, back[j] = best[i], i
        best[j] = cost + penalty[j]
        key = best[j] + here
        while queue and queue[-1][0] > key:
            queue.pop()
        queue.append((key, j))
    cuts = [len(position) - 1]
    while cuts[-1]:
        cuts.append(back[cuts[-1]])
    return cuts[::-1]


def allowed_cuts(ids: np.ndarray, doc_ends: np.ndarray, ends: np.ndarray, length: int, cell: int, penalties: tuple[int, int]) -> tuple[np.ndarray, np.ndarray]:
    """Document ends, the last sentence end of every ``cell`` tokens, and, inside
    sentences longer than half a sequence, a cut every ``cell`` tokens."""
    sentence = np.flatnonzero(ends[ids]) + 1
    sentence = sentence[np.r_[sentence[1:] // cell != sentence[:-1] // cell, True]] if len(sentence) else sentence
    places = np.unique(np.r_[0, sentence, doc_ends, len(ids)])
    wide = np.flatnonzero(np.diff(places) > length // 2)
    forced = [np.arange(places[i] + cell, places[i + 1], cell) for i in wide]
    kinds = np.full(len(places), penalties[0])
    kinds[np.isin(places, np.r_[0, doc_ends])] = 0
    places = np.concatenate([places, *forced])
    kinds = np.r_[kinds, np.full(len(places) - len(kinds), penalties[1])]
    order = np.argsort(places, kind="stable")
    return places[order], kinds[order]


class Packer:
    """Packs the documents of one partition; sequence ids count up from ``first_id``."""

    def __init__(self, first_id: int, path: str, end_id: int, length: int, cell: int, penalties: tuple[int, int]) -> None:
        self.next_id, self.length, self.cell, self.penalties = first_id, length, cell, penalties
        self.ends = _sentence_ends(path, end_id)
        self.ids = np.zeros(0, np.uint32)
        #: Per open document: id, tokens, and where it starts in ``ids`` (below 0: partly written).
        self.docs: list[tuple[int | None, int, int]] = []

    def add(self, doc_ids: list[int | None], tokens: list[np.ndarray]) -> None:
        at = len(self.ids)
        for doc_id, t in zip(doc_ids, tokens, strict=True):
            self.docs.append((doc_id, len(t), at))
            at += len(t)
        self.ids = np.concatenate([self.ids, *tokens])

    def write(self, last: bool) -> pa.RecordBatch:
        """The finished sequences; the last one stays open unless this is the end."""
        sizes, starts = (np.array([d[k] for d in self.docs], np.int64) for k in (1, 2))
        places, penalties = allowed_cuts(self.ids, starts + sizes, self.ends, self.length, self.cell, self.penalties)
        cuts = places[choose_cuts(places, penalties, self.length)]
        if not last:
            cuts = cuts[:-1]
        edges = np.unique(np.r_[cuts, starts[(starts > 0) & (starts < cuts[-1])]])
        begin, end = edges[:-1], edges[1:]
        doc = np.searchsorted(starts, begin, side="right") - 1
        sequence = np.searchsorted(cuts, begin, side="right") - 1
        data = pa.py_buffer(self.ids[: cuts[-1]].astype("<u4").tobytes())
        ids = pa.Array.from_buffers(pa.binary(), len(begin), [None, pa.py_buffer((edges * 4).astype(np.int32).tobytes()), data])
        out = pa.record_batch([
            pa.array([self.docs[i][0] for i in doc], pa.int64()), begin - starts[doc], end - begin, ids,
            sizes[doc], self.next_id + sequence, begin - cuts[sequence]], schema=PIECES)
        self.next_id += len(cuts) - 1
        self.ids = self.ids[cuts[-1]:]
        self.docs = [(i, n, at - int(cuts[-1])) for i, n, at in self.docs if at + n > cuts[-1]]
        return out


def pack_documents(
    docs: DataFrame, vocabulary: str | None = None, end_id: int = 1, length: int = 2048,
    cell: int = 16, penalties: tuple[int, int] = (1, 4), markers: bool = False,
) -> DataFrame:
    """Pack every document of ``docs`` (doc_id, text) into sequences of at most ``length`` tokens.

    One row per piece: ``doc_id``, ``start`` (the document's tokens before it),
    ``length``, ``ids`` (little-endian unsigned 32-bit), ``doc_tokens``,
    ``sequence_id`` and ``offset`` in the sequence.  A document is its text's ids and
    ``end_id``; a null or empty text is ``end_id`` alone.  Documents keep the order
    of their partition, and repeated rows are packed each.  ``penalties`` are what a
    cut at a sentence end and inside a sentence costs, in tokens of padding.  With
    ``markers`` the end-of-text marker in a text is the token it names, else ordinary text.
    """
    path = vocabulary_path(vocabulary)

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        packer = Packer(TaskContext.get().partitionId() << 33, path, end_id, length, cell, penalties)
        for batch in batches:
            pending: list[tuple[int | None, np.ndarray]] = []
            size = len(packer.ids)
            for doc_id, text in zip(batch.column(0), batch.column(1), strict=True):
                tokens = np.append(encode(text.as_py(), path, markers), np.uint32(end_id))
                pending.append((doc_id.as_py(), tokens))
                size += len(tokens)
                if size >= STREAM_TOKENS:
                    packer.add(*map(list, zip(*pending, strict=True)))
                    yield packer.write(last=False)
                    pending, size = [], len(packer.ids)
            if pending:
                packer.add(*map(list, zip(*pending, strict=True)))
        if packer.docs:
            yield packer.write(last=True)

    rows = docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string"))
    return rows.mapInArrow(pack, "doc_id long, start long, length long, ids binary, doc_tokens long, sequence_id long, offset long")
