"""Exact removal of repeated passages, over a whole corpus.

A byte goes if a string of ``length`` bytes around it also starts earlier: in a
document with a smaller id, or earlier in the same one.  Strings are compared where
they can be equal only:

1. Every string of ``length`` bytes has an anchor, the k-gram in it with the smallest
   hash; equal strings have equal anchors at the same place.  Neighbouring strings
   that share an anchor form a context, one row of some 50 bytes of new text.
2. Contexts meet by anchor.  A context that another one equals entirely is a copy,
   unless it comes first.  Anchors with one context have no repeats.
3. Only where an anchor stands in different contexts are the texts themselves
   compared, by the suffix order of those contexts (prefix doubling up to
   ``length``): suffixes of one class begin with the same string, and all but the
   first of a class are repeats.

Documents with the same id and text count as one, so repeated rows get the same
result; null ids come last in the order.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ledgerlens.llm.buffers import BYTE_VALUES, SpanHashes, mix, slices, utf8
from ledgerlens.session import new_work_dir

#: Bytes of the hashed k-gram that anchors a string.
GRAM = 32

#: A place is a text's checksum, times this, plus an offset in the text.
PLACE = 1 << 31

#: Bytes of contexts compared at once, if no anchor has more.
COMPARED = 1_000_000

CONTEXTS = "anchor long, context long, doc long, place long, strings int, copy boolean"


def _minimum(keys: np.ndarray, width: int) -> np.ndarray:
    """The smallest key of every ``width`` neighbours."""
    span = 1
    while span * 2 <= width:
        keys = np.minimum(keys[:-span], keys[span:])
        span *= 2
    return np.minimum(keys[: len(keys) - (width - span)], keys[width - span :]) if width > span else keys


def contexts(data: np.ndarray, offsets: np.ndarray, length: int) -> tuple[np.ndarray, ...]:
    """Of every context: anchor hash, hash of its whole text, row, first string's offset, number of strings."""
    none = (np.zeros(0, np.uint64),) * 2 + (np.zeros(0, np.int64),) * 3
    if len(data) < length:
        return none
    hashes = SpanHashes(BYTE_VALUES[data])
    grams = hashes.windows(GRAM)
    low = np.uint64(max(len(data).bit_length(), 1))
    anchor = _minimum((grams >> low << low) | np.arange(len(grams), dtype=np.uint64), length - GRAM + 1)
    anchor = (anchor & ((np.uint64(1) << low) - np.uint64(1))).astype(np.int64)
    row = np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))
    start = np.flatnonzero(row[: len(anchor)] == row[length - 1 :])
    if len(start) == 0:
        return none
    anchor = anchor[start]
    first = np.flatnonzero(np.r_[True, (anchor[1:] != anchor[:-1]) | (row[start[1:]] != row[start[:-1]])])
    strings = np.diff(np.r_[first, len(start)])
    begin = start[first]
    return grams[anchor[first]], hashes(begin, begin + strings - 1 + length), row[begin], begin - offsets[row[begin]], strings


def _context_rows(length: int):
    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch, "text"):
                anchor, context, row, start, strings = contexts(*utf8(part.column("text")), length)
                if len(row) == 0:  # only texts shorter than ``length``
                    continue
                doc = part.column("doc").to_numpy()[row]
                place = part.column("checksum").to_numpy()[row] * PLACE + start
                # all but the first of equal contexts are copies already, whatever other tasks hold
                order = np.lexsort((place, doc, context, anchor))
                same = np.r_[False, (np.diff(anchor[order]) == 0) & (np.diff(context[order]) == 0)]
                head = order[np.maximum.accumulate(np.where(same, 0, np.arange(len(order))))]
                again = np.zeros(len(order), bool)
                again[order] = same & ((doc[order] != doc[head]) | (place[order] != place[head]))
                keep = np.ones(len(order), bool)
                keep[order[same]] = again[order[same]]
                spread = mix(doc.astype(np.uint64) + mix(place.astype(np.uint64)))
                yield pa.record_batch([x[keep] for x in (
                    np.where(again, spread, anchor).view(np.int64), context.view(np.int64), doc, place,
                    strings.astype(np.int32), again)], ["anchor", "context", "doc", "place", "strings", "copy"])
    return rows


def string_classes(data: np.ndarray, length: int) -> np.ndarray:
    """A number per position, equal for positions where the same ``length`` (8 or more) bytes
    begin: the rank in suffix order, by prefix doubling.  Bytes beyond the end count as zero."""
    padded = np.r_[data, np.zeros(length, np.uint8)]
    rank = np.zeros(len(padded) - 7, np.uint64)
    for i in range(8):
        rank = rank << np.uint64(8) | padded[i : i + len(rank)]
    rank = np.unique(rank, return_inverse=True)[1].astype(np.uint64)
    known = 8
    while known < length:
        step = min(known, length - known)
        rank = np.unique(rank[:-step] << np.uint64(32) | rank[step:], return_inverse=True)[1].astype(np.uint64)
        known += step
    return rank[: len(data)].astype(np.int64)


def _repeated_strings(length: int):
    """Runs of repeated strings among contexts sorted by anchor."""

    def compare(table: pa.Table) -> pa.RecordBatch:
        table = table.combine_chunks()
        text = table.column("text").chunk(0)
        ends = np.frombuffer(text.buffers()[1], np.int32)[text.offset : text.offset + len(text) + 1].astype(np.int64)
        data = np.frombuffer(text.buffers()[2], np.uint8)[ends[0] : ends[-1]]
        size = np.diff(ends) - length + 1
        row = np.repeat(np.arange(len(size)), size)
        inner = np.arange(len(row)) - np.repeat(np.cumsum(size) - size, size)
        kind = string_classes(data, length)[ends[row] - ends[0] + inner]
        doc, place = table.column("doc").to_numpy()[row], table.column("place").to_numpy()[row] + inner
        order = np.lexsort((place, doc, kind))
        same = np.zeros(len(order), bool)
        same[1:] = kind[order[1:]] == kind[order[:-1]]
        head = order[np.maximum.accumulate(np.where(same, 0, np.arange(len(order))))]
        # a repeated row brings the first of a class again, at the same place
        again = np.zeros(len(order), bool)
        again[order] = (doc[order] != doc[head]) | (place[order] != place[head])
        edge = np.flatnonzero(np.r_[True, (again[1:] != again[:-1]) | (row[1:] != row[:-1])]) if len(row) else np.zeros(0, int)
        strings = np.diff(np.r_[edge, len(row)])
        edge, strings = edge[again[edge]], strings[again[edge]]
        return pa.record_batch([doc[edge], place[edge], strings.astype(np.int32)], ["doc", "place", "strings"])

    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: list[pa.RecordBatch] = []
        size = 0
        for batch in batches:
            anchors = batch.column("anchor").to_numpy()
            # the last anchor may go on in the next batch
            cut = int(np.searchsorted(anchors, anchors[-1])) if len(anchors) else 0
            if held and size >= COMPARED and (cut or anchors[0] != held[-1].column("anchor")[-1].as_py()):
                begun = held[-1].column("anchor")[-1].as_py()
                tail = int(np.searchsorted(anchors, begun, side="right"))
                yield compare(pa.Table.from_batches([*held, batch.slice(0, tail)]))
                held, batch = [], batch.slice(tail)
                size = 0
            if batch.num_rows:
                held.append(batch)
                size += batch.nbytes
        if held:
            yield compare(pa.Table.from_batches(held))
    return rows


def _context_texts(length: int):
    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            batch = batch.filter(pc.is_valid(batch.column("wanted")))
            for part in slices(batch, "text"):
                wanted = part.column("wanted")
                row = np.repeat(np.arange(part.num_rows), pc.list_value_length(wanted).to_numpy())
                wanted = wanted.flatten()
                place, strings, anchor = (wanted.field(k).to_numpy() for k in ("place", "strings", "anchor"))
                data, offsets = utf8(part.column("text"))
                begin = offsets[row] + place % PLACE
                size = strings.astype(np.int64) - 1 + length
                ends = np.r_[0, np.cumsum(size)]
                out = data[np.repeat(begin - ends[:-1], size) + np.arange(ends[-1])]
                text = pa.Array.from_buffers(pa.binary(), len(size), [None, pa.py_buffer(ends.astype(np.int32).tobytes()), pa.py_buffer(out.tobytes())])
                yield pa.record_batch([anchor, text, part.column("doc").to_numpy()[row], place], ["anchor", "text", "doc", "place"])
    return rows


def repeated_spans(texts: DataFrame, length: int, work: str) -> DataFrame:
    """(doc, checksum, runs): every run of repeated strings, as place and number of strings.

    ``texts`` holds doc, checksum and text.  What the anchors decide is written below
    ``work`` once, since both later steps read it.
    """
    spark = texts.sparkSession
    found = texts.mapInArrow(_context_rows(length), CONTEXTS)
    same_anchor, same_context = Window.partitionBy("anchor"), Window.partitionBy("anchor", "context")
    here = F.struct("doc", "place")
    (found.withColumn("differ", F.min("context").over(same_anchor) != F.max("context").over(same_anchor))
     .withColumn("copy", F.col("copy") | (here > F.min(here).over(same_context)))
     .where("copy OR differ").select("anchor", "doc", "place", "strings", "copy").write.parquet(f"{work}/contexts"))
    decided = spark.read.parquet(f"{work}/contexts")
    checksum = F.floor(F.col("place") / PLACE).alias("checksum")
    wanted = decided.where("NOT copy").groupBy("doc", checksum).agg(
        F.collect_set(F.struct("place", "strings", "anchor")).alias("wanted"))
    compared = (
        texts.join(wanted, ["doc", "checksum"], "left")
        .mapInArrow(_context_texts(length), "anchor long, text binary, doc long, place long")
        .repartition("anchor").sortWithinPartitions("anchor")
        .mapInArrow(_repeated_strings(length), "doc long, place long, strings int")
    )
    return decided.where("copy").select("doc", "place", "strings").unionByName(compared).groupBy("doc", checksum).agg(
        F.collect_list(F.struct("place", "strings")).alias("runs"))


def cut(text: bytes, starts: np.ndarray, ends: np.ndarray) -> tuple[bytes, list[dict]]:
    """The text without the bytes that any span covers, and the maximal removed spans."""
    change = np.zeros(len(text) + 1, np.int64)
    np.add.at(change, starts, 1)
    np.add.at(change, ends, -1)
    gone = np.cumsum(change[:-1]) > 0
    edges = np.flatnonzero(np.diff(np.r_[False, gone, False]))
    kept = np.frombuffer(text, np.uint8)[~gone].tobytes()
    return kept, [{"start": int(a), "end": int(b)} for a, b in edges.reshape(-1, 2)]


def remove_repeats(docs: DataFrame, length: int = 100) -> DataFrame:
    """``docs`` (doc_id, text, ...) with a struct column ``repeats``: ``kept``, the UTF-8
    bytes that stay, and ``spans``, the removed byte spans (start, end) in order.

    ``length`` is at least 40.  Null and empty texts stay empty.  A column of ``docs``
    named ``repeats`` is replaced.
    """
    text = F.coalesce(F.col("text"), F.lit(""))
    keyed = docs.select(F.struct("*").alias("row"), F.coalesce(F.col("doc_id").cast("long"), F.lit((1 << 63) - 1)).alias("doc"),
                        F.crc32(text).alias("checksum"), text.alias("text"))
    runs = repeated_spans(keyed.select("doc", "checksum", "text"), length, new_work_dir(docs.sparkSession, "repeats"))
    kind = pa.struct([("kept", pa.binary()), ("spans", pa.list_(pa.struct([("start", pa.int64()), ("end", pa.int64())])))])

    @F.arrow_udf("struct<kept:binary,spans:array<struct<start:long,end:long>>>")
    def apply(columns: Iterator[tuple[pa.Array, pa.Array]]) -> Iterator[pa.Array]:
        for texts, lists in columns:
            out = []
            for value, found in zip(texts, lists, strict=True):
                raw = value.as_py().encode()
                if found.values is None:
                    out.append({"kept": raw, "spans": []})
                    continue
                start = found.values.field("place").to_numpy() % PLACE
                kept, spans = cut(raw, start, start + found.values.field("strings").to_numpy() - 1 + length)
                out.append({"kept": kept, "spans": spans})
            yield pa.array(out, kind)

    joined = keyed.join(runs, ["doc", "checksum"], "left")
    return joined.select("row.*", apply("text", "runs").alias("_repeats")).drop("repeats").withColumnRenamed("_repeats", "repeats")
