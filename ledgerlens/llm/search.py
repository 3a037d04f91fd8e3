"""Ranked lexical search of a whole corpus for a set of stated items.

Only the items' own terms can score, so documents are first reduced to the
occurrences of those terms.  Tiles of documents and tiles of that vocabulary then
meet as dense matrices: term weights by items times term impacts by documents is one
BLAS product.  All values are whole numbers and every product's sums stay below 2**53,
so the floating-point sums are exact, in any order.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ledgerlens.llm.buffers import BYTE_VALUES, SpanHashes, slices, utf8
from ledgerlens.session import new_work_dir

#: Documents and terms of one matrix product.  An impact is below 10**6 and a weight
#: below 10**5, so a sum over a tile's terms stays below 2**48.
TILE_DOCS, TILE_TERMS = 2048, 2048

POSTINGS = "doc_id long, n long, term array<int>, tf array<int>"
RANKING = "item_id long, rank int, doc_id long, score long"


def hashed_terms(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The hash and the row of every term: a run of digits, letters and characters beyond
    ASCII, with A-Z lower-cased."""
    upper = (data >= 65) & (data <= 90)
    inside = upper | (data >= 128) | ((data >= 97) & (data <= 122)) | ((data >= 48) & (data <= 57))
    breaks = np.zeros(len(data) + 1, bool)
    breaks[offsets] = True
    begin = np.flatnonzero(inside & (breaks[:-1] | ~np.r_[False, inside[:-1]]))
    end = np.flatnonzero(inside & (breaks[1:] | ~np.r_[inside[1:], False])) + 1
    hashes = SpanHashes(BYTE_VALUES[np.where(upper, data + 32, data)])(begin, end)
    return hashes, np.searchsorted(offsets, begin, side="right") - 1


def _lists(rows: np.ndarray, values: np.ndarray, n_rows: int, kind: pa.DataType) -> pa.Array:
    """One list per row of the ``values`` that ``rows``, in ascending order, deal to it."""
    offsets = np.r_[0, np.cumsum(np.bincount(rows, minlength=n_rows))]
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), pa.array(values, kind))


def item_terms(items: DataFrame) -> DataFrame:
    """(item_id, terms): the distinct hashed terms of every item, of all its rows together."""

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch, "text"):
                hashes, rows = hashed_terms(*utf8(part.column("text")))
                yield pa.RecordBatch.from_arrays(
                    [part.column("item_id"), _lists(rows, hashes.view(np.int64), part.num_rows, pa.int64())], ["item_id", "terms"])

    found = items.select(F.col("item_id").cast("long").alias("item_id"), "text").mapInArrow(read, "item_id long, terms array<long>")
    return found.groupBy("item_id").agg(F.array_distinct(F.flatten(F.collect_list("terms"))).alias("terms"))


def postings(docs: DataFrame, vocabulary: np.ndarray) -> DataFrame:
    """Per document with a term: its number of terms ``n``, and the places in ``vocabulary``
    (ascending hashes) of the terms it holds with their occurrences."""

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch, "text"):
                hashes, rows = hashed_terms(*utf8(part.column("text")))
                place = np.minimum(np.searchsorted(vocabulary, hashes), len(vocabulary) - 1)
                known = vocabulary[place] == hashes
                pairs, tf = np.unique(rows[known] * len(vocabulary) + place[known], return_counts=True)
                row, term = np.divmod(pairs, len(vocabulary))
                n = np.bincount(rows, minlength=part.num_rows)
                yield pa.RecordBatch.from_arrays([
                    part.column("doc_id"), pa.array(n, pa.int64()), _lists(row, term, part.num_rows, pa.int32()),
                    _lists(row, tf, part.num_rows, pa.int32())], ["doc_id", "n", "term", "tf"]).filter(pa.array(n > 0))

    return docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text").mapInArrow(read, POSTINGS)


def item_blocks(items: DataFrame, max_terms: int) -> Iterator[list[tuple[int, np.ndarray]]]:
    """Items with their hashed terms, in blocks of about ``max_terms`` terms together; a short
    item counts as 50 terms, since every item has a row of scores."""
    block, size = [], 0
    for row in items.toLocalIterator():
        block.append((row["item_id"], np.array(row["terms"], np.int64).view(np.uint64)))
        size += max(50, len(row["terms"]))
        if size >= max_terms:
            yield block
            block, size = [], 0
    if block:
        yield block


def tile_best(scores: np.ndarray, ids: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray]:
    """The items and documents of each item's ``k`` best positive scores (items x documents);
    of equal scores the smallest ids win, so no tie at the cut is left to chance."""
    k = min(k, scores.shape[1])
    cut = np.partition(scores, -k, axis=1)[:, -k]
    item, doc = np.nonzero(scores >= np.maximum(cut, 1)[:, None])
    order = np.lexsort((ids[doc], -scores[item, doc], item))
    item, doc = item[order], doc[order]
    first = np.searchsorted(item, np.arange(len(scores)))
    best = np.arange(len(item)) - first[item] < k
    return item[best], doc[best]


def best_of_tiles(found: DataFrame, block: list[tuple[int, np.ndarray]], vocabulary: np.ndarray,
                  weights: np.ndarray, n_docs: int, n_terms: int, k: int) -> DataFrame:
    """(item_id, doc_id, score): the best ``k`` documents of every tile for every item of the block."""
    item_ids = [i for i, _ in block]
    sizes = [len(t) for _, t in block]
    item_of = np.repeat(np.arange(len(block)), sizes)
    term_of = np.searchsorted(vocabulary, np.concatenate([t for _, t in block]))
    used = weights[term_of] > 0
    item_of, term_of = item_of[used], term_of[used]

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start in range(0, batch.num_rows, TILE_DOCS):
                part = batch.slice(start, TILE_DOCS)
                term, tf = (part.column(c).flatten().to_numpy().astype(np.int64) for c in ("term", "tf"))
                doc = np.repeat(np.arange(part.num_rows), np.diff(part.column("term").offsets.to_numpy()))
                m = 10 + 90 * part.column("n").to_numpy() * n_docs // n_terms
                impact = 1_000_000_000 * tf // (1000 * tf + 8 * m[doc])
                scores = np.zeros((len(block), part.num_rows), np.int64)
                for first in range(0, len(vocabulary), TILE_TERMS):
                    here = (term >= first) & (term < first + TILE_TERMS)
                    asked = (term_of >= first) & (term_of < first + TILE_TERMS)
                    impacts = np.zeros((TILE_TERMS, part.num_rows))
                    impacts[term[here] - first, doc[here]] = impact[here]
                    wanted = np.zeros((len(block), TILE_TERMS))
                    wanted[item_of[asked], term_of[asked] - first] = weights[term_of[asked]]
                    scores += (wanted @ impacts).astype(np.int64)
                ids = part.column("doc_id").fill_null((1 << 63) - 1).to_numpy()
                item, doc = tile_best(scores, ids, k)
                yield pa.RecordBatch.from_arrays([
                    pa.array(item_ids, pa.int64()).take(pa.array(item)), part.column("doc_id").take(pa.array(doc)),
                    pa.array(scores[item, doc])], ["item_id", "doc_id", "score"])

    return found.mapInArrow(score, "item_id long, doc_id long, score long")


def ranked_documents(docs: DataFrame, items: DataFrame, k: int = 10, block_terms: int = 100_000) -> DataFrame:
    """The ``k`` best documents of ``docs`` (doc_id, text) for every item (item_id, text).

    A term weighs floor(1000 ln((2N + 2) / (2 df + 1))), its impact in a document saturates
    with its occurrences and shrinks with the document's length, and a document's ``score``
    is the sum over the item's distinct terms.  Ranks start at 1; equal scores go by
    ascending doc_id, rows without an id last.  Only scores above 0 count, so an item
    without terms, or whose terms no document has, gives no row; so do empty tables.
    Repeated documents count, and rank, one by one; rows of one item_id are one item.

    Spark's driver holds one block of items at a time, of about ``block_terms`` terms; a
    longer list takes more passes over the documents, not more memory.
    """
    spark = docs.sparkSession
    work = new_work_dir(spark, "search")
    done = []
    for i, block in enumerate(item_blocks(item_terms(items), block_terms)):
        vocabulary = np.unique(np.concatenate([t for _, t in block]))
        if not len(vocabulary):
            continue
        postings(docs, vocabulary).write.parquet(f"{work}/postings/{i}")
        found = spark.read.schema(POSTINGS).parquet(f"{work}/postings/{i}")
        n_docs, n_terms = found.agg(F.count("*"), F.coalesce(F.sum("n"), F.lit(0))).first()
        if not n_docs:
            continue
        weights = np.zeros(len(vocabulary), np.int64)
        for term, df in found.select(F.explode("term").alias("term")).groupBy("term").count().toLocalIterator():
            weights[term] = math.floor(1000 * math.log((2 * n_docs + 2) / (2 * df + 1)))
        best = best_of_tiles(found, block, vocabulary, weights, n_docs, n_terms, k)
        order = Window.partitionBy("item_id").orderBy(F.desc("score"), F.asc_nulls_last("doc_id"))
        ranked = best.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)
        ranked.select("item_id", "rank", "doc_id", "score").write.parquet(f"{work}/ranked/{i}")
        done.append(f"{work}/ranked/{i}")
    return spark.read.schema(RANKING).parquet(*done) if done else spark.createDataFrame([], RANKING)
