"""Similarity join of documents on word shingles, as a T-occurrence search.

Two sets of n and m shingles are similar only if they share T or more.  Following
DivideSkip, each document's inverted lists are divided: the short ones (its rarest
shingles, one more than a partner may lack) are merged across the cluster, and the
long ones are only probed by binary search, for the candidates that the merge gives.
So a shingle that many documents share is never expanded into pairs.

Documents with equal sets are one node.  In every merged list all nodes are first
compared with its hub, the node with the fewest rarer shingles: an edited copy has some
that only it holds, its original has none.  Only nodes that this leaves in different
components are compared among themselves.  Every link between components is thereby
found, while a group of thousands of near copies costs one comparison each.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ledgerlens.llm.buffers import slices, utf8
from ledgerlens.llm.components import connected_components
from ledgerlens.llm.shingles import set_keys, shingle_sets
from ledgerlens.session import new_work_dir

#: Slots of the table of list lengths; its size does not depend on the corpus.
SLOTS, SHARE = 1 << 20, 1 << 14


def _slot(hashes: np.ndarray) -> np.ndarray:
    return (hashes >> np.uint64(44)).astype(np.int64)


def list_lengths(docs: DataFrame, width: int) -> np.ndarray:
    """How many documents hold shingles of each hash slot, over the whole corpus.

    A slot shared by several shingles only changes the order in which lists are taken
    for short, which is the same for all documents; so no link depends on it.
    """
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(SLOTS, np.int64)
        for batch in batches:
            for part in slices(batch, "text"):
                total += np.bincount(_slot(shingle_sets(*utf8(part.column("text")), width)[0]), minlength=SLOTS)
        shares = total.reshape(-1, SHARE)
        yield pa.record_batch([pa.array(range(len(shares)), pa.int32()), pa.array([s.tobytes() for s in shares])], ["share", "counts"])

    def add(table: pa.Table) -> pa.Table:
        counts = sum(np.frombuffer(c.as_py(), np.int64) for c in table.column("counts"))
        return pa.table({"share": table.column("share")[:1], "counts": pa.array([counts.tobytes()])})

    parts = docs.select("text").mapInArrow(count, "share int, counts binary")
    shares = parts.groupBy("share").applyInArrow(add, "share int, counts binary").collect()
    total = np.zeros(SLOTS, np.int64)
    for share, counts in shares:
        total[share * SHARE : (share + 1) * SHARE] = np.frombuffer(counts, np.int64)
    return total


def _short_lists(lengths: np.ndarray, width: int, percent: int):
    """Per document its set's size and key, and the shingles whose lists it merges; a key
    that a slice has had already merges none."""

    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch, "text"):
                n_rows = part.num_rows
                hashes, row = shingle_sets(*utf8(part.column("text")), width)
                size = np.bincount(row, minlength=n_rows)
                key = set_keys(hashes, row, n_rows)
                order = np.lexsort((hashes, lengths[_slot(hashes)], row))
                rank = np.arange(len(row)) - np.repeat(np.cumsum(size) - size, size)
                short = size - (percent * size + 99) // 100 + 1
                first = np.zeros(n_rows, bool)
                first[np.unique(key, return_index=True)[1]] = True
                short = np.where(first & (size > 0), short, 0)
                taken = order[rank < short[row]]
                lists = pa.ListArray.from_arrays(pa.array(np.r_[0, np.cumsum(short)], pa.int32()), pa.array(hashes[taken].view(np.int64)))
                yield pa.record_batch([
                    part.column("doc_id"), part.column("doc"), part.column("checksum"), pa.array(size), pa.array(key.view(np.int64)), lists,
                ], ["doc_id", "doc", "checksum", "size", "key", "short"])
    return rows


def _sets(width: int):
    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch, "text"):
                hashes, row = shingle_sets(*utf8(part.column("text")), width)
                ends = np.searchsorted(row, np.arange(part.num_rows + 1))
                sets = pa.array([hashes[a:b].tobytes() for a, b in zip(ends[:-1], ends[1:], strict=True)], pa.binary())
                yield pa.record_batch([part.column("key"), sets], ["key", "shingles"])
    return rows


def overlap_reaches(a: np.ndarray, b: np.ndarray, percent: int) -> bool:
    """Whether two ascending sets are similar: the smaller one's elements are probed in the larger."""
    if len(a) > len(b):
        a, b = b, a
    if 100 * len(a) < percent * len(b):
        return False
    shared = int((b[np.minimum(np.searchsorted(b, a), len(b) - 1)] == a).sum())
    return 100 * shared >= percent * (len(a) + len(b) - shared)


def _similar(pairs: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """The pairs (a, b) of keys whose sets are similar."""

    def probe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            x, y = batch.column("x"), batch.column("y")
            hit = [overlap_reaches(np.frombuffer(p.as_buffer(), np.uint64), np.frombuffer(q.as_buffer(), np.uint64), percent)
                   for p, q in zip(x, y, strict=True)]
            yield batch.select(["a", "b"]).filter(pa.array(hit, pa.bool_()))

    with_a = pairs.join(sets.select(F.col("key").alias("a"), F.col("shingles").alias("x")), "a")
    return with_a.join(sets.select(F.col("key").alias("b"), F.col("shingles").alias("y")), "b").select(
        "a", "b", "x", "y").mapInArrow(probe, "a long, b long")


def similar_documents(docs: DataFrame, width: int = 5, percent: int = 80) -> DataFrame:
    """Group the documents of ``docs`` (doc_id, text) by links of Jaccard similarity ``percent`` or more.

    One row per row of ``docs``: ``doc_id``, ``n_shingles`` (distinct shingles of
    ``width`` words, A-Z in lower case; of fewer words the whole sequence is one),
    ``component_id`` (the smallest doc_id that links reach, itself included) and
    ``keeper``, true for one document of each group, the one with the smallest id.
    Documents without words link with nothing.  Null ids are last in order, and are the
    component only where no row of the group has an id.  Rows with the same id and text
    are kept or not together.
    """
    spark = docs.sparkSession
    work = new_work_dir(spark, "similar")
    text = F.coalesce(F.col("text"), F.lit(""))
    texts = docs.select(F.col("doc_id").cast("long"), F.coalesce(F.col("doc_id").cast("long"), F.lit((1 << 63) - 1)).alias("doc"),
                        F.crc32(text).alias("checksum"), text.alias("text"))
    texts.mapInArrow(_short_lists(list_lengths(texts, width), width, percent),
                     "doc_id long, doc long, checksum long, size long, key long, short array<long>").write.parquet(f"{work}/documents")
    found = spark.read.parquet(f"{work}/documents")

    # the short lists that hold two sets or more, each with its hub; a set has
    # a partner of fitting size only if its neighbour in the order of sizes is one
    near = lambda n, m: F.coalesce(100 * F.least(n, m) >= percent * F.greatest(n, m), F.lit(False))
    # a pair's first shared shingle leaves enough shingles behind it, in both sets, for the overlap
    enough = lambda n, i, m, j: near(n, m) & ((100 + percent) * F.least(n - i, m - j) >= percent * (n + m))
    node, by_list = F.struct("place", "size", "key"), Window.partitionBy("shingle")
    by_size, size = by_list.orderBy("size", "key"), F.col("size")
    (found.select("key", "size", F.posexplode("short").alias("place", "shingle"))
     .select("*", F.min(node).over(by_list).alias("hub"), F.max(node).over(by_list).alias("last"),
             (near(size, F.lag("size").over(by_size)) | near(size, F.lead("size").over(by_size))).alias("fits"),
             # of a pair, the smaller set at least has the shingle this early
             F.max((100 + percent) * (size - F.col("place")) >= 2 * percent * size).over(by_list).alias("early"))
     .where("hub.key != last.key")
     # two sets alone are compared or not; of more, each may have a partner
     .withColumn("two", F.min(F.col("key").isin(F.col("hub.key"), F.col("last.key"))).over(by_list))
     .where(F.col("fits") & F.col("early") & (~F.col("two") | enough(
         F.col("hub.size"), F.col("hub.place"), F.col("last.size"), F.col("last.place")))).select("shingle", "key", "size", "place", "hub").write.parquet(f"{work}/lists"))
    lists = spark.read.parquet(f"{work}/lists")

    # the sets of those nodes, from the text of one document each
    one = found.where("size(short) > 0").join(lists.select("key").distinct(), "key", "left_semi").groupBy("key").agg(
        F.min(F.struct("doc", "checksum")).alias("at")).select("key", "at.*")
    (texts.select("doc", "checksum", "text").join(one, ["doc", "checksum"]).dropDuplicates(["doc", "checksum"]).select("key", "text")
     .mapInArrow(_sets(width), "key long, shingles binary").write.parquet(f"{work}/sets"))
    sets = spark.read.parquet(f"{work}/sets")

    stars = lists.where((F.col("key") != F.col("hub.key")) & enough(size, F.col("place"), F.col("hub.size"), F.col("hub.place"))).select(
        F.col("hub.key").alias("a"), F.col("key").alias("b")).distinct()
    _similar(stars, sets, percent).write.parquet(f"{work}/links/of=stars")
    first = connected_components(spark.read.parquet(f"{work}/links/of=stars"))

    # lists whose nodes are still in different components
    label = F.coalesce("component", "key")
    left = lists.join(first.withColumnRenamed("node", "key"), "key", "left").select("shingle", "key", "size", "place", "hub", label.alias("label"))
    left = left.select("*", F.min("label").over(by_list).alias("low"), F.max("label").over(by_list).alias("high")).where("low != high")
    left.select("shingle", "key", "size", "place", "hub", "label").write.parquet(f"{work}/left")
    left = spark.read.parquet(f"{work}/left")
    x, y = left.alias("x"), left.alias("y")
    rest = x.join(y, F.col("x.shingle") == F.col("y.shingle")).where(
        (F.col("x.label") < F.col("y.label")) & enough(F.col("x.size"), F.col("x.place"), F.col("y.size"), F.col("y.place"))
        & (F.col("x.key") != F.col("x.hub.key")) & (F.col("y.key") != F.col("y.hub.key"))
    ).select(F.col("x.key").alias("a"), F.col("y.key").alias("b")).distinct()
    _similar(rest, sets, percent).write.parquet(f"{work}/links/of=rest")
    labels = connected_components(spark.read.parquet(f"{work}/links"))

    rows = found.join(labels.withColumnRenamed("node", "key"), "key", "left").select(
        "doc_id", "doc", "checksum", F.col("size").alias("n_shingles"), label.alias("label"))
    full = rows.where("n_shingles > 0")
    groups = full.groupBy("label").agg(F.min(F.struct("doc", "checksum")).alias("head"), F.min("doc_id").alias("component_id"))
    joined = full.join(groups, "label").select(
        "doc_id", "doc", "checksum", "n_shingles", "component_id", (F.struct("doc", "checksum") == F.col("head")).alias("keeper"))
    alone = rows.where("n_shingles = 0").select(
        "doc_id", "doc", "checksum", "n_shingles", F.col("doc_id").alias("component_id"), F.lit(True).alias("keeper"))
    return joined.unionByName(alone)
