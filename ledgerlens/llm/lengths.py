"""Exact token counts of a corpus for every context limit at once."""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ledgerlens.llm.tokens import encode, vocabulary_path

#: Lengths summed together before the running sums, so that no task sorts all of them.
BLOCK = 1024


def encoded_length(text: str = "text", vocabulary: str | None = None) -> Column:
    """A column: the number of tokens of a whole text; 0 for null and empty texts."""
    path = vocabulary_path(vocabulary)

    @F.arrow_udf("long")
    def count(columns: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for column in columns:
            yield pa.array([len(encode(t.as_py(), path)) for t in column], pa.int64())

    return count(F.col(text))


def length_histogram(docs: DataFrame, vocabulary: str | None = None) -> DataFrame:
    """Documents by encoded length: (length, documents)."""
    return docs.select(encoded_length("text", vocabulary).alias("length")).groupBy("length").agg(
        F.count("*").alias("documents"))


def context_limits(histogram: DataFrame) -> DataFrame:
    """What each context limit means for the corpus, from suffix sums of its histogram.

    One row for each length that occurs, read as a limit of ``length`` tokens:
    ``documents`` of exactly that length, ``longer_documents`` and ``longer_tokens``
    beyond it, ``tokens_within`` (what is left when every text is cut at the limit),
    ``tokens_lost`` by that cut, and ``share_within``, the share of documents that fit
    whole - so the q-quantile of the lengths is the first length whose share reaches q.
    Between two of these lengths every figure is linear in the limit.  An empty
    corpus gives no rows.
    """
    block = F.floor(F.col("length") / BLOCK)
    tokens = F.col("length") * F.col("documents")
    blocks = histogram.groupBy(block.alias("block")).agg(F.sum("documents").alias("d"), F.sum(tokens).alias("t"))
    after = Window.orderBy(F.desc("block")).rowsBetween(Window.unboundedPreceding, -1)
    whole = Window.orderBy(F.desc("block")).rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    blocks = blocks.select(
        "block", F.coalesce(F.sum("d").over(after), F.lit(0)).alias("later_documents"),
        F.coalesce(F.sum("t").over(after), F.lit(0)).alias("later_tokens"),
        F.sum("d").over(whole).alias("all_documents"), F.sum("t").over(whole).alias("all_tokens"))
    inside = Window.partitionBy("block").orderBy(F.desc("length")).rowsBetween(Window.unboundedPreceding, -1)
    rows = histogram.withColumn("block", block).join(blocks, "block")
    longer = F.col("later_documents") + F.coalesce(F.sum("documents").over(inside), F.lit(0))
    beyond = F.col("later_tokens") + F.coalesce(F.sum(tokens).over(inside), F.lit(0))
    return rows.select(
        "length", "documents", longer.alias("longer_documents"), beyond.alias("longer_tokens"),
        (F.col("all_tokens") - beyond + longer * F.col("length")).alias("tokens_within"),
        (beyond - longer * F.col("length")).alias("tokens_lost"),
        (1 - longer / F.col("all_documents")).alias("share_within"))
