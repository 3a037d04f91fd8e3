"""From raw documents to packed training sequences.

STAGES run in order; each takes what its predecessor kept and, but for the last,
returns the same columns.  Rejected documents, near copies, repeated passages and
documents with benchmark passages are gone from what follows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerlens.llm.jaccard import similar_documents
from ledgerlens.llm.leaks import benchmark_leaks
from ledgerlens.llm.packing import pack_documents
from ledgerlens.llm.quality import quality
from ledgerlens.llm.repeats import remove_repeats
from ledgerlens.session import new_work_dir
from ledgerlens.tables import read_table


def _whole(docs: DataFrame, *columns: str) -> DataFrame:
    """The columns an operator reads, beside the whole row, whose names then cannot clash."""
    return docs.select(F.struct("*").alias("row"), *columns)


def keep_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop the documents that the quality rules reject."""
    return quality(_whole(docs, "text", "lang")).where("quality.kept").select("row.*")


def keep_one_of_similar(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the first document of each group that shares 80 % of its five-word shingles."""
    key = {"doc": F.coalesce(F.col("doc_id").cast("long"), F.lit((1 << 63) - 1)), "checksum": F.crc32(F.coalesce("text", F.lit("")))}
    keepers = similar_documents(docs).where("keeper").select("doc", "checksum")
    rows = docs.select(F.struct("*").alias("row"), *[c.alias(k) for k, c in key.items()])
    return rows.join(keepers, ["doc", "checksum"], "left_semi").dropDuplicates(["doc", "checksum"]).select("row.*")


def cut_repeats(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Cut passages of 100 bytes or more that an earlier document has; a character that a
    cut would split goes too."""
    found = remove_repeats(_whole(docs, "doc_id", "text"))
    swap = lambda c, old, new: F.replace(c, F.lit(old), F.lit(new))
    # replacement characters of the text itself are escaped while those of broken bytes go
    escaped = swap(swap(F.col("repeats.kept").cast("string"), "\x01", "\x01a"), "\ufffd", "\x01b")
    whole = swap(F.make_valid_utf8(escaped), "\ufffd", "")
    text = F.when(F.col("text").isNotNull(), swap(swap(whole, "\x01b", "\ufffd"), "\x01a", "\x01"))
    new = {"text": text} | ({"n_chars": F.length(text).cast(docs.schema["n_chars"].dataType)} if "n_chars" in docs.columns else {})
    return found.select(*[new.get(c, F.col("row")[c]).alias(c) for c in docs.columns])


def drop_leaks(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop the documents that hold a benchmark passage."""
    benchmark = read_table(spark, sf_dir, "benchmark")
    return benchmark_leaks(_whole(docs, "text"), benchmark).where("coalesce(size(leaks), 0) <= 0").select("row.*")


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack what is left into sequences of 2048 tokens."""
    return pack_documents(docs)


STAGES = [
    ("quality rules", keep_quality),
    ("similar documents", keep_one_of_similar),
    ("repeated passages", cut_repeats),
    ("benchmark leaks", drop_leaks),
    ("packing", pack),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to ``documents``; each result is written to the shared folder and read again."""
    docs, work = read_table(spark, sf_dir, "documents"), new_work_dir(spark, "pipeline")
    for i, (_, stage) in enumerate(STAGES):
        stage(spark, docs, sf_dir).write.parquet(f"{work}/{i}")
        docs = spark.read.parquet(f"{work}/{i}")
    return docs
