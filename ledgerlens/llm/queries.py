"""The operators of this package over whole tables: each function takes a session and
the folder that holds ``documents``, ``pages``, ``labels`` and ``benchmark`` as Parquet."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerlens.llm.audit import audit_documents
from ledgerlens.llm.jaccard import similar_documents
from ledgerlens.llm.leaks import benchmark_leaks
from ledgerlens.llm.lengths import context_limits, length_histogram
from ledgerlens.llm.licenses import license_notices
from ledgerlens.llm.mixing import mix_sources
from ledgerlens.llm.packing import pack_documents
from ledgerlens.llm.quality import quality
from ledgerlens.llm.repeats import remove_repeats
from ledgerlens.llm.search import ranked_documents
from ledgerlens.llm.toxicity import fit_toxicity, toxicity_score
from ledgerlens.llm.urls import fit_addresses, labelled_addresses, url_verdict
from ledgerlens.llm.warc import read_archive, write_archive
from ledgerlens.session import new_work_dir
from ledgerlens.tables import read_table

#: Explicit URL rules: verdict, host, path.
URL_RULES = [
    ("block", "net", "/"),
    ("allow", "example.net", "/en/"),
    ("block", "example.com", "/de/"),
    ("allow", "org", "/fr/"),
]


def toxicity_scores(spark: SparkSession, source_dir: str) -> DataFrame:
    """Toxicity of every document.  A fifth of the ids is held out from training, so that
    the scores of those documents show how well the model does on new text."""
    docs, labels = (read_table(spark, source_dir, t) for t in ("documents", "labels"))
    held_out = F.coalesce(F.crc32(F.col("doc_id").cast("string")) % 5 == 0, F.lit(False))
    model = fit_toxicity(docs, labels.where(~held_out))
    scored = docs.select("doc_id", held_out.alias("held_out"), toxicity_score(model).alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= 0.5).cast("int"))


def found_licenses(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every license notice in the documents."""
    return license_notices(read_table(spark, source_dir, "documents"))


def archived_pages(spark: SparkSession, source_dir: str) -> DataFrame:
    """Write all pages to a web archive and read its records back through the index."""
    folder = new_work_dir(spark, "archive")
    write_archive(read_table(spark, source_dir, "pages"), folder)
    return read_archive(spark, folder).select(
        "page_id", "payload_bytes", "payload_digest", "record_type", "refers_to", "url")


def packed_documents(spark: SparkSession, source_dir: str) -> DataFrame:
    """All documents in sequences of 2048 tokens, one row per piece with a checksum of its ids."""
    pieces = pack_documents(read_table(spark, source_dir, "documents"), markers=True)
    return pieces.select("doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset")


def similar_groups(spark: SparkSession, source_dir: str) -> DataFrame:
    """Groups of documents that share 85 % of their four-word shingles."""
    groups = similar_documents(read_table(spark, source_dir, "documents"), width=4, percent=85)
    return groups.select("doc_id", "n_shingles", "component_id")


def removed_repeats(spark: SparkSession, source_dir: str) -> DataFrame:
    """What is left of every document without passages of 100 bytes that start earlier."""
    docs = remove_repeats(read_table(spark, source_dir, "documents").select("doc_id", "text"))
    n_bytes = F.coalesce(F.octet_length("text"), F.lit(0)).cast("long")
    return docs.select(
        "doc_id", n_bytes.alias("n_bytes"), (n_bytes - F.octet_length("repeats.kept")).alias("n_removed"),
        F.size("repeats.spans").cast("long").alias("n_spans"), F.sha2("repeats.kept", 256).alias("kept_sha256"))


def quality_rules(spark: SparkSession, source_dir: str) -> DataFrame:
    """Counts, language distances and verdict of every document."""
    docs = quality(read_table(spark, source_dir, "documents").select("doc_id", "text", "lang"))
    return docs.select("doc_id", "quality.*")


def url_verdicts(spark: SparkSession, source_dir: str) -> DataFrame:
    """Whether to keep every page, by its URL alone."""
    verdict = url_verdict(F.col("url"), URL_RULES, fit_addresses(labelled_addresses()))
    return read_table(spark, source_dir, "pages").select("page_id", *[c.alias(name) for name, c in verdict.items()])


def token_counts(spark: SparkSession, source_dir: str) -> DataFrame:
    """What every context limit keeps and loses of the documents, in tokens."""
    histogram = new_work_dir(spark, "lengths")  # written, since it is read twice and every text is encoded for it
    length_histogram(read_table(spark, source_dir, "documents")).write.parquet(histogram)
    return context_limits(spark.read.parquet(histogram))


def leaked_items(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every benchmark passage in the documents."""
    docs, benchmark = (read_table(spark, source_dir, t) for t in ("documents", "benchmark"))
    return benchmark_leaks(docs.select("doc_id", "text"), benchmark).select("doc_id", F.explode("leaks").alias("leak")).select("doc_id", "leak.*")


def filter_audit(spark: SparkSession, source_dir: str) -> DataFrame:
    """What each of five document filters removes in every order, per source."""
    return audit_documents(*(read_table(spark, source_dir, t) for t in ("documents", "labels")))


def searched_items(spark: SparkSession, source_dir: str) -> DataFrame:
    """The ten documents that match each benchmark item best."""
    return ranked_documents(*(read_table(spark, source_dir, t) for t in ("documents", "benchmark")))


def source_mix(spark: SparkSession, source_dir: str) -> DataFrame:
    """How much of every document a mix of the sources by weights 5, 2 and 1 takes."""
    return mix_sources(read_table(spark, source_dir, "documents")).select(
        "doc_id", "size", "source_size", "target", "taken", "source", "copies")
