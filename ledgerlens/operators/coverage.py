"""Completeness of the facts store against the companies' own filing lists."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerlens.functions.dates import parse_strict_date
from ledgerlens.operators.facts import DEFAULT_PERIOD_FORMS

REPORT_FORMS = sorted(form for forms in DEFAULT_PERIOD_FORMS.values() for form in forms)


def filing_lists(submissions: DataFrame) -> DataFrame:
    """(cik, filings, since): the recent filings of each company's latest readable document,
    and the oldest filing date there."""
    recent = lambda name: F.coalesce(
        F.try_variant_get("doc", f"$.filings.recent.{name}", "array<string>"), F.array().cast("array<string>"))
    lists = submissions.where("cik IS NOT NULL AND doc IS NOT NULL").select(
        "cik", F.struct("landed_at", "file_name").alias("at"),
        F.arrays_zip(recent("accessionNumber").alias("accn"), recent("form").alias("form"), recent("filingDate").alias("date")).alias("filings"))
    latest = lists.groupBy("cik").agg(F.max_by("filings", "at").alias("filings"))
    return latest.withColumn("since", F.array_min(F.transform("filings", lambda x: parse_strict_date(x["date"]))))


def filing_coverage(submissions: DataFrame, filings: DataFrame) -> DataFrame:
    """One row per annual or quarterly report that a company lists or the store holds:
    ``stored`` if both, ``missing`` if only listed, ``unlisted`` if only stored.

    ``submissions`` are scanned documents, ``filings`` the store's filing index.  Lists
    only reach back to their oldest filing, so stored filings before it are no finding.
    """
    lists = filing_lists(submissions)
    listed = lists.select("cik", F.posexplode("filings").alias("place", "f")).where("f.accn != ''").groupBy(
        "cik", F.col("f.accn").alias("accn")).agg(F.min(F.struct("place", "f")).alias("first")).select(
        "cik", "accn", F.col("first.f.form").alias("form"), parse_strict_date(F.col("first.f.date")).alias("filed"), F.lit(True).alias("is_listed"))
    stored = filings.join(lists.select("cik", "since"), "cik").select("cik", "accn", "forms", "first_filed", "n_facts", "since")
    both = listed.join(stored, ["cik", "accn"], "full")
    reports = F.when(F.col("is_listed"), F.col("form").isin(REPORT_FORMS)).otherwise(
        F.arrays_overlap("forms", F.array(*map(F.lit, REPORT_FORMS))) & (F.col("first_filed") >= F.col("since")))
    status = F.when(F.col("is_listed").isNull(), "unlisted").when(F.col("n_facts").isNull(), "missing").otherwise("stored")
    return both.where(reports).select(
        "cik", "accn", status.alias("status"), "form", F.when(F.col("is_listed"), F.col("filed")).otherwise(F.col("first_filed")).alias("filed"),
        F.coalesce("n_facts", F.lit(0)).cast("long").alias("n_facts"))
