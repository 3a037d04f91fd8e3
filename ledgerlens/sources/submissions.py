"""Submissions documents, kept uninterpreted as VARIANT and keyed by company."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerlens.sources.companyfacts import CIK_FILE


def submissions_scan(docs: DataFrame) -> DataFrame:
    """file_name, landed_at, cik (from the name, else the body's cik field), doc."""
    doc = F.try_parse_json("body")
    file_cik = F.regexp_extract("file_name", CIK_FILE, 1)
    staged = docs.select("file_name", "landed_at", doc.alias("doc"))
    body_cik = F.try_variant_get("doc", "$.cik", "string")
    return staged.select(
        "file_name", "landed_at",
        F.coalesce(
            F.when(file_cik != "", file_cik.cast("long")),
            F.when(F.trim(body_cik).rlike(r"^\d+$"), F.trim(body_cik).try_cast("long")),
        ).alias("cik"),
        "doc",
    )
