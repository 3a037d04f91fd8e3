"""Reading the landed input tables by name from a folder of Parquet files."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

INPUT_TABLES = (
    "fact_rows",
    "companyfacts_docs",
    "submissions_docs",
    "ticker_directory",
    "quote_payloads",
    "pack_requests",
    "lbo_scenarios",
    "tag_mappings",
    "unit_ranks",
)


def table_path(source_dir: str, name: str) -> str:
    return f"{source_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, source_dir: str, name: str) -> DataFrame:
    """Read one landed table; Parquet keeps the declared schema, nothing is inferred."""
    return spark.read.parquet(table_path(source_dir, name))


class Tables:
    """Lazy accessor for the input tables of one folder."""

    def __init__(self, spark: SparkSession, source_dir: str):
        self.spark = spark
        self.source_dir = source_dir

    def __getattr__(self, name: str) -> DataFrame:
        if name in INPUT_TABLES:
            return read_table(self.spark, self.source_dir, name)
        raise AttributeError(name)
