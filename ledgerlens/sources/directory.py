"""Ticker directory landings: one row per directory entry, values as delivered."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def ticker_directory_scan(ticker_directory: DataFrame) -> DataFrame:
    """landed_at, entry_pos (the entry key as an integer), cik, ticker, name.

    Nothing is dropped or merged: repeated ciks and blank tickers all stay.
    """
    return ticker_directory.select(
        "landed_at",
        F.col("entry_key").try_cast("long").alias("entry_pos"),
        F.col("cik_str").cast("long").alias("cik"),
        "ticker",
        F.col("title").alias("name"),
    )
