"""Pack requests: member lists and their resolution to companies."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerlens.functions.text import split_ticker_list


def peer_set(pack_requests: DataFrame) -> DataFrame:
    """request_id, pos, ticker: pos 0 is the target upper-cased (white space kept),
    then the cleaned peers in list order, repeats and self-references kept."""
    members = F.concat(F.array(F.upper("target")), split_ticker_list(F.col("peers")))
    return pack_requests.select("request_id", F.posexplode(members).alias("pos", "ticker")).select(
        "request_id", F.col("pos").cast("int").alias("pos"), "ticker"
    )


def ticker_resolve(members: DataFrame, companies: DataFrame) -> DataFrame:
    """Each member with the cik whose stored ticker equals it exactly, else NULL.

    Stored tickers are unique (the upsert guarantees it), so this is a lookup.
    """
    return members.join(companies.select("ticker", "cik"), "ticker", "left").select(
        "request_id", "pos", "ticker", "cik"
    )


def unknown_tickers(members: DataFrame, companies: DataFrame) -> DataFrame:
    """Members without a company, with their role (target for pos 0, else peer)."""
    return members.join(companies.select("ticker"), "ticker", "left_anti").select(
        "request_id", "pos", "ticker",
        F.when(F.col("pos") == 0, F.lit("target")).otherwise(F.lit("peer")).alias("role"),
    )


def member_tickers(members: DataFrame) -> DataFrame:
    return members.select("ticker").distinct()
