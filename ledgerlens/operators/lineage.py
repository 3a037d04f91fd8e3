"""Where the figures of a comps table come from: the filed values and vendor quotes behind them."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerlens.operators.kpis import BALANCE_LINES, TRAILING_N, TTM_LINES, ranked_quarters

SOURCE_COLUMNS = ["item", "rank", "source", "period_end", "val", "tag", "unit", "accn", "filed"]


def filed_sources(measures: DataFrame, coalesced: DataFrame) -> DataFrame:
    """Per ticker: the quarterly values that its trailing sums and balances were taken from.

    A trailing sum that a quote replaced has no filed source, even where one of its
    two lines was filed.
    """
    depth = F.when(F.col("line").isin(*TTM_LINES), TRAILING_N).otherwise(1)
    values = ranked_quarters(coalesced, TTM_LINES + BALANCE_LINES).where(F.col("rank") <= depth)
    used = (
        F.when(F.col("item") == "revenue", F.col("revenue_source") == "filings")
        .when(F.col("item").isin("operating_income", "da"), F.col("ebitda_source") == "filings")
        .otherwise(True)
    )
    tickers = measures.select("ticker", "cik", "revenue_source", "ebitda_source")
    return tickers.join(values.withColumnRenamed("line", "item").withColumn("source", F.lit("filings")), "cik").where(
        used).select("ticker", *SOURCE_COLUMNS)


def quoted_sources(measures: DataFrame) -> DataFrame:
    """Per ticker: the figures that its vendor quote gave, with the quote's currency as unit."""
    given = {
        "price": F.col("price"), "market_cap": F.col("market_cap"),
        "ttm_revenue": F.when(F.col("revenue_source") == "quote", F.col("ttm_revenue")),
        "ttm_ebitda": F.when(F.col("ebitda_source") == "quote", F.col("ttm_ebitda")),
    }
    items = F.explode(F.array(*[F.struct(F.lit(k).alias("item"), v.alias("val")) for k, v in given.items()]))
    return measures.select("ticker", F.col("currency").alias("unit"), items.alias("q")).where("q.val IS NOT NULL").select(
        "ticker", "q.item", F.lit(1).alias("rank"), F.lit("quote").alias("source"), F.lit(None).cast("date").alias("period_end"),
        "q.val", F.lit(None).cast("string").alias("tag"), "unit", F.lit(None).cast("string").alias("accn"),
        F.lit(None).cast("date").alias("filed"))


def comps_lineage(comps: DataFrame, measures: DataFrame, coalesced: DataFrame) -> DataFrame:
    """One row per comps row and source value, from which its revenue, EBITDA and EV can be
    worked out again: sums over ``rank`` for the trailing items, ``market_cap`` plus
    ``total_debt`` less ``cash`` for the enterprise value.

    Sources are found once per ticker and then dealt to every request that lists it.
    """
    sources = filed_sources(measures, coalesced).unionByName(quoted_sources(measures))
    return comps.select("request_id", "pos", "ticker").join(sources, "ticker").select(
        "request_id", "pos", "ticker", *SOURCE_COLUMNS)
