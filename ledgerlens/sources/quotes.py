"""Vendor quote payloads: alias picking and typing, and the latest-quote snapshot.

A payload is JSON ``{ticker, fast_info: {...}, info: {...}}``.  Each field is
taken from the first *truthy* alias (absent, null, false, 0 and '' are falsy;
if none is truthy the last alias is used as it is), and only then converted,
so a non-numeric first alias gives NULL rather than falling through.  Payloads
are parsed once into VARIANT and read JVM-side.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerlens.functions.numbers import first_truthy, json_to_double, json_truthy

# Vendor alias keys, in the order they are tried.
PRICE_ALIASES = ["last_price", "lastPrice", "regularMarketPrice", "regular_market_price"]
MARKET_CAP_ALIASES = ["market_cap", "marketCap"]
CURRENCY_ALIASES = ["currency", "currencySymbol", "currency_code"]

QUOTE_FIELDS = ["price", "market_cap", "currency", "ev", "ttm_revenue", "ttm_ebitda"]


def _member(v: Column, *path: str) -> Column:
    json_path = "$" + "".join(f"['{p}']" for p in path)
    return F.try_variant_get(v, json_path, "variant")


def _pick(aliases: list[str], parent: str) -> Column:
    return first_truthy([F.col(f"_{parent}_{a}") for a in aliases])


def normalize_payloads(df: DataFrame, payload_col: str = "payload") -> DataFrame:
    """Add the six typed quote fields computed from ``payload_col``.

    The payload is parsed once; alias values are pulled out, picked and converted
    in successive projections so that no parse is repeated per alias.
    """
    parsed = F.try_parse_json(F.col(payload_col))
    staged = df.withColumn("_pv", parsed).withColumn(
        "_v", F.when(F.schema_of_variant("_pv").startswith("OBJECT"), F.col("_pv"))
    )
    fast = PRICE_ALIASES + MARKET_CAP_ALIASES + CURRENCY_ALIASES
    staged = staged.select(
        "*",
        *[_member(F.col("_v"), "fast_info", a).alias(f"_fast_info_{a}") for a in fast],
        *[_member(F.col("_v"), "info", a).alias(f"_info_{a}") for a in ("enterpriseValue", "totalRevenue", "ebitda")],
    )
    staged = staged.select(
        "*",
        _pick(PRICE_ALIASES, "fast_info").alias("_price_v"),
        _pick(MARKET_CAP_ALIASES, "fast_info").alias("_mcap_v"),
        _pick(CURRENCY_ALIASES, "fast_info").alias("_cur_v"),
    )
    staged = staged.select(
        "*",
        json_to_double(F.col("_price_v")).alias("price"),
        json_to_double(F.col("_mcap_v")).alias("market_cap"),
        F.try_variant_get(F.col("_cur_v"), "$", "string").alias("currency"),
        json_truthy(F.col("_info_enterpriseValue")).alias("_ev_truthy"),
        json_to_double(F.col("_info_enterpriseValue")).alias("_ev_value"),
        json_to_double(F.col("_info_totalRevenue")).alias("ttm_revenue"),
        json_to_double(F.col("_info_ebitda")).alias("ttm_ebitda"),
    )
    staged = staged.withColumn("ev", F.when(F.col("_ev_truthy"), F.col("_ev_value")).otherwise(F.col("market_cap")))
    return staged.drop(*[c for c in staged.columns if c.startswith("_")])


def quote_normalize(quote_payloads: DataFrame) -> DataFrame:
    """One typed quote per payload row, repeats kept."""
    return normalize_payloads(
        quote_payloads.select(F.upper("ticker").alias("ticker"), "fetched_at", "payload")
    ).select("ticker", "fetched_at", *QUOTE_FIELDS)


def latest_payloads(quote_payloads: DataFrame) -> DataFrame:
    """Per upper-cased ticker, the payload with the latest fetch (ties: payload text sorting last)."""
    return quote_payloads.groupBy(F.upper("ticker").alias("ticker")).agg(
        F.max(F.struct("fetched_at", "payload")).alias("w")
    ).select("ticker", "w.fetched_at", "w.payload")


def quote_snapshot(quote_payloads: DataFrame) -> DataFrame:
    """The current typed quote per ticker: ticker, fetched_at and the six fields."""
    return quote_normalize(latest_payloads(quote_payloads))
