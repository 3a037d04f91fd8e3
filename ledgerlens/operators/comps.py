"""Trading comps: quotes, fallback fundamentals, enterprise value and multiples.

Per-ticker measures are computed once for the distinct member tickers of all
requests, then joined back to every request's ordered member list, so a ticker
that appears in many packs is priced once.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerlens.functions.numbers import safe_div

COMPS_VALUE_COLUMNS = [
    "price", "market_cap", "ev", "ttm_revenue", "ttm_ebitda", "ev_revenue", "ev_ebitda",
]


def member_quotes(tickers: DataFrame, quotes: DataFrame) -> DataFrame:
    """Exactly one quote per ticker; tickers without a payload get NULLs."""
    return tickers.join(
        quotes.select("ticker", "price", "market_cap", "currency", "ev", "ttm_revenue", "ttm_ebitda"),
        "ticker", "left",
    )


def member_measures(tickers: DataFrame, companies: DataFrame, kpis: DataFrame, quotes: DataFrame) -> DataFrame:
    """Per distinct ticker: company, KPIs, quote, filled fundamentals, EV and multiples.

    ``kpis`` is keyed by cik.  Revenue and EBITDA come from the filings when
    present (zero included) and otherwise from the vendor quote, each on its
    own.  EV is always market cap + debt - cash, missing debt or cash counting
    as zero; the vendor's own EV is not used.
    """
    q = quotes.select(
        "ticker", "price", "market_cap", "currency",
        F.col("ttm_revenue").alias("q_revenue"), F.col("ttm_ebitda").alias("q_ebitda"),
    )
    k = kpis.select(
        "cik", F.col("ttm_revenue").alias("k_revenue"), F.col("ttm_ebitda").alias("k_ebitda"),
        "cash", "total_debt",
    )
    base = (
        tickers.join(companies.select("ticker", "cik"), "ticker", "left")
        .join(k, "cik", "left")
        .join(q, "ticker", "left")
    )

    def source(kpi, quote):
        return F.when(F.col(kpi).isNotNull(), F.lit("filings")).when(F.col(quote).isNotNull(), F.lit("quote"))

    ev = F.col("market_cap") + F.coalesce("total_debt", F.lit(0.0)) - F.coalesce("cash", F.lit(0.0))
    return (
        base.select(
            "ticker", "cik", "price", "market_cap", "currency", "cash", "total_debt",
            F.coalesce("k_revenue", "q_revenue").alias("ttm_revenue"),
            source("k_revenue", "q_revenue").alias("revenue_source"),
            F.coalesce("k_ebitda", "q_ebitda").alias("ttm_ebitda"),
            source("k_ebitda", "q_ebitda").alias("ebitda_source"),
            ev.alias("ev"),
        )
        .withColumn("ev_revenue", safe_div(F.col("ev"), F.col("ttm_revenue")))
        .withColumn("ev_ebitda", safe_div(F.col("ev"), F.col("ttm_ebitda")))
    )


def fundamentals_fallback(measures: DataFrame) -> DataFrame:
    return measures.select("ticker", "ttm_revenue", "revenue_source", "ttm_ebitda", "ebitda_source")


def enterprise_value(measures: DataFrame) -> DataFrame:
    return measures.select("ticker", "market_cap", "cash", "total_debt", "ev")


def valuation_multiples(measures: DataFrame) -> DataFrame:
    return measures.select("ticker", "ev", "ttm_revenue", "ttm_ebitda", "ev_revenue", "ev_ebitda")


def comps_table(resolved_members: DataFrame, measures: DataFrame) -> DataFrame:
    """One row per member of every request whose target has a company, in pos order."""
    targets = resolved_members.where((F.col("pos") == 0) & F.col("cik").isNotNull()).select(
        "request_id", F.col("ticker").alias("target")
    )
    return (
        resolved_members.join(targets, "request_id")
        .join(measures.drop("cik"), "ticker", "left")
        .select("request_id", "target", "pos", "ticker", *COMPS_VALUE_COLUMNS)
    )


def comps_completeness(comps: DataFrame) -> DataFrame:
    """Per request: members missing trailing revenue or EBITDA, and whether it passed."""
    incomplete = F.col("ttm_revenue").isNull() | F.col("ttm_ebitda").isNull()
    return comps.groupBy("request_id", "target").agg(
        F.count_if(incomplete).cast("int").alias("n_incomplete"),
        F.transform(
            F.array_sort(F.collect_list(F.when(incomplete, F.struct("pos", "ticker")))),
            lambda s: s["ticker"],
        ).alias("incomplete_tickers"),
    ).withColumn("passed", F.col("n_incomplete") == 0)


def comps_peer_summary(comps: DataFrame) -> DataFrame:
    """Target multiples beside the peers' medians (mean of the middle two when even)."""
    peer = F.col("pos") >= 1
    return comps.groupBy("request_id").agg(
        F.max(F.when(F.col("pos") == 0, F.col("ev_revenue"))).alias("target_ev_revenue"),
        F.max(F.when(F.col("pos") == 0, F.col("ev_ebitda"))).alias("target_ev_ebitda"),
        F.count(F.when(peer, F.col("ev_revenue"))).cast("int").alias("n_ev_revenue"),
        F.median(F.when(peer, F.col("ev_revenue"))).alias("median_ev_revenue"),
        F.count(F.when(peer, F.col("ev_ebitda"))).cast("int").alias("n_ev_ebitda"),
        F.median(F.when(peer, F.col("ev_ebitda"))).alias("median_ev_ebitda"),
    )


def comps_currency_check(comps: DataFrame, measures: DataFrame, revenue_units: DataFrame) -> DataFrame:
    """Comps rows whose quote currency is not exactly USD or whose trailing revenue
    values carry a unit other than USD; ``revenue_units`` is (cik, revenue_units)."""
    m = measures.select("ticker", "cik", F.col("currency").alias("quote_currency")).join(
        revenue_units, "cik", "left"
    ).select(
        "ticker", "quote_currency",
        F.coalesce("revenue_units", F.array().cast("array<string>")).alias("revenue_units"),
    )
    flagged = ~F.coalesce(F.col("quote_currency") == "USD", F.lit(False)) | F.exists(
        "revenue_units", lambda u: u != "USD"
    )
    return comps.select("request_id", "pos", "ticker").join(m, "ticker", "left").where(flagged).select(
        "request_id", "pos", "ticker", "quote_currency", "revenue_units"
    )


def trailing_revenue_units(trailing: DataFrame, coalesced_q: DataFrame) -> DataFrame:
    """(cik, revenue_units): sorted distinct units of the values trailing revenue sums."""
    used = trailing.where(F.col("line") == "revenue").join(
        coalesced_q.where(F.col("line") == "revenue").select("cik", "period_end", "unit"),
        ["cik", "period_end"],
    )
    return used.groupBy("cik").agg(F.array_sort(F.collect_set("unit")).alias("revenue_units"))


QUANTILES = (0.1, 0.25, 0.5, 0.75, 0.9)


def multiple_quantiles(measures: DataFrame, quantiles=QUANTILES, accuracy: int = 10_000) -> DataFrame:
    """Approximate quantiles of EV/Revenue and EV/EBITDA over the universe.

    ``percentile_approx`` keeps a bounded sketch per partition (rank error at most
    n / accuracy), so the universe is never gathered in one place.
    """
    qs = list(quantiles)
    long = measures.select(
        F.explode(F.array(
            F.struct(F.lit("ev_revenue").alias("multiple"), F.col("ev_revenue").alias("value")),
            F.struct(F.lit("ev_ebitda").alias("multiple"), F.col("ev_ebitda").alias("value")),
        )).alias("m")
    ).select("m.multiple", "m.value").where(F.col("value").isNotNull())
    agg = long.groupBy("multiple").agg(
        F.count("*").alias("n"),
        F.percentile_approx("value", qs, accuracy).alias("values"),
    )
    return agg.select(
        "multiple", "n",
        F.posexplode(F.arrays_zip(F.array(*[F.lit(q) for q in qs]).alias("q"), F.col("values"))),
    ).select("multiple", F.col("col.q").cast("double").alias("q"), "n", F.col("col.values").alias("value"))
