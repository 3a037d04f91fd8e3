"""Trailing KPIs from quarterly statement lines.

"Trailing" follows the filings, not the calendar: the newest four (or fewer)
10-Q values of a line are summed, without deriving fourth quarters or checking
gaps.  Operating income and D&A each use their own newest dates, as do the cash
and debt balances.  ``calendar_ttm`` offers the calendar-true alternative.

All KPIs come from one window and one aggregate over the line-coalesced rows,
which are already hash-clustered on ``cik``: no further shuffle.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

TRAILING_N = 4
KPI_COLUMNS = ["ttm_revenue", "ttm_ebitda", "cash", "total_debt"]
TTM_LINES = ["revenue", "operating_income", "da"]
BALANCE_LINES = ["cash", "total_debt"]


def quarterly_lines(coalesced: DataFrame, lines=None) -> DataFrame:
    q = coalesced.where(F.col("period") == "Q")
    if lines is not None:
        q = q.where(F.col("line").isin(*lines))
    return q


def ranked_quarters(coalesced: DataFrame, lines=None, keys=("cik",)) -> DataFrame:
    """Quarterly line values with ``rank`` 1 for the newest period end per (keys, line)."""
    w = Window.partitionBy(*keys, "line").orderBy(F.col("period_end").desc())
    return quarterly_lines(coalesced, lines).withColumn("rank", F.row_number().over(w))


def trailing_values(coalesced: DataFrame, n: int = TRAILING_N) -> DataFrame:
    """The newest ``n`` quarterly values per company and line (rank 1 = newest)."""
    if n < 1:
        raise ValueError("n must be at least 1")
    return ranked_quarters(coalesced).where(F.col("rank") <= n).select(
        "cik", "line", F.col("rank").cast("int").alias("rank"), "period_end", "val"
    )


def _line_sum(line: str, n: int = TRAILING_N):
    return F.sum(F.when((F.col("line") == line) & (F.col("rank") <= n), F.col("val")))


def _line_latest(line: str, col: str = "val"):
    return F.max(F.when((F.col("line") == line) & (F.col("rank") == 1), F.col(col)))


def kpi_aggregates(keys=("cik",)):
    """The KPI aggregate expressions over ranked quarterly rows."""
    return [
        _line_sum("revenue").alias("ttm_revenue"),
        (_line_sum("operating_income") + _line_sum("da")).alias("ttm_ebitda"),
        _line_latest("cash").alias("cash"),
        _line_latest("total_debt").alias("total_debt"),
    ]


def company_kpis(coalesced: DataFrame, keys=("cik",)) -> DataFrame:
    """The four KPIs per company (per ``keys``) that has any quarterly KPI line."""
    ranked = ranked_quarters(coalesced, TTM_LINES + BALANCE_LINES, keys).where(
        F.col("rank") <= TRAILING_N
    )
    return ranked.groupBy(*keys).agg(*kpi_aggregates(keys))


def ttm_revenue(coalesced: DataFrame) -> DataFrame:
    return (
        trailing_values(coalesced).where(F.col("line") == "revenue")
        .groupBy("cik").agg(F.sum("val").alias("ttm_revenue"))
    )


def ttm_ebitda(coalesced: DataFrame) -> DataFrame:
    t = trailing_values(coalesced).where(F.col("line").isin("operating_income", "da"))
    return (
        t.groupBy("cik")
        .agg(
            F.sum(F.when(F.col("line") == "operating_income", F.col("val"))).alias("oi"),
            F.sum(F.when(F.col("line") == "da", F.col("val"))).alias("da"),
        )
        .where(F.col("oi").isNotNull() & F.col("da").isNotNull())
        .select("cik", (F.col("oi") + F.col("da")).alias("ttm_ebitda"))
    )


def latest_balances(coalesced: DataFrame) -> DataFrame:
    ranked = ranked_quarters(coalesced, BALANCE_LINES).where(F.col("rank") == 1)
    return ranked.groupBy("cik").agg(
        _line_latest("cash").alias("cash"),
        _line_latest("cash", "period_end").alias("cash_end"),
        _line_latest("total_debt").alias("total_debt"),
        _line_latest("total_debt", "period_end").alias("debt_end"),
    )


def ttm_window_detail(coalesced: DataFrame, n: int = TRAILING_N) -> DataFrame:
    t = trailing_values(coalesced, n).where(F.col("line").isin(*TTM_LINES))
    return t.groupBy("cik", "line").agg(
        F.count("*").cast("int").alias("n_used"),
        F.min("period_end").alias("first_end"),
        F.max("period_end").alias("last_end"),
        F.sum("val").alias("total"),
    ).select(
        "cik", "line", "n_used", "first_end", "last_end",
        F.datediff("last_end", "first_end").cast("int").alias("span_days"), "total",
    )


def kpi_table(companies: DataFrame, coalesced: DataFrame) -> DataFrame:
    """KPIs for every company of the directory; companies without quarterly data get NULLs."""
    return companies.select("cik", "ticker").join(company_kpis(coalesced), "cik", "left").select(
        "cik", "ticker", *KPI_COLUMNS
    )
