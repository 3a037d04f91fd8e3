"""Statement views over the line-coalesced facts: wide histories, latest annual
lines, period-end listings, opt-in summed debt and quarterly gaps."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from ledgerlens.operators.facts import with_period
from ledgerlens.operators.resolution import latest_per_end
from ledgerlens.sources.mappings import DEFAULT_MAPPING

# The debt tags of the standard mapping, in priority order.
DEBT_TAGS = ["DebtCurrent", "LongTermDebtCurrent", "LongTermDebtNoncurrent"]


def statement_history(coalesced: DataFrame, lines: list[str]) -> DataFrame:
    """One row per (cik, period, period_end) with a value; one column per line, NULL
    where that line has none.  The line list is passed so the pivot needs no extra job."""
    return coalesced.groupBy("cik", "period", "period_end").pivot("line", lines).agg(F.max("val"))


def latest_annual_lines(coalesced: DataFrame) -> DataFrame:
    """Newest FY value per company and line, with its tag and unit."""
    fy = coalesced.where(F.col("period") == "FY")
    return fy.groupBy("cik", "line").agg(
        F.max_by(F.struct("period_end", "val", "tag", "unit"), F.col("period_end")).alias("w")
    ).select("cik", "line", "w.period_end", "w.val", "w.tag", "w.unit")


def period_ends(facts: DataFrame, period_forms=None) -> DataFrame:
    """Distinct period ends per company and period kind, recency 1 for the newest."""
    ends = with_period(facts, period_forms).select("cik", "period", "period_end").distinct()
    w = Window.partitionBy("cik", "period").orderBy(F.col("period_end").desc())
    return ends.withColumn("recency", F.dense_rank().over(w).cast("int"))


def summed_total_debt(facts: DataFrame, unit_ranks: DataFrame, mapping_name: str = DEFAULT_MAPPING) -> DataFrame:
    """Sum of all resolved debt tags per period end, beside the first-by-priority value."""
    debt = facts.where((F.col("taxonomy") == "us-gaap") & F.col("tag").isin(*DEBT_TAGS))
    resolved = latest_per_end(debt, unit_ranks, mapping_name)
    order = F.array_position(F.array(*[F.lit(t) for t in DEBT_TAGS]), F.col("tag"))
    return resolved.groupBy("cik", "period", "period_end").agg(
        F.sum("val").alias("debt_sum"),
        F.count("*").cast("int").alias("n_tags"),
        (F.countDistinct("unit") > 1).alias("mixed_units"),
        F.min_by("val", order).alias("first_debt"),
    )


def quarter_gaps(coalesced: DataFrame, min_days: int = 200) -> DataFrame:
    """Consecutive quarterly revenue period ends more than ``min_days`` apart."""
    rev = coalesced.where((F.col("period") == "Q") & (F.col("line") == "revenue")).select("cik", "period_end")
    w = Window.partitionBy("cik").orderBy("period_end")
    return (
        rev.withColumn("prev_end", F.lag("period_end").over(w))
        .where(F.col("prev_end").isNotNull())
        .select("cik", "prev_end", F.col("period_end").alias("next_end"),
                F.datediff("period_end", "prev_end").cast("int").alias("days"))
        .where(F.col("days") > min_days)
    )
