"""Calendar-true quarters: what each quarter of a company was by itself.

Filings report quarters, half years, nine months and years.  Every reported value is an
edge from its first to its last day, and values that follow each other add up.  So a
quarter that was never reported alone is a longer value less the part before it: the
year less nine months, or less whatever reported values make up those nine months.
Nothing depends on calendar months, so fiscal years of 52 or 53 weeks work alike.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from ledgerlens.operators.facts import with_period
from ledgerlens.operators.kpis import TTM_LINES
from ledgerlens.operators.resolution import resolution_key, with_unit_rank

QUARTER_DAYS = (80, 100)
#: The longest part that a year can have before its last quarter, and the most values it is made of.
PART_DAYS, PART_VALUES = 300, 3


def days(start: str, end: str) -> Column:
    """Length of a period, first and last day included."""
    return F.datediff(end, start) + 1


def reported_values(facts: DataFrame, rules: DataFrame, unit_ranks: DataFrame, mapping_name: str = "standard") -> DataFrame:
    """(cik, line, period_start, period_end, val): what was reported for each span of days.

    The highest-priority tag wins, then restatement resolution's order.  Values without a
    start, such as balances, have no span and drop out.
    """
    spans = with_period(facts).where("val IS NOT NULL AND period_start IS NOT NULL AND period_start <= period_end")
    mapped = with_unit_rank(spans, unit_ranks, mapping_name).join(rules, ["taxonomy", "tag"])
    return mapped.groupBy("cik", "line", "period_start", "period_end").agg(
        F.max_by("val", F.struct(-F.col("priority"), resolution_key())).alias("val"))


def parts(values: DataFrame) -> DataFrame:
    """(cik, line, period_start, part_end, part): every span of up to three quarters that
    reported values make up; of several ways the one with the fewest values counts, then the
    one whose first value is longest."""
    first = values.where(days("period_start", "period_end") <= PART_DAYS).select(
        "cik", "line", "period_start", F.col("period_end").alias("part_end"), F.col("val").alias("part"),
        F.struct(F.lit(1).alias("n"), (-days("period_start", "period_end")).alias("first")).alias("rank"))
    following = values.select("cik", "line", F.date_sub("period_start", 1).alias("part_end"), F.col("period_end").alias("next_end"), "val")
    out = longer = first
    for n in range(2, PART_VALUES + 1):
        longer = longer.join(following, ["cik", "line", "part_end"]).where(days("period_start", "next_end") <= PART_DAYS).select(
            "cik", "line", "period_start", F.col("next_end").alias("part_end"), (F.col("part") + F.col("val")).alias("part"),
            F.struct(F.lit(n).alias("n"), F.col("rank.first").alias("first")).alias("rank"))
        out = out.unionByName(longer)
    return out.groupBy("cik", "line", "period_start", "part_end").agg(F.min_by("part", "rank").alias("part"))


def standalone_quarters(values: DataFrame) -> DataFrame:
    """Each quarter's own value: cik, line, quarter_end, quarter_start, val, source.

    A quarter is a period of 80 to 100 days.  ``source`` is reported where a value covers
    just such a period, else derived; of several that end on one day the one that starts
    last counts, then the one from the shortest longer value.
    """
    is_quarter = lambda start, end: days(start, end).between(*QUARTER_DAYS)
    reported = values.where(is_quarter("period_start", "period_end")).select(
        "cik", "line", F.col("period_end").alias("quarter_end"), F.col("period_start").alias("quarter_start"), "val",
        F.lit("reported").alias("source"), F.col("period_start").alias("longer_start"))
    derived = (
        values.where(days("period_start", "period_end") > QUARTER_DAYS[1]).join(parts(values), ["cik", "line", "period_start"])
        .withColumn("quarter_start", F.date_add("part_end", 1)).where(is_quarter("quarter_start", "period_end"))
        .select("cik", "line", F.col("period_end").alias("quarter_end"), "quarter_start", (F.col("val") - F.col("part")).alias("val"),
                F.lit("derived").alias("source"), F.col("period_start").alias("longer_start"))
    )
    best = F.max_by(F.struct("quarter_start", "val", "source"), F.struct("source", "quarter_start", "longer_start")).alias("q")
    return reported.unionByName(derived).groupBy("cik", "line", "quarter_end").agg(best).select(
        "cik", "line", "quarter_end", "q.quarter_start", "q.val", "q.source")


def calendar_ttm(quarters: DataFrame) -> DataFrame:
    """Per company, the newest sums of revenue and EBITDA over four quarters that follow each
    other without a gap, each on its own newest end, and how many of the values were derived."""
    w = Window.partitionBy("cik", "line").orderBy("quarter_end")
    year = w.rowsBetween(-3, 0)
    follows = F.coalesce(F.col("quarter_start") == F.date_add(F.lag("quarter_end").over(w), 1), F.lit(False))
    four = quarters.where(F.col("line").isin(*TTM_LINES)).withColumn("follows", follows).select(
        "cik", "line", F.col("quarter_end").alias("end"), F.sum("val").over(year).alias("ttm"),
        F.count_if(F.col("source") == "derived").over(year).alias("derived"), F.count("*").over(year).alias("n"),
        F.count_if(F.col("follows")).over(w.rowsBetween(-2, 0)).alias("links"),
    ).where("n = 4 AND links = 3")
    total = F.struct("end", "ttm", "derived")
    revenue = four.where("line = 'revenue'").groupBy("cik").agg(F.max(total).alias("revenue"))
    both = four.where("line != 'revenue'").groupBy("cik", "end").agg(
        F.count("*").alias("lines"), F.sum("ttm").alias("ttm"), F.sum("derived").alias("derived")).where("lines = 2")
    ebitda = both.groupBy("cik").agg(F.max(total).alias("ebitda"))
    return revenue.join(ebitda, "cik", "full").select("cik", *[c for k in ("revenue", "ebitda") for c in (
        F.col(f"{k}.end").alias(f"{k}_end"), F.col(f"{k}.ttm").alias(f"ttm_{k}"),
        F.col(f"{k}.derived").cast("int").alias(f"{k}_derived_quarters"))])
