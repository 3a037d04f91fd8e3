"""What a switch to another tag mapping would do to the statements of every company."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerlens.operators.facts import effective_filed, with_period
from ledgerlens.operators.resolution import GROUP, UNLISTED_UNIT_RANK
from ledgerlens.sources.mappings import DEFAULT_UNITS, mapping_rules, unit_rank_table

SIDES = ("old", "new")


def both_rules(tag_mappings: DataFrame, names: tuple[str, str]) -> DataFrame:
    """The rules of two mappings: side, line, priority, taxonomy, tag.  A name without rules is refused."""
    rules = [mapping_rules(tag_mappings, name).withColumn("side", F.lit(side)) for side, name in zip(SIDES, names)]
    for name, of_one in zip(names, rules):
        if of_one.isEmpty():
            raise ValueError(f"unknown or empty mapping {name!r}")
    return rules[0].unionByName(rules[1]).select("side", "line", "priority", "taxonomy", "tag")


def both_unit_ranks(unit_ranks: DataFrame, names: tuple[str, str]) -> DataFrame:
    """unit, old_rank, new_rank: the unit preferences of two mappings, those of one that lists none being US dollars."""
    ranks = []
    for side, name in zip(SIDES, names):
        own = unit_rank_table(unit_ranks, name)
        if own.isEmpty():
            own = unit_ranks.sparkSession.createDataFrame([(u, i) for i, u in enumerate(DEFAULT_UNITS)], "unit string, unit_rank int")
        ranks.append(own.withColumnRenamed("unit_rank", f"{side}_rank"))
    return ranks[0].join(ranks[1], "unit", "full")


def _latest(side: str) -> Column:
    """The value that restatement resolution keeps under one side's unit preferences."""
    unit_rank = F.coalesce(f"{side}_rank", F.lit(UNLISTED_UNIT_RANK))
    order = F.struct(effective_filed(), -unit_rank, F.col("accn").isNotNull(), F.coalesce("accn", F.lit("")),
                     -F.col("batch_id"), -F.col("src_pos"))
    return F.max_by("val", order).alias(side)


def mapping_change_impact(facts: DataFrame, tag_mappings: DataFrame, unit_ranks: DataFrame,
                          old_mapping: str, new_mapping: str) -> DataFrame:
    """Statement values that would appear, vanish or change: one row per company, period
    kind, line and period end whose value differs between two mappings.

    ``facts`` are accepted facts, of the concepts that either mapping uses at least.  Both
    mappings are resolved side by side, so the facts are read and shuffled once.
    """
    names = (old_mapping, new_mapping)
    valued = with_period(facts).where(F.col("val").isNotNull()).join(both_unit_ranks(unit_ranks, names), "unit", "left")
    resolved = valued.groupBy(*GROUP).agg(*map(_latest, SIDES))
    mapped = resolved.join(both_rules(tag_mappings, names), ["taxonomy", "tag"])
    first = lambda side: F.min_by(F.struct(F.col(side).alias("val"), "tag"), F.when(F.col("side") == side, F.col("priority"))).alias(side)
    lines = mapped.groupBy("cik", "period", "line", "period_end").agg(*map(first, SIDES))
    change = (
        F.when(F.col("old").isNull(), "added").when(F.col("new").isNull(), "removed")
        .when(F.col("old.val") != F.col("new.val"), "changed")
    )
    return lines.withColumn("change", change).where("change IS NOT NULL").select(
        "cik", "period", "line", "period_end", "change", F.col("old.val").alias("old_val"), F.col("old.tag").alias("old_tag"),
        F.col("new.val").alias("new_val"), F.col("new.tag").alias("new_tag"))
