"""Restatement resolution and tag-to-line mapping.

``latest_per_end`` keeps, per company, period kind, concept and period end, the
latest-filed non-null value; ``line_coalesce`` then picks, per statement line, the
highest-priority tag's resolved value.  Both are windows/aggregates keyed by
company, so the feed is shuffled once on ``(cik, taxonomy, tag)`` and the mapped
remainder once on ``cik``.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from ledgerlens.operators.facts import (
    ARRIVAL,
    accepted_facts,
    concept_filter_for,
    effective_filed,
    with_period,
)
from ledgerlens.sources.mappings import DEFAULT_MAPPING, mapping_rules, unit_rank_table

GROUP = ["cik", "period", "taxonomy", "tag", "period_end"]
UNLISTED_UNIT_RANK = 2**31 - 1


def _with_unit_rank(facts: DataFrame, unit_ranks: DataFrame, mapping_name: str) -> DataFrame:
    ranks = unit_rank_table(unit_ranks, mapping_name)
    return facts.join(ranks, "unit", "left").withColumn(
        "unit_rank", F.coalesce("unit_rank", F.lit(UNLISTED_UNIT_RANK))
    )


def resolution_order() -> list[Column]:
    """Latest filing first, then preferred unit, then accession, then arrival."""
    return [
        effective_filed().desc(),
        F.col("unit_rank").asc(),
        F.col("accn").desc_nulls_last(),
        F.col("batch_id").asc(),
        F.col("src_pos").asc(),
    ]


def latest_per_end(
    facts: DataFrame, unit_ranks: DataFrame, mapping_name: str = DEFAULT_MAPPING, period_forms=None
) -> DataFrame:
    """Winner per (cik, period, taxonomy, tag, period_end) among non-null values.

    ``facts`` are accepted facts; unit and start do not split groups.
    """
    ranked = _with_unit_rank(
        with_period(facts, period_forms).where(F.col("val").isNotNull()), unit_ranks, mapping_name
    )
    w = Window.partitionBy(*GROUP).orderBy(*resolution_order())
    return (
        ranked.withColumn("_rn", F.row_number().over(w))
        .where(F.col("_rn") == 1)
        .select(*GROUP, "unit", "val", "accn", "filed", "form", *ARRIVAL)
    )


def latest_fact_for_period(facts: DataFrame, period_forms=None) -> DataFrame:
    """Newest fact per (cik, period, taxonomy, tag, unit, period_end); NULL values kept,
    NULL filing dates and accessions ranked first."""
    w = Window.partitionBy("cik", "period", "taxonomy", "tag", "unit", "period_end").orderBy(
        F.col("filed").desc_nulls_first(), F.col("accn").desc_nulls_first(), *ARRIVAL
    )
    return (
        with_period(facts, period_forms)
        .withColumn("_rn", F.row_number().over(w))
        .where(F.col("_rn") == 1)
        .select("cik", "period", "taxonomy", "tag", "unit", "period_end",
                "val", "filed", "accn", "form", *ARRIVAL)
    )


def best_unit(facts: DataFrame, unit_ranks: DataFrame, mapping_name: str = DEFAULT_MAPPING) -> DataFrame:
    """Per concept: the present unit with the lowest rank, else the unit that arrived first."""
    ranked = _with_unit_rank(facts, unit_ranks, mapping_name)
    return ranked.groupBy("cik", "taxonomy", "tag").agg(
        F.min_by("unit", F.struct("unit_rank", *ARRIVAL)).alias("unit")
    )


def tag_to_line(facts: DataFrame, tag_mappings: DataFrame, mapping_name: str = DEFAULT_MAPPING,
                period_forms=None) -> DataFrame:
    """One row per fact with a period and per matching rule (a tag may feed several lines)."""
    rules = mapping_rules(tag_mappings, mapping_name)
    return with_period(facts, period_forms).join(
        rules, ["taxonomy", "tag"], "inner"
    ).select(*ARRIVAL, "cik", "period", "period_end", "line", "priority",
             "taxonomy", "tag", "unit", "val")


def line_coalesce_from_resolved(resolved: DataFrame, rules: DataFrame) -> DataFrame:
    """Per (cik, period, line, period_end): the lowest-priority tag's resolved value."""
    mapped = resolved.join(rules, ["taxonomy", "tag"], "inner").repartition("cik")
    return mapped.groupBy("cik", "period", "line", "period_end").agg(
        F.min_by(F.struct("val", "tag", "unit", "accn", "filed"), F.col("priority")).alias("w")
    ).select("cik", "period", "line", "period_end", "w.val", "w.tag", "w.unit", "w.accn", "w.filed")


def mapped_accepted_facts(fact_rows: DataFrame, tag_mappings: DataFrame,
                          mapping_name: str = DEFAULT_MAPPING, extra=()) -> DataFrame:
    """Accepted facts restricted, at the scan, to the concepts the mapping uses."""
    rules = mapping_rules(tag_mappings, mapping_name)
    return accepted_facts(fact_rows, concept_filter_for(rules), extra=extra)


def line_coalesce(fact_rows: DataFrame, tag_mappings: DataFrame, unit_ranks: DataFrame,
                  mapping_name: str = DEFAULT_MAPPING, period_forms=None) -> DataFrame:
    """Resolved statement-line values with lineage, from the raw feed."""
    rules = mapping_rules(tag_mappings, mapping_name)
    facts = mapped_accepted_facts(fact_rows, tag_mappings, mapping_name)
    resolved = latest_per_end(facts, unit_ranks, mapping_name, period_forms)
    return line_coalesce_from_resolved(resolved, rules)


def resolution_key() -> Column:
    """A struct whose maximum is the ``latest_per_end`` winner (same order as the window)."""
    return F.struct(
        effective_filed().alias("k_filed"),
        (-F.col("unit_rank")).alias("k_unit"),
        F.col("accn").isNotNull().alias("k_has_accn"),
        F.coalesce("accn", F.lit("")).alias("k_accn"),
        (-F.col("batch_id")).alias("k_batch"),
        (-F.col("src_pos")).alias("k_pos"),
    )


def with_unit_rank(facts: DataFrame, unit_ranks: DataFrame, mapping_name: str = DEFAULT_MAPPING) -> DataFrame:
    return _with_unit_rank(facts, unit_ranks, mapping_name)
