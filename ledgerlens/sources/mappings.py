"""Tag mappings: ordered line-to-tag rules and unit preferences, as tables."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

DEFAULT_MAPPING = "standard"
DEFAULT_UNITS = ["USD"]
# Statement lines of the standard mapping, in line order.
STANDARD_LINES = [
    "revenue", "cogs", "sga", "da", "operating_income", "net_income",
    "interest_expense", "income_tax", "capex", "cash", "total_debt",
]


def mapping_rules(tag_mappings: DataFrame, mapping_name: str = DEFAULT_MAPPING) -> DataFrame:
    """Rules of one mapping: line, line_pos, priority, taxonomy, tag (exact name match)."""
    return tag_mappings.where(F.col("mapping_name") == F.lit(mapping_name)).select(
        "line", "line_pos", "priority", "taxonomy", "tag"
    ).dropDuplicates(["line", "priority"])


def unit_rank_table(unit_ranks: DataFrame, mapping_name: str = DEFAULT_MAPPING) -> DataFrame:
    """unit, unit_rank of one mapping (0 preferred)."""
    return unit_ranks.where(F.col("mapping_name") == F.lit(mapping_name)).select(
        "unit", "unit_rank"
    ).dropDuplicates(["unit"])


def mapping_table(
    tag_mappings: DataFrame, unit_ranks: DataFrame, mapping_name: str = DEFAULT_MAPPING
) -> DataFrame:
    """One row per rule with the mapping's preferred units ([USD] when it lists none).

    An unknown or empty mapping name is an error, not an empty result.
    """
    rules = mapping_rules(tag_mappings, mapping_name)
    if rules.limit(1).count() == 0:
        raise ValueError(f"unknown or empty mapping {mapping_name!r}")
    ranked = F.sort_array(F.collect_list(F.struct("unit_rank", "unit")))["unit"]
    units = unit_rank_table(unit_ranks, mapping_name).agg(
        F.when(F.count("*") > 0, ranked).otherwise(F.array(*map(F.lit, DEFAULT_UNITS))).alias("units"))
    return rules.crossJoin(units)  # one row
