"""Mapping tables: rules of one mapping with its preferred units."""

import pytest

from ledgerlens.sources.mappings import mapping_table


def test_rules_carry_all_units_in_order(spark):
    rules = spark.createDataFrame(
        [("m", "cash", 0, 0, "us-gaap", "Cash"), ("m", "cash", 0, 1, "us-gaap", "CashTotal"), ("n", "cash", 0, 0, "us-gaap", "Cash")],
        "mapping_name string, line string, line_pos int, priority int, taxonomy string, tag string")
    units = spark.range(10_001).selectExpr("'m' AS mapping_name", "concat('U', id) AS unit", "cast(10000 - id AS int) AS unit_rank")
    rows = mapping_table(rules, units, "m").collect()
    assert {(r.priority, r.tag) for r in rows} == {(0, "Cash"), (1, "CashTotal")}
    assert all(r.units == [f"U{i}" for i in range(10_000, -1, -1)] for r in rows)
    assert [r.units for r in mapping_table(rules, units, "n").collect()] == [["USD"]]
    with pytest.raises(ValueError):
        mapping_table(rules, units, "unknown")
