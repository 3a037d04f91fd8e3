"""Leveraged-buyout returns for every comps target under every scenario.

The formulas are the model sheet's, evaluated for all targets at once by
joining every target with every row of the scenario table.  Cell errors become
NULL: MOIC when entry equity is zero, IRR when MOIC is NULL or negative or the
holding period is zero.  The interest rate is carried but used by no formula.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerlens.functions.numbers import finite_or_null, safe_div

# Spreadsheet defaults for scenario inputs left NULL.
LBO_DEFAULTS = {
    "entry_multiple": 10.0,
    "debt_multiple": 5.0,
    "interest_rate": 0.085,
    "years": 5.0,
    "exit_multiple": 10.0,
    "growth": 0.06,
    "paydown": 0.10,
}
LBO_OUTPUTS = [
    "entry_ev", "entry_debt", "entry_equity", "exit_ebitda", "exit_ev",
    "exit_debt", "exit_equity", "moic", "irr",
]


def with_defaults(scenarios: DataFrame) -> DataFrame:
    return scenarios.select(
        "scenario",
        *[F.coalesce(F.col(k).cast("double"), F.lit(v)).alias(k) for k, v in LBO_DEFAULTS.items()],
    )


def lbo_formulas(ebitda: Column) -> dict[str, Column]:
    """The nine outputs as expressions over ``ebitda`` and the scenario columns."""
    c = F.col
    entry_ev = ebitda * c("entry_multiple")
    entry_debt = ebitda * c("debt_multiple")
    entry_equity = entry_ev - entry_debt
    exit_ebitda = ebitda * F.pow(1 + c("growth"), c("years"))
    exit_ev = exit_ebitda * c("exit_multiple")
    exit_debt = entry_debt * F.pow(1 - c("paydown"), c("years"))
    exit_equity = exit_ev - exit_debt
    moic = safe_div(exit_equity, entry_equity)
    irr = F.when(
        moic.isNotNull() & (moic >= 0) & (c("years") != 0),
        finite_or_null(F.pow(moic, F.lit(1.0) / c("years")) - 1),
    )
    return {
        "entry_ev": entry_ev, "entry_debt": entry_debt, "entry_equity": entry_equity,
        "exit_ebitda": exit_ebitda, "exit_ev": exit_ev, "exit_debt": exit_debt,
        "exit_equity": exit_equity, "moic": moic, "irr": irr,
    }


def comps_targets(comps: DataFrame) -> DataFrame:
    """request_id, target, ebitda (the pos 0 trailing EBITDA) of every comps request."""
    return comps.where(F.col("pos") == 0).select(
        "request_id", "target", F.col("ttm_ebitda").alias("ebitda")
    )


def with_scenarios(targets: DataFrame, rows: list[dict]) -> DataFrame:
    """Each target once per scenario; the scenarios are inlined as a literal array."""
    fields = ["scenario", *LBO_DEFAULTS]
    arr = F.array(*[
        F.struct(*[F.lit(r[k]).cast("string" if k == "scenario" else "double").alias(k) for k in fields])
        for r in rows
    ])
    return targets.select("*", F.explode(arr).alias("_s")).select(
        *targets.columns, *[F.col(f"_s.{k}").alias(k) for k in fields]
    )


def lbo_returns(comps: DataFrame, scenarios: DataFrame) -> DataFrame:
    """One row per (request, scenario); every target is valued under every scenario."""
    grid = comps_targets(comps).crossJoin(with_defaults(scenarios))
    f = lbo_formulas(F.col("ebitda"))
    return grid.select(
        "request_id", "target", "scenario", "ebitda", "interest_rate",
        *[finite_or_null(f[k]).alias(k) for k in LBO_OUTPUTS],
    )


DEFAULT_GRID = (8.0, 9.0, 10.0, 11.0, 12.0)


def lbo_sensitivity_grid(
    spark: SparkSession, comps: DataFrame,
    entry_multiples=DEFAULT_GRID, exit_multiples=DEFAULT_GRID,
) -> DataFrame:
    """MOIC and IRR per request over an entry x exit multiple grid, other inputs at defaults."""
    rows = [
        {**LBO_DEFAULTS, "scenario": None, "entry_multiple": float(a), "exit_multiple": float(b)}
        for a in entry_multiples for b in exit_multiples
    ]
    f = lbo_formulas(F.col("ebitda"))
    return with_scenarios(comps_targets(comps), rows).select(
        "request_id", "entry_multiple", "exit_multiple",
        finite_or_null(f["moic"]).alias("moic"), f["irr"].alias("irr"),
    )
