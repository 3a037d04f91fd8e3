"""Valuation extensions: driver-based projections, a DCF and valuation ranges.

``driver_projections`` extends each company's annual history from its growth and
margins; ``dcf_valuation`` discounts the projected free cash flow of every comps
target; ``valuation_range`` sets that beside peer multiples.  All are set-based over
every company.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

WACC = 0.10
TERMINAL_GROWTH = 0.03
PROJECTION_YEARS = 5
DEFAULT_TAX_RATE = 0.21
DRIVER_YEARS = 3
MARGIN_LINES = ("cogs", "sga", "da", "operating_income", "capex", "interest_expense")


# --- projections ------------------------------------------------------------------------

def historical_drivers(coalesced: DataFrame) -> DataFrame:
    """Per company from its newest annual values: base year, revenue growth (CAGR
    over up to ``DRIVER_YEARS`` years) and average margins of the other lines."""
    fy = coalesced.where(F.col("period") == "FY")
    rev = fy.where(F.col("line") == "revenue").select("cik", "period_end", F.col("val").alias("revenue"))
    w = Window.partitionBy("cik").orderBy(F.col("period_end").desc())
    recent = rev.withColumn("age", F.row_number().over(w) - 1).where(F.col("age") <= DRIVER_YEARS)
    base = recent.groupBy("cik").agg(
        F.max_by("revenue", F.when(F.col("age") == 0, F.lit(1)).otherwise(F.lit(0))).alias("base_revenue"),
        F.max(F.when(F.col("age") == 0, F.col("period_end"))).alias("base_end"),
        F.max_by(F.struct("revenue", "age"), "age").alias("oldest"),
    )
    growth = F.when(
        (F.col("oldest.age") > 0) & (F.col("oldest.revenue") > 0) & (F.col("base_revenue") > 0),
        F.pow(F.col("base_revenue") / F.col("oldest.revenue"), F.lit(1.0) / F.col("oldest.age")) - 1,
    ).otherwise(F.lit(0.0))
    ratios = fy.where(F.col("line").isin(*MARGIN_LINES)).join(
        recent.select("cik", "period_end", "revenue"), ["cik", "period_end"]
    ).where(F.col("revenue") != 0).groupBy("cik").pivot("line", list(MARGIN_LINES)).agg(
        F.avg(F.col("val") / F.col("revenue"))
    )
    tax = fy.where(F.col("line").isin("income_tax", "operating_income", "interest_expense")).join(
        recent.select("cik", "period_end"), ["cik", "period_end"]
    ).groupBy("cik", "period_end").pivot("line", ["income_tax", "operating_income", "interest_expense"]).agg(
        F.max("val")
    ).select(
        "cik",
        F.try_divide(F.col("income_tax"), F.col("operating_income") - F.coalesce("interest_expense", F.lit(0.0))).alias("rate"),
    ).groupBy("cik").agg(F.avg(F.when((F.col("rate") >= 0) & (F.col("rate") <= 0.5), F.col("rate"))).alias("tax_rate"))
    return base.select("cik", "base_end", "base_revenue", growth.alias("revenue_growth")).join(
        ratios, "cik", "left"
    ).join(tax, "cik", "left").withColumn("tax_rate", F.coalesce("tax_rate", F.lit(DEFAULT_TAX_RATE)))


def driver_projections(coalesced: DataFrame, years: int = PROJECTION_YEARS) -> DataFrame:
    """Projected annual lines per company: revenue grows at the historical rate, other
    lines keep their average revenue margins.  Long rows (cik, horizon, period_end, line, value)."""
    d = historical_drivers(coalesced).where(F.col("base_revenue").isNotNull())
    h = d.select("*", F.explode(F.sequence(F.lit(1), F.lit(years))).alias("horizon"))
    revenue = F.col("base_revenue") * F.pow(1 + F.col("revenue_growth"), F.col("horizon"))
    values = [F.struct(F.lit("revenue").alias("line"), revenue.alias("value"))] + [
        F.struct(F.lit(line).alias("line"), (revenue * F.col(line)).alias("value")) for line in MARGIN_LINES
    ]
    return h.select(
        "cik", F.col("horizon").cast("int").alias("horizon"),
        F.last_day(F.add_months("base_end", F.col("horizon") * 12)).alias("period_end"),
        F.explode(F.array(*values)).alias("v"), "tax_rate",
    ).select("cik", "horizon", "period_end", "v.line", "v.value").where(F.col("value").isNotNull())


def projected_cash_flows(projections: DataFrame, drivers: DataFrame) -> DataFrame:
    """Unlevered free cash flow per company and horizon: EBIT after tax + D&A - capex."""
    wide = projections.groupBy("cik", "horizon").pivot("line", ["operating_income", "da", "capex"]).agg(F.max("value"))
    return wide.join(drivers.select("cik", "tax_rate"), "cik").select(
        "cik", "horizon",
        (F.col("operating_income") * (1 - F.col("tax_rate")) + F.coalesce("da", F.lit(0.0))
         - F.coalesce("capex", F.lit(0.0))).alias("fcf"),
    )


def present_values(cash_flows: DataFrame, rates: dict[str, tuple[float, float]]) -> DataFrame:
    """Per company and named pair of (WACC, terminal growth), a struct column with the
    present values ``flows`` and ``terminal`` and their sum ``total``.

    All pairs come from one pass over the cash flows; the terminal value grows from the
    last year projected.
    """
    for wacc, growth in rates.values():
        if wacc <= growth:
            raise ValueError(f"WACC {wacc} must exceed terminal growth {growth}")
    discounted = {w: F.sum(F.col("fcf") / F.pow(F.lit(1 + w), F.col("horizon"))) for w in {w for w, _ in rates.values()}}
    last = F.max(F.struct("horizon", "fcf")).alias("last")
    sums = cash_flows.groupBy("cik").agg(last, *[c.alias(f"flows_{w}") for w, c in discounted.items()])

    def value(name: str, wacc: float, growth: float) -> Column:
        flows = F.col(f"`flows_{wacc}`")
        terminal = F.col("last.fcf") * (1 + growth) / (wacc - growth) / F.pow(F.lit(1 + wacc), F.col("last.horizon"))
        return F.struct(flows.alias("flows"), terminal.alias("terminal"), (flows + terminal).alias("total")).alias(name)

    return sums.select("cik", *[value(name, *pair) for name, pair in rates.items()])


def dcf_valuation(projections: DataFrame, comps: DataFrame, companies: DataFrame, kpis: DataFrame,
                  drivers: DataFrame, wacc: float = WACC, terminal_growth: float = TERMINAL_GROWTH) -> DataFrame:
    """Per comps request: enterprise and equity value of the target from projected
    unlevered free cash flow, WACC and terminal growth.

    ``missing`` says why there is no value: no annual ``revenue``, or no
    ``operating_income`` beside it.  ``assumed_zero`` names the lines of the cash flow that
    the company has not reported and that count as zero.
    """
    ev = present_values(projected_cash_flows(projections, drivers), {"pv": (wacc, terminal_growth)}).select(
        "cik", F.col("pv.flows").alias("pv_fcf"), F.col("pv.terminal").alias("pv_terminal"), F.col("pv.total").alias("enterprise_value"))
    targets = comps.where(F.col("pos") == 0).select("request_id", "target", "market_cap")
    t = targets.join(companies.select(F.col("ticker").alias("target"), "cik"), "target")
    zero = F.filter(F.array(*[F.when(F.col(line).isNull(), F.lit(line)) for line in ("da", "capex")]), lambda line: line.isNotNull())
    inputs = drivers.select("cik", "base_revenue", "operating_income", zero.alias("assumed_zero"))
    missing = F.when(F.col("base_revenue").isNull(), F.lit("revenue")).when(F.col("operating_income").isNull(), F.lit("operating_income"))
    assumed = F.when(F.col("enterprise_value").isNotNull(), F.col("assumed_zero"))
    return t.join(ev, "cik", "left").join(inputs, "cik", "left").join(kpis.select("cik", "cash", "total_debt"), "cik", "left").select(
        "request_id", "target", "cik", "pv_fcf", "pv_terminal", "enterprise_value",
        (F.col("enterprise_value") - F.coalesce("total_debt", F.lit(0.0)) + F.coalesce("cash", F.lit(0.0))).alias("equity_value"),
        "market_cap", missing.alias("missing"), assumed.alias("assumed_zero"),
    ).withColumn("upside", F.try_divide(F.col("equity_value"), F.when(F.col("market_cap") != 0, F.col("market_cap"))) - 1)


# --- valuation summary ------------------------------------------------------------------

def valuation_range(comps: DataFrame, companies: DataFrame, cash_flows: DataFrame,
                    waccs: tuple[float, ...] = (0.09, WACC, 0.11),
                    terminal_growths: tuple[float, ...] = (0.02, TERMINAL_GROWTH, 0.04)) -> DataFrame:
    """Low, mid and high enterprise value of every comps target by three methods, beside its market value.

    ``ev_revenue`` and ``ev_ebitda`` apply the lowest, median and highest positive multiple
    of the peers to the target's own figure, which must be positive.  ``dcf`` discounts the
    projected cash flows at the middle rates, and at all pairs of rates for the range.  A
    method that lacks an input has NULLs.
    """
    grid = {f"pv_{i}_{j}": (w, g) for i, w in enumerate(waccs) for j, g in enumerate(terminal_growths)}
    totals = [F.col(name)["total"] for name in grid]
    mid = totals[len(waccs) // 2 * len(terminal_growths) + len(terminal_growths) // 2]
    dcf = present_values(cash_flows, grid).select("cik", F.array(*totals).alias("all"), mid.alias("mid")).select(
        "cik", F.when(F.col("mid").isNotNull(), F.struct(
            F.array_min("all").alias("low"), "mid", F.array_max("all").alias("high"))).alias("dcf"))

    own = lambda c: F.max(F.when(F.col("pos") == 0, F.col(c)))
    peer = lambda c: F.when((F.col("pos") >= 1) & (F.col(c) > 0), F.col(c))

    def by_multiple(multiple: str, figure: str) -> Column:
        of_target = F.when(own(figure) > 0, own(figure))
        return F.struct(*[(f(peer(multiple)) * of_target).alias(name) for name, f in
                          (("low", F.min), ("mid", F.median), ("high", F.max))]).alias(multiple)

    packs = comps.groupBy("request_id", "target").agg(
        own("ev").alias("market_ev"), by_multiple("ev_revenue", "ttm_revenue"), by_multiple("ev_ebitda", "ttm_ebitda"))
    valued = packs.join(companies.select(F.col("ticker").alias("target"), "cik"), "target", "left").join(dcf, "cik", "left")
    methods = F.array(*[F.struct(F.lit(m).alias("method"), F.col(m).alias("v")) for m in ("ev_revenue", "ev_ebitda", "dcf")])
    return valued.select("request_id", F.explode(methods).alias("m"), "market_ev").select(
        "request_id", "m.method", "m.v.low", "m.v.mid", "m.v.high", "market_ev")
