"""What moved a comps table between two dates: new quotes or new filings."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerlens.functions.numbers import differs
from ledgerlens.operators.comps import COMPS_VALUE_COLUMNS, member_measures

STATES = ("old", "middle", "new")


def comps_change_bridge(comps_members: DataFrame, companies: DataFrame, old_kpis: DataFrame, new_kpis: DataFrame,
                        old_quotes: DataFrame, new_quotes: DataFrame) -> DataFrame:
    """One row per comps row and figure that changed: its old and new value, and the parts
    of the change that new quotes and then new filings brought.

    Three states are valued once per distinct ticker: the old one, the new quotes over the old
    filings, and the new one.  ``comps_members`` are (request_id, pos, ticker).
    """
    tickers = comps_members.select("ticker").distinct()
    inputs = zip(STATES, (old_kpis, old_kpis, new_kpis), (old_quotes, new_quotes, new_quotes))
    measured = tickers
    for state, kpis, quotes in inputs:
        values = member_measures(tickers, companies, kpis, quotes).select("ticker", F.struct(*COMPS_VALUE_COLUMNS).alias(state))
        measured = measured.join(values, "ticker")
    items = F.explode(F.array(*[
        F.struct(F.lit(item).alias("item"), *[F.col(f"{state}.{item}").alias(state) for state in STATES]) for item in COMPS_VALUE_COLUMNS]))
    changed = measured.select("ticker", items.alias("i")).select("ticker", "i.*").where(differs(F.col("old"), F.col("new")))
    return comps_members.join(changed, "ticker").select(
        "request_id", "pos", "ticker", "item", F.col("old").alias("old_val"), F.col("new").alias("new_val"),
        (F.col("middle") - F.col("old")).alias("quote_effect"), (F.col("new") - F.col("middle")).alias("filing_effect"))
