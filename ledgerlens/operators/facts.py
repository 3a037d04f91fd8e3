"""The facts store rules: append statuses, accepted facts and period kinds.

A fact row is one reported value.  Rows land in batches; ``(batch_id, src_pos)``
is the arrival order.  A row is stored ("accepted") unless a column is over its
limit, or its unique key ``(cik, taxonomy, tag, unit, period_end, accn)`` was
already taken by an earlier accepted row, or - when ``accn`` is NULL and the key
therefore cannot collide - an accepted row of an earlier batch equals it in every
fact column.

Everything is set-based: one window over the dedup key decides every status, so
the whole feed is processed in one shuffle.  Skew: the shuffle key always starts
with ``(cik, taxonomy, tag)``; one concept of one company holds at most a few
hundred rows, so even a filer with a tenth of all rows spreads over many tasks.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

FACT_COLUMNS = [
    "cik", "taxonomy", "tag", "unit", "period_start", "period_end", "fy", "fp",
    "form", "filed", "accn", "frame", "val",
]
KEY_COLUMNS = ["cik", "taxonomy", "tag", "unit", "period_end", "accn"]
ARRIVAL = ["batch_id", "src_pos"]
STORED_COLUMNS = FACT_COLUMNS + ARRIVAL
# Column limits of the store (characters).
COLUMN_LIMITS = {"taxonomy": 32, "unit": 32, "accn": 32, "frame": 32, "tag": 128, "fp": 16, "form": 16}
# Clustering key that every fact shuffle starts with (bounded rows per value).
CONCEPT_KEY = ["cik", "taxonomy", "tag"]

# Forms that decide the period kind; anything else (amendments, 8-K, 6-K, NULL) has none.
DEFAULT_PERIOD_FORMS = {"FY": ("10-K", "20-F", "40-F"), "Q": ("10-Q",)}
MISSING_FILED = "1900-01-01"


def too_long(df: DataFrame | None = None) -> Column:
    """True when any column is over its store limit."""
    cond = F.lit(False)
    for col, limit in COLUMN_LIMITS.items():
        cond = cond | F.coalesce(F.length(F.col(col)) > limit, F.lit(False))
    return cond


def _dedup_partition() -> list[Column]:
    """Key columns, plus every other fact column when ``accn`` is NULL.

    The company comes first: it decides most comparisons of the sort, and keeps stored rows in order.
    """
    null_accn = F.col("accn").isNull()
    rest = [c for c in FACT_COLUMNS if c not in KEY_COLUMNS]
    return (
        [F.col(c) for c in KEY_COLUMNS]
        + [F.col("_too_long")]
        + [F.when(null_accn, F.col(c)) for c in rest]
    )


def with_append_status(rows: DataFrame) -> DataFrame:
    """Add ``status`` (accepted, too_long, duplicate_key, duplicate_row) to every row.

    Order is arrival order.  Of identical deliveries with a key, one is accepted;
    identical NULL-accn deliveries of one batch are all accepted; a NULL-accn row
    equal to an accepted row of an earlier batch is a ``duplicate_row``.
    """
    w = Window.partitionBy(*_dedup_partition()).orderBy(*ARRIVAL)
    staged = rows.withColumn("_too_long", too_long())
    status = (
        F.when(F.col("_too_long"), F.lit("too_long"))
        .when(F.col("accn").isNotNull() & (F.row_number().over(w) > 1), F.lit("duplicate_key"))
        .when(F.col("accn").isNull() & (F.col("batch_id") > F.first("batch_id").over(w)), F.lit("duplicate_row"))
        .otherwise(F.lit("accepted"))
    )
    return staged.withColumn("status", status).drop("_too_long")


def append_status(fact_rows: DataFrame) -> DataFrame:
    """Status of every landed row, repeats included: batch_id, src_pos, cik, status."""
    return with_append_status(
        fact_rows.select(*STORED_COLUMNS).repartition(*CONCEPT_KEY)
    ).select("batch_id", "src_pos", "cik", "status")


def accepted_facts(
    fact_rows: DataFrame,
    concept_filter: Column | None = None,
    extra: Iterable[str] = (),
) -> DataFrame:
    """The stored facts: rows the append rules accept.

    ``concept_filter`` may only use key columns (cik, taxonomy, tag, unit,
    period_end, accn); such a filter commutes with the dedup, so it is applied at
    the scan where Parquet can skip row groups.  The result is hash-clustered on
    ``(cik, taxonomy, tag)`` so per-concept windows downstream need no new shuffle.
    """
    cols = STORED_COLUMNS + [c for c in extra if c not in STORED_COLUMNS]
    rows = fact_rows.select(*cols)
    if concept_filter is not None:
        rows = rows.where(concept_filter)
    return (
        with_append_status(rows.repartition(*CONCEPT_KEY))
        .where(F.col("status") == "accepted")
        .drop("status")
    )


def period_of(form: Column, period_forms: dict[str, Iterable[str]] | None = None) -> Column:
    """FY or Q by exact form match; NULL for every other form."""
    forms = validate_period_forms(period_forms)
    out = F.lit(None).cast("string")
    for name in ("Q", "FY"):
        out = F.when(form.isin(*forms[name]), F.lit(name)).otherwise(out)
    return out


def validate_period_forms(period_forms: dict[str, Iterable[str]] | None) -> dict[str, tuple]:
    forms = dict(DEFAULT_PERIOD_FORMS) if period_forms is None else dict(period_forms)
    unknown = set(forms) - {"FY", "Q"}
    if unknown:
        raise ValueError(f"unknown period names {sorted(unknown)}; only FY and Q exist")
    out = {k: tuple(forms.get(k, ())) for k in ("FY", "Q")}
    overlap = set(out["FY"]) & set(out["Q"])
    if overlap:
        raise ValueError(f"forms {sorted(overlap)} are listed for both FY and Q")
    return out


def with_period(facts: DataFrame, period_forms=None) -> DataFrame:
    """Label facts with their period kind and drop those without one."""
    return facts.withColumn("period", period_of(F.col("form"), period_forms)).where(
        F.col("period").isNotNull()
    )


def effective_filed(col: str = "filed") -> Column:
    """Filing date with NULL read as 1900-01-01, for latest-filed ordering."""
    return F.coalesce(F.col(col), F.lit(MISSING_FILED).cast("date"))


def concept_filter_for(mapping: DataFrame, max_rules: int = 10_000) -> Column:
    """A scan filter for the (taxonomy, tag) pairs a mapping uses.

    It only spares reading: callers join the rules anyway.  So up to ``max_rules`` pairs
    are inlined as literals, by which Parquet can skip row groups, and a longer mapping
    reads all tags.
    """
    pairs = mapping.select("taxonomy", "tag").distinct().limit(max_rules + 1).collect()
    if len(pairs) > max_rules:
        return F.lit(True)
    tags = sorted({r["tag"] for r in pairs})
    taxonomies = sorted({r["taxonomy"] for r in pairs})
    if not tags:
        return F.lit(False)
    return F.col("tag").isin(*tags) & F.col("taxonomy").isin(*taxonomies)
