"""Pack exports for every comps request: nested JSON documents, report text lines
and the data of the five model sheets.

Each export is a DataFrame first (so it can be tested and reused) and is then
written into one folder per target ticker.  Per-request
lists (comps rows, report lines) are bounded by the request's member count.
"""

from __future__ import annotations

import math
import os
import re
import uuid
from collections.abc import Iterator

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from ledgerlens.functions.numbers import plain_number_text, plain_number_texts
from ledgerlens.operators.kpis import KPI_COLUMNS
from ledgerlens.operators.lbo import LBO_DEFAULTS, lbo_formulas, with_defaults, with_scenarios
from ledgerlens.session import local_path
from ledgerlens.sources.mappings import STANDARD_LINES

# Export labels of the comps columns, in sheet order.
COMPS_EXPORT_FIELDS = [
    ("ticker", "ticker"), ("price", "price"), ("market_cap", "market_cap"), ("ev", "ev"),
    ("ttm_revenue", "ttm_revenue"), ("ttm_ebitda", "ttm_ebitda"),
    ("EV/Revenue", "ev_revenue"), ("EV/EBITDA", "ev_ebitda"),
]
REPORT_TITLE = "Analyst Pack: "
REPORT_SECTION = "Trading Comps"
SUMMARY_ASSUMPTIONS = [("WACC", 0.1), ("Terminal_Growth", 0.03)]
SUMMARY_NOTE = "Update assumptions + LBO inputs, then refresh outputs."
# Model sheet labels of the LBO inputs and outputs, in sheet order.
LBO_OUTPUT_LABELS = {
    "entry_ev": "Entry EV", "entry_debt": "Entry Debt", "entry_equity": "Entry Equity",
    "exit_ebitda": "Exit EBITDA", "exit_ev": "Exit EV", "exit_debt": "Exit Debt",
    "exit_equity": "Exit Equity", "moic": "MOIC", "irr": "Equity IRR",
}
LBO_INPUT_LABELS = [
    ("TTM EBITDA", None),
    ("Entry EV/EBITDA", "entry_multiple"),
    ("Debt / EBITDA", "debt_multiple"),
    ("Interest Rate", "interest_rate"),
    ("Holding Period (Years)", "years"),
    ("Exit EV/EBITDA", "exit_multiple"),
    ("EBITDA CAGR", "growth"),
    ("Annual Debt Paydown (% of Debt)", "paydown"),
]
BASE_SCENARIO = "base"
SHEETS = 5
# How the written files are dealt out to tasks.
FILES_PER_TASK = 200
REQUESTS_PER_FILE = 10_000


def _ordered(items: Column, value: Column) -> Column:
    """Values of a per-request list ordered by position."""
    return F.transform(F.array_sort(items), lambda s: s[value])


# --- JSON documents -----------------------------------------------------------------

def pack_documents(comps: DataFrame, target_kpis: DataFrame) -> DataFrame:
    """request_id, ticker, kpis struct, comps array (pos order, export labels).

    ``target_kpis`` is kpi_table (cik, ticker, KPIs), not filled from quotes.
    """
    rows = comps.groupBy("request_id", "target").agg(
        F.array_sort(F.collect_list(F.struct(
            "pos", F.struct(*[F.col(src).alias(label) for label, src in COMPS_EXPORT_FIELDS]).alias("row")
        ))).alias("_rows")
    )
    kpis = target_kpis.select(
        F.col("ticker").alias("target"), F.struct(*KPI_COLUMNS).alias("kpis")
    )
    return rows.join(kpis, "target", "left").select(
        "request_id", F.col("target").alias("ticker"), "kpis",
        F.transform("_rows", lambda s: s["row"]).alias("comps"),
    )


def pack_json_text(docs: DataFrame) -> DataFrame:
    """One JSON text per request: absent KPIs are omitted, missing comps numbers are null."""
    head = F.regexp_replace(F.to_json(F.struct("request_id", "ticker")), r"\}$", "")
    kpis = F.coalesce(F.to_json("kpis"), F.lit("{}"))
    comps = F.to_json("comps", {"ignoreNullFields": "false"})
    body = F.concat(head, F.lit(',"kpis":'), kpis, F.lit(',"comps":'), comps, F.lit("}"))
    return docs.select("request_id", "ticker", body.alias("value"))


def _together(rows: DataFrame, requests: DataFrame, files: int) -> DataFrame:
    """``rows`` with a column ``part``, each target's part in one partition.

    ``requests`` (request_id, ticker) names every request, ``files`` the files per target.
    Creating a file takes longer than writing its few rows, so the number of partitions
    follows the number of files, not of bytes.  Only targets of very many requests have
    more than one part.
    """
    parts = requests.groupBy("ticker").agg(F.ceil(F.count("*") / REQUESTS_PER_FILE).alias("parts"))
    tasks = math.ceil((parts.agg(F.sum("parts")).first()[0] or 1) * files / FILES_PER_TASK)
    part = F.pmod(F.xxhash64("request_id"), F.coalesce("parts", F.lit(1))).alias("part")
    split = rows.join(F.broadcast(parts.where("parts > 1")), "ticker", "left").select(*rows.columns, part)
    return split.repartition(tasks, "ticker", "part")


def _write_file(out_dir: str, kind: str, folders: list[str], columns: list[str]):
    """Writes a group's rows to one file.  It gets its name when it is whole, and the same
    name when a task is repeated."""
    def folder_name(column: str, value: str | None) -> str:
        """``column=value``, written as Spark writes and reads partition folders."""
        text = re.sub(r"""[\x01-\x1f\x7f"#%'*/:=?\\{\[\]^]""", lambda c: f"%{ord(c[0]):02X}", value or "")
        return f"{column}={text or '__HIVE_DEFAULT_PARTITION__'}"

    def write(key: tuple[pa.Scalar, ...], batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        *values, part = (k.as_py() for k in key)
        folder = os.path.join(out_dir, *map(folder_name, folders, values))
        os.makedirs(folder, exist_ok=True)
        draft = f"{folder}/.{uuid.uuid4().hex}"
        with open(draft, "wb") as out:
            table = None
            for batch in batches:
                rows = batch.select(columns)
                if kind == "text":
                    out.writelines(f"{value}\n".encode() for value in rows.column(0).to_pylist())
                else:
                    table = table or pq.ParquetWriter(out, rows.schema)
                    table.write_batch(rows)
            if table:
                table.close()
        os.replace(draft, f"{folder}/part-{part:05}.{'txt' if kind == 'text' else kind}")
        yield pa.record_batch({"part": pa.array([part], pa.int64())})
    return write


def _write_folders(rows: DataFrame, requests: DataFrame, out_dir: str, kind: str, folders: list[str], files: int = 1) -> None:
    """Write ``rows`` as text or Parquet with one folder per value of ``folders``.

    On a mounted folder Hadoop may start a process for every file and folder to set its
    permissions, which takes longer than all else; there the tasks create the files themselves.
    """
    spark = rows.sparkSession
    placed = _together(rows, requests, files)
    columns = [c for c in rows.columns if c not in folders and (kind != "text" or c == "value")]
    local = local_path(spark, out_dir)
    if local is None:
        placed.select(*folders, *columns).write.mode("overwrite").partitionBy(*folders).format(kind).save(out_dir)
        return
    # writes without rows: the first empties the folder, the last marks it as complete
    empty = spark.createDataFrame([], rows.select(*folders, *columns).schema).write.partitionBy(*folders).format(kind)
    empty.mode("overwrite").option("mapreduce.fileoutputcommitter.marksuccessfuljobs", "false").save(out_dir)
    written = placed.groupBy(*folders, "part").applyInArrow(_write_file(local, kind, folders, columns), "part long")
    written.write.format("noop").mode("overwrite").save()
    empty.mode("append").option("mapreduce.fileoutputcommitter.marksuccessfuljobs", "true").save(out_dir)


def _request_targets(comps: DataFrame) -> DataFrame:
    return comps.where(F.col("pos") == 0).select("request_id", F.col("target").alias("ticker"))


def write_pack_json(docs: DataFrame, out_dir: str) -> None:
    """One JSON document per request under ``ticker=<target>/``."""
    _write_folders(pack_json_text(docs), docs.select("request_id", "ticker"), out_dir, "text", ["ticker"])


# --- report lines -------------------------------------------------------------------

def _report_numbers(values: list[Column]) -> Column:
    """Rounded to 3 places half to even (as numpy does) and written without exponent; NULL as nan."""
    rounded = F.array(*[(F.rint(v * 1000) / 1000).cast("double") for v in values])
    return F.transform(plain_number_texts(rounded), lambda t: F.coalesce(t, F.lit("nan")))


def pack_report_lines(comps: DataFrame, target_kpis: DataFrame) -> DataFrame:
    """request_id, line_no, text: title, present KPIs, comps header and rounded comps rows."""
    header = " | ".join(label for label, _ in COMPS_EXPORT_FIELDS)
    numbers = _report_numbers([F.col(src) for _, src in COMPS_EXPORT_FIELDS[1:]])
    row_text = F.concat_ws(
        " | ", F.array_prepend(numbers, F.coalesce(F.col("ticker"), F.lit("nan")))
    )
    per_request = comps.groupBy("request_id", "target").agg(
        _ordered(F.collect_list(F.struct("pos", row_text.alias("line"))), "line").alias("rows")
    )
    kpis = target_kpis.select(F.col("ticker").alias("target"), *KPI_COLUMNS)
    kpi_text = plain_number_texts(F.array(*[F.col(k) for k in KPI_COLUMNS]))
    kpi_lines = F.filter(
        F.array(*[F.when(F.col(k).isNotNull(), F.concat(F.lit(f"{k}: "), kpi_text[i]))
                  for i, k in enumerate(KPI_COLUMNS)]),
        lambda s: s.isNotNull(),
    )
    lines = F.concat(
        F.array(F.concat(F.lit(REPORT_TITLE), F.col("target"))),
        kpi_lines,
        F.array(F.lit(REPORT_SECTION), F.lit(header)),
        F.col("rows"),
    )
    return per_request.join(kpis, "target", "left").select(
        "request_id", F.posexplode(lines).alias("pos", "text")
    ).select("request_id", (F.col("pos") + 1).cast("int").alias("line_no"), "text")


# --- model sheets --------------------------------------------------------------------

def _cells(values: list[Column]) -> Column:
    """Number cells: plain decimal text, NULL as empty text."""
    texts = plain_number_texts(F.array(*[v.cast("double") for v in values]))
    return F.transform(texts, lambda t: F.coalesce(t, F.lit("")))


def _label_rows(labels: list[str], values: list[Column]) -> list[list[Column]]:
    cells = _cells(values)
    return [[F.lit(label), cells[i]] for i, label in enumerate(labels)]


def _sheet_rows(request_targets: DataFrame, sheet: str, rows: list[list[Column]]) -> DataFrame:
    arr = F.array(*[F.array(*r) for r in rows])
    return request_targets.select(
        "request_id", F.lit(sheet).alias("sheet"), F.posexplode(arr).alias("pos", "cells")
    ).select("request_id", "sheet", (F.col("pos") + 1).cast("int").alias("row_no"), "cells")


def model_tables(comps: DataFrame, history: DataFrame, companies: DataFrame, scenarios: DataFrame,
                 lines: list[str] = STANDARD_LINES) -> DataFrame:
    """request_id, sheet, row_no, cells for the Summary, Hist_FY, Hist_Q, Comps and LBO sheets.

    ``history`` is statement_history (cik, period, period_end, one column per line).
    """
    targets = comps.where(F.col("pos") == 0).select(
        "request_id", "target", F.col("ttm_ebitda").alias("ebitda")
    )
    lit = F.lit
    summary = _sheet_rows(targets, "Summary", [
        [lit("Ticker"), F.col("target")],
        [lit("Assumption"), lit("Value")],
        *_label_rows([k for k, _ in SUMMARY_ASSUMPTIONS], [lit(v) for _, v in SUMMARY_ASSUMPTIONS]),
        [lit("Notes"), lit(SUMMARY_NOTE)],
    ])

    # histories of each request's target company
    target_cik = targets.join(companies.select(F.col("ticker").alias("target"), "cik"), "target")
    hist_header = [lit("end")] + [lit(line) for line in lines]
    headers = []
    bodies = []
    for period, sheet in (("FY", "Hist_FY"), ("Q", "Hist_Q")):
        headers.append(_sheet_rows(targets, sheet, [hist_header]))
        h = target_cik.join(history.where(F.col("period") == period), "cik")
        w = Window.partitionBy("request_id").orderBy("period_end")
        bodies.append(h.select(
            "request_id", lit(sheet).alias("sheet"),
            (F.row_number().over(w) + 1).cast("int").alias("row_no"),
            F.concat(F.array(F.date_format("period_end", "yyyy-MM-dd")), _cells([F.col(line) for line in lines])).alias("cells"),
        ))

    comps_header = _sheet_rows(targets, "Comps", [[lit(label) for label, _ in COMPS_EXPORT_FIELDS]])
    comps_body = comps.select(
        "request_id", lit("Comps").alias("sheet"), (F.col("pos") + 2).cast("int").alias("row_no"),
        F.concat(F.array(F.coalesce(F.col("ticker"), lit(""))), _cells([F.col(src) for _, src in COMPS_EXPORT_FIELDS[1:]])).alias("cells"),
    )

    # the base scenario's inputs, or the defaults when the table has no base row
    base = with_defaults(scenarios).where(F.col("scenario") == BASE_SCENARIO).head(1)
    inputs = base[0].asDict() if base else {"scenario": BASE_SCENARIO, **LBO_DEFAULTS}
    with_inputs = with_scenarios(targets, [inputs])
    f = lbo_formulas(F.col("ebitda"))
    lbo_rows = [[lit("Input"), lit("Value")]]
    lbo_rows += _label_rows(
        [label for label, _ in LBO_INPUT_LABELS],
        [F.col("ebitda") if col is None else F.col(col) for _, col in LBO_INPUT_LABELS],
    )
    lbo_rows += _label_rows(list(LBO_OUTPUT_LABELS.values()), [f[key] for key in LBO_OUTPUT_LABELS])
    lbo = _sheet_rows(with_inputs, "LBO", lbo_rows)

    out = summary
    for part in [headers[0], bodies[0], headers[1], bodies[1], comps_header, comps_body, lbo]:
        out = out.unionByName(part)
    return out


def write_model_tables(sheets: DataFrame, comps: DataFrame, out_dir: str) -> None:
    """Each sheet's rows under ``ticker=<target>/sheet=<name>/``."""
    targets = _request_targets(comps)
    _write_folders(sheets.join(targets, "request_id"), targets, out_dir, "parquet", ["ticker", "sheet"], files=SHEETS)


def write_report_lines(lines: DataFrame, comps: DataFrame, out_dir: str) -> None:
    """Each report's lines under ``ticker=<target>/``."""
    targets = _request_targets(comps)
    _write_folders(lines.join(targets, "request_id"), targets, out_dir, "parquet", ["ticker"])
