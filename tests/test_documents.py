"""Company-facts documents: flattening against Python's JSON reader, typing rules
and the typed/quarantined split."""

import datetime as dt
import json
import os
import re
import tempfile

import pytest

from ledgerlens import jobs
from tests.conftest import data_dir, duck_for


def python_scan_count(bodies):
    n = 0
    for name, body in bodies:
        try:
            doc = json.loads(body)
        except ValueError:
            continue
        if not isinstance(doc, dict):
            continue
        m = re.match(r"^CIK(\d{10})\.json$", name)
        if not m and not isinstance(doc.get("cik"), int):
            continue
        for tags in (doc.get("facts") or {}).values():
            for concept in tags.values():
                for obs in (concept.get("units") or {}).values():
                    n += len(obs)
    return n


@pytest.mark.parametrize("folder", ["odd", "sf0.01"])
def test_scan_count_and_split(spark, folder):
    source = data_dir(folder)
    bodies = duck_for(source).sql("SELECT file_name, body FROM companyfacts_docs").fetchall()
    scan = jobs.companyfacts_scan_job(spark, source)
    assert scan.count() == python_scan_count(bodies)
    typed = jobs.fact_typing_job(spark, source).count()
    quarantined = jobs.fact_quarantine_job(spark, source).count()
    assert typed + quarantined == scan.count()


def test_submissions_keyed(spark):
    source = data_dir("sf0.01")
    rows = jobs.submissions_scan_job(spark, source).collect()
    raw = duck_for(source).sql("SELECT count(*) FROM submissions_docs").fetchall()[0][0]
    assert len(rows) == raw
    assert all(r.cik is not None for r in rows if r.file_name.startswith("CIK"))
