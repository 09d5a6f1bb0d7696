"""Readers, registration, exports and SQL folders on small frames built here."""

from __future__ import annotations

import datetime as dt
import os
import tempfile

import pytest
from pointwatch.sinks.sql_folder import run_sql_folder
from pointwatch.sources import catalog
from pointwatch.sources.schemas import POINT_SCHEDULE

TRICKY = [
    ("A1", 'Says "hello", then leaves', 1),
    ("A2", "  padded both sides  ", 2),
    ("A3", "", 3),
    ("A4", None, 4),
    ("A5", "line one\nline two, with comma", 5),
    ("A6", "naïve café — ünïcode", 6),
]


def fresh_dir() -> str:
    return tempfile.mkdtemp(prefix="pointwatch-test-", dir="/tmp")


@pytest.fixture(scope="module")
def tricky(spark):
    return spark.createDataFrame(TRICKY, POINT_SCHEDULE)


def test_sql_folder_runs_on_after_failure(spark, tricky):
    folder = fresh_dir()
    tricky.createOrReplaceTempView("tricky_steps")
    with open(f"{folder}/01_base.sql", "w") as fh:
        fh.write("SELECT * FROM tricky_steps WHERE points <= 4")
    with open(f"{folder}/02_bad.sql", "w") as fh:
        fh.write("SELEKT broken")  # invalid on purpose
    with open(f"{folder}/03_count.sql", "w") as fh:
        fh.write("SELECT count(*) AS n FROM `01_base`")
    report = {r.step: r for r in run_sql_folder(spark, folder, fresh_dir(), "parquet").collect()}
    assert report["01_base"].status == "ok" and report["01_base"].row_count == 4
    assert report["02_bad"].status == "failed" and report["02_bad"].has_error
    assert report["03_count"].status == "ok" and spark.table("03_count").collect()[0].n == 4
