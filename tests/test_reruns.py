"""Late and repeated files, re-runs, crashes and awkward names."""

from __future__ import annotations

import datetime as dt
import os
import shutil
import time

import pytest
from pyspark.sql import functions as F

from pointwatch.functions.dates import previous_month_end
from pointwatch.plans import reports
from pointwatch.sinks import versioned
from pointwatch.sources import catalog
from pointwatch.streaming.landing import land_new_files, read_raw
from tests.support import sf_dir


def test_files_weeks_apart_land_once(spark, tmp_path):
    landing = tmp_path / "in"
    landing.mkdir()
    frame = spark.range(1).coalesce(1)

    def deliver(name, value, days_old):
        frame.select(F.lit(value).alias("id")).write.mode("overwrite").parquet(str(tmp_path / "one"))
        part = next(p for p in os.listdir(tmp_path / "one") if p.startswith("part-"))
        shutil.copy(tmp_path / "one" / part, landing / name)
        when = time.time() - days_old * 86400
        os.utime(landing / name, (when, when))

    schema = frame.select(F.lit(1).alias("id")).schema
    for batch in ([("a.parquet", 1, 60), ("b.parquet", 2, 30)], [("c.parquet", 3, 0)], [("late.parquet", 4, 40), ("a.parquet", 1, 0)]):
        for delivery in batch:
            deliver(*delivery)
        land_new_files(spark, str(landing), str(tmp_path / "raw"), str(tmp_path / "check"), schema)
    assert sorted(r.id for r in read_raw(spark, str(tmp_path / "raw"), schema).collect()) == [1, 2, 3, 4]


def test_outbox_of_a_rerun_without_alerts_is_empty(spark, tmp_path):
    columns = ", ".join(f"'x' AS {c}" for c in ("kind", "license_id", "plate_state", "plate"))
    alerts = spark.range(1).selectExpr(
        "DATE '2025-11-30' AS as_of", "'violator' AS audience", columns.split(", ")[0], *columns.split(", ")[1:],
        "12L AS total", "11 AS threshold", "'x' AS contact_license_id", "'y' AS county",
    )
    outbox = str(tmp_path / "outbox")
    for frame, as_of, left in ((alerts, "2025-11-30", 1), (alerts, "2025-12-31", 1), (alerts.limit(0), "2025-11-30", 0)):
        reports.write_outbox(frame, outbox, as_of)
        assert reports.read_outbox(spark, outbox, as_of).count() == left
    assert reports.read_outbox(spark, outbox, "2025-12-31").count() == 1


def test_an_unfinished_version_does_not_block_the_next(spark, tmp_path):
    root = str(tmp_path / "table")
    versioned.write_next(spark, root, spark.range(1))
    os.makedirs(f"{root}/v000002/_temporary")
    assert versioned.write_next(spark, root, spark.range(5)).count() == 5
    assert versioned.read_current(spark, root).count() == 5


def test_patterns_and_hyphens_register(spark, tmp_path):
    for k in range(2):
        spark.range(3).write.parquet(str(tmp_path / f"camera-{k}.parquet"))
    report = catalog.register_views(spark, [str(tmp_path / "camera-0.parquet"), str(tmp_path / "camera-*.parquet")], ["camera-history", "all-files"])
    assert {r.status for r in report.collect()} == {"registered"}
    assert spark.table("`camera-history`").count() == 3 and spark.table("`all-files`").count() == 6


def test_previous_run_follows_the_date():
    assert [previous_month_end(d) for d in ("2025-12-31", "2025-11-30", "2024-03-31")] == ["2025-11-30", "2025-10-31", "2024-02-29"]


def test_covered_vehicles_have_a_period_on_the_day(spark):
    folder = sf_dir("0.001")
    history = reports.covered_vehicle_history(spark, folder)
    for as_of in ("2025-11-30", "2025-06-30"):
        covered = reports.covered_vehicles(spark, folder, as_of).select("plate_state", "plate").distinct()
        day = F.lit(dt.date.fromisoformat(as_of))
        there = history.where((F.col("covered_from") <= day) & (day < F.col("covered_until")))
        assert covered.count() > 0 and covered.join(there, ["plate_state", "plate"], "left_anti").count() == 0


def test_extract_files_per_county_are_bounded(spark, tmp_path):
    rows = spark.range(0, 4000, 1, 40).selectExpr("CAST(id AS string) AS record_id", "IF(id % 9 = 0, 'B', 'A') AS county")
    reports.write_extract(rows, str(tmp_path / "x"), files_per_county=3)
    assert spark.read.parquet(str(tmp_path / "x")).count() == 4000
    for county in "AB":
        assert 1 <= len(list((tmp_path / "x" / f"county={county}").glob("*.parquet"))) <= 3
