"""Withdrawn deliveries, recovered codes, agency files, releases, patterns and repeat offences.

All licences, plates, tickets and secrets here are made up for the tests.
"""

from __future__ import annotations

import datetime as dt
import hashlib
import hmac
import os

import pytest
from pyspark.sql import functions as F

from pointwatch.operators.merge import latest_versions
from pointwatch.plans import history, recovery, releases, withdrawals
from pointwatch.rules import DRIVER_RULE
from pointwatch.sinks import versioned
from pointwatch.sources import catalog
from tests.support import sf_dir


def day(text: str) -> dt.date:
    return dt.date.fromisoformat(text)


def test_withdrawn_versions_give_way_to_earlier_ones(spark, tmp_path):
    columns = ["ticket_id", "plate", "batch_seq", "received_at"]
    at = dt.datetime(2025, 1, 1)
    delivered = spark.createDataFrame(
        [("T1", "A", 0, at), ("T1", "B", 2, at), ("T2", "C", 2, at), ("T3", "D", 1, at), ("T4", "E", 2, at), ("T4", "F", 3, at)],
        "ticket_id string, plate string, batch_seq int, received_at timestamp",
    )
    root = str(tmp_path / "table")
    versioned.write_next(spark, root, latest_versions(delivered, "ticket_id", columns))
    for _ in range(2):
        after = withdrawals.withdraw_batch(spark, root, delivered, "ticket_id", columns, 2)
        assert {(r.ticket_id, r.plate) for r in after.collect()} == {("T1", "A"), ("T3", "D"), ("T4", "F")}
        assert versioned.versions(spark, root) == [1, 2]


def test_flag_changes(spark):
    before = spark.createDataFrame([("A", 11), ("B", 10), ("C", 12), ("D", 11)], "license_id string, total long")
    after = spark.createDataFrame([("B", 11), ("C", 11), ("D", 3)], "license_id string, total long")
    got = {tuple(r) for r in withdrawals.flag_changes(before, after, ["license_id"], 11).collect()}
    assert got == {("A", 11, 0, "cleared"), ("B", 10, 11, "added"), ("D", 11, 3, "cleared")}


def test_recovered_codes(spark):
    schedule = spark.createDataFrame(
        [("SP01", "Speeding", 3), ("SP02", "Speeding, school zone", 6), ("AB-1", "Turning", 2), ("AB 1", "Passing", 3),
         ("X9", "Passing", 5), ("X8", " ", 5)],
        "violation_code string, description string, points int",
    )
    cases = {
        "V1": ("sp o1", None, ("SP01", 3, "code")),
        "V2": ("SP-02", "Turning", ("SP02", 6, "code")),
        "V3": (None, " speeding, School Zone near 5th", ("SP02", 6, "text")),
        "V4": ("??", "SPEEDING", ("SP01", 3, "text")),
        "V5": ("AB1", "turning left", ("AB-1", 2, "text")),  # two codes fit, so the text decides
        "V6": ("AB1", "passing", None),  # two descriptions fit as well
        "V7": (None, None, None),
        "V8": ("ZZ", "", None),
        "V9": ("ZZ", "speed", None),
    }
    rows = [(v, "L1", day("2025-01-01"), code, text) for v, (code, text, _want) in cases.items()]
    found = recovery.recover_codes(
        spark.createDataFrame(rows, "violation_id string, license_id string, violation_date date, violation_code string, violation_text string"),
        schedule,
    )
    got = {r.violation_id: (r.recovered_code, r.points, r.source) for r in found.collect()}
    assert got == {v: want for v, (_c, _t, want) in cases.items() if want}


def write_csv(folder, name, lines):
    path = folder / name
    path.write_text("\n".join(lines) + "\n", encoding="utf-8")
    return str(path)


def test_release_hides_subjects(spark):
    secret = b"made up for this test only"
    folder = sf_dir("0.001")
    got = releases.pseudonymised_release(spark, folder, secret)
    assert got.columns == ["kind", "subject_key", "record_date", "weight", "county"]
    totals = {r.subject_key: r.total for r in got.filter(
        "kind = 'driver' AND record_date > '2023-11-30' AND record_date <= '2025-11-30'"
    ).groupBy("subject_key").agg(F.sum("weight").alias("total")).collect()}
    from pointwatch.plans.drivers import driver_points_24m

    for r in driver_points_24m(spark, folder).collect():
        text = f"6:driver{len(r.license_id)}:{r.license_id}"
        key = hmac.new(secret, text.encode(), hashlib.sha256).hexdigest()
        assert totals.pop(key) == r.points
    assert not totals
    other = releases.pseudonymised_release(spark, folder, b"another made-up secret text")
    assert other.join(got, "subject_key").count() == 0 and other.count() == got.count()
    plan = got._jdf.queryExecution().toString()
    assert secret.decode() not in plan
    with pytest.raises(ValueError, match="16 bytes"):
        releases.pseudonym(b"short", "license_id")


def test_subjects_never_share_a_key(spark):
    rows = spark.createDataFrame([("N", "YABC"), ("NY", "ABC"), ("", "NYABC"), (None, "NYABC")], "a string, b string")
    keys = [r[0] for r in rows.select(releases.pseudonym(b"made up for this test only", "a", "b")).collect()]
    assert len(set(keys[:3])) == 3 and keys[3] is None


def test_patterns_take_in_later_files(spark, tmp_path):
    spark.range(3).write.parquet(str(tmp_path / "cam_1.parquet"))
    write_csv(tmp_path, "list_1.csv", ["id,name", '1,"a, b"'])
    patterns = {"cam_test": f"{tmp_path}/cam_*.parquet", "list_test": f"{tmp_path}/list_*.csv", "none_test": f"{tmp_path}/none_*.json"}
    from pyspark.sql.types import StructType

    schemas = {"list_test": StructType().add("id", "integer").add("name", "string")}
    report = catalog.register_patterns(spark, patterns, schemas)
    assert {r.table_name: r.status for r in report.collect()} == {
        "cam_test": "registered", "list_test": "registered", "none_test": "no_files"
    }
    later = spark.newSession()
    assert later.table("cam_test").count() == 3
    spark.range(4).write.parquet(str(tmp_path / "cam_2.parquet"))
    write_csv(tmp_path, "list_2.csv", ["id,name", "2,c"])
    assert later.table("cam_test").count() == spark.table("cam_test").count() == 7
    assert {tuple(r) for r in later.table("list_test").collect()} == {(1, "a, b"), (2, "c")}
    assert not later.catalog.tableExists("none_test")
    catalog.register_patterns(spark, {"cam_test": f"{tmp_path}/cam_2*.parquet"})
    assert later.table("cam_test").count() == 4
    catalog.register_patterns(spark, {"cam_test": f"{tmp_path}/gone_*.parquet"})
    assert not later.catalog.tableExists("cam_test")
    assert len(os.listdir(tmp_path)) == 4  # registering never touches the files


def test_preview_returns_whole_rows(spark):
    df = spark.range(1000).withColumn("b", F.col("id") * 2)
    rows = catalog.preview(df, 200).collect()
    assert len({r.id for r in rows}) == 200 and all(r.b == 2 * r.id for r in rows)
    assert catalog.preview(df.limit(3), 200).count() == 3


def test_reoffending_by_hand(spark):
    # (licence, day, points): A enters in January and again after its points expire.
    rows = [
        ("A", "2023-01-31", 11), ("A", "2023-04-30", 0), ("B", "2023-01-10", 11), ("B", "2023-04-11", 0),
        ("C", "2023-01-05", 11), ("C", "2023-01-05", 3), ("D", "2023-12-15", 11), ("D", "2024-01-01", 1),
        ("E", "2024-02-01", 11), ("F", "2023-01-20", 10),
    ]
    records = spark.createDataFrame([(k, day(d), p) for k, d, p in rows], "license_id string, violation_date date, points int")
    got = {tuple(r)[1:] for r in history.reoffending(records, DRIVER_RULE, "2024-01-31").collect()}
    assert got == {
        (day("2023-01-01"), 3, 1, 2, 2),
        (day("2023-12-01"), 1, None, None, None),
    }
