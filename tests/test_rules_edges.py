"""Hand-made edge cases of the trailing-window rules, bands, conforming and merging."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from pointwatch.functions.bands import band_points, speed_band
from pointwatch.operators import timeline
from pointwatch.operators.conform import conform_tickets, conform_violations
from pointwatch.operators.merge import merge_tickets
from pointwatch.operators.trailing import flagged, near_threshold, trailing_totals
from pointwatch.rules import DRIVER_RULE, PLATE_RULE
from pointwatch.sources.schemas import CAMERA_FEED, VIOLATION_FEED

AS_OF = "2000-11-30"

# Licence ids below are made up for these tests.
CASES = {
    "L_EDGE": ([(11, "1998-11-30")], 0, "clear", ["1998-11-30"]),
    "L_INSIDE": ([(11, "1998-12-01")], 11, "flagged", ["1998-12-01"]),
    "L_ON_ASOF": ([(8, "2000-01-10"), (3, "2000-11-30")], 11, "flagged", ["2000-11-30"]),
    "L_SHORT": ([(8, "2000-01-10"), (2, "2000-11-30")], 10, "near", []),
    "L_LOW": ([(4, "2000-01-10"), (3, "2000-11-30")], 7, "clear", []),
    "L_AFTER": ([(8, "2000-01-10"), (3, "2000-12-01")], 8, "near", ["2000-12-01"]),
    "L_SAMEDAY": ([(6, "2000-11-05"), (5, "2000-11-05"), (3, "2000-11-05")], 14, "flagged", ["2000-11-05"]),
    "L_REENTRY": ([(11, "1998-01-10"), (11, "2000-11-05")], 11, "flagged", ["1998-01-10", "2000-11-05"]),
    "L_REPLACED": ([(11, "1998-11-05"), (11, "2000-11-05")], 11, "flagged", ["1998-11-05"]),
    "L_ONOFF": ([(8, "1998-11-20"), (3, "2000-11-10")], 3, "clear", ["2000-11-10"]),
}


@pytest.fixture(scope="module")
def records(spark):
    rows = [
        (lic, dt.date.fromisoformat(d), p)
        for lic, (offences, *_rest) in CASES.items()
        for p, d in offences
    ]
    return spark.createDataFrame(rows, "license_id string, violation_date date, points int")


def test_totals_and_status(records):
    totals = {r.license_id: r.total for r in trailing_totals(records, DRIVER_RULE, AS_OF).collect()}
    flagged_ids = {r.license_id for r in flagged(trailing_totals(records, DRIVER_RULE, AS_OF), DRIVER_RULE).collect()}
    near_ids = {r.license_id for r in near_threshold(trailing_totals(records, DRIVER_RULE, AS_OF), DRIVER_RULE).collect()}
    for lic, (_offences, total, status, _x) in CASES.items():
        assert totals.get(lic, 0) == total, lic
        want = {"flagged": lic in flagged_ids, "near": lic in near_ids}
        assert want == {"flagged": status == "flagged", "near": status == "near"}, lic


def test_crossings(records):
    got = {}
    for r in timeline.crossings(records, DRIVER_RULE).collect():
        got.setdefault(r.license_id, []).append(r.crossing_date.isoformat())
    for lic, (_o, _t, _s, crossings) in CASES.items():
        assert sorted(got.get(lic, [])) == crossings, lic


def test_exit_dates_follow_expiry(spark):
    # Made-up licence: 11 points on a leap day; it leaves the 24-month window the day
    # after 2002-02-28, because 2002-02-28 minus 24 months is 2000-02-28.
    df = spark.createDataFrame([("L_LEAP", dt.date(2000, 2, 29), 11)], "license_id string, violation_date date, points int")
    row = timeline.exit_dates(df, DRIVER_RULE, "2001-06-30").collect()[0]
    assert row.total == 11 and row.exit_date == dt.date(2002, 3, 1)


def test_leap_day_ticket_window(spark):
    df = spark.createDataFrame([("NY", "P1", dt.date(2000, 2, 29))], "plate_state string, plate string, issue_date date")
    assert trailing_totals(df, PLATE_RULE, "2001-02-28").count() == 1
    assert trailing_totals(df, PLATE_RULE, "2001-03-01").count() == 0


def test_plate_threshold_bands(spark):
    rows = []
    for plate, n in [("P13", 13), ("P14", 14), ("P15", 15), ("P16", 16)]:
        rows += [("NY", plate, dt.date(2000, 6, 1) + dt.timedelta(days=i)) for i in range(n)]
    df = spark.createDataFrame(rows, "plate_state string, plate string, issue_date date")
    tot = trailing_totals(df, PLATE_RULE, AS_OF, count_name="tickets")
    assert {r.plate for r in flagged(tot, PLATE_RULE, "tickets").collect()} == {"P16"}
    assert {r.plate for r in near_threshold(tot, PLATE_RULE, "tickets").collect()} == {"P14", "P15"}


def test_speed_bands(spark):
    mph = [0, 1, 10, 11, 20, 21, 30, 31, 40, 41, None]
    df = spark.createDataFrame([(m,) for m in mph], "mph_over int")
    got = [(r.b, r.p) for r in df.select(speed_band("mph_over").alias("b"), band_points("mph_over").alias("p")).collect()]
    assert [p for _, p in got] == [0, 3, 3, 4, 4, 6, 6, 8, 8, 11, 0]
    assert [b for b, _ in got] == [None, "1-10", "1-10", "11-20", "11-20", "21-30", "21-30", "31-40", "31-40", "over 40", None]


def _violation_rows(spark, rows):
    ts = dt.datetime(2000, 12, 1, 12, 0, 0)
    full = [(vid, 0, "violation_history.parquet", lic, d, code, "text", "ALDER", ts) for vid, lic, d, code in rows]
    return spark.createDataFrame(full, VIOLATION_FEED)


def test_conform_rejects_and_keeps_leading_zeros(spark):
    # Made-up records: an impossible date, a blank licence and a licence with leading zeros.
    df = _violation_rows(spark, [
        ("V1", "123456789", "02/30/2000", "SP01"),
        ("V2", "   ", "2000-05-01", "SP01"),
        ("V3", " 007 ", "2000-05-01", " sp01 "),
        ("V4", "123456789", "2000-5-01", "SP01"),
        ("V5", "123456789", "05/01/2000", "SP01"),
    ])
    got = {r.violation_id: r for r in conform_violations(df).collect()}
    assert got["V1"].reject_reason == "bad_date"
    assert got["V2"].reject_reason == "missing_license"
    assert got["V3"].reject_reason is None and got["V3"].license_id == "007"
    assert got["V3"].violation_code == "SP01"
    assert got["V4"].reject_reason == "bad_date"
    assert got["V5"].violation_date == dt.date(2000, 5, 1)


def _ticket(tid, batch, date, received, plate="ABC1", state="NY", mph=12):
    return (tid, batch, f"camera_update_{batch}.csv", plate, state, "PAS", date, "10:00:00",
            "CAM1001", mph, 50.0, "img", received)


def test_correction_moves_ticket_out_of_window(spark):
    t0 = dt.datetime(2000, 11, 1)
    rows = [_ticket("CT1", 0, "2000-10-15", t0), _ticket("CT1", 3, "10/15/1999", t0 + dt.timedelta(days=30))]
    merged = merge_tickets(conform_tickets(spark.createDataFrame(rows, CAMERA_FEED)).drop("reject_reason"))
    assert [r.issue_date for r in merged.collect()] == [dt.date(1999, 10, 15)]
    assert trailing_totals(merged, PLATE_RULE, AS_OF).count() == 0


def test_merge_picks_latest_batch_then_receipt(spark):
    t0 = dt.datetime(2000, 11, 1)
    rows = [
        _ticket("CT2", 2, "2000-10-15", t0, mph=5),
        _ticket("CT2", 2, "2000-10-15", t0, mph=5),
        _ticket("CT2", 1, "2000-10-15", t0 + dt.timedelta(days=9), mph=7),
        _ticket("CT2", 2, "2000-10-15", t0 + dt.timedelta(seconds=1), mph=9),
    ]
    merged = merge_tickets(conform_tickets(spark.createDataFrame(rows, CAMERA_FEED)).drop("reject_reason")).collect()
    assert len(merged) == 1 and merged[0].mph_over == 9
    twice = merge_tickets(merge_tickets(conform_tickets(spark.createDataFrame(rows, CAMERA_FEED)).drop("reject_reason")))
    assert [r.mph_over for r in twice.collect()] == [9]


def test_conformed_keys_ignore_case_and_padding(spark):
    t0 = dt.datetime(2000, 11, 1)
    rows = [_ticket(" ct3 ", 3, " 10/15/2000 ", t0, plate=" abc1  ", state=" ny ")]
    r = conform_tickets(spark.createDataFrame(rows, CAMERA_FEED)).collect()[0]
    assert (r.ticket_id, r.plate, r.plate_state, r.issue_date) == ("CT3", "ABC1", "NY", dt.date(2000, 10, 15))
    assert r.reject_reason is None


def test_accepted_plus_rejected_equals_input(spark):
    from tests.support import sf_dir
    from pointwatch.sources import tables

    raw = tables.camera_feed(spark, sf_dir("0.001"))
    conformed = conform_tickets(raw)
    n_acc = conformed.filter(F.col("reject_reason").isNull()).count()
    n_rej = conformed.filter(F.col("reject_reason").isNotNull()).count()
    assert n_acc + n_rej == raw.count()


def test_conform_with_column_map_and_formats(spark):
    # A made-up delivery with its own column names and day-first dates.
    ts = dt.datetime(2000, 12, 1, 12, 0, 0)
    rows = [("V7", 0, "x.csv", "123456789", "31.05.2000", "SP01", "t", "ALDER", ts)]
    names = ["record_no", "batch_seq", "source_file", "licence", "offence_day", "violation_code",
             "violation_text", "county", "received_at"]
    df = spark.createDataFrame(rows, names)
    out = conform_violations(
        df,
        column_map={"record_no": "violation_id", "licence": "license_id", "offence_day": "violation_date"},
        date_formats=("dd.MM.yyyy",),
    ).collect()[0]
    assert (out.violation_id, out.license_id, out.violation_date, out.reject_reason) == (
        "V7", "123456789", dt.date(2000, 5, 31), None
    )
