"""Jobs that follow subjects before and after a list entry, on records made up for these tests."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from pointwatch.operators.periods import joined_spans
from pointwatch.plans import limiters, replay, sharing
from pointwatch.rules import DRIVER_RULE, PLATE_RULE
from tests.support import sf_dir
from tests.test_plans import plan_text


def day(text: str) -> dt.date:
    return dt.date.fromisoformat(text)


PERIODS = "plate_state string, plate string, valid_from date, valid_to date, owner_license_id string, operator_license_id string"
TICKETS = "plate_state string, plate string, issue_date date"
HELD = [
    ("NY", "AAA1", day("2020-01-01"), day("2024-02-28"), "P1", None),
    ("NY", "AAA1", day("2024-02-29"), day("2024-12-31"), "P2", "P1"),
    ("NY", "AAA1", day("2025-01-01"), None, None, None),
    ("NY", "BBB2", day("2021-01-01"), day("2025-02-28"), "P1", None),
    ("NY", "BBB2", day("2025-03-01"), None, "P3", None),
]


def entries(spark, *rows):
    return spark.createDataFrame([(who, day(d)) for who, d in rows], "license_id string, entered_on date")


def test_entries_by_points_or_by_vehicle(spark):
    own = spark.createDataFrame([("P1", day("2023-05-01"))], "license_id string, crossing_date date")
    crossed = [("NY", "AAA1", day("2024-02-28")), ("NY", "AAA1", day("2024-02-29")), ("NY", "AAA1", day("2025-06-01"))]
    by_plate = spark.createDataFrame(crossed + [("99", "NOPLATE", day("2024-01-01"))], "plate_state string, plate string, crossing_date date")
    got = limiters.licence_entries(own, by_plate, spark.createDataFrame(HELD, PERIODS)).collect()
    assert {tuple(r) for r in got} == {("P1", day("2023-05-01")), ("P1", day("2024-02-28")), ("P2", day("2024-02-29"))}


def test_a_limiter_covers_the_year_after_the_entry(spark):
    listed = entries(spark, ("P1", "2024-02-29"), ("P1", "2024-06-01"), ("P2", "2023-01-01"))
    dates = {"2024-02-29": 0, "2024-03-01": 1, "2025-02-28": 1, "2025-06-01": 1, "2025-06-02": 0}
    rows = [("P1", day(d), "SP01") for d in dates] + [("P1", day("2024-03-01"), "XX99"), ("P2", day("2024-03-01"), "SP05")]
    scored = spark.createDataFrame(rows, "license_id string, violation_date date, violation_code string")
    got = {r.month.isoformat()[:7]: (r.records, r.preventable) for r in limiters.preventable_violations(scored, listed).collect()}
    assert got == {"2024-02": (1, 0), "2024-03": (2, 1), "2025-02": (1, 1), "2025-06": (2, 1)}


def test_tickets_are_covered_by_vehicle_owner_or_operator(spark):
    held = spark.createDataFrame(HELD, PERIODS)
    crossed = spark.createDataFrame(
        [("NY", "CCC3", day("2024-01-01")), ("99", "NOPLATE", day("2024-01-01"))],
        "plate_state string, plate string, crossing_date date",
    )
    rows = [
        ("NY", "AAA1", "2024-05-01"), ("NY", "AAA1", "2024-05-01"),  # P1 operates it
        ("NY", "AAA1", "2025-01-01"),  # nobody's
        ("NY", "BBB2", "2024-05-02"),  # P1 owns it
        ("NY", "CCC3", "2024-05-03"), ("99", "NOPLATE", "2024-05-03"), ("NY", "DDD4", "2024-05-03"),
    ]
    tickets = spark.createDataFrame([(s, p, day(d)) for s, p, d in rows], TICKETS)
    got = limiters.preventable_tickets(tickets, crossed, entries(spark, ("P1", "2024-04-01")), held).collect()
    assert {(r.month, r.records, r.preventable) for r in got} == {(day("2024-05-01"), 6, 4), (day("2025-01-01"), 1, 0)}


def test_spans_are_joined_where_they_touch(spark):
    spans = [
        ("A", "2024-01-01", "2024-12-31"), ("A", "2024-02-01", "2024-03-01"), ("A", "2024-02-01", "2024-03-01"),
        ("A", "2024-12-01", "2025-01-31"), ("A", "2025-02-01", "2025-02-02"), ("A", "2025-02-04", "2025-02-04"),
        ("B", "2024-06-01", "2024-06-02"),
    ]
    frame = spark.createDataFrame([(k, day(a), day(b)) for k, a, b in spans], "k string, valid_from date, valid_to date")
    assert sorted(tuple(r) for r in joined_spans(frame, ["k"]).collect()) == [
        ("A", day("2024-01-01"), day("2025-02-02")), ("A", day("2025-02-04"), day("2025-02-04")),
        ("B", day("2024-06-01"), day("2024-06-02")),
    ]


def test_limiter_days_end_with_the_holder(spark):
    listed = entries(spark, ("P1", "2023-12-31"), ("P1", "2024-06-30"), ("P1", "2024-06-30"), (None, "2024-01-01"))
    crossed = spark.createDataFrame([("NY", "BBB2", day("2024-01-31"))], "plate_state string, plate string, crossing_date date")
    got = limiters.vehicle_limiter_days(crossed, listed, spark.createDataFrame(HELD, PERIODS)).collect()
    # P1 operates AAA1 up to the end of 2024 and owns BBB2, which has an entry of its own, up to February 2025.
    assert {tuple(r) for r in got} == {
        ("NY", "AAA1", day("2024-01-01"), day("2024-12-31")), ("NY", "BBB2", day("2024-01-01"), day("2025-02-28")),
    }


def test_tickets_are_read_once_to_find_the_preventable_ones(spark, tmp_path):
    rows = [("NY", "AAA1", day("2024-05-01")), ("NY", "AAA1", day("2024-05-01"))]
    spark.createDataFrame(rows, TICKETS).write.parquet(f"{tmp_path}/tickets")
    crossed = spark.createDataFrame([], "plate_state string, plate string, crossing_date date")
    found = limiters.preventable_tickets(
        spark.read.parquet(f"{tmp_path}/tickets"), crossed, entries(spark, ("P1", "2024-04-01")),
        spark.createDataFrame(HELD, PERIODS),
    )
    assert plan_text(found).count("Location: InMemoryFileIndex") == 1
    assert [tuple(r) for r in found.collect()] == [("plate", day("2024-05-01"), 2, 2)]


def test_transfers_by_hand(spark):
    held = spark.createDataFrame(HELD, PERIODS)
    dates = ["2023-02-27", "2023-02-28", "2024-02-28", "2024-02-29", "2025-02-27", "2025-02-28"]
    tickets = spark.createDataFrame([("NY", "AAA1", day(d)) for d in dates], TICKETS)
    listed = entries(spark, ("P1", "2023-03-01"), ("P1", "2023-12-01"), ("P1", "2024-02-29"), ("P2", "2023-12-31"))
    got = limiters.transfers_within_a_year(held, listed, tickets).collect()
    # P2 gave AAA1 away a year and a day after its entry; P1 gave BBB2 away a day too late as well.
    assert [tuple(r) for r in got] == [
        ("NY", "AAA1", day("2024-02-29"), "P1", "P2", day("2023-12-01"), True, 2, 2)
    ]


def test_counties_alone_and_together(spark):
    rows = [("P1", "KINGS", 6), ("P1", "QUEENS", 6), ("P2", "KINGS", 11), ("P2", "QUEENS", 1), ("P3", None, 11), ("P3", "KINGS", 0)]
    records = spark.createDataFrame(
        [(who, county, points, day("2025-06-01")) for who, county, points in rows],
        "license_id string, county string, points int, violation_date date",
    )
    got = {tuple(r) for r in sharing.own_runs(records, DRIVER_RULE, "2025-11-30").collect()}
    assert got == {("driver", "KINGS", 3, 1, 3, 2), ("driver", "QUEENS", 2, 0, 2, 1)}


def test_replayed_lists_by_hand(spark):
    rule = PLATE_RULE.with_params(months=2, threshold=2)
    # (plate, offence day, first and last run that held this version); run 0 is January 2024.
    versions = [
        ("A", "2024-01-10", 0, 5), ("A", "2024-02-10", 1, 5),  # listed in February only
        ("B", "2024-01-05", 0, 5), ("B", "2024-01-06", 1, 5),  # the second one came late
        ("C", "2024-01-05", 0, 5), ("C", "2024-01-06", 0, 0),  # the second one was withdrawn
        ("D", "2023-12-29", 0, 5), ("D", "2023-12-31", 0, 5),  # on February 29 only the later day still counts
    ]
    rows = [("NY", p, day(d), a, b) for p, d, a, b in versions]
    frame = spark.createDataFrame(rows, TICKETS + ", current_from int, current_to int")
    found = replay.standings(frame, rule, "2024-01-31", "2024-06-30")
    got = {tuple(r) for r in replay.list_changes(found, rule, "2024-01-31").select("run_date", "plate", "change", "total", "revised").collect()}
    assert got == {
        (day("2024-02-29"), "A", "added", 2, False), (day("2024-03-31"), "A", "removed", 1, False),
        (day("2024-02-29"), "B", "added", 2, True), (day("2024-03-31"), "B", "removed", 0, False),
        (day("2024-01-31"), "C", "added", 2, None), (day("2024-02-29"), "C", "removed", 1, True),
        (day("2024-01-31"), "D", "added", 2, None), (day("2024-02-29"), "D", "removed", 1, False),
    }


def test_additions_less_removals_give_every_list(spark):
    changes = replay.replay_monthly_runs(spark, sf_dir("0.01")).withColumn(
        "step", F.when(F.col("change") == "added", 1).otherwise(-1)
    )
    steps = {}
    for r in changes.groupBy("run_date", "kind").agg(F.sum("step").alias("n")).collect():
        steps[r.run_date, r.kind] = r.n
    # The files of the replay lie beside each other; its standings name the folder.
    folder = changes.inputFiles()[0].split("/driver_standings")[0].split("/plate_standings")[0]
    listed = spark.read.parquet(f"{folder}/lists").groupBy("run_date", "kind").count().collect()
    assert len(listed) > 25
    for r in listed:
        assert r["count"] == sum(n for (on, kind), n in steps.items() if kind == r.kind and on <= r.run_date)
