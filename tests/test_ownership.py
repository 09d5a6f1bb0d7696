"""Ownership periods and the tickets of owners, on entries and tickets made up for these tests."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from pointwatch.plans.ownership import build_owner_report, build_ownership_periods
from pointwatch.sources.schemas import OWNERSHIP_CHANGES
from tests.support import sf_dir


def day(text: str) -> dt.date:
    return dt.date.fromisoformat(text)


def entry(number, plate, owner, since, recorded="2024-01-01", operator=None, state="NY"):
    at = dt.datetime.fromisoformat(recorded).replace(tzinfo=dt.timezone.utc)
    return number, state, plate, owner, operator, since and day(since), at


ENTRIES = [
    entry(1, "AAA1", "P1", "2020-01-01"),
    entry(2, " aaa1 ", " p1 ", "2021-05-01"),  # says the same again
    entry(3, "AAA1", "P9", "2022-03-01", recorded="2022-03-02"),  # recorded wrongly at first
    entry(4, "AAA1", "P2", "2022-03-01", recorded="2022-03-05"),
    entry(5, "AAA1", "P2", "2023-01-01", operator="P3"),
    entry(6, "AAA1", None, "2024-07-01", operator=" "),
    entry(7, "BBB2", "P1", "2023-06-01"),
    entry(8, "BBB2", "P4", "2023-06-01"),  # same moment: the higher number counts
    entry(9, None, "P5", "2023-06-01"),
    entry(10, "CCC3", "P5", None),
]


def test_periods_by_hand(spark):
    changes = spark.createDataFrame(ENTRIES, OWNERSHIP_CHANGES)
    want = {
        ("AAA1", day("2020-01-01"), day("2022-02-28"), "P1", None),
        ("AAA1", day("2022-03-01"), day("2022-12-31"), "P2", None),
        ("AAA1", day("2023-01-01"), day("2024-06-30"), "P2", "P3"),
        ("AAA1", day("2024-07-01"), None, None, None),
        ("BBB2", day("2023-06-01"), None, "P4", None),
    }
    for rows in (changes, changes.union(changes), changes.orderBy(F.rand(7))):
        got = build_ownership_periods(rows).collect()
        assert {r[1:] for r in got} == want and len(got) == len(want)
    assert build_ownership_periods(changes.limit(0)).count() == 0


def test_periods_have_no_gaps(spark):
    from pointwatch.plans.ownership import ownership_periods

    rows = ownership_periods(spark, sf_dir("0.01")).orderBy("plate_state", "plate", "valid_from").collect()
    vehicles = {}
    for r in rows:
        vehicles.setdefault((r.plate_state, r.plate), []).append(r)
    for held in vehicles.values():
        assert held[-1].valid_to is None
        for one, following in zip(held, held[1:]):
            assert one.valid_to + dt.timedelta(days=1) == following.valid_from
            assert (one[4], one[5]) != (following[4], following[5])


def test_owner_report_by_hand(spark, tmp_path):
    held = build_ownership_periods(spark.createDataFrame(ENTRIES, OWNERSHIP_CHANGES))
    # Made-up tickets: (plate, day, how many); P2 owned AAA1 until 2024-06-30.
    counts = [
        ("AAA1", "2024-06-30", 15), ("BBB2", "2024-06-30", 3), ("AAA1", "2024-07-01", 2),
        ("BBB2", "2023-05-31", 4), ("NOPLATE", "2024-05-01", 40), ("AAA1", "2023-06-30", 9),
        ("AAA1", "2023-07-01", 1),
    ]
    rows = [(f"T{i}-{n}", "NY", p, day(d)) for i, (p, d, many) in enumerate(counts) for n in range(many)]
    tickets = spark.createDataFrame(rows, "ticket_id string, plate_state string, plate string, issue_date date")
    folder = str(tmp_path / "report")
    report = build_owner_report(tickets, held, folder, "2024-06-30")
    assert [tuple(r) for r in report.collect()] == [("P2", 16, 1, 0)]
    later = build_owner_report(tickets, held, str(tmp_path / "later"), "2024-07-01")
    assert later.count() == 0  # 15 tickets are left of P2's, and the two of July have no owner
    apart = spark.read.parquet(f"{folder}/unassigned").groupBy("plate", "reason").count().collect()
    assert {tuple(r) for r in apart} == {("NOPLATE", "no_period", 40)}
    reasons = spark.read.parquet(str(tmp_path / "later" / "unassigned")).groupBy("reason").count().collect()
    assert {tuple(r) for r in reasons} == {("no_period", 40), ("no_owner", 2)}


def test_every_ticket_has_an_owner_or_a_reason(spark, tmp_path):
    from pointwatch.operators.trailing import in_window_records
    from pointwatch.plans.feeds import merged_tickets
    from pointwatch.plans.ownership import owner_totals, ownership_periods
    from pointwatch.rules import PLATE_RULE

    folder = str(tmp_path / "law")
    tickets = merged_tickets(spark, sf_dir("0.01"))
    build_owner_report(tickets, ownership_periods(spark, sf_dir("0.01")), folder)
    owners = owner_totals(
        spark.read.parquet(f"{folder}/day_owners"), spark.read.parquet(f"{folder}/periods"), "2025-11-30"
    )
    owned = owners.agg(F.sum("tickets")).first()[0]
    apart = spark.read.parquet(f"{folder}/unassigned").count()
    assert owned + apart == in_window_records(tickets, PLATE_RULE, "2025-11-30").count()
