"""Change-point totals against a brute-force evaluation of the trailing-window definition."""

from __future__ import annotations

import calendar
import datetime as dt
import random

from hypothesis import given, settings
from hypothesis import strategies as st

from pointwatch.operators import timeline
from pointwatch.rules import DRIVER_RULE


def minus_months(d: dt.date, months: int) -> dt.date:
    m = d.month - 1 - months
    y, m = d.year + m // 12, m % 12 + 1
    return dt.date(y, m, min(d.day, calendar.monthrange(y, m)[1]))


def brute_total(recs, d, months):
    lo = minus_months(d, months)
    return sum(p for day, p in recs if lo < day <= d)


def brute(records, months, threshold):
    by = {}
    for lic, day, p in records:
        by.setdefault(lic, []).append((day, p))
    rolling, crossings = {}, set()
    for lic, recs in by.items():
        for day in {d for d, _ in recs}:
            t = brute_total(recs, day, months)
            rolling[(lic, day)] = t
            if t >= threshold and brute_total(recs, day - dt.timedelta(days=1), months) < threshold:
                crossings.add((lic, day, t))
    return rolling, crossings


def check(spark, records):
    df = spark.createDataFrame(records, "license_id string, violation_date date, points int")
    rolling, crossings = brute(records, DRIVER_RULE.months, DRIVER_RULE.threshold)
    got_roll = {(r.license_id, r.day): r.total for r in timeline.rolling_totals(df, DRIVER_RULE).collect()}
    got_x = {(r.license_id, r.crossing_date, r.total) for r in timeline.crossings(df, DRIVER_RULE).collect()}
    assert got_roll == rolling
    assert got_x == crossings


def test_random_histories(spark):
    rng = random.Random(7)
    # Dates cluster on month ends and leap days, where month arithmetic is hardest.
    special = [dt.date(y, m, calendar.monthrange(y, m)[1]) for y in (1999, 2000, 2001) for m in range(1, 13)]
    special += [dt.date(2000, 2, 29), dt.date(2000, 3, 1), dt.date(2002, 2, 28), dt.date(2002, 3, 1)]
    records = []
    for i in range(40):
        for _ in range(rng.randint(1, 14)):
            day = rng.choice(special) if rng.random() < 0.5 else dt.date(1999, 1, 1) + dt.timedelta(days=rng.randint(0, 1460))
            records.append((f"L{i}", day, rng.choice([0, 2, 3, 4, 5, 6, 8, 11])))
    check(spark, records)


@settings(max_examples=8, deadline=None)
@given(
    st.lists(
        st.tuples(
            st.sampled_from(["A", "B", "C"]),
            st.dates(min_value=dt.date(1999, 1, 1), max_value=dt.date(2003, 12, 31)),
            st.integers(min_value=0, max_value=11),
        ),
        min_size=1,
        max_size=30,
    )
)
def test_hypothesis_histories(spark, records):
    check(spark, records)


def test_exits_against_every_day(spark):
    rng = random.Random(11)
    special = [dt.date(2000, 2, 29), dt.date(2000, 1, 31), dt.date(2000, 3, 31), dt.date(1999, 12, 31)]
    records = []
    for i in range(25):
        for _ in range(rng.randint(1, 8)):
            day = rng.choice(special) if rng.random() < 0.4 else dt.date(1999, 6, 1) + dt.timedelta(days=rng.randint(0, 900))
            records.append((f"E{i}", day, rng.choice([3, 4, 5, 6, 8, 11])))
    by = {}
    for lic, day, p in records:
        by.setdefault(lic, []).append((day, p))
    want = set()
    for lic, recs in by.items():
        day = min(d for d, _ in recs)
        end = max(d for d, _ in recs) + dt.timedelta(days=800)
        prev = brute_total(recs, day - dt.timedelta(days=1), DRIVER_RULE.months)
        while day <= end:
            t = brute_total(recs, day, DRIVER_RULE.months)
            if t < DRIVER_RULE.threshold <= prev:
                want.add((lic, day, t))
            prev, day = t, day + dt.timedelta(days=1)
    df = spark.createDataFrame(records, "license_id string, violation_date date, points int")
    got = {(r.license_id, r.exit_date, r.total) for r in timeline.exits(df, DRIVER_RULE).collect()}
    assert got == want


def test_a_month_needs_only_the_records_behind_it(spark):
    """Crossings and exits of a month are the same from all records and from those behind it."""
    rng = random.Random(11)
    records = [
        (f"L{rng.randint(1, 25)}", dt.date(1998, 1, 1) + dt.timedelta(days=rng.randint(0, 1800)), rng.choice([0, 2, 5, 11]))
        for _ in range(500)
    ]
    # Records on either side of the edges, where a leap day and month ends meet.
    edges = [dt.date(1998, 2, 27), dt.date(1998, 2, 28), dt.date(1998, 3, 1), dt.date(2000, 2, 29), dt.date(2000, 3, 31), dt.date(2000, 4, 1)]
    records += [(f"E{i}{j}", day, 6) for i, a in enumerate(edges) for j, b in enumerate(edges) for day in (a, b)]
    df = spark.createDataFrame(records, "license_id string, violation_date date, points int")
    seen = []
    for first, last in [("2000-02-01", "2000-02-29"), ("2000-03-01", "2000-03-31"), ("2001-06-01", "2001-06-30")]:
        behind = timeline.records_behind(df, DRIVER_RULE, first, last)
        assert behind.count() < len(records)
        for found, date in [(timeline.crossings, "crossing_date"), (timeline.exits, "exit_date")]:
            rows = [
                sorted(tuple(r) for r in found(source, DRIVER_RULE).filter(f"{date} BETWEEN DATE '{first}' AND DATE '{last}'").collect())
                for source in (df, behind)
            ]
            assert rows[0] == rows[1]
            seen += rows[0]
    assert seen
