"""Upserts and the state-store stream on small rows built here."""

from __future__ import annotations

import datetime as dt
import tempfile

from pointwatch.operators.conform import conform_tickets
from pointwatch.operators.merge import merge_tickets, upsert
from pointwatch.plans.upserts import upsert_batch
from pointwatch.rules import PLATE_RULE
from pointwatch.sinks import versioned
from pointwatch.sources.schemas import CAMERA_FEED, MERGED_TICKET_COLUMNS
from pointwatch.streaming import stateful_merge as sm


def _ticket(tid, batch, date, received, plate="ABC1", mph=12):
    return (tid, batch, f"camera_update_{batch}.csv", plate, "NY", "PAS", date, "10:00:00",
            "CAM1001", mph, 50.0, "img", received)


T0 = dt.datetime(2025, 10, 1, 8, 0, 0)
FIRST = [_ticket(f"CT{i}", 0, "2025-09-01", T0) for i in range(5)] + [_ticket(None, 0, "2025-09-01", T0)]
SECOND = [
    _ticket("CT1", 1, "2025-09-02", T0 + dt.timedelta(days=3), plate="XYZ9"),  # correction
    _ticket("CT9", 1, "2025-09-05", T0 + dt.timedelta(days=3)),  # new ticket
    _ticket("CT2", 0, "2025-09-01", T0),  # repeat of a stored version
    _ticket("CT3", 1, "02/30/2025", T0 + dt.timedelta(days=3)),  # impossible date, rejected
]


def test_upsert_matches_full_merge_and_repeats_are_noops(spark):
    root = tempfile.mkdtemp(prefix="pointwatch-upsert-", dir="/tmp")
    first = conform_tickets(spark.createDataFrame(FIRST, CAMERA_FEED))
    second = conform_tickets(spark.createDataFrame(SECOND, CAMERA_FEED))
    upsert_batch(spark, root, first, "ticket_id", MERGED_TICKET_COLUMNS, "0")
    once = upsert_batch(spark, root, second, "ticket_id", MERGED_TICKET_COLUMNS, "1").collect()
    twice = upsert_batch(spark, root, second, "ticket_id", MERGED_TICKET_COLUMNS, "1").collect()
    full = merge_tickets(
        conform_tickets(spark.createDataFrame(FIRST + SECOND, CAMERA_FEED)).filter("reject_reason IS NULL").drop("reject_reason")
    ).collect()
    assert sorted(once) == sorted(full) == sorted(twice)
    assert len(versioned.versions(spark, f"{root}/table")) == 3
    assert spark.read.parquet(f"{root}/quarantine/batch=1").count() == 1


def test_upsert_reads_and_sends_stored_rows_once(spark, monkeypatch):
    root = tempfile.mkdtemp(prefix="pointwatch-upsert-", dir="/tmp")
    first = conform_tickets(spark.createDataFrame(FIRST, CAMERA_FEED))
    second = conform_tickets(spark.createDataFrame(SECOND, CAMERA_FEED))
    upsert_batch(spark, root, first, "ticket_id", MERGED_TICKET_COLUMNS, "0")
    written = []
    monkeypatch.setattr(versioned, "write_next", lambda spark, root, df: written.append(df) or df)
    upsert_batch(spark, root, second, "ticket_id", MERGED_TICKET_COLUMNS, "1")
    execution = written[0]._jdf.queryExecution()
    assert execution.optimizedPlan().toString().count(" parquet") == 1
    # One exchange reduces the batch to its winners, one brings stored and incoming rows together.
    assert execution.executedPlan().toString().count("Exchange hashpartitioning") == 2


def test_upsert_picks_the_winner_of_stored_and_incoming(spark):
    later = T0 + dt.timedelta(days=3)
    stored = [
        _ticket("A", 2, "2025-09-01", later), _ticket("B", 1, "2025-09-01", T0), _ticket("C", 1, "2025-09-01", T0, mph=None),
        _ticket("D", 1, "2025-09-01", later), _ticket("E", 0, "2025-09-01", T0),
    ]
    incoming = [
        _ticket("A", 1, "2025-09-02", later), _ticket("B", 2, "2025-09-02", T0), _ticket("C", 1, "2025-09-01", T0, mph=9),
        _ticket("D", 1, "2025-09-02", T0), _ticket("F", 1, "2025-09-02", T0),
    ]
    old, new = (conform_tickets(spark.createDataFrame(rows, CAMERA_FEED)).drop("reject_reason") for rows in (stored, incoming))
    got = {r.ticket_id: (r.batch_seq, r.issue_date.day, r.mph_over) for r in upsert(old, new, "ticket_id", MERGED_TICKET_COLUMNS).collect()}
    assert got == {"A": (2, 1, 12), "B": (2, 2, 12), "C": (1, 1, 9), "D": (1, 1, 12), "E": (0, 1, 12), "F": (1, 2, 12)}


def test_stream_restart_counts_once(spark):
    root = tempfile.mkdtemp(prefix="pointwatch-stream-", dir="/tmp")
    landing = f"{root}/landing"
    spec = sm.StreamSpec(conform=conform_tickets, key="ticket_id", columns=MERGED_TICKET_COLUMNS,
                         rule=PLATE_RULE, as_of="2025-11-30")
    spark.createDataFrame(FIRST, CAMERA_FEED).coalesce(1).write.mode("append").parquet(landing)
    sm.run_stateful_merge(spark, landing, root, CAMERA_FEED, spec)
    sm.run_stateful_merge(spark, landing, root, CAMERA_FEED, spec)  # nothing new: no change
    spark.createDataFrame(SECOND, CAMERA_FEED).coalesce(1).write.mode("append").parquet(landing)
    sm.run_stateful_merge(spark, landing, root, CAMERA_FEED, spec)
    totals = {(r.plate_state, r.plate): r.records for r in sm.current_totals_table(spark, root, PLATE_RULE).collect()}
    assert totals == {("NY", "ABC1"): 5, ("NY", "XYZ9"): 1}
    schema = conform_tickets(spark.createDataFrame(FIRST, CAMERA_FEED)).drop("reject_reason").schema
    merged = {r.ticket_id: r.plate for r in sm.merged_table(spark, root, spec, schema).collect()}
    assert merged["CT1"] == "XYZ9" and "CT9" in merged and len(merged) == 6


def test_a_micro_batch_writes_each_row_once(spark):
    """New, corrected, repeated and late versions over three arrivals.  Tickets are made up."""
    root = tempfile.mkdtemp(prefix="pointwatch-once-", dir="/tmp")
    landing = f"{root}/landing"
    spec = sm.StreamSpec(conform=conform_tickets, key="ticket_id", columns=MERGED_TICKET_COLUMNS)
    arrivals = [
        [_ticket("A", 1, "2025-09-01", T0), _ticket("B", 1, "2025-09-01", T0), _ticket("C", 1, "2025-09-01", T0, mph=None)],
        [_ticket("B", 2, "2025-09-02", T0), _ticket("B", 2, "2025-09-02", T0), _ticket("D", 2, "2025-09-02", T0)],
        [_ticket("A", 0, "2025-09-03", T0), _ticket(None, 3, "2025-09-03", T0)],
    ]
    for rows in arrivals:
        spark.createDataFrame(rows, CAMERA_FEED).write.mode("append").parquet(landing)
        sm.run_stateful_merge(spark, landing, root, CAMERA_FEED, spec)
        newest = sm.epoch_dir(f"{root}/merged", sm.committed_epochs(spark, f"{root}/merged")[-1])
        table = sm.merged_table(spark, root, spec, CAMERA_FEED)
        assert spark.read.option("recursiveFileLookup", True).parquet(newest).count() == table.count()
    got = {(r.ticket_id, r.issue_date.day, r.mph_over) for r in table.collect()}
    assert got == {("A", 1, 12), ("B", 2, 12), ("C", 1, None), ("D", 2, 12)}


def test_alerts_come_with_the_batch_that_causes_them(spark):
    """Sixteen tickets over two arrivals; a repeated micro-batch changes nothing.  Tickets are made up."""
    root = tempfile.mkdtemp(prefix="pointwatch-alerts-", dir="/tmp")
    landing = f"{root}/landing"
    spec = sm.StreamSpec(conform=conform_tickets, key="ticket_id", columns=MERGED_TICKET_COLUMNS,
                         rule=PLATE_RULE, as_of="2025-11-30")
    arrivals = [
        [_ticket(f"A{i}", 0, "2025-09-01", T0) for i in range(15)],
        [_ticket("A15", 1, "2025-09-02", T0), _ticket("A0", 1, "2025-09-02", T0, mph=None)],
        [_ticket("A1", 2, "2025-09-02", T0, plate="XYZ9")],  # a correction takes the plate off the list
        [_ticket("A16", 3, "2025-09-03", T0)],
    ]
    seen = []
    for rows in arrivals:
        spark.createDataFrame(rows, CAMERA_FEED).write.mode("append").parquet(landing)
        sm.run_stateful_merge(spark, landing, root, CAMERA_FEED, spec)
        seen.append([(r.plate, r.total) for r in sm.read_alerts(spark, root, PLATE_RULE).orderBy("epoch").collect()])
    assert seen == [[], [("ABC1", 16)], [("ABC1", 16)], [("ABC1", 16), ("ABC1", 16)]]
    last = sm.committed_epochs(spark, f"{root}/merged")[-1]
    again = spark.createDataFrame(arrivals[0], CAMERA_FEED)
    sm._apply(spark, root, sm.winners(again, "ticket_id"), last, spec)
    assert sm.merged_table(spark, root, spec, CAMERA_FEED).count() == 17
    # What a stopped run left unfinished isn't read and is built again.
    unfinished = f"{sm.epoch_dir(f'{root}/merged', last + 1)}/table"
    again.limit(1).write.parquet(unfinished)
    assert sm.merged_table(spark, root, spec, CAMERA_FEED).count() == 17
    extra = conform_tickets(spark.createDataFrame([_ticket("A99", 3, "2025-09-03", T0)], CAMERA_FEED)).drop("reject_reason")
    sm._apply(spark, root, extra, last + 1, spec)
    assert sm.merged_table(spark, root, spec, CAMERA_FEED).count() == 18
