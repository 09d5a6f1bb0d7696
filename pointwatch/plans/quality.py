"""Data-quality jobs: rejects, corrections, reconciliation, lateness and registry matches."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pointwatch.functions.dates import utc_date
from pointwatch.operators.conform import accepted, rejected
from pointwatch.operators.merge import merge_tickets, merge_violations
from pointwatch.plans.feeds import (
    CONFORMED_TICKETS_SQL,
    CONFORMED_VIOLATIONS_SQL,
    MERGED_TICKETS_SQL,
    MERGED_VIOLATIONS_SQL,
    conformed_tickets,
    conformed_violations,
)
from pointwatch.sources import tables


def reject_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rejected rows per feed, delivery and reason, repeats counted."""
    cam = rejected(conformed_tickets(spark, data_dir)).select(
        F.lit("camera").alias("feed"), "batch_seq", "reject_reason"
    )
    vio = rejected(conformed_violations(spark, data_dir)).select(
        F.lit("violation").alias("feed"), "batch_seq", "reject_reason"
    )
    return (
        cam.unionByName(vio)
        .groupBy("feed", "batch_seq", "reject_reason")
        .agg(F.count(F.lit(1)).alias("rejected_rows"))
    )


def validate_batch(spark: SparkSession, data_dir: str, batch_seq: int = 3) -> DataFrame:
    """One delivered camera file conformed row by row, each unusable row with its reason."""
    return conformed_tickets(spark, data_dir).filter(F.col("batch_seq") == batch_seq).select(
        "ticket_id", "plate_state", "plate", "issue_date", "camera_id", "mph_over",
        "source_file", "reject_reason",
    )


VERSION_COLUMNS = ["plate_state", "plate", "issue_date", "mph_over", "camera_id"]


def correction_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tickets delivered in two or more distinct versions, what changed, and the kept batch.

    Versions are first made distinct per ticket, so repeated deliveries of one
    version add nothing to the per-ticket step.
    """
    acc = accepted(conformed_tickets(spark, data_dir))
    kept = merge_tickets(acc).select("ticket_id", F.col("batch_seq").alias("kept_batch"))
    versions = acc.select("ticket_id", *VERSION_COLUMNS).dropDuplicates()
    # A column changed when two versions differ in it: its min and max differ, or
    # some versions hold null and others a value.  One hash aggregation, with no
    # per-column distinct expansion.
    per_ticket = versions.groupBy("ticket_id").agg(
        F.count(F.lit(1)).alias("versions"),
        *[
            (
                (F.min(c) != F.max(c))
                | ((F.count(c) > 0) & (F.count(c) < F.count(F.lit(1))))
            ).alias(f"_d_{c}")
            for c in VERSION_COLUMNS
        ],
    ).filter(F.col("versions") >= 2)
    changed = F.concat_ws(
        ";", *[F.when(F.coalesce(F.col(f"_d_{c}"), F.lit(False)), F.lit(c)) for c in VERSION_COLUMNS]
    )
    return per_ticket.join(kept, "ticket_id", "left").select(
        "ticket_id", "versions", changed.alias("changed"), "kept_batch"
    )


def _reconcile(conformed: DataFrame, merged: DataFrame, feed: str) -> DataFrame:
    read = conformed.groupBy("batch_seq").agg(
        F.count(F.lit(1)).alias("rows_read"),
        F.count_if(F.col("reject_reason").isNotNull()).alias("rows_rejected"),
    )
    kept = merged.groupBy("batch_seq").agg(F.count(F.lit(1)).alias("rows_kept"))
    joined = read.join(kept, "batch_seq", "full")
    return joined.select(
        F.lit(feed).alias("feed"),
        "batch_seq",
        F.coalesce("rows_read", F.lit(0)).alias("rows_read"),
        F.coalesce("rows_rejected", F.lit(0)).alias("rows_rejected"),
        F.coalesce("rows_kept", F.lit(0)).alias("rows_kept"),
    ).withColumn("rows_superseded", F.col("rows_read") - F.col("rows_rejected") - F.col("rows_kept"))


def batch_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    ct = conformed_tickets(spark, data_dir)
    cv = conformed_violations(spark, data_dir)
    return _reconcile(ct, merge_tickets(accepted(ct)), "camera").unionByName(
        _reconcile(cv, merge_violations(accepted(cv)), "violation")
    )


def _lateness(merged: DataFrame, date_col: str, feed: str) -> DataFrame:
    lag = F.datediff(utc_date("received_at"), F.col(date_col))
    return merged.groupBy("batch_seq").agg(
        F.count(F.lit(1)).alias("records"),
        F.count_if(lag > 30).alias("late_records"),
        F.max(lag).cast("int").alias("max_lag_days"),
    ).select(F.lit(feed).alias("feed"), "batch_seq", "records", "late_records", "max_lag_days")


def late_arrivals(spark: SparkSession, data_dir: str) -> DataFrame:
    ct = conformed_tickets(spark, data_dir)
    cv = conformed_violations(spark, data_dir)
    return _lateness(merge_tickets(accepted(ct)), "issue_date", "camera").unionByName(
        _lateness(merge_violations(accepted(cv)), "violation_date", "violation")
    )


def registry_match_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Share of merged records per delivery whose vehicle or driver is registered."""
    tickets = merge_tickets(accepted(conformed_tickets(spark, data_dir)))
    violations = merge_violations(accepted(conformed_violations(spark, data_dir)))
    vehicles = (
        tables.vehicle_registry(spark, data_dir)
        .select("plate_state", "plate")
        .dropDuplicates()
        .withColumn("_hit", F.lit(1))
    )
    drivers = (
        tables.driver_registry(spark, data_dir)
        .select("license_id")
        .dropDuplicates()
        .withColumn("_hit", F.lit(1))
    )
    # Counted per subject first, so a placeholder plate joins as one row per delivery.
    t = tickets.groupBy("plate_state", "plate", "batch_seq").agg(F.count(F.lit(1)).alias("n"))
    v = violations.groupBy("license_id", "batch_seq").agg(F.count(F.lit(1)).alias("n"))
    t = t.join(vehicles, ["plate_state", "plate"], "left").select(F.lit("camera").alias("feed"), "batch_seq", "n", "_hit")
    v = v.join(drivers, "license_id", "left").select(F.lit("violation").alias("feed"), "batch_seq", "n", "_hit")
    matched = F.coalesce(F.sum(F.col("n") * F.col("_hit")), F.lit(0))
    return (
        t.unionByName(v)
        .groupBy("feed", "batch_seq")
        .agg(F.sum("n").alias("records"), matched.alias("matched"))
        .withColumn("match_rate", F.col("matched") / F.col("records"))
    )


REJECT_SUMMARY_SQL = (
    "WITH "
    + CONFORMED_TICKETS_SQL
    + ",\n"
    + CONFORMED_VIOLATIONS_SQL
    + """
SELECT 'camera' AS feed, batch_seq, reject_reason, count(*) AS rejected_rows
FROM conformed_tickets WHERE reject_reason IS NOT NULL GROUP BY ALL
UNION ALL
SELECT 'violation', batch_seq, reject_reason, count(*)
FROM conformed_violations WHERE reject_reason IS NOT NULL GROUP BY ALL"""
)

VALIDATE_BATCH_SQL = (
    "WITH "
    + CONFORMED_TICKETS_SQL
    + """
SELECT ticket_id, plate_state, plate, issue_date, camera_id, mph_over, source_file, reject_reason
FROM conformed_tickets WHERE batch_seq = 3"""
)

CORRECTION_AUDIT_SQL = (
    "WITH "
    + MERGED_TICKETS_SQL
    + """,
v AS (SELECT DISTINCT ticket_id, plate_state, plate, issue_date, mph_over, camera_id
      FROM conformed_tickets WHERE reject_reason IS NULL),
g AS (SELECT ticket_id, count(*) AS versions,
        count(DISTINCT plate_state) + max(CASE WHEN plate_state IS NULL THEN 1 ELSE 0 END) AS n1,
        count(DISTINCT plate) + max(CASE WHEN plate IS NULL THEN 1 ELSE 0 END) AS n2,
        count(DISTINCT issue_date) + max(CASE WHEN issue_date IS NULL THEN 1 ELSE 0 END) AS n3,
        count(DISTINCT mph_over) + max(CASE WHEN mph_over IS NULL THEN 1 ELSE 0 END) AS n4,
        count(DISTINCT camera_id) + max(CASE WHEN camera_id IS NULL THEN 1 ELSE 0 END) AS n5
      FROM v GROUP BY ticket_id HAVING count(*) >= 2)
SELECT g.ticket_id, g.versions,
  concat_ws(';', CASE WHEN n1 > 1 THEN 'plate_state' END, CASE WHEN n2 > 1 THEN 'plate' END,
            CASE WHEN n3 > 1 THEN 'issue_date' END, CASE WHEN n4 > 1 THEN 'mph_over' END,
            CASE WHEN n5 > 1 THEN 'camera_id' END) AS changed,
  m.batch_seq AS kept_batch
FROM g LEFT JOIN merged_tickets m ON m.ticket_id = g.ticket_id"""
)

BATCH_RECONCILIATION_SQL = (
    "WITH "
    + MERGED_TICKETS_SQL
    + ",\n"
    + MERGED_VIOLATIONS_SQL
    + """,
r AS (
  SELECT 'camera' AS feed, batch_seq, count(*) AS rows_read,
         count(*) FILTER (WHERE reject_reason IS NOT NULL) AS rows_rejected,
         (SELECT count(*) FROM merged_tickets m WHERE m.batch_seq = c.batch_seq) AS rows_kept
  FROM conformed_tickets c GROUP BY batch_seq
  UNION ALL
  SELECT 'violation', batch_seq, count(*), count(*) FILTER (WHERE reject_reason IS NOT NULL),
         (SELECT count(*) FROM merged_violations m WHERE m.batch_seq = c.batch_seq)
  FROM conformed_violations c GROUP BY batch_seq)
SELECT feed, batch_seq, rows_read, rows_rejected, rows_kept,
       rows_read - rows_rejected - rows_kept AS rows_superseded FROM r"""
)

LATE_ARRIVALS_SQL = (
    "WITH "
    + MERGED_TICKETS_SQL
    + ",\n"
    + MERGED_VIOLATIONS_SQL
    + """
SELECT 'camera' AS feed, batch_seq, count(*) AS records,
       count(*) FILTER (WHERE datediff('day', issue_date, CAST(timezone('UTC', received_at) AS DATE)) > 30) AS late_records,
       CAST(max(datediff('day', issue_date, CAST(timezone('UTC', received_at) AS DATE))) AS INT) AS max_lag_days
FROM merged_tickets GROUP BY batch_seq
UNION ALL
SELECT 'violation', batch_seq, count(*),
       count(*) FILTER (WHERE datediff('day', violation_date, CAST(timezone('UTC', received_at) AS DATE)) > 30),
       CAST(max(datediff('day', violation_date, CAST(timezone('UTC', received_at) AS DATE))) AS INT)
FROM merged_violations GROUP BY batch_seq"""
)

REGISTRY_MATCH_RATE_SQL = (
    "WITH "
    + MERGED_TICKETS_SQL
    + ",\n"
    + MERGED_VIOLATIONS_SQL
    + """,
t AS (SELECT 'camera' AS feed, batch_seq,
        EXISTS (SELECT 1 FROM vehicle_registry v WHERE v.plate_state = m.plate_state AND v.plate = m.plate) AS hit
      FROM merged_tickets m
      UNION ALL
      SELECT 'violation', batch_seq,
        EXISTS (SELECT 1 FROM driver_registry d WHERE d.license_id = m.license_id)
      FROM merged_violations m)
SELECT feed, batch_seq, count(*) AS records, count(*) FILTER (WHERE hit) AS matched,
       count(*) FILTER (WHERE hit) / count(*) AS match_rate
FROM t GROUP BY feed, batch_seq"""
)
