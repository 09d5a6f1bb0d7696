"""Clean record tables built from a data folder: conformed, merged and scored.

These are the building blocks of every report.  `max_batch` restricts a feed to
the deliveries up to that batch, which is how a previous monthly run is
reproduced; the filter reaches the Parquet scan.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pointwatch.operators.conform import accepted, conform_tickets, conform_violations, rejected
from pointwatch.operators.merge import merge_tickets, merge_violations
from pointwatch.operators.points import with_points
from pointwatch.session import job_dir, materialize
from pointwatch.sources import tables


def _upto(df: DataFrame, max_batch: int | None) -> DataFrame:
    return df if max_batch is None else df.filter(F.col("batch_seq") <= max_batch)


def conformed_tickets(spark: SparkSession, data_dir: str, max_batch: int | None = None) -> DataFrame:
    return conform_tickets(_upto(tables.camera_feed(spark, data_dir), max_batch))


def conformed_violations(
    spark: SparkSession, data_dir: str, max_batch: int | None = None
) -> DataFrame:
    return conform_violations(_upto(tables.violation_feed(spark, data_dir), max_batch))


def merged_tickets(spark: SparkSession, data_dir: str, max_batch: int | None = None) -> DataFrame:
    """One current version per ticket_id from the accepted camera rows."""
    return merge_tickets(accepted(conformed_tickets(spark, data_dir, max_batch)))


def merged_violations(
    spark: SparkSession, data_dir: str, max_batch: int | None = None
) -> DataFrame:
    """One current version per violation_id from the accepted violation rows."""
    return merge_violations(accepted(conformed_violations(spark, data_dir, max_batch)))


def scored_violations(
    spark: SparkSession, data_dir: str, max_batch: int | None = None
) -> DataFrame:
    """Merged violations with `points` and `is_matched` from the point schedule."""
    return with_points(
        merged_violations(spark, data_dir, max_batch), tables.point_schedule(spark, data_dir)
    )


def ingest_camera_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Conform, quarantine and merge the camera feed; write both tables.

    Writes `quarantine` (rejected rows with reject_reason) and `tickets` (the
    merged tickets) under a fresh job folder and returns the merged table.
    """
    out = job_dir(spark, "ingest_camera_feed")
    conformed = conformed_tickets(spark, data_dir)
    rejected(conformed).write.mode("overwrite").parquet(f"{out}/quarantine")
    return materialize(merge_tickets(accepted(conformed)), f"{out}/tickets")


def ingest_violation_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Conform, quarantine and merge the violation feed; write both tables."""
    out = job_dir(spark, "ingest_violation_feed")
    conformed = conformed_violations(spark, data_dir)
    rejected(conformed).write.mode("overwrite").parquet(f"{out}/quarantine")
    return materialize(merge_violations(accepted(conformed)), f"{out}/violations")


# DuckDB SQL that states the same clean tables, used to test the jobs above.
# Each constant is a list of WITH-clause entries; queries prepend them.


def _date_sql(col: str) -> str:
    t = f"trim({col})"
    return (
        f"coalesce("
        f"CASE WHEN regexp_full_match({t}, '\\d{{4}}-\\d{{2}}-\\d{{2}}') "
        f"THEN CAST(try_strptime({t}, '%Y-%m-%d') AS DATE) END, "
        f"CASE WHEN regexp_full_match({t}, '\\d{{2}}/\\d{{2}}/\\d{{4}}') "
        f"THEN CAST(try_strptime({t}, '%m/%d/%Y') AS DATE) END)"
    )


def _key_sql(col: str) -> str:
    return f"nullif(upper(trim({col})), '')"


def _conformed_tickets_sql(name: str, where: str) -> str:
    return f"""{name} AS (
  SELECT *, CASE WHEN ticket_id IS NULL THEN 'missing_id'
                 WHEN plate IS NULL THEN 'missing_plate'
                 WHEN plate_state IS NULL THEN 'missing_state'
                 WHEN issue_date IS NULL THEN 'bad_date' END AS reject_reason
  FROM (
    SELECT {_key_sql('ticket_id')} AS ticket_id, {_key_sql('plate_state')} AS plate_state,
           {_key_sql('plate')} AS plate, plate_type, {_date_sql('issue_date')} AS issue_date,
           issue_time, {_key_sql('camera_id')} AS camera_id, mph_over, fine_amount, image_ref,
           batch_seq, source_file, received_at
    FROM camera_feed {where}))"""


def _merged_tickets_sql(name: str, source: str) -> str:
    return f"""{name} AS (
  SELECT ticket_id, plate_state, plate, plate_type, issue_date, issue_time, camera_id, mph_over,
         fine_amount, image_ref, batch_seq, source_file, received_at
  FROM (SELECT *, row_number() OVER (PARTITION BY ticket_id ORDER BY batch_seq DESC,
          received_at DESC, plate_state DESC NULLS LAST, plate DESC NULLS LAST,
          plate_type DESC NULLS LAST, issue_date DESC NULLS LAST, issue_time DESC NULLS LAST,
          camera_id DESC NULLS LAST, mph_over DESC NULLS LAST, fine_amount DESC NULLS LAST,
          image_ref DESC NULLS LAST, source_file DESC NULLS LAST) AS rn
        FROM {source} WHERE reject_reason IS NULL)
  WHERE rn = 1)"""


def _conformed_violations_sql(name: str, where: str) -> str:
    return f"""{name} AS (
  SELECT *, CASE WHEN violation_id IS NULL THEN 'missing_id'
                 WHEN license_id IS NULL THEN 'missing_license'
                 WHEN violation_date IS NULL THEN 'bad_date' END AS reject_reason
  FROM (
    SELECT {_key_sql('violation_id')} AS violation_id, {_key_sql('license_id')} AS license_id,
           {_date_sql('violation_date')} AS violation_date,
           {_key_sql('violation_code')} AS violation_code, violation_text,
           {_key_sql('county')} AS county, batch_seq, source_file, received_at
    FROM violation_feed {where}))"""


def _merged_violations_sql(name: str, source: str) -> str:
    return f"""{name} AS (
  SELECT violation_id, license_id, violation_date, violation_code, violation_text, county,
         batch_seq, source_file, received_at
  FROM (SELECT *, row_number() OVER (PARTITION BY violation_id ORDER BY batch_seq DESC,
          received_at DESC, license_id DESC NULLS LAST, violation_date DESC NULLS LAST,
          violation_code DESC NULLS LAST, violation_text DESC NULLS LAST,
          county DESC NULLS LAST, source_file DESC NULLS LAST) AS rn
        FROM {source} WHERE reject_reason IS NULL)
  WHERE rn = 1)"""


def _scored_sql(name: str, source: str) -> str:
    return f"""{name} AS (
  SELECT m.*, coalesce(p.points, 0) AS points, p.code IS NOT NULL AS is_matched
  FROM {source} m
  LEFT JOIN (SELECT DISTINCT {_key_sql('violation_code')} AS code, points FROM point_schedule) p
    ON p.code = m.violation_code)"""


CONFORMED_TICKETS_SQL = _conformed_tickets_sql("conformed_tickets", "")
MERGED_TICKETS_SQL = CONFORMED_TICKETS_SQL + ",\n" + _merged_tickets_sql(
    "merged_tickets", "conformed_tickets"
)
PREVIOUS_MERGED_TICKETS_SQL = (
    _conformed_tickets_sql("prev_conformed_tickets", "WHERE batch_seq <= 2")
    + ",\n"
    + _merged_tickets_sql("prev_merged_tickets", "prev_conformed_tickets")
)
CONFORMED_VIOLATIONS_SQL = _conformed_violations_sql("conformed_violations", "")
MERGED_VIOLATIONS_SQL = CONFORMED_VIOLATIONS_SQL + ",\n" + _merged_violations_sql(
    "merged_violations", "conformed_violations"
)
SCORED_VIOLATIONS_SQL = MERGED_VIOLATIONS_SQL + ",\n" + _scored_sql(
    "scored_violations", "merged_violations"
)
PREVIOUS_SCORED_VIOLATIONS_SQL = (
    _conformed_violations_sql("prev_conformed_violations", "WHERE batch_seq <= 2")
    + ",\n"
    + _merged_violations_sql("prev_merged_violations", "prev_conformed_violations")
    + ",\n"
    + _scored_sql("prev_scored_violations", "prev_merged_violations")
)

INGEST_CAMERA_FEED_SQL = "WITH " + MERGED_TICKETS_SQL + "\nSELECT * FROM merged_tickets"
INGEST_VIOLATION_FEED_SQL = "WITH " + MERGED_VIOLATIONS_SQL + "\nSELECT * FROM merged_violations"
