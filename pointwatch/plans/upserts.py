"""Merge a newly delivered batch into a stored merged table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pointwatch.operators.conform import accepted, conform_tickets, conform_violations, rejected
from pointwatch.operators.merge import TICKET_KEY, VIOLATION_KEY, latest_versions, upsert
from pointwatch.plans.feeds import (
    INGEST_CAMERA_FEED_SQL,
    INGEST_VIOLATION_FEED_SQL,
    merged_tickets,
    merged_violations,
)
from pointwatch.session import job_dir
from pointwatch.sinks import versioned
from pointwatch.sources import tables
from pointwatch.sources.schemas import MERGED_TICKET_COLUMNS, MERGED_VIOLATION_COLUMNS


def upsert_batch(
    spark: SparkSession,
    root: str,
    conformed_batch: DataFrame,
    key: str,
    columns: list[str],
    batch_name: str,
) -> DataFrame:
    """Apply one conformed delivery to the stored table under `root`.

    Rejected rows go to `{root}/quarantine/batch={batch_name}` (replaced when
    the same batch is applied again).  The batch is reduced to its winners,
    then one merge picks the winner per id among stored and incoming versions;
    stored rows of other ids stay as they are.  The result is written as the
    table's next version, so the version being read is never overwritten.
    Applying a batch twice yields the same rows, since a winner does not change
    when versions repeat.
    """
    rejected(conformed_batch).write.mode("overwrite").parquet(
        f"{root}/quarantine/batch={batch_name}"
    )
    incoming = latest_versions(accepted(conformed_batch), key, columns)
    stored = versioned.read_current(spark, f"{root}/table")
    if stored is None:
        return versioned.write_next(spark, f"{root}/table", incoming)
    return versioned.write_next(spark, f"{root}/table", upsert(stored, incoming, key, columns))


def _upsert_job(spark, data_dir, feed: str, stored: DataFrame, conform, key, columns, batch_seq: int):
    root = job_dir(spark, f"upsert_{feed}")
    versioned.write_next(spark, f"{root}/table", stored)
    raw = tables.read_table(spark, data_dir, feed).filter(F.col("batch_seq") == batch_seq)
    batch = conform(raw)
    upsert_batch(spark, root, batch, key, columns, str(batch_seq))
    # The same delivery again: a no-op on the stored rows.
    return upsert_batch(spark, root, batch, key, columns, str(batch_seq))


def upsert_camera_tickets(spark: SparkSession, data_dir: str, batch_seq: int = 3) -> DataFrame:
    stored = merged_tickets(spark, data_dir, max_batch=batch_seq - 1)
    return _upsert_job(
        spark, data_dir, "camera_feed", stored, conform_tickets, TICKET_KEY, MERGED_TICKET_COLUMNS, batch_seq
    )


def upsert_violations(spark: SparkSession, data_dir: str, batch_seq: int = 3) -> DataFrame:
    stored = merged_violations(spark, data_dir, max_batch=batch_seq - 1)
    return _upsert_job(
        spark, data_dir, "violation_feed", stored, conform_violations, VIOLATION_KEY,
        MERGED_VIOLATION_COLUMNS, batch_seq,
    )


UPSERT_CAMERA_TICKETS_SQL = INGEST_CAMERA_FEED_SQL
UPSERT_VIOLATIONS_SQL = INGEST_VIOLATION_FEED_SQL
