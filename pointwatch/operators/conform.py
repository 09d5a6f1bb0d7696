"""Conform raw feed rows to the clean record layout and give unusable rows a reason.

Conforming is a single projection: no shuffle, no join.  Rows are never dropped;
each carries `reject_reason`, null when the row is usable.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pointwatch.functions.text import DEFAULT_DATE_FORMATS, clean_key, parse_offence_date
from pointwatch.sources.schemas import MERGED_TICKET_COLUMNS, MERGED_VIOLATION_COLUMNS


def _first_reason(checks: list[tuple[Column, str]]) -> Column:
    expr = None
    for failed, reason in checks:
        expr = F.when(failed, F.lit(reason)) if expr is None else expr.when(failed, F.lit(reason))
    return expr.otherwise(F.lit(None).cast("string"))


def conform_tickets(
    raw: DataFrame,
    column_map: dict[str, str] | None = None,
    date_formats: tuple[str, ...] = DEFAULT_DATE_FORMATS,
) -> DataFrame:
    """Camera rows in the merged-ticket layout plus `reject_reason`.

    ticket_id, plate, plate_state and camera_id are trimmed, upper-cased and
    blank-to-null; issue_date is parsed with `date_formats`.  A missing id,
    plate, state or date rejects the row (first reason that applies).
    `column_map` renames a delivery's own column names to the feed's names first.
    """
    if column_map:
        raw = raw.withColumnsRenamed(column_map)
    df = raw.select(
        clean_key("ticket_id").alias("ticket_id"),
        clean_key("plate_state").alias("plate_state"),
        clean_key("plate").alias("plate"),
        F.col("plate_type"),
        parse_offence_date("issue_date", date_formats).alias("issue_date"),
        F.col("issue_time"),
        clean_key("camera_id").alias("camera_id"),
        F.col("mph_over").cast("int").alias("mph_over"),
        F.col("fine_amount").cast("double").alias("fine_amount"),
        F.col("image_ref"),
        F.col("batch_seq").cast("int").alias("batch_seq"),
        F.col("source_file"),
        F.col("received_at"),
    )
    reason = _first_reason(
        [
            (F.col("ticket_id").isNull(), "missing_id"),
            (F.col("plate").isNull(), "missing_plate"),
            (F.col("plate_state").isNull(), "missing_state"),
            (F.col("issue_date").isNull(), "bad_date"),
        ]
    )
    return df.select(*MERGED_TICKET_COLUMNS, reason.alias("reject_reason"))


def conform_violations(
    raw: DataFrame,
    column_map: dict[str, str] | None = None,
    date_formats: tuple[str, ...] = DEFAULT_DATE_FORMATS,
) -> DataFrame:
    """Violation rows in the merged-violation layout plus `reject_reason`.

    violation_id, license_id, violation_code and county are trimmed,
    upper-cased and blank-to-null (leading zeros of licences are kept, as
    licences stay text); violation_date is parsed with `date_formats`;
    violation_text is kept as delivered.  A missing id, licence or date rejects
    the row.  `column_map` renames a delivery's own column names first.
    """
    if column_map:
        raw = raw.withColumnsRenamed(column_map)
    df = raw.select(
        clean_key("violation_id").alias("violation_id"),
        clean_key("license_id").alias("license_id"),
        parse_offence_date("violation_date", date_formats).alias("violation_date"),
        clean_key("violation_code").alias("violation_code"),
        F.col("violation_text"),
        clean_key("county").alias("county"),
        F.col("batch_seq").cast("int").alias("batch_seq"),
        F.col("source_file"),
        F.col("received_at"),
    )
    reason = _first_reason(
        [
            (F.col("violation_id").isNull(), "missing_id"),
            (F.col("license_id").isNull(), "missing_license"),
            (F.col("violation_date").isNull(), "bad_date"),
        ]
    )
    return df.select(*MERGED_VIOLATION_COLUMNS, reason.alias("reject_reason"))


def accepted(conformed: DataFrame) -> DataFrame:
    return conformed.filter(F.col("reject_reason").isNull()).drop("reject_reason")


def rejected(conformed: DataFrame) -> DataFrame:
    return conformed.filter(F.col("reject_reason").isNotNull())
