"""Catalog and export jobs over the delivered tables: views, ad-hoc SQL, previews and exports."""

from __future__ import annotations

from pyspark.sql import DataFrame, Row, SparkSession

from pointwatch.plans.feeds import INGEST_VIOLATION_FEED_SQL, merged_violations
from pointwatch.session import job_dir
from pointwatch.sinks.exports import export_result, round_trip
from pointwatch.sources import catalog, tables

FEED_SUMMARY_SQL = (
    "SELECT batch_seq, source_file, count(*) AS total_rows, count(DISTINCT ticket_id) AS ids "
    "FROM camera_feed GROUP BY batch_seq, source_file"
)


def register_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    df = tables.read_table(spark, data_dir, name)
    df.createOrReplaceTempView(name)
    return df


def sql_query(spark: SparkSession, data_dir: str, text: str = FEED_SUMMARY_SQL) -> DataFrame:
    """Register camera_feed as a view and run SQL text over it unchanged."""
    register_table(spark, data_dir, "camera_feed")
    return catalog.run_sql(spark, text)


def count_rows(spark: SparkSession, data_dir: str, name: str = "camera_feed") -> DataFrame:
    return catalog.count_rows(tables.read_table(spark, data_dir, name))


def preview_rows(spark: SparkSession, data_dir: str, name: str = "camera_feed", n: int = 200) -> DataFrame:
    return catalog.preview(tables.read_table(spark, data_dir, name), n)


def describe_table(spark: SparkSession, data_dir: str, name: str = "camera_feed") -> DataFrame:
    register_table(spark, data_dir, name)
    return catalog.describe_table(spark, name)


def _export_round_trip(spark: SparkSession, data_dir: str, fmt: str) -> DataFrame:
    return round_trip(merged_violations(spark, data_dir), job_dir(spark, f"export_{fmt}"), fmt)


def export_parquet(spark: SparkSession, data_dir: str) -> DataFrame:
    return _export_round_trip(spark, data_dir, "parquet")


def export_csv(spark: SparkSession, data_dir: str) -> DataFrame:
    return _export_round_trip(spark, data_dir, "csv")


def export_ndjson(spark: SparkSession, data_dir: str) -> DataFrame:
    return _export_round_trip(spark, data_dir, "json")


def export_query_result(spark: SparkSession, data_dir: str) -> DataFrame:
    """Two named exports over the violation_feed view: one non-empty CSV, one empty Parquet."""
    register_table(spark, data_dir, "violation_feed")
    out = job_dir(spark, "exports")
    calls = [
        ("subset_b1", "csv", "SELECT * FROM violation_feed WHERE batch_seq = 1"),
        ("subset_none", "parquet", "SELECT * FROM violation_feed WHERE batch_seq = 9"),
    ]
    rows = []
    for name, fmt, text in calls:
        info = export_result(spark, text, name, fmt, out)
        rows.append(Row(file_name=name, file_type=fmt, rows_written=info["rows_written"],
                        published=info["published"]))
    return spark.createDataFrame(
        rows, "file_name string, file_type string, rows_written bigint, published boolean"
    )


SQL_QUERY_SQL = FEED_SUMMARY_SQL
COUNT_ROWS_SQL = "SELECT count(*) AS total_rows FROM camera_feed"
DESCRIBE_TABLE_SQL = """SELECT CAST(position AS INT) AS position, column_name, data_type FROM (VALUES
 (1, 'ticket_id', 'string'), (2, 'batch_seq', 'int'), (3, 'source_file', 'string'),
 (4, 'plate', 'string'), (5, 'plate_state', 'string'), (6, 'plate_type', 'string'),
 (7, 'issue_date', 'string'), (8, 'issue_time', 'string'), (9, 'camera_id', 'string'),
 (10, 'mph_over', 'int'), (11, 'fine_amount', 'double'), (12, 'image_ref', 'string'),
 (13, 'received_at', 'timestamp')) t(position, column_name, data_type)"""
EXPORT_ROUND_TRIP_SQL = INGEST_VIOLATION_FEED_SQL
EXPORT_QUERY_RESULT_SQL = """SELECT 'subset_b1' AS file_name, 'csv' AS file_type,
  (SELECT count(*) FROM violation_feed WHERE batch_seq = 1) AS rows_written, true AS published
UNION ALL SELECT 'subset_none', 'parquet', 0, false"""
