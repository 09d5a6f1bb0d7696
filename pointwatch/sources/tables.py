"""Readers for the delivered tables of a data folder, each with its declared schema."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from pointwatch.sources.schemas import TABLE_SCHEMAS


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read `{data_dir}/{name}.parquet`; known tables are read with their declared schema."""
    reader = spark.read
    schema = TABLE_SCHEMAS.get(name)
    if schema is not None:
        reader = reader.schema(schema)
    return reader.parquet(table_path(data_dir, name))


def camera_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "camera_feed")


def violation_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "violation_feed")


def point_schedule(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "point_schedule")


def driver_registry(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "driver_registry")


def vehicle_registry(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "vehicle_registry")


def camera_sites(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "camera_sites")


def ownership_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "ownership_changes")
