"""Licence points per violation from the point schedule."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pointwatch.functions.text import clean_key


def schedule_lookup(schedule: DataFrame) -> DataFrame:
    """The schedule keyed by normalised code: `_code`, `points`, `description`."""
    return schedule.select(
        clean_key("violation_code").alias("_code"),
        F.col("points").cast("int").alias("_points"),
        F.col("description").alias("_description"),
    ).dropDuplicates(["_code"])


def with_points(violations: DataFrame, schedule: DataFrame, default: int = 0) -> DataFrame:
    """Add `points` and `is_matched` by a left join on the normalised code.

    A null code or one missing from the schedule gets `default` points and
    is_matched false.  The schedule is a small file-backed lookup, which
    Spark broadcasts under its size threshold.
    """
    codes = schedule_lookup(schedule)
    joined = violations.join(codes, clean_key(F.col("violation_code")) == F.col("_code"), "left")
    return joined.withColumn("is_matched", F.col("_code").isNotNull()).withColumn(
        "points", F.coalesce(F.col("_points"), F.lit(default)).cast("int")
    ).drop("_code", "_points", "_description")


def with_points_and_description(violations: DataFrame, schedule: DataFrame) -> DataFrame:
    codes = schedule_lookup(schedule)
    joined = violations.join(codes, clean_key(F.col("violation_code")) == F.col("_code"), "left")
    return (
        joined.withColumn("is_matched", F.col("_code").isNotNull())
        .withColumn("points", F.coalesce(F.col("_points"), F.lit(0)).cast("int"))
        .withColumnRenamed("_description", "description")
        .drop("_code", "_points")
    )
