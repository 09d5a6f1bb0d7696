"""The point schedule as a typed lookup loaded from its CSV file."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from pointwatch.sources.files import read_csv
from pointwatch.sources.schemas import POINT_SCHEDULE


def load_point_schedule(spark: SparkSession, path: str, sep: str | None = ",") -> DataFrame:
    """violation_code, description, points from a CSV with a header.

    Descriptions may hold commas and doubled double quotes; both survive
    because quoting and escaping follow RFC 4180.
    """
    return read_csv(spark, path, POINT_SCHEDULE, sep=sep)
