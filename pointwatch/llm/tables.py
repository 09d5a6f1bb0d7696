"""Reading the corpus tables of a data folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Table `name` of a data folder, stored as Parquet."""
    return spark.read.parquet(f"{folder}/{name}.parquet")
