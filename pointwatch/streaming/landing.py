"""Land each newly arrived file exactly once into a raw table.

A file-source stream with a declared schema reads the landing folder; its
checkpoint records every file already taken (by path), and the Parquet sink's
own log makes each micro-batch's output appear exactly once.  Run with
`availableNow`, the job processes what has arrived and stops, so it can be
scheduled after each arrival and restarted freely.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

# Feeds arrive months apart, and a file must still be known when it is sent again.  Spark
# by default ignores files a week older than the newest one and forgets their names.
MAX_FILE_AGE = "36500d"


def land_new_files(
    spark: SparkSession,
    landing: str,
    raw_table: str,
    checkpoint: str,
    schema: StructType,
    fmt: str = "parquet",
    max_files_per_trigger: int | None = None,
) -> None:
    """Process every file that arrived since the last run, then stop."""
    reader = spark.readStream.schema(schema).format(fmt).option("maxFileAge", MAX_FILE_AGE)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    stream = reader.load(landing)
    query = (
        stream.writeStream.format("parquet")
        .option("path", raw_table)
        .option("checkpointLocation", checkpoint)
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()


def read_raw(spark: SparkSession, raw_table: str, schema: StructType) -> DataFrame:
    """The landed rows (only files committed by the sink's log are read)."""
    return spark.read.schema(schema).parquet(raw_table)
