"""Running counts of rejected feed rows per delivered file and reason, as a streaming aggregation."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pointwatch.streaming.landing import MAX_FILE_AGE
from pointwatch.streaming.stateful_merge import COMMIT, _fs, write_marker


def stream_reject_counts(
    spark: SparkSession,
    feeds: list[tuple[str, object, Callable[[DataFrame], DataFrame]]],
    out_table: str,
    checkpoint: str,
    fmt: str = "parquet",
) -> None:
    """Running rejected-row counts per delivered file and reason over several feed streams.

    `feeds` holds (landing folder, schema, conform function).  The counts are a
    stateful streaming aggregation; each trigger writes the complete current
    counts.
    """
    streams = []
    for landing, schema, conform in feeds:
        s = spark.readStream.schema(schema).format(fmt).option("maxFileAge", MAX_FILE_AGE).load(landing)
        streams.append(conform(s).filter(F.col("reject_reason").isNotNull()).select("source_file", "reject_reason"))
    both = streams[0]
    for s in streams[1:]:
        both = both.unionByName(s)
    counts = both.groupBy("source_file", "reject_reason").agg(F.count(F.lit(1)).alias("rejected_rows"))

    def publish(df: DataFrame, epoch: int) -> None:
        df.write.mode("overwrite").parquet(f"{out_table}/epoch={epoch:09d}")
        write_marker(spark, f"{out_table}/epoch={epoch:09d}/{COMMIT}")

    query = (
        counts.writeStream.outputMode("complete")
        .foreachBatch(publish)
        .option("checkpointLocation", checkpoint)
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()


def read_latest_counts(spark: SparkSession, out_table: str) -> DataFrame:
    fs, hroot = _fs(spark, out_table)
    best = None
    for st in fs.listStatus(hroot):
        name = st.getPath().getName()
        if name.startswith("epoch=") and fs.exists(_fs(spark, f"{out_table}/{name}/{COMMIT}")[1]):
            best = name if best is None or name > best else best
    return spark.read.parquet(f"{out_table}/{best}")
