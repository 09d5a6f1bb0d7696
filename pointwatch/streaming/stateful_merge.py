"""Merge a feed as it streams in, with totals and alerts in the micro-batch that causes them.

Spark's streaming aggregation keeps the winning version of every record id in its state
store: the greatest row by highest batch_seq, latest received_at and then the remaining
columns, nulls last.  A micro-batch passes on the ids it touched with their winners, and
these outputs follow from them:

* `table`: the merged table, complete and current after every micro-batch;
* `totals`: per subject, the records and their total in the rule's window;
* `alerts`: subjects that this micro-batch lifted to the threshold.

All outputs of a micro-batch lie in one folder, `epoch=N`, built from the one before.  A
marker written last publishes them together, so readers never see half of them.  When a
stopped stream repeats a micro-batch, a published one is skipped and an unfinished one is
built again.  Each micro-batch writes the table anew, as plain files can't be updated in
place: let one take in a delivery rather than a few rows.  On a table format with `MERGE`
that step is one statement.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from pointwatch.operators.conform import accepted
from pointwatch.operators.trailing import flagged, trailing_totals
from pointwatch.rules import Rule
from pointwatch.session import materialize
from pointwatch.streaming.landing import MAX_FILE_AGE

COMMIT = "_COMMITTED"


@dataclass(frozen=True)
class StreamSpec:
    """How one feed is conformed, merged and totalled."""

    conform: Callable[[DataFrame], DataFrame]
    key: str
    columns: list[str]
    rule: Rule | None = None
    as_of: str | None = None
    scorer: Callable[[DataFrame], DataFrame] | None = None

    def stored_columns(self) -> list[str]:
        weight = self.rule.weight_col if self.rule else None
        return [*self.columns, *([weight] if weight else [])]


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    return hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), hpath


def write_marker(spark: SparkSession, path: str) -> None:
    fs, hpath = _fs(spark, path)
    fs.create(hpath, True).close()


def committed_epochs(spark: SparkSession, folder: str) -> list[int]:
    fs, markers = _fs(spark, f"{folder}/epoch=*/{COMMIT}")
    found = fs.globStatus(markers) or []
    return sorted(int(m.getPath().getParent().getName().split("=", 1)[1]) for m in found)


def epoch_dir(folder: str, epoch: int) -> str:
    return f"{folder}/epoch={epoch:09d}"


def _published(spark: SparkSession, root: str, name: str) -> DataFrame | None:
    """Output `name` of the newest published micro-batch."""
    done = committed_epochs(spark, f"{root}/merged")
    return spark.read.parquet(f"{epoch_dir(f'{root}/merged', done[-1])}/{name}") if done else None


def winners(stream: DataFrame, key: str) -> DataFrame:
    """The winning version of every id in a stream of versions, kept by streaming aggregation."""
    order = ["batch_seq", "received_at", *[c for c in stream.columns if c not in (key, "batch_seq", "received_at")]]
    best = stream.groupBy(key).agg(F.max(F.struct(*order)).alias("_best"))
    return best.select(key, "_best.*").select(*stream.columns)


def _apply(spark: SparkSession, root: str, changed: DataFrame, epoch: int, spec: StreamSpec) -> None:
    """Publish the outputs of one micro-batch from its changed winners."""
    done = committed_epochs(spark, f"{root}/merged")
    if done and epoch <= done[-1]:
        return
    out = epoch_dir(f"{root}/merged", epoch)
    # The stateful step runs once and its winners go straight to the new table; stored rows
    # that none of them replaces are added there.
    table = materialize(changed, f"{out}/table")
    stored = _published(spark, root, "table")
    if stored is not None:
        kept = stored.select(*changed.columns).join(table.select(spec.key), spec.key, "left_anti")
        table = materialize(kept, f"{out}/table", mode="append")
    if spec.rule is not None:
        before = _published(spark, root, "totals")
        totals = materialize(trailing_totals(table, spec.rule, spec.as_of), f"{out}/totals")
        lifted = flagged(totals, spec.rule)
        if before is not None:
            lifted = lifted.join(flagged(before, spec.rule), list(spec.rule.keys), "left_anti")
        lifted.select(
            *spec.rule.keys, "total", F.lit(epoch).cast("long").alias("epoch"), F.current_timestamp().alias("alerted_at")
        ).write.mode("overwrite").parquet(f"{out}/alerts")
    write_marker(spark, f"{out}/{COMMIT}")


def run_stateful_merge(
    spark: SparkSession,
    landing: str,
    root: str,
    schema: T.StructType,
    spec: StreamSpec,
    fmt: str = "parquet",
    max_files_per_trigger: int | None = None,
) -> None:
    """Merge what has arrived in `landing` since the last run, then stop.

    Two streaming queries share the landing folder: one appends rejected rows to
    the quarantine (a file sink with its own log), the other merges accepted
    rows.  Both keep their progress in checkpoints under `root`.
    """
    def source() -> DataFrame:
        reader = spark.readStream.schema(schema).format(fmt).option("maxFileAge", MAX_FILE_AGE)
        if max_files_per_trigger:
            reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
        return reader.load(landing)

    rejects = (
        spec.conform(source()).filter(F.col("reject_reason").isNotNull())
        .writeStream.format("parquet")
        .option("path", f"{root}/quarantine")
        .option("checkpointLocation", f"{root}/checkpoint_quarantine")
        .trigger(availableNow=True)
        .start()
    )
    good = accepted(spec.conform(source()))
    if spec.scorer is not None:
        good = spec.scorer(good)
    try:
        merged = (
            winners(good.select(*spec.stored_columns()), spec.key)
            .writeStream.outputMode("update")
            .foreachBatch(lambda df, epoch: _apply(spark, root, df, epoch, spec))
            .option("checkpointLocation", f"{root}/checkpoint_merge")
            .trigger(availableNow=True)
            .start()
        )
        merged.awaitTermination()
    finally:
        rejects.awaitTermination()


def merged_table(spark: SparkSession, root: str, spec: StreamSpec, schema: T.StructType) -> DataFrame:
    """The merged table as the newest micro-batch left it."""
    table = _published(spark, root, "table")
    return spark.createDataFrame([], schema) if table is None else table.select(*spec.columns)


def current_totals_table(spark: SparkSession, root: str, rule: Rule) -> DataFrame:
    """keys..., records, total of every subject with a record in the window."""
    totals = _published(spark, root, "totals")
    if totals is None:
        return spark.createDataFrame([], f"{', '.join(k + ' string' for k in rule.keys)}, records bigint, total bigint")
    return totals.select(*rule.keys, "records", "total")


def read_alerts(spark: SparkSession, root: str, rule: Rule) -> DataFrame:
    """keys..., total, epoch, alerted_at: every alert so far."""
    paths = [f"{epoch_dir(f'{root}/merged', e)}/alerts" for e in committed_epochs(spark, f"{root}/merged")]
    schema = f"{', '.join(k + ' string' for k in rule.keys)}, total bigint, epoch bigint, alerted_at timestamp"
    return spark.read.schema(schema).parquet(*paths) if paths else spark.createDataFrame([], schema)
