"""Run a folder of SQL steps in name order, exporting and registering each result."""

from __future__ import annotations

from pyspark.sql import DataFrame, Row, SparkSession

from pointwatch.sinks.exports import export_result, read_frame
from pointwatch.sources.catalog import quote_name
from pointwatch.sources.files import file_stem

STEP_REPORT = "step string, status string, row_count bigint, has_error boolean, error string"


def list_sql_files(spark: SparkSession, folder: str) -> list[str]:
    """Paths of the `*.sql` files directly in `folder`, sorted by name (any Hadoop file system)."""
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(folder)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    paths = [
        str(st.getPath().toString())
        for st in fs.listStatus(hpath)
        if st.isFile() and st.getPath().getName().lower().endswith(".sql")
    ]
    return sorted(paths, key=lambda p: p.rsplit("/", 1)[-1])


def read_sql_text(spark: SparkSession, path: str) -> str:
    rows = spark.read.text(path, wholetext=True).collect()
    return rows[0][0] if rows else ""


def run_sql_folder(
    spark: SparkSession, folder: str, export_dir: str, output_format: str = "parquet"
) -> DataFrame:
    """Run each step, export it under its stem and register that output as a view.

    A step is registered right after it runs, so later steps can read it by
    name; a failed step is recorded and the run goes on.  Only this run's
    outputs are registered.  An empty result registers an empty view rather
    than any older file.
    """
    report = []
    for path in list_sql_files(spark, folder):
        name = path.rsplit("/", 1)[-1]
        step = name[: -len(".sql")] if name.lower().endswith(".sql") else file_stem(name)
        try:
            text = read_sql_text(spark, path).strip().rstrip(";")
            info = export_result(spark, text, step, output_format, export_dir)
            if info["published"]:
                view = read_frame(spark, info["path"], output_format, info["schema"])
            else:
                view = spark.createDataFrame([], info["schema"])
            view.createOrReplaceTempView(quote_name(step))
            report.append(Row(step=step, status="ok", row_count=info["rows_written"],
                              has_error=False, error=None))
        except Exception as exc:  # a failed step is reported and the next one runs
            report.append(Row(step=step, status="failed", row_count=None, has_error=True,
                              error=str(exc) or type(exc).__name__))
    return spark.createDataFrame(report, STEP_REPORT)
