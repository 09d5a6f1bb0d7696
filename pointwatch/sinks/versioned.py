"""Stored tables kept as numbered versions, so an update never overwrites what it reads.

A table lives under a root folder as `v000001`, `v000002`, ...; the newest
complete version (one with Spark's `_SUCCESS` marker) is the current one.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    return hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), hpath


def versions(spark: SparkSession, root: str, finished: bool = True) -> list[int]:
    """Numbers of the complete versions, or of all that were begun."""
    fs, hroot = _fs(spark, root)
    if not fs.exists(hroot):
        return []
    found = []
    for st in fs.listStatus(hroot):
        name = st.getPath().getName()
        if st.isDirectory() and name.startswith("v") and name[1:].isdigit():
            if not finished or fs.exists(_fs(spark, f"{root}/{name}/_SUCCESS")[1]):
                found.append(int(name[1:]))
    return sorted(found)


def version_path(root: str, n: int) -> str:
    return f"{root.rstrip('/')}/v{n:06d}"


def read_current(spark: SparkSession, root: str) -> DataFrame | None:
    v = versions(spark, root)
    return spark.read.parquet(version_path(root, v[-1])) if v else None


def write_next(spark: SparkSession, root: str, df: DataFrame) -> DataFrame:
    """Write `df` as the next version and return a frame reading it.

    A version that a crash left unfinished keeps its number and is never read.
    """
    v = versions(spark, root, finished=False)
    path = version_path(root, (v[-1] + 1) if v else 1)
    df.write.mode("errorifexists").parquet(path)
    return spark.read.parquet(path)
