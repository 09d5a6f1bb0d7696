"""Shared helpers for the test suite: a local session and result comparison."""

from __future__ import annotations

import math
import os
import tempfile

import duckdb
import pandas as pd

PROJECT_TABLES = [
    "camera_feed",
    "violation_feed",
    "point_schedule",
    "driver_registry",
    "vehicle_registry",
    "ownership_changes",
    "camera_sites",
    "documents",
    "conversations",
]


def data_root() -> str:
    """Folder holding sf0.001, sf0.01 and sf0.1, from TEST_DATA_DIR."""
    return os.environ["TEST_DATA_DIR"]


def sf_dir(sf: str) -> str:
    return os.path.join(data_root(), f"sf{sf}")


def local_session():
    from pyspark.sql import SparkSession

    spark = (
        SparkSession.builder.master("local[8]")
        .appName("pointwatch-tests")
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.driver.memory", "8g")
        .getOrCreate()
    )
    spark.sparkContext.setLogLevel("ERROR")
    sc = spark.sparkContext
    if not sc.getConf().get("spark.checkpoint.dir") and not sc._jsc.sc().getCheckpointDir().isDefined():
        sc.setCheckpointDir(tempfile.mkdtemp(prefix="pointwatch-work-", dir="/tmp"))
    return spark


def duckdb_result(sql: str, folder: str, tables: list[str] | None = None) -> pd.DataFrame:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in tables or PROJECT_TABLES:
        path = os.path.join(folder, f"{t}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    return con.sql(sql).to_arrow_table().to_pandas(date_as_object=True)


def _norm_value(v):
    if v is None:
        return None
    if isinstance(v, float):
        if math.isnan(v):
            return None
        return round(v, 6)
    if isinstance(v, pd.Timestamp):
        if v.tzinfo is not None:
            v = v.tz_convert("UTC").tz_localize(None)
        return v.isoformat()
    if hasattr(v, "isoformat"):
        return v.isoformat()
    if hasattr(v, "item"):
        return _norm_value(v.item())
    return v


def normalized_rows(df: pd.DataFrame) -> list[tuple]:
    rows = []
    for rec in df.astype(object).itertuples(index=False, name=None):
        rows.append(tuple(_norm_value(None if (v is pd.NaT) else v) for v in rec))
    return sorted(rows, key=lambda r: tuple((x is None, str(x)) for x in r))


def spark_rows(df) -> pd.DataFrame:
    return df.toPandas()


def compare_frames(got: pd.DataFrame, want: pd.DataFrame) -> str | None:
    """None when both hold the same multiset of rows (column names compared too)."""
    if list(got.columns) != list(want.columns):
        return f"columns differ: {list(got.columns)} vs {list(want.columns)}"
    g, w = normalized_rows(got), normalized_rows(want)
    if len(g) != len(w):
        return f"row counts differ: {len(g)} vs {len(w)}"
    for a, b in zip(g, w):
        if a != b:
            return f"first differing row: {a} vs {b}"
    return None
