"""Session helpers: the shared work folder, lookups and materialised steps.

Broadcasts: lookups read from files (point schedule, camera sites, rule
tables) are joined without hints.  Spark broadcasts a side only when its
estimated size, taken from file statistics or the runtime size under adaptive
execution, is below `spark.sql.autoBroadcastJoinThreshold`; beyond that the
join is planned as a sort-merge join.  Explicit broadcast hints are used only
for derived frames whose row count is bounded by a parameter (a top-k rank
table, a month calendar).
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession

def work_root(spark: SparkSession) -> str:
    """The shared folder named by spark.checkpoint.dir, where jobs write their tables."""
    sc = spark.sparkContext
    configured = sc.getConf().get("spark.checkpoint.dir")
    if configured:
        return configured.rstrip("/")
    current = sc._jsc.sc().getCheckpointDir()
    if current.isDefined():
        return str(current.get()).rstrip("/")
    if sc.master.startswith("local"):
        # A single-machine session may use a fresh local folder; a cluster may not.
        sc.setCheckpointDir(tempfile.mkdtemp(prefix="pointwatch-work-"))
        return str(sc._jsc.sc().getCheckpointDir().get()).rstrip("/")
    raise RuntimeError(
        "spark.checkpoint.dir is not set: name a folder that every executor can reach"
    )


def job_dir(spark: SparkSession, job: str, run: str | None = None) -> str:
    """Output folder of one job.  Without `run`, each call gets its own fresh folder."""
    return f"{work_root(spark)}/{job}/{run or uuid.uuid4().hex}"


def materialize(df: DataFrame, path: str, mode: str = "overwrite") -> DataFrame:
    """Write `df` as Parquet to `path` and return a frame that reads it back.

    Writing to the shared folder cuts the lineage, so a lost executor only costs
    the tasks after this point.
    """
    df.write.mode(mode).parquet(path)
    return df.sparkSession.read.parquet(path)
