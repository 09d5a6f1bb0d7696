"""Cheap estimates for dashboards and a repeatable audit sample."""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pointwatch.operators.sketches import misra_gries_with_total
from pointwatch.operators.trailing import in_window_records
from pointwatch.plans.feeds import MERGED_TICKETS_SQL, merged_tickets
from pointwatch.plans.insights import tickets_with_site
from pointwatch.rules import AS_OF, PLATE_RULE
from pointwatch.sources.schemas import MERGED_TICKET_COLUMNS


def approx_distinct_plates_by_county(spark: SparkSession, data_dir: str, rsd: float = 0.01) -> DataFrame:
    """Exact tickets and a HyperLogLog++ estimate of distinct plates per camera county."""
    t = tickets_with_site(spark, data_dir)
    plate_key = F.concat_ws("\u0001", "plate_state", "plate")
    return t.groupBy(F.col("site_county").alias("county")).agg(
        F.count(F.lit(1)).alias("tickets"),
        F.approx_count_distinct(plate_key, rsd).alias("approx_plates"),
    )


def approx_mph_quantiles_by_site(
    spark: SparkSession, data_dir: str, accuracy: int = 10_000
) -> DataFrame:
    """Median and 90th percentile of mph over the limit per camera (Greenwald-Khanna sketch)."""
    t = merged_tickets(spark, data_dir).filter(
        F.col("camera_id").isNotNull() & F.col("mph_over").isNotNull()
    )
    q = F.percentile_approx("mph_over", [0.5, 0.9], accuracy)
    return t.groupBy("camera_id").agg(F.count(F.lit(1)).alias("n"), q.alias("_q")).select(
        "camera_id", "n", F.col("_q")[0].cast("int").alias("p50"), F.col("_q")[1].cast("int").alias("p90")
    )


def approx_heavy_plates(
    spark: SparkSession,
    data_dir: str,
    as_of: str = AS_OF,
    support: float = 0.001,
    error: float = 0.0005,
) -> DataFrame:
    """Plates holding at least `support` of in-window tickets, each estimate within error*N.

    With k = ceil(2/error) counters per partition the undercount is at most
    error*N/2; keeping estimates of at least (support - error/2)*N returns every
    plate at or above the support and none below support - error.
    """
    window = in_window_records(merged_tickets(spark, data_dir), PLATE_RULE, as_of).select(
        "plate_state", "plate"
    )
    k = math.ceil(2 / error)
    # Counters and the ticket count N come out of one pass; the summary is small
    # (at most k rows per partition) and is kept for the two reads below.
    summary = misra_gries_with_total(window, ["plate_state", "plate"], k).persist()
    n = summary.filter("_is_total").agg(F.sum("est")).collect()[0][0] or 0
    est = summary.filter(~F.col("_is_total"))
    return est.filter(F.col("est") >= (support - error / 2) * n).select(
        "plate_state", "plate", F.col("est").alias("est_tickets")
    )


def audit_sample(spark: SparkSession, data_dir: str, fraction: float = 0.01, seed: int = 20251130) -> DataFrame:
    """Each merged ticket chosen independently with probability `fraction`.

    The draw is a hash of (seed, ticket_id), so the same seed and input give
    the same sample whatever the partitioning.
    """
    t = tickets_with_site(spark, data_dir)
    u = F.pmod(F.xxhash64(F.lit(seed), F.col("ticket_id")), F.lit(1_000_000_007)) / F.lit(1_000_000_007.0)
    return t.filter(u < fraction).select(*MERGED_TICKET_COLUMNS, F.col("site_county").alias("county"))


APPROX_DISTINCT_PLATES_EXACT_SQL = (
    "WITH "
    + MERGED_TICKETS_SQL
    + """
SELECT s.county, count(*) AS tickets, count(DISTINCT (m.plate_state, m.plate)) AS plates
FROM merged_tickets m LEFT JOIN camera_sites s ON upper(trim(s.camera_id)) = m.camera_id
GROUP BY s.county"""
)
