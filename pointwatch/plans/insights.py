"""Activity reports for agencies: per camera, per county and per speeding band."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pointwatch.functions.bands import speed_band
from pointwatch.functions.dates import month_start
from pointwatch.functions.text import clean_key
from pointwatch.plans.feeds import (
    MERGED_TICKETS_SQL,
    SCORED_VIOLATIONS_SQL,
    merged_tickets,
    scored_violations,
)
from pointwatch.sources import tables


def site_lookup(spark: SparkSession, data_dir: str) -> DataFrame:
    """camera_id, site county and school-zone flag (a small file-backed lookup)."""
    sites = tables.camera_sites(spark, data_dir).select(
        clean_key("camera_id").alias("camera_id"),
        F.col("county").alias("site_county"),
        "school_zone",
    )
    return sites


def tickets_with_site(spark: SparkSession, data_dir: str) -> DataFrame:
    return merged_tickets(spark, data_dir).join(site_lookup(spark, data_dir), "camera_id", "left")


def camera_site_monthly(spark: SparkSession, data_dir: str) -> DataFrame:
    t = tickets_with_site(spark, data_dir)
    return t.groupBy("camera_id", month_start("issue_date").alias("month")).agg(
        F.first("site_county", ignorenulls=True).alias("county"),
        F.count(F.lit(1)).alias("tickets"),
        F.count_distinct(F.struct("plate_state", "plate")).alias("plates"),
        F.avg("mph_over").alias("avg_mph_over"),
    )


def county_monthly_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    v = scored_violations(spark, data_dir).groupBy(
        "county", month_start("violation_date").alias("month")
    ).agg(F.count(F.lit(1)).alias("records"), F.sum(F.col("points").cast("long")).alias("points"))
    c = tickets_with_site(spark, data_dir).groupBy(
        F.col("site_county").alias("county"), month_start("issue_date").alias("month")
    ).agg(F.count(F.lit(1)).alias("records"), F.lit(None).cast("long").alias("points"))
    return v.select(F.lit("violation").alias("kind"), "county", "month", "records", "points").unionByName(
        c.select(F.lit("camera").alias("kind"), "county", "month", "records", "points")
    )


def camera_fines_by_county(spark: SparkSession, data_dir: str) -> DataFrame:
    t = tickets_with_site(spark, data_dir)
    return t.groupBy(
        F.col("site_county").alias("county"), month_start("issue_date").alias("month")
    ).agg(
        F.count(F.lit(1)).alias("tickets"),
        F.coalesce(F.sum("fine_amount"), F.lit(0.0)).alias("fines_total"),
        F.count_if(F.col("fine_amount").isNull()).alias("fines_missing"),
    )


def school_zone_speeding(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tickets and distinct plates per school-zone flag and speeding band, listed sites only."""
    sites = site_lookup(spark, data_dir).select("camera_id", "school_zone")
    t = merged_tickets(spark, data_dir).join(sites, "camera_id", "inner")
    return t.groupBy("school_zone", speed_band("mph_over").alias("speed_band")).agg(
        F.count(F.lit(1)).alias("tickets"),
        F.count_distinct(F.struct("plate_state", "plate")).alias("plates"),
    )


_TICKETS_WITH_SITE = (
    "WITH "
    + MERGED_TICKETS_SQL
    + """,
tws AS (SELECT m.*, s.county AS site_county, s.school_zone FROM merged_tickets m
        LEFT JOIN camera_sites s ON upper(trim(s.camera_id)) = m.camera_id)
"""
)

CAMERA_SITE_MONTHLY_SQL = (
    _TICKETS_WITH_SITE
    + """SELECT camera_id, CAST(date_trunc('month', issue_date) AS DATE) AS month,
       any_value(site_county) AS county, count(*) AS tickets,
       count(DISTINCT (plate_state, plate)) AS plates, avg(mph_over) AS avg_mph_over
FROM tws GROUP BY ALL"""
)

COUNTY_MONTHLY_TREND_SQL = (
    "WITH "
    + SCORED_VIOLATIONS_SQL
    + ",\n"
    + _TICKETS_WITH_SITE[len("WITH "):]
    + """SELECT 'violation' AS kind, county, CAST(date_trunc('month', violation_date) AS DATE) AS month,
       count(*) AS records, sum(points)::BIGINT AS points
FROM scored_violations GROUP BY ALL
UNION ALL
SELECT 'camera', site_county, CAST(date_trunc('month', issue_date) AS DATE), count(*), NULL
FROM tws GROUP BY ALL"""
)

CAMERA_FINES_BY_COUNTY_SQL = (
    _TICKETS_WITH_SITE
    + """SELECT site_county AS county, CAST(date_trunc('month', issue_date) AS DATE) AS month,
       count(*) AS tickets, coalesce(sum(fine_amount), 0.0) AS fines_total,
       count(*) FILTER (WHERE fine_amount IS NULL) AS fines_missing
FROM tws GROUP BY ALL"""
)

SCHOOL_ZONE_SPEEDING_SQL = (
    _TICKETS_WITH_SITE
    + """SELECT school_zone,
  CASE WHEN mph_over BETWEEN 1 AND 10 THEN '1-10' WHEN mph_over BETWEEN 11 AND 20 THEN '11-20'
       WHEN mph_over BETWEEN 21 AND 30 THEN '21-30' WHEN mph_over BETWEEN 31 AND 40 THEN '31-40'
       WHEN mph_over > 40 THEN 'over 40' END AS speed_band,
  count(*) AS tickets, count(DISTINCT (plate_state, plate)) AS plates
FROM tws WHERE site_county IS NOT NULL GROUP BY ALL"""
)
