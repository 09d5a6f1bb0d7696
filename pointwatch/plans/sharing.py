"""What counties miss when each one looks at its own records only."""

from __future__ import annotations

from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from pointwatch.functions.text import clean_key
from pointwatch.operators.trailing import trailing_totals
from pointwatch.plans.feeds import MERGED_TICKETS_SQL, SCORED_VIOLATIONS_SQL, scored_violations
from pointwatch.plans.insights import tickets_with_site
from pointwatch.rules import AS_OF, DRIVER_RULE, PLATE_RULE, Rule


def own_runs(records: DataFrame, rule: Rule, as_of: str) -> DataFrame:
    """Per county: subjects seen there, flagged on its records alone, flagged on all, and missed by all.

    `records` has a `county`.  Records without one belong to no county, yet count in a
    subject's shared total.  Records are summed per subject and county first, so a subject
    holds at most one row per county in its window partition.
    """
    local = trailing_totals(records, replace(rule, keys=(*rule.keys, "county")), as_of)
    subject = Window.partitionBy(*rule.keys)
    alone = F.col("county").isNotNull() & (F.col("total") >= rule.threshold)
    marked = local.select(
        "county",
        alone.alias("_alone"),
        (F.sum("total").over(subject) >= rule.threshold).alias("_shared"),
        F.max(alone).over(subject).alias("_found"),
    )
    return marked.filter(F.col("county").isNotNull()).groupBy("county").agg(
        F.count(F.lit(1)).alias("active"),
        F.count_if("_alone").alias("flagged_alone"),
        F.count_if("_shared").alias("flagged_shared"),
        F.count_if(F.col("_shared") & ~F.col("_found")).alias("missed_by_all"),
    ).select(F.lit(rule.kind).alias("kind"), "county", "active", "flagged_alone", "flagged_shared", "missed_by_all")


def county_own_runs(spark: SparkSession, data_dir: str, as_of: str = AS_OF) -> DataFrame:
    """How many repeat offenders each county finds alone, and how many only shared data reveals."""
    tickets = tickets_with_site(spark, data_dir).withColumn("county", clean_key("site_county"))
    return own_runs(scored_violations(spark, data_dir), DRIVER_RULE, as_of).unionByName(
        own_runs(tickets, PLATE_RULE, as_of)
    )


COUNTY_OWN_RUNS_SQL = f"""WITH {SCORED_VIOLATIONS_SQL}, {MERGED_TICKETS_SQL},
recent AS (
  SELECT 'driver' AS kind, license_id AS subject, county, points AS w, 11 AS threshold FROM scored_violations
  WHERE violation_date > CAST(DATE '2025-11-30' - INTERVAL 24 MONTH AS DATE) AND violation_date <= DATE '2025-11-30'
  UNION ALL
  SELECT 'plate', t.plate_state || ' ' || t.plate, nullif(upper(trim(s.county)), ''), 1, 16
  FROM merged_tickets t LEFT JOIN camera_sites s ON upper(trim(s.camera_id)) = t.camera_id
  WHERE t.issue_date > CAST(DATE '2025-11-30' - INTERVAL 12 MONTH AS DATE) AND t.issue_date <= DATE '2025-11-30'),
alone AS (SELECT DISTINCT kind, subject, county FROM recent WHERE county IS NOT NULL
  GROUP BY kind, subject, county, threshold HAVING sum(w) >= threshold),
shared AS (SELECT kind, subject FROM recent GROUP BY kind, subject, threshold HAVING sum(w) >= threshold),
seen AS (SELECT DISTINCT kind, subject, county FROM recent WHERE county IS NOT NULL)
SELECT kind, county, count(*) AS active,
       count(*) FILTER ((kind, subject, county) IN (SELECT (kind, subject, county) FROM alone)) AS flagged_alone,
       count(*) FILTER ((kind, subject) IN (SELECT (kind, subject) FROM shared)) AS flagged_shared,
       count(*) FILTER ((kind, subject) IN (SELECT (kind, subject) FROM shared)
                    AND (kind, subject) NOT IN (SELECT (kind, subject) FROM alone)) AS missed_by_all
FROM seen GROUP BY kind, county"""
