"""Driver jobs: licence points over the trailing window and the lists built on them."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from pointwatch.functions.text import clean_key
from pointwatch.operators.points import with_points_and_description
from pointwatch.operators.trailing import (
    flagged,
    in_window_records,
    multi_window_totals,
    near_threshold,
    trailing_totals,
)
from pointwatch.plans.feeds import (
    SCORED_VIOLATIONS_SQL,
    merged_violations,
    scored_violations,
)
from pointwatch.rules import AS_OF, DRIVER_RULE
from pointwatch.session import job_dir, materialize
from pointwatch.sources import tables


def driver_totals(scored: DataFrame, as_of: str = AS_OF, rule=DRIVER_RULE) -> DataFrame:
    """license_id, violations, points for every licence with an in-window violation."""
    return trailing_totals(scored, rule, as_of, count_name="violations", total_name="points")


def violation_points(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every merged violation with its points and whether its code is on the schedule."""
    return scored_violations(spark, data_dir).select(
        "violation_id", "license_id", "violation_date", "violation_code", "points", "is_matched"
    )


def driver_points_24m(spark: SparkSession, data_dir: str, as_of: str = AS_OF) -> DataFrame:
    return driver_totals(scored_violations(spark, data_dir), as_of).select(
        "license_id", "violations", "points"
    )


def driver_points_report(spark: SparkSession, data_dir: str, as_of: str = AS_OF) -> DataFrame:
    """Licences at or over the points threshold; the list is written and read back."""
    totals = driver_totals(scored_violations(spark, data_dir), as_of)
    result = flagged(totals, DRIVER_RULE, "points").select("license_id", "points", "violations")
    return materialize(result, job_dir(spark, "flagged_drivers"))


def near_threshold_drivers(spark: SparkSession, data_dir: str, as_of: str = AS_OF) -> DataFrame:
    """Warning list: licences in the band just below the threshold, with points left."""
    totals = driver_totals(scored_violations(spark, data_dir), as_of)
    result = near_threshold(totals, DRIVER_RULE, "points").select(
        "license_id",
        "points",
        (F.lit(DRIVER_RULE.threshold) - F.col("points")).cast("long").alias("points_left"),
    )
    return materialize(result, job_dir(spark, "driver_warnings"))


def registry_county(registry: DataFrame) -> DataFrame:
    """license_id and its normalised county of residence."""
    return registry.select("license_id", clean_key("county").alias("county"))


def build_drivers_table(scored: DataFrame, registry: DataFrame, as_of: str = AS_OF) -> DataFrame:
    """Per licence with an in-window record: types, count, points, county, flag.

    Aggregation first, then one left join of the per-licence rows with the
    registry, so the join carries licences rather than violations.
    """
    window = in_window_records(scored, DRIVER_RULE, as_of)
    per_licence = window.groupBy("license_id").agg(
        F.array_sort(F.collect_set("violation_code")).alias("_types"),
        F.count(F.lit(1)).alias("violations"),
        F.sum(F.col("points").cast("long")).alias("points"),
    )
    joined = per_licence.join(registry_county(registry), "license_id", "left")
    return joined.select(
        "license_id",
        F.when(F.size("_types") > 0, F.array_join("_types", ";")).alias("violation_types"),
        "violations",
        "points",
        "county",
        (F.col("points") >= DRIVER_RULE.threshold).alias("is_flagged"),
    )


def drivers_table(spark: SparkSession, data_dir: str, as_of: str = AS_OF) -> DataFrame:
    result = build_drivers_table(
        scored_violations(spark, data_dir), tables.driver_registry(spark, data_dir), as_of
    )
    return materialize(result, job_dir(spark, "drivers_table"))


def flagged_driver_status(spark: SparkSession, data_dir: str, as_of: str = AS_OF) -> DataFrame:
    """Flagged licences with their registry status and class (null when unregistered)."""
    totals = flagged(driver_totals(scored_violations(spark, data_dir), as_of), DRIVER_RULE, "points")
    registry = tables.driver_registry(spark, data_dir).select("license_id", "status", "license_class")
    return totals.join(registry, "license_id", "left").select(
        "license_id", "points", "status", "license_class"
    )


def top_drivers_by_points(
    spark: SparkSession, data_dir: str, as_of: str = AS_OF, top: int = 100
) -> DataFrame:
    """Licences ranked by points; every licence whose rank is within `top`, ties included.

    The rank is computed over the per-licence totals in two steps that never
    put all licences in one task: each points value's count, then a running sum
    over the distinct values, which are few (bounded by the largest total).
    """
    totals = driver_totals(scored_violations(spark, data_dir), as_of)
    return _rank_within(totals, "points", top).select("license_id", "points", "rank")


def _rank_within(totals: DataFrame, value: str, top: int) -> DataFrame:
    """Rows of `totals` whose competition rank by `value` (descending) is <= top."""
    per_value = totals.groupBy(value).agg(F.count(F.lit(1)).alias("_n"))
    w = Window.orderBy(F.col(value).desc()).rowsBetween(Window.unboundedPreceding, -1)
    ranks = per_value.withColumn(
        "rank", (F.coalesce(F.sum("_n").over(w), F.lit(0)) + 1).cast("int")
    ).filter(F.col("rank") <= top)
    # Distinct values get distinct ranks, so at most `top` rows survive: a proven bound.
    return totals.join(F.broadcast(ranks.select(value, "rank")), value, "inner")


def violation_type_breakdown(spark: SparkSession, data_dir: str, as_of: str = AS_OF) -> DataFrame:
    """Per offence code in the window: description, records, distinct licences, points."""
    merged = merged_violations(spark, data_dir)
    scored = with_points_and_description(merged, tables.point_schedule(spark, data_dir))
    window = in_window_records(scored, DRIVER_RULE, as_of)
    return window.groupBy("violation_code").agg(
        F.first("description", ignorenulls=True).alias("description"),
        F.count(F.lit(1)).alias("records"),
        F.countDistinct("license_id").alias("licences"),
        F.sum(F.col("points").cast("long")).alias("points"),
    )


def unknown_violation_codes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Codes that are null or absent from the schedule, with counts and date range."""
    scored = scored_violations(spark, data_dir).filter(~F.col("is_matched"))
    return scored.groupBy("violation_code").agg(
        F.count(F.lit(1)).alias("records"),
        F.countDistinct("license_id").alias("licences"),
        F.min("violation_date").alias("first_date"),
        F.max("violation_date").alias("last_date"),
    )


# County-specific rules: county, window months, points threshold.  Every other
# county, an unknown county and unregistered licences use the default rule.
COUNTY_RULES = [("ALDER", 12, 8), ("CEDAR", 24, 9)]
DEFAULT_COUNTY_RULE = (24, 11)


def county_rule_flags(
    spark: SparkSession,
    data_dir: str,
    as_of: str = AS_OF,
    rules: list[tuple[str, int, int]] = COUNTY_RULES,
    default: tuple[int, int] = DEFAULT_COUNTY_RULE,
) -> DataFrame:
    """Licences that meet the rule of their county of residence.

    Totals for every window length in the rule table are computed in one
    aggregation per licence; the licence's county then picks its column.
    """
    months = sorted({m for _, m, _ in rules} | {default[0]})
    totals = multi_window_totals(scored_violations(spark, data_dir), DRIVER_RULE, as_of, months)
    rule_df = spark.createDataFrame(rules, "rule_county string, months int, threshold int")
    rule_df = rule_df.select(clean_key("rule_county").alias("rule_county"), "months", "threshold")
    county = registry_county(tables.driver_registry(spark, data_dir))
    with_county = totals.join(county, "license_id", "left")
    ruled = with_county.join(
        F.broadcast(rule_df), F.col("county") == F.col("rule_county"), "left"
    )
    m = F.coalesce(F.col("months"), F.lit(default[0]))
    t = F.coalesce(F.col("threshold"), F.lit(default[1]))
    pick = None
    for mo in months:
        cond = m == mo
        pick = F.when(cond, F.col(f"total_{mo}")) if pick is None else pick.when(cond, F.col(f"total_{mo}"))
    result = ruled.select(
        "license_id", "county", m.alias("months"), t.alias("threshold"), pick.alias("points")
    )
    return result.filter(F.col("points") >= F.col("threshold"))


_WINDOW_24 = (
    "violation_date > CAST(DATE '2025-11-30' - INTERVAL 24 MONTH AS DATE) "
    "AND violation_date <= DATE '2025-11-30'"
)

DRIVER_TOTALS_SQL = (
    "WITH "
    + SCORED_VIOLATIONS_SQL
    + f""",
driver_totals AS (
  SELECT license_id, count(*) AS violations, sum(points)::BIGINT AS points
  FROM scored_violations WHERE {_WINDOW_24} GROUP BY license_id)
"""
)

DRIVER_POINTS_24M_SQL = DRIVER_TOTALS_SQL + "SELECT license_id, violations, points FROM driver_totals"

FLAGGED_DRIVERS_SQL = (
    DRIVER_TOTALS_SQL + "SELECT license_id, points, violations FROM driver_totals WHERE points >= 11"
)

NEAR_THRESHOLD_DRIVERS_SQL = (
    DRIVER_TOTALS_SQL
    + "SELECT license_id, points, 11 - points AS points_left FROM driver_totals "
    "WHERE points BETWEEN 8 AND 10"
)

VIOLATION_POINTS_SQL = (
    "WITH "
    + SCORED_VIOLATIONS_SQL
    + "\nSELECT violation_id, license_id, violation_date, violation_code, points::INT AS points, "
    "is_matched FROM scored_violations"
)

DRIVERS_TABLE_SQL = (
    "WITH "
    + SCORED_VIOLATIONS_SQL
    + f"""
SELECT d.license_id,
       string_agg(DISTINCT d.violation_code, ';' ORDER BY d.violation_code) AS violation_types,
       count(*) AS violations, sum(d.points)::BIGINT AS points,
       any_value(nullif(upper(trim(r.county)), '')) AS county,
       sum(d.points) >= 11 AS is_flagged
FROM scored_violations d LEFT JOIN driver_registry r ON r.license_id = d.license_id
WHERE {_WINDOW_24.replace('violation_date', 'd.violation_date')}
GROUP BY d.license_id"""
)

FLAGGED_DRIVER_STATUS_SQL = (
    DRIVER_TOTALS_SQL
    + "SELECT t.license_id, t.points, r.status, r.license_class FROM driver_totals t "
    "LEFT JOIN driver_registry r ON r.license_id = t.license_id WHERE t.points >= 11"
)

TOP_DRIVERS_BY_POINTS_SQL = (
    DRIVER_TOTALS_SQL
    + "SELECT license_id, points, rank FROM (SELECT license_id, points, "
    "CAST(rank() OVER (ORDER BY points DESC) AS INT) AS rank FROM driver_totals) WHERE rank <= 100"
)

VIOLATION_TYPE_BREAKDOWN_SQL = (
    "WITH "
    + SCORED_VIOLATIONS_SQL
    + f"""
SELECT s.violation_code, any_value(p.description) AS description, count(*) AS records,
       count(DISTINCT s.license_id) AS licences, sum(s.points)::BIGINT AS points
FROM scored_violations s
LEFT JOIN point_schedule p ON upper(trim(p.violation_code)) = s.violation_code
WHERE {_WINDOW_24.replace('violation_date', 's.violation_date')}
GROUP BY s.violation_code"""
)

UNKNOWN_VIOLATION_CODES_SQL = (
    "WITH "
    + SCORED_VIOLATIONS_SQL
    + """
SELECT violation_code, count(*) AS records, count(DISTINCT license_id) AS licences,
       min(violation_date) AS first_date, max(violation_date) AS last_date
FROM scored_violations WHERE NOT is_matched GROUP BY violation_code"""
)

COUNTY_RULE_FLAGS_SQL = (
    "WITH "
    + SCORED_VIOLATIONS_SQL
    + """,
rules(rule_county, months, threshold) AS (VALUES ('ALDER', 12, 8), ('CEDAR', 24, 9)),
lic AS (
  SELECT s.license_id, any_value(nullif(upper(trim(r.county)), '')) AS county
  FROM scored_violations s LEFT JOIN driver_registry r ON r.license_id = s.license_id
  GROUP BY s.license_id),
ruled AS (
  SELECT l.license_id, l.county, coalesce(u.months, 24) AS months,
         coalesce(u.threshold, 11) AS threshold
  FROM lic l LEFT JOIN rules u ON u.rule_county = l.county),
totals AS (
  SELECT r.license_id, r.county, r.months, r.threshold, sum(s.points)::BIGINT AS points
  FROM ruled r JOIN scored_violations s ON s.license_id = r.license_id
  WHERE s.violation_date > CAST(DATE '2025-11-30' - to_months(r.months) AS DATE)
    AND s.violation_date <= DATE '2025-11-30'
  GROUP BY ALL)
SELECT license_id, county, CAST(months AS INT) AS months, CAST(threshold AS INT) AS threshold,
       points
FROM totals WHERE points >= threshold"""
)
