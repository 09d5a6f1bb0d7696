"""Plate jobs: camera tickets per plate over the trailing window and the lists built on them."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pointwatch.functions.bands import band_points, speed_band
from pointwatch.functions.text import clean_key
from pointwatch.operators.trailing import flagged, near_threshold, trailing_totals
from pointwatch.plans.drivers import _rank_within
from pointwatch.plans.feeds import MERGED_TICKETS_SQL, merged_tickets
from pointwatch.rules import AS_OF, PLATE_RULE
from pointwatch.session import job_dir, materialize
from pointwatch.sources import tables


def plate_totals(tickets: DataFrame, as_of: str = AS_OF, rule=PLATE_RULE) -> DataFrame:
    """plate_state, plate, tickets for every plate with an in-window ticket.

    The placeholder plate is an ordinary key here; the partial aggregation
    before the shuffle reduces it to one row per task however many tickets it holds.
    """
    return trailing_totals(tickets, rule, as_of, count_name="tickets", total_name="_total").drop(
        "_total"
    )


def plate_tickets_12m(spark: SparkSession, data_dir: str, as_of: str = AS_OF) -> DataFrame:
    return plate_totals(merged_tickets(spark, data_dir), as_of)


def plate_threshold_report(spark: SparkSession, data_dir: str, as_of: str = AS_OF) -> DataFrame:
    """Plates at or over the ticket threshold; the list is written and read back."""
    result = flagged(plate_totals(merged_tickets(spark, data_dir), as_of), PLATE_RULE, "tickets")
    return materialize(result, job_dir(spark, "flagged_plates"))


def near_threshold_plates(spark: SparkSession, data_dir: str, as_of: str = AS_OF) -> DataFrame:
    totals = plate_totals(merged_tickets(spark, data_dir), as_of)
    result = near_threshold(totals, PLATE_RULE, "tickets").select(
        "plate_state",
        "plate",
        "tickets",
        (F.lit(PLATE_RULE.threshold) - F.col("tickets")).cast("long").alias("tickets_left"),
    )
    return materialize(result, job_dir(spark, "plate_warnings"))


def registry_vehicles(registry: DataFrame) -> DataFrame:
    """One row per (plate_state, plate) with owner and normalised county of registration."""
    return (
        registry.select(
            "plate_state",
            "plate",
            "owner_license_id",
            clean_key("county").alias("county"),
            "registration_id",
        )
        .groupBy("plate_state", "plate")
        .agg(
            F.min_by("owner_license_id", "registration_id").alias("owner_license_id"),
            F.min_by("county", "registration_id").alias("county"),
        )
    )


def build_vehicles_table(tickets: DataFrame, registry: DataFrame, as_of: str = AS_OF) -> DataFrame:
    totals = plate_totals(tickets, as_of)
    joined = totals.join(registry_vehicles(registry), ["plate_state", "plate"], "left")
    return joined.select(
        "plate_state",
        "plate",
        "owner_license_id",
        "tickets",
        "county",
        (F.col("tickets") >= PLATE_RULE.threshold).alias("is_flagged"),
    )


def vehicles_table(spark: SparkSession, data_dir: str, as_of: str = AS_OF) -> DataFrame:
    result = build_vehicles_table(
        merged_tickets(spark, data_dir), tables.vehicle_registry(spark, data_dir), as_of
    )
    return materialize(result, job_dir(spark, "vehicles_table"))


def camera_speed_bands(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every merged ticket with its speeding band and the band's points."""
    return merged_tickets(spark, data_dir).select(
        "ticket_id",
        "mph_over",
        speed_band("mph_over").alias("speed_band"),
        band_points("mph_over").alias("band_points"),
    )


def top_plates_by_tickets(
    spark: SparkSession, data_dir: str, as_of: str = AS_OF, top: int = 100
) -> DataFrame:
    totals = plate_totals(merged_tickets(spark, data_dir), as_of)
    return _rank_within(totals, "tickets", top).select("plate_state", "plate", "tickets", "rank")


def cross_state_plates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Plate texts ticketed under two or more states.

    Tickets are first counted per (plate, state), so the per-plate step sees at
    most one row per state.
    """
    per_state = merged_tickets(spark, data_dir).groupBy("plate", "plate_state").agg(
        F.count(F.lit(1)).alias("_n")
    )
    per_plate = per_state.groupBy("plate").agg(
        F.count(F.lit(1)).alias("state_count"),
        F.array_join(F.array_sort(F.collect_list("plate_state")), ";").alias("states"),
        F.sum("_n").alias("tickets"),
    )
    return per_plate.filter(F.col("state_count") >= 2)


def unregistered_flagged_plates(spark: SparkSession, data_dir: str, as_of: str = AS_OF) -> DataFrame:
    flagged_plates = flagged(plate_totals(merged_tickets(spark, data_dir), as_of), PLATE_RULE, "tickets")
    registry = tables.vehicle_registry(spark, data_dir).select("plate_state", "plate")
    return flagged_plates.join(registry, ["plate_state", "plate"], "left_anti")


_WINDOW_12 = (
    "issue_date > CAST(DATE '2025-11-30' - INTERVAL 12 MONTH AS DATE) "
    "AND issue_date <= DATE '2025-11-30'"
)

PLATE_TOTALS_SQL = (
    "WITH "
    + MERGED_TICKETS_SQL
    + f""",
plate_totals AS (
  SELECT plate_state, plate, count(*) AS tickets FROM merged_tickets
  WHERE {_WINDOW_12} GROUP BY plate_state, plate)
"""
)

PLATE_TICKETS_12M_SQL = PLATE_TOTALS_SQL + "SELECT * FROM plate_totals"
FLAGGED_PLATES_SQL = PLATE_TOTALS_SQL + "SELECT * FROM plate_totals WHERE tickets >= 16"
NEAR_THRESHOLD_PLATES_SQL = (
    PLATE_TOTALS_SQL
    + "SELECT plate_state, plate, tickets, 16 - tickets AS tickets_left FROM plate_totals "
    "WHERE tickets BETWEEN 14 AND 15"
)
VEHICLES_TABLE_SQL = (
    PLATE_TOTALS_SQL
    + """SELECT t.plate_state, t.plate, v.owner_license_id, t.tickets,
       nullif(upper(trim(v.county)), '') AS county, t.tickets >= 16 AS is_flagged
FROM plate_totals t LEFT JOIN vehicle_registry v
  ON v.plate_state = t.plate_state AND v.plate = t.plate"""
)
CAMERA_SPEED_BANDS_SQL = (
    "WITH "
    + MERGED_TICKETS_SQL
    + """
SELECT ticket_id, mph_over,
  CASE WHEN mph_over BETWEEN 1 AND 10 THEN '1-10' WHEN mph_over BETWEEN 11 AND 20 THEN '11-20'
       WHEN mph_over BETWEEN 21 AND 30 THEN '21-30' WHEN mph_over BETWEEN 31 AND 40 THEN '31-40'
       WHEN mph_over > 40 THEN 'over 40' END AS speed_band,
  CAST(CASE WHEN mph_over BETWEEN 1 AND 10 THEN 3 WHEN mph_over BETWEEN 11 AND 20 THEN 4
       WHEN mph_over BETWEEN 21 AND 30 THEN 6 WHEN mph_over BETWEEN 31 AND 40 THEN 8
       WHEN mph_over > 40 THEN 11 ELSE 0 END AS INT) AS band_points
FROM merged_tickets"""
)
TOP_PLATES_BY_TICKETS_SQL = (
    PLATE_TOTALS_SQL
    + "SELECT * FROM (SELECT plate_state, plate, tickets, "
    "CAST(rank() OVER (ORDER BY tickets DESC) AS INT) AS rank FROM plate_totals) WHERE rank <= 100"
)
CROSS_STATE_PLATES_SQL = (
    "WITH "
    + MERGED_TICKETS_SQL
    + """
SELECT plate, count(DISTINCT plate_state) AS state_count,
       string_agg(DISTINCT plate_state, ';' ORDER BY plate_state) AS states, count(*) AS tickets
FROM merged_tickets GROUP BY plate HAVING count(DISTINCT plate_state) >= 2"""
)
UNREGISTERED_FLAGGED_PLATES_SQL = (
    PLATE_TOTALS_SQL
    + """SELECT t.* FROM plate_totals t WHERE t.tickets >= 16 AND NOT EXISTS (
  SELECT 1 FROM vehicle_registry v WHERE v.plate_state = t.plate_state AND v.plate = t.plate)"""
)
