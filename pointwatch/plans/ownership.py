"""Who owned and operated a vehicle on a past date, and what follows from it."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pointwatch.functions.dates import as_date
from pointwatch.functions.text import clean_key
from pointwatch.operators.periods import current_entries, periods, with_period
from pointwatch.operators.trailing import in_window_records
from pointwatch.plans.feeds import MERGED_TICKETS_SQL, merged_tickets
from pointwatch.rules import AS_OF, PLATE_RULE
from pointwatch.session import job_dir, materialize
from pointwatch.sources import tables

VEHICLE = ["plate_state", "plate"]
PEOPLE = ["owner_license_id", "operator_license_id"]


def build_ownership_periods(changes: DataFrame) -> DataFrame:
    """Periods of unchanged owner and operator per vehicle, from dated registry entries.

    Entries without state, plate or date are left out.  Of entries for the same vehicle
    and day the one recorded last counts, then the one with the highest number.
    """
    entries = changes.select(
        *[clean_key(c).alias(c) for c in VEHICLE + PEOPLE], "effective_on", "recorded_at", "change_id"
    ).dropna(subset=[*VEHICLE, "effective_on"])
    counting = current_entries(entries, VEHICLE, "effective_on", PEOPLE, ["recorded_at", "change_id"])
    return periods(counting, VEHICLE, "effective_on", PEOPLE)


def ownership_periods(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every vehicle's owner and operator for each stretch of days, the last one open."""
    return build_ownership_periods(tables.ownership_changes(spark, data_dir))


def vehicle_day_owners(tickets: DataFrame, held: DataFrame) -> DataFrame:
    """plate_state, plate, issue_date, tickets, owner_license_id, has_period: tickets per day and owner."""
    daily = tickets.groupBy(*VEHICLE, "issue_date").agg(F.count(F.lit(1)).alias("tickets"))
    return with_period(daily, held, VEHICLE, "issue_date", ["owner_license_id"])


def owner_totals(day_owners: DataFrame, held: DataFrame, as_of: str) -> DataFrame:
    """license_id, tickets, vehicles, former_vehicles for every owner of a ticketed vehicle."""
    per_vehicle = day_owners.filter(F.col("owner_license_id").isNotNull()).groupBy(
        F.col("owner_license_id").alias("license_id"), *VEHICLE
    ).agg(F.sum("tickets").alias("tickets"))
    day = as_date(as_of)
    now = held.filter((F.col("valid_from") <= day) & (F.coalesce("valid_to", day) >= day)).select(
        *VEHICLE, F.col("owner_license_id").alias("license_id"), F.lit(True).alias("_still")
    )
    return per_vehicle.join(now, ["license_id", *VEHICLE], "left").groupBy("license_id").agg(
        F.sum("tickets").alias("tickets"),
        F.count(F.lit(1)).alias("vehicles"),
        F.count_if(F.col("_still").isNull()).alias("former_vehicles"),
    )


def tickets_without_owner(tickets: DataFrame, day_owners: DataFrame) -> DataFrame:
    """The tickets that belong to nobody, with `reason` 'no_period' or 'no_owner'.

    Joined by vehicle and day, so a placeholder plate is spread over its days.
    """
    unowned = day_owners.filter(F.col("owner_license_id").isNull()).select(
        *VEHICLE, "issue_date", F.when(F.col("has_period"), "no_owner").otherwise("no_period").alias("reason")
    )
    return tickets.join(unowned, [*VEHICLE, "issue_date"]).select(*tickets.columns, "reason")


def build_owner_report(
    tickets: DataFrame, held: DataFrame, folder: str, as_of: str = AS_OF, rule=PLATE_RULE
) -> DataFrame:
    """Owners at the ticket threshold over all vehicles that were theirs when ticketed.

    Writes the in-window tickets, the owner of each vehicle and day, and the tickets that
    belong to nobody (`{folder}/unassigned`, with their reason).
    """
    counted = materialize(in_window_records(tickets, rule, as_of), f"{folder}/tickets")
    held = materialize(held, f"{folder}/periods")
    day_owners = materialize(vehicle_day_owners(counted, held), f"{folder}/day_owners")
    tickets_without_owner(counted, day_owners).write.parquet(f"{folder}/unassigned")
    return owner_totals(day_owners, held, as_of).filter(F.col("tickets") >= rule.threshold)


def owner_ticket_report(spark: SparkSession, data_dir: str, as_of: str = AS_OF) -> DataFrame:
    """Owners with sixteen or more camera tickets in twelve months, second and sold cars included."""
    return build_owner_report(
        merged_tickets(spark, data_dir), ownership_periods(spark, data_dir),
        job_dir(spark, "owner_ticket_report"), as_of,
    )


PERIODS_SQL = """entries AS (
  SELECT nullif(upper(trim(plate_state)), '') AS plate_state, nullif(upper(trim(plate)), '') AS plate,
         nullif(upper(trim(owner_license_id)), '') AS owner_license_id,
         nullif(upper(trim(operator_license_id)), '') AS operator_license_id,
         effective_on, recorded_at, change_id
  FROM ownership_changes),
counting AS (
  SELECT * FROM entries WHERE plate_state IS NOT NULL AND plate IS NOT NULL AND effective_on IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY plate_state, plate, effective_on
                             ORDER BY recorded_at DESC NULLS LAST, change_id DESC NULLS LAST,
                                      owner_license_id DESC NULLS LAST, operator_license_id DESC NULLS LAST) = 1),
changed AS (
  SELECT * FROM counting c WHERE NOT EXISTS (
    SELECT 1 FROM counting p
    WHERE p.plate_state = c.plate_state AND p.plate = c.plate
      AND p.owner_license_id IS NOT DISTINCT FROM c.owner_license_id
      AND p.operator_license_id IS NOT DISTINCT FROM c.operator_license_id
      AND p.effective_on = (SELECT max(q.effective_on) FROM counting q
                            WHERE q.plate_state = c.plate_state AND q.plate = c.plate
                              AND q.effective_on < c.effective_on))),
ownership AS (
  SELECT plate_state, plate, effective_on AS valid_from,
         CAST((SELECT min(n.effective_on) FROM changed n WHERE n.plate_state = c.plate_state
                 AND n.plate = c.plate AND n.effective_on > c.effective_on) - INTERVAL 1 DAY AS DATE) AS valid_to,
         owner_license_id, operator_license_id
  FROM changed c)"""

OWNERSHIP_PERIODS_SQL = f"WITH {PERIODS_SQL}\nSELECT * FROM ownership"

OWNER_TICKET_REPORT_SQL = f"""WITH {MERGED_TICKETS_SQL},
{PERIODS_SQL},
owned AS (
  SELECT o.owner_license_id AS license_id, t.plate_state, t.plate, count(*) AS n
  FROM merged_tickets t JOIN ownership o ON o.plate_state = t.plate_state AND o.plate = t.plate
    AND t.issue_date BETWEEN o.valid_from AND coalesce(o.valid_to, DATE '9999-12-31')
  WHERE t.issue_date > CAST(DATE '2025-11-30' - INTERVAL 12 MONTH AS DATE) AND t.issue_date <= DATE '2025-11-30'
    AND o.owner_license_id IS NOT NULL
  GROUP BY ALL)
SELECT license_id, CAST(sum(n) AS BIGINT) AS tickets, count(*) AS vehicles,
       count(*) FILTER (NOT EXISTS (
         SELECT 1 FROM ownership o WHERE o.plate_state = owned.plate_state AND o.plate = owned.plate
           AND o.owner_license_id = owned.license_id
           AND DATE '2025-11-30' BETWEEN o.valid_from AND coalesce(o.valid_to, DATE '9999-12-31'))) AS former_vehicles
FROM owned GROUP BY license_id HAVING sum(n) >= 16"""
