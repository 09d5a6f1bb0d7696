"""What happens after a list entry: preventable offences, and vehicles given away.

A licence enters the list when its points reach the threshold, or when a vehicle it owns
that day reaches the ticket threshold.  For a year from then on a speed limiter should
keep its driver from speeding.

Every search for the entry before a date is a window over sorted dates, never a range
join, and tickets are summed per vehicle and day first, so a placeholder plate costs one
row per calendar day.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from pointwatch.functions.dates import month_start
from pointwatch.operators.periods import joined_spans, with_period
from pointwatch.plans.feeds import MERGED_TICKETS_SQL, SCORED_VIOLATIONS_SQL, merged_tickets, scored_violations
from pointwatch.plans.history import (
    DRIVER_CROSSINGS_SQL,
    PLATE_CROSSINGS_SQL,
    driver_crossing_dates,
    plate_crossing_dates,
)
from pointwatch.plans.ownership import PEOPLE, PERIODS_SQL, VEHICLE, ownership_periods
from pointwatch.session import job_dir, materialize

LIMITER_MONTHS = 12
SPEEDING_CODES = ("SP01", "SP02", "SP03", "SP04", "SP05")
STATE_NOT_READ = "99"


def licence_entries(driver_x: DataFrame, plate_x: DataFrame, held: DataFrame) -> DataFrame:
    """license_id, entered_on: by own points, or as the owner of a vehicle that day."""
    owners = with_period(
        plate_x.select(*VEHICLE, "crossing_date"), held, VEHICLE, "crossing_date", ["owner_license_id"]
    )
    return (
        driver_x.select("license_id", F.col("crossing_date").alias("entered_on"))
        .unionByName(
            owners.filter(F.col("owner_license_id").isNotNull()).select(
                F.col("owner_license_id").alias("license_id"), F.col("crossing_date").alias("entered_on")
            )
        )
        .distinct()
    )


def limiter_periods(entries: DataFrame, keys: list[str], entered: str) -> DataFrame:
    """keys, valid_from, valid_to, entered_on: the days after each entry that it covers.

    Periods of one subject may overlap.  The latest one that has begun also ends last, so
    looking only at that one misses no covered day.
    """
    return entries.select(
        *keys,
        F.date_add(entered, 1).alias("valid_from"),
        F.add_months(entered, LIMITER_MONTHS).alias("valid_to"),
        F.col(entered).alias("entered_on"),
    )


def _monthly(days: DataFrame, kind: str, date_col: str, preventable: Column) -> DataFrame:
    return days.groupBy(month_start(date_col).alias("month")).agg(
        F.sum("records").alias("records"),
        F.sum(F.when(preventable, F.col("records")).otherwise(0)).alias("preventable"),
    ).select(F.lit(kind).alias("kind"), "month", "records", "preventable")


def preventable_violations(scored: DataFrame, entries: DataFrame) -> DataFrame:
    """Speeding violations per month, and how many an entry of their licence covers."""
    days = scored.filter(F.col("violation_code").isin(*SPEEDING_CODES)).groupBy(
        "license_id", "violation_date"
    ).agg(F.count(F.lit(1)).alias("records"))
    covers = limiter_periods(entries, ["license_id"], "entered_on")
    found = with_period(days, covers, ["license_id"], "violation_date", [])
    return _monthly(found, "driver", "violation_date", F.col("has_period"))


def vehicle_limiter_days(plate_x: DataFrame, entries: DataFrame, held: DataFrame) -> DataFrame:
    """plate_state, plate, valid_from, valid_to: the days on which an entry covers a vehicle.

    The entry is its own, or that of its owner or operator while they held it.  A licence's
    entries are joined into few long spans first, so an owner of many vehicles with many
    entries adds a few rows per vehicle.
    """
    listed = joined_spans(limiter_periods(entries, ["license_id"], "entered_on"), ["license_id"]).select(
        "license_id", F.col("valid_from").alias("_from"), F.col("valid_to").alias("_to")
    )
    holders = held.select(
        *VEHICLE, "valid_from", "valid_to", F.explode(F.array_distinct(F.array(*PEOPLE))).alias("license_id")
    )
    # least() passes over the null end of an open period.
    by_person = holders.join(listed, "license_id").select(
        *VEHICLE, F.greatest("valid_from", "_from").alias("valid_from"), F.least("valid_to", "_to").alias("valid_to")
    ).filter("valid_from <= valid_to")
    own = limiter_periods(plate_x, VEHICLE, "crossing_date").select(*by_person.columns)
    return joined_spans(own.unionByName(by_person), VEHICLE)


def preventable_tickets(tickets: DataFrame, plate_x: DataFrame, entries: DataFrame, held: DataFrame) -> DataFrame:
    """Tickets per month, and how many an entry of the vehicle, its owner or its operator covers.

    The entries are brought to the vehicles, which are far fewer than the tickets, so each
    vehicle and day with a ticket is looked up once.  A plate whose state was not read names
    no vehicle, so none of its tickets counts as preventable.
    """
    days = tickets.groupBy(*VEHICLE, "issue_date").agg(F.count(F.lit(1)).alias("records"))
    found = with_period(days, vehicle_limiter_days(plate_x, entries, held), VEHICLE, "issue_date", [])
    return _monthly(found, "plate", "issue_date", F.col("has_period") & (F.col("plate_state") != STATE_NOT_READ))


def _records_and_entries(spark: SparkSession, data_dir: str, folder: str) -> tuple[DataFrame, ...]:
    """Scored violations, tickets, ownership periods, plate crossings and licence entries, each written once."""
    scored = materialize(scored_violations(spark, data_dir), f"{folder}/violations")
    tickets = materialize(merged_tickets(spark, data_dir), f"{folder}/tickets")
    held = materialize(ownership_periods(spark, data_dir), f"{folder}/periods")
    plate_x = materialize(plate_crossing_dates(tickets), f"{folder}/plate_crossings")
    entries = materialize(licence_entries(driver_crossing_dates(scored), plate_x, held), f"{folder}/entries")
    return scored, tickets, held, plate_x, entries


def limiter_impact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Speeding offences per month, and how many a speed limiter should have prevented.

    An offence is preventable when it falls within the year after a list entry of its
    driver, of its vehicle, or of the vehicle's owner or operator on that day.
    """
    scored, tickets, held, plate_x, entries = _records_and_entries(
        spark, data_dir, job_dir(spark, "limiter_impact")
    )
    return preventable_violations(scored, entries).unionByName(
        preventable_tickets(tickets, plate_x, entries, held)
    )


def owner_transfers(held: DataFrame) -> DataFrame:
    """Each change of a vehicle's owner away from a licence, with both licences."""
    in_order = Window.partitionBy(*VEHICLE).orderBy("valid_from")
    moved = held.withColumn("from_license_id", F.lag("owner_license_id").over(in_order)).filter(
        F.col("from_license_id").isNotNull() & ~F.col("from_license_id").eqNullSafe(F.col("owner_license_id"))
    )
    return moved.select(
        *VEHICLE,
        F.col("valid_from").alias("transferred_on"),
        "from_license_id",
        F.col("owner_license_id").alias("to_license_id"),
        F.coalesce(F.col("operator_license_id") == F.col("from_license_id"), F.lit(False)).alias("still_operates"),
    )


def transfers_within_a_year(held: DataFrame, entries: DataFrame, tickets: DataFrame) -> DataFrame:
    """Transfers by owners who entered the list in the year before, with the tickets around them."""
    covers = limiter_periods(entries, ["license_id"], "entered_on").withColumnRenamed("license_id", "from_license_id")
    found = with_period(
        owner_transfers(held), covers, ["from_license_id"], "transferred_on", ["entered_on"]
    ).filter("has_period")
    daily = tickets.groupBy(*VEHICLE, "issue_date").agg(F.count(F.lit(1)).alias("_tickets"))
    moved, day = F.col("transferred_on"), F.col("issue_date")
    before = (day >= F.add_months(moved, -LIMITER_MONTHS)) & (day < moved)
    after = (day >= moved) & (day < F.add_months(moved, LIMITER_MONTHS))

    def total(when: Column) -> Column:
        return F.sum(F.when(when, F.col("_tickets")).otherwise(0))

    columns = [
        *VEHICLE, "transferred_on", "from_license_id", "to_license_id", "entered_on", "still_operates"
    ]
    return found.join(daily, VEHICLE, "left").groupBy(*columns).agg(
        total(before).alias("tickets_before"), total(after).alias("tickets_after")
    )


def transfers_after_entry(spark: SparkSession, data_dir: str) -> DataFrame:
    """Vehicles given away within a year of their owner's list entry, and whether the tickets went on.

    A former owner who still drives the vehicle, or tickets that go on as before, point to
    a sale in name only.
    """
    _, tickets, held, _, entries = _records_and_entries(spark, data_dir, job_dir(spark, "transfers_after_entry"))
    return transfers_within_a_year(held, entries, tickets)


_ENTRIES_SQL = f"""WITH dx AS ({DRIVER_CROSSINGS_SQL}), px AS ({PLATE_CROSSINGS_SQL}),
{SCORED_VIOLATIONS_SQL}, {MERGED_TICKETS_SQL},
{PERIODS_SQL},
listed AS (
  SELECT license_id, crossing_date AS e FROM dx
  UNION
  SELECT o.owner_license_id, x.crossing_date FROM px x JOIN ownership o
    ON o.plate_state = x.plate_state AND o.plate = x.plate
   AND x.crossing_date BETWEEN o.valid_from AND coalesce(o.valid_to, DATE '9999-12-31')
  WHERE o.owner_license_id IS NOT NULL)"""

LIMITER_IMPACT_SQL = f"""{_ENTRIES_SQL},
speeding AS (
  SELECT v.violation_date AS d, EXISTS (
    SELECT 1 FROM listed l WHERE l.license_id = v.license_id AND v.violation_date > l.e
      AND v.violation_date <= CAST(l.e + INTERVAL 12 MONTH AS DATE)) AS hit
  FROM scored_violations v WHERE v.violation_code IN ('SP01', 'SP02', 'SP03', 'SP04', 'SP05')),
people AS (
  SELECT t.ticket_id, t.issue_date, unnest([o.owner_license_id, o.operator_license_id]) AS license_id
  FROM merged_tickets t JOIN ownership o ON o.plate_state = t.plate_state AND o.plate = t.plate
   AND t.issue_date BETWEEN o.valid_from AND coalesce(o.valid_to, DATE '9999-12-31')),
hits AS (
  SELECT p.ticket_id FROM people p JOIN listed l ON l.license_id = p.license_id
  WHERE p.issue_date > l.e AND p.issue_date <= CAST(l.e + INTERVAL 12 MONTH AS DATE)
  UNION
  SELECT t.ticket_id FROM merged_tickets t JOIN px x ON x.plate_state = t.plate_state AND x.plate = t.plate
  WHERE t.issue_date > x.crossing_date AND t.issue_date <= CAST(x.crossing_date + INTERVAL 12 MONTH AS DATE))
SELECT 'driver' AS kind, CAST(date_trunc('month', d) AS DATE) AS month, count(*) AS records,
       count(*) FILTER (hit) AS preventable
FROM speeding GROUP BY month
UNION ALL
SELECT 'plate', CAST(date_trunc('month', issue_date) AS DATE) AS month, count(*),
       count(*) FILTER (plate_state <> '99' AND ticket_id IN (SELECT ticket_id FROM hits))
FROM merged_tickets GROUP BY month"""

TRANSFERS_AFTER_ENTRY_SQL = f"""{_ENTRIES_SQL},
moved AS (
  SELECT n.plate_state, n.plate, n.valid_from AS transferred_on, o.owner_license_id AS from_license_id,
         n.owner_license_id AS to_license_id,
         coalesce(n.operator_license_id = o.owner_license_id, false) AS still_operates
  FROM ownership n JOIN ownership o ON o.plate_state = n.plate_state AND o.plate = n.plate
   AND o.valid_to = CAST(n.valid_from - INTERVAL 1 DAY AS DATE)
  WHERE o.owner_license_id IS NOT NULL AND o.owner_license_id IS DISTINCT FROM n.owner_license_id)
SELECT m.plate_state, m.plate, m.transferred_on, m.from_license_id, m.to_license_id, max(l.e) AS entered_on,
       m.still_operates,
       (SELECT count(*) FROM merged_tickets t WHERE t.plate_state = m.plate_state AND t.plate = m.plate
          AND t.issue_date >= CAST(m.transferred_on - INTERVAL 12 MONTH AS DATE)
          AND t.issue_date < m.transferred_on) AS tickets_before,
       (SELECT count(*) FROM merged_tickets t WHERE t.plate_state = m.plate_state AND t.plate = m.plate
          AND t.issue_date >= m.transferred_on
          AND t.issue_date < CAST(m.transferred_on + INTERVAL 12 MONTH AS DATE)) AS tickets_after
FROM moved m JOIN listed l ON l.license_id = m.from_license_id AND l.e < m.transferred_on
 AND m.transferred_on <= CAST(l.e + INTERVAL 12 MONTH AS DATE)
GROUP BY ALL"""
