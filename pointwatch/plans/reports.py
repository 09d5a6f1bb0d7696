"""Run outputs: headline counts, policy grid, county summary, covered vehicles, alerts, extracts."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from pointwatch.functions.text import clean_key
from pointwatch.operators.timeline import stays
from pointwatch.operators.trailing import flagged, in_window_records, multi_window_totals
from pointwatch.plans.drivers import build_drivers_table, driver_totals, registry_county
from pointwatch.plans.feeds import (
    MERGED_TICKETS_SQL,
    PREVIOUS_MERGED_TICKETS_SQL,
    PREVIOUS_SCORED_VIOLATIONS_SQL,
    SCORED_VIOLATIONS_SQL,
    merged_tickets,
    scored_violations,
)
from pointwatch.plans.history import SUBJECT_COLUMNS, as_subject
from pointwatch.plans.plates import build_vehicles_table, plate_totals, registry_vehicles
from pointwatch.rules import AS_OF, DRIVER_RULE, PLATE_RULE, PREVIOUS_MAX_BATCH, Rule
from pointwatch.session import job_dir, work_root
from pointwatch.sources import tables


def flagged_count_rows(driver_tot: DataFrame, plate_tot: DataFrame) -> DataFrame:
    d = driver_tot.agg(F.count_if(F.col("points") >= DRIVER_RULE.threshold).alias("flagged"))
    p = plate_tot.agg(F.count_if(F.col("tickets") >= PLATE_RULE.threshold).alias("flagged"))
    return d.select(F.lit("driver").alias("kind"), "flagged").unionByName(
        p.select(F.lit("plate").alias("kind"), "flagged")
    )


def flagged_counts(spark: SparkSession, data_dir: str, as_of: str = AS_OF) -> DataFrame:
    return flagged_count_rows(
        driver_totals(scored_violations(spark, data_dir), as_of),
        plate_totals(merged_tickets(spark, data_dir), as_of),
    )


DRIVER_GRID = ([12, 18, 24, 36], [6, 8, 11, 14])
PLATE_GRID = ([6, 12, 24], [10, 16, 20, 30])


def _grid_counts(records: DataFrame, rule: Rule, as_of: str, grid) -> DataFrame:
    months, thresholds = grid
    totals = multi_window_totals(records, rule, as_of, months)
    counts = totals.agg(
        *[
            F.count_if(F.col(f"total_{m}") >= t).alias(f"n_{m}_{t}")
            for m in months
            for t in thresholds
        ]
    )
    cells = F.array(
        *[
            F.struct(
                F.lit(m).alias("months"), F.lit(t).alias("threshold"), F.col(f"n_{m}_{t}").alias("flagged")
            )
            for m in months
            for t in thresholds
        ]
    )
    return counts.select(F.explode(cells).alias("c")).select(
        F.lit(rule.kind).alias("kind"), "c.months", "c.threshold", "c.flagged"
    )


def threshold_sensitivity(spark: SparkSession, data_dir: str, as_of: str = AS_OF) -> DataFrame:
    """Flagged subjects for a grid of window lengths and thresholds, one pass per feed."""
    return _grid_counts(scored_violations(spark, data_dir), DRIVER_RULE, as_of, DRIVER_GRID).unionByName(
        _grid_counts(merged_tickets(spark, data_dir), PLATE_RULE, as_of, PLATE_GRID)
    )


def summarize_counties(drivers_tbl: DataFrame, vehicles_tbl: DataFrame) -> DataFrame:
    """Active, near and flagged subjects per kind and county, with kind and overall totals."""
    d = drivers_tbl.select(
        F.lit("driver").alias("kind"),
        "county",
        F.col("points").between(DRIVER_RULE.warn_from, DRIVER_RULE.threshold - 1).alias("_near"),
        F.col("is_flagged").alias("_flag"),
    )
    p = vehicles_tbl.select(
        F.lit("plate").alias("kind"),
        "county",
        F.col("tickets").between(PLATE_RULE.warn_from, PLATE_RULE.threshold - 1).alias("_near"),
        F.col("is_flagged").alias("_flag"),
    )
    rolled = d.unionByName(p).rollup("kind", "county").agg(
        F.grouping_id().alias("_gid"),
        F.count(F.lit(1)).alias("active"),
        F.count_if("_near").alias("near"),
        F.count_if("_flag").alias("flagged"),
    )
    level = F.when(F.col("_gid") == 0, 0).when(F.col("_gid") == 1, 1).otherwise(2).cast("int")
    return rolled.select("kind", "county", level.alias("level"), "active", "near", "flagged")


def county_summary(spark: SparkSession, data_dir: str, as_of: str = AS_OF) -> DataFrame:
    drivers_tbl = build_drivers_table(
        scored_violations(spark, data_dir), tables.driver_registry(spark, data_dir), as_of
    )
    vehicles_tbl = build_vehicles_table(
        merged_tickets(spark, data_dir), tables.vehicle_registry(spark, data_dir), as_of
    )
    out = job_dir(spark, "county_summary")
    summarize_counties(drivers_tbl, vehicles_tbl).write.mode("overwrite").parquet(out)
    return spark.read.parquet(out)


def find_covered_vehicles(
    flagged_drivers: DataFrame, flagged_plates: DataFrame, registry: DataFrame, as_of: str
) -> DataFrame:
    """Vehicles that need a limiter and why.

    Covered people are flagged licences and the owners of flagged plates.  Each
    registry row is exploded into its owner and operator links, so one equi-join
    against the covered set finds every linked vehicle.
    """
    reg = registry.select(
        "registration_id",
        "plate_state",
        "plate",
        clean_key("owner_license_id").alias("owner"),
        clean_key("operator_license_id").alias("operator"),
    )
    plate_owners = reg.join(
        flagged_plates.select("plate_state", "plate"), ["plate_state", "plate"], "left_semi"
    ).filter(F.col("owner").isNotNull()).select(F.col("owner").alias("license_id"))
    covered = flagged_drivers.select("license_id").unionByName(plate_owners).distinct()
    links = reg.select(
        "registration_id",
        "plate_state",
        "plate",
        F.explode(
            F.array(
                F.struct(F.col("owner").alias("license_id"), F.lit("owner_covered").alias("reason")),
                F.struct(F.col("operator").alias("license_id"), F.lit("operator_covered").alias("reason")),
            )
        ).alias("_l"),
    ).select("registration_id", "plate_state", "plate", "_l.license_id", "_l.reason").filter(
        F.col("license_id").isNotNull()
    )
    linked = links.join(covered, "license_id", "left_semi").select(
        "plate_state", "plate", "registration_id", "reason"
    )
    flagged_rows = flagged_plates.select("plate_state", "plate").join(
        reg.select("plate_state", "plate", "registration_id"), ["plate_state", "plate"], "left"
    ).select("plate_state", "plate", "registration_id", F.lit("flagged_plate").alias("reason"))
    all_rows = linked.unionByName(flagged_rows)
    return all_rows.groupBy("plate_state", "plate").agg(
        F.min("registration_id").alias("registration_id"),
        F.array_join(F.array_sort(F.collect_set("reason")), ";").alias("reasons"),
    ).withColumn("covered_until", F.add_months(F.lit(as_of).cast("date"), 12))


def covered_vehicles(spark: SparkSession, data_dir: str, as_of: str = AS_OF) -> DataFrame:
    fd = flagged(driver_totals(scored_violations(spark, data_dir), as_of), DRIVER_RULE, "points")
    fp = flagged(plate_totals(merged_tickets(spark, data_dir), as_of), PLATE_RULE, "tickets")
    result = find_covered_vehicles(fd, fp, tables.vehicle_registry(spark, data_dir), as_of)
    out = job_dir(spark, "covered_vehicles")
    result.write.mode("overwrite").parquet(out)
    return spark.read.parquet(out)


AUDIENCES = ["violator", "vendor", "dmv"]

OUTBOX_SCHEMA = (
    "kind string, license_id string, plate_state string, plate string, total bigint, "
    "threshold int, contact_license_id string, county string"
)


def build_alerts(
    new_drivers: DataFrame,
    new_plates: DataFrame,
    driver_reg: DataFrame,
    vehicle_reg: DataFrame,
    as_of: str,
) -> DataFrame:
    """One row per new subject and audience, with its contact licence and county."""
    d = new_drivers.join(registry_county(driver_reg), "license_id", "left").select(
        "license_id",
        F.col("points").cast("long").alias("total"),
        F.lit(DRIVER_RULE.threshold).alias("threshold"),
        F.col("license_id").alias("contact_license_id"),
        "county",
    )
    p = new_plates.join(registry_vehicles(vehicle_reg), ["plate_state", "plate"], "left").select(
        "plate_state",
        "plate",
        F.col("tickets").cast("long").alias("total"),
        F.lit(PLATE_RULE.threshold).alias("threshold"),
        F.col("owner_license_id").alias("contact_license_id"),
        "county",
    )
    subjects = as_subject(d, "driver").unionByName(as_subject(p, "plate"))
    audiences = F.array(*[F.lit(a) for a in AUDIENCES])
    return subjects.select(
        F.lit(as_of).cast("date").alias("as_of"),
        F.explode(audiences).alias("audience"),
        *SUBJECT_COLUMNS,
        "total",
        "threshold",
        "contact_license_id",
        "county",
    )


def write_outbox(alerts: DataFrame, outbox: str, as_of: str) -> None:
    """CSV with a header, one folder per as_of and audience.

    The whole folder of `as_of` is replaced, also when a re-run has no alerts.
    """
    (
        alerts.drop("as_of")
        .write.mode("overwrite")
        .option("partitionOverwriteMode", "static")
        .option("header", True)
        .option("escape", '"')
        .partitionBy("audience")
        .csv(f"{outbox}/as_of={as_of}")
    )


def read_outbox(spark: SparkSession, outbox: str, as_of: str) -> DataFrame:
    df = (
        spark.read.schema(f"{OUTBOX_SCHEMA}, as_of date, audience string")
        .option("header", True)
        .option("escape", '"')
        .csv(outbox)
        .filter(F.col("as_of") == F.lit(as_of).cast("date"))
    )
    return df.select("as_of", "audience", *SUBJECT_COLUMNS, "total", "threshold",
                     "contact_license_id", "county")


def alert_outbox(
    spark: SparkSession,
    data_dir: str,
    as_of: str = AS_OF,
    previous_as_of: str | None = None,
    previous_max_batch: int = PREVIOUS_MAX_BATCH,
) -> DataFrame:
    from pointwatch.plans.history import new_flagged_drivers, new_flagged_plates

    alerts = build_alerts(
        new_flagged_drivers(spark, data_dir, as_of, previous_as_of, previous_max_batch),
        new_flagged_plates(spark, data_dir, as_of, previous_as_of, previous_max_batch),
        tables.driver_registry(spark, data_dir),
        tables.vehicle_registry(spark, data_dir),
        as_of,
    )
    outbox = f"{work_root(spark)}/alert_outbox"
    write_outbox(alerts, outbox, as_of)
    return read_outbox(spark, outbox, as_of)


def extract_offenders(
    scored: DataFrame,
    tickets: DataFrame,
    drivers_tbl: DataFrame,
    vehicles_tbl: DataFrame,
    as_of: str,
) -> DataFrame:
    """The in-window records behind every flagged subject, with the subject's county."""
    fd = drivers_tbl.filter("is_flagged").select("license_id", "county")
    fp = vehicles_tbl.filter("is_flagged").select("plate_state", "plate", "county")
    dv = in_window_records(scored.drop("county"), DRIVER_RULE, as_of).join(fd, "license_id", "inner").select(
        "license_id",
        F.col("violation_id").alias("record_id"),
        F.col("violation_date").alias("record_date"),
        F.col("points").cast("int").alias("weight"),
        "county",
    )
    pv = in_window_records(tickets, PLATE_RULE, as_of).join(fp, ["plate_state", "plate"], "inner").select(
        "plate_state",
        "plate",
        F.col("ticket_id").alias("record_id"),
        F.col("issue_date").alias("record_date"),
        F.lit(1).alias("weight"),
        "county",
    )
    return as_subject(dv, "driver").unionByName(as_subject(pv, "plate"))


def write_extract(extract: DataFrame, path: str, files_per_county: int = 16) -> None:
    """Write one folder per county with at most `files_per_county` files each.

    Records are spread by their number, so neither a large county nor one plate with
    very many tickets is written by a single task.
    """
    spread = F.pmod(F.xxhash64("record_id"), F.lit(files_per_county))
    extract.repartition("county", spread).write.mode("overwrite").partitionBy("county").parquet(path)


def offender_extract(spark: SparkSession, data_dir: str, as_of: str = AS_OF) -> DataFrame:
    scored = scored_violations(spark, data_dir)
    tickets = merged_tickets(spark, data_dir)
    drivers_tbl = build_drivers_table(scored, tables.driver_registry(spark, data_dir), as_of)
    vehicles_tbl = build_vehicles_table(tickets, tables.vehicle_registry(spark, data_dir), as_of)
    extract = extract_offenders(scored, tickets, drivers_tbl, vehicles_tbl, as_of)
    out = job_dir(spark, "offender_extract")
    write_extract(extract, out)
    return spark.read.schema(extract.schema).parquet(out).select(
        *SUBJECT_COLUMNS, "record_id", "record_date", "weight", "county"
    )


def _months_ago(months: int, as_of: str = "2025-11-30") -> str:
    return f"CAST(DATE '{as_of}' - INTERVAL {months} MONTH AS DATE)"


_TOTALS_SQL = (
    "WITH "
    + SCORED_VIOLATIONS_SQL
    + ",\n"
    + MERGED_TICKETS_SQL
    + f""",
dt AS (SELECT license_id, count(*) AS violations, sum(points)::BIGINT AS points FROM scored_violations
  WHERE violation_date > {_months_ago(24)} AND violation_date <= DATE '2025-11-30' GROUP BY ALL),
pt AS (SELECT plate_state, plate, count(*) AS tickets FROM merged_tickets
  WHERE issue_date > {_months_ago(12)} AND issue_date <= DATE '2025-11-30' GROUP BY ALL)
"""
)

FLAGGED_COUNTS_SQL = (
    _TOTALS_SQL
    + """SELECT 'driver' AS kind, (SELECT count(*) FROM dt WHERE points >= 11) AS flagged
UNION ALL SELECT 'plate', (SELECT count(*) FROM pt WHERE tickets >= 16)"""
)

THRESHOLD_SENSITIVITY_SQL = (
    "WITH "
    + SCORED_VIOLATIONS_SQL
    + ",\n"
    + MERGED_TICKETS_SQL
    + """,
dg AS (SELECT * FROM (VALUES (12), (18), (24), (36)) m(months), (VALUES (6), (8), (11), (14)) t(threshold)),
pg AS (SELECT * FROM (VALUES (6), (12), (24)) m(months), (VALUES (10), (16), (20), (30)) t(threshold)),
dtot AS (SELECT g.months, s.license_id, sum(s.points) AS total FROM (SELECT DISTINCT months FROM dg) g
  JOIN scored_violations s ON s.violation_date > CAST(DATE '2025-11-30' - to_months(g.months) AS DATE)
   AND s.violation_date <= DATE '2025-11-30' GROUP BY ALL),
ptot AS (SELECT g.months, s.plate_state, s.plate, count(*) AS total FROM (SELECT DISTINCT months FROM pg) g
  JOIN merged_tickets s ON s.issue_date > CAST(DATE '2025-11-30' - to_months(g.months) AS DATE)
   AND s.issue_date <= DATE '2025-11-30' GROUP BY ALL)
SELECT 'driver' AS kind, CAST(months AS INT) AS months, CAST(threshold AS INT) AS threshold,
  (SELECT count(*) FROM dtot WHERE dtot.months = dg.months AND dtot.total >= dg.threshold) AS flagged
FROM dg
UNION ALL
SELECT 'plate', CAST(months AS INT), CAST(threshold AS INT),
  (SELECT count(*) FROM ptot WHERE ptot.months = pg.months AND ptot.total >= pg.threshold)
FROM pg"""
)

COUNTY_SUMMARY_SQL = (
    _TOTALS_SQL
    + """,
rows AS (
  SELECT 'driver' AS kind, nullif(upper(trim(r.county)), '') AS county,
         d.points BETWEEN 8 AND 10 AS near, d.points >= 11 AS flag
  FROM dt d LEFT JOIN driver_registry r ON r.license_id = d.license_id
  UNION ALL
  SELECT 'plate', nullif(upper(trim(v.county)), ''), p.tickets BETWEEN 14 AND 15, p.tickets >= 16
  FROM pt p LEFT JOIN vehicle_registry v ON v.plate_state = p.plate_state AND v.plate = p.plate)
SELECT kind, county, 0 AS level, count(*) AS active, count(*) FILTER (WHERE near) AS near,
       count(*) FILTER (WHERE flag) AS flagged FROM rows GROUP BY kind, county
UNION ALL
SELECT kind, NULL, 1, count(*), count(*) FILTER (WHERE near), count(*) FILTER (WHERE flag)
FROM rows GROUP BY kind
UNION ALL
SELECT NULL, NULL, 2, count(*), count(*) FILTER (WHERE near), count(*) FILTER (WHERE flag) FROM rows"""
)

COVERED_VEHICLES_SQL = (
    _TOTALS_SQL
    + """,
reg AS (SELECT registration_id, plate_state, plate, nullif(upper(trim(owner_license_id)), '') AS owner,
               nullif(upper(trim(operator_license_id)), '') AS operator FROM vehicle_registry),
fp AS (SELECT plate_state, plate FROM pt WHERE tickets >= 16),
covered AS (SELECT license_id FROM dt WHERE points >= 11
            UNION SELECT r.owner FROM reg r JOIN fp USING (plate_state, plate) WHERE r.owner IS NOT NULL),
rows AS (
  SELECT plate_state, plate, registration_id, 'owner_covered' AS reason FROM reg
   WHERE owner IN (SELECT license_id FROM covered)
  UNION ALL
  SELECT plate_state, plate, registration_id, 'operator_covered' FROM reg
   WHERE operator IN (SELECT license_id FROM covered)
  UNION ALL
  SELECT f.plate_state, f.plate, r.registration_id, 'flagged_plate' FROM fp f
   LEFT JOIN reg r USING (plate_state, plate))
SELECT plate_state, plate, min(registration_id) AS registration_id,
       string_agg(DISTINCT reason, ';' ORDER BY reason) AS reasons,
       DATE '2026-11-30' AS covered_until
FROM rows GROUP BY plate_state, plate"""
)

ALERT_OUTBOX_SQL = (
    _TOTALS_SQL
    + ",\n"
    + PREVIOUS_SCORED_VIOLATIONS_SQL
    + ",\n"
    + PREVIOUS_MERGED_TICKETS_SQL
    + f""",
prev_d AS (SELECT license_id FROM prev_scored_violations
  WHERE violation_date > {_months_ago(24, "2025-10-31")} AND violation_date <= DATE '2025-10-31'
  GROUP BY ALL HAVING sum(points) >= 11),
prev_p AS (SELECT plate_state, plate FROM prev_merged_tickets
  WHERE issue_date > {_months_ago(12, "2025-10-31")} AND issue_date <= DATE '2025-10-31'
  GROUP BY ALL HAVING count(*) >= 16),
subjects AS (
  SELECT 'driver' AS kind, d.license_id, NULL::VARCHAR AS plate_state, NULL::VARCHAR AS plate,
         d.points AS total, 11 AS threshold, d.license_id AS contact_license_id,
         nullif(upper(trim(r.county)), '') AS county
  FROM dt d LEFT JOIN driver_registry r ON r.license_id = d.license_id
  WHERE d.points >= 11 AND d.license_id NOT IN (SELECT license_id FROM prev_d)
  UNION ALL
  SELECT 'plate', NULL, p.plate_state, p.plate, p.tickets, 16, v.owner_license_id,
         nullif(upper(trim(v.county)), '')
  FROM pt p LEFT JOIN vehicle_registry v ON v.plate_state = p.plate_state AND v.plate = p.plate
  WHERE p.tickets >= 16
    AND NOT EXISTS (SELECT 1 FROM prev_p q WHERE q.plate_state = p.plate_state AND q.plate = p.plate))
SELECT DATE '2025-11-30' AS as_of, a.audience, s.kind, s.license_id, s.plate_state, s.plate,
       s.total::BIGINT AS total, CAST(s.threshold AS INT) AS threshold, s.contact_license_id, s.county
FROM subjects s, (VALUES ('violator'), ('vendor'), ('dmv')) a(audience)"""
)

OFFENDER_EXTRACT_SQL = (
    _TOTALS_SQL
    + f"""SELECT 'driver' AS kind, s.license_id, NULL::VARCHAR AS plate_state, NULL::VARCHAR AS plate,
       s.violation_id AS record_id, s.violation_date AS record_date, CAST(s.points AS INT) AS weight,
       nullif(upper(trim(r.county)), '') AS county
FROM scored_violations s JOIN dt d ON d.license_id = s.license_id AND d.points >= 11
LEFT JOIN driver_registry r ON r.license_id = s.license_id
WHERE s.violation_date > {_months_ago(24)} AND s.violation_date <= DATE '2025-11-30'
UNION ALL
SELECT 'plate', NULL, m.plate_state, m.plate, m.ticket_id, m.issue_date, 1,
       nullif(upper(trim(v.county)), '')
FROM merged_tickets m JOIN pt p ON p.plate_state = m.plate_state AND p.plate = m.plate AND p.tickets >= 16
LEFT JOIN vehicle_registry v ON v.plate_state = m.plate_state AND v.plate = m.plate
WHERE m.issue_date > {_months_ago(12)} AND m.issue_date <= DATE '2025-11-30'"""
)


def covered_periods(
    driver_stays: DataFrame, plate_stays: DataFrame, registry: DataFrame, months: int = 12
) -> DataFrame:
    """Periods each vehicle had to carry a limiter, overlapping periods merged.

    A stay on the list (entered, last_day) starts a period that ends `months` months
    after its last day: a plate's stay covers that plate; a driver's stay, or that of a
    plate the person owns, covers the person, and through the registry every vehicle
    they own or operate.
    Periods are half-open [covered_from, covered_until); touching periods merge.
    """
    reg = registry.select(
        "registration_id", "plate_state", "plate",
        clean_key("owner_license_id").alias("owner"), clean_key("operator_license_id").alias("operator"),
    )
    owner_x = plate_stays.join(reg.select("plate_state", "plate", "owner"), ["plate_state", "plate"], "inner").filter(
        F.col("owner").isNotNull()
    ).select(F.col("owner").alias("license_id"), "entered", "last_day")
    person_x = driver_stays.select("license_id", "entered", "last_day").unionByName(owner_x).distinct()
    links = reg.select(
        "plate_state", "plate",
        F.explode(F.array(
            F.struct(F.col("owner").alias("license_id"), F.lit("owner_covered").alias("reason")),
            F.struct(F.col("operator").alias("license_id"), F.lit("operator_covered").alias("reason")),
        )).alias("_l"),
    ).select("plate_state", "plate", "_l.license_id", "_l.reason").filter(F.col("license_id").isNotNull())
    via_people = links.join(person_x, "license_id", "inner").select("plate_state", "plate", "entered", "last_day", "reason")
    own = plate_stays.select("plate_state", "plate", "entered", "last_day", F.lit("flagged_plate").alias("reason"))
    starts = via_people.unionByName(own).select(
        "plate_state", "plate", "reason",
        F.col("entered").alias("start"), F.add_months("last_day", months).alias("end"),
    ).distinct()
    # A total order, so every window over it sees tied periods in the same order.
    order = Window.partitionBy("plate_state", "plate").orderBy("start", "end", "reason")
    before = order.rowsBetween(Window.unboundedPreceding, -1)
    islands = starts.withColumn("_prev_end", F.max("end").over(before)).withColumn(
        "_new", F.when(F.col("_prev_end").isNull() | (F.col("start") > F.col("_prev_end")), 1).otherwise(0)
    ).withColumn("_island", F.sum("_new").over(order.rowsBetween(Window.unboundedPreceding, 0)))
    return islands.groupBy("plate_state", "plate", "_island").agg(
        F.min("start").alias("covered_from"),
        F.max("end").alias("covered_until"),
        F.array_join(F.array_sort(F.collect_set("reason")), ";").alias("reasons"),
    ).drop("_island")


def covered_vehicle_history(spark: SparkSession, data_dir: str) -> DataFrame:
    return covered_periods(
        stays(scored_violations(spark, data_dir), DRIVER_RULE),
        stays(merged_tickets(spark, data_dir), PLATE_RULE),
        tables.vehicle_registry(spark, data_dir),
    )


def _covered_history_sql() -> str:
    from pointwatch.plans.history import _BOTH_DAY_TOTALS, LIST_EXITS_SQL

    return (
        _BOTH_DAY_TOTALS
        + f""",
exits AS ({LIST_EXITS_SQL}),
dx AS (SELECT license_id, x.d AS crossing_date, min(e.exit_date) AS left_on FROM driver_days x
       JOIN exits e USING (license_id) WHERE t_d >= 11 AND t_prev < 11 AND e.exit_date > x.d GROUP BY ALL),
px AS (SELECT plate_state, plate, x.d AS crossing_date, min(e.exit_date) AS left_on FROM plate_days x
       JOIN exits e USING (plate_state, plate) WHERE t_d >= 16 AND t_prev < 16 AND e.exit_date > x.d GROUP BY ALL),
reg AS (SELECT plate_state, plate, nullif(upper(trim(owner_license_id)), '') AS owner,
               nullif(upper(trim(operator_license_id)), '') AS operator FROM vehicle_registry),
person_x AS (SELECT license_id, crossing_date, left_on FROM dx
             UNION SELECT r.owner, p.crossing_date, p.left_on FROM px p JOIN reg r USING (plate_state, plate)
             WHERE r.owner IS NOT NULL),
starts AS (
  SELECT r.plate_state, r.plate, 'owner_covered' AS reason, x.crossing_date AS s, x.left_on
  FROM reg r JOIN person_x x ON x.license_id = r.owner
  UNION ALL
  SELECT r.plate_state, r.plate, 'operator_covered', x.crossing_date, x.left_on
  FROM reg r JOIN person_x x ON x.license_id = r.operator
  UNION ALL
  SELECT plate_state, plate, 'flagged_plate', crossing_date, left_on FROM px),
spans AS (SELECT DISTINCT plate_state, plate, reason, s, CAST(CAST(left_on - INTERVAL 1 DAY AS DATE) + INTERVAL 12 MONTH AS DATE) AS e FROM starts),
marked AS (SELECT *, max(e) OVER (PARTITION BY plate_state, plate ORDER BY s, e, reason
                                  ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS prev_e FROM spans),
islands AS (SELECT *, sum(CASE WHEN prev_e IS NULL OR s > prev_e THEN 1 ELSE 0 END)
                      OVER (PARTITION BY plate_state, plate ORDER BY s, e, reason
                            ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS island FROM marked)
SELECT plate_state, plate, min(s) AS covered_from, max(e) AS covered_until,
       string_agg(DISTINCT reason, ';' ORDER BY reason) AS reasons
FROM islands GROUP BY plate_state, plate, island"""
    )


# DuckDB statement of the merged coverage periods, from brute-force crossings.
COVERED_VEHICLE_HISTORY_SQL = _covered_history_sql()
