"""The monthly monitoring run: ingest, score, publish every output, report headline counts."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pointwatch.functions.dates import previous_month_end
from pointwatch.operators.conform import accepted, rejected
from pointwatch.operators.merge import merge_tickets, merge_violations
from pointwatch.operators.points import with_points
from pointwatch.operators.timeline import records_behind
from pointwatch.operators.trailing import flagged
from pointwatch.plans.drivers import build_drivers_table, driver_totals
from pointwatch.plans.feeds import conformed_tickets, conformed_violations, merged_tickets, scored_violations
from pointwatch.plans.history import driver_crossing_dates, month_bounds, plate_crossing_dates, triggered_counts
from pointwatch.plans.plates import build_vehicles_table, plate_totals
from pointwatch.plans.reports import (
    build_alerts,
    extract_offenders,
    find_covered_vehicles,
    summarize_counties,
    write_extract,
    write_outbox,
)
from pointwatch.rules import AS_OF, DRIVER_RULE, PLATE_RULE, PREVIOUS_MAX_BATCH
from pointwatch.session import materialize, work_root
from pointwatch.sources import tables

MEASURES = ["active", "flagged", "near", "triggered", "new"]


def monthly_monitoring_run(
    spark: SparkSession,
    data_dir: str,
    as_of: str = AS_OF,
    month: str | None = None,
    previous_as_of: str | None = None,
    previous_max_batch: int = PREVIOUS_MAX_BATCH,
) -> DataFrame:
    """Run one month end and return (kind, measure, value) headline counts.

    Unless given, the month is that of `as_of`, and the previous run was at the end of
    the month before it.

    Every output lands under `{work}/monthly/as_of={as_of}/`, written in
    overwrite mode, so running the same as_of again replaces its outputs.  The
    alert outbox is shared across runs: a re-run replaces its own as_of folder,
    and subjects already flagged at the previous run are not alerted again.
    The merged feeds are written once and read back, which both cuts the
    lineage and lets every later output reuse them.
    """
    month = month or as_of[:7]
    previous_as_of = previous_as_of or previous_month_end(as_of)
    root = f"{work_root(spark)}/monthly/as_of={as_of}"

    ct = conformed_tickets(spark, data_dir)
    cv = conformed_violations(spark, data_dir)
    rejected(ct).write.mode("overwrite").parquet(f"{root}/quarantine/camera")
    rejected(cv).write.mode("overwrite").parquet(f"{root}/quarantine/violation")
    tickets = materialize(merge_tickets(accepted(ct)), f"{root}/merged_tickets")
    violations = materialize(merge_violations(accepted(cv)), f"{root}/merged_violations")
    scored = with_points(violations, tables.point_schedule(spark, data_dir))

    driver_reg = tables.driver_registry(spark, data_dir)
    vehicle_reg = tables.vehicle_registry(spark, data_dir)
    drivers_tbl = materialize(build_drivers_table(scored, driver_reg, as_of), f"{root}/drivers_table")
    vehicles_tbl = materialize(build_vehicles_table(tickets, vehicle_reg, as_of), f"{root}/vehicles_table")

    near_d = drivers_tbl.filter(
        F.col("points").between(DRIVER_RULE.warn_from, DRIVER_RULE.threshold - 1)
    ).select("license_id", "points", (F.lit(DRIVER_RULE.threshold) - F.col("points")).alias("points_left"))
    near_p = vehicles_tbl.filter(
        F.col("tickets").between(PLATE_RULE.warn_from, PLATE_RULE.threshold - 1)
    ).select("plate_state", "plate", "tickets", (F.lit(PLATE_RULE.threshold) - F.col("tickets")).alias("tickets_left"))
    near_d.write.mode("overwrite").parquet(f"{root}/driver_warnings")
    near_p.write.mode("overwrite").parquet(f"{root}/plate_warnings")

    # The flagged few are written on their own, as three outputs below start from them.
    flagged_d = materialize(drivers_tbl.filter("is_flagged"), f"{root}/flagged_drivers")
    flagged_p = materialize(vehicles_tbl.filter("is_flagged"), f"{root}/flagged_plates")
    prev_d = flagged(
        driver_totals(scored_violations(spark, data_dir, previous_max_batch), previous_as_of),
        DRIVER_RULE,
        "points",
    ).select("license_id")
    prev_p = flagged(
        plate_totals(merged_tickets(spark, data_dir, previous_max_batch), previous_as_of),
        PLATE_RULE,
        "tickets",
    ).select("plate_state", "plate")
    new_d = materialize(
        flagged_d.select("license_id", "points").join(prev_d, "license_id", "left_anti"), f"{root}/new_drivers"
    )
    new_p = materialize(
        flagged_p.select("plate_state", "plate", "tickets").join(prev_p, ["plate_state", "plate"], "left_anti"),
        f"{root}/new_plates",
    )
    write_outbox(
        build_alerts(new_d, new_p, driver_reg, vehicle_reg, as_of), f"{work_root(spark)}/alert_outbox", as_of
    )

    find_covered_vehicles(flagged_d, flagged_p, vehicle_reg, as_of).write.mode("overwrite").parquet(
        f"{root}/covered_vehicles"
    )
    summarize_counties(drivers_tbl, vehicles_tbl).write.mode("overwrite").parquet(f"{root}/county_summary")
    write_extract(
        extract_offenders(scored, tickets, flagged_d, flagged_p, as_of), f"{root}/offender_extract"
    )

    first, last = month_bounds(month)
    triggered = triggered_counts(
        driver_crossing_dates(records_behind(scored, DRIVER_RULE, first, last)),
        plate_crossing_dates(records_behind(tickets, PLATE_RULE, first, last)),
        month,
    )

    def tally(tbl: DataFrame, kind: str, total: str, rule) -> DataFrame:
        return tbl.agg(
            F.count(F.lit(1)).alias("active"),
            F.count_if(F.col("is_flagged")).alias("flagged"),
            F.count_if(F.col(total).between(rule.warn_from, rule.threshold - 1)).alias("near"),
        ).select(F.lit(kind).alias("kind"), "active", "flagged", "near")

    counts = tally(drivers_tbl, "driver", "points", DRIVER_RULE).unionByName(
        tally(vehicles_tbl, "plate", "tickets", PLATE_RULE)
    )
    new_counts = new_d.agg(F.count(F.lit(1)).alias("new")).select(F.lit("driver").alias("kind"), "new").unionByName(
        new_p.agg(F.count(F.lit(1)).alias("new")).select(F.lit("plate").alias("kind"), "new")
    )
    wide = counts.join(triggered, "kind").join(new_counts, "kind")
    cells = F.array(*[F.struct(F.lit(m).alias("measure"), F.col(m).cast("long").alias("value")) for m in MEASURES])
    headline = wide.select("kind", F.explode(cells).alias("c")).select("kind", "c.measure", "c.value")
    return materialize(headline, f"{root}/headline")



def _monthly_sql() -> str:
    from pointwatch.plans.feeds import PREVIOUS_MERGED_TICKETS_SQL, PREVIOUS_SCORED_VIOLATIONS_SQL
    from pointwatch.plans.history import _totals_on_days_sql
    from pointwatch.plans.reports import _TOTALS_SQL, _months_ago

    return (
        _TOTALS_SQL
        + ",\n"
        + PREVIOUS_SCORED_VIOLATIONS_SQL
        + ",\n"
        + PREVIOUS_MERGED_TICKETS_SQL
        + ",\ndriver_days AS ("
        + _totals_on_days_sql("scored_violations", ["license_id"], "violation_date", "s.points", 24)
        + "),\nplate_days AS ("
        + _totals_on_days_sql("merged_tickets", ["plate_state", "plate"], "issue_date", "1", 12)
        + f"""),
prev_d AS (SELECT license_id FROM prev_scored_violations
  WHERE violation_date > {_months_ago(24, "2025-10-31")} AND violation_date <= DATE '2025-10-31'
  GROUP BY ALL HAVING sum(points) >= 11),
prev_p AS (SELECT plate_state, plate FROM prev_merged_tickets
  WHERE issue_date > {_months_ago(12, "2025-10-31")} AND issue_date <= DATE '2025-10-31'
  GROUP BY ALL HAVING count(*) >= 16)
SELECT 'driver' AS kind, 'active' AS measure, (SELECT count(*) FROM dt) AS value
UNION ALL SELECT 'driver', 'flagged', (SELECT count(*) FROM dt WHERE points >= 11)
UNION ALL SELECT 'driver', 'near', (SELECT count(*) FROM dt WHERE points BETWEEN 8 AND 10)
UNION ALL SELECT 'driver', 'triggered', (SELECT count(DISTINCT license_id) FROM driver_days
  WHERE t_d >= 11 AND t_prev < 11 AND d BETWEEN DATE '2025-11-01' AND DATE '2025-11-30')
UNION ALL SELECT 'driver', 'new', (SELECT count(*) FROM dt WHERE points >= 11
  AND license_id NOT IN (SELECT license_id FROM prev_d))
UNION ALL SELECT 'plate', 'active', (SELECT count(*) FROM pt)
UNION ALL SELECT 'plate', 'flagged', (SELECT count(*) FROM pt WHERE tickets >= 16)
UNION ALL SELECT 'plate', 'near', (SELECT count(*) FROM pt WHERE tickets BETWEEN 14 AND 15)
UNION ALL SELECT 'plate', 'triggered', (SELECT count(DISTINCT (plate_state, plate)) FROM plate_days
  WHERE t_d >= 16 AND t_prev < 16 AND d BETWEEN DATE '2025-11-01' AND DATE '2025-11-30')
UNION ALL SELECT 'plate', 'new', (SELECT count(*) FROM pt p WHERE tickets >= 16 AND NOT EXISTS
  (SELECT 1 FROM prev_p q WHERE q.plate_state = p.plate_state AND q.plate = p.plate))"""
    )


# DuckDB statement of the headline counts, built from the same pieces as the other checks.
MONTHLY_MONITORING_RUN_SQL = _monthly_sql()
