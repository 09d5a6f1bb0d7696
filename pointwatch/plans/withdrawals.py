"""Take a faulty delivery back out of the stored tables and show whose flag it had changed."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pointwatch.operators.conform import accepted, conform_tickets, conform_violations
from pointwatch.operators.merge import TICKET_KEY, VIOLATION_KEY, latest_versions
from pointwatch.operators.points import with_points
from pointwatch.plans.drivers import driver_totals
from pointwatch.plans.feeds import (
    CONFORMED_TICKETS_SQL,
    CONFORMED_VIOLATIONS_SQL,
    _merged_tickets_sql,
    _merged_violations_sql,
    _scored_sql,
    merged_tickets,
    merged_violations,
)
from pointwatch.plans.history import SUBJECT_COLUMNS, as_subject
from pointwatch.plans.plates import plate_totals
from pointwatch.rules import AS_OF, DRIVER_RULE, PLATE_RULE
from pointwatch.session import job_dir
from pointwatch.sinks import versioned
from pointwatch.sources import tables
from pointwatch.sources.schemas import MERGED_TICKET_COLUMNS, MERGED_VIOLATION_COLUMNS

FAULTY_BATCH = 2


def withdraw_batch(
    spark: SparkSession, root: str, delivered: DataFrame, key: str, columns: list[str], batch_seq: int
) -> DataFrame:
    """The stored merged table under `root` as if delivery `batch_seq` had never come.

    Only ids whose stored version came with that delivery are decided again, from the
    other accepted versions in `delivered`; an id without any goes.  The result becomes
    the table's next version.  When nothing stored stems from the delivery, as after an
    earlier withdrawal, the table stays as it is.
    """
    stored = versioned.read_current(spark, root)
    withdrawn = F.col("batch_seq").eqNullSafe(F.lit(batch_seq))
    ids = stored.filter(withdrawn).select(key)
    if ids.isEmpty():
        return stored
    others = delivered.filter(~withdrawn).join(ids, key, "left_semi")
    decided = latest_versions(others, key, columns)
    return versioned.write_next(spark, root, stored.filter(~withdrawn).select(*columns).unionByName(decided))


def flag_changes(before: DataFrame, after: DataFrame, keys: list[str], threshold: int) -> DataFrame:
    """keys, total_before, total_after, change for subjects at the threshold in exactly one state.

    Both frames hold keys and `total`; a subject missing from one has the total 0 there.
    """
    both = before.withColumnRenamed("total", "total_before").join(
        after.withColumnRenamed("total", "total_after"), keys, "full_outer"
    ).na.fill(0, ["total_before", "total_after"])
    was, now = F.col("total_before") >= threshold, F.col("total_after") >= threshold
    return both.filter(was != now).withColumn("change", F.when(was, "cleared").otherwise("added"))


def withdraw_delivery(
    spark: SparkSession, data_dir: str, batch_seq: int = FAULTY_BATCH, as_of: str = AS_OF
) -> DataFrame:
    """Drivers and plates that a faulty delivery had put on the list or kept off it.

    Writes both merged tables with the delivery, then replaces them with versions that
    lack it.
    """
    root = job_dir(spark, "withdraw_delivery")
    schedule = tables.point_schedule(spark, data_dir)
    feeds = {
        "tickets": (
            merged_tickets(spark, data_dir), accepted(conform_tickets(tables.camera_feed(spark, data_dir))),
            TICKET_KEY, MERGED_TICKET_COLUMNS,
        ),
        "violations": (
            merged_violations(spark, data_dir), accepted(conform_violations(tables.violation_feed(spark, data_dir))),
            VIOLATION_KEY, MERGED_VIOLATION_COLUMNS,
        ),
    }
    states = {}
    for name, (merged, delivered, key, columns) in feeds.items():
        before = versioned.write_next(spark, f"{root}/{name}", merged)
        states[name] = before, withdraw_batch(spark, f"{root}/{name}", delivered, key, columns, batch_seq)

    def points(violations: DataFrame) -> DataFrame:
        totals = driver_totals(with_points(violations, schedule), as_of)
        return totals.select("license_id", F.col("points").alias("total"))

    def counts(tickets: DataFrame) -> DataFrame:
        return plate_totals(tickets, as_of).withColumnRenamed("tickets", "total")

    people = flag_changes(*map(points, states["violations"]), ["license_id"], DRIVER_RULE.threshold)
    vehicles = flag_changes(*map(counts, states["tickets"]), ["plate_state", "plate"], PLATE_RULE.threshold)
    return as_subject(people, "driver").unionByName(as_subject(vehicles, "plate")).select(
        *SUBJECT_COLUMNS, "total_before", "total_after", "change"
    )


def _withdraw_sql() -> str:
    kept_t = _merged_tickets_sql("kept_tickets", "(SELECT * FROM conformed_tickets WHERE batch_seq <> 2)")
    kept_v = _merged_violations_sql("kept_violations", "(SELECT * FROM conformed_violations WHERE batch_seq <> 2)")
    parts = [
        CONFORMED_TICKETS_SQL, _merged_tickets_sql("all_tickets", "conformed_tickets"), kept_t,
        CONFORMED_VIOLATIONS_SQL, _merged_violations_sql("all_violations", "conformed_violations"), kept_v,
        _scored_sql("all_scored", "all_violations"), _scored_sql("kept_scored", "kept_violations"),
    ]
    window = "{0} > CAST(DATE '2025-11-30' - INTERVAL {1} MONTH AS DATE) AND {0} <= DATE '2025-11-30'"
    for state in ("all", "kept"):
        parts.append(
            f"{state}_totals AS (SELECT 'driver' AS kind, license_id, NULL AS plate_state, NULL AS plate, "
            f"CAST(sum(points) AS BIGINT) AS total FROM {state}_scored WHERE {window.format('violation_date', 24)} "
            f"GROUP BY license_id UNION ALL SELECT 'plate', NULL, plate_state, plate, count(*) "
            f"FROM {state}_tickets WHERE {window.format('issue_date', 12)} GROUP BY plate_state, plate)"
        )
    return "WITH " + ",\n".join(parts) + """
SELECT kind, license_id, plate_state, plate, total_before, total_after,
       CASE WHEN total_before >= least_total THEN 'cleared' ELSE 'added' END AS change
FROM (SELECT kind, license_id, plate_state, plate, CASE kind WHEN 'driver' THEN 11 ELSE 16 END AS least_total,
             CAST(sum(total) FILTER (state = 'before') AS BIGINT) AS b, CAST(sum(total) FILTER (state = 'after') AS BIGINT) AS a,
             coalesce(b, 0) AS total_before, coalesce(a, 0) AS total_after
      FROM (SELECT 'before' AS state, * FROM all_totals UNION ALL SELECT 'after', * FROM kept_totals)
      GROUP BY kind, license_id, plate_state, plate)
WHERE (total_before >= least_total) <> (total_after >= least_total)"""


WITHDRAW_DELIVERY_SQL = _withdraw_sql()
