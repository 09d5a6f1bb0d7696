"""History jobs: trailing totals through time, list entries, exits and run-to-run changes."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from pointwatch.functions.dates import as_date, previous_month_end, utc_date
from pointwatch.operators import timeline
from pointwatch.operators.trailing import flagged
from pointwatch.plans.drivers import driver_totals
from pointwatch.plans.feeds import (
    MERGED_TICKETS_SQL,
    PREVIOUS_MERGED_TICKETS_SQL,
    PREVIOUS_SCORED_VIOLATIONS_SQL,
    SCORED_VIOLATIONS_SQL,
    merged_tickets,
    scored_violations,
)
from pointwatch.plans.plates import plate_totals
from pointwatch.rules import AS_OF, DRIVER_RULE, PLATE_RULE, PREVIOUS_AS_OF, PREVIOUS_MAX_BATCH, Rule

SUBJECT_COLUMNS = ["kind", "license_id", "plate_state", "plate"]


def as_subject(df: DataFrame, kind: str) -> DataFrame:
    """Add the common subject columns: kind plus licence or plate, the other side null."""
    none = F.lit(None).cast("string")
    if kind == "driver":
        return df.select(
            F.lit("driver").alias("kind"), "license_id", none.alias("plate_state"),
            none.alias("plate"), *[c for c in df.columns if c != "license_id"]
        )
    return df.select(
        F.lit("plate").alias("kind"), none.alias("license_id"), "plate_state", "plate",
        *[c for c in df.columns if c not in ("plate_state", "plate")]
    )


def driver_rolling_points(spark: SparkSession, data_dir: str) -> DataFrame:
    rt = timeline.rolling_totals(scored_violations(spark, data_dir), DRIVER_RULE)
    return rt.select(
        "license_id",
        F.col("day").alias("violation_date"),
        F.col("day_weight").cast("long").alias("day_points"),
        F.col("total").cast("long").alias("rolling_points"),
    )


def plate_rolling_tickets(spark: SparkSession, data_dir: str) -> DataFrame:
    rt = timeline.rolling_totals(merged_tickets(spark, data_dir), PLATE_RULE)
    return rt.select(
        "plate_state",
        "plate",
        F.col("day").alias("issue_date"),
        F.col("day_records").cast("long").alias("day_tickets"),
        F.col("total").cast("long").alias("rolling_tickets"),
    )


def driver_crossing_dates(scored: DataFrame) -> DataFrame:
    return timeline.crossings(scored, DRIVER_RULE).select(
        "license_id", "crossing_date", F.col("total").cast("long").alias("points")
    )


def plate_crossing_dates(tickets: DataFrame) -> DataFrame:
    return timeline.crossings(tickets, PLATE_RULE).select(
        "plate_state", "plate", "crossing_date", F.col("total").cast("long").alias("tickets")
    )


def driver_crossings(spark: SparkSession, data_dir: str) -> DataFrame:
    return driver_crossing_dates(scored_violations(spark, data_dir))


def plate_crossings(spark: SparkSession, data_dir: str) -> DataFrame:
    return plate_crossing_dates(merged_tickets(spark, data_dir))


def month_bounds(month: str) -> tuple[str, str]:
    """First and last day of the month of a `yyyy-MM` or `yyyy-MM-dd` text."""
    import datetime as dt

    y, m = int(month[:4]), int(month[5:7])
    first = dt.date(y, m, 1)
    nxt = dt.date(y + (m == 12), m % 12 + 1, 1)
    return first.isoformat(), (nxt - dt.timedelta(days=1)).isoformat()


def triggered_counts(driver_x: DataFrame, plate_x: DataFrame, month: str) -> DataFrame:
    lo, hi = month_bounds(month)
    in_month = F.col("crossing_date").between(as_date(lo), as_date(hi))
    d = driver_x.filter(in_month).agg(F.count_distinct("license_id").alias("triggered"))
    p = plate_x.filter(in_month).agg(
        F.count_distinct(F.struct("plate_state", "plate")).alias("triggered")
    )
    return d.select(F.lit("driver").alias("kind"), "triggered").unionByName(
        p.select(F.lit("plate").alias("kind"), "triggered")
    )


def triggered_in_month(spark: SparkSession, data_dir: str, month: str = "2025-11") -> DataFrame:
    return triggered_counts(
        driver_crossings(spark, data_dir), plate_crossings(spark, data_dir), month
    )


def new_flagged_drivers(
    spark: SparkSession,
    data_dir: str,
    as_of: str = AS_OF,
    previous_as_of: str | None = None,
    previous_max_batch: int = PREVIOUS_MAX_BATCH,
) -> DataFrame:
    """Licences flagged now that the previous run (fewer deliveries, earlier date) did not flag."""
    previous_as_of = previous_as_of or previous_month_end(as_of)
    now = flagged(driver_totals(scored_violations(spark, data_dir), as_of), DRIVER_RULE, "points")
    before = flagged(
        driver_totals(scored_violations(spark, data_dir, previous_max_batch), previous_as_of),
        DRIVER_RULE,
        "points",
    )
    return now.join(before.select("license_id"), "license_id", "left_anti").select(
        "license_id", "points"
    )


def new_flagged_plates(
    spark: SparkSession,
    data_dir: str,
    as_of: str = AS_OF,
    previous_as_of: str | None = None,
    previous_max_batch: int = PREVIOUS_MAX_BATCH,
) -> DataFrame:
    previous_as_of = previous_as_of or previous_month_end(as_of)
    now = flagged(plate_totals(merged_tickets(spark, data_dir), as_of), PLATE_RULE, "tickets")
    before = flagged(
        plate_totals(merged_tickets(spark, data_dir, previous_max_batch), previous_as_of),
        PLATE_RULE,
        "tickets",
    )
    return now.join(before.select("plate_state", "plate"), ["plate_state", "plate"], "left_anti")


def retroactive_crossings(
    spark: SparkSession,
    data_dir: str,
    previous_as_of: str = PREVIOUS_AS_OF,
    previous_max_batch: int = PREVIOUS_MAX_BATCH,
) -> DataFrame:
    """Crossings up to the previous run's date that only later deliveries revealed."""
    cutoff = F.col("crossing_date") <= as_date(previous_as_of)
    d_all = driver_crossings(spark, data_dir).filter(cutoff)
    d_old = driver_crossing_dates(scored_violations(spark, data_dir, previous_max_batch))
    p_all = plate_crossings(spark, data_dir).filter(cutoff)
    p_old = plate_crossing_dates(merged_tickets(spark, data_dir, previous_max_batch))
    d = d_all.join(d_old, ["license_id", "crossing_date"], "left_anti").select(
        "license_id", "crossing_date"
    )
    p = p_all.join(p_old, ["plate_state", "plate", "crossing_date"], "left_anti").select(
        "plate_state", "plate", "crossing_date"
    )
    return as_subject(d, "driver").unionByName(as_subject(p, "plate"))


def detection_delay(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per crossing, when its last contributing record arrived and how many days later."""
    scored = scored_violations(spark, data_dir)
    tickets = merged_tickets(spark, data_dir)
    dx = driver_crossing_dates(scored).select("license_id", "crossing_date")
    px = plate_crossing_dates(tickets).select("plate_state", "plate", "crossing_date")
    dk = timeline.window_max_at(scored, dx, DRIVER_RULE, "received_at", "crossing_date")
    pk = timeline.window_max_at(tickets, px, PLATE_RULE, "received_at", "crossing_date")
    both = as_subject(dk, "driver").unionByName(as_subject(pk, "plate"))
    return both.select(
        *SUBJECT_COLUMNS,
        "crossing_date",
        F.col("received_at").alias("known_at"),
        F.datediff(utc_date("received_at"), F.col("crossing_date")).cast("int").alias("delay_days"),
    )


def flagged_month_series(
    spark: SparkSession, data_dir: str, first: str = "2023-12-31", last: str = "2025-12-31"
) -> DataFrame:
    d = timeline.flagged_at_month_ends(scored_violations(spark, data_dir), DRIVER_RULE, first, last)
    p = timeline.flagged_at_month_ends(merged_tickets(spark, data_dir), PLATE_RULE, first, last)
    return d.select(
        F.col("month_end").alias("as_of"), F.lit("driver").alias("kind"), "flagged"
    ).unionByName(p.select(F.col("month_end").alias("as_of"), F.lit("plate").alias("kind"), "flagged"))


def projected_exit_dates(spark: SparkSession, data_dir: str, as_of: str = AS_OF) -> DataFrame:
    d = timeline.exit_dates(scored_violations(spark, data_dir), DRIVER_RULE, as_of)
    p = timeline.exit_dates(merged_tickets(spark, data_dir), PLATE_RULE, as_of)
    return as_subject(d.select("license_id", "total", "exit_date"), "driver").unionByName(
        as_subject(p.select("plate_state", "plate", "total", "exit_date"), "plate")
    ).select(*SUBJECT_COLUMNS, F.col("total").cast("long").alias("total"), "exit_date")


# DuckDB SQL: the trailing total on a day is a plain self-join over the records,
# independent of the change-point method above.


def _minus_months(expr: str, months: int) -> str:
    return f"CAST(CAST({expr} AS DATE) - INTERVAL {months} MONTH AS DATE)"


def _totals_on_days_sql(records: str, keys: list[str], date: str, weight: str, months: int) -> str:
    on = " AND ".join(f"s.{k} = x.{k}" for k in keys)
    kx = ", ".join(f"x.{k}" for k in keys)
    prev = f"CAST(x.d - INTERVAL 1 DAY AS DATE)"
    return f"""SELECT {kx}, x.d,
    sum(CASE WHEN s.{date} = x.d THEN {weight} ELSE 0 END)::BIGINT AS day_w,
    sum(CASE WHEN s.{date} > {_minus_months('x.d', months)} AND s.{date} <= x.d
             THEN {weight} ELSE 0 END)::BIGINT AS t_d,
    sum(CASE WHEN s.{date} > {_minus_months(prev, months)} AND s.{date} <= {prev}
             THEN {weight} ELSE 0 END)::BIGINT AS t_prev
  FROM (SELECT DISTINCT {', '.join(keys)}, {date} AS d FROM {records}) x
  JOIN {records} s ON {on}
  GROUP BY {kx}, x.d"""


DRIVER_DAY_TOTALS_SQL = (
    "WITH "
    + SCORED_VIOLATIONS_SQL
    + ",\ndriver_days AS ("
    + _totals_on_days_sql("scored_violations", ["license_id"], "violation_date", "s.points", 24)
    + ")\n"
)
PLATE_DAY_TOTALS_SQL = (
    "WITH "
    + MERGED_TICKETS_SQL
    + ",\nplate_days AS ("
    + _totals_on_days_sql("merged_tickets", ["plate_state", "plate"], "issue_date", "1", 12)
    + ")\n"
)

DRIVER_ROLLING_POINTS_SQL = (
    DRIVER_DAY_TOTALS_SQL
    + "SELECT license_id, d AS violation_date, day_w AS day_points, t_d AS rolling_points "
    "FROM driver_days"
)
PLATE_ROLLING_TICKETS_SQL = (
    PLATE_DAY_TOTALS_SQL
    + "SELECT plate_state, plate, d AS issue_date, day_w AS day_tickets, t_d AS rolling_tickets "
    "FROM plate_days"
)
DRIVER_CROSSINGS_SQL = (
    DRIVER_DAY_TOTALS_SQL
    + "SELECT license_id, d AS crossing_date, t_d AS points FROM driver_days "
    "WHERE t_d >= 11 AND t_prev < 11"
)
PLATE_CROSSINGS_SQL = (
    PLATE_DAY_TOTALS_SQL
    + "SELECT plate_state, plate, d AS crossing_date, t_d AS tickets FROM plate_days "
    "WHERE t_d >= 16 AND t_prev < 16"
)

_BOTH_DAY_TOTALS = (
    "WITH "
    + SCORED_VIOLATIONS_SQL
    + ",\n"
    + MERGED_TICKETS_SQL
    + ",\ndriver_days AS ("
    + _totals_on_days_sql("scored_violations", ["license_id"], "violation_date", "s.points", 24)
    + "),\nplate_days AS ("
    + _totals_on_days_sql("merged_tickets", ["plate_state", "plate"], "issue_date", "1", 12)
    + ")\n"
)

TRIGGERED_IN_MONTH_SQL = (
    _BOTH_DAY_TOTALS
    + """SELECT 'driver' AS kind, count(DISTINCT license_id) AS triggered FROM driver_days
WHERE t_d >= 11 AND t_prev < 11 AND d BETWEEN DATE '2025-11-01' AND DATE '2025-11-30'
UNION ALL
SELECT 'plate', count(DISTINCT (plate_state, plate)) FROM plate_days
WHERE t_d >= 16 AND t_prev < 16 AND d BETWEEN DATE '2025-11-01' AND DATE '2025-11-30'"""
)

NEW_FLAGGED_DRIVERS_SQL = (
    "WITH "
    + SCORED_VIOLATIONS_SQL
    + ",\n"
    + PREVIOUS_SCORED_VIOLATIONS_SQL
    + f""",
now AS (SELECT license_id, sum(points)::BIGINT AS points FROM scored_violations
  WHERE violation_date > {_minus_months("DATE '2025-11-30'", 24)} AND violation_date <= DATE '2025-11-30'
  GROUP BY license_id HAVING sum(points) >= 11),
before AS (SELECT license_id FROM prev_scored_violations
  WHERE violation_date > {_minus_months("DATE '2025-10-31'", 24)} AND violation_date <= DATE '2025-10-31'
  GROUP BY license_id HAVING sum(points) >= 11)
SELECT license_id, points FROM now WHERE license_id NOT IN (SELECT license_id FROM before)"""
)

NEW_FLAGGED_PLATES_SQL = (
    "WITH "
    + MERGED_TICKETS_SQL
    + ",\n"
    + PREVIOUS_MERGED_TICKETS_SQL
    + f""",
now AS (SELECT plate_state, plate, count(*) AS tickets FROM merged_tickets
  WHERE issue_date > {_minus_months("DATE '2025-11-30'", 12)} AND issue_date <= DATE '2025-11-30'
  GROUP BY ALL HAVING count(*) >= 16),
before AS (SELECT plate_state, plate FROM prev_merged_tickets
  WHERE issue_date > {_minus_months("DATE '2025-10-31'", 12)} AND issue_date <= DATE '2025-10-31'
  GROUP BY ALL HAVING count(*) >= 16)
SELECT n.* FROM now n ANTI JOIN before b ON b.plate_state = n.plate_state AND b.plate = n.plate"""
)

RETROACTIVE_CROSSINGS_SQL = (
    "WITH "
    + SCORED_VIOLATIONS_SQL
    + ",\n"
    + MERGED_TICKETS_SQL
    + ",\n"
    + PREVIOUS_SCORED_VIOLATIONS_SQL
    + ",\n"
    + PREVIOUS_MERGED_TICKETS_SQL
    + ",\nd_all AS ("
    + _totals_on_days_sql("scored_violations", ["license_id"], "violation_date", "s.points", 24)
    + "),\nd_old AS ("
    + _totals_on_days_sql("prev_scored_violations", ["license_id"], "violation_date", "s.points", 24)
    + "),\np_all AS ("
    + _totals_on_days_sql("merged_tickets", ["plate_state", "plate"], "issue_date", "1", 12)
    + "),\np_old AS ("
    + _totals_on_days_sql("prev_merged_tickets", ["plate_state", "plate"], "issue_date", "1", 12)
    + """)
SELECT 'driver' AS kind, license_id, NULL::VARCHAR AS plate_state, NULL::VARCHAR AS plate,
       d AS crossing_date
FROM (SELECT license_id, d FROM d_all WHERE t_d >= 11 AND t_prev < 11 AND d <= DATE '2025-10-31'
      EXCEPT SELECT license_id, d FROM d_old WHERE t_d >= 11 AND t_prev < 11)
UNION ALL
SELECT 'plate', NULL, plate_state, plate, d
FROM (SELECT plate_state, plate, d FROM p_all WHERE t_d >= 16 AND t_prev < 16 AND d <= DATE '2025-10-31'
      EXCEPT SELECT plate_state, plate, d FROM p_old WHERE t_d >= 16 AND t_prev < 16)"""
)

DETECTION_DELAY_SQL = (
    _BOTH_DAY_TOTALS
    + f""",
dx AS (SELECT license_id, d FROM driver_days WHERE t_d >= 11 AND t_prev < 11),
px AS (SELECT plate_state, plate, d FROM plate_days WHERE t_d >= 16 AND t_prev < 16),
dk AS (SELECT x.license_id, x.d, max(s.received_at) AS known_at FROM dx x
  JOIN scored_violations s ON s.license_id = x.license_id
  WHERE s.violation_date > {_minus_months('x.d', 24)} AND s.violation_date <= x.d GROUP BY ALL),
pk AS (SELECT x.plate_state, x.plate, x.d, max(s.received_at) AS known_at FROM px x
  JOIN merged_tickets s ON s.plate_state = x.plate_state AND s.plate = x.plate
  WHERE s.issue_date > {_minus_months('x.d', 12)} AND s.issue_date <= x.d GROUP BY ALL)
SELECT 'driver' AS kind, license_id, NULL::VARCHAR AS plate_state, NULL::VARCHAR AS plate,
       d AS crossing_date, known_at,
       CAST(datediff('day', d, CAST(timezone('UTC', known_at) AS DATE)) AS INT) AS delay_days
FROM dk
UNION ALL
SELECT 'plate', NULL, plate_state, plate, d, known_at,
       CAST(datediff('day', d, CAST(timezone('UTC', known_at) AS DATE)) AS INT)
FROM pk"""
)

FLAGGED_MONTH_SERIES_SQL = (
    "WITH "
    + SCORED_VIOLATIONS_SQL
    + ",\n"
    + MERGED_TICKETS_SQL
    + f""",
ends AS (SELECT CAST(last_day(CAST(m AS DATE)) AS DATE) AS as_of
  FROM generate_series(DATE '2023-12-01', DATE '2025-12-01', INTERVAL 1 MONTH) g(m)),
d AS (SELECT e.as_of, s.license_id FROM ends e JOIN scored_violations s
  ON s.violation_date > {_minus_months('e.as_of', 24)} AND s.violation_date <= e.as_of
  GROUP BY ALL HAVING sum(s.points) >= 11),
p AS (SELECT e.as_of, s.plate_state, s.plate FROM ends e JOIN merged_tickets s
  ON s.issue_date > {_minus_months('e.as_of', 12)} AND s.issue_date <= e.as_of
  GROUP BY ALL HAVING count(*) >= 16)
SELECT e.as_of, 'driver' AS kind, (SELECT count(*) FROM d WHERE d.as_of = e.as_of) AS flagged FROM ends e
UNION ALL
SELECT e.as_of, 'plate', (SELECT count(*) FROM p WHERE p.as_of = e.as_of) FROM ends e"""
)

PROJECTED_EXIT_DATES_SQL = (
    "WITH "
    + SCORED_VIOLATIONS_SQL
    + ",\n"
    + MERGED_TICKETS_SQL
    + f""",
dflag AS (SELECT license_id, sum(points)::BIGINT AS total FROM scored_violations
  WHERE violation_date > {_minus_months("DATE '2025-11-30'", 24)} AND violation_date <= DATE '2025-11-30'
  GROUP BY ALL HAVING sum(points) >= 11),
pflag AS (SELECT plate_state, plate, count(*) AS total FROM merged_tickets
  WHERE issue_date > {_minus_months("DATE '2025-11-30'", 12)} AND issue_date <= DATE '2025-11-30'
  GROUP BY ALL HAVING count(*) >= 16),
ddays AS (SELECT CAST(g AS DATE) AS d FROM generate_series(DATE '2025-12-01', DATE '2027-12-31', INTERVAL 1 DAY) t(g)),
dt AS (SELECT f.license_id, x.d,
    coalesce(sum(s.points) FILTER (WHERE s.violation_date > {_minus_months('x.d', 24)}), 0) AS t
  FROM dflag f CROSS JOIN ddays x JOIN scored_violations s ON s.license_id = f.license_id
   AND s.violation_date <= DATE '2025-11-30'
  GROUP BY ALL),
pt AS (SELECT f.plate_state, f.plate, x.d,
    count(*) FILTER (WHERE s.issue_date > {_minus_months('x.d', 12)}) AS t
  FROM pflag f CROSS JOIN (SELECT * FROM ddays WHERE d <= DATE '2026-12-31') x
  JOIN merged_tickets s ON s.plate_state = f.plate_state AND s.plate = f.plate
   AND s.issue_date <= DATE '2025-11-30'
  GROUP BY ALL)
SELECT 'driver' AS kind, f.license_id, NULL::VARCHAR AS plate_state, NULL::VARCHAR AS plate, f.total,
       (SELECT min(d) FROM dt WHERE dt.license_id = f.license_id AND dt.t < 11) AS exit_date
FROM dflag f
UNION ALL
SELECT 'plate', NULL, f.plate_state, f.plate, f.total,
       (SELECT min(d) FROM pt WHERE pt.plate_state = f.plate_state AND pt.plate = f.plate AND pt.t < 16)
FROM pflag f"""
)


def list_exits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every day a driver or plate leaves the list as its old records expire.

    The mirror of the crossings: a speed limiter can come off, or a warning
    letter follow, on these days.  total is the trailing total on the exit day.
    """
    d = timeline.exits(scored_violations(spark, data_dir), DRIVER_RULE).select(
        "license_id", "exit_date", F.col("total").cast("long").alias("total")
    )
    p = timeline.exits(merged_tickets(spark, data_dir), PLATE_RULE).select(
        "plate_state", "plate", "exit_date", F.col("total").cast("long").alias("total")
    )
    return as_subject(d, "driver").unionByName(as_subject(p, "plate")).select(
        *SUBJECT_COLUMNS, "exit_date", "total"
    )


def _exit_totals_sql(records: str, keys: list[str], date: str, weight: str, months: int) -> str:
    """Totals on every candidate exit day: a record's date plus the window, and the day after."""
    on = " AND ".join(f"s.{k} = x.{k}" for k in keys)
    kx = ", ".join(f"x.{k}" for k in keys)
    prev = "CAST(x.d - INTERVAL 1 DAY AS DATE)"
    return f"""SELECT {kx}, x.d,
    sum(CASE WHEN s.{date} > {_minus_months('x.d', months)} AND s.{date} <= x.d
             THEN {weight} ELSE 0 END)::BIGINT AS t_d,
    sum(CASE WHEN s.{date} > {_minus_months(prev, months)} AND s.{date} <= {prev}
             THEN {weight} ELSE 0 END)::BIGINT AS t_prev
  FROM (SELECT DISTINCT {', '.join(keys)}, CAST({date} + INTERVAL {months} MONTH AS DATE) AS d FROM {records}
        UNION SELECT DISTINCT {', '.join(keys)}, CAST(CAST({date} + INTERVAL {months} MONTH AS DATE) + INTERVAL 1 DAY AS DATE)
        FROM {records}) x
  JOIN {records} s ON {on}
  GROUP BY {kx}, x.d"""


LIST_EXITS_SQL = (
    "WITH "
    + SCORED_VIOLATIONS_SQL
    + ",\n"
    + MERGED_TICKETS_SQL
    + ",\nde AS ("
    + _exit_totals_sql("scored_violations", ["license_id"], "violation_date", "s.points", 24)
    + "),\npe AS ("
    + _exit_totals_sql("merged_tickets", ["plate_state", "plate"], "issue_date", "1", 12)
    + """)
SELECT 'driver' AS kind, license_id, NULL::VARCHAR AS plate_state, NULL::VARCHAR AS plate,
       d AS exit_date, t_d AS total FROM de WHERE t_d < 11 AND t_prev >= 11
UNION ALL
SELECT 'plate', NULL, plate_state, plate, d, t_d FROM pe WHERE t_d < 16 AND t_prev >= 16"""
)


def exits_in_month(spark: SparkSession, data_dir: str, month: str = "2025-11") -> DataFrame:
    """How many drivers and how many plates left the list during a month."""
    lo, hi = month_bounds(month)
    x = list_exits(spark, data_dir).filter(F.col("exit_date").between(as_date(lo), as_date(hi)))
    d = x.filter(F.col("kind") == "driver").agg(F.count_distinct("license_id").alias("exited"))
    p = x.filter(F.col("kind") == "plate").agg(F.count_distinct("plate_state", "plate").alias("exited"))
    return d.select(F.lit("driver").alias("kind"), "exited").unionByName(
        p.select(F.lit("plate").alias("kind"), "exited")
    )


EXITS_IN_MONTH_SQL = f"""WITH x AS ({LIST_EXITS_SQL})
SELECT 'driver' AS kind, count(DISTINCT license_id) AS exited FROM x
WHERE kind = 'driver' AND exit_date BETWEEN DATE '2025-11-01' AND DATE '2025-11-30'
UNION ALL
SELECT 'plate', count(DISTINCT (plate_state, plate)) FROM x
WHERE kind = 'plate' AND exit_date BETWEEN DATE '2025-11-01' AND DATE '2025-11-30'"""


AGAIN_MONTHS = (3, 6, 12)


def entries_with_next_record(records: DataFrame, rule: Rule) -> DataFrame:
    """keys..., crossing_date, next_day: each list entry and the subject's next offence day, if any."""
    offence_days = timeline.change_points(records, rule).filter(F.col("day_records") > 0)
    following = F.lead("day").over(Window.partitionBy(*rule.keys).orderBy("day"))
    enters = (F.col("total") >= rule.threshold) & (F.col("prev_total") < rule.threshold)
    return offence_days.withColumn("next_day", following).filter(enters).select(
        *rule.keys, F.col("day").alias("crossing_date"), "next_day"
    )


def reoffending(records: DataFrame, rule: Rule, as_of: str) -> DataFrame:
    """kind, entry_month, entries and, per span of months, how many of them were followed by a record.

    A span that was not over by `as_of` for every entry of the month is null.
    """
    end = as_date(as_of)
    entries = entries_with_next_record(records, rule).filter(F.col("crossing_date") <= end)
    again = {
        m: F.count_if(F.coalesce(F.col("next_day") <= F.add_months("crossing_date", m), F.lit(False)))
        for m in AGAIN_MONTHS
    }
    month = F.trunc("crossing_date", "month").cast("date").alias("entry_month")
    counts = entries.groupBy(month).agg(
        F.count(F.lit(1)).alias("entries"), *[n.alias(f"again_{m}m") for m, n in again.items()]
    )
    return counts.select(
        F.lit(rule.kind).alias("kind"), "entry_month", "entries",
        *[F.when(F.add_months(F.last_day("entry_month"), m) <= end, F.col(f"again_{m}m")).alias(f"again_{m}m") for m in again],
    )


def reoffending_after_entry(spark: SparkSession, data_dir: str, as_of: str = AS_OF) -> DataFrame:
    """How many drivers and plates offend again within 3, 6 and 12 months of entering the list."""
    return reoffending(scored_violations(spark, data_dir), DRIVER_RULE, as_of).unionByName(
        reoffending(merged_tickets(spark, data_dir), PLATE_RULE, as_of)
    )


def _again_sql() -> str:
    parts = []
    for kind, crossed, records, keys, date in [
        ("driver", "dx", "scored_violations", ["license_id"], "violation_date"),
        ("plate", "px", "merged_tickets", ["plate_state", "plate"], "issue_date"),
    ]:
        same = " AND ".join(f"r.{k} = x.{k}" for k in keys)
        counts = ", ".join(
            f"CASE WHEN CAST(last_day(entry_month) + INTERVAL {m} MONTH AS DATE) <= DATE '2025-11-30' "
            f"THEN count(*) FILTER (EXISTS (SELECT 1 FROM {records} r WHERE {same} AND r.{date} > x.crossing_date "
            f"AND r.{date} <= CAST(x.crossing_date + INTERVAL {m} MONTH AS DATE))) END AS again_{m}m"
            for m in AGAIN_MONTHS
        )
        parts.append(
            f"SELECT '{kind}' AS kind, CAST(date_trunc('month', x.crossing_date) AS DATE) AS entry_month, count(*) AS entries, "
            f"{counts} FROM {crossed} x WHERE x.crossing_date <= DATE '2025-11-30' GROUP BY entry_month"
        )
    return f"""WITH dx AS ({DRIVER_CROSSINGS_SQL}), px AS ({PLATE_CROSSINGS_SQL}),
{SCORED_VIOLATIONS_SQL}, {MERGED_TICKETS_SQL}
{parts[0]} UNION ALL {parts[1]}"""


REOFFENDING_AFTER_ENTRY_SQL = _again_sql()
