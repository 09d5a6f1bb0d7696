"""Replay of the monthly runs: whom each list added or dropped, and why.

Every run saw only the rows received by its date.  Merging the feeds once per run would
read them 25 times.  Instead each version of a record gets the runs in which it was the
current one, and each of those spans raises its subject's total at one run and lowers it
at another.  Running sums over at most one row per subject and run then give every list.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from pointwatch.functions.dates import as_date, utc_date
from pointwatch.operators.conform import accepted
from pointwatch.operators.merge import TICKET_KEY, VIOLATION_KEY, versions_through_time
from pointwatch.operators.points import with_points
from pointwatch.operators.trailing import weight
from pointwatch.plans.feeds import (
    CONFORMED_TICKETS_SQL,
    CONFORMED_VIOLATIONS_SQL,
    conformed_tickets,
    conformed_violations,
)
from pointwatch.plans.history import SUBJECT_COLUMNS, as_subject
from pointwatch.rules import DRIVER_RULE, PLATE_RULE, Rule
from pointwatch.session import job_dir, materialize
from pointwatch.sources import tables
from pointwatch.sources.schemas import MERGED_TICKET_COLUMNS, MERGED_VIOLATION_COLUMNS

FIRST_RUN, LAST_RUN = "2023-12-31", "2025-12-31"


def _run_number(day: Column, first: str) -> Column:
    """Number of the month-end run of a day's month; the first run is 0, months before it are negative."""
    start = dt.date.fromisoformat(first)
    return F.year(day) * 12 + F.month(day) - (start.year * 12 + start.month)


def _last_run(first: str, last: str) -> int:
    a, b = dt.date.fromisoformat(first), dt.date.fromisoformat(last)
    return (b.year - a.year) * 12 + b.month - a.month


def versions_by_run(rows: DataFrame, key: str, columns: list[str], first: str, last: str) -> DataFrame:
    """Each version of a record with the first and last run in which it was the current one."""
    received = utc_date("received_at")
    known = F.greatest(_run_number(received, first), F.lit(0))
    return versions_through_time(rows.filter(received <= as_date(last)), key, columns, known, _last_run(first, last))


def standings(versions: DataFrame, rule: Rule, first: str, last: str) -> DataFrame:
    """keys, run, until, total, earlier, was_listed: one row per subject and run at which a total changes.

    `total` is the run's total, unchanged up to run `until`.  `earlier` is what the same
    rows give at the previous run's date.
    """
    day, runs = F.col(rule.date_col), _last_run(first, last)
    begins = _run_number(day, first)
    # A month end counts the record for `months` months, and once more if its clamped day lies before it.
    final_month = F.add_months(day, rule.months)
    once_more = F.add_months(F.last_day(final_month), -rule.months) < day
    ends = _run_number(final_month, first) - F.when(once_more, 0).otherwise(1)
    w, none = weight(rule), F.lit(0).cast("long")

    def span(shift: int, total: Column, earlier: Column) -> Column:
        return F.struct(
            F.greatest("current_from", begins + shift).alias("start"),
            F.least("current_to", ends + shift).alias("end"),
            total.alias("total"),
            earlier.alias("earlier"),
        )

    spans = versions.select(*rule.keys, F.explode(F.array(span(0, w, none), span(1, none, w))).alias("s"))
    up = F.struct(F.col("s.start").alias("run"), "s.total", "s.earlier")
    down = F.struct(
        (F.col("s.end") + 1).alias("run"), (-F.col("s.total")).alias("total"), (-F.col("s.earlier")).alias("earlier")
    )
    steps = (
        spans.filter("s.start <= s.end")
        .select(*rule.keys, F.explode(F.array(up, down)).alias("c"))
        .select(*rule.keys, "c.*")
        .filter(F.col("run") <= runs)
        .groupBy(*rule.keys, "run")
        .agg(F.sum("total").alias("total"), F.sum("earlier").alias("earlier"))
    )
    in_order = Window.partitionBy(*rule.keys).orderBy("run")
    so_far = in_order.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    totals = steps.select(
        *rule.keys,
        "run",
        F.coalesce(F.lead("run").over(in_order) - 1, F.lit(runs)).alias("until"),
        F.sum("total").over(so_far).alias("total"),
        F.sum("earlier").over(so_far).alias("earlier"),
    )
    listed = F.col("total") >= rule.threshold
    return totals.withColumn("was_listed", F.coalesce(F.lag(listed).over(in_order), F.lit(False)))


def _run_date(run: Column, first: str) -> Column:
    return F.last_day(F.add_months(F.trunc(as_date(first), "month"), run)).alias("run_date")


def full_lists(found: DataFrame, rule: Rule, first: str) -> DataFrame:
    """run_date, subject, total: everyone on the list of every run."""
    listed = found.filter(F.col("total") >= rule.threshold).withColumn("run", F.explode(F.sequence("run", "until")))
    return as_subject(listed.select(*rule.keys, _run_date(F.col("run"), first), "total"), rule.kind)


def list_changes(found: DataFrame, rule: Rule, first: str) -> DataFrame:
    """run_date, subject, change, total, revised: who is on exactly one of a run's and the previous list."""
    listed = F.col("total") >= rule.threshold
    revised = (F.col("earlier") >= rule.threshold) == listed
    changed = found.filter(listed != F.col("was_listed")).select(
        *rule.keys,
        _run_date(F.col("run"), first),
        F.when(listed, "added").otherwise("removed").alias("change"),
        "total",
        F.when(F.col("run") > 0, revised).alias("revised"),
    )
    return as_subject(changed, rule.kind).select("run_date", *SUBJECT_COLUMNS, "change", "total", "revised")


def replay_monthly_runs(
    spark: SparkSession, data_dir: str, first: str = FIRST_RUN, last: str = LAST_RUN
) -> DataFrame:
    """Who joined and left the list at every month end, on the records received by then.

    `first` and `last` are month ends.  `revised` is true where late or corrected records
    caused the change: the rows known now would have put the subject on (or off) the list
    at the previous run already.  Writes every run's full list to `lists`, by run date.
    """
    folder = job_dir(spark, "replay_monthly_runs")
    tickets = versions_by_run(
        accepted(conformed_tickets(spark, data_dir)), TICKET_KEY, MERGED_TICKET_COLUMNS, first, last
    )
    violations = with_points(
        versions_by_run(
            accepted(conformed_violations(spark, data_dir)), VIOLATION_KEY, MERGED_VIOLATION_COLUMNS, first, last
        ),
        tables.point_schedule(spark, data_dir),
    )
    d = materialize(standings(violations, DRIVER_RULE, first, last), f"{folder}/driver_standings")
    p = materialize(standings(tickets, PLATE_RULE, first, last), f"{folder}/plate_standings")
    lists = full_lists(d, DRIVER_RULE, first).unionByName(full_lists(p, PLATE_RULE, first))
    lists.write.partitionBy("run_date").parquet(f"{folder}/lists")
    return list_changes(d, DRIVER_RULE, first).unionByName(list_changes(p, PLATE_RULE, first))


def _replay_sql() -> str:
    """Merge the rows known at each run anew and compare neighbouring lists."""

    def run_ctes(name: str, source: str, key: str, columns: list[str]) -> str:
        order = ", ".join(f"{c} DESC NULLS LAST" for c in ["batch_seq", "received_at", *columns])
        return f"""{name} AS (
  SELECT r.run_date, r.before_date, c.* FROM runs r JOIN {source} c
    ON CAST(timezone('UTC', c.received_at) AS DATE) <= r.run_date
  WHERE c.reject_reason IS NULL
  QUALIFY row_number() OVER (PARTITION BY r.run_date, c.{key} ORDER BY {order}) = 1)"""

    def totals(name: str, source: str, keys: str, date: str, w: str, months: int) -> str:
        def inside(end: str) -> str:
            return f"{date} > CAST({end} - INTERVAL {months} MONTH AS DATE) AND {date} <= {end}"

        return f"""{name} AS (
  SELECT run_date, {keys}, coalesce(sum({w}) FILTER ({inside('run_date')}), 0)::BIGINT AS total,
         coalesce(sum({w}) FILTER ({inside('before_date')}), 0)::BIGINT AS earlier
  FROM {source} GROUP BY ALL)"""

    tickets = [c for c in MERGED_TICKET_COLUMNS if c not in (TICKET_KEY, "batch_seq", "received_at")]
    violations = [c for c in MERGED_VIOLATION_COLUMNS if c not in (VIOLATION_KEY, "batch_seq", "received_at")]
    return f"""WITH {CONFORMED_TICKETS_SQL}, {CONFORMED_VIOLATIONS_SQL},
runs AS (SELECT last_day(CAST(m AS DATE)) AS run_date, CAST(CAST(m AS DATE) - INTERVAL 1 DAY AS DATE) AS before_date
  FROM generate_series(DATE '2023-12-01', DATE '2025-12-01', INTERVAL 1 MONTH) g(m)),
{run_ctes('run_tickets', 'conformed_tickets', TICKET_KEY, tickets)},
{run_ctes('run_violations', 'conformed_violations', VIOLATION_KEY, violations)},
codes AS (SELECT DISTINCT upper(trim(violation_code)) AS code, points FROM point_schedule),
scored AS (SELECT v.*, coalesce(c.points, 0) AS points FROM run_violations v LEFT JOIN codes c ON c.code = v.violation_code),
{totals('d', 'scored', 'license_id', 'violation_date', 'points', 24)},
{totals('p', 'run_tickets', 'plate_state, plate', 'issue_date', '1', 12)},
subjects AS (
  SELECT run_date, 'driver' AS kind, license_id, NULL::VARCHAR AS plate_state, NULL::VARCHAR AS plate,
         total, total >= 11 AS listed, earlier >= 11 AS earlier_listed FROM d
  UNION ALL
  SELECT run_date, 'plate', NULL, plate_state, plate, total, total >= 16, earlier >= 16 FROM p),
every AS (
  SELECT r.run_date, r.before_date, s.* FROM runs r
  CROSS JOIN (SELECT DISTINCT kind, license_id, plate_state, plate FROM subjects WHERE listed) s)
SELECT e.run_date, e.kind, e.license_id, e.plate_state, e.plate,
       CASE WHEN coalesce(n.listed, false) THEN 'added' ELSE 'removed' END AS change,
       coalesce(n.total, 0) AS total,
       CASE WHEN e.run_date > DATE '2023-12-31'
            THEN coalesce(n.earlier_listed, false) = coalesce(n.listed, false) END AS revised
FROM every e
LEFT JOIN subjects n ON n.run_date = e.run_date AND n.kind = e.kind AND n.license_id IS NOT DISTINCT FROM e.license_id
  AND n.plate_state IS NOT DISTINCT FROM e.plate_state AND n.plate IS NOT DISTINCT FROM e.plate
LEFT JOIN subjects b ON b.run_date = e.before_date AND b.kind = e.kind AND b.license_id IS NOT DISTINCT FROM e.license_id
  AND b.plate_state IS NOT DISTINCT FROM e.plate_state AND b.plate IS NOT DISTINCT FROM e.plate
WHERE coalesce(n.listed, false) <> coalesce(b.listed, false)"""


REPLAY_MONTHLY_RUNS_SQL = _replay_sql()
