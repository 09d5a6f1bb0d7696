"""Trailing totals through time, from change points.

A record of weight w dated r raises its subject's trailing total by w on day r
and lowers it by w on the first day it leaves the window (see
`leaves_window_on`).  Between change points the total is constant, so one
running sum per subject over its change days gives the exact total on every
day, the total on the day before any change (the previous row), and the days a
subject enters or leaves the list.

Scale: records are first summed per subject and day with map-side partial
aggregation, so each subject's window partition holds at most two rows per
calendar day of its history, however many records a placeholder plate or hot
licence carries.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from pointwatch.functions.dates import as_date, leaves_window_on, window_start
from pointwatch.operators.trailing import weight
from pointwatch.rules import Rule


def change_points(records: DataFrame, rule: Rule) -> DataFrame:
    """Per subject and change day: delta, day_weight, day_records and the total after the day.

    Columns: keys..., day, delta, day_weight, day_records, total, prev_total,
    next_day (null on the last change day).
    """
    w = weight(rule)
    d = F.col(rule.date_col)
    fields = [
        F.struct(
            d.alias("day"),
            w.alias("delta"),
            w.alias("day_weight"),
            F.lit(1).alias("day_records"),
        ),
        F.struct(
            leaves_window_on(d, rule.months).alias("day"),
            (-w).alias("delta"),
            F.lit(0).cast("long").alias("day_weight"),
            F.lit(0).alias("day_records"),
        ),
    ]
    exploded = records.select(*rule.keys, F.explode(F.array(*fields)).alias("_c")).select(
        *rule.keys, "_c.*"
    )
    aggs = [
        F.sum("delta").alias("delta"),
        F.sum("day_weight").alias("day_weight"),
        F.sum("day_records").cast("long").alias("day_records"),
    ]
    daily = exploded.groupBy(*rule.keys, "day").agg(*aggs)
    order = Window.partitionBy(*rule.keys).orderBy("day")
    running = order.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return (
        daily.withColumn("total", F.sum("delta").over(running))
        .withColumn("prev_total", F.coalesce(F.lag("total").over(order), F.lit(0).cast("long")))
        .withColumn("next_day", F.lead("day").over(order))
    )


def records_behind(
    records: DataFrame, rule: Rule, first: str | dt.date, last: str | dt.date
) -> DataFrame:
    """The records that count on some day from the day before `first` to `last`.

    They are all it takes to find the crossings and exits in that time: each compares a
    day's total with that of the day before.
    """
    day = F.col(rule.date_col)
    return records.filter(
        (day > window_start(F.date_sub(as_date(first), 1), rule.months)) & (day <= as_date(last))
    )


def rolling_totals(records: DataFrame, rule: Rule) -> DataFrame:
    """keys..., day, day_weight, day_records, total: the trailing total on each offence day."""
    return change_points(records, rule).filter(F.col("day_records") > 0).select(
        *rule.keys, "day", "day_weight", "day_records", "total"
    )


def crossings(records: DataFrame, rule: Rule) -> DataFrame:
    """keys..., crossing_date, total: days the total reaches the threshold from below."""
    cp = change_points(records, rule)
    return cp.filter(
        (F.col("total") >= rule.threshold) & (F.col("prev_total") < rule.threshold)
    ).select(*rule.keys, F.col("day").alias("crossing_date"), "total")


def flagged_periods(records: DataFrame, rule: Rule) -> DataFrame:
    """keys..., start, end (exclusive), total: periods of constant total at or over the threshold."""
    cp = change_points(records, rule)
    return cp.filter(F.col("total") >= rule.threshold).select(
        *rule.keys, F.col("day").alias("start"), F.col("next_day").alias("end"), "total"
    )


def flagged_at_month_ends(
    records: DataFrame, rule: Rule, first: str | dt.date, last: str | dt.date
) -> DataFrame:
    """month_end, flagged: subjects at or over the threshold on each month end in [first, last].

    Each flagged period is expanded only into the month ends it covers, so the
    work grows with flagged subject-months, never with subjects times months.
    """
    spark = records.sparkSession
    lo, hi = as_date(first), as_date(last)
    periods = flagged_periods(records, rule)
    # Month starts whose month end can fall in [start, end - 1], clipped to the range.
    first_ms = F.greatest(F.trunc("start", "month"), F.trunc(lo, "month"))
    last_day_in = F.date_sub(F.col("end"), 1)
    last_ms = F.least(F.trunc(last_day_in, "month"), F.trunc(hi, "month"))
    expanded = periods.filter(first_ms <= last_ms).select(
        F.explode(F.sequence(first_ms, last_ms, F.expr("INTERVAL 1 MONTH"))).alias("_ms"),
        "start",
        "end",
    )
    covered = expanded.select(F.last_day("_ms").alias("month_end"), "start", "end").filter(
        (F.col("month_end") >= F.col("start"))
        & (F.col("month_end") < F.col("end"))
        & (F.col("month_end") >= lo)
        & (F.col("month_end") <= hi)
    )
    counts = covered.groupBy("month_end").agg(F.count(F.lit(1)).alias("flagged"))
    calendar = spark.range(1).select(
        F.explode(F.sequence(F.trunc(lo, "month"), F.trunc(hi, "month"), F.expr("INTERVAL 1 MONTH")))
        .alias("_ms")
    ).select(F.last_day("_ms").alias("month_end")).filter(
        (F.col("month_end") >= lo) & (F.col("month_end") <= hi)
    )
    return calendar.join(F.broadcast(counts), "month_end", "left").select(
        "month_end", F.coalesce("flagged", F.lit(0)).cast("long").alias("flagged")
    )


def exit_dates(records: DataFrame, rule: Rule, as_of: str | dt.date) -> DataFrame:
    """keys..., total, exit_date for subjects at or over the threshold on `as_of`.

    Only records dated on or before as_of count; exit_date is the first day
    after as_of on which the total is below the threshold.
    """
    end = as_date(as_of)
    cp = change_points(records.filter(F.col(rule.date_col) <= end), rule)
    per_subject = cp.groupBy(*rule.keys).agg(
        F.sum(F.when(F.col("day") <= end, F.col("delta")).otherwise(0)).alias("total"),
        F.min(F.when((F.col("day") > end) & (F.col("total") < rule.threshold), F.col("day"))).alias(
            "exit_date"
        ),
    )
    return per_subject.filter(F.col("total") >= rule.threshold)


def window_max_at(
    records: DataFrame, points: DataFrame, rule: Rule, value_col: str, date_col: str
) -> DataFrame:
    """For each row of `points` (keys..., date_col), the max of `value_col` over the
    subject's records in the window ending on that date.

    Records are reduced to one row per subject and day before the join, so a
    subject's join work is its change days times its query dates.
    """
    daily = records.groupBy(*rule.keys, F.col(rule.date_col).alias("_day")).agg(
        F.max(value_col).alias("_day_max")
    )
    d = F.col(date_col)
    joined = points.join(daily, list(rule.keys), "inner").filter(
        (F.col("_day") > F.add_months(d, -rule.months)) & (F.col("_day") <= d)
    )
    return joined.groupBy(*rule.keys, date_col).agg(F.max("_day_max").alias(value_col))


def exits(records: DataFrame, rule: Rule) -> DataFrame:
    """keys..., exit_date, total: days the total falls below the threshold from at or above it.

    Exits happen only on the days records leave the window, never on offence days.
    """
    cp = change_points(records, rule)
    return cp.filter(
        (F.col("total") < rule.threshold) & (F.col("prev_total") >= rule.threshold)
    ).select(*rule.keys, F.col("day").alias("exit_date"), "total")


def stays(records: DataFrame, rule: Rule) -> DataFrame:
    """keys..., entered, last_day: each unbroken time at or over the threshold.

    Every stay ends, at the latest when its last record leaves the window.
    """
    over = F.col("total") >= rule.threshold
    turns = change_points(records, rule).filter(over != (F.col("prev_total") >= rule.threshold))
    following = F.lead("day").over(Window.partitionBy(*rule.keys).orderBy("day"))
    return turns.withColumn("_left", following).filter(over).select(
        *rule.keys, F.col("day").alias("entered"), F.date_sub("_left", 1).alias("last_day")
    )
