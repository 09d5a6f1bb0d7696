"""Periods from dated entries, and the period that holds on the date of an event.

An entry says what is true of a subject from its date on.  The entries of a subject
become periods without gaps or overlaps, and neighbours that say the same become one.

Events find their period without a range join: events and period starts of a subject
are sorted together by date, and each event takes the last start before it.  Callers
first sum the events of a subject and day, so a subject that holds a large share of all
events still costs one row per calendar day.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def current_entries(
    entries: DataFrame, keys: list[str], start: str, values: list[str], version: list[str]
) -> DataFrame:
    """One entry per subject and date: the one with the greatest `version` columns, nulls last.

    Entries that agree in these too are told apart by their values, so the choice never
    depends on row order.
    """
    newest = F.max(F.struct(*version, *values)).alias("_entry")
    return entries.groupBy(*keys, start).agg(newest).select(
        *keys, start, *[F.col("_entry")[v].alias(v) for v in values]
    )


def periods(entries: DataFrame, keys: list[str], start: str, values: list[str]) -> DataFrame:
    """keys, valid_from, valid_to (null while open), values: one row per unbroken period.

    `entries` holds one row per subject and date.  A period ends the day before the next
    entry that changes one of `values`; null equals null.
    """
    in_order = Window.partitionBy(*keys).orderBy(start)
    entry = F.struct(*values)
    before = F.lag(entry).over(in_order)
    changes = entries.withColumn("_changes", before.isNull() | ~entry.eqNullSafe(before)).filter("_changes")
    return changes.select(
        *keys,
        F.col(start).alias("valid_from"),
        F.date_sub(F.lead(start).over(in_order), 1).alias("valid_to"),
        *values,
    )


def joined_spans(spans: DataFrame, keys: list[str]) -> DataFrame:
    """keys, valid_from, valid_to: the days that any of a subject's `spans` covers, without overlaps.

    Spans that overlap or follow each other without a gap become one.
    """
    in_order = Window.partitionBy(*keys).orderBy("valid_from", "valid_to")
    reached = F.max("valid_to").over(in_order.rowsBetween(Window.unboundedPreceding, -1))
    last = F.max("valid_to").over(Window.partitionBy(*keys))
    first_days = spans.withColumn("_reached", reached).withColumn("_last", last).filter(
        F.col("_reached").isNull() | (F.col("valid_from") > F.date_add("_reached", 1))
    )
    # What was reached before the next joined span begins is where this one ends.
    until = F.coalesce(F.lead("_reached").over(in_order), F.col("_last"))
    return first_days.select(*keys, "valid_from", until.alias("valid_to"))


def with_period(
    events: DataFrame, found: DataFrame, keys: list[str], date_col: str, values: list[str]
) -> DataFrame:
    """`events` with the `values` of the period of `found` that holds on `date_col`, and `has_period`.

    Events before their subject's first period, or of a subject without any, keep nulls
    and has_period false.  Every event gives exactly one row.
    """
    kept = [c for c in events.columns if c not in keys]
    dated = events.select(
        *keys, F.col(date_col).alias("_day"), F.lit(1).alias("_order"), F.struct(*kept).alias("_event")
    )
    starts = found.select(
        *keys, F.col("valid_from").alias("_day"), F.lit(0).alias("_order"),
        F.struct("valid_to", *values).alias("_holder"),
    )
    both = dated.unionByName(starts, allowMissingColumns=True)
    so_far = Window.partitionBy(*keys).orderBy("_day", "_order").rowsBetween(Window.unboundedPreceding, 0)
    held = both.withColumn("_holder", F.last("_holder", ignorenulls=True).over(so_far)).filter("_order = 1")
    day = F.col("_day")
    holds = F.col("_holder").isNotNull() & (day <= F.coalesce("_holder.valid_to", day))
    return held.select(
        *keys, "_event.*", *[F.when(holds, F.col("_holder")[v]).alias(v) for v in values], holds.alias("has_period")
    )
