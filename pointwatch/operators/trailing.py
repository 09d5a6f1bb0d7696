"""Trailing-window totals at one evaluation date, and the lists they feed."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pointwatch.functions.dates import in_window
from pointwatch.rules import Rule


def weight(rule: Rule) -> Column:
    if rule.weight_col is None:
        return F.lit(1).cast("long")
    return F.col(rule.weight_col).cast("long")


def in_window_records(records: DataFrame, rule: Rule, as_of: str | dt.date) -> DataFrame:
    return records.filter(in_window(rule.date_col, as_of, rule.months))


def trailing_totals(
    records: DataFrame, rule: Rule, as_of: str | dt.date, count_name: str = "records",
    total_name: str = "total",
) -> DataFrame:
    """Per subject with an in-window record: record count and weight total.

    One hash aggregation with map-side partial sums; the shuffle carries at most
    one row per subject per task.
    """
    return (
        in_window_records(records, rule, as_of)
        .groupBy(*rule.keys)
        .agg(F.count(F.lit(1)).alias(count_name), F.sum(weight(rule)).alias(total_name))
    )


def flagged(totals: DataFrame, rule: Rule, total_col: str = "total") -> DataFrame:
    return totals.filter(F.col(total_col) >= rule.threshold)


def near_threshold(totals: DataFrame, rule: Rule, total_col: str = "total") -> DataFrame:
    return totals.filter(
        (F.col(total_col) >= rule.warn_from) & (F.col(total_col) < rule.threshold)
    )


def multi_window_totals(
    records: DataFrame, rule: Rule, as_of: str | dt.date, months: list[int]
) -> DataFrame:
    """Per subject, the weight total for several window lengths in one pass.

    Columns `total_{m}` for each m; subjects with no record in the longest window
    are absent.
    """
    longest = max(months)
    base = records.filter(in_window(rule.date_col, as_of, longest))
    aggs = [
        F.sum(F.when(in_window(rule.date_col, as_of, m), weight(rule)).otherwise(0)).alias(
            f"total_{m}"
        )
        for m in sorted(set(months))
    ]
    return base.groupBy(*rule.keys).agg(*aggs)
