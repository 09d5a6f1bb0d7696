"""Speeding bands by whole mph over the posted limit and their licence points."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Speeding bands of the point schedule: (upper mph bound inclusive, label, points).
# 1-10 mph: 3 points, 11-20: 4, 21-30: 6, 31-40: 8, over 40: 11.
SPEED_BANDS = [
    (10, "1-10", 3),
    (20, "11-20", 4),
    (30, "21-30", 6),
    (40, "31-40", 8),
    (None, "over 40", 11),
]


def _chain(mph: Column, pick) -> Column:
    expr = None
    for upper, label, points in SPEED_BANDS:
        cond = (mph >= 1) if upper is None else ((mph >= 1) & (mph <= upper))
        value = pick(label, points)
        expr = F.when(cond, value) if expr is None else expr.when(cond, value)
    return expr


def speed_band(mph_col: Column | str) -> Column:
    """Band label; null when mph is null or below 1."""
    mph = F.col(mph_col) if isinstance(mph_col, str) else mph_col
    return _chain(mph, lambda label, _points: F.lit(label))


def band_points(mph_col: Column | str) -> Column:
    """Band points; 0 when mph is null or below 1."""
    mph = F.col(mph_col) if isinstance(mph_col, str) else mph_col
    return F.coalesce(_chain(mph, lambda _label, points: F.lit(points)), F.lit(0))
