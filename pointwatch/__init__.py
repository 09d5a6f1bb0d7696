"""Traffic-violation analytics on Spark.

Feeds of camera tickets and moving violations are conformed, merged into one
current version per record, scored against a point schedule and evaluated
against trailing-window rules (by default 11 points in 24 months per licence
and 16 camera tickets in 12 months per plate).  Every job is a plain function
that takes and returns Spark DataFrames.
"""

from pointwatch.rules import DRIVER_RULE, PLATE_RULE, Rule

__all__ = ["DRIVER_RULE", "PLATE_RULE", "Rule"]
