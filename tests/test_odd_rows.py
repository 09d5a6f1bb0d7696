"""The small copy with nulls, repeated rows and repeated keys."""

from __future__ import annotations

import os

import pytest
from pyspark.sql import functions as F

from pointwatch.plans import drivers, feeds, history, plates, quality, reports
from pointwatch.sources import tables
from tests.support import data_root


@pytest.fixture(scope="module")
def odd():
    path = os.path.join(data_root(), "odd")
    if not os.path.isdir(path):
        pytest.skip("no odd-rows folder next to the scale folders")
    return path


def test_every_row_accepted_or_rejected(spark, odd):
    for name, conformed in [("camera_feed", feeds.conformed_tickets), ("violation_feed", feeds.conformed_violations)]:
        raw = tables.read_table(spark, odd, name).count()
        c = conformed(spark, odd)
        assert c.count() == raw
        summary = quality.reject_summary(spark, odd).filter(F.col("feed") == ("camera" if name == "camera_feed" else "violation"))
        rejected = summary.agg(F.sum("rejected_rows")).collect()[0][0] or 0
        assert rejected == c.filter("reject_reason IS NOT NULL").count()


def test_one_row_per_key(spark, odd):
    for df, keys in [
        (feeds.merged_tickets(spark, odd), ["ticket_id"]),
        (feeds.merged_violations(spark, odd), ["violation_id"]),
        (drivers.drivers_table(spark, odd), ["license_id"]),
        (plates.vehicles_table(spark, odd), ["plate_state", "plate"]),
        (history.driver_crossings(spark, odd), ["license_id", "crossing_date"]),
    ]:
        assert df.count() == df.select(*keys).distinct().count()


def test_near_and_flagged_never_overlap(spark, odd):
    near = drivers.near_threshold_drivers(spark, odd).select("license_id")
    flagged = drivers.driver_points_report(spark, odd).select("license_id")
    assert near.intersect(flagged).count() == 0


def test_extract_weights_sum_to_totals(spark, odd):
    ext = reports.offender_extract(spark, odd).filter("kind = 'driver'").groupBy("license_id").agg(F.sum("weight").alias("w"))
    flagged = drivers.driver_points_report(spark, odd)
    joined = flagged.join(ext, "license_id", "left")
    assert joined.filter(F.coalesce("w", F.lit(-1)) != F.col("points")).count() == 0
