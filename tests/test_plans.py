"""Physical plans: pushed filters, broadcast lookups, partial top-1, no Python in the core."""

from __future__ import annotations

import contextlib
import io

from pointwatch.plans import drivers, feeds, history, plates
from pointwatch.sources import tables
from tests.support import sf_dir


def plan_text(df) -> str:
    buf = io.StringIO()
    with contextlib.redirect_stdout(buf):
        df.explain("formatted")
    return buf.getvalue()


def test_previous_run_filter_reaches_scan(spark):
    text = plan_text(feeds.merged_tickets(spark, sf_dir("0.001"), max_batch=2))
    assert "PushedFilters: [IsNotNull(batch_seq), LessThanOrEqual(batch_seq,2)]" in text


def test_merge_limits_versions_before_shuffle(spark):
    text = plan_text(feeds.merged_violations(spark, sf_dir("0.001")))
    assert "WindowGroupLimit" in text and "Partial" in text


def test_schedule_is_broadcast(spark):
    text = plan_text(drivers.driver_points_24m(spark, sf_dir("0.001")))
    assert "BroadcastHashJoin" in text


def test_core_plans_have_no_python(spark):
    for df in [
        drivers.build_drivers_table(
            feeds.scored_violations(spark, sf_dir("0.001")), tables.driver_registry(spark, sf_dir("0.001"))
        ),
        history.driver_crossings(spark, sf_dir("0.001")),
        history.flagged_month_series(spark, sf_dir("0.001")),
    ]:
        text = plan_text(df)
        assert "EvalPython" not in text and "PythonUDF" not in text


def test_scan_reads_only_needed_columns(spark):
    folder = sf_dir("0.001")
    text = plan_text(
        plates.build_vehicles_table(feeds.merged_tickets(spark, folder), tables.vehicle_registry(spark, folder))
    )
    read = [line for line in text.splitlines() if line.startswith("ReadSchema") and "registration_id" in line]
    assert read and "vehicle_type" not in read[0] and "model_year" not in read[0]
