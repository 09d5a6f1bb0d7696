"""Each job against a DuckDB statement of the same result over the same tables."""

from __future__ import annotations

import pytest

from pointwatch.plans import (
    catalog_jobs,
    drivers,
    feeds,
    groups,
    history,
    insights,
    limiters,
    monthly,
    ownership,
    plates,
    quality,
    recovery,
    replay,
    reports,
    sharing,
    upserts,
    withdrawals,
)
from tests.support import compare_frames, duckdb_result, sf_dir

CASES = {
    "ingest_camera_feed": (feeds.ingest_camera_feed, feeds.INGEST_CAMERA_FEED_SQL),
    "ingest_violation_feed": (feeds.ingest_violation_feed, feeds.INGEST_VIOLATION_FEED_SQL),
    "driver_points_report": (drivers.driver_points_report, drivers.FLAGGED_DRIVERS_SQL),
    "driver_points_24m": (drivers.driver_points_24m, drivers.DRIVER_POINTS_24M_SQL),
    "violation_points": (drivers.violation_points, drivers.VIOLATION_POINTS_SQL),
    "near_threshold_drivers": (drivers.near_threshold_drivers, drivers.NEAR_THRESHOLD_DRIVERS_SQL),
    "drivers_table": (drivers.drivers_table, drivers.DRIVERS_TABLE_SQL),
    "flagged_driver_status": (drivers.flagged_driver_status, drivers.FLAGGED_DRIVER_STATUS_SQL),
    "top_drivers_by_points": (drivers.top_drivers_by_points, drivers.TOP_DRIVERS_BY_POINTS_SQL),
    "violation_type_breakdown": (drivers.violation_type_breakdown, drivers.VIOLATION_TYPE_BREAKDOWN_SQL),
    "unknown_violation_codes": (drivers.unknown_violation_codes, drivers.UNKNOWN_VIOLATION_CODES_SQL),
    "county_rule_flags": (drivers.county_rule_flags, drivers.COUNTY_RULE_FLAGS_SQL),
    "plate_tickets_12m": (plates.plate_tickets_12m, plates.PLATE_TICKETS_12M_SQL),
    "plate_threshold_report": (plates.plate_threshold_report, plates.FLAGGED_PLATES_SQL),
    "near_threshold_plates": (plates.near_threshold_plates, plates.NEAR_THRESHOLD_PLATES_SQL),
    "vehicles_table": (plates.vehicles_table, plates.VEHICLES_TABLE_SQL),
    "camera_speed_bands": (plates.camera_speed_bands, plates.CAMERA_SPEED_BANDS_SQL),
    "top_plates_by_tickets": (plates.top_plates_by_tickets, plates.TOP_PLATES_BY_TICKETS_SQL),
    "cross_state_plates": (plates.cross_state_plates, plates.CROSS_STATE_PLATES_SQL),
    "unregistered_flagged_plates": (plates.unregistered_flagged_plates, plates.UNREGISTERED_FLAGGED_PLATES_SQL),
    "driver_rolling_points": (history.driver_rolling_points, history.DRIVER_ROLLING_POINTS_SQL),
    "plate_rolling_tickets": (history.plate_rolling_tickets, history.PLATE_ROLLING_TICKETS_SQL),
    "driver_crossings": (history.driver_crossings, history.DRIVER_CROSSINGS_SQL),
    "plate_crossings": (history.plate_crossings, history.PLATE_CROSSINGS_SQL),
    "triggered_in_month": (history.triggered_in_month, history.TRIGGERED_IN_MONTH_SQL),
    "new_flagged_drivers": (history.new_flagged_drivers, history.NEW_FLAGGED_DRIVERS_SQL),
    "new_flagged_plates": (history.new_flagged_plates, history.NEW_FLAGGED_PLATES_SQL),
    "retroactive_crossings": (history.retroactive_crossings, history.RETROACTIVE_CROSSINGS_SQL),
    "detection_delay": (history.detection_delay, history.DETECTION_DELAY_SQL),
    "flagged_month_series": (history.flagged_month_series, history.FLAGGED_MONTH_SERIES_SQL),
    "projected_exit_dates": (history.projected_exit_dates, history.PROJECTED_EXIT_DATES_SQL),
    "list_exits": (history.list_exits, history.LIST_EXITS_SQL),
    "exits_in_month": (history.exits_in_month, history.EXITS_IN_MONTH_SQL),
    "reject_summary": (quality.reject_summary, quality.REJECT_SUMMARY_SQL),
    "validate_batch": (quality.validate_batch, quality.VALIDATE_BATCH_SQL),
    "correction_audit": (quality.correction_audit, quality.CORRECTION_AUDIT_SQL),
    "batch_reconciliation": (quality.batch_reconciliation, quality.BATCH_RECONCILIATION_SQL),
    "late_arrivals": (quality.late_arrivals, quality.LATE_ARRIVALS_SQL),
    "registry_match_rate": (quality.registry_match_rate, quality.REGISTRY_MATCH_RATE_SQL),
    "camera_site_monthly": (insights.camera_site_monthly, insights.CAMERA_SITE_MONTHLY_SQL),
    "county_monthly_trend": (insights.county_monthly_trend, insights.COUNTY_MONTHLY_TREND_SQL),
    "camera_fines_by_county": (insights.camera_fines_by_county, insights.CAMERA_FINES_BY_COUNTY_SQL),
    "school_zone_speeding": (insights.school_zone_speeding, insights.SCHOOL_ZONE_SPEEDING_SQL),
    "flagged_counts": (reports.flagged_counts, reports.FLAGGED_COUNTS_SQL),
    "threshold_sensitivity": (reports.threshold_sensitivity, reports.THRESHOLD_SENSITIVITY_SQL),
    "county_summary": (reports.county_summary, reports.COUNTY_SUMMARY_SQL),
    "covered_vehicles": (reports.covered_vehicles, reports.COVERED_VEHICLES_SQL),
    "alert_outbox": (reports.alert_outbox, reports.ALERT_OUTBOX_SQL),
    "offender_extract": (reports.offender_extract, reports.OFFENDER_EXTRACT_SQL),
    "covered_vehicle_history": (reports.covered_vehicle_history, reports.COVERED_VEHICLE_HISTORY_SQL),
    "sql_query": (catalog_jobs.sql_query, catalog_jobs.SQL_QUERY_SQL),
    "count_rows": (catalog_jobs.count_rows, catalog_jobs.COUNT_ROWS_SQL),
    "describe_table": (catalog_jobs.describe_table, catalog_jobs.DESCRIBE_TABLE_SQL),
    "export_parquet": (catalog_jobs.export_parquet, catalog_jobs.EXPORT_ROUND_TRIP_SQL),
    "export_csv": (catalog_jobs.export_csv, catalog_jobs.EXPORT_ROUND_TRIP_SQL),
    "export_ndjson": (catalog_jobs.export_ndjson, catalog_jobs.EXPORT_ROUND_TRIP_SQL),
    "export_query_result": (catalog_jobs.export_query_result, catalog_jobs.EXPORT_QUERY_RESULT_SQL),
    "upsert_camera_tickets": (upserts.upsert_camera_tickets, upserts.UPSERT_CAMERA_TICKETS_SQL),
    "upsert_violations": (upserts.upsert_violations, upserts.UPSERT_VIOLATIONS_SQL),
    "driver_vehicle_groups": (groups.driver_vehicle_groups, groups.DRIVER_VEHICLE_GROUPS_SQL),
    "ownership_periods": (ownership.ownership_periods, ownership.OWNERSHIP_PERIODS_SQL),
    "owner_ticket_report": (ownership.owner_ticket_report, ownership.OWNER_TICKET_REPORT_SQL),
    "withdraw_delivery": (withdrawals.withdraw_delivery, withdrawals.WITHDRAW_DELIVERY_SQL),
    "recover_offence_codes": (recovery.recover_offence_codes, recovery.RECOVER_OFFENCE_CODES_SQL),
    "reoffending_after_entry": (history.reoffending_after_entry, history.REOFFENDING_AFTER_ENTRY_SQL),
    "county_own_runs": (sharing.county_own_runs, sharing.COUNTY_OWN_RUNS_SQL),
    "limiter_impact": (limiters.limiter_impact, limiters.LIMITER_IMPACT_SQL),
    "transfers_after_entry": (limiters.transfers_after_entry, limiters.TRANSFERS_AFTER_ENTRY_SQL),
    "replay_monthly_runs": (replay.replay_monthly_runs, replay.REPLAY_MONTHLY_RUNS_SQL),
    "monthly_monitoring_run": (monthly.monthly_monitoring_run, monthly.MONTHLY_MONITORING_RUN_SQL),
}


@pytest.mark.parametrize("name", sorted(CASES))
def test_matches_sql(spark, name):
    job, sql = CASES[name]
    folder = sf_dir("0.001")
    got = job(spark, folder).toPandas()
    want = duckdb_result(sql, folder)
    assert compare_frames(got, want) is None, name
