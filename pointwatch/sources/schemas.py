"""Declared schemas of the feeds, lookups and registries as delivered."""

from __future__ import annotations

from pyspark.sql import types as T

CAMERA_FEED = T.StructType(
    [
        T.StructField("ticket_id", T.StringType()),
        T.StructField("batch_seq", T.IntegerType()),
        T.StructField("source_file", T.StringType()),
        T.StructField("plate", T.StringType()),
        T.StructField("plate_state", T.StringType()),
        T.StructField("plate_type", T.StringType()),
        T.StructField("issue_date", T.StringType()),
        T.StructField("issue_time", T.StringType()),
        T.StructField("camera_id", T.StringType()),
        T.StructField("mph_over", T.IntegerType()),
        T.StructField("fine_amount", T.DoubleType()),
        T.StructField("image_ref", T.StringType()),
        T.StructField("received_at", T.TimestampType()),
    ]
)

VIOLATION_FEED = T.StructType(
    [
        T.StructField("violation_id", T.StringType()),
        T.StructField("batch_seq", T.IntegerType()),
        T.StructField("source_file", T.StringType()),
        T.StructField("license_id", T.StringType()),
        T.StructField("violation_date", T.StringType()),
        T.StructField("violation_code", T.StringType()),
        T.StructField("violation_text", T.StringType()),
        T.StructField("county", T.StringType()),
        T.StructField("received_at", T.TimestampType()),
    ]
)

POINT_SCHEDULE = T.StructType(
    [
        T.StructField("violation_code", T.StringType()),
        T.StructField("description", T.StringType()),
        T.StructField("points", T.IntegerType()),
    ]
)

DRIVER_REGISTRY = T.StructType(
    [
        T.StructField("license_id", T.StringType()),
        T.StructField("county", T.StringType()),
        T.StructField("license_class", T.StringType()),
        T.StructField("birth_year", T.IntegerType()),
        T.StructField("status", T.StringType()),
        T.StructField("updated_at", T.TimestampType()),
    ]
)

VEHICLE_REGISTRY = T.StructType(
    [
        T.StructField("registration_id", T.LongType()),
        T.StructField("plate_state", T.StringType()),
        T.StructField("plate", T.StringType()),
        T.StructField("owner_license_id", T.StringType()),
        T.StructField("operator_license_id", T.StringType()),
        T.StructField("county", T.StringType()),
        T.StructField("vehicle_type", T.StringType()),
        T.StructField("model_year", T.IntegerType()),
        T.StructField("registered_on", T.DateType()),
    ]
)

OWNERSHIP_CHANGES = T.StructType(
    [
        T.StructField("change_id", T.LongType()),
        T.StructField("plate_state", T.StringType()),
        T.StructField("plate", T.StringType()),
        T.StructField("owner_license_id", T.StringType()),
        T.StructField("operator_license_id", T.StringType()),
        T.StructField("effective_on", T.DateType()),
        T.StructField("recorded_at", T.TimestampType()),
    ]
)

CAMERA_SITES = T.StructType(
    [
        T.StructField("camera_id", T.StringType()),
        T.StructField("county", T.StringType()),
        T.StructField("location", T.StringType()),
        T.StructField("posted_mph", T.IntegerType()),
        T.StructField("school_zone", T.BooleanType()),
        T.StructField("installed_on", T.DateType()),
    ]
)

TABLE_SCHEMAS = {
    "camera_feed": CAMERA_FEED,
    "violation_feed": VIOLATION_FEED,
    "point_schedule": POINT_SCHEDULE,
    "driver_registry": DRIVER_REGISTRY,
    "vehicle_registry": VEHICLE_REGISTRY,
    "ownership_changes": OWNERSHIP_CHANGES,
    "camera_sites": CAMERA_SITES,
}

# Clean, merged record layouts.
MERGED_TICKET_COLUMNS = [
    "ticket_id",
    "plate_state",
    "plate",
    "plate_type",
    "issue_date",
    "issue_time",
    "camera_id",
    "mph_over",
    "fine_amount",
    "image_ref",
    "batch_seq",
    "source_file",
    "received_at",
]

MERGED_VIOLATION_COLUMNS = [
    "violation_id",
    "license_id",
    "violation_date",
    "violation_code",
    "violation_text",
    "county",
    "batch_seq",
    "source_file",
    "received_at",
]
