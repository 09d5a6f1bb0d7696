"""The monthly run: headline counts agree with the single jobs; a re-run changes nothing."""

from __future__ import annotations

from pyspark.sql import functions as F

from pointwatch.plans import drivers, history, monthly, plates, reports
from pointwatch.session import work_root
from tests.support import sf_dir


def test_rerun_replaces_outputs_and_alerts_once(spark):
    folder = sf_dir("0.001")
    first = sorted(monthly.monthly_monitoring_run(spark, folder).collect())
    second = sorted(monthly.monthly_monitoring_run(spark, folder).collect())
    assert first == second
    counts = {(r.kind, r.measure): r.value for r in first}
    assert counts[("driver", "flagged")] == drivers.driver_points_report(spark, folder).count()
    assert counts[("plate", "flagged")] == plates.plate_threshold_report(spark, folder).count()
    assert counts[("driver", "new")] == history.new_flagged_drivers(spark, folder).count()
    outbox = reports.read_outbox(spark, f"{work_root(spark)}/alert_outbox", "2025-11-30")
    keys = ["audience", "kind", "license_id", "plate_state", "plate"]
    assert outbox.count() == outbox.select(*keys).distinct().count()
    assert outbox.count() == 3 * (counts[("driver", "new")] + counts[("plate", "new")])
    root = f"{work_root(spark)}/monthly/as_of=2025-11-30"
    extract = spark.read.parquet(f"{root}/offender_extract")
    assert extract.filter(F.col("kind") == "driver").select("license_id").distinct().count() == counts[
        ("driver", "flagged")
    ]
    for name, table, keys, total in [
        ("flagged_drivers", "drivers_table", ["license_id"], "points"),
        ("flagged_plates", "vehicles_table", ["plate_state", "plate"], "tickets"),
    ]:
        listed = spark.read.parquet(f"{root}/{name}").select(*keys, total)
        assert listed.count() > 0
        assert sorted(listed.collect()) == sorted(
            spark.read.parquet(f"{root}/{table}").filter("is_flagged").select(*keys, total).collect()
        )
