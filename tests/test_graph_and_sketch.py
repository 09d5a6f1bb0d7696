"""Ownership groups over long chains and hot owners; the heavy-hitter sketch under skew."""

from __future__ import annotations

import datetime as dt
import random

from pyspark.sql import functions as F

from pointwatch.operators.graph import connected_components
from pointwatch.operators.sketches import misra_gries
from pointwatch.plans.groups import ownership_groups
from pointwatch.sources.schemas import VEHICLE_REGISTRY


def _vehicle(i, plate, owner, operator):
    return (i, "NY", plate, owner, operator, "ALDER", "SEDAN", 2020, dt.date(2020, 1, 1))


def test_long_chain_and_star_form_two_groups(spark):
    # Made-up registry: a chain where vehicle i is owned by licence i and operated by
    # licence i+1, and one licence owning many vehicles.
    chain = [_vehicle(i, f"C{i:03d}", f"L{i:03d}", f"L{i + 1:03d}") for i in range(40)]
    star = [_vehicle(100 + i, f"S{i:03d}", "M001", None) for i in range(50)]
    loose = [_vehicle(999, "Z999", None, None)]
    reg = spark.createDataFrame(chain + star + loose, VEHICLE_REGISTRY)
    rows = {(r.member_kind, r.member): r for r in ownership_groups(reg).collect()}
    assert ("vehicle", "NY:Z999") not in rows
    assert rows[("licence", "L040")].group_id == "L000" and rows[("licence", "L040")].group_size == 81
    assert rows[("vehicle", "NY:C020")].group_id == "L000"
    assert rows[("vehicle", "NY:S049")].group_id == "M001" and rows[("vehicle", "NY:S049")].group_size == 51
    assert len(rows) == 81 + 51


def test_shuffled_chain_settles_in_few_rounds(spark):
    order = list(range(2000))
    random.Random(5).shuffle(order)
    edges = [*zip(order, order[1:]), (5000, 5000), (6001, 6000), (6000, 6001), (None, 1), (order[0], order[0])]
    found = connected_components(spark.createDataFrame(edges, "src long, dst long"), max_rounds=20).collect()
    expected = {i: 0 for i in order} | {5000: 5000, 6000: 6000, 6001: 6000}
    assert {r.node: r.component for r in found} == expected and len(found) == len(expected)


def test_heavy_hitters_with_a_hot_key(spark):
    hot = [("NY", "NOPLATE")] * 3000
    warm = [("NY", f"W{i}") for i in range(30) for _ in range(40)]
    cold = [("NJ", f"C{i}") for i in range(4800)]
    df = spark.createDataFrame(hot + warm + cold, "plate_state string, plate string").repartition(6)
    n = df.count()
    k = 200
    est = {(r.plate_state, r.plate): r.est for r in misra_gries(df, ["plate_state", "plate"], k).collect()}
    exact = {(r.plate_state, r.plate): r.c for r in df.groupBy("plate_state", "plate").agg(F.count(F.lit(1)).alias("c")).collect()}
    for key, e in est.items():
        assert exact[key] - n / (k + 1) <= e <= exact[key]
    assert est[("NY", "NOPLATE")] >= 3000 - n / (k + 1)
