"""Approximate jobs within their stated error, checked against exact counts."""

from __future__ import annotations

import math

from pyspark.sql import functions as F

from pointwatch.operators.trailing import in_window_records
from pointwatch.plans import approx, risk
from pointwatch.plans.feeds import merged_tickets
from pointwatch.plans.history import driver_crossings
from pointwatch.plans.insights import tickets_with_site
from pointwatch.rules import PLATE_RULE
from tests.support import sf_dir

DATA = "0.01"


def test_distinct_plates_within_five_percent(spark):
    got = {r.county: r for r in approx.approx_distinct_plates_by_county(spark, sf_dir(DATA)).collect()}
    exact = tickets_with_site(spark, sf_dir(DATA)).groupBy(F.col("site_county").alias("county")).agg(
        F.count(F.lit(1)).alias("tickets"), F.count_distinct("plate_state", "plate").alias("plates")
    )
    for r in exact.collect():
        g = got[r.county]
        assert g.tickets == r.tickets
        assert abs(g.approx_plates - r.plates) <= 0.05 * r.plates


def test_quantiles_within_rank_error(spark):
    got = {r.camera_id: r for r in approx.approx_mph_quantiles_by_site(spark, sf_dir(DATA)).collect()}
    t = merged_tickets(spark, sf_dir(DATA)).filter("camera_id IS NOT NULL AND mph_over IS NOT NULL")
    values = {}
    for r in t.select("camera_id", "mph_over").collect():
        values.setdefault(r.camera_id, []).append(r.mph_over)
    for cam, vals in values.items():
        n = len(vals)
        e = max(1, 0.01 * n)
        g = got[cam]
        assert g.n == n
        for q, v in [(0.5, g.p50), (0.9, g.p90)]:
            assert v in vals
            assert sum(x < v for x in vals) <= q * n + e
            assert sum(x <= v for x in vals) >= q * n - e


def test_heavy_plates_bounds(spark):
    got = {(r.plate_state, r.plate): r.est_tickets for r in approx.approx_heavy_plates(spark, sf_dir(DATA)).collect()}
    window = in_window_records(merged_tickets(spark, sf_dir(DATA)), PLATE_RULE, "2025-11-30")
    counts = {(r.plate_state, r.plate): r.c for r in window.groupBy("plate_state", "plate").agg(F.count(F.lit(1)).alias("c")).collect()}
    n = sum(counts.values())
    for key, c in counts.items():
        if c >= 0.001 * n:
            assert key in got
        if c < 0.0005 * n:
            assert key not in got
    for key, est in got.items():
        assert abs(est - counts[key]) <= 0.0005 * n


def test_audit_sample_is_repeatable_and_sized(spark):
    a = approx.audit_sample(spark, sf_dir(DATA))
    b = approx.audit_sample(spark, sf_dir(DATA))
    ids_a = sorted(r.ticket_id for r in a.select("ticket_id").collect())
    assert ids_a == sorted(r.ticket_id for r in b.select("ticket_id").collect())
    assert len(ids_a) == len(set(ids_a))
    per_county = {r.county: r.n for r in tickets_with_site(spark, sf_dir(DATA)).groupBy(F.col("site_county").alias("county")).agg(F.count(F.lit(1)).alias("n")).collect()}
    got = {r.county: r.k for r in a.groupBy("county").agg(F.count(F.lit(1)).alias("k")).collect()}
    for county, n in per_county.items():
        k = got.get(county, 0)
        assert abs(k - 0.01 * n) <= 3 * math.sqrt(0.0099 * n) + 1


def test_risk_scores_rank_future_crossings(spark):
    scores = risk.crossing_risk_scores(spark, sf_dir(DATA)).toPandas()
    assert scores.risk.between(0, 1).all()
    assert scores.license_id.is_unique
    later = driver_crossings(spark, sf_dir(DATA)).filter(
        F.col("crossing_date").between("2025-09-01", "2025-11-30")
    ).select("license_id").distinct().toPandas()
    y = scores.license_id.isin(set(later.license_id))
    ranks = scores.risk.rank()
    n1, n0 = int(y.sum()), int((~y).sum())
    auc = (ranks[y].sum() - n1 * (n1 + 1) / 2) / (n1 * n0)
    assert auc >= 0.70
