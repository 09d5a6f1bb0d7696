"""Merge properties on generated ticket versions: order-free and idempotent."""

from __future__ import annotations

import datetime as dt

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from pointwatch.operators.conform import accepted, conform_tickets
from pointwatch.operators.merge import merge_tickets
from pointwatch.sources.schemas import CAMERA_FEED

T0 = dt.datetime(2025, 6, 1, 9, 0, 0)

version = st.tuples(
    st.sampled_from(["CT1", "CT2", " ct2 ", "CT3"]),
    st.integers(min_value=0, max_value=3),
    st.sampled_from(["2025-05-01", "05/02/2025", "2025-02-30", None]),
    st.sampled_from(["ABC1", "abc1 ", "XYZ9", None]),
    st.one_of(st.none(), st.integers(min_value=0, max_value=60)),
    st.integers(min_value=0, max_value=2),
)


def _rows(vs):
    return [
        (tid, b, f"camera_update_{b}.csv", plate, "NY", "PAS", date, "10:00:00", "CAM1001", mph, 50.0,
         "img", T0 + dt.timedelta(hours=h))
        for tid, b, date, plate, mph, h in vs
    ]


@settings(max_examples=6, deadline=None)
@given(st.lists(version, min_size=1, max_size=25))
def test_merge_ignores_order_and_repeats(spark, vs):
    df = spark.createDataFrame(_rows(vs), CAMERA_FEED)
    merged = merge_tickets(accepted(conform_tickets(df)))
    shuffled = merge_tickets(accepted(conform_tickets(df.orderBy(F.rand(3)).repartition(3))))
    doubled = merge_tickets(accepted(conform_tickets(df.unionByName(df))))
    again = merge_tickets(merged)
    base = sorted(merged.collect())
    assert base == sorted(shuffled.collect()) == sorted(doubled.collect()) == sorted(again.collect())
    assert len(base) == len({r.ticket_id for r in base})
