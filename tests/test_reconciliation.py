"""Reconciliation of the booking feeds with the change log."""

from __future__ import annotations

from carecadence.operators.quality import unlogged_booking_events


def test_unlogged_and_unknown_events(spark):
    feed = spark.createDataFrame([(1,), (1,), (2,), (None,)], "id long")
    external = spark.createDataFrame([(3,), (2,)], "id long")
    log = spark.createDataFrame([(2,), (4,), (4,), (None,)], "booking_id long")
    got = unlogged_booking_events(feed, external, log)
    want = [(1, "not_logged"), (3, "not_logged"), (4, "unknown_event"), (None, "not_logged"), (None, "unknown_event")]
    assert sorted(map(tuple, got.collect()), key=str) == sorted(want, key=str)


def test_ids_are_exchanged_before_they_are_folded(spark):
    ids = spark.range(10).toDF("id")
    plan = unlogged_booking_events(ids, ids, ids.toDF("booking_id"))._jdf.queryExecution().sparkPlan().toString()
    assert "Aggregate" not in plan[plan.index("Exchange") :]
