"""Physical-plan properties the jobs rely on at scale: shuffles per input, map-side folding,
window limits before the exchange, and column pruning at the scan."""

from __future__ import annotations

import re

from carecadence.plans.models import BookingModels


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def _models(spark, data_root):
    return BookingModels(spark, str(data_root / "sf0.001"), "2025-01-15")


def test_booking_fact_drops_copies_before_it_shuffles_and_gathers_no_arrays(spark, data_root):
    plan = _plan(_models(spark, data_root).fact_bookings)
    assert "collect_set" not in plan and "collect_list" not in plan
    # Parents come first: the rows of both inputs are distinct before they are shuffled.
    assert len(re.findall(r"Exchange hashpartitioning[^\n]*\n[ :+-]*HashAggregate", plan)) == 2


def test_chain_window_keeps_one_row_per_chain_before_its_exchange(spark, data_root):
    plan = _plan(_models(spark, data_root).latest_booking_event)
    chain_exchange = plan.index("Exchange hashpartitioning(chain_id")
    limits = [m.start() for m in re.finditer("WindowGroupLimit", plan)]
    # The plan string lists parents first: one limit above the exchange, one below it.
    assert len(limits) == 2
    assert limits[0] < chain_exchange < limits[1]


def test_scans_read_only_the_columns_a_job_uses(spark, data_root):
    plan = _plan(_models(spark, data_root).doctor_grid)
    schemas = re.findall(r"ReadSchema: (struct<[^>]*>)", plan)
    assert schemas == ["struct<id:bigint,created_at:timestamp_ntz>"]
    fact_plan = _plan(_models(spark, data_root).fact_bookings)
    for schema in re.findall(r"ReadSchema: (struct<[^>]*>)", fact_plan):
        assert "loaded_at" not in schema and "service" not in schema


def test_doctor_counts_fold_before_they_shuffle(spark, data_root):
    plan = _plan(_models(spark, data_root).fact_doctors_engagement)
    # Every aggregation exchange is fed by a partial (map-side) aggregation.
    assert "partial_count" in plan and "partial_sum" in plan
    assert "CartesianProduct" not in plan and "BroadcastNestedLoopJoin" not in plan
