"""Joins whose hot keys are split: same rows as the plain join, and one key in several tasks."""

from __future__ import annotations

import datetime as dt

import pytest

from carecadence.operators import doctors, patients, scope, skew


def _big(spark):
    # Made-up events: id 1 is a busy account, 2 and 3 are quiet, 9 has no entity row, and some
    # rows have no id at all; two rows of id 1 are exact repeats.
    rows = ([(1, i) for i in range(40)] + [(1, 0), (2, 100), (3, 101), (3, 102), (9, 103),
                                           (None, 104), (None, 105)])
    return spark.createDataFrame(rows, "doctor_id bigint, booking_id bigint")


def _small(spark):
    return spark.createDataFrame([(1, "a"), (2, "b"), (3, "c"), (4, "d")],
                                 "doctor_id bigint, label string")


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_splittable_join_returns_exactly_the_plain_join(spark, how):
    big, small = _big(spark), _small(spark)
    plain = big.join(small, "doctor_id", how)
    got = skew.splittable_join(big, small, "doctor_id", how)
    assert got.columns == plain.columns
    assert sorted(got.collect(), key=str) == sorted(plain.collect(), key=str)


def test_splittable_join_on_two_key_columns(spark):
    # Made-up rows: patient 5 books 30 times on one day, once on another.
    day, other = dt.date(2024, 3, 1), dt.date(2024, 3, 2)
    rows = spark.createDataFrame(
        [(5, day, i) for i in range(30)] + [(5, other, 99), (6, day, 100), (None, day, 101)],
        "patient_id bigint, _day date, booking_id bigint",
    )
    days = spark.createDataFrame([(5, day, "a"), (5, other, "b"), (6, day, "c")],
                                 "patient_id bigint, _day date, summary string")
    plain = rows.join(days, ["patient_id", "_day"])
    got = skew.splittable_join(rows, days, ["patient_id", "_day"])
    assert got.columns == plain.columns
    assert sorted(got.collect()) == sorted(plain.collect())


@pytest.fixture
def small_partitions(spark):
    """Thresholds at which a few thousand rows count as a skewed partition; no broadcast joins."""
    values = {
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.adaptive.autoBroadcastJoinThreshold": "-1",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "16k",
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "16k",
        "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "2",
    }
    before = {k: spark.conf.get(k, None) for k in values}
    for k, v in values.items():
        spark.conf.set(k, v)
    yield
    for k, v in before.items():
        if v is None:
            spark.conf.unset(k)
        else:
            spark.conf.set(k, v)


@pytest.mark.parametrize("key", ["doctor_id", "patient_id"])
def test_the_bookings_of_a_busy_account_are_split_over_tasks(spark, small_partitions, key):
    # Made-up bookings: account 7 holds nearly all of them.
    day = "timestamp_ntz'2024-03-01 10:00:00'"
    latest = spark.range(0, 60_000, numPartitions=8).selectExpr(
        "id AS chain_id", "id AS booking_id", "IF(id % 50 = 0, id, 7) AS doctor_id",
        "IF(id % 50 = 0, id, 7) AS patient_id", f"{day} AS created_at", "'Mobile App' AS source",
        "'Patient' AS booked_by", "CAST(NULL AS timestamp_ntz) AS canceled_at",
    )
    entities = spark.range(60_000).selectExpr("id", f"{day} AS created_at")
    build = scope.doctor_booking_scope if key == "doctor_id" else scope.patient_booking_scope
    rows = build(latest, entities, "2025-01-15")
    assert len(rows.collect()) == 60_000
    assert "skew=true" in rows._jdf.queryExecution().executedPlan().toString()


def test_patient_months_are_not_shuffled(spark):
    # Made-up patients: 1 books in three months, of which two follow each other; 2 never books.
    created = dt.datetime(2024, 10, 5)
    people = spark.createDataFrame([(1, created), (2, created)], "id bigint, created_at timestamp_ntz")
    october, november, january = dt.date(2024, 10, 1), dt.date(2024, 11, 1), dt.date(2025, 1, 1)
    activity = spark.createDataFrame(
        [(1, october, 2, 2, False), (1, november, 3, 1, True), (1, january, 2, 1, False)],
        "patient_id bigint, booking_month date, total_bookings bigint, mobile_bookings bigint, is_rebooking boolean",
    )
    months = patients.patient_month_engaged(scope.entity_calendar(people, "patient_id", "2025-01-15"), activity)
    above_the_grid, found, _ = months._jdf.queryExecution().executedPlan().toString().partition("Generate explode")
    assert found and "Exchange" not in above_the_grid and "Sort" not in above_the_grid
    rows = {(r.patient_id, r.booking_month): tuple(r)[2:] for r in months.collect()}
    assert len(rows) == 2 * 10
    assert {key: row for key, row in rows.items() if row != (0, 0, False, False)} == {
        (1, october): (2, 2, False, False),
        (1, november): (3, 1, True, True),
        (1, january): (2, 1, False, False),
    }


def test_doctor_patient_weeks_sort_the_bookings_once(spark):
    # Made-up bookings: a patient books twice in one week, in the second case through the app.
    monday, tuesday = dt.datetime(2024, 3, 4, 9), dt.datetime(2024, 3, 5, 9)
    march = dt.date(2024, 3, 1)
    rows = spark.createDataFrame(
        [(1, 1, 7, 5, monday, "Phone", "Patient", march), (2, 2, 7, 5, tuesday, "Mobile App", "doctor", march)],
        "chain_id bigint, booking_id bigint, doctor_id bigint, patient_id bigint, created_at timestamp_ntz, "
        "source string, booked_by string, booking_month date",
    )
    weeks = doctors.doctor_patient_weeks(rows)
    plan = weeks._jdf.queryExecution().executedPlan().toString()
    assert plan.count("Exchange") == 1 and plan.count("Sort [") == 1
    assert [tuple(r) for r in weeks.collect()] == [
        (7, 5, march, 10, 2, 1, 1, 1, monday.date(), (monday, 1, 1, march, True))
    ]
