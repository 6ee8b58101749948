"""Calendars, sittings and doctors' records on small made-up bookings."""

from __future__ import annotations

import datetime as dt

import pytest

from carecadence.operators import quality, reports
from carecadence.plans import builds, jobs
from carecadence.plans.models import BookingModels
from carecadence.sources.store import TableStore

DAY = dt.datetime(2024, 3, 4)  # a Monday


def at(hour, minute=0, day=0):
    return DAY + dt.timedelta(days=day, hours=hour, minutes=minute)


def booked(i, start, end, **others):
    return {"id": i, "start_at": start, "end_at": end, "created_at": at(0, day=-5), "canceled_at": None, "patient_id": 1, **others}


def test_touching_appointments_are_no_double_booking(spark, landing):
    rows = [
        booked(1, at(9), at(10)), booked(2, at(10), at(11)),
        booked(3, at(23, 30, 1), at(1, 0, 2)), booked(4, at(23), at(23, 45, 1)), booked(5, at(23, 40, 1), at(0, 30, 2)),
        booked(6, at(9), at(11), canceled_at=at(1)), booked(7, at(9), at(9)), booked(8, at(9), at(10), calendar_id=None),
    ]
    got = {r.day.day: (r.double_booked_minutes, r.peak_appointments) for r in jobs.double_booked_calendars(spark, landing(bookings=rows)).collect()}
    assert got == {5: (30.0, 3), 6: (30.0, 2)}


def test_a_slot_is_refilled_by_later_overlapping_bookings_only(spark, landing):
    gone = at(0, day=-2)
    rows = [
        booked(1, at(9), at(10), canceled_at=gone), booked(2, at(9, 59), at(11), created_at=at(0, day=-1)),
        booked(3, at(12), at(13), canceled_at=gone), booked(4, at(13), at(14), created_at=at(0, day=-1)), booked(5, at(12), at(13)),
        booked(6, at(15), at(16), canceled_at=gone), booked(7, at(15), at(16), created_at=at(0, day=-1), calendar_id=2),
    ]
    row = jobs.canceled_slot_refill(spark, landing(bookings=rows)).first()
    assert tuple(row)[1:3] == (3, 1) and row.refill_percent == pytest.approx(100 / 3)


def test_utilization_counts_overlapping_times_once(spark, landing):
    slots = """[{"weekday": 1, "start": "09:00", "end": "11:00", "duration": 60}, {"weekday": 1, "start": "10:00", "end": "12:00"},
        {"weekday": 8, "start": "09:00", "end": "11:00"}, {"weekday": 2, "start": "11:00", "end": "09:00"},
        {"weekday": 2, "start": "25:00", "end": "26:00"}, {"start": "09:00", "end": "11:00"}]"""
    calendars = [{"id": 1, "slots": slots}, {"id": 2, "slots": "[{broken"}, {"id": 3, "slots": None, "created_at": at(0, day=2)}]
    rows = [booked(1, at(8), at(10)), booked(2, at(9), at(10)), booked(3, at(23, 0, 6), at(1, 0, 7)), booked(4, at(9), at(10), calendar_id=2)]
    folder = landing(bookings=rows, calendars=calendars)
    got = {(r.calendar_id, r.week_start): tuple(r)[2:] for r in jobs.calendar_slot_utilization(spark, folder).collect()}
    monday = DAY.date()
    assert got[1, monday] == (180.0, 180.0, 60.0, pytest.approx(100 / 3))
    assert got[1, monday + dt.timedelta(7)] == (180.0, 60.0, 0.0, 0.0)
    assert got[2, monday] == (0.0, 60.0, 0.0, None)
    assert min(week for calendar, week in got if calendar == 3) == monday
    assert max(week for _, week in got) == dt.date(2025, 7, 14)

    free = jobs.open_appointment_slots(spark, landing(bookings=[booked(1, dt.datetime(2025, 1, 6, 9, 30), dt.datetime(2025, 1, 6, 10))], calendars=calendars))
    first = sorted(r.start_at for r in free.collect())[:2]
    assert first == [dt.datetime(2025, 1, 6, 10), dt.datetime(2025, 1, 13, 9)]


def test_half_an_hour_ends_a_sitting(spark):
    minutes = [0, 29, 58, 88, 118.5]
    rows = [(1, i, i % 2, at(23, 0) + dt.timedelta(minutes=m), i == 3) for i, m in enumerate(minutes)] + [(1, 9, None, at(23), True)]
    flagged = spark.createDataFrame(rows, "patient_id long, booking_id long, doctor_id long, created_at timestamp_ntz, is_rebooking boolean")
    got = [tuple(r)[3:] for r in reports.patient_booking_sessions(flagged).orderBy("session_start").collect()]
    assert got == [(4, 2, False), (1, 1, True), (1, 1, False)]


def test_bookings_keep_the_record_of_their_time(spark, landing):
    doctors = [{"id": 1, "city": "old", "updated_at": at(0)}, {"id": 1, "city": "new", "updated_at": at(0, day=10)}, {"id": 2, "city": "only", "updated_at": None}]
    made = [(1, at(0, day=-1)), (1, at(0)), (1, at(0, day=10)), (2, at(0)), (3, at(0)), (None, at(0)), (1, None)]
    rows = [{"id": i, "doctor_id": doctor, "created_at": created} for i, (doctor, created) in enumerate(made)]
    got = jobs.bookings_with_doctor_record(spark, landing(bookings=rows, doctors=doctors)).orderBy("booking_id").collect()
    assert [(r.city, r.is_record_of_time) for r in got] == [
        ("old", False), ("old", True), ("new", True), ("only", True), (None, None), (None, None), (None, None),
    ]


def test_week_cut_by_the_end_of_the_spine_is_partial(spark, landing):
    # The spine of a run on 15 January 2025 ends on Monday, 14 July.
    rows = [{"id": i, "booked_by": "Doctor", "created_at": dt.datetime(2025, 7, day)} for i, day in enumerate((7, 14))]
    weekly = jobs.weekly_doctor_bookings(spark, landing(bookings=rows, doctors=[{"id": 1}]))
    assert {r.week_of_year: r.week_status for r in weekly.collect()} == {28: "full_week", 29: "partial_week"}


def test_rows_that_differ_by_a_microsecond_are_repeated_ids(spark, landing):
    rows = [{"id": 1, "created_at": at(9)}, {"id": 1, "created_at": at(9) + dt.timedelta(microseconds=1)}, {"id": 2}, {"id": 2}]
    m = BookingModels(spark, landing(bookings=rows), "2025-01-15").raw
    found = quality.validate_booking_events(m.bookings, m.external_bookings, m.doctors, m.patients, m.calendars)
    assert [r.id for r in found.filter("rule = 'repeated_id'").collect()] == [1, 1]


def test_data_tests_and_dictionary_read_the_stored_tables(spark, landing, tmp_path):
    store = TableStore(spark, str(tmp_path / "a store, 1"))
    models = BookingModels(spark, landing(bookings=[{"id": 1, "patient_id": 1}], doctors=[{"id": 1}], patients=[{"id": 1}], calendars=[{"id": 1}]), "2024-04-15")
    before = {r.test: r.failures for r in builds.data_test_run(store, models).collect()}
    assert not any(before.values())
    # Damage that only the stored table has: a doctor that was stored twice.
    doctors = store.read("core/dim_doctors")
    store.append_batch(doctors, "core/dim_doctors", "again")
    after = {r.test: r.failures for r in builds.data_test_run(store, models).collect()}
    assert {test for test, failures in after.items() if failures} == {"dim_doctors.doctor_id.key"}

    rows = builds.data_dictionary(store, models).collect()
    assert all(r.description.strip() for r in rows)
    assert {(r.column_name, r.data_type, r.row_count, r.null_count) for r in rows if r.relation == "dim_doctors"} >= {
        ("doctor_id", "bigint", 2, 0), ("specializations", "array<string>", 2, 0),
    }
    assert {r.column_name: r.null_count for r in rows if r.relation == "fact_bookings"}["created_at"] == 1
    assert spark.table("core.dim_doctors").count() == 2


def test_open_slots_are_moved_before_they_are_laid_out(spark, landing):
    slots = '[{"weekday": 1, "start": "09:00", "end": "11:00", "duration": 60}]'
    open_slots = jobs.open_appointment_slots(spark, landing(calendars=[{"id": 1, "slots": slots, "status": "enable"}]))
    plan = open_slots._jdf.queryExecution().executedPlan().toString()
    exchanges = [line for line in plan.splitlines() if "Exchange hashpartitioning(calendar_id" in line]
    assert exchanges and not any("start_at" in line for line in exchanges)
