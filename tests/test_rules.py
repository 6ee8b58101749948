"""Hand-worked cases for each rule of the build, on small made-up landings.

Dates are in 2024 unless stated. February 2024's full ISO weeks are 5-11, 12-18 and 19-25.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from carecadence.functions import dates as dates_fn
from carecadence.operators import bookings, doctors, marts, patients
from carecadence.plans.models import BookingModels

AS_OF = "2024-05-15"


def ts(month, day, hour=10, minute=0, year=2024):
    return dt.datetime(year, month, day, hour, minute)


def booking(i, created_at, doctor_id=1, patient_id=1, booked_by="Patient", source="Desktop Website", **kw):
    return dict(id=i, created_at=created_at, doctor_id=doctor_id, patient_id=patient_id,
                booked_by=booked_by, source=source, **kw)


def collect(df, *columns):
    rows = [tuple(r[c] for c in columns) for r in df.collect()]
    return sorted(rows, key=lambda row: tuple((v is not None, v) for v in row))


# -- date spine -----------------------------------------------------------------------------
def test_spine_is_empty_when_end_is_not_after_start(spark):
    assert dates_fn.date_spine(spark, "2024-02-01", "2024-02-01").count() == 0
    assert dates_fn.date_spine(spark, "2024-02-02", "2024-02-01").count() == 0


def test_february_has_21_full_week_days(spark):
    days = dates_fn.dates(spark, "2024-05-15").filter(F.col("year_month") == "2024-02-01")
    counts = dict(collect(days.groupBy("week_status").count(), "week_status", "count"))
    assert counts == {"full_week": 21, "partial_week": 8}


def test_year_end_days_of_iso_week_one_stay_in_december(spark):
    days = dates_fn.dates(spark, "2025-01-15").filter(
        F.col("date_day").isin(dt.date(2024, 12, 30), dt.date(2024, 12, 31), dt.date(2025, 1, 1))
    )
    rows = collect(days, "date_day", "year_month", "week_of_year", "week_status")
    assert rows == [
        (dt.date(2024, 12, 30), dt.date(2024, 12, 1), 1, "partial_week"),
        (dt.date(2024, 12, 31), dt.date(2024, 12, 1), 1, "partial_week"),
        (dt.date(2025, 1, 1), dt.date(2025, 1, 1), 1, "partial_week"),
    ]


def test_spine_end_follows_add_months():
    assert dates_fn.spine_end("2024-04-30") == dt.date(2024, 10, 30)
    assert dates_fn.spine_end("2024-08-31") == dt.date(2025, 2, 28)


# -- booking chains -------------------------------------------------------------------------
def test_latest_event_keeps_moved_and_unlogged_chains(spark, landing):
    rows = [booking(1, ts(1, 5)), booking(2, ts(1, 7)), booking(3, ts(1, 8)), booking(4, ts(1, 9))]
    folder = landing(bookings=rows, booking_change_log=[
        dict(original_booking_id=1, booking_id=1), dict(original_booking_id=1, booking_id=2)])
    latest = BookingModels(spark, folder, AS_OF).latest_booking_event
    assert collect(latest, "chain_id", "booking_id") == [(1, 2), (3, 3), (4, 4)]


def test_latest_event_tie_goes_to_higher_id_and_null_time_ranks_last(spark, landing):
    rows = [booking(1, ts(1, 5)), booking(2, ts(1, 5)), booking(5, ts(1, 5)), booking(6, None)]
    log = [dict(original_booking_id=1, booking_id=i) for i in (1, 2)] + [
        dict(original_booking_id=5, booking_id=i) for i in (5, 6)]
    latest = BookingModels(spark, landing(bookings=rows, booking_change_log=log), AS_OF).latest_booking_event
    assert collect(latest, "chain_id", "booking_id") == [(1, 2), (5, 5)]


def test_fact_is_a_set_and_ignores_row_order(spark, landing):
    rows = [booking(1, ts(1, 5)), booking(1, ts(1, 5), loaded_at=ts(1, 6)), booking(2, ts(1, 6))]
    log = [dict(original_booking_id=1, booking_id=1)] * 3
    fact = BookingModels(spark, landing(bookings=rows, booking_change_log=log), AS_OF).fact_bookings
    assert collect(fact, "original_booking_id", "booking_id") == [(None, 2), (1, 1)]
    assert fact.count() == 2
    reversed_fact = BookingModels(
        spark, landing(bookings=rows[::-1], booking_change_log=log), AS_OF
    ).fact_bookings
    assert collect(fact, *fact.columns) == collect(reversed_fact, *fact.columns)


def test_roles_match_without_case_but_keep_spaces(spark, landing):
    rows = [booking(i, ts(1, 5), booked_by=b) for i, b in
            enumerate(["Doctor", "doctor", "DOCTOR", "Doctor ", None, "Assistant"], start=1)]
    latest = BookingModels(spark, landing(bookings=rows), AS_OF).latest_booking_event
    assert collect(bookings.bookings_by_role(latest, "doctor"), "booking_id") == [(1,), (2,), (3,)]


# -- doctor scope and engagement -------------------------------------------------------------
def _doctor_month(spark, folder, month, **options):
    fact = BookingModels(spark, folder, AS_OF).fact_doctors_engagement_with(**options)
    row = fact.filter((F.col("doctor_id") == 1) & (F.col("booking_month") == month)).collect()
    assert len(row) == 1
    return row[0]


def _weekly_rows(start_id, weeks, per_week=5, mobile=1, booked_by="Doctor"):
    rows, i = [], start_id
    for monday in weeks:
        for k in range(per_week):
            rows.append(booking(i, ts(2, monday + k % 5), booked_by=booked_by, patient_id=100 + i,
                                source="Mobile App" if k < mobile else "Desktop Website"))
            i += 1
    return rows


def test_doctor_engaged_when_every_full_week_passes(spark, landing):
    rows = _weekly_rows(1, [5, 12, 19])
    row = _doctor_month(spark, landing(bookings=rows, doctors=[dict(id=1)]), "2024-02-01")
    assert row["is_engaged"] and row["is_first_engagement_month"]


def test_doctor_not_engaged_with_a_short_or_desktop_only_week(spark, landing):
    short = _weekly_rows(1, [5, 12]) + _weekly_rows(100, [19], per_week=4)
    assert not _doctor_month(spark, landing(bookings=short, doctors=[dict(id=1)]), "2024-02-01")["is_engaged"]
    no_mobile = _weekly_rows(1, [5, 12]) + _weekly_rows(100, [19], mobile=0)
    assert not _doctor_month(spark, landing(bookings=no_mobile, doctors=[dict(id=1)]), "2024-02-01")["is_engaged"]


def test_secretary_bookings_count_only_as_bookings(spark, landing):
    rows = _weekly_rows(1, [5, 12, 19], booked_by="Secretary")
    row = _doctor_month(spark, landing(bookings=rows, doctors=[dict(id=1)]), "2024-02-01")
    assert not row["is_engaged"]
    assert (row["total_bookings"], row["total_doctor_bookings"], row["total_patient_bookings"]) == (15, 0, 0)


def test_an_empty_full_week_fails_unless_empty_weeks_are_ignored(spark, landing):
    folder = landing(bookings=_weekly_rows(1, [5, 12]), doctors=[dict(id=1)])
    assert not _doctor_month(spark, folder, "2024-02-01")["is_engaged"]
    assert _doctor_month(spark, folder, "2024-02-01", empty_weeks_fail=False)["is_engaged"]


def test_one_partial_week_booking_is_counted_but_does_not_engage(spark, landing):
    folder = landing(bookings=[booking(1, ts(2, 1), booked_by="Doctor")], doctors=[dict(id=1)])
    row = _doctor_month(spark, folder, "2024-02-01")
    assert not row["is_engaged"] and row["total_doctor_bookings"] == 1


def test_first_engagement_is_not_repeated_after_a_lapse(spark, landing):
    jan = [booking(i, dt.datetime(2024, 1, d, 10), booked_by="Doctor", source="Mobile App")
           for i, d in enumerate([d for d in range(1, 32) if dt.date(2024, 1, d).weekday() < 5], 1)]
    mar = [booking(100 + i, dt.datetime(2024, 3, d, 10), booked_by="Doctor", source="Mobile App")
           for i, d in enumerate([d for d in range(1, 32) if dt.date(2024, 3, d).weekday() < 5], 1)]
    fact = BookingModels(spark, landing(bookings=jan + mar, doctors=[dict(id=1)]), AS_OF).fact_doctors_engagement
    rows = collect(fact.filter(F.col("booking_month") <= "2024-03-01"),
                   "booking_month", "is_engaged", "first_engagement_month", "is_first_engagement_month")
    jan1 = dt.date(2024, 1, 1)
    assert rows[-3:] == [
        (jan1, True, jan1, True),
        (dt.date(2024, 2, 1), False, None, False),
        (dt.date(2024, 3, 1), True, jan1, False),
    ]


def test_bookings_before_the_doctor_existed_are_out_of_scope(spark, landing):
    rows = [booking(1, ts(1, 31), patient_id=7), booking(2, ts(2, 2), patient_id=7)]
    folder = landing(bookings=rows, doctors=[dict(id=1, created_at=ts(2, 15))])
    flagged = BookingModels(spark, folder, AS_OF).flag_first_visit
    assert collect(flagged, "booking_id", "is_first_visit") == [(2, True)]


def test_new_patient_from_a_doctor_made_first_booking_is_not_from_the_marketplace(spark, landing):
    rows = [booking(1, ts(2, 2), patient_id=7, booked_by="Doctor"),
            booking(2, ts(2, 9), patient_id=7, booked_by="Patient")]
    counts = doctors.doctor_patient_counts(
        BookingModels(spark, landing(bookings=rows, doctors=[dict(id=1)]), AS_OF).flag_first_visit)
    assert collect(counts, "nb_of_unique_patients", "nb_of_new_patients",
                   "nb_of_new_patients_from_marketplace") == [(1, 1, 0)]


def test_canceled_latest_event_leaves_doctor_counts_but_counts_for_the_patient(spark, landing):
    rows = [booking(1, ts(2, 2), patient_id=7, canceled_at=ts(2, 3))]
    models = BookingModels(spark, landing(bookings=rows, doctors=[dict(id=1)],
                                          patients=[dict(id=7)]), AS_OF)
    assert models.doctor_booking_scope.count() == 0
    assert models.patient_booking_scope.count() == 1


def test_mart_reads_new_patients_of_the_following_month(spark):
    jan, feb = dt.date(2024, 1, 1), dt.date(2024, 2, 1)
    fact = spark.createDataFrame(
        [(1, jan, True, True, jan, 0, 0, 3, 10, 5, 5), (1, feb, False, False, None, 2, 2, 2, 2, 2, 0)],
        "doctor_id long, booking_month date, is_engaged boolean, is_first_engagement_month boolean, "
        "first_engagement_month date, nb_of_new_patients_from_marketplace long, nb_of_new_patients long, "
        "nb_of_unique_patients long, total_bookings long, total_patient_bookings long, "
        "total_doctor_bookings long",
    )
    exact = {r["booking_month"]: r for r in marts.mart_doctors_metrics_monthly(fact).collect()}
    assert exact[jan]["nb_of_new_engaged_doctors_with_1_new_patient"] == 0
    assert exact[jan]["nb_of_new_engaged_doctors_with_2_new_patients"] == 1
    assert exact[jan]["percent_of_new_engaged_doctors_with_1_new_patient"] == 0.0
    assert exact[feb]["percent_of_new_engaged_doctors_with_1_new_patient"] is None
    loose = {r["booking_month"]: r for r in marts.mart_doctors_metrics_monthly(fact, exact=False).collect()}
    assert loose[jan]["nb_of_new_engaged_doctors_with_1_new_patient"] == 1


# -- patients ---------------------------------------------------------------------------------
def _patient_rows(spark, folder):
    models = BookingModels(spark, folder, AS_OF)
    return patients.flag_rebooking(models.patient_booking_scope), models.fact_patients_engagement


def test_rebooking_gap_counts_calendar_days(spark, landing):
    rows = [booking(1, ts(1, 1), patient_id=7), booking(2, ts(1, 31), patient_id=7),
            booking(3, ts(3, 1, 23), patient_id=8), booking(4, ts(4, 1, 1), patient_id=8)]
    flagged, _ = _patient_rows(spark, landing(bookings=rows, patients=[dict(id=7), dict(id=8)]))
    assert collect(flagged, "booking_id", "is_rebooking") == [(1, False), (2, True), (3, False), (4, False)]


def test_same_day_bookings_are_rebookings(spark, landing):
    rows = [booking(1, ts(1, 1, 9), patient_id=7), booking(2, ts(1, 1, 9), patient_id=7)]
    flagged, _ = _patient_rows(spark, landing(bookings=rows, patients=[dict(id=7)]))
    assert collect(flagged, "booking_id", "is_rebooking") == [(1, False), (2, True)]


def test_patient_engagement_needs_two_consecutive_busy_months(spark, landing):
    rows = [booking(1, ts(1, 3), patient_id=7), booking(2, ts(1, 20), patient_id=7),
            booking(3, ts(2, 3), patient_id=7, source="Mobile App"), booking(4, ts(2, 20), patient_id=7),
            booking(5, ts(1, 3), patient_id=8), booking(6, ts(1, 20), patient_id=8),
            booking(7, ts(3, 3), patient_id=8, source="Mobile App"),
            booking(8, ts(3, 20), patient_id=8, source="Mobile App")]
    _, fact = _patient_rows(spark, landing(bookings=rows, patients=[dict(id=7), dict(id=8)]))
    engaged = collect(fact.filter("is_engaged"), "patient_id", "booking_month")
    assert engaged == [(7, dt.date(2024, 2, 1))]


def test_patient_mart_ratio_to_other_bookings(spark):
    fact = spark.createDataFrame(
        [(1, dt.date(2024, 1, 1), True, 4, 3, False), (1, dt.date(2024, 2, 1), False, 3, 3, False)],
        "patient_id long, booking_month date, is_rebooking boolean, total_bookings long, "
        "mobile_bookings long, is_engaged boolean",
    )
    rows = {r["booking_month"]: r for r in marts.mart_patients_metrics_monthly(fact).collect()}
    assert rows[dt.date(2024, 1, 1)]["percent_mobile_to_others"] == 300.0
    assert rows[dt.date(2024, 1, 1)]["rebooking_rate"] == 100.0
    assert rows[dt.date(2024, 2, 1)]["percent_mobile_to_others"] is None
