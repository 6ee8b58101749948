"""The nightly build over several days. Bookings are made up."""

import datetime as dt

from carecadence.plans import builds, loads, restatement
from carecadence.plans.models import BookingModels
from carecadence.settings import run_as_of, run_now
from carecadence.sources.store import TableStore


def test_later_builds_pick_up_new_events_and_a_refresh_applies_cancellations(spark, landing, tmp_path):
    day = dt.datetime(2024, 3, 1)
    first = {"id": 1, "patient_id": 1, "created_at": day}
    second = {"id": 2, "patient_id": 1, "created_at": day + dt.timedelta(days=1)}
    entities = {"doctors": [{"id": 1}], "patients": [{"id": 1}], "calendars": [{"id": 1, "doctor_id": 1}]}
    store = TableStore(spark, str(tmp_path / "store"))

    def build(*bookings, **options):
        builds.full_build(spark, landing(bookings=list(bookings), **entities), store, "2024-04-15", **options)
        return {r.booking_id: r.status for r in store.read("core/fact_bookings").collect()}

    assert build(first) == {1: "booked"}
    assert build(first, second) == {1: "booked", 2: "booked"}
    canceled = {**first, "status": "canceled"}
    assert build(canceled, second) == {1: "booked", 2: "booked"}
    assert build(canceled, second, full_refresh=True) == {1: "canceled", 2: "booked"}


def test_without_pinned_dates_jobs_run_for_today_and_find_old_sources_stale(spark, landing, monkeypatch):
    pinned = {name: spark.conf.get(name) for name in ("carecadence.as_of", "carecadence.now")}
    monkeypatch.delenv("CARECADENCE_AS_OF", raising=False)
    monkeypatch.delenv("CARECADENCE_NOW", raising=False)
    loaded = dt.datetime.now(dt.timezone.utc).replace(tzinfo=None)
    folder = landing(
        bookings=[{"id": 1, "loaded_at": loaded - dt.timedelta(hours=1)}],
        external_bookings=[{"id": 2, "loaded_at": loaded - dt.timedelta(hours=25)}],
    )
    try:
        for name in pinned:
            spark.conf.unset(name)
        assert dt.date.fromisoformat(run_as_of(spark)) >= loaded.date()
        assert dt.datetime.fromisoformat(run_now(spark)) >= loaded
        fresh = {r["source"]: r["is_fresh"] for r in builds.source_freshness_run(spark, folder).collect()}
    finally:
        for name, value in pinned.items():
            spark.conf.set(name, value)
    assert fresh["bookings"] and not fresh["external_bookings"]


def test_a_refresh_restates_figures_of_bookings_canceled_late(spark, landing, tmp_path):
    day = dt.datetime(2024, 3, 4, 9)
    entities = {"doctors": [{"id": 1}], "patients": [{"id": 1}, {"id": 2}], "calendars": [{"id": 1, "doctor_id": 1}]}
    first = {"id": 1, "patient_id": 1, "created_at": day, "source": "Mobile App"}
    again = {"id": 2, "patient_id": 1, "created_at": day + dt.timedelta(days=3)}
    store = TableStore(spark, str(tmp_path / "store"))

    def build(name, *bookings, **options):
        restatement.audited_build(spark, landing(bookings=list(bookings), **entities), store, name, "2024-04-15", **options)

    build("monday", first)
    build("tuesday", {**first, "source": "Website"}, again)
    build("refresh", {**first, "source": "Website"}, again, full_refresh=True)
    rows = restatement.restated_figures(store, ["monday", "tuesday", "refresh"]).filter("booking_month = '2024-03-01'").collect()
    found = {r.metric: tuple(r)[3:] for r in rows if r.mart == "mart_patients_metrics_monthly"}
    assert found["mobile_bookings"] == (1.0, 1.0, 0.0, True)
    assert found["other_bookings"] == (0.0, 1.0, 2.0, True)
    assert found["total_patients"] == (2.0, 2.0, 2.0, False)
    assert found["rebooking_patients"] == (0.0, 1.0, 1.0, False)
    tests = store.read(restatement.TESTS_TABLE)
    assert {r.build: r["count"] for r in tests.groupBy("build").count().collect()} == dict.fromkeys(("monday", "tuesday", "refresh"), 20)


def test_a_daily_load_joins_only_new_events(spark, landing, tmp_path):
    day = dt.datetime(2024, 3, 1)
    old, new = {"id": 1, "created_at": day}, {"id": 2, "created_at": day, "status": "moved"}
    folder = landing(bookings=[old, new, new], booking_change_log=[{"original_booking_id": 1, "booking_id": i} for i in (1, 2)])
    models = BookingModels(spark, folder, "2024-04-15")
    feeds = (models.staged_bookings, models.staged_external_bookings, models.staged_change_log)
    stored = models.fact_bookings.filter("booking_id = 1")
    rows = loads.unseen_fact_rows(stored, *feeds)
    assert [(r.original_booking_id, r.booking_id, r.status) for r in rows.collect()] == [(1, 2, "moved")]
    plan = rows._jdf.queryExecution().executedPlan().toString()
    # Parents come first: every scan is reduced to the new ids before anything is shuffled.
    assert plan.count("BroadcastHashJoin") >= 2 and plan.rindex("LeftSemi") > plan.rindex("Exchange hashpartitioning")
