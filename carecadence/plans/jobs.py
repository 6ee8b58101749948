"""Job entry points: one function per job, each taking a Spark session and a landing folder.

These are what a scheduler calls. Each builds the model graph over the folder (reporting date
from the session's ``carecadence.as_of``, check time from ``carecadence.now``), runs one job and
returns its result as a DataFrame; jobs that store tables write them to the session's table
store and return what they read back.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession

from carecadence.functions.dates import as_date
from carecadence.functions.predicates import ACCEPTED_BOOKED_BY
from carecadence.operators import bookings, calendars, doctors, identities, marts, patients, quality, reports, staging
from carecadence.plans import builds, loads
from carecadence.plans.models import BookingModels
from carecadence.settings import run_now
from carecadence.sources.raw import RawSources, scan_source
from carecadence.sources.store import TableStore, publish_view


def _models(spark: SparkSession, source_dir: str) -> BookingModels:
    return BookingModels(spark, source_dir)


def _store(spark: SparkSession, source_dir: str) -> TableStore:
    return TableStore.for_sources(spark, source_dir)


# -- sources and staging ---------------------------------------------------------------------
def scan_bookings(spark: SparkSession, source_dir: str) -> DataFrame:
    """The marketplace booking feed as landed, with its declared schema."""
    return scan_source(spark, source_dir, "bookings")


def stage_bookings(spark: SparkSession, source_dir: str) -> DataFrame:
    """The marketplace booking feed staged: ``id`` renamed to ``booking_id``, the load time
    dropped, every row kept."""
    return _models(spark, source_dir).staged_bookings


def stage_change_log(spark: SparkSession, source_dir: str) -> DataFrame:
    """The change log staged: each event id with the root event of its chain, every row kept."""
    return _models(spark, source_dir).staged_change_log


def stage_doctors(spark: SparkSession, source_dir: str) -> DataFrame:
    """Landed doctors under their staged column names; repeated ids kept."""
    return _models(spark, source_dir).staged_doctors


def stage_patients(spark: SparkSession, source_dir: str) -> DataFrame:
    """Landed patients under their staged column names; repeated ids kept."""
    return _models(spark, source_dir).staged_patients


def stage_addresses(spark: SparkSession, source_dir: str) -> DataFrame:
    """Landed addresses, the seven staged columns."""
    return _models(spark, source_dir).staged_addresses


def stage_calendars(spark: SparkSession, source_dir: str) -> DataFrame:
    """Landed calendars with ``id`` renamed to ``calendar_id``; slot templates stay JSON text."""
    return _models(spark, source_dir).staged_calendars


def publish_staged_doctors(spark: SparkSession, source_dir: str) -> DataFrame:
    """Staged doctors exposed as a view under a fresh name and read back by that name."""
    name = f"stg_doctors_{uuid.uuid4().hex[:8]}"
    return publish_view(_models(spark, source_dir).staged_doctors, name)


def write_staged_patients(spark: SparkSession, source_dir: str) -> DataFrame:
    """Staged patients stored as a fresh table with table and column descriptions, read back."""
    description, comments = staging.DIMENSION_DESCRIPTIONS["dim_patients"]
    name = f"staging/stg_patients_{uuid.uuid4().hex[:8]}"
    return _store(spark, source_dir).overwrite(
        _models(spark, source_dir).staged_patients, name, description, comments
    )


# -- dimensions ------------------------------------------------------------------------------
def _dimension(spark: SparkSession, source_dir: str, name: str) -> DataFrame:
    return builds.store_dimension(_store(spark, source_dir), _models(spark, source_dir), name)


def dim_doctors(spark: SparkSession, source_dir: str) -> DataFrame:
    """The doctor dimension, stored with its descriptions and read back."""
    return _dimension(spark, source_dir, "dim_doctors")


def dim_patients(spark: SparkSession, source_dir: str) -> DataFrame:
    """The patient dimension, stored with its descriptions and read back."""
    return _dimension(spark, source_dir, "dim_patients")


def dim_addresses(spark: SparkSession, source_dir: str) -> DataFrame:
    """The address dimension, stored with its descriptions and read back."""
    return _dimension(spark, source_dir, "dim_addresses")


def dim_calendars(spark: SparkSession, source_dir: str) -> DataFrame:
    """The calendar dimension, stored with its descriptions and read back."""
    return _dimension(spark, source_dir, "dim_calendars")


# -- booking fact and chains -----------------------------------------------------------------
def union_booking_feeds(spark: SparkSession, source_dir: str) -> DataFrame:
    """Both staged booking feeds as one relation; duplicates kept."""
    return _models(spark, source_dir).union_booking_feeds


def attach_lineage(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every staged event of both feeds left-joined to its chain root in the change log."""
    m = _models(spark, source_dir)
    return bookings.attach_lineage(m.union_booking_feeds, m.staged_change_log)


def fact_bookings(spark: SparkSession, source_dir: str) -> DataFrame:
    """The booking fact over all landed rows, stored (replacing the stored fact) and read back."""
    m = _models(spark, source_dir)
    return loads.full_refresh_booking_fact(
        _store(spark, source_dir), m.staged_bookings, m.staged_external_bookings, m.staged_change_log
    )


def full_refresh_booking_fact(spark: SparkSession, source_dir: str) -> DataFrame:
    """The booking fact rebuilt from every landed row, whatever the stored table holds."""
    return fact_bookings(spark, source_dir)


def latest_booking_event(spark: SparkSession, source_dir: str) -> DataFrame:
    """The newest event of every booking chain, with its chain id."""
    return _models(spark, source_dir).latest_booking_event


def active_bookings(spark: SparkSession, source_dir: str) -> DataFrame:
    """Latest chain events without a cancellation time."""
    return _models(spark, source_dir).active_bookings


def doctor_made_bookings(spark: SparkSession, source_dir: str) -> DataFrame:
    """Latest booking events made by doctors."""
    return bookings.bookings_by_role(_models(spark, source_dir).latest_booking_event, "doctor")


def booking_chain_summary(spark: SparkSession, source_dir: str) -> DataFrame:
    """One row per booking chain: its events, first and last creation, latest event and status."""
    return bookings.booking_chain_summary(_models(spark, source_dir).fact_bookings)


def dedupe_booking_events(spark: SparkSession, source_dir: str) -> DataFrame:
    """The last delivery of every (feed, id) of the raw feeds, with its number of copies."""
    raw = RawSources(spark, source_dir)
    return bookings.dedupe_booking_events(raw.bookings, raw.external_bookings)


# -- scopes and flags ------------------------------------------------------------------------
def doctor_booking_scope(spark: SparkSession, source_dir: str) -> DataFrame:
    """Active latest events that count toward their doctor's monthly figures."""
    return _models(spark, source_dir).doctor_booking_scope


def patient_booking_scope(spark: SparkSession, source_dir: str) -> DataFrame:
    """Patient-made latest events that count toward their patient's monthly figures."""
    return _models(spark, source_dir).patient_booking_scope


def flag_first_visit(spark: SparkSession, source_dir: str) -> DataFrame:
    """Doctor scope rows, flagged on each patient's first booking with the doctor."""
    return _models(spark, source_dir).flag_first_visit


def flag_rebooking(spark: SparkSession, source_dir: str) -> DataFrame:
    """Patient scope rows, flagged when made at most 30 days after the patient's previous
    booking."""
    return _models(spark, source_dir).flag_rebooking


# -- doctor engagement -----------------------------------------------------------------------
def doctor_calendar(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every doctor paired with every month from its creation month to the spine's end."""
    return _models(spark, source_dir).doctor_grid


def weekly_doctor_bookings(spark: SparkSession, source_dir: str) -> DataFrame:
    """Doctor-made bookings per doctor, month and ISO week, with the week's full or partial
    status."""
    return _models(spark, source_dir).weekly_doctor_bookings


def doctor_month_engaged(spark: SparkSession, source_dir: str) -> DataFrame:
    """Whether each doctor-month of the grid is engaged: every full week meets the weekly
    minimums."""
    return _models(spark, source_dir).doctor_month_engaged()


def first_engagement_month(spark: SparkSession, source_dir: str) -> DataFrame:
    """Each engaged doctor-month with the doctor's first engaged month."""
    return _models(spark, source_dir).first_engagement_month


def doctor_patient_counts(spark: SparkSession, source_dir: str) -> DataFrame:
    """Distinct, new and new-from-marketplace patients per doctor-month with bookings."""
    return doctors.doctor_patient_counts(_models(spark, source_dir).flag_first_visit)


def doctor_booking_counts(spark: SparkSession, source_dir: str) -> DataFrame:
    """All, patient-made and doctor-made bookings per doctor-month with bookings."""
    return doctors.doctor_booking_counts(_models(spark, source_dir).doctor_booking_scope)


def doctor_counts_on_grid(spark: SparkSession, source_dir: str) -> DataFrame:
    """Doctor booking counts on the full doctor-month grid, zero in idle months."""
    m = _models(spark, source_dir)
    return doctors.fill_idle_periods(m.doctor_grid, doctors.doctor_booking_counts(m.doctor_booking_scope))


def engagement_on_grid(spark: SparkSession, source_dir: str) -> DataFrame:
    """Engagement flags on the full doctor-month grid, false in unmatched months."""
    m = _models(spark, source_dir)
    return doctors.attach_engagement(m.doctor_grid, m.first_engagement_month)


def fact_doctors_engagement(spark: SparkSession, source_dir: str) -> DataFrame:
    """The doctor-month fact, stored and read back."""
    description, comments = doctors.FACT_DESCRIPTION
    return _store(spark, source_dir).overwrite(
        _models(spark, source_dir).fact_doctors_engagement,
        builds.TABLES["fact_doctors_engagement"],
        description,
        comments,
    )


def next_month_metrics(spark: SparkSession, source_dir: str) -> DataFrame:
    """Each doctor-month beside the same doctor's new-patient counts one month later."""
    return doctors.next_month_metrics(_models(spark, source_dir).fact_doctors_engagement)


def mart_doctors_metrics_monthly(spark: SparkSession, source_dir: str) -> DataFrame:
    """The doctor KPI mart, stored and read back."""
    description, comments = marts.DOCTOR_MART_DESCRIPTION
    return _store(spark, source_dir).overwrite(
        _models(spark, source_dir).mart_doctors_metrics_monthly,
        builds.TABLES["mart_doctors_metrics_monthly"],
        description,
        comments,
    )


def mart_doctors_metrics_literal(spark: SparkSession, source_dir: str) -> DataFrame:
    """The doctor KPI mart read literally: same-month new patients, at-least comparisons, empty
    weeks ignored."""
    return _models(spark, source_dir).mart_doctors_metrics_literal


def doctor_metrics_build(spark: SparkSession, source_dir: str) -> DataFrame:
    """The doctor fact stored, then the doctor mart built from the stored fact and stored."""
    return builds.doctor_metrics_build(_store(spark, source_dir), _models(spark, source_dir))


def approx_doctor_unique_patients(spark: SparkSession, source_dir: str) -> DataFrame:
    """Estimated distinct patients per doctor-month, from HyperLogLog sketches."""
    return _models(spark, source_dir).approx_doctor_unique_patients


# -- patient engagement ----------------------------------------------------------------------
def patient_month_activity(spark: SparkSession, source_dir: str) -> DataFrame:
    """Bookings, Mobile App bookings and rebooking per patient-month with bookings."""
    return _models(spark, source_dir).patient_month_activity


def patient_month_engaged(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every patient-month of the grid with its bookings and whether the patient was engaged."""
    return _models(spark, source_dir).patient_month_engaged.select(
        "patient_id", "booking_month", "total_bookings", "mobile_bookings", "is_engaged"
    )


def fact_patients_engagement(spark: SparkSession, source_dir: str) -> DataFrame:
    """The patient-month fact, stored and read back."""
    description, comments = patients.FACT_DESCRIPTION
    return _store(spark, source_dir).overwrite(
        _models(spark, source_dir).fact_patients_engagement,
        builds.TABLES["fact_patients_engagement"],
        description,
        comments,
    )


def mart_patients_metrics_monthly(spark: SparkSession, source_dir: str) -> DataFrame:
    """The patient KPI mart, stored and read back."""
    description, comments = marts.PATIENT_MART_DESCRIPTION
    return _store(spark, source_dir).overwrite(
        _models(spark, source_dir).mart_patients_metrics_monthly,
        builds.TABLES["mart_patients_metrics_monthly"],
        description,
        comments,
    )


def patient_metrics_build(spark: SparkSession, source_dir: str) -> DataFrame:
    """The patient fact stored, then the patient mart built from the stored fact and stored."""
    return builds.patient_metrics_build(_store(spark, source_dir), _models(spark, source_dir))


def monthly_rebooking_share(spark: SparkSession, source_dir: str) -> DataFrame:
    """Share of registered patients who rebooked, per month, from raw feeds; nothing stored."""
    return marts.monthly_rebooking_share(_models(spark, source_dir).mart_patients_metrics_monthly)


def patient_rebooking_literal(spark: SparkSession, source_dir: str) -> DataFrame:
    """Rebooking per patient-month when any earlier booking counts, however long ago."""
    return _models(spark, source_dir).patient_rebooking_literal


def approx_monthly_active_patients(spark: SparkSession, source_dir: str) -> DataFrame:
    """Estimated distinct patients with a scoped booking per month, from HyperLogLog sketches."""
    return _models(spark, source_dir).approx_monthly_active_patients


# -- builds and checks -----------------------------------------------------------------------
def full_build(spark: SparkSession, source_dir: str, full_refresh: bool = False) -> DataFrame:
    """Every table built and stored (the booking fact loaded incrementally); one row count per
    table."""
    return builds.full_build(spark, source_dir, _store(spark, source_dir), full_refresh=full_refresh)


def source_freshness_run(spark: SparkSession, source_dir: str) -> DataFrame:
    """Freshness of every raw source against the 24-hour limit at the run's check time."""
    return builds.source_freshness_run(spark, source_dir)


def data_test_run(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every declared data test on the stored tables, with its number of violations and whether it passed."""
    return builds.data_test_run(_store(spark, source_dir), _models(spark, source_dir))


def warehouse_data_dictionary(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every column of the stored tables with its type, description and number of NULLs."""
    return builds.data_dictionary(_store(spark, source_dir), _models(spark, source_dir))


def doctor_key_check(spark: SparkSession, source_dir: str) -> DataFrame:
    """Doctor ids that are NULL or repeated in the landed doctors."""
    return quality.check_primary_key(RawSources(spark, source_dir).doctors, "id")


def change_log_key_check(spark: SparkSession, source_dir: str) -> DataFrame:
    """(root, event) pairs of the change log that repeat or hold a NULL."""
    return quality.check_composite_key(
        RawSources(spark, source_dir).booking_change_log, ["original_booking_id", "booking_id"]
    )


def external_doctor_reference_check(spark: SparkSession, source_dir: str) -> DataFrame:
    """Doctor ids of the practice-software feed that no doctor row has."""
    raw = RawSources(spark, source_dir)
    return quality.check_foreign_key(raw.external_bookings, "doctor_id", raw.doctors, "id")


def booked_by_values_check(spark: SparkSession, source_dir: str) -> DataFrame:
    """``booked_by`` values of the booking fact outside the accepted spellings."""
    fact = _models(spark, source_dir).fact_bookings
    return quality.check_accepted_values(fact, "booked_by", ACCEPTED_BOOKED_BY)


def bookings_freshness_check(spark: SparkSession, source_dir: str) -> DataFrame:
    """Age of the marketplace feed's newest load at the run's check time."""
    raw = RawSources(spark, source_dir)
    return quality.check_freshness(raw.bookings, "bookings", run_now(spark), "loaded_at")


def booking_id_collisions(spark: SparkSession, source_dir: str) -> DataFrame:
    """Booking ids used by both feeds or delivered with differing content."""
    raw = RawSources(spark, source_dir)
    return quality.booking_id_collisions(raw.bookings, raw.external_bookings)


def orphan_booking_references(spark: SparkSession, source_dir: str) -> DataFrame:
    """Distinct event references to a doctor, patient or calendar that has no row."""
    raw = RawSources(spark, source_dir)
    return quality.orphan_booking_references(
        raw.bookings, raw.external_bookings, raw.doctors, raw.patients, raw.calendars,
    )


def unlogged_booking_events(spark: SparkSession, source_dir: str) -> DataFrame:
    """Feed events the change log does not name, and log rows naming no delivered event."""
    raw = RawSources(spark, source_dir)
    return quality.unlogged_booking_events(raw.bookings, raw.external_bookings, raw.booking_change_log)


def validate_booking_events(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every raw booking row that fails a row-level rule, one row per rule."""
    raw = RawSources(spark, source_dir)
    return quality.validate_booking_events(
        raw.bookings, raw.external_bookings, raw.doctors, raw.patients, raw.calendars,
    )


# -- reports ---------------------------------------------------------------------------------
def appointment_schedule(spark: SparkSession, source_dir: str) -> DataFrame:
    """The current appointment of every booking chain with its time and service."""
    return _models(spark, source_dir).appointment_schedule


def booking_lead_time(spark: SparkSession, source_dir: str) -> DataFrame:
    """How many days ahead appointments are booked, per month and role."""
    return reports.booking_lead_time(_models(spark, source_dir).appointment_schedule)


def doctor_retention_cohorts(spark: SparkSession, source_dir: str) -> DataFrame:
    """Share of newly engaged doctors who are engaged 1, 3 and 6 months later."""
    models = _models(spark, source_dir).pin("fact_doctors_engagement")
    return reports.doctor_retention_cohorts(models.fact_doctors_engagement, models.as_of)


def patient_channel_mix(spark: SparkSession, source_dir: str) -> DataFrame:
    """Monthly patient bookings per channel, and mobile bookings under a misspelt channel."""
    return reports.patient_channel_mix(_models(spark, source_dir).patient_booking_scope)


def late_delivery_completeness(spark: SparkSession, source_dir: str) -> DataFrame:
    """When a month's booking events are complete enough to publish its figures."""
    raw = RawSources(spark, source_dir)
    return reports.late_delivery_completeness(raw.bookings, raw.external_bookings)


def booking_event_accounting(spark: SparkSession, source_dir: str) -> DataFrame:
    """How many delivered booking rows reach the doctor metrics, and what became of the others."""
    models = _models(spark, source_dir).pin("latest_booking_event")
    return reports.booking_event_accounting(
        models.raw.bookings, models.raw.external_bookings, models.latest_booking_event, models.doctor_booking_scope, models.raw.doctors
    )


def specialization_demand(spark: SparkSession, source_dir: str) -> DataFrame:
    """Monthly bookings, cancellations, patients and doctors per medical specialization."""
    models = _models(spark, source_dir)
    return reports.specialization_demand(models.appointment_schedule, models.raw.doctors)


def doctor_history(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every version of the doctors' records, stored with its descriptions and read back."""
    history = reports.doctor_history(_models(spark, source_dir).staged_doctors)
    return _store(spark, source_dir).overwrite(history, "core/doctor_history", *reports.HISTORY_DESCRIPTION)


def bookings_with_doctor_record(spark: SparkSession, source_dir: str) -> DataFrame:
    """Each booking with its doctor's city and specializations as recorded when it was made."""
    models = _models(spark, source_dir)
    return reports.bookings_with_doctor_record(models.latest_booking_event, reports.doctor_history(models.staged_doctors))


def patient_identity_groups(spark: SparkSession, source_dir: str) -> DataFrame:
    """Which patient ids belong to one person."""
    return identities.patient_identity_groups(_models(spark, source_dir).staged_patients)


def patient_booking_sessions(spark: SparkSession, source_dir: str) -> DataFrame:
    """Bookings that a patient made in one sitting, and whether the sitting was a return."""
    return reports.patient_booking_sessions(_models(spark, source_dir).flag_rebooking)


def doctor_engagement_survival(spark: SparkSession, source_dir: str) -> DataFrame:
    """How long doctors stay engaged once they start."""
    models = _models(spark, source_dir)
    return reports.doctor_engagement_survival(models.fact_doctors_engagement, models.as_of)


# -- calendars -------------------------------------------------------------------------------
def double_booked_calendars(spark: SparkSession, source_dir: str) -> DataFrame:
    """Days on which a calendar holds overlapping appointments."""
    return calendars.double_booked_calendars(_models(spark, source_dir).appointment_schedule)


def canceled_slot_refill(spark: SparkSession, source_dir: str) -> DataFrame:
    """How many canceled appointments had their time booked again, per month."""
    models = _models(spark, source_dir).pin("appointment_schedule")
    return calendars.canceled_slot_refill(models.appointment_schedule)


def calendar_slot_utilization(spark: SparkSession, source_dir: str) -> DataFrame:
    """Booked time against the weekly slot templates of each calendar, week by week."""
    models = _models(spark, source_dir).pin("appointment_schedule")
    return calendars.calendar_slot_utilization(models.appointment_schedule, models.raw.calendars, models.as_of)


def open_appointment_slots(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every appointment that can still be booked in the reporting month and the five after it."""
    models = _models(spark, source_dir)
    month = as_date(models.as_of).replace(day=1)
    return calendars.open_appointment_slots(models.appointment_schedule, models.raw.calendars, month)
