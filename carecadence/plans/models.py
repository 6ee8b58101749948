"""The model graph: every relation of the build, wired from one landing folder.

Each property is a lazy DataFrame built once per graph, so relations used by several outputs
(the latest booking events feed both scopes) are the same plan node and Spark can reuse their
exchanges inside one query. Nothing runs until an output is written or collected.
"""

from __future__ import annotations

import datetime as dt
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession

from carecadence.functions import dates as dates_fn
from carecadence.operators import approx, bookings, doctors, marts, patients, reports, scope, staging
from carecadence.settings import materialize, run_as_of
from carecadence.sources.raw import RawSources


class BookingModels:
    """All relations for a run over ``source_dir`` reporting on ``as_of``.

    ``fact`` replaces the booking fact computed from the feeds, e.g. with the stored,
    incrementally loaded table.
    """

    def __init__(
        self,
        spark: SparkSession,
        source_dir: str,
        as_of: str | dt.date | None = None,
        fact: DataFrame | None = None,
    ):
        self.spark = spark
        self.raw = RawSources(spark, source_dir)
        self.as_of = as_of if as_of is not None else run_as_of(spark)
        self._fact = fact

    def pin(self, *names: str) -> BookingModels:
        """Materialize the named relations (see ``settings.materialize``) so every consumer
        built afterwards reads them instead of recomputing their lineage. Returns ``self``."""
        for name in names:
            self.__dict__[name] = materialize(getattr(self, name))
        return self

    # staging -----------------------------------------------------------------------------
    @cached_property
    def staged_bookings(self) -> DataFrame:
        return staging.stage_bookings(self.raw.bookings)

    @cached_property
    def staged_external_bookings(self) -> DataFrame:
        return staging.stage_bookings(self.raw.external_bookings)

    @cached_property
    def staged_change_log(self) -> DataFrame:
        return staging.stage_change_log(self.raw.booking_change_log)

    @cached_property
    def staged_doctors(self) -> DataFrame:
        return staging.stage_doctors(self.raw.doctors)

    @cached_property
    def staged_patients(self) -> DataFrame:
        return staging.stage_patients(self.raw.patients)

    @cached_property
    def staged_addresses(self) -> DataFrame:
        return staging.stage_addresses(self.raw.addresses)

    @cached_property
    def staged_calendars(self) -> DataFrame:
        return staging.stage_calendars(self.raw.calendars)

    # dimensions --------------------------------------------------------------------------
    @cached_property
    def dates(self) -> DataFrame:
        return dates_fn.dates(self.spark, self.as_of)

    @cached_property
    def dim_doctors(self) -> DataFrame:
        return staging.dim_doctors(self.staged_doctors)

    @cached_property
    def dim_patients(self) -> DataFrame:
        return staging.dim_patients(self.staged_patients)

    @cached_property
    def dim_addresses(self) -> DataFrame:
        return staging.dim_addresses(self.staged_addresses)

    @cached_property
    def dim_calendars(self) -> DataFrame:
        return staging.dim_calendars(self.staged_calendars)

    # booking fact and chains -------------------------------------------------------------
    @cached_property
    def union_booking_feeds(self) -> DataFrame:
        return bookings.union_booking_feeds(self.staged_bookings, self.staged_external_bookings)

    @cached_property
    def fact_bookings(self) -> DataFrame:
        if self._fact is not None:
            return self._fact
        return bookings.fact_bookings(
            self.staged_bookings, self.staged_external_bookings, self.staged_change_log
        )

    @cached_property
    def latest_booking_event(self) -> DataFrame:
        return bookings.latest_booking_event(self.fact_bookings)

    @cached_property
    def active_bookings(self) -> DataFrame:
        return bookings.active_bookings(self.latest_booking_event)

    @cached_property
    def appointment_schedule(self) -> DataFrame:
        return reports.appointment_schedule(
            self.latest_booking_event, self.raw.bookings, self.raw.external_bookings
        )

    # doctor side -------------------------------------------------------------------------
    @cached_property
    def doctor_booking_scope(self) -> DataFrame:
        return scope.doctor_booking_scope(self.active_bookings, self.raw.doctors, self.as_of)

    @cached_property
    def doctor_grid(self) -> DataFrame:
        return scope.entity_calendar(self.raw.doctors, "doctor_id", self.as_of)

    @cached_property
    def flag_first_visit(self) -> DataFrame:
        return doctors.flag_first_visit(self.doctor_booking_scope)

    @cached_property
    def weekly_doctor_bookings(self) -> DataFrame:
        return doctors.weekly_doctor_bookings(self.doctor_booking_scope, self.as_of)

    def doctor_month_engaged(self, empty_weeks_fail: bool = True) -> DataFrame:
        return doctors.doctor_month_engaged(
            self.spark,
            self.weekly_doctor_bookings,
            self.doctor_grid,
            self.as_of,
            empty_weeks_fail=empty_weeks_fail,
        )

    @cached_property
    def first_engagement_month(self) -> DataFrame:
        return doctors.first_engagement_month(self.doctor_month_engaged())

    def fact_doctors_engagement_with(self, empty_weeks_fail: bool = True) -> DataFrame:
        return doctors.fact_doctors_engagement(
            self.spark,
            self.doctor_booking_scope,
            self.doctor_grid,
            self.as_of,
            empty_weeks_fail=empty_weeks_fail,
        )

    @cached_property
    def fact_doctors_engagement(self) -> DataFrame:
        return self.fact_doctors_engagement_with()

    @cached_property
    def mart_doctors_metrics_monthly(self) -> DataFrame:
        return marts.mart_doctors_metrics_monthly(self.fact_doctors_engagement)

    @cached_property
    def mart_doctors_metrics_literal(self) -> DataFrame:
        fact = self.fact_doctors_engagement_with(empty_weeks_fail=False)
        return marts.mart_doctors_metrics_monthly(fact, offset=0, exact=False)

    @cached_property
    def approx_doctor_unique_patients(self) -> DataFrame:
        return approx.approx_doctor_unique_patients(self.doctor_booking_scope)

    # patient side ------------------------------------------------------------------------
    @cached_property
    def flag_rebooking(self) -> DataFrame:
        return patients.flag_rebooking(self.patient_booking_scope)

    @cached_property
    def patient_booking_scope(self) -> DataFrame:
        return scope.patient_booking_scope(self.latest_booking_event, self.raw.patients, self.as_of)

    @cached_property
    def patient_grid(self) -> DataFrame:
        return scope.entity_calendar(self.raw.patients, "patient_id", self.as_of)

    @cached_property
    def patient_month_activity(self) -> DataFrame:
        return patients.patient_month_activity(self.patient_booking_scope)

    @cached_property
    def patient_month_engaged(self) -> DataFrame:
        return patients.patient_month_engaged(self.patient_grid, self.patient_month_activity)

    @cached_property
    def fact_patients_engagement(self) -> DataFrame:
        return patients.fact_patients_engagement(self.patient_booking_scope, self.patient_grid)

    @cached_property
    def mart_patients_metrics_monthly(self) -> DataFrame:
        return marts.mart_patients_metrics_monthly(self.fact_patients_engagement)

    @cached_property
    def patient_rebooking_literal(self) -> DataFrame:
        fact = patients.fact_patients_engagement(
            self.patient_booking_scope, self.patient_grid, max_days=None
        )
        return marts.patient_rebooking_literal(fact)

    @cached_property
    def approx_monthly_active_patients(self) -> DataFrame:
        return approx.approx_monthly_active_patients(self.patient_booking_scope)
