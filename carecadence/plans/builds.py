"""Nightly builds and validation runs.

``full_build`` publishes the staged views, overwrites the date and dimension tables, loads the
booking fact incrementally, then rebuilds both monthly facts and marts from the stored fact.
Stored tables are read back for every downstream step, so each layer's lineage starts at
storage: a lost executor re-reads a table instead of recomputing the chain behind it.
"""

from __future__ import annotations

import datetime as dt
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from carecadence.operators import doctors, marts, patients, quality, staging
from carecadence.operators.bookings import FACT_COLUMNS
from carecadence.plans.loads import BOOKING_FACT_TABLE, incremental_booking_load
from carecadence.plans.models import BookingModels
from carecadence.settings import MAX_SOURCE_AGE_HOURS, run_now
from carecadence.sources.raw import RawSources
from carecadence.sources.schemas import LOAD_TIME_COLUMN, SOURCES
from carecadence.sources.store import TableStore, publish_view

TABLES = {
    "dates": "utils/dates",
    "dim_doctors": "core/dim_doctors",
    "dim_patients": "core/dim_patients",
    "dim_addresses": "core/dim_addresses",
    "dim_calendars": "core/dim_calendars",
    "fact_bookings": BOOKING_FACT_TABLE,
    "fact_doctors_engagement": "core/fact_doctors_engagement",
    "fact_patients_engagement": "core/fact_patients_engagement",
    "mart_doctors_metrics_monthly": "mart/mart_doctors_metrics_monthly",
    "mart_patients_metrics_monthly": "mart/mart_patients_metrics_monthly",
}

DATES_DESCRIPTION = (
    "One row per day from 2015-01-01 to six months after the run date.",
    {
        "date_day": "The day.",
        "year_month": "First day of its month.",
        "week_of_year": "Number of its ISO week.",
        "week_status": "full_week when all seven days of the ISO week fall in the month and the table.",
    },
)


def publish_staging(models: BookingModels) -> None:
    """Register the staged relations as views named after the staging models."""
    publish_view(models.staged_bookings, "stg_bookings")
    publish_view(models.staged_external_bookings, "stg_external_bookings")
    publish_view(models.staged_change_log, "stg_booking_change_log")
    publish_view(models.staged_doctors, "stg_doctors")
    publish_view(models.staged_patients, "stg_patients")
    publish_view(models.staged_addresses, "stg_addresses")
    publish_view(models.staged_calendars, "stg_calendars")


def store_dimension(store: TableStore, models: BookingModels, name: str) -> DataFrame:
    description, comments = staging.DIMENSION_DESCRIPTIONS[name]
    return store.overwrite(getattr(models, name), TABLES[name], description, comments)


def doctor_metrics_build(store: TableStore, models: BookingModels) -> DataFrame:
    """Store the doctor-month fact, then the doctor mart computed from the stored fact."""
    description, comments = doctors.FACT_DESCRIPTION
    fact = store.overwrite(
        models.fact_doctors_engagement, TABLES["fact_doctors_engagement"], description, comments
    )
    description, comments = marts.DOCTOR_MART_DESCRIPTION
    return store.overwrite(
        marts.mart_doctors_metrics_monthly(fact),
        TABLES["mart_doctors_metrics_monthly"],
        description,
        comments,
    ).select(*marts.DOCTOR_MART_COLUMNS)


def patient_metrics_build(store: TableStore, models: BookingModels) -> DataFrame:
    """Store the patient-month fact, then the patient mart computed from the stored fact."""
    description, comments = patients.FACT_DESCRIPTION
    fact = store.overwrite(
        models.fact_patients_engagement, TABLES["fact_patients_engagement"], description, comments
    )
    description, comments = marts.PATIENT_MART_DESCRIPTION
    return store.overwrite(
        marts.mart_patients_metrics_monthly(fact),
        TABLES["mart_patients_metrics_monthly"],
        description,
        comments,
    ).select(*marts.PATIENT_MART_COLUMNS)


def full_build(
    spark: SparkSession,
    source_dir: str,
    store: TableStore,
    as_of: str | dt.date | None = None,
    load_id: str | None = None,
    full_refresh: bool = False,
) -> DataFrame:
    """Build every stored relation and return one row per relation with its stored row count.

    The booking fact is loaded incrementally: each run adds the events whose id is not stored, so
    a rerun over the same landings adds nothing. A run gets a ``load_id`` of its own unless one is
    given; a given id that is already committed skips the load. ``full_refresh`` rebuilds the fact,
    which applies late log rows and cancellations. Everything else is overwritten.
    """
    models = BookingModels(spark, source_dir, as_of)
    publish_staging(models)
    store.overwrite(models.dates, TABLES["dates"], *DATES_DESCRIPTION)
    for name in ("dim_doctors", "dim_patients", "dim_addresses", "dim_calendars"):
        store_dimension(store, models, name)
    fact = incremental_booking_load(
        store,
        models.staged_bookings,
        models.staged_external_bookings,
        models.staged_change_log,
        batch_id=load_id or f"load-{uuid.uuid4().hex}",
        full_refresh=full_refresh,
    )
    # The stored fact feeds both engagement facts; a checkpoint in the cluster's shared folder
    # pins its latest-event ranking so neither branch recomputes it.
    stored = BookingModels(spark, source_dir, models.as_of, fact=fact.select(*FACT_COLUMNS))
    stored.pin("latest_booking_event")
    doctor_metrics_build(store, stored)
    patient_metrics_build(store, stored)
    counts = None
    for relation, table in TABLES.items():
        row = store.read(table).agg(F.count(F.lit(1)).alias("row_count")).select(
            F.lit(relation).alias("relation"), "row_count"
        )
        counts = row if counts is None else counts.unionByName(row)
    return counts


def source_freshness_run(
    spark: SparkSession,
    source_dir: str,
    now: str | dt.datetime | None = None,
    max_hours: float = MAX_SOURCE_AGE_HOURS,
) -> DataFrame:
    """Freshness of every raw source at ``now``: load time for the feeds and the log, update
    time for doctors, patients and calendars, file modification time for addresses."""
    now = now if now is not None else run_now(spark)
    raw = RawSources(spark, source_dir)
    rows = None
    for name in SOURCES:
        row = quality.check_freshness(raw.read(name), name, now, LOAD_TIME_COLUMN[name], max_hours)
        rows = row if rows is None else rows.unionByName(row)
    return rows


def run_failed(report: DataFrame, ok_column: str) -> bool:
    """True when any row of a check report failed (one small aggregate reaches the driver)."""
    return bool(report.agg(F.bool_or(~F.col(ok_column))).first()[0])


def stored_models(store: TableStore, models: BookingModels) -> BookingModels:
    """``models`` with every relation of a build read back from its stored table, by name. What is not
    stored yet is built first."""
    if not all(store.exists(table) for table in TABLES.values()):
        full_build(models.spark, models.raw.source_dir, store, models.as_of)
    stored = BookingModels(models.spark, models.raw.source_dir, models.as_of)
    for relation, table in TABLES.items():
        store.publish(table)
        setattr(stored, relation, models.spark.table(store.catalog_name(table)))
    return stored


def data_dictionary(store: TableStore, models: BookingModels) -> DataFrame:
    """One row per column of the stored tables: where it stands, its type and description, and how many of
    the table's rows lack it. Each table is read once, whatever the number of its columns."""
    stored = stored_models(store, models)
    rows = None
    for relation, table in TABLES.items():
        df = getattr(stored, relation)
        counts = df.agg(F.count(F.lit(1)).alias("rows"), F.array(*(F.count(F.col(c)) for c in df.columns)).alias("filled"))
        columns = [(f.name, i, f.dataType.simpleString(), f.metadata.get("comment")) for i, f in enumerate(df.schema, 1)]
        described = F.array(*(F.struct(*map(F.lit, column)) for column in columns))
        row = counts.select("rows", "filled", F.explode(described).alias("c")).select(
            F.lit(relation).alias("relation"),
            F.col("c.col1").alias("column_name"),
            F.lit(table.split("/")[0]).alias("layer"),
            F.col("c.col2").alias("position"),
            F.col("c.col3").alias("data_type"),
            F.col("c.col4").alias("description"),
            F.col("rows").alias("row_count"),
            (F.col("rows") - F.get("filled", F.col("c.col2") - 1)).alias("null_count"),
        )
        rows = row if rows is None else rows.unionByName(row)
    return rows


def data_tests(models: BookingModels) -> list[tuple[str, DataFrame]]:
    """Every declared data test as (name, violations). Names are relation.column(s).kind."""
    key = quality.check_primary_key
    pairs = [
        ("stg_bookings.booking_id.key", key(models.staged_bookings, "booking_id")),
        ("stg_booking_change_log.booking_id.key", key(models.staged_change_log, "booking_id")),
        ("stg_doctors.doctor_id.key", key(models.staged_doctors, "doctor_id")),
        ("stg_patients.patient_id.key", key(models.staged_patients, "patient_id")),
        ("stg_addresses.address_id.key", key(models.staged_addresses, "address_id")),
        ("dates.date_day.key", key(models.dates, "date_day")),
        ("dim_doctors.doctor_id.key", key(models.dim_doctors, "doctor_id")),
        ("dim_patients.patient_id.key", key(models.dim_patients, "patient_id")),
        ("dim_addresses.address_id.key", key(models.dim_addresses, "address_id")),
        ("dim_calendars.calendar_id.key", key(models.dim_calendars, "calendar_id")),
        ("fact_bookings.booking_id.key", key(models.fact_bookings, "booking_id")),
        (
            "fact_doctors_engagement.doctor_id,booking_month.key",
            quality.check_composite_key(
                models.fact_doctors_engagement, ["doctor_id", "booking_month"]
            ),
        ),
        (
            "fact_patients_engagement.patient_id,booking_month.key",
            quality.check_composite_key(
                models.fact_patients_engagement, ["patient_id", "booking_month"]
            ),
        ),
        (
            "mart_doctors_metrics_monthly.booking_month.key",
            key(models.mart_doctors_metrics_monthly, "booking_month"),
        ),
        (
            "mart_patients_metrics_monthly.booking_month.key",
            key(models.mart_patients_metrics_monthly, "booking_month"),
        ),
        (
            "fact_bookings.calendar_id.fk",
            quality.check_foreign_key(
                models.fact_bookings, "calendar_id", models.dim_calendars, "calendar_id"
            ),
        ),
        (
            "fact_bookings.doctor_id.fk",
            quality.check_foreign_key(models.fact_bookings, "doctor_id", models.dim_doctors, "doctor_id"),
        ),
        (
            "fact_bookings.patient_id.fk",
            quality.check_foreign_key(
                models.fact_bookings, "patient_id", models.dim_patients, "patient_id"
            ),
        ),
        (
            "dim_addresses.doctor_id.fk",
            quality.check_foreign_key(models.dim_addresses, "doctor_id", models.dim_doctors, "doctor_id"),
        ),
        (
            "fact_bookings.booked_by.accepted",
            quality.check_accepted_values(
                models.fact_bookings, "booked_by", ["Patient", "Doctor", "Secretary"]
            ),
        ),
    ]
    return pairs


def data_test_run(store: TableStore, models: BookingModels) -> DataFrame:
    """One row per data test: the number of violating rows the check returns and whether it
    passed. The tests read the tables as they are stored, so damage to a table shows; only the staged
    relations, which are not stored, come from the landings. All checks are branches of one Spark job."""
    stored = stored_models(store, models)
    report = None
    for name, violations in data_tests(stored):
        row = violations.agg(F.count(F.lit(1)).alias("failures")).select(
            F.lit(name).alias("test"), "failures", (F.col("failures") == 0).alias("passed")
        )
        report = row if report is None else report.unionByName(row)
    return report
