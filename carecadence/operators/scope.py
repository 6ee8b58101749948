"""Entity month grids and the booking scopes of the doctor and patient facts.

A grid pairs each doctor (or patient) with every month from its creation month to the end of
the date spine, idle months included. It is generated per entity with ``sequence`` and
``explode``: a narrow operation over the entity table, so no range join against a month table
and no day-by-entity grid is ever built.

A scope is the set of latest booking events that count toward an entity's metrics, each dated
by its creation day and month. Applying the scope before any history window keeps windows on
real bookings only.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from carecadence.functions.dates import SPINE_START, last_spine_month, month_start, spine_end
from carecadence.functions.predicates import booked_by_role
from carecadence.operators.skew import splittable_join

SCOPE_COLUMNS = [
    "chain_id",
    "booking_id",
    "doctor_id",
    "patient_id",
    "created_at",
    "source",
    "booked_by",
    "booking_month",
]


def creation_months(entities: DataFrame, key: str) -> DataFrame:
    """One row per distinct entity id with ``created_month``, the first day of the month of its
    earliest ``created_at`` (NULL when every copy lacks one). Repeated entity rows collapse."""
    return entities.groupBy(F.col("id").alias(key)).agg(
        month_start(F.min("created_at")).alias("created_month")
    )


def entity_calendar(
    entities: DataFrame,
    key: str,
    as_of: str | dt.date,
    start: str | dt.date = SPINE_START,
) -> DataFrame:
    """Every entity paired with every month from the later of its creation month and the spine
    start up to the spine's last month. An entity created after the last month has no rows; one
    without any creation time has every month of the spine."""
    first = F.greatest(F.col("created_month"), F.lit(start).cast("date"))
    last = F.lit(last_spine_month(as_of)).cast("date")
    months = F.when(first <= last, F.sequence(first, last, F.expr("INTERVAL 1 MONTH")))
    return creation_months(entities, key).select(
        key, F.explode(months).alias("booking_month")
    )


def _in_calendar_range(day: Column, as_of: str | dt.date, start: str | dt.date) -> Column:
    return (
        day.isNotNull()
        & (day >= F.col("created_month"))
        & (day >= F.lit(start).cast("date"))
        & (day < F.lit(spine_end(as_of)).cast("date"))
    )


def _scope(
    latest: DataFrame,
    entities: DataFrame,
    key: str,
    as_of: str | dt.date,
    start: str | dt.date,
) -> DataFrame:
    # The creation-month side is one small row per entity. The planner broadcasts it while its
    # size is under the broadcast threshold; beyond that the join is a shuffle join, in which
    # adaptive execution splits the rows of very busy doctors or patients over several tasks.
    created = creation_months(entities, key)
    day = F.col("created_at").cast("date")
    return (
        splittable_join(latest, created, key)
        .filter(_in_calendar_range(day, as_of, start))
        .withColumn("booking_month", month_start(day))
        .select(*SCOPE_COLUMNS)
    )


def doctor_booking_scope(
    active: DataFrame,
    doctors: DataFrame,
    as_of: str | dt.date,
    start: str | dt.date = SPINE_START,
) -> DataFrame:
    """Active latest events with a known doctor, created inside the doctor's calendar range:
    on or after the doctor's creation month and inside the date spine. Any role counts."""
    return _scope(active, doctors, "doctor_id", as_of, start)


def patient_booking_scope(
    latest: DataFrame,
    patients: DataFrame,
    as_of: str | dt.date,
    start: str | dt.date = SPINE_START,
) -> DataFrame:
    """Latest events made by patients (canceled chains included) with a known patient, created
    inside the patient's calendar range."""
    patient_made = latest.filter(booked_by_role("patient"))
    return _scope(patient_made, patients, "patient_id", as_of, start)
