"""Doctor-month engagement and patient acquisition.

A doctor is engaged in a month when every full ISO week of the month (all seven days inside
the month and the date spine) has at least five doctor-made bookings, one of them made in the
Mobile App. The monthly snapshot adds patient acquisition (unique, new, and new-from-marketplace
patients) and booking counts per role, with idle months kept.

Skew: one doctor account (a central booking desk) may carry a large share of all bookings.
Nothing here windows or collects a doctor's bookings in one group: counts are map-side
partial aggregations (the monthly fact starts from one fold per doctor, patient, month and
week, exchanged by all four), first visits come from aggregating per (patient, doctor), and the only per-doctor
windows run over the month grid, whose size per doctor is bounded by the calendar.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from carecadence.functions.dates import SPINE_START, full_weeks, week_status
from carecadence.functions.predicates import booked_by_role, is_mobile
from carecadence.settings import materialize

KEY = ["doctor_id", "booking_month"]

FACT_COLUMNS = [
    "doctor_id",
    "booking_month",
    "is_engaged",
    "is_first_engagement_month",
    "first_engagement_month",
    "nb_of_new_patients_from_marketplace",
    "nb_of_new_patients",
    "nb_of_unique_patients",
    "total_bookings",
    "total_patient_bookings",
    "total_doctor_bookings",
]

FACT_DESCRIPTION = (
    "Monthly doctor snapshot: engagement, first engagement, patient acquisition and booking "
    "counts, idle months included.",
    {
        "doctor_id": "Doctor identifier.",
        "booking_month": "First day of the month.",
        "is_engaged": "Every full week had five doctor-made bookings, one from the Mobile App.",
        "is_first_engagement_month": "This is the doctor's first engaged month.",
        "first_engagement_month": "The doctor's first engaged month; NULL when not engaged.",
        "nb_of_new_patients_from_marketplace": "New patients whose first booking was patient-made.",
        "nb_of_new_patients": "Patients booking this doctor for the first time.",
        "nb_of_unique_patients": "Distinct patients booked.",
        "total_bookings": "Bookings of any role.",
        "total_patient_bookings": "Patient-made bookings.",
        "total_doctor_bookings": "Doctor-made bookings, partial weeks included.",
    },
)


def flag_first_visit(scope: DataFrame) -> DataFrame:
    """Adds ``is_first_visit``: true on exactly one row per (patient, doctor) pair, the earliest
    by creation time with ties to the lower booking id; NULL patients form one pair per doctor.

    The earliest row per pair comes from a map-side-combined aggregation, then flags its row by
    a join on ``chain_id`` (unique in the scope), so a busy pair never fills one window buffer.
    """
    firsts = scope.groupBy("patient_id", "doctor_id").agg(
        F.min(F.struct("created_at", "booking_id", "chain_id")).alias("_first")
    )
    first_chains = firsts.select(
        F.col("_first.chain_id").alias("chain_id"), F.lit(True).alias("_is_first")
    )
    return scope.join(first_chains, "chain_id", "left").select(
        *scope.columns, F.coalesce(F.col("_is_first"), F.lit(False)).alias("is_first_visit")
    )


def weekly_doctor_bookings(scope: DataFrame, as_of: str | dt.date) -> DataFrame:
    """Doctor-made bookings per doctor, month and ISO week: total and Mobile App counts, and
    ``week_status`` (``full_week`` when all seven days of the week fall in the month and the date spine)."""
    day = F.col("created_at").cast("date")
    weekly = (
        scope.filter(booked_by_role("doctor"))
        .groupBy("doctor_id", "booking_month", F.weekofyear(day).alias("week_of_year"))
        .agg(
            F.count(F.lit(1)).alias("total_doctor_bookings"),
            F.count_if(is_mobile()).alias("mobile_doctor_bookings"),
            F.min(day).alias("_a_day"),
        )
    )
    return weekly.select(
        "doctor_id",
        "booking_month",
        "week_of_year",
        week_status(F.col("_a_day"), F.col("booking_month"), as_of).alias("week_status"),
        "total_doctor_bookings",
        "mobile_doctor_bookings",
    )


def doctor_month_engaged(
    spark: SparkSession,
    weekly: DataFrame,
    grid: DataFrame,
    as_of: str | dt.date,
    min_weekly: int = 5,
    min_mobile: int = 1,
    empty_weeks_fail: bool = True,
    start: str | dt.date = SPINE_START,
) -> DataFrame:
    """``is_engaged`` for every doctor-month of the grid.

    With ``empty_weeks_fail`` (the default) a month is engaged when it has at least one full
    week and every full week passes both minimums; a full week without bookings fails and
    partial weeks are ignored. Otherwise the month needs at least one weekly row and every
    full-week row among its rows must pass; partial weeks pass and empty weeks are ignored.
    """
    passes = (F.col("total_doctor_bookings") >= min_weekly) & (
        F.col("mobile_doctor_bookings") >= min_mobile
    )
    if empty_weeks_fail:
        weeks = full_weeks(spark, as_of, start)
        # The full-week table is sized by the run's date range (a few rows per month), so it is
        # broadcast; the weekly rows never move for this join.
        per_month = weeks.groupBy("booking_month").agg(F.count(F.lit(1)).alias("_full_weeks"))
        passed = (
            weekly.join(F.broadcast(weeks), ["booking_month", "week_of_year"])
            .filter(passes)
            .groupBy(*KEY)
            .agg(F.count(F.lit(1)).alias("_passed"))
        )
        full = F.coalesce(F.col("_full_weeks"), F.lit(0))
        return (
            grid.join(passed, KEY, "left")
            .join(F.broadcast(per_month), "booking_month", "left")
            .select(
                *KEY,
                ((full > 0) & (F.coalesce(F.col("_passed"), F.lit(0)) == full)).alias("is_engaged"),
            )
        )
    verdict = weekly.groupBy(*KEY).agg(
        F.bool_and(
            F.when(F.col("week_status") == "full_week", passes).otherwise(F.lit(True))
        ).alias("_all_pass")
    )
    return grid.join(verdict, KEY, "left").select(
        *KEY, F.coalesce(F.col("_all_pass"), F.lit(False)).alias("is_engaged")
    )


def first_engagement_month(engaged: DataFrame) -> DataFrame:
    """For each engaged doctor-month, the doctor's earliest engaged month and whether this is
    it. The window runs over engaged months only, at most one row per doctor and month."""
    rows = engaged.filter(F.col("is_engaged"))
    first = F.min("booking_month").over(Window.partitionBy("doctor_id"))
    return rows.select(
        *KEY,
        first.alias("first_engagement_month"),
    ).withColumn(
        "is_first_engagement_month", F.col("booking_month") == F.col("first_engagement_month")
    )


def doctor_patient_counts(flagged: DataFrame) -> DataFrame:
    """Per doctor-month with bookings: distinct patients, new patients and new patients whose
    first booking was patient-made. The first-visit flag marks one row per pair, so the two new
    counts are plain conditional counts and only one distinct aggregate remains."""
    new = F.col("is_first_visit") & F.col("patient_id").isNotNull()
    return flagged.groupBy(*KEY).agg(
        F.count_distinct("patient_id").alias("nb_of_unique_patients"),
        F.count_if(new).alias("nb_of_new_patients"),
        F.count_if(new & booked_by_role("patient")).alias("nb_of_new_patients_from_marketplace"),
    )


def doctor_booking_counts(scope: DataFrame) -> DataFrame:
    """Per doctor-month with bookings: all, patient-made and doctor-made bookings."""
    return scope.groupBy(*KEY).agg(
        F.count(F.lit(1)).alias("total_bookings"),
        F.count_if(booked_by_role("patient")).alias("total_patient_bookings"),
        F.count_if(booked_by_role("doctor")).alias("total_doctor_bookings"),
    )


def fill_idle_periods(grid: DataFrame, activity: DataFrame, keys: list[str] | None = None) -> DataFrame:
    """The grid left-joined to per-period counts; counts are 0 in idle periods."""
    keys = keys or KEY
    counts = [c for c in activity.columns if c not in keys]
    return grid.join(activity, keys, "left").select(
        *keys, *[F.coalesce(F.col(c), F.lit(0)).cast("bigint").alias(c) for c in counts]
    )


def attach_engagement(grid: DataFrame, first_engaged: DataFrame) -> DataFrame:
    """Engagement flags on the grid: false, false and NULL where no engaged month matches."""
    matched = first_engaged.select(*KEY, "first_engagement_month", "is_first_engagement_month")
    return grid.join(matched.withColumn("_engaged", F.lit(True)), KEY, "left").select(
        *KEY,
        F.coalesce(F.col("_engaged"), F.lit(False)).alias("is_engaged"),
        F.coalesce(F.col("is_first_engagement_month"), F.lit(False)).alias(
            "is_first_engagement_month"
        ),
        "first_engagement_month",
    )


def doctor_patient_weeks(scope: DataFrame) -> DataFrame:
    """Scope rows folded to one row per (doctor, patient, month, ISO week): booking counts per
    role, doctor-made Mobile App bookings, a day of the week, and the pair's earliest booking in
    that week. Every doctor-month figure can be derived from this fold, so the booking history
    is read once however many figures are built from it.

    A patient hardly sees the same doctor twice a week, so folding before the exchange would sort
    every row and drop almost none. The rows are narrowed and exchanged by week instead, which
    spreads a busy pair over as many partitions as it has weeks, and sorted once."""
    day = F.col("created_at").cast("date")
    keys = ["doctor_id", "patient_id", "booking_month", "week_of_year"]
    rows = scope.select(
        "doctor_id",
        "patient_id",
        "booking_month",
        F.weekofyear(day).alias("week_of_year"),
        "created_at",
        "booking_id",
        "chain_id",
        booked_by_role("patient").alias("patient_made"),
        booked_by_role("doctor").alias("doctor_made"),
        is_mobile().alias("mobile"),
    )
    return rows.repartition(*keys).groupBy(*keys).agg(
        F.count(F.lit(1)).alias("n_bookings"),
        F.count_if("patient_made").alias("n_patient_made"),
        F.count_if("doctor_made").alias("n_doctor_made"),
        F.count_if(F.col("doctor_made") & F.col("mobile")).alias("n_doctor_made_mobile"),
        F.min(day).alias("a_day"),
        F.min(
            F.struct("created_at", "booking_id", "chain_id", F.col("booking_month").alias("month"), "patient_made")
        ).alias("first"),
    )


def weekly_from_fold(fold: DataFrame, as_of: str | dt.date) -> DataFrame:
    """``weekly_doctor_bookings`` computed from the doctor-patient-week fold."""
    weekly = (
        fold.filter(F.col("n_doctor_made") > 0)
        .groupBy("doctor_id", "booking_month", "week_of_year")
        .agg(
            F.sum("n_doctor_made").alias("total_doctor_bookings"),
            F.sum("n_doctor_made_mobile").alias("mobile_doctor_bookings"),
            F.min("a_day").alias("_a_day"),
        )
    )
    return weekly.select(
        "doctor_id",
        "booking_month",
        "week_of_year",
        week_status(F.col("_a_day"), F.col("booking_month"), as_of).alias("week_status"),
        "total_doctor_bookings",
        "mobile_doctor_bookings",
    )


def monthly_counts_from_fold(fold: DataFrame) -> DataFrame:
    """All six monthly counts of the doctor fact from the fold. A patient is new in the month of
    its first booking with the doctor, and from the marketplace when that booking was
    patient-made, so the new-patient counts group each pair's first booking by its month."""
    monthly = fold.groupBy(*KEY).agg(
        F.count_distinct("patient_id").alias("nb_of_unique_patients"),
        F.sum("n_bookings").alias("total_bookings"),
        F.sum("n_patient_made").alias("total_patient_bookings"),
        F.sum("n_doctor_made").alias("total_doctor_bookings"),
    )
    firsts = (
        fold.filter(F.col("patient_id").isNotNull())
        .groupBy("doctor_id", "patient_id")
        .agg(F.min("first").alias("first"))
        .groupBy("doctor_id", F.col("first.month").alias("booking_month"))
        .agg(
            F.count(F.lit(1)).alias("nb_of_new_patients"),
            F.count_if(F.col("first.patient_made")).alias("nb_of_new_patients_from_marketplace"),
        )
    )
    return monthly.join(firsts, KEY, "left").select(
        *KEY,
        F.coalesce("nb_of_new_patients_from_marketplace", F.lit(0)).alias(
            "nb_of_new_patients_from_marketplace"
        ),
        F.coalesce("nb_of_new_patients", F.lit(0)).alias("nb_of_new_patients"),
        "nb_of_unique_patients",
        "total_bookings",
        "total_patient_bookings",
        "total_doctor_bookings",
    )


def fact_doctors_engagement(
    spark: SparkSession,
    scope: DataFrame,
    grid: DataFrame,
    as_of: str | dt.date,
    min_weekly: int = 5,
    min_mobile: int = 1,
    empty_weeks_fail: bool = True,
) -> DataFrame:
    """The monthly doctor snapshot over the full doctor-month grid.

    The scope is folded once (``doctor_patient_weeks``) and the fold is materialized: weekly
    engagement, monthly counts and first visits all branch from it, and it is far smaller
    than the booking history behind it.
    """
    fold = materialize(doctor_patient_weeks(scope))
    engaged = doctor_month_engaged(
        spark,
        weekly_from_fold(fold, as_of),
        grid,
        as_of,
        min_weekly=min_weekly,
        min_mobile=min_mobile,
        empty_weeks_fail=empty_weeks_fail,
    )
    flags = attach_engagement(grid, first_engagement_month(engaged))
    counts = fill_idle_periods(grid, monthly_counts_from_fold(fold))
    return flags.join(counts, KEY).select(*FACT_COLUMNS)


def with_next_month(fact: DataFrame, offset: int = 1) -> DataFrame:
    """The fact with the same doctor's new-patient counts ``offset`` months later as
    ``next_nb_of_new_patients_from_marketplace`` and ``next_nb_of_new_patients`` (NULL past the
    doctor's last grid month). The grid has no gaps, so the month ``offset`` later is the row
    ``offset`` places ahead; the window runs over one doctor's months, bounded by the calendar."""
    marketplace = F.col("nb_of_new_patients_from_marketplace")
    new = F.col("nb_of_new_patients")
    if offset != 0:
        w = Window.partitionBy("doctor_id").orderBy("booking_month")
        marketplace = F.lead(marketplace, offset).over(w)
        new = F.lead(new, offset).over(w)
    return fact.withColumn("next_nb_of_new_patients_from_marketplace", marketplace).withColumn(
        "next_nb_of_new_patients", new
    )


def next_month_metrics(fact: DataFrame, offset: int = 1) -> DataFrame:
    """Each doctor-month beside the same doctor's new-patient counts ``offset`` months later."""
    return with_next_month(fact, offset).select(
        *KEY, "next_nb_of_new_patients_from_marketplace", "next_nb_of_new_patients"
    )
