"""Patient-month activity, rebooking and engagement.

A rebooking is a patient-made booking made at most 30 calendar days after the same patient's
previous one, with any doctor. A patient is engaged in a month with two or more bookings in it
and in the previous calendar month, one of them made in the Mobile App this month.

Skew: a patient's bookings are never windowed row by row. Rows are first folded to one row per
(patient, day) with a map-side-combined aggregation; the "previous booking" window then runs
over a patient's active days, whose number is bounded by the calendar, not by bookings. The
map of a patient's active months is bounded the same way.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from carecadence.functions.predicates import is_mobile
from carecadence.operators.skew import splittable_join

KEY = ["patient_id", "booking_month"]

FACT_COLUMNS = [
    "patient_id",
    "booking_month",
    "is_rebooking",
    "total_bookings",
    "mobile_bookings",
    "is_engaged",
]

FACT_DESCRIPTION = (
    "Monthly patient snapshot: bookings, Mobile App bookings, rebooking and engagement, idle "
    "months included.",
    {
        "patient_id": "Patient identifier.",
        "booking_month": "First day of the month.",
        "is_rebooking": "Some booking this month came at most 30 days after the previous one.",
        "total_bookings": "Patient-made bookings this month.",
        "mobile_bookings": "Of those, made in the Mobile App.",
        "is_engaged": "Two or more bookings this month and last month, one from the Mobile App.",
    },
)


def _order():
    """Booking order within a patient: creation time, then booking id (chain id breaks ties)."""
    return F.struct("created_at", "booking_id", "chain_id")


def _booking_days(scope: DataFrame, max_days: int | None) -> DataFrame:
    """One row per (patient, day) with bookings: the day's first booking, its count, Mobile App
    count, and whether the day's first booking is a rebooking (its predecessor is the last
    booking of the previous active day)."""
    day = F.col("created_at").cast("date")
    days = scope.groupBy("patient_id", day.alias("_day")).agg(
        F.first("booking_month").alias("booking_month"),
        F.min(_order()).alias("_first"),
        F.count(F.lit(1)).alias("_n"),
        F.count_if(is_mobile()).alias("_mobile"),
    )
    previous_day = F.lag("_day").over(Window.partitionBy("patient_id").orderBy("_day"))
    days = days.withColumn("_previous_day", previous_day)
    close_enough = F.col("_previous_day").isNotNull()
    if max_days is not None:
        close_enough = close_enough & (F.datediff(F.col("_day"), F.col("_previous_day")) <= max_days)
    return days.withColumn("_first_is_rebooking", close_enough)


def flag_rebooking(scope: DataFrame, max_days: int | None = 30) -> DataFrame:
    """Adds ``is_rebooking`` to patient scope rows. Within a patient, rows are ordered by
    creation time, then booking id; a row is a rebooking when it has a predecessor at most
    ``max_days`` calendar days earlier (dates only). Every row after the first of its day has a
    same-day predecessor, so it is a rebooking; ``max_days=None`` accepts any gap.

    The day summaries are joined back to the rows on (patient, day)."""
    days = _booking_days(scope, max_days).select(
        "patient_id", "_day", "_first", "_first_is_rebooking"
    )
    rows = scope.withColumn("_day", F.col("created_at").cast("date"))
    flagged = splittable_join(rows, days, ["patient_id", "_day"])
    return flagged.select(
        *scope.columns,
        F.when(_order() == F.col("_first"), F.col("_first_is_rebooking"))
        .otherwise(F.lit(True))
        .alias("is_rebooking"),
    )


def patient_month_activity(scope: DataFrame, max_days: int | None = 30) -> DataFrame:
    """Per patient-month with patient-made bookings: bookings, Mobile App bookings, and whether
    any was a rebooking. Built from the per-day fold directly, without joining flags back to
    the booking rows."""
    days = _booking_days(scope, max_days)
    return days.groupBy(*KEY).agg(
        F.sum("_n").alias("total_bookings"),
        F.sum("_mobile").alias("mobile_bookings"),
        F.bool_or((F.col("_n") > 1) | F.col("_first_is_rebooking")).alias("is_rebooking"),
    )


def patient_month_engaged(
    grid: DataFrame, activity: DataFrame, min_monthly: int = 2, min_mobile: int = 1
) -> DataFrame:
    """Every grid month with its bookings (0 when idle) and ``is_engaged``: at least
    ``min_monthly`` (1 or more) bookings this month and the previous calendar month, and
    ``min_mobile`` Mobile App bookings this month. An idle month breaks the streak, and the first
    grid month is never engaged, since no activity lies before the grid.

    Most grid months are idle, so they outnumber the bookings. A patient's active months are
    gathered into one map, bounded by the calendar, in which each grid month looks up itself and
    the month before: the grid is neither shuffled nor sorted."""
    counts = F.struct("total_bookings", "mobile_bookings", "is_rebooking")
    months = F.map_from_entries(F.collect_list(F.struct("booking_month", counts)))
    active = activity.groupBy("patient_id").agg(months.alias("_months"))
    rows = grid.join(active.hint("shuffle_hash"), "patient_id", "left").select(
        *KEY,
        F.try_element_at("_months", F.col("booking_month")).alias("_now"),
        F.try_element_at("_months", F.add_months("booking_month", -1)).alias("_before"),
    )
    engaged = (
        (F.col("_now.total_bookings") >= min_monthly)
        & (F.col("_before.total_bookings") >= min_monthly)
        & (F.col("_now.mobile_bookings") >= min_mobile)
    )
    return rows.select(
        *KEY,
        F.coalesce("_now.total_bookings", F.lit(0)).cast("bigint").alias("total_bookings"),
        F.coalesce("_now.mobile_bookings", F.lit(0)).cast("bigint").alias("mobile_bookings"),
        F.coalesce("_now.is_rebooking", F.lit(False)).alias("is_rebooking"),
        F.coalesce(engaged, F.lit(False)).alias("is_engaged"),
    )


def fact_patients_engagement(
    scope: DataFrame,
    grid: DataFrame,
    max_days: int | None = 30,
    min_monthly: int = 2,
    min_mobile: int = 1,
) -> DataFrame:
    """The monthly patient snapshot over the full patient-month grid."""
    activity = patient_month_activity(scope, max_days)
    return patient_month_engaged(grid, activity, min_monthly, min_mobile).select(*FACT_COLUMNS)
