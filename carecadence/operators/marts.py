"""Monthly KPI marts.

Both marts group the monthly facts by month only: a low-cardinality key whose partial
aggregation runs map-side, so the final exchange carries one row per task and month.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from carecadence.functions.predicates import percent
from carecadence.operators.doctors import with_next_month

DOCTOR_MART_COLUMNS = [
    "booking_month",
    "nb_of_engaged_doctors",
    "nb_of_engaged_doctors_with_at_least_3_patients",
    "nb_of_new_engaged_doctors",
    "nb_of_new_engaged_doctors_with_1_new_patient",
    "percent_of_new_engaged_doctors_with_1_new_patient",
    "nb_of_new_engaged_doctors_with_2_new_patients",
    "percent_of_engaged_doctors_with_at_least_3_patients",
]

PATIENT_MART_COLUMNS = [
    "booking_month",
    "total_patients",
    "mobile_bookings",
    "rebooking_patients",
    "rebooking_rate",
    "other_bookings",
    "percent_mobile_to_others",
]

DOCTOR_MART_DESCRIPTION = (
    "Monthly doctor KPIs: engaged doctors, those with three or more patients, newly engaged "
    "doctors and their new patients in the following month.",
    {
        "booking_month": "First day of the month.",
        "nb_of_engaged_doctors": "Engaged doctors.",
        "nb_of_engaged_doctors_with_at_least_3_patients": "Engaged doctors with three or more patients that month.",
        "nb_of_new_engaged_doctors": "Doctors engaged for the first time.",
        "nb_of_new_engaged_doctors_with_1_new_patient": "Newly engaged doctors with exactly one new "
        "marketplace patient the next month.",
        "nb_of_new_engaged_doctors_with_2_new_patients": "Newly engaged doctors with exactly two new "
        "patients the next month.",
        "percent_of_engaged_doctors_with_at_least_3_patients": "Share of engaged doctors with three or "
        "more patients, in percent; NULL without engaged doctors.",
        "percent_of_new_engaged_doctors_with_1_new_patient": "Share of newly engaged doctors "
        "with exactly one new marketplace patient the next month; NULL without newly engaged "
        "doctors.",
    },
)

PATIENT_MART_DESCRIPTION = (
    "Monthly patient KPIs: registered patients, Mobile App versus other bookings, and the share "
    "of patients who rebooked.",
    {
        "booking_month": "First day of the month.",
        "total_patients": "Patients registered by the month, active or not.",
        "mobile_bookings": "Bookings that patients made in the Mobile App.",
        "rebooking_patients": "Patients who booked again within 30 days.",
        "other_bookings": "Patient bookings through all other channels.",
        "rebooking_rate": "Rebooking patients per registered patient, in percent.",
        "percent_mobile_to_others": "Mobile App bookings per other booking, in percent; NULL "
        "when there are no other bookings.",
    },
)


def mart_doctors_metrics_monthly(
    fact: DataFrame, offset: int = 1, exact: bool = True
) -> DataFrame:
    """Doctor KPIs per month. New-patient conditions read the same doctor's counts ``offset``
    months after the first engaged month; ``exact`` compares with ``==`` (else ``>=``). A NULL
    next-month value never matches."""
    rows = with_next_month(fact, offset)

    def meets(column: str, value: int):
        c = F.col(column)
        return F.coalesce(c == value if exact else c >= value, F.lit(False))

    new = F.col("is_first_engagement_month")
    engaged = F.col("is_engaged")
    monthly = rows.groupBy("booking_month").agg(
        F.count_if(engaged).alias("nb_of_engaged_doctors"),
        F.count_if(engaged & (F.col("nb_of_unique_patients") >= 3)).alias(
            "nb_of_engaged_doctors_with_at_least_3_patients"
        ),
        F.count_if(new).alias("nb_of_new_engaged_doctors"),
        F.count_if(new & meets("next_nb_of_new_patients_from_marketplace", 1)).alias(
            "nb_of_new_engaged_doctors_with_1_new_patient"
        ),
        F.count_if(new & meets("next_nb_of_new_patients", 2)).alias(
            "nb_of_new_engaged_doctors_with_2_new_patients"
        ),
    )
    return monthly.select(
        "booking_month",
        "nb_of_engaged_doctors",
        "nb_of_engaged_doctors_with_at_least_3_patients",
        "nb_of_new_engaged_doctors",
        "nb_of_new_engaged_doctors_with_1_new_patient",
        percent(
            F.col("nb_of_new_engaged_doctors_with_1_new_patient"),
            F.col("nb_of_new_engaged_doctors"),
        ).alias("percent_of_new_engaged_doctors_with_1_new_patient"),
        "nb_of_new_engaged_doctors_with_2_new_patients",
        percent(
            F.col("nb_of_engaged_doctors_with_at_least_3_patients"),
            F.col("nb_of_engaged_doctors"),
        ).alias("percent_of_engaged_doctors_with_at_least_3_patients"),
    )


def mart_patients_metrics_monthly(fact: DataFrame) -> DataFrame:
    """Patient KPIs per month: registered patients, Mobile App and other bookings, rebooking
    patients and the two ratios (unrounded doubles, NULL on a zero divisor)."""
    monthly = fact.groupBy("booking_month").agg(
        F.count(F.lit(1)).alias("total_patients"),
        F.sum("mobile_bookings").cast("bigint").alias("mobile_bookings"),
        F.count_if("is_rebooking").alias("rebooking_patients"),
        F.sum(F.col("total_bookings") - F.col("mobile_bookings")).cast("bigint").alias(
            "other_bookings"
        ),
    )
    return monthly.select(
        "booking_month",
        "total_patients",
        "mobile_bookings",
        "rebooking_patients",
        percent(F.col("rebooking_patients"), F.col("total_patients")).alias("rebooking_rate"),
        "other_bookings",
        percent(F.col("mobile_bookings"), F.col("other_bookings")).alias(
            "percent_mobile_to_others"
        ),
    )


def monthly_rebooking_share(patient_mart: DataFrame) -> DataFrame:
    """What share of patients rebooked each month."""
    return patient_mart.select("booking_month", "total_patients", "rebooking_patients", "rebooking_rate")


def patient_rebooking_literal(fact_without_gap: DataFrame) -> DataFrame:
    """Rebooking per patient-month when any earlier patient booking counts (no day limit)."""
    return fact_without_gap.select("patient_id", "booking_month", "is_rebooking", "total_bookings")
