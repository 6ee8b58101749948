"""Approximate distinct patient counts for dashboards over long booking histories.

Counts are HyperLogLog sketches (Apache DataSketches, built into Spark). Each task builds its
own sketch and the exchange carries sketches rather than patient ids, so the cost no longer
grows with the number of distinct patients of a busy doctor or month. Sketches stay exact
while a group holds few values, and ``*_sketches`` variants return the mergeable binary
sketches so dashboards can roll months up with ``hll_union_agg`` without rescanning bookings.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# log2 of the sketch's bucket count; 12 gives about 1.6% relative standard error, 14 about 0.8%.
DOCTOR_MONTH_LG_K = 12
MONTH_LG_K = 14


def doctor_patient_sketches(scope: DataFrame, lg_k: int = DOCTOR_MONTH_LG_K) -> DataFrame:
    return scope.groupBy("doctor_id", "booking_month").agg(
        F.hll_sketch_agg("patient_id", lg_k).alias("patients_sketch")
    )


def approx_doctor_unique_patients(scope: DataFrame, lg_k: int = DOCTOR_MONTH_LG_K) -> DataFrame:
    """Estimated distinct non-NULL patients per doctor-month with scoped bookings."""
    return doctor_patient_sketches(scope, lg_k).select(
        "doctor_id",
        "booking_month",
        F.hll_sketch_estimate("patients_sketch").cast("double").alias("approx_unique_patients"),
    )


def monthly_patient_sketches(scope: DataFrame, lg_k: int = MONTH_LG_K) -> DataFrame:
    return scope.groupBy("booking_month").agg(
        F.hll_sketch_agg("patient_id", lg_k).alias("patients_sketch")
    )


def approx_monthly_active_patients(scope: DataFrame, lg_k: int = MONTH_LG_K) -> DataFrame:
    """Estimated distinct patients with a scoped booking per month."""
    return monthly_patient_sketches(scope, lg_k).select(
        "booking_month",
        F.hll_sketch_estimate("patients_sketch").cast("double").alias("approx_active_patients"),
    )
