"""Staging and dimension relations: renames and projections of the raw sources.

Staging never filters, deduplicates or cleans: every raw row gives one staged row with its
values unchanged, so data checks downstream see the landings as delivered. Dimensions are the
staged relations as stored tables (current state, no history).
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

STAGED_BOOKING_COLUMNS = [
    "booking_id",
    "calendar_id",
    "patient_id",
    "doctor_id",
    "created_at",
    "start_at",
    "end_at",
    "duration",
    "service",
    "source",
    "canceled_at",
    "status",
    "booked_by",
]


def stage_bookings(raw: DataFrame) -> DataFrame:
    """A booking feed with ``id`` renamed to ``booking_id`` and the loader column dropped.
    Serves both the marketplace feed and the practice-software feed."""
    return raw.select(F.col("id").alias("booking_id"), *STAGED_BOOKING_COLUMNS[1:])


def stage_change_log(raw: DataFrame) -> DataFrame:
    """Chain membership: each event id with the root event of its chain."""
    return raw.select("original_booking_id", "booking_id")


def stage_doctors(raw: DataFrame) -> DataFrame:
    return raw.select(
        F.col("id").alias("doctor_id"),
        F.col("firstname").alias("first_name"),
        F.col("lastname").alias("last_name"),
        F.col("phonenumber").alias("phone_number"),
        "profile_url",
        "email",
        "city",
        "specializations",
        "created_at",
        "updated_at",
    )


def stage_patients(raw: DataFrame) -> DataFrame:
    return raw.select(
        F.col("id").alias("patient_id"),
        F.col("firstname").alias("first_name"),
        F.col("lastname").alias("last_name"),
        F.col("datebirth").alias("date_of_birth"),
        F.col("country").alias("country_code"),
        "address",
        F.col("phonenumber").alias("phone_number"),
        "email",
        "created_at",
        "updated_at",
    )


def stage_addresses(raw: DataFrame) -> DataFrame:
    return raw.select(
        "address_id", "facility_id", "doctor_id", "name", "post_code", "street", "only_online"
    )


def stage_calendars(raw: DataFrame) -> DataFrame:
    """Calendars with ``id`` renamed to ``calendar_id``; ``slots`` stays the stored JSON text."""
    return raw.select(
        F.col("id").alias("calendar_id"),
        "address_id",
        "doctor_id",
        "status",
        "slots",
        "created_at",
        "updated_at",
    )


def dim_doctors(staged: DataFrame) -> DataFrame:
    return staged.select(
        "doctor_id",
        "first_name",
        "last_name",
        "phone_number",
        "profile_url",
        "email",
        "city",
        "specializations",
        "created_at",
        "updated_at",
    )


def dim_patients(staged: DataFrame) -> DataFrame:
    return staged.select(
        "patient_id",
        "first_name",
        "last_name",
        "date_of_birth",
        "country_code",
        "address",
        "phone_number",
        "email",
        "created_at",
        "updated_at",
    )


def dim_addresses(staged: DataFrame) -> DataFrame:
    return staged.select(
        "address_id", "facility_id", "doctor_id", "name", "post_code", "street", "only_online"
    )


def dim_calendars(staged: DataFrame) -> DataFrame:
    """Built from staged calendars (not addresses)."""
    return staged.select(
        "calendar_id", "address_id", "doctor_id", "status", "slots", "created_at", "updated_at"
    )


# Descriptions stored with the dimension tables, table first, then per column.
DIMENSION_DESCRIPTIONS: dict[str, tuple[str, dict[str, str]]] = {
    "dim_doctors": (
        "Doctors registered on the marketplace, current state.",
        {
            "doctor_id": "Doctor identifier.",
            "first_name": "First name.",
            "last_name": "Last name.",
            "phone_number": "Phone number as entered.",
            "profile_url": "Address of the public profile.",
            "email": "E-mail address.",
            "city": "City of the practice.",
            "specializations": "Specializations as delivered, order kept.",
            "created_at": "When the doctor account was created.",
            "updated_at": "When the doctor's record last changed.",
        },
    ),
    "dim_patients": (
        "Patients registered on the marketplace, current state.",
        {
            "patient_id": "Patient identifier.",
            "first_name": "First name.",
            "last_name": "Last name.",
            "date_of_birth": "Birth date as delivered.",
            "country_code": "Country of residence as entered, mostly an ISO code.",
            "address": "Postal address as entered.",
            "phone_number": "Phone number as entered.",
            "email": "E-mail address as entered.",
            "created_at": "When the patient account was created.",
            "updated_at": "When the patient's record last changed.",
        },
    ),
    "dim_addresses": (
        "Addresses where doctors practise.",
        {
            "address_id": "Address identifier.",
            "facility_id": "Facility at the address; NULL for private practices.",
            "doctor_id": "Doctor who practises there.",
            "name": "Name of the practice or facility.",
            "post_code": "Postal code as entered; NULL when online.",
            "street": "Street and number; NULL when online.",
            "only_online": "True when the address only offers online visits.",
        },
    ),
    "dim_calendars": (
        "Doctor and service calendars.",
        {
            "calendar_id": "Calendar identifier.",
            "address_id": "Address where the appointments take place.",
            "doctor_id": "Owning doctor; NULL for service calendars.",
            "status": "Whether the calendar takes bookings (enable) or not (disable), as delivered.",
            "slots": "Weekly slot templates as stored JSON text.",
            "created_at": "When the calendar was created.",
            "updated_at": "When the calendar last changed.",
        },
    ),
}
