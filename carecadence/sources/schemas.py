"""Declared schemas of the raw landings.

The loaders deliver Parquet with no enforced schema, so every read applies these: a declared
column missing from the files reads as NULL, undeclared columns are not returned, and
timestamps stay without time zone (local wall time).
"""

from __future__ import annotations

from pyspark.sql import types as T

_ntz = T.TimestampNTZType()

BOOKING_EVENT = T.StructType(
    [
        T.StructField("id", T.LongType()),
        T.StructField("calendar_id", T.LongType()),
        T.StructField("patient_id", T.LongType()),
        T.StructField("doctor_id", T.LongType()),
        T.StructField("created_at", _ntz),
        T.StructField("start_at", _ntz),
        T.StructField("end_at", _ntz),
        T.StructField("duration", T.IntegerType()),
        T.StructField("service", T.StringType()),
        T.StructField("source", T.StringType()),
        T.StructField("canceled_at", _ntz),
        T.StructField("status", T.StringType()),
        T.StructField("booked_by", T.StringType()),
        T.StructField("loaded_at", _ntz),
    ]
)

CHANGE_LOG = T.StructType(
    [
        T.StructField("original_booking_id", T.LongType()),
        T.StructField("booking_id", T.LongType()),
        T.StructField("loaded_at", _ntz),
    ]
)

DOCTORS = T.StructType(
    [
        T.StructField("id", T.LongType()),
        T.StructField("firstname", T.StringType()),
        T.StructField("lastname", T.StringType()),
        T.StructField("phonenumber", T.StringType()),
        T.StructField("profile_url", T.StringType()),
        T.StructField("email", T.StringType()),
        T.StructField("city", T.StringType()),
        T.StructField("specializations", T.ArrayType(T.StringType())),
        T.StructField("created_at", _ntz),
        T.StructField("updated_at", _ntz),
    ]
)

PATIENTS = T.StructType(
    [
        T.StructField("id", T.LongType()),
        T.StructField("firstname", T.StringType()),
        T.StructField("lastname", T.StringType()),
        T.StructField("datebirth", T.DateType()),
        T.StructField("country", T.StringType()),
        T.StructField("address", T.StringType()),
        T.StructField("phonenumber", T.StringType()),
        T.StructField("email", T.StringType()),
        T.StructField("created_at", _ntz),
        T.StructField("updated_at", _ntz),
    ]
)

ADDRESSES = T.StructType(
    [
        T.StructField("address_id", T.LongType()),
        T.StructField("facility_id", T.LongType()),
        T.StructField("doctor_id", T.LongType()),
        T.StructField("name", T.StringType()),
        T.StructField("post_code", T.StringType()),
        T.StructField("street", T.StringType()),
        T.StructField("only_online", T.BooleanType()),
    ]
)

CALENDARS = T.StructType(
    [
        T.StructField("id", T.LongType()),
        T.StructField("address_id", T.LongType()),
        T.StructField("doctor_id", T.LongType()),
        T.StructField("status", T.StringType()),
        T.StructField("slots", T.StringType()),
        T.StructField("created_at", _ntz),
        T.StructField("updated_at", _ntz),
    ]
)

# Raw source name -> declared schema. The two booking feeds share one schema.
SOURCES: dict[str, T.StructType] = {
    "bookings": BOOKING_EVENT,
    "external_bookings": BOOKING_EVENT,
    "booking_change_log": CHANGE_LOG,
    "doctors": DOCTORS,
    "patients": PATIENTS,
    "addresses": ADDRESSES,
    "calendars": CALENDARS,
}

# Column that records when a source row landed, used by freshness checks. None means the
# source has no such column and the files' modification time stands in for it.
LOAD_TIME_COLUMN: dict[str, str | None] = {
    "bookings": "loaded_at",
    "external_bookings": "loaded_at",
    "booking_change_log": "loaded_at",
    "doctors": "updated_at",
    "patients": "updated_at",
    "addresses": None,
    "calendars": "updated_at",
}
