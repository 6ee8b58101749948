from __future__ import annotations

import datetime as dt
import os
from pathlib import Path

import pytest
from pyspark.sql import SparkSession

from carecadence.sources.schemas import SOURCES


@pytest.fixture(scope="session")
def data_root() -> Path:
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def spark(tmp_path_factory) -> SparkSession:
    scratch = tmp_path_factory.mktemp("spark")
    session = (
        SparkSession.builder.master("local[*]")
        .appName("carecadence-tests")
        .config("carecadence.as_of", "2025-01-15")
        .config("carecadence.now", "2025-02-08 00:00:00")
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.ui.enabled", "false")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.warehouse.dir", str(scratch / "warehouse"))
        .config("spark.checkpoint.dir", str(scratch / "checkpoints"))
        .getOrCreate()
    )
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


_DEFAULTS = {
    "bookings": dict(
        calendar_id=1, patient_id=None, doctor_id=1, created_at=None, start_at=None, end_at=None,
        duration=30, service="consultation", source="Desktop Website", canceled_at=None,
        status="booked", booked_by="Patient", loaded_at=dt.datetime(2024, 1, 1),
    ),
    "booking_change_log": dict(loaded_at=dt.datetime(2024, 1, 1)),
    "doctors": dict(
        firstname="A", lastname="B", phonenumber="1", profile_url="u", email="e", city="c",
        specializations=["x"], created_at=dt.datetime(2023, 1, 1), updated_at=dt.datetime(2024, 1, 1),
    ),
    "patients": dict(
        firstname="A", lastname="B", datebirth=dt.date(1990, 1, 1), country="PL", address="a",
        phonenumber="1", email="e", created_at=dt.datetime(2023, 1, 1), updated_at=dt.datetime(2024, 1, 1),
    ),
    "addresses": dict(facility_id=None, doctor_id=1, name="n", post_code="00-000", street="s", only_online=False),
    "calendars": dict(address_id=1, doctor_id=1, status="enable", slots="[]",
                      created_at=dt.datetime(2023, 1, 1), updated_at=dt.datetime(2024, 1, 1)),
}
_DEFAULTS["external_bookings"] = _DEFAULTS["bookings"]


@pytest.fixture
def landing(spark, tmp_path):
    """Write small made-up landings (rows as dicts, missing columns defaulted) to a folder and
    return it. The rows are invented for the tests."""

    def write(**tables: list[dict]) -> str:
        folder = tmp_path / "landing"
        for name, schema in SOURCES.items():
            rows = tables.get(name, [])
            full = [{**_DEFAULTS[name], **r} for r in rows]
            ordered = [tuple(r.get(f.name) for f in schema.fields) for r in full]
            spark.createDataFrame(ordered, schema).write.mode("overwrite").parquet(
                str(folder / f"{name}.parquet")
            )
        return str(folder)

    return write
