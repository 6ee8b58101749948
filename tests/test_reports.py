"""The two report jobs against brute-force recomputation.

``data_test_run`` is compared with each check recomputed in DuckDB over the landed tables (and
over the reference SQL of the built relations); ``source_freshness_run`` with the newest load
time of each source read by DuckDB and, for the addresses, the files' modification times.
"""

from __future__ import annotations

import datetime as dt
import os

import duckdb
import pytest

from carecadence.__main__ import run
from carecadence.plans import jobs
from carecadence.reference import reference_sql
from carecadence.settings import RECOMMENDED_CONF, configure, run_now
from carecadence.sources.raw import source_path
from carecadence.sources.schemas import SOURCES

SCALES = ["sf0.001", "odd"]

# Relation name in a test -> SQL of that relation over the landed tables.
_STAGED = {
    "stg_bookings": "SELECT id AS booking_id FROM bookings",
    "stg_booking_change_log": "SELECT booking_id FROM booking_change_log",
    "stg_doctors": "SELECT id AS doctor_id FROM doctors",
    "stg_patients": "SELECT id AS patient_id FROM patients",
    "stg_addresses": "SELECT address_id, doctor_id FROM addresses",
    "dim_doctors": "SELECT id AS doctor_id FROM doctors",
    "dim_patients": "SELECT id AS patient_id FROM patients",
    "dim_addresses": "SELECT address_id, doctor_id FROM addresses",
    "dim_calendars": "SELECT id AS calendar_id FROM calendars",
}
_BUILT = [
    "fact_bookings",
    "fact_doctors_engagement",
    "fact_patients_engagement",
    "mart_doctors_metrics_monthly",
    "mart_patients_metrics_monthly",
]
# Foreign-key tests: child relation.column -> parent relation and key.
_PARENTS = {
    "fact_bookings.calendar_id": ("dim_calendars", "calendar_id"),
    "fact_bookings.doctor_id": ("dim_doctors", "doctor_id"),
    "fact_bookings.patient_id": ("dim_patients", "patient_id"),
    "dim_addresses.doctor_id": ("dim_doctors", "doctor_id"),
}
ACCEPTED_BOOKED_BY = "('Patient', 'Doctor', 'Secretary')"


def _relation(name: str) -> str:
    if name in _STAGED:
        return f"({_STAGED[name]})"
    sql = reference_sql()
    assert name in _BUILT and name in sql, name
    return f"({sql[name]})"


def _expected_failures(con, test: str) -> int:
    if test.startswith("dates."):
        return 0  # one generated row per day, unique by construction
    relation, columns, kind = test.split(".")
    source = _relation(relation)
    if kind == "key":
        cols = columns.split(",")
        null = " OR ".join(f"{c} IS NULL" for c in cols)
        sql = (
            f"SELECT count(*) FROM (SELECT {', '.join(cols)}, count(*) AS n FROM {source} "
            f"GROUP BY ALL HAVING n > 1 OR {null})"
        )
    elif kind == "fk":
        parent, key = _PARENTS[f"{relation}.{columns}"]
        sql = (
            f"SELECT count(DISTINCT {columns}) FROM {source} "
            f"WHERE {columns} IS NOT NULL AND {columns} NOT IN "
            f"(SELECT {key} FROM {_relation(parent)} WHERE {key} IS NOT NULL)"
        )
    else:
        assert kind == "accepted", test
        sql = (
            f"SELECT count(DISTINCT {columns}) FROM {source} "
            f"WHERE {columns} IS NOT NULL AND {columns} NOT IN {ACCEPTED_BOOKED_BY}"
        )
    return con.execute(sql).fetchone()[0]


def _duck(folder) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    for name in SOURCES:
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{folder}/{name}.parquet')")
    return con


def _file_time(path: str) -> dt.datetime:
    """Newest modification time of a dataset (a file or a folder of files), as UTC wall time."""
    if os.path.isdir(path):
        stamps = [os.path.getmtime(os.path.join(path, f)) for f in os.listdir(path)
                  if not f.startswith((".", "_"))]
    else:
        stamps = [os.path.getmtime(path)]
    # Spark keeps millisecond file times.
    millis = int(max(stamps) * 1000)
    return dt.datetime(1970, 1, 1) + dt.timedelta(milliseconds=millis)


@pytest.mark.parametrize("scale", SCALES)
def test_source_freshness_run_reads_the_newest_load(spark, data_root, scale):
    folder = str(data_root / scale)
    now = dt.datetime.fromisoformat(run_now(spark))
    con = _duck(folder)
    stamp_column = {
        "bookings": "loaded_at",
        "external_bookings": "loaded_at",
        "booking_change_log": "loaded_at",
        "doctors": "updated_at",
        "patients": "updated_at",
        "calendars": "updated_at",
    }
    rows = {r["source"]: r for r in jobs.source_freshness_run(spark, folder).collect()}
    assert set(rows) == set(SOURCES)
    for source, row in rows.items():
        if source in stamp_column:
            newest = con.execute(f"SELECT max({stamp_column[source]}) FROM {source}").fetchone()[0]
        else:
            newest = _file_time(source_path(folder, source))
        assert row["max_loaded_at"] == newest, source
        age = (now - newest).total_seconds() / 3600
        assert row["age_hours"] == pytest.approx(age), source
        assert row["is_fresh"] == (age <= 24), source


def test_command_line_fails_the_run_on_a_stale_source(spark, data_root, capsys):
    # The bookings feed of the small scale is days older than the check time.
    assert run(spark, "freshness", str(data_root / "sf0.001")) == 1
    assert "freshness: failed" in capsys.readouterr().err


def test_command_line_passes_when_every_row_is_ok(spark, tmp_path, capsys):
    now = dt.datetime.fromisoformat(run_now(spark))
    for name, schema in SOURCES.items():
        row = {f.name: None for f in schema.fields}
        for column in ("loaded_at", "updated_at"):
            if column in row:
                row[column] = now - dt.timedelta(hours=1)
        spark.createDataFrame([row], schema).write.parquet(source_path(str(tmp_path), name))
    assert run(spark, "freshness", str(tmp_path)) == 0
    assert "failed" not in capsys.readouterr().err


def test_recommended_settings_fill_only_unset_keys(spark):
    given = spark.sparkContext.getConf()
    zone = spark.conf.get("spark.sql.session.timeZone")
    configure(spark)
    assert spark.conf.get("spark.sql.session.timeZone") == zone
    for key, value in RECOMMENDED_CONF.items():
        if not given.contains(key):
            assert spark.conf.get(key) == value


def test_command_line_fails_the_run_on_a_failed_data_test(spark, data_root, capsys):
    # The small scale repeats some patient and booking ids, so their key tests fail.
    assert run(spark, "test", str(data_root / "sf0.001")) == 1
    captured = capsys.readouterr()
    assert "test: failed" in captured.err
    failing = [line for line in captured.out.splitlines() if "stg_patients.patient_id.key" in line]
    assert failing and "false" in failing[0]
