"""Streaming jobs on small made-up deliveries, run, stopped and restarted from their
checkpoints: the committed result must equal the batch result over everything delivered."""

from __future__ import annotations

import datetime as dt

from carecadence.operators import bookings
from carecadence.sources.schemas import BOOKING_EVENT
from carecadence.streaming import dedupe

DAY = dt.datetime(2024, 3, 1, 9, 0)
_EVENT = dict(
    calendar_id=1, patient_id=7, doctor_id=3, created_at=DAY, start_at=DAY, end_at=None,
    duration=None, service=None, source="Mobile App", canceled_at=None, status="booked",
    booked_by="Patient", loaded_at=DAY,
)


def _event(**values):
    row = {**_EVENT, **values}
    return tuple(row.get(f.name) for f in BOOKING_EVENT.fields)


def _deliver(spark, folder, rows, schema):
    """One delivery: a new file in the landing folder (append, so earlier files stay)."""
    spark.createDataFrame(rows, schema).coalesce(1).write.mode("append").parquet(folder)


def _run(query):
    query.awaitTermination()
    assert query.exception() is None


def test_dedupe_keeps_the_first_delivery_across_batches_and_restarts(spark, tmp_path):
    feed = str(tmp_path / "bookings")
    out, ckpt = str(tmp_path / "out"), str(tmp_path / "ckpt")
    later = DAY + dt.timedelta(days=2)
    # First delivery: id 1 twice in one batch (the earlier load wins), id 2 once, and id 3
    # with NULL fields.
    _deliver(spark, feed, [
        _event(id=1, loaded_at=later, status="moved"),
        _event(id=1, loaded_at=DAY),
        _event(id=2, loaded_at=DAY),
        _event(id=3, patient_id=None, source=None, booked_by=None, loaded_at=DAY),
    ], BOOKING_EVENT)
    _run(dedupe.start_dedupe(spark, {"bookings": feed}, out, ckpt))
    # After a restart: a re-delivery of id 2 is dropped, id 4 is new.
    _deliver(spark, feed, [_event(id=2, loaded_at=later, status="canceled"), _event(id=4)],
             BOOKING_EVENT)
    _run(dedupe.start_dedupe(spark, {"bookings": feed}, out, ckpt))
    # A restart with nothing new adds nothing.
    _run(dedupe.start_dedupe(spark, {"bookings": feed}, out, ckpt))

    got = {(r["id"], r["status"], r["loaded_at"]) for r in dedupe.read_deduped(spark, out).collect()}
    assert got == {(1, "booked", DAY), (2, "booked", DAY), (3, "booked", DAY), (4, "booked", DAY)}
    assert dedupe.read_deduped(spark, out).count() == 4
