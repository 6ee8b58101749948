"""Booking events and booking chains.

A booking chain is every event that shares a root in the change log: a move creates a new
event, and the log maps each event to the chain's first event. The booking fact carries every
event with its root; the latest event of a chain is its final state.

Partitioning: repeated deliveries fold map-side before the exchanges of the fact. The chain window keeps each task's newest event
per chain before its exchange on ``chain_id``, so a long chain never moves whole.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from carecadence.functions.predicates import booked_by_role
from carecadence.operators.staging import STAGED_BOOKING_COLUMNS

FACT_COLUMNS = [
    "original_booking_id",
    "booking_id",
    "calendar_id",
    "doctor_id",
    "patient_id",
    "created_at",
    "status",
    "source",
    "booked_by",
    "canceled_at",
]
EVENT_COLUMNS = FACT_COLUMNS[1:]
LATEST_COLUMNS = FACT_COLUMNS + ["chain_id"]
RAW_FEED_COLUMNS = ["id"] + STAGED_BOOKING_COLUMNS[1:] + ["loaded_at"]

FACT_DESCRIPTION = (
    "Every booking event of both feeds with the root of its booking chain.",
    {
        "original_booking_id": "Root event of the booking chain; NULL when the event is not logged.",
        "booking_id": "Booking event identifier.",
        "calendar_id": "Calendar that was booked.",
        "doctor_id": "Doctor who was booked.",
        "patient_id": "Patient the appointment is for; NULL for blocked slots.",
        "created_at": "When the event was made.",
        "status": "State of the booking as delivered: booked, moved, canceled and other spellings.",
        "source": "Channel the booking was made through, as delivered.",
        "booked_by": "Who made the booking, as delivered.",
        "canceled_at": "Set on a canceled chain's last event.",
    },
)


def union_booking_feeds(marketplace: DataFrame, external: DataFrame) -> DataFrame:
    """Both staged feeds as one relation, matched by column name; duplicates kept."""
    return marketplace.unionByName(external)


def attach_lineage(bookings: DataFrame, change_log: DataFrame) -> DataFrame:
    """Left join of booking rows to the change log on ``booking_id``; the root is NULL for an
    unlogged event, and repeated log rows repeat the event."""
    log = change_log.select("original_booking_id", "booking_id")
    return bookings.join(log, "booking_id", "left").select(*FACT_COLUMNS)


def fact_bookings(marketplace: DataFrame, external: DataFrame, change_log: DataFrame) -> DataFrame:
    """Every distinct booking event of both staged feeds with each distinct root of its chain.

    The result is a set: re-delivered events and repeated log rows collapse, while an id
    delivered with differing content keeps one row per content. See ``fact_from_events`` for
    the plan.
    """
    return fact_from_events(union_booking_feeds(marketplace, external), change_log)


def fact_from_events(events: DataFrame, change_log: DataFrame) -> DataFrame:
    """The booking fact of already-unioned staged events (see ``fact_bookings``).

    Repeated events and log rows are dropped first, map-side before any exchange, and no id's rows
    are ever gathered into one value: an id delivered with millions of contents costs millions of
    plain rows, which the join can spill and adaptive execution can split.
    """
    distinct_events = events.select(*EVENT_COLUMNS).distinct()
    roots = change_log.select("original_booking_id", "booking_id").distinct()
    return distinct_events.join(roots, "booking_id", "left").select(*FACT_COLUMNS)


def chain_id(fact: DataFrame) -> Column:
    """The chain key: the root event, or the event itself when the log does not name it."""
    return F.coalesce(fact["original_booking_id"], fact["booking_id"])


def latest_first() -> list:
    """Order of events inside a chain, newest first: time (NULL lowest), then id, then the
    remaining columns so that conflicting deliveries of one id resolve the same way on every
    run."""
    return [
        F.col("created_at").desc_nulls_last(),
        F.col("booking_id").desc(),
        F.col("canceled_at").desc_nulls_last(),
        F.col("status").desc_nulls_last(),
        F.col("booked_by").desc_nulls_last(),
        F.col("source").desc_nulls_last(),
        F.col("patient_id").desc_nulls_last(),
        F.col("doctor_id").desc_nulls_last(),
        F.col("calendar_id").desc_nulls_last(),
    ]


def latest_booking_event(fact: DataFrame) -> DataFrame:
    """The newest event of each booking chain, with its ``chain_id``.

    Unlogged events form their own chains. Status and cancellation play no part in the choice.
    Spark plans the rank filter as a window group limit, so each task keeps only its local top
    row per chain before the exchange.
    """
    ranked = fact.withColumn("chain_id", chain_id(fact)).withColumn(
        "_rank", F.row_number().over(Window.partitionBy("chain_id").orderBy(*latest_first()))
    )
    return ranked.filter(F.col("_rank") == 1).select(*LATEST_COLUMNS)


def active_bookings(latest: DataFrame) -> DataFrame:
    """Chains whose latest event has no cancellation time, whatever its status text says."""
    return latest.filter(F.col("canceled_at").isNull())


def bookings_by_role(latest: DataFrame, role: str) -> DataFrame:
    """Latest events made by ``role`` (patient, doctor or secretary), compared without case."""
    return latest.filter(booked_by_role(role))


def label_feeds(marketplace_raw: DataFrame, external_raw: DataFrame) -> DataFrame:
    """Both raw feeds with a ``feed`` column naming where each row came from."""
    return marketplace_raw.select(F.lit("bookings").alias("feed"), *RAW_FEED_COLUMNS).unionByName(
        external_raw.select(F.lit("external_bookings").alias("feed"), *RAW_FEED_COLUMNS)
    )


def dedupe_booking_events(marketplace_raw: DataFrame, external_raw: DataFrame) -> DataFrame:
    """One row per (feed, id): the last delivery (latest ``loaded_at``), with ``copies`` the
    number of deliveries. An aggregation rather than a window, so each task folds its own
    copies before the exchange and a much re-delivered id never lands whole in one buffer."""
    feeds = label_feeds(marketplace_raw, external_raw)
    payload = [c for c in RAW_FEED_COLUMNS if c != "id"]
    # Latest delivery first by loaded_at; the remaining fields only make the pick repeatable.
    ordering = F.struct("loaded_at", *[c for c in payload if c != "loaded_at"])
    last = feeds.groupBy("feed", "id").agg(
        F.max_by(F.struct(*payload), ordering).alias("_last"),
        F.count(F.lit(1)).alias("copies"),
    )
    return last.select("feed", "id", *[F.col(f"_last.{c}").alias(c) for c in payload], "copies")


def booking_chain_summary(fact: DataFrame) -> DataFrame:
    """One row per chain: distinct events, first and last creation time, the latest event's id,
    status and cancellation, and whether the log names any of its events.

    The latest event is picked with the same ordering as ``latest_booking_event``, inside the
    same aggregation, so the summary costs one exchange on ``chain_id``.
    """
    with_chain = fact.withColumn("chain_id", chain_id(fact))
    # Structs compare field by field with NULL lowest, matching latest_first() read backwards.
    order_key = F.struct(
        "created_at",
        "booking_id",
        "canceled_at",
        "status",
        "booked_by",
        "source",
        "patient_id",
        "doctor_id",
        "calendar_id",
    )
    summary = with_chain.groupBy("chain_id").agg(
        F.count_distinct("booking_id").alias("events"),
        F.min("created_at").alias("first_created_at"),
        F.max("created_at").alias("last_created_at"),
        F.max_by(F.struct("booking_id", "status", "canceled_at"), order_key).alias("_latest"),
        F.max(F.col("original_booking_id").isNotNull()).alias("is_logged"),
    )
    return summary.select(
        "chain_id",
        "events",
        "first_created_at",
        "last_created_at",
        F.col("_latest.booking_id").alias("latest_booking_id"),
        F.col("_latest.status").alias("latest_status"),
        F.col("_latest.canceled_at").isNotNull().alias("is_canceled"),
        "is_logged",
    )


def unseen_rows(incoming: DataFrame, existing: DataFrame, key: str = "booking_id") -> DataFrame:
    """Incoming rows whose key is not among the existing keys (a left anti join); repeats of an
    incoming row are all kept."""
    return incoming.join(existing.select(key).distinct(), key, "left_anti")
