"""Reports on appointments, channels, deliveries and doctors that build on the booking relations."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from carecadence.functions.predicates import ACCEPTED_BOOKED_BY, is_mobile, percent
from carecadence.operators.bookings import label_feeds
from carecadence.operators.skew import splittable_join

APPOINTMENT_COLUMNS = [
    "calendar_id", "doctor_id", "patient_id", "start_at", "end_at", "service", "source", "booked_by", "canceled_at",
]  # taken from the last delivery of a chain's latest event
RETENTION_MONTHS = (1, 3, 6)
HISTORY_DESCRIPTION = (
    "Every version of a doctor's record and the time it held.",
    {
        "doctor_id": "Doctor the record describes.",
        "first_name": "First name.",
        "last_name": "Last name.",
        "phone_number": "Phone number as entered.",
        "profile_url": "Address of the public profile.",
        "email": "E-mail address.",
        "city": "City of the practice.",
        "specializations": "Medical specializations as entered.",
        "created_at": "When the doctor's record was created.",
        "updated_at": "When this version was saved.",
        "valid_from": "Start of the version's time, its updated_at.",
        "valid_to": "Start of the next version; NULL for the newest.",
        "is_current": "Whether this is the doctor's newest version.",
    },
)


def _month(column: str) -> Column:
    return F.trunc(F.col(column).cast("date"), "month")


def _running_percent(rows: DataFrame, count: str, group: list[str], order: str) -> Column:
    """Share of a group's ``count`` up to and including each row, in percent. Groups are small: one row
    per day at most."""
    within = Window.partitionBy(*group)
    so_far = within.orderBy(order).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return percent(F.sum(count).over(so_far), F.sum(count).over(within))


def appointment_schedule(latest: DataFrame, marketplace_raw: DataFrame, external_raw: DataFrame) -> DataFrame:
    """The current appointment of every booking chain: its latest event as last delivered, so that a
    cancellation delivered later counts. A missing end is the start plus the duration."""
    payload = F.struct(*APPOINTMENT_COLUMNS, "duration")
    deliveries = label_feeds(marketplace_raw, external_raw).groupBy(F.col("id").alias("booking_id"))
    last = deliveries.agg(F.max_by(payload, F.struct("loaded_at", payload)).alias("last"))
    rows = latest.select("chain_id", "booking_id", "created_at").join(last, "booking_id")
    end = F.coalesce("last.end_at", F.col("last.start_at") + F.make_dt_interval(mins=F.col("last.duration")))
    return rows.select(
        "chain_id", "booking_id", "last.calendar_id", "last.doctor_id", "last.patient_id", "created_at",
        "last.start_at", end.alias("end_at"), "last.service", "last.source", "last.booked_by", "last.canceled_at",
    )


def booking_lead_time(schedule: DataFrame) -> DataFrame:
    """How many calendar days ahead appointments are booked, per month of booking and role."""
    role = F.lower("booked_by")
    known = role.isin(*(r.lower() for r in ACCEPTED_BOOKED_BY))
    group = ["booking_month", "role"]
    counts = (
        schedule.filter("created_at IS NOT NULL AND start_at IS NOT NULL")
        .groupBy(
            _month("created_at").alias("booking_month"),
            F.when(known, role).otherwise("other").alias("role"),
            F.datediff(F.col("start_at").cast("date"), F.col("created_at").cast("date")).alias("lead_days"),
        )
        .agg(F.count("*").alias("bookings"))
    )
    return counts.withColumn("cumulative_percent", _running_percent(counts, "bookings", group, "lead_days"))


def doctor_retention_cohorts(fact: DataFrame, as_of: str | dt.date) -> DataFrame:
    """Of the doctors first engaged in a month, the share engaged 1, 3 and 6 months later. Only months
    that ended before ``as_of`` are judged."""
    cohort = fact.filter("is_first_engagement_month").select(
        "doctor_id", F.col("booking_month").alias("cohort_month"), F.explode(F.array(*map(F.lit, RETENTION_MONTHS))).alias("months_later")
    )
    cohort = cohort.withColumn("booking_month", F.add_months("cohort_month", F.col("months_later")))
    cohort = cohort.filter(F.last_day("booking_month") < F.lit(as_of).cast("date"))
    engaged = fact.filter("is_engaged").select("doctor_id", "booking_month", F.lit(1).alias("stayed"))
    counts = cohort.join(engaged, ["doctor_id", "booking_month"], "left").groupBy("cohort_month", "months_later")
    counts = counts.agg(F.count("*").alias("doctors"), F.count("stayed").alias("engaged_doctors"))
    return counts.withColumn("retention_percent", percent(F.col("engaged_doctors"), F.col("doctors")))


def patient_channel_mix(scope: DataFrame) -> DataFrame:
    """Monthly patient bookings per channel, whatever its letter case and outer spaces, and how many
    mobile bookings the exact channel name misses."""
    mobile = F.coalesce(F.lower(F.trim("source")) == "mobile app", F.lit(False))
    counts = scope.groupBy("booking_month", F.lower(F.trim("source")).alias("channel")).agg(
        F.count("*").alias("bookings"),
        F.count_if(is_mobile()).alias("exact_mobile_bookings"),
        F.count_if(mobile & ~is_mobile()).alias("missed_mobile_bookings"),
    )
    share = percent(F.col("bookings"), F.sum("bookings").over(Window.partitionBy("booking_month")))
    return counts.select(
        "booking_month", "channel", "bookings", share.alias("percent_of_month"), "exact_mobile_bookings", "missed_mobile_bookings"
    )


def booking_event_accounting(
    marketplace_raw: DataFrame, external_raw: DataFrame, latest: DataFrame, scope: DataFrame, doctors_raw: DataFrame
) -> DataFrame:
    """What became of every delivered booking row, per feed and month of creation: counted in the doctor
    metrics, delivered again later, superseded in its chain, canceled, of an unknown doctor, or out of range.

    Rows are counted per doctor before they meet the doctors, so a busy doctor is one row per month by then.
    """
    deliveries = label_feeds(marketplace_raw, external_raw)
    last = deliveries.groupBy(F.col("id").alias("booking_id")).agg(
        F.max(F.struct("loaded_at", "feed", "created_at", "doctor_id")).alias("last")
    )
    # How far an id gets: 1 latest event of a chain, 2 not canceled either, 3 in the doctor metrics.
    reached = latest.select("booking_id", F.when(F.col("canceled_at").isNull(), 2).otherwise(1).alias("reached"))
    reached = reached.unionByName(scope.select("booking_id", F.lit(3).alias("reached")))
    reached = reached.groupBy("booking_id").agg(F.max("reached").alias("reached"))
    month = _month("last.created_at").alias("created_month")
    doctor = F.when(F.col("reached") == 2, F.col("last.doctor_id")).alias("doctor_id")
    counts = last.join(reached, "booking_id", "left").groupBy(F.col("last.feed").alias("feed"), month, "reached", doctor)
    doctors = doctors_raw.select(F.col("id").alias("doctor_id"), F.lit(True).alias("known")).distinct()
    counts = counts.agg(F.count("*").alias("n")).join(doctors, "doctor_id", "left")
    outcome = (
        F.when(F.col("reached") == 3, "counted").when(F.col("reached").isNull(), "superseded").when(F.col("reached") == 1, "canceled")
        .when(F.col("known").isNull(), "unknown_doctor").otherwise("out_of_range")
    )
    # Of all rows of a month, those that are no id's last delivery were delivered again.
    both = F.array(F.struct(outcome.alias("outcome"), F.col("n")), F.struct(F.lit("redelivered").alias("outcome"), (-F.col("n")).alias("n")))
    judged = counts.select("feed", "created_month", F.inline(both))
    delivered = deliveries.groupBy("feed", _month("created_at").alias("created_month")).agg(F.count("*").alias("n"))
    rows = judged.unionByName(delivered.withColumn("outcome", F.lit("redelivered")))
    rows = rows.groupBy("feed", "created_month", "outcome").agg(F.sum("n").alias("event_rows")).filter("event_rows > 0")
    of_month = F.sum("event_rows").over(Window.partitionBy("feed", "created_month"))
    return rows.withColumn("percent_of_month", percent(F.col("event_rows"), of_month))


def late_delivery_completeness(marketplace_raw: DataFrame, external_raw: DataFrame) -> DataFrame:
    """How much of a month's events had been delivered so many days after the month's end. Repeated
    deliveries of an event don't count."""
    first = label_feeds(marketplace_raw, external_raw).groupBy("feed", "id")
    first = first.agg(F.min(F.struct("loaded_at", "created_at")).alias("first")).select("feed", "first.*")
    created, loaded = F.col("created_at").cast("date"), F.col("loaded_at").cast("date")
    counts = (
        first.filter("created_at IS NOT NULL")
        .groupBy(
            "feed",
            _month("created_at").alias("booking_month"),
            F.greatest(F.datediff(loaded, F.last_day(created)), F.lit(0)).alias("days_after_month_end"),
        )
        .agg(F.count("*").alias("new_events"))
    )
    group = ["feed", "booking_month"]
    return counts.withColumn("percent_complete", _running_percent(counts, "new_events", group, "days_after_month_end"))


def specialization_demand(schedule: DataFrame, doctors_raw: DataFrame) -> DataFrame:
    """Monthly bookings, cancellations, patients and doctors per medical specialization. A booking counts
    in each specialization of its doctor, or under NULL if none is known."""
    entries = doctors_raw.select(F.col("id").alias("doctor_id"), F.explode("specializations").alias("entry"))
    named = entries.select("doctor_id", F.lower(F.trim("entry")).alias("specialization"))
    named = named.filter("specialization <> ''").distinct()
    booked = splittable_join(schedule.filter("created_at IS NOT NULL"), named, "doctor_id", "left")
    return booked.groupBy("specialization", _month("created_at").alias("booking_month")).agg(
        F.count("*").alias("bookings"),
        F.count("canceled_at").alias("canceled_bookings"),
        F.count_distinct("patient_id").alias("patients"),
        F.count_distinct("doctor_id").alias("doctors"),
    )


def doctor_history(staged_doctors: DataFrame) -> DataFrame:
    """Each version of a doctor's record with the time it held. A version without an update time is the
    oldest; of differing rows with one update time, one is kept whole."""
    columns = staged_doctors.columns
    versions = staged_doctors.groupBy("doctor_id", "updated_at").agg(F.max(F.struct(*columns)).alias("row")).select("row.*")
    order = Window.partitionBy("doctor_id").orderBy(F.col("updated_at").asc_nulls_first())
    return versions.select(
        *columns,
        F.col("updated_at").alias("valid_from"),
        F.lead("updated_at").over(order).alias("valid_to"),
        F.lead(F.lit(1)).over(order).isNull().alias("is_current"),
    )


def bookings_with_doctor_record(latest: DataFrame, history: DataFrame) -> DataFrame:
    """The latest event of each booking chain with the doctor's city and specializations as recorded when it was
    made. A booking older than its doctor's first version gets that one, marked as not of its time.

    The versions of a doctor follow each other without gaps, so each booking meets exactly one. A busy
    doctor's bookings can be split over several tasks (see ``splittable_join``).
    """
    oldest = F.lag(F.lit(1)).over(Window.partitionBy("doctor_id").orderBy(F.col("valid_from").asc_nulls_first())).isNull()
    versions = history.select("doctor_id", "valid_from", "valid_to", "city", "specializations", oldest.alias("_oldest"))
    made = F.col("created_at")
    holds = (F.col("_oldest") | (F.col("valid_from") <= made)) & (F.col("valid_to").isNull() | (made < F.col("valid_to")))
    rows = latest.select("chain_id", "booking_id", "doctor_id", "created_at")
    met = splittable_join(rows, versions, "doctor_id", "left", holds & made.isNotNull())
    of_time = F.when(F.col("_oldest").isNotNull(), F.col("valid_from").isNull() | (F.col("valid_from") <= made))
    return met.select(*rows.columns, "valid_from", "city", "specializations", of_time.alias("is_record_of_time"))


def patient_booking_sessions(flagged: DataFrame, minutes: int = 30) -> DataFrame:
    """Patient bookings (see ``flag_rebooking``) grouped into sittings: each booking of a sitting was made less than
    so many ``minutes`` after the one before. A sitting is a return if its first booking is."""
    # Spark joins bookings that are exactly the gap apart, so the gap is a microsecond shorter.
    gap = f"{minutes - 1} minutes 59 seconds 999999 microseconds"
    sittings = flagged.groupBy("patient_id", F.session_window("created_at", gap)).agg(
        F.min("created_at").alias("session_start"),
        F.max("created_at").alias("session_end"),
        F.count("*").alias("bookings"),
        F.size(F.collect_set("doctor_id")).cast("long").alias("doctors"),
        F.min_by("is_rebooking", F.struct("created_at", "booking_id")).alias("is_rebooking"),
    )
    return sittings.drop("session_window")


def doctor_engagement_survival(fact: DataFrame, as_of: str | dt.date) -> DataFrame:
    """The Kaplan-Meier estimate of how many doctors stay engaged for longer than so many months from their first
    engaged one. Only months that ended before ``as_of`` count; doctors engaged in the last of them have
    not lapsed yet."""
    past = fact.filter(F.last_day("booking_month") < F.lit(as_of).cast("date"))
    first = F.min(F.when(F.col("is_engaged"), F.col("booking_month"))).over(Window.partitionBy("doctor_id"))
    since = past.withColumn("first", first).filter("booking_month >= first").groupBy("doctor_id", "first")
    spells = since.agg(F.min(F.when(~F.col("is_engaged"), F.col("booking_month"))).alias("lapse"), F.max("booking_month").alias("last"))
    end = F.coalesce("lapse", F.add_months("last", 1))
    months = F.months_between(end, "first").cast("int").alias("months_engaged")
    ended = spells.groupBy(months).agg(F.count("*").alias("doctors"), F.count("lapse").alias("lapsed_doctors"))
    # From here on there is one row per month of the longest spell.
    every = ended.agg(F.explode(F.sequence(F.lit(1), F.max("months_engaged"))).alias("months_engaged"))
    counts = every.join(ended, "months_engaged", "left").na.fill(0)
    order = Window.partitionBy(F.lit(1)).orderBy("months_engaged")
    at_risk = F.sum("doctors").over(order.rowsBetween(Window.currentRow, Window.unboundedFollowing))
    counts = counts.select("months_engaged", at_risk.alias("doctors_at_risk"), "lapsed_doctors")
    stay = F.collect_list(1 - F.col("lapsed_doctors") / F.col("doctors_at_risk")).over(order)
    return counts.withColumn("survival_percent", F.aggregate(stay, F.lit(100.0), lambda share, next_: share * next_))
