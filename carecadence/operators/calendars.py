"""What calendars offer, how their time is booked, and what becomes of canceled appointments.

One calendar may hold a large share of all appointments. Appointments therefore meet per calendar and day
or week, and where ranges are compared with each other, equal ones are folded first: how many differ is
bounded by the clock, not by the data.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from carecadence.functions.dates import SPINE_START, iso_week_monday, spine_end
from carecadence.functions.predicates import percent
from carecadence.functions.ranges import borders, cut, minutes_where, overlapping, swept

TEMPLATE = "array<struct<weekday:string,start:string,end:string,duration:string,service:string>>"
CLOCK = "^([01][0-9]|2[0-3]):[0-5][0-9]$"


def booked_ranges(schedule: DataFrame) -> DataFrame:
    """Appointments that take up time on a calendar: not canceled, and ending after their start."""
    return schedule.filter("canceled_at IS NULL AND calendar_id IS NOT NULL AND start_at < end_at")


def _minute(clock: str) -> Column:
    """Minutes since midnight of a time written HH:MM; NULL for anything else."""
    time = F.when(F.col(clock).rlike(CLOCK), F.col(clock))
    return F.substring(time, 1, 2).cast("int") * 60 + F.substring(time, 4, 2).cast("int")


def slot_templates(calendars: DataFrame) -> DataFrame:
    """The weekly templates of each calendar (``id``): weekday from 1 for Monday, first and last minute of the day,
    duration in minutes (NULL unless a positive whole number) and service. Unreadable and invalid templates
    are left out."""
    read = calendars.select("id", F.explode(F.from_json("slots", TEMPLATE)).alias("t")).select("id", "t.*")
    valid = read.select(
        F.col("id").alias("calendar_id"),
        F.when(F.col("weekday").rlike("^[1-7]$"), F.col("weekday")).cast("int").alias("weekday"),
        _minute("start").alias("from_minute"),
        _minute("end").alias("to_minute"),
        F.when(F.col("duration").rlike("^0*[1-9][0-9]{0,5}$"), F.col("duration")).cast("int").alias("duration"),
        "service",
    )
    return valid.filter("weekday IS NOT NULL AND from_minute < to_minute")


def _at(day: Column, minute: Column) -> Column:
    return day.cast("timestamp_ntz") + F.make_dt_interval(mins=minute)


def double_booked_calendars(schedule: DataFrame) -> DataFrame:
    """Days on which a calendar holds overlapping appointments: the minutes covered more than once and the most
    appointments at one moment."""
    keys = ["calendar_id", "day"]
    open_now = swept(borders(cut(booked_ranges(schedule), "day"), keys, "appointments"), keys, "appointments")
    days = open_now.groupBy(*keys).agg(
        minutes_where(F.col("appointments") > 1).alias("double_booked_minutes"), F.max("appointments").alias("peak_appointments")
    )
    return days.filter("peak_appointments > 1")


def canceled_slot_refill(schedule: DataFrame) -> DataFrame:
    """Per month, how many canceled appointments had (part of) their time booked again after the cancellation.

    Whether any later booking overlaps a canceled time depends only on the newest one that does, so each
    canceled time is compared once with each time booked on its calendar that day.
    """
    ranges = ["calendar_id", "start_at", "end_at"]
    canceled = schedule.filter("canceled_at IS NOT NULL AND calendar_id IS NOT NULL AND start_at < end_at")
    booked = booked_ranges(schedule).groupBy(*ranges).agg(F.max("created_at").alias("newest"))
    booked = cut(booked, "day").withColumnsRenamed({"start_at": "from", "end_at": "to"})
    times = canceled.select(*ranges, F.col("start_at").alias("_start"), F.col("end_at").alias("_end")).distinct()
    met = cut(times, "day", "_start", "_end").join(booked, ["calendar_id", "day"])
    met = met.filter(overlapping(F.col("_start"), F.col("_end"), F.col("from"), F.col("to")))
    newest = met.groupBy(*ranges).agg(F.max("newest").alias("newest"))
    refilled = canceled.join(newest, ranges, "left").groupBy(F.trunc("start_at", "month").alias("appointment_month"))
    counts = refilled.agg(
        F.count("*").alias("canceled_appointments"), F.count_if(F.col("newest") > F.col("canceled_at")).alias("refilled_appointments")
    )
    return counts.withColumn("refill_percent", percent(F.col("refilled_appointments"), F.col("canceled_appointments")))


def calendar_slot_utilization(
    schedule: DataFrame, calendars: DataFrame, as_of: str | dt.date, start: str | dt.date = SPINE_START
) -> DataFrame:
    """Minutes offered, booked, and both, per calendar and week, idle weeks included."""
    keys = ["calendar_id", "week"]
    templates = slot_templates(calendars)
    # What a calendar offers is the same every week, so it is added up once, in the first week of the spine.
    monday = iso_week_monday(F.lit(start).cast("date"))
    offered = _offers(templates.withColumn("week", monday))
    offered = swept(borders(offered, keys, "offers"), keys, "offers").groupBy("calendar_id")
    offered = offered.agg(minutes_where(F.col("offers") > 0).alias("offered_minutes"))

    booked = cut(booked_ranges(schedule), "week")
    offers = _offers(booked.select(*keys).distinct().join(templates, "calendar_id"))
    events = borders(booked, keys, "appointments").unionByName(borders(offers, keys, "offers"), allowMissingColumns=True)
    used = swept(events, keys, "appointments", "offers").groupBy(*keys).agg(
        minutes_where(F.col("appointments") > 0).alias("booked_minutes"),
        minutes_where((F.col("appointments") > 0) & (F.col("offers") > 0)).alias("booked_offered_minutes"),
    )
    first = F.greatest(F.col("created_at").cast("date"), F.lit(start).cast("date"))
    last = iso_week_monday(F.date_sub(F.lit(spine_end(as_of)), 1))
    weeks = F.when(iso_week_monday(first) <= last, F.sequence(iso_week_monday(first), last, F.expr("INTERVAL 7 DAYS")))
    grid = calendars.select(F.col("id").alias("calendar_id"), F.explode(weeks).alias("week"))
    found = grid.join(used, keys, "left").join(offered, "calendar_id", "left")
    minutes = [F.coalesce(c, F.lit(0.0)).alias(c) for c in ("offered_minutes", "booked_minutes", "booked_offered_minutes")]
    return found.select("calendar_id", F.col("week").alias("week_start"), *minutes).withColumn(
        "utilization_percent", percent(F.col("booked_offered_minutes"), F.col("offered_minutes"))
    )


def _offers(templates: DataFrame) -> DataFrame:
    """The times that templates offer in the ISO week that begins on ``week``."""
    day = F.date_add("week", F.col("weekday") - 1)
    return templates.select("calendar_id", "week", _at(day, F.col("from_minute")).alias("start_at"), _at(day, F.col("to_minute")).alias("end_at"))


def open_appointment_slots(schedule: DataFrame, calendars: DataFrame, as_of: str | dt.date) -> DataFrame:
    """Appointments that can still be booked in the six months from ``as_of`` on: what the templates of enabled
    calendars offer, back to back, without what overlaps an appointment."""
    day, end = F.lit(as_of).cast("date"), F.lit(spine_end(as_of))
    enabled = calendars.filter(F.lower("status") == "enable")
    templates = slot_templates(enabled).filter("duration <= to_minute - from_minute").join(
        enabled.select(F.col("id").alias("calendar_id"), "doctor_id"), "calendar_id"
    )
    first = F.date_add(day, F.pmod(F.col("weekday") - 1 - F.weekday(day), F.lit(7)))
    days = F.when(first < end, F.sequence(first, F.date_sub(end, 1), F.expr("INTERVAL 7 DAYS")))
    starts = F.sequence("from_minute", F.col("to_minute") - F.col("duration"), "duration")
    # A calendar's day is moved before its appointments are laid out; they are told apart and compared where it lies.
    # The number of partitions is given, since adaptive execution would merge them by their size before that.
    parts = int(calendars.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    offered = templates.withColumn("day", F.explode(days)).repartition(parts, "calendar_id", "day")
    offered = offered.withColumn("minute", F.explode(starts))
    offered = offered.select(
        "calendar_id", _at(F.col("day"), F.col("minute")).alias("start_at"),
        _at(F.col("day"), F.col("minute") + F.col("duration")).alias("end_at"), "service", "doctor_id", "day",
    ).distinct()
    taken = cut(booked_ranges(schedule).filter(F.col("end_at") > day.cast("timestamp_ntz")), "day")
    taken = taken.select("calendar_id", "day", F.col("start_at").alias("from"), F.col("end_at").alias("to")).distinct()
    o, t = offered.alias("o"), taken.alias("t")
    same = (F.col("o.calendar_id") == F.col("t.calendar_id")) & (F.col("o.day") == F.col("t.day"))
    return o.join(t, same & overlapping(F.col("start_at"), F.col("end_at"), F.col("from"), F.col("to")), "left_anti").drop("day")
