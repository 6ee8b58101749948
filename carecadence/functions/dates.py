"""Calendar expressions and the date spine.

Months are represented by their first day (``DateType``); weeks are ISO weeks, Monday to
Sunday. The spine runs from ``SPINE_START`` up to, but excluding, ``as_of`` plus six months.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

# First day of the date spine.
SPINE_START = dt.date(2015, 1, 1)
# The spine ends this many months after the run date (exclusive).
HORIZON_MONTHS = 6


def as_date(value: str | dt.date | dt.datetime) -> dt.date:
    if isinstance(value, dt.datetime):
        return value.date()
    if isinstance(value, dt.date):
        return value
    return dt.date.fromisoformat(str(value)[:10])


def add_months(day: dt.date, months: int) -> dt.date:
    """Same rule as Spark's ``add_months``: keep the day of month, clipped to the month's end."""
    index = day.year * 12 + (day.month - 1) + months
    year, month = divmod(index, 12)
    month += 1
    next_first = dt.date(year + (month == 12), month % 12 + 1, 1)
    last_day = (next_first - dt.timedelta(days=1)).day
    return dt.date(year, month, min(day.day, last_day))


def spine_end(as_of: str | dt.date, horizon_months: int = HORIZON_MONTHS) -> dt.date:
    """Exclusive end of the date spine for a run on ``as_of``."""
    return add_months(as_date(as_of), horizon_months)


def last_spine_month(as_of: str | dt.date, horizon_months: int = HORIZON_MONTHS) -> dt.date:
    last_day = spine_end(as_of, horizon_months) - dt.timedelta(days=1)
    return last_day.replace(day=1)


def month_start(day: Column) -> Column:
    """First day of the month of a date or timestamp, as a date."""
    return F.trunc(day.cast("date"), "month")


def iso_week_monday(day: Column) -> Column:
    """Monday of the ISO week containing ``day``."""
    # dayofweek: 1 = Sunday ... 7 = Saturday; days since Monday = (dayofweek + 5) % 7.
    return F.date_sub(day, ((F.dayofweek(day) + 5) % 7).cast("int"))


def week_status(
    day: Column, month: Column, as_of: str | dt.date, start: str | dt.date = SPINE_START
) -> Column:
    """``full_week`` when all seven days of ``day``'s ISO week fall in ``month`` (a first-of-month)
    and inside the date spine, else ``partial_week``."""
    monday = iso_week_monday(day)
    sunday = F.date_add(monday, 6)
    in_month = (F.trunc(monday, "month") == month) & (F.trunc(sunday, "month") == month)
    in_spine = (monday >= F.lit(as_date(start))) & (sunday < F.lit(spine_end(as_of)))
    return F.when(in_month & in_spine, F.lit("full_week")).otherwise(F.lit("partial_week"))


def date_spine(spark: SparkSession, start: str | dt.date, end: str | dt.date) -> DataFrame:
    """One row per day from ``start`` up to ``end`` exclusive; no rows when end <= start."""
    start_d, end_d = as_date(start), as_date(end)
    if end_d <= start_d:
        return spark.range(0).select(F.lit(None).cast("date").alias("date_day"))
    n_days = (end_d - start_d).days
    # spark.range splits the days across tasks without building a driver-side list.
    return spark.range(n_days).select(
        F.date_add(F.lit(start_d), F.col("id").cast("int")).alias("date_day")
    )


def dates(
    spark: SparkSession,
    as_of: str | dt.date,
    start: str | dt.date = SPINE_START,
    horizon_months: int = HORIZON_MONTHS,
) -> DataFrame:
    """The date dimension: day, its month, its ISO week number and whether that week lies whole
    inside the month (``full_week``) or not (``partial_week``) within the spine."""
    days = date_spine(spark, start, spine_end(as_of, horizon_months))
    days = days.select(
        "date_day",
        month_start(F.col("date_day")).alias("year_month"),
        F.weekofyear("date_day").alias("week_of_year"),
    )
    # Days of one (month, ISO week) inside the spine; seven of them make a full week.
    per_week = days.groupBy("year_month", "week_of_year").agg(F.count("*").alias("days_in_month"))
    return days.join(per_week, ["year_month", "week_of_year"]).select(
        "date_day",
        "year_month",
        "week_of_year",
        F.when(F.col("days_in_month") == 7, F.lit("full_week"))
        .otherwise(F.lit("partial_week"))
        .alias("week_status"),
    )


def full_weeks(
    spark: SparkSession,
    as_of: str | dt.date,
    start: str | dt.date = SPINE_START,
    horizon_months: int = HORIZON_MONTHS,
) -> DataFrame:
    """One row per (month, ISO week number) whose seven days all lie in that month and inside the
    spine. Its size is fixed by the run parameters (about 4.3 rows per spine month), never by
    the data, so joins may broadcast it."""
    start_d = as_date(start)
    end_d = spine_end(as_of, horizon_months)
    if end_d <= start_d:
        return spark.range(0).select(
            F.lit(None).cast("date").alias("booking_month"),
            F.lit(None).cast("int").alias("week_of_year"),
        )
    # Mondays of every ISO week that starts inside the spine; a week is full when it also
    # ends inside the spine and inside its Monday's month.
    first_monday = start_d + dt.timedelta(days=(7 - start_d.weekday()) % 7)
    n_weeks = max(0, ((end_d - first_monday).days + 6) // 7)
    weeks = spark.range(n_weeks).select(
        F.date_add(F.lit(first_monday), (F.col("id") * 7).cast("int")).alias("monday")
    )
    sunday = F.date_add(F.col("monday"), 6)
    return weeks.filter(
        (sunday < F.lit(end_d)) & (F.trunc("monday", "month") == F.trunc(sunday, "month"))
    ).select(
        F.trunc("monday", "month").alias("booking_month"),
        F.weekofyear("monday").alias("week_of_year"),
    )
