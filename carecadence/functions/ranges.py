"""Time ranges: cutting them into days or weeks and sweeping over their overlaps.

A range covers its start but not its end, so ranges that touch don't overlap. Work on overlaps is done per key
and calendar unit: the rows that meet in one task are those of one key and day (or week), however long
the history of a busy key is.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from carecadence.functions.dates import iso_week_monday

MICROSECONDS_PER_MINUTE = 60_000_000
UNITS = {"day": ("INTERVAL 1 DAY", 1), "week": ("INTERVAL 7 DAYS", 7)}


def cut(rows: DataFrame, unit: str, start: str = "start_at", end: str = "end_at") -> DataFrame:
    """Each range cut at the borders of days or ISO weeks: a row per ``unit`` it touches, with that unit's first
    day in a column of its name and ``start`` and ``end`` of the part. Ranges without length give no row."""
    step, days = UNITS[unit]

    def first_day(time: Column) -> Column:
        return iso_week_monday(time.cast("date")) if unit == "week" else time.cast("date")

    last = F.col(end) - F.expr("INTERVAL 0.000001 SECOND")
    touched = F.sequence(first_day(F.col(start)), first_day(last), F.expr(step))
    each = rows.filter(F.col(start) < F.col(end)).withColumn(unit, F.explode(touched))
    begins, ends = F.col(unit).cast("timestamp_ntz"), F.date_add(unit, days).cast("timestamp_ntz")
    return each.withColumns({start: F.greatest(start, begins), end: F.least(end, ends)})


def overlapping(start: Column, end: Column, other_start: Column, other_end: Column) -> Column:
    return (start < other_end) & (end > other_start)


def borders(rows: DataFrame, keys: Sequence[str], name: str, start: str = "start_at", end: str = "end_at") -> DataFrame:
    """Where ranges begin (1) and end (-1), as ``at`` and a column ``name``."""
    both = F.array(F.struct(F.col(start).alias("at"), F.lit(1).alias(name)), F.struct(F.col(end).alias("at"), F.lit(-1).alias(name)))
    return rows.select(*keys, F.explode(both).alias("_border")).select(*keys, "_border.*")


def swept(events: DataFrame, keys: Sequence[str], *names: str) -> DataFrame:
    """``borders`` with the number of ranges open from each one on, per kind of range, and the ``minutes`` until
    the next. Where ranges touch, ends come first, so that they never count as open together."""
    order = Window.partitionBy(*keys).orderBy("at", *names)
    length = F.timestamp_diff("MICROSECOND", F.col("at"), F.lead("at").over(order)) / MICROSECONDS_PER_MINUTE
    so_far = order.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    open_now = [F.sum(F.coalesce(name, F.lit(0))).over(so_far).alias(name) for name in names]
    return events.select(*keys, *open_now, F.coalesce(length, F.lit(0.0)).alias("minutes"))


def minutes_where(condition: Column) -> Column:
    """Total of the swept minutes for which ``condition`` holds."""
    return F.sum(F.when(condition, F.col("minutes")).otherwise(0.0))
