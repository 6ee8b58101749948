"""Row predicates and ratio expressions shared by the facts and marts."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Roles that may make a booking, as the booking fact's accepted-values rule spells them.
ACCEPTED_BOOKED_BY = ("Patient", "Doctor", "Secretary")

# The one channel that counts as a mobile booking; matched exactly (case and spaces count).
MOBILE_APP = "Mobile App"


def booked_by_role(role: str, column: str = "booked_by") -> Column:
    """True when ``booked_by`` equals ``role`` ignoring letter case; white space is not trimmed
    and NULL never matches."""
    return F.coalesce(F.lower(F.col(column)) == F.lit(role.lower()), F.lit(False))


def is_mobile(column: str = "source") -> Column:
    return F.coalesce(F.col(column) == F.lit(MOBILE_APP), F.lit(False))


def percent(numerator: Column, denominator: Column) -> Column:
    """``(numerator / denominator) * 100`` as an unrounded double; NULL on a zero divisor."""
    num = numerator.cast("double")
    den = denominator.cast("double")
    return F.when(den != 0, (num / den) * F.lit(100.0))
