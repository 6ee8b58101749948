"""Joins of a large relation with skewed keys to a relation with one row per key.

A booking relation joined to its doctors or patients on the entity id sends every row of an id to
one shuffle partition, and one account (a central booking desk, a test patient) may hold a large
share of all bookings. Adaptive execution splits such a partition over several tasks, but only where
both sides of the join come straight out of a shuffle. The entity side usually is an aggregation by
the same id, which Spark joins without a further shuffle. ``splittable_join`` therefore joins on the
id and a hash of it: no aggregation is partitioned by both, so both sides are shuffled for the join.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

_HASH = "_key_hash"


def splittable_join(
    big: DataFrame,
    small: DataFrame,
    key: str | Sequence[str],
    how: str = "inner",
    condition: Column | None = None,
) -> DataFrame:
    """``big.join(small, key, how)``, narrowed by a further ``condition`` on other columns, for ``how`` in inner, left, left_semi and left_anti, planned so
    that adaptive execution can split the rows of a hot key in ``big``. Rows, and columns in order,
    are those of the plain join. The key columns must have the same types on both sides."""
    columns = [key] if isinstance(key, str) else list(key)
    hashed = F.xxhash64(*columns)
    if condition is not None:
        left, right = big.withColumn(_HASH, hashed), small.withColumn(_HASH, hashed)
        right = right.withColumnsRenamed({c: f"_right{c}" for c in (*columns, _HASH)})
        for c in (*columns, _HASH):
            condition = condition & (F.col(c) == F.col(f"_right{c}"))
        return left.join(right, condition, how).drop(_HASH, *(f"_right{c}" for c in (*columns, _HASH)))
    joined = big.withColumn(_HASH, hashed).join(small.withColumn(_HASH, hashed), [*columns, _HASH], how)
    if how in ("left_semi", "left_anti"):
        return joined.select(*big.columns)
    return joined.drop(_HASH)
