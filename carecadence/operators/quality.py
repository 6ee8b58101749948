"""Data checks: keys, references, accepted values, freshness and feed reconciliation.

Each check is a lazy DataFrame of violations (empty means pass); only counts reach the driver.
Checks aggregate before they join, so a hot value (a busy doctor id) is folded map-side into
one row per task before any exchange or anti join sees it. The row-level checks first find the
offending values that way, then keep the rows that hold one.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from carecadence.functions.predicates import ACCEPTED_BOOKED_BY
from carecadence.operators.bookings import RAW_FEED_COLUMNS, label_feeds
from carecadence.operators.skew import splittable_join


def check_primary_key(df: DataFrame, column: str) -> DataFrame:
    """Key values that are NULL or occur in more than one row, with their row counts."""
    counts = df.groupBy(F.col(column).alias("key_value")).agg(F.count(F.lit(1)).alias("rows"))
    return counts.filter(F.col("key_value").isNull() | (F.col("rows") > 1))


def check_composite_key(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Key combinations that occur in more than one row or contain a NULL, with row counts."""
    counts = df.groupBy(*columns).agg(F.count(F.lit(1)).alias("rows"))
    any_null = F.lit(False)
    for c in columns:
        any_null = any_null | F.col(c).isNull()
    return counts.filter(any_null | (F.col("rows") > 1))


def check_foreign_key(child: DataFrame, column: str, parent: DataFrame, key: str) -> DataFrame:
    """Distinct non-NULL child values absent from the parent key, with the number of child rows
    holding each. NULL child values pass."""
    values = (
        child.filter(F.col(column).isNotNull())
        .groupBy(F.col(column).alias("value"))
        .agg(F.count(F.lit(1)).alias("rows"))
    )
    keys = parent.select(F.col(key).alias("value")).distinct()
    return values.join(keys, "value", "left_anti")


def check_accepted_values(df: DataFrame, column: str, values: Sequence[str]) -> DataFrame:
    """Distinct non-NULL values not exactly in ``values`` (case-sensitive), with row counts."""
    return (
        df.filter(F.col(column).isNotNull() & ~F.col(column).isin(list(values)))
        .groupBy(F.col(column).alias("value"))
        .agg(F.count(F.lit(1)).alias("rows"))
    )


def check_freshness(
    df: DataFrame,
    source: str,
    now: str | dt.datetime,
    loaded_at: str | None = "loaded_at",
    max_hours: float = 24,
) -> DataFrame:
    """One row: the source's newest load time, its age in hours at ``now`` and whether it is
    within ``max_hours`` (exactly the limit passes). Without a load-time column the files'
    modification time stands in. An empty source, or one whose load times are all NULL, is
    not fresh."""
    if loaded_at is None:
        stamp = F.col("_metadata.file_modification_time").cast("timestamp_ntz")
    else:
        stamp = F.col(loaded_at)
    now_lit = F.lit(now if isinstance(now, str) else now.isoformat(sep=" ")).cast("timestamp_ntz")
    newest = df.agg(F.max(stamp).alias("max_loaded_at"))
    # Both stamps are wall times without zone, so their difference needs no session zone.
    age = F.timestamp_diff("MICROSECOND", F.col("max_loaded_at"), now_lit).cast("double") / F.lit(
        3_600_000_000.0
    )
    return newest.select(
        F.lit(source).alias("source"),
        "max_loaded_at",
        age.alias("age_hours"),
        F.coalesce(age <= F.lit(float(max_hours)), F.lit(False)).alias("is_fresh"),
    )


def booking_id_collisions(marketplace_raw: DataFrame, external_raw: DataFrame) -> DataFrame:
    """Ids that would break the booking fact's key: used by both feeds, or delivered with
    differing content (``loaded_at`` ignored). Exact re-deliveries alone never report an id."""
    content = [c for c in RAW_FEED_COLUMNS if c not in ("id", "loaded_at")]
    feeds = label_feeds(marketplace_raw, external_raw)
    per_id = feeds.groupBy("id").agg(
        (F.min("feed") != F.max("feed")).alias("in_both_feeds"),
        F.count_distinct(F.struct(*content)).alias("variants"),
    )
    return per_id.filter(F.col("in_both_feeds") | (F.col("variants") > 1))


# Every field and all six digits of a second, so that rows with one text are equal.
_EXACT_JSON = {"ignoreNullFields": "false", "timestampNTZFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSS"}

REFERENCES = (
    ("doctor_id", "doctors"),
    ("patient_id", "patients"),
    ("calendar_id", "calendars"),
)


def _references() -> Column:
    """The references of a booking row as an array of (column_name, value)."""
    return F.array(*[F.struct(F.lit(c).alias("column_name"), F.col(c).alias("value")) for c, _ in REFERENCES])


def missing_references(feeds: DataFrame, parents: dict[str, DataFrame]) -> DataFrame:
    """Distinct (column_name, value) that booking rows refer to and no parent row has."""
    values = feeds.select(F.explode(_references()).alias("_ref")).select("_ref.*")
    known = None
    for column, parent in REFERENCES:
        ids = parents[parent].select(F.lit(column).alias("column_name"), F.col("id").alias("value"))
        known = ids if known is None else known.unionByName(ids)
    values = values.filter(F.col("value").isNotNull()).distinct()
    return values.join(known.distinct(), ["column_name", "value"], "left_anti")


def orphan_booking_references(
    marketplace_raw: DataFrame,
    external_raw: DataFrame,
    doctors: DataFrame,
    patients: DataFrame,
    calendars: DataFrame,
) -> DataFrame:
    """One row per distinct (event id, reference column, value) whose non-NULL value has no
    doctor, patient or calendar row."""
    parents = {"doctors": doctors, "patients": patients, "calendars": calendars}
    columns = ["id", *[c for c, _ in REFERENCES]]
    feeds = marketplace_raw.select(*columns).unionByName(external_raw.select(*columns))
    refs = feeds.select("id", F.explode(_references()).alias("_ref")).select("id", "_ref.*")
    missing = missing_references(feeds, parents)
    orphans = splittable_join(refs, missing, ["column_name", "value"], "left_semi")
    return orphans.distinct()


def unlogged_booking_events(
    marketplace_raw: DataFrame, external_raw: DataFrame, change_log: DataFrame
) -> DataFrame:
    """Feed events that no log row names (``not_logged``) and log rows naming an event no feed
    delivered (``unknown_event``), one row per distinct id and problem."""
    tagged = None
    for rows, column, source in ((marketplace_raw, "id", 1), (external_raw, "id", 1), (change_log, "booking_id", 2)):
        ids = rows.select(F.col(column).alias("booking_id"), F.lit(source).cast("tinyint").alias("source"))
        tagged = ids if tagged is None else tagged.unionByName(ids)
    # Ids hardly repeat, so folding them before the exchange would hold a whole input split in memory.
    sources = tagged.repartition("booking_id").groupBy("booking_id").agg(F.bit_or("source").alias("_in"))
    # A missing id equals no other, so it is reported on each side that has one.
    alone = F.col("booking_id").isNull()
    not_logged = F.when((F.col("_in") == 1) | (alone & (F.col("_in") != 2)), "not_logged")
    unknown = F.when((F.col("_in") == 2) | (alone & (F.col("_in") != 1)), "unknown_event")
    problems = sources.select("booking_id", F.explode(F.array(not_logged, unknown)).alias("problem"))
    return problems.filter(F.col("problem").isNotNull())


def validate_booking_events(
    marketplace_raw: DataFrame,
    external_raw: DataFrame,
    doctors: DataFrame,
    patients: DataFrame,
    calendars: DataFrame,
    accepted: Sequence[str] = ACCEPTED_BOOKED_BY,
) -> DataFrame:
    """One row per failing raw booking row and rule: ``repeated_id`` (the id has more than one
    distinct row across both feeds, ``loaded_at`` ignored), ``unknown_doctor``,
    ``unknown_patient``, ``unknown_calendar`` (non-NULL reference without a parent row) and
    ``booked_by_not_accepted`` (not exactly one of the accepted values; NULL passes). Exact
    re-deliveries each give their own row."""
    parents = {"doctors": doctors, "patients": patients, "calendars": calendars}
    feeds = label_feeds(marketplace_raw, external_raw)
    content = [c for c in RAW_FEED_COLUMNS if c not in ("id", "loaded_at")]
    out_columns = ["feed", "id", "loaded_at", "rule"]

    # An id is repeated when its rows differ; comparing a digest's extremes keeps two numbers per id.
    digest = F.sha2(F.to_json(F.struct(*content), _EXACT_JSON), 256)
    repeated = (
        feeds.groupBy("id")
        .agg(F.min(digest).alias("_low"), F.max(digest).alias("_high"))
        .filter(F.col("_low") != F.col("_high"))
        .select(F.lit("id").alias("column_name"), F.col("id").alias("value"))
    )
    offending = missing_references(feeds, parents).unionByName(repeated)
    held = F.concat(_references(), F.array(F.struct(F.lit("id").alias("column_name"), F.col("id").alias("value"))))
    rows = feeds.select("feed", "id", "loaded_at", F.explode(held).alias("_ref"))
    rows = rows.select("feed", "id", "loaded_at", "_ref.*")
    failing = splittable_join(rows, offending, ["column_name", "value"], "left_semi")
    rule = F.when(F.col("column_name") == "id", "repeated_id")
    for column, _ in REFERENCES:
        rule = rule.when(F.col("column_name") == column, f"unknown_{column[:-3]}")
    unaccepted = feeds.filter(F.col("booked_by").isNotNull() & ~F.col("booked_by").isin(list(accepted)))
    return (
        failing.withColumn("rule", rule)
        .select(*out_columns)
        .unionByName(unaccepted.withColumn("rule", F.lit("booked_by_not_accepted")).select(*out_columns))
    )
