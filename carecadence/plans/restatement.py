"""What later builds change in figures already published.

The booking fact only gains events, so late cancellations and log rows reach the monthly figures at the
next full refresh. Each audited build records its data tests and its monthly figures under a name; comparing
builds shows which figures a refresh restates.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from carecadence.plans import builds
from carecadence.plans.models import BookingModels
from carecadence.sources.store import TableStore

MARTS = ("mart_doctors_metrics_monthly", "mart_patients_metrics_monthly")
TESTS_TABLE, FIGURES_TABLE = "audit/data_tests", "audit/monthly_figures"
TESTS_DESCRIPTION = (
    "Data tests of every audited build.",
    {
        "test": "Relation, columns and kind of the test.",
        "failures": "Number of rows that break it.",
        "passed": "Whether none did.",
        "build": "Name of the build.",
    },
)
FIGURES_DESCRIPTION = (
    "Monthly figures as each audited build stored them.",
    {
        "mart": "Mart that holds the figure.",
        "booking_month": "First day of the month.",
        "metric": "Column of the mart.",
        "value": "The figure; NULL where the mart has none.",
        "build": "Name of the build.",
    },
)


def monthly_figures(store: TableStore) -> DataFrame:
    """The stored marts with one row per month and figure."""
    rows = None
    for mart in MARTS:
        stored = store.read(builds.TABLES[mart])
        figures = [F.col(c).cast("double").alias(c) for c in stored.columns if c != "booking_month"]
        long = stored.select("booking_month", *figures).unpivot("booking_month", None, "metric", "value")
        long = long.select(F.lit(mart).alias("mart"), "booking_month", "metric", "value")
        rows = long if rows is None else rows.unionByName(long)
    return rows


def audited_build(
    spark: SparkSession,
    source_dir: str,
    store: TableStore,
    name: str,
    as_of: str | dt.date | None = None,
    full_refresh: bool = False,
) -> None:
    """A full build, then the data tests on what it stored, both recorded under ``name`` with the monthly
    figures. What a build of that name recorded before stays as it is."""
    builds.full_build(spark, source_dir, store, as_of, full_refresh=full_refresh)
    tests = builds.data_test_run(store, BookingModels(spark, source_dir, as_of))
    for rows, table, description in (
        (tests, TESTS_TABLE, TESTS_DESCRIPTION),
        (monthly_figures(store), FIGURES_TABLE, FIGURES_DESCRIPTION),
    ):
        store.append_batch(rows.withColumn("build", F.lit(name)), table, name, *description)


def restated_figures(store: TableStore, names: list[str]) -> DataFrame:
    """Every monthly figure as the builds called ``names`` stored it, a column each, and whether the last of
    them differs from the one before. Two missing figures are equal."""
    values = [F.max(F.when(F.col("build") == name, F.col("value"))).alias(name) for name in names]
    figures = store.read(FIGURES_TABLE).groupBy("mart", "booking_month", "metric").agg(*values)
    return figures.withColumn("is_restated", ~F.col(names[-1]).eqNullSafe(F.col(names[-2])))
