"""Run settings and the session configuration the jobs are tuned for.

Jobs report on today and judge freshness at the current time. A scheduler that reruns an earlier day
pins both per run, with ``--conf carecadence.as_of=YYYY-MM-DD`` and ``--conf carecadence.now=...`` or
the environment variables CARECADENCE_AS_OF and CARECADENCE_NOW.
"""

from __future__ import annotations

import os

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession

# Freshness limit of every raw source, in hours.
MAX_SOURCE_AGE_HOURS = 24


def _setting(spark: SparkSession, name: str) -> str | None:
    return spark.conf.get(f"carecadence.{name}", None) or os.environ.get(f"CARECADENCE_{name.upper()}")


def run_as_of(spark: SparkSession) -> str:
    """The reporting date."""
    return _setting(spark, "as_of") or spark.sql("SELECT string(current_date())").first()[0]


def run_now(spark: SparkSession) -> str:
    """The wall time, in the session's zone, at which freshness is judged."""
    return _setting(spark, "now") or spark.sql("SELECT string(localtimestamp())").first()[0]


# Settings the plans assume on a cluster; sessions built elsewhere should carry the same.
RECOMMENDED_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
}


def configure(spark: SparkSession) -> None:
    """Apply ``RECOMMENDED_CONF`` to the session wherever the application's own configuration
    (``spark-submit --conf``, ``spark-defaults.conf``) leaves a key unset. The time zone matters
    for results: file modification times become wall times in the session zone."""
    given = spark.sparkContext.getConf()
    for key, value in RECOMMENDED_CONF.items():
        if not given.contains(key):
            spark.conf.set(key, value)


def checkpoint_dir(spark: SparkSession) -> str | None:
    """The shared folder the cluster names for reliable checkpoints, if any."""
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if configured:
        return configured
    return spark.sparkContext.getCheckpointDir()


def cut_lineage(df: DataFrame) -> DataFrame:
    """Materialize ``df`` in the session's checkpoint folder so later stages (and retries after
    a lost executor) restart from it instead of recomputing the whole lineage. Without a
    configured checkpoint folder the frame is returned unchanged."""
    spark = df.sparkSession
    folder = checkpoint_dir(spark)
    if not folder:
        return df
    if spark.sparkContext.getCheckpointDir() is None:
        spark.sparkContext.setCheckpointDir(folder)
    return df.checkpoint(eager=True)


def materialize(df: DataFrame) -> DataFrame:
    """Compute ``df`` once for several consumers of one plan.

    Spark reuses an exchange only between identical subtrees, and column pruning makes the
    branches of a fan-out differ, so without this each branch would recompute the input. With a
    checkpoint folder the frame is written there (lineage cut, so a lost executor re-reads it);
    otherwise it is persisted in memory and on local disk.
    """
    if checkpoint_dir(df.sparkSession):
        return cut_lineage(df)
    return df.persist(StorageLevel.MEMORY_AND_DISK)
