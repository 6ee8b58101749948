"""Command line for schedulers: run one nightly job over a landing folder.

    spark-submit --py-files carecadence.zip --conf carecadence.as_of=2025-01-15 \
    carecadence/__main__.py build /data/landing
    python -m carecadence freshness /data/landing
    python -m carecadence test /data/landing

``build`` stores every table and prints their row counts; ``freshness`` and ``test`` print their
reports and exit with status 1 when any source is stale or any data test failed, so the
scheduler marks the run failed. The session comes from ``SparkSession.builder.getOrCreate()``,
so cluster settings arrive through ``spark-submit`` or ``spark-defaults.conf``;
``settings.RECOMMENDED_CONF`` fills in the keys they leave unset.
"""

from __future__ import annotations

import argparse
import sys
from functools import partial

from pyspark.sql import SparkSession

from carecadence.plans import builds, jobs
from carecadence.settings import configure

# Job name -> (job, column that must be true on every report row, or None).
COMMANDS = {
    "build": (jobs.full_build, None),
    "refresh": (partial(jobs.full_build, full_refresh=True), None),
    "freshness": (jobs.source_freshness_run, "is_fresh"),
    "test": (jobs.data_test_run, "passed"),
}


def run(spark: SparkSession, command: str, source_dir: str) -> int:
    """Run ``command`` over ``source_dir``, print its report and return the exit status."""
    job, ok_column = COMMANDS[command]
    report = job(spark, source_dir)
    # One row per source, test or table: cached so the printed report and the verdict are the
    # same computation.
    report = report.cache()
    report.show(n=1000, truncate=False)
    if ok_column is not None and builds.run_failed(report, ok_column):
        print(f"{command}: failed", file=sys.stderr)
        return 1
    return 0


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="carecadence", description=__doc__.split("\n\n")[0])
    parser.add_argument("command", choices=sorted(COMMANDS))
    parser.add_argument("source_dir", help="landing folder holding <source>.parquet datasets")
    args = parser.parse_args(argv)
    spark = SparkSession.builder.appName(f"carecadence-{args.command}").getOrCreate()
    configure(spark)
    return run(spark, args.command, args.source_dir)


if __name__ == "__main__":
    sys.exit(main())
