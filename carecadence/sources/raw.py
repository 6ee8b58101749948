"""Scans of the raw landings.

A landing folder holds one Parquet dataset per source, named ``<source>.parquet`` (a single
file or a folder of part files). Reads always apply the declared schema, so column pruning and
filters reach the Parquet scan and no schema inference pass is spent.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from carecadence.sources.schemas import SOURCES


def source_path(source_dir: str, name: str) -> str:
    return f"{source_dir.rstrip('/')}/{name}.parquet"


def scan_source(spark: SparkSession, source_dir: str, name: str) -> DataFrame:
    """Every row of one raw source, with the declared column names and types in declared order.

    Nothing is filtered, deduplicated or converted. A declared column that the files lack reads
    as NULL; columns the files carry but the declaration does not are dropped.
    """
    if name not in SOURCES:
        raise ValueError(f"unknown source {name!r}; expected one of {sorted(SOURCES)}")
    return spark.read.schema(SOURCES[name]).parquet(source_path(source_dir, name))


@dataclass(frozen=True)
class RawSources:
    """Lazy handles on the seven raw sources of one landing folder."""

    spark: SparkSession
    source_dir: str

    def read(self, name: str) -> DataFrame:
        return scan_source(self.spark, self.source_dir, name)

    @property
    def bookings(self) -> DataFrame:
        return self.read("bookings")

    @property
    def external_bookings(self) -> DataFrame:
        return self.read("external_bookings")

    @property
    def booking_change_log(self) -> DataFrame:
        return self.read("booking_change_log")

    @property
    def doctors(self) -> DataFrame:
        return self.read("doctors")

    @property
    def patients(self) -> DataFrame:
        return self.read("patients")

    @property
    def addresses(self) -> DataFrame:
        return self.read("addresses")

    @property
    def calendars(self) -> DataFrame:
        return self.read("calendars")
