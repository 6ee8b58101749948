"""Helpers the corpus operators share: staged tables and bounded slices of text batches."""

from __future__ import annotations

import uuid
from collections.abc import Iterator
from contextlib import contextmanager

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession

from carecadence.settings import checkpoint_dir

# Text worked on at once in a Python task. Several arrays as long as the text are alive at a time.
SLICE_BYTES = 4 << 20

# Folder name and path of each table that this process staged and did not delete yet.
_written: dict[str, str] = {}

_CLEANUP = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def shared_folder(spark: SparkSession) -> str:
    """A new folder name under the session's checkpoint folder, which driver and executors share;
    under its warehouse where no checkpoint folder is set."""
    root = checkpoint_dir(spark) or spark.conf.get("spark.sql.warehouse.dir")
    return f"{root.rstrip('/')}/corpus-{uuid.uuid4().hex}"


@contextmanager
def _free_shuffles(spark: SparkSession) -> Iterator[None]:
    """Let Spark delete a job's shuffle files when the job ends, not when the driver collects
    garbage, so that the jobs of one operator never hold their files at the same time."""
    before = spark.conf.get(_CLEANUP, "false")
    spark.conf.set(_CLEANUP, "true")
    try:
        yield
    finally:
        spark.conf.set(_CLEANUP, before)


def staged(df: DataFrame) -> DataFrame:
    """Write ``df`` to the shared folder and read it back: later jobs start from the stored rows,
    also after an executor is lost."""
    spark = df.sparkSession
    path = shared_folder(spark)
    with _free_shuffles(spark):
        df.write.parquet(path)
    _written[path.rsplit("/", 1)[1]] = path
    return spark.read.schema(df.schema).parquet(path)


def text_slices(texts: pa.Array, limit: int = SLICE_BYTES) -> Iterator[pa.Array]:
    """Cut an Arrow string array into consecutive pieces of at most ``limit`` bytes each (a longer
    text is a piece of its own)."""
    sizes = pc.fill_null(pc.binary_length(texts), 0).to_numpy(zero_copy_only=False)
    ends = np.cumsum(sizes, dtype=np.int64)
    start = 0
    while start < len(texts):
        before = ends[start - 1] if start else 0
        stop = max(start + 1, int(np.searchsorted(ends, before + limit, side="right")))
        yield texts.slice(start, stop - start)
        start = stop


def discard(*tables: DataFrame) -> None:
    """Delete the files of tables that ``staged`` wrote in this process and nothing reads any more."""
    for df in tables:
        _delete(df.sparkSession, {file.rsplit("/", 1)[0].rsplit("/", 1)[1] for file in df.inputFiles()})


def _delete(spark: SparkSession, names: set[str]) -> None:
    for name in names & _written.keys():
        path = spark._jvm.org.apache.hadoop.fs.Path(_written.pop(name))
        path.getFileSystem(spark._jsc.hadoopConfiguration()).delete(path, True)


class Leftovers:
    """The tables that operators stage while ``recorded`` is open. Their results may read them until they are
    stored themselves; then ``clear`` deletes them."""

    def __init__(self, spark: SparkSession):
        self.spark = spark
        self.names: set[str] = set()

    @contextmanager
    def recorded(self) -> Iterator[None]:
        before = set(_written)
        try:
            yield
        finally:
            self.names |= _written.keys() - before

    def clear(self) -> None:
        _delete(self.spark, self.names)
        self.names = set()
