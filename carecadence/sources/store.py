"""Parquet table store with atomic replace, idempotent batch appends and descriptions.

Plain Parquet has no transactions: an overwrite deletes the old files before the new ones are
complete, and a crashed append leaves part of a batch behind. The store therefore never writes
into a folder that readers use. Each table is a folder of generations; each generation holds
batches; each batch is written by one Spark job into its own new folder, and Spark's output
committer marks the folder with ``_SUCCESS`` only when every task has committed.

    <root>/<table>/gen=000002/batch=<batch id>.<attempt>/part-*.parquet, _SUCCESS

* Reading a table reads the committed batches of its newest generation with a committed batch.
* Replacing a table writes a new generation; the previous one stays until an operator prunes it.
* Appending a batch adds a batch folder to the current generation. Appending a batch id that is
  already committed does nothing, so a restarted load never doubles rows, and an attempt that
  died before committing is simply ignored by readers.

Column descriptions travel in the Parquet schema metadata (``comment``); the table description
is a small text file beside the generations, replaced with the table. No data file is ever
deleted: the store only creates folders, so it cannot remove data it did not write.

Every write also publishes the table under its name in the session's catalog, in a schema named after its
layer: ``core/fact_bookings`` reads as ``core.fact_bookings``, descriptions included. A name leads to the
committed batches as of the last write, so one catalog should hold the tables of one store; the setting
``carecadence.store.schema_prefix`` keeps several apart.
"""

from __future__ import annotations

import hashlib
import re
import uuid
from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession

_SUCCESS = "_SUCCESS"
_GLOB_CHARACTERS = re.compile(r"([\\{}\[\],*?])")
_DESCRIPTION = "_DESCRIPTION.txt"


def _quoted(name: str) -> str:
    return f"`{name.replace('`', '``')}`"


def _literal(text: str) -> str:
    escaped = text.replace("\\", "\\\\").replace("'", "\\'")
    return f"'{escaped}'"


class TableStore:
    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")

    @classmethod
    def for_sources(cls, spark: SparkSession, source_dir: str, root: str | None = None) -> TableStore:
        """The store of the tables built from one landing folder: under ``root``, else the
        session's ``carecadence.store.root`` setting, else a ``carecadence`` folder of the
        session's warehouse, in a sub-folder named after the landing folder so that builds of
        different landings never mix their incremental tables."""
        if root is None:
            root = spark.conf.get("carecadence.store.root", None)
        if root is None:
            root = spark.conf.get("spark.sql.warehouse.dir").rstrip("/") + "/carecadence"
        folder = source_dir.rstrip("/")
        digest = hashlib.sha1(folder.encode("utf-8")).hexdigest()[:10]
        label = "".join(c if c.isalnum() or c in "._-" else "_" for c in folder.rsplit("/", 1)[-1])
        return cls(spark, f"{root.rstrip('/')}/{label}-{digest}")

    # -- file system helpers (Hadoop FileSystem, so any cluster file system works) --------
    def _path(self, path: str):
        jvm = self.spark.sparkContext._jvm
        return jvm.org.apache.hadoop.fs.Path(path)

    def _fs(self, path: str):
        conf = self.spark.sparkContext._jsc.hadoopConfiguration()
        return self._path(path).getFileSystem(conf)

    def _exists(self, path: str) -> bool:
        return bool(self._fs(path).exists(self._path(path)))

    def _children(self, path: str, prefix: str) -> list[str]:
        fs = self._fs(path)
        p = self._path(path)
        if not fs.exists(p):
            return []
        names = [s.getPath().getName() for s in fs.listStatus(p) if s.isDirectory()]
        return sorted(n for n in names if n.startswith(prefix))

    def table_path(self, name: str) -> str:
        return f"{self.root}/{name}"

    # -- layout -----------------------------------------------------------------------------
    def _generations(self, name: str) -> list[str]:
        return self._children(self.table_path(name), "gen=")

    def _committed_batches(self, name: str, generation: str) -> dict[str, str]:
        """Committed batch id -> folder, first committed attempt of each batch id."""
        gen_path = f"{self.table_path(name)}/{generation}"
        out: dict[str, str] = {}
        for folder in self._children(gen_path, "batch="):
            batch_id = folder[len("batch=") :].rsplit(".", 1)[0]
            path = f"{gen_path}/{folder}"
            if batch_id not in out and self._exists(f"{path}/{_SUCCESS}"):
                out[batch_id] = path
        return out

    def _current(self, name: str) -> tuple[str, dict[str, str]] | None:
        for generation in reversed(self._generations(name)):
            batches = self._committed_batches(name, generation)
            if batches:
                return generation, batches
        return None

    def exists(self, name: str) -> bool:
        return self._current(name) is not None

    def committed_batch_ids(self, name: str) -> set[str]:
        current = self._current(name)
        return set(current[1]) if current else set()

    # -- reads ------------------------------------------------------------------------------
    def read(self, name: str, batch_id: str | None = None) -> DataFrame:
        """The table's committed rows, or only those of one committed batch."""
        current = self._current(name)
        if current is None:
            raise FileNotFoundError(f"table {name!r} has no committed data under {self.root}")
        paths = list(current[1].values()) if batch_id is None else [current[1][batch_id]]
        return self.spark.read.parquet(*paths)

    def description(self, name: str) -> str | None:
        path = f"{self.table_path(name)}/{_DESCRIPTION}"
        if not self._exists(path):
            return None
        jvm = self.spark.sparkContext._jvm
        stream = self._fs(path).open(self._path(path))
        try:
            return jvm.org.apache.commons.io.IOUtils.toString(stream, "UTF-8")
        finally:
            stream.close()

    # -- names ------------------------------------------------------------------------------
    def catalog_name(self, name: str) -> str:
        """The name that ``name`` is published under: its layer's schema and the table."""
        layer, _, table = name.rpartition("/")
        prefix = self.spark.conf.get("carecadence.store.schema_prefix", "")
        return f"{_quoted(prefix + (layer or 'default').replace('/', '_'))}.{_quoted(table)}"

    def publish(self, name: str) -> None:
        """Make the table's committed rows readable by name, with its descriptions."""
        generation, batches = self._current(name)
        folders = [_GLOB_CHARACTERS.sub(r"\\\1", path.rsplit("/", 1)[1]) for path in batches.values()]
        path = f"{_GLOB_CHARACTERS.sub(r'\\\1', self.table_path(name))}/{generation}/{{{','.join(folders)}}}"
        fields = self.read(name).schema.fields
        columns = ", ".join(f"{_quoted(f.name)} COMMENT {_literal(f.metadata.get('comment', ''))}" for f in fields)
        view = self.catalog_name(name)
        self.spark.sql(f"CREATE SCHEMA IF NOT EXISTS {view.split('.')[0]}")
        self.spark.sql(
            f"CREATE OR REPLACE VIEW {view} ({columns}) COMMENT {_literal(self.description(name) or '')} "
            f"AS SELECT {', '.join(_quoted(f.name) for f in fields)} FROM parquet.{_quoted(path)}"
        )

    # -- writes -----------------------------------------------------------------------------
    def _write_batch(self, df: DataFrame, name: str, generation: str, batch_id: str) -> None:
        folder = f"{self.table_path(name)}/{generation}/batch={batch_id}.{uuid.uuid4().hex[:12]}"
        df.write.mode("errorifexists").parquet(folder)
        self.publish(name)

    def _describe(self, df: DataFrame, name: str, description: str | None,
                  column_comments: Mapping[str, str] | None) -> DataFrame:
        for column, text in (column_comments or {}).items():
            if column in df.columns:
                df = df.withMetadata(column, {"comment": text})
        if description is not None:
            path = f"{self.table_path(name)}/{_DESCRIPTION}"
            fs = self._fs(path)
            stream = fs.create(self._path(path), True)
            try:
                stream.write(bytearray(description.encode("utf-8")))
            finally:
                stream.close()
        return df

    def overwrite(
        self,
        df: DataFrame,
        name: str,
        description: str | None = None,
        column_comments: Mapping[str, str] | None = None,
    ) -> DataFrame:
        """Replace the table's contents with ``df`` (a new generation) and return the rows read
        back from storage."""
        df = self._describe(df, name, description, column_comments)
        generations = self._generations(name)
        next_gen = int(generations[-1][len("gen=") :]) + 1 if generations else 1
        self._write_batch(df, name, f"gen={next_gen:06d}", "full")
        return self.read(name)

    def append_batch(
        self,
        df: DataFrame,
        name: str,
        batch_id: str,
        description: str | None = None,
        column_comments: Mapping[str, str] | None = None,
    ) -> bool:
        """Add ``df`` to the table as batch ``batch_id``; create the table when absent. Returns
        False, writing nothing, when that batch id is already committed."""
        current = self._current(name)
        if current is not None and batch_id in current[1]:
            return False
        if current is None:
            df = self._describe(df, name, description, column_comments)
            generations = self._generations(name)
            gen = int(generations[-1][len("gen=") :]) + 1 if generations else 1
            generation = f"gen={gen:06d}"
        else:
            generation = current[0]
        self._write_batch(df, name, generation, batch_id)
        return True


def publish_view(df: DataFrame, name: str) -> DataFrame:
    """Expose ``df`` under ``name`` without storing it (replacing an earlier relation of that
    name) and return the relation read back by name."""
    df.createOrReplaceTempView(name)
    return df.sparkSession.table(name)
