"""Web archives in seekable bundles.

A bundle is a ``.warc.zst`` file of independent Zstandard frames, each holding a group of whole WARC
records, with a seek table in a skippable frame at its end. The index says for each record in which
bundle and frame it lies and where in the frame, so one record is read by decompressing one frame.
A payload already archived under a smaller id is not stored again: its record revisits that one.
"""

from __future__ import annotations

import base64
import hashlib
import struct
import uuid
from collections.abc import Callable, Iterator
from datetime import UTC, datetime

import pyarrow as pa
import zstandard
from pyarrow.fs import FileSystem
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from carecadence.llm.tables import staged

FRAME_BYTES = 1 << 18
BUNDLE_BYTES = 64 << 20  # before compression
MOST_TASKS = 100_000  # that read an archive back

# The seekable Zstandard format: a skippable frame of little-endian numbers, two per frame
# (compressed and plain size), then the number of frames, a zero byte and an end mark.
SKIPPABLE, SEEK_END = 0x184D2A5E, 0x8F92EAB1
FOOTER = struct.Struct("<IBI")

INDEX = "page_id long, bundle string, frame long, offset long, length long"


def _record(page_id: int | None, url: str | None, payload: bytes, digest: str, first: int | None, date: str) -> bytes:
    """One WARC record. A revisit of record ``first`` carries the HTTP header only."""
    http = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(payload)}\r\n\r\n".encode()
    block = http if first is not None else http + payload
    header = {
        "WARC-Type": "response" if first is None else "revisit",
        "WARC-Record-ID": f"<urn:page:{'' if page_id is None else page_id}>",
        "WARC-Date": date,
        "WARC-Target-URI": None if url is None else url.replace("\r", "%0D").replace("\n", "%0A"),
        "WARC-Payload-Digest": f"sha1:{digest}",
        "WARC-Refers-To": None if first is None else f"<urn:page:{first}>",
        "WARC-Profile": None if first is None else "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest",
        "Content-Type": "application/http; msgtype=response",
        "Content-Length": str(len(block)),
    }
    lines = "".join(f"{name}: {value}\r\n" for name, value in header.items() if value is not None)
    return f"WARC/1.1\r\n{lines}\r\n".encode() + block + b"\r\n\r\n"


class _Bundle:
    """A bundle being written, under a name no other attempt of the task uses."""

    def __init__(self, folder: str):
        files, path = FileSystem.from_uri(folder)
        files.create_dir(path, recursive=True)
        self.name = f"pages-{uuid.uuid4().hex}.warc.zst"
        self.file = files.open_output_stream(f"{path}/{self.name}", compression=None)
        self.pending: list[bytes] = []
        self.pending_bytes = self.written = 0
        self.frames: list[tuple[int, int]] = []
        self.index: list[tuple[int | None, str, int, int, int]] = []

    def add(self, page_id: int | None, record: bytes) -> None:
        self.index.append((page_id, self.name, len(self.frames), self.pending_bytes, len(record)))
        self.pending.append(record)
        self.pending_bytes += len(record)
        self.written += len(record)
        if self.pending_bytes >= FRAME_BYTES:
            self.end_frame()

    def end_frame(self) -> None:
        if self.pending:
            frame = zstandard.ZstdCompressor(level=3).compress(b"".join(self.pending))
            self.file.write(frame)
            self.frames.append((len(frame), self.pending_bytes))
            self.pending, self.pending_bytes = [], 0

    def close(self) -> pa.RecordBatch:
        self.end_frame()
        table = b"".join(struct.pack("<II", *sizes) for sizes in self.frames)
        table += FOOTER.pack(len(self.frames), 0, SEEK_END)
        self.file.write(struct.pack("<II", SKIPPABLE, len(table)) + table)
        self.file.close()
        columns = [pa.array(c, pa.string() if i == 1 else pa.int64()) for i, c in enumerate(zip(*self.index, strict=True))]
        return pa.RecordBatch.from_arrays(columns, names=["page_id", "bundle", "frame", "offset", "length"])


def _writer(folder: str, date: str) -> Callable:
    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        bundle = None
        for batch in batches:
            for page_id, url, page, sha1, first in zip(*((x.as_py() for x in c) for c in batch.columns), strict=True):
                bundle = bundle or _Bundle(folder)
                digest = base64.b32encode(bytes.fromhex(sha1)).decode()
                bundle.add(page_id, _record(page_id, url, page.encode(), digest, first, date))
                if bundle.written >= BUNDLE_BYTES:
                    yield bundle.close()
                    bundle = None
        if bundle:
            yield bundle.close()

    return write


def write_archive(pages: DataFrame, folder: str, min_revisit_bytes: int = 0) -> DataFrame:
    """Archive each row of ``pages`` (page_id, url, html) in ``folder``, a URI that all executors reach,
    and return the index.

    A null html is an empty payload. Of rows with equal payloads of at least ``min_revisit_bytes`` bytes
    the one with the smallest id is stored, the others revisit it; rows that repeat that id with the same
    payload are stored too, and so are rows without an id where no equal payload has one. Only bundles
    named in the index belong to the archive: a task that died may have left others. An empty table
    makes no bundle. Other columns are ignored.
    """
    own = pages.select(
        F.col("page_id").cast("long").alias("page_id"), "url", F.coalesce("html", F.lit("")).alias("html")
    ).withColumn("sha1", F.sha1("html"))
    first = own.groupBy("sha1").agg(F.min("page_id").alias("first"))
    revisits = (F.octet_length("html") >= min_revisit_bytes) & ~F.col("page_id").eqNullSafe(F.col("first"))
    rows = own.join(first, "sha1").select("page_id", "url", "html", "sha1", F.when(revisits, F.col("first")).alias("first"))
    date = datetime.now(UTC).strftime("%Y-%m-%dT%H:%M:%SZ")
    return staged(rows.mapInArrow(_writer(folder, date), INDEX))


def seek_table(file) -> list[tuple[int, int]]:
    """Where each frame of an open bundle starts, and its compressed size."""
    size = file.size()
    frames, _, end = FOOTER.unpack(file.read_at(FOOTER.size, size - FOOTER.size))
    if end != SEEK_END:
        raise ValueError("not a seekable bundle")
    sizes = struct.unpack(f"<{2 * frames}I", file.read_at(8 * frames, size - FOOTER.size - 8 * frames))[::2]
    starts = [0]
    for n in sizes:
        starts.append(starts[-1] + n)
    return list(zip(starts, sizes, strict=False))


def parse(record: bytes) -> dict:
    """Fields and payload of one record. The payload of a response must match its digest."""
    header, _, block = record.partition(b"\r\n\r\n")
    fields = dict(line.split(": ", 1) for line in header.decode().split("\r\n")[1:])
    http, _, payload = block[: int(fields["Content-Length"])].partition(b"\r\n\r\n")
    digest = fields["WARC-Payload-Digest"].removeprefix("sha1:")
    if fields["WARC-Type"] == "response" and base64.b32encode(hashlib.sha1(payload).digest()).decode() != digest:
        raise ValueError(f"damaged record {fields['WARC-Record-ID']}")

    def page(name: str) -> int | None:
        number = fields.get(name, "").removeprefix("<urn:page:").rstrip(">")
        return int(number) if number else None

    return {
        "page_id": page("WARC-Record-ID"),
        "payload_bytes": int(http.rpartition(b"Content-Length: ")[2]),
        "payload_digest": digest,
        "record_type": fields["WARC-Type"],
        "refers_to": page("WARC-Refers-To"),
        "url": fields.get("WARC-Target-URI"),
        "payload": payload if fields["WARC-Type"] == "response" else None,
    }


RECORDS = {
    "page_id": pa.int64(), "payload_bytes": pa.int64(), "payload_digest": pa.string(), "record_type": pa.string(),
    "refers_to": pa.int64(), "url": pa.string(), "payload": pa.binary(),
}


def read_archive(index: DataFrame, folder: str, with_payload: bool = True) -> DataFrame:
    """The records that ``index`` (whole or filtered) names: page_id, payload_bytes, payload_digest (SHA-1
    of the full payload, base 32), record_type, refers_to (of a revisit), url and, unless switched off,
    payload (null for a revisit). Only the frames that hold them are read."""
    names = {name: kind for name, kind in RECORDS.items() if with_payload or name != "payload"}

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        files, path = FileSystem.from_uri(folder)
        name, number, frames, data, file = None, None, [], b"", None
        for batch in batches:
            rows: list[dict] = []
            held = 0
            for bundle, frame, offset, length in zip(*(c.to_pylist() for c in batch.columns), strict=True):
                if bundle != name:
                    file = files.open_input_file(f"{path}/{bundle}")
                    name, number, frames = bundle, None, seek_table(file)
                if frame != number:
                    start, size = frames[frame]
                    data, number = zstandard.ZstdDecompressor().decompress(file.read_at(size, start)), frame
                rows.append(parse(data[offset : offset + length]))
                held += length if with_payload else 0
                if held > FRAME_BYTES * 16:
                    yield _batch(rows, names)
                    rows, held = [], 0
            yield _batch(rows, names)

    kinds = {pa.int64(): "long", pa.string(): "string", pa.binary(): "binary"}
    schema = ", ".join(f"{name} {kinds[kind]}" for name, kind in names.items())
    # A stated number of partitions: the index is small, but the records behind it are not.
    size = index.agg(F.sum("length")).first()[0] or 0
    tasks = min(max(index.sparkSession.sparkContext.defaultParallelism, size // BUNDLE_BYTES), MOST_TASKS)
    frames = index.select("bundle", "frame", "offset", "length").repartition(tasks, "bundle", "frame")
    return frames.sortWithinPartitions("bundle", "frame", "offset").mapInArrow(read, schema)


def _batch(rows: list[dict], names: dict[str, pa.DataType]) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays([pa.array([r[n] for r in rows], kind) for n, kind in names.items()], names=list(names))
