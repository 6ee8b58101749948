"""Streaming de-duplication of re-delivered booking events.

Both booking feeds are read as file streams from their landing folders. A streaming aggregation
keeps the delivery with the earliest ``loaded_at`` of each (feed, id) in the state store. Every
micro-batch writes the ids it saw to a folder of its own, named by the batch: a batch that is
repeated after a failure replaces its folder, so the job can be stopped and restarted at any point.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from carecadence.sources.schemas import BOOKING_EVENT

OUTPUT_SCHEMA = T.StructType([T.StructField("feed", T.StringType())] + BOOKING_EVENT.fields)


def read_feed_streams(
    spark: SparkSession, feed_paths: Mapping[str, str], max_files_per_trigger: int | None = None
) -> DataFrame:
    """The feeds' landing folders as one stream with a ``feed`` column."""
    streams = []
    for feed, path in feed_paths.items():
        reader = spark.readStream.schema(BOOKING_EVENT)
        if max_files_per_trigger:
            reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
        streams.append(reader.parquet(path).select(F.lit(feed).alias("feed"), "*"))
    out = streams[0]
    for s in streams[1:]:
        out = out.unionByName(s)
    return out


def first_deliveries(events: DataFrame) -> DataFrame:
    """The delivery with the earliest ``loaded_at`` of each (feed, id), of a stream or a table.
    Deliveries without a load time come last; the other columns only make the pick repeatable."""
    content = [f.name for f in BOOKING_EVENT.fields if f.name not in ("id", "loaded_at")]
    order = F.struct(F.col("loaded_at").isNull().alias("undated"), "loaded_at", *content)
    first = events.groupBy("feed", "id").agg(F.min(order).alias("_first"))
    return first.select("feed", "id", "_first.*").select(*OUTPUT_SCHEMA.names)


def start_dedupe(
    spark: SparkSession,
    feed_paths: Mapping[str, str],
    output_path: str,
    checkpoint_path: str,
    max_files_per_trigger: int | None = None,
    available_now: bool = True,
) -> StreamingQuery:
    """Start the de-duplication stream into a folder of Parquet files. With ``available_now`` it
    processes everything landed so far and stops; otherwise it runs until stopped."""

    def write(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(f"{output_path}/batch={batch_id}")

    deduped = first_deliveries(read_feed_streams(spark, feed_paths, max_files_per_trigger))
    writer = (
        deduped.writeStream.foreachBatch(write)
        .option("checkpointLocation", checkpoint_path)
        .outputMode("update")
    )
    if available_now:
        writer = writer.trigger(availableNow=True)
    return writer.start()


def read_deduped(spark: SparkSession, output_path: str) -> DataFrame:
    """The de-duplicated events written so far. An id delivered again in a later micro-batch was
    written again, so the copies are folded here."""
    written = spark.read.schema(OUTPUT_SCHEMA).parquet(output_path)
    return first_deliveries(written)
