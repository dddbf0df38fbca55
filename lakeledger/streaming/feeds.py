"""Structured Streaming jobs over the feed tables.

The feeds arrive as Parquet files of ``(file_name, line_no, line)`` rows in a folder; each
job reads them with the file source, applies the same column expressions as the batch
jobs, and keeps its progress in a checkpoint folder, so a stopped job resumes where it
left off without losing or repeating lines.

* ``start_quarantine``   – rejects appended to a file sink (exactly once through the
  sink's commit log).
* ``start_hourly_status_counts`` – event-time hourly counts kept in the state store; no
  watermark, because a late line must still count in its own hour however late it is;
  the state holds one row per (hour, status), which grows with the calendar, not with
  the data.
* ``start_silver`` – the merged state of ``plans.incremental``; each trigger rewrites only the
  buckets of the transactions it brings news of.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from lakeledger import schemas as S
from lakeledger.operators import validation as V
from lakeledger.plans.incremental import merge_lines
from lakeledger.plans.reports import hour_of
from lakeledger.sources import storage


def feed_stream(
    spark: SparkSession, folder: str, file_glob: str | None = None, max_files_per_trigger: int | None = None
) -> DataFrame:
    """A streaming DataFrame of feed rows from the Parquet files in ``folder``."""
    reader = spark.readStream.schema(S.FEED_SCHEMA)
    if file_glob:
        reader = reader.option("pathGlobFilter", file_glob)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    return reader.parquet(folder)


def _run(query: StreamingQuery, wait: bool) -> StreamingQuery:
    if wait:
        query.awaitTermination()
        failure = query.exception()
        if failure is not None:
            raise RuntimeError(f"streaming query {query.name} failed: {failure}")
    return query


def start_quarantine(
    sales_stream: DataFrame, status_stream: DataFrame, out_path: str, checkpoint: str, available_now: bool = True
) -> StreamingQuery:
    """Validate both feed streams and append every reject once to ``out_path`` (Parquet)."""
    rejects = V.quarantine_rejects(V.feed_lines(sales_stream), V.feed_lines(status_stream))
    writer = rejects.writeStream.format("parquet").option("checkpointLocation", checkpoint).outputMode("append")
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return _run(writer.start(out_path), available_now)


def hourly_status_counts(status_stream: DataFrame) -> DataFrame:
    """Valid dated status events per event-time hour and status, as a streaming aggregate."""
    events = V.status_events(V.feed_lines(status_stream))
    return (
        events.withColumn("hour", hour_of(F.col("date")))
        .groupBy("hour", F.col("status").alias("status_name"))
        .agg(F.count(F.lit(1)).alias("events"))
    )


def _replace_with(out_path: str):
    def write(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(out_path)

    return write


def start_hourly_status_counts(
    status_stream: DataFrame, out_path: str, checkpoint: str, available_now: bool = True
) -> StreamingQuery:
    """Keep the hourly counts up to date at ``out_path``; each trigger rewrites the small result."""
    writer = (
        hourly_status_counts(status_stream)
        .writeStream.outputMode("complete")
        .option("checkpointLocation", checkpoint)
        .foreachBatch(_replace_with(out_path))
    )
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return _run(writer.start(), available_now)


def start_silver(
    sales_stream: DataFrame,
    status_stream: DataFrame,
    state_root: str,
    checkpoint: str,
    available_now: bool = True,
) -> StreamingQuery:
    """Keep the merged state at ``state_root`` up to date from both feed streams.

    Each trigger merges its lines and rewrites only the buckets of the ids they name; lines may come
    in any order. ``plans.incremental.read_silver`` reads the state as Silver records. A trigger that
    is replayed after a stop changes nothing, as the state knows the last one it took from the
    checkpoint. ``processed_at`` is the UTC time of the last trigger that touched a record.
    """
    both = sales_stream.select(F.lit("sales").alias("source"), "*").unionByName(status_stream.select(F.lit("status").alias("source"), "*"))

    def merge(batch: DataFrame, number: int) -> None:
        spark = batch.sparkSession
        state = storage.read_pointer(spark, state_root)
        if state and state.get("streams", {}).get(checkpoint, -1) >= number:
            return
        sales, status = (V.feed_lines(batch.filter(F.col("source") == source)) for source in ("sales", "status"))
        now = _dt.datetime.now(_dt.timezone.utc).replace(tzinfo=None)
        after, _ = merge_lines(spark, state_root, sales, status, now)
        storage.write_pointer(spark, state_root, {**after, "streams": {**after.get("streams", {}), checkpoint: number}})

    writer = both.writeStream.option("checkpointLocation", checkpoint).foreachBatch(merge)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return _run(writer.start(), available_now)
