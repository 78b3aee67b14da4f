"""Incremental ingestion of driver log segments.

Log lines arrive in finished segments; a segment can be delivered twice, and
a delivery can be split over files.  The stream appends the lines of each
micro-batch to a log of batches, so a trigger costs only its own batch.
Readers merge: each line counts once, as first delivered.  Progress lives in
the streaming checkpoint and in the batch folders, so a restart neither loses
nor repeats lines, and clusters or channels that appear later are picked up
as new files.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from saldo.functions.logs import log_level
from saldo.plans.logs import LINE_COLS, LINE_KEY, first_deliveries
from saldo.streaming.tables import read_batches, write_batch

LOG_SCHEMA = ("cluster_id string, channel string, segment bigint, "
              "line_no bigint, line string, logged_at timestamp_ntz, "
              "arrived_at timestamp_ntz")


def hourly_counts(lines: DataFrame) -> DataFrame:
    return lines.groupBy(
        "cluster_id", "channel",
        F.date_trunc("hour", "logged_at").cast("timestamp_ntz").alias("hour"),
        log_level("line").alias("level")).agg(F.count(F.lit(1)).alias("lines"))


class SegmentIngest:
    """``foreachBatch`` handler writing each batch under ``<out>/lines``."""

    def __init__(self, out: str):
        self.out = out.rstrip("/")

    def __call__(self, batch: DataFrame, batch_id: int) -> None:
        write_batch(batch.select(*LINE_COLS).distinct(), f"{self.out}/lines",
                    batch_id)


def start_log_ingest(spark: SparkSession, source: str, out: str,
                     checkpoint: str, once: bool = False,
                     interval: str = "10 seconds",
                     max_files_per_trigger: int | None = None
                     ) -> StreamingQuery:
    """Start ingesting delivery files (Parquet, :data:`LOG_SCHEMA`) found
    anywhere under ``source``.

    The default trigger reads every 10 seconds; ``once`` processes what is
    there and stops (the last pass on shutdown).
    """
    reader = (spark.readStream.schema(LOG_SCHEMA)
              .option("recursiveFileLookup", "true"))
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    stream = reader.parquet(source)
    writer = (stream.writeStream.foreachBatch(SegmentIngest(out))
              .option("checkpointLocation", checkpoint))
    writer = (writer.trigger(availableNow=True) if once
              else writer.trigger(processingTime=interval))
    return writer.start()


def ingested_lines(spark: SparkSession, out: str) -> DataFrame:
    """The line table: one row per line, as first delivered, with the
    ``batch_id`` that brought it in."""
    log = read_batches(spark, f"{out.rstrip('/')}/lines")
    return first_deliveries(log, F.min("batch_id").alias("batch_id")).dropna(subset=LINE_KEY)


def ingested_hourly_counts(spark: SparkSession, out: str) -> DataFrame:
    """Current lines per cluster, channel, hour and level.  A segment that
    arrives days late corrects its own hours."""
    return hourly_counts(first_deliveries(
        read_batches(spark, f"{out.rstrip('/')}/lines")))
