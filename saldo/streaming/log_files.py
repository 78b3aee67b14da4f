"""Incremental reading of driver log files delivered as finished segments.

Producers roll each log into segments and move every finished segment into
``<root>/<source>/driver/<channel>-<n>`` in one step.  The file stream source
records every file it has read in the checkpoint, so a restart takes only
segments it has not seen; a file that grows after it was read is not read
again, which is why segments must be complete when they appear.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

# <root>/<source>/driver/<channel>-<segment number>
SEGMENT_PATH = r"/([^/]+)/driver/([^/]+)-([0-9]+)$"


def log_segment_lines(lines: DataFrame) -> DataFrame:
    """``source, channel, segment, line`` from a text stream or table that
    carries ``_metadata.file_path``, an address with encoded names."""
    path = F.url_decode(F.replace(F.col("_metadata.file_path"), F.lit("+"), F.lit("%2B")))
    return lines.select(
        F.regexp_extract(path, SEGMENT_PATH, 1).alias("source"),
        F.regexp_extract(path, SEGMENT_PATH, 2).alias("channel"),
        F.regexp_extract(path, SEGMENT_PATH, 3).cast("long").alias("segment"),
        F.col("value").alias("line"))


def ingest_log_stream(spark: SparkSession, root: str, out: str,
                      checkpoint: str, once: bool = False,
                      interval: str = "10 seconds") -> StreamingQuery:
    """Append the lines of new segment files under ``root`` to the Parquet
    table ``out``.

    The default trigger polls every 10 seconds; ``once`` takes what is there
    and stops (the last pass on shutdown).  The Parquet file sink is
    exactly-once with its own log, so a replayed batch is not appended
    twice.  ``root`` must exist.
    """
    # Lines end at LF only, so a carriage return inside a line is kept.
    raw = (spark.readStream.option("recursiveFileLookup", "true")
           .option("pathGlobFilter", "*-[0-9]*").option("lineSep", "\n")
           .text(root))
    writer = (log_segment_lines(raw).writeStream.format("parquet")
              .option("path", out).option("checkpointLocation", checkpoint))
    writer = (writer.trigger(availableNow=True) if once
              else writer.trigger(processingTime=interval))
    return writer.start()
