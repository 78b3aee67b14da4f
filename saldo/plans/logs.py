"""Driver logs: lines delivered in finished segments.

``driver_logs`` holds one row per delivered line (``cluster_id, channel,
segment, line_no, line, logged_at, arrived_at``).  A segment may be
delivered twice; the first delivery counts.  Text is kept byte for byte.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from saldo.functions.logs import (REPORT_WRITE, has_message, is_frame_line,
                                  log_level, log_logger, message_template)
from saldo.operators.intervals import DEFAULT_BUCKET_S, epoch_micros
from saldo.tables import read_table

SEGMENT = ["cluster_id", "channel", "segment"]
LINE_KEY = SEGMENT + ["line_no"]
LINE_COLS = LINE_KEY + ["line", "logged_at", "arrived_at"]


def first_deliveries(driver_logs: DataFrame, *more: Column) -> DataFrame:
    """One row per line, as first delivered, however often it came.

    A line that only a later delivery of its segment holds is kept too;
    ``arrived_at`` is the first arrival of the segment.  Rows are spread by
    segment once, which serves both the grouping and the window.  ``more`` are
    further aggregates over a line's deliveries.
    """
    text = F.struct("arrived_at", "logged_at", "line")
    once = (driver_logs.repartition(*SEGMENT).groupBy(*LINE_KEY)
            .agg(F.min(text).alias("r"), *more).select("*", "r.*").drop("r"))
    arrived = F.min("arrived_at").over(Window.partitionBy(*SEGMENT))
    extra = [c for c in once.columns if c not in LINE_COLS]
    return once.withColumn("arrived_at", arrived).select(*LINE_COLS, *extra)


def log_error_lines(lines: DataFrame) -> DataFrame:
    """Lines whose level (any case) is ERROR."""
    return lines.where(log_level("line") == "ERROR").select(
        *LINE_KEY, "logged_at", "line")


def log_level_counts_hourly(lines: DataFrame) -> DataFrame:
    """Lines per cluster, channel, hour and level (null when none)."""
    return lines.groupBy(
        "cluster_id", "channel",
        F.date_trunc("hour", "logged_at").cast("timestamp_ntz").alias("hour"),
        log_level("line").alias("level")).agg(
        F.count(F.lit(1)).alias("lines"))


def log_report_row_counts(lines: DataFrame) -> DataFrame:
    """Report writes announced in the logs: rows written and report path."""
    hit = lines.where(F.col("line").rlike(REPORT_WRITE))
    return hit.select(
        *LINE_KEY, "logged_at",
        F.regexp_extract("line", REPORT_WRITE, 1).try_cast("long")
        .alias("rows_written"),
        F.regexp_extract("line", REPORT_WRITE, 2).alias("report_path"))


def with_template(lines: DataFrame) -> DataFrame:
    """Structured lines with ``level, logger, template``."""
    return lines.where(has_message("line")).select(
        "*", log_level("line").alias("level"),
        log_logger("line").alias("logger"),
        message_template("line").alias("template"))


def log_message_templates(lines: DataFrame) -> DataFrame:
    """Lines per (level, logger, template), numbers masked as ``#``."""
    return with_template(lines).groupBy("level", "logger", "template").agg(
        F.count(F.lit(1)).alias("lines"))


def log_traceback_blocks(lines: DataFrame) -> DataFrame:
    """Runs of consecutive traceback frame lines within one segment.

    Gaps-and-islands: ``line_no - row_number()`` is constant along a run of
    consecutive frame lines.  The window covers one segment's frame lines.
    """
    frames = lines.where(is_frame_line("line")).select(
        *SEGMENT, "line_no", "logged_at")
    rn = F.row_number().over(Window.partitionBy(*SEGMENT).orderBy("line_no"))
    g = frames.withColumn("__g", F.col("line_no") - rn)
    return g.groupBy(*SEGMENT, "__g").agg(
        F.min("line_no").alias("first_line_no"),
        F.count(F.lit(1)).alias("frames"),
        F.min_by("logged_at", "line_no").alias("first_logged_at")).drop("__g")


def log_volume_by_source(lines: DataFrame) -> DataFrame:
    """Lines, characters (code points), empty lines and segments per
    cluster and channel, with the first and last line time."""
    n = F.char_length("line")
    return lines.groupBy("cluster_id", "channel").agg(
        F.count(F.lit(1)).alias("lines"),
        F.sum(n).cast("long").alias("chars"),
        F.count(F.when(n == 0, 1)).alias("empty_lines"),
        F.count_distinct("segment").alias("segments"),
        F.min("logged_at").alias("first_logged_at"),
        F.max("logged_at").alias("last_logged_at"))


def duplicate_log_deliveries(driver_logs: DataFrame) -> DataFrame:
    """Segments delivered more than once."""
    return driver_logs.groupBy(*SEGMENT).agg(
        F.count_distinct("arrived_at").alias("deliveries"),
        F.min("arrived_at").alias("first_arrived_at"),
        F.max("arrived_at").alias("last_arrived_at"),
        F.count_distinct("line_no").alias("lines")).where(
        F.col("deliveries") >= 2)


def late_log_segments(driver_logs: DataFrame,
                      bucket_s: int = DEFAULT_BUCKET_S) -> DataFrame:
    """Segments overtaken by segments of the same source that arrived
    strictly earlier but end later; ``overtaken_by`` counts them.

    Segments are reduced to one row each (arrival, end).  A segment can be
    overtaken only if the latest end among strictly earlier arrivals lies
    after its own end.  That running maximum is a prefix maximum over
    hourly arrival buckets (a small table per source) combined with a
    window inside one hour of one source, so no task holds a whole source.
    Only such late segments then look for their overtakers, through an
    equi-join on (source, end hour) over the hours between their own end
    and that maximum: the work follows the number of overtakes.
    """
    src = ["cluster_id", "channel"]
    segs = driver_logs.groupBy(*SEGMENT).agg(
        F.min("arrived_at").alias("arrived_at"),
        F.max("logged_at").alias("last_logged_at"))
    width = F.lit(bucket_s * 1_000_000)
    seg = segs.select(*SEGMENT, "arrived_at", "last_logged_at",
                      epoch_micros("arrived_at").alias("a"),
                      epoch_micros("last_logged_at").alias("e"))
    seg = seg.withColumn("ab", F.floor(F.col("a") / width))
    per_bucket = seg.groupBy(*src, "ab").agg(F.max("e").alias("bm"))
    before = per_bucket.select(*src, "ab", F.max("bm").over(
        Window.partitionBy(*src).orderBy("ab")
        .rowsBetween(Window.unboundedPreceding, -1)).alias("before"))
    within = F.max("e").over(Window.partitionBy(*src, "ab").orderBy("a")
                             .rangeBetween(Window.unboundedPreceding, -1))
    reach = (seg.withColumn("inb", within).join(before, [*src, "ab"])
             .withColumn("m", F.greatest("inb", "before")))
    late = reach.where(F.col("m") > F.col("e"))
    probes = late.select(
        *SEGMENT, "arrived_at", "last_logged_at", "a", "e",
        F.explode(F.sequence(F.floor(F.col("e") / width),
                             F.floor(F.col("m") / width))).alias("eb"))
    others = seg.select(*src, F.col("a").alias("ta"), F.col("e").alias("te"),
                        F.floor(F.col("e") / width).alias("eb"))
    hits = probes.join(others, [*src, "eb"]).where(
        (F.col("te") > F.col("e")) & (F.col("ta") < F.col("a")))
    return hits.groupBy(*SEGMENT, "arrived_at", "last_logged_at").agg(
        F.count(F.lit(1)).alias("overtaken_by"))


# ------------------------------------------------------ table bindings

def _lines(spark, d):
    return first_deliveries(read_table(spark, d, "driver_logs"))


def log_error_lines_query(spark: SparkSession, d: str) -> DataFrame:
    return log_error_lines(_lines(spark, d))


def log_report_row_counts_query(spark: SparkSession, d: str) -> DataFrame:
    return log_report_row_counts(_lines(spark, d))


def log_message_templates_query(spark: SparkSession, d: str) -> DataFrame:
    return log_message_templates(_lines(spark, d))


def log_traceback_blocks_query(spark: SparkSession, d: str) -> DataFrame:
    return log_traceback_blocks(_lines(spark, d))


def log_volume_by_source_query(spark: SparkSession, d: str) -> DataFrame:
    return log_volume_by_source(_lines(spark, d))


def duplicate_log_deliveries_query(spark: SparkSession, d: str) -> DataFrame:
    return duplicate_log_deliveries(read_table(spark, d, "driver_logs"))


def late_log_segments_query(spark: SparkSession, d: str) -> DataFrame:
    return late_log_segments(read_table(spark, d, "driver_logs"))


# ------------------------------------------------------ SQL of the results

_ONCE = """(SELECT cluster_id, channel, segment, line_no, line, logged_at,
          first_arrived_at AS arrived_at, arrived_at AS line_arrived_at
   FROM (SELECT *, min(arrived_at) OVER (PARTITION BY cluster_id, channel,
                segment) AS first_arrived_at,
              row_number() OVER (PARTITION BY cluster_id, channel, segment,
                line_no ORDER BY arrived_at, logged_at, line) AS n
         FROM driver_logs) WHERE n = 1)"""
_FIRST = f"(SELECT * EXCLUDE (line_arrived_at) FROM {_ONCE})"
_STAMP = "'^[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2} '"
_LEVEL = (f"CASE WHEN regexp_matches(line, {_STAMP}) "
          "THEN upper(split_part(line, ' ', 3)) END")

INGEST_DRIVER_LOGS_SQL = f"SELECT * FROM {_FIRST}"

LOG_INGEST_RESTART_INCREMENT_SQL = f"""
SELECT * EXCLUDE (line_arrived_at) FROM {_ONCE}
WHERE line_arrived_at >= TIMESTAMP '2026-04-01'"""

LOG_ERROR_LINES_SQL = f"""
SELECT cluster_id, channel, segment, line_no, logged_at, line FROM {_FIRST}
WHERE {_LEVEL} = 'ERROR'"""

LOG_LEVEL_COUNTS_HOURLY_SQL = f"""
SELECT cluster_id, channel, date_trunc('hour', logged_at) AS hour,
       {_LEVEL} AS level, count(*) AS lines
FROM {_FIRST} GROUP BY ALL"""

LOG_REPORT_ROW_COUNTS_SQL = f"""
SELECT cluster_id, channel, segment, line_no, logged_at,
       CAST(regexp_extract(line, {_STAMP[:-1]}INFO report\\.Writer - wrote ([0-9]+) rows to (\\S+)', 1) AS BIGINT) AS rows_written,
       regexp_extract(line, {_STAMP[:-1]}INFO report\\.Writer - wrote ([0-9]+) rows to (\\S+)', 2) AS report_path
FROM {_FIRST}
WHERE regexp_matches(line, {_STAMP[:-1]}INFO report\\.Writer - wrote ([0-9]+) rows to (\\S+)')"""

# Columns of a line's template, and the condition for having one.
LINE_TEMPLATE_SQL = ("""
       upper(split_part(line, ' ', 3)) AS level, split_part(line, ' ', 4) AS logger,
       regexp_replace(regexp_replace(substr(line, strpos(line, ' - ') + 3),
                      '\\r$', ''), '[0-9]+', '#', 'g') AS template""",
                     f"regexp_matches(line, {_STAMP[:-1]}[^ ]* [^ ]* - ')")

LOG_MESSAGE_TEMPLATES_SQL = f"""
SELECT {LINE_TEMPLATE_SQL[0]}, count(*) AS lines
FROM {_FIRST} WHERE {LINE_TEMPLATE_SQL[1]}
GROUP BY ALL"""

LOG_TRACEBACK_BLOCKS_SQL = f"""
WITH f AS (SELECT * FROM {_FIRST} WHERE starts_with(line, '  File "')),
g AS (SELECT *, line_no - row_number() OVER (PARTITION BY cluster_id, channel,
        segment ORDER BY line_no) AS grp FROM f)
SELECT cluster_id, channel, segment, min(line_no) AS first_line_no,
       count(*) AS frames, arg_min(logged_at, line_no) AS first_logged_at
FROM g GROUP BY cluster_id, channel, segment, grp"""

LOG_VOLUME_BY_SOURCE_SQL = f"""
SELECT cluster_id, channel, count(*) AS lines, sum(length(line)) AS chars,
       count(*) FILTER (WHERE length(line) = 0) AS empty_lines,
       count(DISTINCT segment) AS segments,
       min(logged_at) AS first_logged_at, max(logged_at) AS last_logged_at
FROM {_FIRST} GROUP BY ALL"""

DUPLICATE_LOG_DELIVERIES_SQL = """
SELECT cluster_id, channel, segment, count(DISTINCT arrived_at) AS deliveries,
       min(arrived_at) AS first_arrived_at, max(arrived_at) AS last_arrived_at,
       count(DISTINCT line_no) AS lines
FROM driver_logs GROUP BY ALL HAVING count(DISTINCT arrived_at) >= 2"""

LATE_LOG_SEGMENTS_SQL = """
WITH s AS (SELECT cluster_id, channel, segment, min(arrived_at) AS arrived_at,
                  max(logged_at) AS last_logged_at FROM driver_logs GROUP BY ALL)
SELECT s.*, (SELECT count(*) FROM s t WHERE t.cluster_id = s.cluster_id
             AND t.channel = s.channel AND t.last_logged_at > s.last_logged_at
             AND t.arrived_at < s.arrived_at) AS overtaken_by
FROM s WHERE overtaken_by > 0"""

INGEST_LOG_STREAM_SQL = f"""
SELECT cluster_id AS source, channel, segment, line FROM {_FIRST}"""
