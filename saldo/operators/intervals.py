"""Interval joins by time bucketing.

Spark has no range join.  Intervals are cut into fixed time buckets (an
interval is copied once per bucket it touches); rows then meet through an
equi-join on (key, bucket) followed by the exact range predicate.  Each
result is emitted in exactly one bucket, so no de-duplication is needed.
Work per bucket is bounded by the activity within one bucket of one key,
not by the size of the key's whole history.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

DEFAULT_BUCKET_S = 3600
_EPOCH = _dt.datetime(1970, 1, 1)


def epoch_micros(c: Column | str) -> Column:
    """Microseconds since 1970-01-01 of a timestamp without time zone."""
    c = F.col(c) if isinstance(c, str) else c
    return F.timestamp_diff("MICROSECOND",
                            F.lit(_EPOCH).cast("timestamp_ntz"), c)


def time_bucket(c: Column | str, bucket_s: int = DEFAULT_BUCKET_S) -> Column:
    return F.floor(epoch_micros(c) / F.lit(bucket_s * 1_000_000)).cast("long")


def _bucket_range(start: str, end: str, bucket_s: int) -> Column:
    return F.explode(F.sequence(time_bucket(start, bucket_s),
                                time_bucket(end, bucket_s)))


def overlapping_pairs(intervals: DataFrame, key: str, id_col: str,
                      start: str = "start", end: str = "end",
                      bucket_s: int = DEFAULT_BUCKET_S) -> DataFrame:
    """Pairs of distinct intervals of one key that share an instant.

    Returns ``key, id_a < id_b, overlap_start, overlap_end`` (ends
    included).  A pair is kept in the bucket holding its overlap start.
    """
    base = intervals.select(key, id_col, start, end).where(
        F.col(start).isNotNull() & F.col(end).isNotNull())
    b = base.withColumn("__b", _bucket_range(start, end, bucket_s))
    a = b.select(*[F.col(c).alias("a_" + c) for c in b.columns])
    c = b.select(*[F.col(c).alias("c_" + c) for c in b.columns])
    j = a.join(c, (F.col("a_" + key) == F.col("c_" + key))
               & (F.col("a___b") == F.col("c___b"))
               & (F.col("a_" + id_col) < F.col("c_" + id_col))
               & (F.col("a_" + start) <= F.col("c_" + end))
               & (F.col("c_" + start) <= F.col("a_" + end)))
    ov_start = F.greatest(F.col("a_" + start), F.col("c_" + start))
    ov_end = F.least(F.col("a_" + end), F.col("c_" + end))
    return (j.where(time_bucket(ov_start, bucket_s) == F.col("a___b"))
            .select(F.col("a_" + key).alias(key),
                    F.col("a_" + id_col).alias("id_a"),
                    F.col("c_" + id_col).alias("id_b"),
                    ov_start.alias("overlap_start"),
                    ov_end.alias("overlap_end")))


def interval_join(intervals: DataFrame, points: DataFrame, key: str,
                  ts: str, start: str = "start", end: str = "end",
                  bucket_s: int = DEFAULT_BUCKET_S) -> DataFrame:
    """Each point paired with every interval of its key that contains it
    (ends included).  Columns: all interval columns except the bounds,
    then all point columns except the key."""
    ib = intervals.withColumn("__b", _bucket_range(start, end, bucket_s)) \
        .withColumnRenamed(key, "__ikey")
    pb = points.withColumn("__b", time_bucket(ts, bucket_s))
    j = ib.join(pb, (F.col("__ikey") == F.col(key))
                & (ib["__b"] == pb["__b"])
                & (F.col(ts) >= F.col(start)) & (F.col(ts) <= F.col(end)))
    return j.drop("__ikey", "__b")
