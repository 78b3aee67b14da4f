"""Batch-versioned tables written from ``foreachBatch``.

Each micro-batch writes its own folder ``<table>/batch_id=<n>`` in
overwrite mode.  A batch that is replayed after a failure rewrites the same
folder with the same content, so the table is exactly-once without a
transactional sink, and a reader sees a batch only once it is complete.
Tables that change (counts, run states) are update logs merged on read,
so a trigger writes only its own batch.

:func:`compact` merges batches into ``<table>/_merged/<first>-<last>``, which
new readers take instead.  Readers that have opened the table go on with the
batches they found, which stay until :func:`remove_replaced`.
"""

from __future__ import annotations

import uuid
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

MOST_MERGED = 4     # merged parts of a table that may stand side by side

# Folders that this process wrote; no others are ever removed.
_written: set[str] = set()


def _path(spark: SparkSession, path: str):
    """A path with its file system, of any kind that Spark can open."""
    jvm_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    return jvm_path.getFileSystem(spark._jsc.hadoopConfiguration()), jvm_path


def _names(spark: SparkSession, path: str) -> list[str]:
    """Names in a folder; none if it doesn't exist."""
    store, folder = _path(spark, path)
    return ([s.getPath().getName() for s in store.listStatus(folder)]
            if store.exists(folder) else [])


def write_batch(df: DataFrame, table: str, batch_id: int) -> None:
    path = f"{table}/batch_id={batch_id}"
    df.write.mode("overwrite").parquet(path)
    _written.add(path)


def table_parts(spark: SparkSession, table: str) -> tuple[list[str], list[str]]:
    """The merged parts and the single batches that together hold every batch
    once, and the folders that these have replaced."""
    found = [(int(n[9:]), int(n[9:]), f"{table}/{n}") for n in _names(spark, table)
             if n.startswith("batch_id=")]
    found += [(*map(int, n.split("-")), f"{table}/_merged/{n}")
              for n in _names(spark, f"{table}/_merged") if n[0].isdigit()]
    used, replaced, last = [], [], -1
    # Of parts that begin alike the widest comes first; the rest lies within it.
    for first, end, path in sorted(found, key=lambda p: (p[0], -p[1], "_merged" not in p[2])):
        (used if first > last else replaced).append(path)
        last = max(last, end)
    return used, replaced


def _read(spark: SparkSession, table: str, parts: list[str]) -> DataFrame:
    merged = [p for p in parts if "/_merged/" in p]
    single = [p for p in parts if "/_merged/" not in p]
    frames = [spark.read.parquet(*merged)] if merged else []
    if single:
        frames.append(spark.read.option("basePath", table).parquet(*single)
                      .withColumn("batch_id", F.col("batch_id").cast("long")))
    return reduce(DataFrame.unionByName, frames)


def read_batches(spark: SparkSession, table: str) -> DataFrame:
    """All rows of a table, with the ``batch_id`` that brought each."""
    table = table.rstrip("/")
    return _read(spark, table, table_parts(spark, table)[0])


def _fingerprint(df: DataFrame):
    """The same for the same rows in any order."""
    values = F.xxhash64(*sorted(df.columns)).cast("decimal(38,0)")
    return df.agg(F.count(F.lit(1)), F.sum(values), F.sum(values % 1_000_003)).first()


def compact(spark: SparkSession, table: str) -> None:
    """Merge finished batches, so that a reader visits few folders.

    New batches form one merged part; once there are over MOST_MERGED of those,
    all become one.  So history is rewritten once in a while, not every time.  A
    part is written aside, compared with the rows it stands for, and takes its
    name in one step: an interrupted run changes nothing.
    """
    table = table.rstrip("/")
    used = table_parts(spark, table)[0]
    merged = [p for p in used if "/_merged/" in p]
    new = []
    for path in used[len(merged):]:
        if "_SUCCESS" not in _names(spark, path):
            break   # still being written
        new.append(path)
    if not new:
        return
    parts = merged + new if len(merged) >= MOST_MERGED else new
    rows = _read(spark, table, parts)
    aside = f"{table}/_merged/_{uuid.uuid4().hex}"
    rows.write.parquet(aside)
    if _fingerprint(rows) != _fingerprint(spark.read.parquet(aside)):
        raise RuntimeError(f"merged batches of {table} differ from the originals")
    first = parts[0].rsplit("/", 1)[1].removeprefix("batch_id=").split("-")[0]
    path = f"{table}/_merged/{first}-{new[-1].rsplit('=', 1)[1]}"
    store, source = _path(spark, aside)
    if not store.rename(source, _path(spark, path)[1]):
        raise RuntimeError(f"{path} could not be named")
    _written.add(path)


def remove_replaced(spark: SparkSession, table: str) -> list[str]:
    """Remove batches that merged parts have replaced, and return their folders.

    Call it when readers that opened the table before the last :func:`compact`
    have ended.  Only folders written by this process go; a table's other
    replaced folders (see :func:`table_parts`) are left to whoever owns them.
    """
    table = table.rstrip("/")
    gone = [p for p in table_parts(spark, table)[1] if p in _written]
    for path in gone:
        store, folder = _path(spark, path)
        store.delete(folder, True)
        _written.discard(path)
    return gone
