"""Each run's latest known state, kept up to date as poll rows stream in.

Repeated polls are dropped by their ``(run_id, polled_at)``.  There is no
watermark, so polls may arrive in any order and as late as they like; the
keys seen are kept in the state store.  Per-run results are a stateful
aggregation in update mode (state: one row per run) whose changed rows are
merged into a batch-versioned run table.  Late polls count by their
``polled_at``; nothing is dropped as late.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from saldo.streaming.tables import read_batches, write_batch

RUNS_SCHEMA = ("run_id bigint, job_id bigint, polled_at timestamp_ntz, "
               "received_at timestamp_ntz, life_cycle_state string, "
               "result_state string, cluster_id string, state_message string")
FINAL_STATES = ("TERMINATED", "INTERNAL_ERROR")
OUT_COLS = ["run_id", "job_id", "first_polled_at", "last_polled_at", "polls",
            "last_life_cycle_state", "last_result_state", "is_final",
            "succeeded"]


def run_state_updates(polls: DataFrame) -> DataFrame:
    """Streaming per-run aggregate of a poll stream (update mode)."""
    return polls.dropDuplicates(["run_id", "polled_at"]).groupBy("run_id").agg(
        F.max_by("job_id", "polled_at").alias("job_id"),
        F.min("polled_at").alias("first_polled_at"),
        F.max("polled_at").alias("last_polled_at"),
        F.count(F.lit(1)).alias("polls"),
        F.max_by(F.struct("life_cycle_state", "result_state"), "polled_at")
        .alias("__last"))


def _finish(df: DataFrame) -> DataFrame:
    is_final = F.col("__last.life_cycle_state").isin(*FINAL_STATES)
    return df.select(
        "run_id", "job_id", "first_polled_at", "last_polled_at", "polls",
        F.col("__last.life_cycle_state").alias("last_life_cycle_state"),
        F.col("__last.result_state").alias("last_result_state"),
        is_final.alias("is_final"),
        (is_final & F.coalesce(F.col("__last.result_state") == "SUCCESS",
                               F.lit(False))).alias("succeeded"))


class RunTableMerge:
    """``foreachBatch`` handler: append the runs that changed in this batch.

    The run table is an update log; its current state is each run's row
    from the latest batch that changed it (merge on read), so a trigger
    writes only its own changes.
    """

    def __init__(self, table: str):
        self.table = table.rstrip("/")

    def __call__(self, updates: DataFrame, batch_id: int) -> None:
        write_batch(_finish(updates).select(*OUT_COLS), self.table, batch_id)


# Every trigger opens and commits each part of the state, however few polls came.
STATE_PARTS = 24

ROCKSDB_PROVIDER = ("org.apache.spark.sql.execution.streaming.state."
                    "RocksDBStateStoreProvider")


def start_run_state(spark: SparkSession, source: str, table: str,
                    checkpoint: str, once: bool = False,
                    interval: str = "10 seconds",
                    max_files_per_trigger: int | None = None,
                    state_parts: int = STATE_PARTS) -> StreamingQuery:
    """Start maintaining the run table from poll files under ``source``.

    State (one row per run, plus the poll keys) lives in RocksDB on the
    executors' disks and in the checkpoint, so it may outgrow memory.  It is
    dealt over ``state_parts`` at most, a number that a checkpoint keeps, and
    a trigger stores only what it changed.
    """
    spark.conf.set("spark.sql.streaming.stateStore.providerClass",
                   ROCKSDB_PROVIDER)
    reader = (spark.readStream.schema(RUNS_SCHEMA)
              .option("recursiveFileLookup", "true"))
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    polls = reader.parquet(source)
    writer = (run_state_updates(polls).writeStream.outputMode("update")
              .foreachBatch(RunTableMerge(table))
              .option("checkpointLocation", checkpoint))
    writer = (writer.trigger(availableNow=True) if once
              else writer.trigger(processingTime=interval))
    # A stream keeps the settings that it was started with.
    parts = "spark.sql.shuffle.partitions"
    changes = "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled"
    before = {parts: spark.conf.get(parts), changes: spark.conf.get(changes, "false")}
    spark.conf.set(parts, min(int(before[parts]), state_parts))
    spark.conf.set(changes, "true")
    try:
        return writer.start()
    finally:
        for name, value in before.items():
            spark.conf.set(name, value)


def current_runs(spark: SparkSession, table: str) -> DataFrame:
    """One row per run: its row from the latest batch that changed it."""
    log = read_batches(spark, table)
    latest = log.groupBy("run_id").agg(F.max_by(
        F.struct(*[c for c in OUT_COLS if c != "run_id"]), "batch_id")
        .alias("r"))
    return latest.select("run_id", *[F.col("r")[c].alias(c)
                                     for c in OUT_COLS if c != "run_id"])
