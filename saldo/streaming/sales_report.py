"""The sales report run continuously.

Sales files stream in and are joined to the fixed customer table (a
stream-static join, null ids matching null ids); pairs at or above the
threshold are appended to the report table and each batch records its
joined and kept counts, so running totals are a sum over batches.  Each
sales row is processed once: the streaming checkpoint records which files
were taken, and batch folders make a replayed batch rewrite, not repeat.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from saldo.functions.amounts import DEFAULT_THRESHOLD, at_least
from saldo.operators.joins import enrich_join
from saldo.streaming.tables import write_batch

VENTAS_SCHEMA = "cliente_id bigint, producto string, monto double"


class ReportBatch:
    def __init__(self, out: str, threshold: float):
        self.out = out.rstrip("/")
        self.threshold = threshold

    def __call__(self, pairs: DataFrame, batch_id: int) -> None:
        keep = at_least("monto", self.threshold)
        write_batch(pairs.where(keep), f"{self.out}/report", batch_id)
        counts = pairs.agg(
            F.count(F.lit(1)).cast("long").alias("rows_joined"),
            F.count(F.when(keep, 1)).cast("long").alias("rows_kept"))
        write_batch(counts.coalesce(1), f"{self.out}/counts", batch_id)


def start_sales_report_stream(spark: SparkSession, source: str,
                              clientes: DataFrame, out: str, checkpoint: str,
                              threshold: float = DEFAULT_THRESHOLD,
                              once: bool = False,
                              interval: str = "10 seconds") -> StreamingQuery:
    sales = (spark.readStream.schema(VENTAS_SCHEMA)
             .option("recursiveFileLookup", "true").parquet(source))
    pairs = enrich_join(sales, clientes, "cliente_id", "id")
    writer = (pairs.writeStream.foreachBatch(ReportBatch(out, threshold))
              .option("checkpointLocation", checkpoint))
    writer = (writer.trigger(availableNow=True) if once
              else writer.trigger(processingTime=interval))
    return writer.start()


def report_rows(spark: SparkSession, out: str) -> DataFrame:
    return spark.read.parquet(f"{out.rstrip('/')}/report").drop("batch_id")


def running_counts(spark: SparkSession, out: str) -> DataFrame:
    return spark.read.parquet(f"{out.rstrip('/')}/counts").agg(
        F.sum("rows_joined").cast("long").alias("rows_joined"),
        F.sum("rows_kept").cast("long").alias("rows_kept"))
