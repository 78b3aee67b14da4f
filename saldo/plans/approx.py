"""Approximate answers with stated error bounds.

Sketches are aggregates: each task builds a partial sketch and only
sketches cross the shuffle, so a hot group costs one sketch per task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from saldo.functions.amounts import is_amount
from saldo.functions.text import normalize_name
from saldo.operators.sketches import (bloom_semi_join, distinct_sketch,
                                      sketch_estimate, sketch_union)
from saldo.plans.customers import customer_latest_record
from saldo.plans.logs import first_deliveries, with_template
from saldo.plans.runs import run_durations
from saldo.tables import read_table

QUANTILES = (0.01, 0.25, 0.5, 0.75, 0.9, 0.99)
# percentile_approx guarantees a rank error below n / accuracy.
QUANTILE_ACCURACY = 10_000
HEAVY_SHARE = 0.01
SAMPLE_PER_CUSTOMER = 5
SENIOR_AGE = 65


def approx_distinct_customers_by_product(ventas: DataFrame) -> DataFrame:
    """Exact sales and estimated distinct customers per normalised product.

    Sketches are built per raw spelling, the spellings are normalised, and
    the sketches of one normalised name are merged.
    """
    per_spelling = ventas.groupBy("producto").agg(
        F.count(F.lit(1)).alias("n"),
        distinct_sketch("cliente_id").alias("sk"))
    normed = per_spelling.withColumn("producto_norm", normalize_name("producto"))
    merged = normed.groupBy("producto_norm").agg(
        F.sum("n").cast("long").alias("sales"),
        sketch_union("sk").alias("sk"))
    return merged.select("producto_norm", "sales",
                         F.round(sketch_estimate("sk")).alias("customers_est"))


def monto_approx_quantiles(ventas: DataFrame,
                           ps=QUANTILES) -> DataFrame:
    """Approximate percentiles of numeric amounts (rank error < n/10000)."""
    q = ventas.where(is_amount("monto")).agg(F.percentile_approx(
        "monto", list(ps), QUANTILE_ACCURACY).alias("q"))
    pairs = F.arrays_zip(F.array(*[F.lit(float(p)) for p in ps]).alias("p"),
                         F.col("q").alias("monto_q"))
    return q.select(F.inline(pairs))


def heavy_hitter_products(ventas: DataFrame, share: float = HEAVY_SHARE
                          ) -> DataFrame:
    """Normalised products holding at least ``share`` of all sales rows.

    Counts are partial aggregates per raw spelling, merged per normalised
    name; shares are exact, which meets any error bound.
    """
    per_spelling = ventas.groupBy("producto").agg(F.count(F.lit(1)).alias("n"))
    total = ventas.agg(F.count(F.lit(1))).scalar()
    normed = per_spelling.withColumn("producto_norm", normalize_name("producto"))
    per_norm = normed.groupBy("producto_norm").agg(F.sum("n").alias("n"))
    return (per_norm.select("producto_norm",
                            (F.col("n") / total).alias("share_est"))
            .where(F.col("share_est") >= share))


def sample_sales_per_customer(ventas: DataFrame, k: int = SAMPLE_PER_CUSTOMER,
                              seed: int = 17) -> DataFrame:
    """Up to ``k`` sales per customer, uniformly without replacement.

    Each row draws a random key; the ``k`` smallest keys of a customer are
    kept.  The optimizer limits each group to ``k`` rows before the shuffle
    (a partial window group limit), so a customer with a third of all rows
    sends only ``k`` rows per task.
    """
    keyed = (ventas.where(F.col("cliente_id").isNotNull())
             .withColumn("__r", F.rand(seed)))
    rn = F.row_number().over(Window.partitionBy("cliente_id").orderBy("__r"))
    return (keyed.withColumn("__rn", rn).where(F.col("__rn") <= k)
            .select("cliente_id", "producto", "monto"))


def senior_customer_sales_approx(ventas: DataFrame, clientes: DataFrame,
                                 min_age: int = SENIOR_AGE,
                                 fpp: float = 1e-4) -> DataFrame:
    """Sales of customers aged ``min_age`` to 119 by their latest record,
    filtered through a Bloom filter of those ids (no misses)."""
    members = customer_latest_record(clientes).where(
        (F.col("edad") >= min_age) & (F.col("edad") <= 119)).select("id")
    return bloom_semi_join(ventas, "cliente_id", members, "id", fpp)


def approx_distinct_log_templates(lines: DataFrame) -> DataFrame:
    """Estimated distinct (level, logger, template) per cluster."""
    t = with_template(lines)
    key = F.concat_ws("\u0001", "level", "logger", "template")
    return t.groupBy("cluster_id").agg(
        F.round(sketch_estimate(distinct_sketch(key))).alias("templates_est"))


def run_duration_quantiles(durations: DataFrame) -> DataFrame:
    """Per job: finished runs, approximate median and 95th percentile."""
    agg = durations.groupBy("job_id").agg(
        F.count(F.lit(1)).alias("finished_runs"),
        F.percentile_approx("duration_s", [0.5, 0.95], QUANTILE_ACCURACY)
        .alias("q"))
    return agg.select("job_id", "finished_runs",
                      F.col("q")[0].alias("p50_s"), F.col("q")[1].alias("p95_s"))


# ------------------------------------------------------ table bindings

def approx_distinct_customers_by_product_query(spark: SparkSession, d: str
                                               ) -> DataFrame:
    return approx_distinct_customers_by_product(read_table(spark, d, "ventas"))


def monto_approx_quantiles_query(spark: SparkSession, d: str) -> DataFrame:
    return monto_approx_quantiles(read_table(spark, d, "ventas"))


def heavy_hitter_products_query(spark: SparkSession, d: str) -> DataFrame:
    return heavy_hitter_products(read_table(spark, d, "ventas"))


def sample_sales_per_customer_query(spark: SparkSession, d: str) -> DataFrame:
    return sample_sales_per_customer(read_table(spark, d, "ventas"))


def senior_customer_sales_approx_query(spark: SparkSession, d: str
                                       ) -> DataFrame:
    return senior_customer_sales_approx(read_table(spark, d, "ventas"),
                                        read_table(spark, d, "clientes"))


def approx_distinct_log_templates_query(spark: SparkSession, d: str
                                        ) -> DataFrame:

    return approx_distinct_log_templates(
        first_deliveries(read_table(spark, d, "driver_logs")))


def run_duration_quantiles_query(spark: SparkSession, d: str) -> DataFrame:

    return run_duration_quantiles(run_durations(read_table(spark, d, "job_runs")))
