"""The sales report job and the sales analyses built around it.

Inputs are the sales lines (``ventas``: cliente_id, producto, monto) and
the customer export (``clientes``: id, nombre, edad, actualizado).  The
report pairs every sale with every customer row of the same id (a null id
pairs with a null id), keeps pairs whose amount reaches the threshold, and
logs two counts: pairs after the join and pairs kept.
"""

from __future__ import annotations

import math
from collections.abc import Mapping, Sequence
from concurrent.futures import ThreadPoolExecutor

from pyspark.ml.feature import Bucketizer
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from saldo.functions.amounts import (DEFAULT_THRESHOLD, at_least, is_amount,
                                     tiered_discount, valid_amount)
from saldo.functions.text import normalize_name
from saldo.operators.dedup import count_copies
from saldo.operators.filters import threshold_filter
from saldo.operators.joins import enrich_join, pair_weights
from saldo.plans.customers import customer_latest_record
from saldo.session import materialize, passing_tables, scratch_path
from saldo.sinks.reports import run_log_lines, write_csv_report, write_run_log
from saldo.sources.csv import scan_csv
from saldo.tables import read_table

DEFAULT_REPORT_NAME = "reporte.csv"
SWEEP_THRESHOLDS = (0.0, 25.0, 50.0, 100.0, 250.0, 1000.0)


def resolve_params(params: Mapping | None) -> tuple[float, str]:
    """Threshold and report name from a parameter map, with the defaults
    50 and ``reporte.csv`` for absent or null entries."""
    params = params or {}
    umbral = params.get("umbral_monto")
    nombre = params.get("reporte_nombre")
    return (DEFAULT_THRESHOLD if umbral is None else float(umbral),
            DEFAULT_REPORT_NAME if nombre is None else nombre)


# --------------------------------------------------------------- the report

RENEWED_FROM = "2026-04-01 00:00:00"   # customer exports that renew the report


def sales_report(ventas: DataFrame, clientes: DataFrame,
                 threshold: float = DEFAULT_THRESHOLD,
                 left_on: str = "cliente_id", right_on: str = "id",
                 amount: str = "monto") -> DataFrame:
    """Sales paired with customers (null ids match), amount >= threshold.

    The filter sits on the sales side of the join in the optimized plan and
    reaches the Parquet scan as a pushed filter; no discount is applied.
    """
    return threshold_filter(
        enrich_join(ventas, clientes, left_on, right_on), amount, threshold)


def sales_report_audit(ventas: DataFrame, clientes: DataFrame,
                       threshold: float = DEFAULT_THRESHOLD) -> DataFrame:
    """``rows_joined, rows_kept`` of the report, without materialising pairs.

    Each side is first reduced to per-key counts; the pairs of a key are the
    product of its counts.  Exactly one row, zeros for empty inputs.
    """
    w = pair_weights(ventas, clientes, "cliente_id", "id", left_aggs=[
        F.count(F.when(at_least("monto", threshold), 1)).alias("kept")])
    return w.agg(
        F.coalesce(F.sum(F.col("n_left") * F.col("n_right")), F.lit(0))
        .cast("long").alias("rows_joined"),
        F.coalesce(F.sum(F.col("kept") * F.col("n_right")), F.lit(0))
        .cast("long").alias("rows_kept"))


def report_changes(ventas: DataFrame, earlier: DataFrame, later: DataFrame) -> DataFrame:
    """Report rows ``added`` or ``removed`` (``change, copies``) when the customer
    table ``earlier`` is replaced by ``later``.

    Only customers whose record changed are paired with sales.
    """
    changed = (later.exceptAll(earlier).withColumn("change", F.lit("added"))
               .union(earlier.exceptAll(later).withColumn("change", F.lit("removed"))))
    report = sales_report(ventas, changed)
    return report.groupBy(*report.columns).agg(F.count(F.lit(1)).alias("copies"))


def run_report_job(ventas: DataFrame, clientes: DataFrame, out_dir: str,
                   params: Mapping | None = None,
                   single_file: bool = False) -> tuple[DataFrame, DataFrame]:
    """The report job: write ``reports/<name>`` (a headed CSV dataset,
    replacing an earlier one), then ``logs/run.log`` with the two counts.

    The report is written by all tasks in parallel, one part file with its
    own header per task.  ``single_file`` writes one file instead, for
    reports small enough to pass through one task.

    Returns the lazy report and its one-row audit.
    """
    umbral, nombre = resolve_params(params)
    report = sales_report(ventas, clientes, umbral)
    write_csv_report(report, f"{out_dir}/reports/{nombre}",
                     single_file=single_file)
    audit = materialize(sales_report_audit(ventas, clientes, umbral), "report_audit")
    write_run_log(audit, f"{out_dir}/logs/run.log")
    return report, audit


def pairs_by_threshold(ventas: DataFrame, clientes: DataFrame,
                       thresholds: Sequence[float]) -> DataFrame:
    """``umbral, rows_joined, rows_kept`` for each distinct threshold.

    Every sale is counted at the highest threshold that it reaches; a
    threshold keeps the pairs counted there and at all higher ones.  The
    sales are read once, however many thresholds there are, and a customer
    id sends at most one row per level and task to the join.
    """
    asked = {float(t) + 0.0 for t in thresholds if not math.isnan(t)}
    finite = {t for t in asked if math.isfinite(t)}
    steps = [-math.inf, *sorted(finite | {DEFAULT_THRESHOLD}), math.inf]
    # Below all levels stand sales without a usable amount; above all, the
    # threshold NaN, which nothing reaches.
    levels = [(-1, None, False)]
    levels += [(i, t, t in asked) for i, t in enumerate(steps)]
    levels += [(len(steps), math.nan, any(map(math.isnan, thresholds)))]
    table = ventas.sparkSession.createDataFrame(
        levels, "level int, umbral double, asked boolean")

    # Adding zero turns -0.0 into 0.0, which the search below tells apart.
    amount = F.when(is_amount("monto"), F.col("monto") + F.lit(0.0))
    placed = Bucketizer(splits=steps, inputCol="amount", outputCol="step").transform(
        ventas.select("cliente_id", is_amount("monto").alias("usable"),
                      F.coalesce(amount, F.lit(-math.inf)).alias("amount")))
    level = (F.when(~F.col("usable"), -1)
             .when(F.col("amount") == math.inf, len(steps) - 1)
             .otherwise(F.col("step").cast("int")))
    sales = placed.groupBy("cliente_id", level.alias("at")).agg(
        F.count(F.lit(1)).alias("sales"))
    customers = clientes.groupBy("id").agg(F.count(F.lit(1)).alias("customers"))
    pairs = (sales.join(customers, F.col("cliente_id").eqNullSafe(F.col("id")))
             .groupBy("at").agg(F.sum(F.col("sales") * F.col("customers"))
                                .alias("pairs")))
    # From here on there is one row per level.
    n = F.coalesce(F.col("pairs"), F.lit(0)).cast("long")
    everything = Window.rowsBetween(Window.unboundedPreceding,
                                    Window.unboundedFollowing)
    return (table.join(pairs, F.col("level") == F.col("at"), "left")
            .select("umbral", "asked", F.sum(n).over(everything).alias("rows_joined"),
                    F.sum(n).over(Window.orderBy(F.desc("level"))).alias("rows_kept"))
            .where("asked").drop("asked"))


def threshold_sweep(ventas: DataFrame, clientes: DataFrame,
                    thresholds: Sequence[float] = SWEEP_THRESHOLDS
                    ) -> DataFrame:
    """``umbral, rows_kept`` for several thresholds in one pass."""
    return pairs_by_threshold(ventas, clientes, thresholds).drop("rows_joined")


def report_audit_by_param_set(ventas: DataFrame, clientes: DataFrame,
                              params: DataFrame) -> DataFrame:
    """One audit row per stored parameter set.

    The sales are read once whatever the number of sets; only the distinct
    thresholds of the parameter table, which is configuration, are collected.
    """
    resolved = params.select(
        "param_set",
        F.coalesce(F.col("umbral_monto"), F.lit(DEFAULT_THRESHOLD))
        .alias("umbral"),
        F.coalesce(F.col("reporte_nombre"), F.lit(DEFAULT_REPORT_NAME))
        .alias("reporte_nombre"))
    distinct = [r["umbral"] for r in resolved.select("umbral").distinct().collect()]
    counts = pairs_by_threshold(ventas, clientes, distinct)
    return resolved.join(counts, "umbral").select(
        "param_set", "umbral", "reporte_nombre", "rows_joined", "rows_kept")


def run_report_per_param_set(ventas: DataFrame, clientes: DataFrame,
                             params: DataFrame, out_dir: str) -> DataFrame:
    """Run the report job once per parameter set: a headed CSV report under
    ``set=<n>/reports/<resolved name>`` for every set, and every set's run
    log under ``logs/param_set=<set>`` (written together in one job).

    The pairs that any report needs are stored once and removed at the end.
    The reports repeat most pairs, so their parts are compressed; rows of the
    same customer and product stand together, which makes them several times
    smaller.  The per-set writes are independent Spark jobs submitted concurrently.  Returns the
    per-set counts.
    """
    spark = ventas.sparkSession
    audit_path = f"{out_dir}/_audits"
    report_audit_by_param_set(ventas, clientes, params).write.mode(
        "overwrite").parquet(audit_path)
    audits = spark.read.parquet(audit_path)
    # The parameter table is configuration (a handful of rows).
    sets = audits.select("param_set", "umbral", "reporte_nombre").collect()
    if not sets:
        return audits
    lowest = audits.agg(F.min("umbral")).first()[0]
    alike = ["id", "producto", "nombre"]

    def run_one(i_row):
        i, row = i_row
        name = row["reporte_nombre"] or "_unnamed.csv"
        write_csv_report(threshold_filter(pairs, "monto", row["umbral"]),
                         f"{out_dir}/set={i:05d}/reports/{name}", compressed=True)

    with passing_tables(spark):
        pairs = materialize(sales_report(ventas, clientes, lowest).repartitionByRange(
            *alike).sortWithinPartitions(*alike), "report_pairs")
        with ThreadPoolExecutor(max_workers=4) as pool:
            list(pool.map(run_one, enumerate(sets)))
    # All run logs in one job: logs/param_set=<set>/ holds each set's log.
    (run_log_lines(audits, "param_set").coalesce(1).write.mode("overwrite").partitionBy("param_set")
     .text(f"{out_dir}/logs"))
    return audits


def discounted_sales_report(ventas: DataFrame, clientes: DataFrame,
                            threshold: float = DEFAULT_THRESHOLD) -> DataFrame:
    """The report with the tiered discount shown as ``monto_descontado``."""
    return sales_report(ventas, clientes, threshold).withColumn(
        "monto_descontado", tiered_discount("monto"))


def with_discount(ventas: DataFrame) -> DataFrame:
    """Every sale with ``monto_descontado`` (10% off above 100)."""
    return ventas.select("cliente_id", "producto", "monto",
                         tiered_discount("monto").alias("monto_descontado"))


# --------------------------------------------------------- data validation

def _known_ids(clientes: DataFrame) -> DataFrame:
    """Each customer id once, kept in memory by joins, so that the sales of a
    customer who buys much pass by unsorted."""
    return clientes.where(F.col("id").isNotNull()).select(
        F.col("id").alias("__id")).distinct().hint("shuffle_hash")


def sales_orphans(ventas: DataFrame, clientes: DataFrame) -> DataFrame:
    """Sales with a non-null cliente_id that matches no customer id."""
    ids = _known_ids(clientes)
    return (ventas.where(F.col("cliente_id").isNotNull())
            .join(ids, F.col("cliente_id") == F.col("__id"), "left_anti"))


def customers_without_sales(ventas: DataFrame, clientes: DataFrame
                            ) -> DataFrame:
    """Customer rows with a non-null id that no sale refers to.

    The sales side is reduced to distinct ids (partial aggregation) before
    the anti join.
    """
    sold = ventas.where(F.col("cliente_id").isNotNull()).select(
        F.col("cliente_id").alias("__cid")).distinct()
    return (clientes.where(F.col("id").isNotNull())
            .join(sold, F.col("id") == F.col("__cid"), "left_anti"))


QUARANTINE_RULES = ("cliente_nulo", "cliente_desconocido", "monto_nulo",
                    "monto_nan")


def validate_sales(ventas: DataFrame, clientes: DataFrame) -> DataFrame:
    """Every sale with ``motivo``: its first failed rule, null when it passes.

    Rules in order: null customer id, unknown customer id, null amount, NaN
    amount.  Negative, zero and huge amounts pass.
    """
    ids = _known_ids(clientes).withColumn("__known", F.lit(True))
    j = ventas.join(ids, F.col("cliente_id") == F.col("__id"), "left")
    m = F.col("monto")
    motivo = (F.when(F.col("cliente_id").isNull(), "cliente_nulo")
              .when(F.col("__known").isNull(), "cliente_desconocido")
              .when(m.isNull(), "monto_nulo")
              .when(F.isnan(m), "monto_nan"))
    return j.select("cliente_id", "producto", "monto", motivo.alias("motivo"))


def sales_quarantine(ventas: DataFrame, clientes: DataFrame) -> DataFrame:
    """Sales that fail a rule, with the first failed rule as ``motivo``."""
    return validate_sales(ventas, clientes).where(F.col("motivo").isNotNull())


def write_validated(validated: DataFrame, out_dir: str) -> DataFrame:
    """Write the rows once, in a folder per ``motivo`` (passing rows in that of
    the null), and return them as stored.

    A task keeps a file open for each ``motivo`` instead of sorting its rows.
    """
    conf, writers = validated.sparkSession.conf, "spark.sql.maxConcurrentOutputFileWriters"
    before = conf.get(writers)
    conf.set(writers, len(QUARANTINE_RULES) + 1)
    try:
        validated.write.mode("overwrite").partitionBy("motivo").parquet(out_dir)
    finally:
        conf.set(writers, before)
    return validated.sparkSession.read.schema(validated.schema).parquet(out_dir)


# --------------------------------------------------------------- revenue

def customer_revenue(ventas: DataFrame) -> DataFrame:
    """Sales count, numeric-amount count and amount total per cliente_id."""
    return ventas.groupBy("cliente_id").agg(
        F.count(F.lit(1)).alias("sales"),
        F.count(valid_amount("monto")).alias("valid_sales"),
        F.sum(valid_amount("monto")).alias("total_monto"))


def spelling_dictionary(df: DataFrame, col: str = "producto",
                        out: str = "producto_norm") -> DataFrame:
    """Distinct raw spellings of ``col`` with their normalised form.

    The Unicode normalisation (a pandas UDF) runs once per distinct
    spelling, not once per row; callers join the dictionary back on the
    raw value (null-safe), which Spark broadcasts when it is small.
    """
    return (df.select(col).distinct()
            .withColumn(out, normalize_name(col)))


def product_revenue(ventas: DataFrame) -> DataFrame:
    """Per normalised product name: sales, amount, customers, spellings.

    Rows are first reduced per (raw spelling, customer); spellings are
    normalised through a dictionary of distinct values; a second
    aggregation merges spellings.
    """
    per_spelling = ventas.groupBy("producto", "cliente_id").agg(
        F.count(F.lit(1)).alias("n"),
        F.sum(valid_amount("monto")).alias("s"))
    words = spelling_dictionary(per_spelling).withColumnRenamed(
        "producto", "__raw")
    normed = per_spelling.join(
        words, per_spelling["producto"].eqNullSafe(words["__raw"]))
    return normed.groupBy("producto_norm").agg(
        F.sum("n").cast("long").alias("sales"),
        F.sum("s").alias("total_monto"),
        F.count_distinct("cliente_id").alias("customers"),
        F.count_distinct("producto").alias("spellings"))


def top_customers_by_revenue(ventas: DataFrame, clientes: DataFrame,
                             k: int = 10) -> DataFrame:
    """The k customers with the largest amount total, with their current name.

    Top-k is a per-partition take-ordered then a merge of k rows per
    partition; names are looked up for those k ids only.
    """
    totals = (ventas.where(F.col("cliente_id").isNotNull() & is_amount("monto"))
              .groupBy("cliente_id").agg(F.sum("monto").alias("total_monto")))
    top = totals.orderBy(F.desc("total_monto"), F.asc("cliente_id")).limit(k)
    wanted = clientes.join(F.broadcast(top.select(F.col("cliente_id").alias("__t"))),
                           F.col("id") == F.col("__t"), "left_semi")
    names = customer_latest_record(wanted).select(
        F.col("id").alias("__nid"), "nombre")
    ranked = top.join(F.broadcast(names), F.col("cliente_id") == F.col("__nid"),
                      "left")
    w = Window.orderBy(F.desc("total_monto"), F.asc("cliente_id"))
    return ranked.select(F.row_number().over(w).alias("rank"), "cliente_id",
                         "nombre", "total_monto")


def revenue_by_age_band(ventas: DataFrame, clientes: DataFrame) -> DataFrame:
    """Sales and amount by ten-year age band of each customer's latest record.

    Sales are reduced to one row per customer id before joining the latest
    records, so the join carries ids, not sale rows.
    """
    per_id = (ventas.where(F.col("cliente_id").isNotNull())
              .groupBy("cliente_id").agg(
                  F.count(F.lit(1)).alias("n"),
                  F.sum(valid_amount("monto")).alias("s")))
    latest = customer_latest_record(clientes).select("id", "edad")
    j = per_id.join(latest, F.col("cliente_id") == F.col("id"))
    band = F.when((F.col("edad") >= 0) & (F.col("edad") <= 119),
                  F.floor(F.col("edad") / 10) * 10).cast("long")
    return j.groupBy(band.alias("band_start")).agg(
        F.sum("n").cast("long").alias("sales"),
        F.sum("s").alias("total_monto"),
        F.count(F.lit(1)).alias("customers"))


def dedup_sales_exact(ventas: DataFrame) -> DataFrame:
    """One row per distinct sale (null = null, NaN = NaN) with its copies."""
    return count_copies(ventas, ["cliente_id", "producto", "monto"])


def discount_savings_by_customer(ventas: DataFrame) -> DataFrame:
    """Per customer: sales the discount would reduce and the total saved."""
    m = F.col("monto")
    disc = ventas.where(F.col("cliente_id").isNotNull() & is_amount(m)
                        & (m > 100.0))
    return disc.groupBy("cliente_id").agg(
        F.count(F.lit(1)).alias("discounted_sales"),
        F.sum(m - m * F.lit(0.9)).alias("savings"))


# ------------------------------------------------------ table bindings

def _vc(spark: SparkSession, data_dir: str):
    return read_table(spark, data_dir, "ventas"), read_table(spark, data_dir, "clientes")


def sales_report_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the report job on the tables (report and log go to the shared
    scratch folder) and return the report rows."""
    ventas, clientes = _vc(spark, data_dir)
    report, _ = run_report_job(ventas, clientes,
                               scratch_path(spark, "sales_report"))
    return report


def sales_report_audit_query(spark: SparkSession, data_dir: str) -> DataFrame:
    ventas, clientes = _vc(spark, data_dir)
    audit = sales_report_audit(ventas, clientes)
    write_run_log(audit, scratch_path(spark, "sales_report_audit") + "/run.log")
    return audit


def enrich_join_sql_nulls_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sales paired with customers of the same id, where null ids match
    nothing (SQL equality), all columns of both sides.

    An id has few customer records, which a task keeps in memory; the sales of a
    customer who buys much pass by unsorted."""
    ventas, clientes = _vc(spark, data_dir)
    return enrich_join(ventas, clientes.hint("shuffle_hash"), "cliente_id", "id",
                       match_nulls=False)


def tiered_discount_query(spark: SparkSession, data_dir: str) -> DataFrame:
    return with_discount(read_table(spark, data_dir, "ventas"))


def threshold_sweep_query(spark: SparkSession, data_dir: str) -> DataFrame:
    return threshold_sweep(*_vc(spark, data_dir))


def report_audit_by_param_set_query(spark: SparkSession, data_dir: str
                                    ) -> DataFrame:
    ventas, clientes = _vc(spark, data_dir)
    params = read_table(spark, data_dir, "report_params")
    return run_report_per_param_set(ventas, clientes, params,
                                    scratch_path(spark, "report_per_set"))


def discounted_sales_report_query(spark: SparkSession, data_dir: str
                                  ) -> DataFrame:
    report = discounted_sales_report(*_vc(spark, data_dir))
    write_csv_report(report, scratch_path(spark, "discounted_report"))
    return report


def sales_orphans_query(spark: SparkSession, data_dir: str) -> DataFrame:
    return sales_orphans(*_vc(spark, data_dir))


def customers_without_sales_query(spark: SparkSession, data_dir: str
                                  ) -> DataFrame:
    return customers_without_sales(*_vc(spark, data_dir))


def sales_quarantine_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store all sales by the rule they fail and return those that fail one."""
    stored = write_validated(validate_sales(*_vc(spark, data_dir)),
                             scratch_path(spark, "validated_sales"))
    return stored.where(F.col("motivo").isNotNull())


def customer_revenue_query(spark: SparkSession, data_dir: str) -> DataFrame:
    return customer_revenue(read_table(spark, data_dir, "ventas"))


def product_revenue_query(spark: SparkSession, data_dir: str) -> DataFrame:
    return product_revenue(read_table(spark, data_dir, "ventas"))


def top_customers_by_revenue_query(spark: SparkSession, data_dir: str
                                   ) -> DataFrame:
    return top_customers_by_revenue(*_vc(spark, data_dir))


def revenue_by_age_band_query(spark: SparkSession, data_dir: str) -> DataFrame:
    return revenue_by_age_band(*_vc(spark, data_dir))


def dedup_sales_exact_query(spark: SparkSession, data_dir: str) -> DataFrame:
    return dedup_sales_exact(read_table(spark, data_dir, "ventas"))


def discount_savings_by_customer_query(spark: SparkSession, data_dir: str
                                       ) -> DataFrame:
    return discount_savings_by_customer(read_table(spark, data_dir, "ventas"))


# ------------------------------------------------------ CSV round trip

def sales_report_csv_roundtrip(ventas: DataFrame, clientes: DataFrame,
                               path: str,
                               threshold: float = DEFAULT_THRESHOLD
                               ) -> DataFrame:
    """Write the report as headed CSV to ``path`` and read it back by header
    name with type inference (see :func:`saldo.sources.csv.scan_csv`)."""
    report = sales_report(ventas, clientes, threshold)
    write_csv_report(report, path)
    back = scan_csv(report.sparkSession, path, multi_line=True)
    wanted = {"cliente_id": "long", "monto": "double", "id": "long",
              "edad": "long"}
    return back.select(*[
        (F.col(c).try_cast(wanted[c]) if c in wanted else
         F.col(c).cast("string")).alias(c) for c in report.columns])


def sales_report_csv_roundtrip_query(spark: SparkSession, data_dir: str
                                     ) -> DataFrame:
    ventas, clientes = _vc(spark, data_dir)
    return sales_report_csv_roundtrip(
        ventas, clientes, scratch_path(spark, "report_roundtrip"))


def sales_report_changes_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """Renew the report with the customer exports since April 2026."""
    ventas, clientes = _vc(spark, data_dir)
    before = clientes.where(F.col("actualizado") < F.lit(RENEWED_FROM).cast("timestamp_ntz"))
    earlier, later = (customer_latest_record(c).drop("versions")
                      for c in (before, clientes))
    path = scratch_path(spark, "renewed_report")
    for state in (earlier, later):   # the later report replaces the earlier one
        write_csv_report(sales_report(ventas, state), path)
    return report_changes(ventas, earlier, later)


# ------------------------------------------------------ SQL of the results
# DuckDB statements over the tables as views, stating what each query
# returns; the tests compare the Spark plans with them.

_PAIRS = ("ventas v JOIN clientes c "
          "ON v.cliente_id IS NOT DISTINCT FROM c.id")
_KEPT = "v.monto >= {t} AND NOT isnan(v.monto)"

SALES_REPORT_SQL = f"""
SELECT v.cliente_id, v.producto, v.monto, c.id, c.nombre, c.edad, c.actualizado
FROM {_PAIRS} WHERE {_KEPT.format(t=50)}"""

SALES_REPORT_AUDIT_SQL = f"""
SELECT count(*) AS rows_joined,
       count(*) FILTER (WHERE {_KEPT.format(t=50)}) AS rows_kept
FROM {_PAIRS}"""

ENRICH_JOIN_SQL_NULLS_SQL = """
SELECT v.cliente_id, v.producto, v.monto, c.id, c.nombre, c.edad, c.actualizado
FROM ventas v JOIN clientes c ON v.cliente_id = c.id"""

TIERED_DISCOUNT_SQL = """
SELECT cliente_id, producto, monto,
       CASE WHEN monto > 100 AND NOT isnan(monto)
            THEN monto * CAST(0.9 AS DOUBLE) ELSE monto END AS monto_descontado
FROM ventas"""

THRESHOLD_SWEEP_SQL = f"""
SELECT u.umbral,
       (SELECT count(*) FROM {_PAIRS}
        WHERE v.monto >= u.umbral AND NOT isnan(v.monto)) AS rows_kept
FROM (VALUES (0.0::DOUBLE), (25.0), (50.0), (100.0), (250.0), (1000.0))
     AS u(umbral)"""

REPORT_AUDIT_BY_PARAM_SET_SQL = f"""
SELECT p.param_set, coalesce(p.umbral_monto, 50.0) AS umbral,
       coalesce(p.reporte_nombre, 'reporte.csv') AS reporte_nombre,
       (SELECT count(*) FROM {_PAIRS}) AS rows_joined,
       (SELECT count(*) FROM {_PAIRS}
        WHERE v.monto >= coalesce(p.umbral_monto, 50.0)
          AND NOT isnan(v.monto)) AS rows_kept
FROM report_params p"""

DISCOUNTED_SALES_REPORT_SQL = f"""
SELECT v.cliente_id, v.producto, v.monto, c.id, c.nombre, c.edad, c.actualizado,
       CASE WHEN v.monto > 100 THEN v.monto * CAST(0.9 AS DOUBLE)
            ELSE v.monto END AS monto_descontado
FROM {_PAIRS} WHERE {_KEPT.format(t=50)}"""

SALES_ORPHANS_SQL = """
SELECT * FROM ventas v
WHERE v.cliente_id IS NOT NULL
  AND NOT EXISTS (SELECT 1 FROM clientes c WHERE c.id = v.cliente_id)"""

CUSTOMERS_WITHOUT_SALES_SQL = """
SELECT * FROM clientes c
WHERE c.id IS NOT NULL
  AND NOT EXISTS (SELECT 1 FROM ventas v WHERE v.cliente_id = c.id)"""

SALES_QUARANTINE_SQL = """
SELECT * FROM (
  SELECT v.cliente_id, v.producto, v.monto,
         CASE WHEN v.cliente_id IS NULL THEN 'cliente_nulo'
              WHEN NOT EXISTS (SELECT 1 FROM clientes c WHERE c.id = v.cliente_id)
                THEN 'cliente_desconocido'
              WHEN v.monto IS NULL THEN 'monto_nulo'
              WHEN isnan(v.monto) THEN 'monto_nan' END AS motivo
  FROM ventas v) WHERE motivo IS NOT NULL"""

CUSTOMER_REVENUE_SQL = """
SELECT cliente_id, count(*) AS sales,
       count(*) FILTER (WHERE monto IS NOT NULL AND NOT isnan(monto)) AS valid_sales,
       sum(monto) FILTER (WHERE NOT isnan(monto)) AS total_monto
FROM ventas GROUP BY cliente_id"""

PRODUCT_REVENUE_SQL = """
WITH n AS (
  SELECT *, lower(regexp_replace(regexp_replace(nfc_normalize(producto),
         '^\\s+|\\s+$', '', 'g'), '\\s+', ' ', 'g')) AS producto_norm
  FROM ventas)
SELECT producto_norm, count(*) AS sales,
       sum(monto) FILTER (WHERE NOT isnan(monto)) AS total_monto,
       count(DISTINCT cliente_id) AS customers,
       count(DISTINCT producto) AS spellings
FROM n GROUP BY producto_norm"""

_LATEST = """
  SELECT * FROM (
    SELECT id, nombre, edad, actualizado,
           count(*) OVER (PARTITION BY id) AS versions,
           row_number() OVER (PARTITION BY id ORDER BY actualizado DESC,
             nombre DESC NULLS LAST, edad DESC NULLS LAST) AS rn
    FROM (SELECT DISTINCT id, nombre, edad, actualizado FROM clientes
          WHERE id IS NOT NULL AND id <> 0)) WHERE rn = 1"""

TOP_CUSTOMERS_BY_REVENUE_SQL = f"""
WITH t AS (
  SELECT cliente_id, sum(monto) AS total_monto FROM ventas
  WHERE cliente_id IS NOT NULL AND monto IS NOT NULL AND NOT isnan(monto)
  GROUP BY cliente_id),
l AS ({_LATEST})
SELECT CAST(row_number() OVER (ORDER BY total_monto DESC, cliente_id) AS INTEGER)
         AS rank, t.cliente_id, l.nombre, t.total_monto
FROM t LEFT JOIN l ON l.id = t.cliente_id
ORDER BY total_monto DESC, cliente_id LIMIT 10"""

REVENUE_BY_AGE_BAND_SQL = f"""
WITH l AS ({_LATEST})
SELECT CASE WHEN l.edad BETWEEN 0 AND 119 THEN (l.edad // 10) * 10 END AS band_start,
       count(*) AS sales,
       sum(v.monto) FILTER (WHERE NOT isnan(v.monto)) AS total_monto,
       count(DISTINCT v.cliente_id) AS customers
FROM ventas v JOIN l ON l.id = v.cliente_id
GROUP BY 1"""

DEDUP_SALES_EXACT_SQL = """
SELECT cliente_id, producto, monto, count(*) AS copies
FROM ventas GROUP BY cliente_id, producto, monto"""

DISCOUNT_SAVINGS_BY_CUSTOMER_SQL = """
SELECT cliente_id, count(*) AS discounted_sales,
       sum(monto - monto * CAST(0.9 AS DOUBLE)) AS savings
FROM ventas WHERE cliente_id IS NOT NULL AND monto > 100 AND NOT isnan(monto)
GROUP BY cliente_id"""

SALES_REPORT_STREAM_SQL = SALES_REPORT_SQL

SALES_REPORT_CSV_ROUNDTRIP_SQL = f"""
SELECT v.cliente_id, nullif(v.producto, '') AS producto, v.monto, c.id,
       nullif(c.nombre, '') AS nombre, c.edad,
       strftime(c.actualizado, '%Y-%m-%d %H:%M:%S.%f') AS actualizado
FROM {_PAIRS} WHERE {_KEPT.format(t=50)}"""

_REPORT_OF = """
  SELECT cliente_id, producto, monto, id, nombre, edad, actualizado, count(*) AS n
  FROM ventas JOIN (
    SELECT id, nombre, edad, actualizado FROM clientes
    WHERE id IS NOT NULL AND id <> 0 AND actualizado < '{until}'
    QUALIFY row_number() OVER (PARTITION BY id ORDER BY actualizado DESC,
      nombre DESC NULLS LAST, edad DESC NULLS LAST) = 1) ON cliente_id = id
  WHERE monto >= 50 AND NOT isnan(monto) GROUP BY ALL"""

SALES_REPORT_CHANGES_SQL = f"""
WITH b AS ({_REPORT_OF.format(until=RENEWED_FROM)}),
a AS ({_REPORT_OF.format(until="infinity")}),
d AS (
  SELECT * EXCLUDE n, sum(n) AS n FROM (
    SELECT * FROM a UNION ALL SELECT * REPLACE (-n AS n) FROM b) GROUP BY ALL)
SELECT * EXCLUDE n, CASE WHEN n > 0 THEN 'added' ELSE 'removed' END AS change,
       abs(n)::BIGINT AS copies
FROM d WHERE n <> 0"""
