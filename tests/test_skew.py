"""A customer holding a third of all sales: results stay exact and the
sort-merge join is split by adaptive skew handling."""

from pyspark.sql import functions as F

from saldo.plans.sales import (enrich_join_sql_nulls_query, sales_orphans, sales_report,
                               sales_report_audit, validate_sales, write_validated)


def test_hot_customer_join_is_split(spark):
    conf = {
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "1k",
        "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "2",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "16k",
        "spark.sql.adaptive.coalescePartitions.enabled": "false",
    }
    old = {k: spark.conf.get(k, None) for k in conf}
    try:
        for k, v in conf.items():
            spark.conf.set(k, v)
        n = 60000
        ventas = spark.range(n).select(
            F.when(F.col("id") % 3 == 0, F.lit(1)).otherwise(F.col("id") % 997)
            .cast("long").alias("cliente_id"),
            F.lit("p").alias("producto"),
            (F.col("id") % 200).cast("double").alias("monto"))
        clientes = spark.range(997).select(
            F.col("id"), F.lit("n").alias("nombre"), F.lit(30).cast("long")
            .alias("edad"))
        report = sales_report(ventas, clientes)
        got = len(report.collect())
        plan = report._jdf.queryExecution().executedPlan().toString()
        want = ventas.where("monto >= 50").count()
        assert got == want
        assert tuple(sales_report_audit(ventas, clientes).first()) == (n, want)
        assert "SortMergeJoin(skew=true)" in plan
    finally:
        for k, v in old.items():
            if v is None:
                spark.conf.unset(k)
            else:
                spark.conf.set(k, v)


def _plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


def test_unknown_customers_are_found_without_sorting_sales(spark):
    """A customer with most of the sales must not fill one task's memory."""
    ventas = spark.createDataFrame([(1, "a", 1.0), (2, "b", 1.0), (None, "c", 1.0)],
                                   "cliente_id long, producto string, monto double")
    clientes = spark.createDataFrame([(1,), (1,), (None,)], "id long")
    found = sales_orphans(ventas, clientes)
    assert "Sort" not in _plan(found)
    assert [tuple(r) for r in found.collect()] == [(2, "b", 1.0)]


def test_validated_sales_are_written_without_sorting(spark, tmp):
    ventas = spark.createDataFrame([(1, "a", 1.0), (2, "b", 1.0), (None, "c", 1.0)],
                                   "cliente_id long, producto string, monto double")
    validated = validate_sales(ventas, spark.createDataFrame([(1,)], "id long"))
    setting = "spark.sql.maxConcurrentOutputFileWriters"
    before, seen = spark.conf.get(setting), []

    class Writer:   # notes the setting that holds while the rows are written
        sparkSession, schema = spark, validated.schema

        @property
        def write(self):
            seen.append(int(spark.conf.get(setting)))
            return validated.write

    stored = write_validated(Writer(), f"{tmp}/validated")
    assert seen[0] >= 5 and spark.conf.get(setting) == before
    assert {(r["producto"], r["motivo"]) for r in stored.collect()} == {
        ("a", None), ("b", "cliente_desconocido"), ("c", "cliente_nulo")}
    assert "Sort" not in _plan(validated)


def test_joined_sales_are_not_sorted(spark, data_root):
    joined = enrich_join_sql_nulls_query(spark, f"{data_root}/sf0.001")
    assert "ShuffledHashJoin" in _plan(joined) and "Sort " not in _plan(joined)
