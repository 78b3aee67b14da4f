"""Physical-plan properties: filters reach the scan, no cartesian products
or nested-loop joins, no row-at-a-time Python UDFs, sketches aggregate
partially."""

import os

import pytest

from saldo.plans import approx, customers, jobs, logs, runs, sales
from saldo.tables import read_table


def _plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.fixture(scope="module")
def t(spark, data_root):
    d = os.path.join(data_root, "sf0.01")
    return {n: read_table(spark, d, n) for n in
            ["ventas", "clientes", "job_files", "job_listing", "job_runs",
             "driver_logs", "report_params"]}


def test_report_filter_reaches_scan(t):
    plan = _plan(sales.sales_report(t["ventas"], t["clientes"]))
    assert "GreaterThanOrEqual(monto,50.0)" in plan


def test_audit_scans_only_needed_columns(t):
    plan = _plan(sales.sales_report_audit(t["ventas"], t["clientes"]))
    assert "ReadSchema: struct<cliente_id:bigint,monto:double>" in plan
    assert "ReadSchema: struct<id:bigint>" in plan


def _all_plans(t):
    v, c, f, l, r, d = (t["ventas"], t["clientes"], t["job_files"],
                        t["job_listing"], t["job_runs"], t["driver_logs"])
    lines = logs.first_deliveries(d)
    return {
        "report": sales.sales_report(v, c),
        "audit": sales.sales_report_audit(v, c),
        "sweep": sales.threshold_sweep(v, c),
        "quarantine": sales.sales_quarantine(v, c),
        "product_revenue": sales.product_revenue(v),
        "top": sales.top_customers_by_revenue(v, c),
        "latest": customers.customer_latest_record(c),
        "history": customers.customer_history(c),
        "upsert": customers.customer_snapshot_upsert(c),
        "tasks": jobs.job_definition_tasks(f),
        "checks": jobs.job_definition_checks(f),
        "mapping": jobs.job_mapping_full(l),
        "select": jobs.select_jobs_by_name(l, **jobs.NAME_CRITERIA),
        "preview": jobs.job_mapping_preview(l, f),
        "outcomes": runs.run_outcomes(r),
        "violations": runs.concurrent_run_violations(r, l),
        "run_lines": runs.run_log_lines(r, lines),
        "templates": logs.log_message_templates(lines),
        "late": logs.late_log_segments(d),
        "distinct": approx.approx_distinct_customers_by_product(v),
        "sample": approx.sample_sales_per_customer(v),
    }


def test_no_cartesian_or_row_udf(t):
    for name, df in _all_plans(t).items():
        plan = _plan(df)
        for bad in ("CartesianProduct", "BroadcastNestedLoopJoin",
                    "BatchEvalPython"):
            assert bad not in plan, f"{name}: {bad}"


def test_sample_limits_groups_before_shuffle(t, capsys):
    approx.sample_sales_per_customer(t["ventas"]).explain()
    out = capsys.readouterr().out
    assert "WindowGroupLimit" in out and "Partial" in out
