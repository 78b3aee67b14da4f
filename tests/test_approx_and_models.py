"""Approximate answers against exact ones, and the learned scores against
brute-force or held-out checks."""

import datetime as dt
import math
import os
import random

import pandas as pd
import pytest
from pyspark.sql import functions as F

from compare import duck
from saldo.plans import approx, models, runs
from saldo.plans.logs import first_deliveries, with_template
from saldo.tables import read_table


@pytest.fixture(scope="module")
def sf(data_root):
    return os.path.join(data_root, "sf0.01")


def _within(est, exact, rel=0.05):
    return est == exact if exact < 10 else abs(est - exact) <= rel * exact


def test_distinct_customers_by_product(spark, sf):
    got = {r.producto_norm: (r.sales, r.customers_est) for r in
           approx.approx_distinct_customers_by_product_query(spark, sf).collect()}
    exact = duck(sf).execute("""
        SELECT lower(regexp_replace(regexp_replace(nfc_normalize(producto),
               '^\\s+|\\s+$', '', 'g'), '\\s+', ' ', 'g')) AS p,
               count(*), count(DISTINCT cliente_id) FROM ventas GROUP BY p""").fetchall()
    assert len(got) == len(exact)
    for p, n, c in exact:
        assert got[p][0] == n
        assert _within(got[p][1], c)


def test_distinct_templates(spark, sf):
    lines = first_deliveries(read_table(spark, sf, "driver_logs"))
    exact = {r.cluster_id: r.n for r in with_template(lines).groupBy("cluster_id")
             .agg(F.count_distinct("level", "logger", "template").alias("n"))
             .collect()}
    got = {r.cluster_id: r.templates_est for r in
           approx.approx_distinct_log_templates(lines).collect()}
    assert got.keys() == exact.keys()
    assert all(_within(got[k], exact[k]) for k in exact)


def test_heavy_hitters(spark, sf):
    v = read_table(spark, sf, "ventas")
    total = v.count()
    got = {r.producto_norm: r.share_est for r in
           approx.heavy_hitter_products(v).collect()}
    exact = duck(sf).execute("""
        SELECT lower(regexp_replace(regexp_replace(nfc_normalize(producto),
               '^\\s+|\\s+$', '', 'g'), '\\s+', ' ', 'g')) AS p, count(*)
        FROM ventas GROUP BY p""").fetchall()
    for p, n in exact:
        share = n / total
        if share >= 0.01:
            assert abs(got[p] - share) <= 0.001
        if share < 0.009:
            assert p not in got


def test_run_duration_quantiles_rank_error(spark, sf):
    d = runs.run_durations(read_table(spark, sf, "job_runs"))
    by_job = d.groupBy("job_id").agg(F.sort_array(F.collect_list("duration_s"))
                                     .alias("v"))
    vals = {r.job_id: r.v for r in by_job.collect()}
    for r in approx.run_duration_quantiles(d).collect():
        v = vals[r.job_id]
        n = len(v)
        assert r.finished_runs == n
        for p, q in ((0.5, r.p50_s), (0.95, r.p95_s)):
            lo = v.index(q) + 1
            hi = n - v[::-1].index(q)
            tol = max(1, 0.01 * n)
            assert lo - tol <= p * n <= hi + tol


def test_monto_quantiles_rank_error(spark, sf):
    v = sorted(x for (x,) in duck(sf).execute(
        "SELECT monto FROM ventas WHERE monto IS NOT NULL AND NOT isnan(monto)"
    ).fetchall())
    n = len(v)
    for r in approx.monto_approx_quantiles_query(spark, sf).collect():
        lo = v.index(r.monto_q) + 1
        hi = n - v[::-1].index(r.monto_q)
        assert lo - 0.001 * n <= r.p * n <= hi + 0.001 * n


def test_sample_is_per_customer_min_five(spark, sf):
    v = read_table(spark, sf, "ventas")
    s = approx.sample_sales_per_customer(v)
    got = {r.cliente_id: r["count"] for r in s.groupBy("cliente_id").count()
           .collect()}
    want = {r.cliente_id: min(5, r["count"]) for r in
            v.where("cliente_id IS NOT NULL").groupBy("cliente_id").count()
            .collect()}
    assert got == want
    assert s.exceptAll(v).count() == 0


def test_senior_sales_no_misses(spark, sf):
    v = read_table(spark, sf, "ventas")
    c = read_table(spark, sf, "clientes")
    got = approx.senior_customer_sales_approx(v, c)
    exact = duck(sf).execute("""
        WITH l AS (SELECT id, edad FROM (SELECT *, row_number() OVER (
              PARTITION BY id ORDER BY actualizado DESC, nombre DESC NULLS LAST,
              edad DESC NULLS LAST) rn FROM clientes
              WHERE id IS NOT NULL AND id <> 0) WHERE rn = 1)
        SELECT count(*) FROM ventas WHERE cliente_id IN
          (SELECT id FROM l WHERE edad BETWEEN 65 AND 119)""").fetchall()[0][0]
    nonnull = v.where("cliente_id IS NOT NULL").count()
    assert exact <= got.count() <= exact + 0.01 * (nonnull - exact)
    assert got.where("cliente_id IS NULL").count() == 0


def test_segments_cover_customers(spark, sf):
    v = read_table(spark, sf, "ventas")
    c = read_table(spark, sf, "clientes")
    seg = models.customer_spend_segments(v, c, k=4)
    rows = seg.collect()
    assert len({r.id for r in rows}) == len(rows)
    assert {r.segment for r in rows} <= set(range(1, 5))
    spend = {r.cliente_id: r.total_monto or 0.0 for r in
             v.groupBy("cliente_id").agg(F.sum(F.when(~F.isnan("monto"),
                                          F.col("monto"))).alias("total_monto"))
             .collect()}
    assert all(math.isclose(r.spend, spend[r.id], rel_tol=1e-9, abs_tol=1e-6)
               for r in rows)


def test_failure_model_learns_held_out(spark):
    rnd = random.Random(5)
    rows = []
    for i in range(600):
        errors = rnd.randint(0, 6)
        label = 1.0 if errors >= 3 else 0.0
        rows.append((float(errors), label, float(i % 3), rnd.random(),
                     float(rnd.randint(1, 9)), float(rnd.randint(0, 23)),
                     float(rnd.randint(0, 50)), float(rnd.randint(0, 3)),
                     float(rnd.randint(0, 1))))
    df = spark.createDataFrame(rows, "early_errors double, label double, "
                               "max_runs double, prior_fail double, "
                               "prior_runs double, hour double, "
                               "early_lines double, early_warns double, "
                               "last_failed double")
    train, test = df.randomSplit([0.7, 0.3], seed=3)
    model = models.fit_failure_model(train)
    pred = model.transform(test)
    acc = pred.where(F.col("prediction") == F.col("label")).count() / test.count()
    assert acc > 0.9


def test_anomaly_scores_brute_force(spark):
    # Made-up log lines: one cluster with a noisy and a silent hour.
    counts = [5, 6, 4, 5, 0, 5, 7, 50, 5, 4]
    lines = [("c1", dt.datetime(2026, 1, 1, h, i % 60),
              f"2026-01-01 {h:02d}:00:00 INFO app - tick {i}")
             for h, n in enumerate(counts) for i in range(n)]
    df = spark.createDataFrame(lines, "cluster_id string, logged_at timestamp_ntz, "
                               "line string")
    got = {r.hour.hour: (r.lines, r.score) for r in
           models.log_anomaly_scores(df).collect()}
    assert [got[h][0] for h in range(10)] == counts
    for h, n in enumerate(counts):
        others = pd.Series(counts[:h] + counts[h + 1:], dtype=float)
        spread = max(others.std(ddof=0), math.sqrt(max(others.mean(), 1.0)))
        assert got[h][1] == pytest.approx(abs(n - others.mean()) / spread)
    assert max(got, key=lambda h: got[h][1]) == 7


def test_job_history_holds_only_runs_that_ended_before(spark):
    rnd = random.Random(3)
    start = dt.datetime(2026, 1, 1)
    rows = []
    for i in range(200):
        begin = start + dt.timedelta(minutes=rnd.randint(0, 600))
        rows.append((i, i % 3, begin, begin + dt.timedelta(minutes=rnd.randint(0, 90)),
                     rnd.random() < 0.6, f"c{i}"))
    df = spark.createDataFrame(rows, "run_id long, job_id long, first_polled_at "
                               "timestamp_ntz, last_polled_at timestamp_ntz, "
                               "succeeded boolean, cluster_id string")
    got = {r.run_id: (r.prior_runs, r.prior_failed, r.last_failed, r.last_cluster)
           for r in models.job_history(df).collect()}
    for run, job, begin, *_ in rows:
        ended = [(end, not ok, c) for _, j, _, end, ok, c in rows if j == job and end < begin]
        assert got[run] == (len(ended), sum(failed for _, failed, _ in ended),
                            *(max(ended)[1:] if ended else (None, None)))


def test_held_out_failures_beat_the_jobs_own_rates(spark, sf):
    rows = models.run_failure_holdout_query(spark, sf).collect()
    assert len({r.run_id for r in rows}) == len(rows) > 0
    error = lambda of: sum((of(r) - r.failed) ** 2 for r in rows) / len(rows)
    assert error(lambda r: r.p_fail) <= error(lambda r: r.job_rate)



def test_learning_reads_its_features_once(spark, data_root):
    """Models go over their features many times, not over the sales or the logs."""
    t = {n: spark.read.parquet(f"{data_root}/sf0.001/{n}.parquet")
         for n in ("ventas", "clientes", "job_runs", "job_listing", "driver_logs")}
    segments = models.customer_spend_segments(t["ventas"], t["clientes"])
    chances = models.run_failure_model(t["job_runs"], t["job_listing"], t["driver_logs"])
    for df, column in ((segments, "monto"), (chances, "life_cycle_state")):
        plan = df._jdf.queryExecution().executedPlan().toString()
        assert column not in plan and "InMemoryTableScan" not in plan
