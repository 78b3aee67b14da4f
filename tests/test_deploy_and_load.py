"""Repeated deploys, cluster load and last errors against plain versions."""

import datetime as dt
import os
import random

import pytest
from pyspark.sql import functions as F

from saldo.plans import jobs, runs, sales
from saldo.plans.logs import first_deliveries, log_error_lines
from saldo.tables import read_table


@pytest.fixture(scope="module")
def sf(data_root):
    return os.path.join(data_root, "sf0.001")


def test_second_deploy_creates_nothing(spark, sf, tmp):
    files, listing = (read_table(spark, sf, t) for t in ("job_files", "job_listing"))
    first = {r.name: r for r in jobs.run_deploy(files, listing, f"{tmp}/a").collect()}
    assert {"create", "reset"} == {r.action for r in first.values()}
    stored = spark.read.parquet(f"{tmp}/a/jobs")
    assert stored.columns == listing.columns
    again = {r.name: r for r in jobs.run_deploy(files, stored, f"{tmp}/b").collect()}
    assert {r.action for r in again.values()} == {"reset"}
    assert {n: r.job_id for n, r in again.items()} == {n: r.job_id for n, r in first.items()}


def test_snapshot_has_every_job_once(spark, sf):
    rows = jobs.deploy_job_snapshot_query(spark, sf).where("job_id <> 0").collect()
    ids = [r.job_id for r in rows]
    listed = {r.job_id for r in read_table(spark, sf, "job_listing").collect()}
    assert len(ids) == len(set(ids)) and listed - {0, None} <= set(ids)
    assert all((r.settings_json is None) == (r.action == "unchanged") for r in rows)


def test_cluster_load_counts_runs_at_every_moment(spark):
    rnd = random.Random(8)
    start, rows, spans = dt.datetime(2026, 1, 1), [], []
    minute = lambda m: start + dt.timedelta(minutes=m)
    for run in range(120):
        a = rnd.randint(0, 500)
        b = a + rnd.randint(0, 120)
        cluster = rnd.choice(["c1", "c1", "c2", None])
        spans.append((cluster, a, b))
        rows += [(run, 1, minute(m), "RUNNING", None, cluster) for m in {a, b}]
    df = spark.createDataFrame(rows, "run_id long, job_id long, polled_at timestamp_ntz, "
                               "life_cycle_state string, result_state string, "
                               "cluster_id string")
    got = [tuple(r) for r in runs.cluster_load_timeline(df).collect()]
    want = []
    for cluster in ("c1", "c2"):
        load = [sum(c == cluster and a <= m < b for c, a, b in spans) for m in range(700)]
        m = 0
        while m < 700:
            end = next((e for e in range(m, 700) if load[e] != load[m]), 700)
            if load[m]:
                want.append((cluster, minute(m), minute(end), load[m]))
            m = end
    assert sorted(got) == sorted(want)


def test_last_error_before_a_failed_run_ended(spark, sf):
    lines = first_deliveries(read_table(spark, sf, "driver_logs"))
    got = runs.failed_run_last_error_query(spark, sf).collect()
    errors = [r for r in log_error_lines(lines).collect()]
    outcomes = runs.run_outcomes(read_table(spark, sf, "job_runs"))
    assert len(got) == outcomes.where(F.col("is_final") & ~F.col("succeeded")).count()
    for r in got:
        past = [e for e in errors if e.cluster_id == r.cluster_id
                and e.logged_at <= r.last_polled_at]
        last = max(past, default=None, key=lambda e: (e.logged_at, e.channel,
                                                      e.segment, e.line_no))
        assert (r.error_logged_at, r.error_line) == (
            (last.logged_at, last.line) if last else (None, None))


def test_thousands_of_thresholds_in_one_pass(spark):
    nan, inf = float("nan"), float("inf")
    amounts = [None, nan, -0.0, 0.0, inf, -inf, 49.99, 50.0] + [i / 3 for i in range(900)]
    v = spark.createDataFrame([(i % 4 or None, m) for i, m in enumerate(amounts)],
                              "cliente_id long, monto double")
    c = spark.createDataFrame([(None,), (1,), (1,), (2,)], "id long")
    weight = {None: 1, 1: 2, 2: 1, 3: 0}
    pairs = [(m, weight[i % 4 or None]) for i, m in enumerate(amounts)]
    thresholds = [i / 17 for i in range(5000)] + [inf, -inf]
    got = {r.umbral: r for r in sales.pairs_by_threshold(v, c, thresholds).collect()}
    assert set(got) == set(thresholds)
    for t in thresholds[::97] + [inf, -inf, 0.0]:
        assert got[t].rows_joined == sum(w for _, w in pairs)
        assert got[t].rows_kept == sum(w for m, w in pairs if m is not None and m >= t)
