"""Job documents, interval joins, sketches, sampling and components."""

import datetime as dt
import random

from pyspark.sql import functions as F

from saldo.operators.graph import connected_components
from saldo.operators.intervals import interval_join, overlapping_pairs
from saldo.operators.sketches import bloom_semi_join
from saldo.plans.approx import monto_approx_quantiles, sample_sales_per_customer
from saldo.plans.jobs import job_files_quarantine, repo_job_names
from saldo.sources.documents import scan_json_documents

BOM = "﻿"


def _files(spark):
    # Made-up job files: good, with a byte-order mark, truncated, two
    # documents, nameless, and not candidates.
    rows = [("jobs/a.json", '{"name": "A", "tasks": []}'),
            ("jobs/b.json", BOM + '{"name": "B"}'),
            ("jobs/c.json", '{"name": "C",'),
            ("jobs/d.json", '{"name": "D"}{"name": "E"}'),
            ("jobs/e.json", '{"tasks": []}'),
            ("jobs/f.json", "  "),
            ("jobs/g.JSON", '{"name": "G"}'),
            ("jobs/sub/h.json", '{"name": "H"}'),
            ("jobs/i.json.bak", '{"name": "I"}')]
    return spark.createDataFrame(rows, "file_path string, content string")


def test_quarantine_reasons(spark):
    got = {r.file_path: r.reason for r in job_files_quarantine(_files(spark))
           .collect()}
    assert got == {"jobs/c.json": "malformed", "jobs/d.json": "malformed",
                   "jobs/e.json": "no_name", "jobs/f.json": "empty",
                   "jobs/g.JSON": "not_candidate",
                   "jobs/sub/h.json": "not_candidate",
                   "jobs/i.json.bak": "not_candidate"}


def test_lenient_reader_skips_bom(spark):
    assert {r.name for r in repo_job_names(_files(spark)).collect()} == {"A"}


def test_scan_json_documents_folder(spark, tmp):
    import os

    os.makedirs(f"{tmp}/jobs")
    for name, text in [("a.json", '{"name": "A"}'),
                       ("b.json", BOM + '{"name": "B"}'),
                       ("c.json", '{"x": 1}'), ("d.txt", '{"name": "D"}')]:
        with open(f"{tmp}/jobs/{name}", "w", encoding="utf-8") as f:
            f.write(text)
    rows = scan_json_documents(spark, f"{tmp}/jobs").collect()
    assert [(r.source_file, r.name) for r in rows] == [("jobs/a.json", "A"),
                                                      ("jobs/b.json", "B")]


def _ts(m):
    return dt.datetime(2026, 1, 1) + dt.timedelta(minutes=m)


def test_interval_operators_match_brute_force(spark):
    rnd = random.Random(3)
    iv = [(rnd.randint(1, 3), i, _ts(s), _ts(s + rnd.randint(0, 300)))
          for i, s in enumerate(rnd.randint(0, 3000) for _ in range(60))]
    df = spark.createDataFrame(iv, "k long, id long, start timestamp_ntz, "
                                   "end timestamp_ntz")
    got = {tuple(r) for r in overlapping_pairs(df, "k", "id")
           .select("k", "id_a", "id_b").collect()}
    want = {(a[0], a[1], b[1]) for a in iv for b in iv
            if a[0] == b[0] and a[1] < b[1] and a[2] <= b[3] and b[2] <= a[3]}
    assert got == want
    pts = [(rnd.randint(1, 3), _ts(rnd.randint(0, 3300))) for _ in range(200)]
    p = spark.createDataFrame(pts, "k long, ts timestamp_ntz")
    n = interval_join(df, p, "k", "ts").count()
    assert n == sum(1 for a in iv for b in pts
                    if a[0] == b[0] and a[2] <= b[1] <= a[3])


def test_bloom_semi_join_never_misses(spark):
    sales = spark.range(0, 20000).select((F.col("id") % 5000).alias("c"))
    members = spark.range(0, 5000, 7).select(F.col("id").alias("m"))
    got = bloom_semi_join(sales, "c", members, "m")
    exact = sales.join(members, F.col("c") == F.col("m"), "left_semi")
    assert exact.exceptAll(got).count() == 0
    non_members = sales.count() - exact.count()
    assert got.count() - exact.count() <= 0.01 * non_members


def test_sample_counts_per_customer(spark):
    rows = [(1, f"p{i}", float(i)) for i in range(100)] + [(2, "x", 1.0)] * 3
    df = spark.createDataFrame(rows, "cliente_id long, producto string, "
                                     "monto double")
    got = sample_sales_per_customer(df).groupBy("cliente_id").count()
    assert {tuple(r) for r in got.collect()} == {(1, 5), (2, 3)}


def test_quantiles_within_rank_error(spark):
    vals = [float(i) for i in range(1, 10001)]
    df = spark.createDataFrame([(v,) for v in vals] + [(float("nan"),)],
                               "monto double")
    for r in monto_approx_quantiles(df).collect():
        rank = vals.index(r.monto_q) + 1
        assert abs(rank - r.p * len(vals)) <= 0.001 * len(vals)


def test_connected_components(spark):
    edges = spark.createDataFrame(
        [(1, "a"), (2, "a"), (2, "b"), (3, "b"), (4, "c"), (5, "d"), (6, "d")],
        "node long, link string")
    got = {r.node: r.component for r in connected_components(edges).collect()}
    assert got == {1: 1, 2: 1, 3: 1, 4: 4, 5: 5, 6: 5}


def test_late_segments_match_brute_force(spark):
    from saldo.plans.logs import late_log_segments

    rnd = random.Random(11)
    rows = []
    for src in ("a", "b"):
        for seg in range(300):
            end = rnd.randint(0, 20000)
            lag = rnd.choice([1, 2, 3, 5, 2000, 6000])  # some arrive late
            for line in range(2):
                rows.append((src, "stdout", seg, line, "x",
                             _ts(end - line), _ts(end + lag)))
    df = spark.createDataFrame(rows, "cluster_id string, channel string, "
                               "segment long, line_no long, line string, "
                               "logged_at timestamp_ntz, arrived_at timestamp_ntz")
    segs = {}
    for c, ch, s, _l, _x, lt, at in rows:
        a, e = segs.get((c, s), (at, lt))
        segs[(c, s)] = (min(a, at), max(e, lt))
    want = {}
    for (c, s), (a, e) in segs.items():
        n = sum(1 for (c2, _s2), (a2, e2) in segs.items()
                if c2 == c and e2 > e and a2 < a)
        if n:
            want[(c, s)] = n
    got = {(r.cluster_id, r.segment): r.overtaken_by
           for r in late_log_segments(df).collect()}
    assert got == want and len(want) > 20


def test_repeated_parameter_key_keeps_last(spark):
    from saldo.plans.jobs import job_definition_parameters

    # Made-up job file with a parameter key given twice.
    files = spark.createDataFrame([(
        "jobs/p.json",
        '{"name": "P", "tasks": [{"task_key": "t", "notebook_task": '
        '{"notebook_path": "/n", "base_parameters": {"k": "1", "k": "2"}}}]}')],
        "file_path string, content string")
    rows = job_definition_parameters(files).collect()
    assert [(r.param_key, r.param_value) for r in rows] == [("k", "2")]
