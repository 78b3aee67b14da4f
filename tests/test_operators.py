"""Edge cases of the operators, on small rows built here."""

import json
import math
import os

import pytest
from pyspark.sql import types as T
from saldo.operators.merge import upsert_by_key
from saldo.plans.sales import sales_report_audit

VENTAS = T.StructType([T.StructField("cliente_id", T.LongType()),
                       T.StructField("producto", T.StringType()),
                       T.StructField("monto", T.DoubleType())])
CLIENTES = T.StructType([T.StructField("id", T.LongType()),
                         T.StructField("nombre", T.StringType()),
                         T.StructField("edad", T.LongType())])


def _write(path, text):
    os.makedirs(os.path.dirname(path), exist_ok=True)
    with open(path, "w", encoding="utf-8") as f:
        f.write(text)
    return path


def _golden_files(tmp):
    # Customers and sales made up for the test: customer 12 has no sale, and
    # two of the five sales reach 50.
    cpath = _write(f"{tmp}/raw/clientes.csv",
                   "id,nombre,edad\n7,Irene Paz,41\n9,Tomás,35\n12,Lía Rey,58\n")
    vpath = _write(f"{tmp}/raw/ventas/ventas.json", json.dumps([
        {"cliente_id": 9, "producto": "Lámpara", "monto": 64.2},
        {"cliente_id": 7, "producto": "Cuaderno", "monto": 3.75},
        {"cliente_id": 9, "producto": "Tetera", "monto": 49.9},
        {"cliente_id": 7, "producto": "Silla", "monto": 88.0},
        {"cliente_id": 7, "producto": "Vaso", "monto": 2.0}], indent=1))
    return cpath, os.path.dirname(vpath)


def test_documents_are_exactly_one_object(spark):
    from saldo.sources.documents import parse_documents

    # Job files made up for the test, most of them broken on purpose.
    texts = {'{"name": "A"}': None, ' {"name": "A"}\n': None,
             '{"name": "B"}]': "malformed", '{"name": "B"}}': "malformed",
             '{"name": "B"},': "malformed", '{"name": "B"} junk': "malformed",
             '{"name": "B"}, {}': "malformed", "{'name': 'B'}": "malformed",
             '[{"name": "B"}]': "malformed", '{"name": 7}': "no_name",
             '{"name": true}': "no_name", '{"name": "7"}': None,
             '{"name": {"a": "b"}}': "no_name", '{"name": ["a"]}': "no_name"}
    rows = spark.createDataFrame([("jobs/a.json", t) for t in texts],
                                 "file_path string, content string")
    got = {r["content"]: r["reason"] for r in parse_documents(rows).collect()}
    assert got == texts


def test_audit_of_empty_join(spark):
    v = spark.createDataFrame([], VENTAS)
    c = spark.createDataFrame([], CLIENTES)
    assert tuple(sales_report_audit(v, c).first()) == (0, 0)


NAMES = ["etl-a", "ETL-b", "ml"]


def test_upsert_by_key(spark):
    # Made-up job names and ids for the test.
    target = spark.createDataFrame([("a", 1, "x"), ("b", 2, "y")],
                                   "name string, id long, v string")
    source = spark.createDataFrame([("a", None, None), ("c", None, "w")],
                                   "name string, id long, v string")
    out = upsert_by_key(target, source.select("name", "v"), "name",
                        ["v"]).collect()
    got = sorted((r.name, r.v, r.action) for r in out)
    assert got == [("a", None, "reset"), ("b", "y", "unchanged"),
                   ("c", "w", "create")]


def test_report_per_param_set_outputs(spark, data_root, tmp):
    from saldo.plans.sales import run_report_per_param_set
    from saldo.session import checkpoint_root
    from saldo.tables import read_table

    d = os.path.join(data_root, "sf0.001")
    v, c, p = (read_table(spark, d, t) for t in ("ventas", "clientes",
                                                "report_params"))
    audits = {r.param_set: r for r in
              run_report_per_param_set(v, c, p, f"{tmp}/out").collect()}
    sets = sorted(os.listdir(f"{tmp}/out"))
    set_dirs = [s for s in sets if s.startswith("set=")]
    assert len(set_dirs) == len(audits)
    kept = sorted(r.rows_kept for r in audits.values())
    counted = []
    for s in set_dirs:
        (name,) = os.listdir(f"{tmp}/out/{s}/reports")
        back = spark.read.option("header", "true").csv(
            f"{tmp}/out/{s}/reports/{name}")
        counted.append(back.count())
    assert sorted(counted) == kept
    parts = [f for s in set_dirs for _, _, files in os.walk(f"{tmp}/out/{s}") for f in files
             if f.startswith("part-")]
    assert parts and all(f.endswith(".csv.gz") for f in parts)
    assert not [f for f in os.listdir(f"{checkpoint_root(spark)}/saldo")
                if f.startswith("report_pairs")]
    logs = spark.read.text(f"{tmp}/out/logs").collect()
    assert len(logs) == 3 * len(audits)
