"""Streaming jobs on small made-up deliveries: restarts neither lose nor
repeat rows."""

import datetime as dt
import os


from saldo.streaming.log_ingest import (LOG_SCHEMA, ingested_hourly_counts,
                                        ingested_lines, start_log_ingest)
from saldo.streaming.run_state import (RUNS_SCHEMA, STATE_PARTS, current_runs,
                                       start_run_state)


def _t(h, m=0):
    return dt.datetime(2026, 2, 1, h, m)


def _deliver(spark, rows, path):
    spark.createDataFrame(rows, LOG_SCHEMA).write.mode("overwrite").parquet(path)


def test_log_ingest_restarts(spark, tmp):
    src, out, cp = f"{tmp}/in", f"{tmp}/out", f"{tmp}/cp"
    # Made-up log lines.
    seg0 = [("c", "stdout", 0, i, f"2026-02-01 01:00:0{i} ERROR x - e{i}",
             _t(1), _t(2)) for i in range(2)]
    _deliver(spark, seg0, f"{src}/w0")
    start_log_ingest(spark, src, out, cp, once=True).awaitTermination()
    assert ingested_lines(spark, out).count() == 2
    # A second delivery of segment 0 and a new one-line segment.
    again = [r[:6] + (_t(5),) for r in seg0]
    seg1 = [("c", "stderr", 1, 0, "late\r", _t(1, 30), _t(6))]
    _deliver(spark, again + seg1, f"{src}/w1")
    start_log_ingest(spark, src, out, cp, once=True).awaitTermination()
    lines = ingested_lines(spark, out)
    assert lines.count() == 3
    assert {r.arrived_at for r in lines.where("segment = 0").collect()} == {_t(2)}
    assert lines.where("segment = 1").first().line == "late\r"
    # Restart with nothing new.
    start_log_ingest(spark, src, out, cp, once=True).awaitTermination()
    assert ingested_lines(spark, out).count() == 3
    counts = {(r.channel, r.level): r.lines
              for r in ingested_hourly_counts(spark, out).collect()}
    assert counts == {("stdout", "ERROR"): 2, ("stderr", None): 1}


def test_run_state_late_poll_changes_latest(spark, tmp):
    src, table, cp = f"{tmp}/in", f"{tmp}/runs", f"{tmp}/cp"
    rows1 = [(1, 10, _t(1), _t(1), "RUNNING", None, "k", None),
             (1, 10, _t(1), _t(1), "RUNNING", None, "k", None)]
    spark.createDataFrame(rows1, RUNS_SCHEMA).write.parquet(f"{src}/w0")
    start_run_state(spark, src, table, cp, once=True).awaitTermination()
    r = current_runs(spark, table).first()
    assert (r.polls, r.last_life_cycle_state, r.is_final) == (1, "RUNNING", False)
    rows2 = [(1, 10, _t(2), _t(9), "TERMINATED", "SUCCESS", "k", None)]
    spark.createDataFrame(rows2, RUNS_SCHEMA).write.parquet(f"{src}/w1")
    start_run_state(spark, src, table, cp, once=True).awaitTermination()
    r = current_runs(spark, table).first()
    assert (r.polls, r.last_life_cycle_state, r.succeeded) == (2, "TERMINATED", True)
    assert current_runs(spark, table).count() == 1


def test_split_and_repeated_deliveries_keep_every_line_once(spark, tmp):
    # Log lines made up for the test: one delivery in two files, then the
    # segment again with one line more.
    t1, t2 = dt.datetime(2026, 1, 1), dt.datetime(2026, 1, 2)
    row = lambda no, at: ("c", "stdout", 1, no, f"line {no}", t1, at)
    src, out, cp = f"{tmp}/split", f"{tmp}/split_out", f"{tmp}/split_cp"
    for i, rows in enumerate([[row(0, t1), row(0, t1)], [row(1, t1)],
                              [row(0, t2), row(1, t2), row(2, t2)]]):
        spark.createDataFrame(rows, LOG_SCHEMA).coalesce(1).write.parquet(f"{src}/{i}")
    start_log_ingest(spark, src, out, cp, once=True,
                     max_files_per_trigger=1).awaitTermination()
    got = sorted((r.line_no, r.arrived_at) for r in ingested_lines(spark, out).collect())
    assert got == [(0, t1), (1, t1), (2, t1)]


def test_polls_count_however_late_they_arrive(spark, tmp):
    at = lambda h: dt.datetime(2026, 1, 1, h)
    poll = lambda run, h, state: (run, 1, at(h), at(h), state, None, "c", None)
    src, table, cp = f"{tmp}/polls", f"{tmp}/runs", f"{tmp}/runs_cp"
    for i, rows in enumerate([[poll(1, 20, "RUNNING")], [poll(2, 3, "PENDING")],
                              [poll(1, 1, "PENDING"), poll(1, 20, "RUNNING")]]):
        spark.createDataFrame(rows, RUNS_SCHEMA).write.parquet(f"{src}/{i}")
        start_run_state(spark, src, table, cp, once=True).awaitTermination()
    got = {r.run_id: (r.polls, r.last_life_cycle_state, r.first_polled_at)
           for r in current_runs(spark, table).collect()}
    assert got == {1: (2, "RUNNING", at(1)), 2: (1, "PENDING", at(3))}


def test_a_trigger_opens_few_parts_of_the_run_state(spark, tmp):
    shuffled = spark.conf.get("spark.sql.shuffle.partitions")
    src, cp = f"{tmp}/polls", f"{tmp}/cp"
    rows = [(i, 1, _t(1), _t(1), "RUNNING", None, "k", None) for i in range(100)]
    spark.createDataFrame(rows, RUNS_SCHEMA).write.parquet(src)
    spark.conf.set("spark.sql.shuffle.partitions", "60")
    try:
        start_run_state(spark, src, f"{tmp}/runs", cp, once=True).awaitTermination()
        assert spark.conf.get("spark.sql.shuffle.partitions") == "60"
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", shuffled)
    parts = [n for n in os.listdir(f"{cp}/state/0") if n.isdigit()]
    assert len(parts) == STATE_PARTS
    assert current_runs(spark, f"{tmp}/runs").count() == 100
