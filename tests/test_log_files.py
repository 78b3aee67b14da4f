"""The text-segment stream: restarts take only new segments."""

import os

from saldo.streaming.log_files import ingest_log_stream


def _segment(root, source, channel, n, lines):
    d = os.path.join(root, source, "driver")
    os.makedirs(d, exist_ok=True)
    # Made-up log lines for the test.
    with open(os.path.join(d, f"{channel}-{n}"), "w") as f:
        f.write("".join(line + "\n" for line in lines))
    return os.path.join(d, f"{channel}-{n}")


def test_restart_reads_only_new_segments(spark, tmp):
    root, out, cp = f"{tmp}/logs", f"{tmp}/out", f"{tmp}/cp"
    first = _segment(root, "c1", "stdout", 0, ["a", "b"])
    ingest_log_stream(spark, root, out, cp, once=True).awaitTermination()
    assert spark.read.parquet(out).count() == 2
    _segment(root, "c2", "stderr", 7, ["x"])
    ingest_log_stream(spark, root, out, cp, once=True).awaitTermination()
    rows = spark.read.parquet(out).collect()
    assert len(rows) == 3
    assert {(r.source, r.channel, r.segment) for r in rows} == {
        ("c1", "stdout", 0), ("c2", "stderr", 7)}
    with open(first, "a") as f:  # bytes appended to a segment already read
        f.write("late\n")
    ingest_log_stream(spark, root, out, cp, once=True).awaitTermination()
    assert spark.read.parquet(out).count() == 3
