"""Growing logs, named files and the compaction of batch tables."""

import os

import pytest
from saldo.sources.documents import scan_json_documents
from saldo.streaming import log_tail
from saldo.streaming.log_files import ingest_log_stream
from saldo.streaming.log_tail import Piece, finished_lines, tail_logs
from saldo.streaming.tables import (compact, read_batches, remove_replaced,
                                    table_parts, write_batch)


def _append(root, name, data):
    path = os.path.join(root, name)
    os.makedirs(os.path.dirname(path), exist_ok=True)
    with open(path, "ab") as f:
        f.write(data)


def _expected(data):
    rows, at = set(), 0
    for line in data.split(b"\n")[:-1]:
        rows.add((at, line.decode()))
        at += len(line) + 1
    return rows


def test_tail_takes_each_line_once_and_whole(spark, tmp):
    root, out, cp = f"{tmp}/logs", f"{tmp}/out", f"{tmp}/cp"
    # Made-up log text: empty lines, a carriage return, a long line, accents.
    text = ("one\n\ntwo é\r\n" + "x" * 5000 + "\nlast ñ\n").encode()
    parts = [text[:9], text[9:10], text[10:3000], text[3000:]]   # é is cut in two
    for i, part in enumerate(parts):
        _append(root, "my%2Fcluster 1/driver/stdout", part)
        if i == 2:
            _append(root, "late/driver/stderr", b"x\n")
        tail_logs(spark, root, out, cp, once=True).awaitTermination()
    rows = spark.read.parquet(out).collect()
    assert len(rows) == 6
    assert {(r.source, r.channel) for r in rows} == {("my/cluster 1", "stdout"),
                                                     ("late", "stderr")}
    assert {(r.line_offset, r.line) for r in rows if r.source != "late"} == _expected(text)


@pytest.mark.parametrize("chunk", [3, 1 << 20])
def test_any_cut_gives_the_same_lines(tmp, monkeypatch, chunk):
    monkeypatch.setattr(log_tail, "CHUNK", chunk)
    data = b"ab\n\ncdefgh\n\n\ni\n"
    _append(tmp, "log", data + b"unfinished")
    for size in range(1, len(data) + 2):
        found = [(at, line.decode()) for start in range(0, len(data), size)
                 for offsets, lines in finished_lines(
                     tmp, Piece("log", start, min(start + size, len(data))))
                 for at, line in zip(offsets, lines)]
        assert len(found) == len(set(found)) and set(found) == _expected(data)


def test_segment_sources_keep_their_names(spark, tmp):
    for source in ("my cluster", "a+b%20c"):
        _append(f"{tmp}/logs", f"{source}/driver/stdout-3", b"x\n")
    ingest_log_stream(spark, f"{tmp}/logs", f"{tmp}/out", f"{tmp}/cp", True).awaitTermination()
    assert {r.source for r in spark.read.parquet(f"{tmp}/out").collect()} == {
        "my cluster", "a+b%20c"}


def test_folder_reader_sees_underscore_files(spark, tmp):
    for name in ("_a.json", "b c.json", ".hidden.json", "sub/d.json", "e.txt"):
        _append(f"{tmp}/jobs", name, b'{"name": "x"}')
    got = scan_json_documents(spark, f"{tmp}/jobs").collect()
    assert [r.source_file for r in got] == ["jobs/_a.json", "jobs/b c.json"]
    assert scan_json_documents(spark, f"{tmp}/none").count() == 0
    _append(f"{tmp}/jobs", "_broken.json", b'{"name": ')
    with pytest.raises(ValueError, match="_broken.json"):
        scan_json_documents(spark, f"{tmp}/jobs")


def _write(spark, table, batches):
    for b in batches:
        write_batch(spark.createDataFrame([(b, f"{b}-{i}") for i in range(3)], "x int, y string")
                    .coalesce(1), table, b)


def _rows(spark, table):
    return sorted(map(tuple, read_batches(spark, table).select("batch_id", "x", "y").collect()))


def test_compaction_keeps_rows_readers_and_later_batches(spark, tmp):
    table = f"{tmp}/t"
    for step in range(7):
        _write(spark, table, range(3 * step, 3 * step + 3))
        before, reader = _rows(spark, table), read_batches(spark, table)
        compact(spark, table)
        parts = table_parts(spark, table)[0]
        assert _rows(spark, table) == before and len(before) == 9 * (step + 1)
        assert reader.count() == len(before) and len(parts) <= 5
        compact(spark, table)
        assert table_parts(spark, table)[0] == parts
    assert remove_replaced(spark, table) and not table_parts(spark, table)[1]
    assert _rows(spark, table) == before


def test_unfinished_compaction_and_batches_change_nothing(spark, tmp):
    table = f"{tmp}/t"
    _write(spark, table, range(4))
    before = _rows(spark, table)
    _append(table, "_merged/_interrupted/part-0.parquet", b"half a file")
    os.remove(f"{table}/batch_id=2/_SUCCESS")   # as if it were still being written
    compact(spark, table)
    assert [p.rsplit("/", 1)[1] for p in table_parts(spark, table)[0]] == [
        "0-1", "batch_id=2", "batch_id=3"]
    assert _rows(spark, table) == before
    _write(spark, table, [1])   # a batch that is replayed after it was merged
    assert _rows(spark, table) == before
