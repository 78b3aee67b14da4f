"""Following driver logs while they are still being written.

Each log is one file that grows: ``<root>/<source>/driver/<channel>``.  The
stream keeps the size that every file had reached in its checkpoint and reads
only what came after.  A line belongs to the read that brought its line feed, so
one that was cut by the end of a read comes later, once and whole; long pieces
are read by several tasks under the same rule.
"""

from __future__ import annotations

from collections.abc import Iterator
from urllib.parse import unquote

import pyarrow as pa
from pyspark.sql import SparkSession
from pyspark.sql.datasource import (DataSource, DataSourceStreamReader,
                                    InputPartition)
from pyspark.sql.streaming import StreamingQuery

from saldo.sources.files import list_files, open_folder

LINE_SCHEMA = "source string, channel string, line_offset bigint, line string"
PIECE = 64 << 20     # bytes that one task reads
CHUNK = 4 << 20      # bytes that it holds at a time, besides an unfinished line


class Piece(InputPartition):
    """What was added to a file between two positions."""

    def __init__(self, file: str, start: int, end: int) -> None:
        self.file, self.start, self.end = file, start, end


def _line_start(file: pa.NativeFile, position: int) -> int:
    """Where the line that ``position`` lies in begins."""
    while position > 0:
        begin = max(0, position - (1 << 16))
        file.seek(begin)
        found = file.read(position - begin).rfind(b"\n")
        if found >= 0:
            return begin + found + 1
        position = begin
    return 0


def finished_lines(root: str, piece: Piece) -> Iterator[tuple[list[int], list[bytes]]]:
    """Offsets and texts of the lines whose line feed lies in a piece."""
    store, folder = open_folder(root)
    with store.open_input_file(f"{folder.rstrip('/')}/{piece.file}") as file:
        start = _line_start(file, piece.start)
        file.seek(start)
        position, parts = start, []
        while position < piece.end:
            data = file.read(min(CHUNK, piece.end - position))
            if not data:
                return   # the file was cut since it was listed
            position += len(data)
            whole, feed, rest = data.rpartition(b"\n")
            if not feed:
                parts.append(data)
                continue
            lines = b"".join([*parts, whole]).split(b"\n")
            offsets = []
            for line in lines:
                offsets.append(start)
                start += len(line) + 1
            parts = [rest]
            yield offsets, lines


class _TailReader(DataSourceStreamReader):
    def __init__(self, root: str) -> None:
        self.root = root

    def initialOffset(self) -> dict:
        return {}

    def latestOffset(self) -> dict:
        """The size of every log by its path; logs may appear at any time."""
        folder = open_folder(self.root)[1].rstrip("/")
        names = {f.path[len(folder) + 1:]: f.size for f in list_files(self.root, True)}
        return {name: size for name, size in sorted(names.items())
                if name.count("/") == 2 and name.split("/")[1] == "driver"}

    def partitions(self, start: dict, end: dict) -> list[InputPartition]:
        return [Piece(file, at, min(at + PIECE, size)) for file, size in end.items()
                for at in range(start.get(file, 0), size, PIECE)]

    def read(self, piece: Piece) -> Iterator[pa.RecordBatch]:
        source, _, channel = map(unquote, piece.file.split("/"))
        for offsets, lines in finished_lines(self.root, piece):
            texts = [line.decode("utf-8", "replace") for line in lines]
            yield pa.record_batch(
                [pa.array([source] * len(lines)), pa.array([channel] * len(lines)),
                 pa.array(offsets, pa.int64()), pa.array(texts, pa.string())],
                names=["source", "channel", "line_offset", "line"])


class LogTail(DataSource):
    """The source ``log_tail``; its option ``path`` names the folder of logs."""

    @classmethod
    def name(cls) -> str:
        return "log_tail"

    def schema(self) -> str:
        return LINE_SCHEMA

    def streamReader(self, schema) -> DataSourceStreamReader:
        return _TailReader(self.options["path"])


def tail_logs(spark: SparkSession, root: str, out: str, checkpoint: str,
              once: bool = False, interval: str = "10 seconds") -> StreamingQuery:
    """Append each new line of the logs under ``root`` to the Parquet table
    ``out``: ``source, channel, line_offset`` (of its first byte) and ``line``.

    Logs are read every 10 seconds; ``once`` reads what is there and stops (the
    last read on shutdown).  Folder and file names may be percent-encoded.  Text
    after a log's last line feed waits for the next one.
    """
    spark.dataSource.register(LogTail)
    writer = (spark.readStream.format("log_tail").option("path", root).load()
              .writeStream.format("parquet").option("path", out)
              .option("checkpointLocation", checkpoint))
    writer = (writer.trigger(availableNow=True) if once
              else writer.trigger(processingTime=interval))
    return writer.start()
