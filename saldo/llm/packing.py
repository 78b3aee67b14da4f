"""Packing of tokenized documents into as few sequences as possible.

Only lengths matter for where a piece goes, so the plan is made on the
number of pieces of each length: a table with as many rows as a sequence has
tokens, however large the corpus.  Pieces above a third of a sequence are
matched first, at most two to a sequence, each with the longest partner that
fits.  Shorter ones then go, longest first, where they leave the least room.
Spark ranks the pieces of each length and looks their places up in the plan.
"""

from __future__ import annotations

import base64
import json
import os
import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from saldo.llm.common import materialize, ranked
from saldo.tables import read_table

CAPACITY = 1024
END_ID = 2

# How the byte-level vocabulary splits texts.  White space before a word
# belongs to the word, which needs a look ahead only within longer runs.
_PARTS = r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+"
_PATTERN = _PARTS + r"|\s+(?!\S)|\s+"
_PATTERN_SINGLE_SPACES = _PARTS + r"|\s+"


def byte_encoders(ranks_path: str) -> tuple:
    import tiktoken

    with open(ranks_path, "rb") as lines:
        ranks = {base64.b64decode(token): int(rank)
                 for token, rank in map(bytes.split, lines)}
    with open(os.path.splitext(ranks_path)[0] + ".json", encoding="utf-8") as file:
        added = {t["content"]: t["id"] for t in json.load(file)["added_tokens"]}
    return tuple(tiktoken.Encoding(name, pat_str=pattern, mergeable_ranks=ranks,
                                   special_tokens=added)
                 for name, pattern in (("runs", _PATTERN),
                                       ("single", _PATTERN_SINGLE_SPACES)))


def _cut(ranks_path: str, capacity: int):
    """Pieces of at most ``capacity`` token ids of each text."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        runs, single = byte_encoders(ranks_path)
        has_run = re.compile(r"\s\s").search
        names = ["doc_id", "piece", "start", "length", "ids"]
        for batch in batches:
            rows, held = [], 0
            for doc_id, text in zip(batch.column(0).to_pylist(), batch.column(1)):
                text = text.as_py() or ""
                encoder = runs if has_run(text) else single
                ids = np.array(encoder.encode(text, allowed_special="all")
                               + [END_ID], "<u4")
                start, end = 0, (len(ids) - 1) % capacity + 1
                piece = 0
                while start < len(ids):
                    rows.append((doc_id, piece, start, end - start,
                                 ids[start:end].tobytes()))
                    start, end, piece = end, end + capacity, piece + 1
                held += len(ids)
                if held > 1 << 20:
                    yield _batch(rows, names)
                    rows, held = [], 0
            if rows:
                yield _batch(rows, names)

    def _batch(rows: list[tuple], names: list[str]) -> pa.RecordBatch:
        kinds = [pa.int64(), pa.int32(), pa.int64(), pa.int64(), pa.binary()]
        return pa.record_batch([pa.array(c, k) for c, k in zip(zip(*rows), kinds)],
                               names=names)
    return run


def token_pieces(docs: DataFrame, ranks_path: str, capacity: int = CAPACITY
                 ) -> DataFrame:
    """The token ids of each document, cut where it exceeds a sequence.

    ``ranks_path`` names a byte-level vocabulary with one token and rank per
    line, readable on every executor; the ``.json`` file of the same name
    beside it lists the added tokens, which are never split.  An end id follows
    each text; a null text counts as empty.  All pieces but the first of a longer document are
    full.  Returns ``doc_id, piece, start, length, ids``, the ids as
    little-endian 32-bit numbers.
    """
    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(
        _cut(ranks_path, capacity),
        "doc_id long, piece int, start long, length long, ids binary")


def plan(counts: dict[int, int], capacity: int) -> np.ndarray:
    """Places for ``counts[length]`` pieces of each length.

    Each row ``length, rank, per, sequence, offset`` places the pieces of
    that length from the given rank on: ``per`` of them to a sequence, side
    by side from the offset, in consecutive sequences.
    """
    left = {n: c for n, c in counts.items() if c}
    rank = dict.fromkeys(left, 0)
    rooms: dict[int, list[tuple[int, int]]] = {}  # gap: (first sequence, count)
    rows: list[tuple[int, int, int, int, int]] = []
    used = 0

    def put(length: int, per: int, first: int, bins: int, gap: int,
            pieces: int) -> None:
        rows.append((length, rank[length], per, first, capacity - gap))
        rank[length] += pieces
        left[length] -= pieces
        rest = gap - per * length
        if rest:
            rooms.setdefault(rest, []).append((first, bins))

    for length in range(capacity, capacity // 3, -1):
        while left.get(length):
            partner = next((p for p in range(min(length, capacity - length),
                                             capacity // 3, -1)
                            if left.get(p, 0) > (p == length)), 0)
            if partner == length:
                bins = left[length] // 2
                put(length, 2, used, bins, capacity, 2 * bins)
            else:
                bins = min(left[length], left[partner]) if partner else left[length]
                put(length, 1, used, bins, capacity, bins)
                if partner:
                    rooms[capacity - length].pop()
                    put(partner, 1, used, bins, capacity - length, bins)
            used += bins
    for length in range(capacity // 3, 0, -1):
        while left.get(length):
            gap = next((g for g in range(length, capacity) if rooms.get(g)), capacity)
            per = gap // length
            if gap < capacity:
                first, bins = rooms[gap].pop()
            else:
                first, bins = used, -(-left[length] // per)
                used += bins
            full = min(bins, left[length] // per)
            if full:
                put(length, per, first, full, gap, full * per)
            if full < bins and left[length]:
                put(length, left[length], first + full, 1, gap, left[length])
                full += 1
            if full < bins:
                rooms.setdefault(gap, []).append((first + full, bins - full))
    return np.array(sorted(rows), np.int64).reshape(-1, 5)


def _places(rows: np.ndarray):
    """Look up the sequence and offset of each piece by length and rank."""
    keys = (rows[:, 0] << 44) + rows[:, 1]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            length, rank = (batch.column(name).to_numpy()
                            for name in ("length", "rank"))
            found = rows[np.searchsorted(keys, (length << 44) + rank, "right") - 1]
            nth = rank - found[:, 1]
            columns = batch.columns[:-1] + [
                pa.array(found[:, 3] + nth // found[:, 2]),
                pa.array(found[:, 4] + nth % found[:, 2] * length)]
            yield pa.record_batch(columns, names=batch.schema.names[:-1]
                                  + ["sequence_id", "offset"])
    return run


def pack(pieces: DataFrame, capacity: int = CAPACITY) -> DataFrame:
    """Add ``sequence_id`` and ``offset`` to pieces of 1 to ``capacity``
    tokens (``length``).  Give it a stored table: it is read three times."""
    counts = {r["length"]: r["n"] for r in
              pieces.groupBy("length").agg(F.count(F.lit(1)).alias("n")).collect()}
    placed = ranked(pieces, ["length"], ["doc_id", "piece"])
    schema = pieces.schema.simpleString()[len("struct<"):-1]
    return placed.mapInArrow(_places(plan(counts, capacity)),
                             f"{schema},sequence_id:bigint,offset:bigint")


def pack_documents(docs: DataFrame, ranks_path: str, capacity: int = CAPACITY,
                   keep_ids: bool = False) -> DataFrame:
    """The pieces of all documents with their places in the sequences.

    Returns ``doc_id, piece, start, length, ids_crc32, sequence_id,
    offset``, or the token ids themselves in place of their checksum.
    Repeated rows are packed as often as they occur.
    """
    pieces = token_pieces(docs, ranks_path, capacity)
    if not keep_ids:
        pieces = pieces.select("doc_id", "piece", "start", "length",
                               F.crc32("ids").alias("ids_crc32"))
    return pack(materialize(pieces, "pieces"), capacity)


def default_ranks() -> str:
    """The byte-level vocabulary in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")


def packed_sequences_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """All documents packed into sequences of 1,024 tokens."""
    return pack_documents(read_table(spark, data_dir, "documents"), default_ranks())
