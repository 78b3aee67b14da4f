"""A quality score for texts from a small convolutional network over bytes.

A text's bytes are read in chunks of sixteen that overlap by half and cover
all of it.  Learned filters respond to each chunk; the strongest response of
each filter anywhere in the text enters one logistic unit.  Besides the bytes
themselves, the filters see where a text echoes what it said just before.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from saldo.tables import read_table

STEP = 8            # bytes from one chunk to the next; a chunk has twice as many
LAGS = 32           # how far back, in bytes, an echo is heard
CHANNELS = 8        # numbers that stand for a byte, the last one for an echo
FILTERS = 24
SLAB = 1 << 20      # bytes of a text that are scored at a time

MAX_SAMPLE = 3_000      # labelled texts that the network is fitted to
MAX_LENGTH = 100_000    # characters of the longest text among them
EPOCHS = 8


class Network(NamedTuple):
    """Weights: ``bytes`` (256 x channels), ``filters`` (chunk x filters),
    their ``bias``, and the logistic unit's ``weights`` and ``base``."""

    bytes: np.ndarray
    filters: np.ndarray
    bias: np.ndarray
    weights: np.ndarray
    base: np.ndarray


def _first_weights(rng: np.random.Generator) -> Network:
    """Bytes start out as their kind: small and capital letters, digits,
    white space, sentence marks, other signs, and parts of longer characters."""
    table = np.zeros((256, CHANNELS), np.float32)
    for code in range(256):
        char = chr(code)
        kind = (6 if code > 127 else 0 if char.islower() else 1 if char.isupper()
                else 2 if char.isdigit() else 3 if char.isspace()
                else 4 if char in ".,;:'\"-?" else 5)
        table[code, kind] = 1
    size = 2 * STEP * CHANNELS
    return Network(table, rng.normal(0, size ** -0.5, (size, FILTERS)).astype("f4"),
                   np.zeros(FILTERS, "f4"), rng.normal(0, 0.1, FILTERS).astype("f4"),
                   np.zeros(1, "f4"))


def _echoes(codes: np.ndarray) -> np.ndarray:
    """Whether the four bytes up to each place also end shortly before it."""
    heard = np.zeros(len(codes), bool)
    if len(codes) > 4:
        four = np.lib.stride_tricks.sliding_window_view(codes, 4).copy().view("<u4")[:, 0]
        for lag in range(1, min(LAGS, len(four) - 1) + 1):
            heard[3 + lag:] |= four[lag:] == four[:-lag]
    return heard


def _half_chunks(codes: np.ndarray, heard: np.ndarray, table: np.ndarray) -> np.ndarray:
    """One row of channels for every STEP bytes; zeros fill the last ones."""
    rows = max(2, -(-len(codes) // STEP))
    seen = np.zeros((rows * STEP, CHANNELS), np.float32)
    seen[:len(codes)] = table[codes]
    seen[:len(codes), -1] = heard
    return seen.reshape(rows, STEP * CHANNELS)


def _responses(halves: np.ndarray, net: Network) -> np.ndarray:
    size = STEP * CHANNELS
    return halves[:-1] @ net.filters[:size] + halves[1:] @ net.filters[size:]


def score(text: str, net: Network) -> float:
    """The chance that a text is good; long texts are read slab by slab."""
    codes = np.frombuffer(text.encode(), np.uint8)
    best = np.full(FILTERS, -np.inf, np.float32)
    # Slabs overlap so that every chunk and every echo is whole in one of them.
    back = -(-(LAGS + 4) // STEP) * STEP
    for start in range(0, max(len(codes), 1), SLAB):
        lead = min(start, back)
        part = codes[start - lead:start + SLAB + STEP]
        halves = _half_chunks(part, _echoes(part), net.bytes)[lead // STEP:]
        if len(halves) > 1:
            best = np.maximum(best, _responses(halves, net).max(0))
    out = np.maximum(best + net.bias, 0) @ net.weights + net.base[0]
    return float(1 / (1 + np.exp(-np.clip(out, -30, 30))))


def fit(texts: list[str], good: list[bool], seed: int = 0) -> Network:
    """Train on labelled texts, both sorts weighing the same.

    Only the chunk with a filter's strongest response passes its error back.
    The same texts in the same order give the same network.
    """
    rng = np.random.default_rng(seed)
    net = _first_weights(rng)
    codes = [np.frombuffer(t.encode(), np.uint8) for t in texts]
    heard = [_echoes(c) for c in codes]
    target = np.array(good, np.float32)
    share = target.mean() if len(target) else 0.5
    if share in (0, 1) or not len(target):   # nothing to tell apart
        chance = (target.sum() + 1) / (len(target) + 2)
        return net._replace(weights=net.weights * 0, base=np.array(
            [np.log(chance / (1 - chance))], "f4"))
    weight = np.where(target == 1, 0.5 / share, 0.5 / (1 - share))
    mean = [np.zeros_like(w) for w in net]
    square = [np.zeros_like(w) for w in net]
    size, batch, step = STEP * CHANNELS, 16, 0
    total = EPOCHS * -(-len(texts) // batch)
    for _ in range(EPOCHS):
        order = rng.permutation(len(texts))
        for first in range(0, len(order), batch):
            slope = [np.zeros_like(w) for w in net]
            members = order[first:first + batch]
            for i in members:
                halves = _half_chunks(codes[i], heard[i], net.bytes)
                found = _responses(halves, net)
                top = found.argmax(0)
                hidden = np.maximum(found[top, np.arange(FILTERS)] + net.bias, 0)
                out = hidden @ net.weights + net.base[0]
                error = weight[i] * (1 / (1 + np.exp(-np.clip(out, -30, 30))) - target[i])
                back = error * net.weights * (hidden > 0)
                chunk = np.concatenate([halves[top], halves[top + 1]], 1)
                slope[1] += chunk.T * back
                slope[2] += back
                slope[3] += error * hidden
                slope[4] += error
                places = top[:, None] * STEP + np.arange(2 * STEP)
                inside = places < len(codes[i])
                parts = (net.filters.T * back[:, None]).reshape(FILTERS, 2 * STEP, CHANNELS)
                np.add.at(slope[0], codes[i][places[inside]], parts[inside])
            step += 1
            rate = 0.01 * (1 - step / (total + 1))
            for w, g, m, s in zip(net, slope, mean, square):   # Adam
                g = g / len(members) + 1e-4 * w
                m += 0.1 * (g - m)
                s += 0.001 * (g * g - s)
                w -= rate * (m / (1 - 0.9 ** step)) / (
                    np.sqrt(s / (1 - 0.999 ** step)) + 1e-8)
    return net


def learn(docs: DataFrame, labels: DataFrame, usable: Column,
          max_sample: int = MAX_SAMPLE, max_length: int = MAX_LENGTH) -> Network:
    """Fit a network to ``text`` of documents and ``quality`` of their labels.

    The driver trains on at most ``max_sample`` labelled documents, drawn by a hash
    of ``doc_id`` among the labels that ``usable`` (over ``doc_id``) admits, less
    those of over ``max_length`` characters.  A null text counts as empty; rows
    without a quality are left out.  The draw is bounded, so it is broadcast.
    """
    drawn = (labels.where(usable & F.col("quality").isNotNull())
             .select(F.col("doc_id").alias("__id"), (F.col("quality") == 1).alias("__good"))
             .orderBy(F.xxhash64("__id"), "__id", "__good").limit(max_sample))
    text = F.coalesce(F.col("text"), F.lit(""))
    rows = (docs.select("doc_id", text.alias("text"))
            .join(F.broadcast(drawn), F.col("doc_id") == F.col("__id"))
            .where(F.length("text") <= max_length)
            .select("doc_id", "text", "__good").collect())
    rows = sorted(rows)   # the same network whatever the order of arrival
    return fit([r[1] for r in rows], [r[2] for r in rows])


def _scores(net: Network):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [score(text.as_py() or "", net) for text in batch.column(1)]
            yield pa.record_batch([batch.column(0), pa.array(found, pa.float64())],
                                  names=["doc_id", "score"])
    return run


def text_scores(docs: DataFrame, net: Network) -> DataFrame:
    """``doc_id, score`` for every row of ``docs``, read to its end.

    A null text counts as empty; equal texts have equal scores.
    """
    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(
        _scores(net), "doc_id long, score double")


def held_out(doc_id: Column) -> Column:
    """A fixed third of the documents, kept from training to test on."""
    return F.crc32(doc_id.cast("string")) % 3 == 1


def text_quality_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quality of every document; a third of the labels is held out."""
    docs = read_table(spark, data_dir, "documents")
    net = learn(docs, read_table(spark, data_dir, "labels"), ~held_out(F.col("doc_id")))
    return text_scores(docs, net).select(
        "doc_id", held_out(F.col("doc_id")).alias("held_out"), "score",
        (F.col("score") >= 0.5).cast("int").alias("predicted"))
