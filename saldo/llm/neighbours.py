"""Approximate nearest neighbours by a neighbour graph (NN-descent).

A first graph links vectors that fall close together in a few random sorted
orders.  Each round then joins the neighbours of every node with each other:
a neighbour's neighbour is likely a neighbour, so every node learns of better
ones.  Queries walk the finished graph greedily: they expand the most
similar nodes found so far until none of the best is left unexpanded.

Equal vectors are one node, whatever their number.  The graph works on
vectors rounded to a byte per component; final scores use the originals.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from saldo.llm.common import bind, materialize
from saldo.tables import read_table

DEGREE = 24        # neighbours kept for each node, and reverse ones besides
ORDERS = 6         # random sorted orders of the first graph
BLOCK = 256        # rows of an order that are compared with each other
ROUNDS = 3         # joins of neighbours of neighbours
TOLD = 6           # candidates that a node learns from each neighbour
BEAM = 640         # best nodes that a query must have expanded
STEP = 160         # nodes that a query expands at once
RESCORED = 4       # times the wanted neighbours are scored exactly


def usable_vectors(table: DataFrame) -> DataFrame:
    """``vec_id, vector`` (doubles) of rows that can be compared.

    Left out are rows without an id, and vectors that are null, zero, hold
    null or non-finite components, or are of another length than most.
    """
    vector = F.col("embedding").cast("array<double>")
    finite = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x)
                      & (F.abs(x) < float("inf")))
    usable = table.select("vec_id", vector.alias("vector")).where(
        F.col("vec_id").isNotNull() & finite
        & F.exists(vector, lambda x: x != 0))
    usual = (usable.groupBy(F.size("vector").alias("n")).count()
             .orderBy(F.desc("count"), "n").first())
    return usable.where(F.size("vector") == (usual["n"] if usual else 0))


def _scaled(v: Column) -> Column:
    """A vector times the power of two that brings its largest component near
    one: exact, and squares neither vanish nor exceed all bounds."""
    largest = F.array_max(F.transform(v, F.abs))
    exponent = F.least(-F.floor(F.log2(largest)), F.lit(1000))
    return bind(F.pow(F.lit(2.0), exponent), lambda f: F.transform(v, lambda x: x * f))


def cosine(a: Column, b: Column) -> Column:
    """Cosine of two vectors of doubles, neither of them zero."""
    def dot(x: Column, y: Column) -> Column:
        return F.aggregate(F.zip_with(x, y, lambda p, q: p * q), F.lit(0.0),
                           lambda s, p: s + p)
    return bind(_scaled(a), lambda x: bind(_scaled(b), lambda y: dot(x, y) / (
        F.sqrt(dot(x, x)) * F.sqrt(dot(y, y)))))


# ---- in executors: a packed vector is a float32 scale and int8 components

def _unpack(values: list[bytes]) -> np.ndarray:
    raw = np.frombuffer(b"".join(values), np.uint8).reshape(len(values), -1)
    scale = np.ascontiguousarray(raw[:, :4]).view(np.float32)
    return raw[:, 4:].view(np.int8).astype(np.float32) * scale


def _round_vectors(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Unit vectors in packed form, with their place in each random order."""
    for batch in batches:
        if not len(batch):
            continue
        v = np.stack([np.asarray(x) for x in batch.column(1).to_pylist()])
        v /= np.abs(v).max(1, keepdims=True)
        v /= np.linalg.norm(v, axis=1, keepdims=True)
        scale = (np.abs(v).max(1, keepdims=True) / 127).astype(np.float32)
        packed = np.concatenate([scale.view(np.uint8), np.rint(v / scale)
                                 .astype(np.int8).view(np.uint8)], axis=1)
        planes = np.random.default_rng(7).normal(size=(v.shape[1], ORDERS * 32))
        places = np.packbits(v @ planes > 0, axis=1).view(">u4").astype(np.int64)
        yield pa.record_batch(
            [batch.column(0), pa.array([x.tobytes() for x in packed], pa.binary()),
             pa.array(list(places), pa.list_(pa.int64()))],
            names=["node", "packed", "places"])


def _best(scores: np.ndarray, count: int) -> np.ndarray:
    """Column numbers of each row's highest scores, in no order."""
    count = min(count, scores.shape[1])
    return np.argpartition(-scores, count - 1, axis=1)[:, :count]


def _told(nodes: np.ndarray, vectors: np.ndarray, count: int) -> list[tuple]:
    """For each node of a set, the most similar others."""
    scores = vectors @ vectors.T
    np.fill_diagonal(scores, -2)
    best = _best(scores, min(count, len(nodes) - 1))
    return [(n, ids.tobytes(), s.tobytes()) for n, ids, s in zip(
        nodes.tolist(), nodes[best], np.take_along_axis(scores, best, 1))]


_NEWS = "node long, ids binary, scores binary"


def _news(rows: list[tuple]) -> pa.RecordBatch:
    kinds = (pa.int64(), pa.binary(), pa.binary())
    columns = zip(*rows) if rows else ((), (), ())
    return pa.record_batch([pa.array(c, k) for c, k in zip(columns, kinds)],
                           names=["node", "ids", "scores"])


def _compare_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Compare rows that stand together in a sorted order."""
    for batch in batches:
        nodes = batch.column(0).to_numpy()
        rows: list[tuple] = []
        for i in range(0, len(nodes), BLOCK):
            part = nodes[i:i + BLOCK]
            if len(part) > 1:
                packed = batch.column(1).slice(i, BLOCK).to_pylist()
                rows += _told(part, _unpack(packed), DEGREE)
        yield _news(rows)


def _compare_neighbours(batches: Iterator[pa.RecordBatch]
                        ) -> Iterator[pa.RecordBatch]:
    """Compare the neighbours of each node, and the node, with each other."""
    for batch in batches:
        for i in range(0, len(batch), 500):
            rows: list[tuple] = []
            for near in batch.column(1).slice(i, 500):
                nodes = near.values.field(0).to_numpy()
                if len(nodes) > 1:
                    rows += _told(nodes, _unpack(near.values.field(1).to_pylist()),
                                  TOLD)
            yield _news(rows)


def _keep_best(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The best distinct neighbours among all that a node was told."""
    for batch in batches:
        out = []
        for told in batch.column(1):
            ids = np.frombuffer(b"".join(told.values.field(0).to_pylist()), np.int64)
            scores = np.frombuffer(b"".join(told.values.field(1).to_pylist()),
                                   np.float32)
            ids, first = np.unique(ids, return_index=True)
            out.append(ids[np.argsort(-scores[first], kind="stable")[:DEGREE]])
        yield pa.record_batch([batch.column(0), pa.array(out, pa.list_(pa.int64()))],
                              names=["node", "near"])


def _graph(told: DataFrame, name: str) -> DataFrame:
    gathered = told.groupBy("node").agg(F.collect_list(F.struct("ids", "scores"))
                                        .alias("told"))
    return materialize(gathered.mapInArrow(_keep_best, "node long, near array<long>"),
                       name)


def _surroundings(graph: DataFrame, vectors: DataFrame) -> DataFrame:
    """Each node with the vectors of itself, its neighbours, and as many
    nodes that it is a neighbour of, picked at random."""
    links = graph.select("node", F.explode("near").alias("other"))
    order = Window.partitionBy("node").orderBy(F.xxhash64("node", "other"), "other")
    back = (links.select(F.col("other").alias("node"), F.col("node").alias("other"))
            .withColumn("r", F.row_number().over(order))
            .where(F.col("r") <= DEGREE).drop("r"))
    own = vectors.select("node", F.col("node").alias("other"))
    return (links.union(back).union(own).distinct()
            .join(vectors.select(F.col("node").alias("other"), "packed"), "other")
            .groupBy("node").agg(F.collect_list(F.struct("other", "packed"))
                                 .alias("near")))


def neighbour_graph(vectors: DataFrame) -> DataFrame:
    """NN-descent over stored ``node, packed, places``: every node's
    surroundings (``near``: nodes with their vectors)."""
    orders = vectors.select("node", "packed", F.posexplode("places")
                            .alias("order", "place"))
    told = (orders.repartitionByRange("order", "place")
            .sortWithinPartitions("order", "place", "node").select("node", "packed")
            .mapInArrow(_compare_blocks, _NEWS))
    graph = _graph(told, "first_graph")
    for _ in range(ROUNDS):
        near = _surroundings(graph, vectors)
        graph = _graph(near.mapInArrow(_compare_neighbours, _NEWS), "graph")
    return materialize(_surroundings(graph, vectors), "surroundings")



def _expand(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Score the surroundings of a node against a query."""
    for batch in batches:
        ids, scores = [], []
        for packed, near in zip(batch.column(1).to_pylist(), batch.column(2)):
            ids.append(near.values.field(0).to_numpy())
            scores.append(_unpack(near.values.field(1).to_pylist())
                          @ _unpack([packed])[0])
        yield pa.record_batch([batch.column(0), pa.array(ids, pa.list_(pa.int64())),
                               pa.array(scores, pa.list_(pa.float32()))],
                              names=["query", "ids", "scores"])


def _advance(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Merge what a query has found; expanded nodes are those it held or
    opened before.  Keeps the best and opens the next of them."""
    for batch in batches:
        rows = []
        for query, packed, ids, scores, done, found in zip(
                *(batch.column(i) for i in range(6))):
            done = np.array(done.as_py() or [], np.int64)
            parts = [(ids.values.to_numpy(), scores.values.to_numpy())]
            if found.values is not None and len(found.values):
                parts.append((found.values.field(0).flatten().to_numpy(),
                              found.values.field(1).flatten().to_numpy()))
            all_ids, all_scores = (np.concatenate(x) for x in zip(*parts))
            all_ids, first = np.unique(all_ids, return_index=True)
            best = np.argsort(-all_scores[first], kind="stable")[:BEAM]
            all_ids, all_scores = all_ids[best], all_scores[first][best]
            opened = all_ids[~np.isin(all_ids, done)][:STEP]
            rows.append((query.as_py(), packed.as_py(), all_ids, all_scores,
                         np.concatenate([done, opened]), opened))
        kinds = (pa.int64(), pa.binary(), pa.list_(pa.int64()),
                 pa.list_(pa.float32()), pa.list_(pa.int64()), pa.list_(pa.int64()))
        columns = list(zip(*rows)) or [()] * 6
        yield pa.record_batch(
            [pa.array(c, k) for c, k in zip(columns, kinds)],
            names=["query", "packed", "ids", "scores", "done", "open"])


def search(graph: DataFrame, queries: DataFrame) -> DataFrame:
    """Greedy search from each query's own node: ``query, ids``, the best
    nodes found, most similar first."""
    kind = ("query long, packed binary, ids array<long>, scores array<float>, "
            "done array<long>, open array<long>")
    start = queries.select(
        F.col("node").alias("query"), "packed", F.array("node").alias("ids"),
        F.array(F.lit(1.0).cast("float")).alias("scores"),
        F.array("node").alias("done"), F.array("node").alias("open"))
    state = materialize(start, "search")
    while state.where(F.size("open") > 0).limit(1).count():
        steps = state.select("query", "packed", F.explode("open").alias("node"))
        found = (steps.join(graph, "node").select("query", "packed", "near")
                 .mapInArrow(_expand, "query long, ids array<long>, scores array<float>")
                 .groupBy("query").agg(F.collect_list(F.struct("ids", "scores"))
                                       .alias("found")))
        state = materialize(
            state.join(found, "query", "left")
            .select("query", "packed", "ids", "scores", "done", "found")
            .mapInArrow(_advance, kind), "search")
    return state.select("query", "ids")


def nearest(table: DataFrame, is_query: Column, k: int = 5) -> DataFrame:
    """The ``k`` most similar other rows of each query row.

    ``table`` has ``vec_id`` and ``embedding``; ``is_query`` picks rows by
    ``vec_id``.  Similarity is the cosine.  Returns ``query_id, rank, vec_id,
    score``, nearest first, ties to the smaller id; all others if there are
    fewer than ``k``.  Rows that :func:`usable_vectors` leaves out take no
    part.  Rows with the same id and vector count once.
    """
    rows = materialize(usable_vectors(table).distinct(), "vectors")
    nodes = materialize(rows.groupBy("vector").agg(F.min("vec_id").alias("node")),
                        "nodes")
    packed = materialize(nodes.select("node", "vector").mapInArrow(
        _round_vectors, "node long, packed binary, places array<long>"), "packed")
    first = Window.partitionBy("vector").orderBy("vec_id")
    # A query wants k others: of equal vectors, its own and k more suffice.
    members = materialize(
        rows.withColumn("r", F.row_number().over(first)).where(F.col("r") <= k + 1)
        .join(nodes, "vector").select("node", "vec_id", "vector"), "members")
    asked = materialize(rows.where(is_query).join(nodes, "vector").select(
        F.col("vec_id").alias("query_id"), F.col("vector").alias("query_vector"),
        F.col("node").alias("query")), "queries")
    found = search(neighbour_graph(packed), packed.join(
        asked.select(F.col("query").alias("node")), "node", "left_semi"))
    near = found.select("query", F.explode(F.slice("ids", 1, RESCORED * k + 1))
                        .alias("node"))
    scored = (asked.join(near, "query").join(members, "node")
              .where("vec_id <> query_id")
              .select("query_id", "vec_id",
                      cosine(F.col("query_vector"), F.col("vector")).alias("score")))
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return (scored.withColumn("rank", F.row_number().over(order))
            .where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score"))


def nearest_vectors_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """The five nearest vectors of every fiftieth embedding."""
    return nearest(read_table(spark, data_dir, "embeddings"),
                   F.col("vec_id") % 50 == 0)
