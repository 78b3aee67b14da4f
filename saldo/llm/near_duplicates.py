"""Near-duplicate documents: a forest of sorted MinHash signatures.

Each document is the set of its distinct word shingles.  Its signature is
sorted in several orders, each starting at another place of the signature.
In every order, the rows next to a document are those that share the longest
prefix with it, so a crowded region is searched at greater depth than a
sparse one.  The most similar neighbour on either side becomes a candidate
link.  Links are confirmed on the full shingle sets; linked documents form
groups, transitively.

Candidate links also join documents into families.  Regions that hold several
families are compared in full, so that a family is whole even where it is
larger than what neighbours can see.  Inside a family, documents of different
groups are compared on their full sets until no link is left to find.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from saldo.llm.common import materialize, packed, passing_tables, unpacked
from saldo.llm.shingles import Shingler, mixed
from saldo.operators.graph import components_of_pairs, merged_components
from saldo.tables import read_table

HASHES = 96       # signature length; one byte of each minimum is kept
ORDERS = 24       # sorted orders, each starting HASHES / ORDERS further on
MIN_PREFIX = 3    # hashes that neighbours must share at least
NEIGHBOURS = 16   # rows looked at on either side in each order
CROWD = 1000      # families of this size are first compared with their hubs
BLOCK = 1 << 25   # bytes of documents that a task compares with each other
ROW = 2048        # bytes that a document counts for besides its own
# An estimate of the similarity strays by about 0.04; candidates may lie this
# much under the threshold.
SLACK = 0.18

_SKETCH = ("doc_id long, n_shingles long, set_a long, set_b long, "
           "signature binary")


def _sketches(width: int):
    """Per document: set size, two checksums of the set and a signature."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        shingler = Shingler(width)
        factors = mixed(np.arange(1, HASHES + 1, dtype=np.uint64)) | np.uint64(1)
        shifts = mixed(np.arange(HASHES + 1, 2 * HASHES + 1, dtype=np.uint64))
        for batch in batches:
            n = len(batch)
            sizes = np.zeros(n, np.int64)
            sums = np.zeros((2, n), np.uint64)
            signature = np.zeros((n, HASHES), np.uint8)
            for i, sets in shingler.pieces(batch.column(1)):
                own = np.array([len(s) for s in sets])
                sizes[i:i + len(sets)] = own
                full = i + np.flatnonzero(own)
                if not len(full):
                    continue
                values = np.concatenate(sets)
                starts = (np.cumsum(own) - own)[own > 0]
                sums[0, full] = np.add.reduceat(values, starts)
                sums[1, full] = np.add.reduceat(mixed(values ^ shifts[0]), starts)
                for k in range(HASHES):
                    least = np.minimum.reduceat(values * factors[k] + shifts[k], starts)
                    signature[full, k] = (least >> np.uint64(32)).astype(np.uint8)
            yield pa.record_batch([
                batch.column(0), pa.array(sizes), pa.array(sums[0].view(np.int64)),
                pa.array(sums[1].view(np.int64)),
                pa.array([row.tobytes() for row in signature], pa.binary())],
                names=["doc_id", "n_shingles", "set_a", "set_b", "signature"])
    return run


def _least_equal(percent: int) -> float:
    """Equal hashes that a candidate link needs."""
    estimate = percent / 100 - SLACK
    return HASHES * (estimate + (1 - estimate) / 256)


def _sorted_neighbours(least: float):
    """Links between rows that are near each other in sorted order.

    Takes rows ``tree, signature, doc_id`` in order.  Each row is linked to
    the neighbour with the same prefix and the most equal hashes on each side.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held = None
        for batch in batches:
            tree, ids = (batch.column(i).to_numpy(zero_copy_only=False)
                         for i in (0, 2))
            sig = np.frombuffer(b"".join(batch.column(1).to_pylist()), np.uint8)
            rows = tree, sig.reshape(-1, HASHES), ids
            if held is not None:
                rows = tuple(np.concatenate(x) for x in zip(held, rows))
            tree, sig, ids = rows
            held = tuple(x[-NEIGHBOURS:] for x in rows)
            n = len(ids)
            best = np.zeros((2, n), np.int64)
            partner = np.zeros((2, n), np.int64)
            for step in range(1, min(NEIGHBOURS, n - 1) + 1):
                a = np.flatnonzero(
                    (tree[:-step] == tree[step:])
                    & (sig[:-step, :MIN_PREFIX] == sig[step:, :MIN_PREFIX]).all(1))
                b = a + step
                equal = np.count_nonzero(sig[a] == sig[b], axis=1)
                for side, x, y in ((0, a, b), (1, b, a)):
                    more = equal > best[side, x]
                    best[side, x[more]] = equal[more]
                    partner[side, x[more]] = y[more]
            side, x = np.nonzero(best >= least)
            if len(x):
                a, b, equal = x, partner[side, x], best[side, x]
                a, b = np.minimum(ids[a], ids[b]), np.maximum(ids[a], ids[b])
                # Both ends often pick the same link, and so do several orders.
                order = np.lexsort((b, a))
                a, b, equal = a[order], b[order], equal[order]
                new = np.ones(len(a), bool)
                new[1:] = (a[1:] != a[:-1]) | (b[1:] != b[:-1])
                yield pa.record_batch([pa.array(x[new]) for x in (a, b, equal)],
                                      names=["a", "b", "equal"])
    return run


def _candidates(distinct: DataFrame, percent: int) -> DataFrame:
    """Links ``a, b, equal`` found in the sorted orders of the signatures of
    ``first_id, signature``."""
    turned = F.substring(F.concat("signature", "signature"),
                         F.col("tree") * (HASHES // ORDERS) + 1, F.lit(HASHES))
    rows = (distinct.select(
        F.explode(F.sequence(F.lit(0), F.lit(ORDERS - 1))).alias("tree"),
        "signature", "first_id").withColumn("signature", turned))
    return (rows.repartitionByRange("tree", "signature")
            .sortWithinPartitions("tree", "signature", "first_id")
            .mapInArrow(_sorted_neighbours(_least_equal(percent)),
                        "a long, b long, equal long")
            .where("a < b").groupBy("a", "b").agg(F.max("equal").alias("equal")))


def _shingle_sets(width: int):
    """Per document: its sorted shingle hashes as bytes."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        shingler = Shingler(width)
        for batch in batches:
            for i, sets in shingler.pieces(batch.column(1)):
                yield pa.record_batch(
                    [batch.column(0).slice(i, len(sets)),
                     pa.array([s.tobytes() for s in sets], pa.binary())],
                    names=["doc_id", "shingles"])
    return run


def _similar(threshold_percent: int):
    """The first two columns of the rows whose sets, in the next two, reach the
    threshold."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            keep = np.zeros(len(batch), bool)
            for i, (x, y) in enumerate(zip(batch.column(2), batch.column(3))):
                x, y = (np.frombuffer(v.as_buffer(), np.uint64) for v in (x, y))
                both = len(np.intersect1d(x, y, assume_unique=True))
                keep[i] = 100 * both >= threshold_percent * (len(x) + len(y) - both)
            yield batch.select([0, 1]).filter(pa.array(keep))
    return run


def _confirmed(pairs: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """The pairs ``a, b`` that are similar by their full sets."""
    left = sets.select(F.col("doc_id").alias("a"), F.col("shingles").alias("x"))
    right = sets.select(F.col("doc_id").alias("b"), F.col("shingles").alias("y"))
    both = pairs.select("a", "b").join(left, "a").join(right, "b")
    return both.select("a", "b", "x", "y").mapInArrow(
        _similar(percent), "a long, b long")


def _alike(least: float):
    """Rows whose signatures have enough hashes in common with a row's."""
    def prepared(values: list[bytes]):
        signatures = np.frombuffer(b"".join(values), np.uint8).reshape(-1, HASHES)
        return lambda x: np.count_nonzero(signatures == signatures[x], axis=1) >= least
    return prepared


def _overlapping(percent: int):
    """Rows whose full sets are similar to a row's."""
    def prepared(values: list[bytes]):
        sizes = np.array([len(v) // 8 for v in values])
        starts = np.cumsum(sizes) - sizes
        distinct, codes = np.unique(np.frombuffer(b"".join(values), np.uint64),
                                    return_inverse=True)
        own = np.zeros(len(distinct), np.int32)

        def similar(x: int) -> np.ndarray:
            mine = codes[starts[x]:starts[x] + sizes[x]]
            own[mine] = 1
            both = np.add.reduceat(own[codes], starts).astype(np.int64)
            own[mine] = 0
            return 100 * both >= percent * (sizes + sizes[x] - both)
        return similar
    return prepared


def _joining_links(prepared):
    """Groups of a block that links join, each with the least one it is joined to.

    Every row outside the largest group is compared with all rows, unless
    links found before have joined it to that group.
    """
    def run(block: pa.Table) -> pa.Table:
        block = block.sort_by("id")
        names, own = np.unique(block["group"].to_numpy(), return_inverse=True)
        group = own.copy()
        similar = prepared(block["value"].to_pylist())
        main = int(np.argmax(group == np.bincount(group).argmax()))
        for x in np.flatnonzero(group != group[main]):
            if group[x] == group[main]:
                continue
            joined = np.unique(group[similar(x) & (group != group[x])])
            if len(joined):
                group[np.isin(group, joined)] = group[x]
        least = np.full(len(names), len(names))
        np.minimum.at(least, group, own)
        to = np.arange(len(names))
        to[own] = least[group]
        moved = np.flatnonzero(to != np.arange(len(names)))
        return pa.table({"a": names[to[moved]], "b": names[moved]})
    return run


def _links_between_groups(rows: DataFrame, prepared) -> DataFrame:
    """Pairs ``a, b`` of groups of a cell that links join, from a full comparison.

    ``rows`` (a stored table) holds ``cell, group, id, value``.  Rows of a
    cell's largest group are not compared with each other.  A large cell is
    cut into blocks so that each other row still meets every row in one.
    """
    weight = F.octet_length("value") + ROW
    blocks = lambda size: F.ceil(size / BLOCK).cast("int")
    cells = (rows.groupBy("cell", "group").agg(F.sum(weight).alias("size"))
             .groupBy("cell").agg(F.sum("size").alias("all"),
                                  F.max(F.struct("size", "group")).alias("main"))
             .where("main.size < all")
             .select("cell", F.col("main.group").alias("main"),
                     blocks(F.col("all")).alias("n_all"),
                     blocks(F.col("all") - F.col("main.size")).alias("n_other")))
    place = lambda n: F.pmod(F.xxhash64("id"), F.col(n)).cast("int")
    key = lambda i, j: F.struct(i.alias("i"), j.alias("j"))
    numbers = lambda n: F.sequence(F.lit(0), F.col(n) - 1)
    as_any = F.transform(numbers("n_other"), lambda i: key(i, place("n_all")))
    as_other = F.transform(numbers("n_all"), lambda j: key(place("n_other"), j))
    keys = F.when(F.col("group") == F.col("main"), as_any).otherwise(
        F.array_union(as_any, as_other))
    return (rows.join(cells, "cell")
            .select("cell", F.explode(keys).alias("key"), "group", "id", "value")
            .groupBy("cell", "key.i", "key.j")
            .applyInArrow(_joining_links(prepared), "a long, b long"))


def _families(distinct: DataFrame, links: DataFrame, percent: int) -> DataFrame:
    """``node, family`` of all documents with a candidate link.

    Similar documents share the start of at least one order.  Documents that
    do, but that candidate links don't connect, are compared in full.
    """
    near = materialize(components_of_pairs(links), "near_links")
    start = F.substring("signature", F.col("tree") * (HASHES // ORDERS) + 1,
                        F.lit(MIN_PREFIX))
    rows = (distinct.join(near, F.col("first_id") == F.col("node"), "left")
            .select(F.explode(F.sequence(F.lit(0), F.lit(ORDERS - 1))).alias("tree"),
                    F.coalesce("component", "first_id").alias("group"),
                    F.col("first_id").alias("id"), "signature")
            .withColumn("cell", F.xxhash64("tree", start)))
    # Two rows alone have been compared as neighbours.
    mixed_cells = materialize(
        rows.groupBy("cell").agg(F.count(F.lit(1)).alias("n"), F.min("group").alias("g"),
                                 F.max("group").alias("h"))
        .where("n > 2 and g < h").select("cell"), "mixed_cells")
    rows = materialize(rows.join(mixed_cells, "cell", "left_semi").select(
        "cell", "group", "id", F.col("signature").alias("value")), "mixed_regions")
    more = _links_between_groups(rows, _alike(_least_equal(percent)))
    return materialize(merged_components(near, more)
                       .withColumnRenamed("component", "family"), "families")


def _split_families(members: DataFrame, least: int) -> DataFrame:
    """The members of the families with at least ``least`` documents that are
    still in several groups."""
    split = (members.groupBy("family").agg(
        F.count(F.lit(1)).alias("n"), F.min("component").alias("g"),
        F.max("component").alias("h"))
        .where((F.col("n") >= least) & (F.col("g") < F.col("h"))).select("family"))
    return materialize(members.join(split, "family", "left_semi"), "split_families")


def _groups(families: DataFrame, links: DataFrame, sets: DataFrame,
            percent: int) -> DataFrame:
    """``node, component`` of the documents of all families, from the confirmed
    ``links`` and those that are left to find.

    In a crowd, many copies resemble one document but not each other.  That
    document has the most links, so all others are compared with it first,
    then with the next, as long as this joins groups.  What is left in
    different groups is compared in full.
    """
    degree = (links.select(F.explode(F.array("a", "b")).alias("node"))
              .groupBy("node").agg(F.count(F.lit(1)).alias("degree")))
    members = materialize(
        families.join(components_of_pairs(links), "node", "left").join(degree, "node", "left")
        .select("family", F.coalesce("component", "node").alias("component"), "node",
                "degree"), "members")
    sets = sets.withColumnRenamed("doc_id", "node")
    while not (crowds := _split_families(members, CROWD)).isEmpty():
        hubs = materialize(
            crowds.where("degree is not null").groupBy("family")
            .agg(F.max(F.struct("degree", "node", "component")).alias("hub"))
            .select("family", "hub.node", F.col("hub.component").alias("own")), "hubs")
        hub_sets = materialize(hubs.join(sets, "node").select(
            "family", F.col("shingles").alias("y")), "hub_sets")
        found = materialize(
            crowds.join(hubs.select("family", "own"), "family").where("component <> own")
            .join(sets, "node").join(hub_sets, "family")
            .select("component", "own", "shingles", "y")
            .mapInArrow(_similar(percent), "a long, b long"), "hub_links")
        if found.isEmpty():
            break
        # Every group found is joined to that of its family's hub.
        least = found.groupBy("b").agg(F.least(F.min("a"), "b").alias("to"))
        to = (found.join(least, "b").select(F.col("a").alias("component"), "to")
              .union(least.select("b", "to")).distinct())
        tried = hubs.select(F.col("node").alias("hub"))
        members = materialize(
            members.join(to, "component", "left").join(tried, F.col("node") == F.col("hub"), "left")
            .select("family", F.coalesce("to", "component").alias("component"), "node",
                    F.when(F.col("hub").isNull(), F.col("degree")).alias("degree")), "members")
    # Two documents alone have been compared as candidates.
    rows = materialize(_split_families(members, 3).join(sets, "node").select(
        F.col("family").alias("cell"), F.col("component").alias("group"),
        F.col("node").alias("id"), F.col("shingles").alias("value")), "split_sets")
    return merged_components(members.select("node", "component"),
                             _links_between_groups(rows, _overlapping(percent)))


def _components(docs: DataFrame, width: int, similarity_percent: int) -> DataFrame:
    """``doc_id, n_shingles, component_id`` of every document."""
    sketches = materialize(
        docs.select(F.col("doc_id").cast("long"), "text")
        .mapInArrow(_sketches(width), _SKETCH), "sketches")
    known = sketches.where("doc_id is not null and n_shingles > 0")
    distinct = materialize(
        known.groupBy("set_a", "set_b", "n_shingles")
        .agg(F.min("doc_id").alias("first_id"),
             F.first("signature").alias("signature")), "distinct_sets")

    links = materialize(_candidates(distinct, similarity_percent), "candidate_links")
    families = _families(distinct, links, similarity_percent)

    ends = links.select("a", "b", "equal").union(links.select("b", "a", "equal"))
    wanted = families.select(F.col("node").alias("doc_id"))
    texts = docs.select(F.col("doc_id").cast("long"), "text")
    sets = materialize(texts.join(wanted, "doc_id", "left_semi")
                       .mapInArrow(_shingle_sets(width),
                                   "doc_id long, shingles binary")
                       .dropDuplicates(["doc_id"]), "linked_sets")
    nearest = (ends.groupBy("a").agg(F.max(F.struct(
        "equal", (-F.col("b")).alias("b"))).alias("best"))
        .select("a", (-F.col("best.b")).alias("b")))
    nearest = nearest.select(F.least("a", "b").alias("a"),
                             F.greatest("a", "b").alias("b")).distinct()
    sure = materialize(_confirmed(nearest, sets, similarity_percent), "links")

    joined = _groups(families, sure, sets, similarity_percent)

    component = distinct.join(joined, F.col("first_id") == F.col("node"), "left")
    component = component.select(
        F.col("set_a").alias("a"), F.col("set_b").alias("b"),
        F.col("n_shingles").alias("n"),
        F.coalesce("component", "first_id").alias("component_id"))
    same = ((F.col("set_a") == F.col("a")) & (F.col("set_b") == F.col("b"))
            & (F.col("n_shingles") == F.col("n")) & F.col("doc_id").isNotNull())
    return (sketches.drop("signature").join(component, same, "left")
            .select("doc_id", "n_shingles",
                    F.coalesce("component_id", "doc_id").alias("component_id")))


def near_duplicate_groups(docs: DataFrame, width: int = 5,
                          similarity_percent: int = 80) -> DataFrame:
    """Every document with its group of near-duplicates.

    ``docs`` has an integer ``doc_id`` and a ``text``.  Two documents are
    linked if the Jaccard similarity of their sets of ``width``-word
    shingles reaches ``similarity_percent``; A-Z count as a-z.  Returns
    ``doc_id, n_shingles, component_id, kept``: the component is the least
    id reachable over links, and that document is the one kept.  Texts
    without a word (or null) have no shingles and stand alone.  A row
    without an id belongs to no group and is kept.  Rows with the same id
    count as one document if their sets are equal.

    Documents with equal sets are reduced to the least id before the search,
    so groups of exact copies cost one row each.  Each document is first
    checked against its most similar candidate; others of its family are only
    checked where they would join different groups.
    """
    with passing_tables(docs.sparkSession):
        groups = materialize(_components(docs, width, similarity_percent),
                             "near_duplicates", keep=True)
    return groups.withColumn("kept", F.coalesce(
        F.col("doc_id") == F.col("component_id"), F.lit(True)))


def keep_one_of_each_group(docs: DataFrame) -> DataFrame:
    """The documents without near-duplicates, with their own columns.

    Of each group, the document with the least id stays, once.  Documents
    without words or without an id stay.
    """
    dropped = materialize(near_duplicate_groups(docs).where("not kept")
                          .select(F.col("doc_id").alias("gone")).distinct(),
                          "dropped_ids")
    rows = packed(docs, "doc_id").join(
        dropped.hint("merge"), F.col("doc_id") == F.col("gone"), "left_anti")
    return unpacked(rows)


def near_duplicates_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """Groups of documents that share four fifths of their four-word shingles."""
    docs = read_table(spark, data_dir, "documents")
    return near_duplicate_groups(docs, width=4)
