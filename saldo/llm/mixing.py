"""Mixing of sources to target weights by systematic sampling.

Every source gets a share of all words.  Its documents are lined up, each
advancing a running sum by its expected number of copies; a document is
emitted once for each whole number that the sum, started at one random
offset, crosses on it.  Lining documents up by size keeps the words taken
close to the target.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from saldo.llm.common import (materialize, packed, passing_tables, ranked, unpacked,
                              words)
from saldo.tables import read_table

WEIGHTS = (1, 2, 3)
MAX_REPEATS = 3


def source_targets(sources: DataFrame, weights: tuple[int, ...] = WEIGHTS,
                   max_repeats: int = MAX_REPEATS) -> DataFrame:
    """Add ``target`` to a stored table of ``source, source_size``.

    Sources in order of their names by code point, null last, have the
    weights in turn and share the total size by weight.  No target exceeds
    ``max_repeats`` times its source's size; what is left over goes to the
    others by weight, until all fit.  Each round of that is one small
    aggregate over the sources.
    """
    listed = ranked(sources.withColumn("unnamed", F.col("source").isNull()),
                    [], ["unnamed", "source"], "place")
    turn = F.get(F.array(*map(F.lit, weights)),
                 (F.col("place") % len(weights)).cast("int"))
    table = materialize(listed.select(
        "source", "source_size", turn.cast("double").alias("weight"),
        (F.col("source_size") * max_repeats).cast("double").alias("most")),
        "source_weights")
    total = table.agg(F.sum("source_size")).first()[0] or 0
    level, fitting = 0.0, -1
    while True:
        full = F.col("most") < level * F.col("weight")
        taken, weight, count = table.agg(
            F.sum(F.when(full, F.col("most")).otherwise(0.0)),
            F.sum(F.when(full, 0.0).otherwise(F.col("weight"))),
            F.sum(full.cast("long"))).first()
        if not weight or count == fitting:
            break
        level, fitting = (total - taken) / weight, count
    return table.select("source", "source_size", F.least(
        "most", level * F.col("weight")).alias("target"))


def _copies(rank: Column, rate: Column, offset: Column) -> Column:
    """Whole numbers crossed by a running sum of ``rate`` per row."""
    return (F.floor((rank + 1) * rate + offset)
            - F.floor(rank * rate + offset)).cast("long")


def mix(docs: DataFrame, weights: tuple[int, ...] = WEIGHTS,
        max_repeats: int = MAX_REPEATS, seed: int = 0) -> DataFrame:
    """How often each document enters the mix.

    Returns ``doc_id, source, size, source_size, target, copies``, one row
    per row of ``docs``.  The size is the number of words; a null text has
    none.  Documents without a source form a source of their own.  Reruns
    with the same seed agree.
    """
    sized = materialize(docs.select(
        "doc_id", "source", F.size(words(F.col("text"))).cast("long").alias("size"),
        F.xxhash64(F.lit(seed), "doc_id").alias("order")), "sizes")
    sources = materialize(sized.groupBy("source").agg(
        F.sum("size").alias("source_size")), "source_sizes")
    targets = materialize(source_targets(sources, weights, max_repeats).select(
        F.col("source").alias("name"), "source_size", "target"), "source_targets")
    lined_up = ranked(sized.withColumn("smaller", -F.col("size")), ["source"],
                      ["smaller", "order", "doc_id"])
    rate = F.when(F.col("source_size") > 0,
                  F.col("target") / F.col("source_size")).otherwise(0.0)
    offset = F.pmod(F.xxhash64(F.lit(seed), F.lit("offset"), "source"),
                    F.lit(1 << 20)) / (1 << 20)
    return (lined_up.join(targets, F.col("source").eqNullSafe(F.col("name")))
            .select("doc_id", "source", "size", "source_size", "target",
                    _copies(F.col("rank"), rate, offset).alias("copies")))


def repeat_to_targets(docs: DataFrame) -> DataFrame:
    """The mix itself: each document as often as it was drawn, with its own
    columns.  Rows that share an id and a source are all repeated as often as
    the one of them that was drawn most."""
    with passing_tables(docs.sparkSession):
        drawn = materialize(
            mix(docs).where("copies > 0").groupBy("doc_id", "source")
            .agg(F.max("copies").alias("copies"))
            .select(F.col("doc_id").alias("id"), F.col("source").alias("name"), "copies"),
            "drawn", keep=True)
    # The drawn documents grow with the corpus, so they are never broadcast.
    rows = packed(docs, "doc_id", "source").join(
        drawn.hint("merge"), F.col("doc_id").eqNullSafe(F.col("id"))
        & F.col("source").eqNullSafe(F.col("name")))
    return unpacked(rows.withColumn("copy", F.explode(
        F.sequence(F.lit(1).cast("long"), "copies"))))


def source_mix_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """Words that the mix takes from each document, against the targets."""
    return mix(read_table(spark, data_dir, "documents")).select(
        "doc_id", "size", "source_size", "target",
        (F.col("copies") * F.col("size")).alias("taken"))
