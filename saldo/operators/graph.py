"""Connected components of a graph, in few rounds even for long chains."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from saldo.session import checkpoint_root


def _both_ways(edges: DataFrame) -> DataFrame:
    """Every edge ``a, b`` from either end."""
    ends = F.array(F.struct("a", "b"), F.struct(F.col("b").alias("a"), F.col("a").alias("b")))
    return edges.select(F.explode(ends).alias("e")).select("e.*")


def _has_chains(edges: DataFrame) -> bool:
    """Whether any node has a lesser neighbour and another one besides."""
    return bool(_both_ways(edges).groupBy("a")
                .agg(F.min("b").alias("m"), F.max("b").alias("n"))
                .agg(F.bool_or(F.expr("m < a and m < n"))).first()[0])


def components_of_pairs(pairs: DataFrame) -> DataFrame:
    """Components of the undirected graph given by the pairs ``a, b``.

    Returns ``node, component`` for every node that occurs in a pair, where
    the component is the least node in it.  A pair of a node with itself
    adds the node alone; pairs with a null are ignored.

    Large-star and small-star steps alternate until every node is linked to
    its component's least node only: the first links each node's larger
    neighbours to its least neighbour, the second does so for the smaller
    ones.  Both are a map-side combined minimum and an equi-join, the edge
    count never grows, and the rounds grow with the logarithm of a chain's
    length, not with the length.  Edges are checkpointed each round to the
    session's checkpoint folder.
    """
    checkpoint_root(pairs.sparkSession)
    known = pairs.select("a", "b").where("a is not null and b is not null")
    edges = known.select(F.greatest("a", "b").alias("a"),
                         F.least("a", "b").alias("b")).distinct()
    edges = edges.checkpoint(eager=True)
    alone = edges.where("a = b").select(F.col("a").alias("node"), F.col("b").alias("component"))
    edges = edges.where("a > b")
    while _has_chains(edges):
        both = _both_ways(edges)
        least = both.groupBy("a").agg(F.min("b").alias("m"))
        large = (both.join(least, "a").where("b > a")
                 .select(F.col("b").alias("a"), F.least("a", "m").alias("b"))
                 .distinct())
        least = large.groupBy("a").agg(F.min("b").alias("m"))
        small = (large.join(least, "a")
                 .select(F.explode(F.array(
                     F.struct("a", F.col("m").alias("b")),
                     F.struct(F.col("b").alias("a"), F.col("m").alias("b"))
                 )).alias("e")).select("e.*").where("a > b").distinct())
        edges = small.checkpoint(eager=True)
    return (_both_ways(edges).select(F.col("a").alias("node"), F.least("a", "b").alias("component"))
            .union(alone).groupBy("node").agg(F.min("component").alias("component")))


def merged_components(components: DataFrame, pairs: DataFrame) -> DataFrame:
    """``node, component`` after the components in ``pairs`` have been joined.

    The pairs ``a, b`` name components by their least node, as
    :func:`components_of_pairs` does, so only a graph of components is
    searched.  A node that only occurs in a pair is a component of its own.
    """
    joined = components_of_pairs(pairs)
    to = joined.select(F.col("node").alias("component"), F.col("component").alias("to"))
    return (components.join(to, "component", "left")
            .select("node", F.coalesce("to", "component").alias("component"))
            .union(joined).distinct())


def connected_components(edges: DataFrame) -> DataFrame:
    """Components of the graph whose nodes share links.

    ``edges`` holds ``node`` (orderable) and ``link`` (any key); two nodes
    are connected when they share a link, transitively.  Returns ``node,
    component`` where the component is the least node in it.  Each node is
    paired with the least node sharing its link, so a link shared by very
    many nodes costs one pair per node.
    """
    edges = edges.select("node", "link")
    least = edges.groupBy("link").agg(F.min("node").alias("b"))
    return components_of_pairs(edges.join(least, "link")
                               .select(F.col("node").alias("a"), "b"))
