"""Helpers shared by the corpus operators."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from saldo.session import materialize, passing_tables

__all__ = ["bind", "materialize", "packed", "passing_tables", "ranked", "unpacked", "words"]

# Words are runs of anything but space, tab, line feed, vertical tab, form
# feed and carriage return.
SPACE = "[\\x20\\x09-\\x0D]+"


def bind(value: Column, body: Callable[[Column], Column]) -> Column:
    """``body(value)`` with ``value`` computed once, however often the body
    refers to it, also from inside other lambda functions."""
    return F.transform(F.array(value), body)[0]


def words(text: Column) -> Column:
    """The words of a text in order; none for a null."""
    return F.array_remove(F.split(F.coalesce(text, F.lit("")), SPACE), "")


def packed(df: DataFrame, *columns: str) -> DataFrame:
    """The named columns beside the whole row in a struct ``__row``, so that
    columns added later can't clash with the table's own."""
    row = F.struct(*[F.col(f"`{c}`") for c in df.columns]).alias("__row")
    return df.select(*columns, row)


def unpacked(df: DataFrame) -> DataFrame:
    """The rows that :func:`packed` put away."""
    return df.select("__row.*")


def ranked(df: DataFrame, group: list[str], order: list[str],
           name: str = "rank") -> DataFrame:
    """Add each row's rank (from 0) within its group, in the given order.

    A window per group would gather a large group in one task.  Here the
    rows are spread by ranges of (group, order) and written, so that a group
    may span many tasks; each row adds its rank inside its range to the size
    of the group's earlier ranges.  Ranks do not depend on the ranges as
    long as the order tells rows apart.  Nulls form a group of their own.
    """
    spread = materialize(
        df.repartitionByRange(*group, *order)
        .withColumn("__range", F.spark_partition_id()), "ranges")
    sizes = spread.groupBy(*group, "__range").agg(
        F.count(F.lit(1)).alias("__n"))
    earlier = Window.partitionBy(*group).orderBy("__range").rowsBetween(
        Window.unboundedPreceding, -1)
    sizes = materialize(sizes.select(
        *group, "__range",
        F.coalesce(F.sum("__n").over(earlier), F.lit(0)).alias("__before")),
        "range_offsets")
    within = Window.partitionBy("__range", *group).orderBy(*order)
    local = spread.withColumn("__r", F.row_number().over(within) - 1).alias("l")
    same = F.col("l.__range") == F.col("s.__range")
    for c in group:
        same = same & F.col(f"l.{c}").eqNullSafe(F.col(f"s.{c}"))
    return (local.join(sizes.alias("s"), same)
            .select(*[F.col(f"l.{c}") for c in df.columns],
                    (F.col("l.__r") + F.col("s.__before")).cast("long")
                    .alias(name)))
