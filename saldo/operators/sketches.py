"""Approximate building blocks: distinct-count sketches and Bloom filters."""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# lgConfigK 14: relative standard error about 0.8%; small sets stay exact
# (the sketch keeps a plain list of hashes until it fills).
HLL_LG_K = 14
# About this many members share a Bloom filter.
MEMBERS_PER_FILTER = 1024


def distinct_sketch(c: Column | str, lg_k: int = HLL_LG_K) -> Column:
    """Aggregate: an HLL sketch of the non-null values of ``c``."""
    return F.hll_sketch_agg(F.col(c) if isinstance(c, str) else c, lg_k)


def sketch_union(c: Column | str, lg_k: int = HLL_LG_K) -> Column:
    """Aggregate: union of HLL sketches."""
    return F.hll_union_agg(F.col(c) if isinstance(c, str) else c, True)


def sketch_estimate(c: Column | str) -> Column:
    return F.hll_sketch_estimate(F.col(c) if isinstance(c, str) else c) \
        .cast("double")


def bloom_parameters(n: int, fpp: float) -> tuple[int, int]:
    """Bits and hash count of a Bloom filter for ``n`` items at ``fpp``."""
    n = max(n, 1)
    bits = int(math.ceil(-n * math.log(fpp) / (math.log(2) ** 2)))
    bits = max(64, ((bits + 63) // 64) * 64)
    k = max(1, int(round(bits / n * math.log(2))))
    return bits, k


def _positions(key: Column, bits: int, k: int) -> Column:
    return F.array(*[F.pmod(F.xxhash64(key, F.lit(i)), F.lit(bits))
                     for i in range(k)])


def _bit(p: Column) -> Column:
    """The 64-bit mask of position ``p`` within its word."""
    return F.call_function("shiftleft", F.lit(1).cast("long"),
                           (p % 64).cast("int"))


def _filter_number(key: Column, filters: int) -> Column:
    return F.pmod(F.xxhash64(key, F.lit("filter")), F.lit(filters))


def bloom_filters(members: DataFrame, key: str, filters: int, bits: int, k: int
                  ) -> DataFrame:
    """``filter_number, words``: Bloom filters that share the members out by
    hash, each an array of 64-bit words."""
    pos = members.select(_filter_number(F.col(key), filters).alias("filter_number"),
                         F.explode(_positions(F.col(key), bits, k)).alias("p"))
    words = pos.groupBy("filter_number", F.shiftright("p", 6).alias("at")).agg(
        F.bit_or(_bit(F.col("p"))).alias("word"))
    used = words.groupBy("filter_number").agg(F.map_from_entries(
        F.collect_list(F.struct("at", "word"))).alias("used"))
    places = F.sequence(F.lit(0).cast("long"), F.lit(bits // 64 - 1).cast("long"))
    return used.select("filter_number", F.transform(places, lambda i: F.coalesce(
        F.try_element_at("used", i), F.lit(0).cast("long"))).alias("words"))


def might_contain(words: Column, key: Column, bits: int, k: int) -> Column:
    """True when every hashed bit of ``key`` is set (no false negatives)."""
    return F.forall(_positions(key, bits, k), lambda p: F.get(
        words, F.shiftright(p, 6).cast("int")).bitwiseAND(_bit(p)) != 0)


def bloom_semi_join(df: DataFrame, col: str, members: DataFrame, key: str,
                    fpp: float = 1e-4) -> DataFrame:
    """Rows of ``df`` whose ``col`` is probably in ``members[key]``.

    No member row is ever missed; a non-member passes with probability about
    ``fpp``.  More members make more filters, not larger ones, so a row is
    tested at the same cost whatever their number.  Rows meet their filter in
    a join, which Spark broadcasts only while the filters are small.
    """
    ids = members.select(F.col(key).alias("__m")).where(
        F.col("__m").isNotNull()).distinct()
    filters = ids.count() // MEMBERS_PER_FILTER + 1
    # Hashing fills some filters above the mean.
    bits, k = bloom_parameters(MEMBERS_PER_FILTER * 5 // 4, fpp)
    table = bloom_filters(ids, "__m", filters, bits, k).select(
        F.col("filter_number").alias("__filter"), F.col("words").alias("__words"))
    rows = df.where(F.col(col).isNotNull())
    return (rows.join(table, _filter_number(F.col(col), filters) == F.col("__filter"))
            .where(might_contain(F.col("__words"), F.col(col), bits, k))
            .select(*df.columns))
