"""Keyed upserts that return a new snapshot with an action label."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def upsert_by_key(target: DataFrame, source: DataFrame, key: str,
                  value_cols: Sequence[str],
                  new_key_values: dict[str, Column] | None = None
                  ) -> DataFrame:
    """Merge ``source`` into ``target`` by ``key``.

    A key in both takes the source's values whole (nulls included): action
    ``reset``.  A key only in the target keeps its values: ``unchanged``.
    A key only in the source takes its values: ``create``; columns listed
    in ``new_key_values`` are then computed by the caller's expression
    (for example a fresh id).  Nothing is deleted.  Both inputs must hold
    one row per key.  The result is a full snapshot; write it apart from
    the table being read.
    """
    t = target.select(F.col(key).alias("__k"), F.lit(True).alias("__in_t"),
                      *[F.col(c).alias("t__" + c) for c in value_cols])
    s = source.select(F.col(key).alias("__sk"), F.lit(True).alias("__in_s"),
                      *[F.col(c).alias("s__" + c) for c in value_cols])
    j = t.join(s, t["__k"] == s["__sk"], "full_outer")
    in_s = F.coalesce(F.col("__in_s"), F.lit(False))
    in_t = F.coalesce(F.col("__in_t"), F.lit(False))
    action = (F.when(in_s & in_t, "reset").when(in_s, "create")
              .otherwise("unchanged"))
    out_cols = [F.coalesce(F.col("__k"), F.col("__sk")).alias(key)]
    for c in value_cols:
        v = F.when(in_s, F.col("s__" + c)).otherwise(F.col("t__" + c))
        if new_key_values and c in new_key_values:
            v = F.when(in_s & ~in_t, new_key_values[c]).otherwise(v)
        out_cols.append(v.alias(c))
    return j.select(*out_cols, action.alias("action"))
