"""Running totals and maxima over the events of a key, in order of time."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

_FOLDS = {
    "sum": (F.sum, lambda a, b: F.coalesce(a, F.lit(0)) + F.coalesce(b, F.lit(0))),
    "max": (F.max, F.greatest),
}


def running(events: DataFrame, key: str, order: Sequence[str],
            columns: Sequence[str], how: str = "sum") -> DataFrame:
    """Replace ``columns`` by their sum or maximum over the key's events so far.

    ``order`` starts with a timestamp and tells events apart as far as that
    matters.  A window per key would put all events of a busy key in one
    task.  Here a key's hours are folded first, and each event adds what its
    own hour holds so far to the fold of the earlier hours.  Rows without a
    key are left out.
    """
    fold, both = _FOLDS[how]
    spread = events.withColumn("__hour", F.date_trunc("hour", order[0]))
    hours = spread.groupBy(key, "__hour").agg(
        *[fold(c).alias(f"__{c}") for c in columns])
    earlier = (Window.partitionBy(key).orderBy("__hour")
               .rowsBetween(Window.unboundedPreceding, -1))
    hours = hours.select(F.col(key).alias("__key"), F.col("__hour").alias("__from"),
                         *[fold(f"__{c}").over(earlier).alias(f"__{c}")
                           for c in columns])
    within = (Window.partitionBy(key, "__hour").orderBy(*order)
              .rowsBetween(Window.unboundedPreceding, Window.currentRow))
    local = spread.withColumns({c: fold(c).over(within) for c in columns})
    return (local.join(hours, (F.col(key) == F.col("__key"))
                       & (F.col("__hour") == F.col("__from")))
            .select(*[both(F.col(c), F.col(f"__{c}")).alias(c) if c in columns
                      else F.col(c) for c in events.columns]))
