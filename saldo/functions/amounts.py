"""Column rules for sale amounts."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

DEFAULT_THRESHOLD = 50.0
DISCOUNT_ABOVE = 100.0
DISCOUNT_FACTOR = 0.9


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def is_amount(c: Column | str) -> Column:
    """True when the amount is a number: neither null nor NaN.

    Spark orders NaN above every number, so ``NaN >= 50`` is true; every
    comparison on amounts goes through this guard.
    """
    c = _col(c)
    return c.isNotNull() & ~F.isnan(c)


def at_least(c: Column | str, threshold) -> Column:
    """Inclusive threshold test that drops null and NaN amounts."""
    c = _col(c)
    t = threshold if isinstance(threshold, Column) else F.lit(float(threshold))
    # Plain conjuncts, so that the comparison is pushed into the scan; a
    # null result is treated as false by filters and conditional counts.
    return c.isNotNull() & ~F.isnan(c) & (c >= t)


def tiered_discount(c: Column | str, above: float = DISCOUNT_ABOVE,
                    factor: float = DISCOUNT_FACTOR) -> Column:
    """Ten percent off amounts strictly above 100, on the whole amount.

    100 stays 100 and 100.01 becomes 90.009; nothing is rounded.  Null stays
    null and NaN stays NaN (NaN is not discounted).
    """
    c = _col(c)
    return F.when(is_amount(c) & (c > F.lit(float(above))),
                  c * F.lit(float(factor))).otherwise(c)


def valid_amount(c: Column | str) -> Column:
    """The amount when it is a number, else null (for sums and averages)."""
    c = _col(c)
    return F.when(is_amount(c), c)
