"""Numeric guards used by the feature and scoring expressions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Small constant added to every ratio denominator, so that a zero total gives
# numerator * 1e9 instead of a division error.
RATIO_EPSILON = 1e-9


def finite_or_zero(c: Column) -> Column:
    """Null, NaN and +/-infinity become 0.0; any other value is kept."""
    return F.when(
        c.isNull() | F.isnan(c) | (c == float("inf")) | (c == float("-inf")), F.lit(0.0)
    ).otherwise(c.cast("double"))
