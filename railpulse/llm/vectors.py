"""Vectors as whole numbers, so that sums and distances over them are exact."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def finite(vector: str) -> Column:
    """Whether a vector is there and all its components are finite numbers."""
    return F.coalesce(
        F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf"))), F.lit(False)
    )


def whole_numbers(vector: str, scale: int, bound: Column | int) -> Column:
    """``floor(scale * x)`` of each component; values beyond ``bound`` either way count as the bound."""
    high = F.lit(bound).cast("double")
    return F.transform(
        vector, lambda x: F.floor(F.greatest(-high, F.least(high, x.cast("double") * F.lit(float(scale))))).cast("long")
    )


def longest(vectors: DataFrame, column: str) -> int:
    """Number of components of the longest vector; 0 without any."""
    return vectors.agg(F.max(F.size(column))).head()[0] or 0
