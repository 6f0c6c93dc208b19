"""Means and the single-precision threshold of the salary queries."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def mean_as_double(col: Column | str) -> Column:
    """Aggregate: exact decimal sum of the non-null values divided by their count, as a
    double; null when there is no non-null value. Avoids ``avg`` on decimals, whose
    result type rounds to six places before the division is seen."""
    c = F.col(col) if isinstance(col, str) else col
    return F.sum(c).cast("double") / F.nullif(F.count(c), F.lit(0))


def single_precision(col: Column | str) -> Column:
    """Round a double to the nearest single-precision float, given back as a double."""
    c = F.col(col) if isinstance(col, str) else col
    return c.cast("float").cast("double")
