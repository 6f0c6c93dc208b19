"""Telling rows apart and removing redelivered copies."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def distinct_rows(df: DataFrame, copy_key: str) -> DataFrame:
    """One row per distinct row, where rows equal in ``copy_key`` are copies of one row.

    Hashing one column is cheaper than hashing whole rows, and the aggregate is planned
    with a map-side partial step, so copies collapse before the shuffle.
    """
    return df.dropDuplicates([copy_key])


def row_hash(columns: Sequence[str]) -> Column:
    """A 64-bit hash of a whole row. A null counts too: (1, 'A', null) and (1, null, 'A') differ."""
    return F.xxhash64(*columns, *(F.isnull(c) for c in columns))
