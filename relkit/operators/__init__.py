"""Reusable DataFrame operators behind the registry jobs."""

from relkit.operators.cascade import cascade_removed
from relkit.operators.keys import (
    duplicate_key_rows,
    flag_missing_parent,
    orphan_rows,
    spread_nulls,
)
from relkit.operators.ranking import dense_positions
from relkit.operators.rows import distinct_rows
from relkit.operators.rules import first_failure, is_violated
from relkit.operators.validation import classify_rows

__all__ = [
    "cascade_removed",
    "classify_rows",
    "dense_positions",
    "distinct_rows",
    "duplicate_key_rows",
    "first_failure",
    "flag_missing_parent",
    "is_violated",
    "orphan_rows",
    "spread_nulls",
]
