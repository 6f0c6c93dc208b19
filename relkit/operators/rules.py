"""Named row rules with explicit null policies.

A rule is a pair ``(name, bad)`` where ``bad`` is a boolean column that is true when
the row breaks the rule. Most registry rules let nulls pass; ``is_violated`` turns a
three-valued ``bad`` into a plain boolean so that a null never silently drops a row
from either side of a split.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

Rule = tuple[str, Column]


def is_violated(bad: Column) -> Column:
    """True only when ``bad`` is true; null (unknown) counts as passing."""
    return F.coalesce(bad, F.lit(False))


def first_failure(rules: Sequence[Rule]) -> Column:
    """Name of the first rule the row breaks, in the given order, else null."""
    if not rules:
        return F.lit(None).cast("string")
    return F.coalesce(*[F.when(is_violated(bad), F.lit(name)) for name, bad in rules])
