"""Cascading removal for any set of tables whose keys and references are declared.

Tables are visited parents first, each once: a row goes if it was asked for, or if one of its
references names the key of a removed row. Keys needn't be unique.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass
from graphlib import CycleError, TopologicalSorter

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from relkit.operators.keys import flag_missing_parent
from relkit.operators.rows import row_hash


@dataclass(frozen=True)
class ForeignKey:
    """``table.column`` names a key of ``parent``."""

    table: str
    column: str
    parent: str


@dataclass(frozen=True)
class Schema:
    """Each table's key column and the references between tables. References can't form a circle."""

    keys: dict[str, str]
    references: tuple[ForeignKey, ...] = ()

    def __post_init__(self) -> None:
        unknown = {name for r in self.references for name in (r.table, r.parent)} - self.keys.keys()
        if unknown:
            raise ValueError(f"references to tables without a key: {sorted(unknown)}")
        try:
            self.parents_first()
        except CycleError as error:
            raise ValueError(f"references form a circle: {' -> '.join(error.args[1])}") from error

    def references_of(self, table: str) -> list[ForeignKey]:
        return [r for r in self.references if r.table == table]

    def parents_first(self) -> list[str]:
        return list(TopologicalSorter({name: [r.parent for r in self.references_of(name)] for name in self.keys}).static_order())


def mark_removed(schema: Schema, tables: dict[str, DataFrame], requested: dict[str, DataFrame],
                 store: Callable[[str, DataFrame], DataFrame]) -> dict[str, DataFrame]:
    """Every table with a column ``removed``: whether a row goes with the ``requested`` keys.

    ``requested[name]`` has one column of integer keys. ``store(name, rows)`` writes a marked table
    and returns it read back, so that the tables below it start from stored rows.
    """
    marked: dict[str, DataFrame] = {}
    for name in schema.parents_first():
        asked = [(schema.keys[name], requested[name])] if name in requested else []
        gone = [(r.column, marked[r.parent].where("removed").select(schema.keys[r.parent])) for r in schema.references_of(name)]
        rows, removed = tables[name].withColumn("__row", row_hash(tables[name].columns)), F.lit(False)
        for number, (column, keys) in enumerate(asked + gone):
            rows = flag_missing_parent(rows, column, keys, f"__stays{number}", spreader="__row")
            removed = removed | (F.col(column).isNotNull() & ~F.col(f"__stays{number}"))
        marked[name] = store(name, rows.select(*tables[name].columns, removed.alias("removed")))
    return marked
