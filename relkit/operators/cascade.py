"""Cascading removal over the registry's references.

A removed row removes every row whose non-null reference names its key, through all
eight references, until nothing changes. The reference graph is acyclic with four
levels, so visiting tables parents first reaches the fixpoint in one pass. Each table is read
once: its key and references are looked up among the requested keys and those removed from its
parents, which are held as bits (see ``keys.key_bits``). Only removed rows are moved.

With ``tags`` the same propagation runs for many independent removals at once: every
requested key carries its tag columns and the joins carry them down, so the effect
of each removal on its own is computed in one set-based job instead of a loop.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from relkit.operators.keys import flag_known_key, key_bits, key_words, plain_shuffle_key
from relkit.sources.tables import LOAD_ORDER, REFERENCES, TABLES, references_of

_PARENTS = {r.parent for r in REFERENCES}


def _reached(rows: DataFrame, looked_up: list[tuple[str, DataFrame]], spreader: str) -> DataFrame:
    """The rows that hold one of the given keys (as bits) in the column named with them."""
    columns, reached = rows.columns, F.lit(False)
    for number, (column, keys) in enumerate(looked_up):
        rows = flag_known_key(rows, column, keys, f"__gone{number}", spreader)
        reached = reached | F.col(f"__gone{number}")
    return rows.where(reached).select(columns)


def cascade_removed(
    tables: dict[str, DataFrame],
    requested: dict[str, DataFrame],
    tags: Sequence[str] = (),
    materialize: Callable[[str, DataFrame], DataFrame] | None = None,
    unique_keys: bool = False,
) -> dict[str, DataFrame]:
    """Rows removed from each table, requested rows included.

    ``requested[name]`` holds the requested keys of table ``name`` in a column ``id``
    (plus the ``tags`` columns, if any). The result holds, per table, the removed
    distinct rows with all their columns (plus tags): one row per removal and row.

    ``materialize(name, removed)`` may store each level and return it read back, so
    the children start from stored rows instead of recomputing the parents.

    ``unique_keys`` says that every table holds a key once, as stored tables do; raw feeds
    tell rows apart by their feed position.
    """
    tags = list(tags)
    removed: dict[str, DataFrame] = {}
    removed_keys: dict[str, DataFrame] = {}
    for name in LOAD_ORDER:
        spec = TABLES[name]
        df = tables[name]
        row = spec.key if unique_keys else spec.copy_key
        if not tags:
            asked = [(spec.key, key_words(requested[name].select("id")))] if name in requested else []
            gone = [(r.column, removed_keys[r.parent]) for r in references_of(name)]
            rows = _reached(df, asked + gone, row).dropDuplicates([row])
            removed[name] = materialize(name, rows) if materialize else rows
            if name in _PARENTS:
                removed_keys[name] = key_bits(removed[name].select(spec.key))
            continue
        parts = []
        if name in requested:
            keys = (
                requested[name]
                .where(F.col("id").isNotNull())
                .select(*tags, "id")
                .distinct()
                .select(*tags, plain_shuffle_key("id").alias("__gone"))
            )
            parts.append(df.join(keys, plain_shuffle_key(spec.key) == F.col("__gone"), "inner"))
        for ref in references_of(name):
            parent = TABLES[ref.parent]
            keys = (
                removed[ref.parent]
                .where(F.col(parent.key).isNotNull())
                .select(*tags, parent.key)
                .distinct()
                .select(*tags, plain_shuffle_key(parent.key).alias("__gone"))
            )
            parts.append(df.join(keys, plain_shuffle_key(ref.column) == F.col("__gone"), "inner"))
        cols = [*tags, *df.columns]
        if parts:
            union = reduce(lambda a, b: a.unionByName(b), [p.select(*cols) for p in parts])
        else:  # nothing requested and no parent: nothing is removed
            union = df.where(F.lit(False)).select(
                *[F.lit(None).cast("string").alias(t) for t in tags], *df.columns
            )
        removed[name] = union.dropDuplicates([*tags, row])
        if materialize is not None:
            removed[name] = materialize(name, removed[name])
    return removed
