"""Helpers that keep joins safe at any size."""

from __future__ import annotations

from pyspark.sql import DataFrame, functions as F

#: Up to so many rows of a few numbers each (about 100 MB in memory) are sent to every
#: executor; more are joined by a shuffle.
BROADCAST_ROWS = 2_000_000


def small_enough(table: DataFrame, rows: int = BROADCAST_ROWS) -> DataFrame:
    """Mark a stored table of narrow rows for broadcast if it is counted to be small."""
    return F.broadcast(table) if table.limit(rows + 1).count() <= rows else table


def in_blocks(table: DataFrame, key: list[str], member: str, rows: int) -> DataFrame:
    """Split the groups of ``key`` so that pairs of their rows can be compared in parts.

    A group of up to ``rows`` rows stays whole. A larger one is dealt into blocks, and each
    pair of blocks becomes a part: ``low`` and ``high`` name it, ``block`` says where a row
    belongs. Any two rows of a group meet in at least one part.
    """
    crowded = table.groupBy(*key).agg(F.ceil(F.count("*") / rows).alias("blocks")).where("blocks > 1")
    blocks = F.coalesce("blocks", F.lit(1))
    return (table.join(crowded, key, "left")
            .withColumn("block", F.pmod(F.xxhash64(member), blocks))
            .withColumn("other", F.explode(F.sequence(F.lit(0), blocks - 1)))
            .withColumns({"low": F.least("block", "other"), "high": F.greatest("block", "other")})
            .drop("blocks", "other"))


def row_key(id_col: str, text_col: str):
    """A 64-bit key of a document's id and text, never null: equal for equal rows only."""
    return F.xxhash64(id_col, text_col)
