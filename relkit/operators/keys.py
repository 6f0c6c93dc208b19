"""Primary- and foreign-key operators.

Joins on a nullable key send every null to one reducer. ``spread_nulls`` gives null
keys a second join column that can never match and spreads them by a row identity, so
a feed where a third of the rows has no reference does not pile up in one task. Hot
non-null keys are left to adaptive execution, which splits skewed join partitions; see
``plain_shuffle_key`` for what that needs. Keys are integers.

Large sets of keys travel as bits, 64 neighbouring keys to a row (see ``key_bits``). Keys that count
up need so little room that Spark sends tens of millions of them to every executor, and the rows that are looked up
stay where they are.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from relkit.operators.rows import row_hash
from relkit.sources.workspace import materialized


def spread_nulls(key: Column, spreader: Column) -> tuple[Column, Column]:
    """Join columns for a nullable ``key``: ``(value, is_null)``.

    Null keys take ``spreader`` (a row identity) as value and ``is_null = true``; the
    parent side always has ``is_null = false``, so null keys never match.
    """
    return F.coalesce(key, spreader), key.isNull()


def plain_shuffle_key(key: Column | str) -> Column:
    """The form of an integer key that joins against aggregated rows use on both sides.

    Spark splits a hot key only if both sides of the join come straight from a shuffle.
    Rows aggregated by key are laid out by it already, so a join on the key itself would
    take them as they are. A join on the complement shuffles these few rows once more.
    """
    return F.bitwise_not(key)


def key_words(keys: DataFrame) -> DataFrame:
    """The non-null keys in the one column of ``keys``: a bit each in ``bits``, a row for every ``word`` of 64 keys."""
    key = F.col(keys.columns[0]).cast("long")
    bit = F.call_function("shiftleft", F.lit(1).cast("long"), key.bitwiseAND(63).cast("int"))
    return keys.where(key.isNotNull()).groupBy(F.shiftright(key, 6).alias("word")).agg(F.bit_or(bit).alias("bits"))


def key_bits(keys: DataFrame) -> DataFrame:
    """The :func:`key_words` of ``keys``, stored, so Spark knows when they are few enough to be sent to every executor."""
    return materialized(key_words(keys).sortWithinPartitions("word"), "key-bits", compression="zstd")


def flag_known_key(df: DataFrame, column: str, known: DataFrame, flag: str, spreader: str) -> DataFrame:
    """Add boolean ``flag``: true when ``column`` is one of the keys in ``known`` (see :func:`key_words`), false for nulls."""
    word, bits, is_null = f"__word_{flag}", f"__bits_{flag}", f"__null_{flag}"
    value, null = spread_nulls(F.col(column), F.col(spreader))
    words = known.select(F.col("word").alias(word), F.col("bits").alias(bits), F.lit(False).alias(is_null))
    joined = df.join(words, (F.shiftright(value.cast("long"), 6) == F.col(word)) & (null == F.col(is_null)), "left")
    found = F.coalesce(F.getbit(bits, F.col(column).bitwiseAND(63).cast("int")) == 1, F.lit(False))
    return joined.withColumn(flag, found).drop(word, bits, is_null)


def flag_missing_parent(df: DataFrame, column: str, parent_keys: DataFrame, flag: str, spreader: str) -> DataFrame:
    """Add boolean ``flag``: true when ``column`` is not null and names no parent key.

    ``parent_keys`` holds one column of parent keys; the rows of ``df`` are never multiplied.
    """
    return (flag_known_key(df, column, key_bits(parent_keys), flag, spreader)
            .withColumn(flag, F.col(column).isNotNull() & ~F.col(flag)))


def orphan_rows(child: DataFrame, column: str, parent_keys: DataFrame) -> DataFrame:
    """Child rows whose non-null ``column`` names no key in ``parent_keys`` (one column)."""
    pk = "__parent_key"
    keys = (
        parent_keys.select(F.col(parent_keys.columns[0]).alias(pk))
        .where(F.col(pk).isNotNull())
        .distinct()
        .select(plain_shuffle_key(pk).alias(pk))
    )
    return child.where(F.col(column).isNotNull()).join(
        keys, plain_shuffle_key(column) == F.col(pk), "left_anti"
    )


def duplicate_key_rows(rows: DataFrame, key: str) -> DataFrame:
    """Rows (already one per distinct row) whose non-null ``key`` is shared with another row.

    Counting per key is a partial aggregation, so a hot key costs one row per map task;
    the (usually tiny) set of shared keys is then semi-joined back.
    """
    shared = (
        rows.where(F.col(key).isNotNull())
        .groupBy(key)
        .count()
        .where(F.col("count") > 1)
        .select(plain_shuffle_key(key).alias("__shared"))
    )
    return rows.join(shared, plain_shuffle_key(key) == F.col("__shared"), "left_semi")


def differing_rows(rows: DataFrame, key: str) -> DataFrame:
    """Distinct rows whose non-null ``key`` also belongs to a different row.

    Whole rows are compared by a hash, whose smallest and largest value per key combine
    map-side; only the rows of keys where the two differ are looked at again.
    """
    row = row_hash(rows.columns)
    shared = (rows.where(F.col(key).isNotNull()).groupBy(key)
              .agg(F.min(row).alias("low"), F.max(row).alias("high"))
              .where("low != high").select(plain_shuffle_key(key).alias("__shared")))
    return rows.join(shared, plain_shuffle_key(key) == F.col("__shared"), "left_semi").distinct()
