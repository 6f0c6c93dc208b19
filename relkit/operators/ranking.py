"""Exact, dense row numbers without sending a whole group to one task.

A plain ``row_number()`` over a window with no partition (or with one hot partition)
moves every row of that group into a single task. ``dense_positions`` instead:

1. range-partitions the rows on (group, order), so each partition holds a contiguous
   slice of the overall order and a hot group is split across many partitions;
2. numbers rows within each (partition, group) slice with a window keyed by both,
   which is spread evenly across tasks; without groups, each sorted partition is numbered in place;
3. stores the numbered slices once in the shared folder: partition ids and sampled
   range bounds are not repeatable between two evaluations of a shuffled input, so
   sizes and positions must both come from the same stored rows;
4. counts each slice (one small row per slice) and takes, per group, a running sum of
   the slice sizes in partition order -- a table with about one row per group plus
   one per partition;
5. adds that offset back with a join on (partition, group).

The order must be total (end it with a unique column); positions are then independent
of how the input is split or stored.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from relkit.sources.workspace import materialized


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def dense_positions(
    df: DataFrame,
    order: Sequence[Column | str],
    partition_by: Sequence[str] = (),
    name: str = "position",
    start: int = 1,
    dtype: str = "int",
    num_partitions: int | None = None,
) -> DataFrame:
    """Add ``name``: 1, 2, 3, ... (from ``start``) in ``order`` within each ``partition_by`` group."""
    spark = df.sparkSession
    n = num_partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    group = list(partition_by)
    order_cols = [_col(c) for c in order]

    ranged = df.repartitionByRange(n, *[F.col(g) for g in group], *order_cols).withColumn(
        "__part", F.spark_partition_id()
    )
    if group:
        numbered = ranged.withColumn(
            "__local", F.row_number().over(Window.partitionBy("__part", *group).orderBy(*order_cols)))
    else:
        # Rows are numbered where they are; the lower 33 bits count them within their partition.
        numbered = ranged.sortWithinPartitions(*order_cols).withColumn(
            "__local", F.monotonically_increasing_id().bitwiseAND(2**33 - 1) + 1)
    local = materialized(numbered, "positions")
    sizes = local.groupBy("__part", *group).agg(F.max("__local").alias("__size"))
    before = (
        Window.partitionBy(*group) if group else Window.partitionBy(F.lit(0))
    ).orderBy("__part").rowsBetween(Window.unboundedPreceding, -1)
    offsets = sizes.select(
        F.col("__part").alias("__opart"),
        *[F.col(g).alias(f"__og{i}") for i, g in enumerate(group)],
        F.coalesce(F.sum("__size").over(before), F.lit(0)).alias("__before"),
    )
    if not group:
        # One row per partition: bounded by the partition count, safe to broadcast.
        offsets = F.broadcast(offsets)
    cond = F.col("__part") == F.col("__opart")
    for i, g in enumerate(group):
        cond = cond & F.col(g).eqNullSafe(F.col(f"__og{i}"))
    out = local.join(offsets, cond, "inner").withColumn(
        name, (F.lit(start - 1) + F.col("__before") + F.col("__local")).cast(dtype)
    )
    return out.drop("__part", "__local", "__opart", "__before",
                    *[f"__og{i}" for i in range(len(group))])
