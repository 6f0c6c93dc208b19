"""Running totals within groups, without sending a whole group to one task."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from relkit.operators.keys import plain_shuffle_key
from relkit.sources.workspace import materialized


def running_totals(rows: DataFrame, key: Sequence[str], order: str, amounts: Sequence[str]) -> DataFrame:
    """Add ``<amount>_through`` for each of ``amounts``: its total over the rows of the same
    ``key`` from the first in ``order`` up to this one.

    Rows are cut into consecutive slices by (key, order), summed inside each slice, and raised by
    the totals of the slices before, so a hot key is spread over many tasks. ``order`` differs
    between the rows of a key; the first column of ``key`` is an integer, and none of these is null.
    """
    spark, through = rows.sparkSession, [f"{a}_through" for a in amounts]
    inside = Window.partitionBy("__slice", *key).orderBy(order).rowsBetween(Window.unboundedPreceding, 0)
    sliced = (rows.repartitionByRange(int(spark.conf.get("spark.sql.shuffle.partitions")), *key, order)
              .withColumn("__slice", F.spark_partition_id()))
    # Slices aren't the same in a second evaluation, so both uses read stored rows.
    stored = materialized(sliced.withColumns({t: F.sum(a).over(inside) for t, a in zip(through, amounts)}), "running-totals")
    before = Window.partitionBy(*key).orderBy("__slice").rowsBetween(Window.unboundedPreceding, -1)
    offsets = (stored.groupBy("__slice", *key).agg(*(F.sum(a).alias(a) for a in amounts))
               .select("__slice", plain_shuffle_key(key[0]).alias("__first"), *key[1:],
                       *(F.coalesce(F.sum(a).over(before), F.lit(0)).alias(f"__before_{a}") for a in amounts)))
    return (stored.withColumn("__first", plain_shuffle_key(key[0])).join(offsets, ["__slice", "__first", *key[1:]])
            .select(*rows.columns, *((F.col(t) + F.col(f"__before_{a}")).alias(t) for t, a in zip(through, amounts))))
