"""Removing a nation, with all that depends on it, from a database of orders and suppliers."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from relkit.operators.schema import ForeignKey, Schema, mark_removed
from relkit.sources.workspace import job_folder

TRADE = Schema(
    keys={"region": "r_regionkey", "nation": "n_nationkey", "customer": "c_custkey", "supplier": "s_suppkey",
          "part": "p_partkey", "orders": "o_orderkey", "lineitem": "l_orderkey"},
    references=(
        ForeignKey("nation", "n_regionkey", "region"),
        ForeignKey("customer", "c_nationkey", "nation"),
        ForeignKey("supplier", "s_nationkey", "nation"),
        ForeignKey("orders", "o_custkey", "customer"),
        ForeignKey("lineitem", "l_orderkey", "orders"),
        ForeignKey("lineitem", "l_partkey", "part"),
        ForeignKey("lineitem", "l_suppkey", "supplier"),
    ),
)
#: The nation to remove by default.
NATION = 7


def remove_nation(tables: dict[str, DataFrame], nation: int, folder: str) -> dict[str, DataFrame]:
    """Remove ``nation`` and its dependents; every table with ``removed``, as written below ``folder``.

    The rows that stay lie in ``<folder>/<table>/removed=false``.
    """
    spark = tables["nation"].sparkSession

    def store(name: str, rows: DataFrame) -> DataFrame:
        rows.write.partitionBy("removed").parquet(f"{folder}/{name}")
        return spark.read.schema(rows.schema).parquet(f"{folder}/{name}")

    return mark_removed(TRADE, tables, {"nation": spark.createDataFrame([(nation,)], "id long")}, store)


def trade_cascade_delete_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """How many rows of each table and key go with a nation."""
    tables = {name: spark.read.parquet(f"{base_dir}/{name}.parquet") for name in TRADE.keys}
    marked = remove_nation(tables, NATION, job_folder(spark, "trade"))
    return reduce(lambda a, b: a.unionByName(b), [
        rows.where("removed").groupBy(F.col(TRADE.keys[name]).cast("long").alias("row_id")).agg(F.count("*").alias("removed_rows"))
        .select(F.lit(name).alias("table_name"), "row_id", "removed_rows") for name, rows in marked.items()])


TRADE_CASCADE_DELETE_SQL = """
WITH c AS (SELECT c_custkey AS k FROM customer WHERE c_nationkey = 7),
     s AS (SELECT s_suppkey AS k FROM supplier WHERE s_nationkey = 7),
     o AS (SELECT o_orderkey AS k FROM orders WHERE o_custkey IN (SELECT k FROM c)),
     l AS (SELECT l_orderkey AS k FROM lineitem WHERE l_orderkey IN (SELECT k FROM o) OR l_suppkey IN (SELECT k FROM s))
SELECT 'nation' AS table_name, CAST(n_nationkey AS BIGINT) AS row_id, count(*) AS removed_rows FROM nation WHERE n_nationkey = 7 GROUP BY ALL
UNION ALL SELECT 'customer', CAST(k AS BIGINT), count(*) FROM c GROUP BY ALL
UNION ALL SELECT 'supplier', CAST(k AS BIGINT), count(*) FROM s GROUP BY ALL
UNION ALL SELECT 'orders', CAST(k AS BIGINT), count(*) FROM o GROUP BY ALL
UNION ALL SELECT 'lineitem', CAST(k AS BIGINT), count(*) FROM l GROUP BY ALL
"""
