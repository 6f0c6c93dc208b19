"""Removal requests applied as they arrive.

The stored tables are kept as the given tables plus a log of removed rows: a table
as it stands now is the given table without the logged rows (an anti join on the
row's copy key), so applying a request never rewrites a table. Each micro-batch
takes the requests no earlier batch applied, runs the cascade of ``cascade_delete``
over the given tables, and logs the removed rows that aren't logged yet together with the request
ids. All that depends on a logged row is logged with it, so applying requests batch by batch
removes exactly the rows that applying them all at once removes, in any order of
arrival; a repeated request removes nothing more. Only removed rows are compared with the log,
which is far smaller than the tables.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import DataStreamWriter

from relkit.plans.removals import cascade_delete, distinct_requests, removed_list
from relkit.sources.tables import TABLES, references_of
from relkit.sources.workspace import materialized
from relkit.streaming.progress import committed_batches, compact_batches, write_once

REMOVED_SCHEMA = T.StructType([
    T.StructField("table_name", T.StringType()),
    T.StructField("row_id", T.LongType()),
    T.StructField("seq", T.LongType()),
])


def _log(folder: str) -> str:
    return f"{folder.rstrip('/')}/removals"


def _row() -> Column:
    """What tells the removed rows of one table apart: the feed position, or else the key."""
    return F.coalesce("seq", "row_id")


def removed_rows(spark: SparkSession, folder: str) -> DataFrame:
    """Every row removed so far: table_name, row_id, seq."""
    done = committed_batches(spark, _log(folder), "removed")
    if not done:
        return spark.createDataFrame([], REMOVED_SCHEMA)
    return spark.read.schema(REMOVED_SCHEMA).parquet(*[f"{a}/removed" for a in done])


def tables_now(tables: dict[str, DataFrame], removed: DataFrame) -> dict[str, DataFrame]:
    """The given tables without the removed rows."""
    out = {}
    for name, df in tables.items():
        spec = TABLES[name]
        gone = removed.where(F.col("table_name") == F.lit(name)).select(
            F.col("seq" if spec.has_seq else "row_id").alias(spec.copy_key))
        out[name] = df.join(gone, spec.copy_key, "left_anti")
    return out


def stored_tables(spark: SparkSession, tables: dict[str, DataFrame],
                  folder: str) -> dict[str, DataFrame]:
    """The stored tables as they stand after the requests applied so far."""
    return tables_now(tables, removed_rows(spark, folder))


def removal_stream(requests: DataFrame, tables: dict[str, DataFrame],
                   folder: str) -> DataStreamWriter:
    """A writer that applies each micro-batch of ``requests`` to ``tables``."""
    log = _log(folder)
    # Keys, references and positions are all that a removal needs.
    narrow = {n: df.select(*{TABLES[n].key, TABLES[n].copy_key, *(r.column for r in references_of(n))}) for n, df in tables.items()}

    def each_batch(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        earlier = committed_batches(spark, log, "removed")

        def write(attempt: str) -> None:
            fresh = distinct_requests(batch)
            if earlier:
                applied = spark.read.parquet(*[f"{a}/requests" for a in earlier])
                fresh = fresh.join(applied, "request_id", "left_anti")
            fresh.select("request_id", "target_table", "target_id").write.parquet(
                f"{attempt}/requests")
            fresh = spark.read.parquet(f"{attempt}/requests")
            removed = removed_list(cascade_delete(narrow, fresh, lambda n, rows: materialized(rows, f"removed-{n}")))
            if earlier:
                logged = removed_rows(spark, folder).select(F.col("table_name").alias("__table"), _row().alias("__logged"))
                removed = removed.join(logged, (F.col("table_name") == F.col("__table")) & (_row() == F.col("__logged")), "left_anti")
            removed.write.parquet(f"{attempt}/removed")

        write_once(spark, log, batch_id, "removed", write)

    return requests.writeStream.foreachBatch(each_batch)


def compact(spark: SparkSession, folder: str) -> str | None:
    """Fold the logged requests and removed rows into one snapshot."""
    return compact_batches(spark, _log(folder), "removed", ["requests", "removed"])
