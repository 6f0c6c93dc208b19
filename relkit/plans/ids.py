"""Sequence ids: dense, gap-free ids in feed order, continued across batches.

A table's sequence starts at 1 and steps by 1. Every distinct row of a batch draws one
id in feed order, accepted or not, as a database sequence would hand out ``nextval``
to every attempted insert; the next batch starts after the whole batch, not after the
largest accepted id. The next free value is recorded after each batch, so a later
batch (or a rerun after a stop) continues from it.

Numbering uses ``operators.ranking.dense_positions``: range partitioning spreads the
batch evenly over tasks and each task only adds an offset, so no task ever holds the
whole batch.

Rekeying loads the six feeds with fresh ids and rewrites every reference from the old
parent key to the new parent id. Accepted children only refer to accepted parents, so
the rewrite is an equi-join on the old key against one row per accepted parent.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from relkit.operators.ranking import dense_positions
from relkit.operators.rows import distinct_rows
from relkit.plans.loads import by_level, classify_table, stored_form
from relkit.sources.tables import LOAD_ORDER, TABLES, read_raw_tables, read_table, references_of
from relkit.sources.workspace import committed_attempts, job_folder, new_attempt

SEQUENCE_START = 1
_STATE_SCHEMA = T.StructType([
    T.StructField("table_name", T.StringType()),
    T.StructField("next_value", T.LongType()),
])


def feed_order(name: str) -> list[str]:
    """The order rows of a feed arrive in: seq, or receipt time for applications, or
    the key for tables without a feed position. Always ends in a unique column."""
    if name == "applications":
        return ["received_at", "application_id"]
    return [TABLES[name].order]


def assign_ids(df: DataFrame, order: list, start: int = SEQUENCE_START,
               name: str = "new_id") -> DataFrame:
    """Add ``name``: start, start + 1, ... in ``order`` (which must be total)."""
    return dense_positions(df, order, name=name, start=start, dtype="bigint")


def read_next_value(spark: SparkSession, folder: str, table: str,
                    default: int = SEQUENCE_START) -> int:
    """The next free id of ``table`` recorded below ``folder`` (latest record wins)."""
    done = committed_attempts(spark, f"{folder}/{table}", "state")
    if not done:
        return default
    row = spark.read.parquet(f"{done[-1]}/state").first()
    return int(row.next_value) if row is not None else default


def record_next_value(spark: SparkSession, folder: str, table: str, next_value: int) -> None:
    """Record the next free id of ``table`` in a fresh attempt folder."""
    state = spark.createDataFrame([(table, int(next_value))], _STATE_SCHEMA)
    state.coalesce(1).write.parquet(f"{folder}/{table}/{new_attempt()}/state")


def assign_sequence_ids(applications: DataFrame, start: int = SEQUENCE_START) -> DataFrame:
    """Dense ids for the distinct applications in arrival order."""
    apps = distinct_rows(applications, "application_id").select("application_id", "received_at")
    return assign_ids(apps, feed_order("applications"), start).select("application_id", "new_id")


def draw_ids(spark: SparkSession, folder: str, table: str, batch: DataFrame,
             order: list) -> DataFrame:
    """Number ``batch`` from the recorded next value of ``table`` and record the new one.

    The numbered batch is written under ``folder`` before the sequence advances, so a
    stop between the two leaves the sequence where it was and a rerun numbers the
    same batch again from the same start.
    """
    start = read_next_value(spark, folder, table)
    path = f"{folder}/{table}/{new_attempt()}/ids"
    assign_ids(batch, order, start).write.parquet(path)
    numbered = spark.read.parquet(path)
    record_next_value(spark, folder, table, start + numbered.count())
    return numbered


def rekey_related_tables(raw: dict[str, DataFrame], folder: str) -> DataFrame:
    """Load the six feeds parents first with fresh ids; write each rekeyed stored table.

    Returns the id map of every distinct row: table_name, row_id (the key as given),
    seq, new_id and accepted. Stored tables hold the new ids in their key column and
    in every reference column.
    """
    spark = next(iter(raw.values())).sparkSession
    accepted_keys: dict[str, DataFrame] = {}
    id_maps: dict[str, DataFrame] = {}

    def rekey(name: str) -> DataFrame:
        spec = TABLES[name]
        classified = classify_table(name, raw[name], accepted_keys)
        numbered = draw_ids(spark, folder, name, classified, feed_order(name))
        accepted = numbered.where(F.col("accepted"))
        stored = stored_form(name, accepted.withColumn(spec.key, F.col("new_id")))
        for ref in references_of(name):
            parent = id_maps[ref.parent]
            stored = (
                stored.join(parent, F.col(ref.column) == F.col("__old"), "left")
                .withColumn(ref.column, F.col("__new"))
                .drop("__old", "__new")
            )
        stored.write.parquet(f"{folder}/stored/{name}")
        # Written only here, for this table; children read them on a later level.
        accepted_keys[name] = accepted.select(spec.key)
        id_maps[name] = accepted.select(F.col(spec.key).alias("__old"),
                                        F.col("new_id").alias("__new"))
        return numbered.select(
            F.lit(name).alias("table_name"), F.col(spec.key).alias("row_id"),
            spec.seq_col().alias("seq"), "new_id", "accepted",
        )

    maps = by_level(rekey)
    return reduce(lambda a, b: a.unionByName(b), [maps[n] for n in LOAD_ORDER])


# --- jobs ---------------------------------------------------------------------------

def assign_sequence_ids_job(spark: SparkSession, base_dir: str, folder: str | None = None) -> DataFrame:
    """Number the distinct applications from the next value recorded in ``folder`` (1 on a
    fresh sequence), record the next free value there and return the ids. Without a folder,
    each run starts a sequence of its own."""
    apps = distinct_rows(read_table(spark, base_dir, "applications"), "application_id")
    folder = folder or job_folder(spark, "sequences")
    return draw_ids(spark, folder, "applications", apps.select("application_id", "received_at"),
                    feed_order("applications")).select("application_id", "new_id")


def rekey_related_tables_job(spark: SparkSession, base_dir: str) -> DataFrame:
    raw = read_raw_tables(spark, base_dir, LOAD_ORDER)
    return rekey_related_tables(raw, job_folder(spark, "rekey_related_tables"))


# --- reference SQL (DuckDB dialect, tables registered under their own names) ------

ASSIGN_SEQUENCE_IDS_SQL = """
SELECT application_id,
       CAST(row_number() OVER (ORDER BY received_at, application_id) AS BIGINT) AS new_id
FROM (SELECT DISTINCT application_id, received_at FROM applications)
"""
