"""Validated loads of feeds that arrive as streams.

Each micro-batch is loaded with the same rules as a load of the whole table
(``plans.loads.append_batch``): its rows are checked against the accepted keys of
the parent tables and against what earlier batches stored, accepted rows are
appended to the stored table and rejected rows, with their rule, to the quarantine.
Batch ``n`` writes into its own folder and commits with a marker, so a batch that a
restart replays adds nothing twice, and a redelivered copy of a row an earlier batch
saw adds no row.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from relkit.plans.loads import (
    append_batch,
    classify_table,
    compact_runs,
    completed_runs,
    quarantine_form,
    report_columns,
    stored_form,
)
from relkit.sources.tables import SCHEMAS, TABLES, references_of
from relkit.streaming.progress import batch_label


def _runs_folder(folder: str) -> str:
    return f"{folder.rstrip('/')}/load"


def validated_load_stream(feed: DataFrame, name: str, parent_keys: dict[str, DataFrame],
                          folder: str) -> DataStreamWriter:
    """A writer that loads each micro-batch of ``feed`` into the table kept in ``folder``.

    ``parent_keys[parent]`` holds the accepted keys of each parent table; pass stored
    tables so every batch checks against the same keys without recomputing them.
    Start it with ``progress.run_available`` (or any trigger) and a checkpoint.
    """

    def load_batch(batch: DataFrame, batch_id: int) -> None:
        append_batch(name, batch, parent_keys, _runs_folder(folder), batch_label(batch_id))

    return feed.writeStream.foreachBatch(load_batch)


def _reports(spark: SparkSession, folder: str, name: str) -> DataFrame:
    runs = completed_runs(spark, _runs_folder(folder))
    if runs:
        return reduce(lambda a, b: a.unionByName(b),
                      [spark.read.parquet(f"{f}/report") for f in runs.values()])
    # Nothing arrived yet: an empty report with the load's columns.
    empty_keys = {
        r.parent: spark.createDataFrame([], SCHEMAS[r.parent]).select(TABLES[r.parent].key)
        for r in references_of(name)
    }
    return classify_table(name, spark.createDataFrame([], SCHEMAS[name]), empty_keys)


def load_results(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Every distinct row loaded so far with ``accepted`` and ``rule`` (the columns of a
    whole-table load of ``name``)."""
    return report_columns(name, _reports(spark, folder, name))


def stored_rows(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """The stored table: accepted rows in stored form."""
    return stored_form(name, _reports(spark, folder, name).where(F.col("accepted")))


def quarantined_rows(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """The quarantine: rejected rows with their rule and the raw row as JSON."""
    return quarantine_form(name, _reports(spark, folder, name).where(~F.col("accepted")))


def compact(spark: SparkSession, folder: str) -> str | None:
    """Fold the batches loaded so far into one snapshot (safe while the stream runs)."""
    return compact_runs(spark, _runs_folder(folder))
