"""Joins on a key that half of all rows share are split over several tasks."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from relkit.operators.cascade import cascade_removed
from relkit.operators.keys import differing_rows, flag_missing_parent, orphan_rows
from relkit.operators.validation import classify_rows
from relkit.sources.tables import LOAD_ORDER, SCHEMAS

SETTINGS = {
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "4k",
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "4k",
    "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "1.5",
}


@pytest.fixture
def rows(spark):
    before = {name: spark.conf.get(name, None) for name in SETTINGS}
    for name, value in SETTINGS.items():
        spark.conf.set(name, value)
    yield spark.range(0, 40_000, 1, 8).select(
        F.col("id").alias("seq"), F.when(F.col("id") % 2 == 0, 1).otherwise(F.col("id")).cast("long").alias("key"))
    for name, value in before.items():
        spark.conf.unset(name) if value is None else spark.conf.set(name, value)


def splits(result):
    """How many joins of the executed plan split a hot key."""
    result.collect()
    return result._jdf.queryExecution().executedPlan().toString().split("Initial Plan")[0].count("skew=true")


def test_reference_joins_split_a_hot_key(spark, rows):
    parents = spark.range(0, 30_000)
    flagged = flag_missing_parent(rows, "key", parents, "missing", spreader="seq")
    assert splits(flagged) == 1
    assert flagged.where("missing").count() == 5_000
    orphans = orphan_rows(rows, "key", parents)
    assert splits(orphans) == 1
    assert orphans.count() == 5_000


def test_duplicate_key_joins_split_a_hot_key(rows):
    assert splits(differing_rows(rows, "key")) == 1
    classified = classify_rows(rows, "key", "seq", None, row_rules=[("never", F.lit(False))])
    assert splits(classified) == 1
    assert classified.where("accepted").count() == 20_000


def test_cascades_split_a_hot_parent(spark, rows):
    tables = {name: spark.createDataFrame([], SCHEMAS[name]) for name in LOAD_ORDER}
    tables["postings"] = spark.range(0, 30_000).select(F.col("id").alias("posting_id"), F.col("id").alias("seq"))
    tables["postings"] = tables["postings"].withColumn("company_id", F.lit(None).cast("long"))
    tables["applications"] = rows.select(F.col("seq").alias("application_id"), F.col("key").alias("posting_id"),
                                         F.lit(None).cast("long").alias("graduate_id"))
    removed = cascade_removed(tables, {"postings": spark.range(0, 30_000)}, unique_keys=True)
    assert splits(removed["applications"]) >= 1
    assert removed["applications"].count() == 35_000


def test_only_rows_of_shared_keys_are_moved_to_find_the_first(spark):
    rows = spark.range(0, 1000, 1, 4).select(F.col("id").alias("seq"), F.greatest("id", F.lit(2)).alias("key"))
    classified = classify_rows(rows, "key", "seq", None, row_rules=[("first", F.col("seq") == 0)])
    assert [r.seq for r in classified.where("rule = 'duplicate_key'").orderBy("seq").collect()] == [2]
    classified.collect()
    assert "Exchange hashpartitioning" not in classified._jdf.queryExecution().executedPlan().toString()
