"""Batches on top of stored runs lose nothing, and key checks compare whole rows."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from relkit.operators.keys import differing_rows
from relkit.plans import loads
from relkit.plans.loads import append_batch, classify_table
from relkit.sources.tables import SCHEMAS, read_table


@pytest.fixture
def places(spark, sf0001):
    rows = read_table(spark, sf0001, "locations").withColumns(
        {c: F.lit("x") for c in ("province", "district", "neighborhood", "street", "postal_code")})
    return lambda *ids: rows.where(F.col("location_id").isin(*ids))


def stored(spark, folder):
    runs = loads.completed_runs(spark, folder).values()
    return sorted(r.location_id for r in spark.read.parquet(*[f"{f}/stored" for f in runs]).collect())


def test_a_run_that_sorts_before_a_snapshot_is_loaded(spark, places, tmp_path):
    folder = str(tmp_path / "runs")
    for label, key in (("run-1", 1), ("run-2", 2)):
        loads.append_batch("locations", places(key), {}, folder, label)
    loads.compact_runs(spark, folder)
    loads.append_batch("locations", places(3), {}, folder, "run-10")
    assert stored(spark, folder) == [1, 2, 3]
    loads.compact_runs(spark, folder)
    loads.append_batch("locations", places(4), {}, folder, "run-10")  # done already
    assert stored(spark, folder) == [1, 2, 3]


def test_a_different_row_with_a_stored_key_is_rejected(spark, places, tmp_path):
    folder = str(tmp_path / "runs")
    loads.append_batch("locations", places(1), {}, folder, "run-1")
    other = places(1).withColumn("street", F.lit("y"))
    with pytest.raises(loads.RejectedBatch, match="duplicate_key"):
        loads.append_batch("locations", other, {}, folder, "run-2", on_error="raise")
    run = loads.append_batch("locations", other.unionByName(places(2)), {}, folder, "run-3")
    assert [r.rule for r in spark.read.parquet(f"{run}/quarantine").collect()] == ["duplicate_key"]
    loads.append_batch("locations", places(1), {}, folder, "run-4", on_error="raise")  # a copy
    assert stored(spark, folder) == [1, 2]


def test_different_rows_of_one_key_in_one_batch_store_one(spark, places, tmp_path):
    folder = str(tmp_path / "runs")
    batch = places(1).unionByName(places(1)).unionByName(places(1, 2).withColumn("street", F.lit("y")))
    with pytest.raises(loads.RejectedBatch, match="duplicate_key"):
        loads.append_batch("locations", batch, {}, folder, "run-1", on_error="raise")
    run = loads.append_batch("locations", batch, {}, folder, "run-2")
    assert [(r.row_id, r.rule) for r in spark.read.parquet(f"{run}/quarantine").collect()] == [(1, "duplicate_key")]
    assert stored(spark, folder) == [1, 2]


def test_an_application_that_reuses_a_key_is_rejected(spark):
    rows = spark.sql("""SELECT * FROM VALUES (1L, 5L, 7L, '2020-01-02', timestamp'2020-01-02'),
        (1L, 5L, 7L, '2020-01-02', timestamp'2020-01-02'), (1L, 6L, 7L, '2020-01-02', timestamp'2020-01-02')
        AS t(application_id, graduate_id, posting_id, applied_on, received_at)""")
    keys = {"graduates": spark.range(10), "postings": spark.range(10)}
    found = loads.classify_table("applications", rows, keys).collect()
    assert sorted((r.accepted, r.rule) for r in found) == [(False, "duplicate_key"), (True, None)]


def test_rows_whose_nulls_differ_share_a_key(spark, tmp_path):
    rows = [(1, "A", None, None, None, None), (1, None, "A", None, None, None), (2, "A", None, None, None, None)]
    locations = spark.createDataFrame(rows, SCHEMAS["locations"])
    assert differing_rows(locations, "location_id").count() == 2
    classified = classify_table("locations", locations, {}).collect()
    assert sorted((r.location_id, r.rule) for r in classified if r.rule) == [(1, "duplicate_key")]
    first = append_batch("locations", locations.limit(1), {}, str(tmp_path), "run-1")
    second = append_batch("locations", spark.createDataFrame(rows[1:2], SCHEMAS["locations"]), {}, str(tmp_path), "run-2")
    assert first != second
    assert [r.rule for r in spark.read.parquet(f"{second}/report").collect()] == ["duplicate_key"]
