"""Sequence ids are dense, follow arrival order, continue across batches; rekeyed
tables keep every reference pointing at the right parent."""

from __future__ import annotations

import os

import pytest
from pyspark.sql import functions as F

from relkit.plans import ids
from relkit.sources.tables import LOAD_ORDER, REFERENCES, TABLES, read_raw_tables
from tests.support import assert_same, duck


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_sequence_ids_match_sql(spark, data_dir, folder):
    base = os.path.join(data_dir, folder)
    assert_same(ids.assign_sequence_ids_job(spark, base), duck(base), ids.ASSIGN_SEQUENCE_IDS_SQL)


def test_ids_do_not_depend_on_storage_split(spark, data_dir):
    apps = spark.read.parquet(os.path.join(data_dir, "odd", "applications.parquet"))
    one = {r.application_id: r.new_id for r in ids.assign_sequence_ids(apps).collect()}
    shuffled = apps.repartition(13, F.rand(seed=7))
    two = {r.application_id: r.new_id for r in ids.assign_sequence_ids(shuffled).collect()}
    assert one == two
    assert sorted(one.values()) == list(range(1, len(one) + 1))


def test_next_batch_continues_after_last_id(spark, scratch):
    folder = os.path.join(scratch, "sequences")
    rows = spark.createDataFrame([(i,) for i in (30, 10, 20)], "k bigint")
    first = ids.draw_ids(spark, folder, "t", rows, ["k"])
    assert sorted((r.k, r.new_id) for r in first.collect()) == [(10, 1), (20, 2), (30, 3)]
    assert ids.read_next_value(spark, folder, "t") == 4
    second = ids.draw_ids(spark, folder, "t", spark.createDataFrame([(5,)], "k bigint"), ["k"])
    assert [r.new_id for r in second.collect()] == [4]
    assert ids.read_next_value(spark, folder, "t") == 5


def test_rekeyed_tables_keep_references(spark, data_dir, scratch):
    raw = read_raw_tables(spark, os.path.join(data_dir, "odd"), LOAD_ORDER)
    folder = os.path.join(scratch, "rekey")
    id_map = ids.rekey_related_tables(raw, folder)
    stored = {n: spark.read.parquet(f"{folder}/stored/{n}") for n in LOAD_ORDER}
    for name in LOAD_ORDER:
        m = id_map.where(F.col("table_name") == name)
        n = m.count()
        # Every distinct row drew one id, accepted or not: dense from 1.
        assert m.agg(F.min("new_id"), F.max("new_id"), F.countDistinct("new_id")).first() == (1, n, n)
        assert stored[name].count() == m.where("accepted").count()
    for ref in REFERENCES:
        parent_key = TABLES[ref.parent].key
        child = stored[ref.table].where(F.col(ref.column).isNotNull())
        parent = stored[ref.parent].select(F.col(parent_key).alias("__parent"))
        assert child.join(parent, F.col(ref.column) == F.col("__parent"),
                          "left_anti").count() == 0, ref.label
    # A graduate's new company id is the new id of the company it named before.
    old = raw["graduates"].select("seq", F.col("company_id").alias("old_company"))
    gmap = id_map.where("table_name = 'graduates' AND accepted").select("seq", "new_id")
    cmap = id_map.where("table_name = 'companies' AND accepted").select(
        F.col("row_id").alias("old_company"), F.col("new_id").alias("new_company"))
    expect = old.join(gmap, "seq").join(cmap, "old_company").select(
        F.col("new_id").alias("graduate_id"), "new_company").distinct()
    got = stored["graduates"].where(F.col("company_id").isNotNull()).select(
        "graduate_id", F.col("company_id").alias("new_company"))
    assert expect.exceptAll(got).count() == 0 and got.exceptAll(expect).count() == 0
