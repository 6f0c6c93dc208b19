"""Removal requests: results match the reference SQL and applied removals leave
consistent tables behind."""

from __future__ import annotations

import os

import pytest
from pyspark.sql import functions as F

from relkit.plans import removals
from relkit.sources.tables import REFERENCES, TABLES, read_raw_tables
from tests.support import assert_same, duck

CASES = {
    "cascade_delete": (removals.cascade_delete_job, removals.CASCADE_DELETE_SQL),
    "removal_impact": (removals.removal_impact_job, removals.REMOVAL_IMPACT_SQL),
    "removal_request_check": (removals.removal_request_check_job,
                              removals.REMOVAL_REQUEST_CHECK_SQL),
}


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("name", sorted(CASES))
def test_removals_match_sql(spark, data_dir, folder, name):
    base = os.path.join(data_dir, folder)
    job, sql = CASES[name]
    assert_same(job(spark, base), duck(base), sql)


def test_survivors_are_consistent(spark, data_dir, scratch):
    raw = read_raw_tables(spark, os.path.join(data_dir, "odd"))
    requests = raw.pop("removal_requests")
    removed, folders = removals.apply_removals(raw, requests, os.path.join(scratch, "removals"))
    kept = {n: spark.read.parquet(f) for n, f in folders.items()}
    by_table = {r.table_name: r["count"] for r in removed.groupBy("table_name").count().collect()}
    assert sum(by_table.values()) > 0
    for name, df in raw.items():
        spec = TABLES[name]
        # Surviving and removed rows split the distinct rows exactly.
        assert kept[name].count() + by_table.get(name, 0) == df.select(spec.copy_key).distinct().count()
    removed_keys = {
        n: removed.where(F.col("table_name") == n).select(F.col("row_id").alias("k")).distinct()
        for n in raw
    }
    for ref in REFERENCES:
        dangling = kept[ref.table].join(
            removed_keys[ref.parent], F.col(ref.column) == F.col("k"), "left_semi"
        )
        assert dangling.count() == 0, ref.label


def test_unknown_and_repeated_requests(spark):
    # Made-up requests: a wrongly cased table name, a repeat and an id matching nothing.
    tables = {
        "locations": spark.createDataFrame([(1, "A", None, None, None, None)],
                                           TABLES["locations"].schema),
    }
    for name in ("departments", "companies", "postings", "graduates", "applications"):
        tables[name] = spark.createDataFrame([], TABLES[name].schema)
    requests = spark.createDataFrame(
        [(1, "Location", 1, None), (2, "location", 1, None), (2, "location", 1, None),
         (3, "location", 9, None)],
        "request_id bigint, target_table string, target_id bigint, requested_at timestamp",
    )
    status = {r.request_id: (r.status, r.matched)
              for r in removals.removal_request_check(tables, requests).collect()}
    assert status == {1: ("unknown_table", 0), 2: ("ok", 1), 3: ("no_target", 0)}
    impact = removals.removal_impact(tables, requests).collect()
    assert [(r.request_id, r.table_name, r.removed_rows) for r in impact] == [(2, "locations", 1)]
