"""Steps over whole tables move only the rows they have to compare."""

from __future__ import annotations

from pyspark.sql import functions as F

from relkit.operators.cascade import cascade_removed
from relkit.operators.keys import flag_missing_parent
from relkit.operators.ranking import dense_positions
from relkit.operators.validation import classify_rows
from relkit.plans.loads import append_batch, completed_runs
from relkit.sources.tables import LOAD_ORDER, SCHEMAS


def shuffles(df) -> int:
    df.collect()
    return df._jdf.queryExecution().executedPlan().toString().split("Initial Plan")[0].count("Exchange hashpartitioning")


def test_a_load_moves_only_rows_of_shared_keys(spark):
    once = spark.range(0, 1000, 1, 4).select(F.col("id").alias("seq"), F.when(F.col("id") != 5, F.greatest("id", F.lit(2))).alias("key"),
                                             (F.col("id") % 7).alias("parent"))
    rows = once.unionByName(once.where("seq % 100 = 5"))  # copies, one of them without a key
    classified = classify_rows(rows, "key", "seq", "seq", row_rules=[("first", F.col("seq") == 0)],
                               references=[("fk", "parent", spark.range(6))])
    assert classified.count() == 1000
    found = {r["rule"]: r["count"] for r in classified.groupBy("rule").count().collect()}
    assert found == {None: 856, "first": 1, "duplicate_key": 1, "fk": 142}
    assert shuffles(classified) == 0


def test_keys_are_found_whatever_their_sign_and_distance(spark):
    keys = [-2**63, -65, -64, -1, 0, 63, 64, 2**40, 2**63 - 1]
    rows = spark.createDataFrame([(n, k) for n, k in enumerate([*keys, None, -2, 1, 65, 2**40 + 1])], "n long, key long")
    flagged = flag_missing_parent(rows, "key", spark.createDataFrame([(k,) for k in [*keys, None]], "k long"), "missing", "n")
    assert [r.n for r in flagged.where("missing").orderBy("n").collect()] == [10, 11, 12, 13]


def test_numbering_moves_rows_once(spark):
    numbered = dense_positions(spark.range(0, 1000, 1, 4).withColumn("at", -F.col("id")), ["at"], start=5)
    assert all(r.position == 1004 - r.id for r in numbered.collect())


def test_a_later_batch_is_not_moved_to_find_what_is_stored(spark, scratch):
    parents = {n: spark.range(100) for n in ("graduates", "postings")}
    rows = spark.range(0, 500).select(
        F.col("id").alias("application_id"), (F.col("id") % 100).alias("graduate_id"), (F.col("id") % 90).alias("posting_id"),
        F.lit("2022-01-01").alias("applied_on"), F.timestamp_seconds("id").alias("received_at"))
    changed = rows.where("application_id = 7").withColumn("posting_id", F.lit(1).cast("long"))
    folder = f"{scratch}/later-batch"
    append_batch("applications", rows.where("application_id < 300"), parents, folder, "1")
    run = append_batch("applications", rows.where("application_id >= 290").unionByName(changed), parents, folder, "2")
    report = spark.read.parquet(f"{run}/report")
    assert report.count() == 201
    assert [(r.application_id, r.rule) for r in report.where("NOT accepted").collect()] == [(7, "duplicate_key")]
    assert len(completed_runs(spark, folder)) == 2


def test_a_cascade_reads_each_table_once(spark):
    tables = {name: spark.createDataFrame([], SCHEMAS[name]) for name in LOAD_ORDER}
    tables["applications"] = spark.range(0, 1000).select(
        F.col("id").alias("application_id"), F.lit(None).cast("long").alias("posting_id"), (F.col("id") % 10).alias("graduate_id"))
    tables["graduates"] = spark.range(10).select(
        F.col("id").alias("graduate_id"), F.col("id").alias("seq"), *(F.lit(None).cast("long").alias(c) for c in ("company_id", "department_id", "location_id")))
    plans = {}

    def store(name, rows):
        plans[name] = rows._jdf.queryExecution().optimizedPlan().toString()
        return rows

    removed = cascade_removed(tables, {"graduates": spark.range(2, 3), "applications": spark.range(5)}, materialize=store)
    assert removed["applications"].count() == 104
    assert plans["applications"].count("Range (0, 1000") == 1
