"""The registry's documented edge cases, each on a few rows built here.

All names, phones and salaries below are made up for the tests.
"""

from __future__ import annotations

import datetime as dt
import os
import uuid
from decimal import Decimal

from pyspark.sql import functions as F

from relkit.plans import ids, loads, removals
from relkit.sources.tables import SCHEMAS, TABLES


def _graduate(seq, gid=None, *, gender="k", degree="Lisans", entry=2010, grad=2014,
              company=1, phone="05551234567", first="Ada", last="Kaya", department=1):
    return (gid if gid is not None else seq, first, last, gender, degree, entry, grad, company,
            phone, "a@b.c", department, 1, seq)


def _posting(seq, pid=None, salary="5000.00", work="Full", company=1, title="Dev"):
    return (pid if pid is not None else seq, None if salary is None else Decimal(salary),
            title, work, company, seq)


def _parent_keys(spark):
    return {name: spark.createDataFrame([(1,)], f"{TABLES[name].key} bigint")
            for name in ("locations", "departments", "companies", "graduates", "postings")}


def _rules(spark, name, rows):
    df = spark.createDataFrame(rows, SCHEMAS[name])
    out = loads.classify_table(name, df, _parent_keys(spark))
    return {r.seq: r.rule for r in out.collect()}


def test_nulls_pass_checks_and_references(spark):
    rows = [_posting(1, salary=None), _posting(2, work=None), _posting(3, company=None)]
    assert _rules(spark, "postings", rows) == {1: None, 2: None, 3: None}
    grads = [_graduate(1, degree=None), _graduate(2, entry=None), _graduate(3, company=None),
             _graduate(4, phone=None)]
    assert _rules(spark, "graduates", grads) == {1: None, 2: None, 3: None, 4: None}


def test_boundaries_and_codes_are_rejected(spark):
    rows = [_posting(1, salary="4250.00"), _posting(2, work="full"), _posting(3, salary="4250.40")]
    assert _rules(spark, "postings", rows) == {1: "salary_floor", 2: "work_type", 3: None}
    grads = [_graduate(1, entry=0), _graduate(2, grad=2023, entry=2019), _graduate(3, gender=None),
             _graduate(4, gender="E"), _graduate(5, entry=2014, grad=2014)]
    assert _rules(spark, "graduates", grads) == {
        1: "entry_year_range", 2: "graduation_year_range", 3: "gender_code",
        4: "gender_code", 5: "year_order"}


def test_phone_width_and_length(spark):
    grads = [_graduate(1, phone="0555123456"), _graduate(2, phone="0555123456 "),
             _graduate(3, phone="055512345678"), _graduate(4, phone="abcdefghijk")]
    assert _rules(spark, "graduates", grads) == {
        1: "phone_length", 2: "phone_length", 3: "width", 4: None}


def test_first_failure_wins(spark):
    row = _graduate(1, entry=2015, grad=2014, gender="x", phone="1")
    assert _rules(spark, "graduates", [row]) == {1: "year_order"}


def test_cascade_counts_a_row_reached_twice_once(spark):
    tables = {name: spark.createDataFrame([], SCHEMAS[name]) for name in TABLES}
    tables["companies"] = spark.createDataFrame([(1, "Acme", "IT", "05550000000", 1, 1)],
                                                SCHEMAS["companies"])
    tables["departments"] = spark.createDataFrame([(1, "Math", "Science", 1)],
                                                  SCHEMAS["departments"])
    tables["graduates"] = spark.createDataFrame([_graduate(1)], SCHEMAS["graduates"])
    requests = spark.createDataFrame(
        [(1, "company", 1, dt.datetime(2022, 1, 1)), (2, "department", 1, dt.datetime(2022, 1, 2))],
        SCHEMAS["removal_requests"])
    removed = removals.removed_list(removals.cascade_delete(tables, requests)).collect()
    assert sorted((r.table_name, r.row_id) for r in removed) == [
        ("companies", 1), ("departments", 1), ("graduates", 1)]


def test_rejected_rows_use_up_their_ids(spark, scratch):
    folder = os.path.join(scratch, f"ids-{uuid.uuid4().hex[:8]}")
    batch = spark.createDataFrame(
        [_posting(1), _posting(2, salary="100.00"), _posting(3)], SCHEMAS["postings"])
    classified = loads.classify_table("postings", batch, _parent_keys(spark))
    numbered = ids.draw_ids(spark, folder, "postings", classified, ids.feed_order("postings"))
    assert sorted(r.new_id for r in numbered.where(F.col("accepted")).collect()) == [1, 3]
    assert ids.read_next_value(spark, folder, "postings") == 4
