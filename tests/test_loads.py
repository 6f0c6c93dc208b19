"""Validated loads: results match the reference SQL, outputs are written, laws hold."""

from __future__ import annotations

import os

import pytest
from pyspark.sql import functions as F

from relkit.plans import loads
from relkit.sources.tables import LOAD_ORDER, read_raw_tables
from tests.support import assert_same, duck

CASES = {
    "load_locations": (loads.load_locations_job, loads.LOAD_LOCATIONS_SQL),
    "load_departments": (loads.load_departments_job, loads.LOAD_DEPARTMENTS_SQL),
    "load_companies": (loads.load_companies_job, loads.LOAD_COMPANIES_SQL),
    "load_postings": (loads.load_postings_job, loads.LOAD_POSTINGS_SQL),
    "load_graduates": (loads.load_graduates_job, loads.LOAD_GRADUATES_SQL),
    "load_applications": (loads.load_applications_job, loads.LOAD_APPLICATIONS_SQL),
}


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("name", sorted(CASES))
def test_load_matches_sql(spark, data_dir, folder, name):
    base = os.path.join(data_dir, folder)
    job, sql = CASES[name]
    assert_same(job(spark, base), duck(base), sql)


def test_related_load_laws_and_resume(spark, data_dir, scratch):
    base = os.path.join(data_dir, "odd")
    raw = read_raw_tables(spark, base, LOAD_ORDER)
    out = os.path.join(scratch, "related-load")
    folders = loads.load_related_tables(raw, out)
    results = loads.read_load_results(spark, folders)
    assert_same(results, duck(base), loads.LOAD_RELATED_TABLES_SQL)
    assert_same(loads.rejection_counts(results), duck(base), loads.REJECTION_COUNTS_SQL)

    stored = loads.read_stored(spark, folders)
    # Accepted keys are distinct and non-null per table.
    for name, df in stored.items():
        key = {"locations": "location_id", "departments": "department_id",
               "companies": "company_id", "postings": "posting_id",
               "graduates": "graduate_id", "applications": "application_id"}[name]
        assert df.where(F.col(key).isNull()).count() == 0
        assert df.count() == df.select(key).distinct().count()
    # No accepted row refers to a key its parent table did not accept.
    g, c = stored["graduates"], stored["companies"]
    assert g.where(F.col("company_id").isNotNull()).join(c, "company_id", "left_anti").count() == 0
    a, p = stored["applications"], stored["postings"]
    assert a.where(F.col("posting_id").isNotNull()).join(p, "posting_id", "left_anti").count() == 0
    # Stored forms: fixed-width codes lose trailing blanks, dates are dates.
    assert dict(a.dtypes)["applied_on"] == "date"
    assert g.where(F.col("gender").endswith(" ")).count() == 0
    # Rejected rows are in the quarantine, accepted ones are not.
    q = loads.read_quarantine(spark, out)
    assert q.count() == results.where(~F.col("accepted")).count()

    # A rerun finds every table loaded and writes nothing new.
    again = loads.load_related_tables(raw, out)
    assert again == folders


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_incremental_load_equals_full_load(spark, data_dir, folder):
    base = os.path.join(data_dir, folder)
    assert_same(loads.incremental_application_load_job(spark, base), duck(base),
                loads.INCREMENTAL_APPLICATION_LOAD_SQL)


def test_incremental_runs_append_once(spark, data_dir, scratch):
    raw = read_raw_tables(spark, os.path.join(data_dir, "odd"), LOAD_ORDER)
    out = os.path.join(scratch, "incremental")
    first = loads.incremental_application_load(raw, out)
    runs = loads.completed_runs(spark, out)
    assert sorted(runs) == ["run-1", "run-2"]
    r1 = spark.read.parquet(f"{runs['run-1']}/report").select("application_id")
    r2 = spark.read.parquet(f"{runs['run-2']}/report").select("application_id")
    assert r1.join(r2, "application_id").count() == 0
    # Rerunning both runs finds them complete and adds nothing.
    again = loads.incremental_application_load(raw, out)
    assert loads.completed_runs(spark, out) == runs
    assert again.count() == first.count()
    stored = [spark.read.parquet(f"{f}/stored") for f in runs.values()]
    assert sum(df.count() for df in stored) == first.where("accepted").count()
