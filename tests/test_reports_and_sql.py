"""Reports and SQL-callable functions: same rows as the reference SQL; functions and
views follow their tables when those are registered again."""

from __future__ import annotations

import os

import pytest
from pyspark.sql import functions as F

from relkit.plans import reports, sql_functions
from relkit.sources.tables import read_table
from tests.support import assert_same, duck

CASES = {
    "cohort_peers_report": (reports.cohort_peers_report_job, reports.COHORT_PEERS_REPORT_SQL),
    "department_graduates_report": (reports.department_graduates_report_job,
                                    reports.DEPARTMENT_GRADUATES_REPORT_SQL),
    "company_postings_report": (reports.company_postings_report_job,
                                reports.COMPANY_POSTINGS_REPORT_SQL),
    "company_employees_report": (reports.company_employees_report_job,
                                 reports.COMPANY_EMPLOYEES_REPORT_SQL),
    "sql_companies_above_avg_salary": (sql_functions.sql_companies_above_avg_salary_job,
                                       sql_functions.SQL_COMPANIES_ABOVE_AVG_SALARY_SQL),
    "sql_company_employees": (sql_functions.sql_company_employees_job,
                              sql_functions.SQL_COMPANY_EMPLOYEES_SQL),
    "applied_postings_view": (sql_functions.applied_postings_view_job,
                              sql_functions.APPLIED_POSTINGS_VIEW_SQL),
}


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("name", sorted(CASES))
def test_matches_sql(spark, data_dir, folder, name):
    base = os.path.join(data_dir, folder)
    job, sql = CASES[name]
    assert_same(job(spark, base), duck(base), sql)


def test_null_values_are_written_as_marker(spark):
    # Made-up postings of company 1: one without salary or title, one with cents.
    rows = [(7, None, None, "Full", 1, 1), (8, "7500.30", "Dev", "Part", 1, 2),
            (9, "12000.00", "Ops", None, 1, 3)]
    df = spark.createDataFrame(rows, "posting_id bigint, salary string, job_title string, "
                                     "work_type string, company_id bigint, seq bigint")
    df = df.withColumn("salary", F.col("salary").cast("decimal(18,2)"))
    got = [r.line for r in reports.company_postings_report(df).orderBy("position").collect()]
    assert got == [
        "Posting ID: 7 salary: <NULL> title: <NULL> work type: Full",
        "Posting ID: 9 salary: 12000 title: Ops work type: <NULL>",
        "Posting ID: 8 salary: 7500.30 title: Dev work type: Part",
    ]


def test_header_written_without_match(spark, data_dir):
    base = os.path.join(data_dir, "odd")
    c, g = read_table(spark, base, "companies"), read_table(spark, base, "graduates")
    lines = reports.company_employees_report(c, g, "no such company").collect()
    assert [(r.line_no, r.line) for r in lines] == [(1, "Graduates working at no such company:")]
