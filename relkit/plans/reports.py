"""Message reports: one text line per result row of the registry's lookups.

Each report is a projection of its lookup through ``functions.message``, which writes a
missing value as ``<NULL>`` instead of losing the whole line, and is written as a text
output below the shared folder. Ordered reports carry their position and are written in
that order; the positions come from ``dense_positions``, so no report ever funnels its
rows through one task to number them.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from relkit.functions.text import message, salary_text
from relkit.plans import queries as q
from relkit.sources.tables import read_table
from relkit.sources.workspace import job_folder


def cohort_peers_report(graduates: DataFrame, entry_year: int = q.DEFAULT_ENTRY_YEAR,
                        graduation_year: int = q.DEFAULT_GRADUATION_YEAR) -> DataFrame:
    """'You studied in the same years as FIRST LAST of department DEPT.' per triple."""
    peers = q.cohort_peers(graduates, entry_year, graduation_year)
    return peers.select(message(
        "You studied in the same years as ", F.col("first_name"), " ", F.col("last_name"),
        " of department ", F.col("department_id"), ".",
    ).alias("line"))


def department_graduates_report(graduates: DataFrame,
                                department_id: int = q.DEFAULT_DEPARTMENT) -> DataFrame:
    """'Graduate ID: ID name: FIRST LAST' per graduate row of the department."""
    rows = q.department_graduates(graduates, department_id)
    return rows.select(_graduate_line(F.col("graduate_id")).alias("line"))


def company_postings_report(postings: DataFrame, company_id: int = q.DEFAULT_COMPANY) -> DataFrame:
    """Numbered posting lines of one company, highest salary first."""
    ranked = q.company_postings(postings, company_id)
    return ranked.select("position", message(
        "Posting ID: ", F.col("posting_id"), " salary: ", salary_text("salary"),
        " title: ", F.col("job_title"), " work type: ", F.col("work_type"),
    ).alias("line"))


def company_employees_report(companies: DataFrame, graduates: DataFrame,
                             company_name: str | None = q.DEFAULT_COMPANY_NAME) -> DataFrame:
    """A header line, then one line per employee of the companies with that name.

    Employees come as flat numbered rows, not as one array, so a large employer's
    report is produced by many tasks.
    """
    spark = companies.sparkSession
    header = spark.range(1).select(
        F.lit(1).cast("int").alias("line_no"),
        message("Graduates working at ", F.lit(company_name).cast("string"), ":").alias("line"),
    )
    rows = q.company_employee_rows(companies, graduates, company_name)
    body = rows.select(
        (F.col("position") + 1).cast("int").alias("line_no"),
        _graduate_line(F.col("id")).alias("line"),
    )
    return header.unionByName(body)


def _graduate_line(graduate_id):
    return message("Graduate ID: ", graduate_id, " name: ", F.col("first_name"), " ",
                   F.col("last_name"))


def write_lines(report: DataFrame, path: str, order: str | None = None) -> None:
    """Write the report's lines as text, in ``order`` when the report has one."""
    lines = report.orderBy(order) if order else report
    lines.select("line").write.text(path)


# --- jobs ---------------------------------------------------------------------------

def _written(report: DataFrame, name: str, order: str | None = None) -> DataFrame:
    write_lines(report, job_folder(report.sparkSession, name), order)
    return report


def cohort_peers_report_job(spark: SparkSession, base_dir: str) -> DataFrame:
    report = cohort_peers_report(read_table(spark, base_dir, "graduates"))
    return _written(report, "cohort_peers_report")


def department_graduates_report_job(spark: SparkSession, base_dir: str) -> DataFrame:
    report = department_graduates_report(read_table(spark, base_dir, "graduates"))
    return _written(report, "department_graduates_report")


def company_postings_report_job(spark: SparkSession, base_dir: str) -> DataFrame:
    report = company_postings_report(read_table(spark, base_dir, "postings"))
    return _written(report, "company_postings_report", "position")


def company_employees_report_job(spark: SparkSession, base_dir: str) -> DataFrame:
    report = company_employees_report(read_table(spark, base_dir, "companies"),
                                      read_table(spark, base_dir, "graduates"))
    return _written(report, "company_employees_report", "line_no")


# --- reference SQL (DuckDB dialect, tables registered under their own names) ------

def _text(col: str) -> str:
    return f"COALESCE(CAST({col} AS VARCHAR), '<NULL>')"


COHORT_PEERS_REPORT_SQL = f"""
SELECT 'You studied in the same years as ' || {_text('first_name')} || ' ' || {_text('last_name')}
       || ' of department ' || {_text('department_id')} || '.' AS line
FROM ({q.COHORT_PEERS_SQL})
"""

DEPARTMENT_GRADUATES_REPORT_SQL = f"""
SELECT 'Graduate ID: ' || {_text('graduate_id')} || ' name: ' || {_text('first_name')} || ' '
       || {_text('last_name')} AS line
FROM ({q.DEPARTMENT_GRADUATES_SQL})
"""

_SALARY_TEXT = (
    "CASE WHEN salary = floor(salary) THEN CAST(CAST(salary AS DECIMAL(38,0)) AS VARCHAR) "
    "ELSE CAST(salary AS VARCHAR) END"
)

COMPANY_POSTINGS_REPORT_SQL = f"""
SELECT position,
       'Posting ID: ' || {_text('posting_id')} || ' salary: ' || {_text(_SALARY_TEXT)}
       || ' title: ' || {_text('job_title')} || ' work type: ' || {_text('work_type')} AS line
FROM ({q.COMPANY_POSTINGS_SQL})
"""

COMPANY_EMPLOYEES_REPORT_SQL = f"""
SELECT 1 AS line_no, 'Graduates working at {q.DEFAULT_COMPANY_NAME}:' AS line
UNION ALL
SELECT CAST(position + 1 AS INTEGER) AS line_no,
       'Graduate ID: ' || {_text('id')} || ' name: ' || {_text('first_name')} || ' '
       || {_text('last_name')} AS line
FROM ({q.COMPANY_EMPLOYEE_ROWS_SQL})
"""
