"""The registry's lookups as SQL objects: a table function, an array-valued scalar
function and a view, callable by name from ``spark.sql``.

All three are defined in SQL over the session's table views (``postings``,
``applications``, ``companies``, ``graduates``), so every call or read resolves the
views afresh. Views of stored tables (``register_stored_tables``) list the table's files
each time, so the next call sees rows added since. Views of DataFrames
(``register_tables``) keep to the files that the DataFrame was made from until they are
registered again.
Catalyst inlines the function bodies into the calling query, so they are planned like
any other join and aggregation (pushed-down filters, partial aggregates).
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession

from relkit.plans import queries as q
from relkit.sources.tables import SCHEMAS

ABOVE_AVG_FUNCTION = "companies_above_avg_salary"
EMPLOYEES_FUNCTION = "company_employees"
APPLIED_POSTINGS_VIEW = "applied_postings"

_MEAN = "CAST(sum(salary) AS DOUBLE) / NULLIF(count(salary), 0)"

# Companies (null company_id is one group) whose mean salary is strictly above the
# mean over all postings rounded to single precision.
ABOVE_AVG_FUNCTION_DDL = f"""
CREATE OR REPLACE TEMPORARY FUNCTION {ABOVE_AVG_FUNCTION}()
RETURNS TABLE (company_id BIGINT, avg_salary DOUBLE)
RETURN SELECT company_id, avg_salary
FROM (SELECT company_id, {_MEAN} AS avg_salary FROM postings GROUP BY company_id)
WHERE avg_salary > (SELECT CAST(CAST({_MEAN} AS FLOAT) AS DOUBLE) FROM postings)
"""

# The graduates (one per distinct row) employed by any company carrying exactly the
# given name, as a sorted array of records; null when there is none or the name is null.
EMPLOYEES_FUNCTION_DDL = f"""
CREATE OR REPLACE TEMPORARY FUNCTION {EMPLOYEES_FUNCTION}(company_name STRING)
RETURNS ARRAY<STRUCT<id: BIGINT, first_name: STRING, last_name: STRING>>
RETURN SELECT CASE WHEN count(*) > 0 THEN sort_array(collect_list(employee)) END
FROM (SELECT named_struct('id', g.graduate_id, 'first_name', g.first_name,
                          'last_name', g.last_name) AS employee, c.name
      FROM (SELECT DISTINCT seq, graduate_id, first_name, last_name, company_id
            FROM graduates) g
      JOIN (SELECT DISTINCT company_id, name FROM companies) c
        ON g.company_id = c.company_id)
WHERE name = company_name
"""

# Distinct posting contents whose posting_id some application names.
APPLIED_POSTINGS_VIEW_DDL = f"""
CREATE OR REPLACE TEMPORARY VIEW {APPLIED_POSTINGS_VIEW} AS
SELECT DISTINCT p.posting_id, p.salary, p.job_title, p.work_type, p.company_id
FROM postings p
LEFT SEMI JOIN (SELECT DISTINCT posting_id FROM applications) a ON p.posting_id = a.posting_id
"""


def register_tables(spark: SparkSession, tables: dict[str, DataFrame]) -> None:
    """(Re-)register each table as a session view under its own name."""
    for name, df in tables.items():
        df.createOrReplaceTempView(name)


def register_stored_tables(spark: SparkSession, base_dir: str, names: Iterable[str]) -> None:
    """(Re-)register ``<base_dir>/<name>.parquet`` as a view that lists its files on every read."""
    for name in names:
        columns = ", ".join(f"CAST({f.name} AS {f.dataType.simpleString()}) AS {f.name}" for f in SCHEMAS[name])
        path = f"{base_dir.rstrip('/')}/{name}.parquet".replace("`", "``")
        spark.sql(f"CREATE OR REPLACE TEMPORARY VIEW {name} AS SELECT {columns} FROM parquet.`{path}`")


def register_functions(spark: SparkSession) -> None:
    """Register the table function, the array function and the view."""
    for ddl in (ABOVE_AVG_FUNCTION_DDL, EMPLOYEES_FUNCTION_DDL, APPLIED_POSTINGS_VIEW_DDL):
        spark.sql(ddl)


def _register(spark: SparkSession, base_dir: str, names) -> None:
    register_stored_tables(spark, base_dir, names)
    register_functions(spark)


# --- jobs ---------------------------------------------------------------------------

def sql_companies_above_avg_salary_job(spark: SparkSession, base_dir: str) -> DataFrame:
    _register(spark, base_dir, ("postings", "applications", "companies", "graduates"))
    return spark.sql(f"SELECT * FROM {ABOVE_AVG_FUNCTION}()")


def sql_company_employees_job(spark: SparkSession, base_dir: str) -> DataFrame:
    _register(spark, base_dir, ("postings", "applications", "companies", "graduates"))
    return spark.sql(f"SELECT {EMPLOYEES_FUNCTION}('{q.DEFAULT_COMPANY_NAME}') AS employees")


def applied_postings_view_job(spark: SparkSession, base_dir: str) -> DataFrame:
    _register(spark, base_dir, ("postings", "applications", "companies", "graduates"))
    return spark.table(APPLIED_POSTINGS_VIEW)


# --- reference SQL (DuckDB dialect, tables registered under their own names) ------

SQL_COMPANIES_ABOVE_AVG_SALARY_SQL = q.COMPANIES_ABOVE_AVG_SALARY_SQL
SQL_COMPANY_EMPLOYEES_SQL = q.COMPANY_EMPLOYEES_SQL
APPLIED_POSTINGS_VIEW_SQL = q.POSTINGS_WITH_APPLICATIONS_SQL
