"""Analytics over the validated registry: what the accepted rows say about employers,
sectors, provinces, departments and applicants.

Every query here starts from the rows a validated load accepts (one row per key, every
reference pointing at an accepted parent), computed lazily in the same plan as the
query. Two habits keep the plans sound at scale:

* aggregate before joining: applications are first reduced per posting (or per
  posting and applicant), postings per company, so a hot posting or employer reaches
  the join as one row per map task instead of a third of the feed;
* approximate aggregates merge sketches (HyperLogLog, quantile summaries), so a hot
  group never holds its raw values in one task.

Joins of a fact table against a parent keep the parent unbroadcast in the plan;
adaptive execution switches to a broadcast only when it has measured the parent side
below the broadcast threshold, and splits skewed partitions otherwise.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from relkit.plans.loads import accepted_keys_of, ancestors_of, by_level, classify_table, stored_form
from relkit.plans.queries import same_period_peer_counts
from relkit.sources.tables import LOAD_ORDER, read_raw_tables
from relkit.sources.workspace import materialized

# The posting whose applicants ``posting_applicants`` lists by default.
DEFAULT_POSTING = 1
# How many employers the top-applications report keeps.
TOP_COMPANIES = 10
# Sketch sizes: HyperLogLog with 2^12 registers (about 1.6% standard error) and
# quantile summaries with relative rank error 1/10000.
HLL_LG_K = 12
QUANTILE_ACCURACY = 10000


def accepted_as_given(raw: dict[str, DataFrame], names) -> dict[str, DataFrame]:
    """Accepted rows of ``names`` with their text exactly as the feed gave it.

    Each needed table (``names`` and their ancestors) is validated once, parents
    first, and its accepted rows are stored in the shared folder and read back. A
    child then checks its references against the stored parent keys, so no table is
    scanned or shuffled again for each path that reaches it (locations alone is
    reached by three), and a lost executor recomputes one table, not the chain.
    """
    needed = set(names) | ancestors_of(names)
    keys: dict[str, DataFrame] = {}

    def store(name: str) -> DataFrame:
        classified = classify_table(name, raw[name], keys)
        rows = materialized(classified.where(F.col("accepted")), f"accepted-{name}")
        keys[name] = accepted_keys_of(name, rows)  # read by children on a later level
        return rows

    stored = by_level(store, needed)
    return {n: stored[n] for n in names}


def accepted(raw: dict[str, DataFrame], names) -> dict[str, DataFrame]:
    """Accepted rows of ``names`` in stored form, validated against their parents."""
    return {n: stored_form(n, df) for n, df in accepted_as_given(raw, names).items()}


# --- employers and applications ------------------------------------------------------

def _per_posting(applications: DataFrame) -> DataFrame:
    """Applications counted per posting: (posting_id, applications)."""
    return (
        applications.where(F.col("posting_id").isNotNull())
        .groupBy("posting_id")
        .agg(F.count(F.lit(1)).alias("applications"))
    )


def _applicant_pairs(applications: DataFrame) -> DataFrame:
    """Distinct (posting_id, graduate_id) pairs with both ids present."""
    return (
        applications.where(F.col("posting_id").isNotNull() & F.col("graduate_id").isNotNull())
        .select("posting_id", "graduate_id")
        .distinct()
    )


def company_application_counts(postings: DataFrame, applications: DataFrame) -> DataFrame:
    """Per employer: postings with applications, applications, distinct applicants.

    ``postings`` and ``applications`` are accepted rows (one per key).
    """
    owners = postings.where(F.col("company_id").isNotNull()).select("posting_id", "company_id")
    per_company = (
        _per_posting(applications)
        .join(owners, "posting_id")
        .groupBy("company_id")
        .agg(F.count(F.lit(1)).alias("postings"), F.sum("applications").alias("applications"))
    )
    applicants = (
        _applicant_pairs(applications)
        .join(owners, "posting_id")
        .select("company_id", "graduate_id")
        .distinct()
        .groupBy("company_id")
        .agg(F.count(F.lit(1)).alias("applicants"))
    )
    return (
        per_company.join(applicants, "company_id", "left")
        .select(
            "company_id",
            F.col("postings").cast("bigint").alias("postings"),
            F.col("applications").cast("bigint").alias("applications"),
            F.coalesce(F.col("applicants"), F.lit(0)).cast("bigint").alias("applicants"),
        )
    )


def top_companies_by_applications(counts: DataFrame, k: int = TOP_COMPANIES) -> DataFrame:
    """The ``k`` employers with the most applications (ties: smaller company_id first).

    ``orderBy().limit()`` plans as a top-k: every task keeps its own best ``k`` rows and
    only those reach the final merge, so numbering the result is a window over ``k``
    rows.
    """
    order = [F.col("applications").desc(), F.col("company_id").asc()]
    top = counts.orderBy(*order).limit(k)
    return top.select(
        F.row_number().over(Window.orderBy(*order)).cast("int").alias("position"),
        "company_id", "applications", "applicants",
    )


def approx_applicants_per_company(postings: DataFrame, applications: DataFrame,
                                  lg_k: int = HLL_LG_K) -> DataFrame:
    """Estimated distinct applicants per employer from mergeable HyperLogLog sketches.

    ``applications`` may hold copies and unchecked rows: a sketch counts each graduate
    once. One sketch is built per posting (a partial aggregate, so a hot posting is
    one sketch per map task), joined to its employer and merged per employer.
    """
    sketches = (
        applications.where(F.col("posting_id").isNotNull() & F.col("graduate_id").isNotNull())
        .groupBy("posting_id")
        .agg(F.hll_sketch_agg("graduate_id", lg_k).alias("sketch"))
    )
    owners = postings.where(F.col("company_id").isNotNull()).select("posting_id", "company_id")
    return (
        sketches.join(owners, "posting_id")
        .groupBy("company_id")
        .agg(F.hll_union_agg("sketch").alias("sketch"))
        .select("company_id",
                F.hll_sketch_estimate("sketch").cast("double").alias("applicants_estimate"))
    )


def graduate_application_counts(postings: DataFrame, applications: DataFrame) -> DataFrame:
    """Per applicant: applications, distinct postings and employers, first and last date.

    Applications are first reduced to one row per (graduate, posting), so a posting's
    employer is looked up once per applicant rather than once per application.
    """
    per_pair = (
        applications.where(F.col("graduate_id").isNotNull())
        .groupBy("graduate_id", "posting_id")
        .agg(
            F.count(F.lit(1)).alias("applications"),
            F.min("applied_on").alias("first_applied"),
            F.max("applied_on").alias("last_applied"),
        )
    )
    owners = postings.select("posting_id", "company_id")
    return (
        per_pair.join(owners, "posting_id", "left")
        .groupBy("graduate_id")
        .agg(
            F.sum("applications").cast("bigint").alias("applications"),
            F.count("posting_id").alias("postings"),
            F.count_distinct("company_id").alias("companies"),
            F.min("first_applied").alias("first_applied"),
            F.max("last_applied").alias("last_applied"),
        )
    )


def posting_applicants(graduates: DataFrame, applications: DataFrame,
                       posting_id: int = DEFAULT_POSTING) -> DataFrame:
    """Distinct applicants of one posting with their names and application counts."""
    counts = (
        applications.where((F.col("posting_id") == F.lit(posting_id))
                           & F.col("graduate_id").isNotNull())
        .groupBy("graduate_id")
        .agg(F.count_distinct("application_id").alias("applications"))
    )
    names = graduates.select("graduate_id", "first_name", "last_name")
    return counts.join(names, "graduate_id", "left").select(
        "graduate_id", "first_name", "last_name", "applications"
    )


def application_details(applications: DataFrame, graduates: DataFrame, postings: DataFrame,
                        companies: DataFrame) -> DataFrame:
    """Every accepted application with applicant names, posting and employer name.

    Left joins keep applications whose references are null.
    """
    g = graduates.select("graduate_id", "first_name", "last_name")
    p = postings.select("posting_id", "job_title", "salary", "company_id")
    c = companies.select("company_id", F.col("name").alias("company_name"))
    return (
        applications.select("application_id", "applied_on", "graduate_id", "posting_id")
        .join(g, "graduate_id", "left")
        .join(p, "posting_id", "left")
        .join(c, "company_id", "left")
        .select("application_id", "applied_on", "graduate_id", "first_name", "last_name",
                "posting_id", "job_title", "salary", "company_id", "company_name")
    )


# --- graduates and departments -------------------------------------------------------

def department_employment(graduates: DataFrame) -> DataFrame:
    """Per department: accepted graduates, how many have an employer, and the share."""
    return (
        graduates.where(F.col("department_id").isNotNull())
        .groupBy("department_id")
        .agg(F.count(F.lit(1)).alias("graduates"), F.count("company_id").alias("employed"))
        .withColumn("employed_share", F.col("employed").cast("double") / F.col("graduates"))
    )


def graduates_with_employers(graduates: DataFrame, companies: DataFrame) -> DataFrame:
    """Each employed accepted graduate with the employer's name and sector."""
    c = companies.select("company_id", F.col("name").alias("company_name"), "sector")
    return (
        graduates.where(F.col("company_id").isNotNull())
        .select("graduate_id", "first_name", "last_name", "company_id")
        .join(c, "company_id")
        .select("graduate_id", "first_name", "last_name", "company_id", "company_name", "sector")
    )


# --- salaries by sector and province -------------------------------------------------

def _salary_sums_per_company(postings: DataFrame) -> DataFrame:
    """Exact decimal salary sum and count of non-null salaries per non-null company."""
    return (
        postings.where(F.col("company_id").isNotNull())
        .groupBy("company_id")
        .agg(F.sum("salary").alias("salary_sum"), F.count("salary").alias("salary_count"))
    )


def _mean_of_sums() -> F.Column:
    return F.sum("salary_sum").cast("double") / F.nullif(F.sum("salary_count"), F.lit(0))


def sector_mean_salary(postings: DataFrame, companies: DataFrame) -> DataFrame:
    """Mean posted salary per employer sector (null sector is one group).

    Postings are summed per company before the join; the sector mean is the ratio of
    exact decimal sums, so it equals the mean over the individual salaries.
    """
    return (
        _salary_sums_per_company(postings)
        .join(companies.select("company_id", "sector"), "company_id")
        .groupBy("sector")
        .agg(_mean_of_sums().alias("avg_salary"))
    )


def province_mean_salary(postings: DataFrame, companies: DataFrame,
                         locations: DataFrame) -> DataFrame:
    """Mean posted salary per province of the employer's location (exact text)."""
    per_location = (
        _salary_sums_per_company(postings)
        .join(companies.where(F.col("location_id").isNotNull())
              .select("company_id", "location_id"), "company_id")
        .groupBy("location_id")
        .agg(F.sum("salary_sum").alias("salary_sum"), F.sum("salary_count").alias("salary_count"))
    )
    return (
        per_location.join(locations.select("location_id", "province"), "location_id")
        .groupBy("province")
        .agg(_mean_of_sums().alias("avg_salary"))
    )


def sector_salary_quantiles(postings: DataFrame, companies: DataFrame,
                            accuracy: int = QUANTILE_ACCURACY) -> DataFrame:
    """Salary count, approximate median and 90th percentile per employer sector.

    ``percentile_approx`` keeps a mergeable quantile summary per group, returns one of
    the group's values and is off by at most ``n / accuracy`` ranks.
    """
    matched = (
        postings.where(F.col("company_id").isNotNull() & F.col("salary").isNotNull())
        .select("company_id", "salary")
        .join(companies.select("company_id", "sector"), "company_id")
    )
    q = F.percentile_approx("salary", [0.5, 0.9], accuracy)
    return (
        matched.groupBy("sector")
        .agg(F.count(F.lit(1)).alias("salaries"), q.alias("q"))
        .select(
            "sector", "salaries",
            F.col("q")[0].cast("decimal(18,2)").alias("median"),
            F.col("q")[1].cast("decimal(18,2)").alias("p90"),
        )
    )


# --- jobs ----------------------------------------------------------------------------

def _raw(spark: SparkSession, base_dir: str) -> dict[str, DataFrame]:
    return read_raw_tables(spark, base_dir, LOAD_ORDER)


def company_application_counts_job(spark: SparkSession, base_dir: str) -> DataFrame:
    t = accepted(_raw(spark, base_dir), ("postings", "applications"))
    return company_application_counts(t["postings"], t["applications"])


def top_companies_by_applications_job(spark: SparkSession, base_dir: str) -> DataFrame:
    return top_companies_by_applications(company_application_counts_job(spark, base_dir))


def approx_applicants_per_company_job(spark: SparkSession, base_dir: str) -> DataFrame:
    raw = _raw(spark, base_dir)
    postings = accepted(raw, ("postings",))["postings"]
    return approx_applicants_per_company(postings, raw["applications"])


def graduate_application_counts_job(spark: SparkSession, base_dir: str) -> DataFrame:
    t = accepted(_raw(spark, base_dir), ("postings", "applications"))
    return graduate_application_counts(t["postings"], t["applications"])


def posting_applicants_job(spark: SparkSession, base_dir: str) -> DataFrame:
    t = accepted(_raw(spark, base_dir), ("graduates", "applications"))
    return posting_applicants(t["graduates"], t["applications"])


def application_details_job(spark: SparkSession, base_dir: str) -> DataFrame:
    t = accepted(_raw(spark, base_dir), ("applications", "graduates", "postings", "companies"))
    return application_details(t["applications"], t["graduates"], t["postings"], t["companies"])


def department_employment_job(spark: SparkSession, base_dir: str) -> DataFrame:
    return department_employment(accepted(_raw(spark, base_dir), ("graduates",))["graduates"])


def graduates_with_employers_job(spark: SparkSession, base_dir: str) -> DataFrame:
    t = accepted(_raw(spark, base_dir), ("graduates", "companies"))
    return graduates_with_employers(t["graduates"], t["companies"])


def same_period_peer_counts_job(spark: SparkSession, base_dir: str) -> DataFrame:
    return same_period_peer_counts(accepted(_raw(spark, base_dir), ("graduates",))["graduates"])


def sector_mean_salary_job(spark: SparkSession, base_dir: str) -> DataFrame:
    t = accepted(_raw(spark, base_dir), ("postings", "companies"))
    return sector_mean_salary(t["postings"], t["companies"])


def province_mean_salary_job(spark: SparkSession, base_dir: str) -> DataFrame:
    t = accepted_as_given(_raw(spark, base_dir), ("postings", "companies", "locations"))
    return province_mean_salary(t["postings"], t["companies"], t["locations"])


def sector_salary_quantiles_job(spark: SparkSession, base_dir: str) -> DataFrame:
    t = accepted(_raw(spark, base_dir), ("postings", "companies"))
    return sector_salary_quantiles(t["postings"], t["companies"])


# --- reference SQL (DuckDB dialect, tables registered under their own names) ------

def _accepted_sql() -> str:
    """CTEs A, G, P, C, L: the accepted rows of each load, dates parsed."""
    from relkit.plans.loads import _PARSED, _load_ctes

    return _load_ctes() + f""",
A AS (SELECT *, {_PARSED} AS applied_date FROM applications_out WHERE rule IS NULL),
G AS (SELECT * FROM graduates_out WHERE rule IS NULL),
P AS (SELECT * FROM postings_out WHERE rule IS NULL),
C AS (SELECT * FROM companies_out WHERE rule IS NULL),
L AS (SELECT * FROM locations_out WHERE rule IS NULL)
"""


COMPANY_APPLICATION_COUNTS_SQL = _accepted_sql() + """
SELECT p.company_id, count(DISTINCT p.posting_id) AS postings, count(*) AS applications,
       count(DISTINCT a.graduate_id) AS applicants
FROM A a JOIN P p ON a.posting_id = p.posting_id
WHERE p.company_id IS NOT NULL GROUP BY p.company_id
"""

TOP_COMPANIES_BY_APPLICATIONS_SQL = f"""
SELECT CAST(row_number() OVER (ORDER BY applications DESC, company_id) AS INTEGER) AS position,
       company_id, applications, applicants
FROM ({COMPANY_APPLICATION_COUNTS_SQL}) ORDER BY applications DESC, company_id LIMIT {TOP_COMPANIES}
"""

DEPARTMENT_EMPLOYMENT_SQL = _accepted_sql() + """
SELECT department_id, count(*) AS graduates, count(company_id) AS employed,
       CAST(count(company_id) AS DOUBLE) / count(*) AS employed_share
FROM G WHERE department_id IS NOT NULL GROUP BY department_id
"""

GRADUATE_APPLICATION_COUNTS_SQL = _accepted_sql() + """
SELECT a.graduate_id, count(*) AS applications, count(DISTINCT a.posting_id) AS postings,
       count(DISTINCT p.company_id) AS companies,
       min(a.applied_date) AS first_applied, max(a.applied_date) AS last_applied
FROM A a LEFT JOIN P p ON a.posting_id = p.posting_id
WHERE a.graduate_id IS NOT NULL GROUP BY a.graduate_id
"""

GRADUATES_WITH_EMPLOYERS_SQL = _accepted_sql() + """
SELECT g.graduate_id, g.first_name, g.last_name, g.company_id, c.name AS company_name, c.sector
FROM G g JOIN C c ON g.company_id = c.company_id
"""

APPLICATION_DETAILS_SQL = _accepted_sql() + """
SELECT a.application_id, a.applied_date AS applied_on, a.graduate_id, g.first_name, g.last_name,
       a.posting_id, p.job_title, p.salary, p.company_id, c.name AS company_name
FROM A a LEFT JOIN G g ON a.graduate_id = g.graduate_id
LEFT JOIN P p ON a.posting_id = p.posting_id
LEFT JOIN C c ON p.company_id = c.company_id
"""

POSTING_APPLICANTS_SQL = _accepted_sql() + f"""
SELECT a.graduate_id, g.first_name, g.last_name, count(DISTINCT a.application_id) AS applications
FROM A a LEFT JOIN G g ON a.graduate_id = g.graduate_id
WHERE a.posting_id = {DEFAULT_POSTING} AND a.graduate_id IS NOT NULL
GROUP BY a.graduate_id, g.first_name, g.last_name
"""

SAME_PERIOD_PEER_COUNTS_SQL = _accepted_sql() + """
SELECT g.graduate_id, g.department_id, g.entry_year, g.graduation_year,
       count(*) OVER (PARTITION BY g.department_id, g.entry_year, g.graduation_year) - 1 AS peers
FROM G g
WHERE g.department_id IS NOT NULL AND g.entry_year IS NOT NULL AND g.graduation_year IS NOT NULL
"""

SECTOR_MEAN_SALARY_SQL = _accepted_sql() + """
SELECT c.sector, CAST(sum(p.salary) AS DOUBLE) / NULLIF(count(p.salary), 0) AS avg_salary
FROM P p JOIN C c ON p.company_id = c.company_id GROUP BY c.sector
"""

PROVINCE_MEAN_SALARY_SQL = _accepted_sql() + """
SELECT l.province, CAST(sum(p.salary) AS DOUBLE) / NULLIF(count(p.salary), 0) AS avg_salary
FROM P p JOIN C c ON p.company_id = c.company_id JOIN L l ON c.location_id = l.location_id
GROUP BY l.province
"""

# Exact distinct applicants per employer, which the estimate must approach.
EXACT_APPLICANTS_PER_COMPANY_SQL = _accepted_sql() + """
SELECT p.company_id, count(DISTINCT a.graduate_id) AS applicants
FROM applications a JOIN P p ON a.posting_id = p.posting_id
WHERE p.company_id IS NOT NULL AND a.graduate_id IS NOT NULL GROUP BY p.company_id
"""

# Every matched salary with its sector, the population the quantiles summarise.
SECTOR_SALARIES_SQL = _accepted_sql() + """
SELECT c.sector, p.salary FROM P p JOIN C c ON p.company_id = c.company_id
WHERE p.salary IS NOT NULL
"""
