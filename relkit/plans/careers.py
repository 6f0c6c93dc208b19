"""Who works where and who applies where: contacts, suggestions and the salary floor's effect.

All queries start from accepted rows. Graduates and applicants are counted per group before
they meet other tables, so large departments and popular postings arrive as single rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from relkit.operators.keys import plain_shuffle_key
from relkit.operators.ranking import dense_positions
from relkit.plans.analytics import _accepted_sql, accepted
from relkit.plans.domain import SALARY_FLOOR
from relkit.plans.loads import _load_ctes, classify_table
from relkit.sources.tables import LOAD_ORDER, read_raw_tables
from relkit.sources.workspace import materialized

# Salaries are counted in bands of this width, starting from the salary floor.
BAND_WIDTH = 1000
# How many postings are suggested to a graduate.
SUGGESTIONS = 10


def graduate_employment_by_degree(graduates: DataFrame) -> DataFrame:
    """Graduates, how many have an employer, and their share, per degree and graduation year."""
    return (graduates.groupBy("degree", "graduation_year")
            .agg(F.count("*").alias("graduates"), F.count("company_id").alias("employed"))
            .withColumn("employed_share", F.col("employed").cast("double") / F.col("graduates")))


def posting_salary_bands(classified: DataFrame, floor: int = SALARY_FLOOR, width: int = BAND_WIDTH) -> DataFrame:
    """Accepted postings and those below the salary floor, per salary band and work type.

    A band holds the salaries above ``salary_over`` up to ``salary_over + width``. ``classified``
    are the postings with the ``rule`` that they break; those that break another rule are left out.
    """
    over = F.lit(floor) + (F.ceil((F.col("salary") - floor) / width) - 1) * width
    return (classified.where("accepted OR rule = 'salary_floor'")
            .groupBy(over.cast("bigint").alias("salary_over"), "work_type")
            .agg(F.count_if("accepted").alias("accepted"), F.count_if(~F.col("accepted")).alias("floor_rejected")))


def application_alumni_contacts(applications: DataFrame, graduates: DataFrame, postings: DataFrame) -> DataFrame:
    """For each application, how many others of the applicant's department work at the employer."""
    colleagues = (graduates.where("department_id IS NOT NULL AND company_id IS NOT NULL")
                  .groupBy("department_id", "company_id").agg(F.count("*").alias("there"))
                  .select(F.col("department_id").alias("of"), plain_shuffle_key("company_id").alias("at"), "there"))
    applicants = graduates.select("graduate_id", "department_id", F.col("company_id").alias("own"))
    works_there = F.coalesce(F.col("own") == F.col("company_id"), F.lit(False)).cast("bigint")
    return (applications.select("application_id", "graduate_id", "posting_id")
            .join(applicants, "graduate_id", "left")
            .join(postings.select("posting_id", "company_id"), "posting_id", "left")
            .join(colleagues, (F.col("department_id") == F.col("of"))
                  & (plain_shuffle_key("company_id") == F.col("at")), "left")
            .select("application_id", "graduate_id", "company_id",
                    F.coalesce(F.col("there") - works_there, F.lit(0)).alias("contacts")))


def posting_suggestions(graduates: DataFrame, applications: DataFrame, count: int = SUGGESTIONS) -> DataFrame:
    """For each graduate without an employer, the postings that drew most applicants of their
    department and to which they didn't apply themselves; ties go to the lower posting_id.

    Postings are ranked once per department. A graduate's n-th suggestion has rank n plus
    the number of better ranks that they applied to, so only ranks that somebody needs are
    looked up, and no graduate meets all postings of the department.
    """
    members = graduates.where("department_id IS NOT NULL")
    pairs = materialized(
        applications.where("posting_id IS NOT NULL").select("graduate_id", "posting_id").distinct()
        .join(members.select("graduate_id", "department_id", F.col("company_id").isNull().alias("free")), "graduate_id"),
        "applicant-pairs")
    counts = pairs.groupBy("department_id", "posting_id").agg(F.count("*").alias("applicants"))
    ranked = materialized(
        dense_positions(counts, [F.desc("applicants"), "posting_id"], ["department_id"], name="rank"), "ranked-postings")
    own = (pairs.where("free").join(ranked.select("department_id", "posting_id", "rank"), ["department_id", "posting_id"])
           .select("graduate_id", "rank"))
    better = F.col("rank") - F.col("nth")  # better ranks that the graduate didn't apply to
    skipped = (dense_positions(own, ["rank"], ["graduate_id"], name="nth")
               .where(better < count).groupBy("graduate_id")
               .agg(F.array(*(F.count_if(better < n) for n in range(1, count + 1))).alias("skipped"))
               .select(plain_shuffle_key("graduate_id").alias("key"), "skipped"))
    wanted = materialized(
        members.where("company_id IS NULL").select("graduate_id", "department_id")
        .join(skipped, plain_shuffle_key("graduate_id") == F.col("key"), "left")
        .select("graduate_id", "department_id", F.posexplode(F.coalesce(
            "skipped", F.array_repeat(F.lit(0).cast("bigint"), count))).alias("at", "before"))
        .select("graduate_id", "department_id", (F.col("at") + 1).alias("position"),
                (F.col("at") + 1 + F.col("before")).cast("int").alias("rank")), "wanted-ranks")
    needed = wanted.select("department_id", "rank").distinct()
    top = materialized(ranked.join(needed, ["department_id", "rank"], "left_semi"), "needed-ranks")
    return wanted.join(top, ["department_id", "rank"]).select("graduate_id", "position", "posting_id", "applicants")


# --- jobs -----------------------------------------------------------------------------

def _accepted(spark: SparkSession, base_dir: str, *names: str) -> dict[str, DataFrame]:
    return accepted(read_raw_tables(spark, base_dir, LOAD_ORDER), names)


def graduate_employment_by_degree_job(spark: SparkSession, base_dir: str) -> DataFrame:
    return graduate_employment_by_degree(_accepted(spark, base_dir, "graduates")["graduates"])


def posting_salary_bands_job(spark: SparkSession, base_dir: str) -> DataFrame:
    raw = read_raw_tables(spark, base_dir, LOAD_ORDER)
    companies = accepted(raw, ("companies",))["companies"].select("company_id")
    return posting_salary_bands(classify_table("postings", raw["postings"], {"companies": companies}))


def application_alumni_contacts_job(spark: SparkSession, base_dir: str) -> DataFrame:
    t = _accepted(spark, base_dir, "applications", "graduates", "postings")
    return application_alumni_contacts(t["applications"], t["graduates"], t["postings"])


def posting_suggestions_job(spark: SparkSession, base_dir: str) -> DataFrame:
    t = _accepted(spark, base_dir, "applications", "graduates")
    return posting_suggestions(t["graduates"], t["applications"])


# --- reference SQL (DuckDB dialect, tables registered under their own names) ------------

GRADUATE_EMPLOYMENT_BY_DEGREE_SQL = _accepted_sql() + """
SELECT degree, graduation_year, count(*) AS graduates, count(company_id) AS employed,
       CAST(count(company_id) AS DOUBLE) / count(*) AS employed_share
FROM G GROUP BY degree, graduation_year
"""

POSTING_SALARY_BANDS_SQL = _load_ctes() + """
SELECT CAST(4250 + 1000 * (ceil((salary - 4250) / 1000) - 1) AS BIGINT) AS salary_over, work_type,
       count(*) FILTER (rule IS NULL) AS accepted, count(*) FILTER (rule IS NOT NULL) AS floor_rejected
FROM postings_out WHERE rule IS NULL OR rule = 'salary_floor' GROUP BY ALL
"""

APPLICATION_ALUMNI_CONTACTS_SQL = _accepted_sql() + """,
N AS (SELECT department_id, company_id, count(*) AS n FROM G GROUP BY ALL)
SELECT a.application_id, a.graduate_id, p.company_id,
       coalesce(n.n, 0) - CASE WHEN n.n > 0 AND g.company_id = p.company_id THEN 1 ELSE 0 END AS contacts
FROM A a LEFT JOIN G g ON a.graduate_id = g.graduate_id LEFT JOIN P p ON a.posting_id = p.posting_id
LEFT JOIN N n ON n.department_id = g.department_id AND n.company_id = p.company_id
"""

POSTING_SUGGESTIONS_SQL = _accepted_sql() + """,
pairs AS (SELECT DISTINCT a.graduate_id, a.posting_id, g.department_id
          FROM A a JOIN G g ON a.graduate_id = g.graduate_id WHERE a.posting_id IS NOT NULL),
counts AS (SELECT department_id, posting_id, count(*) AS applicants FROM pairs
           WHERE department_id IS NOT NULL GROUP BY ALL)
SELECT g.graduate_id, CAST(row_number() OVER best AS INTEGER) AS position, c.posting_id, c.applicants
FROM G g JOIN counts c ON g.department_id = c.department_id
ANTI JOIN pairs p ON p.graduate_id = g.graduate_id AND p.posting_id = c.posting_id
WHERE g.company_id IS NULL
WINDOW best AS (PARTITION BY g.graduate_id ORDER BY c.applicants DESC, c.posting_id)
QUALIFY position <= 10
"""
