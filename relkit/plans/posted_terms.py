"""What a posting offered on the day of each application."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from relkit.plans.analytics import accepted
from relkit.plans.changes import _POSTING_CHANGES_CTES, POSTING_VALUES, judge_posting_changes
from relkit.sources.tables import LOAD_ORDER, read_raw_tables, read_table
from relkit.sources.workspace import materialized

_DAY_MICROS = 86_400_000_000


def applications_with_posted_terms(applications: DataFrame, postings: DataFrame, judged: DataFrame) -> DataFrame:
    """Each application with its posting's salary, title, work type and employer of that day.

    ``judged`` holds the changes with their ``rule``. Of the valid ones made by the end of the day
    (UTC), the one with the largest id gives the terms; ``change_id`` is null if there is none.
    Applications without a posting or date have no terms. What counts is looked up once for each
    posting and day, so a posting with very many applications costs a row per day.
    """
    micros = F.unix_micros("changed_at")
    day = F.date_add(F.lit("1970-01-01").cast("date"), ((micros - F.pmod(micros, F.lit(_DAY_MICROS))) / _DAY_MICROS).cast("int"))
    valid = judged.where("rule IS NULL")
    last = valid.groupBy("posting_id", day.alias("day")).agg(F.max("change_id").alias("change_id"))
    days = applications.where("posting_id IS NOT NULL AND applied_on IS NOT NULL").select("posting_id", "applied_on").distinct()
    chosen = (days.join(last, (days["posting_id"] == last["posting_id"]) & (F.col("day") <= F.col("applied_on")))
              .groupBy(days["posting_id"], "applied_on").agg(F.max("change_id").alias("change_id")))
    changed = chosen.join(valid.select("change_id", F.struct(*POSTING_VALUES).alias("changed")), "change_id")
    given = postings.select("posting_id", F.struct(*POSTING_VALUES).alias("given"))
    terms = materialized(days.join(given, "posting_id").join(changed, ["posting_id", "applied_on"], "left").select(
        "posting_id", "applied_on", "change_id", F.when(F.col("change_id").isNull(), F.col("given")).otherwise(F.col("changed")).alias("terms")), "posted-terms")
    return (applications.join(terms, ["posting_id", "applied_on"], "left")
            .select("application_id", "posting_id", "applied_on", "terms.*", "change_id"))


def applications_with_posted_terms_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every accepted application with the terms its posting had that day."""
    t = accepted(read_raw_tables(spark, base_dir, LOAD_ORDER), ["applications", "postings", "companies"])
    judged = materialized(judge_posting_changes(read_table(spark, base_dir, "posting_changes"), t["postings"], t["companies"]), "judged-changes")
    return applications_with_posted_terms(t["applications"], t["postings"], judged)


APPLICATIONS_WITH_POSTED_TERMS_SQL = f"""{_POSTING_CHANGES_CTES},
A AS (SELECT application_id, posting_id, CAST(trim(applied_on) AS DATE) AS applied_on FROM applications_out WHERE rule IS NULL),
T AS (SELECT application_id, max(v.change_id) AS change_id
      FROM A JOIN valid v ON v.posting_id = A.posting_id AND CAST(timezone('UTC', v.changed_at) AS DATE) <= A.applied_on
      GROUP BY application_id)
SELECT A.application_id, A.posting_id, A.applied_on,
       {", ".join(f"CASE WHEN A.applied_on IS NULL THEN NULL WHEN T.change_id IS NULL THEN p.{c} ELSE v.{c} END AS {c}" for c in POSTING_VALUES)},
       T.change_id
FROM A LEFT JOIN T USING (application_id) LEFT JOIN P0 p ON p.posting_id = A.posting_id LEFT JOIN valid v ON v.change_id = T.change_id
"""
