"""Applications loaded year by year, numbered from one sequence that goes on from run to run."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from relkit.plans.ids import SEQUENCE_START, assign_ids, feed_order
from relkit.plans.loads import _load_ctes, classify_table, quarantine_form, stored_form, stored_parent_keys
from relkit.sources.tables import LOAD_ORDER, read_raw_tables
from relkit.sources.workspace import committed_labels, job_folder, label_done, new_attempt


def _utc_year(instant: str) -> Column:
    return F.year(F.date_from_unix_date(F.floor(F.unix_seconds(instant) / 86_400).cast("int")))


def load_year(applications: DataFrame, year: int, parent_keys: dict[str, DataFrame], folder: str) -> str:
    """Load the applications of one year and number them after all that earlier runs numbered.

    Every distinct application draws an id, in the order of arrival; rejected ones use theirs
    up. The next free id is stored beside the run's rows and counts once the run is complete,
    so a stopped run uses up none and a finished one isn't repeated. Runs go by rising year.
    """
    spark = applications.sparkSession
    label = f"year-{year:04d}"
    done = label_done(spark, f"{folder}/runs", label, "stored")
    if done:
        return done
    earlier = [run for name, run in committed_labels(spark, f"{folder}/runs", "stored").items() if name < label]
    start = spark.read.parquet(f"{earlier[-1]}/next").first().next_id if earlier else SEQUENCE_START
    attempt = f"{folder}/runs/{label}/{new_attempt()}"
    classified = classify_table("applications", applications, parent_keys)
    assign_ids(classified, feed_order("applications"), start).write.parquet(f"{attempt}/report")
    report = spark.read.parquet(f"{attempt}/report").withColumn("run_year", F.lit(year))
    report.agg((F.count("*") + start).alias("next_id")).write.parquet(f"{attempt}/next")
    quarantine_form("applications", report.where("NOT accepted")).write.parquet(f"{attempt}/quarantine")
    rows = report.where("accepted")
    stored_form("applications", rows, "new_id", "run_year").write.parquet(f"{attempt}/stored")
    return attempt


def load_by_year(raw: dict[str, DataFrame], folder: str) -> DataFrame:
    """Load all applications in yearly runs (UTC) into ``folder``; the stored rows of all runs."""
    parents = stored_parent_keys(raw, ("graduates", "postings"), folder)
    dated = raw["applications"].withColumn("run_year", _utc_year("received_at"))
    years = sorted(r.run_year for r in dated.select("run_year").distinct().collect())
    runs = [load_year(dated.where(F.col("run_year") == year).drop("run_year"), year, parents, folder) for year in years]
    spark = dated.sparkSession
    return reduce(lambda a, b: a.unionByName(b), [spark.read.parquet(f"{run}/stored") for run in runs])


def load_applications_with_sequence_ids_job(spark: SparkSession, base_dir: str, folder: str | None = None) -> DataFrame:
    """The accepted applications with the ids that they drew and the year of their run."""
    rows = load_by_year(read_raw_tables(spark, base_dir, LOAD_ORDER), folder or job_folder(spark, "yearly-applications"))
    return rows.select("application_id", "new_id", "run_year")


# --- reference SQL (DuckDB dialect, tables registered under their own names) ------------

LOAD_APPLICATIONS_WITH_SEQUENCE_IDS_SQL = _load_ctes() + """
SELECT application_id, new_id, run_year
FROM (SELECT *, row_number() OVER (ORDER BY received_at, application_id) AS new_id,
             CAST(year(received_at AT TIME ZONE 'UTC') AS INTEGER) AS run_year FROM applications_out)
WHERE rule IS NULL
"""
