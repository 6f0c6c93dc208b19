"""Results kept current while feeds arrive as streams.

* Postings that drew applications: the posting ids named by arriving applications
  are deduplicated in streaming state (one entry per posting, bounded by the
  postings table), joined to the stored postings, and appended to a Parquet sink.
  The file sink's commit log makes the output exactly once across restarts.
* Companies paying above the mean: a streaming aggregation keeps each company's
  exact salary sum and count in state; every micro-batch writes the companies it
  changed. The current answer takes each company's latest totals and compares
  its mean with the overall mean, which the same totals give exactly.
* Per-day application counts: each micro-batch keeps the application ids and
  (day, applicant) pairs it sees for the first time and writes per-day increments;
  a row arriving months late adds to its own day. Distinct applicants per day
  cannot be summed across batches, so the new pairs are found by an anti join
  against the stored pairs of the days the batch touches only.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import DataStreamWriter

from relkit.functions.dates import strict_iso_date
from relkit.functions.numeric import single_precision
from relkit.operators.rows import distinct_rows
from relkit.plans.queries import POSTING_COLUMNS
from relkit.streaming.progress import committed_batches, compact_batches, write_once

# --- postings that drew applications -----------------------------------------------


def applied_postings_stream(applications: DataFrame, postings: DataFrame) -> DataFrame:
    """Streaming rows: each distinct posting content, once, when the first application
    naming its posting_id arrives. ``applications`` is a stream, ``postings`` a table
    (best a stored one: it is read again by every micro-batch)."""
    first_seen = (
        applications.select("posting_id")
        .where(F.col("posting_id").isNotNull())
        .dropDuplicates(["posting_id"])
    )
    contents = postings.select(*POSTING_COLUMNS).distinct()
    return first_seen.join(contents, "posting_id").select(*POSTING_COLUMNS)


def write_applied_postings(rows: DataFrame, folder: str) -> DataStreamWriter:
    """Append the rows of ``applied_postings_stream`` to the Parquet sink in ``folder``."""
    return (rows.writeStream.format("parquet").outputMode("append")
            .option("path", f"{folder.rstrip('/')}/output"))


def applied_postings(spark: SparkSession, folder: str) -> DataFrame:
    """The postings emitted so far (only files the sink committed)."""
    return spark.read.parquet(f"{folder.rstrip('/')}/output")


# --- companies paying above the mean ----------------------------------------------

TOTALS_SCHEMA = T.StructType([
    T.StructField("company_id", T.LongType()),
    T.StructField("total_salary", T.DecimalType(28, 2)),
    T.StructField("salaried", T.LongType()),
    T.StructField("batch_id", T.LongType()),
])


def salary_totals_stream(postings: DataFrame) -> DataFrame:
    """Streaming aggregate: exact salary sum and count of non-null salaries per
    company_id (null is one group); every arriving row counts, repeats included."""
    return postings.groupBy("company_id").agg(
        F.sum("salary").alias("total_salary"),
        F.count("salary").alias("salaried"),
    )


def write_salary_totals(totals: DataFrame, folder: str) -> DataStreamWriter:
    """Write the companies each micro-batch changed, tagged with the batch id."""
    updates = f"{folder.rstrip('/')}/updates"

    def each_batch(changed: DataFrame, batch_id: int) -> None:
        write_once(
            changed.sparkSession, updates, batch_id, "totals",
            lambda attempt: changed.withColumn("batch_id", F.lit(batch_id).cast("bigint"))
            .write.parquet(f"{attempt}/totals"),
        )

    return totals.writeStream.outputMode("update").foreachBatch(each_batch)


def current_salary_totals(spark: SparkSession, folder: str) -> DataFrame:
    """Each company's latest totals."""
    parts = [f"{a}/totals" for a in committed_batches(spark, f"{folder.rstrip('/')}/updates", "totals")]
    if not parts:
        return spark.createDataFrame([], TOTALS_SCHEMA).drop("batch_id")
    updates = spark.read.schema(TOTALS_SCHEMA).parquet(*parts)
    # The latest update per company as an aggregate (combined map-side), not a window.
    latest = updates.groupBy("company_id").agg(
        F.max_by(F.struct("total_salary", "salaried"), "batch_id").alias("t"))
    return latest.select("company_id", "t.total_salary", "t.salaried")


def compact_salary_totals(spark: SparkSession, folder: str) -> str | None:
    """Fold the per-batch updates into one snapshot (latest totals still win by batch)."""
    return compact_batches(spark, f"{folder.rstrip('/')}/updates", "totals", ["totals"])


def companies_above_mean_now(spark: SparkSession, folder: str) -> DataFrame:
    """Companies whose mean salary beats the overall mean (rounded to single precision),
    from the totals kept so far."""
    totals = current_salary_totals(spark, folder)
    mean = F.col("total_salary").cast("double") / F.nullif(F.col("salaried"), F.lit(0))
    overall = F.sum("total_salary").cast("double") / F.nullif(F.sum("salaried"), F.lit(0))
    threshold = totals.agg(single_precision(overall)).scalar()
    return totals.select("company_id", mean.alias("avg_salary")).where(
        F.col("avg_salary") > threshold)


# --- per-day application counts ---------------------------------------------------


def write_daily_counts(applications: DataFrame, folder: str) -> DataStreamWriter:
    """Keep per-day counts of distinct applications and applicants in ``folder``."""
    days = f"{folder.rstrip('/')}/days"

    def each_batch(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        earlier = committed_batches(spark, days, "increments")

        def write(attempt: str) -> None:
            fresh = distinct_rows(
                batch.select("application_id", "graduate_id",
                             strict_iso_date("applied_on").alias("applied_on")),
                "application_id",
            )
            if earlier:
                seen = spark.read.parquet(*[f"{a}/ids" for a in earlier]).select("application_id")
                fresh = fresh.join(seen, "application_id", "left_anti")
            fresh.write.parquet(f"{attempt}/ids")
            fresh = spark.read.parquet(f"{attempt}/ids").where(F.col("applied_on").isNotNull())
            pairs = fresh.where(F.col("graduate_id").isNotNull()).select(
                "applied_on", "graduate_id").distinct()
            if earlier:
                touched = fresh.select("applied_on").distinct()
                old = (spark.read.parquet(*[f"{a}/pairs" for a in earlier])
                       .join(touched, "applied_on", "left_semi"))
                pairs = pairs.join(old, ["applied_on", "graduate_id"], "left_anti")
            pairs.write.parquet(f"{attempt}/pairs")
            apps = fresh.groupBy("applied_on").agg(F.count(F.lit(1)).alias("applications"))
            people = (spark.read.parquet(f"{attempt}/pairs").groupBy("applied_on")
                      .agg(F.count(F.lit(1)).alias("applicants")))
            (apps.join(people, "applied_on", "full")
             .select("applied_on",
                     F.coalesce("applications", F.lit(0)).cast("bigint").alias("applications"),
                     F.coalesce("applicants", F.lit(0)).cast("bigint").alias("applicants"))
             .write.parquet(f"{attempt}/increments"))

        write_once(spark, days, batch_id, "increments", write)

    return applications.writeStream.foreachBatch(each_batch)


DAILY_SCHEMA = T.StructType([
    T.StructField("applied_on", T.DateType()),
    T.StructField("applications", T.LongType()),
    T.StructField("applicants", T.LongType()),
])


def compact_daily_counts(spark: SparkSession, folder: str) -> str | None:
    """Fold the per-batch ids, pairs and increments into one snapshot."""
    return compact_batches(spark, f"{folder.rstrip('/')}/days", "increments",
                           ["ids", "pairs", "increments"])


def daily_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Current per-day counts: the sum of every committed batch's increments."""
    done = committed_batches(spark, f"{folder.rstrip('/')}/days", "increments")
    if not done:
        return spark.createDataFrame([], DAILY_SCHEMA)
    inc = spark.read.schema(DAILY_SCHEMA).parquet(*[f"{a}/increments" for a in done])
    return inc.groupBy("applied_on").agg(
        F.sum("applications").cast("bigint").alias("applications"),
        F.sum("applicants").cast("bigint").alias("applicants"),
    )


# Per-day counts of a whole applications table, for checking the live counts.
DAILY_APPLICATION_COUNTS_SQL = """
WITH parsed AS (
    SELECT application_id, graduate_id,
           CASE WHEN regexp_full_match(trim(applied_on), '[0-9]{4}-[0-9]{2}-[0-9]{2}')
                THEN TRY_CAST(trim(applied_on) AS DATE) END AS applied_on
    FROM applications
)
SELECT applied_on,
       count(DISTINCT application_id) AS applications,
       count(DISTINCT graduate_id) AS applicants
FROM parsed
WHERE applied_on IS NOT NULL
GROUP BY applied_on
"""
