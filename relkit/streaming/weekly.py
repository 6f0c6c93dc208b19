"""Weekly application counts per employer, final once a week is closed.

A week runs from Monday to Sunday (UTC) and stays open for late arrivals for some days more. What
counts is when an application was received, not in which batch it is read: received after the
close, it is late and goes to a table of its own. The latest time of receipt is the stream's clock.
Once it reaches the close of a week, the week's counts are published for good, and its applications
aren't kept any longer.

Each batch writes the applications of the weeks that are still open, so a batch reads those of a few
weeks, however long the stream has been running.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from relkit.functions.dates import strict_iso_date
from relkit.operators.rows import distinct_rows
from relkit.plans.loads import _PARSED, _load_ctes
from relkit.streaming.progress import committed_batches, write_once

_DAY_MICROS = 86_400_000_000
_OPEN = "application_id long, graduate_id long, company_id long, week_start date, received_at timestamp"
_COUNTS = "company_id long, week_start date, applications long, applicants long"
_CLOCK = "micros long"


def _close(days: int) -> Column:
    """When a week closes, in microseconds."""
    return (F.unix_date("week_start") + 7 + days).cast("long") * _DAY_MICROS


def _counted(rows: DataFrame) -> DataFrame:
    return rows.groupBy("company_id", "week_start").agg(
        F.count("*").alias("applications"), F.countDistinct("graduate_id").alias("applicants"))


def write_weekly_counts(applications: DataFrame, employers: DataFrame, folder: str, days_open: int = 14) -> DataStreamWriter:
    """Keep the weekly counts of the stream ``applications`` in ``folder``.

    ``employers`` holds the stored ``posting_id`` and ``company_id``. Applications must arrive by time of
    receipt; a copy that is delivered again, at any time, changes nothing.
    """
    def each_batch(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        last = committed_batches(spark, folder, "clock")[-1:]
        clock = spark.read.schema(_CLOCK).parquet(f"{last[0]}/clock").first().micros if last else None

        def write(attempt: str) -> None:
            week = F.trunc(strict_iso_date("applied_on"), "week")
            rows = (distinct_rows(batch, "application_id").join(employers.where("company_id IS NOT NULL"), "posting_id")
                    .withColumn("week_start", week).where("week_start IS NOT NULL").select("application_id", "graduate_id", "company_id", "week_start", "received_at"))
            received, now = F.unix_micros("received_at"), batch.agg(F.max(F.unix_micros("received_at"))).first()[0]
            now = max((t for t in (clock, now) if t is not None), default=None)
            rows.where(received >= _close(days_open)).write.parquet(f"{attempt}/late")
            # What belongs to a week closed before this batch, but isn't late, was there before.
            rows = rows.where((received < _close(days_open)) & (_close(days_open) > F.lit(clock) if clock is not None else F.lit(True)))
            if last:
                before = spark.read.schema(_OPEN).parquet(f"{last[0]}/open")
                rows = before.unionByName(rows.join(before.select("application_id"), "application_id", "left_anti"))
            rows = rows.withColumn("closed", _close(days_open) <= F.lit(now).cast("long"))
            rows.write.partitionBy("closed").parquet(f"{attempt}/weeks")
            weeks = spark.read.schema(f"{_OPEN}, closed boolean").parquet(f"{attempt}/weeks")
            _counted(weeks.where("closed")).write.parquet(f"{attempt}/published")
            weeks.where("NOT coalesce(closed, false)").drop("closed").write.parquet(f"{attempt}/open")
            spark.createDataFrame([(now,)], _CLOCK).coalesce(1).write.parquet(f"{attempt}/clock")

        batch.persist()
        try:
            write_once(spark, folder, batch_id, "clock", write)
        finally:
            batch.unpersist()

    return applications.writeStream.foreachBatch(each_batch)


def _outputs(spark: SparkSession, folder: str, name: str, schema: str) -> DataFrame:
    batches = committed_batches(spark, folder, "clock")
    return spark.read.schema(schema).parquet(*(f"{a}/{name}" for a in batches)) if batches else spark.createDataFrame([], schema)


def published_weeks(spark: SparkSession, folder: str) -> DataFrame:
    """The final counts of all closed weeks."""
    return _outputs(spark, folder, "published", _COUNTS)


def late_applications(spark: SparkSession, folder: str) -> DataFrame:
    """Applications received after their week had closed."""
    return distinct_rows(_outputs(spark, folder, "late", _OPEN), "application_id")


def weekly_counts(spark: SparkSession, folder: str) -> DataFrame:
    """The counts of all weeks so far, those still open included."""
    last = committed_batches(spark, folder, "clock")[-1:]
    still_open = spark.read.schema(_OPEN).parquet(f"{last[0]}/open") if last else spark.createDataFrame([], _OPEN)
    return published_weeks(spark, folder).unionByName(_counted(still_open))


WEEKLY_COMPANY_APPLICATIONS_SQL = f"""{_load_ctes()},
w AS (SELECT DISTINCT application_id, graduate_id, posting_id, received_at,
             CAST(date_trunc('week', {_PARSED}) AS DATE) AS week_start FROM applications)
SELECT p.company_id, week_start, count(*) AS applications, count(DISTINCT graduate_id) AS applicants
FROM w JOIN postings_out p USING (posting_id)
WHERE p.rule IS NULL AND p.company_id IS NOT NULL AND week_start IS NOT NULL
  AND epoch_us(received_at) < (week_start - DATE '1970-01-01' + 21) * 86400000000
GROUP BY ALL
"""
