"""Jobs that are given a folder continue there; SQL functions see rows added to a table."""

from __future__ import annotations

from pyspark.sql import functions as F

from relkit.plans import ids, loads, sql_functions
from relkit.sources.tables import LOAD_ORDER, read_raw_tables, read_table
from relkit.sources.workspace import list_folders


def test_a_load_stopped_after_two_tables_resumes(spark, sf0001, tmp_path):
    folder = str(tmp_path / "load")
    raw = read_raw_tables(spark, sf0001, LOAD_ORDER)
    places = loads.write_load("locations", loads.classify_table("locations", raw["locations"], {}), folder)
    keys = {"locations": spark.read.parquet(f"{places}/stored").select("location_id")}
    loads.write_load("departments", loads.classify_table("departments", raw["departments"], keys), folder)
    resumed = loads.load_related_tables_job(spark, sf0001, folder)
    assert {name: len(list_folders(spark, f"{folder}/{name}")) for name in LOAD_ORDER} == dict.fromkeys(LOAD_ORDER, 1)
    assert {r.table_name for r in resumed.select("table_name").distinct().collect()} == set(LOAD_ORDER)


def test_a_second_batch_of_ids_continues_after_the_first(spark, sf0001, tmp_path):
    ends = [ids.assign_sequence_ids_job(spark, sf0001, str(tmp_path / "ids")).agg(F.min("new_id"), F.max("new_id")).first()
            for _ in range(2)]
    assert ends[0][0] == 1 and ends[1][0] == ends[0][1] + 1


def test_the_next_call_sees_rows_added_to_the_files(spark, sf0001, tmp_path):
    base = str(tmp_path)
    posting = read_table(spark, sf0001, "postings").limit(1)
    row = lambda company, salary: posting.withColumns(
        {"company_id": F.lit(company).cast("long"), "salary": F.lit(salary).cast("decimal(18,2)")})
    row(1, 5000).unionByName(row(2, 6000)).write.parquet(f"{base}/postings.parquet")
    for name in ("applications", "companies", "graduates"):
        read_table(spark, sf0001, name).limit(0).write.parquet(f"{base}/{name}.parquet")
    sql_functions.sql_companies_above_avg_salary_job(spark, base).collect()
    above = lambda: [r.company_id for r in spark.sql("SELECT * FROM companies_above_avg_salary()").collect()]
    assert above() == [2]
    row(3, 90000).write.mode("append").parquet(f"{base}/postings.parquet")
    assert above() == [3]
