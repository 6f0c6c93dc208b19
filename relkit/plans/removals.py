"""Removal requests: checking them, previewing their effect, and applying them.

A request names a table by its singular name and a key. Applying it removes every row
of that table with that key and, through the eight references, every row that refers
to a removed key, level by level (see ``operators.cascade``). Null references never
cascade. The reference graph is acyclic, so one pass in load order is a fixpoint.

Requests can be many and can hit hot keys; every step is a join or aggregation on the
key, so no request and no table is ever gathered into one task or onto the driver.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from relkit.operators.cascade import cascade_removed
from relkit.operators.rows import distinct_rows
from relkit.sources.tables import LOAD_ORDER, TABLES, read_raw_tables, references_of
from relkit.sources.workspace import job_folder

# The table names a request may use, singular, as they appear in target_table.
TARGETS: dict[str, str] = {TABLES[n].singular: n for n in LOAD_ORDER}
REMOVED_COLUMNS = ["table_name", "row_id", "seq"]


def distinct_requests(requests: DataFrame) -> DataFrame:
    """One row per request_id (redelivered requests are copies)."""
    return distinct_rows(requests, "request_id")


def requested_keys(requests: DataFrame, tags=()) -> dict[str, DataFrame]:
    """Requested keys per known table, as column ``id`` (plus ``tags``)."""
    return {
        table: requests.where(F.col("target_table") == F.lit(singular))
        .select(*tags, F.col("target_id").alias("id"))
        for singular, table in TARGETS.items()
    }


def removed_list(removed: dict[str, DataFrame]) -> DataFrame:
    """The removed rows of all tables as (table_name, row_id, seq)."""
    parts = [
        df.select(F.lit(n).alias("table_name"), F.col(TABLES[n].key).alias("row_id"),
                  TABLES[n].seq_col().alias("seq"))
        for n, df in removed.items()
    ]
    return reduce(lambda a, b: a.unionByName(b), parts)


def cascade_delete(tables: dict[str, DataFrame], requests: DataFrame,
                   materialize=None) -> dict[str, DataFrame]:
    """Rows each table loses when all ``requests`` are applied together."""
    keys = requested_keys(requests.select("target_table", "target_id"))
    return cascade_removed(tables, keys, materialize=materialize)


def survivors(tables: dict[str, DataFrame], removed: dict[str, DataFrame]) -> dict[str, DataFrame]:
    """Each table without its removed rows (one row per distinct row)."""
    out = {}
    for name, df in tables.items():
        copy_key = TABLES[name].copy_key
        out[name] = distinct_rows(df, copy_key).join(
            removed[name].select(copy_key), copy_key, "left_anti"
        )
    return out


def apply_removals(tables: dict[str, DataFrame], requests: DataFrame,
                   out_dir: str) -> tuple[DataFrame, dict[str, str]]:
    """Apply ``requests`` and write each table's surviving rows below ``out_dir``.

    Every cascade level is written and read back before the next level joins
    against it, so the plan of a child never re-derives its parents. Returns the
    removed rows (read back) and the folder of each surviving table.
    """
    spark = requests.sparkSession

    def store(name: str, df: DataFrame) -> DataFrame:
        path = f"{out_dir}/removed/{name}"
        df.write.parquet(path)
        return spark.read.parquet(path)

    removed = cascade_delete(tables, requests, materialize=store)
    folders = {}
    for name, df in survivors(tables, removed).items():
        folders[name] = f"{out_dir}/survivors/{name}"
        df.write.parquet(folders[name])
    return removed_list(removed), folders


def removal_impact(tables: dict[str, DataFrame], requests: DataFrame) -> DataFrame:
    """For each request on its own: rows removed per table, dependents included.

    All targets travel through one cascade, each carrying the smallest request_id that names
    it, so a row reached from two targets counts for both and a row reached twice from one
    counts once. Requests for the same target share its counts.
    """
    reqs = distinct_requests(requests).select("request_id", "target_table", "target_id")
    target = ["target_table", "target_id"]
    first = reqs.groupBy(*target).agg(F.min("request_id").alias("request_id"))
    removed = cascade_removed(tables, requested_keys(first, tags=["request_id"]),
                              tags=["request_id"])
    parts = [
        df.groupBy("request_id").agg(F.count(F.lit(1)).alias("removed_rows"))
        .select(F.col("request_id").alias("first_id"), F.lit(n).alias("table_name"), "removed_rows")
        for n, df in removed.items()
    ]
    same = reqs.join(first.withColumnRenamed("request_id", "first_id"), target).select("request_id", "first_id")
    return (reduce(lambda a, b: a.unionByName(b), parts).join(same, "first_id")
            .select("request_id", "table_name", "removed_rows"))


def removal_request_check(tables: dict[str, DataFrame], requests: DataFrame) -> DataFrame:
    """Status of each distinct request: 'unknown_table', 'no_target' or 'ok', with the
    number of distinct rows its key matches.

    Each table is first reduced to the keys some request names (a semi join), so only
    matched keys are counted.
    """
    reqs = distinct_requests(requests).select("request_id", "target_table", "target_id")
    counts = []
    for singular, table in TARGETS.items():
        spec = TABLES[table]
        wanted = (
            reqs.where(F.col("target_table") == F.lit(singular))
            .select(F.col("target_id").alias(spec.key)).distinct()
        )
        counts.append(
            distinct_rows(tables[table], spec.copy_key).select(spec.key)
            .join(wanted, spec.key, "left_semi")
            .groupBy(spec.key).agg(F.count(F.lit(1)).alias("matched"))
            .select(F.lit(singular).alias("target_table"),
                    F.col(spec.key).alias("target_id"), "matched")
        )
    matched = reduce(lambda a, b: a.unionByName(b), counts)
    known = F.col("target_table").isin(*TARGETS)
    return (
        reqs.join(matched, ["target_table", "target_id"], "left")
        .select(
            "request_id",
            F.when(~known, F.lit("unknown_table"))
            .when(F.col("matched").isNull(), F.lit("no_target"))
            .otherwise(F.lit("ok")).alias("status"),
            F.coalesce(F.col("matched"), F.lit(0)).cast("bigint").alias("matched"),
        )
    )


# --- jobs ---------------------------------------------------------------------------

def _inputs(spark: SparkSession, base_dir: str) -> tuple[dict[str, DataFrame], DataFrame]:
    raw = read_raw_tables(spark, base_dir)
    requests = raw.pop("removal_requests")
    return raw, requests


def cascade_delete_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """Apply all removal requests; write the surviving tables; return the removed rows."""
    tables, requests = _inputs(spark, base_dir)
    removed, _ = apply_removals(tables, requests, job_folder(spark, "cascade_delete"))
    return removed


def removal_impact_job(spark: SparkSession, base_dir: str) -> DataFrame:
    tables, requests = _inputs(spark, base_dir)
    return removal_impact(tables, requests)


def removal_request_check_job(spark: SparkSession, base_dir: str) -> DataFrame:
    tables, requests = _inputs(spark, base_dir)
    return removal_request_check(tables, requests)


# --- reference SQL (DuckDB dialect, tables registered under their own names) ------

def _removed_ctes(tagged: bool) -> str:
    """CTEs <table>_rm: removed distinct rows per table (with request_id if tagged)."""
    tag = "r.request_id, " if tagged else ""
    ptag = "p.request_id, " if tagged else ""
    ctes = ["RQ AS (SELECT DISTINCT request_id, target_table, target_id FROM removal_requests)"]
    for name in LOAD_ORDER:
        spec = TABLES[name]
        branches = [
            f"SELECT {tag}t.* FROM (SELECT DISTINCT * FROM {name}) t JOIN RQ r "
            f"ON r.target_table = '{spec.singular}' AND t.{spec.key} = r.target_id"
        ]
        for ref in references_of(name):
            pkey = TABLES[ref.parent].key
            branches.append(
                f"SELECT {ptag}t.* FROM (SELECT DISTINCT * FROM {name}) t "
                f"JOIN {ref.parent}_rm p ON t.{ref.column} = p.{pkey}"
            )
        ctes.append(f"{name}_rm AS ({' UNION '.join(branches)})")
    return "WITH " + ",\n".join(ctes)


CASCADE_DELETE_SQL = _removed_ctes(False) + "\n" + "\nUNION ALL\n".join(
    f"SELECT '{n}' AS table_name, {TABLES[n].key} AS row_id, "
    f"{'seq' if TABLES[n].has_seq else 'CAST(NULL AS BIGINT)'} AS seq FROM {n}_rm"
    for n in LOAD_ORDER
)

REMOVAL_IMPACT_SQL = _removed_ctes(True) + "\n" + "\nUNION ALL\n".join(
    f"SELECT request_id, '{n}' AS table_name, count(*) AS removed_rows FROM {n}_rm "
    f"GROUP BY request_id"
    for n in LOAD_ORDER
)

REMOVAL_REQUEST_CHECK_SQL = "WITH " + ",\n".join(
    ["RQ AS (SELECT DISTINCT request_id, target_table, target_id FROM removal_requests)"]
    + [
        f"{n}_k AS (SELECT '{TABLES[n].singular}' AS target_table, {TABLES[n].key} AS target_id, "
        f"count(*) AS matched FROM (SELECT DISTINCT * FROM {n}) GROUP BY {TABLES[n].key})"
        for n in LOAD_ORDER
    ]
    + ["K AS (" + " UNION ALL ".join(f"SELECT * FROM {n}_k" for n in LOAD_ORDER) + ")"]
) + f"""
SELECT r.request_id,
       CASE WHEN r.target_table NOT IN ({", ".join(f"'{t}'" for t in TARGETS)}) THEN 'unknown_table'
            WHEN k.matched IS NULL THEN 'no_target' ELSE 'ok' END AS status,
       CAST(COALESCE(k.matched, 0) AS BIGINT) AS matched
FROM RQ r LEFT JOIN K k ON r.target_table = k.target_table AND r.target_id = k.target_id
"""
