"""The registry as numbered versions of all six tables.

A version is a small file that names a folder for each table. It is made in one step once every
table is written, so a reader sees all tables of one version or none of it. A table that a version
doesn't change keeps its folder. Earlier versions stay as they are, under their numbers.
"""

from __future__ import annotations

import json
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from relkit.plans.changes import changed_tables, tables_after_removals
from relkit.plans.loads import load_related_tables, read_stored
from relkit.sources.tables import LOAD_ORDER, SCHEMAS, TABLES, read_raw_tables
from relkit.sources.workspace import create_file, job_folder, list_files, new_attempt, read_file


def _manifest(folder: str, version: int) -> str:
    return f"{folder.rstrip('/')}/versions/{version:09d}.json"


def published_versions(spark: SparkSession, folder: str) -> list[int]:
    """The numbers of all versions, oldest first."""
    names = list_files(spark, f"{folder.rstrip('/')}/versions")
    return sorted(int(name.removesuffix(".json")) for name in names if name.endswith(".json"))


def _folders(spark: SparkSession, folder: str, version: int) -> dict[str, str]:
    return json.loads(read_file(spark, _manifest(folder, version)))


def publish(spark: SparkSession, folder: str, version: int, changed: dict[str, DataFrame]) -> None:
    """Publish ``version``: the tables ``changed``, and all others as in the version before.

    Does nothing if ``version`` is published. If two jobs publish it at once, the first counts.
    """
    known = published_versions(spark, folder)
    if version in known:
        return
    if version != (known[-1] + 1 if known else 1):
        raise ValueError(f"version {version} can't follow {known[-1] if known else 'no version'}")
    folders = _folders(spark, folder, known[-1]) if known else {}
    attempt = f"{folder.rstrip('/')}/tables/{new_attempt()}"
    for name, rows in changed.items():
        rows.write.parquet(f"{attempt}/{name}")
        folders[name] = f"{attempt}/{name}"
    create_file(spark, _manifest(folder, version), json.dumps(folders))


def read_version(spark: SparkSession, folder: str, version: int | None = None) -> dict[str, DataFrame]:
    """The tables of ``version``, by default the latest."""
    number = published_versions(spark, folder)[-1] if version is None else version
    return {name: spark.read.parquet(path) for name, path in _folders(spark, folder, number).items()}


def version_changes(spark: SparkSession, folder: str, version: int) -> DataFrame:
    """How ``version`` differs from the one before: ``table_name``, ``row_id`` and ``change`` (added,
    removed or changed). Feed positions don't count."""
    new, old = _folders(spark, folder, version), _folders(spark, folder, version - 1)
    parts = [spark.createDataFrame([], "table_name string, row_id long, change string")]
    for name in new:
        if new[name] == old[name]:
            continue
        key = TABLES[name].key
        values = [c for c in SCHEMAS[name].fieldNames() if c != "seq"]
        side = lambda path, alias: spark.read.parquet(path).select(F.col(key).alias("row_id"), F.struct(*values).alias(alias))
        change = (F.when(F.col("old").isNull(), "added").when(F.col("new").isNull(), "removed")
                  .when(~F.col("old").eqNullSafe(F.col("new")), "changed"))
        parts.append(side(old[name], "old").join(side(new[name], "new"), "row_id", "full")
                     .select(F.lit(name).alias("table_name"), "row_id", change.alias("change")).where("change IS NOT NULL"))
    return reduce(lambda a, b: a.unionByName(b), parts)


def publish_registry(raw: dict[str, DataFrame], folder: str) -> None:
    """Publish the registry as loaded, then after the changes, then after the removals.

    ``raw`` holds the six feeds, both feeds of changes and the removal requests. A rerun with the
    same folder goes on after the last version that was published.
    """
    spark = raw["postings"].sparkSession
    loaded = read_stored(spark, load_related_tables({n: raw[n] for n in LOAD_ORDER}, f"{folder}/loaded"))
    publish(spark, folder, 1, loaded)
    if 2 not in published_versions(spark, folder):
        after = changed_tables(raw, read_version(spark, folder, 1), f"{folder}/changes")
        publish(spark, folder, 2, {name: after[name] for name in ("postings", "graduates")})
    if 3 not in published_versions(spark, folder):
        publish(spark, folder, 3, tables_after_removals(read_version(spark, folder, 2), raw["removal_requests"]))


def registry_versions_job(spark: SparkSession, base_dir: str, folder: str | None = None) -> DataFrame:
    """Publish three versions of the registry; every key that the second and the third changed."""
    folder = folder or job_folder(spark, "registry-versions")
    publish_registry(read_raw_tables(spark, base_dir, (*LOAD_ORDER, "removal_requests", "posting_changes", "employer_changes")), folder)
    return reduce(lambda a, b: a.unionByName(b), [
        version_changes(spark, folder, version).select(F.lit(version).alias("version"), "*") for version in (2, 3)])
