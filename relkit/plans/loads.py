"""Validated loading of the registry feeds, parents first.

A load classifies every distinct row of a feed with the first rule it breaks (see
``operators.validation``), then writes three outputs for the table:

* ``report``     -- every distinct row with ``rule`` and ``accepted`` (written once;
  the other two outputs are projections of it, so validation runs once);
* ``quarantine`` -- rejected rows: key, seq, rule and the raw row as JSON (a load of all
  tables writes one quarantine for them together);
* ``stored``     -- accepted rows in stored form (trailing blanks of fixed-width codes
  removed, application dates as dates). Written last; its ``_SUCCESS`` marks the load
  of the table complete.

Each attempt writes to a fresh folder, so a stopped load leaves nothing a reader can
see, and a rerun skips tables whose load already completed.
"""

from __future__ import annotations

from collections.abc import Callable
from concurrent.futures import ThreadPoolExecutor
from datetime import datetime, timezone
from functools import reduce
from typing import TypeVar

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from relkit.functions.dates import strict_iso_date
from relkit.operators.keys import flag_known_key, key_bits
from relkit.operators.rows import row_hash
from relkit.operators.validation import classify_rows
from relkit.plans.domain import load_row_rules
from relkit.sources.tables import (
    LOAD_LEVELS,
    LOAD_ORDER,
    SCHEMAS,
    TABLES,
    read_raw_tables,
    references_of,
)

T = TypeVar("T")
from relkit.sources.workspace import (
    committed_attempts,
    committed_labels,
    compact_labels,
    job_folder,
    label_done,
    materialized,
    new_attempt,
)

# Columns whose trailing blanks are removed in the stored table.
STORED_TRIMS: dict[str, tuple[str, ...]] = {
    "locations": ("province", "district", "neighborhood", "street", "postal_code"),
    "companies": ("phone",),
    "graduates": ("gender", "phone"),
}
UNIFIED_COLUMNS = ["table_name", "row_id", "seq", "accepted", "rule"]


def classify_table(name: str, raw: DataFrame, accepted_keys: dict[str, DataFrame]) -> DataFrame:
    """Every distinct row of feed ``name`` with ``rule`` and ``accepted``.

    ``accepted_keys[parent]`` holds the accepted keys of each parent table. Rows of a
    table without a feed position are copies only if they are equal throughout. Of
    different clean rows with one key, that with the smallest hash is accepted.
    """
    spec = TABLES[name]
    refs = [(r.rule, r.column, accepted_keys[r.parent]) for r in references_of(name)]
    rows = raw.select(*SCHEMAS[name].fieldNames())
    if not spec.has_seq:
        rows = rows.withColumn("__row", row_hash(rows.columns))
    out = classify_rows(
        rows,
        key=spec.key,
        order="seq" if spec.has_seq else "__row",
        copy_key=spec.copy_key if spec.has_seq else "__row",
        row_rules=load_row_rules(name),
        references=refs,
    ).drop("__row")
    if name == "applications":
        out = out.withColumn("applied_date", strict_iso_date("applied_on"))
    return out


def accepted_keys_of(name: str, classified: DataFrame) -> DataFrame:
    return classified.where(F.col("accepted")).select(TABLES[name].key)


def ancestors_of(names) -> set[str]:
    """Every table the tables ``names`` reference, directly or through others."""
    seen: set[str] = set()
    todo = list(names)
    while todo:
        for ref in references_of(todo.pop()):
            if ref.parent not in seen:
                seen.add(ref.parent)
                todo.append(ref.parent)
    return seen


def report_columns(name: str, classified: DataFrame) -> DataFrame:
    """The per-table load result: key (and seq), accepted, rule."""
    spec = TABLES[name]
    if name == "applications":
        return classified.select("application_id", F.col("applied_date").alias("applied_on"),
                                 "accepted", "rule")
    if spec.has_seq:
        return classified.select("seq", spec.key, "accepted", "rule")
    return classified.select(spec.key, "accepted", "rule")


def unified_columns(name: str, classified: DataFrame) -> DataFrame:
    """The load result labelled by table: table_name, row_id, seq, accepted, rule."""
    spec = TABLES[name]
    return classified.select(
        F.lit(name).alias("table_name"), F.col(spec.key).alias("row_id"),
        spec.seq_col().alias("seq"), "accepted", "rule",
    )


def stored_form(name: str, accepted: DataFrame, *more: str) -> DataFrame:
    """Accepted rows as the stored table holds them, with the columns ``more`` as they are."""
    cols: list[Column] = []
    for c in SCHEMAS[name].fieldNames():
        if name == "applications" and c == "applied_on":
            cols.append(F.col("applied_date").alias("applied_on"))
        elif c in STORED_TRIMS.get(name, ()):
            cols.append(F.rtrim(F.col(c)).alias(c))
        else:
            cols.append(F.col(c))
    return accepted.select(*cols, *more)


def quarantine_form(name: str, rejected: DataFrame) -> DataFrame:
    """Rejected rows: key, seq, rule and the raw row as JSON, labelled by table."""
    spec = TABLES[name]
    raw_cols = SCHEMAS[name].fieldNames()
    return rejected.select(
        F.lit(name).alias("table_name"), F.col(spec.key).alias("row_id"),
        spec.seq_col().alias("seq"), "rule", F.to_json(F.struct(*raw_cols)).alias("record"),
    )


# --- writing ------------------------------------------------------------------------

def _table_folder(out_dir: str, name: str) -> str:
    return f"{out_dir.rstrip('/')}/{name}"


def completed_load(spark: SparkSession, out_dir: str, name: str) -> str | None:
    """The attempt folder of the completed load of ``name``, if any."""
    done = committed_attempts(spark, _table_folder(out_dir, name), "stored")
    return done[0] if done else None


def write_load(name: str, classified: DataFrame, out_dir: str, quarantine: bool = True) -> str:
    """Write report, quarantine and stored table of one load; returns the attempt folder."""
    spark = classified.sparkSession
    attempt = f"{_table_folder(out_dir, name)}/{new_attempt()}"
    classified.write.parquet(f"{attempt}/report")
    report = spark.read.parquet(f"{attempt}/report")
    if quarantine:
        quarantine_form(name, report.where(~F.col("accepted"))).write.parquet(f"{attempt}/quarantine")
    stored_form(name, report.where(F.col("accepted"))).write.parquet(f"{attempt}/stored")
    return attempt


def by_level(work: Callable[[str], T], names=LOAD_ORDER) -> dict[str, T]:
    """``work(name)`` for each of ``names``, parents first.

    The tables of one level of the reference graph do not depend on each other, so
    their jobs are submitted together from separate threads and the scheduler runs
    them side by side (a straggler in one table's load no longer idles the cluster).
    Each level starts once the level before it finished.
    """
    out: dict[str, T] = {}
    levels = [[n for n in level if n in names] for level in LOAD_LEVELS]
    with ThreadPoolExecutor(max_workers=max(1, *(len(level) for level in levels))) as pool:
        for level in levels:
            out.update(zip(level, pool.map(work, level)))
    return out


def load_related_tables(raw: dict[str, DataFrame], out_dir: str) -> dict[str, str]:
    """Load the six feeds parents first into ``out_dir``; returns each table's folder.

    Each child is checked against the keys stored by its parents' loads (read back
    from disk, so no validation is recomputed). A rerun after a stop skips tables
    whose load completed and redoes only the rest. The rejected rows of all tables go to
    one quarantine, written last (see ``read_quarantine``).
    """
    spark = next(iter(raw.values())).sparkSession
    keys: dict[str, DataFrame] = {}

    def load(name: str) -> str:
        folder = completed_load(spark, out_dir, name)
        if folder is None:
            folder = write_load(name, classify_table(name, raw[name], keys), out_dir, quarantine=False)
        # Written only here, for this table; children read it on a later level.
        keys[name] = spark.read.parquet(f"{folder}/stored").select(TABLES[name].key)
        return folder

    folders = by_level(load)
    if not committed_attempts(spark, _table_folder(out_dir, "quarantine"), "rows"):
        reduce(lambda a, b: a.unionByName(b), [
            quarantine_form(n, spark.read.parquet(f"{f}/report").where(~F.col("accepted"))) for n, f in folders.items()
        ]).write.parquet(f"{_table_folder(out_dir, 'quarantine')}/{new_attempt()}/rows")
    return folders


def read_stored(spark: SparkSession, folders: dict[str, str]) -> dict[str, DataFrame]:
    """The stored tables of completed loads."""
    return {n: spark.read.parquet(f"{f}/stored") for n, f in folders.items()}


def read_load_results(spark: SparkSession, folders: dict[str, str]) -> DataFrame:
    """The union of the load reports: table_name, row_id, seq, accepted, rule."""
    parts = [unified_columns(n, spark.read.parquet(f"{f}/report")) for n, f in folders.items()]
    return reduce(lambda a, b: a.unionByName(b), parts)


def read_quarantine(spark: SparkSession, out_dir: str) -> DataFrame:
    """The quarantine of all tables that were loaded into ``out_dir``."""
    attempt = committed_attempts(spark, _table_folder(out_dir, "quarantine"), "rows")[0]
    return spark.read.parquet(f"{attempt}/rows")


def rejection_counts(load_results: DataFrame) -> DataFrame:
    """Rejected rows per table and rule."""
    return (
        load_results.where(~F.col("accepted"))
        .groupBy("table_name", "rule")
        .agg(F.count(F.lit(1)).alias("rejected_rows"))
    )


# --- incremental loads ------------------------------------------------------------

# Where the first run of the incremental application load stops: rows received before
# this instant (UTC) belong to run 1, all others to run 2.
INCREMENTAL_CUTOFF = datetime(2022, 7, 1, tzinfo=timezone.utc)


def stored_parent_keys(raw: dict[str, DataFrame], names, folder: str) -> dict[str, DataFrame]:
    """Accepted keys of ``names`` (validated against their own parents), stored once
    below ``folder`` and read back, so every later batch checks against the same keys.

    Ancestors are validated level by level, each once, against their parents' stored
    keys; a rerun reuses every table whose keys were already stored.
    """
    spark = next(iter(raw.values())).sparkSession
    keys: dict[str, DataFrame] = {}

    def store(name: str) -> DataFrame:
        path = f"{folder}/parents/{name}"
        done = committed_attempts(spark, path, "keys")
        if not done:
            attempt = f"{path}/{new_attempt()}"
            classified = classify_table(name, raw[name], keys)
            accepted_keys_of(name, classified).write.parquet(f"{attempt}/keys")
            done = [attempt]
        keys[name] = spark.read.parquet(f"{done[0]}/keys")  # read by later levels
        return keys[name]

    stored = by_level(store, set(names) | ancestors_of(names))
    return {n: stored[n] for n in names}


def completed_runs(spark: SparkSession, folder: str) -> dict[str, str]:
    """Run label -> attempt folder of each run whose stored output finished (a
    compacted snapshot stands in for the runs it covers)."""
    return committed_labels(spark, f"{folder}/runs", "stored")


def compact_runs(spark: SparkSession, folder: str) -> str | None:
    """Fold the completed runs in ``folder`` into one snapshot of report, quarantine
    and stored rows, so later runs and readers open one folder instead of many."""
    return compact_labels(spark, f"{folder}/runs", "stored", ["report", "quarantine", "stored"])


def after_earlier_runs(name: str, classified: DataFrame, run_folders: list[str]) -> DataFrame:
    """Check a batch's classified rows against the runs already stored.

    Copies of rows an earlier run reported give nothing new. A different row that breaks
    no row rule but whose key an earlier run already stored is a later duplicate: the
    stored row came first and wins, exactly as in a load of the whole feed.
    """
    spark = classified.sparkSession
    spec = TABLES[name]
    # Rows of a table without a feed position are copies only if they are equal throughout.
    same = spec.copy_key if spec.copy_key != spec.key else "__row"
    columns = [c for c in classified.columns if c not in ("rule", "accepted")]
    with_row = lambda df: df.withColumn("__row", row_hash(columns))

    earlier = lambda output: reduce(lambda a, b: a.unionByName(b), [spark.read.parquet(f"{f}/{output}") for f in run_folders])

    def known(rows: DataFrame, column: str) -> DataFrame:
        """The few earlier ``rows`` that share ``column`` with the batch, or have none."""
        found = flag_known_key(rows, column, key_bits(classified.select(column)), "__known", spec.copy_key)
        return found.where(F.col("__known") | F.col(column).isNull())

    # Stored, so Spark knows that they are few and doesn't move the batch to compare it with them.
    seen = materialized(known(with_row(earlier("report")), spec.copy_key).select(same), "rows-seen")
    out = with_row(classified).join(seen, same, "left_anti").drop("__row")
    stored = materialized(known(earlier("stored"), spec.key).select(F.col(spec.key).alias("__earlier_key")).distinct(), "keys-stored")
    row_rules = [rule for rule, _ in load_row_rules(name)]
    out = out.join(stored, F.col(spec.key) == F.col("__earlier_key"), "left")
    no_row_rule = F.col("rule").isNull() | ~F.col("rule").isin(*row_rules)
    rule = (F.when(F.col("__earlier_key").isNotNull() & no_row_rule, F.lit("duplicate_key"))
            .otherwise(F.col("rule")))
    return (out.withColumn("rule", rule).withColumn("accepted", F.col("rule").isNull())
            .drop("__earlier_key"))


class RejectedBatch(ValueError):
    """A batch loaded with ``on_error="raise"`` held a row that breaks a rule."""

    def __init__(self, table: str, row_id, seq, rule: str, rejected: int):
        super().__init__(
            f"{table}: {rejected} row(s) rejected; first: key {row_id} (seq {seq}) breaks {rule}")
        self.table, self.row_id, self.seq, self.rule, self.rejected = (
            table, row_id, seq, rule, rejected)


def append_batch(name: str, batch: DataFrame, parent_keys: dict[str, DataFrame],
                 folder: str, label: str, on_error: str = "quarantine") -> str:
    """Load one batch of feed ``name`` on top of the runs already stored in ``folder``.

    Rows an earlier run already stored or quarantined give nothing new, and a later
    row of a key an earlier run stored is a duplicate (see ``after_earlier_runs``).
    The run writes report, quarantine and stored rows into a fresh attempt folder of
    its own; stored rows are written last and mark the run complete. A run whose
    label already completed is not repeated, so a rerun after a stop adds nothing
    twice and a stopped attempt is simply ignored.

    ``on_error="raise"`` makes the batch all or nothing: if any row breaks a rule the
    batch stores nothing and ``RejectedBatch`` names the first rejected row (smallest
    key, then seq). ``"quarantine"`` stores the good rows and quarantines the rest.
    """
    if on_error not in ("quarantine", "raise"):
        raise ValueError(f"on_error must be 'quarantine' or 'raise', not {on_error!r}")
    spark = batch.sparkSession
    done = label_done(spark, f"{folder}/runs", label, "stored")
    if done:
        return done
    runs = completed_runs(spark, folder)
    classified = classify_table(name, batch, parent_keys)
    if runs:
        classified = after_earlier_runs(name, classified, list(runs.values()))
    attempt = f"{folder}/runs/{label}/{new_attempt()}"
    classified.write.parquet(f"{attempt}/report")
    report = spark.read.parquet(f"{attempt}/report")
    if on_error == "raise":
        _raise_on_rejection(name, report)
    quarantine_form(name, report.where(~F.col("accepted"))).write.parquet(f"{attempt}/quarantine")
    stored_form(name, report.where(F.col("accepted"))).write.parquet(f"{attempt}/stored")
    return attempt


def _raise_on_rejection(name: str, report: DataFrame) -> None:
    """Raise ``RejectedBatch`` if the stored report holds a rejected row."""
    spec = TABLES[name]
    rejected = report.where(~F.col("accepted")).select(
        F.col(spec.key).alias("row_id"), spec.seq_col().alias("seq"), "rule")
    # A top-1 per partition merged on the driver: no full sort, no single task.
    first = rejected.orderBy(F.col("row_id").asc_nulls_first(),
                             F.col("seq").asc_nulls_first()).take(1)
    if first:
        r = first[0]
        raise RejectedBatch(name, r.row_id, r.seq, r.rule, rejected.count())


def incremental_application_load(raw: dict[str, DataFrame], folder: str,
                                 cutoff: datetime = INCREMENTAL_CUTOFF) -> DataFrame:
    """Load applications in two runs split at ``cutoff`` and return the combined
    load result (application_id, applied_on, accepted, rule) of both runs."""
    spark = raw["applications"].sparkSession
    parents = stored_parent_keys(raw, ("graduates", "postings"), folder)
    apps = raw["applications"]
    at = F.lit(cutoff)
    append_batch("applications", apps.where(F.col("received_at") < at), parents, folder, "run-1")
    append_batch("applications", apps.where(~(F.col("received_at") < at)), parents, folder, "run-2")
    reports = [spark.read.parquet(f"{f}/report") for f in completed_runs(spark, folder).values()]
    return report_columns("applications", reduce(lambda a, b: a.unionByName(b), reports))


# --- jobs ---------------------------------------------------------------------------

def load_table_job(spark: SparkSession, base_dir: str, name: str) -> DataFrame:
    """Validate one feed against the keys of its parents' accepted rows, each parent
    validated once; write report, quarantine and stored table, and return the result."""
    raw = read_raw_tables(spark, base_dir, LOAD_ORDER)
    folder = job_folder(spark, f"load_{name}")
    keys = stored_parent_keys(raw, {r.parent for r in references_of(name)}, folder)
    attempt = write_load(name, classify_table(name, raw[name], keys), folder)
    return report_columns(name, spark.read.parquet(f"{attempt}/report"))


def load_locations_job(spark: SparkSession, base_dir: str) -> DataFrame:
    return load_table_job(spark, base_dir, "locations")


def load_departments_job(spark: SparkSession, base_dir: str) -> DataFrame:
    return load_table_job(spark, base_dir, "departments")


def load_companies_job(spark: SparkSession, base_dir: str) -> DataFrame:
    return load_table_job(spark, base_dir, "companies")


def load_postings_job(spark: SparkSession, base_dir: str) -> DataFrame:
    return load_table_job(spark, base_dir, "postings")


def load_graduates_job(spark: SparkSession, base_dir: str) -> DataFrame:
    return load_table_job(spark, base_dir, "graduates")


def load_applications_job(spark: SparkSession, base_dir: str) -> DataFrame:
    return load_table_job(spark, base_dir, "applications")


def load_related_tables_job(spark: SparkSession, base_dir: str, folder: str | None = None) -> DataFrame:
    """Load all six feeds into ``folder`` and return their load results. A rerun with the
    same folder resumes after the tables that are loaded; without one, each run is new."""
    raw = read_raw_tables(spark, base_dir, LOAD_ORDER)
    folders = load_related_tables(raw, folder or job_folder(spark, "load_related_tables"))
    return read_load_results(spark, folders)


def incremental_application_load_job(spark: SparkSession, base_dir: str,
                                     folder: str | None = None) -> DataFrame:
    """Load applications in two runs into ``folder`` (a new one by default)."""
    raw = read_raw_tables(spark, base_dir, LOAD_ORDER)
    return incremental_application_load(
        raw, folder or job_folder(spark, "incremental_application_load"))


def rejection_counts_job(spark: SparkSession, base_dir: str) -> DataFrame:
    raw = read_raw_tables(spark, base_dir, LOAD_ORDER)
    folders = load_related_tables(raw, job_folder(spark, "rejection_counts"))
    return rejection_counts(read_load_results(spark, folders))


# --- reference SQL (DuckDB dialect, tables registered under their own names) ------

def _too_long(table: str) -> str:
    spec = TABLES[table]
    limits = {**spec.widths, **spec.fixed_widths}
    return " OR ".join(f"length(rtrim({c})) > {w}" for c, w in limits.items())


_PARSED = (
    "CASE WHEN regexp_full_match(trim(applied_on), '[0-9]{4}-[0-9]{2}-[0-9]{2}') "
    "THEN TRY_CAST(trim(applied_on) AS DATE) END"
)

# Row rules of each load as SQL CASE branches, in reporting order.
_ROW_RULES_SQL = {
    "locations": [(_too_long("locations"), "width"), ("location_id IS NULL", "null_key")],
    "departments": [(_too_long("departments"), "width"), ("department_id IS NULL", "null_key")],
    "companies": [(_too_long("companies"), "width"), ("company_id IS NULL", "null_key")],
    "postings": [
        (_too_long("postings"), "width"), ("posting_id IS NULL", "null_key"),
        ("work_type NOT IN ('Full', 'Part')", "work_type"), ("salary <= 4250", "salary_floor"),
    ],
    "graduates": [
        (_too_long("graduates"), "width"),
        ("entry_year >= graduation_year", "year_order"),
        ("gender IS NULL OR rtrim(gender) NOT IN ('k', 'e')", "gender_code"),
        ("length(rtrim(phone)) <> 11", "phone_length"),
        ("graduate_id IS NULL", "null_key"),
        ("degree NOT IN ('Lisans', 'On Lisans', 'Yuksek Lisans', 'Doktora')", "degree"),
        ("entry_year NOT BETWEEN 1 AND 2022", "entry_year_range"),
        ("graduation_year NOT BETWEEN 1 AND 2022", "graduation_year_range"),
    ],
    "applications": [(f"applied_on IS NOT NULL AND ({_PARSED}) IS NULL", "bad_date")],
}


def _load_ctes() -> str:
    ctes = []
    for name in LOAD_ORDER:
        spec = TABLES[name]
        rows = " ".join(f"WHEN {cond} THEN '{rule}'" for cond, rule in _ROW_RULES_SQL[name])
        refs = references_of(name)
        fk = (
            "CASE " + " ".join(
                f"WHEN {r.column} IS NOT NULL AND {r.column} NOT IN "
                f"(SELECT k FROM {r.parent}_ok) THEN '{r.rule}'" for r in refs
            ) + " END"
        ) if refs else "CAST(NULL AS VARCHAR)"
        dup = (f"CASE WHEN first_clean < {spec.order} THEN 'duplicate_key' END"
               if name != "applications" else "CAST(NULL AS VARCHAR)")
        ctes.append(f"""
{name}_r AS (SELECT *, CASE {rows} END AS row_rule, {fk} AS fk_rule
             FROM (SELECT DISTINCT * FROM {name})),
{name}_c AS (SELECT *, min(CASE WHEN row_rule IS NULL AND fk_rule IS NULL THEN {spec.order} END)
                         OVER (PARTITION BY {spec.key}) AS first_clean FROM {name}_r),
{name}_out AS (SELECT *, COALESCE(row_rule, {dup}, fk_rule) AS rule FROM {name}_c),
{name}_ok AS (SELECT DISTINCT {spec.key} AS k FROM {name}_out WHERE rule IS NULL)""")
    return "WITH " + ",".join(ctes)


def load_result_sql(name: str) -> str:
    """Reference SQL of one table's load result."""
    spec = TABLES[name]
    if name == "applications":
        cols = f"application_id, {_PARSED} AS applied_on"
    elif spec.has_seq:
        cols = f"seq, {spec.key}"
    else:
        cols = spec.key
    return f"{_load_ctes()}\nSELECT {cols}, rule IS NULL AS accepted, rule FROM {name}_out"


LOAD_LOCATIONS_SQL = load_result_sql("locations")
LOAD_DEPARTMENTS_SQL = load_result_sql("departments")
LOAD_COMPANIES_SQL = load_result_sql("companies")
LOAD_POSTINGS_SQL = load_result_sql("postings")
LOAD_GRADUATES_SQL = load_result_sql("graduates")
LOAD_APPLICATIONS_SQL = load_result_sql("applications")
# Two runs together load exactly what one full load does.
INCREMENTAL_APPLICATION_LOAD_SQL = LOAD_APPLICATIONS_SQL

LOAD_RELATED_TABLES_SQL = _load_ctes() + "\n" + "\nUNION ALL\n".join(
    f"SELECT '{n}' AS table_name, {TABLES[n].key} AS row_id, "
    f"{'seq' if TABLES[n].has_seq else 'CAST(NULL AS BIGINT)'} AS seq, "
    f"rule IS NULL AS accepted, rule FROM {n}_out"
    for n in LOAD_ORDER
)

REJECTION_COUNTS_SQL = f"""
SELECT table_name, rule, count(*) AS rejected_rows
FROM ({LOAD_RELATED_TABLES_SQL}) WHERE NOT accepted GROUP BY table_name, rule
"""
