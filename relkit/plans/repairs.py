"""Repair values that break a rule only by their form, and see which rows that changes."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from relkit.functions.dates import strict_iso_date
from relkit.plans.domain import DEGREES, GENDER_CODES, PHONE_LENGTH, WORK_TYPES
from relkit.plans.loads import _load_ctes, accepted_keys_of, by_level, classify_table, load_related_tables, read_load_results, unified_columns
from relkit.sources.tables import LOAD_ORDER, TABLES, read_raw_tables
from relkit.sources.workspace import job_folder, materialized

# Only these letters are brought to lower case; ü and ö stand for u and o in degrees.
_UPPER, _LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


def _one_of(column: str, allowed: tuple[str, ...], also: tuple[str, str] = ("", "")) -> Column:
    """The allowed value that the text reads like, or the text as it is."""
    plain = F.translate(F.trim(column), _UPPER + also[0], _LOWER + also[1])
    return reduce(lambda rest, value: F.when(plain == value.lower(), F.lit(value)).otherwise(rest), allowed, F.col(column))


def _phone(column: str = "phone") -> Column:
    digits = F.regexp_replace(F.replace(F.col(column), F.lit(" "), F.lit("")), r"^\+90", "0")
    return F.when(F.length(digits) == PHONE_LENGTH, digits).otherwise(F.col(column))


def _iso_date(column: str) -> Column:
    iso = F.regexp_replace(F.trim(column), r"^([0-9]{2})\.([0-9]{2})\.([0-9]{4})$", "$3-$2-$1")
    return F.when(F.trim(column).contains(".") & strict_iso_date(iso).isNotNull(), iso).otherwise(F.col(column))


def repaired_feeds(raw: dict[str, DataFrame]) -> dict[str, DataFrame]:
    """The six feeds with work types, gender codes, degrees, phones and dates brought to the form
    that the rules ask for, wherever it is clear what was meant. Everything else stays as given."""
    repairs = {
        "companies": {"phone": _phone()},
        "postings": {"work_type": _one_of("work_type", WORK_TYPES)},
        "graduates": {"phone": _phone(), "gender": _one_of("gender", GENDER_CODES),
                      "degree": _one_of("degree", DEGREES, ("üö", "uo"))},
        "applications": {"applied_on": _iso_date("applied_on")},
    }
    return {name: feed.withColumns(repairs[name]) if name in repairs else feed for name, feed in raw.items()}


def rules_as_given(raw: dict[str, DataFrame]) -> DataFrame:
    """What a load of the feeds would report for each row, without storing the tables."""
    keys: dict[str, DataFrame] = {}

    def judge(name: str) -> DataFrame:
        spec = TABLES[name]
        columns = {spec.key, *(["seq"] if spec.has_seq else []), "rule", "accepted"}
        judged = materialized(classify_table(name, raw[name], keys).select(*columns), f"judged-{name}")
        keys[name] = accepted_keys_of(name, judged)  # read by children on a later level
        return unified_columns(name, judged)

    return reduce(lambda a, b: a.unionByName(b), by_level(judge).values())


def load_repaired_feeds(raw: dict[str, DataFrame], folder: str) -> DataFrame:
    """Load the repaired feeds into ``folder`` and return the rows that fare differently now.

    Stored tables and quarantine are those of ``load_related_tables``; a rerun with the same
    folder resumes. ``rule_before`` and ``rule_after`` are null for an accepted row. Rescued parents
    rescue their children, and a rescued row can make a later one of its key a duplicate.
    Locations and departments have nothing to repair and so always fare the same.
    """
    spark = raw["locations"].sparkSession
    same = ("locations", "departments")
    folders = load_related_tables(repaired_feeds(raw), folder)
    after = read_load_results(spark, {n: f for n, f in folders.items() if n not in same})
    row = ["table_name", "row_id", "seq"]
    # Positions tell the rows of a feed apart, keys those of a feed without positions.
    before = rules_as_given(raw).where(~F.col("table_name").isin(*same)).select(
        *(F.col(c).alias(f"given_{c}") for c in row), F.col("rule").alias("rule_before"))
    matches = reduce(lambda a, b: a & b, (F.col(c).eqNullSafe(F.col(f"given_{c}")) for c in row))
    return (after.join(before, matches).where(~F.col("rule").eqNullSafe(F.col("rule_before")))
            .select(*row, "rule_before", F.col("rule").alias("rule_after")))


def load_repaired_feeds_job(spark: SparkSession, base_dir: str, folder: str | None = None) -> DataFrame:
    """Load all six feeds with their values repaired; the rows whose fate this changes."""
    return load_repaired_feeds(read_raw_tables(spark, base_dir, LOAD_ORDER), folder or job_folder(spark, "load-repaired"))


# --- reference SQL (DuckDB dialect, tables registered under their own names) ------------

def _plain(column: str, more: tuple[str, str] = ("", "")) -> str:
    return f"translate(trim({column}), '{_UPPER}{more[0]}', '{_LOWER}{more[1]}')"


_PHONE_SQL = "regexp_replace(replace(phone, ' ', ''), '^[+]90', '0')"
_PHONE_SQL = f"CASE WHEN length({_PHONE_SQL}) = 11 THEN {_PHONE_SQL} ELSE phone END AS phone"
_DEGREE_SQL = " ".join(f"WHEN '{d.lower()}' THEN '{d}'" for d in DEGREES)
_DATE_SQL = "strftime(try_strptime(trim(applied_on), '%d.%m.%Y'), '%Y-%m-%d')"
_REPAIRS_SQL = {
    "companies": _PHONE_SQL,
    "postings": f"CASE {_plain('work_type')} WHEN 'full' THEN 'Full' WHEN 'part' THEN 'Part' ELSE work_type END AS work_type",
    "graduates": f"""{_PHONE_SQL}, CASE WHEN {_plain('gender')} IN ('k', 'e') THEN {_plain('gender')} ELSE gender END AS gender,
        CASE {_plain('degree', ('üö', 'uo'))} {_DEGREE_SQL} ELSE degree END AS degree""",
    "applications": f"""CASE WHEN regexp_full_match(trim(applied_on), '[0-9]{{2}}[.][0-9]{{2}}[.][0-9]{{4}}')
        THEN coalesce({_DATE_SQL}, applied_on) ELSE applied_on END AS applied_on""",
}


def _changed_fate_sql() -> str:
    given = ", ".join(f"given_{n} AS (SELECT * FROM {n})" for n in LOAD_ORDER)
    repaired = ", ".join(f"{n} AS (SELECT * {f'REPLACE ({_REPAIRS_SQL[n]})' if n in _REPAIRS_SQL else ''} FROM given_{n})" for n in LOAD_ORDER)
    fates = " UNION ALL ".join(
        f"SELECT '{n}' AS table_name, {TABLES[n].key} AS row_id, {'seq' if TABLES[n].has_seq else 'NULL::BIGINT'} AS seq, rule FROM {n}_out"
        for n in LOAD_ORDER if n in _REPAIRS_SQL)
    return f"""WITH {given},
before AS ({_load_ctes()} {fates}),
after AS (WITH {repaired}, {_load_ctes().removeprefix("WITH ")} {fates})
SELECT a.table_name, a.row_id, a.seq, b.rule AS rule_before, a.rule AS rule_after
FROM after a JOIN before b ON a.table_name = b.table_name AND a.row_id IS NOT DISTINCT FROM b.row_id AND a.seq IS NOT DISTINCT FROM b.seq
WHERE a.rule IS DISTINCT FROM b.rule
"""


CHANGED_FATES_SQL = _changed_fate_sql()
