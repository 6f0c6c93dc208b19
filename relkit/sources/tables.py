"""Schemas and integrity specs of the registry tables, and typed readers.

Every table is read with an explicit schema, so no file is opened for inference and
the scan's ``ReadSchema`` holds only the columns a job selects.

Declared widths and codes below are the registry's own rules: text columns have a
maximum width (trailing blanks do not count), phones and gender codes are fixed width.
"""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

_L = T.LongType()
_S = T.StringType()
_I = T.IntegerType()


def _schema(*fields: tuple[str, T.DataType]) -> T.StructType:
    return T.StructType([T.StructField(n, t, True) for n, t in fields])


SCHEMAS: dict[str, T.StructType] = {
    "locations": _schema(
        ("location_id", _L), ("province", _S), ("district", _S),
        ("neighborhood", _S), ("street", _S), ("postal_code", _S),
    ),
    "departments": _schema(
        ("department_id", _L), ("name", _S), ("faculty", _S), ("location_id", _L),
    ),
    "companies": _schema(
        ("company_id", _L), ("name", _S), ("sector", _S), ("phone", _S),
        ("location_id", _L), ("seq", _L),
    ),
    "postings": _schema(
        ("posting_id", _L), ("salary", T.DecimalType(18, 2)), ("job_title", _S),
        ("work_type", _S), ("company_id", _L), ("seq", _L),
    ),
    "graduates": _schema(
        ("graduate_id", _L), ("first_name", _S), ("last_name", _S), ("gender", _S),
        ("degree", _S), ("entry_year", _I), ("graduation_year", _I), ("company_id", _L),
        ("phone", _S), ("email", _S), ("department_id", _L), ("location_id", _L),
        ("seq", _L),
    ),
    "applications": _schema(
        ("application_id", _L), ("graduate_id", _L), ("posting_id", _L),
        ("applied_on", _S), ("received_at", T.TimestampType()),
    ),
    "removal_requests": _schema(
        ("request_id", _L), ("target_table", _S), ("target_id", _L),
        ("requested_at", T.TimestampType()),
    ),
    "posting_changes": _schema(
        ("change_id", _L), ("op", _S), ("posting_id", _L), ("salary", T.DecimalType(18, 2)),
        ("job_title", _S), ("work_type", _S), ("company_id", _L), ("changed_at", T.TimestampType()),
    ),
    "employer_changes": _schema(
        ("change_id", _L), ("graduate_id", _L), ("company_id", _L), ("changed_at", T.TimestampType()),
    ),
}


@dataclass(frozen=True)
class Reference:
    """A foreign key: ``table.column`` must name an existing ``parent`` key."""

    table: str
    column: str
    parent: str
    rule: str  # rule name used by the validated loads, e.g. 'fk_company'

    @property
    def label(self) -> str:
        return f"{self.table}.{self.column}"


@dataclass(frozen=True)
class TableSpec:
    """What the integrity jobs need to know about one table.

    ``copy_key`` identifies a distinct row: rows equal in it are redelivered copies of
    one row. ``order`` is the feed position used to pick the first valid row of a key.
    """

    name: str
    singular: str
    key: str
    copy_key: str
    has_seq: bool
    widths: dict[str, int] = field(default_factory=dict)
    fixed_widths: dict[str, int] = field(default_factory=dict)
    level: int = 0

    @property
    def order(self) -> str:
        return "seq" if self.has_seq else self.copy_key

    @property
    def schema(self) -> T.StructType:
        return SCHEMAS[self.name]

    def seq_col(self):
        from pyspark.sql import functions as F

        return F.col("seq") if self.has_seq else F.lit(None).cast("bigint")


# Declared widths of the registry: varchar widths, then fixed (char) widths.
TABLES: dict[str, TableSpec] = {
    "locations": TableSpec(
        "locations", "location", "location_id", "location_id", False,
        widths={"province": 15, "district": 15, "neighborhood": 15, "street": 15,
                "postal_code": 10},
        level=0,
    ),
    "departments": TableSpec(
        "departments", "department", "department_id", "department_id", False,
        widths={"name": 50, "faculty": 30},
        level=1,
    ),
    "companies": TableSpec(
        "companies", "company", "company_id", "seq", True,
        widths={"name": 25, "sector": 25},
        fixed_widths={"phone": 11},
        level=1,
    ),
    "postings": TableSpec(
        "postings", "posting", "posting_id", "seq", True,
        widths={"job_title": 25, "work_type": 25},
        level=2,
    ),
    "graduates": TableSpec(
        "graduates", "graduate", "graduate_id", "seq", True,
        widths={"first_name": 20, "last_name": 20, "degree": 20, "email": 25},
        fixed_widths={"phone": 11, "gender": 1},
        level=2,
    ),
    "applications": TableSpec(
        "applications", "application", "application_id", "application_id", False,
        level=3,
    ),
}

# The eight references of the schema, parents before children.
REFERENCES: tuple[Reference, ...] = (
    Reference("departments", "location_id", "locations", "fk_location"),
    Reference("companies", "location_id", "locations", "fk_location"),
    Reference("postings", "company_id", "companies", "fk_company"),
    Reference("graduates", "company_id", "companies", "fk_company"),
    Reference("graduates", "department_id", "departments", "fk_department"),
    Reference("graduates", "location_id", "locations", "fk_location"),
    Reference("applications", "graduate_id", "graduates", "fk_graduate"),
    Reference("applications", "posting_id", "postings", "fk_posting"),
)

# Load order: every parent comes before its children.
LOAD_ORDER: tuple[str, ...] = (
    "locations", "departments", "companies", "postings", "graduates", "applications",
)


# Load order by level of the reference graph: a table's parents all sit on earlier
# levels, so the tables of one level can be processed at the same time.
LOAD_LEVELS: tuple[tuple[str, ...], ...] = tuple(
    tuple(n for n in LOAD_ORDER if TABLES[n].level == lvl)
    for lvl in sorted({TABLES[n].level for n in LOAD_ORDER})
)


def references_of(table: str) -> list[Reference]:
    return [r for r in REFERENCES if r.table == table]


def read_table(spark: SparkSession, base_dir: str, name: str) -> DataFrame:
    """Read one registry table stored as ``<base_dir>/<name>.parquet`` with its schema."""
    return spark.read.schema(SCHEMAS[name]).parquet(f"{base_dir.rstrip('/')}/{name}.parquet")


def read_raw_tables(spark: SparkSession, base_dir: str, names=None) -> dict[str, DataFrame]:
    """Read the raw feeds (all six tables plus removal requests by default)."""
    names = names or (*LOAD_ORDER, "removal_requests")
    return {n: read_table(spark, base_dir, n) for n in names}
