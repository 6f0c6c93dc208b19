"""The registry's domain rules, as named boolean columns.

Each ``*_bad`` column is true when a row breaks the rule, false when it passes and
null when a null value leaves it undecided; callers decide the null policy with
``is_violated`` (null passes) or by testing explicitly (the gender rule fails null).
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from relkit.functions.dates import is_bad_date
from relkit.functions.text import trimmed_length
from relkit.operators.rules import Rule, is_violated
from relkit.sources.tables import TABLES

# Allowed work types of a posting.
WORK_TYPES = ("Full", "Part")
# Allowed degree codes: bachelor, associate, master, doctorate.
DEGREES = ("Lisans", "On Lisans", "Yuksek Lisans", "Doktora")
# Allowed gender codes, compared after removing trailing blanks.
GENDER_CODES = ("k", "e")
# Legal minimum salary: a posting must pay strictly more.
SALARY_FLOOR = 4250
# Inclusive bounds of entry and graduation years (fixed, not the current year).
YEAR_LOW, YEAR_HIGH = 1, 2022
# Length of a graduate's phone number.
PHONE_LENGTH = 11


def work_type_bad(col: str = "work_type") -> Column:
    return ~F.col(col).isin(*WORK_TYPES)


def salary_floor_bad(col: str = "salary", floor: int = SALARY_FLOOR) -> Column:
    return F.col(col) <= F.lit(floor).cast("decimal(18,2)")


def degree_bad(col: str = "degree") -> Column:
    return ~F.col(col).isin(*DEGREES)


def year_range_bad(col: str, low: int = YEAR_LOW, high: int = YEAR_HIGH) -> Column:
    return ~F.col(col).between(low, high)


def phone_length_bad(col: str = "phone", length: int = PHONE_LENGTH) -> Column:
    return trimmed_length(col) != length


def gender_code_bad(col: str = "gender") -> Column:
    """Unlike the other rules, a missing gender fails: the result is never null."""
    return ~F.coalesce(F.rtrim(F.col(col)).isin(*GENDER_CODES), F.lit(False))


def year_order_bad(entry: str = "entry_year", graduation: str = "graduation_year") -> Column:
    return F.col(entry) >= F.col(graduation)


def width_bad(table: str) -> Column:
    """True when any text column of ``table`` is longer than its declared width."""
    spec = TABLES[table]
    limits = {**spec.widths, **spec.fixed_widths}
    conds = [is_violated(trimmed_length(c) > w) for c, w in limits.items()]
    out = conds[0]
    for c in conds[1:]:
        out = out | c
    return out


def null_key(table: str) -> Column:
    return F.col(TABLES[table].key).isNull()


def load_row_rules(table: str) -> list[Rule]:
    """Row rules of a validated load, in the order they are reported."""
    if table in ("locations", "departments", "companies"):
        return [("width", width_bad(table)), ("null_key", null_key(table))]
    if table == "postings":
        return [
            ("width", width_bad(table)),
            ("null_key", null_key(table)),
            ("work_type", work_type_bad()),
            ("salary_floor", salary_floor_bad()),
        ]
    if table == "graduates":
        return [
            ("width", width_bad(table)),
            ("year_order", year_order_bad()),
            ("gender_code", gender_code_bad()),
            ("phone_length", phone_length_bad()),
            ("null_key", null_key(table)),
            ("degree", degree_bad()),
            ("entry_year_range", year_range_bad("entry_year")),
            ("graduation_year_range", year_range_bad("graduation_year")),
        ]
    if table == "applications":
        return [("bad_date", is_bad_date("applied_on"))]
    raise KeyError(table)
