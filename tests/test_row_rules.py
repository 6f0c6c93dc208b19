"""The registry's rules on hand-written rows, one fault each."""

from __future__ import annotations

from decimal import Decimal

import pytest

from relkit.operators.rules import first_failure
from relkit.plans.domain import load_row_rules
from relkit.sources.tables import SCHEMAS

WIDTHS = {
    "locations": {"province": 15, "district": 15, "neighborhood": 15, "street": 15, "postal_code": 10},
    "departments": {"name": 50, "faculty": 30},
    "companies": {"name": 25, "sector": 25, "phone": 11},
    "postings": {"job_title": 25},
    "graduates": {"first_name": 20, "last_name": 20, "email": 25},
}
GOOD = {
    "postings": dict(posting_id=1, salary=Decimal("4250.01"), job_title="a", work_type="Full", seq=1),
    "graduates": dict(graduate_id=1, gender="k ", degree="Lisans", entry_year=2000, graduation_year=2004,
                      phone="05990000000", seq=1),
}
FAULTS = {
    "postings": [({}, None), ({"posting_id": None}, "null_key"), ({"work_type": "full"}, "work_type"),
                 ({"work_type": None}, None), ({"salary": Decimal(4250)}, "salary_floor"), ({"salary": None}, None),
                 ({"work_type": "x" * 26}, "width")],
    "graduates": [({}, None), ({"entry_year": 2004}, "year_order"), ({"entry_year": None}, None),
                  ({"gender": None}, "gender_code"), ({"gender": "K"}, "gender_code"), ({"gender": "kk"}, "width"),
                  ({"phone": "0599000000"}, "phone_length"), ({"phone": None}, None), ({"phone": "0" * 12}, "width"),
                  ({"graduate_id": None}, "null_key"), ({"degree": "lisans"}, "degree"), ({"degree": "x" * 21}, "width"),
                  ({"entry_year": 0}, "entry_year_range"), ({"graduation_year": 2023}, "graduation_year_range")],
}


def rules_of(spark, table: str, rows: list[dict]) -> list[str | None]:
    names = SCHEMAS[table].fieldNames()
    frame = spark.createDataFrame([tuple(r.get(n) for n in names) for r in rows], SCHEMAS[table]).coalesce(1)
    return [r.rule for r in frame.select(first_failure(load_row_rules(table)).alias("rule")).collect()]


@pytest.mark.parametrize("table", sorted(WIDTHS))
def test_text_may_fill_its_width_but_not_pass_it(spark, table):
    good = {**GOOD.get(table, {SCHEMAS[table].fieldNames()[0]: 1}), **{c: "x" * w for c, w in WIDTHS[table].items()}}
    blanks = {c: "x" * w + "  " for c, w in WIDTHS[table].items()}
    rows = [good, {**good, **blanks}, *({**good, c: "x" * (w + 1)} for c, w in WIDTHS[table].items())]
    assert rules_of(spark, table, rows) == [None, None] + ["width"] * len(WIDTHS[table])


@pytest.mark.parametrize("table", sorted(FAULTS))
def test_each_fault_is_named(spark, table):
    assert rules_of(spark, table, [{**GOOD[table], **fault} for fault, _ in FAULTS[table]]) == [
        rule for _, rule in FAULTS[table]]
