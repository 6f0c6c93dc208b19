"""People behind graduate ids, terms by date, numbered versions, and cascades for declared tables."""

from __future__ import annotations

import datetime as dt
import os
import random
from decimal import Decimal

import pytest

from relkit.operators.schema import ForeignKey, Schema, mark_removed
from relkit.plans import posted_terms, trade, versions
from relkit.plans.people import graduates_by_person
from relkit.sources.tables import LOAD_ORDER, SCHEMAS
from tests.support import assert_same, duck


def one_edit_apart(a: str, b: str) -> bool:
    if len(a) > len(b):
        a, b = b, a
    same = next((k for k, (x, y) in enumerate(zip(a, b)) if x != y), len(a))
    return a[same + (len(a) == len(b)):] == b[same + 1:] and len(b) - len(a) <= 1


def test_people_equal_a_comparison_of_every_pair(spark):
    # Made-up people: close names, shared phones and e-mails, missing values.
    pick = random.Random(7)
    names, more = ["Işıl", "IŞIL ", "Isil", "İpek", "ipek", "Ipek", "Ay", "A", " ", None], ["Kaya", "KAYA", "Kaye", "Aky", "", None]
    rows = [(k, pick.choice(names), pick.choice(more), pick.choice(["1", " 1", "2", "", None]), pick.choice(["a@B.c", "A@b.c ", "İ@x", None, " "]))
            for k in range(1, 160)]
    lower = lambda text: text.replace("I", "ı").replace("İ", "i").lower()
    ascii_lower = lambda text: "".join(c.lower() if c.isascii() else c for c in text)
    known = {k: (lower(f"{first.strip()} {last.strip()}"), {(n, ascii_lower(v.strip())) for n, v in enumerate(contacts) if v and v.strip()})
             for k, first, last, *contacts in rows if first and first.strip() and last and last.strip()}
    person = {k: k for k, *_ in rows}
    for _ in rows:
        for a, (name, contacts) in known.items():
            for b, (other, others) in known.items():
                if contacts & others and (name == other or one_edit_apart(name, other)):
                    person[a] = person[b] = min(person[a], person[b])
    graduates = spark.createDataFrame(rows, "graduate_id long, first_name string, last_name string, phone string, email string")
    assert dict(map(tuple, graduates_by_person(graduates).collect())) == person
    assert len(set(person.values())) < len(person)


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_posted_terms_and_trade_match_sql(spark, data_dir, folder):
    base = os.path.join(data_dir, folder)
    con = duck(base)
    for name in trade.TRADE.keys:
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{base}/{name}.parquet')")
    assert assert_same(posted_terms.applications_with_posted_terms_job(spark, base), con, posted_terms.APPLICATIONS_WITH_POSTED_TERMS_SQL)
    assert assert_same(trade.trade_cascade_delete_job(spark, base), con, trade.TRADE_CASCADE_DELETE_SQL)


def test_terms_are_those_of_the_day(spark):
    at = lambda day, hour: dt.datetime(2020, 1, day, hour, tzinfo=dt.timezone.utc)
    applications = spark.createDataFrame([(k, 1, dt.date(2020, 1, k)) for k in (1, 2, 3, 4)] + [(9, None, dt.date(2020, 1, 1)), (10, 1, None)],
                                         "application_id long, posting_id long, applied_on date")
    terms = "salary decimal(18,2), job_title string, work_type string, company_id long"
    postings = spark.createDataFrame([(1, Decimal(5000), "a", "Full", 1)], f"posting_id long, {terms}")
    judged = spark.createDataFrame([
        (3, 1, Decimal(7000), None, "Full", 1, at(2, 23), None), (2, 1, Decimal(6000), "b", "Full", 1, at(3, 0), None),
        (4, 1, Decimal(8000), "b", "Full", 1, at(3, 1), "salary_floor"), (5, 1, Decimal(9000), "c", "Part", 2, at(4, 0), None),
    ], f"change_id long, posting_id long, {terms}, changed_at timestamp, rule string")
    found = {r.application_id: (r.change_id, r.job_title, r.salary and int(r.salary)) for r in
             posted_terms.applications_with_posted_terms(applications, postings, judged).collect()}
    assert found == {1: (None, "a", 5000), 2: (3, None, 7000), 3: (3, None, 7000), 4: (5, "c", 9000), 9: (None, None, None), 10: (None, None, None)}


def test_versions_stay_and_appear_at_once(spark, tmp_path):
    folder = str(tmp_path / "registry")
    places = lambda *rows: spark.createDataFrame([(k, street, None, None, None, None) for k, street in rows], SCHEMAS["locations"])
    empty = {name: spark.createDataFrame([], SCHEMAS[name]) for name in LOAD_ORDER}
    versions.publish(spark, folder, 1, {**empty, "locations": places((1, "a"), (2, None), (3, "c"))})
    with pytest.raises(ValueError):
        versions.publish(spark, folder, 3, {})

    class Stopped(Exception):
        pass

    class Unwritable:
        @property
        def write(self):
            raise Stopped

    with pytest.raises(Stopped):  # a stop half-way leaves the version before in force
        versions.publish(spark, folder, 2, {"locations": places((9, "z")), "companies": Unwritable()})
    assert versions.published_versions(spark, folder) == [1]
    for _ in range(2):  # the second time changes nothing
        versions.publish(spark, folder, 2, {"locations": places((1, "b"), (2, None), (4, "d"))})
    changes = {(r.table_name, r.row_id, r.change) for r in versions.version_changes(spark, folder, 2).collect()}
    assert changes == {("locations", 1, "changed"), ("locations", 3, "removed"), ("locations", 4, "added")}
    assert versions.read_version(spark, folder, 1)["locations"].count() == 3
    assert {r.location_id for r in versions.read_version(spark, folder)["locations"].collect()} == {1, 2, 4}


def test_cascades_follow_declared_references(spark):
    with pytest.raises(ValueError, match="circle"):
        Schema({"a": "id", "b": "id"}, (ForeignKey("a", "b_id", "b"), ForeignKey("b", "a_id", "a")))
    with pytest.raises(ValueError, match="without a key"):
        Schema({"a": "id"}, (ForeignKey("a", "b_id", "b"),))
    schema = Schema({"child": "id", "top": "id"}, (ForeignKey("child", "top_id", "top"), ForeignKey("child", "other_id", "top")))
    tables = {"top": spark.createDataFrame([(1,), (2,), (None,)], "id long"),
              "child": spark.createDataFrame([(1, 1, 2), (1, 2, 2), (2, None, 1), (3, None, None), (1, 1, 2), (4, 7, 2)], "id long, top_id long, other_id long")}
    marked = mark_removed(schema, tables, {"top": spark.createDataFrame([(1,), (7,)], "id long")}, lambda name, rows: rows)
    assert sorted(r.id for r in marked["child"].where("removed").collect()) == [1, 1, 2]
