"""Colleagues at the same time, feeds loaded after repairs, and exported profiles."""

from __future__ import annotations

import datetime as dt
import os
import random

import pytest

from relkit.plans import colleagues, repairs
from relkit.sources.tables import LOAD_ORDER, SCHEMAS


def test_colleagues_equal_a_comparison_of_every_pair(spark):
    pick = random.Random(3)
    day = lambda n: n and dt.datetime(2020, 1, 1, tzinfo=dt.timezone.utc) + dt.timedelta(days=n)
    rows = []
    for graduate in range(60):  # many leave and come back, most to one large employer
        cuts = sorted(pick.sample(range(1, 40), pick.randint(0, 7)))
        for start, end in zip([None, *cuts], [*cuts, None]):
            rows.append((graduate, pick.choice([1, 1, 1, 2, 3, None]), start, end))
    # Neighbouring periods with one employer are one period.
    periods = []
    for row in rows:
        if periods and periods[-1][:2] == row[:2]:
            periods[-1] = (*periods[-1][:3], row[3])
        else:
            periods.append(row)
    meet = lambda a, b: (a[2] or 0) < (b[3] or 99) and (b[2] or 0) < (a[3] or 99)
    expected = {(a[0], day(a[2])): len({b[0] for b in periods if b[0] != a[0] and b[1] == a[1] and meet(a, b)}) for a in periods if a[1]}
    table = spark.createDataFrame([(g, c, day(s), day(e)) for g, c, s, e in periods],
                                  "graduate_id long, company_id long, started_at timestamp, ended_at timestamp")
    utc = lambda t: t and t.astimezone(dt.timezone.utc)
    assert {(r.graduate_id, utc(r.started_at)): r.colleagues for r in colleagues.colleagues_over_time(table).collect()} == expected
    assert colleagues.colleagues_over_time(table.limit(0)).count() == 0


def test_repairs_touch_form_only(spark):
    # Made-up values: a clear meaning in the wrong form, and some that can't be repaired.
    feeds = {name: spark.createDataFrame([], SCHEMAS[name]) for name in LOAD_ORDER}
    fill = lambda name, column, values: spark.createDataFrame([{column: v} for v in values], SCHEMAS[name])
    cases = [
        ("postings", "work_type", {" FULL": "Full", "part": "Part", "Fulll": "Fulll", None: None}),
        ("graduates", "gender", {"K": "k", " e ": "e", "x": "x", "\u212a": "\u212a"}),
        ("graduates", "degree", {"Yüksek lisans": "Yuksek Lisans", "ön Lisans ": "On Lisans", "Lise": "Lise"}),
        ("graduates", "phone", {"+90 555 123 45 67": "05551234567", "0555 123": "0555 123", "05551234567": "05551234567"}),
        ("applications", "applied_on", {" 28.02.2021 ": "2021-02-28", "30.02.2021": "30.02.2021", "1.2.2021": "1.2.2021", "2021-02-28": "2021-02-28"}),
    ]
    for name, column, values in cases:
        repaired = repairs.repaired_feeds({**feeds, name: fill(name, column, values)})[name]
        assert [r[column] for r in repaired.collect()] == list(values.values())
