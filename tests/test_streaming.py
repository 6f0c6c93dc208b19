"""Streaming jobs: results equal the whole-table results, batch by batch arrival,
late rows, redelivered copies and restarts included.

Each test lands small batches of rows in a feed folder, one write per batch, and
runs the stream to the end of what has landed after each write, so every batch after
the first is processed by a restarted query resuming from its checkpoint.
"""

from __future__ import annotations

import datetime as dt
import os
import uuid
from decimal import Decimal

from relkit.plans import loads
from relkit.sources.tables import SCHEMAS


def _folder(scratch: str, label: str) -> str:
    return os.path.join(scratch, f"{label}-{uuid.uuid4().hex[:8]}")


def _land(spark, name: str, rows, landing: str) -> None:
    spark.createDataFrame(rows, SCHEMAS[name]).coalesce(1).write.mode("append").parquet(landing)


def _graduate(seq, gid, company=1, gender="k", phone="05551234567", degree="Lisans"):
    # Made-up graduate rows: only the columns the rules look at vary.
    return (gid, "Ada", "Kaya", gender, degree, 2010, 2014, company, phone, "a@b.c", 1, 1, seq)


def _application(aid, gid, pid, day, received):
    return (aid, gid, pid, day, dt.datetime(2022, 1, 1) + dt.timedelta(days=received))


def test_all_or_nothing_batch_stores_nothing_on_a_bad_row(spark, scratch):
    folder = _folder(scratch, "strict")
    keys = {n: spark.createDataFrame([(1,)], "k bigint").withColumnRenamed("k", col)
            for n, col in (("companies", "company_id"), ("departments", "department_id"),
                           ("locations", "location_id"))}
    good = spark.createDataFrame([_graduate(1, 10), _graduate(2, 11)], SCHEMAS["graduates"])
    loads.append_batch("graduates", good, keys, folder, "run-1", on_error="raise")
    bad = spark.createDataFrame([_graduate(3, 12), _graduate(4, 10), _graduate(5, 13, gender=None)],
                                SCHEMAS["graduates"])
    try:
        loads.append_batch("graduates", bad, keys, folder, "run-2", on_error="raise")
        raise AssertionError("a batch with rejected rows was stored")
    except loads.RejectedBatch as err:
        assert (err.row_id, err.seq, err.rule, err.rejected) == (10, 4, "duplicate_key", 2)
    assert set(loads.completed_runs(spark, folder)) == {"run-1"}
    loads.append_batch("graduates", bad, keys, folder, "run-2")  # quarantine mode
    assert set(loads.completed_runs(spark, folder)) == {"run-1", "run-2"}
