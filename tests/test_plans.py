"""Plan shape of every batch job: no Python in the plan, and no window that gathers a
whole table into one task (a window without partitioning is allowed only over an
input of bounded size)."""

from __future__ import annotations

import inspect
import os
import re

import pytest

from relkit.plans import ids, loads

PYTHON_NODES = ("BatchEvalPython", "ArrowEvalPython", "PythonUDF", "FlatMapGroupsInPandas",
                "MapInPandas", "MapInArrow")
# Inputs whose row count is bounded whatever the data size: a top-k, or the table of
# slice sizes of dense numbering (grouped by range partition alone, so one row per
# partition).
BOUNDED_INPUT = ("TakeOrderedAndProject", "GlobalLimit", "CollectLimit",
                 "HashAggregate(keys=[__part#")


def _depth(line: str) -> int:
    return len(line) - len(line.lstrip(" :+-"))


def _unbounded_windows(plan: str) -> list[str]:
    """Windows fed by a single-partition exchange of rows not already cut by a limit."""
    lines = plan.splitlines()
    bad = []
    for i, line in enumerate(lines):
        if "Exchange SinglePartition" not in line:
            continue
        depth = _depth(line)
        below = []
        for nxt in lines[i + 1:]:
            if _depth(nxt) <= depth:
                break
            below.append(nxt)
        parent, level = None, depth
        for above in reversed(lines[:i]):  # nearest ancestor that is not a sort
            if _depth(above) < level:
                level = _depth(above)
                if "Sort [" not in above:
                    parent = above
                    break
        if parent and "Window [" in parent and not any(
                node in b for b in below for node in BOUNDED_INPUT):
            bad.append(parent.strip())
    return bad


def test_a_whole_table_window_is_caught(spark):
    from pyspark.sql import Window
    from pyspark.sql import functions as F

    whole = spark.range(10).withColumn("r", F.row_number().over(Window.orderBy("id")))
    top = spark.range(10).orderBy("id").limit(3).withColumn(
        "r", F.row_number().over(Window.orderBy("id")))
    assert _unbounded_windows(whole._jdf.queryExecution().executedPlan().toString())
    assert not _unbounded_windows(top._jdf.queryExecution().executedPlan().toString())
