"""Laws the integrity operators keep on any input, checked on generated batches
against a brute-force computation in plain Python."""

from __future__ import annotations

import os

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from relkit.operators.ranking import dense_positions
from relkit.operators.validation import classify_rows
from relkit.plans.removals import cascade_delete, removed_list, survivors
from relkit.sources.tables import read_raw_tables
from tests.support import rows_of_spark

SPARK_SETTINGS = settings(max_examples=12, deadline=None,
                          suppress_health_check=[HealthCheck.function_scoped_fixture])

# A generated row: (key, parent reference, value); seq is assigned by position.
row = st.tuples(st.one_of(st.none(), st.integers(0, 4)),
                st.one_of(st.none(), st.integers(0, 4)),
                st.integers(-2, 5))


def _expected(rows, parents):
    """First failed rule per distinct seq, by the load's definition, in Python."""
    def row_rule(v):
        return "negative" if v < 0 else None

    def fk(ref):
        return "fk_parent" if ref is not None and ref not in parents else None

    first_clean = {}
    for seq, (key, ref, v) in rows.items():
        if key is not None and row_rule(v) is None and fk(ref) is None:
            first_clean[key] = min(seq, first_clean.get(key, seq))
    out = {}
    for seq, (key, ref, v) in rows.items():
        dup = "duplicate_key" if key is not None and first_clean.get(key, seq) < seq else None
        out[seq] = row_rule(v) or dup or fk(ref)
    return out


@SPARK_SETTINGS
@given(batch=st.lists(row, min_size=1, max_size=25),
       copies=st.lists(st.integers(0, 24), max_size=6),
       parents=st.sets(st.integers(0, 4), max_size=4))
def test_validation_partitions_the_batch(spark, batch, copies, parents):
    rows = {seq: r for seq, r in enumerate(batch)}
    data = [(k, ref, v, seq) for seq, (k, ref, v) in rows.items()]
    data += [data[i] for i in copies if i < len(data)]  # redelivered copies
    df = spark.createDataFrame(data, "k bigint, ref bigint, v int, seq bigint")
    keys = spark.createDataFrame([(p,) for p in parents], "pk bigint")
    out = classify_rows(df, key="k", order="seq", copy_key="seq",
                        row_rules=[("negative", F.col("v") < 0)],
                        references=[("fk_parent", "ref", keys)]).collect()
    got = {r.seq: r.rule for r in out}
    assert len(out) == len(rows)  # every distinct row once: accepted or rejected
    assert got == _expected(rows, parents)
    assert all(r.accepted == (r.rule is None) for r in out)
    accepted_keys = [r.k for r in out if r.accepted and r.k is not None]
    assert len(accepted_keys) == len(set(accepted_keys))  # at most one row per key


@SPARK_SETTINGS
@given(values=st.lists(st.tuples(st.integers(0, 2), st.integers(-3, 3)), min_size=1,
                       max_size=40),
       parts=st.integers(1, 7))
def test_dense_positions_equal_a_sorted_rank(spark, values, parts):
    data = [(g, v, i) for i, (g, v) in enumerate(values)]
    df = spark.createDataFrame(data, "g int, v int, id int").repartition(parts)
    got = {r.id: r.position for r in dense_positions(
        df, [F.col("v").desc(), "id"], partition_by=["g"], num_partitions=parts).collect()}
    want = {}
    for g in {g for g, _, _ in data}:
        ordered = sorted((r for r in data if r[0] == g), key=lambda r: (-r[1], r[2]))
        want.update({r[2]: pos for pos, r in enumerate(ordered, start=1)})
    assert got == want


@settings(max_examples=4, deadline=None,
          suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(picked=st.sets(st.integers(0, 6), min_size=1, max_size=6))
def test_cascade_is_idempotent(spark, data_dir, picked):
    raw = read_raw_tables(spark, os.path.join(data_dir, "odd"))
    requests = raw.pop("removal_requests").where(F.col("request_id").isin(list(picked)))
    removed = cascade_delete(raw, requests)
    left = survivors(raw, removed)
    again = removed_list(cascade_delete(left, requests))
    assert again.count() == 0
    twice = removed_list(cascade_delete(raw, requests.unionByName(requests)))
    assert rows_of_spark(twice) == rows_of_spark(removed_list(removed))
