"""Near-copies among embeddings, found by an index of pivot permutations.

A sample of the vectors serves as reference points (pivots), no two of them close together.
Every vector is described by its nearest pivots, nearest first. Vectors that point the same way see
the same pivots first. So each pivot has an inverted list of vectors, and pairs that share at least a
third of their pivots are verified by their exact cosine.

Pivots are numbered from the least to the most popular one. Two vectors that share t of their n pivots
have one of the lowest n - t + 1 in common, so a vector is listed under these only, and the lists of
popular pivots stay short.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession, functions as F

from relkit.operators.components import connected_components
from relkit.llm.scale import in_blocks
from relkit.sources.workspace import materialized

#: More vectors than this on one list are compared block by block, in separate tasks.
BLOCK_VECTORS = 2048


def _matrix(column: pa.Array) -> np.ndarray:
    flat = column.flatten().to_numpy(zero_copy_only=False).astype(np.float64)
    return flat.reshape(len(column), -1)


def _unit(vectors: np.ndarray) -> np.ndarray:
    vectors = vectors / np.abs(vectors).max(1, keepdims=True)
    return vectors / np.linalg.norm(vectors, axis=1, keepdims=True)


def _folded(column: pa.Array, width: int) -> np.ndarray:
    """Unit vectors brought to ``width`` parts: shorter ones get zeros, longer ones are folded and added up."""
    lengths = pc.list_value_length(column).to_numpy(zero_copy_only=False)
    folded = np.zeros((len(column), width))
    for length in np.unique(lengths):
        rows = np.flatnonzero(lengths == length)
        vectors = np.pad(_unit(_matrix(column.take(pa.array(rows)))), ((0, 0), (0, -length % width)))
        folded[rows] = vectors.reshape(len(rows), -1, width).sum(1)
    return folded


def _least_shared(seen: int) -> int:
    """How many of their ``seen`` nearest pivots two vectors must share to be compared."""
    return max(1, seen // 3)


def _describe(pivots: np.ndarray, nearest: int):
    """One row per vector and pivot that it is listed under."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if not batch.num_rows:
                continue
            closeness = _folded(batch.column("vector"), pivots.shape[1]) @ pivots.T
            order = np.argsort(-closeness, axis=1, kind="stable")[:, :nearest].astype(np.int32)
            lists = np.sort(order, axis=1)[:, :order.shape[1] - _least_shared(order.shape[1]) + 1]
            take = pa.array(np.repeat(np.arange(batch.num_rows), lists.shape[1]))
            seen = pa.FixedSizeListArray.from_arrays(pa.array(order.ravel()), order.shape[1])
            yield pa.RecordBatch.from_arrays(
                [pa.array(lists.ravel()), *(batch.column(k).take(take) for k in ("label", "first_id", "copies", "vector")),
                 seen.cast(pa.list_(pa.int32())).take(take)],
                ["pivot", "label", "first_id", "copies", "vector", "seen"])
    return run


def _verify(threshold: float):
    """Count each vector's links on one list, and tie linked vectors together.

    A pair that shares several pivots is counted on the list of the lowest of them.
    """
    schema = pa.schema([("first_id", pa.int64()), ("links", pa.int64()), ("joined", pa.int64())])

    def run(group: pa.Table) -> pa.Table:
        group = group.combine_chunks()
        ids, copies = (group.column(k).to_numpy() for k in ("first_id", "copies"))
        block, low, high = (group.column(k).to_numpy() for k in ("block", "low", "high"))
        vectors = _unit(_matrix(group.column("vector").combine_chunks()))
        seen = _matrix(group.column("seen").combine_chunks()).astype(np.int64)
        pivot = group.column("pivot")[0].as_py()
        # A matrix of who sees which pivot gives all counts at once.
        pivots, column = np.unique(seen, return_inverse=True)
        sees = np.zeros((len(ids), len(pivots)), np.float32)
        sees[np.arange(len(ids))[:, None], column.reshape(seen.shape)] = 1
        lower = sees[:, pivots < pivot]
        linked = (sees @ sees.T >= _least_shared(seen.shape[1])) & (lower @ lower.T == 0)
        linked &= vectors @ vectors.T >= threshold
        np.fill_diagonal(linked, False)
        if low[0] != high[0]:  # pairs within a block are met in the block's own part
            linked &= block[:, None] != block[None, :]
        label, links = np.arange(len(ids)), linked @ copies
        a, b = np.nonzero(linked)
        while len(a):  # the lowest row that links lead to
            lower = label.copy()
            np.minimum.at(lower, a, label[b])
            lower = lower[lower]
            if (lower == label).all():
                break
            label = lower
        keep = links > 0
        return pa.table([ids[keep], links[keep], ids[label[keep]]], schema=schema)
    return run


def _usable(vector: Column) -> Column:
    finite = lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf"))
    return F.coalesce(F.forall(vector, finite) & F.exists(vector, lambda x: x != 0), F.lit(False))


def spread_out(candidates: np.ndarray, most: int, closest: float) -> np.ndarray:
    """The first ``most`` candidates whose cosine to all chosen before is under ``closest``."""
    chosen, count = np.empty((min(most, len(candidates)), candidates.shape[1])), 0
    for candidate in candidates:
        if count == len(chosen):
            break
        if not count or (chosen[:count] @ candidate).max() < closest:
            chosen[count] = candidate
            count += 1
    return chosen[:count]


def choose_pivots(vectors: DataFrame, most: int, threshold: float, nearest: int) -> np.ndarray:
    """About as many pivots as the square root of the vectors, ``most`` at most.

    Pivots are more than twice the linking angle apart. Otherwise a large group of
    near-copies would supply many pivots, and each member would see other ones first. They come in
    order of how many vectors of the sample have them among their ``nearest``, fewest first.
    """
    count = min(most, max(16, int(vectors.count() ** 0.5)))
    sample = vectors.orderBy(F.xxhash64("first_id"), "first_id").limit(4 * count).select("vector").toArrow()
    if not sample.num_rows:
        return np.zeros((0, 1))
    candidates = _unit(_matrix(sample.column("vector").combine_chunks()))
    pivots = spread_out(candidates, count, max(0.5, 2 * threshold**2 - 1))
    seen = np.argsort(-(candidates[:count] @ pivots.T), axis=1)[:, :nearest]
    return pivots[np.argsort(np.bincount(seen.ravel(), minlength=len(pivots)), kind="stable")]


def linked_vectors(embeddings: DataFrame, id_col: str = "vec_id", vector_col: str = "embedding",
                   label_col: str = "label", threshold: float = 0.93, nearest: int = 12,
                   most_pivots: int = 4096) -> DataFrame:
    """Link vectors of one label whose cosine is ``threshold`` or more.

    Every vector is described by its ``nearest`` pivots, and pairs that share at least a third of
    them are verified. Returns a row per vector: the id, ``n_links`` (other
    vectors linked directly), ``component_id`` (smallest id that links lead to, its own
    included) and ``kept`` (the id is the component's smallest). Equal vectors are compared
    once and counted by their number.

    Vectors link only with others of their length. A null or zero vector, one with a null or
    non-finite part and a row with a null label or id link with nothing. Rows that
    share an id count as separate vectors of one node. No rows give no rows; other columns
    are left out.
    """
    rows = embeddings.select(F.col(id_col).cast("long").alias("id"), F.col(label_col).alias("label"),
                             F.transform(vector_col, lambda x: x.cast("double") + F.lit(0.0)).alias("vector"))
    usable = rows.where(F.col("id").isNotNull() & F.col("label").isNotNull() & _usable(F.col("vector")))
    distinct = materialized(usable.groupBy("label", "vector").agg(
        F.min("id").alias("first_id"), F.count("*").alias("copies")), "distinct-vectors")
    # Pivots have the most common length; other vectors are folded to it to find theirs.
    widths = distinct.groupBy(F.size("vector").alias("width")).count()
    width = widths.orderBy(F.desc("count"), "width").limit(1).collect()
    common = distinct.where(F.size("vector") == (width[0].width if width else 0))
    kinds = distinct.schema
    lists = distinct.mapInArrow(
        _describe(choose_pivots(common, most_pivots, threshold, nearest), nearest),
        f"pivot int, label {kinds['label'].dataType.simpleString()}, first_id long, copies long, "
        "vector array<double>, seen array<int>").withColumn("width", F.size("vector"))
    found = materialized(
        in_blocks(materialized(lists, "pivot-lists"), ["label", "width", "pivot"], "first_id", BLOCK_VECTORS)
        .groupBy("label", "width", "pivot", "low", "high")
        .applyInArrow(_verify(threshold), "first_id long, links long, joined long"), "vector-links")
    components = connected_components(found, "first_id", "joined")
    linked = (distinct.join(found.groupBy("first_id").agg(F.sum("links").alias("links")), "first_id", "left")
              .join(components, F.col("first_id") == F.col("id"), "left")
              .select("label", "vector", (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("n_links"),
                      F.coalesce("component", "first_id").alias("component_id")))
    linked = materialized(linked, "linked-vectors")
    return (rows.join(linked, ["label", "vector"], "left")
            .select(F.col("id").alias(id_col), F.coalesce("n_links", F.lit(0)).alias("n_links"),
                    F.coalesce("component_id", "id").alias("component_id"))
            .withColumn("kept", F.coalesce(F.col(id_col) == F.col("component_id"), F.lit(True))))


def linked_vectors_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """Near-copies among all embeddings of one label."""
    return linked_vectors(spark.read.parquet(f"{base_dir}/embeddings.parquet"))
