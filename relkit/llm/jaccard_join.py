"""Exact n-gram Jaccard join of whole documents by set-relation skipping.

A document is the set of its distinct word shingles. Two sets that reach the threshold
share one of their rarest shingles, so only those go into an index of shingle -> sets.
Two relations between sets save most of the work that the index lists would cause:

* By position: a shingle's place in a set bounds what the set can still share with
  another one. Lists are read in order of set size, and the blocks of a list that the
  bound rules out are skipped. A set that shares fewer indexed shingles than its easiest
  partner needs is skipped as a whole.
* By likeness: all sets that the lists tie to one leading set are answered together. The
  leader's overlaps are computed once. Sets that reach the threshold with it are in its
  component and aren't compared with one another; every other set's overlaps follow from
  the leader's, corrected by the shingles in which that set differs from the leader.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession, functions as F

from relkit.operators.components import connected_components
from relkit.llm.scale import small_enough
from relkit.llm.shingles import distinct_shingles, in_pieces, mix
from relkit.sources.workspace import materialized

#: Slots of the table of shingle frequencies. It only orders shingles, rare ones first;
#: results don't depend on it, and its size doesn't grow with the corpus.
FREQUENCY_SLOTS = 1 << 16
#: More sets than this with one leader are dealt into blocks, which separate tasks compare.
BLOCK_SETS = 1024
_COLUMNS_AT_ONCE = 4096
_CARRY_ROWS = 1 << 20


def _slots(shingles: np.ndarray) -> np.ndarray:
    return (shingles % np.uint64(FREQUENCY_SLOTS)).astype(np.int64)


def _set_ids(shingles: np.ndarray, edges: np.ndarray) -> np.ndarray:
    """A 64-bit id of each whole set."""
    sums = np.concatenate([[np.uint64(0)], np.cumsum(mix(shingles + np.uint64(1)))])
    return mix(sums[edges[1:]] - sums[edges[:-1]] + np.diff(edges).astype(np.uint64)).view(np.int64)


def _describe(width: int):
    """Per document its set's id and size; per task, how often each slot's shingles occur."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros(FREQUENCY_SLOTS, np.int64)
        for batch in in_pieces(batches):
            shingles, edges = distinct_shingles(batch.column("text"), width)
            counts += np.bincount(_slots(shingles), minlength=FREQUENCY_SLOTS)
            sizes, none = np.diff(edges), pa.nulls(batch.num_rows, pa.int64())
            yield pa.RecordBatch.from_arrays(
                [batch.column("id"), pa.array(sizes),
                 pa.array(_set_ids(shingles, edges), mask=sizes == 0), none, none],
                ["id", "n_shingles", "set_id", "slot", "count"])
        used = np.flatnonzero(counts)
        none = pa.nulls(len(used), pa.int64())
        yield pa.RecordBatch.from_arrays([none, none, none, pa.array(used), pa.array(counts[used])],
                                         ["id", "n_shingles", "set_id", "slot", "count"])
    return run


def _prefixes(width: int, percent: int, frequency: np.ndarray):
    """The rarest shingles of each distinct set, as many as any partner must hit."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in in_pieces(batches):
            shingles, edges = distinct_shingles(batch.column("text"), width)
            ids, sizes = _set_ids(shingles, edges), np.diff(edges)
            _, first = np.unique(ids, return_index=True)  # copies in a batch count once
            keep = np.zeros(len(ids), bool)
            keep[first] = True
            owner = np.repeat(np.arange(len(ids)), sizes)
            rare = np.lexsort((shingles, frequency[_slots(shingles)], owner))
            position = np.arange(len(shingles)) - edges[owner]
            needed = sizes - (sizes * percent + 99) // 100 + 1
            kept = np.flatnonzero(keep[owner] & (position < needed[owner]))
            yield pa.RecordBatch.from_arrays(
                [pa.array(shingles[rare[kept]].view(np.int64)), pa.array(sizes[owner[kept]].astype(np.int32)),
                 pa.array(position[kept].astype(np.int32)), pa.array(ids[owner[kept]])],
                ["shingle", "size", "position", "set_id"])
    return run


_NO_PARTNER = np.iinfo(np.int64).max


def _partners_need(token: np.ndarray, size: np.ndarray, position: np.ndarray,
                   percent: int) -> np.ndarray:
    """How many indexed shingles an entry's set must share with its easiest partner.

    Entries that can't be the first shingle that two similar sets share have no partner. An entry
    at ``position`` leaves its set ``size - position`` shingles to share; a partner must be small
    enough for that. Of all sets of one size, the entry at the lowest position can have the
    largest partners, so it stands for its size: entries are compared with the sizes on their list,
    not with each other, however many near-copies the list holds.

    Of what two similar sets share, at most as much as lies outside the larger set's
    indexed part can be missing from the index.
    """
    if not len(token):
        return np.zeros(0, np.int64)
    rows = np.lexsort((position, size, token))
    token, size, position = token[rows], size[rows], position[rows]
    largest = (100 + percent) * (size - position) // percent - size  # a partner's size at most
    start = np.flatnonzero(np.append(True, (token[1:] != token[:-1]) | (size[1:] != size[:-1])))
    count = np.diff(np.append(start, len(token)))
    group = np.repeat(np.arange(len(start)), count)
    need = np.full(len(token), _NO_PARTNER)

    def meet(at: np.ndarray, other: np.ndarray) -> None:
        good = (size[at] <= largest[other]) & (size[other] <= largest[at])
        at, other = at[good], other[good]
        shared = -(-percent * (size[at] + size[other]) // (100 + percent))
        need[at] = np.minimum(need[at], shared - (np.maximum(size[at], size[other]) * percent + 99) // 100 + 1)

    at = np.flatnonzero(count[group] > 1)
    meet(at, start[group[at]] + (at == start[group[at]]))  # the first of a size meets the second
    for step in (1, -1):
        at, other = np.arange(len(token)), group + step
        while len(at):
            here = (other >= 0) & (other < len(start))
            at, other = at[here], other[here]
            near = start[other]
            small, large = np.minimum(size[at], size[near]), np.maximum(size[at], size[near])
            here = (token[at] == token[near]) & (percent * large <= 100 * small)
            at, other = at[here], other[here]
            meet(at, start[other])
            other = other + step
    out = np.empty_like(need)
    out[rows] = need
    return out


def _leaders(percent: int):
    """Tie the sets of each list to one leading set. Rows come sorted by shingle and size.

    Yields for each set and leader (null for entries without a partner) how many lists tie
    them, and what the set's easiest partner needs. A list that is cut by the end of a batch
    waits for its rest. One too long to wait for is passed on as it comes, tied to its first
    set.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rest, tied = np.zeros((0, 4), np.int64), None

        def flush(rows: np.ndarray, whole: bool) -> pa.RecordBatch:
            nonlocal tied
            token, size, position, ids = rows.T
            need = _partners_need(token, size, position, percent)
            if tied is not None:
                need[token == tied[0]] = 1
            if not whole:
                need[token == token[-1]] = 1
            same = token[1:] == token[:-1]
            listed = (need < _NO_PARTNER) | np.append(same, False) | np.append(False, same)
            found = need < _NO_PARTNER
            first = np.ones(int(found.sum()), bool)
            first[1:] = token[found][1:] != token[found][:-1]
            leader = np.zeros(len(token), np.int64)
            leader[found] = ids[found][np.flatnonzero(first)[np.cumsum(first) - 1]] if len(first) else 0
            if tied is not None:
                leader[token == tied[0]] = tied[1]
            tied = None if whole else (token[-1], leader[-1])
            found, leader, ids, need = (x[listed] for x in (found, leader, ids, need))
            order = np.lexsort((ids, leader, found))
            found, leader, ids, need = (x[order] for x in (found, leader, ids, need))
            new = np.ones(len(ids), bool)
            new[1:] = (ids[1:] != ids[:-1]) | (leader[1:] != leader[:-1]) | (found[1:] != found[:-1])
            starts = np.flatnonzero(new)
            return pa.RecordBatch.from_arrays(
                [pa.array(leader[starts], mask=~found[starts]), pa.array(ids[starts]),
                 pa.array(np.diff(np.append(starts, len(ids)))),
                 pa.array(np.minimum.reduceat(need, starts) if len(starts) else need)],
                ["leader", "set_id", "lists", "need"])

        for batch in batches:
            if not batch.num_rows:
                continue
            rows = np.concatenate([rest, np.stack(
                [batch.column(k).to_numpy().astype(np.int64)
                 for k in ("shingle", "size", "position", "set_id")], 1)])
            cut = int(np.searchsorted(rows[:, 0], rows[-1, 0]))
            if len(rows) - cut > _CARRY_ROWS:
                yield flush(rows, whole=False)
                rest = rows[:0]
            else:
                if cut:
                    yield flush(rows[:cut], whole=True)
                rest = rows[cut:]
        if len(rest):
            yield flush(rest, whole=True)
    return run


def _tokens(width: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in in_pieces(batches):
            shingles, edges = distinct_shingles(batch.column("text"), width)
            held = pa.LargeBinaryArray.from_buffers(
                pa.large_binary(), len(edges) - 1,
                [None, pa.py_buffer((edges * 8).astype(np.int64).tobytes()), pa.py_buffer(shingles.tobytes())])
            yield pa.RecordBatch.from_arrays([batch.column("set_id"), batch.column("id"),
                                              held.cast(pa.binary())], ["set_id", "id", "shingles"])
    return run


def _similar_sets(sets: list[np.ndarray], percent: int) -> list[tuple[int, int]]:
    """Links that join the same sets as all links among ``sets`` would.

    The first set is the leader.
    """
    sizes = np.array([len(s) for s in sets])
    leader, others = sets[0], np.concatenate(sets[1:])
    owner = np.repeat(np.arange(1, len(sets)), sizes[1:])
    at = np.minimum(np.searchsorted(leader, others), len(leader) - 1)
    inside = leader[at] == others
    shared = np.bincount(owner[inside], minlength=len(sets))
    shared[0] = sizes[0]

    def reached(overlap, a, b):
        return (100 + percent) * overlap >= percent * (a + b)

    near = reached(shared, sizes[0], sizes)
    links = [(0, int(k)) for k in np.flatnonzero(near)[1:]]
    rest = np.flatnonzero(~near)
    if len(rest) == 0 or len(sets) == 2:
        return links
    # What rest[i] shares with set k: what the leader shares with k, less the leader's
    # shingles that rest[i] lacks, plus those that rest[i] has beyond the leader.
    row = np.full(len(sets), -1)
    row[rest] = np.arange(len(rest))
    overlap = np.repeat(shared[None, :].astype(np.float32), len(rest), 0)
    every = np.concatenate([leader, others])
    owners = np.concatenate([np.zeros(len(leader), np.int64), owner])
    columns, column = np.unique(every, return_inverse=True)
    more = np.bincount(column, minlength=len(columns)) > 1  # held by one set: never shared
    useful = np.flatnonzero(more)
    place = np.full(len(columns), -1)
    place[useful] = np.arange(len(useful))
    column = place[column]
    for start in range(0, len(useful), _COLUMNS_AT_ONCE):
        here = (column >= start) & (column < start + _COLUMNS_AT_ONCE)
        held = np.zeros((len(sets), min(_COLUMNS_AT_ONCE, len(useful) - start)), np.float32)
        held[owners[here], column[here] - start] = 1
        change = held[rest] - held[0]
        differs = change.any(0)
        overlap += change[:, differs] @ held[:, differs].T
    ok = reached(overlap, sizes[rest][:, None], sizes[None, :])
    ok[:, 0] = False  # the leader's own answers are known
    i, k = np.nonzero(ok)
    return links + [(int(rest[a]), int(b)) for a, b in zip(i, k) if row[b] < 0 or row[b] > a]


def _spanning(count: int, links: list[tuple[int, int]]) -> list[tuple[int, int]]:
    """As few of the links as join the same sets."""
    parent, out = list(range(count)), []
    for a, b in links:
        while parent[a] != a:
            parent[a] = a = parent[parent[a]]
        while parent[b] != b:
            parent[b] = b = parent[parent[b]]
        if a != b:
            parent[b] = a
            out.append((a, b))
    return out


def _compare(percent: int):
    """Link the similar sets of one part, and name those that no links tie to its ``head``."""
    schema = pa.schema({"leader": pa.int64(), "a": pa.int64(), "b": pa.int64(), "apart": pa.int64()})

    def run(group: pa.Table) -> pa.Table:
        head = pc.equal(group.column("set_id"), group.column("head")).to_numpy()
        group = group.take(np.argsort(~head, kind="stable"))
        ids, members = group.column("id").to_numpy(), group.column("set_id").to_numpy()
        sets = [np.frombuffer(x, np.uint64) for x in group.column("shingles").to_pylist()]
        links = _spanning(len(ids), _similar_sets(sets, percent)) if len(ids) > 1 else []
        a, b = np.array(links, np.int64).reshape(-1, 2).T
        tied = np.arange(len(ids)) == 0
        while (more := tied[a] != tied[b]).any():
            tied[a[more]] = tied[b[more]] = True
        apart = members[~tied]
        part = lambda count, **columns: pa.table(
            [columns.get(name, pa.nulls(count, pa.int64())) for name in schema.names], schema=schema)
        leader = group.column("leader").combine_chunks()
        return pa.concat_tables([part(len(a), leader=leader.take(a), a=ids[a], b=ids[b]),
                                 part(len(apart), leader=leader[:len(apart)], apart=apart)])
    return run


def _links(tied: DataFrame, tokens: DataFrame, percent: int) -> DataFrame:
    """Links (``a`` and ``b``) that join the same sets as all links among those of one leader.

    The sets of a crowded leader are dealt into blocks, each with a copy of one ``head``. Sets tied to
    the head are in one component, wherever they are. Only the others are then compared with all
    sets of the leader, so a large group of near-copies costs little more than one pass.
    """
    own = F.max(F.when(F.col("set_id") == F.col("leader"), F.col("set_id")))
    crowded = materialized(
        tied.groupBy("leader").agg(F.coalesce(own, F.min("set_id")).alias("head"), F.ceil(F.count("*") / BLOCK_SETS).alias("blocks"))
        .where("blocks > 1"), "crowded-leaders")
    block = F.pmod(F.xxhash64("set_id"), F.col("blocks"))

    def compared(parts: DataFrame, label: str) -> DataFrame:
        return materialized(parts.join(tokens, "set_id").groupBy("leader", "block", "part")
                            .applyInArrow(_compare(percent), "leader long, a long, b long, apart long"), label)

    everywhere = F.when(F.col("set_id") == F.col("head"), F.sequence(F.lit(0), F.col("blocks") - 1)).otherwise(F.array(block))
    dealt = (tied.join(small_enough(crowded), "leader", "left")
             .withColumns({"head": F.coalesce("head", "leader"), "blocks": F.coalesce("blocks", F.lit(1))})
             .select("leader", "head", "set_id", F.explode(everywhere).alias("block"), F.lit(0).alias("part")))
    first = compared(dealt, "set-links")
    links = first.where("a IS NOT NULL").select("a", "b")
    if crowded.isEmpty():
        return links
    rest = materialized(first.where("apart IS NOT NULL").select("leader", F.col("apart").alias("set_id"))
                        .join(small_enough(crowded), "leader"), "sets-apart")
    parts = materialized(rest.groupBy("leader", "head", "blocks").agg(F.ceil(F.count("*") / BLOCK_SETS).alias("parts")), "parts-apart")
    part = F.pmod(F.xxhash64("set_id"), F.col("parts"))
    every = lambda count: F.explode(F.sequence(F.lit(0), F.col(count) - 1))
    whole = tied.join(small_enough(parts), "leader").select("leader", "head", "set_id", block.alias("block"), every("parts").alias("part"))
    others = (rest.select("leader", "set_id").join(small_enough(parts), "leader")
              .select("leader", "head", "set_id", every("blocks").alias("block"), part.alias("part")))
    return links.unionByName(compared(whole.unionByName(others).distinct(), "further-set-links").where("a IS NOT NULL").select("a", "b"))


def similar_documents(documents: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                      width: int = 5, percent: int = 80) -> DataFrame:
    """Group documents whose shingle sets have a Jaccard similarity of ``percent`` or more.

    Returns a row per document: the id under its own name, ``n_shingles`` (distinct
    shingles) and ``component_id``, the smallest id that links lead to, its own included.
    Equal sets are compared once. Other columns are left out, whatever their names.

    Null and empty texts have no shingles and no links. A text of fewer than ``width``
    words has one shingle of all its words. A row with a null id is kept, links with
    nothing and gets a null component. Rows that share an id are each returned and count
    as one node. No documents give no rows.
    """
    spark = documents.sparkSession
    texts = documents.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).alias("text"))
    found = materialized(texts.mapInArrow(
        _describe(width), "id long, n_shingles long, set_id long, slot long, count long"), "shingle-sets")
    sets = found.where("slot is null").select("id", "n_shingles", "set_id")
    counts = found.where("slot is not null").groupBy("slot").agg(F.sum("count").alias("count")).toArrow()
    frequency = np.zeros(FREQUENCY_SLOTS, np.int64)  # a row per slot at most
    frequency[counts.column("slot").to_numpy()] = counts.column("count").to_numpy()

    first = materialized(sets.where("set_id is not null and id is not null")
                         .groupBy("set_id", "n_shingles").agg(F.min("id").alias("first_id")), "first-ids")
    listed = materialized(
        texts.where("id is not null")
        .mapInArrow(_prefixes(width, percent, frequency),
                    "shingle long, size int, position int, set_id long")
        .repartition("shingle").sortWithinPartitions("shingle", "size", "set_id")
        .mapInArrow(_leaders(percent), "leader long, set_id long, lists long, need long"), "listed-sets")
    hopeful = materialized(listed.groupBy("set_id").agg(F.sum("lists").alias("lists"), F.min("need").alias("need"))
                           .where("lists >= need").select("set_id"), "hopeful-sets")
    tied = materialized(listed.where("leader is not null").join(small_enough(hopeful), "set_id")
                        .select("leader", "set_id").distinct(), "tied-sets")
    wanted = materialized(tied.select("set_id").distinct().join(first, "set_id")
                          .select("set_id", F.col("first_id").alias("id")), "wanted-sets")
    tokens = (texts.join(small_enough(wanted), "id")
              .mapInArrow(_tokens(width), "set_id long, id long, shingles binary"))
    components = connected_components(_links(tied, tokens, percent))
    labelled = materialized(
        first.join(components, F.col("first_id") == F.col("id"), "left")
        .select("set_id", "n_shingles", F.coalesce("component", "first_id").alias("component_id")),
        "components")
    return (sets.join(labelled, ["set_id", "n_shingles"], "left")
            .select(F.col("id").alias(id_col), "n_shingles",
                    F.when(F.col("id").isNotNull(), F.coalesce("component_id", "id")).alias("component_id")))


def similar_documents_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """Near-copies among all documents: each document's set size and component."""
    return similar_documents(spark.read.parquet(f"{base_dir}/documents.parquet"))


def one_of_each_group(documents: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """The documents with the smallest id among their near-copies, with all their columns.

    Rows that share an id stay or go together. A null id stays.
    """
    copies = materialized(similar_documents(documents, id_col, text_col).where(F.col(id_col) != F.col("component_id"))
                          .select(F.col(id_col).alias("__copy")).distinct(), "near-copies")
    return documents.join(small_enough(copies), F.col(id_col) == F.col("__copy"), "left_anti")
