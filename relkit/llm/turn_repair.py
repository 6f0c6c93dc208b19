"""Find faults in conversations and repair their order of turns at the least cost.

A sound conversation may open with a system turn; then user and assistant alternate, and the
assistant has the last word. Turns are kept, given another role or deleted, and empty ones are
inserted. Which edits are cheapest is searched depth first by branch and bound: a stack holds the
edits still to try, each node has a lower bound of what the rest of the conversation costs, and a
node that was reached as cheaply before is not entered again.

Only a turn's role and fault, two bytes, take part in the search. Texts stay in Spark's tables and
pass through one at a time where they are hashed, so a very long conversation fits too.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, functions as F

from relkit.operators.ranking import dense_positions
from relkit.sources.workspace import materialized

_START, _SYSTEM, _USER, _ASSISTANT = range(4)
#: The state after a role's initial, by the state before it.
_NEXT = ({"s": _SYSTEM, "u": _USER}, {"u": _USER}, {"a": _ASSISTANT}, {"u": _USER})
#: The one role that an inserted or renamed turn can have.
_FITTING = ("u", "u", "a", "u")
_NEVER = 1 << 60
NO_ID = -(1 << 63)  # stands for a null id, so that joins find it
REROLE, DELETE, INSERT, TRUNCATED = 2, 3, 2, 1
SOUND, BROKEN_OFF, UNUSABLE = "o", "t", "x"


def _turn_edits(initial: str, fault: str, state: int) -> list[tuple[str, int, int]]:
    """What can be done with the next turn, in the order of the letters: letter, cost, state after it."""
    edits = [("D", DELETE, state)]
    if fault != UNUSABLE:
        extra = TRUNCATED if fault == BROKEN_OFF else 0
        if initial in _NEXT[state]:
            edits.append(("K", extra, _NEXT[state][initial]))
        edits.append(("R", REROLE + extra, _NEXT[state][_FITTING[state]]))
    return edits


def _bounds(initials: str, faults: str) -> list[list[int]]:
    """The least cost of each suffix, from each state."""
    def with_inserts(cost: list[int]) -> list[int]:
        user = min(cost[_USER], INSERT + cost[_ASSISTANT])
        return [min(cost[_START], INSERT + user), min(cost[_SYSTEM], INSERT + user), user, min(cost[_ASSISTANT], INSERT + user)]

    bounds = [with_inserts([0, _NEVER, _NEVER, 0])]
    for initial, fault in zip(reversed(initials), reversed(faults)):
        after = bounds[-1]
        bounds.append(with_inserts([min(cost + after[then] for _, cost, then in _turn_edits(initial, fault, state))
                                    for state in range(4)]))
    return bounds[::-1]


def cheapest_edits(initials: str, faults: str) -> list[tuple[str, int, str | None]]:
    """The cheapest edits that make a sound conversation; of equally cheap ones, the first by letters.

    ``initials`` are those of the roles, ``faults`` one of ``SOUND``, ``BROKEN_OFF`` and ``UNUSABLE`` per
    turn. Each edit has its letter (Delete, Insert, Keep, Rerole), its cost and a new role's initial.
    """
    bounds = _bounds(initials, faults)
    best, found = bounds[0][_START] + 1, []
    cheapest: dict[tuple[int, int], int] = {}  # by turn and state
    stack = [(0, _START, 0, 0, None)]
    path: list[tuple[str, int, str | None]] = []
    while stack:
        at, state, cost, depth, edit = stack.pop()
        if cost + bounds[at][state] >= best or cheapest.get((at, state), _NEVER) <= cost:
            continue
        cheapest[at, state] = cost
        del path[max(depth - 1, 0):]
        if edit:
            path.append(edit)
        if at == len(initials) and state in (_START, _ASSISTANT):
            best, found = cost, path.copy()
            continue
        role = _FITTING[state]
        edits = [("I", INSERT, _NEXT[state][role], at)]
        if at < len(initials):
            edits += [(*e, at + 1) for e in _turn_edits(initials[at], faults[at], state)]
        # The last on the stack is tried first, so audits come up in the order of their letters.
        for letter, price, then, beyond in sorted(edits, reverse=True):
            stack.append((beyond, then, cost + price, depth + 1, (letter, price, role if letter in "IR" else None)))
    return found


def _repair(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The edits of each conversation, from the turns of one after the other."""
    names = {"u": "user", "a": "assistant", None: None}
    kinds = pa.schema([("id", pa.int64()), ("step", pa.int64()), ("at", pa.int64()), ("edit", pa.string()),
                       ("cost", pa.int64()), ("new_role", pa.string())])
    held: list[tuple] = []

    def finish(key: int | None, turns: bytearray) -> None:
        text, at = turns.decode("ascii"), 0
        for step, (letter, cost, role) in enumerate(cheapest_edits(text[::2], text[1::2])):
            at += letter != "I"
            held.append((key, step, None if letter == "I" else at, letter, cost, names[role]))

    def flushed() -> pa.RecordBatch:
        out = pa.RecordBatch.from_arrays([pa.array(column, field.type) for column, field in zip(zip(*held), kinds)], schema=kinds)
        held.clear()
        return out

    current, turns = None, bytearray()
    for batch in batches:
        for key, code in zip(batch.column("id").to_pylist(), batch.column("code").to_pylist()):
            if turns and key != current:
                finish(current, turns)
                turns = bytearray()
                if len(held) > 50_000:
                    yield flushed()
            current = key
            turns += code.encode("ascii")
    if turns:
        finish(current, turns)
    if held:
        yield flushed()


def _hash_lines(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The SHA-256 of each conversation's lines, joined by line feeds."""
    current, digest = None, None
    for batch in batches:
        ids, hashes = [], []
        for key, line in zip(batch.column("id").to_pylist(), batch.column("line")):
            if digest is not None and key == current:
                digest.update(b"\n")
            else:
                if digest is not None:
                    ids.append(current)
                    hashes.append(digest.hexdigest())
                current, digest = key, hashlib.sha256()
            digest.update(line.as_buffer())
        yield pa.RecordBatch.from_arrays([pa.array(ids, pa.int64()), pa.array(hashes, pa.string())], ["id", "repaired_sha256"])
    if digest is not None:
        yield pa.RecordBatch.from_arrays([pa.array([current], pa.int64()), pa.array([digest.hexdigest()])], ["id", "repaired_sha256"])


def _known_id(id_col: str):
    return F.coalesce(F.col(id_col).cast("long"), F.lit(NO_ID)).alias("id")


def judged_turns(turns: DataFrame, id_col: str = "conv_id", turn_col: str = "turn", role_col: str = "role",
                 text_col: str = "text") -> DataFrame:
    """Every turn with ``at``, its place in the conversation from 1, and ``fault``: the first of
    ``blank``, ``duplicate`` (role and text were there before) and ``truncated`` (doesn't end a
    sentence), or null. A null ``id`` stands as ``NO_ID``.

    Turns are ordered by number, null first, then by role and text. Null roles and texts are empty.
    """
    rows = turns.select(_known_id(id_col), F.col(turn_col).cast("long").alias("turn"),
                        *(F.coalesce(F.col(c), F.lit("")).alias(name) for c, name in ((role_col, "role"), (text_col, "text"))))
    placed = materialized(dense_positions(rows, [F.asc_nulls_first("turn"), "role", "text"], ["id"], "at", dtype="long"), "placed-turns")
    first = placed.groupBy("id", "role", "text").agg(F.min("at").alias("first"))
    again = placed.join(first, ["id", "role", "text"]).where("at > first").select("id", "at", F.lit(True).alias("again"))
    last = F.regexp_extract("text", r"([^\x20\x09-\x0D])[\x20\x09-\x0D]*\z", 1)
    fault = (F.when(last == "", "blank").when(F.col("again"), "duplicate").when(~last.isin(".", "!", "?"), "truncated"))
    return materialized(placed.join(again, ["id", "at"], "left").withColumn("fault", fault).drop("again"), "judged-turns")


def repaired_turns(judged: DataFrame) -> DataFrame:
    """The edits that repair the conversations of :func:`judged_turns`, in the order of ``step``.

    ``edit`` is ``D`` (delete), ``I`` (insert), ``K`` (keep) or ``R`` (other role), ``cost`` what it costs;
    ``role`` and ``text`` are those of the turn afterwards, null for a deleted one.
    """
    kind = (F.when(F.col("fault").isin("blank", "duplicate"), UNUSABLE).when(F.col("fault") == "truncated", BROKEN_OFF)
            .otherwise(SOUND))
    initial = F.substring("role", 1, 1)
    code = F.concat(F.when(initial.isin("s", "u", "a"), initial).otherwise("-"), kind)
    edits = materialized(judged.select("id", "at", code.alias("code")).repartition("id").sortWithinPartitions("id", "at")
                         .mapInArrow(_repair, "id long, step long, at long, edit string, cost long, new_role string"), "turn-edits")
    kept = judged.select("id", "at", F.col("role").alias("old_role"), F.col("text").alias("old_text"))
    left = F.col("edit") != "D"
    return (edits.join(kept, ["id", "at"], "left")
            .select("id", "step", "edit", "cost", F.when(left, F.coalesce("new_role", "old_role")).alias("role"),
                    F.when(left, F.coalesce("old_text", F.lit(""))).alias("text")))


def repair_report(turns: DataFrame, conversations: DataFrame | None = None, id_col: str = "conv_id", **columns: str) -> DataFrame:
    """Per conversation, its faults and its cheapest repair.

    ``gaps`` counts missing turn numbers, ``blank``, ``duplicate`` and ``truncated`` the turns with that
    fault, and ``illegal`` the neighbours whose roles can't follow each other. ``cost`` and ``audit`` are
    those of the repair, one letter per edit; ``repaired_sha256`` is the hash of its turns as ``role:text``
    lines. ``conversations`` may name ids to report even if they have no turns; without it, each id in
    ``turns`` has a row. Null ids are one conversation. ``columns`` are those of :func:`judged_turns`.
    """
    judged = judged_turns(turns, id_col, **columns)
    repaired = materialized(repaired_turns(judged), "repaired-turns")
    initial = F.substring("role", 1, 1)
    before = judged.select("id", (F.col("at") + 1).alias("at"), initial.alias("before"))
    number = lambda rule: F.coalesce(F.sum(F.when(rule, 1)), F.lit(0)).alias
    faults = (judged.join(before, ["id", "at"], "left")
              .groupBy("id").agg(
                  F.coalesce(F.max("turn") - F.min("turn") + 1 - F.countDistinct("turn"), F.lit(0)).alias("gaps"),
                  *(number(F.col("fault") == fault)(fault) for fault in ("blank", "duplicate", "truncated")),
                  number(~F.concat("before", initial).isin("su", "ua", "au"))("illegal")))
    steps = F.sort_array(F.collect_list(F.struct("step", "edit")))
    audits = repaired.groupBy("id").agg(F.sum("cost").alias("cost"), F.array_join(steps["edit"], "").alias("audit"))
    hashes = (repaired.where("edit != 'D'").select("id", "step", F.concat("role", F.lit(":"), "text").alias("line"))
              .repartition("id").sortWithinPartitions("id", "step").mapInArrow(_hash_lines, "id long, repaired_sha256 string"))
    ids = (turns if conversations is None else conversations).select(_known_id(id_col)).distinct()
    out = ids.join(faults, "id", "left").join(audits, "id", "left").join(hashes, "id", "left")
    counts = ["gaps", "blank", "duplicate", "truncated", "illegal", "cost"]
    return out.select(F.when(F.col("id") != NO_ID, F.col("id")).alias(id_col), *(F.coalesce(F.col(c), F.lit(0)).cast("long").alias(c) for c in counts),
                      F.coalesce("audit", F.lit("")).alias("audit"),
                      F.coalesce("repaired_sha256", F.lit(hashlib.sha256().hexdigest())).alias("repaired_sha256"))
