"""Repairs of conversations against a search that tries everything."""

from __future__ import annotations

import hashlib
import heapq
import random
import re

import pytest

from relkit.llm.turn_repair import cheapest_edits, repair_report


def tried_out(initials: str, faults: str) -> tuple[int, str]:
    """The least (cost, audit) of all edits, cheapest first."""
    heap = [(0, "", 0, "")]
    while heap:
        cost, audit, at, roles = heapq.heappop(heap)
        if at == len(initials) and re.fullmatch("(s?(ua)+)?", roles):
            return cost, audit
        if not re.fullmatch("(s?(ua)*u?)?", roles):
            continue
        steps = [(2, "I", 0, role) for role in "ua"]
        if at < len(initials):
            steps.append((3, "D", 1, ""))
            if faults[at] != "x":
                cut = faults[at] == "t"
                steps += [(cut, "K", 1, initials[at]), *((2 + cut, "R", 1, role) for role in "ua")]
        for price, letter, used, role in steps:
            heapq.heappush(heap, (cost + price, audit + letter, at + used, roles + role))


@pytest.mark.parametrize("seed", range(8))
def test_repairs_are_the_cheapest_and_first(seed):
    pick = random.Random(seed)
    for _ in range(60):
        size = pick.randrange(7)
        initials, faults = "".join(pick.choices("suua-", k=size)), "".join(pick.choices("oootx", k=size))
        edits = cheapest_edits(initials, faults)
        assert (sum(cost for _, cost, _ in edits), "".join(letter for letter, _, _ in edits)) == tried_out(initials, faults)


def test_a_very_long_conversation_takes_a_moment():
    edits = cheapest_edits("sx" + "uau" * 50_000, "ox" + "oot" * 50_000)
    assert len(edits) >= 150_002


def expected_report(rows) -> tuple:
    """Faults and repair of one conversation, one turn after the other."""
    rows = sorted(((turn, role or "", text or "") for turn, role, text in rows), key=lambda r: (r[0] is not None, r[0] or 0, *r[1:]))
    faults, seen = [], set()
    for _, role, text in rows:
        solid = re.sub(r"[\x20\x09-\x0D]", "", text)
        faults.append("blank" if not solid else "duplicate" if (role, text) in seen else "truncated" if solid[-1] not in ".!?" else None)
        seen.add((role, text))
    turns = [turn for turn, _, _ in rows if turn is not None]
    initials = "".join(role[0] if role[:1] and role[0] in "sua" else "-" for _, role, _ in rows)
    edits = cheapest_edits(initials, "".join({None: "o", "truncated": "t"}.get(fault, "x") for fault in faults))
    lines, at = [], 0
    for letter, _, role in edits:
        if letter != "D":
            lines.append(f"{ {'u': 'user', 'a': 'assistant', None: rows[at][1] if at < len(rows) else ''}[role]}:{'' if letter == 'I' else rows[at][2]}")
        at += letter != "I"
    return (max(turns) - min(turns) + 1 - len(set(turns)) if turns else 0, *(faults.count(f) for f in ("blank", "duplicate", "truncated")),
            sum(a[1][:1] + b[1][:1] not in ("su", "ua", "au") for a, b in zip(rows, rows[1:])),
            sum(cost for _, cost, _ in edits), "".join(letter for letter, _, _ in edits), hashlib.sha256("\n".join(lines).encode()).hexdigest())


def test_reports_of_odd_conversations(spark):
    # Made-up turns with faults.
    pick = random.Random(5)
    texts = ["Yes.", "Yes.", "no", " \t\n", None, "", "Why?\n", "done!\x1f", "é . ", "x" * 100_000]
    rows = [(pick.choice([None, 1, 2, 3, 4, 5]), pick.choice([None, 0, 1, 2, 3, 5, 9]), pick.choice(["user", "assistant", "system", "tool", None, ""]),
             pick.choice(texts), "kept out") for _ in range(60)]
    turns = spark.createDataFrame(rows, "conv_id long, turn int, role string, text string, at string")
    ids = spark.createDataFrame([(k,) for k in (None, 1, 2, 3, 4, 5, 6)], "conv_id long")
    found = {row[0]: tuple(row[1:]) for row in repair_report(turns, ids).collect()}
    assert found == {key: expected_report([row[1:4] for row in rows if row[0] == key]) for key in (None, 1, 2, 3, 4, 5, 6)}
    assert found[6] == (0, 0, 0, 0, 0, 0, "", hashlib.sha256().hexdigest())


def test_no_conversations_give_no_rows(spark):
    assert repair_report(spark.createDataFrame([], "conv_id long, turn int, role string, text string")).count() == 0
