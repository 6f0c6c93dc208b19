"""Near-copies by shingle sets, against a comparison of every pair."""

from __future__ import annotations

import random
import re

import numpy as np
import pytest

from relkit.llm import jaccard_join
from relkit.llm.jaccard_join import similar_documents


def shingles(text: str | None) -> set:
    lower = (text or "").translate({c: c + 32 for c in range(ord("A"), ord("Z") + 1)})
    words = re.findall(r"[^\x20\x09-\x0D]+", lower)
    return {tuple(words[k:k + 5]) for k in range(max(1, len(words) - 4))} if words else set()


def every_pair(texts: dict[int, str | None]) -> dict[int, tuple[int, int]]:
    sets, parent = {k: shingles(v) for k, v in texts.items()}, {k: k for k in texts}

    def root(k):
        while parent[k] != k:
            k = parent[k]
        return k

    for a in texts:
        for b in texts:
            union = len(sets[a] | sets[b])
            if a < b and union and 100 * len(sets[a] & sets[b]) >= 80 * union:
                low, high = sorted((root(a), root(b)))
                parent[high] = low
    return {k: (len(sets[k]), root(k)) for k in texts}


def found(spark, texts) -> dict[int, tuple[int, int]]:
    rows = spark.createDataFrame(list(texts.items()), "doc_id long, text string")
    return {r.doc_id: (r.n_shingles, r.component_id) for r in similar_documents(rows).collect()}


@pytest.fixture(scope="module")
def near_copies() -> dict[int, str | None]:
    """Made-up texts: a large group of near copies, small ones, shared lines, odd texts."""
    pick = random.Random(5)
    word = lambda: "".join(pick.choices("abcdefgh", k=3))
    line = " ".join(word() for _ in range(12))
    base, texts = [word() for _ in range(150)], []
    for _ in range(120):
        copy = list(base)
        for _ in range(pick.randrange(8)):
            copy[pick.randrange(len(copy))] = word()
        texts.append(" ".join(copy[:pick.randrange(120, 151)]))
    for _ in range(60):
        own = " ".join(word() for _ in range(pick.randrange(1, 60)))
        texts += [own, f"{own} {line}", own.upper()]
    texts += ["", None, " \n ", "one", "One", "two words", "words two", line, f"{line} x"]
    pick.shuffle(texts)
    return dict(enumerate(texts, start=3))


def test_matches_every_pair(spark, near_copies):
    assert found(spark, near_copies) == every_pair(near_copies)


def test_crowded_groups_are_split(spark, near_copies, monkeypatch):
    monkeypatch.setattr(jaccard_join, "BLOCK_SETS", 16)
    assert found(spark, near_copies) == every_pair(near_copies)


def test_easiest_partners_equal_a_comparison_of_every_pair():
    draw = np.random.default_rng(8)
    token, size = np.sort(draw.integers(0, 12, 400)), draw.integers(1, 60, 400)
    position = draw.integers(0, size - (size * 80 + 99) // 100 + 1)
    want = []
    for k in range(len(token)):
        needs = [-(-80 * (size[k] + size[o]) // 180) - (max(size[k], size[o]) * 80 + 99) // 100 + 1
                 for o in np.flatnonzero(token == token[k]) if o != k
                 and all(180 * (size[x] - position[x]) // 80 - size[x] >= size[y] for x, y in ((k, o), (o, k)))]
        want.append(min(needs, default=jaccard_join._NO_PARTNER))
    assert jaccard_join._partners_need(token, size, position, 80).tolist() == want


def test_odd_rows(spark):
    rows = spark.createDataFrame(
        [(None, "a b c", 1), (7, "a b c", 2), (7, "a b c", 3), (5, "A b\tc", 4), (9, None, 5)],
        "doc_id long, text string, set_id int")
    got = sorted(((r.doc_id or 0, r.n_shingles, r.component_id) for r in similar_documents(rows).collect()))
    assert got == [(0, 1, None), (5, 1, 5), (7, 1, 5), (7, 1, 5), (9, 0, 9)]
    assert similar_documents(rows.limit(0)).count() == 0
