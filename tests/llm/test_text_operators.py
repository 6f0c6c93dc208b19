"""Archives, chat texts, address rules, lines, leaks, mixing and quality on small rows."""

from __future__ import annotations

import math
import random
import re
from datetime import datetime, timezone

import numpy as np
import pytest
import zstandard

from relkit.llm import line_dedup, scale, vector_links
from relkit.llm.additive_model import fit
from relkit.llm.benchmark_leaks import leaked_items, without_leaks
from relkit.llm.chat import canonical_turns, format_chats, formatted_text, learnt_text, read_turns
from relkit.llm.line_dedup import drop_repeated_lines
from relkit.llm.quality import good_documents, quality_scores
from relkit.llm.source_mix import mix_sources
from relkit.llm.url_rules import Automaton, Rule, judge_urls
from relkit.llm.vector_links import linked_vectors
from relkit.llm.warc import read_archives, records, write_archives
from relkit.sources.workspace import materialized

DOCUMENTS = "doc_id long, text string, lang string, source string, n_chars long"


def rows_of(frame) -> list[tuple]:
    return sorted(map(tuple, frame.collect()), key=lambda r: tuple((x is not None, str(x)) for x in r))


def made_up_words(seed: int, count: int) -> list[str]:
    pick = random.Random(seed)
    return ["".join(pick.choices("abcdefghijklm", k=pick.randrange(2, 8))) for _ in range(count)]


# --- archives ---


def test_archives_give_back_what_was_written(spark, tmp_path):
    long = "é<p>" * 50_000
    pages = spark.createDataFrame(
        [(4, "http://a.example/x\ny", "same"), (2, None, "same"), (9, "http://b.example/", None), (7, "u", ""),
         (None, "u", "same"), (3, "u", long)], "page_id long, url string, html string").coalesce(1)
    folder = write_archives(pages, str(tmp_path / "archives"), written_at=datetime(2024, 1, 2, tzinfo=timezone.utc))
    read = {r.id: r for r in read_archives(spark, folder, with_payload=True).collect()}
    assert {k: (r.record_type, r.refers_to, r.payload_bytes) for k, r in read.items()} == {
        2: ("response", None, 4), 4: ("revisit", 2, 4), 7: ("response", None, 0), 9: ("revisit", 7, 0),
        None: ("response", None, 4), 3: ("response", None, 250_000)}
    assert read[3].payload.decode() == long and read[4].payload is None
    assert read[4].payload_digest == read[2].payload_digest and len(read[2].payload_digest) == 32
    archive = next((tmp_path / "archives").glob("part-*.warc.zst")).read_bytes()
    size = int.from_bytes(archive[4:8], "little")
    assert archive[:4] == b"\x5d\x2a\x4d\x18" and len(list(records(archive))) == 6
    one = zstandard.ZstdDecompressor(zstandard.ZstdCompressionDict(archive[8:8 + size])).decompressobj()
    assert one.decompress(archive[8 + size + 8:]).startswith(b"WARC/1.1")  # a record on its own


def test_short_payloads_are_not_revisited_and_no_pages_work(spark, tmp_path):
    pages = spark.createDataFrame([(1, "u", "ab"), (2, "u", "ab")], "page_id long, url string, html string")
    folder = write_archives(pages, str(tmp_path / "a"), revisit_bytes=3)
    assert {r.record_type for r in read_archives(spark, folder).collect()} == {"response"}
    assert read_archives(spark, write_archives(pages.limit(0), str(tmp_path / "b"))).count() == 0


# --- vectors ---


def test_vector_links_match_every_pair(spark):
    draw = np.random.default_rng(3)
    base = draw.normal(size=(60, 16))
    vectors = np.concatenate([base, base[:30] + draw.normal(size=(30, 16)) * 0.1, base[:5]])
    labels = [int(k % 3) for k in range(60)] + [int(k % 3) for k in range(30)] + [int(k % 3) for k in range(5)]
    odd = [(200, None, 1), (201, [0.0] * 16, 1), (202, [float("nan")] + [1.0] * 15, 1),
           (203, [None] + [1.0] * 15, 1), (204, base[0].tolist(), None), (205, [1.0], 1)]
    rows = [(k, v.tolist(), label) for k, (v, label) in enumerate(zip(vectors, labels))] + odd
    table = spark.createDataFrame(rows, "vec_id long, embedding array<double>, label int")
    got = {r.vec_id: (r.n_links, r.component_id, r.kept) for r in linked_vectors(table).collect()}
    unit = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
    near = (unit @ unit.T >= 0.93) & (np.array(labels)[:, None] == np.array(labels))
    lowest = np.arange(len(unit))
    for _ in range(len(unit)):
        lowest = np.array([lowest[near[k]].min() for k in range(len(unit))])
    want = {k: (int(near[k].sum()) - 1, int(lowest[k]), bool(lowest[k] == k)) for k in range(len(unit))}
    want |= {k: (0, k, True) for k, _, _ in odd}
    assert got == want
    assert linked_vectors(table.limit(0)).count() == 0


def test_vectors_link_with_others_of_their_length(spark):
    draw = np.random.default_rng(4)
    rows = [(k, draw.normal(size=16).tolist(), 1) for k in range(40)]
    for first, length in ((100, 5), (200, 40)):
        vector = draw.normal(size=length)
        rows += [(first + k, (vector * (1 + 0.01 * draw.normal(size=length))).tolist(), 1) for k in range(3)]
    rows.append((300, rows[0][1] + [0.0] * 4, 1))
    table = spark.createDataFrame(rows, "vec_id long, embedding array<double>, label int")
    linked = {r.vec_id: r.component_id for r in linked_vectors(table).where("n_links > 0").collect()}
    assert linked == {first + k: first for first in (100, 200) for k in range(3)}


def test_a_large_group_of_near_copies_is_linked_whole(spark):
    draw = np.random.default_rng(5)
    group = draw.normal(size=32) + draw.normal(size=(900, 32)) * 0.12
    vectors = np.concatenate([group, draw.normal(size=(1800, 32))])
    table = spark.createDataFrame([(k, v.tolist(), 0) for k, v in enumerate(vectors)], "vec_id long, embedding array<double>, label int")
    unit = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
    want = (unit @ unit.T >= 0.93).sum(1) - 1
    got = {r.vec_id: r.n_links for r in linked_vectors(table, nearest=3).collect()}
    assert want[:900].min() > 500 and [got[k] for k in range(len(vectors))] == want.tolist()


def test_links_are_found_with_a_thousand_pivots(spark, monkeypatch):
    draw = np.random.default_rng(6)
    lone = draw.normal(size=(4000, 64))
    group = draw.normal(size=64) + draw.normal(size=(3000, 64)) * 0.15
    vectors = np.concatenate([lone, lone[:2000] + draw.normal(size=(2000, 64)) * 0.3, group])
    unit = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
    want = (unit @ unit.T >= 0.93).sum(1) - 1
    table = spark.createDataFrame([(k, v.tolist(), 0) for k, v in enumerate(vectors)], "vec_id long, embedding array<double>, label int")
    # As many pivots as a table of a million vectors has.
    monkeypatch.setattr(vector_links, "choose_pivots", lambda *_: vector_links.spread_out(unit[draw.permutation(len(unit))], 1000, 0.73))
    found = {r.vec_id: r.n_links for r in linked_vectors(table).collect()}
    got = np.array([found[k] for k in range(len(vectors))])
    assert (got <= want).all() and want[:6000].sum() > 3000
    assert got[:6000].sum() >= 0.98 * want[:6000].sum() and got[6000:].sum() >= 0.98 * want[6000:].sum()


# --- chats: all texts here are made up for the test ---


def test_layouts_become_turns(spark):
    cases = {
        '{"completion": "b", "prompt": "a"}': [("user", "a"), ("assistant", "b")],
        '{"instruction": "a", "input": "x", "output": null}': [("user", "a\n\nx"), ("assistant", "")],
        '{"messages": [{"role": "user", "content": "a"}, {"content": 5, "role": "bot"}]}':
            [("user", "a"), ("assistant", "5")],
        '{"conversations": [{"from": "human", "value": "a"}]}': [("user", "a")],
        '{"other": 1}': None, "no json": None, None: None,
    }
    rows = canonical_turns(spark.createDataFrame([(k,) for k in cases], "record string")).collect()
    assert {r.record: r.turns and [tuple(t) for t in r.turns] for r in rows} == cases


def test_marks_in_texts_survive(spark):
    texts = ["\\l<turn>", "</turn>\n", "\\\\b", "", "<text>\\", "ü\x01"]
    turns = [(1, k, [("assistant" if k % 2 else "u<s>er", text)]) for k, text in enumerate(texts)]
    rows = spark.createDataFrame(turns, "id long, at long, turns array<struct<role:string,text:string>>")
    chat = format_chats(rows, "id", "at").select(
        read_turns(formatted_text()).alias("turns"), learnt_text().alias("learnt")).first()
    assert [tuple(t) for t in chat.turns] == [t[0] for _, _, t in turns]
    assert chat.learnt == "".join(texts[1::2])
    assert format_chats(rows.limit(0), "id", "at").count() == 0


# --- address rules ---


def test_rules_match_like_patterns():
    patterns = ["org/", "a*.example.org/x?z", "b.org/*/end", "org/" + "y" * 90]
    addresses = [".org/", ".a.org/", ".xorg/", ".org", ".com/a.org/", ".abc.example.org/xyz1", ".q.ab.example.org/x/z",
                 ".b.org/1/2/end", ".b.org/end", ".", "", ".org/" + "y" * 95, ".é.org/é"]
    def pattern(text):
        host, slash, path = text.partition("/")
        turn = lambda part, any_one: "".join({"*": any_one + "*", "?": any_one}.get(c, re.escape(c)) for c in part)
        return re.compile(r"(?s)[^/]*\." + turn(host, "[^/]") + slash + turn(path, "."))
    want = [[bool(pattern(p).match(a)) for p in patterns] for a in addresses]
    assert Automaton(patterns).matches(addresses).tolist() == want


def test_longest_rule_wins(spark):
    rules = (Rule("org/", "allow"), Rule("example.org/es/", "block"))
    urls = ["https://WWW.Example.org/es/1?q", "http://example.org/en/", "http://b.com#x", "no address", None, ""]
    rows = spark.createDataFrame(list(enumerate(urls)), "page_id int, url string")
    assert rows_of(judge_urls(rows, rules, otherwise="ask")) == [
        (0, "www.example.org", "/es/1", "example.org/es/", "block"), (1, "example.org", "/en/", "org/", "allow"),
        (2, "b.com", "", None, "ask"), (3, "", "", None, "ask"), (4, "", "", None, "ask"), (5, "", "", None, "ask")]


# --- lines ---


def test_similar_lines_stay_once(spark, monkeypatch):
    one, two, three = (" ".join(made_up_words(k, 30)) for k in (1, 2, 3))
    near = one.replace(one.split()[11], "zz", 1)
    rows = [(5, f"{one}\nshort\n{two}", "b"), (3, f"{near}\nshort", "a"), (8, two, "c"), (9, None, None), (10, "", None),
            (None, three, "d"), (11, f"{three}\n{three}", "e"), (11, f"{three}\n{three}", "e")]
    documents = spark.createDataFrame(rows, "doc_id long, text string, component string")
    want = [(None, three, "d", 0), (10, "", None, 0), (11, "", "e", 2), (11, "", "e", 2), (3, f"{near}\nshort", "a", 0),
            (5, f"short\n{two}", "b", 1), (8, "", "c", 1), (9, None, None, 0)]
    assert rows_of(drop_repeated_lines(documents)) == want
    monkeypatch.setattr(line_dedup, "BROADCAST_ROWS", 0)
    assert rows_of(drop_repeated_lines(documents)) == want
    assert drop_repeated_lines(documents.limit(0)).count() == 0


def test_similar_lines_under_a_frequent_phrase_stay_once(spark):
    phrase = " ".join(made_up_words(50, 28))
    tails = [" ".join(made_up_words(100 + k, 12)) for k in range(40)]
    lines = [f"{phrase} {tail}{end}" for tail in tails for end in ("", "z", "y")]
    documents = spark.createDataFrame(list(enumerate(lines)), "doc_id long, text string")
    for block in (line_dedup.BLOCK_LINES, 8):
        with pytest.MonkeyPatch.context() as patch:
            patch.setattr(line_dedup, "BLOCK_LINES", block)
            kept = drop_repeated_lines(documents).where("text != ''").collect()
        assert sorted(r.text for r in kept) == sorted(lines[::3])


def test_unlike_lines_with_a_common_phrase_make_no_pairs(spark):
    phrase = " ".join(made_up_words(50, 28))
    contents = spark.createDataFrame([(k, f"{phrase} {' '.join(made_up_words(100 + k, 20))}") for k in range(40)], "line long, content string")
    group = spark.createDataFrame([(k, 0) for k in range(1, 40)], "line long, leader long")
    apart = spark.createDataFrame([], "line long, component long")
    assert line_dedup._pairs_left(group, apart, line_dedup._sketches(contents, 5), 0.8).count() == 0


def test_many_lines_just_below_the_similarity_make_few_pairs(spark, monkeypatch):
    phrase = " ".join(made_up_words(50, 60))
    lines = [f"{phrase} {' '.join(made_up_words(100 + k, 10))}" for k in range(200)]
    pairs = []

    def counted(df, label, **options):
        table = materialized(df, label, **options)
        if label == "possible-pairs":
            pairs.append(table.count())
        return table

    monkeypatch.setattr(line_dedup, "materialized", counted)
    documents = spark.createDataFrame(list(enumerate(lines)), "doc_id long, text string")
    assert drop_repeated_lines(documents).where("dropped_lines > 0").count() == 0
    assert sum(pairs) < 50 * len(lines)


def test_more_lines_take_longer_bands():
    shapes = [line_dedup.band_shape(10 ** power, 0.8) for power in range(9)]
    assert shapes[0] == (20, 5) and [rows for _, rows in shapes] == sorted(rows for _, rows in shapes) and shapes[8][1] == 8
    assert all(1 - (1 - 0.8 ** rows) ** bands >= 0.999 for bands, rows in shapes)


def test_similar_lines_without_blanks_may_differ_at_their_start(spark):
    lines = ["".join(made_up_words(k, 30)) for k in range(20)]
    documents = spark.createDataFrame(list(enumerate(lines + ["#" + line[1:] for line in lines])), "doc_id long, text string")
    assert [r.text for r in drop_repeated_lines(documents).where("text != ''").orderBy("doc_id").collect()] == lines


# --- leaks ---


def test_leaks_are_found_and_clean_documents_stay(spark):
    items = [made_up_words(k, n) for k, n in ((1, 30), (2, 14), (3, 50), (4, 3))]
    around, edited = made_up_words(9, 200), [*items[2][:25], "zz", *items[2][26:]]
    texts = [" ".join([*around[:k * 20], *item, *around[k * 20:]]) for k, item in enumerate((items[0], items[1], edited))]
    texts += [" ".join(items[0]).upper(), " ".join(around), " ".join(items[0][:9] + around), "", None, " ".join(items[3])]
    documents = spark.createDataFrame([(k, t, "x") for k, t in enumerate(texts)], "doc_id long, text string, window string")
    benchmark = spark.createDataFrame([(k, " ".join(item)) for k, item in enumerate(items)] + [(8, None)],
                                      "item_id long, text string")
    found = leaked_items(documents, benchmark)
    assert [r[:4] for r in rows_of(found.drop("document_key"))] == [(0, 0, 0, 30), (1, 1, 20, 14), (2, 2, 40, 50), (3, 0, 0, 30)]
    assert sorted(r.doc_id for r in without_leaks(documents, benchmark).collect()) == [4, 5, 6, 7, 8]
    assert leaked_items(documents.limit(0), benchmark).count() == leaked_items(documents, benchmark.limit(0)).count() == 0


# --- mixing ---


def test_sources_reach_their_shares(spark):
    rows = [(k, "x" * 99, "hot" if k % 3 else ("cold" if k % 2 else None)) for k in range(6000)] + [(None, None, "hot")]
    documents = spark.createDataFrame(rows, "doc_id long, text string, source string")
    mixed = mix_sources(documents, {"hot": 1.0, "cold": 3.0})
    counts = {r.source: r["count"] for r in mixed.groupBy("source").count().collect()}
    assert set(counts) == {"hot", "cold"}
    assert math.isclose(counts["cold"], 4500, rel_tol=0.1) and math.isclose(counts["hot"], 1500, rel_tol=0.1)
    repeated = mixed.where("source = 'cold'").groupBy("doc_id").count().collect()
    assert math.isclose(1 - len(repeated) / 1000, math.exp(-4.5), abs_tol=0.02)  # none drawn
    assert rows_of(mixed) == rows_of(mix_sources(documents.repartition(3), {"hot": 1.0, "cold": 3.0}))
    assert mix_sources(documents.limit(0)).count() == 0
    again = mix_sources(mixed)  # has the column already
    assert again.columns == mixed.columns and again.where("repetition < 1").count() == 0


# --- quality ---


def test_additive_model_learns_an_interaction():
    draw = np.random.default_rng(1)
    features = draw.random((4000, 4))
    labels = ((features[:, 0] > 0.5) ^ (features[:, 1] > 0.5)).astype(float)
    right = (fit(features[:3000], labels[:3000]).score(features[3000:]) > 0.5) == labels[3000:]
    assert right.mean() > 0.95


def test_quality_on_held_out_documents(spark, sf001):
    documents, labels = (spark.read.parquet(f"{sf001}/{t}.parquet") for t in ("documents", "labels"))
    scores = quality_scores(documents, labels)
    tested = scores.where("held_out").join(labels, "doc_id").where("quality is not null")
    right = tested.where("quality = predicted").count()
    assert right >= 0.9 * tested.count() > 0 and scores.count() == documents.count()


def test_quality_of_odd_rows(spark):
    documents = spark.createDataFrame([(1, None, "a"), (None, "", "b"), (3, "x y", "c")], "doc_id long, text string, score string")
    labels = spark.createDataFrame([(3, None)], "doc_id long, quality int")
    assert {r.score for r in quality_scores(documents, labels).collect()} == {0.5}
    assert good_documents(documents, labels).count() == 3
    assert quality_scores(documents.limit(0), labels).count() == 0


def test_groups_meet_in_blocks(spark):
    table = spark.createDataFrame([(0, k) for k in range(40)] + [(1, 99)], "key int, member long")
    parts = scale.in_blocks(table, ["key"], "member", 8).collect()
    met = {(a.member, b.member) for a in parts for b in parts if a[:1] == b[:1] and (a.low, a.high) == (b.low, b.high)}
    assert {(a, b) for a in range(40) for b in range(40)} <= met and (99, 99) in met
