"""Keep one of each group of similar lines across all documents, by MinHash.

Equal lines count as one from the start, however often they occur. A line's signature comes from
the hashes of its character shingles, in order on a ring: from each of some fixed points, the next few
hashes make a band. Two lines of similarity s share one of b bands of r hashes with a chance of about
1 - (1 - s ** r) ** b, at least 99.9% for similar lines. Unlike lines share a band by accident, so
more lines take longer bands; else such accidents would grow with the square of their number. Short lines and those with few blanks use all their
shingles. For long lines of words, those that start a word are a fair sample and a sixth of the
work. Lines near the border have the bands of both kinds, so similar lines always have one in common.

Lines that share a band are candidates, grouped under the first line of the band. Pairs whose bitmaps
differ too much are ruled out, the others verified by the exact Jaccard similarity of their character
shingles. Each line is compared with the first of its group, and links are joined to components by a
distributed union-find. Then all lines of a group that aren't in one component yet are compared with
each other, so no two candidates are left apart; in large groups, with a few others first, which joins
most of them. The first line of each component stays.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, SparkSession, Window, functions as F

from relkit.operators.components import connected_components
from relkit.llm.scale import BROADCAST_ROWS, in_blocks, row_key, small_enough
from relkit.sources.workspace import free_shuffle_files, materialized

_BANDS = 20
_ROWS = 5
#: Bands of ``_ROWS`` hashes tell so many lines apart; each further hash is enough for six times as many.
_LINES = 1_000_000
#: From so many words on, the shingles that start a word are enough.
_WORDS = 40
#: Bitmaps of 1,024 bits tell most lines of up to some 1,500 characters apart.
_WORDS_OF_BITS = 16
#: More lines than this in one group are compared block by block, in separate tasks.
BLOCK_LINES = 1024
#: Lines of a large group are compared with so many others at a time.
PIVOTS = 8
#: Longer lines of large groups are told apart by their bitmaps only, until their texts are compared.
MOST_HASHES = 4096


def _lines(documents: DataFrame, id_col: str, text_col: str, least_chars: int) -> DataFrame:
    """Every line of at least ``least_chars`` characters; equal lines have one ``line``."""
    return (documents.select(F.col(id_col).alias("id"), row_key(id_col, text_col).alias("document_key"),
                             F.posexplode(F.split(text_col, "\n")).alias("at", "content"))
            .where(F.length("content") >= least_chars).withColumn("line", F.xxhash64("content")))


def _shingles(text: Column, shingle_chars: int) -> Column:
    """All shingles: those that start at each of ``shingle_chars`` offsets and follow each other."""
    follow = F.lit(rf"(?s).{{{shingle_chars}}}")
    return F.flatten(F.array(*(F.regexp_extract_all(F.substring(text, k + 1, 2**31 - 1), follow, F.lit(0)) for k in range(shingle_chars))))


def _hashes(content: Column, shingle_chars: int) -> Column:
    """One or two sets of odd hashes: those of all shingles, of the ones that start a word, or both."""
    starts = F.regexp_extract_all(content, F.lit(rf"(?s)(?:\A|[ \t])(?=([^ \t].{{{shingle_chars - 1}}}))"), F.lit(1))
    few = lambda words, count, chars: (F.size(words) < count) | (F.size(words) * chars < F.length(content))
    kinds = F.transform(F.array(starts), lambda words: F.array(
        F.when(few(words, _WORDS, 16), _shingles(content, shingle_chars)), F.when(~few(words, _WORDS // 2, 32), words)))[0]
    return F.transform(F.filter(kinds, lambda kind: kind.isNotNull()),
                       lambda kind: F.transform(kind, lambda x: F.xxhash64(x).bitwiseOR(F.lit(1))))


def band_shape(lines: int, similarity: float) -> tuple[int, int]:
    """How many bands a signature has, and of how many hashes each, for so many distinct lines."""
    rows = _ROWS + max(0, math.ceil(math.log(max(lines, 1) / _LINES, 6)))
    return max(_BANDS, math.ceil(math.log(0.001) / math.log(1 - min(similarity, 0.99) ** rows))), rows


def _banded(lines: DataFrame, shingle_chars: int, bands: int, rows: int) -> DataFrame:
    """A row for every band of every line: ``line`` and ``band``.

    Rings and points are rows, not nested functions, so that Spark compiles the search in them.
    """
    # Points are even, so none is taken for a hash.
    points = F.array(*(F.lit(k * (2**64 // bands) // 2 * 2 - 2**63) for k in range(bands)))
    rings = (lines.select("line", F.explode(_hashes(F.col("content"), shingle_chars)).alias("hashes"))
             .select("line", F.sort_array(F.array_distinct(F.concat("hashes", points))).alias("ring"))
             .select("line", F.concat("ring", F.slice("ring", 1, 2 * rows)).alias("ring")))
    # The next hashes after the point; for short lines, points among them tell nothing.
    near = F.slice("ring", F.array_position("ring", F.col("point")).cast("int"), 2 * rows)
    return (rings.select("line", "ring", F.explode(points).alias("point"))
            .select("line", F.xxhash64(F.slice(F.array_except(near, points), 1, rows)).alias("band")))


def _alike(content: Column, other: Column, shingle_chars: int, similarity: float) -> Column:
    """Whether the Jaccard similarity of two lines' character shingles is high enough."""
    # A list of one pair, so that each line's shingles are made once. Hashes are compared much faster than texts.
    distinct = lambda text: F.array_distinct(F.transform(_shingles(text, shingle_chars), lambda x: F.xxhash64(x)))
    pair = F.array(F.struct(distinct(content).alias("a"), distinct(other).alias("b")))
    counts = F.transform(pair, lambda p: F.struct(F.size(F.array_intersect(p["a"], p["b"])).alias("shared"),
                                                  (F.size(p["a"]) + F.size(p["b"])).alias("both")))
    return F.exists(counts, lambda n: n["shared"] >= similarity * (n["both"] - n["shared"]))


def _sketches(contents: DataFrame, shingle_chars: int) -> DataFrame:
    """Each line's number of distinct shingles, and a bitmap of their hashes in ``_WORDS_OF_BITS`` numbers."""
    bit = F.expr("shiftleft(1L, int(shiftrightunsigned(hash, 58)))")
    word = F.pmod("hash", F.lit(_WORDS_OF_BITS))
    hashes = F.transform(_shingles(F.col("content"), shingle_chars), lambda x: F.xxhash64(x))
    return (contents.select("line", F.explode(F.array_distinct(hashes)).alias("hash")).groupBy("line")
            .agg(F.count("*").alias("size"), F.array(*(F.bit_or(F.when(word == k, bit).otherwise(F.lit(0)))
                                                       for k in range(_WORDS_OF_BITS))).alias("bits")))


def _candidates(banded: DataFrame) -> DataFrame:
    """Lines that share a band: the first ``line`` of a band as ``leader`` of each other one."""
    first = F.first("line").over(Window.partitionBy("band").orderBy("line"))
    found = materialized(banded.select("line", first.alias("leader")).where("line != leader").distinct(), "banded-lines")
    free_shuffle_files(banded.sparkSession)
    return found


def _may_be_alike(similarity: float) -> Column:
    """Whether the bitmaps of two lines leave it open that they are similar.

    Sets of n and m shingles with a Jaccard similarity of s or more differ in at most
    (1 - s) / (1 + s) * (n + m) shingles, and their bitmaps in no more bits than that.
    """
    apart = sum(F.bit_count(F.col("bits")[k].bitwiseXOR(F.col("other_bits")[k])) for k in range(_WORDS_OF_BITS))
    most = (1 - similarity) / (1 + similarity) * (F.col("size") + F.col("other_size")) + 1e-6
    return (F.abs(F.col("size") - F.col("other_size")) <= most) & (apart <= most)


def _possible(pairs: DataFrame, sketches: DataFrame, similarity: float) -> DataFrame:
    """The ``pairs`` without those whose bitmaps prove them to be too different."""
    other = sketches.select(F.col("line").alias("leader"), F.col("size").alias("other_size"), F.col("bits").alias("other_bits"))
    return pairs.join(sketches, "line").join(other, "leader").where(_may_be_alike(similarity)).select(pairs.columns)


def _links(possible: DataFrame, contents: DataFrame, shingle_chars: int, similarity: float) -> DataFrame:
    """The pairs (``line`` and ``leader``) whose texts are similar."""
    return (materialized(possible, "possible-pairs").join(contents, "line")
            .join(contents.select(F.col("line").alias("leader"), F.col("content").alias("other")), "leader")
            .where(_alike(F.col("content"), F.col("other"), shingle_chars, similarity)))


def _mixed_lines(candidates: DataFrame, components: DataFrame) -> DataFrame:
    """The lines of every ``group`` that aren't all in one component yet, with their components."""
    grouped = candidates.select("leader", "line").unionByName(candidates.select("leader", F.col("leader").alias("line")).distinct())
    placed = (grouped.join(small_enough(components), "line", "left")
              .select(F.col("leader").alias("group"), "line", F.coalesce("component", "line").alias("component")))
    # A leader was compared with all its group, so at least two others must be apart.
    mixed = (placed.where("line != group").groupBy("group").agg(F.min("component").alias("least"), F.max("component").alias("most"))
             .where("least != most").select("group"))
    return materialized(placed.where("line != group").join(small_enough(materialized(mixed, "mixed-groups")), "group"), "mixed-lines")


def _crowded_lines(mixed: DataFrame) -> DataFrame:
    """The ``mixed`` lines of groups in which many more pairs than lines are still apart."""
    pairs = (F.sum("lines") * F.sum("lines") - F.sum(F.col("lines") * F.col("lines"))) / 2
    crowded = (mixed.groupBy("group", "component").agg(F.count("*").alias("lines"))
               .groupBy("group").agg(pairs.alias("pairs"), F.sum("lines").alias("lines")).where(F.col("pairs") > PIVOTS * F.col("lines")))
    return materialized(mixed.join(small_enough(materialized(crowded.select("group"), "crowded-groups")), "group"), "crowded-lines")


def _pivot_pairs(crowded: DataFrame, turn: int) -> DataFrame:
    """Each of the ``crowded`` lines with a few lines of its group that are in other components."""
    drawn = F.array(*(F.min(F.struct(F.xxhash64("line", F.lit(turn * PIVOTS + k)).alias("draw"), "line", "component"))
                      for k in range(PIVOTS)))
    pivots = (crowded.groupBy("group").agg(drawn.alias("pivots")).select("group", F.explode("pivots").alias("pivot"))
              .select("group", F.col("pivot.line").alias("leader"), F.col("pivot.component").alias("leader_component")))
    return (crowded.join(small_enough(materialized(pivots, "pivots")), "group").where("component != leader_component")
            .select("line", "leader", "component", "leader_component").distinct())


def _with_hashes(sketches: DataFrame, contents: DataFrame, lines: DataFrame, shingle_chars: int) -> DataFrame:
    """The ``sketches``, those of ``lines`` with the ``hashes`` of all their shingles unless these take too much room."""
    chosen = contents.join(small_enough(lines), "line").where(F.length("content") <= MOST_HASHES)
    hashes = chosen.select("line", F.array_distinct(F.transform(_shingles(F.col("content"), shingle_chars), lambda x: F.hash(x))).alias("hashes"))
    return sketches.join(materialized(hashes, "line-hashes"), "line", "left")


def _may_share_enough(similarity: float) -> Column:
    """Whether two lines share enough hashes to be similar, or one has none. Equal hashes of unlike shingles only add to them."""
    shared = F.size(F.array_intersect("hashes", "other_hashes"))
    return F.col("hashes").isNull() | F.col("other_hashes").isNull() | (
        shared >= similarity / (1 + similarity) * (F.col("size") + F.col("other_size")) - 1e-6)


def _pairs_left(candidates: DataFrame, components: DataFrame, sketches: DataFrame, similarity: float) -> DataFrame:
    """Every two lines of a group that are in different components and may be similar, with these components."""
    mixed = _mixed_lines(candidates, components)
    known = sketches.join(mixed.groupBy("line").agg(F.collect_set("group").alias("groups")), "line")
    parts = materialized(in_blocks(mixed, ["group"], "line", BLOCK_LINES).join(known, "line"), "line-blocks")
    # A part is few bytes but many pairs, so parts stay in separate tasks.
    parts = parts.repartition(int(parts.sparkSession.conf.get("spark.sql.shuffle.partitions")), "group", "low", "high")
    other = parts.select("group", "low", "high", F.col("line").alias("leader"), F.col("block").alias("leader_block"),
                         F.col("component").alias("leader_component"),
                         *(F.col(c).alias(f"other_{c}") for c in known.columns if c != "line"))
    # Lines of one block meet in the block's own part, others where their blocks meet. Two lines may share many groups.
    apart = (F.expr("component < leader_component AND (low = high OR block != leader_block)") & _may_be_alike(similarity)
             & (F.col("group") == F.array_min(F.array_intersect("groups", "other_groups"))))
    if "hashes" in known.columns:
        apart &= _may_share_enough(similarity)
    return parts.join(other, ["group", "low", "high"]).where(apart).select("line", "leader", "component", "leader_component").distinct()


def _merged(components: DataFrame, links: DataFrame) -> DataFrame:
    """The ``components`` of lines after ``links`` between them (``component`` and ``leader_component``)."""
    merged = materialized(connected_components(links, "component", "leader_component")
                          .select(F.col("id").alias("component"), F.col("component").alias("merged")), "merged-components")
    # A line without links so far is its own component.
    single = merged.select(F.col("component").alias("line"), "component").join(components, "line", "left_anti")
    return materialized(components.unionByName(single).join(small_enough(merged), "component", "left")
                        .select("line", F.coalesce("merged", "component").alias("component")), "joined-lines")


def _all_joined(candidates: DataFrame, components: DataFrame, sketches: DataFrame, contents: DataFrame,
                shingle_chars: int, similarity: float) -> DataFrame:
    """The ``components`` after all lines of a group that are in different ones were compared.

    In a large group of similar lines nearly every pair would be a link, and one for each line is
    enough. So lines of such groups are compared with a few others at a time, as long as that joins
    many. Then all pairs that are left are compared.
    """
    def linked(pairs: DataFrame) -> DataFrame:
        return materialized(_links(pairs, contents, shingle_chars, similarity).select("component", "leader_component").distinct(), "further-links")

    turn, joins_many = 0, True
    while not (crowded := _crowded_lines(_mixed_lines(candidates, components))).isEmpty() and joins_many:
        links = linked(_possible(_pivot_pairs(crowded, turn), sketches, similarity))
        joins_many = links.count() * 50 > crowded.count()
        components, turn = _merged(components, links), turn + 1
    if not crowded.isEmpty():
        sketches = _with_hashes(sketches, contents, materialized(crowded.select("line").distinct(), "crowded"), shingle_chars)
    return _merged(components, linked(_pairs_left(candidates, components, sketches, similarity)))


def _mostly_once(lines: DataFrame, distinct: DataFrame) -> DataFrame:
    """The ``lines`` without further copies of the most repeated ones.

    As many repeated lines as can be broadcast are left once. Rarer ones may keep their few
    copies: to sign them again costs less than to move all texts.
    """
    copies = 2
    while (repeated := distinct.where(F.col("copies") >= copies)).limit(BROADCAST_ROWS + 1).count() > BROADCAST_ROWS:
        copies *= 2
    first = repeated.select("line", F.col("first.document_key").alias("first_key"), F.col("first.at").alias("first_at"))
    return (lines.join(F.broadcast(first), "line", "left")
            .where("first_key IS NULL OR (document_key = first_key AND at = first_at)").select("line", "content"))


def repeated_lines(documents: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                   shingle_chars: int = 5, similarity: float = 0.8, least_chars: int = 20) -> DataFrame:
    """The lines to drop: ``document_key``, ``at`` (position from 0) of all but the first
    line of each component. First is the line of the smallest id, then the first in it."""
    lines = _lines(documents, id_col, text_col, least_chars)
    places = materialized(lines.select("id", "document_key", "at", "line"), "line-places")
    distinct = materialized(places.groupBy("line").agg(F.min(F.struct("id", "document_key", "at")).alias("first"),
                                                       F.count("*").alias("copies")), "distinct-lines")
    shape = band_shape(distinct.count(), similarity)
    pairs = _candidates(_banded(_mostly_once(lines, distinct).where(F.length("content") >= shingle_chars), shingle_chars, *shape))
    wanted = materialized(pairs.select("line").union(pairs.select("leader")).distinct(), "candidate-lines")
    chosen = materialized(distinct.join(small_enough(wanted), "line").select("line", "first.document_key", "first.at"), "candidate-places")
    contents = materialized(lines.join(small_enough(chosen), ["line", "document_key", "at"])
                            .select("line", "content").dropDuplicates(["line"]), "candidate-contents")
    sketches = materialized(_sketches(contents, shingle_chars), "line-sketches")
    links = _links(_possible(pairs, sketches, similarity), contents, shingle_chars, similarity).select("leader", "line")
    joined = materialized(connected_components(links, "leader", "line")
                          .select(F.col("id").alias("line"), "component"), "line-components")
    joined = _all_joined(pairs, joined, sketches, contents, shingle_chars, similarity)
    grouped = distinct.join(small_enough(joined), "line", "left").withColumn("component", F.coalesce("component", "line"))
    kept = (grouped.groupBy("component").agg(F.min("first").alias("kept"), F.sum("copies").alias("copies"))
            .where("copies > 1").drop("copies"))
    repeated = materialized(grouped.join(kept, "component").select("line", "kept"), "repeated-groups")
    return (places.join(small_enough(repeated), "line")
            .where((F.col("document_key") != F.col("kept.document_key")) | (F.col("at") != F.col("kept.at")))
            .select("document_key", "at").distinct())


def drop_repeated_lines(documents: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                        **options) -> DataFrame:
    """Remove all but one of each group of similar lines from the documents' texts.

    Returns every document with all its columns, the text without the dropped lines, and
    ``dropped_lines``, their number. ``options`` are those of :func:`repeated_lines`: lines
    are similar if their sets of ``shingle_chars``-character shingles have a Jaccard
    similarity of ``similarity`` or more, and lines under ``least_chars`` characters always
    stay. A document that loses all its lines stays with an empty text.

    Null and empty texts stay as they are. Rows that are equal in id and text count as one
    document, so they keep the same lines. No documents give no rows.
    """
    dropped = materialized(repeated_lines(documents, id_col, text_col, **options), "repeated-lines")
    by_document = dropped.groupBy(F.col("document_key").alias("__key")).agg(F.collect_set("at").alias("__dropped"))
    if dropped.limit(BROADCAST_ROWS + 1).count() <= BROADCAST_ROWS:
        by_document = F.broadcast(by_document)
    kept = F.filter(F.split(text_col, "\n"), lambda line, at: ~F.array_contains("__dropped", at))
    text = F.when(F.col("__dropped").isNull(), F.col(text_col)).otherwise(F.array_join(kept, "\n"))
    return (documents.join(by_document, row_key(id_col, text_col) == F.col("__key"), "left")
            .withColumns({text_col: text, "dropped_lines": F.coalesce(F.size("__dropped"), F.lit(0))})
            .drop("__key", "__dropped"))


def documents_without_repeated_lines_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """All documents, each similar line kept once."""
    return drop_repeated_lines(spark.read.parquet(f"{base_dir}/documents.parquet"))
