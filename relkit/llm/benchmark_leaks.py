"""Benchmark items that occur in documents, found by SimHash over item-sized windows.

A window is a run of as many words as an item has. Windows and items get a 64-bit SimHash
of their weighted word shingles. The fingerprints are cut into four blocks of 16 bits. If
two fingerprints differ in at most 15 bits, at least one of their blocks differs in at most
three; windows are looked up with up to one bit of a block changed, and items are filed
with up to two, so every pair within that radius meets. Those pairs are then compared by
their exact weighted shingle similarity.

Only windows that share a shingle with some item are cut out: the others' similarity is 0.
"""

from __future__ import annotations

from itertools import combinations

from pyspark.sql import Column, DataFrame, SparkSession, functions as F

from relkit.llm.scale import row_key, small_enough
from relkit.sources.workspace import materialized

_BLOCK_BITS, _BLOCKS = 16, 4
RADIUS = 15


def _flips(most: int) -> list[int]:
    """All masks that change up to ``most`` bits of a block."""
    return [sum(1 << b for b in bits) for n in range(most + 1) for bits in combinations(range(_BLOCK_BITS), n)]


def words(text: Column) -> Column:
    return F.array_remove(F.split(F.lower(F.coalesce(text, F.lit(""))), r"[\x20\x09-\x0D]+"), "")


def _starts(width: int) -> str:
    return f"CASE WHEN size(words) >= {width} THEN sequence(0, size(words) - {width}) ELSE array() END"


def _hash(width: int, at: str) -> str:
    return "xxhash64(" + ", ".join(f"words[{at} + {k}]" for k in range(width)) + ")"


def _weighted_shingles(width: int) -> Column:
    """Distinct shingles of ``words``; a shingle weighs as much as it has letters."""
    weight = " + ".join(f"length(words[i + {k}])" for k in range(width))
    return F.expr(f"array_distinct(transform({_starts(width)}, i -> named_struct("
                  f"'hash', {_hash(width, 'i')}, 'weight', {weight})))")


_SIMHASH = """aggregate(sequence(0, 63), 0L, (bits, b) -> bits | IF(
    aggregate(shingles, 0, (sum, s) -> sum + IF((shiftright(s.hash, b) & 1L) = 1L, s.weight, -s.weight)) > 0,
    shiftleft(1L, b), 0L))"""


def _filed(table: DataFrame, flips: int) -> DataFrame:
    """A row for each block of ``bits`` and each way to change up to ``flips`` of its bits."""
    block = f"(shiftrightunsigned(bits, {_BLOCK_BITS} * block) & {(1 << _BLOCK_BITS) - 1}L)"
    return (table.withColumn("block", F.explode(F.sequence(F.lit(0), F.lit(_BLOCKS - 1))))
            .withColumn("flip", F.explode(F.array(*map(F.lit, _flips(flips)))))
            .withColumn("value", F.expr(f"{block} ^ flip")).drop("flip"))


def _weight(shingles: str) -> Column:
    return F.aggregate(shingles, F.lit(0), lambda total, s: total + s["weight"])


def leaked_items(documents: DataFrame, benchmark: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                 item_col: str = "item_id", item_text_col: str = "text", width: int = 5,
                 similarity: float = 0.8) -> DataFrame:
    """Find items in documents: a row per document and item with a similar window.

    Returns the document's id, ``document_key``, the item's id, the most similar window's
    ``first_word`` (from 0) and ``n_words``, and its ``similarity``: the weight of the
    shared shingles over the weight of all. Case is ignored.

    A document shorter than an item is one window. Items of fewer than ``width`` words are
    too short to tell a leak and aren't looked for. Null and empty texts have no windows.
    Repeated documents give their rows once. Other columns are ignored.
    """
    items = (benchmark.select(F.col(item_col).alias("item"), words(F.col(item_text_col)).alias("words"))
             .where(F.size("words") >= width)
             .select("item", "words", _weighted_shingles(width).alias("shingles"))
             .withColumn("bits", F.expr(_SIMHASH)))
    items = materialized(items, "benchmark-items")
    places = materialized(
        items.select(F.size("words").alias("n_words"), F.posexplode(F.expr(
            f"transform({_starts(width)}, i -> {_hash(width, 'i')})")).alias("offset", "hash")).distinct(),
        "item-shingles")
    texts = documents.select(F.col(id_col).alias("id"), row_key(id_col, text_col).alias("document_key"),
                             words(F.col(text_col)).alias("words"))
    hashed = texts.select("document_key", F.size("words").alias("length"), F.posexplode(F.expr(
        f"transform({_starts(width)}, i -> {_hash(width, 'i')})")).alias("at", "hash"))
    first = F.greatest(F.lit(0), F.least(F.col("at") - F.col("offset"), F.col("length") - F.col("n_words")))
    spots = materialized(hashed.join(small_enough(places), "hash")
                         .select("document_key", first.alias("first_word"), "n_words").distinct(), "window-places")
    windows = materialized(
        texts.join(small_enough(spots), "document_key")
        .select("id", "document_key", "first_word", "n_words",
                F.slice("words", F.col("first_word") + 1, F.col("n_words")).alias("words"))
        .withColumn("window", F.xxhash64("words")).distinct(), "windows")
    distinct = materialized(
        windows.groupBy("window").agg(F.min("words").alias("words"))
        .select("window", _weighted_shingles(width).alias("shingles"))
        .withColumn("bits", F.expr(_SIMHASH)), "window-fingerprints")
    near = (_filed(distinct.select("window", "bits"), 1)
            .join(_filed(items.select("item", F.col("bits").alias("item_bits"), "bits"), 2).drop("bits"),
                  ["block", "value"])
            .where(F.bit_count(F.col("bits").bitwiseXOR(F.col("item_bits"))) <= RADIUS)
            .select("window", "item").distinct())
    shared = _weight("shared")
    alike = (near.join(distinct.select("window", "shingles"), "window")
             .join(items.select("item", F.col("shingles").alias("others")), "item")
             .withColumn("shared", F.array_intersect("shingles", "others"))
             .withColumn("similarity", shared / (_weight("shingles") + _weight("others") - shared))
             .where(F.col("similarity") >= similarity).select("window", "item", "similarity"))
    best = F.max(F.struct("similarity", (-F.col("first_word")).alias("back"), "n_words"))
    return (windows.drop("words").join(materialized(alike, "similar-windows"), "window")
            .groupBy("id", "document_key", "item").agg(best.alias("best"))
            .select(F.col("id").alias(id_col), "document_key", F.col("item").alias(item_col),
                    (-F.col("best.back")).alias("first_word"), "best.n_words", "best.similarity"))


def without_leaks(documents: DataFrame, benchmark: DataFrame, id_col: str = "doc_id",
                  text_col: str = "text") -> DataFrame:
    """The documents in which no benchmark item occurs, with all their columns."""
    leaked = materialized(leaked_items(documents, benchmark, id_col, text_col)
                          .select(F.col("document_key").alias("__leaked")).distinct(), "leaked-documents")
    return documents.join(small_enough(leaked), row_key(id_col, text_col) == F.col("__leaked"), "left_anti")


def leaked_items_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every benchmark item that occurs in a document."""
    return leaked_items(spark.read.parquet(f"{base_dir}/documents.parquet"),
                        spark.read.parquet(f"{base_dir}/benchmark.parquet"))
