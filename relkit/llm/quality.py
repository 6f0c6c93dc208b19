"""Score the quality of documents with an additive model over features of their whole text."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, functions as F

from relkit.llm.additive_model import AdditiveModel, fit
from relkit.llm.scale import row_key, small_enough
from relkit.llm.shingles import in_pieces, shingle_hashes, text_buffers, word_hashes, word_spans
from relkit.sources.workspace import materialized

FEATURES = ("words", "word length", "capitals", "digits", "stops and commas", "marks", "other bytes", "lines",
            "word starts with a capital", "word ends with a mark", "different words", "different word runs")

_CAPITAL, _DIGIT, _STOP, _MARK, _OTHER, _LINE = 1, 2, 4, 8, 16, 32


def _byte_kinds() -> np.ndarray:
    kinds = np.zeros(256, np.uint8)
    kinds[ord("A"):ord("Z") + 1] = _CAPITAL
    kinds[ord("0"):ord("9") + 1] = _DIGIT
    kinds[[ord(c) for c in ".,"]] = _STOP
    kinds[[ord(c) for c in "!\"#$%&'()*+-/:;<=>?@[\\]^_`{|}~"]] = _MARK
    kinds[128:] = _OTHER
    kinds[ord("\n")] = _LINE
    return kinds


_KINDS = _byte_kinds()


def _different(values: np.ndarray, edges: np.ndarray) -> np.ndarray:
    """How many different values each text has."""
    values = values.copy()
    for first, last in zip(edges[:-1], edges[1:]):
        values[first:last].sort()
    new = np.ones(len(values), np.int64)
    new[1:] = values[1:] != values[:-1]
    new[edges[:-1][np.diff(edges) > 0]] = 1
    return np.diff(np.concatenate([[0], np.cumsum(new)])[edges])


def text_features(texts: pa.Array) -> np.ndarray:
    """A row of :data:`FEATURES` per text; null and empty texts have zeros."""
    raw, bounds = text_buffers(texts)
    kinds = _KINDS[raw]
    starts, ends = word_spans(raw, bounds)
    words, edges = word_hashes(raw, bounds)
    runs, run_edges = shingle_hashes(words, edges)
    within = lambda flags, at: np.diff(np.concatenate([[0], np.cumsum(flags)])[at])
    size, count, run_count = np.diff(bounds), np.diff(edges), np.diff(run_edges)
    share = lambda part, whole: part / np.maximum(whole, 1)
    return np.stack([
        np.log1p(count), share(within(ends - starts, edges), count),
        *(share(within(kinds == kind, bounds), size) for kind in (_CAPITAL, _DIGIT, _STOP, _MARK, _OTHER, _LINE)),
        share(within(kinds[starts] == _CAPITAL, edges), count),
        share(within(kinds[ends - 1] == _MARK, edges), count),
        share(_different(words, edges), count), share(_different(runs, run_edges), run_count),
    ], 1).astype(np.float32)


def _describe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in in_pieces(batches):
        features = text_features(batch.column("text"))
        held = pa.FixedSizeListArray.from_arrays(pa.array(features.ravel()), len(FEATURES))
        yield pa.RecordBatch.from_arrays([batch.column("id"), batch.column("document_key"),
                                          held.cast(pa.list_(pa.float32()))], ["id", "document_key", "features"])


def _matrix(column: pa.Array | pa.ChunkedArray) -> np.ndarray:
    column = column.combine_chunks() if isinstance(column, pa.ChunkedArray) else column
    return column.flatten().to_numpy().reshape(-1, len(FEATURES))


def _score(model: AdditiveModel):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield pa.RecordBatch.from_arrays(
                [batch.column("id"), batch.column("document_key"), pa.array(model.score(_matrix(batch.column("features"))))],
                ["id", "document_key", "score"])
    return run


def held_out(doc_id: str | Column) -> Column:
    """Whether a document's label is kept for testing and never learnt from."""
    text = F.coalesce((F.col(doc_id) if isinstance(doc_id, str) else doc_id).cast("string"), F.lit(""))
    return F.crc32(text.cast("binary")) % 3 == 1


def quality_scores(documents: DataFrame, labels: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                   label_col: str = "quality", most_examples: int = 20_000) -> DataFrame:
    """Score every document: its id, ``document_key``, ``held_out``, ``score`` (0 to 1,
    higher for likelier good) and ``predicted`` (1 from a score of 0.5).

    Learns from up to ``most_examples`` labelled documents that aren't held out, chosen by a
    hash of their id. Scores depend on the whole text and on nothing else.

    Null and empty texts get the score of a text without words. A null id is never held out
    and has no label; rows with null labels are ignored, and so are other columns. Without
    any labels all scores are a half. No documents give no rows.
    """
    texts = documents.select(F.col(id_col).alias("id"), row_key(id_col, text_col).alias("document_key"),
                             F.col(text_col).alias("text"))
    kind = texts.schema["id"].dataType.simpleString()
    described = materialized(
        texts.mapInArrow(_describe, f"id {kind}, document_key long, features array<float>"), "text-features")
    known = (labels.select(F.col(id_col).alias("id"), F.col(label_col).cast("double").alias("label"))
             .where(F.col("label").isNotNull() & ~held_out("id")))
    examples = (described.join(known, "id").orderBy(F.xxhash64("id"), "document_key").limit(most_examples)
                .select("features", "label").toArrow())
    model = fit(_matrix(examples.column("features")), examples.column("label").to_numpy())
    return (described.mapInArrow(_score(model), f"id {kind}, document_key long, score double")
            .select(F.col("id").alias(id_col), "document_key", held_out("id").alias("held_out"), "score",
                    (F.col("score") >= 0.5).cast("int").alias("predicted")))


def good_documents(documents: DataFrame, labels: DataFrame, id_col: str = "doc_id",
                   text_col: str = "text") -> DataFrame:
    """The documents that the model doesn't reject, with all their columns."""
    rejected = materialized(quality_scores(documents, labels, id_col, text_col).where("predicted = 0")
                            .select(F.col("document_key").alias("__rejected")).distinct(), "rejected-documents")
    return documents.join(small_enough(rejected), row_key(id_col, text_col) == F.col("__rejected"), "left_anti")


def quality_scores_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """The quality of every document."""
    return quality_scores(spark.read.parquet(f"{base_dir}/documents.parquet"),
                          spark.read.parquet(f"{base_dir}/labels.parquet")).drop("document_key")
