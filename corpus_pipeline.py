"""From raw documents to a training mix: filter, deduplicate, decontaminate, mix.

Each stage takes ``(spark, docs, sf_dir)`` and returns the documents that it keeps.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, functions as F

from relkit.llm.benchmark_leaks import without_leaks
from relkit.llm.jaccard_join import one_of_each_group
from relkit.llm.line_dedup import drop_repeated_lines
from relkit.llm.quality import good_documents
from relkit.llm.source_mix import mix_sources
from relkit.sources.workspace import materialized


def keep_good_text(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop the documents that the quality classifier rejects."""
    return good_documents(docs, spark.read.parquet(f"{sf_dir}/labels.parquet"))


def drop_similar_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep each similar line once; drop documents of which nothing is left."""
    left = drop_repeated_lines(docs).where("dropped_lines = 0 OR trim(BOTH FROM replace(text, '\n', ' ')) != ''")
    return left.withColumn("n_chars", F.when(F.col("dropped_lines") > 0, F.length("text").cast("long"))
                           .otherwise(F.col("n_chars"))).select(docs.columns)


def keep_one_near_copy(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of each group of near-copies."""
    return one_of_each_group(docs)


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop the documents in which a benchmark item occurs."""
    return without_leaks(docs, spark.read.parquet(f"{sf_dir}/benchmark.parquet"))


def mix_to_weights(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Repeat documents so that sources reach their target shares."""
    return mix_sources(docs)


STAGES = [
    ("quality classifier", keep_good_text),
    ("line dedup", drop_similar_lines),
    ("n-gram Jaccard join", keep_one_near_copy),
    ("benchmark decontamination", drop_benchmark_leaks),
    ("source mix", mix_to_weights),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents, each written and read again before the next."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    for name, stage in STAGES:
        docs = materialized(stage(spark, docs, sf_dir), name.replace(" ", "-"))
    return docs
