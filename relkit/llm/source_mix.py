"""Mix sources to target weights by Poisson replication.

Each source gets a mean number of repetitions that brings it to its target share. A
document's own number is drawn from the Poisson distribution with that mean, by inverting
its distribution function at a hash of the document. So every document is decided on its
own, and a rerun decides the same.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, functions as F

from relkit.llm.scale import row_key, small_enough
from relkit.sources.workspace import materialized

#: Larger means are drawn as a sum of parts with at most this mean each.
_PART_MEAN = 16
_MOST_PER_PART = 100  # beyond it a part's probability is below 1e-40


def repetition_rates(documents: DataFrame, weights: dict[str, float] | None = None,
                     source_col: str = "source", text_col: str = "text", evenness: float = 0.5) -> DataFrame:
    """The mean repetitions of each source's documents: ``source`` and ``rate``.

    A source's size is its characters plus one for each document. ``weights`` gives target
    shares of the total size; they are scaled to sum to 1, and sources that aren't named get
    none. Without them, a source's share is its size to the power ``1 - evenness``: 0 keeps
    the sizes, 1 makes all sources equal. Null is a source of its own.
    """
    size = F.sum(F.coalesce(F.length(text_col), F.lit(0)).cast("double") + 1)
    sizes = documents.groupBy(F.col(source_col).alias("source")).agg(size.alias("size"))
    if weights is None:
        wanted = F.pow("size", F.lit(1 - evenness))
    else:
        wanted = F.lit(0.0)
        for source, weight in weights.items():
            wanted = F.when(F.col("source").eqNullSafe(source), float(weight)).otherwise(wanted)
    sizes = materialized(sizes.withColumn("wanted", wanted), "source-sizes")
    totals = sizes.agg(F.sum("size").alias("all_size"), F.sum("wanted").alias("all_wanted"))
    rate = F.col("wanted") / F.nullif("all_wanted", F.lit(0.0)) * F.col("all_size") / F.col("size")
    return sizes.join(F.broadcast(totals)).select("source", F.coalesce(rate, F.lit(0.0)).alias("rate"))


def _distribution(mean: str) -> str:
    """The Poisson distribution function at 0, 1, 2, ..."""
    return f"""aggregate(sequence(1, {_MOST_PER_PART}),
        named_struct('term', exp(-{mean}), 'sums', array(exp(-{mean}))),
        (a, k) -> named_struct('term', a.term * {mean} / k,
                               'sums', array_append(a.sums, element_at(a.sums, -1) + a.term * {mean} / k)),
        a -> a.sums)"""


def _repetitions(key: Column, seed: int) -> Column:
    """How many values of the distribution function lie at or below a uniform number."""
    def part(k: Column) -> Column:
        uniform = F.shiftrightunsigned(F.xxhash64(key, k, F.lit(seed)), 11) / F.lit(float(1 << 53))
        return F.size(F.filter("__sums", lambda reached: reached <= uniform))
    return F.aggregate(F.sequence(F.lit(1), F.col("__parts")), F.lit(0), lambda total, k: total + part(k))


def mix_sources(documents: DataFrame, weights: dict[str, float] | None = None, id_col: str = "doc_id",
                text_col: str = "text", source_col: str = "source", evenness: float = 0.5,
                seed: int = 17) -> DataFrame:
    """Repeat and leave out documents so that sources reach their target shares.

    See :func:`repetition_rates` for the targets; the expected total size stays as it is.
    Returns the documents' columns and ``repetition`` (1, 2, ...; it takes the place of a column of that name), in an order that mixes all
    rows: partitions and the order within them follow a hash of document and repetition.

    Null and empty texts, null ids and null sources are treated like others. Rows that are
    equal in id and text are repeated equally often. No documents give no rows.
    """
    rates = repetition_rates(documents, weights, source_col, text_col, evenness).where("rate > 0")
    tables = materialized(
        rates.withColumn("__parts", F.ceil(F.col("rate") / _PART_MEAN).cast("int"))
        .withColumn("__mean", F.col("rate") / F.col("__parts"))
        .select(F.col("source").alias("__source"), "__parts", F.expr(_distribution("__mean")).alias("__sums")),
        "repetition-tables")
    order = F.xxhash64("__key", "repetition", F.lit(seed + 1))
    repeated = (documents.withColumn("__key", row_key(id_col, text_col))
                .join(small_enough(tables, 20_000), F.col(source_col).eqNullSafe(F.col("__source")))
                .withColumn("__count", _repetitions(F.col("__key"), seed)).where("__count > 0")
                .withColumn("repetition", F.explode(F.sequence(F.lit(1), F.col("__count"))))
                .withColumn("__order", order))
    columns = [name for name in documents.columns if name.lower() != "repetition"]
    return (repeated.select(*columns, "repetition", "__order")
            .repartition("__order").sortWithinPartitions("__order").drop("__order"))


def mixed_documents_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """All documents, with the sources' shares drawn halfway towards even ones."""
    return mix_sources(spark.read.parquet(f"{base_dir}/documents.parquet"))
