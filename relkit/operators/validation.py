"""Set-based validated insert: classify a batch of rows as accepted or rejected.

The registry's inserts check each row against its row rules, its key and its
references, and report only the first rule a row breaks. Over a whole feed the same
decision becomes three steps that touch every row a bounded number of times:

1. row rules are one projection (``first_failure``);
2. each reference is looked up among the accepted parent keys (see ``keys.key_bits``);
3. among the clean rows of one key, the first in feed order wins. Only keys that several
   rows share need that, and only they can have redelivered copies. These keys are found first and
   are few as a rule, so only their rows are compared with each other and checked twice. All others
   stay where they are. The position of a key's first clean row is a grouped minimum (combined
   map-side, so a key holding a third of all rows still costs one row per map task) joined back on
   the key. If shared keys are too many to be sent to every executor, adaptive execution splits a
   hot key's rows over several join tasks, and null keys are spread instead of meeting in one task
   (see ``spread_nulls``). No window is keyed by the key, so no key's rows ever have to fit in one task.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from relkit.operators.keys import flag_known_key, key_bits, plain_shuffle_key, spread_nulls
from relkit.operators.rules import Rule, first_failure
from relkit.sources.workspace import materialized

# One reference to check: (rule name, child column, DataFrame of accepted parent keys, each once).
ParentCheck = tuple[str, str, DataFrame]


def _checked(rows: DataFrame, row_rules: Sequence[Rule], references: Sequence[ParentCheck], order: str) -> DataFrame:
    """Add the first broken row rule, the first broken reference and whether the row is clean.

    The parent keys of ``references`` are given as bits.
    """
    r = rows.withColumn("__row_rule", first_failure(row_rules))
    flags = []
    for i, (name, column, known) in enumerate(references):
        r = flag_known_key(r, column, known, f"__fk{i}", spreader=order)
        flags.append((name, F.col(column).isNotNull() & ~F.col(f"__fk{i}")))
    return (r.withColumn("__fk_rule", first_failure(flags)).drop(*(f"__fk{i}" for i in range(len(references))))
            .withColumn("__clean", F.col("__row_rule").isNull() & F.col("__fk_rule").isNull()))


def classify_rows(
    rows: DataFrame,
    key: str,
    order: str,
    copy_key: str | None,
    row_rules: Sequence[Rule],
    references: Sequence[ParentCheck] = (),
    duplicate_rule: str | None = "duplicate_key",
) -> DataFrame:
    """Add ``rule`` (first rule broken, or null) and ``accepted`` to every distinct row.

    Rule order: the ``row_rules`` in the given order, then ``duplicate_rule`` (a clean
    row of the same key comes earlier by ``order``), then the references in order. A
    row is clean when it breaks no row rule and no reference; per key, the clean row
    with the smallest ``order`` is accepted. Rows equal in ``copy_key`` are copies and
    give one output row; None says that ``rows`` holds no copies. ``order`` is an integer
    that differs between rows.
    """
    references = [(name, column, key_bits(parent_keys)) for name, column, parent_keys in references]
    shared = key_bits(rows.where(F.col(key).isNotNull()).groupBy(key).count().where("count > 1").select(key))
    marked = flag_known_key(rows, key, shared, "__shared", spreader=order)
    several = marked.where("__shared").drop("__shared")
    r = rows
    if copy_key is not None:
        # Copies are equal in every column, so comparing whole rows finds them without sorting.
        several = materialized(marked.where(F.col("__shared") | F.col(key).isNull()).drop("__shared").distinct(), "shared-key-rows")
        r = marked.where(~F.col("__shared") & F.col(key).isNotNull()).drop("__shared").unionByName(several)
    helper = ["__row_rule", "__fk_rule", "__clean"]
    if duplicate_rule is None:
        r = _checked(r, row_rules, references, order).withColumn("rule", F.coalesce("__row_rule", "__fk_rule"))
        return r.withColumn("accepted", F.col("rule").isNull()).drop(*helper)

    first_clean = materialized(
        _checked(several.where(F.col(key).isNotNull()), row_rules, references, order)
        .groupBy(F.col(key).alias("__fk_key")).agg(F.min(F.when(F.col("__clean"), F.col(order))).alias("__first_clean"), F.max(order).alias("last"))
        .where("__first_clean < last")
        .select(plain_shuffle_key("__fk_key").alias("__fk_key"), "__first_clean", F.lit(False).alias("__fk_null")),
        "first-clean-rows")
    value, is_null = spread_nulls(F.col(key), F.col(order))
    r = (
        _checked(r, row_rules, references, order)
        .withColumn("__wk", plain_shuffle_key(value)).withColumn("__wn", is_null)
        .join(first_clean,
              (F.col("__wk") == F.col("__fk_key")) & (F.col("__wn") == F.col("__fk_null")),
              "left")
    )
    later_duplicate = F.when(F.col("__first_clean") < F.col(order), F.lit(duplicate_rule))
    r = r.withColumn("rule", F.coalesce(F.col("__row_rule"), later_duplicate, F.col("__fk_rule")))
    return (r.withColumn("accepted", F.col("rule").isNull())
            .drop(*helper, "__wk", "__wn", "__fk_key", "__fk_null", "__first_clean"))
