"""Who worked for the same employer at the same time.

Periods are counted, never paired: an employer with a million people would have half a billion
pairs. The periods that share an instant with [start, end) are all that start before its end,
without those that are over by its start. Both numbers are running totals along the employer's
instants.

Somebody who left and came back has several such periods but counts once. Two periods of theirs
in a row both share an instant with [start, end) exactly if the absence between them lies inside
it, so these absences are subtracted.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from relkit.operators.keys import plain_shuffle_key
from relkit.operators.neighbours import with_neighbour
from relkit.operators.running import running_totals
from relkit.plans.changes import _EMPLOYMENT_CTES, employment_history_job
from relkit.plans.loads import _load_ctes
from relkit.sources.workspace import materialized

# Instants before and after all others, in microseconds.
_EVER_SINCE, _STILL = -2**63, 2**63 - 1
_MONTH_MICROS = 30 * 86_400_000_000


def _looked_up(rows: DataFrame, table: DataFrame, on: dict[str, str], *values: str) -> DataFrame:
    """``rows`` with ``values`` of the one row in ``table`` whose columns equal those that ``on``
    names. The company comes first in ``on``; large ones are split."""
    (first, own), *others = on.items()
    found = table.select(plain_shuffle_key(own).alias("__company"), *(F.col(o).alias(f"__{c}") for c, o in others), *values)
    same = plain_shuffle_key(rows[first]) == F.col("__company")
    for column, _ in others:
        same &= rows[column] == F.col(f"__{column}")
    return rows.join(found, same).select(*rows.columns, *values)


def _absences_inside(spans: DataFrame, absences: DataFrame) -> DataFrame:
    """For each span the number of absences that start after its start and end before its end.

    ``nth`` numbers the starts. Of two different numbers, the larger one has a 1 and the other a 0
    at the first binary digit that differs. So each absence is entered at all its 1s, under the
    digits before them, and each span looks at its 0s: every later start is met exactly once. There,
    a running total along the ends gives the number.
    """
    levels = (spans.agg(F.max("nth")).first()[0] or 0).bit_length()
    level = F.explode(F.sequence(F.lit(0), F.lit(max(levels - 1, 0)))).alias("level")
    digit, prefix = F.expr("shiftright(nth, level) & 1"), F.expr("shiftright(nth, level + 1)").alias("prefix")
    node = ["company_id", "level", "prefix"]
    entered = materialized(absences.select("*", level).where(digit == 1).select("company_id", "level", prefix, "until", "absent")
                           .groupBy(*node, "until").agg(F.sum("absent").alias("absent")), "entered-absences")
    looking = spans.select("*", level).where(digit == 0).select("company_id", "since", "until", "level", prefix)
    looking = materialized(_looked_up(looking, entered.select(node).distinct(), {c: c for c in node}), "absence-lookups")
    ends = (entered.unionByName(looking.select(*node, "until", F.lit(0).cast("bigint").alias("absent")))
            .groupBy(*node, "until").agg(F.sum("absent").alias("absent")))
    totals = running_totals(ends, node, "until", ["absent"])
    return (_looked_up(looking, totals, {c: c for c in (*node, "until")}, "absent", "absent_through")
            .groupBy("company_id", "since", "until").agg(F.sum(F.col("absent_through") - F.col("absent")).alias("absent")))


def colleagues_over_time(periods: DataFrame) -> DataFrame:
    """Each period with an employer, and how many others worked there at some time during it.

    ``periods`` holds graduate_id, company_id, started_at and ended_at; those of one graduate
    don't overlap. A missing start or end is open. Periods without an employer are left out.
    """
    employed = materialized(periods.where("company_id IS NOT NULL").select(
        "graduate_id", "company_id", "started_at", "ended_at",
        F.coalesce(F.unix_micros("started_at"), F.lit(_EVER_SINCE)).alias("since"),
        F.coalesce(F.unix_micros("ended_at"), F.lit(_STILL)).alias("until")), "employed-periods")
    spans = materialized(employed.groupBy("company_id", "since", "until").agg(F.count("*").alias("people")), "employed-spans")
    none = F.lit(0).cast("bigint")
    instants = (spans.select("company_id", F.col("since").alias("at"), F.col("people").alias("starts"), none.alias("ends"))
                .unionByName(spans.select("company_id", F.col("until").alias("at"), none.alias("starts"), F.col("people").alias("ends")))
                .groupBy("company_id", "at").agg(F.sum("starts").alias("starts"), F.sum("ends").alias("ends"), F.lit(1).cast("bigint").alias("instants")))
    totals = materialized(running_totals(instants, ["company_id"], "at", ["starts", "ends", "instants"])
                          .select("company_id", "at", (F.col("starts_through") - F.col("starts")).alias("started"),
                                  F.col("ends_through").alias("ended"), F.col("instants_through").alias("nth")), "employer-instants")
    spans = _looked_up(spans, totals, {"company_id": "company_id", "since": "at"}, "ended", "nth")
    spans = materialized(_looked_up(spans, totals, {"company_id": "company_id", "until": "at"}, "started"), "span-totals")

    stints = employed.select(F.struct("graduate_id", "company_id").alias("stint"), "since", "until",
                             F.expr(f"since div {_MONTH_MICROS}").alias("part"))
    absences = (with_neighbour(stints, "stint", "since", "part", "since", "next", following=True).where("next IS NOT NULL")
                .groupBy("stint.company_id", F.col("until").alias("left"), F.col("next.since").alias("until")).agg(F.count("*").alias("absent")))
    absences = materialized(_looked_up(absences, totals, {"company_id": "company_id", "left": "at"}, "nth"), "absences")
    inside = _absences_inside(spans, absences).withColumnRenamed("absent", "inside")
    counted = materialized(spans.join(inside, ["company_id", "since", "until"], "left").select(
        "company_id", "since", "until", (F.col("started") - F.col("ended") - F.coalesce("inside", none) - 1).alias("colleagues")), "span-colleagues")
    return (_looked_up(employed, counted, {c: c for c in ("company_id", "since", "until")}, "colleagues")
            .select("graduate_id", "company_id", "started_at", "ended_at", "colleagues"))


def colleagues_over_time_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """Colleagues in every graduate's periods of employment."""
    return colleagues_over_time(employment_history_job(spark, base_dir))


COLLEAGUES_OVER_TIME_SQL = f"""{_load_ctes()}{_EMPLOYMENT_CTES}
SELECT h.graduate_id, h.company_id, h.started_at, h.ended_at, count(DISTINCT o.graduate_id) AS colleagues
FROM H h LEFT JOIN H o ON o.company_id = h.company_id AND o.graduate_id != h.graduate_id
     AND coalesce(o.started_at < h.ended_at, true) AND coalesce(h.started_at < o.ended_at, true)
WHERE h.company_id IS NOT NULL GROUP BY ALL
"""
