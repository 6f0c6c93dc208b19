"""Recognise people who are registered under several graduate ids."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from relkit.operators.components import connected_components
from relkit.plans.analytics import accepted
from relkit.sources.tables import LOAD_ORDER, read_raw_tables
from relkit.sources.workspace import materialized

_UPPER, _LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


def _turkish_lower(text: Column) -> Column:
    return F.lower(F.translate(text, "Iİ", "ıi"))


def _one_less(name: Column) -> Column:
    """A name and all it becomes without one of its letters. Two names that differ by one letter
    have one of these in common."""
    shorter = F.transform(F.sequence(F.lit(1), F.length(name)),
                          lambda at: F.concat(F.substr(name, F.lit(1), at - 1), F.substr(name, at + 1)))
    return F.array_distinct(F.concat(F.array(name), shorter))


def graduates_by_person(graduates: DataFrame) -> DataFrame:
    """Give every graduate a ``person_id``, the smallest graduate id of the same person.

    Two graduates are the same person if they share a phone or an e-mail and their full names
    are equal or differ by one letter; so are all that are linked through others. Equal names of one
    contact are joined first, and of different ones only those are compared that are equal but for a
    letter each. So a phone that thousands share is no more work than as many phones.
    """
    name = F.concat_ws(" ", *(F.nullif(F.trim(c), F.lit("")) for c in ("first_name", "last_name")))
    named = graduates.where("trim(first_name) != '' AND trim(last_name) != ''").select("graduate_id", _turkish_lower(name).alias("name"), F.explode(F.array(*(
        F.concat(F.lit(f"{kind}:"), F.nullif(F.translate(F.trim(kind), _UPPER, _LOWER), F.lit(""))) for kind in ("phone", "email")))).alias("contact"))
    named = materialized(named.where("contact IS NOT NULL"), "named-contacts")
    first = materialized(named.groupBy("contact", "name").agg(F.min("graduate_id").alias("a")), "contact-names")
    equal = named.join(first, ["contact", "name"]).select("a", F.col("graduate_id").alias("b"))
    near = first.select("contact", "name", "a", F.explode(_one_less(F.col("name"))).alias("less"))
    other = near.select("contact", "less", F.col("name").alias("other"), F.col("a").alias("b"))
    alike = near.join(other, ["contact", "less"]).where("name < other").where(F.levenshtein("name", "other", 1) == 1).select("a", "b")
    persons = connected_components(equal.unionByName(alike).where("a != b").distinct())
    return (graduates.select("graduate_id").join(persons, F.col("graduate_id") == F.col("id"), "left")
            .select("graduate_id", F.coalesce("component", "graduate_id").alias("person_id")))


def graduates_by_person_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every accepted graduate with the person behind it."""
    return graduates_by_person(accepted(read_raw_tables(spark, base_dir, LOAD_ORDER), ["graduates"])["graduates"])
