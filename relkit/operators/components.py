"""Connected components of a graph held as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame, functions as F

from relkit.sources.workspace import shared_folder


def _lowest(links: DataFrame) -> DataFrame:
    """The lowest neighbour of every ``high``, under a key of its own.

    Joining on ``key`` makes Spark shuffle the aggregated side again, so both sides of
    the join are plain shuffles and a node with very many links can be split.
    """
    return (links.groupBy("high").agg(F.min("low").alias("lowest"))
            .select(F.bitwise_not("high").alias("key"), "lowest"))


def connected_components(links: DataFrame, a: str = "a", b: str = "b") -> DataFrame:
    """Label every linked node with the smallest id in its component.

    ``links`` holds pairs of integer ids. Returns ``id`` and ``component`` for each id
    that has a link to another one; pairs with a null and links of a node to itself say
    nothing and are ignored. Alternates two steps until nothing changes: every node's
    higher neighbours move to its lowest neighbour, then its lower ones do. That takes a
    number of passes that grows with the logarithm of the component's size. Links are
    only ever rewritten one for one, so the table doesn't grow. Each pass is cut off by a
    reliable checkpoint.
    """
    shared_folder(links.sparkSession)  # makes sure a checkpoint folder is set
    edges = (links.select(F.greatest(a, b).cast("long").alias("high"),
                          F.least(a, b).cast("long").alias("low"))
             .where(F.col(a).isNotNull() & F.col(b).isNotNull() & (F.col("high") > F.col("low")))
             .distinct().checkpoint())
    state = None
    while True:
        both = edges.unionByName(edges.select(F.col("low").alias("high"),
                                              F.col("high").alias("low")))
        up = (both.join(_lowest(both), F.expr("~high = key"))
              .where("low > high")
              .select(F.col("low").alias("high"), F.least("lowest", "high").alias("low"))
              .distinct())
        down = (up.join(_lowest(up), F.expr("~high = key"))
                .select(F.explode(F.array(
                    F.struct(F.col("high"), F.col("lowest").alias("low")),
                    F.struct(F.col("low").alias("high"), F.col("lowest").alias("low")),
                )).alias("link"))
                .select("link.high", "link.low").where("high > low").distinct())
        edges = down.checkpoint()
        now = edges.agg(F.count("*"), F.sum(F.xxhash64("high", "low").cast("decimal(38,0)"))).first()
        if now == state:
            return edges.select(F.col("high").alias("id"), F.col("low").alias("component")).unionByName(
                edges.select(F.col("low").alias("id"), F.col("low").alias("component")).distinct())
        state = now
