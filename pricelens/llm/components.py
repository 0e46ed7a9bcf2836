"""Connected components of a graph that is too large for one machine."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pricelens.sources.tablestore import stage


def connected(links: DataFrame) -> DataFrame:
    """The smallest id that each linked id can reach: ``id``, ``component``.

    ``links`` has ids a and b; direction, repeats and loops don't matter.  Rounds
    of large-star and small-star steps turn each component into a star around its
    smallest id; their number grows with the logarithm of a component's size.
    Each step only needs the smallest neighbour of an id, which is aggregated
    before the shuffle, and is written to the shared folder.
    """
    spark = links.sparkSession
    edges = stage(spark, links.where("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct(), "links")
    before = None
    while True:
        both = edges.union(edges.select("b", "a"))
        # Large star: larger neighbours move to the smallest neighbour of their centre, or the centre itself.
        least = both.groupBy("a").agg(F.min("b").alias("least")).select("a", F.least("a", "least").alias("least"))
        large = both.where("b > a").join(least, "a").select(F.col("b").alias("a"), F.col("least").alias("b")).distinct()
        # Small star: smaller neighbours, and the centre, move to the smallest one.
        least = large.groupBy("a").agg(F.min("b").alias("least"))
        small = large.join(least, "a").select(F.explode(F.array("a", "b")).alias("x"), "least").where("x <> least").select(F.col("x").alias("a"), F.col("least").alias("b")).distinct()
        edges = stage(spark, small, "stars")
        state = edges.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if state == before:
            return edges.select(F.col("a").alias("id"), F.col("b").alias("component"))
        before = state
