"""Connected components of links too many for one machine."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from logloom.llm.storage import saved


def components(links: DataFrame, max_rounds: int = 64) -> DataFrame:
    """Label every node of an undirected graph with the smallest node it can reach.

    ``links`` has columns a and b.  Returns node and component for each node
    that has a link to another.  The large-star and small-star steps of Kiveris
    et al. (2014) alternate until only stars are left, which takes about the
    logarithm of the longest path.  Links of a hub are joined to its minimum,
    so adaptive execution can split them.
    """
    links = saved(links.where("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
                  .distinct(), "links")
    for _ in range(max_rounds):
        if _only_stars(links):
            break
        both = links.unionByName(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
        least = both.groupBy("a").agg(F.min("b").alias("m")).select("a", F.least("a", "m").alias("m"))
        larger = (both.where("b > a").join(least, "a").where("b <> m")
                  .select(F.col("b").alias("a"), F.col("m").alias("b")).distinct())
        least = larger.groupBy("a").agg(F.min("b").alias("m"))
        smaller = larger.join(least, "a").where("b <> m").select(F.col("b").alias("a"), F.col("m").alias("b"))
        links = saved(smaller.unionByName(least.select("a", F.col("m").alias("b"))).distinct(), "links")
    # Every link now leads from a node to its component.
    stars = links.select(F.col("a").alias("node"), F.col("b").alias("component"))
    centres = links.select(F.col("b").alias("node"), F.col("b").alias("component")).distinct()
    return stars.unionByName(centres)


def _only_stars(links: DataFrame) -> bool:
    """Whether every node either has one link, to a smaller node, or is only linked to by larger ones."""
    ends = (links.select(F.col("a").alias("node"), F.lit(1).alias("up"), F.lit(0).alias("down"))
            .unionByName(links.select(F.col("b").alias("node"), F.lit(0).alias("up"), F.lit(1).alias("down"))))
    return ends.groupBy("node").agg(F.sum("up").alias("up"), F.max("down").alias("down")).where("up + down > 1").isEmpty()
