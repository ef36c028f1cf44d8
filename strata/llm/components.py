"""Connected components of a graph whose links are rows."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from strata.llm.tables import stage


def connected_components(links: DataFrame) -> DataFrame:
    """Label every node of the links (a, b) with a node of its component.

    Returns ``node`` and ``root``; nodes without links don't occur. In each
    round every node joins the neighbour with the smallest hash, itself
    included, and the links between the chosen nodes form the next, smaller
    graph. Hashing keeps long chains from shrinking by one node at a time.
    Links and labels stay in tables throughout.
    """
    links = stage(links.filter("a <> b").select("a", "b"), "links")
    rounds = []
    while not links.isEmpty():
        both = links.union(links.select("b", "a")).toDF("node", "other")
        best = both.groupBy("node").agg(F.min(F.struct(F.xxhash64("other").alias("h"), F.col("other").alias("n"))).alias("m"))
        own = F.struct(F.xxhash64("node").alias("h"), F.col("node").alias("n"))
        chosen = stage(best.select("node", F.least("m", own)["n"].alias("root")), "chosen-nodes")
        rounds.append(chosen)
        left = chosen.select(F.col("node").alias("a"), F.col("root").alias("_a"))
        right = chosen.select(F.col("node").alias("b"), F.col("root").alias("_b"))
        joined = links.join(left, "a").join(right, "b").filter("_a <> _b")
        links = stage(joined.select(F.least("_a", "_b").alias("a"), F.greatest("_a", "_b").alias("b")).distinct(), "links")
    if not rounds:
        return links.select(F.col("a").alias("node"), F.col("b").alias("root"))
    labels = rounds.pop()
    while rounds:
        later = labels.select(F.col("node").alias("root"), F.col("root").alias("_root"))
        labels = rounds.pop().join(later, "root", "left").select("node", F.coalesce("_root", "root").alias("root"))
    return labels
