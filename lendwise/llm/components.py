"""Connected components of a graph whose links are rows."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def _to_smallest(links: DataFrame, larger_only: bool) -> DataFrame:
    """Links each node's neighbours to the smallest node among them and itself.

    With ``larger_only`` only neighbours above the node move; otherwise only
    those below it, and the node.  Neither can split or join components.
    """
    if larger_only:
        near = links.unionByName(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
        least = near.groupBy("b").agg(F.min("a").alias("_m")).select(F.col("b").alias("_n"), F.least("_m", "b").alias("_least"))
        moved = near.where("a > b").join(least, F.col("b") == F.col("_n")).select("a", F.col("_least").alias("b"))
    else:
        least = links.groupBy("a").agg(F.min("b").alias("_least"))
        moved = links.join(least.withColumnRenamed("a", "_n"), F.col("a") == F.col("_n")).select(
            F.col("b").alias("a"), F.col("_least").alias("b")).unionByName(least.select("a", F.col("_least").alias("b")))
    return moved.where("a > b").distinct()


def smallest_reachable(links: DataFrame) -> DataFrame:
    """Rows (node, component) for all nodes of ``links`` (a, b: numbers) but each component's smallest.

    Alternates two steps until every node is linked to its component's smallest
    node alone, which takes about as many rounds as the longest path has binary
    digits.  Each round is checkpointed.
    """
    stars = links.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).where("a > b").distinct().checkpoint()
    before = None
    while True:
        state = stars.agg(F.count(F.lit(1)), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if state == before or not state[0]:
            return stars.select(F.col("a").alias("node"), F.col("b").alias("component"))
        before, stars = state, _to_smallest(_to_smallest(stars, True), False).checkpoint()
