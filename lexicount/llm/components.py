"""Connected components of a graph whose links are a table: union-find over shuffles."""

from __future__ import annotations

from pyspark.sql import DataFrame, functions as F

from lexicount.llm.tables import settled


def _toward_smallest(links: DataFrame) -> DataFrame:
    """Both directions of ``links`` with the smallest neighbour (or itself) of each ``a``."""
    both = links.union(links.select("b", "a"))
    least = both.groupBy("a").agg(F.least(F.min("b"), F.col("a")).alias("least"))
    return both.join(least, "a")


def connected_components(links: DataFrame) -> DataFrame:
    """``(node, root)`` for every linked node, ``root`` being its component's smallest node.

    ``links`` has two columns, the ends of each link.  Every round hangs each
    node's larger neighbours, then its smaller ones, below the smallest node it
    knows; the rounds needed grow with the logarithm of a component's size.
    The table shrinks to one row per node.  Nothing but two sums reaches the
    driver, and a node with many links is split like any skewed join key.
    """
    a, b = links.columns
    stars = settled(
        links.filter(F.col(a) != F.col(b)).select(
            F.greatest(a, b).alias("a"), F.least(a, b).alias("b")).distinct(), "links")
    known = None
    while True:
        larger = _toward_smallest(stars).filter("b > a").select(F.col("b").alias("a"), F.col("least").alias("b"))
        # The node that is its own smallest needs no link to itself.
        larger = larger.filter("a != b").distinct()
        least = larger.groupBy("a").agg(F.min("b").alias("least"))
        smaller = larger.join(least, "a").filter("b != least").select(F.col("b").alias("a"), F.col("least").alias("b"))
        stars = settled(smaller.union(least).distinct(), "links")
        seen = stars.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if seen == known:
            return stars.select(F.col("a").alias("node"), F.col("b").alias("root")).union(
                stars.select("b", "b").distinct())
        known = seen
