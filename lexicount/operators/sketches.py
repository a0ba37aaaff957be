"""Approximate word statistics: distinct-word estimates and heavy hitters."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lexicount.operators.counts import word_count
from lexicount.operators.tokenize import tokenize

# Log2 of the number of buckets of each HyperLogLog sketch.  At 2^14 buckets the
# relative standard error is about 1%, so an estimate lands well within 5% of
# the truth; a sketch never grows beyond 16 KiB, and small groups stay in the
# sketch's compact exact-list form.
DISTINCT_LG_K = 14

# Groups of tasks whose sketches are merged first.
MERGE_GROUPS = 64


def approx_distinct_words(
    df: DataFrame, text_col: str = "text", by: Sequence[str] = (), lg_k: int = DISTINCT_LG_K
) -> DataFrame:
    """Estimated number of distinct raw words, overall or per ``by`` columns.

    A HyperLogLog sketch (Spark's ``hll_sketch_agg``) per group is built
    map-side and merged in two rounds, first per group of tasks, so memory stays bounded however
    large or skewed a group is, and repeated rows cannot change an estimate.
    Without ``by`` the result is exactly one row, 0 for an input with no
    words.  Returns ``(*by, n_words)`` with ``n_words`` a DOUBLE.
    """
    tokens = tokenize(df, text_col, keep=by)
    merged = (
        tokens.withColumn("_tasks", F.pmod(F.spark_partition_id(), F.lit(MERGE_GROUPS)))
        .groupBy(*by, "_tasks").agg(F.hll_sketch_agg("word", lg_k).alias("_sketch"))
    )
    estimate = F.hll_sketch_estimate(F.hll_union_agg("_sketch")).cast("double")
    return merged.groupBy(*by).agg(F.coalesce(estimate, F.lit(0.0)).alias("n_words"))


def heavy_hitters(df: DataFrame, share: float = 0.005, text_col: str = "text") -> DataFrame:
    """Words holding at least ``share`` of all word occurrences, with their counts.

    The counts are exact, which meets any error bound asked of an approximate
    answer.  The total is a scalar subquery over the same word counts, so the
    shuffle of the counts is planned once and reused for both.  Returns
    ``(word, cnt)`` with ``cnt`` a DOUBLE.
    """
    if not 0 < share <= 1:
        raise ValueError(f"share must be in (0, 1], got {share}")
    counts = word_count(df, text_col)
    total = counts.select(F.sum("cnt")).scalar()
    # Decimal arithmetic, so a word holding exactly ``share`` of the total is kept.
    threshold = F.lit(str(share)).cast("decimal(20,18)") * total.cast("decimal(20,0)")
    hot = counts.where(F.col("cnt").cast("decimal(20,0)") >= threshold)
    return hot.select("word", F.col("cnt").cast("double").alias("cnt"))
