"""Grouped word counts: by word, by length class, by initial, by any key.

Every count here is a ``groupBy(...).agg(count)`` or ``sum``; Spark plans a
partial aggregate before the shuffle, so a hot word or key is collapsed to one
row per task before anything crosses the network, and the shuffle carries at
most (distinct keys x tasks) rows.  Counts are 64-bit.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from lexicount.functions import (
    FIRST_CHAR_CLASSES,
    LENGTH_CLASSES,
    class_label,
    route_category,
    token_array,
    token_count,
)
from lexicount.operators.tokenize import first_char_classes, length_classes, tokenize


def count_by_key(df: DataFrame, *keys: str | Column, cnt_col: str = "cnt") -> DataFrame:
    """Number of rows per key: one per occurrence, summed per key (64-bit)."""
    return df.groupBy(*keys).agg(F.count(F.lit(1)).alias(cnt_col))


def word_count(df: DataFrame, text_col: str = "text", by: Sequence[str] = ()) -> DataFrame:
    """Occurrences of each raw word of ``df[text_col]``, optionally per ``by`` columns.

    Returns ``(*by, word, cnt)``.  ``The``, ``the`` and ``the,`` are three
    words; a word of control characters only is a word too.
    """
    return count_by_key(tokenize(df, text_col, keep=by), *by, "word")


def tokens_per_key(df: DataFrame, key: str, text_col: str = "text") -> DataFrame:
    """Number of word occurrences in the rows of each ``key`` value.

    Each row's words are counted by matching them in place, without building
    word arrays or exploding words into rows.  Keys whose rows hold no word
    have no row.
    """
    per_key = df.groupBy(key).agg(F.sum(token_count(text_col)).alias("cnt"))
    return per_key.where(F.col("cnt") > 0)


def count_classes(
    classed: DataFrame, labels: tuple[str, ...], by: Sequence[str] = ()
) -> DataFrame:
    """Rows per ``(*by, class)`` from a ``class_id`` column; rows without a class are left out.

    Rows are counted per integer ``class_id`` (Spark's fast hash map for
    primitive keys), and the label, position ``class_id`` of ``labels``, is
    attached to the few aggregated rows.  Unclassified rows fall into a null
    group that is dropped after the aggregation, by its count of zero non-null
    ids: a filter on the class itself would be pushed below the aggregation
    by Catalyst and evaluate the classifier a second time for every word.
    """
    counts = classed.groupBy(*by, "class_id").agg(F.count("class_id").alias("cnt"))
    kept = counts.where(F.col("cnt") > 0)
    return kept.select(*by, class_label("class_id", labels).alias("category"), "cnt")


def count_by_length(df: DataFrame, text_col: str = "text", by: Sequence[str] = ()) -> DataFrame:
    """Word occurrences per length class, optionally per ``by`` columns.

    Returns ``(*by, category, cnt)``; a class with no words has no row, and
    words that trim to nothing are not counted.
    """
    classed = length_classes(tokenize(df, text_col, keep=by), keep=by)
    return count_classes(classed, LENGTH_CLASSES, by)


def count_by_first_char(df: DataFrame, text_col: str = "text", by: Sequence[str] = ()) -> DataFrame:
    """Vowel- and consonant-initial word occurrences, optionally per ``by`` columns.

    Returns ``(*by, category, cnt)``.  Words whose initial is not a letter a-z
    after trimming and lower-casing are not counted, so the two classes can sum
    to less than the number of words.
    """
    classed = first_char_classes(tokenize(df, text_col, keep=by), keep=by)
    return count_classes(classed, FIRST_CHAR_CLASSES, by)


def count_by_length_partitioned(
    df: DataFrame, text_col: str = "text", num_shards: int = 2
) -> DataFrame:
    """Length-class counts tagged with their fixed output shard.

    Returns ``(shard, category, cnt)``: short and extra long words in shard 0,
    medium and long words in shard ``1 % num_shards``.
    """
    counts = count_by_length(df, text_col)
    return counts.select(
        route_category("category", num_shards).alias("shard"), "category", "cnt"
    )


def partial_word_counts(df: DataFrame, part_col: str, text_col: str = "text") -> DataFrame:
    """Word counts per slice of the input, the partial counts a later merge sums.

    ``part_col`` names the slice: a file path, a source, a batch.  Returns
    ``(part_col, word, cnt)``.
    """
    return word_count(df, text_col, by=[part_col])


def checked_sum(value: str | Column, what: str = "count") -> Column:
    """Sum of a 64-bit column that fails the job instead of wrapping on overflow."""
    total = F.try_sum(value)
    return F.when(
        total.isNull() & (F.count(value) > 0),
        F.raise_error(F.lit(f"{what} total exceeds the 64-bit range")),
    ).otherwise(total.cast("bigint"))


def merge_counts(df: DataFrame, key: str = "word", cnt_col: str = "cnt") -> DataFrame:
    """Sum already-made counts per key: the combiner and the reducer in one.

    Associative and commutative, so merging merged results gives the same
    totals.  Every row counts, repeats included.  Totals are 64-bit and a total
    beyond that range fails the job.
    """
    return df.groupBy(key).agg(checked_sum(cnt_col).alias(cnt_col))


def files_per_word(df: DataFrame, path_col: str = "path", text_col: str = "text") -> DataFrame:
    """For each word, the number of distinct paths whose rows hold it and its total count.

    Returns ``(word, n_paths, cnt)``.  Planned as one distinct aggregate:
    (word, path) pairs are collapsed map-side and shuffled by the pair, then
    the per-pair rows are counted per word after a second, smaller shuffle.
    No word's paths are ever gathered into one set, so a word found in every
    file costs no more memory than any other.
    """
    tokens = tokenize(df, text_col, keep=[path_col])
    return tokens.groupBy("word").agg(
        F.count_distinct(path_col).alias("n_paths"), F.count(F.lit(1)).alias("cnt")
    )


def top_words(df: DataFrame, k: int = 100, text_col: str = "text") -> DataFrame:
    """The ``k`` most frequent raw words, ranked 1 to ``k``.

    Ordered by count descending, then by the UTF-8 bytes of the word.  Each task
    keeps only its best ``k`` rows before the final merge, so no more than
    ``k`` rows per task ever leave the aggregation.
    """
    if k < 1:
        raise ValueError(f"k must be at least 1, got {k}")
    order = [F.col("cnt").desc(), F.col("word").asc()]
    best = word_count(df, text_col).orderBy(*order).limit(k)
    ranked = best.withColumn("rank", F.row_number().over(Window.orderBy(*order)).cast("int"))
    return ranked.select("rank", "word", "cnt")


def top_words_per_key(df: DataFrame, key: str, k: int = 10, text_col: str = "text") -> DataFrame:
    """The ``k`` most frequent words of each ``key`` value, ranked within it.

    Returns ``(key, rank, word, cnt)``, ordered inside each key by count
    descending, then by word bytes.  Each task keeps at most ``k`` words of a key
    before the ranking's shuffle, so a hot key costs no more than any other.
    """
    if k < 1:
        raise ValueError(f"k must be at least 1, got {k}")
    rank = F.row_number().over(Window.partitionBy(key).orderBy(F.col("cnt").desc(), F.col("word").asc()))
    ranked = word_count(df, text_col, by=[key]).withColumn("rank", rank.cast("int"))
    return ranked.where(F.col("rank") <= k).select(key, "rank", "word", "cnt")


def corpus_summary(df: DataFrame, text_col: str = "text") -> DataFrame:
    """One row: lines, lines without words, word occurrences and distinct words.

    Lines without words explode to a single null word (``posexplode_outer``),
    so every figure comes out of one aggregate with a single distinct count,
    which Spark plans as a map-side de-duplication and one shuffle by word.
    Also one row, of zeros, for an empty input.
    """
    exploded = df.select(F.posexplode_outer(token_array(text_col)).alias("pos", "word"))
    return exploded.agg(
        F.count(F.when(F.col("pos").isNull() | (F.col("pos") == 0), 1)).alias("n_lines"),
        F.count(F.when(F.col("pos").isNull(), 1)).alias("n_blank"),
        F.count("word").alias("n_tokens"),
        F.count_distinct("word").alias("n_words"),
    )
