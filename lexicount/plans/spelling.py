"""Corrections for misspelt words: rare words that one typing slip turns into a far more frequent one.

A slip inserts, deletes or replaces one character, or swaps two neighbouring ones.  No
pairs of words are compared.  Each word is written down once per place where a slip can
have happened, with that place left open; all words that share such a form are one slip
apart, so the most frequent of them is the only one that matters to the others.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from lexicount.functions import folded_words
from lexicount.plans.text_lines import lines
from lexicount.session import written

# The forms of a word take space that grows with the square of its length.
LONG_WORD = 48


def _forms(word: Column) -> Column:
    """``(form, side, other)``: words of a form's side ``other`` are one slip from those of its ``side``.

    Words hold no spaces: one stands for a replaced character, two for a swapped pair.
    """
    form = lambda text, side, other: F.struct(text.alias("form"), F.lit(side).alias("side"), F.lit(other).alias("other"))
    places = F.sequence(F.lit(1), F.char_length(word))
    before = lambda at: F.substring(word, F.lit(1), at - 1)
    after = lambda at: F.substring(word, at + 1, F.char_length(word))
    char = lambda at: F.substring(word, at, F.lit(1))
    swapped = lambda at: F.concat(
        before(at), F.lit("  "), F.least(char(at), char(at + 1)), F.greatest(char(at), char(at + 1)), after(at + 1))
    return F.concat(
        F.array(form(word, 0, 1)),
        F.transform(places, lambda at: form(F.concat(before(at), after(at)), 1, 0)),
        F.transform(places, lambda at: form(F.concat(before(at), F.lit(" "), after(at)), 1, 1)),
        F.transform(F.filter(places, lambda at: at < F.char_length(word)), lambda at: form(swapped(at), 1, 1)))


def _one_slip(a: Column, b: Column, at: Column) -> Column:
    """Whether one slip turns ``a`` into ``b``, words that first differ in character ``at``."""
    rest = lambda word, skipped: F.substring(word, at + skipped, F.char_length(word))
    swapped = F.concat(F.substring(a, at + 1, F.lit(1)), F.substring(a, at, F.lit(1)), rest(a, 2))
    return ((rest(a, 1) == rest(b, 1)) | (rest(a, 0) == rest(b, 1)) | (rest(a, 1) == rest(b, 0)) | (swapped == rest(b, 0)))


def correct_spelling(counts: DataFrame, ratio: float = 100) -> DataFrame:
    """Corrections among counted words: ``(word, cnt, suggestion, suggestion_cnt)`` from ``(word, cnt)``.

    ``suggestion`` is the most frequent word that is one slip away, on equal counts the first by
    UTF-8 bytes, if it has at least ``ratio`` times the word's count; words without one are left out.
    Words are distinct and hold no spaces.  A form is shared by no more words than
    there are characters to fill its open place.
    """
    if ratio <= 1:
        raise ValueError("ratio must be above 1")
    ranked = counts.select("word", "cnt", F.struct((-F.col("cnt")).alias("order"), "word").alias("rank"))
    length = F.char_length("word")

    forms = ranked.where(length <= LONG_WORD + 1).select("word", "cnt", "rank", F.inline(_forms(F.col("word"))))
    same_form = Window.partitionBy("form")
    best = lambda side: F.min(F.when(F.col("side") == side, F.col("rank"))).over(same_form)
    near = forms.where("form != ''").select(
        "word", "cnt", F.when(F.col("other") == 0, best(0)).otherwise(best(1)).alias("best"))

    # One slip leaves the first or the last characters of a long word as they are.
    half = LONG_WORD // 2 - 1
    ends = F.array(F.concat(F.lit("<"), F.left("word", F.lit(half))), F.concat(F.lit(">"), F.right("word", F.lit(half))))
    long = ranked.where(length >= LONG_WORD).withColumn("end", F.explode(ends))
    frequent = long.where(F.col("cnt") >= ratio).select("end", F.col("word").alias("better"), F.col("rank").alias("best"))
    same = F.zip_with(F.split("word", ""), F.split("better", ""), lambda a, b: a.eqNullSafe(b))
    far = (
        long.join(frequent, "end").where(-F.col("best.order") >= F.col("cnt") * ratio)
        .withColumn("at", F.array_position(same, False).cast("int"))
        .where(_one_slip(F.col("word"), F.col("better"), F.col("at"))))

    found = near.union(far.select("word", "cnt", "best")).where(-F.col("best.order") >= F.col("cnt") * ratio)
    return found.groupBy("word", "cnt").agg(F.min("best").alias("best")).select(
        "word", "cnt", F.col("best.word").alias("suggestion"), (-F.col("best.order")).alias("suggestion_cnt"))


def spelling_corrections(spark: SparkSession, tables_dir: str, ratio: float = 100) -> DataFrame:
    """Corrections for the rare words of ``text_lines``: ``(word, cnt, suggestion, suggestion_cnt)``.

    Words are counted without case and outer punctuation; those with anything but letters and marks are left out.
    """
    words = lines(spark, tables_dir, "text").select(F.explode(folded_words("text")).alias("word"))
    counts = words.groupBy("word").agg(F.count(F.lit(1)).alias("cnt")).where(F.col("word").rlike(r"^[\p{L}\p{M}]+\z"))
    return correct_spelling(written(counts, "folded-words"), ratio)
