"""Turn text rows into word rows, and word rows into measured or classified rows."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lexicount.functions import (
    classify_first_char,
    classify_length,
    first_char_lower,
    initial_class_id,
    length_class_id,
    token_array,
    token_length,
    trim_token,
)


def tokenize(
    df: DataFrame,
    text_col: str = "text",
    keep: Sequence[str] = (),
    word_col: str = "word",
) -> DataFrame:
    """One row per word occurrence of ``df[text_col]``, with the ``keep`` columns.

    Words are raw tokens: case, punctuation, digits and control characters are
    kept and nothing is trimmed.  Null, empty and blank text yield no rows.  The
    explode runs in the same code-generated stage as the scan, so no word row
    is materialised before the aggregation that usually follows.
    """
    return df.select(*keep, F.explode(token_array(text_col)).alias(word_col))


def length_classes(
    tokens: DataFrame, word_col: str = "word", keep: Sequence[str] = ()
) -> DataFrame:
    """Rows of ``keep`` plus ``class_id``, the position of each word's length class.

    1-4 for short, medium, long and extra long (:data:`LENGTH_CLASSES`); null
    for a word that trims to nothing.
    """
    # One projection per step: each step's value is referenced several times
    # by the next, so Catalyst keeps the steps apart and every value is
    # computed once per word.
    trimmed = tokens.select(*keep, trim_token(word_col).alias("_trimmed"))
    measured = trimmed.select(*keep, token_length("_trimmed").alias("_len"))
    return measured.select(*keep, length_class_id("_len").alias("class_id"))


def first_char_classes(
    tokens: DataFrame, word_col: str = "word", keep: Sequence[str] = ()
) -> DataFrame:
    """Rows of ``keep`` plus ``class_id``: 1 for a vowel word, 2 for a consonant word.

    The class comes from the first character of the trimmed word, lower-cased
    without regard to the machine's locale; words starting with a digit,
    quote, accented letter or nothing at all get a null class.
    """
    return tokens.select(*keep, initial_class_id(trim_token(word_col)).alias("class_id"))


def filter_classifiable(
    tokens: DataFrame, scheme: str = "first_char", word_col: str = "word"
) -> DataFrame:
    """Keep only the word rows that the given class scheme can classify.

    ``scheme="first_char"`` keeps words whose trimmed, lower-cased initial is a
    letter a-z; ``scheme="length"`` keeps words whose trimmed form is not empty.
    All columns of ``tokens`` are kept unchanged.
    """
    trimmed = trim_token(word_col)
    if scheme == "first_char":
        return tokens.where(initial_class_id(trimmed).isNotNull())
    if scheme == "length":
        return tokens.where(F.octet_length(trimmed) > 0)
    raise ValueError(f"unknown class scheme {scheme!r}; use 'first_char' or 'length'")


def classify_words(words: DataFrame, word_col: str = "word") -> DataFrame:
    """Add ``trimmed``, ``len``, ``initial``, ``len_class`` and ``first_class``.

    Meant for a column of distinct words: each column is one of the scalar
    functions of :mod:`lexicount.functions` applied to ``word_col``.
    """
    trimmed = trim_token(word_col)
    with_parts = words.select(
        "*",
        trimmed.alias("trimmed"),
        token_length(trimmed).alias("len"),
        first_char_lower(trimmed).alias("initial"),
    )
    return with_parts.select(
        "*",
        classify_length("len").alias("len_class"),
        classify_first_char("initial").alias("first_class"),
    )
