"""Scalar Column expressions: tokenising, trimming, measuring and classifying words."""

from lexicount.functions.classes import (
    CONSONANT_WORDS,
    EXTRA_LONG_WORDS,
    FIRST_CHAR_CLASSES,
    LENGTH_CLASSES,
    LONG_WORDS,
    MEDIUM_WORDS,
    SHORT_WORDS,
    VOWEL_WORDS,
    class_label,
    classify_first_char,
    classify_initial,
    classify_length,
    initial_class_id,
    is_ascii_letter,
    length_class_id,
    route_category,
)
from lexicount.functions.timeparts import utc_day, utc_hour
from lexicount.functions.tokens import (
    DELIMITERS,
    TRIM_CHARS,
    WORD_PATTERN,
    ascii_initial_folding,
    first_char_lower,
    fold_word,
    folded_words,
    letter_initial,
    token_array,
    token_count,
    token_length,
    trim_token,
)

__all__ = [
    "CONSONANT_WORDS",
    "DELIMITERS",
    "EXTRA_LONG_WORDS",
    "FIRST_CHAR_CLASSES",
    "LENGTH_CLASSES",
    "LONG_WORDS",
    "MEDIUM_WORDS",
    "SHORT_WORDS",
    "TRIM_CHARS",
    "WORD_PATTERN",
    "VOWEL_WORDS",
    "class_label",
    "classify_first_char",
    "classify_initial",
    "classify_length",
    "ascii_initial_folding",
    "first_char_lower",
    "fold_word",
    "folded_words",
    "initial_class_id",
    "letter_initial",
    "is_ascii_letter",
    "length_class_id",
    "route_category",
    "token_array",
    "token_count",
    "token_length",
    "trim_token",
    "utc_day",
    "utc_hour",
]
