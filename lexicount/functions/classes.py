"""Word classes and output routing, as Column expressions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from lexicount.functions.tokens import ascii_initial_folding

# Length classes, by the length of the trimmed word in UTF-16 code units:
# 1-4, 5-7, 8-10 and over 10.  A word of length 0 has no class.
SHORT_WORDS = "Short Words"
MEDIUM_WORDS = "Medium Words"
LONG_WORDS = "Long Words"
EXTRA_LONG_WORDS = "Extra Long Words"
LENGTH_CLASSES = (SHORT_WORDS, MEDIUM_WORDS, LONG_WORDS, EXTRA_LONG_WORDS)

# Initial classes, by the lower-cased first character of the trimmed word:
# a, e, i, o, u are vowels; every other letter a-z, y included, a consonant.
VOWEL_WORDS = "Vowel Words"
CONSONANT_WORDS = "Consonant Words"
FIRST_CHAR_CLASSES = (VOWEL_WORDS, CONSONANT_WORDS)
VOWELS = ("a", "e", "i", "o", "u")

# Classes sent to output shard 0 by the routed length count; every other class
# goes to shard 1 modulo the number of shards.
SHARD_ZERO_CLASSES = (SHORT_WORDS, EXTRA_LONG_WORDS)


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def length_class_id(length: Column | str) -> Column:
    """Position (1-4) of a length's class in :data:`LENGTH_CLASSES`; null for length 0.

    Counting by this integer instead of the label lets Spark aggregate with
    its fast hash map for primitive keys; the label is attached afterwards.
    """
    n = _col(length)
    return F.when(n > 10, 4).when(n >= 8, 3).when(n >= 5, 2).when(n >= 1, 1)


def class_label(class_id: Column | str, labels: tuple[str, ...]) -> Column:
    """The label at 1-based position ``class_id`` of ``labels``; null for null or out of range."""
    c = _col(class_id)
    label = F.when(c == 1, F.lit(labels[0]))
    for position, text in enumerate(labels[1:], start=2):
        label = label.when(c == position, F.lit(text))
    return label


def classify_length(length: Column | str) -> Column:
    """Length class of a word of the given length; null for length 0."""
    n = _col(length)
    return (
        F.when(n > 10, F.lit(EXTRA_LONG_WORDS))
        .when(n >= 8, F.lit(LONG_WORDS))
        .when(n >= 5, F.lit(MEDIUM_WORDS))
        .when(n >= 1, F.lit(SHORT_WORDS))
    )


def is_ascii_letter(initial: Column | str) -> Column:
    """True when the lower-cased initial is one of a-z; false or null otherwise."""
    c = _col(initial)
    return (c >= F.lit("a")) & (c <= F.lit("z"))


def classify_first_char(initial: Column | str) -> Column:
    """Vowel or consonant class of a lower-cased initial; null for anything else.

    Digits, quotes, accented letters and a missing initial have no class.
    """
    c = _col(initial)
    return (
        F.when(c.isin(*VOWELS), F.lit(VOWEL_WORDS))
        .when(is_ascii_letter(c), F.lit(CONSONANT_WORDS))
    )


def initial_class_id(trimmed: Column | str) -> Column:
    """Position (1 vowel, 2 consonant) of a trimmed word's class in :data:`FIRST_CHAR_CLASSES`.

    Null when the initial is not a letter a-z after lower-casing.  Equal to
    classifying :func:`~lexicount.functions.tokens.first_char_lower`, but it
    only compares the first character (a view into the word) with the
    characters whose locale-independent lower case is a letter a-z, as listed
    by :func:`~lexicount.functions.tokens.ascii_initial_folding`: a-z, A-Z,
    U+0130 (``i``, a vowel) and U+212A (``k``, a consonant).  No case mapping
    runs per word.
    """
    first = F.substring(_col(trimmed), 1, 1)
    sources, targets = ascii_initial_folding()
    vowel_forms = list(VOWELS) + [s for s, t in zip(sources, targets) if t in VOWELS]
    other_forms = [s for s, t in zip(sources, targets) if t not in VOWELS and not "A" <= s <= "Z"]
    lower = (first >= F.lit("a")) & (first <= F.lit("z"))
    upper = (first >= F.lit("A")) & (first <= F.lit("Z"))
    return F.when(first.isin(*vowel_forms), 1).when(lower | upper | first.isin(*other_forms), 2)


def classify_initial(trimmed: Column | str) -> Column:
    """Vowel or consonant class of a trimmed word, straight from its first character."""
    return class_label(initial_class_id(trimmed), FIRST_CHAR_CLASSES)


def route_category(category: Column | str, num_shards: int = 2) -> Column:
    """Output shard of a length class, as an INT.

    Short and extra long words go to shard 0; every other class to shard
    ``1 % num_shards``, so one shard takes everything and shards from 2 up stay
    empty.  Only the key decides, never the count.
    """
    if num_shards < 1:
        raise ValueError(f"num_shards must be at least 1, got {num_shards}")
    c = _col(category)
    return (
        F.when(c.isin(*SHARD_ZERO_CLASSES), F.lit(0))
        .otherwise(F.lit(1 % num_shards))
        .cast("int")
    )
