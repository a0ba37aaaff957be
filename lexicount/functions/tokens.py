"""Column expressions that split text into words and measure each word.

Every function here takes and returns a :class:`pyspark.sql.Column` built only
from Spark's built-in expressions, so it runs inside whole-stage code
generation on the executors and never calls back into Python.
"""

from __future__ import annotations

import functools
import string

from pyspark.sql import Column
from pyspark.sql import functions as F

# Characters that separate words: space, tab, line feed, carriage return and
# form feed.  Vertical tab, no-break space, U+2028 and every other character
# stay inside a word.
DELIMITERS = " \t\n\r\f"

# Characters removed from both ends of a word before it is measured or
# classified: every code point from U+0000 to U+0020 (controls and space).
TRIM_CHARS = "".join(chr(code) for code in range(0x21))

_UPPER_ASCII = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
_LOWER_ASCII = "abcdefghijklmnopqrstuvwxyz"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


# A word: a maximal run of characters other than the delimiters above.
WORD_PATTERN = "[^" + DELIMITERS + "]+"


def token_array(text: Column | str) -> Column:
    """The words of ``text`` as an array, in order.

    A word is a maximal run of characters other than :data:`DELIMITERS`; runs of
    delimiters never yield empty words.  Null text gives a null array, which
    explodes to no rows.  The pattern is a literal, so each task compiles it
    once; matching runs directly yields the words without empty pieces to
    filter out.
    """
    return F.regexp_extract_all(_col(text), F.lit(WORD_PATTERN), 0)


def token_count(text: Column | str) -> Column:
    """Number of words in ``text``; 0 for null or blank text.

    Counts the matches without building the array of words.
    """
    return F.coalesce(F.regexp_count(_col(text), F.lit(WORD_PATTERN)), F.lit(0))


def trim_token(word: Column | str) -> Column:
    """``word`` without characters U+0000 to U+0020 at either end.

    Unlike ``F.trim`` this also removes control characters, and unlike a
    regular expression with ``$`` it never touches a final U+2028.  Most words
    need no trimming, and looking at their first and last characters (views
    into the word, no copy) is far cheaper than ``btrim``'s character-by-
    character copy, so ``btrim`` only runs on words that start or end with
    such a character.
    """
    w = _col(word)
    below_bang = F.lit("!")
    needs_trim = (F.substring(w, 1, 1) < below_bang) | (F.substring(w, -1, 1) < below_bang)
    return F.when(needs_trim, F.btrim(w, F.lit(TRIM_CHARS))).otherwise(w)


def token_length(trimmed: Column | str) -> Column:
    """Length of ``trimmed`` in UTF-16 code units, as an INT.

    A character above U+FFFF counts 2, a combining accent 1; nothing is
    normalised.  ASCII-only words, the vast majority, take the cheap path where
    bytes equal characters; the rest are measured in their UTF-16 encoding.
    """
    t = _col(trimmed)
    n_bytes = F.octet_length(t)
    n_chars = F.char_length(t)
    utf16 = F.octet_length(F.encode(t, "UTF-16BE"))
    return F.when(n_bytes == n_chars, n_chars).otherwise(F.floor(utf16 / 2)).cast("int")


def first_char_lower(trimmed: Column | str) -> Column:
    """First character of ``trimmed`` after locale-independent lower-casing.

    ASCII letters are lower-cased by a fixed table.  Any other initial goes
    through Spark's ``UNICODE`` collation, whose case mapping does not follow
    the JVM's default locale: U+0130 gives ``i`` and U+212A gives ``k`` on every
    machine.  The outer ``substring`` keeps one code point, since U+0130
    lower-cases to two.  Null when ``trimmed`` is empty.
    """
    t = _col(trimmed)
    first = F.substring(t, 1, 1)
    unicode_lower = F.substring(
        F.collate(F.lower(F.collate(first, "UNICODE")), "UTF8_BINARY"), 1, 1
    )
    return (
        F.when(F.octet_length(first) == 1, F.translate(first, _UPPER_ASCII, _LOWER_ASCII))
        .when(F.octet_length(first) > 1, unicode_lower)
    )


@functools.cache
def ascii_initial_folding() -> tuple[str, str]:
    """Characters whose locale-independent lower case starts with a letter a-z, and those letters.

    Built from Unicode's case mappings by scanning every code point: A-Z, plus
    the few others that lower-case into ASCII (U+0130 to ``i``, U+212A to
    ``k``).  Returned as the two arguments of ``translate``.
    """
    sources, targets = [], []
    for start in range(0, 0x110000, 256):
        block = "".join(map(chr, range(start, start + 256)))
        if block.lower() == block:
            continue
        for char in block:
            lowered = char.lower()[:1]
            if char != lowered and lowered and lowered in string.ascii_lowercase:
                sources.append(char)
                targets.append(lowered)
    return "".join(sources), "".join(targets)


def letter_initial(trimmed: Column | str) -> Column:
    """First character of ``trimmed`` folded to a-z when its lower case is an ASCII letter.

    Agrees with :func:`first_char_lower` on whether the initial is a letter a-z
    and on which letter, but costs one ``translate`` per word instead of a
    Unicode case mapping, so it is the form used to count vowel and consonant
    words.  Any other initial is returned unchanged; empty for an empty word.
    """
    sources, targets = ascii_initial_folding()
    return F.translate(F.substring(_col(trimmed), 1, 1), sources, targets)


# Anything but letters, marks and numbers at either end of a word.  Looking behind and
# never giving back keep long runs inside a word from being tried at every character.
OUTER_PUNCTUATION = r"^[^\p{L}\p{M}\p{N}]++|(?<![^\p{L}\p{M}\p{N}])[^\p{L}\p{M}\p{N}]++\z"


def fold_word(word: Column | str) -> Column:
    """``word`` without outer punctuation, in lower case, with a final sigma like any other.

    Lower-casing uses Unicode's full mapping through a collation, which does not
    follow the JVM's locale.  Empty for a word without letters, marks and numbers.
    """
    inner = F.regexp_replace(_col(word), OUTER_PUNCTUATION, "")
    unicode_lower = F.collate(F.lower(F.collate(inner, "UNICODE")), "UTF8_BINARY")
    # ASCII has one mapping everywhere.
    return F.when(F.octet_length(inner) == F.char_length(inner), F.lower(inner)).otherwise(
        F.replace(unicode_lower, F.lit("ς"), F.lit("σ")))


# From a word's first letter, mark or number to its last one.
INNER_WORD_PATTERN = r"[\p{L}\p{M}\p{N}](?:[^" + DELIMITERS + r"]*[\p{L}\p{M}\p{N}])?"


def folded_words(text: Column | str) -> Column:
    """Every word of ``text`` as :func:`fold_word` gives it, in order, without the empty ones.

    The text is lower-cased as a whole, which costs far less than folding word by word.  An
    empty array for a null text.
    """
    t = _col(text)
    unicode_lower = F.replace(F.collate(F.lower(F.collate(t, "UNICODE")), "UTF8_BINARY"), F.lit("ς"), F.lit("σ"))
    lowered = F.when(F.octet_length(t) == F.char_length(t), F.lower(t)).otherwise(unicode_lower)
    return F.coalesce(F.regexp_extract_all(lowered, F.lit(INNER_WORD_PATTERN), 0), F.array().cast("array<string>"))
