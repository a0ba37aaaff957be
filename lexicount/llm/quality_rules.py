"""Line-first cleaning: drop bad lines, then reject documents that lost too much text.

Every line with a word is judged alone.  It fails as

* noise: more marks (``#*$%&|<>``) than words;
* navigation: three or more ``|`` or ``>`` separators, at least one per four words;
* shouting: three or more exclamation marks, at least one per two words;
* unpunctuated: ten or more words without any punctuation mark;
* boilerplate: under thirty words with a phrase of :data:`BOILERPLATE`.

A document is rejected when the failed lines hold more than ``max_lost`` of its
words, or when it fails the base rules: fewer than ``min_words`` words, or more
than a fifth of its words in five-word runs that the text repeats.

Null and empty texts have no words and are rejected.  Repeated rows are judged
alike, one result each; an empty table gives an empty result.
"""

from __future__ import annotations

import re
import unicodedata

import numpy as np
from pyspark.sql import DataFrame, SparkSession, functions as F

from lexicount.llm.texts import (
    LOWER_ASCII, Slice, find_lines, find_words, map_texts, mix, runs, span_hashes)
from lexicount.sources import read_table

# Phrases of page furniture, in lower case.
BOILERPLATE = (
    "all rights reserved", "accept cookies", "cookie policy", "privacy policy", "terms of use",
    "terms of service", "click here", "sign up for our newsletter", "subscribe to our newsletter",
    "enable javascript", "skip to content", "back to top", "share on facebook", "lorem ipsum",
)
REPEAT_RUN = 5

_PHRASES = re.compile("|".join(map(re.escape, BOILERPLATE)).encode())
_SYMBOL = np.isin(np.arange(256), np.frombuffer(b"#*$%&|<>", np.uint8))
_DIVIDER = np.isin(np.arange(256), np.frombuffer(b"|>", np.uint8))
_SHOUT = np.arange(256) == ord("!")
_MARK = np.isin(np.arange(256), np.frombuffer(b".,;:!?", np.uint8))
_OPENS_CHARACTER = (np.arange(256) & 0xC0) != 0x80

RESULT = ("n_words long, word_chars long, n_symbols long, n_dup_lines long, n_repeat_words long, "
          "base_failed boolean, n_failed_words long, kept boolean, clean_text string")


def _within(flags: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    sums = np.zeros(len(flags) + 1, np.int64)
    np.cumsum(flags, out=sums[1:])
    return sums[ends] - sums[starts]


def _punctuated(line: bytes) -> bool:
    return any(unicodedata.category(c)[0] == "P" for c in line.decode("utf-8", "replace"))


def repeated_words(hashes: np.ndarray, text: np.ndarray, length: int) -> np.ndarray:
    """Which words lie in a run of ``length`` words that their text holds twice or more."""
    covered = np.zeros(len(hashes) + 1, np.int32)
    keys = runs(hashes, length)
    if len(keys):
        own = text[:len(keys)] == text[length - 1:]
        keys = keys ^ mix(text[:len(keys)].astype(np.uint64) + np.uint64(1))
        ordered = np.sort(keys[own])
        twice = ordered[1:][ordered[1:] == ordered[:-1]]
        if len(twice):
            at = np.flatnonzero(own & np.isin(keys, twice))
            covered[at] += 1
            covered[at + length] -= 1
    return np.cumsum(covered)[:-1] > 0


def quality_rules(
    docs: DataFrame, carry: list[str], text: str = "text", min_words: int = 10, max_lost: float = 0.5
) -> DataFrame:
    """Counts, verdict and cleaned text per document: ``(row, *RESULT)``, ``row`` holding ``carry``."""

    def judge(part: Slice) -> dict:
        count = len(part.bounds) - 1
        words = find_words(part)
        n_words = np.diff(words.bounds)
        per_text = lambda flags: _within(flags, part.bounds[:-1], part.bounds[1:])
        in_word = np.zeros(len(part.data) + 1, np.int8)
        in_word[words.starts] += 1
        np.subtract.at(in_word, words.ends, 1)
        in_word = np.cumsum(in_word[:-1], dtype=np.int8) > 0
        repeats = repeated_words(
            span_hashes(part.data, words.starts, words.ends), words.text, REPEAT_RUN)
        n_repeat = np.bincount(words.text[repeats], minlength=count)

        starts, ends, line_text = find_lines(part)
        line_words = np.searchsorted(words.starts, ends) - np.searchsorted(words.starts, starts)
        full = line_words > 0
        starts, ends, line_text, line_words = starts[full], ends[full], line_text[full], line_words[full]
        same = np.unique(span_hashes(part.data, starts, ends) ^ mix(line_text.astype(np.uint64)),
                         return_index=True)[1]
        n_dup = np.bincount(line_text, minlength=count) - np.bincount(line_text[same], minlength=count)

        dividers = _within(_DIVIDER[part.data], starts, ends)
        shouts = _within(_SHOUT[part.data], starts, ends)
        failed = (_within(_SYMBOL[part.data], starts, ends) > line_words) \
            | ((dividers >= 3) & (4 * dividers >= line_words)) | ((shouts >= 3) & (2 * shouts >= line_words))
        bare = ~failed & (line_words >= 10) & (_within(_MARK[part.data], starts, ends) == 0)
        for i in np.flatnonzero(bare):
            failed[i] = not _punctuated(part.data[starts[i]:ends[i]].tobytes())
        for found in _PHRASES.finditer(LOWER_ASCII[part.data].tobytes()):
            i = np.searchsorted(starts, found.start(), "right") - 1
            failed[i] |= line_words[i] < 30 and found.end() <= ends[i]
        lost = np.bincount(line_text, weights=line_words * failed, minlength=count).astype(np.int64)

        raw, bad = part.data.tobytes(), {}
        for i in np.flatnonzero(failed):
            bad.setdefault(int(line_text[i]), []).append(i)
        clean = []
        for i in range(count):
            at, pieces = part.bounds[i], []
            for line in bad.get(i, ()):
                pieces.append(raw[at:starts[line]])
                at = min(ends[line] + 1, part.bounds[i + 1])
            clean.append(b"".join([*pieces, raw[at:part.bounds[i + 1]]]).decode("utf-8", "replace"))
        base_failed = (n_words < min_words) | (100 * n_repeat > 20 * n_words)
        return {
            "n_words": n_words, "word_chars": per_text(in_word & _OPENS_CHARACTER[part.data]),
            "n_symbols": per_text(_SYMBOL[part.data]), "n_dup_lines": n_dup, "n_repeat_words": n_repeat,
            "base_failed": base_failed, "n_failed_words": lost,
            "kept": ~base_failed & (lost <= max_lost * n_words), "clean_text": clean,
        }

    return map_texts(docs, text, carry, judge, RESULT)


def document_quality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Quality counts and verdict of every document, one row each."""
    docs = read_table(spark, tables_dir, "documents", ["doc_id", "text"])
    return quality_rules(docs, ["doc_id"]).select("row.doc_id", F.col("*")).drop("row", "clean_text")
