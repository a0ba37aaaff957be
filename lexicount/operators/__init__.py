"""DataFrame-to-DataFrame operators: tokenise, classify, count, merge, estimate."""

from lexicount.operators.counts import (
    checked_sum,
    corpus_summary,
    count_classes,
    count_by_first_char,
    count_by_key,
    count_by_length,
    count_by_length_partitioned,
    files_per_word,
    merge_counts,
    partial_word_counts,
    tokens_per_key,
    top_words,
    top_words_per_key,
    word_count,
)
from lexicount.operators.saved_counts import (
    incremental_word_count,
    invalid_count_lines,
    merge_saved_counts,
    parse_count_lines,
    valid_counts,
)
from lexicount.operators.sketches import approx_distinct_words, heavy_hitters
from lexicount.operators.tokenize import (
    classify_words,
    filter_classifiable,
    first_char_classes,
    length_classes,
    tokenize,
)

__all__ = [
    "approx_distinct_words",
    "checked_sum",
    "classify_words",
    "corpus_summary",
    "count_classes",
    "count_by_first_char",
    "count_by_key",
    "count_by_length",
    "count_by_length_partitioned",
    "files_per_word",
    "filter_classifiable",
    "heavy_hitters",
    "incremental_word_count",
    "first_char_classes",
    "invalid_count_lines",
    "length_classes",
    "merge_counts",
    "merge_saved_counts",
    "parse_count_lines",
    "partial_word_counts",
    "tokenize",
    "tokens_per_key",
    "top_words",
    "top_words_per_key",
    "valid_counts",
    "word_count",
]
