"""Queries over count tables: ``partial_counts`` and ``saved_counts``.

``partial_counts`` holds word counts already made per slice of a corpus;
``saved_counts`` holds the lines of earlier ``word<TAB>count`` output files,
read back as text, some of them malformed.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from lexicount import operators as ops
from lexicount.plans.text_lines import lines
from lexicount.sources import read_table

MERGE_COUNTS_SQL = "SELECT word, CAST(sum(cnt) AS BIGINT) AS cnt FROM partial_counts GROUP BY word"


def merge_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Total of every word over all slices of ``partial_counts``: ``(word, cnt)``."""
    return ops.merge_counts(read_table(spark, tables_dir, "partial_counts", ["word", "cnt"]))


# Saved lines split into well-formed ones, with word and count, and the rest.
# DuckDB's regular expressions have no \z, but RE2's $ already means the very
# end of the text without multi-line mode.
SAVED_LINES_SQL = r"""
WITH body AS (
  SELECT run_id, file, line,
         CASE WHEN starts_with(line, chr(65279)) THEN substr(line, 2) ELSE line END AS b
  FROM saved_counts),
parsed AS (
  SELECT run_id, file, line,
         CASE WHEN regexp_full_match(b, '[^ \t\n\r]+\t[0-9]+')
              THEN TRY_CAST(split_part(b, chr(9), 2) AS BIGINT) END AS cnt,
         split_part(b, chr(9), 1) AS word
  FROM body)
"""

MERGE_SAVED_COUNTS_SQL = SAVED_LINES_SQL + (
    "SELECT word, CAST(sum(cnt) AS BIGINT) AS cnt FROM parsed WHERE cnt IS NOT NULL GROUP BY word"
)


def merge_saved_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Sum of the well-formed saved counts per word over all runs: ``(word, cnt)``."""
    return ops.merge_saved_counts(read_table(spark, tables_dir, "saved_counts", ["line"]))


INVALID_SAVED_COUNT_LINES_SQL = SAVED_LINES_SQL + (
    "SELECT run_id, file, line FROM parsed WHERE cnt IS NULL"
)


def invalid_saved_count_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The saved lines that are not ``word<TAB>count``, as stored: ``(run_id, file, line)``."""
    return ops.invalid_count_lines(read_table(spark, tables_dir, "saved_counts"))


INCREMENTAL_WORD_COUNT_SQL = SAVED_LINES_SQL + r"""
, fresh AS (
  SELECT unnest(regexp_extract_all(text, '[^ \t\n\r\f]+')) AS word, 1 AS cnt FROM text_lines),
both_sides AS (
  SELECT word, cnt FROM parsed WHERE cnt IS NOT NULL UNION ALL SELECT word, cnt FROM fresh)
SELECT word, CAST(sum(cnt) AS BIGINT) AS cnt FROM both_sides GROUP BY word
"""


def incremental_word_count(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Saved totals plus the word counts of ``text_lines``: ``(word, cnt)``."""
    saved = read_table(spark, tables_dir, "saved_counts", ["line"])
    return ops.incremental_word_count(saved, lines(spark, tables_dir, "text"))
