"""Queries over the ``text_lines`` table: one row per line read from an input file.

Each query is a function of ``(spark, tables_dir)`` returning a DataFrame, where
``tables_dir`` holds ``text_lines.parquet``.  The scan reads only the columns a
query needs.  Where a query's answer can be stated in SQL, the statement
that computes it over a ``text_lines`` view sits beside it as a constant, so a
test can check the Spark plan against an independent engine.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lexicount import operators as ops
from lexicount.functions import utc_day
from lexicount.sources import read_table, spread

TABLE = "text_lines"


def lines(spark: SparkSession, tables_dir: str, *columns: str) -> DataFrame:
    """The given columns of ``text_lines``, spread over all cores if the scan is small."""
    return spread(read_table(spark, tables_dir, TABLE, list(columns)))


#: A task gets the text of about so many bytes, in blocks of a file's lines.
PART_BYTES, BLOCK_BYTES = 1 << 24, 1 << 22


def lines_by_path(spark: SparkSession, tables_dir: str) -> DataFrame:
    """``(path, text)`` dealt out by file, so that a task counts few files' words.

    The parts grow in number with the text, and the lines of a large file go to several
    of them, so the memory of a task does not depend on the size of the table or of a file.
    """
    rows = read_table(spark, tables_dir, TABLE, ["path", "text"])
    sizes = rows.groupBy("path").agg(F.sum(F.octet_length("text")).alias("size"))
    total = sizes.agg(F.sum("size")).first()[0] or 0
    if total <= PART_BYTES:
        return lines(spark, tables_dir, "path", "text")
    # At most one row for each block of the whole text.
    large = sizes.where(F.col("size") > BLOCK_BYTES).select(
        F.col("path").alias("large"), F.ceil(F.col("size") / BLOCK_BYTES).alias("blocks"))
    block = F.pmod(F.xxhash64("text"), F.coalesce("blocks", F.lit(1)))
    return (
        rows.join(F.broadcast(large), F.col("path") == F.col("large"), "left").withColumn("block", block)
        .repartition(1 + total // PART_BYTES, "path", "block").select("path", "text"))


# Words of every line with the line's path, offset and write time, each word
# trimmed, measured in UTF-16 code units and classified; the shared start of
# the statements below.
TEXT_LINES_WORDS_SQL = r"""
WITH tok AS (
  SELECT path, "offset", written_at,
         unnest(regexp_extract_all(text, '[^ \t\n\r\f]+')) AS word
  FROM text_lines),
trimmed AS (SELECT *, regexp_replace(word, '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') AS t FROM tok),
measured AS (
  SELECT *, CAST(length(regexp_replace(t, '[\x{10000}-\x{10FFFF}]', '__', 'g')) AS INTEGER) AS n,
         NULLIF(substr(lower(t), 1, 1), '') AS c
  FROM trimmed),
classed AS (
  SELECT *,
    CASE WHEN n > 10 THEN 'Extra Long Words' WHEN n >= 8 THEN 'Long Words'
         WHEN n >= 5 THEN 'Medium Words' WHEN n >= 1 THEN 'Short Words' END AS len_class,
    CASE WHEN c IN ('a', 'e', 'i', 'o', 'u') THEN 'Vowel Words'
         WHEN c BETWEEN 'a' AND 'z' THEN 'Consonant Words' END AS first_class
  FROM measured)
"""


WORD_COUNT_SQL = TEXT_LINES_WORDS_SQL + "SELECT word, count(*) AS cnt FROM tok GROUP BY word"


def word_count(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Occurrences of every raw word of ``text_lines.text``: ``(word, cnt)``."""
    return ops.word_count(lines(spark, tables_dir, "text"))


COUNT_BY_LENGTH_SQL = TEXT_LINES_WORDS_SQL + (
    "SELECT len_class AS category, count(*) AS cnt FROM classed "
    "WHERE len_class IS NOT NULL GROUP BY 1"
)


def count_by_length(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Word occurrences per length class: ``(category, cnt)``, at most four rows."""
    return ops.count_by_length(lines(spark, tables_dir, "text"))


COUNT_BY_FIRST_CHAR_SQL = TEXT_LINES_WORDS_SQL + (
    "SELECT first_class AS category, count(*) AS cnt FROM classed "
    "WHERE first_class IS NOT NULL GROUP BY 1"
)


def count_by_first_char(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Vowel- and consonant-initial word occurrences: ``(category, cnt)``."""
    return ops.count_by_first_char(lines(spark, tables_dir, "text"))


COUNT_BY_LENGTH_PARTITIONED_SQL = TEXT_LINES_WORDS_SQL + (
    "SELECT CASE WHEN len_class IN ('Short Words', 'Extra Long Words') THEN 0 ELSE 1 END AS shard, "
    "len_class AS category, count(*) AS cnt FROM classed "
    "WHERE len_class IS NOT NULL GROUP BY 2"
)


def count_by_length_partitioned(
    spark: SparkSession, tables_dir: str, num_shards: int = 2
) -> DataFrame:
    """Length-class counts with their fixed output shard: ``(shard, category, cnt)``."""
    return ops.count_by_length_partitioned(lines(spark, tables_dir, "text"), num_shards=num_shards)


TOKENIZE_LINES_SQL = TEXT_LINES_WORDS_SQL + 'SELECT path, "offset", word FROM tok'


def tokenize_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One row per word occurrence with its line's path and offset: ``(path, offset, word)``."""
    return ops.tokenize(lines(spark, tables_dir, "path", "offset", "text"), keep=["path", "offset"])


def distinct_words(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The distinct raw words of ``text_lines``, de-duplicated map-side first."""
    return ops.tokenize(lines(spark, tables_dir, "text")).distinct()


TRIM_TOKEN_SQL = TEXT_LINES_WORDS_SQL + "SELECT DISTINCT word, t AS trimmed FROM trimmed"


def trim_token(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each distinct word and its form without U+0000-U+0020 at the ends: ``(word, trimmed)``."""
    return ops.classify_words(distinct_words(spark, tables_dir)).select("word", "trimmed")


TOKEN_LENGTH_SQL = TEXT_LINES_WORDS_SQL + "SELECT DISTINCT word, n AS len FROM measured"


def token_length(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each distinct word and the UTF-16 length of its trimmed form: ``(word, len)``."""
    return ops.classify_words(distinct_words(spark, tables_dir)).select("word", "len")


FIRST_CHAR_LOWER_SQL = TEXT_LINES_WORDS_SQL + "SELECT DISTINCT word, c AS initial FROM measured"


def first_char_lower(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each distinct word and its lower-cased initial, null when it trims to nothing."""
    return ops.classify_words(distinct_words(spark, tables_dir)).select("word", "initial")


CLASSIFY_LENGTH_SQL = TEXT_LINES_WORDS_SQL + "SELECT DISTINCT word, len_class AS category FROM classed"


def classify_length(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each distinct word and its length class, null when it trims to nothing."""
    return ops.classify_words(distinct_words(spark, tables_dir)).select(
        "word", F.col("len_class").alias("category")
    )


CLASSIFY_FIRST_CHAR_SQL = TEXT_LINES_WORDS_SQL + "SELECT DISTINCT word, first_class AS category FROM classed"


def classify_first_char(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each distinct word and its vowel or consonant class, null for neither."""
    return ops.classify_words(distinct_words(spark, tables_dir)).select(
        "word", F.col("first_class").alias("category")
    )


FILTER_CLASSIFIABLE_SQL = TEXT_LINES_WORDS_SQL + (
    'SELECT path, "offset", word FROM classed WHERE first_class IS NOT NULL'
)


def filter_classifiable(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Word occurrences whose trimmed, lower-cased initial is a-z: ``(path, offset, word)``."""
    tokens = tokenize_lines(spark, tables_dir)
    return ops.filter_classifiable(tokens, "first_char")


COUNT_BY_KEY_SQL = TEXT_LINES_WORDS_SQL + "SELECT path, count(*) AS cnt FROM tok GROUP BY path"


def count_by_key(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Word occurrences per input file: ``(path, cnt)``; files without words have no row."""
    return ops.tokens_per_key(lines(spark, tables_dir, "path", "text"), "path")


PARTIAL_WORD_COUNTS_SQL = TEXT_LINES_WORDS_SQL + (
    "SELECT path, word, count(*) AS cnt FROM tok GROUP BY path, word"
)


def partial_word_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Word counts per input file, the partial counts a later merge sums: ``(path, word, cnt)``."""
    return ops.partial_word_counts(lines_by_path(spark, tables_dir), "path")


FILES_PER_WORD_SQL = TEXT_LINES_WORDS_SQL + (
    "SELECT word, count(DISTINCT path) AS n_paths, count(*) AS cnt FROM tok GROUP BY word"
)


def files_per_word(spark: SparkSession, tables_dir: str) -> DataFrame:
    """For each word, how many files hold it and how often it occurs: ``(word, n_paths, cnt)``."""
    return ops.files_per_word(lines_by_path(spark, tables_dir))


TOP_WORDS_SQL = TEXT_LINES_WORDS_SQL + (
    ", freq AS (SELECT word, count(*) AS cnt FROM tok GROUP BY word) "
    "SELECT CAST(row_number() OVER (ORDER BY cnt DESC, encode(word)) AS INTEGER) AS rank, "
    "word, cnt FROM freq ORDER BY cnt DESC, encode(word) LIMIT 100"
)


def top_words(spark: SparkSession, tables_dir: str, k: int = 100) -> DataFrame:
    """The ``k`` most frequent words, ties broken by word bytes: ``(rank, word, cnt)``."""
    return ops.top_words(lines(spark, tables_dir, "text"), k=k)


TOP_WORDS_PER_PATH_SQL = TEXT_LINES_WORDS_SQL + (
    ", freq AS (SELECT path, word, count(*) AS cnt FROM tok GROUP BY path, word), "
    "ranked AS (SELECT path, CAST(row_number() OVER (PARTITION BY path ORDER BY cnt DESC, "
    "encode(word)) AS INTEGER) AS rank, word, cnt FROM freq) "
    "SELECT path, rank, word, cnt FROM ranked WHERE rank <= 10"
)


def top_words_per_path(spark: SparkSession, tables_dir: str, k: int = 10) -> DataFrame:
    """The ``k`` most frequent words of each input file: ``(path, rank, word, cnt)``."""
    return ops.top_words_per_key(lines_by_path(spark, tables_dir), "path", k=k)


CORPUS_SUMMARY_SQL = TEXT_LINES_WORDS_SQL + (
    ", per_line AS (SELECT len(regexp_extract_all(coalesce(text, ''), '[^ \t\n\r\f]+')) AS k "
    "FROM text_lines) "
    "SELECT (SELECT count(*) FROM per_line) AS n_lines, "
    "(SELECT count(*) FROM per_line WHERE k = 0) AS n_blank, "
    "(SELECT CAST(coalesce(sum(k), 0) AS BIGINT) FROM per_line) AS n_tokens, "
    "(SELECT count(DISTINCT word) FROM tok) AS n_words"
)


def corpus_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One row: ``n_lines``, ``n_blank``, ``n_tokens`` and ``n_words`` of ``text_lines``."""
    return ops.corpus_summary(lines(spark, tables_dir, "text"))


COUNT_BY_LENGTH_PER_PATH_SQL = TEXT_LINES_WORDS_SQL + (
    "SELECT path, len_class AS category, count(*) AS cnt FROM classed "
    "WHERE len_class IS NOT NULL GROUP BY 1, 2"
)


def count_by_length_per_path(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Length-class word counts per input file: ``(path, category, cnt)``."""
    return ops.count_by_length(lines(spark, tables_dir, "path", "text"), by=["path"])


COUNT_BY_FIRST_CHAR_PER_PATH_SQL = TEXT_LINES_WORDS_SQL + (
    "SELECT path, first_class AS category, count(*) AS cnt FROM classed "
    "WHERE first_class IS NOT NULL GROUP BY 1, 2"
)


def count_by_first_char_per_path(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Vowel- and consonant-initial word counts per input file: ``(path, category, cnt)``."""
    return ops.count_by_first_char(lines(spark, tables_dir, "path", "text"), by=["path"])


def lines_by_day(spark: SparkSession, tables_dir: str) -> DataFrame:
    """``(day, text)``: each line with the UTC date it was written, null when unknown."""
    df = lines(spark, tables_dir, "written_at", "text")
    return df.select(utc_day("written_at").alias("day"), "text")


WORD_COUNT_PER_DAY_SQL = TEXT_LINES_WORDS_SQL + (
    "SELECT CAST(timezone('UTC', written_at) AS DATE) AS day, word, count(*) AS cnt "
    "FROM tok GROUP BY 1, 2"
)


def word_count_per_day(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Word counts per UTC day of writing: ``(day, word, cnt)``."""
    return ops.word_count(lines_by_day(spark, tables_dir), by=["day"])


COUNT_BY_LENGTH_PER_DAY_SQL = TEXT_LINES_WORDS_SQL + (
    "SELECT CAST(timezone('UTC', written_at) AS DATE) AS day, len_class AS category, "
    "count(*) AS cnt FROM classed WHERE len_class IS NOT NULL GROUP BY 1, 2"
)


def count_by_length_per_day(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Length-class word counts per UTC day of writing: ``(day, category, cnt)``."""
    return ops.count_by_length(lines_by_day(spark, tables_dir), by=["day"])


def approx_distinct_words(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Estimated number of distinct words, one row: ``(n_words)`` as DOUBLE."""
    return ops.approx_distinct_words(lines(spark, tables_dir, "text"))


def approx_distinct_words_per_path(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Estimated number of distinct words per input file: ``(path, n_words)``."""
    return ops.approx_distinct_words(lines(spark, tables_dir, "path", "text"), by=["path"])


def approx_top_words(spark: SparkSession, tables_dir: str, share: float = 0.005) -> DataFrame:
    """Words above ``share`` of all occurrences, with their counts: ``(word, cnt)``."""
    return ops.heavy_hitters(lines(spark, tables_dir, "text"), share=share)
