"""Queries over the other text tables: ``documents``, ``conversations``, ``pages`` and ``benchmark``.

Each is a function of ``(spark, tables_dir)``.  A text may hold many lines;
LF and CR are word delimiters like space, so a multi-line text counts exactly
as its lines would.  Null group keys (a null ``lang``, ``source`` or ``role``)
form one group of their own.  SQL constants beside the queries state the same
answers over views named after the tables.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lexicount import operators as ops
from lexicount.sources import read_table, spread


def texts(spark: SparkSession, tables_dir: str, table: str, *columns: str) -> DataFrame:
    """The given columns of ``table``, spread over all cores if the scan is small."""
    return spread(read_table(spark, tables_dir, table, list(columns)))


def words_sql(table: str, text: str, *keys: str) -> str:
    """Start of a statement: ``tok`` and ``classed`` CTEs over ``table``, keeping ``keys``."""
    kept = "".join(f"{k}, " for k in keys)
    return rf"""
WITH tok AS (
  SELECT {kept}unnest(regexp_extract_all({text}, '[^ \t\n\r\f]+')) AS word FROM {table}),
trimmed AS (SELECT *, regexp_replace(word, '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') AS t FROM tok),
measured AS (
  SELECT *, CAST(length(regexp_replace(t, '[\x{{10000}}-\x{{10FFFF}}]', '__', 'g')) AS INTEGER) AS n,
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


WORD_COUNT_DOCUMENTS_SQL = words_sql("documents", "text") + (
    "SELECT word, count(*) AS cnt FROM tok GROUP BY word"
)


def word_count_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Occurrences of every raw word over all documents: ``(word, cnt)``."""
    return ops.word_count(texts(spark, tables_dir, "documents", "text"))


COUNT_BY_LENGTH_DOCUMENTS_SQL = words_sql("documents", "text") + (
    "SELECT len_class AS category, count(*) AS cnt FROM classed "
    "WHERE len_class IS NOT NULL GROUP BY 1"
)


def count_by_length_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Word occurrences of all documents per length class: ``(category, cnt)``."""
    return ops.count_by_length(texts(spark, tables_dir, "documents", "text"))


COUNT_BY_FIRST_CHAR_DOCUMENTS_SQL = words_sql("documents", "text") + (
    "SELECT first_class AS category, count(*) AS cnt FROM classed "
    "WHERE first_class IS NOT NULL GROUP BY 1"
)


def count_by_first_char_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Vowel- and consonant-initial word occurrences of all documents: ``(category, cnt)``."""
    return ops.count_by_first_char(texts(spark, tables_dir, "documents", "text"))


WORD_COUNT_BY_LANG_SQL = words_sql("documents", "text", "lang") + (
    "SELECT lang, word, count(*) AS cnt FROM tok GROUP BY 1, 2"
)


def word_count_by_lang(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Word counts of documents per language: ``(lang, word, cnt)``."""
    return ops.word_count(texts(spark, tables_dir, "documents", "lang", "text"), by=["lang"])


COUNT_BY_LENGTH_BY_LANG_SQL = words_sql("documents", "text", "lang") + (
    "SELECT lang, len_class AS category, count(*) AS cnt FROM classed "
    "WHERE len_class IS NOT NULL GROUP BY 1, 2"
)


def count_by_length_by_lang(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Length-class word counts of documents per language: ``(lang, category, cnt)``."""
    return ops.count_by_length(texts(spark, tables_dir, "documents", "lang", "text"), by=["lang"])


COUNT_BY_FIRST_CHAR_BY_SOURCE_SQL = words_sql("documents", "text", "source") + (
    "SELECT source, first_class AS category, count(*) AS cnt FROM classed "
    "WHERE first_class IS NOT NULL GROUP BY 1, 2"
)


def count_by_first_char_by_source(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Vowel- and consonant-initial word counts of documents per source: ``(source, category, cnt)``."""
    return ops.count_by_first_char(
        texts(spark, tables_dir, "documents", "source", "text"), by=["source"]
    )


WORD_COUNT_PER_DOCUMENT_SQL = words_sql("documents", "text", "doc_id") + (
    "SELECT doc_id, word, count(*) AS cnt FROM tok GROUP BY 1, 2"
)


#: A task counts the words of about so many bytes of text.
PART_BYTES = 1 << 24


def word_bags(docs: DataFrame) -> DataFrame:
    """A bag of words per document of ``(doc_id, text)``: ``(doc_id, word, cnt)``.

    Texts are dealt out by id, which leaves nothing to shuffle after splitting them.  The parts
    grow in number with the texts, so the memory of a task does not.
    """
    size = docs.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    return ops.word_count(docs.repartition(2 + size // PART_BYTES, "doc_id"), by=["doc_id"])


def word_count_per_document(spark: SparkSession, tables_dir: str) -> DataFrame:
    """A bag of words per document: ``(doc_id, word, cnt)``."""
    return word_bags(read_table(spark, tables_dir, "documents", ["doc_id", "text"]))


WORD_COUNT_CONVERSATIONS_BY_ROLE_SQL = words_sql("conversations", "text", "role") + (
    "SELECT role, word, count(*) AS cnt FROM tok GROUP BY 1, 2"
)


def word_count_conversations_by_role(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Word counts of conversation turns per speaker role: ``(role, word, cnt)``."""
    return ops.word_count(texts(spark, tables_dir, "conversations", "role", "text"), by=["role"])


COUNT_BY_LENGTH_CONVERSATIONS_SQL = words_sql("conversations", "text", "role") + (
    "SELECT role, len_class AS category, count(*) AS cnt FROM classed "
    "WHERE len_class IS NOT NULL GROUP BY 1, 2"
)


def count_by_length_conversations(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Length-class word counts of conversation turns per role: ``(role, category, cnt)``."""
    return ops.count_by_length(
        texts(spark, tables_dir, "conversations", "role", "text"), by=["role"]
    )


WORD_COUNT_PAGES_SQL = words_sql("pages", "html") + (
    "SELECT word, count(*) AS cnt FROM tok GROUP BY word"
)


def word_count_pages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Word counts over the raw HTML of web pages, markup included: ``(word, cnt)``."""
    return ops.word_count(texts(spark, tables_dir, "pages", "html"), text_col="html")


WORD_COUNT_BENCHMARK_SQL = words_sql("benchmark", "text") + (
    "SELECT word, count(*) AS cnt FROM tok GROUP BY word"
)


def word_count_benchmark(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Word counts over the text of benchmark items: ``(word, cnt)``."""
    return ops.word_count(texts(spark, tables_dir, "benchmark", "text"))


TOKENIZE_DOCUMENTS_SQL = words_sql("documents", "text", "doc_id") + "SELECT doc_id, word FROM tok"


def tokenize_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One row per word occurrence of every document: ``(doc_id, word)``."""
    return ops.tokenize(texts(spark, tables_dir, "documents", "doc_id", "text"), keep=["doc_id"])


ROUTE_CATEGORY_DOCUMENTS_SQL = words_sql("documents", "text") + (
    "SELECT len_class AS category, "
    "CASE WHEN len_class IN ('Short Words', 'Extra Long Words') THEN 0 ELSE 1 END AS shard "
    "FROM classed WHERE len_class IS NOT NULL GROUP BY 1"
)


def route_category_documents(spark: SparkSession, tables_dir: str, num_shards: int = 2) -> DataFrame:
    """The output shard of each length class present in the documents: ``(category, shard)``."""
    routed = ops.count_by_length_partitioned(
        texts(spark, tables_dir, "documents", "text"), num_shards=num_shards
    )
    return routed.select("category", "shard")
