"""Queries that write the documents' counts with each text sink and report the files.

Each writes to a new folder under the session's shared folder
(``spark.checkpoint.dir``) and returns what the files hold, so the layout a
sink promises (tab-separated lines, one file, routed or hashed shards, keys
sorted inside each file) can be checked from the rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lexicount import operators as ops
from lexicount.plans.corpora import words_sql, texts
from lexicount.session import fresh_dir
from lexicount.sinks import (
    read_count_files,
    write_counts_text,
    write_hashed_shards,
    write_routed_shards,
    write_single_file,
)

# Word and class counts of the documents, the input of every statement below.
DOCUMENT_COUNTS_SQL = words_sql("documents", "text") + """,
freq AS (SELECT word, count(*) AS cnt FROM tok GROUP BY word),
by_len AS (SELECT len_class AS category, count(*) AS cnt FROM classed
           WHERE len_class IS NOT NULL GROUP BY 1),
routed AS (SELECT CASE WHEN category IN ('Short Words', 'Extra Long Words') THEN 0 ELSE 1 END
                  AS shard, * FROM by_len)
"""


def _documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    return texts(spark, tables_dir, "documents", "text")


WRITE_COUNTS_TEXT_DOCUMENTS_SQL = DOCUMENT_COUNTS_SQL + "SELECT word || chr(9) || cnt AS value FROM freq"


def write_counts_text_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Word counts of the documents written as ``word<TAB>count`` lines: ``(value)``."""
    out = fresh_dir(spark, "counts-text")
    write_counts_text(ops.word_count(_documents(spark, tables_dir)), "word", out)
    return spark.read.text(out)


WRITE_SINGLE_FILE_DOCUMENTS_SQL = DOCUMENT_COUNTS_SQL + (
    "SELECT 0 AS shard, category || chr(9) || cnt AS value FROM by_len"
)


def write_single_file_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Length-class counts written to one file: ``(shard, value)``, every line in file 0."""
    out = fresh_dir(spark, "single-file")
    write_single_file(ops.count_by_length(_documents(spark, tables_dir)), "category", out)
    return read_count_files(spark, out).select("shard", "value")


WRITE_ROUTED_SHARDS_DOCUMENTS_SQL = DOCUMENT_COUNTS_SQL + (
    "SELECT shard, category || chr(9) || cnt AS value FROM routed"
)


def write_routed_shards_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Length-class counts routed to two fixed shards: ``(shard, value)`` by output file."""
    out = fresh_dir(spark, "routed-shards")
    counts = ops.count_by_length_partitioned(_documents(spark, tables_dir))
    write_routed_shards(counts, "category", out, "shard", 2)
    return read_count_files(spark, out).select("shard", "value")


WRITE_HASHED_SHARDS_DOCUMENTS_SQL = DOCUMENT_COUNTS_SQL + (
    "SELECT word, cnt, CAST(1 AS BIGINT) AS n_files FROM freq"
)


def write_hashed_shards_documents(
    spark: SparkSession, tables_dir: str, num_shards: int = 3
) -> DataFrame:
    """Word counts written to hashed shards: ``(word, cnt, n_files)``, each word in one file."""
    out = fresh_dir(spark, "hashed-shards")
    write_hashed_shards(ops.word_count(_documents(spark, tables_dir)), "word", out, num_shards)
    lines = read_count_files(spark, out).select(
        "file",
        F.regexp_extract("value", r"(?s)^(.*)\t[^\t]*\z", 1).alias("word"),
        F.substring_index("value", "\t", -1).cast("bigint").alias("cnt"),
    )
    return lines.groupBy("word").agg(
        F.sum("cnt").alias("cnt"), F.count_distinct("file").alias("n_files")
    )


SORT_WITHIN_SHARDS_DOCUMENTS_SQL = DOCUMENT_COUNTS_SQL + (
    "SELECT shard, category, CAST(row_number() OVER (PARTITION BY shard ORDER BY encode(category)) - 1 "
    "AS INTEGER) AS pos FROM routed"
)


def sort_within_shards_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The place of each class line in its routed output file: ``(shard, category, pos)``."""
    out = fresh_dir(spark, "sorted-shards")
    counts = ops.count_by_length_partitioned(_documents(spark, tables_dir))
    write_routed_shards(counts, "category", out, "shard", 2)
    return read_count_files(spark, out).select(
        "shard", F.substring_index("value", "\t", 1).alias("category"), "pos"
    )
