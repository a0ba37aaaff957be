"""Clean delivered lines before counting: each line once, in its latest version."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lexicount.sinks import refuse_existing

LATEST_LINES_SQL = """
SELECT path, "offset", first(text ORDER BY arrived_at DESC NULLS LAST, written_at DESC NULLS LAST, encode(text)) AS text,
       first(written_at ORDER BY arrived_at DESC NULLS LAST, written_at DESC NULLS LAST, encode(text)) AS written_at,
       count(*) AS n_rows, count(DISTINCT text) AS n_texts
FROM text_lines WHERE text IS NOT NULL GROUP BY path, "offset"
"""


def latest_lines(deliveries: DataFrame) -> DataFrame:
    """One row per ``path`` and ``offset``: ``(path, offset, text, written_at, n_rows, n_texts)``.

    The delivery that arrived last counts; on a tie the one written last (an unknown time is
    earliest), then the text with the smallest UTF-8 bytes.  Deliveries without a text
    replace nothing.  Equal texts of a line are brought together first, so a line delivered
    again and again costs no more than one row per task.
    """
    latest_first = F.struct(
        F.col("arrived_at").isNull().alias("undated"), (-F.unix_micros("arrived_at")).alias("arrived"),
        F.col("written_at").isNull().alias("unknown"), (-F.unix_micros("written_at")).alias("written"), "text", "written_at")
    texts = deliveries.where("text IS NOT NULL").groupBy("path", "offset", "text").agg(
        F.min(latest_first).alias("delivery"), F.count("*").alias("n"))
    return texts.groupBy("path", "offset").agg(
        F.min("delivery").alias("delivery"), F.sum("n").alias("n_rows"), F.count("*").alias("n_texts"),
    ).select("path", "offset", "delivery.text", "delivery.written_at", "n_rows", "n_texts")


def latest_lines_job(spark: SparkSession, table_path: str, output_path: str, quarantine_path: str) -> None:
    """Write the latest version of every line of a Parquet table to ``output_path``, as Parquet.

    Deliveries without a text go to ``quarantine_path`` unchanged.  The counting jobs read the
    output like any table of lines.  Existing folders are refused before anything is written.
    """
    refuse_existing(spark, output_path, quarantine_path)
    deliveries = spark.read.parquet(table_path)
    deliveries.where("text IS NULL").write.mode("errorifexists").parquet(quarantine_path)
    latest_lines(deliveries).write.mode("errorifexists").parquet(output_path)
