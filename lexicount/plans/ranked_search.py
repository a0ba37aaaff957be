"""Full-text search: the documents that match each of many search texts best (BM25)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from lexicount.functions import folded_words
from lexicount.session import written
from lexicount.sources import read_table, spread


def rank_documents(docs: DataFrame, searches: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` best documents of each search: ``(item_id, rank, doc_id, score)``.

    ``docs`` has ``doc_id`` and ``text``, ``searches`` has ``item_id`` and ``text``; searches that share an id
    are one.  Words are compared without case and outer punctuation.  A rare word that occurs often in a
    short document counts most.  Equal scores (to six decimals) rank by ``doc_id``; documents
    that share no word with a search are not listed for it.

    Only the search texts' words leave the scan of the documents.
    """
    wanted = written(searches.select("item_id", F.explode(folded_words("text")).alias("word")).distinct(), "search-words")
    words = spread(docs).select("doc_id", folded_words("text").alias("words"))
    hits = (
        words.select("doc_id", F.size("words").alias("length"), F.explode("words").alias("word"))
        .join(wanted.select("word").distinct(), "word", "left_semi")
        # All words of a document in one place, so that its scores are summed before they are shuffled.
        .repartition("doc_id").groupBy("doc_id", "length", "word").agg(F.count(F.lit(1)).alias("f")))
    hits = written(hits, "search-hits")
    # Written first, so that Spark can split a very common word in the join.
    holding = written(hits.groupBy("word").agg(F.count(F.lit(1)).alias("n")), "documents-per-search-word")
    # A word's first letter, mark or number, and all that follows it: as many as folded words.
    length = F.coalesce(F.regexp_count("text", F.lit(r"[\p{L}\p{M}\p{N}][^ \t\n\r\f]*+")), F.lit(0))
    total, mean = docs.agg(F.count(F.lit(1)), F.avg(length)).first()
    rarity = F.ln(1 + (total - F.col("n") + 0.5) / (F.col("n") + 0.5))
    weight = rarity * 2.2 * F.col("f") / (F.col("f") + 0.3 + 0.9 * F.col("length") / F.lit(mean))
    scores = (
        hits.join(holding, "word").select("doc_id", "word", weight.alias("weight")).join(wanted, "word")
        .groupBy("item_id", "doc_id").agg(F.round(F.sum("weight"), 6).alias("score")))
    best_first = Window.partitionBy("item_id").orderBy(F.desc("score"), "doc_id")
    return scores.withColumn("rank", F.row_number().over(best_first)).where(F.col("rank") <= k).select(
        "item_id", "rank", "doc_id", "score")


def search_documents(spark: SparkSession, tables_dir: str, k: int = 10) -> DataFrame:
    """The ``k`` documents that match the text of each ``benchmark`` item best: ``(item_id, rank, doc_id, score)``."""
    return rank_documents(
        read_table(spark, tables_dir, "documents", ["doc_id", "text"]),
        read_table(spark, tables_dir, "benchmark", ["item_id", "text"]), k)
