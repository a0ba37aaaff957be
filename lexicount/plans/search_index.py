"""A search index of documents: which ones hold a word, and at which places.

The index is a Parquet folder with a subfolder ``part=N`` for each of :data:`PARTS` groups of
words.  Within a file words are sorted, so a lookup reads one subfolder and of that only the
row groups that can hold the word.  Words are folded: case and outer punctuation do not count.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from lexicount.functions import fold_word, token_array
from lexicount.sinks import refuse_existing
from lexicount.sources import spread


PARTS = 64


def _part(word: Column) -> Column:
    return F.pmod(F.xxhash64(word), F.lit(PARTS)).cast("int")


def word_positions(docs: DataFrame, id_col: str = "doc_id", text: str = "text") -> DataFrame:
    """``(word, doc_id, positions)``: the places of every folded word among all tokens of a document, from 0.

    A document's words are sorted within its row and cut where the word changes, so no
    shuffle is needed to bring a word's places together.
    """
    tokens = F.transform(token_array(text), lambda token, place: F.struct(fold_word(token).alias("word"), place.alias("place")))
    docs = docs.select(F.col(id_col).alias("doc_id"), F.array_sort(F.filter(tokens, lambda t: t.word != "")).alias("tokens"))
    # A filter on empty documents would move below and fold every word a second time.
    places = F.when(F.size("tokens") > 0, F.sequence(F.lit(0), F.size("tokens") - 1))
    starts = F.filter(places, lambda at: (at == 0) | (
        F.get("tokens", at)["word"] != F.get("tokens", at - 1)["word"]))
    docs = docs.select("doc_id", "tokens", starts.alias("starts"))
    found = F.transform("starts", lambda start, number: F.struct(
        F.get("tokens", start)["word"].alias("word"),
        F.slice("tokens", start + 1, F.coalesce(F.get("starts", number + 1), F.size("tokens")) - start)["place"].alias("positions")))
    return docs.select("doc_id", F.inline(found)).select("word", "doc_id", "positions")


def search_index_job(spark: SparkSession, table_path: str, output_path: str, files_per_part: int = 1) -> None:
    """Write the index of a Parquet table's documents to a new folder, with a success marker.

    One shuffle deals the words out to ``files_per_part`` files in each part; raise it for a large
    corpus, since one task writes one file.  A word has at most one row per document, so even
    one that all documents hold is a small share of the index.
    """
    refuse_existing(spark, output_path)
    docs = spread(spark.read.parquet(table_path).select("doc_id", "text"))
    file = F.pmod(F.xxhash64(F.lit("file"), "word"), F.lit(files_per_part)).cast("int")
    word_positions(docs).withColumn("part", _part(F.col("word"))).repartitionById(
        PARTS * files_per_part, F.col("part") * files_per_part + file,
    ).sortWithinPartitions("part", "word", "doc_id").write.mode("errorifexists").partitionBy("part").parquet(output_path)


def look_up_word(spark: SparkSession, index_path: str, word: str) -> DataFrame:
    """The documents that hold ``word``, in any case and with any outer punctuation: ``(doc_id, positions)``."""
    folded = fold_word(F.lit(word))
    found = spark.read.parquet(index_path).where((F.col("part") == _part(folded)) & (F.col("word") == folded))
    return found.select("doc_id", "positions")


def look_up_phrase(spark: SparkSession, index_path: str, phrase: str) -> DataFrame:
    """The documents in which the words of ``phrase`` follow each other, with the places where it starts: ``(doc_id, positions)``."""
    found = None
    for place, word in enumerate(phrase.split()):
        starts = look_up_word(spark, index_path, word).select(
            "doc_id", F.transform("positions", lambda at: at - place).alias("positions"))
        if found is None:
            found = starts
        else:
            both = found.join(starts.withColumnRenamed("positions", "others"), "doc_id")
            found = both.select("doc_id", F.array_intersect("positions", "others").alias("positions")).where("size(positions) > 0")
    if found is None:
        raise ValueError("the phrase holds no word")
    return found
