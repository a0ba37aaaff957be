"""From raw documents to token ids: clean, deduplicate, mix and encode a training corpus.

``run`` applies the :data:`STAGES` in order.  Each stage takes the documents that
the one before kept, as a written table, and returns the columns of ``documents``;
the last one returns token ids.

Rows without an id pass every stage on their own merits: they take part in no
deduplication and appear once in the mix.  A stage over no rows returns no rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, functions as F

from lexicount.llm.line_dedup import repeated_lines, without_lines
from lexicount.llm.near_dedup import near_dedup
from lexicount.llm.piece_ids import encode_pieces, read_model
from lexicount.llm.quality_rules import quality_rules
from lexicount.llm.source_mixing import mix_sources
from lexicount.llm.tables import settled
from lexicount.llm.texts import WORD_PATTERN
from lexicount.sources import read_table


#: A shard of the mix is dealt out in this many parts, and one more for each so many words of the mix.
MIN_PARTS, PART_WORDS = 64, 16_000_000


def _with_text(docs: DataFrame, text: str, columns: list[str]) -> DataFrame:
    """``docs`` with a new text and its length, in the order of ``columns``."""
    new = {"text": F.col(text), "n_chars": F.length(text).cast("long")}
    return docs.select(*[new[c].alias(c) if c in new else F.col(f"`{c}`") for c in columns])


def clean(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents that pass the quality rules, without the lines that failed them."""
    carried = [c for c in docs.columns if c not in ("text", "n_chars")]
    judged = quality_rules(docs, carried).filter("kept").select("row.*", F.col("clean_text").alias("__clean"))
    return _with_text(judged, "__clean", docs.columns)


def drop_repeated_lines(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents without lines that repeat another line; those with no word left go."""
    left = without_lines(docs, repeated_lines(docs)).withColumn("__left", F.col("text"))
    return _with_text(left.filter(F.col("text").rlike(WORD_PATTERN)), "__left", docs.columns)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """One document of each group of near duplicates."""
    return docs.join(near_dedup(docs).filter("not kept").select("doc_id"), "doc_id", "left_anti").select(*docs.columns)


def mix(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents as often as the mix takes them, dealt out by shard and shuffled within."""
    # Rows that share an id but not a source may be dealt out differently; the id's rows follow one of them.
    taken = settled(mix_sources(docs).groupBy(F.col("doc_id").alias("__id")).agg(
        F.min("shards").alias("__shards"), F.min("taken").alias("__taken")), "taken")
    words = taken.agg(F.sum("__taken")).first()[0] or 0
    parts = MIN_PARTS + words // PART_WORDS
    copies = docs.join(taken, F.col("doc_id") == F.col("__id"), "left").withColumn(
        "__shard", F.explode(F.coalesce("__shards", F.array(F.lit(0)))))
    random = F.xxhash64("doc_id", "__shard")
    return copies.repartition("__shard", F.pmod(random, F.lit(parts))).sortWithinPartitions("__shard", random).select(*docs.columns)


def encode(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Token ids of every document: ``(doc_id, source, ids)``."""
    return encode_pieces(docs, ["doc_id", "source"], read_model()).select("row.*", "ids")


STAGES = [
    ("quality rules", clean),
    ("line dedup", drop_repeated_lines),
    ("near dedup", drop_near_duplicates),
    ("source mixing", mix),
    ("piece ids", encode),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Token ids of the corpus that all stages leave of ``documents``."""
    docs = read_table(spark, tables_dir, "documents")
    for name, stage in STAGES:
        docs = settled(stage(spark, docs, tables_dir), name.replace(" ", "-"))
    return docs
