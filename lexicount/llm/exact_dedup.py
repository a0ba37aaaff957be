"""Exact deduplication by sorting content: equal texts become neighbours.

Texts are equal when identical after each run of white space becomes one space.
Sampled splitters deal the normalised texts out by range, each task sorts its
range (spilling to disk when needed) and compares whole neighbouring texts.
The order is by leading characters, then by digest of the whole text, then by
id: equal texts are still adjacent, splitters stay small however long the texts
are, and a large group of copies is spread over several tasks.  Such a group's
parts meet again through the first and last text of each task.

Of equal texts the row with the smallest id stays.  A null text counts as
empty; a null id sorts last; of rows with the same id and text one stays; an
empty table gives an empty result.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, functions as F

from lexicount.llm.tables import settled
from lexicount.sources import read_table

LEADING_CHARACTERS = 32


def _runs_of_equals(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Sorted rows in, ``(id, digest, keep_id, group_size, opens, part, at_edge)`` out.

    Only ids and digests of the current run of equal texts are held.
    """
    part = TaskContext.get().partitionId()
    held: list[pa.Table] = []
    last = None
    first_run = True

    def emit(rows: pa.Table, starts: np.ndarray, final: bool) -> Iterator[pa.RecordBatch]:
        sizes = np.diff(np.append(starts, len(rows)))
        opens = np.zeros(len(rows), bool)
        opens[starts] = True
        edge = np.zeros(len(rows), bool)
        if first_run:
            edge[:sizes[0]] = True
        if final:
            edge[starts[-1]:] = True
        ids = rows.column("id").combine_chunks()
        columns = [
            rows.column("id"), rows.column("digest"), ids.take(pa.array(np.repeat(starts, sizes))),
            pa.array(np.repeat(sizes, sizes)), pa.array(opens),
            pa.array(np.full(len(rows), part, np.int32)), pa.array(edge)]
        yield from pa.table(
            columns, names=["id", "digest", "keep_id", "group_size", "opens", "part", "at_edge"]
        ).combine_chunks().to_batches()

    for batch in batches:
        if not len(batch):
            continue
        texts = batch.column("content")
        fresh = np.ones(len(batch), bool)
        fresh[0] = last is None or texts[0].as_py() != last
        fresh[1:] = ~pc.equal(texts.slice(1), texts.slice(0, len(texts) - 1)).to_numpy(zero_copy_only=False)
        last = texts[len(texts) - 1].as_py()
        rows = pa.Table.from_batches([batch.select(["id", "digest"])])
        starts = np.flatnonzero(fresh)
        if len(starts):
            before = sum(map(len, held))
            ready = pa.concat_tables([*held, rows.slice(0, starts[-1])])
            if len(ready):
                opened = starts[:-1] + before
                yield from emit(ready, np.append(0, opened[opened > 0]), final=False)
                first_run = False
            held = [rows.slice(starts[-1])]
        else:
            held.append(rows)
    if held:
        yield from emit(pa.concat_tables(held), np.zeros(1, np.int64), final=True)


def exact_dedup(docs: DataFrame, id_col: str = "doc_id", text: str = "text") -> DataFrame:
    """The row that stays for every row: ``(id, keep_id, group_size, kept, text_sha256)``."""
    content = F.regexp_replace(F.coalesce(F.col(text).cast("string"), F.lit("")), r"[\x20\x09-\x0D]+", " ")
    rows = (
        docs.select(F.col(id_col).alias("id"), content.alias("content"))
        .withColumn("digest", F.sha2("content", 256))
    )
    order = [F.substring("content", 1, LEADING_CHARACTERS), F.col("digest"), F.col("id").asc_nulls_last()]
    kind = rows.schema["id"].dataType.simpleString()
    groups = settled(
        rows.repartitionByRange(*order).sortWithinPartitions(*order).mapInArrow(
            _runs_of_equals,
            f"id {kind}, digest string, keep_id {kind}, group_size long, opens boolean, part int, at_edge boolean"),
        "content-runs")
    # At most two runs per task touch an edge, so this side is bounded by the number of tasks.
    across = (
        groups.filter("at_edge and opens").groupBy("digest")
        .agg(F.min("keep_id").alias("all_keep"), F.sum("group_size").alias("all_size"), F.min("part").alias("all_part"))
        .filter("all_size > 0")
    )
    return groups.join(F.broadcast(across), "digest", "left").select(
        F.col("id").alias(id_col),
        F.coalesce("all_keep", "keep_id").alias("keep_id"),
        F.coalesce("all_size", "group_size").alias("group_size"),
        # Of a run's rows the first has the smallest id; of a group's runs, the one in the first task.
        (F.col("opens") & (F.col("part") == F.coalesce("all_part", "part"))).alias("kept"),
        F.col("digest").alias("text_sha256"))


def exact_duplicates_of_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """For every document, the document that stays for its text."""
    return exact_dedup(read_table(spark, tables_dir, "documents", ["doc_id", "text"]))


EXACT_DUPLICATES_SQL = r"""
WITH normal AS (
    SELECT doc_id, sha256(regexp_replace(coalesce(text, ''), '[\x20\x09-\x0D]+', ' ', 'g')) AS text_sha256
    FROM documents
)
SELECT doc_id, min(doc_id) OVER same AS keep_id, count(*) OVER same AS group_size,
       row_number() OVER (PARTITION BY text_sha256 ORDER BY doc_id) = 1 AS kept, text_sha256
FROM normal WINDOW same AS (PARTITION BY text_sha256)
"""
