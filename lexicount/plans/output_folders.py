"""Check the output folders of earlier word-count runs before use, and merge the finished ones.

``root`` holds one folder per run; folders and files whose names start with ``_`` or
``.`` are hidden.  A run is finished when its folder holds a file ``_SUCCESS``.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from lexicount import operators as ops
from lexicount.sinks import refuse_existing, write_hashed_shards
from lexicount.sources import read_run_lines, run_folders


def _stretches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """First and last word of the lines that come together, and whether a word among them is smaller than the one before."""
    for number, batch in enumerate(batches):
        if not len(batch):
            continue
        words = batch.column("word").cast(pa.binary())
        before, after = batch.slice(0, len(batch) - 1), batch.slice(1)
        new = pc.or_(*(pc.not_equal(before.column(name), after.column(name)) for name in ("path", "split")))
        starts = np.append(0, np.flatnonzero(new) + 1)
        ends = np.append(starts[1:], len(batch))
        falls = np.append(0, np.cumsum(pc.less(words[1:], words[:-1])))
        yield pa.RecordBatch.from_arrays([
            batch.column("path").take(pa.array(starts)), batch.column("split").take(pa.array(starts)),
            pa.array(np.full(len(starts), number)), words.take(pa.array(starts)), words.take(pa.array(ends - 1)),
            pa.array(falls[ends - 1] > falls[starts])], ["path", "split", "number", "first", "last", "falls"])


def unsorted_files(words: DataFrame) -> DataFrame:
    """The files in which some word has smaller UTF-8 bytes than the one before it: ``(path)``.

    ``words`` has ``(path, split, word)`` in the order of a file scan.  Every task
    compares neighbours while it reads and keeps two words per batch of lines; only
    these are brought together per file, so a fall between two tasks' parts of a
    large file is found without one task reading the file.
    """
    stretches = words.select("path", "split", "word").mapInArrow(
        _stretches, "path string, split long, number long, first binary, last binary, falls boolean")
    before = F.lag("last").over(Window.partitionBy("path").orderBy("split", "number"))
    return stretches.select("path", (F.col("falls") | F.coalesce(F.col("first") < before, F.lit(False))).alias("falls")).groupBy(
        "path").agg(F.bool_or("falls").alias("falls")).where("falls").select("path")


def audit_output_folders(spark: SparkSession, root: str) -> DataFrame:
    """One row per run: ``(run, finished, n_files, n_lines, n_malformed, n_repeated, n_unsorted)``.

    ``n_malformed`` counts lines that are not ``word<TAB>count``, ``n_repeated`` the words on
    several well-formed lines of the run, ``n_unsorted`` the files whose well-formed
    lines are not in the order of their words' UTF-8 bytes.  Runs without lines have zeros.
    """
    parsed = ops.parse_count_lines(read_run_lines(spark, root))
    # Malformed lines have no word and form one group per run.
    lines = parsed.groupBy("run", "word").agg(F.count("*").alias("n")).groupBy("run").agg(
        F.sum("n").alias("n_lines"), F.sum(F.when(F.col("word").isNull(), F.col("n"))).alias("n_malformed"),
        F.count_if(F.col("word").isNotNull() & (F.col("n") > 1)).alias("n_repeated"))
    falls = unsorted_files(parsed.where("well_formed")).groupBy(
        F.substring_index("path", "/", 1).alias("run")).agg(F.count("*").alias("n_unsorted"))
    runs = spark.createDataFrame(run_folders(spark, root), "run string, finished boolean, n_files long")
    counts = ["n_lines", "n_malformed", "n_repeated", "n_unsorted"]
    return runs.join(lines, "run", "left").join(falls, "run", "left").select(
        "run", "finished", "n_files", *[F.coalesce(name, F.lit(0)).alias(name) for name in counts])


def merge_output_folders_job(
    spark: SparkSession, root: str, output_path: str, quarantine_path: str, num_shards: int = 1
) -> list[str]:
    """Total of every word over the finished runs below ``root``, written like a new run; returns the unfinished runs.

    Malformed lines are written to ``quarantine_path`` as Parquet ``(path, line)`` first.
    Unfinished runs are left out altogether.  Earlier runs are only read, and an existing
    output or quarantine folder is refused before anything is written.  A total beyond
    64 bits fails the job.
    """
    refuse_existing(spark, output_path, quarantine_path)
    runs = run_folders(spark, root)
    finished = [run.run for run in runs if run.finished]
    lines = read_run_lines(spark, root).where(F.col("run").isin(finished)).select("path", "line")
    ops.invalid_count_lines(lines).write.mode("errorifexists").parquet(quarantine_path)
    write_hashed_shards(ops.merge_saved_counts(lines), "word", output_path, num_shards)
    return [run.run for run in runs if not run.finished]
