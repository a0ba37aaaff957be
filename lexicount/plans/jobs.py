"""Path-to-path word-count jobs, runnable with ``spark-submit`` or ``python -m``.

Each job reads its input, counts, and writes ``key<TAB>count`` text files to a
new output directory, which it refuses to overwrite.  A missing input fails
the job.  From the command line the process exits 0 on success and 1 on any
failure::

    spark-submit --py-files lexicount.zip lexicount/plans/jobs.py word-frequency IN_DIR OUT_DIR --num-shards 64
    python -m lexicount.plans.jobs length-class IN_DIR OUT_DIR

Jobs:

``word-frequency``
    Every raw word of a directory of text files, written to ``--num-shards``
    hash-sharded files sorted by word (default one).
``length-class``
    Words per length class (short, medium, long, extra long), one sorted file.
``first-char-class``
    Vowel- and consonant-initial words, one sorted file.
``routed-length-class``
    The length classes routed to fixed shards: short and extra long in file 0,
    medium and long in file ``1 % num_shards`` (default two shards).
``word-count-table``
    Every raw word of a Parquet table's text column (``--text-col``, default
    ``text``), written like ``word-frequency``.
``incremental-word-count``
    Saved word totals updated with the words of a Parquet table of new lines;
    malformed saved lines go to ``--quarantine`` as Parquet.  The saved totals
    are a Parquet table of ``run_id, file, line``, or with ``--saved-dirs`` a
    comma-separated list of earlier output folders.
``audit-output-folders``
    A table of what is wrong with each earlier run's output folder below a
    folder, printed as tab-separated lines.
``merge-output-folders``
    The finished runs below a folder merged into one new output folder;
    malformed lines go to ``--quarantine``, and unfinished runs are named.
``latest-lines``
    Every line of a Parquet table of deliveries once, in its latest version, as
    Parquet; deliveries without a text go to ``--quarantine``.
``search-index``
    For every word of a Parquet table's documents, which ones hold it and where.
"""

from __future__ import annotations

import argparse
import sys

from pyspark.sql import DataFrame, SparkSession

from lexicount import operators as ops
from lexicount.plans.latest_lines import latest_lines_job
from lexicount.plans.output_folders import audit_output_folders, merge_output_folders_job
from lexicount.plans.search_index import search_index_job
from lexicount.sinks import (
    refuse_existing,
    write_hashed_shards,
    write_routed_shards,
    write_single_file,
)
from lexicount.sources import read_saved_count_files, read_text_lines, spread


def _text_dir(spark: SparkSession, input_path: str) -> DataFrame:
    return spread(read_text_lines(spark, input_path, with_path=False))


def word_frequency_job(
    spark: SparkSession, input_path: str, output_path: str, num_shards: int = 1
) -> None:
    """Count every raw word under ``input_path``; write ``num_shards`` sorted, disjoint files."""
    counts = ops.word_count(_text_dir(spark, input_path))
    write_hashed_shards(counts, "word", output_path, num_shards)


def length_class_job(spark: SparkSession, input_path: str, output_path: str) -> None:
    """Count the words under ``input_path`` per length class; write one sorted file."""
    counts = ops.count_by_length(_text_dir(spark, input_path))
    write_single_file(counts, "category", output_path)


def first_char_class_job(spark: SparkSession, input_path: str, output_path: str) -> None:
    """Count the vowel- and consonant-initial words under ``input_path``; write one sorted file."""
    counts = ops.count_by_first_char(_text_dir(spark, input_path))
    write_single_file(counts, "category", output_path)


def routed_length_class_job(
    spark: SparkSession, input_path: str, output_path: str, num_shards: int = 2
) -> None:
    """Length-class counts written to fixed shards, file ``i`` holding shard ``i``."""
    counts = ops.count_by_length_partitioned(_text_dir(spark, input_path), num_shards=num_shards)
    write_routed_shards(counts, "category", output_path, "shard", num_shards)


def word_count_table_job(
    spark: SparkSession,
    table_path: str,
    output_path: str,
    num_shards: int = 1,
    text_col: str = "text",
) -> None:
    """Count every raw word of a Parquet table's text column; write sorted, disjoint shards."""
    lines = spread(spark.read.parquet(table_path).select(text_col))
    write_hashed_shards(ops.word_count(lines, text_col), "word", output_path, num_shards)


def merge_saved_counts_job(spark: SparkSession, saved_path: str, quarantine_path: str) -> DataFrame:
    """Total of every word over saved runs; malformed lines go to ``quarantine_path`` with run and file."""
    saved = spark.read.parquet(saved_path)
    ops.invalid_count_lines(saved).write.mode("errorifexists").parquet(quarantine_path)
    return ops.merge_saved_counts(saved.select("line"))


def incremental_word_count_job(
    spark: SparkSession,
    saved_path: str,
    new_lines_path: str,
    output_path: str,
    quarantine_path: str,
    num_shards: int = 1,
    text_col: str = "text",
    saved_dirs: list[str] | None = None,
) -> None:
    """Add the words of new lines to saved totals and write the new totals.

    ``saved_path`` is a Parquet table of saved output lines ``(run_id, file,
    line)``; alternatively ``saved_dirs`` lists earlier output folders, read
    with :func:`~lexicount.sources.read_saved_count_files`.  Either is only
    read, so earlier runs' files stay as they are.  Malformed saved lines are
    written to ``quarantine_path`` as Parquet, with their run and file, before
    the totals are written to ``output_path``.
    """
    refuse_existing(spark, output_path, quarantine_path)
    if saved_dirs:
        saved = read_saved_count_files(spark, saved_dirs)
    else:
        saved = spark.read.parquet(saved_path)
    ops.invalid_count_lines(saved).write.mode("errorifexists").parquet(quarantine_path)
    new_lines = spread(spark.read.parquet(new_lines_path).select(text_col))
    totals = ops.incremental_word_count(saved.select("line"), new_lines, text_col)
    write_hashed_shards(totals, "word", output_path, num_shards)


def _parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="lexicount.plans.jobs", description=__doc__.split("\n")[0])
    sub = parser.add_subparsers(dest="job", required=True)
    for name in ("word-frequency", "word-count-table"):
        p = sub.add_parser(name)
        p.add_argument("input")
        p.add_argument("output")
        p.add_argument("--num-shards", type=int, default=1)
        if name == "word-count-table":
            p.add_argument("--text-col", default="text")
    for name in ("length-class", "first-char-class"):
        p = sub.add_parser(name)
        p.add_argument("input")
        p.add_argument("output")
    p = sub.add_parser("routed-length-class")
    p.add_argument("input")
    p.add_argument("output")
    p.add_argument("--num-shards", type=int, default=2)
    p = sub.add_parser("incremental-word-count")
    p.add_argument("saved")
    p.add_argument("new_lines")
    p.add_argument("output")
    p.add_argument("--quarantine", required=True)
    p.add_argument("--num-shards", type=int, default=1)
    p.add_argument("--text-col", default="text")
    p.add_argument("--saved-dirs", default=None, help="comma-separated earlier output folders")
    p = sub.add_parser("audit-output-folders")
    p.add_argument("root")
    p = sub.add_parser("merge-output-folders")
    p.add_argument("root")
    p.add_argument("output")
    p.add_argument("--quarantine", required=True)
    p.add_argument("--num-shards", type=int, default=1)
    for name in ("latest-lines", "search-index"):
        p = sub.add_parser(name)
        p.add_argument("input")
        p.add_argument("output")
        if name == "latest-lines":
            p.add_argument("--quarantine", required=True)
    return parser


def run(spark: SparkSession, argv: list[str]) -> None:
    """Run the job named in ``argv`` (as on the command line) on ``spark``."""
    args = _parser().parse_args(argv)
    if args.job == "word-frequency":
        word_frequency_job(spark, args.input, args.output, args.num_shards)
    elif args.job == "word-count-table":
        word_count_table_job(spark, args.input, args.output, args.num_shards, args.text_col)
    elif args.job == "length-class":
        length_class_job(spark, args.input, args.output)
    elif args.job == "first-char-class":
        first_char_class_job(spark, args.input, args.output)
    elif args.job == "audit-output-folders":
        audit = audit_output_folders(spark, args.root).orderBy("run")
        print(*audit.columns, sep="\t")
        for row in audit.toLocalIterator():
            print(*row, sep="\t")
    elif args.job == "merge-output-folders":
        for name in merge_output_folders_job(spark, args.root, args.output, args.quarantine, args.num_shards):
            print(f"left out, not finished: {name}")
    elif args.job == "latest-lines":
        latest_lines_job(spark, args.input, args.output, args.quarantine)
    elif args.job == "search-index":
        search_index_job(spark, args.input, args.output)
    elif args.job == "routed-length-class":
        routed_length_class_job(spark, args.input, args.output, args.num_shards)
    else:
        saved_dirs = args.saved_dirs.split(",") if args.saved_dirs else None
        incremental_word_count_job(
            spark, args.saved, args.new_lines, args.output, args.quarantine,
            args.num_shards, args.text_col, saved_dirs,
        )


def main(argv: list[str] | None = None) -> int:
    """Command-line entry point: 0 when the job succeeds, 1 when it fails."""
    from lexicount.session import build_session

    argv = sys.argv[1:] if argv is None else argv
    try:
        _parser().parse_args(argv)
    except SystemExit as end:
        return 1 if end.code else 0
    spark = build_session("lexicount-job")
    try:
        run(spark, argv)
    except Exception as exc:
        print(f"job failed: {exc}", file=sys.stderr)
        return 1
    finally:
        spark.stop()
    return 0


if __name__ == "__main__":
    sys.exit(main())
