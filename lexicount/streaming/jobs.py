"""Start a running count from the command line.

::

    spark-submit --py-files lexicount.zip lexicount/streaming/jobs.py word-count IN_DIR SINK CHECKPOINT --every "1 minute"
    python -m lexicount.streaming.jobs length-class IN_DIR SINK CHECKPOINT --format parquet

``IN_DIR`` is watched for new files: text files (``--format text``, the
default, one row per line) or Parquet files with a text column
(``--format parquet``, ``--text-col``; ``merge-counts`` reads Parquet files of
``word, cnt`` rows).  Changed totals are written to ``SINK/batch_id=N/`` after
every micro-batch; ``CHECKPOINT`` keeps the progress, so the same command
restarts where it stopped.  Without ``--every`` the query processes what has
arrived and exits (0 on success, 1 on failure).
"""

from __future__ import annotations

import argparse
import sys

from pyspark.sql import DataFrame, SparkSession

from lexicount.streaming import running

KINDS = {
    "word-count": running.word_counts,
    "length-class": running.length_class_counts,
    "first-char-class": running.first_char_counts,
    "routed-length-class": running.routed_length_counts,
    "hourly-word-count": running.hourly_word_counts,
    "merge-counts": running.merged_counts,
}


def _parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="lexicount.streaming.jobs")
    parser.add_argument("kind", choices=sorted(KINDS) + ["hourly-word-count-watermarked"])
    parser.add_argument("input")
    parser.add_argument("sink")
    parser.add_argument("checkpoint")
    parser.add_argument("--format", choices=["text", "parquet"], default="text")
    parser.add_argument("--text-col", default="text")
    parser.add_argument("--max-files", type=int, default=None)
    parser.add_argument("--every", default=None, help='processing-time trigger, e.g. "1 minute"')
    parser.add_argument("--lateness", default="2 hours")
    return parser


def build_running(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """The running aggregation that ``args`` asks for, over its input stream."""
    if args.kind.startswith("hourly") and args.format == "text":
        raise ValueError("hourly counts need the column written_at; use --format parquet")
    if args.format == "parquet" or args.kind == "merge-counts":
        schema = spark.read.parquet(args.input).schema
        source = running.text_lines_stream(spark, args.input, schema, args.max_files)
    else:
        source = running.text_file_lines_stream(spark, args.input, args.max_files)
    if args.kind == "merge-counts":
        return running.merged_counts(source)
    if args.kind == "hourly-word-count-watermarked":
        return running.hourly_word_counts_watermarked(source, args.lateness, args.text_col)
    return KINDS[args.kind](source, args.text_col)


def main(argv: list[str] | None = None) -> int:
    """Command-line entry point: 0 when the query ends cleanly, 1 when it fails."""
    from lexicount.session import build_session

    try:
        args = _parser().parse_args(sys.argv[1:] if argv is None else argv)
    except SystemExit as end:
        return 1 if end.code else 0
    spark = build_session(f"lexicount-{args.kind}")
    try:
        query = running.start_changelog(
            build_running(spark, args), args.sink, args.checkpoint,
            available_now=args.every is None, processing_time=args.every,
        )
        query.awaitTermination()
    except Exception as exc:
        print(f"running count failed: {exc}", file=sys.stderr)
        return 1
    finally:
        spark.stop()
    return 0


if __name__ == "__main__":
    sys.exit(main())
