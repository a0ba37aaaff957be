"""Running counts survive stops and restarts and end equal to the batch counts."""

from __future__ import annotations

import datetime as dt
import os
import tempfile

from pyspark.sql import functions as F

from lexicount import operators as ops
from lexicount.streaming import running

SCHEMA = "text string, written_at timestamp"
UTC = dt.timezone.utc

# Lines invented for the test, with write times; the last one arrives days late.
BATCHES = [
    [("a b a", dt.datetime(2026, 3, 1, 10, 5, tzinfo=UTC)), (None, None)],
    [
        ("b c\tc", dt.datetime(2026, 3, 1, 11, 0, tzinfo=UTC)),
        ("\u0001 zz", None),
        ("ok eleven_char", dt.datetime(2026, 3, 4, 0, 0, tzinfo=UTC)),
    ],
    [("a", dt.datetime(2026, 3, 1, 10, 59, tzinfo=UTC))],
]


def _run(spark, build, keys):
    base = tempfile.mkdtemp(prefix="lexicount-stream-")
    stage, sink, checkpoint = (os.path.join(base, n) for n in ("stage", "sink", "checkpoint"))
    for rows in BATCHES:
        spark.createDataFrame(rows, SCHEMA).coalesce(1).write.mode("append").parquet(stage)
        stream = running.text_lines_stream(spark, stage, spark.read.parquet(stage).schema, 1)
        running.start_changelog(build(stream), sink, checkpoint).awaitTermination()
    return running.read_running_totals(spark, sink, keys)


def _all_rows(spark):
    return spark.createDataFrame([r for rows in BATCHES for r in rows], SCHEMA)


def test_running_word_count_equals_batch_count(spark):
    got = sorted(map(tuple, _run(spark, running.word_counts, ["word"]).collect()))
    assert got == sorted(map(tuple, ops.word_count(_all_rows(spark)).collect()))


def test_running_class_counts(spark):
    got = sorted(map(tuple, _run(spark, running.length_class_counts, ["category"]).collect()))
    assert got == sorted(map(tuple, ops.count_by_length(_all_rows(spark)).collect()))
    routed = _run(spark, running.routed_length_counts, ["category"]).select("shard", "category", "cnt")
    assert sorted(map(tuple, routed.collect())) == sorted(
        map(tuple, ops.count_by_length_partitioned(_all_rows(spark)).collect())
    )


def test_hourly_counts_keep_late_lines(spark):
    got = _run(spark, running.hourly_word_counts, ["hour", "word"])
    hours = {(r["hour"].hour, r["word"]): r["cnt"] for r in got.collect()}
    assert hours[(10, "a")] == 3 and hours[(11, "c")] == 2 and hours[(0, "eleven_char")] == 1


def test_watermarked_hours_drop_lines_later_than_the_limit(spark):
    got = _run(spark, lambda s: running.hourly_word_counts_watermarked(s, "1 hour"), ["hour", "word"])
    hours = {(r["hour"].day, r["hour"].hour, r["word"]): r["cnt"] for r in got.collect()}
    assert hours[(1, 10, "a")] == 2
    assert hours[(4, 0, "ok")] == 1


def test_merged_partial_counts(spark):
    base = tempfile.mkdtemp(prefix="lexicount-stream-")
    stage, sink, checkpoint = (os.path.join(base, n) for n in ("stage", "sink", "checkpoint"))
    parts = [[("p1", "ta", 2147483647), ("p1", "x", 1)], [("p2", "ta", 2147483647), ("p2", "x", 1)]]
    for rows in parts:
        spark.createDataFrame(rows, "part string, word string, cnt bigint").write.mode("append").parquet(stage)
        stream = running.text_lines_stream(spark, stage, spark.read.parquet(stage).schema)
        running.start_changelog(running.merged_counts(stream), sink, checkpoint).awaitTermination()
    got = sorted(map(tuple, running.read_running_totals(spark, sink, ["word"]).collect()))
    assert got == [("ta", 4294967294), ("x", 2)]
    assert spark.read.parquet(sink).select(F.countDistinct("batch_id")).first()[0] == 2


def test_file_stream_reads_each_new_file_once(spark):
    base = tempfile.mkdtemp(prefix="lexicount-files-")
    watched, sink, checkpoint = (os.path.join(base, n) for n in ("in", "sink", "checkpoint"))
    os.makedirs(os.path.join(watched, "sub"))
    steps = [
        {"a.txt": b"one two\r\ntwo", "_hidden.txt": b"hidden", "sub/deep.txt": b"deep"},
        {"b.txt": b"\xef\xbb\xbftwo three\n", ".dot.txt": b"hidden"},
        {},
    ]
    for files in steps:
        for name, data in files.items():
            with open(os.path.join(watched, name), "wb") as handle:
                handle.write(data)
        lines = running.text_file_lines_stream(spark, watched, max_files_per_trigger=1)
        running.start_changelog(running.word_counts(lines), sink, checkpoint).awaitTermination()
    got = sorted(map(tuple, running.read_running_totals(spark, sink, ["word"]).collect()))
    assert got == [("one", 1), ("three", 1), ("two", 3)]


def test_snapshots_bound_what_is_read(spark):
    base = tempfile.mkdtemp(prefix="lexicount-stream-")
    stage, sink, checkpoint = (os.path.join(base, n) for n in ("stage", "sink", "checkpoint"))
    snapshots = []
    for step, rows in enumerate(BATCHES):
        spark.createDataFrame(rows, SCHEMA).coalesce(1).write.mode("append").parquet(stage)
        stream = running.text_lines_stream(spark, stage, spark.read.parquet(stage).schema, 1)
        running.start_changelog(running.word_counts(stream), sink, checkpoint).awaitTermination()
        snapshot = os.path.join(base, f"snapshot-{step}")
        running.write_snapshot(spark, sink, ["word"], snapshot, snapshots[-1] if snapshots else None)
        snapshots.append(snapshot)
    expected = sorted(map(tuple, ops.word_count(_all_rows(spark)).collect()))
    from_snapshot = sorted(map(tuple, spark.read.parquet(snapshots[-1]).drop("batch_id").collect()))
    assert from_snapshot == expected
    merged = running.read_running_totals(spark, sink, ["word"], snapshot_dir=snapshots[0])
    assert sorted(map(tuple, merged.collect())) == expected


def test_latest_totals_are_found_without_sorting(spark):
    log = spark.createDataFrame([("a", 1, 0), ("a", 3, 1), ("b", 2, 0)], "word string, cnt long, batch_id long")
    latest = running._latest(log, ["word"])
    assert sorted(map(tuple, latest.collect())) == [("a", 3, 1), ("b", 2, 0)]
    assert "SortAggregate" not in latest._jdf.queryExecution().executedPlan().toString()
