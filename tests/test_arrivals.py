"""Files beside ``key=value`` folders, wildcards, old files, unfinished batches and refused jobs."""

from __future__ import annotations

import os

import pytest

from lexicount.plans import jobs
from lexicount.sources import read_text_lines
from lexicount.streaming import running


def write(path, text: str) -> None:
    path.parent.mkdir(parents=True, exist_ok=True)
    path.write_text(text)


def test_only_files_of_the_folder_itself_are_read(spark, tmp_path):
    write(tmp_path / "in/top.txt", "top")
    write(tmp_path / "in/day=1/x.txt", "below")
    assert [tuple(r) for r in read_text_lines(spark, str(tmp_path / "in")).collect()] == [("top.txt", "top")]
    stream = running.text_file_lines_stream(spark, str(tmp_path / "in"))
    running.start_changelog(
        running.word_counts(stream), str(tmp_path / "sink"), str(tmp_path / "progress"), state_partitions=1
    ).awaitTermination()
    assert [tuple(r) for r in running.read_running_totals(spark, str(tmp_path / "sink"), ["word"]).collect()] == [("top", 1)]


def test_wildcards_keep_files_apart(spark, tmp_path):
    write(tmp_path / "in/a/x.txt", "one")
    write(tmp_path / "in/b/x.txt", "two")
    got = {tuple(r) for r in read_text_lines(spark, str(tmp_path / "in/*")).collect()}
    assert got == {("a/x.txt", "one"), ("b/x.txt", "two")}


def test_files_older_than_a_week_are_counted(spark, tmp_path):
    def advance():
        stream = running.text_file_lines_stream(spark, str(tmp_path / "in"))
        running.start_changelog(
            running.word_counts(stream), str(tmp_path / "sink"), str(tmp_path / "progress"), state_partitions=1
        ).awaitTermination()

    write(tmp_path / "in/new.txt", "new")
    advance()
    write(tmp_path / "in/old.txt", "old")
    ten_days_ago = os.stat(tmp_path / "in/new.txt").st_mtime - 10 * 86400
    os.utime(tmp_path / "in/old.txt", (ten_days_ago, ten_days_ago))
    advance()
    got = {tuple(r) for r in running.read_running_totals(spark, str(tmp_path / "sink"), ["word"]).collect()}
    assert got == {("new", 1), ("old", 1)}


def test_snapshots_leave_unfinished_batches_for_later(spark, tmp_path):
    sink = str(tmp_path / "sink")
    publish = lambda batch, *rows: spark.createDataFrame(list(rows), "word string, cnt long").write.mode(
        "append").parquet(f"{sink}/batch_id={batch}")
    publish(0, ("a", 1))
    publish(1, ("a", 2))
    os.remove(f"{sink}/batch_id=1/_SUCCESS")
    running.write_snapshot(spark, sink, ["word"], str(tmp_path / "snapshot"))
    publish(1, ("b", 5))
    got = running.read_running_totals(spark, sink, ["word"], str(tmp_path / "snapshot"))
    assert {tuple(r) for r in got.collect()} == {("a", 2), ("b", 5)}


def test_a_refused_job_leaves_nothing_behind(spark, tmp_path):
    spark.createDataFrame([(1, "f", "a 3")], "run_id long, file string, line string").write.parquet(str(tmp_path / "saved"))
    spark.createDataFrame([("a b",)], "text string").write.parquet(str(tmp_path / "new"))
    (tmp_path / "out").mkdir()
    with pytest.raises(FileExistsError):
        jobs.incremental_word_count_job(
            spark, str(tmp_path / "saved"), str(tmp_path / "new"), str(tmp_path / "out"), str(tmp_path / "bad"))
    assert not (tmp_path / "bad").exists()
