"""Checking and merging the output folders of earlier runs, on files written by the tests."""

from __future__ import annotations

import gzip
import os

import pytest
from helpers import rows_of

from lexicount.plans.output_folders import audit_output_folders, merge_output_folders_job
from lexicount.sinks import read_counts_text


@pytest.fixture
def runs(tmp_path) -> str:
    """Two finished runs and a broken one, beside hidden files and folders; the faults are made up."""
    files = {
        "one/part-0": "a\t1\nb\t2\n﻿c\t3\nb\t2\n", "one/part-1": "", "one/_SUCCESS": "", "one/.part-2": "z\t1\n", "one/sub/part-0": "deep\t1\n",
        "one/day=3/part-0": "deep\t1\n", "two/part-0.gz": "b\t10\nbad line\nc\t1\r\né\t7\n\n", "two/_SUCCESS": "", "broken/part-0": "b\t5\na\t1\nhal",
        "_temporary/part-0": "x\t1\n", "empty/_SUCCESS": "", "loose.txt": "x\t1\n", "two/_metadata": "x\t1\n"}
    for name, text in files.items():
        path = tmp_path / "runs" / name
        path.parent.mkdir(parents=True, exist_ok=True)
        path.write_bytes(gzip.compress(text.encode()) if name.endswith(".gz") else text.encode())
    return str(tmp_path / "runs")


def test_audit(spark, runs):
    assert rows_of(audit_output_folders(spark, runs)) == [
        ("broken", False, 1, 3, 1, 0, 1), ("empty", True, 0, 0, 0, 0, 0), ("one", True, 2, 4, 0, 1, 1), ("two", True, 1, 5, 3, 0, 0)]


def test_falls_between_the_parts_of_a_large_file(spark, tmp_path):
    words = sorted(f"w{i:07}" for i in range(4000))
    half = len(words) // 2
    size = len("w0000000\t1\n")
    for run, order in (("sorted", words), ("fallen", words[half:] + words[:half])):
        (tmp_path / run).mkdir()
        (tmp_path / run / "part-0").write_text("".join(f"{word}\t1\n" for word in order))
    before = spark.conf.get("spark.sql.files.maxPartitionBytes"), spark.conf.get("spark.sql.files.openCostInBytes")
    try:
        # The only fall lies exactly where one task's part ends.
        spark.conf.set("spark.sql.files.maxPartitionBytes", str(half * size))
        spark.conf.set("spark.sql.files.openCostInBytes", "0")
        assert {r.run: r.n_unsorted for r in audit_output_folders(spark, str(tmp_path)).collect()} == {"sorted": 0, "fallen": 1}
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", before[0])
        spark.conf.set("spark.sql.files.openCostInBytes", before[1])


def test_merge(spark, runs, tmp_path):
    def stored():
        return {(top, name): os.stat(os.path.join(top, name)).st_mtime_ns for top, _, names in os.walk(runs) for name in names}

    before, out, bad = stored(), str(tmp_path / "out"), str(tmp_path / "bad")
    assert merge_output_folders_job(spark, runs, out, bad, num_shards=3) == ["broken"]
    assert stored() == before
    assert rows_of(spark.read.parquet(bad)) == [("two/part-0.gz", ""), ("two/part-0.gz", "bad line"), ("two/part-0.gz", "c\t1\r")]
    assert rows_of(read_counts_text(spark, out).select("word", "cnt")) == [("a", 1), ("b", 14), ("c", 3), ("é", 7)]
    assert os.path.exists(os.path.join(out, "_SUCCESS"))
    for name in os.listdir(out):
        if name.startswith("part-"):
            with open(os.path.join(out, name), "rb") as file:
                words = [line.split(b"\t")[0] for line in file]
            assert words == sorted(words)
    for again in ((out, str(tmp_path / "new")), (str(tmp_path / "new"), bad)):
        with pytest.raises(FileExistsError):
            merge_output_folders_job(spark, runs, *again)
    assert not os.path.exists(tmp_path / "new")


def test_no_runs(spark, tmp_path):
    (tmp_path / "none").mkdir()
    assert audit_output_folders(spark, str(tmp_path / "none")).count() == 0
    assert merge_output_folders_job(spark, str(tmp_path / "none"), str(tmp_path / "out"), str(tmp_path / "bad")) == []
