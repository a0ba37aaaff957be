"""Parsing earlier word-count output, quarantining bad lines, and incremental totals."""

from __future__ import annotations

import os
import tempfile

import pytest

from lexicount import operators as ops
from lexicount.plans import jobs

# Saved lines invented for the test: well-formed ones first (one byte order
# mark is dropped, a second one stays in the word), then every kind of
# malformed line.
GOOD = [
    (0, "run-0/part-r-00000", "\ufeffalpha\t3"),
    (0, "run-0/part-r-00000", "beta\t0007"),
    (1, "run-1/part-r-00000", "alpha\t2"),
    (1, "run-1/part-r-00000", "alpha\t2"),
    (1, "run-1/part-r-00001", "\u0001ctl\u2028x\t9223372036854775807"),
]
BAD = [
    (1, "run-1/part-r-00001", "gamma\t5\r"),
    (1, "run-1/part-r-00001", "gamma 5"),
    (1, "run-1/part-r-00001", "gamma\t"),
    (1, "run-1/part-r-00001", "gamma\t1.5"),
    (1, "run-1/part-r-00001", "gamma\tx"),
    (1, "run-1/part-r-00001", "gamma\t9223372036854775808"),
    (1, "run-1/part-r-00001", "gamma\t-3"),
    (1, "run-1/part-r-00001", "gamma\t 3"),
    (1, "run-1/part-r-00001", "gamma\t3\t4"),
    (1, "run-1/part-r-00001", ""),
    (1, "run-1/part-r-00001", "gamma\t3\u2028"),
]
SCHEMA = "run_id bigint, file string, line string"


def test_parse_and_quarantine(spark):
    saved = spark.createDataFrame(GOOD + BAD, SCHEMA)
    assert sorted(map(tuple, ops.invalid_count_lines(saved).collect())) == sorted(BAD)
    assert sorted(map(tuple, ops.merge_saved_counts(saved).collect())) == [
        ("\u0001ctl\u2028x", 9223372036854775807), ("alpha", 7), ("beta", 7),
    ]


def test_total_beyond_64_bits_fails(spark):
    saved = spark.createDataFrame(
        [(0, "f", "w\t9223372036854775807"), (1, "g", "w\t1")], SCHEMA
    )
    with pytest.raises(Exception, match="64-bit"):
        ops.merge_saved_counts(saved).collect()


def test_incremental_totals(spark):
    saved = spark.createDataFrame(GOOD[:4] + BAD[:2], SCHEMA)
    new_lines = spark.createDataFrame([("alpha new",), (None,), ("new",)], "text string")
    totals = sorted(map(tuple, ops.incremental_word_count(saved, new_lines).collect()))
    assert totals == [("alpha", 8), ("beta", 7), ("new", 2)]


def test_incremental_job_writes_totals_and_quarantine(spark):
    base = tempfile.mkdtemp(prefix="lexicount-saved-")
    spark.createDataFrame(GOOD[:4] + BAD[:2], SCHEMA).write.parquet(os.path.join(base, "saved"))
    spark.createDataFrame([("alpha new",)], "text string").write.parquet(os.path.join(base, "new"))
    jobs.run(spark, [
        "incremental-word-count", os.path.join(base, "saved"), os.path.join(base, "new"),
        os.path.join(base, "out"), "--quarantine", os.path.join(base, "bad"),
    ])
    lines = sorted(r["value"] for r in spark.read.text(os.path.join(base, "out")).collect())
    assert lines == ["alpha\t8", "beta\t7", "new\t1"]
    quarantined = sorted(map(tuple, spark.read.parquet(os.path.join(base, "bad")).collect()))
    assert quarantined == sorted(BAD[:2])


def test_saved_output_folders_read_back_line_by_line(spark):
    from lexicount.sources import read_saved_count_files

    base = tempfile.mkdtemp(prefix="lexicount-runs-")
    # Earlier output files invented for the test; one line ends in CR.
    files = {
        "run-0/part-r-00000": b"alpha\t3\nbeta\t2\r\n",
        "run-1/part-r-00000": b"alpha\t4\n\ngamma 1\n",
    }
    for name, data in files.items():
        os.makedirs(os.path.join(base, os.path.dirname(name)), exist_ok=True)
        with open(os.path.join(base, name), "wb") as handle:
            handle.write(data)
    saved = read_saved_count_files(spark, [os.path.join(base, "run-0"), os.path.join(base, "run-1")])
    assert sorted(map(tuple, saved.collect())) == sorted([
        (0, "run-0/part-r-00000", "alpha\t3"), (0, "run-0/part-r-00000", "beta\t2\r"),
        (1, "run-1/part-r-00000", "alpha\t4"), (1, "run-1/part-r-00000", ""),
        (1, "run-1/part-r-00000", "gamma 1"),
    ])
    assert sorted(map(tuple, ops.merge_saved_counts(saved).collect())) == [("alpha", 7)]
    new_lines = os.path.join(base, "new")
    spark.createDataFrame([("beta",)], "text string").write.parquet(new_lines)
    jobs.run(spark, [
        "incremental-word-count", "unused", new_lines, os.path.join(base, "out"),
        "--quarantine", os.path.join(base, "bad"),
        "--saved-dirs", f"{os.path.join(base, 'run-0')},{os.path.join(base, 'run-1')}",
    ])
    lines = sorted(r["value"] for r in spark.read.text(os.path.join(base, "out")).collect())
    assert lines == ["alpha\t7", "beta\t1"]
    assert spark.read.parquet(os.path.join(base, "bad")).count() == 3
