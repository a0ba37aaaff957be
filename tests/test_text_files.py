"""Reading text directories and writing sorted count files."""

from __future__ import annotations

import bz2
import glob
import gzip
import os
import tempfile

import pytest
from pyspark.errors import AnalysisException
from pyspark.sql import functions as F

from lexicount import operators as ops
from lexicount.plans import jobs
from lexicount.sinks import (
    read_counts_text,
    write_hashed_shards,
    write_routed_shards,
    write_single_file,
)
from lexicount.sources import read_text_lines


def _write(root, name, data):
    path = os.path.join(root, name)
    os.makedirs(os.path.dirname(path), exist_ok=True)
    with open(path, "wb") as handle:
        handle.write(data)


@pytest.fixture()
def text_dir():
    # Files made up for the test: a byte order mark, every line end, compressed
    # and hidden files, a subdirectory, an empty file and one of a lone LF.
    root = tempfile.mkdtemp(prefix="lexicount-text-")
    _write(root, "a.txt", b"\xef\xbb\xbfone two\r\nthree\rfour\n\nfive")
    _write(root, "b.txt.gz", gzip.compress(b"one six\n"))
    _write(root, "c.txt.bz2", bz2.compress(b"two\n"))
    _write(root, "_skip", b"hidden\n")
    _write(root, ".skip", b"hidden\n")
    _write(root, "sub/d.txt", b"nested\n")
    _write(root, "e.txt", b"")
    _write(root, "f.txt", b"\n")
    return root


def test_read_directory_flat_and_recursive(spark, text_dir):
    flat = sorted(map(tuple, read_text_lines(spark, text_dir).collect()))
    assert flat == sorted([
        ("a.txt", "one two"), ("a.txt", "three"), ("a.txt", "four"), ("a.txt", ""),
        ("a.txt", "five"), ("b.txt.gz", "one six"), ("c.txt.bz2", "two"), ("f.txt", ""),
    ])
    deep = sorted(map(tuple, read_text_lines(spark, text_dir, recursive=True).collect()))
    assert deep == sorted(flat + [("sub/d.txt", "nested")])


def test_invalid_bytes_become_replacement_characters(spark):
    root = tempfile.mkdtemp(prefix="lexicount-text-")
    # Deliberately invalid UTF-8, made up for the test.
    _write(root, "bad.txt", b"a\xffb a\xfeb\n")
    counts = [tuple(r) for r in ops.word_count(read_text_lines(spark, root)).collect()]
    assert counts == [("a\ufffdb", 2)]


def test_missing_input_fails(spark):
    with pytest.raises(AnalysisException, match="PATH_NOT_FOUND"):
        read_text_lines(spark, "/nonexistent/lexicount-input").collect()


def _parts(out):
    return sorted(glob.glob(os.path.join(out, "part-*")))


def _read(path):
    with open(path, "rb") as handle:
        return handle.read()


LENGTHS = ["a four fives sevenxx", "eighteen tenletters elevenchars word,"]


def test_single_file_and_routed_shards(spark):
    counts = ops.count_by_length(spark.createDataFrame([(t,) for t in LENGTHS], "text string"))
    out = os.path.join(tempfile.mkdtemp(prefix="lexicount-out-"), "single")
    write_single_file(counts, "category", out)
    assert [_read(p) for p in _parts(out)] == [
        b"Extra Long Words\t1\nLong Words\t2\nMedium Words\t3\nShort Words\t2\n"
    ]
    assert os.path.exists(os.path.join(out, "_SUCCESS"))
    for shards in (2, 3):
        routed = os.path.join(tempfile.mkdtemp(prefix="lexicount-out-"), "routed")
        write_routed_shards(
            ops.count_by_length_partitioned(
                spark.createDataFrame([(t,) for t in LENGTHS], "text string"), num_shards=shards
            ),
            "category", routed, "shard", shards,
        )
        files = {os.path.basename(p)[:10]: _read(p) for p in _parts(routed)}
        assert files == {
            "part-00000": b"Extra Long Words\t1\nShort Words\t2\n",
            "part-00001": b"Long Words\t2\nMedium Words\t3\n",
        }
    with pytest.raises(AnalysisException, match="PATH_ALREADY_EXISTS"):
        write_single_file(counts, "category", out)


def test_hashed_shards_are_sorted_by_bytes_and_disjoint(spark):
    # Keys chosen so that UTF-8 byte order differs from UTF-16 order at the end.
    keys = ['"q"', "1", "Z", "a", "\u00e9", "\uff21", "\U0001f600"]
    df = spark.createDataFrame([(" ".join(keys * 2),)], "text string")
    counts = ops.word_count(df)
    one = os.path.join(tempfile.mkdtemp(prefix="lexicount-out-"), "one")
    write_hashed_shards(counts, "word", one, 1)
    (only,) = _parts(one)
    assert _read(only).decode("utf-8").split("\n")[:-1] == [f"{k}\t2" for k in keys]
    three = os.path.join(tempfile.mkdtemp(prefix="lexicount-out-"), "three")
    write_hashed_shards(counts, "word", three, 3)
    seen = []
    for part in _parts(three):
        words = [line.split("\t")[0] for line in _read(part).decode("utf-8").split("\n")[:-1]]
        assert words == sorted(words, key=lambda w: w.encode("utf-8"))
        seen.extend(words)
    assert sorted(seen) == sorted(keys)
    back = read_counts_text(spark, three, "word")
    assert sorted((r["word"], r["cnt"]) for r in back.collect()) == sorted((k, 2) for k in keys)


def test_empty_result_writes_marker_and_one_empty_file(spark):
    empty = ops.word_count(spark.createDataFrame([], "text string"))
    out = os.path.join(tempfile.mkdtemp(prefix="lexicount-out-"), "empty")
    write_hashed_shards(empty, "word", out, 1)
    assert os.path.exists(os.path.join(out, "_SUCCESS"))
    assert all(_read(p) == b"" for p in _parts(out))


def test_jobs_from_the_command_line(spark, text_dir):
    base = tempfile.mkdtemp(prefix="lexicount-out-")
    jobs.run(spark, ["word-frequency", text_dir, os.path.join(base, "wf"), "--num-shards", "2"])
    got = dict((r["word"], r["cnt"]) for r in read_counts_text(spark, os.path.join(base, "wf")).collect())
    assert got == {"one": 2, "two": 2, "three": 1, "four": 1, "five": 1, "six": 1}
    jobs.run(spark, ["length-class", text_dir, os.path.join(base, "lc")])
    assert [_read(p) for p in _parts(os.path.join(base, "lc"))] == [
        b"Medium Words\t1\nShort Words\t7\n"
    ]
    jobs.run(spark, ["first-char-class", text_dir, os.path.join(base, "fc")])
    assert [_read(p) for p in _parts(os.path.join(base, "fc"))] == [
        b"Consonant Words\t6\nVowel Words\t2\n"
    ]
    jobs.run(spark, ["routed-length-class", text_dir, os.path.join(base, "rl")])
    routed = read_counts_text(spark, os.path.join(base, "rl"), "category")
    assert sorted(tuple(r) for r in routed.collect()) == [(0, "Short Words", 7), (1, "Medium Words", 1)]
    with pytest.raises(AnalysisException, match="PATH_ALREADY_EXISTS"):
        jobs.run(spark, ["length-class", text_dir, os.path.join(base, "lc")])
    with pytest.raises(AnalysisException, match="PATH_NOT_FOUND"):
        jobs.run(spark, ["length-class", os.path.join(base, "missing"), os.path.join(base, "x")])


def test_word_count_table_job_with_count_lines_read_back(spark):
    base = tempfile.mkdtemp(prefix="lexicount-out-")
    table = os.path.join(base, "lines")
    spark.createDataFrame([("b a",), ("a",), (None,)], "text string").write.parquet(table)
    jobs.word_count_table_job(spark, table, os.path.join(base, "out"), num_shards=2)
    back = read_counts_text(spark, os.path.join(base, "out"))
    assert sorted((r["word"], r["cnt"]) for r in back.collect()) == [("a", 2), ("b", 1)]
    assert back.select(F.max("shard")).first()[0] <= 1


def test_paths_with_spaces_plus_and_percent_signs(spark):
    root = tempfile.mkdtemp(prefix="lexicount-names-")
    for name in ("a b.txt", "c+d.txt", "e%20f.txt", "sub dir/g.txt"):
        _write(root, name, b"word\n")
    flat = sorted(r["path"] for r in read_text_lines(spark, root).collect())
    assert flat == ["a b.txt", "c+d.txt", "e%20f.txt"]
    deep = sorted(r["path"] for r in read_text_lines(spark, root, recursive=True).collect())
    assert deep == ["a b.txt", "c+d.txt", "e%20f.txt", "sub dir/g.txt"]


def test_each_invalid_byte_is_replaced(spark, tmp_path):
    """Cut-off, overlong, surrogate and stray bytes, made up for the test, beside valid characters."""
    lines = [b"\xe2\x82x", b"\xc0\xaf", b"a\xed\xa0\x80b", b"\xf0\x9f\x98", b"\xff\xe2\x82\xac", b"\xf4\x90\x80\x80",
             "é€😀\ufffd".encode(), b"\xe9t\xe9"]
    (tmp_path / "in.txt").write_bytes(b"\n".join(lines))
    expected = ["\ufffd\ufffdx", "\ufffd\ufffd", "a\ufffd\ufffd\ufffdb", "\ufffd" * 3, "\ufffd€", "\ufffd" * 4,
                "é€😀\ufffd", "\ufffdt\ufffd"]
    assert sorted(r.text for r in read_text_lines(spark, str(tmp_path)).collect()) == sorted(expected)
