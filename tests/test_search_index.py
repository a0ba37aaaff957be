"""The search index and the latest lines against plain Python, on small made-up tables."""

from __future__ import annotations

import datetime as dt
import os
from collections import defaultdict

import pytest
from helpers import duckdb_rows, rows_of

from lexicount.plans import latest_lines, search_index

TEXTS = ["The cat sat. THE \"cat\" ran", None, "", "-- the -- cat", "a\tcat\nthe cat sat", "The cat sat. THE \"cat\" ran", "ΟΔΟΣ οδος"]


@pytest.fixture
def index(spark, tmp_path) -> str:
    spark.createDataFrame(list(enumerate(TEXTS)), "doc_id long, text string").write.parquet(str(tmp_path / "docs"))
    search_index.search_index_job(spark, str(tmp_path / "docs"), str(tmp_path / "index"))
    return str(tmp_path / "index")


def test_index_holds_every_place(spark, index, tmp_path):
    expected = defaultdict(list)
    for doc, text in enumerate(TEXTS):
        for place, token in enumerate((text or "").split()):
            if word := token.strip('".-').lower().replace("ς", "σ"):
                expected[word, doc].append(place)
    got = spark.read.parquet(index).select("word", "doc_id", "positions").collect()
    assert {(r.word, r.doc_id): r.positions for r in got} == expected and len(got) == len(expected)
    assert os.path.exists(os.path.join(index, "_SUCCESS"))
    with pytest.raises(FileExistsError):
        search_index.search_index_job(spark, str(tmp_path / "docs"), index)


def test_lookups(spark, index):
    assert rows_of(search_index.look_up_word(spark, index, "Cat,")) == [(0, [1, 4]), (3, [3]), (4, [1, 3]), (5, [1, 4])]
    assert rows_of(search_index.look_up_phrase(spark, index, "the CAT sat")) == [(0, [0]), (4, [2]), (5, [0])]
    assert rows_of(search_index.look_up_word(spark, index, "dog")) == []
    files = search_index.look_up_word(spark, index, "cat")
    plan = files._jdf.queryExecution().executedPlan().toString()
    assert "PartitionFilters: [isnotnull(part" in plan and "EqualTo(word,cat)" in plan


def test_latest_lines(spark, tmp_path):
    time = lambda hour: dt.datetime(2026, 3, 1, hour)
    rows = [("a", 0, "old", time(1), time(2)), ("a", 0, "new", None, time(3)), ("a", 0, None, time(4), time(4)), ("a", 5, "z", time(1), time(2)),
            ("a", 5, "é", time(1), time(2)), ("a", 5, "z", time(1), time(2)), ("b", 0, "known", time(1), time(2)), ("b", 0, "a", None, time(2)),
            ("b", 7, None, None, time(1)), ("b", 8, "", None, time(1))]
    table, out, bad = (str(tmp_path / name) for name in ("text_lines.parquet", "out", "bad"))
    spark.createDataFrame(rows, "path string, offset long, text string, written_at timestamp, arrived_at timestamp").coalesce(1).write.parquet(table)
    latest_lines.latest_lines_job(spark, table, out, bad)
    got = {(r.path, r.offset): (r.text, r.n_rows, r.n_texts) for r in spark.read.parquet(out).collect()}
    assert got == {("a", 0): ("new", 2, 2), ("a", 5): ("z", 3, 2), ("b", 0): ("known", 2, 2), ("b", 8): ("", 1, 1)}
    assert spark.read.parquet(bad).count() == 2
    with pytest.raises(FileExistsError):
        latest_lines.latest_lines_job(spark, table, str(tmp_path / "new"), bad)


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_latest_lines_match_sql(spark, data_root, folder):
    tables = os.path.join(data_root, folder)
    got = latest_lines.latest_lines(spark.read.parquet(os.path.join(tables, "text_lines.parquet")))
    columns = "path, offset, text, CAST(written_at AS string), n_rows, n_texts".split(", ")
    expected = duckdb_rows(f'SELECT path, "offset", text, epoch_us(written_at), n_rows, n_texts FROM ({latest_lines.LATEST_LINES_SQL})', tables, ["text_lines"])
    columns[3] = "unix_micros(written_at)"
    assert rows_of(got.selectExpr(*columns)) == expected
