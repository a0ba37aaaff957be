"""Each table query against the SQL statement that states its answer, run by DuckDB."""

from __future__ import annotations

import math

import pytest
from helpers import duckdb_rows, rows_of

from lexicount.plans import  text_lines

TABLES = ["text_lines", "partial_counts", "saved_counts", "documents", "conversations",
          "pages", "benchmark", "source_lines"]


def same_row(a: tuple, b: tuple) -> bool:
    """Equal values; logarithms of two engines may differ in their last digit."""
    return all(x == y or isinstance(x, float) and math.isclose(x, y, rel_tol=1e-14) for x, y in zip(a, b, strict=True))


@pytest.mark.parametrize("query", ["word_count", "count_by_length", "count_by_first_char",
                                   "corpus_summary", "classify_first_char"])
def test_odd_tables_agree(spark, data_root, query):
    tables = f"{data_root}/odd"
    got = rows_of(getattr(text_lines, query)(spark, tables))
    assert got == duckdb_rows(getattr(text_lines, f"{query.upper()}_SQL"), tables, TABLES)
