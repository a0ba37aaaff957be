"""Read back earlier ``word<TAB>count`` output, set malformed lines aside, merge totals."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lexicount.operators.counts import checked_sum
from lexicount.operators.tokenize import tokenize

# A well-formed saved line, after one leading byte order mark is dropped: a
# non-empty word without space, tab, LF or CR, one tab, then one or more ASCII
# digits up to the very end of the line (``\z``, so a trailing CR or U+2028 is
# not forgiven as ``$`` would).
WELL_FORMED_LINE = r"^[^ \t\n\r]+\t[0-9]+\z"
BYTE_ORDER_MARK = "\ufeff"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def strip_byte_order_mark(line: Column | str) -> Column:
    """``line`` without one leading U+FEFF."""
    c = _col(line)
    return F.when(c.startswith(BYTE_ORDER_MARK), F.substr(c, F.lit(2))).otherwise(c)


def parse_count_lines(df: DataFrame, line_col: str = "line") -> DataFrame:
    """Add ``word``, ``cnt`` and ``well_formed`` to rows holding saved count lines.

    ``cnt`` is the parsed 64-bit count; a count of digits too large for a signed
    64-bit integer makes the line malformed.  ``word`` and ``cnt`` are null on
    malformed lines.  No row is dropped.
    """
    body = strip_byte_order_mark(line_col)
    shaped = body.rlike(WELL_FORMED_LINE)
    digits = F.substring_index(body, "\t", -1)
    value = F.when(shaped, digits.try_cast("bigint"))
    parsed = df.select("*", F.when(shaped, F.substring_index(body, "\t", 1)).alias("_word"), value.alias("_cnt"))
    ok = F.col("_cnt").isNotNull()
    return parsed.select(
        *[c for c in df.columns],
        F.when(ok, F.col("_word")).alias("word"),
        F.col("_cnt").alias("cnt"),
        ok.alias("well_formed"),
    )


def invalid_count_lines(df: DataFrame, line_col: str = "line") -> DataFrame:
    """The rows of ``df`` whose line is not a well-formed ``word<TAB>count`` line.

    The rows come back exactly as stored, byte order mark included, repeats
    repeated.  Together with the well-formed rows they are all rows of ``df``.
    """
    return parse_count_lines(df, line_col).where(~F.col("well_formed")).select(*df.columns)


def valid_counts(df: DataFrame, line_col: str = "line") -> DataFrame:
    """``(word, cnt)`` of every well-formed saved line, repeats included."""
    return parse_count_lines(df, line_col).where(F.col("well_formed")).select("word", "cnt")


def _sum_parsed(parsed: DataFrame) -> DataFrame:
    """Sum ``cnt`` per ``word`` over parsed rows, malformed rows (null word and count) included.

    Malformed rows fall into the null-word group, whose sum of no counts is
    null; that group is dropped after the aggregation.  Dropping malformed
    rows before it would make Catalyst evaluate the line pattern twice per
    line, once in the filter and once in the projection.
    """
    totals = parsed.groupBy("word").agg(checked_sum("cnt").alias("cnt"))
    return totals.where(F.col("cnt").isNotNull())


def merge_saved_counts(df: DataFrame, line_col: str = "line") -> DataFrame:
    """Total count per word over every well-formed saved line of every run.

    Malformed lines are left out (see :func:`invalid_count_lines` to keep them).
    A total beyond the 64-bit range fails the job.  One shuffle by word, after
    a map-side partial sum.
    """
    return _sum_parsed(parse_count_lines(df, line_col).select("word", "cnt"))


def incremental_word_count(
    saved: DataFrame, new_lines: DataFrame, text_col: str = "text", line_col: str = "line"
) -> DataFrame:
    """Saved word totals updated with the words of new text lines.

    Every new word occurrence enters as a count of 1 next to the parsed old
    totals, and one aggregation sums both: Spark pre-aggregates each side
    map-side and shuffles once by word, with no join.  A word only in one
    input keeps that side's count.
    """
    fresh = tokenize(new_lines, text_col).select("word", F.lit(1).cast("bigint").alias("cnt"))
    old = parse_count_lines(saved, line_col).select("word", "cnt")
    return _sum_parsed(old.unionByName(fresh))
