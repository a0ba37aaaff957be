"""Golden cases for tokenising, trimming, measuring and classifying words."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F
from pyspark.sql import types as T

from lexicount import operators as ops
from lexicount.functions import (
    first_char_lower,
    letter_initial,
    token_array,
    token_length,
    trim_token,
)

LINES = T.StructType([T.StructField("text", T.StringType())])


def lines_df(spark, texts):
    return spark.createDataFrame([(t,) for t in texts], LINES)


def as_dict(df, key="category"):
    return {r[key]: r["cnt"] for r in df.collect()}


def test_length_boundaries_and_punctuation(spark):
    df = lines_df(spark, ["a four fives sevenxx", "eighteen tenletters elevenchars word,"])
    assert as_dict(ops.count_by_length(df)) == {
        "Short Words": 2, "Medium Words": 3, "Long Words": 2, "Extra Long Words": 1,
    }
    assert as_dict(ops.count_by_first_char(df)) == {"Vowel Words": 3, "Consonant Words": 5}


def test_delimiters_case_and_initials(spark):
    df = lines_df(spark, ["  The the\tthe,  the\f", "Apple\r\nyes 42 \"owl\" \u00e9cole"])
    assert as_dict(ops.word_count(df), "word") == {
        "The": 1, "the": 2, "the,": 1, "Apple": 1, "yes": 1, "42": 1, '"owl"': 1, "\u00e9cole": 1,
    }
    assert as_dict(ops.count_by_length(df)) == {"Short Words": 6, "Medium Words": 3}
    assert as_dict(ops.count_by_first_char(df)) == {"Vowel Words": 1, "Consonant Words": 5}


# One word per row, made up for the test: a vertical tab, a no-break space,
# controls at the ends, an emoji, a combining accent, the two non-ASCII
# initials that lower-case into a-z, and a control before a final U+2028.
UNICODE_ROWS = ["a\u000bb", "c\u00a0d", "\u0001abcd\u0002", "abc\U0001f600", "cafe\u0301",
                "\u0130l", "\u212am", "abc\u0001\u2028"]


def test_unicode_and_control_characters(spark):
    df = lines_df(spark, UNICODE_ROWS)
    words = df.select(F.explode(token_array("text")).alias("word"))
    assert words.count() == len(UNICODE_ROWS)
    lengths = [r[0] for r in df.select(token_length(trim_token("text"))).collect()]
    assert lengths == [3, 3, 4, 5, 5, 2, 2, 5]
    assert as_dict(ops.count_by_length(df)) == {"Short Words": 5, "Medium Words": 3}
    assert as_dict(ops.count_by_first_char(df)) == {"Vowel Words": 5, "Consonant Words": 3}


def test_trim_keeps_unicode_spaces_and_inner_characters(spark):
    df = lines_df(spark, ["\u0001\u0002ab\u0003c\u00a0\u0001", "\u2028x\u00a0", "\u0001\u0002"])
    assert [r[0] for r in df.select(trim_token("text")).collect()] == [
        "ab\u0003c\u00a0", "\u2028x\u00a0", "",
    ]


def test_initials_do_not_depend_on_locale(spark):
    df = lines_df(spark, ["Is", "I\u00e7", "\u0130l", "\u00cca", "\u212am", "Yes", "\u00c9cole", "42", ""])
    initials = [r[0] for r in df.select(first_char_lower("text")).collect()]
    assert initials == ["i", "i", "i", "\u00ec", "k", "y", "\u00e9", "4", None]
    folded = [r[0] for r in df.select(letter_initial("text")).collect()]
    assert folded == ["i", "i", "i", "\u00cc", "k", "y", "\u00c9", "4", ""]
    assert as_dict(ops.count_by_first_char(lines_df(spark, ["Is I\u00e7 \u0130l \u00cca"]))) == {"Vowel Words": 3}


def test_nothing_to_classify(spark):
    df = lines_df(spark, ["", " \t ", None, "\u0001\u0002"])
    assert as_dict(ops.word_count(df), "word") == {"\u0001\u0002": 1}
    assert ops.count_by_length(df).count() == 0
    assert ops.count_by_first_char(df).count() == 0


def test_empty_input_gives_empty_results(spark):
    df = lines_df(spark, [])
    assert ops.word_count(df).count() == 0
    assert ops.count_by_length(df).count() == 0
    summary = ops.corpus_summary(df).collect()
    assert [tuple(r) for r in summary] == [(0, 0, 0, 0)]


def test_multi_line_text_counts_as_its_lines(spark):
    joined = lines_df(spark, ["one two\nthree\r\nfour\rfive"])
    split = lines_df(spark, ["one two", "three", "four", "five"])
    assert sorted(ops.word_count(joined).collect()) == sorted(ops.word_count(split).collect())


def test_filter_classifiable_keeps_letter_initials(spark):
    tokens = ops.tokenize(lines_df(spark, ["Apple 42 \u0001zebra \u00e9cole \u0130l \u0001\u0002"]))
    kept = [r["word"] for r in ops.filter_classifiable(tokens, "first_char").collect()]
    assert sorted(kept) == sorted(["Apple", "\u0001zebra", "\u0130l"])
    by_length = [r["word"] for r in ops.filter_classifiable(tokens, "length").collect()]
    assert "\u0001\u0002" not in by_length and len(by_length) == 5
    with pytest.raises(ValueError):
        ops.filter_classifiable(tokens, "colour")


def test_classify_words_of_distinct_words(spark):
    words = spark.createDataFrame([("word,",), ("\u0001",), ("Yes",), ("\u00e9cole",)], "word string")
    got = {r["word"]: (r["len"], r["len_class"], r["first_class"])
           for r in ops.classify_words(words).collect()}
    assert got == {
        "word,": (5, "Medium Words", "Consonant Words"),
        "\u0001": (0, None, None),
        "Yes": (3, "Short Words", "Consonant Words"),
        "\u00e9cole": (5, "Medium Words", None),
    }


# Words with awkward first and last characters, invented for the test.
EDGE_WORDS = [
    "a", "Z", "\u0001", "\u0001\u0002", " x", "x ", "\u0000y\u0000", "!bang", "bang!",
    "\u00a0n", "\u2028l", "\u0130x", "\u212a", "\u0131x", "\u00c0x", "\U0001f600x", "x\U0001f600",
    "\u0001\U0001f600", "9a", "'a'", "Ya", "\u00ecx", "\u0345x", "\u1e9ex",
]


def test_fast_trim_and_initial_agree_with_the_general_forms(spark):
    from lexicount.functions import TRIM_CHARS, classify_initial

    words = spark.createDataFrame([(w,) for w in EDGE_WORDS], "word string")
    trimmed = trim_token("word")
    rows = words.select(
        "word",
        trimmed.alias("fast"),
        F.btrim("word", F.lit(TRIM_CHARS)).alias("general"),
        classify_initial(trimmed).alias("fast_class"),
    ).collect()
    assert all(r["fast"] == r["general"] for r in rows)
    general = {r["word"]: r["first_class"] for r in ops.classify_words(words).collect()}
    assert {r["word"]: r["fast_class"] for r in rows} == general
    assert general["\u0130x"] == "Vowel Words" and general["\u212a"] == "Consonant Words"
    assert general["\u0131x"] is None and general["\u00ecx"] is None


def test_utc_day_and_hour_ignore_the_session_time_zone(spark):
    import datetime as dt

    from lexicount.functions import utc_day, utc_hour

    instant = dt.datetime(2026, 3, 1, 23, 45, tzinfo=dt.timezone.utc)
    df = spark.createDataFrame([(instant,), (None,)], "ts timestamp")
    previous = spark.conf.get("spark.sql.session.timeZone")
    try:
        for zone in ("UTC", "Asia/Kolkata", "America/Los_Angeles"):
            spark.conf.set("spark.sql.session.timeZone", zone)
            rows = df.select(
                utc_day("ts").cast("string").alias("day"),
                F.unix_micros(utc_hour("ts")).alias("micros"),
            ).collect()
            assert rows[0]["day"] == "2026-03-01"
            assert rows[0]["micros"] == int(dt.datetime(2026, 3, 1, 23, tzinfo=dt.timezone.utc).timestamp()) * 1_000_000
            assert rows[1]["day"] is None and rows[1]["micros"] is None
    finally:
        spark.conf.set("spark.sql.session.timeZone", previous)
