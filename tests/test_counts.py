"""Partial counts, merges, routing, per-key counts, ranking and summaries."""

from __future__ import annotations

import collections
import re

import pytest
from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from lexicount import operators as ops

WORD = re.compile(r"[^ \t\n\r\f]+")


def test_partial_and_merged_counts(spark):
    df = spark.createDataFrame([("p1", "a b a"), ("p1", "b"), ("p2", "a c")], "part string, text string")
    partial = ops.partial_word_counts(df, "part")
    assert sorted(map(tuple, partial.collect())) == [
        ("p1", "a", 2), ("p1", "b", 2), ("p2", "a", 1), ("p2", "c", 1),
    ]
    merged = ops.merge_counts(partial)
    assert sorted(map(tuple, merged.collect())) == [("a", 3), ("b", 2), ("c", 1)]


def test_merge_counts_does_not_wrap_at_32_bits(spark):
    df = spark.createDataFrame([("p1", "a", 2147483647), ("p2", "a", 1)], "part string, word string, cnt bigint")
    assert [tuple(r) for r in ops.merge_counts(df).collect()] == [("a", 2147483648)]


def test_merge_counts_fails_beyond_64_bits(spark):
    big = 9223372036854775807
    df = spark.createDataFrame([("a", big), ("a", 1)], "word string, cnt bigint")
    with pytest.raises(Exception, match="64-bit"):
        ops.merge_counts(df).collect()


@pytest.mark.parametrize("num_shards, expected", [(1, {0}), (2, {0, 1}), (3, {0, 1})])
def test_routing_by_number_of_shards(spark, num_shards, expected):
    df = spark.createDataFrame([("a bbbbb cccccccc ddddddddddd",)], "text string")
    routed = {r["category"]: r["shard"] for r in
              ops.count_by_length_partitioned(df, num_shards=num_shards).collect()}
    assert set(routed.values()) == expected
    assert routed["Short Words"] == 0 and routed["Extra Long Words"] == 0
    assert routed["Medium Words"] == routed["Long Words"] == 1 % num_shards


def test_tokens_per_key_and_files_per_word(spark):
    df = spark.createDataFrame(
        [("f1", "a b"), ("f1", "a"), ("f2", "a c"), ("f3", "  "), ("f3", None)],
        "path string, text string",
    )
    assert sorted(map(tuple, ops.tokens_per_key(df, "path").collect())) == [("f1", 3), ("f2", 2)]
    assert sorted(map(tuple, ops.files_per_word(df).collect())) == [
        ("a", 2, 3), ("b", 1, 1), ("c", 1, 1),
    ]


def test_top_words_ranks_by_count_then_word_bytes(spark):
    # U+00E9 sorts after "z" by UTF-8 bytes; U+FF21 after U+00E9.
    df = spark.createDataFrame([("b a b c a \u00e9 z \uff21 \u00e9 z",)], "text string")
    got = [tuple(r) for r in ops.top_words(df, k=4).collect()]
    assert got == [(1, "a", 2), (2, "b", 2), (3, "z", 2), (4, "\u00e9", 2)]
    assert ops.top_words(df, k=100).count() == 6


def test_corpus_summary(spark):
    df = spark.createDataFrame([("a b a",), ("",), (None,), (" \t",), ("c",)], "text string")
    assert [tuple(r) for r in ops.corpus_summary(df).collect()] == [(5, 3, 4, 3)]


def test_approximate_distinct_and_heavy_hitters(spark):
    text = " ".join(f"w{i}" for i in range(5000)) + " " + " ".join(["hot"] * 200)
    df = spark.createDataFrame([(text,), (text,)], "text string")
    (estimate,) = ops.approx_distinct_words(df).collect()
    assert abs(estimate["n_words"] - 5001) <= 0.05 * 5001
    hot = [tuple(r) for r in ops.heavy_hitters(df, share=0.02).collect()]
    assert hot == [("hot", 400.0)]
    empty = spark.createDataFrame([], "text string")
    assert [tuple(r) for r in ops.approx_distinct_words(empty).collect()] == [(0.0,)]


# Lines made of a few words, delimiters and odd characters, invented for the test.
alphabet = st.sampled_from(list("ab A\t\n\r\f\u000b\u0001\u00e9\u00a0") + ["\U0001f600"])
texts = st.lists(st.one_of(st.none(), st.text(alphabet, max_size=30)), max_size=12)


@settings(max_examples=25, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(rows=texts)
def test_laws_hold_for_any_lines(spark, rows):
    df = spark.createDataFrame([(i % 3, t) for i, t in enumerate(rows)], "part int, text string")
    tokens = [w for t in rows if t for w in WORD.findall(t)]
    counts = {r["word"]: r["cnt"] for r in ops.word_count(df).collect()}
    assert counts == dict(collections.Counter(tokens))
    trimmed = [w.strip("".join(map(chr, range(33)))) for w in tokens]
    by_length = {r["category"]: r["cnt"] for r in ops.count_by_length(df).collect()}
    assert sum(by_length.values()) == sum(1 for t in trimmed if t)
    by_first = {r["category"]: r["cnt"] for r in ops.count_by_first_char(df).collect()}
    assert sum(by_first.values()) <= sum(by_length.values())
    merged = {r["word"]: r["cnt"] for r in
              ops.merge_counts(ops.partial_word_counts(df, "part")).collect()}
    assert merged == counts
    spread = {r["word"]: r["cnt"] for r in ops.word_count(df.repartition(5)).collect()}
    assert spread == counts


def test_heavy_hitter_exactly_at_the_share_is_kept(spark):
    # 1 "hot" among 200 words: exactly half a percent.
    text = "hot " + " ".join(f"w{i}" for i in range(199))
    df = spark.createDataFrame([(text,)], "text string")
    assert [tuple(r) for r in ops.heavy_hitters(df, share=0.005).collect() if r["word"] == "hot"] == [
        ("hot", 1.0)
    ]
    assert ops.heavy_hitters(df, share=0.005).count() == 200


def test_top_words_per_key_matches_a_full_sort_for_a_hot_key(spark):
    # One hot key with many words and ties, and a small one, invented for the test.
    rows = [("hot", " ".join(f"w{i % 50}" for i in range(i * 7, i * 7 + 40))) for i in range(30)]
    rows += [("small", "b a b"), ("empty", ""), ("none", None)]
    df = spark.createDataFrame(rows, "path string, text string")
    got = [tuple(r) for r in ops.top_words_per_key(df, "path", k=5).collect()]
    counts = collections.Counter()
    for path, text in rows:
        for word in WORD.findall(text or ""):
            counts[(path, word)] += 1
    expected = []
    for path in ("hot", "small"):
        ranked = sorted(((w, c) for (p, w), c in counts.items() if p == path),
                        key=lambda wc: (-wc[1], wc[0].encode("utf-8")))[:5]
        expected += [(path, i + 1, w, c) for i, (w, c) in enumerate(ranked)]
    assert sorted(got) == sorted(expected)
