"""Physical plans: partial aggregation before the shuffle, pruned scans, no Python."""

from __future__ import annotations


import pytest

from lexicount.plans import corpora, counts_tables, text_lines


def plan_of(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def optimized_of(df) -> str:
    return df._jdf.queryExecution().optimizedPlan().toString()


@pytest.mark.parametrize("query", [
    text_lines.word_count, text_lines.count_by_length, text_lines.count_by_first_char,
    corpora.word_count_documents, corpora.count_by_length_documents,
    counts_tables.merge_counts,
])
def test_aggregation_is_partial_before_the_exchange_and_stays_in_the_jvm(spark, sf0001, query):
    df = query(spark, sf0001)
    df.collect()
    plan = plan_of(df)
    assert "partial_" in plan or "partial_count" in plan
    assert "Python" not in plan and "ArrowEvalPython" not in plan and "BatchEvalPython" not in plan


def test_scans_read_only_the_needed_columns(spark, sf0001):
    plan = plan_of(text_lines.word_count(spark, sf0001))
    assert "ReadSchema: struct<text:string>" in plan or "struct<text:string>" in plan
    plan = plan_of(text_lines.count_by_length_per_path(spark, sf0001))
    assert "struct<path:string,text:string>" in plan


def test_classifier_is_not_repeated_in_a_filter_below_the_aggregate(spark, sf0001):
    for query in (text_lines.count_by_length, text_lines.count_by_first_char):
        optimized = optimized_of(query(spark, sf0001))
        below_aggregate = optimized.split("Aggregate", 1)[1]
        assert "Filter" not in below_aggregate


def test_distinct_paths_per_word_shuffle_only_pre_aggregated_rows(spark, sf0001):
    lines = plan_of(text_lines.files_per_word(spark, sf0001)).split("\n")
    hashed = [i for i, line in enumerate(lines) if "Exchange hashpartitioning" in line]
    assert len(hashed) == 2
    assert all("HashAggregate" in lines[i + 1] for i in hashed)


def test_heavy_hitters_reuse_the_word_count_shuffle(spark, sf0001):
    df = text_lines.approx_top_words(spark, sf0001)
    df.collect()
    assert "ReusedExchange" in plan_of(df)


def test_scans_are_spread_only_when_the_session_asks(spark, sf0001):
    assert "RoundRobinPartitioning" not in plan_of(text_lines.word_count(spark, sf0001))
    spark.conf.set("spark.lexicount.inputPartitions", "5")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "64m")
    try:
        assert "RoundRobinPartitioning(5)" in plan_of(text_lines.word_count(spark, sf0001))
    finally:
        spark.conf.unset("spark.lexicount.inputPartitions")
        spark.conf.unset("spark.sql.files.maxPartitionBytes")


def test_words_per_document_shuffle_once(spark, sf0001):
    from lexicount.plans import corpora

    assert plan_of(corpora.word_count_per_document(spark, sf0001)).count("Exchange hashpartitioning") == 1


def test_hashed_shards_reshuffle_only_aggregated_counts(spark, sf0001):
    from lexicount import operators as ops

    counts = ops.word_count(text_lines.lines(spark, sf0001, "text"))
    lines = plan_of(counts.repartition(4, "word").sortWithinPartitions("word")).split("\n")
    hashed = [i for i, line in enumerate(lines) if "Exchange hashpartitioning" in line]
    assert len(hashed) == 2
    assert all("HashAggregate" in lines[i + 1] for i in hashed)


@pytest.mark.parametrize("query", [text_lines.files_per_word, text_lines.partial_word_counts, text_lines.top_words_per_path])
def test_counts_by_file_split_large_files_over_tasks(spark, tmp_path, monkeypatch, query):
    rows = [("big", f"w{i % 50} same {i}") for i in range(2000)] + [("small", "same w1 w1"), ("small", None), ("other", "")]
    spark.createDataFrame(rows, "path string, text string").write.parquet(f"{tmp_path}/text_lines.parquet")
    whole = sorted(map(tuple, query(spark, str(tmp_path)).collect()))
    monkeypatch.setattr(text_lines, "PART_BYTES", 4000)
    monkeypatch.setattr(text_lines, "BLOCK_BYTES", 1000)
    parts = text_lines.lines_by_path(spark, str(tmp_path)).rdd.glom().map(lambda part: sum(len(r.text or "") for r in part)).collect()
    assert len(parts) > 4 and max(parts) < sum(parts) / 2
    assert sorted(map(tuple, query(spark, str(tmp_path)).collect())) == whole
