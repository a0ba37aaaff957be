"""Words per document, counted in parts of bounded size."""

from __future__ import annotations

from pyspark.sql import functions as F

from lexicount.plans import corpora


def test_parts_grow_with_the_texts(spark, monkeypatch):
    monkeypatch.setattr(corpora, "PART_BYTES", 100)
    docs = spark.createDataFrame([(i % 150, "a b a") for i in range(300)] + [(None, "a"), (7, None)], "doc_id long, text string")
    bags = corpora.word_bags(docs)
    assert bags.select(F.spark_partition_id()).distinct().count() > 10
    assert {(row.doc_id, row.word): row.cnt for row in bags.collect()} == {
        **{(i, "a"): 4 for i in range(150)}, **{(i, "b"): 2 for i in range(150)}, (None, "a"): 1}
