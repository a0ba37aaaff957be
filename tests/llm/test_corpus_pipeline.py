"""The corpus pipeline from documents to token ids, on small made-up rows."""

from __future__ import annotations

import random

import corpus_pipeline
from lexicount.llm.tables import settled

SCHEMA = "doc_id long, text string, source string, lang string, n_chars long, row string, kept string"


def test_each_stage_takes_effect(spark, tmp_path):
    draw = random.Random(3)
    prose = lambda n: [f"w{draw.randrange(900)}" + ("," if i % 5 == 4 else "") for i in range(n)]
    base, other, nameless = prose(60), prose(50), prose(40)
    broken = "\n".join(" ".join(base[i:i + 12]) for i in range(0, 60, 12))
    texts = {1: " ".join(base), 2: broken, 3: " ".join(base), 4: None, 5: " ".join(other), 6: "too short", 7: ""}
    rows = [(i, text, "web", None, None, "x", "y") for i, text in [*texts.items(), (None, " ".join(nameless))]]
    spark.createDataFrame(rows, SCHEMA).write.parquet(f"{tmp_path}/documents.parquet")
    docs = spark.read.parquet(f"{tmp_path}/documents.parquet")
    columns, left = docs.columns, []
    for name, stage in corpus_pipeline.STAGES:
        docs = settled(stage(spark, docs, str(tmp_path)), "stage")
        left.append({row.doc_id for row in docs.collect()})
        assert docs.columns == columns or name == "piece ids"
    assert left == [{1, 2, 3, 5, None}, {1, 2, 5, None}, {1, 5, None}, {1, 5, None}, {1, 5, None}]
    assert all(row.ids for row in docs.collect())


def test_no_documents(spark, tmp_path):
    spark.createDataFrame([], SCHEMA).write.parquet(f"{tmp_path}/documents.parquet")
    assert corpus_pipeline.run(spark, str(tmp_path)).count() == 0
