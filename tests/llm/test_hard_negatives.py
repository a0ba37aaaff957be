"""Hard negatives against scores of all pairs, on small made-up vectors with odd ones among them."""

from __future__ import annotations

import numpy as np
import pytest
from pyspark.sql import functions as F

from lexicount.llm import hard_negatives

SCHEMA = "id long, label int, vector array<double>, score string"


def all_pairs(rows: list[tuple], anchors: set[int]) -> list[tuple]:
    used = {}
    for number, label, vector, _ in rows:
        if None not in (number, label, vector) and all(x is not None and np.isfinite(x) for x in vector):
            used[number] = min(used.get(number, (label, vector)), (label, vector))
    width = max((len(v) for _, v in used.values()), default=0)
    of = {i: [int(x) for x in v] + [0] * (width - len(v)) for i, (_, v) in used.items()}
    found = []
    for a in anchors & used.keys():
        scores = sorted((-sum(x * y for x, y in zip(of[a], of[b])), b) for b in used if b != a)
        for p, positive in [(-s, b) for s, b in scores if used[b][0] == used[a][0]][:5]:
            fits = [(b, -s) for s, b in scores if used[b][0] != used[a][0] and 30 * p <= -100 * s <= 90 * p]
            found += [(a, positive, rank, b, p, s) for rank, (b, s) in enumerate(fits[:10], 1)]
    return sorted(found)


@pytest.mark.parametrize("scale", [100.0, 2.0**27])
def test_negatives_equal_those_of_all_pairs(spark, monkeypatch, scale):
    monkeypatch.setattr(hard_negatives, "RUN", 4)
    draw = np.random.default_rng(5)
    centres = draw.normal(size=(4, 6)) * scale
    rows = [(i, int(i % 3), np.floor(centres[draw.integers(4)] + draw.normal(size=6) * scale / 3).tolist(), "x") for i in range(300)]
    rows += [(1000 + i, i % 2, rows[0][2], "copy") for i in range(60)]
    rows += [(7, 0, rows[7][2], "x"), (7, 2, rows[8][2], "same id"), (None, 1, rows[1][2], "x"), (500, None, rows[1][2], "x"), (501, 1, None, "x"),
             (502, 1, [1.0, None], "x"), (503, 1, [float("nan")], "x"), (504, 1, [float("inf")], "x"), (505, 1, [0.0] * 6, "x"), (506, 2, [scale], "x"), (510, 1, [], "x")]
    got = hard_negatives.mine_hard_negatives(spark.createDataFrame(rows, SCHEMA).repartition(3), F.col("id") % 10 == 0).collect()
    assert sorted(map(tuple, got)) == all_pairs(rows, set(range(0, 2000, 10)))


def test_distant_runs_are_not_scored():
    import pyarrow as pa
    draw = np.random.default_rng(1)
    centres = np.eye(4) * 1000
    vectors = np.concatenate([centres[i] + draw.integers(-20, 20, (50, 4)) for i in range(4)]).astype(np.int64)
    rows = pa.table({"id": np.arange(200), "label": np.zeros(200, np.int64), "vector": vectors.tolist()})
    block = hard_negatives.Block(rows, np.eye(4))
    lowest, highest = block.bounds(vectors[:1])
    exact = block.vectors @ vectors[0]
    assert all((lowest[0, i] <= exact[a:b]).all() and (exact[a:b] <= highest[0, i]).all() for i, (a, b) in enumerate(zip(block.starts, block.ends)))
    assert (highest[0] >= 500_000).sum() == 1


def test_no_vectors(spark):
    assert hard_negatives.mine_hard_negatives(spark.createDataFrame([], SCHEMA), F.lit(True)).count() == 0
    assert hard_negatives.mine_hard_negatives(spark.createDataFrame([(1, 1, [1.0], "only")], SCHEMA), F.lit(True)).count() == 0
