"""Buckets that rows share, and the sizes of intersections, against plain Python."""

from __future__ import annotations

import collections
import random

import numpy as np
import pyarrow as pa
import pytest

from lexicount.llm import candidates


def test_shared_buckets(spark):
    draw = random.Random(3)
    # Made up for the test: bucket 5 is in every row, the others are rare.
    rows = [(i, [5, *draw.sample(range(-3000, 3000, 7), 3)]) for i in range(500)]
    members = collections.Counter(bucket for _, bands in rows for bucket in bands)
    found = candidates.with_company(spark.createDataFrame(rows, "id long, bands array<long>").repartition(4))
    assert sorted(map(tuple, found.select("id", "bucket", "members").collect())) == sorted(
        (i, bucket, members[bucket]) for i, bands in rows for bucket in bands if members[bucket] > 1)


def test_shared_buckets_are_found_across_chunks(monkeypatch):
    monkeypatch.setattr(candidates, "CHUNK", 3)
    buckets = [1, 2, 3, 4, 1, 5, 6, 7, 1, 2, 8, 9, 9, 1]
    batches = [pa.record_batch({"ids": [[i]], "buckets": [[bucket]]}) for i, bucket in enumerate(buckets)]
    found = [i for batch in candidates._not_alone(iter(batches)) for i in batch.column("id").to_pylist()]
    assert sorted(found) == [i for i, bucket in enumerate(buckets) if buckets.count(bucket) > 1]


def test_shared_counts(monkeypatch):
    monkeypatch.setattr(candidates, "COLUMNS", 8)
    draw = random.Random(4)
    sets = [np.array(sorted(draw.sample(range(90), draw.randint(1, 40)))) for _ in range(30)]
    counts = candidates.shared_counts(sets)
    assert all(counts[i, j] == len({*sets[i]} & {*sets[j]}) for i in range(30) for j in range(30) if i != j)


def test_links_of_many_small_groups(monkeypatch):
    monkeypatch.setattr(candidates, "COLUMNS", 64)
    draw = random.Random(6)
    # Made up for the test: 300 groups of two to six sets, some of them near copies; one group of 40 in two blocks.
    rows, sets = [], {}
    for pivot in range(301):
        base = draw.sample(range(10_000), 50)
        for _ in range(draw.randint(2, 6) if pivot else 40):
            kept = draw.choice([0, 20, 45])
            sets[len(rows)] = np.array(sorted({*base[:kept], *draw.sample(range(10_000), 50 - kept)}))
            rows.append({"pivot": pivot, "low": 0, "high": 0 if pivot else 1, "id": len(rows), "root": len(rows),
                         "block": 0 if pivot else len(rows) % 2, "distance": 0.3, "content": str(len(rows))})
    calls = []

    def sets_of(column: pa.Array) -> list[np.ndarray]:
        calls.append(len(column))
        return [sets[int(i)] for i in column.to_pylist()]

    batches = pa.Table.from_pylist(rows).to_batches(max_chunksize=500)
    found = [(a, b) for batch in candidates._links_within(iter(batches), 0.6, sets_of) for a, b in zip(*batch.to_pydict().values())]

    def joined(links: list[tuple[int, int]]) -> list[int]:
        roots = list(range(len(rows)))
        for a, b in links:
            roots = [roots[a] if root == roots[b] else root for root in roots]
        return [roots.index(root) for root in roots]

    similar = [
        (a["id"], b["id"]) for i, a in enumerate(rows) for b in rows[i + 1:i + 40]
        if a["pivot"] == b["pivot"] and (a["pivot"] or a["block"] != b["block"])
        and len({*sets[a["id"]]} & {*sets[b["id"]]}) >= 0.6 * len({*sets[a["id"]]} | {*sets[b["id"]]})]
    assert similar and joined(found) == joined(similar) and {*found} <= {*similar}
    # Making the sets of one group at a time would take most of the work.
    assert len(calls) < 10
