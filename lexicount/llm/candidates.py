"""Similar pairs and their components from buckets of candidates, without comparing all pairs."""

from __future__ import annotations

import itertools
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window, functions as F

from lexicount.llm.components import connected_components
from lexicount.llm.tables import settled

BLOCK = 256
#: So many rows, at least, are searched for shared buckets at once.
CHUNK = 1 << 20
#: Buckets are dealt out in so many parts.
PARTS = 1024
#: Shared values are counted in tables of this many columns.
COLUMNS = 2048


def _packed(batches: Iterator[pa.RecordBatch], bands_of: Callable[[pa.Array], pa.ListArray] | None) -> Iterator[pa.RecordBatch]:
    """The pairs of an ``id`` and one of its ``bands``, many to a row: ``(part, ids, buckets)``."""
    for batch in batches:
        bands = batch.column("bands")
        bands = bands_of(bands) if bands_of else bands
        buckets = bands.flatten().to_numpy()
        ids = np.repeat(batch.column("id").to_numpy(), np.diff(bands.offsets.to_numpy()))
        part = (buckets % PARTS).astype(np.int16)
        order = np.argsort(part, kind="stable")
        parts, starts = np.unique(part[order], return_index=True)
        bounds = np.append(starts, len(order)).astype(np.int32)
        yield pa.RecordBatch.from_arrays(
            [pa.array(parts.astype(np.int32)), *(pa.ListArray.from_arrays(bounds, column[order]) for column in (ids, buckets))],
            ["part", "ids", "buckets"])


def _not_alone(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The pairs ``(id, bucket)`` whose bucket another pair has too, from packed rows.

    Between chunks one pair of every bucket stays, so a large bucket takes no more memory than another.
    """
    ids, buckets, met, chunk, size = np.zeros(0, np.int64), np.zeros(0, np.int64), np.zeros(0, bool), [], 0
    for batch in itertools.chain(batches, [None]):
        if batch is not None:
            chunk.append((batch.column("ids").flatten().to_numpy(), batch.column("buckets").flatten().to_numpy()))
            size += len(chunk[-1][0])
        if not chunk or batch is not None and size < max(CHUNK, len(ids)):
            continue
        ids, buckets = (np.concatenate(columns) for columns in zip((ids, buckets), *chunk))
        met, chunk, size = np.append(met, np.zeros(size, bool)), [], 0
        # Pairs of earlier chunks come first in their bucket.
        order = np.argsort(buckets, kind="stable")
        ids, buckets, met = ids[order], buckets[order], met[order]
        starts = np.flatnonzero(np.append(True, buckets[1:] != buckets[:-1])[:len(buckets)])
        sizes = np.diff(np.append(starts, len(buckets)))
        shared = np.repeat((sizes > 1) | met[starts], sizes)
        found = shared & ~met
        yield from pa.table({"id": ids[found], "bucket": buckets[found]}).to_batches(max_chunksize=10_000)
        ids, buckets, met = ids[starts], buckets[starts], shared[starts]


def with_company(banded: DataFrame, bands_of: Callable[[pa.Array], pa.ListArray] | None = None) -> DataFrame:
    """``(id, bucket, members)`` for every bucket that two rows or more of ``(id, bands)`` share.

    With ``bands_of`` the column ``bands`` holds something smaller, from which it makes the buckets.

    Most buckets hold one row.  They go before any are counted, and until then many pairs
    travel in one row, since there are several times as many as rows of ``banded``.
    """
    packed = banded.select("id", "bands").mapInArrow(
        lambda batches: _packed(batches, bands_of), "part int, ids array<long>, buckets array<long>")
    shared = packed.repartition("part").mapInArrow(_not_alone, "id long, bucket long")
    return shared.withColumn("members", F.count("*").over(Window.partitionBy("bucket")))


def shared_counts(sets: list[np.ndarray]) -> np.ndarray:
    """How many values each two of the sets have in common."""
    values, owner = np.concatenate(sets), np.repeat(np.arange(len(sets)), [len(s) for s in sets])
    order = np.argsort(values)
    values, owner = values[order], owner[order]
    number = np.cumsum(np.append(False, values[1:] != values[:-1]))
    # A value of a single set is in no intersection.
    often = np.bincount(number) > 1
    owner, number = owner[often[number]], (np.cumsum(often) - 1)[number[often[number]]]
    common = np.zeros((len(sets), len(sets)), np.int64)
    cuts = np.searchsorted(number, np.arange(0, often.sum() + COLUMNS, COLUMNS))
    for first, (start, end) in enumerate(zip(cuts[:-1], cuts[1:])):
        holds = np.zeros((len(sets), COLUMNS), np.float32)
        holds[owner[start:end], number[start:end] - first * COLUMNS] = 1
        common += (holds @ holds.T).astype(np.int64)
    return common


def _may_link(sets: list[np.ndarray], similarity: float) -> np.ndarray:
    """Which two of the sets can be similar, by their sizes and by the places their values fall into.

    Every place that only one of two sets fills holds a value that the other lacks, so no link is lost.
    """
    sizes = np.array([len(s) for s in sets])
    filled = np.zeros((len(sets), COLUMNS), np.float32)
    filled[np.repeat(np.arange(len(sets)), sizes), (np.concatenate(sets) % COLUMNS).astype(np.int64)] = 1
    crowded = sizes - filled.sum(axis=1)
    most = filled @ filled.T + np.minimum(crowded[:, None], crowded)
    return most * (1 + similarity) >= (similarity - 1e-9) * (sizes[:, None] + sizes) - 1e-3


def _links_within(
    batches: Iterator[pa.RecordBatch], similarity: float, sets_of: Callable[[pa.Array], list[np.ndarray]]
) -> Iterator[pa.RecordBatch]:
    """Links ``(a, b)`` between different roots, from rows sorted by ``pivot, low, high``."""

    def search(sets: list[np.ndarray], ids: np.ndarray, roots: np.ndarray, block: np.ndarray, distance: np.ndarray) -> Iterator[tuple]:
        may = (roots[:, None] != roots) & (np.abs(distance[:, None] - distance) <= 1 - similarity + 1e-9)
        if (block != block[0]).any():
            may &= block[:, None] != block
        if may.any():
            may &= _may_link(sets, similarity)
        if not may.any():
            return
        sizes, roots = np.array([len(s) for s in sets]), roots.copy()
        # Counting for all pairs at once pays only if many are left.
        every = shared_counts(sets) if may.mean() > 0.125 else None
        for i in np.flatnonzero(may.any(axis=1)):
            others = np.flatnonzero(may[i, i + 1:] & (roots[i + 1:] != roots[i])) + i + 1
            if not len(others):
                continue
            if every is not None:
                common = every[i, others]
            else:
                values = np.concatenate([sets[j] for j in others])
                at = np.minimum(np.searchsorted(sets[i], values), sizes[i] - 1)
                common = np.add.reduceat(sets[i][at] == values, np.cumsum(sizes[others]) - sizes[others], dtype=np.int64)
            for j in others[common >= (similarity - 1e-9) * (sizes[i] + sizes[others] - common)]:
                if roots[i] != roots[j]:
                    yield ids[i], ids[j]
                    roots[roots == roots[j]] = roots[i]

    held = None
    for batch in itertools.chain(batches, [None]):
        if batch is not None:
            held = pa.Table.from_batches([batch] if held is None else [*held.to_batches(), batch])
        if held is None or not len(held):
            continue
        keys = np.stack([held.column(c).to_numpy() for c in ("pivot", "low", "high")])
        cuts = np.concatenate([[0], np.flatnonzero((keys[:, 1:] != keys[:, :-1]).any(axis=0)) + 1, [len(held)]])
        # The last group may go on in the next batch.
        cuts = cuts if batch is None else cuts[:-1]
        columns, links, first = [held.column(c).to_numpy() for c in ("id", "root", "block", "distance")], [], 0
        while first < len(cuts) - 1:
            # Sets are made for several small groups, or one large group, at once.
            last = max(first + 1, int(np.searchsorted(cuts, cuts[first] + 2 * BLOCK, "right")) - 1)
            start = cuts[first]
            sets = sets_of(held.column("content").slice(start, cuts[last] - start).combine_chunks())
            for a, b in zip(cuts[first:last], cuts[first + 1:last + 1]):
                if b - a > 1:
                    links += search(sets[a - start:b - start], *(column[a:b] for column in columns))
            first = last
        held = held.slice(cuts[-1])
        yield pa.RecordBatch.from_arrays([pa.array([link[end] for link in links], pa.int64()) for end in (0, 1)], ["a", "b"])


def link_buckets(
    buckets: DataFrame, contents: DataFrame, similarity: float,
    compare: Callable[[DataFrame], DataFrame], sets_of: Callable[[pa.Array], list[np.ndarray]],
) -> DataFrame:
    """``(id, root)`` for every member, ``root`` being its component's smallest id.

    ``buckets`` is a written table of ``id``, ``bucket`` and ``members``.
    ``compare`` adds the exact Jaccard ``similarity`` to pairs ``(a, b)``;
    ``sets_of`` gives the sorted sets behind the column ``content`` of ``contents``.

    1. Each member is compared with its bucket's pivot, the member with the most
       company in all its buckets: the centre of a group of copies.
    2. What these links connect needs no further comparison.  The others that have
       a pivot in common are compared in blocks of about :data:`BLOCK` members, a
       pair of blocks to a task, unless their sizes or their distances from the
       pivot rule a link out (Jaccard distance is a metric).  Only links leave a task.
    """
    company = buckets.groupBy("id").agg(F.sum("members").alias("company"))
    pivots = buckets.join(company, "id").groupBy("bucket").agg(F.max(F.struct("company", "id"))["id"].alias("pivot"))
    measured = settled(compare(
        buckets.join(pivots, "bucket").filter("id != pivot")
        .select(F.col("pivot").alias("a"), F.col("id").alias("b")).distinct()), "measured")
    links = measured.filter(F.col("similarity") >= similarity - 1e-9).select("a", "b")
    everyone = buckets.select("id").distinct()

    def rooted(links: DataFrame) -> DataFrame:
        joined = connected_components(links).withColumnRenamed("node", "id")
        return settled(everyone.join(joined, "id", "left").select("id", F.coalesce("root", "id").alias("root")), "roots")

    roots = rooted(links)
    near = measured.select(F.col("a").alias("pivot"), F.col("b").alias("id"), (1 - F.col("similarity")).alias("distance")).join(roots, "id")
    mixed = near.groupBy("pivot").agg(
        F.min("root").alias("least"), F.max("root").alias("most"), F.ceil(F.count("*") / BLOCK).alias("blocks")
    ).filter("least < most").select("pivot", "blocks")
    dealt = (
        near.join(mixed, "pivot").withColumn("block", F.pmod(F.xxhash64("id"), F.col("blocks")))
        .withColumn("other", F.explode(F.sequence(F.lit(0).cast("long"), F.col("blocks") - 1)))
        .withColumn("low", F.least("block", "other")).withColumn("high", F.greatest("block", "other"))
        .join(contents, "id").select("pivot", "low", "high", "block", "id", "root", "distance", "content"))
    more = settled(
        dealt.repartition("pivot", "low", "high").sortWithinPartitions("pivot", "low", "high")
        .mapInArrow(lambda batches: _links_within(batches, similarity, sets_of), "a long, b long"), "similar-pairs")
    return roots if more.isEmpty() else rooted(links.union(more))
