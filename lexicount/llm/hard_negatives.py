"""Hard negatives for contrastive training: vectors of other labels that lie nearly as close as a positive.

An anchor's positives are the vectors of its own label with the highest scores; for each
positive, negatives are the highest-scoring vectors of other labels whose score lies in a
window given in percent of the positive's.  A score is the exact inner product of integers.

*Angular triangle filter.*  Every vector's angles to a few reference directions are stored.
The angle between two vectors is at least the difference of their angles to any reference and
at most the sum, which gives an interval for its cosine and, times the norms, for the score.
Vectors of one label and similar direction form runs; only runs whose score interval overlaps
a wanted window are scored.  Intervals are widened by more than any rounding error, so the
filter never changes a result.

*Distribution.*  Vectors are dealt to blocks of bounded size, one held by a task at a time,
and the anchors stream past every block.  A block returns its few best candidates, and
the best of all blocks are ranked per anchor.  No pair of vectors is ever a row.

Rows without id or label, without a vector, or with a null or non-finite component take no
part, nor do vectors so long (2**31 or more) that scores could exceed 64 bits.  Rows with the
same id count as one, the one with the smallest label and vector.  Shorter vectors count as
filled up with zeros.  Equal scores rank by id.  An empty table gives an empty result.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window, functions as F

from lexicount.llm.tables import settled

HELD = 1 << 16
REFERENCES = 8
RUN = 64
#: More than the rounding error of a stored angle.
SLACK = 1e-6

Work = Callable[["Block", pa.RecordBatch, np.ndarray], dict[str, np.ndarray]]


def _matrix(column: pa.Array, width: int) -> np.ndarray:
    """The integer vectors of an Arrow column, filled up with zeros."""
    sizes = np.diff(column.offsets.to_numpy())
    found = np.zeros((len(column), width), np.int64)
    found[np.arange(width) < sizes[:, None]] = column.flatten().to_numpy()
    return found


def _angles(vectors: np.ndarray, norms: np.ndarray, references: np.ndarray) -> np.ndarray:
    """The angle of every vector to every reference direction (a right angle for a vector of zeros)."""
    return np.arccos(np.clip(vectors @ references.T / np.maximum(norms, 1)[:, None], -1, 1))


class Block:
    """Vectors held by a task, ordered in runs of one label and similar direction."""

    def __init__(self, rows: pa.Table, references: np.ndarray):
        ids, labels = (rows.column(name).to_numpy() for name in ("id", "label"))
        vectors = _matrix(rows.column("vector").combine_chunks(), references.shape[1])
        norms = np.linalg.norm(vectors.astype(float), axis=1)
        angles = _angles(vectors, norms, references)
        nearest = angles.argmin(axis=1)
        order = np.lexsort((ids, angles.min(axis=1), nearest, labels))
        self.ids, self.vectors, self.references = ids[order], vectors[order], references
        new = np.append(True, np.diff(labels[order]) != 0)
        place = np.arange(len(order)) - np.maximum.accumulate(np.where(new, np.arange(len(order)), 0))
        self.starts = np.flatnonzero(place % RUN == 0)
        self.ends = np.append(self.starts[1:], len(order))
        self.labels = labels[order][self.starts]
        least, most = np.minimum.reduceat, np.maximum.reduceat
        self.angles = least(angles[order], self.starts), most(angles[order], self.starts)
        self.norms = least(norms[order], self.starts), most(norms[order], self.starts)

    def bounds(self, vectors: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Lowest and highest possible score of every anchor with the members of every run."""
        norms = np.linalg.norm(vectors.astype(float), axis=1)
        angles = _angles(vectors, norms, self.references)
        near, far = np.zeros((len(vectors), len(self.starts))), np.full((len(vectors), len(self.starts)), np.pi)
        for own, low, high in zip(angles.T, self.angles[0].T, self.angles[1].T):
            own = own[:, None]
            near = np.maximum(near, np.maximum(low - own, own - high))
            far = np.minimum(far, np.minimum(own + high, 2 * np.pi - own - low))
        highest, lowest = np.cos(np.maximum(near - SLACK, 0)), np.cos(np.minimum(far + SLACK, np.pi))
        short, long = self.norms[0] * norms[:, None], self.norms[1] * norms[:, None]
        room = 1 + 1e-9 * long
        return lowest * np.where(lowest < 0, long, short) - room, highest * np.where(highest > 0, long, short) + room

    def scores(self, vectors: np.ndarray, wanted: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Exact scores of the anchors with the members of the ``wanted`` runs, and which ones were scored."""
        # Floating-point products of integers are exact below 2**53.
        exact = np.linalg.norm(vectors.astype(float), axis=1).max() * self.norms[1].max() < 2**52
        kind = np.float64 if exact else np.int64
        found, scored = np.zeros((len(vectors), len(self.ids)), np.int64), np.zeros((len(vectors), len(self.ids)), bool)
        anchors, members = vectors.astype(kind), self.vectors.astype(kind)
        for run in np.flatnonzero(wanted.any(axis=0)):
            rows, at = np.flatnonzero(wanted[:, run]), slice(self.starts[run], self.ends[run])
            found[rows, at] = anchors[rows] @ members[at].T
            scored[rows, at] = True
        return found, scored

    def best(self, scores: np.ndarray, fit: np.ndarray, count: int) -> np.ndarray:
        """Places of the ``count`` best members among those that ``fit``."""
        (at,) = np.nonzero(fit)
        if len(at) > count:
            at = at[scores[at] >= np.partition(scores[at], -count)[-count]]
        return at[np.lexsort((self.ids[at], -scores[at]))[:count]]


def _meet(vectors: DataFrame, anchors: DataFrame, blocks: int, references: np.ndarray, work: Work, schema: str) -> DataFrame:
    """Run ``work`` on every block of ``vectors`` with all ``anchors``, some at a time."""
    held = vectors.select("block", F.lit(0).alias("side"), "id", "label", "vector", *[
        F.lit(None).cast(kind).alias(name) for name, kind in anchors.dtypes if name not in ("id", "label", "vector")])
    every = F.explode(F.sequence(F.lit(0), F.lit(blocks - 1))).alias("block")
    passing = anchors.select(every, F.lit(1).alias("side"), "*").select(held.columns)

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        key, rows, block = None, [], None
        for batch in batches:
            keys = batch.column("block").to_numpy() * 2 + batch.column("side").to_numpy()
            cuts = [0, *(np.flatnonzero(np.diff(keys)) + 1), len(keys)] if len(keys) else []
            for start, end in zip(cuts[:-1], cuts[1:]):
                here, side = divmod(int(keys[start]), 2)
                if here != key:
                    key, rows, block = here, [], None
                if not side:
                    rows.append(batch.slice(start, end - start))
                elif rows:
                    block = block or Block(pa.Table.from_batches(rows), references)
                    step = max(1, (1 << 22) // len(block.ids))
                    for first in range(start, end, step):
                        some = batch.slice(first, min(step, end - first))
                        found = work(block, some, _matrix(some.column("vector"), references.shape[1]))
                        yield pa.RecordBatch.from_arrays([pa.array(column) for column in found.values()], [*found])

    return (held.union(passing).repartition(blocks, "block").sortWithinPartitions("block", "side")
            .mapInArrow(search, schema))


def _gathered(found: list[tuple]) -> list[np.ndarray]:
    return [np.concatenate(column) for column in zip(*found)]


def mine_hard_negatives(
    table: DataFrame, is_anchor: Column, id_col: str = "id", label: str = "label", vector: str = "vector",
    positives: int = 5, negatives: int = 10, least: int = 30, most: int = 90,
) -> DataFrame:
    """``(anchor_id, positive_id, rank, negative_id, positive_score, negative_score)`` for the rows where ``is_anchor``.

    A negative's score lies between ``least`` and ``most`` percent of the positive's.
    """
    usable = F.forall("vector", lambda x: x.isNotNull() & (F.abs(x) < float("inf"))) & (
        F.aggregate("vector", F.lit(0.0), lambda total, x: total + x * x) < 2.0**62)
    rows = table.select(
        F.col(id_col).cast("long").alias("id"), F.col(label).cast("long").alias("label"),
        F.coalesce(is_anchor, F.lit(False)).alias("anchor"), F.col(vector).cast("array<double>").alias("vector"),
    ).filter("id is not null and label is not null and vector is not null").filter(usable)
    rows = settled(rows.groupBy("id").agg(F.min(F.struct(
        "label", F.transform("vector", lambda x: x.cast("long")).alias("vector"), "anchor")).alias("row"))
        .select("id", "row.*"), "vectors")
    count, width = rows.agg(F.count("*"), F.max(F.size("vector"))).first()
    spark = table.sparkSession
    blocks = max(-(-count // HELD), int(spark.conf.get("spark.sql.shuffle.partitions")))
    chosen = rows.orderBy(F.xxhash64("id"), "id").limit(REFERENCES).select("vector").toArrow()
    references = _matrix(chosen.column("vector").combine_chunks(), width or 0).astype(float)
    references /= np.maximum(np.linalg.norm(references, axis=1), 1)[:, None]
    vectors = rows.withColumn("block", F.pmod(F.xxhash64("id"), F.lit(blocks)).cast("int"))
    anchors = rows.filter("anchor").drop("anchor")

    def nearest_positives(block: Block, some: pa.RecordBatch, own: np.ndarray) -> dict[str, np.ndarray]:
        ids, labels = (some.column(name).to_numpy() for name in ("id", "label"))
        lowest, highest = block.bounds(own)
        alike = block.labels == labels[:, None]
        # A run with enough members besides the anchor itself promises that many scores of its lowest or more.
        enough = alike & (block.ends - block.starts > positives)
        promised = np.where(enough, lowest, -np.inf).max(axis=1)
        scores, scored = block.scores(own, alike & (highest >= promised[:, None]))
        found = [(ids[:0], ids[:0], ids[:0])]
        for row, anchor in enumerate(ids):
            at = block.best(scores[row], scored[row] & (block.ids != anchor), positives)
            found.append((np.full(len(at), anchor), block.ids[at], scores[row, at]))
        return dict(zip(("anchor_id", "id", "score"), _gathered(found)))

    def nearest_negatives(block: Block, some: pa.RecordBatch, own: np.ndarray) -> dict[str, np.ndarray]:
        ids, labels = (some.column(name).to_numpy() for name in ("id", "label"))
        pairs = some.column("positives")
        of, (positive, limit) = np.repeat(np.arange(len(ids)), np.diff(pairs.offsets.to_numpy())), (
            pairs.flatten().field(name).to_numpy() for name in ("id", "score"))
        lowest, highest = block.bounds(own)
        wanted = np.zeros(lowest.shape, bool)
        np.logical_or.at(wanted, of, (highest[of] >= least / 100 * limit[:, None]) & (lowest[of] <= most / 100 * limit[:, None]))
        scores, scored = block.scores(own, wanted & (block.labels != labels[:, None]))
        found = [(ids[:0],) * 5]
        for row, other, score in zip(of, positive, limit):
            # Bounds on the negative's score itself, rounded inwards.
            fit = scored[row] & (scores[row] >= -(-least * int(score) // 100)) & (scores[row] <= most * int(score) // 100)
            at = block.best(scores[row], fit, negatives)
            same = np.full(len(at), 1)
            found.append((same * ids[row], same * other, same * score, block.ids[at], scores[row, at]))
        return dict(zip(("anchor_id", "positive_id", "positive_score", "id", "score"), _gathered(found)))

    def ranked(found: DataFrame, count: int, *keys: str) -> DataFrame:
        order = Window.partitionBy(*keys).orderBy(F.desc("score"), "id")
        return found.withColumn("rank", F.row_number().over(order)).filter(F.col("rank") <= count)

    near = ranked(_meet(vectors, anchors, blocks, references, nearest_positives,
                        "anchor_id long, id long, score long"), positives, "anchor_id")
    with_positives = settled(anchors.join(near.groupBy(F.col("anchor_id").alias("id")).agg(
        F.sort_array(F.collect_list(F.struct("rank", "id", "score"))).alias("positives")), "id"), "anchors")
    hard = _meet(vectors, with_positives, blocks, references, nearest_negatives,
                 "anchor_id long, positive_id long, positive_score long, id long, score long")
    return ranked(hard, negatives, "anchor_id", "positive_id").select(
        "anchor_id", "positive_id", "rank", F.col("id").alias("negative_id"), "positive_score",
        F.col("score").alias("negative_score"))
