"""Near-duplicate documents: SuperMinHash signatures, banding, exact verification, components.

A document's set holds its distinct five-word shingles (A-Z lower-cased), or its
whole word sequence when that is shorter.  Documents are linked when their sets'
Jaccard similarity reaches ``similarity``.

* SuperMinHash gives each shingle a random permutation of the signature's slots,
  and each slot the smallest rank it gets.  Ranks of one shingle are correlated,
  which lowers the variance, and a text stops as soon as no slot can improve.
* Documents that share a band of slots are candidates.  With 32 bands of 4, a
  pair at 0.75 is missed with a probability of about 5 in a million.
* Equal sets are merged first.  In each bucket all members are compared with one
  pivot, and then only the pairs that may still be linked (``candidates``).
* Similarities are confirmed on the full sets.

Null and wordless texts have empty sets and no links.  Rows with the same id are
one document.  A row without an id joins the rows with its set; if none of them
has an id, it stays.  An empty table gives an empty result.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, functions as F

from lexicount.llm.candidates import link_buckets, with_company
from lexicount.llm.tables import settled
from lexicount.llm.texts import LOWER_ASCII, Slice, find_words, map_texts, mix, runs, span_hashes
from lexicount.sources import read_table

SHINGLE = 5
BANDS, ROWS = 32, 4
SLOTS = BANDS * ROWS


def shingle_sets(part: Slice, length: int = SHINGLE) -> list[np.ndarray]:
    """Each text's distinct shingle fingerprints, sorted."""
    words = find_words(part)
    hashes = span_hashes(LOWER_ASCII[part.data], words.starts, words.ends)
    full, sets = runs(hashes, length), []
    for start, end in zip(words.bounds[:-1], words.bounds[1:]):
        if end - start >= length:
            sets.append(np.unique(full[start:end - length + 1]))
        elif end > start:
            sets.append(runs(hashes[start:end], int(end - start)) + np.uint64(end - start))
        else:
            sets.append(np.zeros(0, np.uint64))
    return sets


def super_minhash(values: np.ndarray, owner: np.ndarray, count: int, slots: int = SLOTS) -> np.ndarray:
    """Signatures of ``count`` sets: ``values[i]`` belongs to set ``owner[i]`` (ascending).

    A slot holds ``rank * 2**56`` plus a random fraction of the shingle that won it.
    """
    signature = np.full(count * slots, np.iinfo(np.uint64).max, np.uint64)
    places = None
    for rank in range(slots):
        drawn = mix(values + np.uint64((rank + 1) * 0x9E3779B97F4A7C15 % 2**64))
        pick = rank + ((drawn & np.uint64(0xFFFFFFFF)) * np.uint64(slots - rank) >> np.uint64(32)).astype(np.int64)
        if places is None:
            slot = pick
        else:
            at = np.arange(len(values))
            slot = places[at, pick].astype(np.int64)
            places[at, pick] = places[:, rank]
        np.minimum.at(signature, owner * slots + slot, (drawn >> np.uint64(8)) + np.uint64(rank << 56))
        open_sets = signature.reshape(count, slots).max(axis=1) >= np.uint64((rank + 1) << 56)
        going = open_sets[owner]
        if not going.any():
            break
        if places is None:
            places = np.tile(np.arange(slots, dtype=np.uint16), (int(going.sum()), 1))
            places[np.arange(len(places)), pick[going]] = 0
        elif not going.all():
            places = places[going]
        if not going.all():
            values, owner = values[going], owner[going]
    return signature.reshape(count, slots)


def _sketch(part: Slice) -> dict:
    sets = shingle_sets(part)
    sizes = np.array([len(s) for s in sets])
    values = np.concatenate(sets)
    owner = np.repeat(np.arange(len(sets)), sizes)
    signature = super_minhash(values, owner, len(sets)).reshape(len(sets), BANDS, ROWS)
    bands = np.zeros((len(sets), BANDS), np.uint64)
    for row in range(ROWS):
        bands = mix(bands + signature[:, :, row])
    bands = mix(bands + np.arange(BANDS, dtype=np.uint64))
    sums = np.zeros((2, len(values) + 1), np.uint64)
    np.cumsum(mix(values), out=sums[0, 1:])
    np.cumsum(mix(values ^ np.uint64(0x5851F42D4C957F2D)), out=sums[1, 1:])
    ends = np.cumsum(sizes)
    low, high = (sums[:, ends] - sums[:, ends - sizes]).view(np.int64)
    spread = pa.ListArray.from_arrays(
        np.concatenate([[0], np.cumsum(np.where(sizes > 0, BANDS, 0))]).astype(np.int32),
        bands[sizes > 0].reshape(-1).view(np.int64))
    return {"n_shingles": sizes, "low": low, "high": high, "bands": spread}


def _sets(part: Slice) -> dict:
    sets = shingle_sets(part)
    return {"shingles": pa.ListArray.from_arrays(
        np.concatenate([[0], np.cumsum([len(s) for s in sets])]).astype(np.int32),
        np.concatenate(sets).view(np.int64))}


def _compared(pairs: DataFrame, sets: DataFrame) -> DataFrame:
    """The pairs ``(a, b)`` with the Jaccard similarity of their full sets."""
    of = lambda end: sets.select(F.col("id").alias(end), F.col("shingles").alias(f"set_{end}"))
    common = F.size(F.array_intersect("set_a", "set_b"))
    return (
        pairs.join(of("b"), "b").join(of("a"), "a")
        .select("a", "b", common.alias("common"), (F.size("set_a") + F.size("set_b")).alias("total"))
        .select("a", "b", (F.col("common") / (F.col("total") - F.col("common"))).alias("similarity")))


def _sorted_lists(column: pa.Array) -> list[np.ndarray]:
    bounds, values = column.offsets.to_numpy(), column.values.to_numpy()
    return [np.sort(values[a:b]) for a, b in zip(bounds[:-1], bounds[1:])]


def near_dedup(
    docs: DataFrame, id_col: str = "doc_id", text: str = "text", similarity: float = 0.75
) -> DataFrame:
    """``(id, n_shingles, component_id, kept)`` for every row; one document of each component stays."""
    docs = docs.select(F.col(id_col).alias("id"), F.col(text).alias("text"))
    sketches = settled(
        map_texts(docs, "text", ["id"], _sketch, "n_shingles long, low long, high long, bands array<bigint>")
        .select("row.id", "n_shingles", "low", "high", "bands"), "sketches")
    same_set = ["low", "high", "n_shingles"]
    classes = sketches.filter("n_shingles > 0").groupBy(*same_set).agg(F.min("id").alias("first_id"))
    first = classes.filter("first_id is not null").select(F.col("first_id").alias("id"))
    buckets = settled(
        with_company(sketches.join(first, "id", "left_semi")), "buckets")
    sets = settled(
        map_texts(docs.join(buckets.select("id").distinct(), "id", "left_semi"), "text", ["id"], _sets,
                  "shingles array<bigint>").select("row.id", "shingles").distinct(), "shingle-sets")
    roots = link_buckets(
        buckets, sets.withColumnRenamed("shingles", "content"), similarity, lambda pairs: _compared(pairs, sets), _sorted_lists)

    labels = classes.join(roots.withColumnRenamed("id", "first_id"), "first_id", "left").select(
        *same_set, F.coalesce("root", "first_id").alias("component_id"))
    component = F.coalesce("component_id", "id")
    return sketches.join(labels, same_set, "left").select(
        F.col("id").alias(id_col), "n_shingles", component.alias("component_id"),
        F.coalesce(F.col("id") == component, component.isNull()).alias("kept"))


def near_duplicates_of_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document's group of near duplicates, and whether it is the one that stays."""
    return near_dedup(read_table(spark, tables_dir, "documents", ["doc_id", "text"]))
