"""Repeated passages: every word inside a run of 20 words that also starts earlier goes.

"Earlier" is a smaller document id, or an earlier word of the same document; runs
are judged on the input.  No two documents are compared that share nothing:

1. Every 20-word window is named after its smallest 8-word run (by fingerprint).
   Neighbouring windows with the same anchor form a passage, so equal windows lie
   in passages with equal anchors.
2. Anchors are counted.  Passages with an anchor of their own are unique and go no
   further.  Of equal passages all but the first are repeated as a whole.
3. Different passages with the same anchor may still share some windows.  They are
   dealt out to shards by anchor, and each shard builds a compressed FM-index over
   the first copy of each passage.  Backward search over its wavelet tree finds
   each window's first occurrence in the shard, which is its first in the corpus.
4. An anchor whose different passages would outgrow a shard, such as a footer beside
   ever other text, gets several.  Each window goes to the one its words name, so that
   equal windows still meet, and neighbours bound for the same shard stay together as a
   piece.  Of equal pieces only the first is indexed, so a very common window
   does not fill its shard.

Null and short texts lose nothing.  Rows with the same id are one document and do
not repeat each other; rows without an id lose nothing and repeat nothing.  An
empty table gives an empty result.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, functions as F

from lexicount.llm.fm_index import FMIndex
from lexicount.llm.tables import settled
from lexicount.llm.texts import (
    Slice, Words, _BASE, find_words, map_texts, mix, runs, slices, span_hashes)
from lexicount.sources import read_table

WINDOW, ANCHOR = 20, 8
SHARD_WORDS = 400_000
#: The most words and windows of one passage: as it is, and cut into single windows.
PASSAGE_WORDS, CUT_PASSAGE_WORDS = 45, 273
PASSAGE = "anchor: bigint, print: bigint, start: int, windows: int"
#: A string has less than 2**31 bytes, so fewer than 2**30 words.
_PLACE_BITS = np.uint64(32)


def _passages(part: Slice) -> tuple[Words, np.ndarray, dict[str, np.ndarray]]:
    """The slice's words, and text number, anchor, fingerprint, first word and windows of its passages."""
    words = find_words(part)
    prints = span_hashes(part.data, words.starts, words.ends)
    count = max(0, len(prints) - WINDOW + 1)
    whole = words.text[:count] == words.text[WINDOW - 1:] if count else np.zeros(0, bool)
    grams = runs(prints, ANCHOR)
    least = (grams >> _PLACE_BITS << _PLACE_BITS) + np.arange(len(grams), dtype=np.uint64)
    width, span = 1, WINDOW - ANCHOR + 1
    while width < span:
        step = min(width, span - width)
        least = np.minimum(least[:len(least) - step], least[step:]) if len(least) > step else least[:0]
        width += step
    place = (least[:count] & ((np.uint64(1) << _PLACE_BITS) - np.uint64(1))).astype(np.int64)
    fresh = whole.copy()
    fresh[1:] &= ~whole[:-1] | (place[1:] != place[:-1]) | (words.text[1:count] != words.text[:count - 1][:len(whole) - 1])
    starts = np.flatnonzero(fresh)
    stops = np.flatnonzero(whole & np.append(fresh[1:] | ~whole[1:], True)) + 1 if count else starts
    sums = np.zeros(len(prints) + 1, np.uint64)
    powers = np.multiply.accumulate(np.append(np.uint64(1), np.full(len(prints), _BASE, np.uint64)))
    back = np.multiply.accumulate(np.append(np.uint64(1), np.full(len(prints), pow(_BASE, -1, 2**64), np.uint64)))
    np.cumsum(prints * powers[:-1], out=sums[1:])
    content = mix((sums[stops + WINDOW - 1] - sums[starts]) * back[starts] + (stops - starts).astype(np.uint64))
    return words, prints, {
        "text": words.text[starts], "anchor": grams[place[starts]].view(np.int64), "print": content.view(np.int64),
        "start": starts, "windows": stops - starts}


def _anchors(part: Slice) -> dict:
    _, _, found = _passages(part)
    bounds = np.searchsorted(found["text"], np.arange(len(part.bounds))).astype(np.int32)
    return {"passages": pa.ListArray.from_arrays(bounds, pa.StructArray.from_arrays(
        [pa.array(found["anchor"]), pa.array(found["print"])], ["anchor", "print"]))}


def _shared_passages(part: Slice, shared: pa.Array) -> dict:
    """Passages with a shared anchor; ``content`` only where other passages have the same anchor."""
    words, _, found = _passages(part)
    lists = shared.flatten()
    owner = np.repeat(np.arange(len(shared)), np.diff(shared.offsets.to_numpy()))
    key = lambda text, anchor: mix(anchor.view(np.uint64) + mix(text.astype(np.uint64)))
    wanted = key(owner, lists.field("anchor").to_numpy())
    order = np.argsort(wanted)
    own = key(found["text"], found["anchor"])
    at = np.minimum(np.searchsorted(wanted[order], own), max(len(wanted) - 1, 0))
    hit = wanted[order][at] == own if len(wanted) else np.zeros(len(own), bool)
    mixed = np.zeros(len(own), bool)
    mixed[hit] = lists.field("mixed").to_numpy(zero_copy_only=False)[order][at[hit]]
    raw = part.data.tobytes()
    rows: list[list] = [[] for _ in shared]
    seen: set = set()
    for i in np.flatnonzero(hit).tolist():
        text, start, windows = int(found["text"][i]), int(found["start"][i]), int(found["windows"][i])
        same = text, int(found["print"][i])
        content = None
        if mixed[i] and same not in seen:
            content = raw[words.starts[start]:words.ends[start + windows + WINDOW - 2]].decode()
        rows[text].append({
            "anchor": int(found["anchor"][i]), "print": same[1], "start": start - int(words.bounds[text]),
            "windows": windows, "again": same in seen, "content": content})
        seen.add(same)
    return {"passages": rows}


def _search_shards(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Rows sorted by anchor in; ``(id, start, words)`` of repeated runs out."""
    held: list[pa.Table] = []
    size = 0

    def search(rows: pa.Table) -> Iterator[pa.RecordBatch]:
        rows = rows.sort_by([("id", "ascending"), ("start", "ascending")])
        codes, begins, at = [], [], 0
        for part in slices(rows.column("content").combine_chunks()):
            words = find_words(part)
            prints = span_hashes(part.data, words.starts, words.ends)
            for a, b in zip(words.bounds[:-1], words.bounds[1:]):
                codes += [prints[a:b], np.zeros(1, np.uint64)]
                begins.append(at)
                at += b - a + 1
        text = np.unique(np.concatenate(codes), return_inverse=True)[1]
        windows = rows.column("windows").to_numpy()
        owner = np.repeat(np.arange(len(rows)), windows)
        offset = np.arange(len(owner)) - np.repeat(np.cumsum(windows) - windows, windows)
        places = np.array(begins)[owner] + offset
        again = FMIndex(text, WINDOW).first_occurrences(places, WINDOW) < places
        opens = again & ~np.append(False, again[:-1] & (owner[1:] == owner[:-1]))
        closes = again & ~np.append(again[1:] & (owner[1:] == owner[:-1]), False)
        first, last = np.flatnonzero(opens), np.flatnonzero(closes)
        yield pa.RecordBatch.from_arrays([
            rows.column("id").combine_chunks().take(pa.array(owner[first])),
            pa.array((rows.column("start").to_numpy()[owner[first]] + offset[first]).astype(np.int32)),
            pa.array((last - first + WINDOW).astype(np.int32))], ["id", "start", "words"])

    for batch in batches:
        if not len(batch):
            continue
        rows = pa.Table.from_batches([batch])
        anchors = batch.column("anchor").to_numpy()
        if size >= SHARD_WORDS:
            # A shard ends where the next anchor begins.
            last = held[-1].column("anchor")[-1].as_py()
            cut = int(np.searchsorted(anchors, last, "right"))
            if cut < len(batch):
                yield from search(pa.concat_tables([*held, rows.slice(0, cut)]))
                held, size, rows = [], 0, rows.slice(cut)
        held.append(rows)
        size += int(np.sum(rows.column("windows").to_numpy() + WINDOW))
    if held:
        yield from search(pa.concat_tables(held))


def _cut(part: Slice, shards: pa.Array) -> dict:
    """Each passage as pieces: neighbouring windows that go to the same one of its anchor's ``shards``."""
    words = find_words(part)
    windows = runs(span_hashes(part.data, words.starts, words.ends), WINDOW)
    text = words.text[:len(windows)]
    whole = text == words.text[WINDOW - 1:] if len(windows) else np.zeros(0, bool)
    at = np.flatnonzero(whole)
    text, windows = text[at], windows[at]
    shard = (mix(windows) % shards.to_numpy().astype(np.uint64)[text]).astype(np.int64)
    fresh = np.append(True, (text[1:] != text[:-1]) | (shard[1:] != shard[:-1]))[:len(at)]
    first = np.flatnonzero(fresh)
    last = np.append(first[1:], len(at))[:len(first)] - 1
    # A piece has fewer windows than a window has words: its first and last window hold all its words.
    prints = mix(windows[first] + mix(windows[last] + (last - first).astype(np.uint64)))
    raw = part.data.tobytes()
    content = [raw[words.starts[a]:words.ends[b + WINDOW - 1]].decode() for a, b in zip(at[first], at[last])]
    bounds = np.searchsorted(text[first], np.arange(len(part.bounds))).astype(np.int32)
    return {"pieces": pa.ListArray.from_arrays(bounds, pa.StructArray.from_arrays(
        [pa.array(shard[first]), pa.array(prints.view(np.int64)), pa.array((at[first] - words.bounds[text[first]]).astype(np.int32)),
         pa.array((last - first + 1).astype(np.int32)), pa.array(content, pa.string())],
        ["shard", "print", "at", "windows", "content"]))}


def _pieces(passages: DataFrame) -> tuple[DataFrame, DataFrame]:
    """The pieces of ``passages`` to index, with their shard as ``anchor``, and the ``(id, start, words)`` of later copies."""
    pieces = settled(
        map_texts(passages, "content", ["anchor", "id", "start"], _cut,
                  "pieces array<struct<shard: bigint, print: bigint, at: int, windows: int, content: string>>", beside="shards")
        .select("row.*", F.explode("pieces").alias("one"))
        .select(F.xxhash64("anchor", "one.shard").alias("anchor"), "one.print", "id",
                (F.col("start") + F.col("one.at")).alias("start"), "one.windows", "one.content"), "pieces")
    # Written first, so that Spark can split a very common piece in the join.
    copied = settled(pieces.groupBy("anchor", "print").agg(
        F.min(F.struct("id", "start")).alias("first"), F.count("*").alias("copies")).filter("copies > 1"), "copied-pieces")
    again = F.coalesce(F.struct("id", "start") != F.col("first"), F.lit(False))
    marked = pieces.join(copied, ["anchor", "print"], "left").withColumn("again", again)
    return marked.filter("not again").select("anchor", "id", "start", "windows", "content"), marked.filter("again").select(
        "id", "start", (F.col("windows") + (WINDOW - 1)).alias("words"))


def repeated_passages(docs: DataFrame, id_col: str = "doc_id", text: str = "text") -> DataFrame:
    """``(id, spans)``: first word and length of the runs of words that go, for documents that lose any."""
    docs = docs.filter(F.col(id_col).isNotNull()).select(F.col(id_col).alias("id"), F.col(text).alias("text"))
    anchors = map_texts(docs, "text", ["id"], _anchors, "passages array<struct<anchor: bigint, print: bigint>>").select(
        "row.id", F.explode("passages").alias("one")).select("id", "one.anchor", "one.print")
    common = anchors.groupBy("anchor").agg(
        F.count("*").alias("passages"), (F.min("print") != F.max("print")).alias("mixed")
    ).filter("passages > 1")
    shared = anchors.select("id", "anchor").join(common.select("anchor", "mixed"), "anchor").groupBy("id").agg(
        F.collect_set(F.struct("anchor", "mixed")).alias("shared"))
    passages = settled(
        map_texts(docs.join(shared, "id"), "text", ["id"], _shared_passages,
                  f"passages array<struct<{PASSAGE}, again: boolean, content: string>>", beside="shared")
        .select("row.id", F.explode("passages").alias("one")).select("id", "one.*"), "passages")

    copies = ["anchor", "print"]
    first = passages.groupBy(*copies).agg(F.min("id").alias("first_id"))
    later = passages.drop("content").join(first, copies).filter("again or id > first_id").select(
        "id", "start", (F.col("windows") + (WINDOW - 1)).alias("words"))
    large = settled(
        first.groupBy("anchor").agg(F.count("*").alias("passages")).filter(F.col("passages") * PASSAGE_WORDS > SHARD_WORDS)
        .select("anchor", F.ceil(F.col("passages") * CUT_PASSAGE_WORDS / SHARD_WORDS).alias("shards")), "large-anchors")
    indexed = (
        passages.filter("content is not null").join(first.withColumnRenamed("first_id", "id"), [*copies, "id"])
        .select("anchor", "id", "start", "windows", "content").distinct().join(large, "anchor", "left"))
    pieces, copied = _pieces(indexed.filter("shards is not null"))
    kind = docs.schema["id"].dataType.simpleString()
    partly = (
        indexed.filter("shards is null").drop("shards").union(pieces)
        .repartition("anchor").sortWithinPartitions("anchor")
        .mapInArrow(_search_shards, f"id {kind}, start int, words int"))
    return later.union(partly).union(copied).groupBy("id").agg(
        F.collect_set(F.struct("start", "words")).alias("spans")).withColumnRenamed("id", id_col)


def without_passages(docs: DataFrame, carry: list[str], spans: DataFrame, id_col: str = "doc_id", text: str = "text") -> DataFrame:
    """``(row, n_words, n_removed, kept_text)``: texts without the runs, words joined by one space."""
    spans = spans.select(F.col(id_col).alias("__id"), F.col("spans").alias("__spans"))
    joined = docs.join(spans, F.col(id_col) == F.col("__id"), "left")

    def cut(part: Slice, spans: pa.Array) -> dict:
        raw, found = part.data.tobytes(), {"n_words": [], "n_removed": [], "kept_text": []}
        for a, b, lost in zip(part.bounds[:-1], part.bounds[1:], spans.to_pylist()):
            words = raw[a:b].split()
            total = len(words)
            if lost:
                gone = np.zeros(total + 1, np.int64)
                np.add.at(gone, [span["start"] for span in lost], 1)
                np.subtract.at(gone, [span["start"] + span["words"] for span in lost], 1)
                words = [words[i] for i in np.flatnonzero(np.cumsum(gone[:-1]) == 0)]
            found["n_words"].append(total)
            found["n_removed"].append(total - len(words))
            found["kept_text"].append(b" ".join(words).decode())
        return found

    return map_texts(joined, text, carry, cut, "n_words long, n_removed long, kept_text string", beside="__spans")


def repeated_passages_of_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """For every document, how many words repeat earlier passages, and a digest of what stays."""
    docs = read_table(spark, tables_dir, "documents", ["doc_id", "text"])
    return without_passages(docs, ["doc_id"], repeated_passages(docs)).select(
        "row.doc_id", "n_words", "n_removed", F.sha2("kept_text", 256).alias("kept_sha256"))
