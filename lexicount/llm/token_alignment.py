"""Align the tokens of two tokenizers by their bytes, and count which ids meet across a corpus.

Tokenizer A is a byte-level BPE in the ``tokenizers`` JSON format, B a SentencePiece
model.  Both cut the same bytes, a space and the text.  Where a token of A and one of
B end at the same byte, a group ends; all A-B pairs of tokens in one group are linked.

* *Fast path.*  An array gives for every id of A the id of B that stands for the same
  bytes.  Most groups hold just such a pair; they are counted in vectors as long as
  A's vocabulary, one per task, and never shuffled as pairs.
* *Other groups.*  Their pairs are counted by a shuffle, after every task has added up
  its own, and brought back to the documents by a join with the counts.

Nothing of unbounded size reaches the driver: only vectors of A's vocabulary do.

Texts that are null or empty have no tokens, nor have those that either tokenizer does not
give back byte for byte (text with U+2581 or with invalid UTF-8).  Every row counts as a
document, so repeated rows count repeatedly.  An empty table gives an empty result.
"""

from __future__ import annotations

import json
import os
import re
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import sentencepiece
import tiktoken
from pyspark.sql import DataFrame, SparkSession, functions as F
from tokenizers import Tokenizer

from lexicount.llm.tables import settled
from lexicount.llm.texts import Slice, map_texts
from lexicount.sources import read_table

BYTE_LEVEL_FILE, PIECE_FILE = "byte_bpe_50k.json", "piece_bpe_32k.model"
# How byte-level BPE cuts a text before merging.
WORD_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
# The fast library's pattern search runs out of stack on white space of about a million characters.
LONG_SPACE = re.compile(r"\s{10000}")
NO_IDS = np.zeros(0, np.int64)


def byte_letters() -> dict[str, int]:
    """The letter that stands for each byte in byte-level vocabularies: printable ones for themselves, others from U+0100 on."""
    printable = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    others = [byte for byte in range(256) if byte not in printable]
    return {chr(byte): byte for byte in printable} | {chr(256 + at): byte for at, byte in enumerate(others)}


class TokenizerPair:
    """Both tokenizers, with the bytes of each id and the ids that stand for the same bytes."""

    def __init__(self, byte_level: bytes, pieces: bytes):
        vocabulary = json.loads(byte_level)["model"]["vocab"]
        self.tokenizer = Tokenizer.from_str(byte_level.decode())
        self.tokenizer.encode_special_tokens = True
        special = {self.tokenizer.token_to_id(t.content) for t in self.tokenizer.get_added_tokens_decoder().values()}
        letters = byte_letters()
        ranks = {bytes(map(letters.__getitem__, token)): at for token, at in vocabulary.items() if at not in special}
        self.ranked = tiktoken.Encoding("byte-level", pat_str=WORD_PATTERN, mergeable_ranks=ranks, special_tokens={})
        self.a_bytes = [b""] * (max(vocabulary.values()) + 1)
        for token, at in ranks.items():
            self.a_bytes[at] = token

        self.library = sentencepiece.SentencePieceProcessor(model_proto=pieces)
        self.b_bytes, same = [], {}
        for at in range(self.library.get_piece_size()):
            piece = self.library.id_to_piece(at)
            if self.library.is_byte(at):
                self.b_bytes.append(bytes([int(piece[3:-1], 16)]))
            elif self.library.is_control(at) or self.library.is_unknown(at):
                self.b_bytes.append(b"")
            else:
                self.b_bytes.append(piece.replace("▁", " ").encode())
                same[self.b_bytes[-1]] = at
        self.a_sizes, self.b_sizes = (np.array(list(map(len, known))) for known in (self.a_bytes, self.b_bytes))
        self.same = np.array([same.get(token, -1) if token else -1 for token in self.a_bytes])
        # Each id as it is written inside and at the end of its part of a group.
        self.written = [f"{at}{end}" for known, ends in ((self.a_bytes, ",|"), (self.b_bytes, ",;"))
                        for at in range(len(known)) for end in ends]

    def encode(self, texts: list[str]) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """The ids of A and B for each text; none where the bytes of B differ from the text's."""
        for text, b in zip(texts, self.library.encode(texts, num_threads=1)):
            whole = " " + text
            if not text or whole.encode() != b"".join(map(self.b_bytes.__getitem__, b)):
                yield NO_IDS, NO_IDS
            elif LONG_SPACE.search(whole):
                yield np.array(self.tokenizer.encode(whole, add_special_tokens=False).ids), np.array(b)
            else:
                yield self.ranked.encode_to_numpy(whole, disallowed_special=()), np.array(b)


@lru_cache(1)
def tokenizer_pair(byte_level: bytes, pieces: bytes) -> TokenizerPair:
    """The pair for two model files, built once per Python worker."""
    return TokenizerPair(byte_level, pieces)


def _counted(keys: np.ndarray, times: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The distinct ``keys``, sorted, with the sum of their ``times``."""
    keys, place = np.unique(keys, return_inverse=True)
    return keys, np.bincount(place, times, len(keys)).astype(np.int64)


def _listed(text: np.ndarray, count: int, **columns: np.ndarray) -> pa.ListArray:
    """One list of structs per text from rows sorted by ``text``."""
    bounds = np.searchsorted(text, np.arange(count + 1)).astype(np.int32)
    return pa.ListArray.from_arrays(bounds, pa.StructArray.from_arrays(
        [pa.array(column.astype(np.int32)) for column in columns.values()], [*columns]))


def _align(part: Slice, pair: TokenizerPair) -> dict:
    count, raw = len(part.bounds) - 1, part.data.tobytes()
    whole = [raw[start:end] for start, end in zip(part.bounds[:-1], part.bounds[1:])]
    texts = [text.decode("utf-8", "replace") for text in whole]
    # A replaced byte makes the text longer or different, so it must be compared with the original.
    found = [ids if text.encode() == own else (NO_IDS, NO_IDS) for ids, text, own in zip(pair.encode(texts), texts, whole)]
    n_a, n_b = (np.array([len(ids[side]) for ids in found], np.int64) for side in (0, 1))
    a, b = (np.concatenate([ids[side] for ids in found]).astype(np.int64) for side in (0, 1))
    text_a = np.repeat(np.arange(count), n_a)

    ends_a, ends_b = np.cumsum(pair.a_sizes[a]), np.cumsum(pair.b_sizes[b])
    ends = np.intersect1d(ends_a, ends_b, assume_unique=True)
    group_a, group_b = np.searchsorted(ends, ends_a), np.searchsorted(ends, ends_b)
    in_a, in_b = np.bincount(group_a, minlength=len(ends)), np.bincount(group_b, minlength=len(ends))
    before_a, before_b = np.cumsum(in_a) - in_a, np.cumsum(in_b) - in_b
    text_of = text_a[before_a]

    # The groups written out: A's tokens of a group come before B's.
    order = np.empty(len(a) + len(b), np.int64)
    order[np.arange(len(a)) + before_b[group_a]] = 2 * a + (ends_a == ends[group_a])
    order[np.arange(len(b)) + (before_a + in_a)[group_b]] = 2 * (len(pair.a_bytes) + b) + (ends_b == ends[group_b])
    at = np.append(0, np.cumsum(n_a + n_b))
    written = ["".join(map(pair.written.__getitem__, order[start:end].tolist()))[:-1] for start, end in zip(at[:-1], at[1:])]

    # Texts and ids packed into one number, to be sorted and counted together.
    size_a, size_b = len(pair.a_bytes), len(pair.b_bytes)
    single = (in_a == 1) & (in_b == 1)
    single[single] = pair.same[a[before_a[single]]] == b[before_b[single]]
    plain = text_of[single] * size_a + a[before_a[single]]
    left, times_left = np.unique(group_a[~single[group_a]] * size_a + a[~single[group_a]], return_counts=True)
    right, times_right = np.unique(group_b[~single[group_b]] * size_b + b[~single[group_b]], return_counts=True)
    first = np.searchsorted(right, left // size_a * size_b)
    partners = np.searchsorted(right, (left // size_a + 1) * size_b) - first
    i = np.repeat(np.arange(len(left)), partners)
    j = np.arange(len(i)) - np.repeat(np.cumsum(partners) - partners, partners) + first[i]
    pairs, times = _counted((text_of[left[i] // size_a] * size_a + left[i] % size_a) * size_b + right[j] % size_b,
                            times_left[i] * times_right[j])
    # The same bytes can also meet within a larger group.
    alike = pair.same[pairs // size_b % size_a] == pairs % size_b
    same, same_times = _counted(np.append(plain, pairs[alike] // size_b),
                                np.append(np.ones(len(plain), np.int64), times[alike]))
    pairs, times = pairs[~alike], times[~alike]
    return {
        "n_a": n_a, "n_b": n_b, "n_groups": np.bincount(text_of, minlength=count),
        "n_links": np.bincount(text_of, in_a * in_b, count).astype(np.int64), "groups": written,
        "same": _listed(same // size_a, count, a=same % size_a, times=same_times),
        "pairs": _listed(pairs // size_b // size_a, count, a=pairs // size_b % size_a, b=pairs % size_b, times=times)}


def align_tokens(docs: DataFrame, carry: list[str], byte_level: bytes, pieces: bytes, text: str = "text") -> DataFrame:
    """The aligned tokens of every text: ``(row, n_a, n_b, n_groups, n_links, groups, same, pairs)``.

    ``row`` holds the columns ``carry``.  ``groups`` writes the ids out as ``a1,a2|b1;a3|b2,b3``.
    ``same`` lists the distinct ids of A linked with the id of B for the same bytes, ``pairs``
    all other linked ids, each with the number of its links.  A text that is not valid UTF-8 has no tokens.
    """
    valid = F.when(F.is_valid_utf8(F.col(text).cast("string")), F.col(text))
    return map_texts(
        docs.withColumn("__valid", valid), "__valid", carry, lambda part: _align(part, tokenizer_pair(byte_level, pieces)),
        "n_a long, n_b long, n_groups long, n_links long, groups string, "
        "same array<struct<a: int, times: int>>, pairs array<struct<a: int, b: int, times: int>>")


def _same_counts(aligned: DataFrame, size: int) -> DataFrame:
    """How many documents link each id of A with the id of B for the same bytes: ``(a, docs)``."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held = np.zeros(size, np.int64)
        for batch in batches:
            held += np.bincount(batch.column("same").flatten().field("a").to_numpy(), minlength=size)
        (a,) = np.nonzero(held)
        yield pa.RecordBatch.from_arrays([pa.array(a.astype(np.int32)), pa.array(held[a])], ["a", "docs"])

    return aligned.select("same").mapInArrow(count, "a int, docs long").groupBy("a").agg(F.sum("docs").alias("docs"))


def count_links(aligned: DataFrame, size: int) -> DataFrame:
    """``aligned``, a written table with a ``number`` per row, with ``n_best`` and ``count_sum``.

    A pair's count is the number of rows that hold it linked.  ``count_sum`` adds up the
    counts of a row's links; ``n_best`` counts the links whose count is the highest that
    their id of A has with any id of B.  ``size`` is one more than A's largest id.
    """
    same = np.zeros(size, np.int64)
    for a, docs in _same_counts(aligned, size).collect():
        same[a] = docs
    linked = aligned.select("number", F.inline("pairs"))
    counts = settled(linked.groupBy("a", "b").agg(F.count("*").alias("docs")), "pair-counts")
    best = same.copy()
    for a, docs in counts.groupBy("a").agg(F.max("docs")).collect():
        best[a] = max(best[a], docs)

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            links = batch.column("same")
            a, times = (links.flatten().field(name).to_numpy() for name in ("a", "times"))
            row = np.repeat(np.arange(len(batch)), np.diff(links.offsets.to_numpy()))
            sums = np.zeros((2, len(batch)), np.int64)
            np.add.at(sums[0], row, times * (same[a] == best[a]))
            np.add.at(sums[1], row, times * same[a])
            yield pa.RecordBatch.from_arrays([batch.column("number"), *map(pa.array, sums)], ["number", "n_best", "count_sum"])

    ids = aligned.sparkSession.createDataFrame(pa.table({"a": np.arange(size, dtype=np.int32), "best": best}))
    links = F.col("times").cast("long")
    # One row per id of A at most, however large the corpus is.
    judged = linked.join(counts.join(F.broadcast(ids), "a"), ["a", "b"]).select(
        "number", F.when(F.col("docs") == F.col("best"), links).otherwise(0).alias("n_best"),
        (links * F.col("docs")).alias("count_sum"))
    sums = aligned.select("number", "same").mapInArrow(add, "number long, n_best long, count_sum long").union(judged)
    return aligned.join(sums.groupBy("number").agg(
        F.sum("n_best").alias("n_best"), F.sum("count_sum").alias("count_sum")), "number")


def read_models(folder: str | None = None) -> tuple[bytes, bytes]:
    """The two model files of ``folder`` (default: the one that TOKENIZER_DIR names), read by the driver only."""
    found = []
    for name in (BYTE_LEVEL_FILE, PIECE_FILE):
        with open(os.path.join(folder or os.environ["TOKENIZER_DIR"], name), "rb") as file:
            found.append(file.read())
    return found[0], found[1]


def aligned_tokens_of_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How the tokens of two tokenizers line up in every document, and how common their links are."""
    docs = read_table(spark, tables_dir, "documents", ["doc_id", "text"])
    byte_level, pieces = read_models()
    size = len(tokenizer_pair(byte_level, pieces).a_bytes)
    digest = F.when(F.col("n_a") > 0, F.sha2("groups", 256)).otherwise("").alias("groups_sha256")
    aligned = settled(align_tokens(docs, ["doc_id"], byte_level, pieces).select(
        "row.doc_id", "n_a", "n_b", "n_groups", "n_links", digest, "same", "pairs",
        F.monotonically_increasing_id().alias("number")), "aligned-tokens")
    return count_links(aligned, size).select(
        "doc_id", "n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum", "groups_sha256")
