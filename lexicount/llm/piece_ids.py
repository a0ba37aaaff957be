"""SentencePiece token ids by a streaming lattice search, and back to text.

The encoder reads characters from left to right.  For every boundary it keeps
the piece that ends there on the surviving path, looking back no farther than
the longest piece.  As soon as the paths of all boundaries that a later piece
could start from meet in one boundary, the ids before it are final and leave the
window; so memory does not depend on the length of a text.

The supported models merge pairs (BPE) with byte fallback and no text
normalisation.  Their score allows a piece after another only if merging the two
pieces' characters gives those two back, which leaves one path per boundary, and
the ids are the ones that merging the whole text gives.  No such piece goes on
after a space, so paths always meet there, and words are encoded once each.

A null text gives null ids, an empty one none.  Repeated rows get equal results;
an empty table gives an empty result.
"""

from __future__ import annotations

import os
import re
import sys
from array import array
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pandas as pd
import pyarrow as pa
import sentencepiece
from pyspark.sql import DataFrame, SparkSession, functions as F

from lexicount.llm.texts import Slice, map_texts
from lexicount.sources import read_table

MODEL_FILE = "piece_bpe_32k.model"
SPACE = "▁"
KEPT_BYTES = 1 << 27
ENTRY_BYTES = 100
HEAD = 6
NEVER = float("-inf")


class _Known(dict):
    """Results of ``work`` by argument, forgotten together when they take more than :data:`KEPT_BYTES`.

    Large ones are not kept: they are long runs without a space, which hardly recur.
    """

    def __init__(self, work):
        self.work, self.held = work, 0

    def __missing__(self, key):
        result = self.work(key)
        size = sys.getsizeof(key) + sys.getsizeof(result) + ENTRY_BYTES
        if size <= 20 * ENTRY_BYTES:
            if self.held + size > KEPT_BYTES:
                self.clear()
                self.held = 0
            self.held += size
            self[key] = result
        return result


class PieceCodec:
    """Encodes and decodes with the vocabulary of a serialised SentencePiece model."""

    def __init__(self, model: bytes):
        library = sentencepiece.SentencePieceProcessor(model_proto=model)
        self.scores, self.ids, self.bytes, self.texts = {}, {}, {}, []
        for number in range(library.get_piece_size()):
            piece = library.id_to_piece(number)
            if library.is_byte(number):
                self.bytes[int(piece[3:-1], 16)] = number
                self.texts.append(bytes([int(piece[3:-1], 16)]))
            elif library.is_control(number) or library.is_unknown(number):
                self.texts.append(b"")
            else:
                self.ids[piece], self.scores[piece] = number, library.get_score(number)
                self.texts.append(piece.replace(SPACE, " ").encode())
        if len(self.bytes) < 256 or any(SPACE in piece.lstrip(SPACE) or "\n" in piece for piece in self.ids):
            raise ValueError("the model needs byte fallback and pieces that end before a space or line end")
        self.longest = max(map(len, self.ids))
        self.window = 8 * self.longest
        self.whole = {piece: piece for piece in self.ids}
        self.follows = _Known(self._follows)
        # Many words begin alike; their search goes on from the common beginning.
        self.heads = _Known(lambda head: tuple(self._extend([""], head, 0, len(head))))
        self.words = _Known(lambda word: self._packed(SPACE + word))
        self.segments = _Known(self._packed)

    def _follows(self, pair: tuple[str, str]) -> bool:
        """Whether merging the characters of two neighbouring pieces gives the two back."""
        parts = list("".join(pair))
        scores = [self.scores.get(a + b, NEVER) for a, b in zip(parts, parts[1:])]
        while scores and max(scores) > NEVER:
            at = scores.index(max(scores))
            parts[at:at + 2] = [parts[at] + parts[at + 1]]
            del scores[at]
            if at:
                scores[at - 1] = self.scores.get(parts[at - 1] + parts[at], NEVER)
            if at < len(scores):
                scores[at] = self.scores.get(parts[at] + parts[at + 1], NEVER)
        return parts == [*pair]

    def _extend(self, before: list[str], text: str, done: int, until: int) -> list[str]:
        """``before`` with the piece that ends at each further boundary, up to ``until``."""
        whole, follows = self.whole.get, self.follows
        for end in range(done + len(before), until + 1):
            start, piece = end - 1, text[end - 1]
            while not piece or (last := before[start - done]) and not follows[last, piece]:
                start -= 1
                if start < done:
                    raise AssertionError(f"no piece ends after {text[max(0, end - 20):end]!r}")
                piece = whole(text[start:end])
            before.append(piece)
        return before

    def pieces(self, text: str) -> Iterator[str]:
        """The pieces of a text, each as soon as no later character can change it."""
        # For each boundary from ``done`` on, the piece that ends there.
        before, done = [*self.heads[text[:HEAD]]], 0
        while (end := done + len(before) - 1) < len(text):
            end = min(len(text), end + self.window)
            self._extend(before, text, done, end)
            if end < len(text):
                paths = [self._path(before, at) for at in range(len(before) - self.longest, len(before))]
                meeting = max(set.intersection(*map(set, paths)))
                yield from (before[at] for at in self._path(before, meeting)[1:])
                before = before[meeting:]
                done += meeting
        yield from (before[at] for at in self._path(before, len(before) - 1)[1:])

    @staticmethod
    def _path(before: list[str], at: int) -> list[int]:
        path = [at]
        while at:
            at -= len(before[at])
            path.append(at)
        return path[::-1]

    def segment_ids(self, segment: str) -> list[int]:
        ids, pieces = [], self.pieces(segment)
        if len(segment) <= self.window:
            # All boundaries of a word fit the window: its path is read back from the end at once.
            before, at, pieces = self._extend([*self.heads[segment[:HEAD]]], segment, 0, len(segment)), len(segment), []
            while at:
                pieces.append(before[at])
                at -= len(before[at])
            pieces.reverse()
        for piece in pieces:
            ids += [self.ids[piece]] if piece in self.ids else [self.bytes[b] for b in piece.encode()]
        return ids

    def _packed(self, segment: str) -> bytes:
        return array("i", self.segment_ids(segment)).tobytes()

    def encode(self, text: str) -> np.ndarray:
        """The ids of a text."""
        found = []
        if text:
            for number, line in enumerate((" " + text.replace(SPACE, " ")).split("\n")):
                if number:
                    found.append(self.segments["\n"])
                first, *words = line.split(" ")
                if "" in words:
                    found += map(self.segments.__getitem__, re.findall(f"{SPACE}*[^{SPACE}]+|{SPACE}+", line.replace(" ", SPACE)))
                else:
                    if first:
                        found.append(self.segments[first])
                    found += map(self.words.__getitem__, words)
        return np.frombuffer(b"".join(found), np.int32)

    def decode(self, ids) -> str:
        """The text of some ids, without the space that encoding puts in front."""
        text = b"".join(map(self.texts.__getitem__, ids)).decode("utf-8", "replace")
        return text[1:] if text.startswith(" ") else text


@lru_cache(2)
def codec(model: bytes) -> PieceCodec:
    """The codec of a model, built once per Python worker."""
    return PieceCodec(model)


def encode_pieces(docs: DataFrame, carry: list[str], model: bytes, text: str = "text") -> DataFrame:
    """``(row, ids)`` for every text; ``row`` holds ``carry``."""

    def encode(part: Slice) -> dict:
        raw, coder = part.data.tobytes(), codec(model)
        found = [coder.encode(raw[a:b].decode()) for a, b in zip(part.bounds[:-1], part.bounds[1:])]
        return {"ids": pa.ListArray.from_arrays(
            np.cumsum([0, *map(len, found)]).astype(np.int32), np.concatenate(found))}

    present = F.col(text).isNotNull().alias("present")
    packed = docs.select(F.struct(*carry).alias("row"), present, text)
    return map_texts(packed, text, ["row", "present"], encode, "ids array<int>").select(
        "row.row", F.when(F.col("row.present"), F.col("ids")).alias("ids"))


def decode_pieces(encoded: DataFrame, model: bytes, ids: str = "ids", text: str = "text") -> DataFrame:
    """``encoded`` with its column of ids replaced by the column ``text``."""

    @F.pandas_udf("string")
    def decoded(column: pd.Series) -> pd.Series:
        coder = codec(model)
        return column.map(lambda values: None if values is None else coder.decode(values.tolist()))

    others = [F.col(f"`{c}`") for c in encoded.columns if c not in (ids, text)]
    return encoded.select(*others, decoded(ids).alias(text))


def read_model(folder: str | None = None, name: str = MODEL_FILE) -> bytes:
    """A model file of ``folder`` (default: the folder that TOKENIZER_DIR names), read by the driver only."""
    with open(os.path.join(folder or os.environ["TOKENIZER_DIR"], name), "rb") as file:
        return file.read()


def piece_ids_of_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Token ids of every document, and whether they give its text back: ``(doc_id, n_ids, ids, restored)``.

    A text with bytes that are not valid UTF-8, or with the character that stands for a space in pieces, is not restored.
    """
    docs, model = read_table(spark, tables_dir, "documents", ["doc_id", "text"]), read_model()
    encoded = encode_pieces(docs, ["doc_id", "text"], model).select("row.*", "ids", F.col("ids").alias("encoded"))
    return decode_pieces(encoded, model, "encoded", "decoded").select(
        "doc_id", F.coalesce(F.size("ids"), F.lit(0)).alias("n_ids"), "ids",
        F.col("text").eqNullSafe(F.col("decoded")).alias("restored"))
