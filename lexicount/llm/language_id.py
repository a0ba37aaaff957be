"""Language identification: the nearest of several TF-IDF centroids per language.

A text becomes a vector of letter trigrams (hashed UTF-8 bytes, A-Z lower-cased),
weighted by ``log(1 + count) * idf`` and scaled to length one.  Document
frequencies are counted over every labelled text.  For each language, spherical
k-means splits a sample of at most ``sample_size`` texts into ``clusters``
centroids.  A text gets the language of the most similar centroid (the smaller
name on a tie), and is marked ``rejected`` when it is farther away than nearly
all texts that formed that centroid.

Null texts and texts without a letter are ``und`` with score 0, as is every text
when nothing is labelled.  Repeated rows get equal results; an empty table gives
an empty result.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window, functions as F

from lexicount.llm.texts import LOWER_ASCII, Slice, map_texts, slices
from lexicount.sources import read_table

DIMENSIONS = 4096
# Texts counted at a time: each takes a row of counts, however short it is.
TOGETHER = 512
UNDETERMINED = "und"

# ASCII letters in lower case and all bytes of other scripts; everything else is a gap.
_LETTER = np.where((LOWER_ASCII >= 97) & (LOWER_ASCII <= 122) | (LOWER_ASCII >= 128), LOWER_ASCII, 0)


def trigram_counts(part: Slice) -> np.ndarray:
    """Hashed counts of the trigram around every letter byte, one row per text."""
    count = len(part.bounds) - 1
    padded = np.zeros(len(part.data) + 2, np.uint32)
    padded[1:-1] = _LETTER[part.data]
    before, after = padded[:-2].copy(), padded[2:].copy()
    inner = part.bounds[1:-1]
    before[inner[inner < len(part.data)]] = 0
    after[inner[inner > 0] - 1] = 0
    here = padded[1:-1]
    codes = (before * np.uint32(0x9E3779B1) + here * np.uint32(0x85EBCA77) + after * np.uint32(0xC2B2AE3D))
    codes = (codes ^ (codes >> np.uint32(15))) * np.uint32(0x2C1B3C6D) >> np.uint32(20)
    letters = here > 0
    owner = np.repeat(np.arange(count) * DIMENSIONS, np.diff(part.bounds))
    return np.bincount(owner[letters] + codes[letters], minlength=count * DIMENSIONS).reshape(count, DIMENSIONS)


def _vectors(counts: np.ndarray, idf: np.ndarray) -> np.ndarray:
    weights = np.log1p(counts.astype(np.float32)) * idf
    return weights / np.maximum(np.linalg.norm(weights, axis=1, keepdims=True), 1e-12)


def _document_frequencies(labelled: DataFrame) -> tuple[np.ndarray, int]:
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found, total = np.zeros(DIMENSIONS + 1, np.int64), 0
        for batch in batches:
            for part in slices(batch.column("text"), most=TOGETHER):
                found[:-1] += (trigram_counts(part) > 0).sum(axis=0)
                total += len(part.bounds) - 1
        found[-1] = total
        yield pa.RecordBatch.from_arrays([pa.array(np.arange(DIMENSIONS + 1)), pa.array(found)], ["place", "texts"])

    sums = labelled.select("text").mapInArrow(count, "place long, texts long").groupBy("place").agg(F.sum("texts"))
    frequencies = np.zeros(DIMENSIONS + 1, np.int64)
    for place, texts in sums.collect():
        frequencies[place] = texts
    return frequencies[:-1], int(frequencies[-1])


def _cluster(vectors: np.ndarray, clusters: int, rounds: int = 15) -> tuple[np.ndarray, np.ndarray]:
    """Spherical k-means from mutually distant texts; centroids and each text's best similarity."""
    chosen = [0]
    while len(chosen) < min(clusters, len(vectors)):
        chosen.append(int((vectors @ vectors[chosen].T).max(axis=1).argmin()))
    centroids = vectors[chosen]
    for _ in range(rounds):
        nearest = (vectors @ centroids.T).argmax(axis=1)
        sums = np.stack([
            vectors[nearest == c].sum(axis=0) if (nearest == c).any() else centroids[c]
            for c in range(len(centroids))])
        centroids = sums / np.maximum(np.linalg.norm(sums, axis=1, keepdims=True), 1e-12)
    return centroids, vectors @ centroids.T


def train_language_model(
    labelled: DataFrame, clusters: int = 4, sample_size: int = 500, farthest: float = 0.005
) -> dict:
    """Centroids from ``labelled`` (``id``, ``text``, ``lang``): a small dictionary of arrays.

    The model has ``clusters`` vectors per language, whatever the number of texts.
    """
    labelled = labelled.filter("text is not null and lang is not null")
    frequencies, total = _document_frequencies(labelled)
    idf = np.log((1 + total) / (1 + frequencies)).astype(np.float32) + 1
    # About four times the sample passes the scan; ranking then sees few rows, however many there are.
    wanted = {row.lang: 4 * sample_size / row["count"] for row in labelled.groupBy("lang").count().collect()}
    limit = F.create_map(*[F.lit(part) for pair in wanted.items() for part in pair])[F.col("lang")] if wanted else F.lit(0)
    random = F.pmod(F.xxhash64("id"), F.lit(1 << 52)) / F.lit(float(1 << 52))
    order = Window.partitionBy("lang").orderBy("random", "id", "text")
    texts = labelled.withColumn("random", random).where(F.col("random") < limit).withColumn(
        "place", F.row_number().over(order)).where(F.col("place") <= sample_size).select("id", "text", "lang")

    def centroids(frame: pd.DataFrame) -> pd.DataFrame:
        frame = frame.sort_values(["id", "text"])
        counts = np.concatenate([trigram_counts(part) for part in slices(pa.array(frame["text"], pa.string()))])
        found, similar = _cluster(_vectors(counts, idf), clusters)
        nearest = similar.argmax(axis=1)
        floors = [np.quantile(similar[nearest == c, c], farthest) if (nearest == c).any() else 1.0
                  for c in range(len(found))]
        return pd.DataFrame({"lang": frame["lang"].iloc[0], "centroid": list(found), "floor": floors})

    rows = texts.groupBy("lang").applyInPandas(
        centroids, "lang string, centroid array<float>, floor double").collect()
    rows.sort(key=lambda row: row.lang)
    return {
        "idf": idf, "langs": np.array([row.lang for row in rows], object),
        "centroids": np.array([row.centroid for row in rows], np.float32).reshape(len(rows), DIMENSIONS),
        "floors": np.array([row.floor for row in rows]),
    }


def identify_language(docs: DataFrame, carry: list[str], model: dict, text: str = "text") -> DataFrame:
    """``(row, lang_pred, score, rejected)`` for every text; ``row`` holds ``carry``."""

    def classify(part: Slice) -> dict:
        counts = trigram_counts(part)
        raw = part.data.tobytes()
        lettered = np.array([
            any(map(str.isalpha, raw[a:b].decode("utf-8", "replace"))) if some else False
            for a, b, some in zip(part.bounds[:-1], part.bounds[1:], counts.any(axis=1))], bool)
        if not len(model["langs"]):
            lettered[:] = False
            return {"lang_pred": [UNDETERMINED] * len(lettered), "score": np.zeros(len(lettered)), "rejected": ~lettered}
        similar = _vectors(counts, model["idf"]) @ model["centroids"].T
        best = similar.argmax(axis=1)
        score = np.where(lettered, np.clip(similar[np.arange(len(best)), best], 0, 1), 0).astype(float)
        return {
            "lang_pred": np.where(lettered, model["langs"][best], UNDETERMINED).tolist(),
            "score": score, "rejected": ~lettered | (score < model["floors"][best])}

    return map_texts(docs, text, carry, classify, "lang_pred string, score double, rejected boolean", most=TOGETHER)


def languages_of_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document's predicted language, learned from three quarters of the labelled ones.

    Documents whose id has a CRC-32 (of its decimal digits) of 2 modulo 4 are held out.
    """
    docs = read_table(spark, tables_dir, "documents", ["doc_id", "text", "lang"]).withColumn(
        "held_out", F.coalesce(F.crc32(F.col("doc_id").cast("string").cast("binary")) % 4 == 2, F.lit(False)))
    model = train_language_model(docs.filter("not held_out").select(F.col("doc_id").alias("id"), "text", "lang"))
    return identify_language(docs, ["doc_id", "held_out"], model).select("row.*", "lang_pred", "score", "rejected")
