"""Secrets in texts, judged by who owns the places that hold them.

Base patterns find credentials by their form: assignments (``assign``), access
keys (``access``) and long hexadecimal runs (``hex``).  Opaque tokens (long runs
of letters, digits and ``+/_=-`` with both cases and digits) are only candidates.
Every value is hashed and its distinct repositories and owners are counted over
the whole corpus: a value that many owners or many repositories hold is a copied
example, one that stays within a few looks live.  Live-looking candidates are reported as
``token`` spans; base spans are always reported.

A null text counts as empty, a null owner as one more owner.  Repeated rows get
equal results; an empty table gives an empty result.
"""

from __future__ import annotations

import hashlib
import re

import numpy as np
from pyspark.sql import DataFrame, SparkSession, functions as F

from lexicount.llm.tables import settled
from lexicount.llm.texts import LOWER_ASCII, Slice, find_runs, map_texts
from lexicount.sources import read_table

KINDS = ("assign", "access", "hex", "token")
_KEYWORDS = (b"password", b"passwd", b"secret", b"token", b"apikey", b"api_key")
# Applied to text whose A-Z are lower-cased.
_ASSIGN = re.compile(
    rb"(password|passwd|secret|token|api_?key)[\"']?\x20*[:=]\x20*[\"']?([a-z0-9+/_.=-]+)")
_ACCESS = re.compile(rb"AKIA[A-Z0-9]+")
_BYTES = np.arange(256)
_HEX = np.isin(_BYTES, np.frombuffer(b"0123456789abcdef", np.uint8))
_OPAQUE = np.isin(_BYTES, np.frombuffer(
    b"ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789+/_=-", np.uint8))
_DIGIT = np.isin(_BYTES, np.frombuffer(b"0123456789", np.uint8))
_UPPER = (_BYTES >= 65) & (_BYTES <= 90)
_LOWER = (_BYTES >= 97) & (_BYTES <= 122)
TOKEN_LENGTH = 24

Found = list[tuple[int, int, int, bytes]]


def _spans(part: Slice) -> list[Found]:
    """Per text: ``(start, end, kind number, value)`` in bytes, sorted."""
    found: list[Found] = [[] for _ in part.bounds[1:]]
    raw, lowered = part.data.tobytes(), LOWER_ASCII[part.data].tobytes()
    if any(word in lowered for word in _KEYWORDS) or b"AKIA" in raw:
        for i, (a, b) in enumerate(zip(part.bounds[:-1].tolist(), part.bounds[1:].tolist())):
            if any(lowered.find(word, a, b) >= 0 for word in _KEYWORDS):
                found[i] += [(m.start(), m.end(), 0, raw[a + m.start(2):a + m.end(2)])
                             for m in _ASSIGN.finditer(lowered[a:b]) if m.end(2) - m.start(2) >= 12]
            if raw.find(b"AKIA", a, b) >= 0:
                found[i] += [(m.start(), m.end(), 1, m[0]) for m in _ACCESS.finditer(raw[a:b]) if len(m[0]) >= 18]
    for kind, inside, least in ((2, _HEX, 16), (3, _OPAQUE, TOKEN_LENGTH)):
        runs = find_runs(part, inside[part.data])
        for at in np.flatnonzero(runs.ends - runs.starts >= least):
            i, start, end = runs.text[at], int(runs.starts[at]), int(runs.ends[at])
            value = part.data[start:end]
            base = int(part.bounds[i])
            if kind == 3 and (
                _DIGIT[value].sum() < 4 or not _UPPER[value].any() or not _LOWER[value].any()
                or any(start - base < e and s < end - base for s, e, _, _ in found[i])
            ):
                continue
            found[i].append((start - base, end - base, kind, value.tobytes()))
    return [sorted(spans) for spans in found]


def _scan(part: Slice) -> dict:
    result = {"spans": []}
    for i, spans in enumerate(_spans(part)):
        if spans:
            opens = np.append(0, np.cumsum((part.data[part.bounds[i]:part.bounds[i + 1]] & 0xC0) != 0x80))
            spans = [{"start": int(opens[a]), "kind": kind, "end": int(opens[b]),
                      "digest": hashlib.blake2b(value, digest_size=16).digest()} for a, b, kind, value in spans]
        result["spans"].append(spans)
    return result


def scan_secrets(
    docs: DataFrame, carry: list[str], repository: str, owner: str, text: str = "text",
    max_owners: int = 2, max_repositories: int = 10,
) -> DataFrame:
    """``(row, spans)`` per text: ``spans`` lists ``start, kind, end, owners, repositories, live``.

    Positions count code points and ends are exclusive.  ``live`` says that at
    most ``max_owners`` owners hold the value, in at most ``max_repositories`` repositories.  Candidates that are not live are left out.
    """
    span = "struct<start: int, kind: int, end: int, digest: binary>"
    places = docs.select(
        F.struct(*carry).alias("row"), F.col(repository).alias("repository"), F.col(owner).alias("owner"), text)
    scanned = settled(
        map_texts(places, text, ["row", "repository", "owner"], _scan, f"spans array<{span}>")
        .select("row.*", "spans", F.monotonically_increasing_id().alias("number")), "secret-spans")
    values = scanned.select("number", "repository", "owner", F.explode("spans").alias("span"))
    # Written first, so that Spark can split a widely copied value in the join.
    held = settled(
        values.groupBy(F.col("span.digest").alias("digest"), "owner", "repository").agg(F.lit(1).alias("one"))
        .groupBy("digest", "owner").agg(F.count("*").alias("repositories"))
        .groupBy("digest").agg(F.count("*").alias("owners"), F.sum("repositories").alias("repositories")), "secret-holders")
    judged = (
        values.withColumn("digest", F.col("span.digest")).join(held, "digest")
        .withColumn("live", (F.col("owners") <= max_owners) & (F.col("repositories") <= max_repositories)).filter(F.col("live") | (F.col("span.kind") != 3))
        .groupBy("number").agg(F.sort_array(F.collect_list(
            F.struct("span.start", "span.kind", "span.end", "owners", "repositories", "live"))).alias("judged")))
    none = F.array().cast(judged.schema["judged"].dataType)
    return scanned.join(judged, "number", "left").select("row", F.coalesce("judged", none).alias("spans"))


def secrets_in_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Secrets of every document: counts by kind, all spans, and how many look live.

    A document is a repository, its source the owner.
    """
    docs = read_table(spark, tables_dir, "documents", ["doc_id", "text", "source"])
    found = scan_secrets(docs, ["doc_id"], "doc_id", "source")
    names = F.array(*map(F.lit, KINDS))
    of_kind = lambda kind: F.size(F.filter("spans", lambda s: s.kind == kind)).cast("long")
    joined = lambda spans: F.array_join(F.transform(
        spans, lambda s: F.concat_ws(":", names[s.kind], s.start.cast("string"), s.end.cast("string"))), ",")
    return found.select(
        "row.doc_id", of_kind(0).alias("n_assign"), of_kind(1).alias("n_access"), of_kind(2).alias("n_hex"),
        F.sha2(joined(F.filter("spans", lambda s: s.kind < 3)), 256).alias("base_sha256"),
        joined(F.col("spans")).alias("spans"),
        F.size(F.filter("spans", lambda s: s.live)).cast("long").alias("n_live"))
