"""Token alignment against a plain walk over both tokenizers' tokens."""

from __future__ import annotations

import collections

import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from lexicount.llm import token_alignment

SCHEMA = "doc_id long, text string, groups string"
TEXTS = [
    "The quick brown fox jumps over the lazy dog.", "the  quick\t\tbrown\n\n  fox", "naïve café, 漢字 \U0001F600 Ωμέγα", "onai venta queller",
    "onai venta queller onai", "onai", None, "", " ", "\n", "<|endoftext|> and </s> are plain text", "a▁b", "x" * 5000, " " * 12_000 + "end",
    "don't we'll I'm", "1234567 12.5", "\x00\x01", "The quick brown fox jumps over the lazy dog."]


@pytest.fixture(scope="module")
def pair():
    return token_alignment.tokenizer_pair(*token_alignment.read_models())


def walk(a: list[int], b: list[int], pair) -> list[tuple[list[int], list[int]]]:
    """Groups found by taking a token from whichever side is behind."""
    groups, ends = [([], [])], [0, 0]
    sides = [(iter(a), pair.a_bytes), (iter(b), pair.b_bytes)]
    for _ in range(len(a) + len(b)):
        side = int(ends[1] < ends[0])
        token = next(sides[side][0])
        groups[-1][side].append(token)
        ends[side] += len(sides[side][1][token])
        if ends[0] == ends[1]:
            groups.append(([], []))
    return groups[:-1]


def test_links_equal_a_plain_walk(spark, pair):
    byte_level, pieces = token_alignment.read_models()
    library = Tokenizer.from_str(byte_level.decode())
    library.encode_special_tokens = True
    expected, holding = [], collections.Counter()
    for text in TEXTS:
        a = library.encode(" " + text, add_special_tokens=False).ids if text else []
        b = pair.library.encode(text) if text else []
        groups = [] if text and "▁" in text else walk(a, b, pair)
        links = collections.Counter((x, y) for some, others in groups for x in some for y in others)
        holding.update(links.keys())
        expected.append((groups, links))
    best = collections.Counter()
    for (x, _), count in holding.items():
        best[x] = max(best[x], count)

    rows = spark.createDataFrame([(i, text, "clash") for i, text in enumerate(TEXTS)], SCHEMA).repartition(3)
    aligned = token_alignment.align_tokens(rows, ["doc_id", "groups"], byte_level, pieces)
    written = token_alignment.settled(aligned.withColumn("number", F.monotonically_increasing_id()), "aligned")
    got = {r.row.doc_id: r for r in token_alignment.count_links(written, len(pair.a_bytes)).collect()}
    assert len(got) == len(TEXTS)
    for i, (groups, links) in enumerate(expected):
        assert got[i].groups == ";".join(",".join(map(str, a)) + "|" + ",".join(map(str, b)) for a, b in groups)
        assert (got[i].n_groups, got[i].n_links) == (len(groups), links.total())
        assert got[i].n_best == sum(n for link, n in links.items() if holding[link] == best[link[0]])
        assert got[i].count_sum == sum(n * holding[link] for link, n in links.items())


def test_invalid_bytes_have_no_tokens(spark):
    rows = spark.sql("SELECT 1L AS doc_id, cast(X'6162FF63' AS string) AS text")
    got = token_alignment.align_tokens(rows, ["doc_id"], *token_alignment.read_models()).first()
    assert (got.n_a, got.n_b, got.groups) == (0, 0, "")


def test_no_documents(spark):
    rows = spark.createDataFrame([], SCHEMA)
    assert token_alignment.align_tokens(rows, ["doc_id"], *token_alignment.read_models()).count() == 0
