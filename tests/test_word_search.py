"""Ranked search and spelling corrections against plain Python, on small made-up rows."""

from __future__ import annotations

import math
import os
import random
import re
import unicodedata
from collections import Counter

import pytest

from lexicount.functions import fold_word, folded_words, token_array
from lexicount.plans import ranked_search, spelling
from pyspark.sql import functions as F

TEXTS = [
    "The cat sat. THE \"cat\" ran", None, "", "-- the -- cat", "a\tcat\nthe cat sat", "ΟΔΟΣ οδος, οδοσ!", "İx i̇x\tⒶ 12,",
    "x" + "-" * 100_000 + " " + "-" * 100_000 + "y", "dog's dinner (the) \x0b odd\x0b"]


def folded(text: str | None) -> list[str]:
    found = []
    for token in re.findall(r"[^ \t\n\r\f]+", text or ""):
        inside = [i for i, c in enumerate(token) if unicodedata.category(c)[0] in "LMN"]
        found += [token[inside[0]:inside[-1] + 1].lower().replace("ς", "σ")] if inside else []
    return found


def test_folded_words_equal_words_folded_one_by_one(spark):
    got = spark.createDataFrame([(t,) for t in TEXTS], "text string").select(
        "text", folded_words("text").alias("words"),
        F.filter(F.transform(token_array("text"), fold_word), lambda w: w != "").alias("single")).collect()
    assert [r.words for r in got] == [folded(r.text) for r in got] == [r.single or [] for r in got]


@pytest.mark.parametrize("k", [2, 10])
def test_search_equals_plain_python(spark, data_root, k):
    odd = os.path.join(data_root, "odd")
    docs = [tuple(r) for r in spark.read.parquet(f"{odd}/documents.parquet").select("doc_id", "text").collect()]
    docs += [(-1 - i, text) for i, text in enumerate(TEXTS)]
    searches = [(1, "the cat"), (2, "CAT!"), (2, "sat"), (3, None), (4, "nowhereword"), (5, docs[0][1]), (5, docs[0][1]), (None, "dog's")]
    bags = {doc: Counter(folded(text)) for doc, text in docs}
    mean, expected = sum(b.total() for b in bags.values()) / len(docs), []
    for item in {item for item, _ in searches}:
        words = {w for other, text in searches if other == item for w in folded(text)}
        scores = {}
        for word in sorted(words):
            n = sum(word in bag for bag in bags.values())
            for doc, bag in bags.items():
                if f := bag[word]:
                    scores[doc] = scores.get(doc, 0) + math.log(1 + (len(docs) - n + .5) / (n + .5)) * 2.2 * f / (
                        f + .3 + .9 * bag.total() / mean)
        best = sorted(scores, key=lambda doc: (-round(scores[doc], 6), doc))[:k]
        expected += [(item, place, doc, pytest.approx(scores[doc], abs=2e-6)) for place, doc in enumerate(best, 1)]
    got = ranked_search.rank_documents(
        spark.createDataFrame(docs, "doc_id long, text string"), spark.createDataFrame(searches, "item_id long, text string"), k)
    order = lambda row: (row[0] is None, row[0] or 0, row[1])
    assert sorted(map(tuple, got.collect()), key=order) == sorted(expected, key=order)


def one_slip(a: str, b: str) -> bool:
    if len(a) == len(b):
        changed = [i for i in range(len(a)) if a[i] != b[i]]
        return len(changed) == 1 or len(changed) == 2 and changed[1] == changed[0] + 1 and (
            a[changed[0]:changed[1] + 1] == b[changed[0]:changed[1] + 1][::-1])
    short, long = sorted((a, b), key=len)
    return len(long) == len(short) + 1 and any(long[:i] + long[i + 1:] == short for i in range(len(long)))


def test_corrections_equal_comparing_all_pairs(spark):
    draw = random.Random(4)
    counts = {"".join(draw.choices("abé\U0001F600", k=draw.randint(1, 6))): draw.choice([1, 2, 3, 10, 30, 100]) for _ in range(400)}
    for length in range(spelling.LONG_WORD - 3, spelling.LONG_WORD + 5):
        word = "".join(draw.choices("abcd", k=length))
        counts[word] = 50
        for at in (0, 1, length // 2, length - 2, length - 1):
            for slip in (word[:at] + word[at + 1:], word[:at] + "x" + word[at:], word[:at] + "y" + word[at + 1:],
                         word[:at] + word[at:at + 2][::-1] + word[at + 2:], word[:at] + "zz" + word[at:]):
                counts.setdefault(slip, draw.choice([1, 5, 6]))
    counts["l" * 100_000], counts["l" * 99_999] = 1, 20
    expected = set()
    for word, cnt in counts.items():
        better = [w for w, c in counts.items() if c >= 10 * cnt and abs(len(w) - len(word)) < 2 and (
            len(word) > 1000 or one_slip(word, w))]
        if better:
            best = min(better, key=lambda w: (-counts[w], w.encode()))
            expected.add((word, cnt, best, counts[best]))
    got = spelling.correct_spelling(spark.createDataFrame(list(counts.items()), "word string, cnt long"), 10).collect()
    assert {tuple(r) for r in got} == expected and len(got) == len(expected)


def test_corrections_of_lines(spark, tmp_path):
    rows = [("Receive, receive " * 60,), ("recieve! x1 receive2",), (None,), ("",)]
    spark.createDataFrame(rows, "text string").write.parquet(str(tmp_path / "text_lines.parquet"))
    got = spelling.spelling_corrections(spark, str(tmp_path)).collect()
    assert [tuple(r) for r in got] == [("recieve", 1, "receive", 120)]
    with pytest.raises(ValueError, match="above 1"):
        spelling.correct_spelling(spark.createDataFrame([], "word string, cnt long"), 1)
