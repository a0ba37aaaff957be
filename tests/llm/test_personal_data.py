"""Personal data: patterns against plain regular expressions, the model on held-out sentences.

All names, numbers and addresses here are made up for the test.
"""

from __future__ import annotations

import random
import re

import pytest

from lexicount.llm import personal_data

SCHEMA = "doc_id long, text string, spans string"


@pytest.fixture(scope="module")
def model():
    return personal_data.train_span_model()


def plain_spans(text: str) -> list[tuple[int, int, int]]:
    def luhn(digits):
        doubled = "".join(str(int(d) * (1 + i % 2)) if int(d) * (1 + i % 2) < 10 else str(int(d) * 2 - 9) for i, d in enumerate(reversed(digits)))
        return sum(map(int, doubled)) % 10 == 0

    digits = lambda m: re.sub("[^0-9]", "", m[0])
    kinds = [
        (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", lambda m: True),
        (r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)", lambda m: all(int(p) <= 255 for p in m[0].split("."))),
        (r"[0-9]([\x20-]?[0-9])+", lambda m: 13 <= len(digits(m)) <= 19 and luhn(digits(m))),
        (r"\+[0-9][\x20().0-9-]+[0-9]", lambda m: 9 <= len(digits(m)) <= 15)]
    return [(m.start(), m.end(), kind) for kind, (pattern, valid) in enumerate(kinds) for m in re.finditer(pattern, text) if valid(m)]


def test_patterns_equal_plain_expressions():
    draw = random.Random(4)
    parts = ["1.2.3.4", "300.1.1.1", "7", "0" * 3, "4111 1111 1111 1111", "4111-1111-1111-1112", "+1 (555) 010-9999", "+", "@", "a.b%c", "x@y", "x@y.z", ".", "-", " ", "(", ")", "é", "\n", "١"]
    texts = ["".join(draw.choices(parts, k=draw.randint(1, 14))) for _ in range(20_000)]
    assert [personal_data.pattern_spans(text) for text in texts] == [plain_spans(text) for text in texts]


def test_model_on_held_out_sentences(model):
    right = found = wanted = 0
    for text, spans in personal_data.made_up_examples(500, seed=99):
        got = set(model.spans(text))
        right, found, wanted = right + len(got & set(spans)), found + len(got), wanted + len(spans)
    assert right > 0.95 * found and right > 0.95 * wanted


def test_spans_of_texts(spark, model):
    texts = [None, "", "é jo.doe@example.org", "Write to jo.doe (at) example (dot) org today", "Call 0555 010 99 99 now, phone 555-010-9999.",
             "We stay at home. Order 20240301 came at noon.", "9" * 100_000, "@" * 50_000, "(" * 50_000, "a" * 200_000, "1 2 3 " * 3000]
    rows = spark.createDataFrame([(i, text, "clash") for i, text in enumerate(texts + texts[2:3])], SCHEMA)
    got = {r.row.doc_id: r for r in personal_data.scan_personal_data(rows, ["doc_id", "spans"], model).collect()}
    cut = lambda i, spans: [(texts[i][s.start:s.end], s.kind) for s in spans]
    assert cut(2, got[2].base) == [("jo.doe@example.org", 0)] and got[2].base == got[len(texts)].base
    assert cut(3, got[3].added) == [("jo.doe (at) example (dot) org", 0)]
    assert ("555-010-9999", 3) in cut(4, got[4].added)
    assert not any(got[i].base or got[i].added for i in (0, 1, 5, 6, 7, 8, 9))
    assert personal_data.scan_personal_data(spark.createDataFrame([], SCHEMA), ["doc_id"], model).count() == 0


def test_invalid_bytes_are_passed_over(spark, model):
    rows = spark.sql("SELECT 1L AS doc_id, cast(concat(X'FF20', cast('x@y.org' AS binary)) AS string) AS text")
    (span,) = personal_data.scan_personal_data(rows, ["doc_id"], model).first().base
    assert (span.start, span.end) == (2, 9)
