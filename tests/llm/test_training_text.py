"""Training-text operators against brute force, on small made-up rows with odd ones among them."""

from __future__ import annotations

import hashlib
import os
import random
import re

import numpy as np
import pyarrow as pa
import pytest
import sentencepiece

from lexicount.llm import (
    exact_dedup, language_id, license_scan, near_dedup, piece_ids, quality_rules,
    secret_scan, source_mixing, substring_dedup)
from lexicount.llm.fm_index import FMIndex
from lexicount.llm.license_texts import legal_texts
from lexicount.llm.texts import place_hashes, slices, span_hashes

WORD = re.compile(r"[^\x20\x09-\x0D]+")
SCHEMA = "doc_id long, text string, lang string, source string, kept string, row string"


@pytest.fixture(scope="module")
def rows() -> list[tuple]:
    """Prose with exact and near copies, shared passages, null and empty texts; two columns clash with results."""
    draw = random.Random(7)
    words = [f"w{i}" for i in range(300)]
    prose = lambda n: " ".join(draw.choice(words) + draw.choice(["", ".", ","]) for _ in range(n))
    base, passage = prose(200), prose(40)
    texts = [prose(draw.randint(1, 120)) + "\n" + prose(30) for _ in range(25)]
    texts += [base, base.replace(" ", "\t \n", 1), *(" ".join(
        "new" if draw.random() < 0.02 * i else w for w in base.split(" ")) for i in range(6))]
    texts += [prose(20) + " " + passage + " " + prose(9) for _ in range(4)] + [passage + " " + passage]
    texts += [None, "", " \n\t ", "one", "ONE", "é 漢字 \U0001F600", "x" * 3000, "a b c d", prose(5000)]
    return [(i, t, "en" if i % 3 else None, f"s{i % 4}" if i % 5 else None, "x", "y") for i, t in enumerate(texts)]


@pytest.fixture(scope="module")
def docs(spark, rows):
    return spark.createDataFrame(rows, SCHEMA).repartition(3).cache()


@pytest.fixture(scope="module")
def nothing(spark):
    return spark.createDataFrame([], SCHEMA)


def by_id(df) -> dict:
    return {r["doc_id"]: r for r in df.collect()}


def test_exact_duplicates(docs, rows, nothing):
    got, groups = by_id(exact_dedup.exact_dedup(docs)), {}
    for i, text, *_ in rows:
        groups.setdefault(re.sub(r"[\x20\x09-\x0D]+", " ", text or ""), []).append(i)
    for text, ids in groups.items():
        for i in ids:
            assert tuple(got[i]) == (i, ids[0], len(ids), i == ids[0], hashlib.sha256(text.encode()).hexdigest())
    assert exact_dedup.exact_dedup(nothing).count() == 0


def test_exact_duplicates_keep_one_of_repeated_rows(spark):
    got = exact_dedup.exact_dedup(spark.createDataFrame([(1, "a"), (1, "a"), (None, "a")], "doc_id long, text string"))
    assert sorted(r.kept for r in got.collect()) == [False, False, True]


def test_near_duplicates(docs, rows, nothing):
    sets, root = {}, {}
    for i, text, *_ in rows:
        words = WORD.findall((text or "").translate(str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")))
        sets[i] = {tuple(words[k:k + 5]) for k in range(max(1, len(words) - 4))} if words else set()
        root[i] = i
    for a in sets:
        for b in sets:
            if a < b and sets[a] and 100 * len(sets[a] & sets[b]) >= 75 * len(sets[a] | sets[b]):
                low, high = sorted((root[a], root[b]))
                root = {i: low if r == high else r for i, r in root.items()}
    got = by_id(near_dedup.near_dedup(docs))
    assert {i: tuple(r)[1:] for i, r in got.items()} == {i: (len(sets[i]), root[i], root[i] == i) for i in sets}
    assert near_dedup.near_dedup(nothing).count() == 0


def test_super_minhash_estimates_similarity():
    draw = np.random.default_rng(3)
    values = draw.integers(0, 2**63, 300, dtype=np.uint64)
    a, b = near_dedup.super_minhash(np.concatenate([values[:250], values[50:]]), np.repeat([0, 1], 250), 2, 1024)
    assert abs((a == b).mean() - 200 / 300) < 0.06


def test_repeated_passages(docs, rows, nothing):
    got = by_id(substring_dedup.without_passages(docs, ["doc_id"], substring_dedup.repeated_passages(docs)).select("row.*", "*"))
    first = {}
    for i, text, *_ in rows:
        words, gone = WORD.findall(text or ""), set()
        for k in range(len(words) - 19):
            if first.setdefault(tuple(words[k:k + 20]), (i, k)) < (i, k):
                gone.update(range(k, k + 20))
        kept = " ".join(w for k, w in enumerate(words) if k not in gone)
        assert (got[i].n_words, got[i].n_removed, got[i].kept_text) == (len(words), len(gone), kept)
    assert substring_dedup.repeated_passages(nothing).count() == 0


def test_passages_whose_anchor_has_several_shards(docs, rows, nothing, monkeypatch):
    monkeypatch.setattr(substring_dedup, "SHARD_WORDS", 60)
    test_repeated_passages(docs, rows, nothing)


def test_a_footer_in_every_document_does_not_fill_a_shard(spark, monkeypatch):
    draw = random.Random(5)
    prose = lambda n: " ".join(f"w{draw.randrange(10**6)}" for _ in range(n))
    footer, notice = prose(26), prose(9)
    texts = [f"{prose(15)} {footer}  {prose(15)} {notice}\n{prose(15)}" for _ in range(80)]
    rows = [(i, text) for i, text in enumerate([*texts, texts[3], None, "short"])]
    search = substring_dedup._search_shards

    def few_per_shard(batches):
        for batch in batches:
            assert max(batch.column("anchor").value_counts().field("counts").to_pylist(), default=0) < 40
            yield from search(iter([batch]))

    monkeypatch.setattr(substring_dedup, "SHARD_WORDS", 300)
    monkeypatch.setattr(substring_dedup, "_search_shards", few_per_shard)
    test_repeated_passages(
        spark.createDataFrame(rows, "doc_id long, text string"), rows, spark.createDataFrame([], "doc_id long, text string"))


def test_places_hold_the_words_of_the_longest_string():
    assert 2 ** int(substring_dedup._PLACE_BITS) >= 2**30


@pytest.mark.parametrize("size", [0, 4, 5, 300])
def test_places_have_the_fingerprints_of_their_spans(size):
    data = np.random.default_rng(2).integers(0, 256, size, dtype=np.uint8)
    starts = np.arange(max(0, size - 4))
    assert place_hashes(data, 5).tolist() == span_hashes(data, starts, starts + 5).tolist()


def test_fm_index_finds_first_occurrences():
    text = np.append(np.random.default_rng(1).integers(1, 4, 3000), np.zeros(6, int))
    places, first = np.arange(2990), {}
    assert FMIndex(text, 6).first_occurrences(places, 6).tolist() == [
        first.setdefault(tuple(text[i:i + 6]), i) for i in places]


def test_source_mix(docs, rows, nothing):
    sizes = {i: len(WORD.findall(text or "")) for i, text, *_ in rows}
    got = source_mixing.mix_sources(docs).collect()
    assert {r.doc_id: r.size for r in got} == sizes
    assert all(r.taken <= 2 * r.size and len(r.shards) * r.size == r.taken for r in got)
    targets = {r.target for r in got}
    assert sum(targets) == pytest.approx(1.5 * sum(sizes.values()))
    assert sorted(map(tuple, got)) == sorted(map(tuple, source_mixing.mix_sources(docs).collect()))
    assert source_mixing.mix_sources(nothing).count() == 0


def test_targets_and_taken_words_of_every_source(spark):
    draw = random.Random(2)
    sources = {name: [draw.randint(0, 60) for _ in range(draw.choice([3, 40, 400]))] for name in ["a", "B", "ç", "d", "e", "", None]}
    rows = [(i, "w " * size, name) for i, (name, size) in enumerate((n, s) for n, sizes in sources.items() for s in sizes)]
    order = sorted(sources, key=lambda name: (name is None, name or ""))
    weight = {name: (3, 1, 2)[i % 3] for i, name in enumerate(order)}
    target, left, open_ones = {}, 1.5 * sum(map(sum, sources.values())), set(order)
    while open_ones:
        level = left / sum(weight[name] for name in open_ones)
        full = {name for name in open_ones if level * weight[name] >= 2 * sum(sources[name])}
        for name in full or open_ones:
            target[name] = 2 * sum(sources[name]) if full else level * weight[name]
            left -= target[name]
        open_ones = open_ones - full if full else set()
    got = source_mixing.mix_sources(spark.createDataFrame(rows, "doc_id long, text string, source string")).collect()
    of = {r.doc_id: r for r in got}
    taken = dict.fromkeys(sources, 0)
    for i, _, name in rows:
        assert of[i].target == pytest.approx(target[name]) and of[i].taken <= 2 * of[i].size
        taken[name] += of[i].taken
    assert all(target[name] - 60 < taken[name] <= target[name] + 1e-6 for name in sources)


def test_source_mix_passes_over_documents_that_are_too_long(spark):
    sizes = [30_000] + [100 + i % 7 for i in range(200)]
    for long in (0, 1):
        rows = [(i + 1000 * long, "w " * size, "a") for i, size in enumerate(sizes)]
        got = source_mixing.mix_sources(spark.createDataFrame(rows, "doc_id long, text string, source string")).collect()
        missing = got[0].target - sum(r.taken for r in got)
        assert 0 <= missing < min(r.size for r in got if r.taken == r.size)


def test_quality_rules(docs, rows, nothing):
    got = {r.row.doc_id: r for r in quality_rules.quality_rules(docs, ["doc_id", "kept"]).collect()}
    assert {i: r.n_words for i, r in got.items()} == {i: len(WORD.findall(t or "")) for i, t, *_ in rows}
    assert quality_rules.quality_rules(nothing, ["doc_id"]).count() == 0


def test_failed_lines_are_removed(spark):
    good = "This is a plain sentence, long enough to be kept as it stands here."
    menu = "Home | News | Sport | About"
    got = quality_rules.quality_rules(spark.createDataFrame([(1, f"{good}\n{menu}\n{good[::-1]}.")], "doc_id long, text string"), ["doc_id"])
    assert got.first().clean_text == f"{good}\n{good[::-1]}." and got.first().kept


def test_piece_ids_equal_the_library(spark, docs, rows, nothing):
    model = piece_ids.read_model()
    library = sentencepiece.SentencePieceProcessor(model_proto=model)
    encoded = piece_ids.encode_pieces(docs, ["doc_id"], model).select("row.*", "ids")
    assert {i: r.ids for i, r in by_id(encoded).items()} == {i: None if t is None else library.encode(t) for i, t, *_ in rows}
    assert {i: r.text for i, r in by_id(piece_ids.decode_pieces(encoded, model)).items()} == {i: t for i, t, *_ in rows}
    assert piece_ids.encode_pieces(nothing, ["doc_id"], model).count() == 0


def test_secrets_of_one_owner_are_live(spark, nothing):
    # The credentials are made up for this test.
    own, copied = "Zk3" + "aB9xQ" * 6 + "7", "Qw8" + "rT5yU" * 6 + "1"
    rows = [(1, f"é {own} here", "a"), (2, copied, "a"), (3, copied, "b"), (4, 'password = "abcdef123456xyz"', None), (5, None, "a")]
    found = secret_scan.scan_secrets(spark.createDataFrame(rows, "doc_id long, text string, source string"), ["doc_id"], "doc_id", "source", max_owners=1)
    spans = {r.row.doc_id: [(s.kind, s.start, s.end) for s in r.spans] for r in found.collect()}
    assert spans == {1: [(3, 2, 2 + len(own))], 2: [], 3: [], 4: [(0, 0, 27)], 5: []}
    assert secret_scan.scan_secrets(nothing, ["doc_id"], "doc_id", "source").count() == 0


def test_widely_copied_secrets_are_examples(spark):
    # The tokens are made up for this test.
    example, moved = "Qw8" + "rT5yU" * 6 + "1", "Zk3" + "aB9xQ" * 6 + "7"
    rows = [(i, example, "a") for i in range(11)] + [(20, moved, "a"), (21, moved, "b")]
    found = secret_scan.scan_secrets(spark.createDataFrame(rows, "doc_id long, text string, source string"), ["doc_id"], "doc_id", "source")
    assert {r.row.doc_id for r in found.collect() if r.spans} == {20, 21}


def test_texts_with_invalid_bytes(spark):
    # Deliberately corrupted: a lone continuation byte and a cut-off character.
    passage = " ".join(f"w{i}" for i in range(30)).encode()
    rows = [(1, b"a\x80b c"), (2, passage + b" \xe2\x82"), (3, b"\xff " + passage), (4, None), (5, "é\tx".encode())]
    docs = spark.createDataFrame(rows, "doc_id long, text binary").selectExpr("doc_id", "cast(text as string) as text")
    model = piece_ids.read_model()
    ids = piece_ids.encode_pieces(docs, ["doc_id"], model).select("row.*", "ids")
    texts = {i: r.text for i, r in by_id(piece_ids.decode_pieces(ids, model)).items()}
    assert texts[1] == "a\ufffdb c" and texts[4] is None and texts[5] == "é\tx"
    got = substring_dedup.without_passages(docs, ["doc_id"], substring_dedup.repeated_passages(docs)).select("row.*", "*")
    assert {i: r.n_removed for i, r in by_id(got).items()} == {1: 0, 2: 0, 3: 30, 4: 0, 5: 0}


def test_pieces_of_documents_give_their_texts_back(spark, docs, rows, tmp_path):
    docs.write.parquet(f"{tmp_path}/documents.parquet")
    got = by_id(piece_ids.piece_ids_of_documents(spark, str(tmp_path)))
    assert len(got) == len(rows) and all(r.restored and r.n_ids == len(r.ids or ()) for r in got.values())


def test_kept_results_are_bounded(monkeypatch):
    monkeypatch.setattr(piece_ids, "KEPT_BYTES", 5000)
    known = piece_ids._Known(lambda key: key * 2)
    assert all(known[f"k{i}"] == f"k{i}k{i}" for i in range(1000)) and len(known) < 50
    assert known["x" * 9000] == "x" * 18000 and "x" * 9000 not in known


def test_short_texts_are_counted_in_groups():
    sizes = []
    texts = pa.array(["ab", None, ""] * 3000)
    for part in slices(texts, most=language_id.TOGETHER):
        sizes.append(len(language_id.trigram_counts(part)))
    assert sum(sizes) == len(texts) and max(sizes) == language_id.TOGETHER


def test_whole_legal_texts(spark):
    prose = "We met at noon and spoke for long, and everyone went home happy.\n"
    rows, expected = [], {}
    for name, text in legal_texts():
        for number, form in enumerate([text, prose * 3 + text + prose * 3, prose + " ".join(text.split()) + "\n" + prose]):
            first = 3 if number == 1 else 1 if number == 2 else 0
            expected[len(rows)] = [(name, first + (0 if number == 2 else len(text[:len(text) - len(text.lstrip())].split("\n")) - 1))]
            rows.append((len(rows), form))
    rows.append((len(rows), legal_texts()[0][1] + "\nReleased under the MIT License.\n" + legal_texts()[2][1]))
    expected[len(rows) - 1] = [legal_texts()[0][0], "MIT", legal_texts()[2][0]]
    got = license_scan.scan_licenses(spark.createDataFrame(rows, "doc_id long, text string").repartition(8), ["doc_id"]).collect()
    found = {r.row.doc_id: [(x.license, x.first_line) for x in r.licenses] for r in got}
    last = len(rows) - 1
    assert [name for name, _ in found.pop(last)] == expected.pop(last)
    assert {i: [name for name, _ in one] for i, one in found.items()} == {i: [name for name, _ in one] for i, one in expected.items()}
    assert found == expected


@pytest.mark.parametrize("statement, license", [
    ("This library is licensed under the GNU Lesser General Public License, version 2.1.", "LGPL-2.1"),
    ("This library is licensed under the GNU Lesser General Public License, Version 3.", "LGPL-3.0"),
    ("This work is licensed under the GNU General Public License, version 2.", "GPL-2.0"),
    ("Licensed under CC BY-NC-SA 4.0.", "CC-BY-NC-SA-4.0"), ("Licensed under CC BY-NC 4.0.", "CC-BY-NC-4.0")])
def test_versions_and_relatives_are_told_apart(statement, license):
    assert license_scan.match_license(statement)["license"] == license


def test_licenses(spark, nothing):
    rows = [(1, "Hello.\nReleased under the MIT License.\nBye."), (2, "a licence to print money"), (3, None), (4, "Licensed under CC BY-SA 4.0")]
    got = license_scan.scan_licenses(spark.createDataFrame(rows, "doc_id long, text string"), ["doc_id"]).collect()
    assert {r.row.doc_id: [(x.license, x.first_line) for x in r.licenses] for r in got} == {1: [("MIT", 1)], 2: [], 3: [], 4: [("CC-BY-SA-4.0", 0)]}
    assert license_scan.scan_licenses(nothing, ["doc_id"]).count() == 0


def test_licenses_within_paragraphs(spark):
    rows = [
        (1, "(c) 2021 Foo. Licensed under CC BY 4.0. Privacy, contact"),
        (2, "We met at noon and spoke for long. This work is licensed under the GNU General Public\nLicense, version 3. Then everyone went home by train, tired but happy."),
        (3, "Our texts are nice. Licensed under CC BY-SA 4.0. The program beside them is not. Released under the MIT License. Enjoy both."),
        (4, "They lost their licence to sell fish in the old harbour, and nobody there was sad about it.")]
    got = license_scan.scan_licenses(spark.createDataFrame(rows, "doc_id long, text string"), ["doc_id"]).collect()
    assert {r.row.doc_id: [(x.license, x.first_line, x.last_line) for x in r.licenses] for r in got} == {
        1: [("CC-BY-4.0", 0, 0)], 2: [("GPL-3.0", 0, 1)], 3: [("CC-BY-SA-4.0", 0, 0), ("MIT", 0, 0)], 4: []}


def test_held_out_languages(spark, data_root):
    got = language_id.languages_of_documents(spark, os.path.join(data_root, "sf0.01"))
    truth = spark.read.parquet(os.path.join(data_root, "sf0.01", "documents.parquet")).select("doc_id", "lang").dropna()
    held = got.filter("held_out").join(truth, "doc_id").collect()
    assert sum(r.lang == r.lang_pred for r in held) >= 0.97 * len(held)


def test_languages_without_labels_are_undetermined(spark, nothing):
    model = language_id.train_language_model(nothing.withColumnRenamed("doc_id", "id"))
    got = language_id.identify_language(spark.createDataFrame([(1, "text"), (2, None)], "doc_id long, text string"), ["doc_id"], model)
    assert [r.lang_pred for r in got.collect()] == ["und", "und"]


def test_short_and_long_segments_are_encoded_alike():
    coder = piece_ids.PieceCodec(piece_ids.read_model())
    word = "\u2581" + "unbelievable\u00e9\u4e2d" * 3
    at_once = coder.segment_ids(word)
    coder.window = 20
    assert coder.segment_ids(word) == at_once
    assert b"".join(coder.texts[i] for i in at_once).decode() == word.replace("\u2581", " ")
