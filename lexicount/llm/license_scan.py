"""Licences in texts by conditional compression.

Lines that mention licensing open a candidate block, which grows over the
neighbouring lines that use mostly licence vocabulary.  Where neither the block nor
its first line is a licence, spans as long as a wording are cut from the text around
each mention, so a statement may stand anywhere in a paragraph.  Each known wording
serves as a raw Zstandard dictionary: the more a block shrinks with it, the more
it repeats that wording.  Wordings are tried from the largest reduction on, and
the first whose exact differences allow it is confirmed: at least ``agreement``
of the block's words stand in the wording in the same order, none of the
words that tell the licence from its relatives is missing, and none that names a relative is added.

Whole legal texts are found first, by their opening words, and compared in the same way.
They mention other licences and quote notices, so nothing else is looked for in their lines.

Null, empty and licence-free texts give an empty list.  Repeated rows get equal
results; an empty table gives an empty result.
"""

from __future__ import annotations

import re
from collections import Counter
from difflib import SequenceMatcher
from functools import lru_cache

import numpy as np
import zstandard
from pyspark.sql import DataFrame, SparkSession, functions as F

from lexicount.llm.license_texts import RELATIVES, WORDINGS, legal_texts
from lexicount.llm.texts import LOWER_ASCII, Slice, find_lines, map_texts
from lexicount.sources import read_table

STEMS = (b"licens", b"licenc", b"copyright", b"public domain", b"hereby granted", b"redistribut", b"warrant")
LICENSES = ("licenses array<struct<license: string, first_line: int, last_line: int, reduction: double, "
            "missing: array<string>, added: array<string>>>")

OPENING_WORDS = 6
# Two different legal texts, or prose, shrink far less with each other.
LEGAL_REDUCTION = 0.5

_WORD = re.compile(r"[^\W_]+")
_MENTION = re.compile("|".join(stem.decode() for stem in STEMS))


def _words(text: str) -> list[str]:
    return _WORD.findall(text.lower())


def _size(compressor: zstandard.ZstdCompressor, block: bytes) -> int:
    return len(compressor.compress(block))


@lru_cache(1)
def _wordings() -> tuple[zstandard.ZstdCompressor, list, frozenset[str]]:
    """A plain compressor, one for each wording with its words, and all their words."""
    bare = dict(write_content_size=False, write_checksum=False, write_dict_id=False)
    each = [
        (name, set(marks.split()), _words(text), zstandard.ZstdCompressor(dict_data=zstandard.ZstdCompressionDict(
            " ".join(_words(text)).encode(), dict_type=zstandard.DICT_TYPE_RAWCONTENT), level=9, **bare))
        for name, marks, text in WORDINGS]
    return zstandard.ZstdCompressor(level=9, **bare), each, frozenset(w for _, _, words, _ in each for w in words)


def _differences(known: list[str], words: list[str]) -> tuple[int, list[str], list[str]]:
    """How many words two texts share in the same order, and those missing from and added to the known one."""
    missing, added, same = [], [], 0
    for change, a, b, c, d in SequenceMatcher(None, known, words, autojunk=False).get_opcodes():
        if change == "equal":
            same += d - c
        else:
            missing += known[a:b]
            added += words[c:d]
    return same, missing, added


def match_license(block: str, agreement: float = 0.8) -> dict | None:
    """The confirmed licence of a block of text: name, size reduction, missing and added words."""
    plain, wordings, _ = _wordings()
    words = _words(block)
    content = " ".join(words).encode()
    alone = _size(plain, content)
    ranked = sorted(
        ((1 - _size(compressor, content) / alone, -len(known), name, marks, known)
         for name, marks, known, compressor in wordings), key=lambda one: (one[:2], one[2]), reverse=True)
    for reduction, _, name, marks, known in ranked:
        if reduction <= 0 or not marks <= set(words):
            continue
        same, missing, added = _differences(known, words)
        relatives = set().union(*(others for family, others in RELATIVES.items() if family in marks))
        if same >= agreement * len(words) and not relatives & set(added):
            return {"license": name, "reduction": reduction, "missing": missing, "added": added}
    return None


@lru_cache(1)
def _legal_texts() -> tuple[re.Pattern, re.Pattern, list]:
    """Patterns for the openings of legal texts, among words and in raw bytes; each text with its words and compressor."""
    each = []
    for name, text in legal_texts():
        words = _words(text)
        dictionary = zstandard.ZstdCompressionDict(" ".join(words).encode(), dict_type=zstandard.DICT_TYPE_RAWCONTENT)
        each.append((name, words, zstandard.ZstdCompressor(dict_data=dictionary, level=9)))
    openings = sorted({tuple(words[:OPENING_WORDS]) for _, words, _ in each})
    among_words = r"\b(?:" + "|".join(map(" ".join, openings)) + r")\b"
    return re.compile(among_words), re.compile("|".join(map(r"[\W_]+".join, openings)).encode()), each


@lru_cache(256)
def _match_legal_text(following: str, agreement: float = 0.8) -> tuple[int, dict] | None:
    """The legal text that these words start with: how many of them it takes, and its licence."""
    words, ranked = following.split(" "), []
    for name, known, compressor in _legal_texts()[2]:
        if words[:OPENING_WORDS] == known[:OPENING_WORDS] and len(words) > len(known) // 2:
            # The text ends with its own last words, or after as many words as it should have.
            closing = f" {' '.join(known[-OPENING_WORDS:])} "
            end = f" {following} ".find(closing, len(" ".join(known)) * 3 // 4)
            taken = len(known) if end < 0 else following[:end + len(closing) - 2].count(" ") + 1
            content = " ".join(words[:taken]).encode()
            ranked.append((1 - _size(compressor, content) / _size(_wordings()[0], content), name, known, words[:taken]))
    for reduction, name, known, block in sorted(ranked, key=lambda one: one[:2], reverse=True):
        if reduction < LEGAL_REDUCTION:
            break
        same, missing, added = _differences(known, block)
        if same >= agreement * max(len(known), len(block)):
            return len(block), {"license": name, "reduction": reduction, "missing": missing, "added": added}
    return None


def _match_around(words: list[str], at: int) -> tuple[int, int, dict] | None:
    """The licence stated around the word ``at``, with its first word and the one after its last."""
    spans = {}
    for _, marks, known, _ in _wordings()[1]:
        for place in (i for i, word in enumerate(known) if word == words[at]):
            start, end = max(at - place, 0), min(at - place + len(known), len(words))
            if marks <= set(words[start:end]):
                common = (Counter(known) & Counter(words[start:end])).total()
                spans[start, end] = max(common, spans.get((start, end), 0))
    for start, end in sorted(spans, key=lambda span: (-spans[span], span[1] - span[0], span)):
        found = match_license(" ".join(words[start:end]))
        if found:
            return start, end, found
    return None


def _scan(part: Slice) -> dict:
    lowered = LOWER_ASCII[part.data].tobytes()
    hits = [found.start() for stem in STEMS for found in re.finditer(re.escape(stem), lowered)]
    licenses: list[list] = [[] for _ in part.bounds[1:]]
    if not hits:
        return {"licenses": licenses}
    raw = part.data.tobytes()
    starts, ends, text = find_lines(part)
    line = lambda i: raw[starts[i]:ends[i]].decode("utf-8", "replace")
    vocabulary = _wordings()[2]
    taken = np.zeros(len(starts), bool)

    def find_legal_texts(owner: int) -> None:
        """Add the whole legal texts within a text, and mark their lines as taken."""
        top, end = np.searchsorted(text, [owner, owner + 1]).tolist()
        lines = [_words(line(i)) for i in range(top, end)]
        words = [word for one in lines for word in one]
        places = np.repeat(np.arange(top, end), [len(one) for one in lines])
        begins, done = np.cumsum([0, *(len(word) + 1 for word in words)]), 0
        longest = max(len(known) for _, known, _ in _legal_texts()[2])
        for opening in _legal_texts()[0].finditer(" ".join(words)):
            at = int(np.searchsorted(begins, opening.start(), "right")) - 1
            found = _match_legal_text(" ".join(words[at:at + longest * 5 // 4])) if at >= done else None
            if found:
                done = at + found[0]
                first, last = int(places[at]), int(places[done - 1])
                taken[first:last + 1] = True
                licenses[owner].append(found[1] | {"first_line": first - top, "last_line": last - top})

    opened = [opening.start() for opening in _legal_texts()[1].finditer(lowered)]
    for owner in np.unique(np.searchsorted(part.bounds, opened, "right") - 1).tolist():
        find_legal_texts(owner)

    def continues(i: int, owner: int) -> bool:
        if not 0 <= i < len(starts) or text[i] != owner or taken[i]:
            return False
        words = _words(line(i))
        return bool(words) and sum(w in vocabulary for w in words) >= 0.7 * len(words)

    longest = max(len(known) for _, _, known, _ in _wordings()[1])

    def within(first: int, last: int, stated: tuple[int, int]) -> tuple[int, int]:
        """Add what is stated around mentions in these lines after ``stated``, a line and a word in it."""
        owner, low, high = text[first], first, last
        lines = {i: _words(line(i)) for i in range(first, last + 1)}
        for step in (-1, 1):
            i, count = (first if step < 0 else last) + step, 0
            while 0 <= i < len(starts) and text[i] == owner and not taken[i] and i >= stated[0] and count < longest:
                lines[i] = _words(line(i))
                count += len(lines[i])
                low, high, i = min(low, i), max(high, i), i + step
        placed = [(i, k) for i in range(low, high + 1) for k in range(len(lines[i])) if (i, k) >= stated]
        words = [lines[i][k] for i, k in placed]
        begins = np.cumsum([0, *(len(word) + 1 for word in words)])
        done = 0
        for mention in _MENTION.finditer(" ".join(words)):
            at = int(np.searchsorted(begins, mention.start(), "right")) - 1
            if at < done or not first <= placed[at][0] <= last:
                continue
            near = max(done, at - longest)
            found = _match_around(words[near:at + longest], at - near)
            if found:
                start, done = near + found[0], near + found[1]
                top = int(np.searchsorted(text, owner))
                licenses[owner].append(found[2] | {
                    "first_line": placed[start][0] - top, "last_line": placed[done - 1][0] - top})
                stated = placed[done - 1][0], placed[done - 1][1] + 1
        return stated

    # An empty text's line starts where the next text does; the last such line holds the hit.
    done, stated = -1, (0, 0)
    for i in np.unique(np.searchsorted(starts, sorted(hits), "right") - 1).tolist():
        if i <= done or taken[i]:
            continue
        first = last = i
        while first - 1 > done and continues(first - 1, text[i]):
            first -= 1
        while continues(last + 1, text[i]):
            last += 1
        tries = [(first, last)] if first == last else [(first, last), (i, i)]
        for top, end in tries if stated <= (first, 0) else []:
            found = match_license("\n".join(map(line, range(top, end + 1))))
            if found:
                at = int(np.searchsorted(text, text[i]))
                licenses[text[i]].append(found | {"first_line": top - at, "last_line": end - at})
                stated = end + 1, 0
                break
        if stated[0] <= last:
            stated = within(first, last, stated)
        done = last
    return {"licenses": [sorted(found, key=lambda one: one["first_line"]) for found in licenses]}


def scan_licenses(docs: DataFrame, carry: list[str], text: str = "text") -> DataFrame:
    """``(row, licenses)`` per text: each licence with its lines (from 0) and exact differences."""
    return map_texts(docs, text, carry, _scan, LICENSES)


def licenses_in_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The licences that every document states: ``(doc_id, n_licenses, licenses)``."""
    docs = read_table(spark, tables_dir, "documents", ["doc_id", "text"])
    return scan_licenses(docs, ["doc_id"]).select("row.doc_id", F.size("licenses").alias("n_licenses"), "licenses")
