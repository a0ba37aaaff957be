"""Personal data in texts: exact patterns, and a semi-Markov conditional random field for the rest.

*Patterns.*  E-mail addresses, IP addresses, payment cards (with a valid check digit) and
international phone numbers are found by their usual form; these spans are always reported.

*Model.*  The same data is also written in ways that no pattern lists: ``name (at) host dot org``,
a phone number without ``+``, a card in other groups.  Around such places every stretch from
one word or number to another is a candidate, described as a whole: its digits and their
groups, check digit, separators, names with dots, and the words before it.  A dynamic program
over bounded candidates chooses boundaries and kinds jointly; its weights are those of a
conditional random field trained on sentences made up from :data:`SEED`.  Elsewhere no
candidate exists, so nothing needs to be searched.  Model spans that touch a pattern's span
are left out.

Positions count code points, ends are exclusive.  A null text counts as empty; repeated rows
get equal results; bytes that are no valid UTF-8 belong to no span.  An empty table gives an
empty result.
"""

from __future__ import annotations

import math
import random
import re
from functools import lru_cache

import numpy as np
from pyspark.sql import DataFrame, SparkSession, functions as F

from lexicount.llm.texts import Slice, map_texts
from lexicount.sources import read_table

KINDS = ("email", "ip", "card", "phone")
SEED = 20240307
EXAMPLES = 800
#: A candidate has at most this many units (words, numbers, spaces, signs) and digits.
LONGEST, MOST_DIGITS = 32, 19
#: Characters searched on either side of a long number, and of an "at".
BESIDE_NUMBER, BESIDE_AT = 24, 64

Span = tuple[int, int, int]

_HOST = re.compile(r"[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
_LOCAL_END = re.compile(r"[A-Za-z0-9._%+-]*\Z")
# Numbers start at their first digit; looking behind keeps long runs from being tried at every digit.
_IP = re.compile(r"(?<![0-9])[0-9]+(?:\.[0-9]+){3}")
_CARD = re.compile(r"[0-9](?:[\x20-]?[0-9])+")
_PHONE = re.compile(r"\+[0-9][\x20().0-9-]+[0-9]")


def digits_of(text: str) -> list[int]:
    return [ord(c) - 48 for c in text if "0" <= c <= "9"]


def valid_check_digit(digits: list[int]) -> bool:
    """Whether the Luhn sum of a card number is a multiple of ten."""
    doubled = sum(2 * d - 9 * (d > 4) for d in digits[-2::-2])
    return (sum(digits[::-2]) + doubled) % 10 == 0


def _emails(text: str) -> list[Span]:
    """Going from one ``@`` to the next keeps long words without one from being tried at every letter."""
    found, done, at = [], 0, text.find("@")
    while at >= 0:
        start = at
        while start > done and (text[start - 1].isascii() and text[start - 1].isalnum() or text[start - 1] in "._%+-"):
            start -= 1
        host = _HOST.match(text, at + 1) if start < at else None
        if host:
            found.append((start, host.end(), 0))
            done = host.end()
        at = text.find("@", max(at + 1, done))
    return found


def pattern_spans(text: str) -> list[Span]:
    """``(start, end, kind number)`` of everything that has its usual form, by kind and place."""
    found = _emails(text)
    found += [(m.start(), m.end(), 1) for m in _IP.finditer(text) if all(len(p.lstrip("0")) < 4 and int(p) < 256 for p in m[0].split("."))]
    for m in _CARD.finditer(text):
        digits = digits_of(m[0]) if m.end() - m.start() >= 13 else []
        if 13 <= len(digits) <= 19 and valid_check_digit(digits):
            found.append((m.start(), m.end(), 2))
    return found + [(m.start(), m.end(), 3) for m in _PHONE.finditer(text) if 9 <= len(digits_of(m[0])) <= 15]


# Places worth a search: seven digits or more with little between them, and any kind of "at" between names.
_NUMBER = re.compile(r"[+(]?\(?[0-9](?:[\x20()./-]{0,3}[0-9]){6,}")
_AT = re.compile(r"@|[(\[]\s?at\s?[)\]]|(?<=\s)at(?=\s[A-Za-z0-9-]{1,64}\sdot\s)", re.I)
_DOT = re.compile(r"\.|[(\[]\s?dot\s?[)\]]|\sdot\s", re.I)
_UNIT = re.compile(r"[0-9]+|[^\W\d_]+|\s|.", re.S)
_CUES = {
    "phone": ("phone", "call", "tel", "mobile", "fax", "ring", "telefon", "anruf", "appel"),
    "mail": ("mail", "write", "contact", "kontakt", "courriel", "correo"),
    "card": ("card", "visa", "paid", "karte", "carte", "tarjeta"),
    "host": ("host", "server", "address", "ip", "ping", "login"),
    "other": ("order", "invoice", "isbn", "version", "date", "item", "page", "part", "number", "no")}
_CUE_OF = {word: cue for cue, words in _CUES.items() for word in words}


def _features(text: str, start: int, end: int) -> list[str]:
    """What a candidate looks like as a whole, and what stands around it."""
    span = text[start:end]
    digits, groups = digits_of(span), re.findall("[0-9]+", span)
    letters = bool(re.search(r"[^\W\d_]", span))
    apart = set(re.findall(r"(?<=[0-9])\D+(?=[0-9])", span))
    found = ["any", f"digits {len(digits)}", f"letters {letters}", "first " + ("0" if span[0].isdigit() else "a" if span[0].isalpha() else span[0])]
    if letters:
        joint = _AT.search(span)
        names = [name.strip() for name in _DOT.split(_AT.sub(".", span))]
        found += [f"joined {bool(joint)} names {min(len(names), 4)} ending {bool(re.fullmatch('[A-Za-z]{2,6}', names[-1]))}",
                  f"apart {any(re.search(r'[^A-Za-z0-9_%+-]', name) or not name for name in names)}",
                  f"spaced {bool(joint) and joint[0].isalpha()} {' ' in span}"]
    else:
        found += ["groups " + "-".join(str(len(g)) for g in groups), f"apart {sorted(apart)[0] if len(apart) == 1 else min(len(apart), 2)}"]
        found.append(f"card {len(digits) >= 13 and valid_check_digit(digits)}")
        found.append(f"parts {len(groups) == 4 and all(len(g) < 4 and int(g) < 256 for g in groups)} {'.' in span}")
    before, after = text[max(0, start - BESIDE_NUMBER):start], text[end:end + 8]
    cues = {_CUE_OF[word] for word in re.findall(r"[^\W\d_]+", before.lower()) if word in _CUE_OF}
    found += [f"after {cue}" for cue in cues or {"nothing"}]
    # A number or name that goes on outside of the candidate is cut.
    found.append(f"cut {bool(re.search(r'[0-9][ ()./-]?$|[^\W_][._%+-]?$|[+(@]$', before))} "
                 f"{bool(re.match(r'[^\W_]|[ ()./@-][0-9]|[.@-][^\W_]', after) or letters and _DOT.match(after) and after[0] != '.')}")
    return found


def _candidates(text: str) -> tuple[int, list[tuple[int, int, int, int]]]:
    """The number of units, and ``(first unit, unit after, start, end)`` of every candidate."""
    units = [(m.start(), m.end()) for m in _UNIT.finditer(text)]
    counts = [end - start if text[start].isdigit() else 0 for start, end in units]
    found = []
    for first, (start, _) in enumerate(units):
        if not (text[start].isalnum() or text[start] in "+("):
            continue
        digits, letters, sign = 0, False, False
        for last in range(first, min(first + LONGEST, len(units))):
            a, b = units[last]
            digits += counts[last]
            letters |= text[a].isalpha()
            sign |= text[a] == "@" or text[a:b].lower() == "at"
            if digits > MOST_DIGITS:
                break
            if text[a].isalnum() and (sign and letters if letters else digits >= 4 and last > first or digits >= 7):
                found.append((first, last + 1, start, b))
    return len(units), found


def _log_sum(a: float, b: float) -> float:
    high, low = (a, b) if a > b else (b, a)
    return high + math.log1p(math.exp(low - high)) if low > -math.inf else high


class SpanModel:
    """A semi-Markov conditional random field over candidates; units outside of all spans weigh nothing."""

    def __init__(self, examples: list[tuple[str, list[Span]]], rounds: int = 40, rate: float = 0.3):
        self.columns: dict[str, int] = {}
        lattices, features, truth = [], [], []
        for text, spans in examples:
            count, candidates = _candidates(text)
            lattices.append((count, [c[:2] for c in candidates], len(features)))
            wanted = {(start, end): kind for start, end, kind in spans}
            for _, _, start, end in candidates:
                features.append([self.columns.setdefault(name, len(self.columns)) for name in _features(text, start, end)])
                truth.append(wanted.get((start, end), -1))
        row = np.repeat(np.arange(len(features)), list(map(len, features)))
        column = np.concatenate(features)
        target = np.zeros((len(features), len(KINDS)))
        target[np.array(truth) >= 0, np.array(truth)[np.array(truth) >= 0]] = 1
        self.weights = np.zeros((len(self.columns), len(KINDS)))
        spread = np.full(self.weights.shape, 1e-6)
        for _ in range(rounds):
            scores = np.stack([np.bincount(row, self.weights[column, kind], len(features)) for kind in range(len(KINDS))], 1)
            together = np.logaddexp.reduce(scores, axis=1)
            chance = np.zeros(len(features))
            for count, candidates, first in lattices:
                chance[first:first + len(candidates)] = self._chances(count, candidates, together[first:first + len(candidates)].tolist())
            miss = target - chance[:, None] * np.exp(scores - together[:, None])
            step = np.stack([np.bincount(column, miss[row, kind], len(self.columns)) for kind in range(len(KINDS))], 1) - 0.1 * self.weights
            spread += step**2
            self.weights += rate * step / np.sqrt(spread)

    @staticmethod
    def _chances(count: int, candidates: list[tuple[int, int]], scores: list[float]) -> list[float]:
        """The probability of every candidate, from sums over all ways to label the units before and after it."""
        ending, starting = [[] for _ in range(count + 1)], [[] for _ in range(count + 1)]
        for (first, last), score in zip(candidates, scores):
            ending[last].append((first, score))
            starting[first].append((last, score))
        before, after = [0.0] * (count + 1), [0.0] * (count + 1)
        for at in range(1, count + 1):
            before[at] = before[at - 1]
            for first, score in ending[at]:
                before[at] = _log_sum(before[at], before[first] + score)
        for at in range(count - 1, -1, -1):
            after[at] = after[at + 1]
            for last, score in starting[at]:
                after[at] = _log_sum(after[at], after[last] + score)
        return [math.exp(before[first] + score + after[last] - before[count]) for (first, last), score in zip(candidates, scores)]

    def spans(self, text: str) -> list[Span]:
        """The best way to label a text."""
        count, candidates = _candidates(text)
        ending: list[list] = [[] for _ in range(count + 1)]
        for first, last, start, end in candidates:
            known = [self.columns[name] for name in _features(text, start, end) if name in self.columns]
            scores = self.weights[known].sum(axis=0)
            kind = int(scores.argmax())
            if scores[kind] > 0:
                ending[last].append((first, float(scores[kind]), (start, end, kind)))
        best, chosen = [0.0], [None]
        for at in range(1, count + 1):
            score, last = best[at - 1], None
            for one in ending[at]:
                if best[one[0]] + one[1] > score:
                    score, last = best[one[0]] + one[1], one
            best.append(score)
            chosen.append(last)
        found, at = [], count
        while at:
            if chosen[at]:
                found.append(chosen[at][2])
                at = chosen[at][0]
            else:
                at -= 1
        return found[::-1]


def made_up_examples(count: int, seed: int) -> list[tuple[str, list[Span]]]:
    """Sentences with personal data in many forms, and with numbers that are none."""
    draw = random.Random(seed)
    word = lambda: "".join(draw.choices("abcdefghijklmnoprstuvwz", k=draw.randint(2, 9)))
    number = lambda *lengths: ["".join(draw.choices("0123456789", k=n)) for n in lengths]
    part = lambda: str(draw.randint(0, 255))

    def email() -> str:
        name = word() + draw.choice(["", ".", "_", "-"]) + draw.choice([word(), *number(2)])
        at, dot = draw.choice([("@", "."), (" (at) ", " (dot) "), ("[at]", "[dot]"), (" at ", " dot "), (" [at] ", "."), (" @ ", "."), ("(at)", ".")])
        return dot.join([name + at + word(), *([word()] if draw.random() < 0.3 else []), draw.choice(["com", "org", "net", "de", "fr", "info"])])

    def card(valid: bool = True) -> str:
        digits = draw.choice("3456") + number(14)[0]
        digits += next(d for d in "0123456789" if valid_check_digit(digits_of(digits + d)))
        if not valid:
            digits = digits[:-1] + str((int(digits[-1]) + draw.randint(1, 9)) % 10)
        return draw.choice(["", "", " ", "-", ".", "/", "  "]).join(digits[i:i + 4] for i in range(0, 16, 4))

    def phone() -> str:
        area = draw.choice(["({}) {}-{}", "{}-{}-{}", "{}.{}.{}", "{} {} {}", "+1 ({}) {}-{}", "+1 {} {} {}"]).format(*number(3, 3, 4))
        return draw.choice([area, area, "0" + " ".join(number(2, 3, 2, 2)), "00" + " ".join(number(2, 3, 6)), "0" + "/".join(number(3, 7)), "+" + " ".join(number(2, 3, 7))])

    def nothing() -> str:
        year, month = str(draw.randint(1900, 2030)), f"{draw.randint(1, 12):02}"
        return draw.choice([
            lambda: f"{year}-{month}-{draw.randint(10, 28)}", lambda: f"{year}-{month}-{draw.randint(10, 28)} {draw.randint(10, 23)}:{draw.randint(10, 59)}",
            lambda: number(draw.randint(7, 12))[0], lambda: number(draw.randint(13, 20))[0], lambda: card(False), lambda: card(False),
            lambda: "978-" + "-".join(number(1, 2, 6, 1)), lambda: ".".join(number(1, 1, 1, 1, 1, 1, 1)), lambda: " ".join(number(1, 3, 3, 3)),
            lambda: f"{year}-{int(year) + 9}", lambda: " ".join(number(4, 4)), lambda: ".".join(number(2, 6)) + " " + ".".join(number(2, 6)),
            lambda: f"{word()} at {word()}. {word().title()}", lambda: f"{word()} at {word()}"])()

    address = lambda: draw.choice([".", ".", " . ", "-"]).join(part() for _ in range(4))
    makers = {0: email, 1: address, 2: card, 3: phone}
    cues = {0: "mail", 1: "host", 2: "card", 3: "phone", -1: "other"}
    found = []
    for _ in range(count):
        text, spans = word() + " ", []
        for _ in range(draw.randint(1, 2)):
            kind = draw.choice([0, 1, 2, 3, 3, -1, -1, -1, -1])
            text += " ".join(word() for _ in range(draw.randint(1, 3))) + " "
            if draw.random() < 0.5 or kind == 1:
                text += draw.choice(_CUES[cues[kind]]) + draw.choice([" ", ": "])
            made = makers[kind]() if kind >= 0 else nothing()
            if kind >= 0:
                spans.append((len(text), len(text) + len(made), kind))
            text += made + draw.choice([" ", ", ", ". ", "\n", "; "])
        found.append((text + word(), spans))
    return found


@lru_cache(1)
def train_span_model(examples: int = EXAMPLES, seed: int = SEED) -> SpanModel:
    """The model for the made-up sentences of ``seed``; a few seconds of work, done once by the driver."""
    return SpanModel(made_up_examples(examples, seed))


def model_spans(text: str, model: SpanModel, taken: list[Span]) -> list[Span]:
    """What the model finds in a text apart from the spans already ``taken``."""
    taken, found, done = sorted(taken), [], 0
    places = [(m.start(), m.end(), BESIDE_NUMBER) for m in _NUMBER.finditer(text)]
    places += [(m.start(), m.end(), BESIDE_AT) for m in _AT.finditer(text)]
    at = 0
    for start, end, beside in sorted(places):
        while at < len(taken) and taken[at][1] <= start:
            done = max(done, taken[at][1])
            at += 1
        if start < done or at < len(taken) and taken[at][0] < end:
            continue
        first = max(done, start - beside)
        last = min([end + beside, *(a for a, _, _ in taken[at:at + 1])])
        spans = [(first + a, first + b, kind) for a, b, kind in model.spans(text[first:last]) if first + a < end and start < first + b]
        found += spans
        done = max([end, *(b for _, b, _ in spans)])
    return found


def _scan(part: Slice, model: SpanModel) -> dict:
    raw, found = part.data.tobytes(), {"base": [], "added": []}
    listed = lambda spans: [{"start": start, "kind": kind, "end": end} for start, end, kind in sorted(spans)]
    for start, end in zip(part.bounds[:-1], part.bounds[1:]):
        # One character stands for each invalid byte.
        text = raw[start:end].decode("utf-8", "surrogateescape")
        base = pattern_spans(text)
        found["base"].append(listed(base))
        found["added"].append(listed(model_spans(text, model, base)))
    return found


def scan_personal_data(docs: DataFrame, carry: list[str], model: SpanModel, text: str = "text") -> DataFrame:
    """``(row, base, added)`` per text: the spans of patterns and of the model, each ``(start, kind, end)`` by place.

    ``kind`` is the place in :data:`KINDS`; ``row`` holds the columns ``carry``.
    """
    spans = "array<struct<start: int, kind: int, end: int>>"
    return map_texts(docs, text, carry, lambda part: _scan(part, model), f"base {spans}, added {spans}")


def personal_data_in_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Personal data of every document: counts by kind, a digest of the patterns' spans, and all spans."""
    docs = read_table(spark, tables_dir, "documents", ["doc_id", "text"])
    found = scan_personal_data(docs, ["doc_id"], train_span_model())
    names = F.array(*map(F.lit, KINDS))
    of_kind = lambda kind: F.filter("base", lambda s: s.kind == kind)
    joined = lambda spans: F.array_join(F.transform(
        spans, lambda s: F.concat_ws(":", names[s.kind], s.start.cast("string"), s.end.cast("string"))), ",")
    by_kind = lambda spans: F.array_sort(F.transform(spans, lambda s: F.struct(s.kind.alias("kind"), s.start.alias("start"), s.end.alias("end"))))
    return found.select(
        "row.doc_id", *[F.size(of_kind(at)).cast("long").alias(f"n_{name}") for at, name in enumerate(KINDS)],
        F.sha2(joined(by_kind(F.col("base"))), 256).alias("base_sha256"),
        joined(by_kind(F.concat("base", "added"))).alias("spans"),
        F.size("added").cast("long").alias("n_added"))
