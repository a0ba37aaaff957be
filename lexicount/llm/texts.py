"""Words, lines and fingerprints of many texts at once, with NumPy on Arrow's UTF-8 bytes.

A word is a maximal run of bytes other than space and U+0009-U+000D.  Texts are
handled in slices of about :data:`SLICE_BYTES`, so memory does not depend on
the number of rows in an Arrow batch; a longer text is a slice of its own.

Fingerprints are 64-bit: two given different strings share one with a
probability of about 2**-60.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

SLICE_BYTES = 1 << 18
WORD_PATTERN = r"[^\x20\x09-\x0D]+"

IS_SPACE = np.zeros(256, bool)
IS_SPACE[[9, 10, 11, 12, 13, 32]] = True
AS_IS = np.arange(256, dtype=np.uint8)
LOWER_ASCII = np.where((AS_IS >= 65) & (AS_IS <= 90), AS_IS + 32, AS_IS).astype(np.uint8)

_BASE = 0x9E3779B97F4A7C15
_BYTE_CODES = np.random.default_rng(20240229).integers(1, 2**63, 256, dtype=np.uint64)
_powers = {base: np.ones(1, np.uint64) for base in (_BASE, pow(_BASE, -1, 2**64))}


class Slice(NamedTuple):
    """Consecutive texts: row ``first + i`` holds ``data[bounds[i]:bounds[i + 1]]``."""

    first: int
    data: np.ndarray
    bounds: np.ndarray


class Words(NamedTuple):
    """Words (or other runs of bytes) of a slice in order; text ``i`` has words ``bounds[i]`` to ``bounds[i + 1]``."""

    starts: np.ndarray
    ends: np.ndarray
    text: np.ndarray
    bounds: np.ndarray


def slices(texts: pa.Array, limit: int = SLICE_BYTES, most: int | None = None) -> Iterator[Slice]:
    """The texts of an Arrow string column in slices of whole texts, at most ``most`` in each; null counts as empty."""
    column = texts.cast(pa.large_string()).fill_null("")
    if not len(column):
        return
    _, offsets, data = column.buffers()
    bounds = np.frombuffer(offsets, np.int64)[column.offset:column.offset + len(column) + 1]
    data = np.frombuffer(data, np.uint8) if data is not None else np.zeros(0, np.uint8)
    row = 0
    while row < len(column):
        end = max(row + 1, int(np.searchsorted(bounds, bounds[row] + limit, "right")) - 1)
        end = min(end, row + most) if most else end
        yield Slice(row, data[bounds[row]:bounds[end]], bounds[row:end + 1] - bounds[row])
        row = end


def mix(values: np.ndarray) -> np.ndarray:
    """Spread 64-bit values evenly (the finalizer of SplitMix64)."""
    shifted = values >> np.uint64(30)
    values = values ^ shifted
    values *= np.uint64(0xBF58476D1CE4E5B9)
    values ^= np.right_shift(values, np.uint64(27), out=shifted)
    values *= np.uint64(0x94D049BB133111EB)
    values ^= np.right_shift(values, np.uint64(31), out=shifted)
    return values


def _power(base: int, count: int) -> np.ndarray:
    if len(_powers[base]) < count:
        steps = np.full(max(count, SLICE_BYTES + 1), base, np.uint64)
        steps[0] = 1
        _powers[base] = np.multiply.accumulate(steps)
    return _powers[base][:count]


def running_sums(data: np.ndarray) -> np.ndarray:
    """The polynomial sum of the bytes before every place, from which spans get their fingerprints."""
    sums = np.zeros(len(data) + 1, np.uint64)
    codes = _BYTE_CODES[data]
    codes *= _power(_BASE, len(data))
    np.cumsum(codes, out=sums[1:])
    return sums


def span_hashes(data: np.ndarray, starts: np.ndarray, ends: np.ndarray, sums: np.ndarray | None = None) -> np.ndarray:
    """A fingerprint of each ``data[start:end]``, from the :func:`running_sums` of ``data``."""
    sums = running_sums(data) if sums is None else sums
    shift = _power(pow(_BASE, -1, 2**64), len(data) + 1)
    return mix((sums[ends] - sums[starts]) * shift[starts] + (ends - starts).astype(np.uint64))


def place_hashes(data: np.ndarray, length: int, sums: np.ndarray | None = None) -> np.ndarray:
    """The fingerprints :func:`span_hashes` gives to the ``length`` bytes from every place on."""
    count = max(0, len(data) - length + 1)
    sums = running_sums(data) if sums is None else sums
    found = sums[len(sums) - count:] - sums[:count]
    found *= _power(pow(_BASE, -1, 2**64), count)
    found += np.uint64(length)
    return mix(found)


def find_runs(part: Slice, inside: np.ndarray) -> Words:
    """Where the maximal runs of bytes flagged ``inside`` start and end within each text."""
    flags = np.append(inside, False)
    opens = flags.copy()
    opens[1:] &= ~flags[:-1]
    opens[part.bounds[:-1]] = flags[part.bounds[:-1]]
    closes = np.zeros(len(flags), bool)
    closes[1:] = flags[:-1] & ~flags[1:]
    closes[part.bounds[1:]] = flags[part.bounds[1:] - 1]
    starts, ends = np.flatnonzero(opens), np.flatnonzero(closes)
    bounds = np.searchsorted(starts, part.bounds)
    return Words(starts, ends, np.repeat(np.arange(len(bounds) - 1), np.diff(bounds)), bounds)


def find_words(part: Slice) -> Words:
    """Where the words of each text start and end."""
    return find_runs(part, ~IS_SPACE[part.data])


def find_lines(part: Slice) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Starts, ends and text numbers of the lines between ``\\n``; an empty text is one empty line."""
    breaks, count = np.flatnonzero(part.data == 10), len(part.bounds) - 1
    before = np.searchsorted(breaks, part.bounds)
    text = np.repeat(np.arange(count), np.diff(before) + 1)
    starts, ends = np.empty(len(text), np.int64), np.empty(len(text), np.int64)
    # Each text has one line more than breaks, so a break is preceded by as many lines more as there are texts before.
    first, last = before[:-1] + np.arange(count), before[1:] + np.arange(count)
    closed = np.arange(len(breaks)) + np.repeat(np.arange(count), np.diff(before))
    starts[first], starts[closed + 1] = part.bounds[:-1], breaks + 1
    ends[last], ends[closed] = part.bounds[1:], breaks
    return starts, ends, text


def runs(hashes: np.ndarray, length: int) -> np.ndarray:
    """A fingerprint of every ``length`` consecutive values, across text bounds too."""
    count = max(0, len(hashes) - length + 1)
    total = hashes[:count].copy()
    for step in range(1, length):
        total *= np.uint64(_BASE)
        total += hashes[step:step + count]
    return mix(total)


def map_texts(
    docs: DataFrame, text: str, carry: list[str],
    work: Callable[..., dict[str, list | np.ndarray]], schema: str, beside: str | None = None,
    most: int | None = None,
) -> DataFrame:
    """Run ``work`` on slices of the texts (of at most ``most`` texts): one row per document, ``(row, *schema)``.

    ``row`` is a struct of the carried columns, so their names cannot clash
    with the results.  ``work`` returns one array or list per result column; with
    ``beside`` it also gets that column's values for the slice's texts.  Bytes of a text that are
    not valid UTF-8 reach it as U+FFFD.
    """
    packed = docs.select(
        F.struct(*[F.col(f"`{c}`") for c in carry]).alias("row"), F.make_valid_utf8(F.col(text).cast("string")).alias("text"),
        *([F.col(beside).alias("beside")] if beside else []))
    kind = packed.schema["row"].dataType.simpleString()
    kinds = to_arrow_schema(StructType.fromDDL(schema))

    def each(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch.column("text"), most=most):
                here = part.first, len(part.bounds) - 1
                found = work(part, batch.column("beside").slice(*here)) if beside else work(part)
                rows = batch.column("row").slice(*here)
                yield pa.RecordBatch.from_arrays(
                    [rows, *(pa.array(found[field.name], field.type) for field in kinds)],
                    ["row", *kinds.names])

    return packed.mapInArrow(each, f"row {kind}, {schema}")
