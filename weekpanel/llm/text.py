"""Text columns as numpy arrays: whole texts in, word and shingle hashes out.

Arrow hands a task its texts as one byte buffer with row offsets. The helpers here work on
slices of that buffer, so a task needs memory for about a megabyte of text at a time (or for
one text, if that is longer), whatever the size of the batch.
"""

from __future__ import annotations

import string
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

SLICE_BYTES = 1 << 20

# Characters that part words: tab, line feed, vertical tab, form feed, carriage return, space.
IS_WORD = np.ones(256, bool)
IS_WORD[[9, 10, 11, 12, 13, 32]] = False
# Words without punctuation: digits, letters and everything beyond ASCII.
IS_ALPHANUMERIC = np.zeros(256, bool)
IS_ALPHANUMERIC[[*range(48, 58), *range(65, 91), *range(97, 123), *range(128, 256)]] = True

_RANDOM = np.random.default_rng(20)
_BYTE_VALUE = _RANDOM.integers(1, 2**63, 256, dtype=np.uint64)
_FOLDED_VALUE = _BYTE_VALUE.copy()
_FOLDED_VALUE[65:91] = _BYTE_VALUE[97:123]
_PLACE_VALUE = _RANDOM.integers(1, 2**63, 64, dtype=np.uint64) | np.uint64(1)
_BASE = 0x9E3779B97F4A7C15


def remainder(doc_id: str | Column, n: int) -> Column:
    """crc32 of the id's text modulo n: a split into folds that never changes."""
    return F.crc32(F.col(doc_id).cast("string") if isinstance(doc_id, str) else doc_id.cast("string")) % n


def lower_ascii(text: Column) -> Column:
    """The text with A-Z as a-z; other letters keep their case."""
    # For pure ASCII, lower() changes A-Z alone and is much faster than translate().
    return F.when(F.octet_length(text) == F.char_length(text), F.lower(text)).otherwise(F.translate(text, string.ascii_uppercase, string.ascii_lowercase))


@dataclass
class Texts:
    """Consecutive rows of a batch: ``data[offsets[i]:offsets[i + 1]]`` is the text of row ``first + i``."""

    first: int
    offsets: np.ndarray
    data: np.ndarray

    @property
    def rows(self) -> int:
        return len(self.offsets) - 1


def slices(column: pa.Array, limit: int = SLICE_BYTES) -> Iterator[Texts]:
    """The texts of a column in slices of about ``limit`` bytes; NULL counts as an empty text."""
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    if column.null_count:
        column = column.fill_null("")
    column = column.cast(pa.large_string())
    _, ends, values = column.buffers()
    offsets = np.frombuffer(ends, np.int64)[column.offset : column.offset + len(column) + 1] if len(column) else np.zeros(1, np.int64)
    data = np.frombuffer(values, np.uint8) if values is not None and values.size else np.zeros(0, np.uint8)
    first = 0
    while first < len(column):
        last = max(first + 1, int(np.searchsorted(offsets, offsets[first] + limit, "right")) - 1)
        yield Texts(first, offsets[first : last + 1] - offsets[first], data[offsets[first] : offsets[last]])
        first = last


def keep_texts(docs: DataFrame, good: Callable[[Texts], np.ndarray]) -> DataFrame:
    """The rows of ``docs``, with all their columns, whose text is good."""

    def keep(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for texts in slices(batch.column("text")):
                yield batch.slice(texts.first, texts.rows).filter(pa.array(good(texts)))

    return docs.mapInArrow(keep, docs.schema)


def mix(x: np.ndarray) -> np.ndarray:
    """Spreads every input bit over all 64 output bits."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def in_row(hashes: np.ndarray, rows: np.ndarray) -> np.ndarray:
    """Hashes that tell equal spans of different rows apart."""
    with np.errstate(over="ignore"):
        return mix(hashes + rows.astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15))


@lru_cache(maxsize=2)
def _powers(n: int) -> tuple[np.ndarray, np.ndarray]:
    out = []
    for base in (_BASE, pow(_BASE, -1, 2**64)):
        factors = np.full(n + 1, base, np.uint64)
        factors[0] = 1
        out.append(np.multiply.accumulate(factors))
    return tuple(out)


def span_hashes(data: np.ndarray, starts: np.ndarray, ends: np.ndarray, fold_case: bool = False) -> np.ndarray:
    """64-bit hash of each span ``data[start:end]``; ``fold_case`` treats A-Z as a-z."""
    powers, inverse = _powers(1 << max(20, len(data).bit_length()))
    with np.errstate(over="ignore"):
        sums = np.zeros(len(data) + 1, np.uint64)
        np.cumsum((_FOLDED_VALUE if fold_case else _BYTE_VALUE)[data] * powers[: len(data)], out=sums[1:])
        return mix((sums[ends] - sums[starts]) * inverse[starts])


@dataclass
class Words:
    """Words of a slice. ``of_row[i]:of_row[i + 1]`` are the words of row i."""

    starts: np.ndarray
    ends: np.ndarray
    of_row: np.ndarray
    hashes: np.ndarray

    @property
    def per_row(self) -> np.ndarray:
        return np.diff(self.of_row)


def words(texts: Texts, fold_case: bool, characters: np.ndarray = IS_WORD) -> Words:
    """Words (runs of ``characters``) and their 64-bit hashes; ``fold_case`` treats A-Z as a-z."""
    inside = characters[texts.data]
    before = np.zeros(len(inside) + 1, bool)
    before[1:] = inside
    borders = texts.offsets[:-1]
    before[borders] = False
    starts = np.flatnonzero(inside & ~before[:-1])
    after = np.zeros(len(inside) + 1, bool)
    after[:-1] = inside
    after[texts.offsets] = False
    ends = np.flatnonzero(inside & ~after[1:]) + 1
    return Words(starts, ends, np.searchsorted(starts, texts.offsets), span_hashes(texts.data, starts, ends, fold_case))


def window_hashes(found: Words, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Hash of the ``width`` words from each word on, and whether they all lie in its row."""
    n = len(found.hashes)
    out = np.zeros(n, np.uint64)
    with np.errstate(over="ignore"):
        for k in range(min(width, n)):
            out[: n - k] += found.hashes[k:] * _PLACE_VALUE[k]
        out = mix(out)
    room = np.repeat(found.of_row[1:], found.per_row) - np.arange(n)
    return out, room >= width


def shingle_sets(texts: Texts, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Distinct word shingles of each row, sorted, as (hashes, offsets by row).

    A row with fewer than ``width`` words has one shingle, its whole sequence; a row without
    words has none.
    """
    found = words(texts, fold_case=True)
    hashes, whole = window_hashes(found, width)
    counts = found.per_row
    with np.errstate(over="ignore"):
        for row in np.flatnonzero((counts > 0) & (counts < width)):
            a, n = found.of_row[row], counts[row]
            whole[a] = True
            hashes[a] = mix(np.sum(found.hashes[a : a + n] * _PLACE_VALUE[:n], keepdims=True) + np.uint64(n))[0]
    offsets = np.concatenate([[0], np.cumsum(whole)])[found.of_row]
    hashes = hashes[whole]
    for a, b in zip(offsets[:-1], offsets[1:], strict=True):
        hashes[a:b].sort()
    fresh = np.ones(len(hashes), bool)
    fresh[1:] = hashes[1:] != hashes[:-1]
    fresh[offsets[:-1][offsets[:-1] < len(hashes)]] = True
    return hashes[fresh], np.concatenate([[0], np.cumsum(fresh)])[offsets]
