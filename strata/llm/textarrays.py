"""Whole texts as numpy arrays: word and line spans, span hashes and word n-grams.

Arrow hands a batch of texts to Python as one byte buffer with offsets. The
helpers here work on that buffer directly, a block of bounded size at a time,
so no text is split into Python strings. Words are runs of bytes other than
space and 0x09-0x0D, which are single bytes in UTF-8.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

BLOCK_BYTES = 1 << 18

_BASE = np.uint64(0x9E3779B97F4A7C15)
_BASE_INVERSE = np.uint64(pow(0x9E3779B97F4A7C15, -1, 1 << 64))
_MIX_1 = np.uint64(0xBF58476D1CE4E5B9)
_MIX_2 = np.uint64(0x94D049BB133111EB)


def mix(values: np.ndarray) -> np.ndarray:
    """Scramble 64-bit values so that every output bit depends on all input bits."""
    values = (values ^ (values >> np.uint64(30))) * _MIX_1
    values = (values ^ (values >> np.uint64(27))) * _MIX_2
    return values ^ (values >> np.uint64(31))


_BYTE_VALUES = mix(np.arange(1, 257, dtype=np.uint64) * _BASE)
_LOWER = np.arange(256)
_LOWER[65:91] += 32
_FOLDED_BYTE_VALUES = _BYTE_VALUES[_LOWER]
_IN_WORD = np.ones(256, dtype=bool)
_IN_WORD[[0x20, *range(0x09, 0x0E)]] = False

_powers = np.ones(1, dtype=np.uint64)
_inverse_powers = np.ones(1, dtype=np.uint64)


def _power_tables(size: int) -> tuple[np.ndarray, np.ndarray]:
    global _powers, _inverse_powers
    if len(_powers) < size:
        def table(base: np.uint64) -> np.ndarray:
            factors = np.full(size, base, dtype=np.uint64)
            factors[0] = 1
            return np.cumprod(factors, dtype=np.uint64)

        _powers, _inverse_powers = table(_BASE), table(_BASE_INVERSE)
    return _powers, _inverse_powers


class Block:
    """Some consecutive texts of a batch: their bytes and where each one lies.

    ``starts`` and ``ends`` bound each text within ``data``.
    """

    def __init__(self, data: np.ndarray, starts: np.ndarray, ends: np.ndarray):
        self.data, self.starts, self.ends = data, starts, ends
        self.in_word = _IN_WORD[data]

    def __len__(self) -> int:
        return len(self.starts)

    def spans(self, inside: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Maximal runs of marked bytes within one text: starts, ends and text numbers."""
        filled = self.ends > self.starts
        before = np.concatenate(([False], inside[:-1]))
        before[self.starts[filled]] = False
        after = np.concatenate((inside[1:], [False]))
        after[self.ends[filled] - 1] = False
        starts = np.flatnonzero(inside & ~before)
        ends = np.flatnonzero(inside & ~after) + 1
        return starts, ends, self.owner(starts)

    def owner(self, positions: np.ndarray) -> np.ndarray:
        """The text that holds each (ascending) byte position."""
        counts = np.searchsorted(positions, self.ends) - np.searchsorted(positions, self.starts)
        return np.repeat(np.arange(len(self)), counts)

    def words(self) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        return self.spans(self.in_word)

    def lines(self) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Non-empty lines between line feeds."""
        return self.spans(self.data != 0x0A)

    def hasher(self, fold_case: bool = False) -> SpanHasher:
        return SpanHasher(self.data, fold_case)

    def totals(self, marked: np.ndarray) -> np.ndarray:
        """Marked bytes per text."""
        running = np.concatenate(([0], np.cumsum(marked, dtype=np.int64)))
        return running[self.ends] - running[self.starts]


class SpanHasher:
    """64-bit hashes of arbitrary byte spans of one buffer, from one running sum.

    Equal spans hash alike wherever they lie. ``fold_case`` treats A-Z as a-z.
    """

    def __init__(self, data: np.ndarray, fold_case: bool = False):
        powers, self._inverse = _power_tables(len(data) + 1)
        values = (_FOLDED_BYTE_VALUES if fold_case else _BYTE_VALUES)[data]
        values *= powers[: len(data)]
        self._sums = np.zeros(len(data) + 1, dtype=np.uint64)
        np.cumsum(values, out=self._sums[1:])

    def __call__(self, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        lengths = (ends - starts).astype(np.uint64)
        return mix((self._sums[ends] - self._sums[starts]) * self._inverse[starts] + lengths * _MIX_1)


def binary_values(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The bytes of a text or binary column and its n + 1 offsets; NULL counts as empty."""
    if column.null_count:
        column = column.fill_null("" if pa.types.is_string(column.type) or pa.types.is_large_string(column.type) else b"")
    wide = pa.types.is_large_string(column.type) or pa.types.is_large_binary(column.type)
    _, offsets, data = column.buffers()
    if not len(column) or data is None:
        return np.zeros(0, dtype=np.uint8), np.zeros(len(column) + 1, dtype=np.int64)
    bounds = np.frombuffer(offsets, dtype=np.int64 if wide else np.int32)
    bounds = bounds[column.offset : column.offset + len(column) + 1].astype(np.int64)
    return np.frombuffer(data, dtype=np.uint8)[bounds[0] : bounds[-1]], bounds - bounds[0]


def blocks(column: pa.Array, block_bytes: int = BLOCK_BYTES) -> Iterator[tuple[int, int, Block]]:
    """Cut a batch of texts into row ranges of about ``block_bytes``; a longer text has its own."""
    data, bounds = binary_values(column)
    first = 0
    while first < len(column):
        last = int(np.searchsorted(bounds, bounds[first] + block_bytes, side="right")) - 1
        last = min(max(last, first + 1), len(column))
        low = bounds[first]
        yield first, last, Block(data[low : bounds[last]], bounds[first:last] - low, bounds[first + 1 : last + 1] - low)
        first = last


def word_windows(hashes: np.ndarray, owners: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of every ``size`` consecutive words of one text, and where each window starts."""
    count = len(hashes) - size + 1
    if count <= 0:
        return np.zeros(0, dtype=np.uint64), np.zeros(0, dtype=np.int64)
    total = np.zeros(count, dtype=np.uint64)
    for step in range(size):
        total = total * _BASE + hashes[step : step + count]
    whole = np.flatnonzero(owners[:count] == owners[size - 1 :])
    return mix(total[whole]), whole


def repeated(keys: np.ndarray, owners: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Marks of keys found at least twice in their text, and of those after a first equal one."""
    scoped = mix(keys + (owners.astype(np.uint64) + np.uint64(1)) * _BASE)
    order = np.argsort(scoped, kind="stable")
    same = scoped[order][1:] == scoped[order][:-1]
    later = np.zeros(len(keys), dtype=bool)
    later[order[1:][same]] = True
    any_of = later.copy()
    any_of[order[:-1][same]] = True
    return any_of, later
