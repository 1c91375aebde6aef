"""Words and word windows of Arrow text columns, hashed with numpy a block of texts at a time.

A word is a run of bytes outside space and ``\\t\\n\\v\\f\\r``.  Hashes are 64 bits
wide, the same on every machine, and depend on the words alone, so tasks that
never meet agree on them.  Work arrays are a few times the size of one block,
however many rows a batch has.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa

BLOCK_BYTES = 4 << 20
_SPAN_BYTES = 1 << 20
_BASE = 0x9E3779B97F4A7C15 | 1
_BASE_INVERSE = pow(_BASE, -1, 1 << 64)

SPACE = np.zeros(256, dtype=bool)
SPACE[[9, 10, 11, 12, 13, 32]] = True


def mixed(values: np.ndarray) -> np.ndarray:
    """Spread every input bit over all 64 output bits (a bijection)."""
    x = np.asarray(values, dtype=np.uint64).copy()
    x ^= x >> np.uint64(30)
    x *= np.uint64(0xBF58476D1CE4E5B9)
    x ^= x >> np.uint64(27)
    x *= np.uint64(0x94D049BB133111EB)
    x ^= x >> np.uint64(31)
    return x


_EXACT = mixed(np.arange(1, 257, dtype=np.uint64) * np.uint64(_BASE))
_FOLDED = _EXACT.copy()
_FOLDED[65:91] = _EXACT[97:123]


def _powers(base: int, count: int) -> np.ndarray:
    out = np.full(count, base, dtype=np.uint64)
    out[0] = 1
    return np.cumprod(out, dtype=np.uint64)


_POWERS = {"up": _powers(_BASE, 1 << 10), "down": _powers(_BASE_INVERSE, 1 << 10)}


def _power_tables(count: int) -> tuple[np.ndarray, np.ndarray]:
    if len(_POWERS["up"]) < count:
        _POWERS["up"], _POWERS["down"] = _powers(_BASE, count), _powers(_BASE_INVERSE, count)
    return _POWERS["up"], _POWERS["down"]


def hash_spans(data: np.ndarray, starts: np.ndarray, ends: np.ndarray, fold_case: bool = False) -> np.ndarray:
    """One hash per span of bytes; ``fold_case`` reads A-Z as a-z.  Spans are in order and don't overlap."""
    table = _FOLDED if fold_case else _EXACT
    out = np.empty(len(starts), dtype=np.uint64)
    first = 0
    while first < len(starts):
        base = int(starts[first])
        last = max(first + 1, int(np.searchsorted(ends, base + _SPAN_BYTES, side="right")))
        stop = int(ends[last - 1])
        up, down = _power_tables(max(_SPAN_BYTES, stop - base) + 1)
        sums = np.zeros(stop - base + 1, dtype=np.uint64)
        np.cumsum(table[data[base:stop]] * up[: stop - base], out=sums[1:])
        s, e = starts[first:last] - base, ends[first:last] - base
        out[first:last] = (sums[e] - sums[s]) * down[s] + (e - s).astype(np.uint64)
        first = last
    return mixed(out)


@dataclass
class TextBlock:
    """Neighbouring rows of a batch: their bytes, and where each text and word lies in them."""

    first_row: int
    data: np.ndarray
    offsets: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    word_offsets: np.ndarray

    @property
    def rows(self) -> int:
        return len(self.offsets) - 1

    def word_rows(self) -> np.ndarray:
        return np.repeat(np.arange(self.rows), np.diff(self.word_offsets))

    def word_hashes(self, fold_case: bool = False) -> np.ndarray:
        return hash_spans(self.data, self.starts, self.ends, fold_case)


def _block(first_row: int, data: np.ndarray, offsets: np.ndarray) -> TextBlock:
    word = np.zeros(len(data) + 2, dtype=bool)
    word[1:-1] = ~SPACE[data]
    starts = word[1:-1] & ~word[:-2]
    ends = word[1:-1] & ~word[2:]
    inner = offsets[(offsets > 0) & (offsets < len(data))]
    starts[inner] = word[inner + 1]
    ends[inner - 1] = word[inner]
    at = np.flatnonzero(starts)
    return TextBlock(first_row, data, offsets, at, np.flatnonzero(ends) + 1, np.searchsorted(at, offsets))


def text_blocks(texts: pa.Array, block_bytes: int = BLOCK_BYTES) -> Iterator[TextBlock]:
    """Cut a text column into blocks of about ``block_bytes``; a longer text is a block of its own.  Null reads as empty."""
    if isinstance(texts, pa.ChunkedArray):
        texts = texts.combine_chunks()
    texts = texts.fill_null("").cast(pa.large_string())
    offsets = np.frombuffer(texts.buffers()[1], dtype=np.int64)[texts.offset : texts.offset + len(texts) + 1]
    body = texts.buffers()[2]
    data = np.frombuffer(body, dtype=np.uint8) if body is not None else np.zeros(0, dtype=np.uint8)
    first = 0
    while first < len(texts):
        last = max(first + 1, int(np.searchsorted(offsets, offsets[first] + block_bytes, side="right")) - 1)
        own = offsets[first : last + 1]
        yield _block(first, data[own[0] : own[-1]], own - own[0])
        first = last


def window_hashes(words: np.ndarray, length: int) -> np.ndarray:
    """A hash for each run of ``length`` words, whatever texts they belong to."""
    count = max(0, len(words) - length + 1)
    total = np.zeros(count, dtype=np.uint64)
    for i in range(length):
        total = total * np.uint64(_BASE) + words[i : i + count]
    return mixed(total)


def windows_within(word_offsets: np.ndarray, length: int) -> np.ndarray:
    """Start positions of the ``length``-word windows that lie within one text."""
    counts = np.maximum(np.diff(word_offsets) - length + 1, 0)
    ends = np.cumsum(counts)
    return np.arange(ends[-1] if len(ends) else 0) + np.repeat(word_offsets[:-1] - (ends - counts), counts)


def sequence_hashes(words: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """One hash per run of words; runs may have any lengths and overlap."""
    up, down = _power_tables(len(words) + 1)
    sums = np.zeros(len(words) + 1, dtype=np.uint64)
    np.cumsum(words * up[: len(words)], out=sums[1:])
    return mixed((sums[ends] - sums[starts]) * down[starts] + (ends - starts).astype(np.uint64))
