"""Counts that describe a text's form: the input of the quality models."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructField, StructType

from marquee.llm.words import SPACE, TextBlock, hash_spans, mixed, text_blocks, window_hashes, windows_within

COUNTS = (
    "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words",
    "n_lines", "n_distinct_words", "n_echoed_words", "n_capitals", "n_digits", "n_marks", "n_exclamations", "n_wide",
)


def _bytes(characters: str) -> np.ndarray:
    table = np.zeros(256, dtype=np.uint8)
    table[list(characters.encode())] = 1
    return table


_WORD_START = np.array([not SPACE[b] and b & 0xC0 != 0x80 for b in range(256)], dtype=np.uint8)
_CLASSES = {
    "word_chars": _WORD_START,
    "n_symbols": _bytes("#*$%&|<>"),
    "n_capitals": _bytes("ABCDEFGHIJKLMNOPQRSTUVWXYZ"),
    "n_digits": _bytes("0123456789"),
    "n_marks": _bytes(".,;:?\"'()-"),
    "n_exclamations": _bytes("!"),
    "n_wide": (np.arange(256) >= 0xC0).astype(np.uint8),
}


def _per_text(flags: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Sums of ``flags`` between neighbouring offsets; empty texts get 0."""
    sums = np.concatenate([[0], np.cumsum(flags, dtype=np.int64)])
    return np.diff(sums[offsets])


def _in_text(hashes: np.ndarray, rows: np.ndarray) -> np.ndarray:
    return mixed(hashes + rows.astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15))


def block_counts(block: TextBlock) -> dict[str, np.ndarray]:
    """All of ``COUNTS`` for each text of a block."""
    out = {name: _per_text(table[block.data], block.offsets) for name, table in _CLASSES.items()}
    words, rows, bounds = block.word_hashes(), block.word_rows(), block.word_offsets
    out["n_words"] = np.diff(bounds)
    _, first = np.unique(_in_text(words, rows), return_index=True)
    out["n_distinct_words"] = np.bincount(rows[first], minlength=block.rows)
    echoed = np.zeros(len(words), dtype=np.uint8)
    echoed[1:] = (words[1:] == words[:-1]) & (rows[1:] == rows[:-1])
    out["n_echoed_words"] = _per_text(echoed, bounds)

    starts = windows_within(bounds, 3)
    _, window, held = np.unique(_in_text(window_hashes(words, 3)[starts], rows[starts]), return_inverse=True, return_counts=True)
    again = starts[held[window] > 1]
    repeated = np.zeros(len(words), dtype=np.uint8)
    for step in range(3):
        repeated[again + step] = 1
    out["n_repeat_words"] = _per_text(repeated, bounds)

    breaks = np.flatnonzero(block.data == 10)
    begin = np.sort(np.concatenate([block.offsets[:-1], breaks + 1]))
    end = np.sort(np.concatenate([block.offsets[1:], breaks]))
    word = np.searchsorted(block.starts, begin)
    filled = word < np.searchsorted(block.starts, end)
    line_rows = rows[word[filled]]
    lines = _in_text(hash_spans(block.data, begin[filled], end[filled]), line_rows)
    out["n_lines"] = np.bincount(line_rows, minlength=block.rows)
    _, first = np.unique(lines, return_index=True)
    out["n_dup_lines"] = out["n_lines"] - np.bincount(line_rows[first], minlength=block.rows)
    return out


def text_counts(texts: pa.Array) -> dict[str, np.ndarray]:
    blocks = [block_counts(block) for block in text_blocks(texts)]
    return {name: np.concatenate([np.zeros(0, np.int64), *[b[name] for b in blocks]]).astype(np.int64) for name in COUNTS}


def with_counts(docs: DataFrame, id_col: str, text_col: str) -> DataFrame:
    """``id_col`` and all of ``COUNTS``, one row per document; null texts count as empty."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            counts = text_counts(batch.column(1))
            yield pa.RecordBatch.from_arrays([batch.column(0), *map(pa.array, counts.values())], [id_col, *COUNTS])

    rows = docs.select(F.col(f"`{id_col}`"), F.col(f"`{text_col}`"))
    return rows.mapInArrow(count, StructType([rows.schema[0], *[StructField(c, LongType()) for c in COUNTS]]))


#: Shares between 0 and 1 (and two sizes) on which quality depends, as (above, below) counts.
SHARES = {
    "word_length": ("word_chars", "n_words"),
    "line_words": ("n_words", "n_lines"),
    "symbols": ("n_symbols", "word_chars"),
    "duplicate_lines": ("n_dup_lines", "n_lines"),
    "repeated_words": ("n_repeat_words", "n_words"),
    "distinct_words": ("n_distinct_words", "n_words"),
    "echoed_words": ("n_echoed_words", "n_words"),
    "capitals": ("n_capitals", "word_chars"),
    "digits": ("n_digits", "word_chars"),
    "marks": ("n_marks", "word_chars"),
    "exclamations": ("n_exclamations", "word_chars"),
    "wide_letters": ("n_wide", "word_chars"),
}


def share_matrix(counts: dict[str, np.ndarray]) -> np.ndarray:
    """One row per text: its number of words, then ``SHARES``."""
    columns = [counts["n_words"], *[counts[a] / np.maximum(counts[b], 1) for a, b in SHARES.values()]]
    return np.column_stack(columns).astype(np.float64)


def labelled_sample(docs: DataFrame, labels: DataFrame, id_col: str, label_col: str, most: int) -> DataFrame:
    """At most ``most`` labelled documents, chosen by a hash of their id, with the label as 0 or 1.

    The choice is small by construction, so it is broadcast to the documents.
    """
    known = labels.where(F.col(label_col).isNotNull() & F.col(id_col).isNotNull()).select(id_col, F.col(label_col).cast("int").alias("_label"))
    chosen = known.dropDuplicates([id_col]).orderBy(F.xxhash64(id_col), id_col).limit(most)
    return docs.join(F.broadcast(chosen), id_col)
