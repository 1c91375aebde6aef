"""Packing tokenised documents into fixed-length sequences, with similar documents next to each other.

Each document is a vector of hashed token counts, projected to a few dimensions.
A Hilbert curve through that space gives one sort key that keeps neighbours
together.  Documents are range-partitioned by the key and laid end to end along
the curve; every full length of tokens is a sequence.
"""

from __future__ import annotations

import os
import string
import zlib
from collections.abc import Iterator
from functools import lru_cache
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import BinaryType, IntegerType, LongType, StructField, StructType

from marquee.llm.words import mixed, text_blocks
from marquee.session import materialize, shuffle_partitions

DIMENSIONS = 3
BITS = 16
KNOWN_WORDS = 2_000_000
# New words are encoded by so many, since an encoding takes far more memory than its ids.
WORDS_AT_ONCE = 4096
# Pieces are handed on by about so many.
PIECES_AT_ONCE = 1024


def hilbert_keys(points: np.ndarray, bits: int = BITS) -> np.ndarray:
    """Position along the Hilbert curve of each row of integer coordinates (Skilling's transform)."""
    x = points.astype(np.int64).T.copy()
    n = len(x)
    q = 1 << (bits - 1)
    while q > 1:
        p = q - 1
        for i in range(n):
            high = (x[i] & q) != 0
            swap = np.where(high, 0, (x[0] ^ x[i]) & p)
            x[0] ^= np.where(high, p, swap)
            x[i] ^= swap
        q >>= 1
    for i in range(1, n):
        x[i] ^= x[i - 1]
    flip = np.zeros_like(x[0])
    q = 1 << (bits - 1)
    while q > 1:
        flip ^= np.where((x[n - 1] & q) != 0, q - 1, 0)
        q >>= 1
    x ^= flip
    key = np.zeros_like(x[0])
    for bit in range(bits - 1, -1, -1):
        for i in range(n):
            key = (key << 1) | ((x[i] >> bit) & 1)
    return key


class WordTokens:
    """A tokenizer that drops white space, with the ids of the words it has met.

    Such a tokenizer treats each word alone, so a word is encoded once per Python
    worker.  The store starts afresh at ``KNOWN_WORDS`` words.
    """

    def __init__(self, definition: str):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_str(definition)
        encode = self.tokenizer.encode
        self.fold_case = all(encode(c).ids == encode(c.lower()).ids for c in string.ascii_uppercase)
        self._forget()

    def _forget(self) -> None:
        self.hashes = np.zeros(0, dtype=np.uint64)
        self.begin = self.size = np.zeros(0, dtype=np.int64)
        self.flat = np.zeros(0, dtype=np.uint32)

    def _learn(self, hashes: np.ndarray, words: list[str]) -> None:
        encoded = []
        for first in range(0, len(words), WORDS_AT_ONCE):
            some = words[first : first + WORDS_AT_ONCE]
            encoded += [e.ids for e in self.tokenizer.encode_batch_fast(some, add_special_tokens=False)]
        size = np.fromiter(map(len, encoded), dtype=np.int64, count=len(encoded))
        at = np.searchsorted(self.hashes, hashes)
        self.hashes = np.insert(self.hashes, at, hashes)
        self.begin = np.insert(self.begin, at, len(self.flat) + np.cumsum(size) - size)
        self.size = np.insert(self.size, at, size)
        self.flat = np.concatenate([self.flat, np.fromiter(chain.from_iterable(encoded), np.uint32, int(size.sum()))])

    def encode(self, texts: pa.Array) -> Iterator[list[np.ndarray]]:
        """Token ids of each text, without special tokens; one list for each block of texts."""
        for block in text_blocks(texts):
            hashes, first, word = np.unique(block.word_hashes(self.fold_case), return_index=True, return_inverse=True)
            if len(self.hashes) > KNOWN_WORDS:
                self._forget()
            new = ~np.isin(hashes, self.hashes, assume_unique=True)
            raw, at = block.data.tobytes(), first[new]
            spans = zip(block.starts[at].tolist(), block.ends[at].tolist(), strict=True)
            self._learn(hashes[new], [raw[a:b].decode() for a, b in spans])
            known = np.searchsorted(self.hashes, hashes)
            begin, count = self.begin[known][word], self.size[known][word]
            ends = np.concatenate([[0], np.cumsum(count)])
            ids = self.flat[np.repeat(begin - ends[:-1], count) + np.arange(ends[-1])]
            bounds = ends[block.word_offsets]
            yield [ids[a:b] for a, b in zip(bounds[:-1], bounds[1:], strict=True)]


@lru_cache(maxsize=2)
def word_tokens(definition: str) -> WordTokens:
    """The worker's own tokenizer, kept between tasks."""
    return WordTokens(definition)


def curve_points(documents: list[np.ndarray]) -> np.ndarray:
    """A few signed sums of each document's hashed token counts, scaled to the range of the curve."""
    size = np.array([len(ids) for ids in documents])
    flat = mixed(np.concatenate(documents).astype(np.uint64))
    starts = np.cumsum(size) - size
    points = np.empty((len(documents), DIMENSIONS))
    for i in range(DIMENSIONS):
        signs = ((flat >> np.uint64(20 * i)) & np.uint64(0xFFFFF)).astype(np.float64) / 0xFFFFF - 0.5
        points[:, i] = np.add.reduceat(signs, starts) / size
    # Means of many signs are small; the square root spreads them over the range.
    spread = np.sign(points) * np.sqrt(np.abs(points) * 2)
    return np.clip((spread + 1) / 2 * (1 << BITS), 0, (1 << BITS) - 1).astype(np.int64)


def _tokenised(docs: DataFrame, tokenizer_file: str, end_id: int) -> DataFrame:
    with open(tokenizer_file, encoding="utf-8") as source:
        definition = source.read()

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokens = word_tokens(definition)
        for batch in batches:
            first = 0
            # A block at a time, so that memory doesn't grow with the rows of a batch.
            for block in tokens.encode(batch.column(1)):
                documents = [np.append(ids, np.uint32(end_id)) for ids in block]
                keys = hilbert_keys(curve_points(documents))
                # Two bytes a token where the vocabulary allows it.
                stored = [ids.astype("<u2" if ids.max() < 1 << 16 else "<u4").tobytes() for ids in documents]
                own = batch.column(0).slice(first, len(documents))
                yield pa.RecordBatch.from_arrays(
                    [own, pa.array(keys), pa.array([len(d) for d in documents], pa.int32()), pa.array(stored, pa.binary())],
                    ["id", "curve", "tokens", "ids"],
                )
                first += len(documents)

    schema = StructType([StructField("id", docs.schema["id"].dataType), StructField("curve", LongType())])
    return docs.mapInArrow(encode, schema.add("tokens", IntegerType()).add("ids", BinaryType()))


def sequence_cuts(total: int, length: int) -> list[int]:
    """Lengths of the sequences for the last ``total`` tokens of a stretch: full ones, then powers of two, so none is padded."""
    return [length] * (total // length) + [1 << b for b in range(length.bit_length(), -1, -1) if (total % length) >> b & 1]


def pack_sequences(
    docs: DataFrame,
    tokenizer_file: str,
    id_col: str = "doc_id",
    text_col: str = "text",
    length: int = 2048,
    end_id: int = 1,
    with_ids: bool = False,
) -> DataFrame:
    """One row per piece of a document: where it starts there, and where it lies in which sequence.

    ``(id, start, length, ids_crc32, doc_tokens, sequence_id, offset)``, and ``ids``
    (little-endian 32-bit) on request.  Every document ends with ``end_id``; each token lies in
    exactly one piece.  Sequences hold ``length`` tokens; what is left at the end of a
    partition is cut into powers of two, which need no padding.

    * Null and empty texts are a document of one token.
    * Rows that repeat an id are packed once each; a null id stays null.
    * Only the two named columns are read; an empty table gives an empty table.
    """
    texts = docs.select(F.col(f"`{id_col}`").alias("id"), F.col(f"`{text_col}`").alias("text"))
    # Stored first: the range partitioning samples its input.
    tokens = materialize(_tokenised(texts, tokenizer_file, end_id), "packing-tokens")
    parts = shuffle_partitions(docs.sparkSession)
    tie = F.xxhash64("id")
    along = tokens.repartitionByRange(parts, "curve", tie).sortWithinPartitions("curve", tie)

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sequence = TaskContext.get().partitionId() << 40
        used, open_pieces = 0, []

        def rows(pieces: list[tuple]) -> pa.RecordBatch:
            columns = list(zip(*pieces, strict=True))
            arrays = [pa.array(c, f.type) for c, f in zip(columns, arrow, strict=False)]
            return pa.RecordBatch.from_arrays(arrays[: len(arrow)], schema=arrow)

        def piece(doc, start: int, ids: np.ndarray, total: int, offset: int) -> tuple:
            raw = ids.astype("<u4").tobytes()
            return (doc, start, len(ids), zlib.crc32(raw), total, sequence, offset, raw)

        arrow = None
        for batch in batches:
            if arrow is None:
                longs = [(n, pa.int64()) for n in ("start", "length", "ids_crc32", "doc_tokens", "sequence_id", "offset")]
                arrow = pa.schema([(id_col, batch.schema.field(0).type), *longs, *([("ids", pa.binary())] if with_ids else [])])
            done = []
            for doc, total, stored in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist(), batch.column(2), strict=True):
                raw = stored.as_py()
                ids, start = np.frombuffer(raw, dtype="<u2" if len(raw) == 2 * total else "<u4"), 0
                while start < total:
                    taken = min(length - used, total - start)
                    open_pieces.append((doc, start, ids[start : start + taken], total, used))
                    start, used = start + taken, used + taken
                    if used == length:
                        done += [piece(*p) for p in open_pieces]
                        sequence, used, open_pieces = sequence + 1, 0, []
                    if len(done) >= PIECES_AT_ONCE:
                        yield rows(done)
                        done = []
            if done:
                yield rows(done)
        done, at = [], 0
        for size in sequence_cuts(used, length):
            for doc, start, ids, total, offset in open_pieces:
                a, b = max(offset, at), min(offset + len(ids), at + size)
                if a < b:
                    done.append(piece(doc, start + a - offset, ids[a - offset : b - offset], total, a - at))
            sequence, at = sequence + 1, at + size
        if done:
            yield rows(done)

    schema = StructType([StructField(id_col, tokens.schema["id"].dataType)])
    for name in ("start", "length", "ids_crc32", "doc_tokens", "sequence_id", "offset"):
        schema = schema.add(name, LongType())
    return along.select("id", "tokens", "ids").mapInArrow(pack, schema.add("ids", BinaryType()) if with_ids else schema)
