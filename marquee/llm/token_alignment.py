"""Which tokens of two tokenizers stand for the same text, document by document and over the whole corpus.

A byte-level tokenizer (A) and a piece tokenizer (B) cut a text at different bytes.  Where
both cut, a group of tokens ends.  Groups are found by pointer jumping: every token points
to the farthest-right token that overlaps it, pointers are doubled until none changes, and
all tokens of a group then point to its last token.

Neither tokenizer joins text across a space that follows a character other than white
space.  Texts are therefore cut there, and each distinct stretch is encoded and aligned
once by a Python worker.  Linked pairs of ids are counted over all documents before
documents are scored by them.
"""

from __future__ import annotations

import hashlib
import os
from collections.abc import Callable, Iterator
from functools import lru_cache
from itertools import chain

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StringType, StructField, StructType

from marquee.llm.words import hash_spans, text_blocks
from marquee.session import materialize

KNOWN_STRETCHES = 600_000
LEARNED_AT_ONCE = 20_000
PAIRS_AT_ONCE = 8_000_000
COUNTS = ("n_a", "n_b", "n_groups", "n_links")
SUMS = ("n_best", "count_sum")


def last_tokens(a_ends: np.ndarray, b_ends: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """For each token of A and of B, the A token that ends its group; tokens are given by their end offsets.

    Both sides cover the same bytes.  Where two tokens end together, the one of A stands for both.
    """
    count = len(a_ends)
    over_a, over_b = np.searchsorted(b_ends, a_ends), np.searchsorted(a_ends, b_ends)
    reach = np.arange(count)
    farther = b_ends[over_a] > a_ends if count else np.zeros(0, dtype=bool)
    reach[farther] = count + over_a[farther]
    reach = np.concatenate([reach, over_b])
    while True:
        doubled = reach[reach]
        if np.array_equal(doubled, reach):
            return reach[:count], reach[count:]
        reach = doubled


def stretch_starts(data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Where texts, each beginning with a space, can be cut: before a space that follows a visible character.

    A character of several bytes whose first ones could also begin white space counts as
    white space.  A space that ends its text stays with what precedes it.
    """
    padded = np.concatenate([np.full(3, 32, dtype=np.uint8), data])
    last, second, third = padded[2:-1], padded[1:-2], padded[:-3]
    narrow = (last > 32) & (last < 127)
    wide = (last >= 128) & (second != 0xC2) & ~np.isin(third, [0xE1, 0xE2, 0xE3])
    cut = (data == 32) & (narrow | wide)
    cut[offsets[1:] - 1] = False
    cut[offsets[:-1]] = True
    return np.flatnonzero(cut)


def joined(parts: pa.Array, offsets: np.ndarray, separator: str) -> pa.Array:
    """The strings between neighbouring offsets as one string each."""
    return pc.binary_join(pa.LargeListArray.from_arrays(pa.array(offsets, pa.int64()), parts), pa.scalar(separator, pa.large_string()))


class AlignedStretches:
    """Both tokenizers, and the aligned tokens of the stretches met so far.  The store starts afresh at ``KNOWN_STRETCHES``."""

    def __init__(self, byte_level: str, pieces: bytes):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        from sentencepiece import SentencePieceProcessor
        from tokenizers import Tokenizer
        from tokenizers.pre_tokenizers import ByteLevel

        self.a = Tokenizer.from_str(byte_level)
        self.a.encode_special_tokens = True
        self.b = SentencePieceProcessor(model_proto=pieces)
        # Byte-level tokens are written with one letter per byte: printable bytes as themselves, the others from U+0100 on.
        plain = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
        letters = {chr(b): b for b in plain} | {chr(0x100 + i): b for i, b in enumerate(b for b in range(256) if b not in plain)}
        if set(letters) != set(ByteLevel.alphabet()):
            raise ValueError("unknown alphabet of byte-level tokens")
        vocabulary = {i: token for token, i in self.a.get_vocab(with_added_tokens=True).items()}
        self.a_bytes = [bytes(letters.get(c, 0) for c in vocabulary.get(i, "")) for i in range(max(vocabulary) + 1)]
        names = [self.b.id_to_piece(i) for i in range(self.b.get_piece_size())]
        if any("▁" in name.lstrip("▁") for name in names):
            raise ValueError("a piece joins text across a space, so texts can't be cut at spaces")
        self.b_bytes = [
            bytes([int(name[3:5], 16)]) if self.b.is_byte(i) else name.replace("▁", " ").encode() for i, name in enumerate(names)
        ]
        self.a_size, self.b_size = (np.array([len(t) for t in table], dtype=np.int64) for table in (self.a_bytes, self.b_bytes))
        self._forget()

    def _forget(self) -> None:
        self.hashes, self.place = np.zeros(0, dtype=np.uint64), np.zeros(0, dtype=np.int64)
        self.counts, self.links = np.zeros((0, len(COUNTS)), dtype=np.int32), np.zeros(0, dtype=np.int64)
        self.ends, self.written = np.zeros(0, dtype=np.int64), pa.array([], pa.large_string())

    def find(self, hashes: np.ndarray, stretch: Callable[[np.ndarray], list[bytes]]) -> np.ndarray:
        """Places of distinct stretches in the store; new ones are learned from ``stretch(numbers)``, their bytes."""
        if len(self.hashes) > KNOWN_STRETCHES:
            self._forget()
        new = np.flatnonzero(~np.isin(hashes, self.hashes, assume_unique=True))
        if len(new):
            at = np.searchsorted(self.hashes, hashes[new])
            self.hashes = np.insert(self.hashes, at, hashes[new])
            self.place = np.insert(self.place, at, len(self.counts) + np.arange(len(new)))
            learned = [self._aligned(stretch(new[i : i + LEARNED_AT_ONCE])) for i in range(0, len(new), LEARNED_AT_ONCE)]
            counts, links, written = zip(*learned, strict=True)
            self.counts, self.links = np.concatenate([self.counts, *counts]), np.concatenate([self.links, *links])
            self.ends, self.written = np.cumsum(self.counts[:, 3], dtype=np.int64), pa.concat_arrays([self.written, *written])
        return self.place[np.searchsorted(self.hashes, hashes)]

    def _aligned(self, stretches: list[bytes]) -> tuple[np.ndarray, np.ndarray, pa.Array]:
        """``COUNTS`` of each stretch, the links of all, and each one's groups as text.

        A stretch whose tokens don't give back its bytes has no tokens and -1 groups.
        """
        texts = [s.decode() for s in stretches]
        a = [e.ids for e in self.a.encode_batch_fast(texts, add_special_tokens=False)]
        b = self.b.encode([t[1:] for t in texts], num_threads=1)
        same = [
            b"".join([self.a_bytes[i] for i in x]) == s == b"".join([self.b_bytes[i] for i in y])
            for s, x, y in zip(stretches, a, b, strict=True)
        ]
        a, b = ([ids if ok else [] for ids, ok in zip(side, same, strict=True)] for side in (a, b))
        n_a, n_b = (np.fromiter(map(len, side), np.int64, len(side)) for side in (a, b))
        a, b = (np.fromiter(chain.from_iterable(side), np.int64, int(n.sum())) for side, n in ((a, n_a), (b, n_b)))
        label_a, label_b = last_tokens(np.cumsum(self.a_size[a]), np.cumsum(self.b_size[b]))
        ending = np.flatnonzero(label_a == np.arange(len(a)))
        group_a, group_b = np.searchsorted(ending, label_a), np.searchsorted(ending, label_b)
        held_b = np.bincount(group_b, minlength=len(ending))

        # Each A token with every B token of its group.
        times = held_b[group_a]
        first_b = (np.cumsum(held_b) - held_b)[group_a]
        partner = np.arange(times.sum()) + np.repeat(first_b - (np.cumsum(times) - times), times)
        links = np.repeat(a, times) << 32 | b[partner]

        owner = np.repeat(np.arange(len(texts)), n_a)
        groups = np.bincount(owner[ending], minlength=len(texts))
        groups[~np.array(same, dtype=bool)] = -1
        n_links = np.bincount(owner, times, minlength=len(texts))
        counts = np.column_stack([n_a, n_b, groups, n_links]).astype(np.int32)
        return counts, links, self._groups_text(a, group_a, b, group_b, n_a + n_b)

    @staticmethod
    def _groups_text(a: np.ndarray, group_a: np.ndarray, b: np.ndarray, group_b: np.ndarray, sizes: np.ndarray) -> pa.Array:
        """Per stretch ``a1,a2|b1;a3|b2,b3``: the ids of each group."""
        side = np.concatenate([group_a * 2, group_b * 2 + 1])
        order = np.argsort(side, kind="stable")
        ids, side = np.concatenate([a, b])[order], side[order]
        after = np.where(side[1:] == side[:-1], 0, 1 + side[:-1] % 2)
        marks = pa.array([",", "|", ";"], pa.large_string()).take(pa.array(np.append(after, 2)[: len(ids)]))
        parts = pc.binary_join_element_wise(pa.array(ids).cast(pa.large_string()), marks, pa.scalar("", pa.large_string()))
        return pc.utf8_rtrim(joined(parts, np.concatenate([[0], np.cumsum(sizes)]), ""), characters=";")

    def links_of(self, places: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """All links of some stretches, and for each the number of its stretch within ``places``."""
        size = self.counts[places, 3].astype(np.int64)
        at = np.arange(size.sum()) + np.repeat(self.ends[places] - np.cumsum(size), size)
        return self.links[at], np.repeat(np.arange(len(places)), size)


@lru_cache(maxsize=2)
def aligned_stretches(byte_level: str, pieces: bytes) -> AlignedStretches:
    """The worker's own store, kept between tasks."""
    return AlignedStretches(byte_level, pieces)


class _Block:
    """Neighbouring texts of a batch as numbers of distinct stretches; ``rows`` says whose each stretch is."""

    def __init__(self, data: np.ndarray, offsets: np.ndarray, store: AlignedStretches):
        starts = stretch_starts(data, offsets)
        ends = np.append(starts[1:], len(data))
        hashes, first, self.stretch = np.unique(hash_spans(data, starts, ends), return_index=True, return_inverse=True)
        self.count = len(offsets) - 1
        self.rows = np.searchsorted(offsets, starts, side="right") - 1
        self.places = store.find(hashes, lambda new: [data[a:b].tobytes() for a, b in zip(starts[first[new]].tolist(), ends[first[new]].tolist(), strict=True)])
        # A text that is only the added space is empty; one with a stretch that tokens don't give back has no tokens.
        self.whole = np.diff(offsets) > 1
        self.whole[self.rows[store.counts[self.places, 2][self.stretch] < 0]] = False
        kept = self.whole[self.rows]
        self.rows, self.stretch = self.rows[kept], self.stretch[kept]

    def per_text(self, values: np.ndarray) -> np.ndarray:
        """Sums over each text of what its stretches are worth."""
        return np.bincount(self.rows, values[self.stretch], minlength=self.count).astype(np.int64)


def _blocks(texts: pa.Array, store: AlignedStretches) -> Iterator[_Block]:
    space, nothing = pa.scalar(" ", pa.large_string()), pa.scalar("", pa.large_string())
    for first in range(0, len(texts), 1000):
        spaced = pc.binary_join_element_wise(space, texts[first : first + 1000].cast(pa.large_string()).fill_null(""), nothing)
        for block in text_blocks(spaced):
            yield _Block(block.data, block.offsets, store)


def _documents_per_pair(texts: DataFrame, models: tuple[str, bytes]) -> DataFrame:
    """``(pair, docs)``: how many documents link each pair of ids; added up per block before the shuffle."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        store = aligned_stretches(*models)
        for batch in batches:
            for block in _blocks(batch.column(0), store):
                links, stretch = store.links_of(block.places)
                pairs, number = np.unique(links, return_inverse=True)
                sizes = np.bincount(stretch, minlength=len(block.places))
                begin = np.cumsum(sizes) - sizes
                docs = np.zeros(len(pairs), dtype=np.int64)
                # Some texts at a time: each text's distinct pairs.
                once = np.unique(block.rows * len(block.places) + block.stretch)
                rows, stretches = np.divmod(once, max(1, len(block.places)))
                ends = np.cumsum(sizes[stretches])
                first = 0
                while first < len(rows):
                    limit = (ends[first - 1] if first else 0) + (2 << 20)
                    last = np.searchsorted(rows, rows[max(first, np.searchsorted(ends, limit, side="right") - 1)], side="right")
                    size = sizes[stretches[first:last]]
                    at = np.arange(size.sum()) + np.repeat(begin[stretches[first:last]] - (np.cumsum(size) - size), size)
                    held = np.unique(np.repeat(rows[first:last], size) * len(pairs) + number[at])
                    docs += np.bincount(held % max(1, len(pairs)), minlength=len(pairs))
                    first = last
                found = docs > 0
                yield pa.RecordBatch.from_arrays([pa.array(pairs[found]), pa.array(docs[found])], ["pair", "docs"])

    return texts.select("text").mapInArrow(count, "pair long, docs long").groupBy("pair").agg(F.sum("docs").alias("docs"))


def _scored(rows: DataFrame, models: tuple[str, bytes], pairs: np.ndarray, docs: np.ndarray, best: np.ndarray) -> DataFrame:
    """``rows`` with the links among ``pairs`` added to their sums, and with their tokens and groups."""
    schema = StructType([rows.schema["id"], rows.schema["text"], *[StructField(c, LongType()) for c in (*COUNTS, *SUMS)], StructField("groups_sha256", StringType())])

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        store = aligned_stretches(*models)
        for batch in batches:
            columns, digests = [], []
            for block in _blocks(batch.column(1), store):
                counts = store.counts[block.places]
                links, stretch = store.links_of(block.places)
                at = np.minimum(np.searchsorted(pairs, links), len(pairs) - 1) if len(pairs) else links[:0]
                known = pairs[at] == links if len(pairs) else np.zeros(len(links), dtype=bool)
                at, stretch = at[known[: len(at)]], stretch[known]
                worth = [np.bincount(stretch, table[at], minlength=len(counts)) for table in (best, docs)]
                columns.append(np.stack([block.per_text(v) for v in (*counts.T, *worth)]))
                written = store.written.take(pa.array(block.places[block.stretch]))
                for groups in joined(written, np.searchsorted(block.rows, np.arange(block.count + 1)), ";"):
                    groups = groups.as_buffer()
                    digests.append(hashlib.sha256(groups).hexdigest() if len(groups) else "")
            found = np.concatenate([np.zeros((len(COUNTS) + len(SUMS), 0), dtype=np.int64), *columns], axis=1)
            before = [batch.column(c) for c in SUMS]
            found[-2:] += np.stack([c.to_numpy() for c in before])
            yield pa.RecordBatch.from_arrays([batch.column(0), batch.column(1), *map(pa.array, found), pa.array(digests, pa.string())], schema.names)

    return rows.select("id", "text", *SUMS).mapInArrow(score, schema)


def align_tokenizers(
    docs: DataFrame, byte_level_file: str, piece_file: str, id_col: str = "doc_id", text_col: str = "text", pairs_at_once: int = PAIRS_AT_ONCE
) -> DataFrame:
    """Per row of ``docs``, its tokens of both kinds, their groups and how usual its links are.

    A is a byte-level tokenizer (a ``tokenizers`` file), which reads a space and the text; B
    is a ``sentencepiece`` model, which adds that space itself.  A link is an A token and a B
    token of one group.  Columns: the id, ``n_a``, ``n_b``, ``n_groups``, ``n_links``;
    ``n_best``, the links whose pair of ids is in as many documents as any pair with that A
    id; ``count_sum``, the documents that hold a link's pair, added up over the links; and
    ``groups_sha256``, a digest of all groups written as ``a1,a2|b1;a3|b2,b3``.

    The counts of ``pairs_at_once`` pairs of ids at most are with the tasks at a time; more
    take further passes over the texts, with the same result.

    * Null and empty texts, and those that either kind of token doesn't give back, have no tokens: zeros and ''.
    * Each row counts as a document, also one that repeats an id or has none.
    * Only the two named columns are read; an empty table gives an empty table.
    """
    with open(byte_level_file, encoding="utf-8") as a, open(piece_file, "rb") as b:
        models = a.read(), b.read()
    rows = docs.select(F.col(f"`{id_col}`").alias("id"), F.col(f"`{text_col}`").cast("string").alias("text"))
    # No more pairs share an A id than there are ids of B.
    most = F.max("docs").over(Window.partitionBy(F.shiftright("pair", 32)))
    counted = materialize(_documents_per_pair(rows, models).withColumn("best", (F.col("docs") == most).cast("long")), "token-pairs")
    passes = max(1, -(-counted.count() // pairs_at_once))
    rows = rows.select("*", *[F.lit(0).cast("long").alias(c) for c in SUMS])
    for number in range(passes):
        known = counted.where(F.pmod(F.xxhash64("pair"), F.lit(passes)) == number).toArrow()
        pairs, held, best = (known[c].to_numpy() for c in ("pair", "docs", "best"))
        order = np.argsort(pairs)
        rows = _scored(rows, models, pairs[order], held[order], best[order])
        if number < passes - 1:
            rows = materialize(rows, "token-sums")
    return rows.select(F.col("id").alias(id_col), *COUNTS, *SUMS, "groups_sha256")
