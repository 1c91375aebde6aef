"""Groups of nearly equal documents by circulant MinHash, banding and exact Jaccard similarity.

A document's shingle hashes pass one fixed permutation; every signature
coordinate is the minimum of a second permutation, shifted by one more place for
each coordinate.  Documents that agree in a whole band of coordinates are
candidates: they share a bucket.

First, every member of a bucket is compared with one member of it, the pivot, so that the
work for a document doesn't grow with the size of its group.  Then all pairs that still lie
in different groups are compared, in buckets of any size.  Nearly all of them are ruled out
by the parity marks of their sets, which no linked pair can fail; the others are compared on
full shingle sets.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, LongType, StructField, StructType

from marquee.llm.components import connected_components
from marquee.llm.words import mixed, text_blocks, window_hashes
from marquee.session import materialize

# Bands and the coordinates in each.
BANDS, BAND_SIZE = 28, 5
# Turns in which buckets have one pivot each.
PIVOT_TURNS = 2
# 64-bit words of a set's parity marks.
MARK_WORDS = 16
# Large buckets meet in blocks of about so many members, each a unit of work of its own.
BLOCK_MEMBERS = 2048
BROADCAST_ROWS = 1_000_000


def shingle_sets(texts: pa.Array, length: int) -> Iterator[np.ndarray]:
    """Per text, the sorted distinct hashes of its ``length``-word shingles, case of A-Z aside.

    A text with fewer words has its whole word sequence as one shingle, a text without words none.
    """
    for block in text_blocks(texts):
        words = block.word_hashes(fold_case=True)
        windows = window_hashes(words, length)
        for a, b in zip(block.word_offsets[:-1], block.word_offsets[1:], strict=True):
            if b - a >= length:
                yield np.unique(windows[a : b - length + 1])
            else:
                yield window_hashes(words[a:b], b - a) if b > a else windows[:0]


def circulant_signature(shingles: np.ndarray, coordinates: int, first: int = 0) -> np.ndarray:
    """The smallest value of each shifted permutation over a set of shingle hashes; shifts begin at ``first``."""
    placed = (mixed(shingles ^ np.uint64(0xA5A5A5A5)) >> np.uint64(32)).astype(np.uint32)
    shifts = np.arange(first, first + coordinates, dtype=np.uint32)[:, None]
    lowest = np.full(coordinates, 0xFFFFFFFF, dtype=np.uint32)
    for start in range(0, len(placed), 2048):
        x = placed[None, start : start + 2048] + shifts
        x ^= x >> np.uint32(16)
        x *= np.uint32(0x85EBCA6B)
        x ^= x >> np.uint32(13)
        x *= np.uint32(0xC2B2AE35)
        x ^= x >> np.uint32(16)
        np.minimum(lowest, x.min(axis=1), out=lowest)
    return lowest


def parity_marks(shingles: np.ndarray) -> np.ndarray:
    """One bit per cell that shingle hashes fall in: whether their number is odd.

    Shingles that two sets share cancel out, so the marks of two sets differ in at most as
    many bits as there are shingles in only one of them.
    """
    cells = (mixed(shingles ^ np.uint64(0x3C6EF372)) % np.uint64(64 * MARK_WORDS)).astype(np.int64)
    odd = np.bincount(cells, minlength=64 * MARK_WORDS) & 1
    return np.packbits(odd.astype(np.uint8)).view(np.int64)


def _sketches(docs: DataFrame, length: int) -> DataFrame:
    """Per row: set size, two fingerprints of the whole set, its parity marks, and one hash per band."""

    def lists(rows: list[np.ndarray], size: int, kind: type) -> pa.Array:
        flat = np.concatenate([*rows, np.zeros(0, kind)]).view(np.int64)
        return pa.ListArray.from_arrays(np.arange(len(rows) + 1, dtype=np.int32) * size, flat)

    def sketch(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sizes, prints, marks, bands = [], [], [], []
            for found in shingle_sets(batch.column(1), length):
                sizes.append(len(found))
                prints.append((found.sum(dtype=np.uint64), mixed(found ^ np.uint64(0x5BD1E995)).sum(dtype=np.uint64)))
                marks.append(parity_marks(found))
                rows = circulant_signature(found, BANDS * BAND_SIZE).astype(np.uint64)
                bands.append(window_hashes(rows, BAND_SIZE)[::BAND_SIZE])
            first, second = np.array(prints, dtype=np.uint64).reshape(-1, 2).T.copy().view(np.int64)
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array(sizes, pa.int64()), pa.array(first), pa.array(second), lists(marks, MARK_WORDS, np.int64), lists(bands, BANDS, np.uint64)],
                ["id", "n", "f1", "f2", "marks", "bands"],
            )

    longs = [StructField(c, LongType()) for c in ("n", "f1", "f2")]
    arrays = [StructField(c, ArrayType(LongType())) for c in ("marks", "bands")]
    return docs.mapInArrow(sketch, StructType([StructField("id", docs.schema["id"].dataType), *longs, *arrays]))


def _may_be_similar(n: Column, marks: Column, other_n: Column, other_marks: Column, percent: int) -> Column:
    """False only for sets that differ in too many shingles to have a Jaccard similarity of ``percent`` / 100."""
    apart = sum((F.bit_count(marks[i].bitwiseXOR(other_marks[i])) for i in range(MARK_WORDS)), F.lit(0))
    most = F.lit(100 - percent) * (n + other_n)
    return (F.lit(100 + percent) * F.abs(n - other_n) <= most) & (F.lit(100 + percent) * apart <= most)


def similar(doc: np.ndarray, other: np.ndarray, percent: int) -> bool:
    """Whether two sorted shingle sets have a Jaccard similarity of at least ``percent`` / 100."""
    if not len(doc) or not len(other):
        return False
    at = np.minimum(np.searchsorted(other, doc), len(other) - 1)
    common = int((other[at] == doc).sum())
    return 100 * common >= percent * (len(doc) + len(other) - common)


def _linked(pairs: DataFrame, texts: DataFrame, length: int, percent: int) -> DataFrame:
    """Those of ``pairs(doc, pivot)`` whose whole texts are similar."""

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            pivots = batch.column(3).dictionary_encode()
            sets = list(shingle_sets(pivots.dictionary, length))
            docs = zip(shingle_sets(batch.column(2), length), pivots.indices.to_numpy(), strict=True)
            yield batch.select([0, 1]).filter(pa.array([similar(doc, sets[pivot], percent) for doc, pivot in docs], pa.bool_()))

    node = pairs.schema["doc"].dataType
    return (
        pairs.join(texts.toDF("doc", "text"), "doc")
        .join(texts.toDF("pivot", "pivot_text"), "pivot")
        .select("doc", "pivot", "text", "pivot_text")
        .mapInArrow(compare, StructType([StructField("doc", node), StructField("pivot", node)]))
    )


def _texts_of(texts: DataFrame, ids: DataFrame) -> DataFrame:
    """The texts of ``ids``, stored; few ids go to the texts, many meet them in a shuffle."""
    ids = materialize(ids.distinct(), "near-ids")
    if ids.count() <= BROADCAST_ROWS:
        ids = F.broadcast(ids)
    return materialize(texts.join(ids, "id", "left_semi"), "near-texts")


def _in_mixed_buckets(members: DataFrame, groups: DataFrame | None) -> DataFrame:
    """The members of buckets that lie in more than one group: ``(key, doc, component, main, size)``.

    ``main`` is the group with most members in the bucket, ``size`` the number of all.
    Stored, so that later joins shuffle them anew and can split a large bucket.
    """
    if groups is None:
        members = members.withColumn("component", F.col("doc"))
    else:
        labelled = members.join(groups.withColumnRenamed("node", "doc"), "doc", "left")
        members = labelled.select("key", "doc", F.coalesce("component", "doc").alias("component"))
    held = members.groupBy("key", "component").agg(F.count("*").alias("n"))
    sizes = held.groupBy("key").agg(F.sum("n").alias("size"), F.max("n").alias("most"), F.max_by("component", F.struct("n", "component")).alias("main"))
    # The only pair of a bucket of two is its first one with a pivot.
    still_mixed = sizes.where(F.col("most") < F.col("size")).where(F.col("size") > (1 if groups is None else 2))
    return materialize(members.join(materialize(still_mixed.select("key", "main", "size"), "near-open"), "key"), "near-buckets")


def _pairs_with_pivots(members: DataFrame, sets: DataFrame, turn: int, percent: int) -> DataFrame:
    """Each member of a mixed bucket with the bucket's pivot, unless they are in one group or can't be similar.

    At first, the pivot is the member that shares most buckets with others, so that few
    comparisons find most links.  Later each bucket has a pivot of its own by a hash.
    """
    if turn == 0:
        ranked = members.join(members.groupBy("doc").agg(F.sum("size").alias("rank")), "doc")
    else:
        ranked = members.withColumn("rank", F.xxhash64("key", "doc", F.lit(turn)))
    pivots = ranked.groupBy("key").agg(F.max_by(F.struct(F.col("doc").alias("pivot"), F.col("component").alias("c")), F.struct("rank", "doc")).alias("p"))
    pivots = materialize(pivots.select("key", "p.*"), "near-pivots")
    pairs = members.join(pivots, "key").where("doc != pivot AND component != c").select(F.greatest("doc", "pivot").alias("doc"), F.least("doc", "pivot").alias("pivot"))
    both = pairs.distinct().join(sets, "doc").join(sets.toDF("pivot", "pivot_n", "pivot_marks"), "pivot")
    return both.where(_may_be_similar(F.col("n"), F.col("marks"), F.col("pivot_n"), F.col("pivot_marks"), percent)).select("doc", "pivot")


def _pairs_across_groups(members: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """All pairs of a mixed bucket's members from different groups, except those that can't be similar."""
    # Of two documents from different groups, one at least is outside the main group.
    blocks = F.ceil(F.col("size") / F.lit(BLOCK_MEMBERS)).cast("int")
    members = materialize(members.join(sets, "doc").withColumn("blocks", blocks), "near-members")
    outside = members.where("component != main").withColumn("block", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1))).alias("x")
    dealt = members.withColumn("block", F.pmod(F.xxhash64("doc"), "blocks").cast("int")).alias("y")
    once = F.expr("x.component != y.component AND (y.component = y.main OR y.doc < x.doc)")
    near = _may_be_similar(F.col("x.n"), F.col("x.marks"), F.col("y.n"), F.col("y.marks"), percent)
    pairs = outside.join(dealt, F.expr("x.key = y.key AND x.block = y.block") & once & near)
    return pairs.select(F.greatest("x.doc", "y.doc").alias("doc"), F.least("x.doc", "y.doc").alias("pivot")).distinct()


def near_duplicate_groups(
    docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", shingle_words: int = 5, percent: int = 80
) -> DataFrame:
    """``(id, n_shingles, component_id, kept)`` per row of ``docs``.

    Two documents are linked when their sets of ``shingle_words``-word shingles have
    a Jaccard similarity of at least ``percent`` / 100; a component is named by the
    smallest id in it, and only that document has ``kept`` true.  Links are exact.  Banding
    misses a pair at 0.85 with a chance of 1e-7 and one at 0.80 with 1e-5; no pair that shares
    a band is left out, however many documents share it.

    * Null, empty and blank texts have no shingles, are linked with nothing and kept.
    * Texts of fewer words than a shingle are linked only with equal ones.
    * Rows that repeat an id are one document; rows without an id are kept and linked with nothing.
    * Only the two named columns are read; an empty table gives an empty table.
    """
    texts = docs.select(F.col(f"`{id_col}`").alias("id"), F.col(f"`{text_col}`").cast("string").alias("text"))
    sketches = materialize(_sketches(texts, shingle_words), "near-sketches")
    # Equal sets are one class, named by the smallest id; only classes are compared.
    classes = materialize(
        sketches.where("n > 0 AND id IS NOT NULL")
        .groupBy("f1", "f2", "n")
        .agg(F.min("id").alias("doc"), F.any_value("marks").alias("marks"), F.any_value("bands").alias("bands")),
        "near-classes",
    )
    sets, groups = classes.select("doc", "n", "marks"), None
    banded = classes.select("doc", F.posexplode("bands").alias("band", "value"))
    members = _in_mixed_buckets(banded.select(F.xxhash64("band", "value").alias("key"), "doc"), None)
    texts = _texts_of(texts.where("id IS NOT NULL"), members.select(F.col("doc").alias("id")))
    for turn in range(PIVOT_TURNS + 1):
        if turn < PIVOT_TURNS:
            pairs = _pairs_with_pivots(members, sets, turn, percent)
        else:
            pairs = _pairs_across_groups(members, sets, percent)
        pairs = materialize(pairs, "near-pairs")
        count = pairs.count()
        if count:
            found = _linked(F.broadcast(pairs) if count <= BROADCAST_ROWS else pairs, texts, shingle_words, percent).toDF("a", "b")
            known = found if groups is None else found.unionByName(groups.toDF("a", "b"))
            groups = materialize(connected_components(known), "near-groups")
        if turn < PIVOT_TURNS:
            members = _in_mixed_buckets(members.select("key", "doc"), groups)
    named = classes.select("f1", "f2", "n", "doc")
    if groups is not None:
        named = named.join(groups.withColumnRenamed("node", "doc"), "doc", "left")
        named = named.select("f1", "f2", "n", F.coalesce("component", "doc").alias("doc"))
    component = F.when(F.col("id").isNotNull(), F.coalesce("doc", "id"))
    return (
        sketches.drop("marks", "bands")
        .join(named, ["f1", "f2", "n"], "left")
        .select(
            F.col("id").alias(id_col),
            F.col("n").alias("n_shingles"),
            component.alias("component_id"),
            F.coalesce(F.col("id") == component, F.lit(True)).alias("kept"),
        )
    )
