"""Removing passages that occur earlier in the corpus, word by word.

A passage counts when a window of ``words`` words has the same word sequence as an
earlier window.  Testing every window would shuffle the corpus several times over,
so repeats are sought level by level, each of twice the length, and only what repeats
at one length is compared at the next:

1. at a quarter of the length, each long window is stood for by one short one near its
   start, the *anchor*, that with the smallest hash.  Equal windows have equal anchors,
   so windows whose anchor occurs once are dropped;
2. at half the length, counted from the anchor on, what occurs once is dropped too.
   Neighbouring windows that share an anchor are compared as one run here, which
   settles the inside of a copied passage;
3. where one half stands in different runs, at the edges of a passage, its windows
   are compared at full length, one by one.

Counts and first places are map-side combined and stored.  The joins that follow
shuffle them anew, so Spark can split a passage that a third of all documents share.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import compress

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import IntegerType, LongType, StructField, StructType

from marquee.llm.words import sequence_hashes, text_blocks, window_hashes, windows_within
from marquee.session import materialize


def smallest_places(values: np.ndarray, width: int) -> np.ndarray:
    """For each run of ``width`` values, the place of the (first) smallest."""
    best, place, reach = values, np.arange(len(values)), 1
    while reach < width:
        step = min(reach, width - reach)
        right = best[step:] < best[:-step]
        best = np.where(right, best[step:], best[:-step])
        place = np.where(right, place[step:], place[:-step])
        reach += step
    return place


def _anchored_runs(texts: DataFrame, words: int) -> DataFrame:
    """Runs of neighbouring windows with one anchor: first start, count, hashes of the anchor, of twice its length and of all their words."""
    short, half = max(1, words // 4), max(1, words // 2)

    def runs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for block in text_blocks(batch.column(1)):
                hashes = block.word_hashes()
                starts = windows_within(block.word_offsets, words)
                if not len(starts):
                    continue
                anchors = window_hashes(hashes, short)
                at = smallest_places(anchors, words - half + 1)[starts]
                first = np.flatnonzero(np.diff(at, prepend=-1) != 0)
                count = np.diff(first, append=len(at))
                begin = starts[first]
                row = np.searchsorted(block.word_offsets, begin, side="right") - 1
                yield pa.RecordBatch.from_arrays(
                    [
                        batch.column(0).take(pa.array(row + block.first_row)),
                        pa.array((begin - block.word_offsets[row]).astype(np.int32)),
                        pa.array(count.astype(np.int32)),
                        pa.array(anchors[at[first]].view(np.int64)),
                        pa.array(window_hashes(hashes, half)[at[first]].view(np.int64)),
                        pa.array(sequence_hashes(hashes, begin, begin + count + words - 1).view(np.int64)),
                    ],
                    ["id", "at", "windows", "anchor", "half", "run"],
                )

    return texts.mapInArrow(runs, _places(texts, "anchor", "half", "run"))


def _places(texts: DataFrame, *hashes: str) -> StructType:
    fixed = [texts.schema["id"], StructField("at", IntegerType()), StructField("windows", IntegerType())]
    return StructType(fixed + [StructField(name, LongType()) for name in hashes])


def _single_windows(texts: DataFrame, runs: DataFrame, words: int) -> DataFrame:
    """Each window of the given runs with its own hash."""

    def windows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            wanted = batch.column(2)
            for block in text_blocks(batch.column(1)):
                hashes = block.word_hashes()
                spans = wanted.slice(block.first_row, block.rows)
                row = np.repeat(np.arange(block.rows), spans.value_lengths().to_numpy())
                flat = spans.flatten()
                count = flat.field(1).to_numpy()
                row = np.repeat(row, count)
                step = np.arange(len(row)) - np.repeat(np.cumsum(count) - count, count)
                at = np.repeat(flat.field(0).to_numpy(), count) + step
                begin = block.word_offsets[row] + at
                inside = begin + words <= block.word_offsets[row + 1]
                row, at, begin = row[inside], at[inside], begin[inside]
                yield pa.RecordBatch.from_arrays(
                    [
                        batch.column(0).take(pa.array(row + block.first_row)),
                        pa.array(at.astype(np.int32)),
                        pa.array(np.ones(len(at), dtype=np.int32)),
                        pa.array(sequence_hashes(hashes, begin, begin + words).view(np.int64)),
                    ],
                    ["id", "at", "windows", "run"],
                )

    spans = runs.groupBy("id").agg(F.collect_list(F.struct("at", "windows")).alias("spans"))
    return texts.join(spans, "id").mapInArrow(windows, _places(texts, "run"))


def _later(places: DataFrame, *keys: str) -> tuple[DataFrame, DataFrame]:
    """Split places by hash into the first of each (with ``keys``), and all later ones."""
    first = places.groupBy(*keys).agg(F.min(F.struct("id", "at", "windows")).alias("first"), F.count("*").alias("held"))
    first = materialize(first, "passage-firsts")
    repeated = first.where("held > 1").drop("held")
    later = places.join(repeated, list(keys)).where("struct(id, at) != struct(first.id, first.at)")
    return first, later.select("id", "at", "windows")


def drop_repeated_passages(
    docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", words: int = 20, counts: tuple[str, str] | None = None
) -> DataFrame:
    """``docs`` without the words that lie in a window of ``words`` words found earlier.

    Earlier means in a document with a smaller id, or before in the same one.
    Windows are judged on the input, not on what is left.  The words kept are
    joined by single spaces; ``counts`` names columns for the number of words
    before and of words removed.

    * Null texts read as empty; texts shorter than a window lose nothing.
    * Rows that repeat an id are one document, by word position; rows without an id lose nothing.
    * Other columns pass through whatever their names; an empty table gives an empty table.
    """
    texts = docs.select(F.col(f"`{id_col}`").alias("id"), F.col(f"`{text_col}`").alias("text")).where("id IS NOT NULL")
    runs = _anchored_runs(texts, words)
    repeated = runs.groupBy("anchor").agg(F.count("*").alias("held")).where("held > 1").select("anchor")
    repeated = materialize(repeated, "passage-anchors")
    runs = materialize(runs.join(repeated, "anchor").drop("anchor"), "passage-runs")
    first, later = _later(runs, "half", "run")
    edges = first.groupBy("half").agg(F.count("*").alias("runs")).where("runs > 1").select("half")
    edges = first.join(edges, "half").select("first.*")
    single = materialize(_single_windows(texts, edges, words), "passage-windows")
    found = later.unionByName(_later(single, "run")[1])
    spans = found.groupBy("id").agg(F.collect_list(F.struct("at", "windows")).alias("spans"))

    columns = [c for c in docs.columns if c not in (counts or ())]
    schema = StructType([StructField(f.name, f.dataType) for f in docs.select(*[f"`{c}`" for c in columns]).schema])
    for name in counts or ():
        schema = schema.add(name, LongType())
    place = columns.index(text_col)

    def keep(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            row, spans = batch.column(0), batch.column(1)
            kept, before, gone = [], [], []
            for text, covered in zip(row.field(place), spans, strict=True):
                found = (text.as_py() or "").encode().split()
                left = found
                if covered.is_valid:
                    begin = covered.values.field(0).to_numpy()
                    end = begin + covered.values.field(1).to_numpy() + words - 1
                    size = len(found) + 1
                    depth = np.bincount(np.minimum(begin, size - 1), minlength=size) - np.bincount(np.minimum(end, size - 1), minlength=size)
                    left = list(compress(found, np.cumsum(depth) == 0))
                kept.append(b" ".join(left).decode())
                before.append(len(found))
                gone.append(len(found) - len(left))
            arrays = row.flatten()
            arrays[place] = pa.array(kept, pa.string())
            more = [pa.array(before, pa.int64()), pa.array(gone, pa.int64())] if counts else []
            yield pa.RecordBatch.from_arrays([*arrays, *more], schema.names)

    rows = docs.select(F.col(f"`{id_col}`").alias("id"), F.struct(*[F.col(f"`{c}`") for c in columns]).alias("row"))
    return rows.join(spans, "id", "left").select("row", "spans").mapInArrow(keep, schema)
