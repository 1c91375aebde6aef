"""Exact BM25 search: whole texts as queries, with block-max pruning in each task, merged over all tasks.

A task sorts the documents of a text block by likeness and cuts them into runs.  The
greatest weight of each term in a run bounds what any of its documents can score; a run is
scored only for the queries whose tenth best document so far its bound reaches.

The first bar of each query comes from a small share of all documents, which is raised step
by step, so that a task returns few documents that others beat.  Document counts and
lengths are global, so the results of tasks merge exactly.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, IntegerType, LongType, StructField, StructType

from marquee.llm.words import text_blocks
from marquee.session import materialize

K1, B = 1.2, 0.75
COMMON_TERMS = 512
RUN = 64
QUERY_BLOCK = 20_000
QUERY_BLOCK_TERMS = 4_000_000
SCORED_AT_ONCE = 1_000_000
# The first pass reads about so many documents in as many tasks as STEP; each further pass reads STEP times as many.
FIRST_DOCUMENTS = 10_000
STEP = 8


def _term_rows(batch_column: pa.Array) -> Iterator[tuple[int, np.ndarray, np.ndarray, np.ndarray, np.ndarray]]:
    """Per block of texts: first row, text lengths, and each text's distinct terms as (row, term, frequency), by term."""
    for block in text_blocks(batch_column):
        words, rows = block.word_hashes(fold_case=True), block.word_rows()
        order = np.lexsort((rows, words))
        words, rows = words[order], rows[order]
        first = np.flatnonzero(np.concatenate([[True], (words[1:] != words[:-1]) | (rows[1:] != rows[:-1])])[: len(words)])
        yield block.first_row, np.diff(block.word_offsets), rows[first], words[first], np.diff(first, append=len(words))


def _document_counts(texts: DataFrame) -> DataFrame:
    """``(term, docs)``: in how many documents each term is; added up per block before the shuffle."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for _, _, _, terms, _ in _term_rows(batch.column(1)):
                found, docs = np.unique(terms, return_counts=True)
                yield pa.RecordBatch.from_arrays([pa.array(found.view(np.int64)), pa.array(docs)], ["term", "docs"])

    return texts.mapInArrow(count, "term long, docs long").groupBy("term").agg(F.sum("docs").alias("docs"))


def _query_terms(queries: DataFrame, counts: DataFrame, total: int, most: int | None) -> DataFrame:
    """The distinct terms of each whole query text with their rarity; with ``most``, those of highest frequency times rarity."""

    def split(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first, _, rows, terms, frequency in _term_rows(batch.column(1)):
                ids = batch.column(0).take(pa.array(rows + first))
                yield pa.RecordBatch.from_arrays([ids, pa.array(terms.view(np.int64)), pa.array(frequency)], ["id", "term", "frequency"])

    schema = StructType([queries.schema["id"], StructField("term", LongType()), StructField("frequency", LongType())])
    rarity = F.log(1 + (F.lit(total) - F.col("docs") + 0.5) / (F.col("docs") + 0.5))
    found = queries.mapInArrow(split, schema).groupBy("id", "term").agg(F.max("frequency").alias("frequency"))
    found = found.join(counts, "term").withColumn("rarity", rarity)
    if most is not None:
        place = F.row_number().over(Window.partitionBy("id").orderBy(F.desc(F.log1p("frequency") * F.col("rarity")), "term"))
        found = found.withColumn("place", place).where(F.col("place") <= most)
    return found.select("id", "term", "rarity")


@dataclass
class _Asked:
    """The distinct terms of ``size`` queries in order, their rarity, and the numbers of the queries that ask for each."""

    size: int
    terms: np.ndarray
    rarity: np.ndarray
    starts: np.ndarray
    numbers: np.ndarray

    @classmethod
    def of(cls, lists: pa.ListArray) -> _Asked:
        """From one list of (term, rarity) per query."""
        flat = lists.flatten()
        found = flat.field(0).to_numpy().view(np.uint64)
        order = np.argsort(found, kind="stable")
        terms, first = np.unique(found[order], return_index=True)
        numbers = np.repeat(np.arange(len(lists), dtype=np.int32), lists.value_lengths().to_numpy())
        return cls(len(lists), terms, flat.field(1).to_numpy()[order][first], np.append(first, len(found)), numbers[order])

    def prepare(self) -> None:
        """Lay out the terms that most queries ask for as a matrix: 1 where a query (across) asks for the term (down)."""
        asking = np.diff(self.starts)
        most = np.argsort(-asking, kind="stable")[:COMMON_TERMS]
        self.column = np.full(len(self.terms), -1)
        self.column[most] = np.arange(len(most))
        self.common = np.zeros((len(most), self.size))
        for line, term in zip(self.common, most, strict=True):
            line[self.numbers[self.starts[term] : self.starts[term + 1]]] = 1

    def scores(
        self, count: int, rows: np.ndarray, at: np.ndarray, weight: np.ndarray, chosen: np.ndarray | slice = slice(None)
    ) -> Iterator[tuple[int, np.ndarray]]:
        """Scores of ``count`` documents (down) for the ``chosen`` queries (across), some documents at a time, with the first one's row.

        Document ``rows``, in order, hold the terms at places ``at`` with ``weight``.
        """
        common = self.common[:, chosen]
        asking = np.diff(self.starts)
        spread = np.where(self.column[at] < 0, asking[at], 0)
        ends = np.cumsum(np.bincount(rows, spread, count) + self.size + len(self.common))
        first = 0
        while first < count:
            before = ends[first - 1] if first else 0
            last = max(first + 1, int(np.searchsorted(ends, before + SCORED_AT_ONCE, side="right")))
            own = slice(*np.searchsorted(rows, [first, last]))
            row, term, value = rows[own] - first, at[own], weight[own]
            column = self.column[term]
            shared = column >= 0
            held = np.zeros((last - first, len(self.common)))
            held[row[shared], column[shared]] = value[shared]
            row, term, value = row[~shared], term[~shared], value[~shared]
            times = asking[term]
            place = np.arange(times.sum()) + np.repeat(self.starts[term] - (np.cumsum(times) - times), times)
            pair = np.repeat(row * self.size, times) + self.numbers[place]
            scores = np.bincount(pair, np.repeat(value, times), (last - first) * self.size).reshape(-1, self.size)
            yield first, scores[:, chosen] + held @ common
            first = last


def _runs(count: int, rows: np.ndarray, at: np.ndarray, column: np.ndarray, weight: np.ndarray) -> np.ndarray:
    """The number of each document's run: documents with the same three weightiest common terms lie together."""
    shared = column[at] >= 0
    order = np.lexsort((-weight[shared], rows[shared]))
    held, term = rows[shared][order], column[at][shared][order]
    rank = np.arange(len(held)) - np.searchsorted(held, held)
    weightiest = np.full((3, count), -1)
    weightiest[rank[rank < 3], held[rank < 3]] = term[rank < 3]
    place = np.empty(count, dtype=np.int64)
    place[np.lexsort(weightiest[::-1])] = np.arange(count)
    return place // RUN


class _Best:
    """The best k documents so far of each query, none below its bar; ties go to the smaller id."""

    def __init__(self, bars: np.ndarray, k: int, ids: np.ndarray):
        self.k, self.least = k, bars.copy()
        self.numbers, self.scores, self.ids = np.zeros(0, dtype=np.int64), np.zeros(0), ids[:0]

    def reached(self, bounds: np.ndarray) -> np.ndarray:
        """Which queries a document could enter that scores ``bounds``."""
        return np.flatnonzero((bounds > 0) & (bounds >= self.least - 1e-6))

    def add(self, scores: np.ndarray, ids: np.ndarray, queries: np.ndarray) -> None:
        """Take in documents (down) by their scores for some queries (across); 0 is no match."""
        k, bar = self.k, np.maximum(self.least[queries] - 2e-9, np.nextafter(0, 1))
        found = scores >= bar
        if len(ids) > k and np.count_nonzero(found) > 4 * k * len(bar):
            found = scores >= np.maximum(bar, np.partition(scores, -k, axis=0)[-k] - 1e-9)
        docs, across = np.nonzero(found)
        if not len(docs):
            return
        numbers = queries[across]
        changed = np.zeros(len(self.least), dtype=bool)
        changed[numbers] = True
        old = changed[self.numbers]
        # Rounded, so that the order of additions doesn't decide between equal documents.
        values = np.concatenate([self.scores[old], np.round(scores[docs, across], 9)])
        names, numbers = np.concatenate([self.ids[old], ids[docs]]), np.concatenate([self.numbers[old], numbers])
        order = np.lexsort((np.unique(names, return_inverse=True)[1], -values, numbers))
        numbers = numbers[order]
        place = np.arange(len(numbers)) - np.searchsorted(numbers, numbers)
        self.least[numbers[place == k - 1]] = values[order[place == k - 1]]
        order, numbers = order[place < k], numbers[place < k]
        self.numbers = np.concatenate([self.numbers[~old], numbers])
        self.scores = np.concatenate([self.scores[~old], values[order]])
        self.ids = np.concatenate([self.ids[~old], names[order]])


def _task_results(texts: DataFrame, asked: _Asked, bars: np.ndarray, mean_length: float, k: int) -> DataFrame:
    """The best k documents of each task for each query that reach its bar, as (query number, id, score)."""
    id_field = texts.schema["id"]

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        best, id_type = None, None
        for batch in batches:
            ids, id_type = batch.column(0).to_numpy(zero_copy_only=False), batch.column(0).type
            if best is None:
                asked.prepare()
                best = _Best(bars, k, ids)
            for first_row, lengths, rows, found, frequency in _term_rows(batch.column(1)):
                at = np.minimum(np.searchsorted(asked.terms, found), len(asked.terms) - 1)
                known = np.flatnonzero(asked.terms[at] == found)
                known = known[np.argsort(rows[known], kind="stable")]
                rows, at, frequency = rows[known], at[known], frequency[known]
                weight = frequency * (K1 + 1) / (frequency + K1 * (1 - B + B * lengths[rows] / mean_length))
                weight *= asked.rarity[at]
                run = _runs(len(lengths), rows, at, asked.column, weight)
                # The greatest weight of each term in each run.
                order = np.lexsort((-weight, at, run[rows]))
                held, term = run[rows][order], at[order]
                top = np.flatnonzero(np.append(True, (held[1:] != held[:-1]) | (term[1:] != term[:-1]))[: len(held)])
                bounds = asked.scores(-(-len(lengths) // RUN), held[top], term[top], weight[order][top])
                for first_run, reach in bounds:
                    for number, bound in enumerate(reach, first_run):
                        queries = best.reached(bound)
                        if len(queries):
                            docs = np.flatnonzero(run == number)
                            own = np.flatnonzero(run[rows] == number)
                            local = np.searchsorted(docs, rows[own])
                            for first, scores in asked.scores(len(docs), local, at[own], weight[own], queries):
                                best.add(scores, ids[first_row + docs[first : first + len(scores)]], queries)
        if best is not None:
            numbers = pa.array(best.numbers.astype(np.int32))
            yield pa.RecordBatch.from_arrays([numbers, pa.array(best.ids, id_type), pa.array(best.scores)], ["number", "id", "score"])

    return texts.mapInArrow(search, StructType([StructField("number", IntegerType()), id_field, StructField("score", DoubleType())]))


def _bars(texts: DataFrame, asked: _Asked, total: int, mean_length: float, k: int) -> np.ndarray:
    """For each query a score that k documents at least reach; 0 if that isn't known.

    It is the k-th best score in a share of the documents, found with the bar of a smaller
    share; so each pass returns about ``STEP`` times k documents a query, however many tasks there are.
    """
    bars, passes = np.zeros(asked.size), 0
    while total > FIRST_DOCUMENTS * STEP**passes:
        passes += 1
    for number in range(passes):
        share = F.pmod(F.xxhash64("id"), F.lit(1 << 30)) < (1 << 30) * FIRST_DOCUMENTS * STEP**number // total
        found = _task_results(texts.where(share).coalesce(STEP ** (number + 1)), asked, bars, mean_length, k)
        ranked = found.groupBy("number").agg(F.slice(F.sort_array(F.collect_list("score"), asc=False), k, 1).alias("last")).where("size(last) = 1")
        for row in ranked.collect():
            bars[row.number] = max(bars[row.number], row.last[0])
    return bars


def search_top_k(
    docs: DataFrame, queries: DataFrame, k: int = 10, terms: int | None = None, id_col: str = "doc_id", text_col: str = "text"
) -> DataFrame:
    """``(query_id, rank, id, score)``: the k documents with the highest BM25 score for each query text.

    A query asks for every distinct word of its text; ``terms`` limits it to that many
    of its most telling words.  Ties go to the smaller id.  Queries are taken in blocks
    of about 20,000, or of 4 million words if they are long, each one pass over the
    documents; only a block's terms visit the driver.

    * Null, empty and blank texts match nothing; a query without a match has no rows.
    * Repeated document rows are ranked once each; repeated query ids are one query; null ids are left out.
    * Empty tables give an empty table.
    """
    texts = docs.select(F.col(f"`{id_col}`").alias("id"), F.col(f"`{text_col}`").alias("text")).where("id IS NOT NULL")
    asked = queries.select(F.col(f"`{id_col}`").alias("id"), F.col(f"`{text_col}`").alias("text")).where("id IS NOT NULL")
    words = F.regexp_count(F.coalesce("text", F.lit("")), F.lit(r"[^\x20\x09-\x0D]+"))
    total, mean_length = texts.agg(F.count("*"), F.avg(words)).first()
    found = _query_terms(asked, _document_counts(texts), total, terms)
    found = materialize(found.groupBy("id").agg(F.collect_list(F.struct("term", "rarity")).alias("terms")), "search-queries")
    size, held = found.agg(F.count("*"), F.coalesce(F.sum(F.size("terms")), F.lit(0))).first()
    blocks = max(-(-size // QUERY_BLOCK), -(-held // QUERY_BLOCK_TERMS))
    results = None
    place = F.row_number().over(Window.partitionBy("number").orderBy(F.desc("score"), "id"))
    for number in range(blocks):
        block = found.where(F.pmod(F.xxhash64("id"), F.lit(blocks)) == number).toArrow()
        if not block.num_rows:
            continue
        block = block.combine_chunks()
        own = _Asked.of(block["terms"].chunk(0))
        names = docs.sparkSession.createDataFrame(list(enumerate(block["id"].to_pylist())), StructType([StructField("number", IntegerType()), StructField("query_id", texts.schema["id"].dataType)]))
        bars = _bars(texts, own, total, mean_length or 1.0, k)
        best = _task_results(texts, own, bars, mean_length or 1.0, k).withColumn("rank", place).where(F.col("rank") <= k)
        part = best.join(F.broadcast(names), "number").select("query_id", "rank", F.col("id").alias(id_col), "score")
        results = part if results is None else results.unionByName(part)
    if results is None:
        nothing = texts.select(F.col("id").alias("query_id"), F.lit(0).alias("rank"), F.col("id").alias(id_col), F.lit(0.0).alias("score"))
        results = nothing.where("false")
    return results
