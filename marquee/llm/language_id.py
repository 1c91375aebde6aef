"""The language of a text, word by word: known words first, then shorter and shorter letter sequences.

A word that the training texts hold often enough votes with its log frequency in each
language.  Any other word falls back to the longest letter sequences in it that are
known, its ends included, and votes with their mean log frequency.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, StringType, StructField, StructType

from marquee.llm.words import TextBlock, text_blocks, window_hashes
from marquee.session import materialize

ROWS_PER_LANGUAGE = 2_000
WORDS = 100_000
SEQUENCES = 200_000
LONGEST = 4
SEEN = 3
SMOOTHING = 0.5
UNKNOWN = "und"


def letters_only(text: Column) -> Column:
    """The text in lower case, its words of letters parted by single spaces."""
    return F.trim(F.regexp_replace(F.lower(F.coalesce(text.cast("string"), F.lit(""))), r"\P{L}+", " "))


def sequence_keys(words: list[str], length: int) -> tuple[np.ndarray, np.ndarray]:
    """A hash of every run of ``length`` characters of the words, each with a space at both ends, and whose it is."""
    codes = np.frombuffer((" " + " ".join(words) + " ").encode("utf-32-le"), dtype=np.uint32).astype(np.uint64)
    keys = window_hashes(codes + np.uint64(length << 32), length)
    gap = np.flatnonzero(codes == 32)
    starts = np.arange(len(keys))
    owner = np.searchsorted(gap, starts, side="right") - 1
    # A run belongs to the word in which it starts and ends, the spaces at its ends included.
    inside = starts + length - 1 <= gap[np.minimum(owner + 1, len(gap) - 1)]
    inside &= owner < len(words)
    return keys[inside], owner[inside]


@dataclass
class LanguageModel:
    """Sorted keys of words and letter sequences, each with one log frequency per language."""

    languages: list[str]
    words: tuple[np.ndarray, np.ndarray]
    sequences: list[tuple[np.ndarray, np.ndarray]]

    def votes(self, block: TextBlock) -> np.ndarray:
        """Per text of a block, the sum over its words of their log frequency in each language."""
        hashes, first, word = np.unique(block.word_hashes(), return_index=True, return_inverse=True)
        worth = np.zeros((len(hashes), len(self.languages)))
        known, rows = _find(self.words, hashes)
        worth[known] = rows
        left = np.flatnonzero(~known)
        for length in range(LONGEST, 0, -1):
            if not len(left):
                break
            spans = zip(block.starts[first[left]].tolist(), block.ends[first[left]].tolist(), strict=True)
            keys, owner = sequence_keys([block.data[a:b].tobytes().decode() for a, b in spans], length)
            known, rows = _find(self.sequences[length - 1], keys)
            owner = owner[known]
            held = np.bincount(owner, minlength=len(left))
            for i in range(len(self.languages)):
                sums = np.bincount(owner, rows[:, i], minlength=len(left))
                worth[left, i] = sums / np.maximum(held, 1)
            left = left[held == 0]
        texts = block.word_rows()
        return np.stack([np.bincount(texts, column[word], minlength=block.rows) for column in worth.T], axis=1)


def _find(table: tuple[np.ndarray, np.ndarray], keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Which keys are in a table, and the rows of those."""
    held, rows = table
    if not len(held):
        return np.zeros(len(keys), dtype=bool), rows
    at = np.minimum(np.searchsorted(held, keys), len(held) - 1)
    known = held[at] == keys
    return known, rows[at[known]]


def _log_frequencies(found: list, languages: list[str]) -> tuple[list[str], np.ndarray]:
    """From rows of (text, one count per language): the texts and their smoothed log frequency in each language."""
    counts = np.array([row[1:] for row in found], dtype=np.float64).reshape(len(found), len(languages)) + SMOOTHING
    return [row[0] for row in found], np.log(counts / counts.sum(axis=0)) if len(found) else counts


def fit_language_model(
    docs: DataFrame, lang_col: str = "lang", text_col: str = "text", id_col: str = "doc_id", rows_per_language: int = ROWS_PER_LANGUAGE
) -> LanguageModel:
    """Count words and letter sequences in labelled texts.

    About ``rows_per_language`` documents of each language are read, or all if it has no
    more, chosen by a hash of their id; of what they hold, the ``WORDS`` most frequent words
    and ``SEQUENCES`` most frequent letter sequences of each length are kept.  Documents without a language or an
    id teach nothing.  Without any, the model knows no language.
    """
    known = docs.where(F.col(f"`{lang_col}`").isNotNull() & F.col(f"`{id_col}`").isNotNull())
    known = known.select(F.col(f"`{id_col}`").alias("id"), F.col(f"`{lang_col}`").alias("lang"), F.col(f"`{text_col}`").alias("text"))
    # One row per language.
    shares = materialize(known.groupBy("lang").agg((F.lit(float(rows_per_language)) / F.count("*")).alias("share")), "language-shares")
    chosen = F.pmod(F.xxhash64("id"), F.lit(1 << 20)) < F.col("share") * (1 << 20)
    texts = known.join(F.broadcast(shares), "lang").where(chosen)
    words = texts.select("lang", F.explode(F.split(letters_only(F.col("text")), " ")).alias("word")).where("word != ''")
    words = materialize(words.groupBy("word", "lang").agg(F.count("*").alias("n")), "language-words")
    languages = sorted(r.lang for r in shares.collect())

    def most_frequent(rows: DataFrame, text: str, most: int, least: int) -> tuple[list[str], np.ndarray]:
        columns = [F.sum(F.when(F.col("lang") == lang, F.col("n")).otherwise(0)).alias(f"n{i}") for i, lang in enumerate(languages)]
        table = rows.groupBy(text).agg(*columns, F.sum("n").alias("total")).where(F.col("total") >= least)
        return _log_frequencies(table.orderBy(F.desc("total"), text).limit(most).drop("total").collect() if languages else [], languages)

    def table(keys: np.ndarray, rows: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        order = np.argsort(keys)
        return keys[order], rows[order]

    found, rows = most_frequent(words, "word", WORDS, SEEN)
    hashes = [block.word_hashes() for block in text_blocks(pa.array([" ".join(found)]))]
    sequences = []
    for length in range(1, LONGEST + 1):
        padded = F.concat(F.lit(" "), F.col("word"), F.lit(" "))
        places = F.sequence(F.lit(1), F.greatest(F.length("word") + 3 - length, F.lit(1)))
        runs = words.select("lang", "n", F.explode(F.transform(places, lambda i: F.substr(padded, i, F.lit(length)))).alias("run"))
        runs, frequencies = most_frequent(runs.where(F.length("run") == length), "run", SEQUENCES, SEEN)
        codes = np.frombuffer("".join(runs).encode("utf-32-le"), dtype=np.uint32).astype(np.uint64) + np.uint64(length << 32)
        sequences.append(table(window_hashes(codes, length)[::length], frequencies))
    return LanguageModel(languages, table(np.concatenate([*hashes, np.zeros(0, np.uint64)]), rows), sequences)


def with_language(
    docs: DataFrame, model: LanguageModel, text_col: str = "text", lang_col: str = "lang_pred", score_col: str = "score"
) -> DataFrame:
    """``docs`` with the language of each whole text and how sure it is (0 to 1).

    * A text without letters, empty and null ones included, has the language ``und`` and score 0; so has every text if the model knows no language.
    * Languages that tie are taken in alphabetical order.
    * Other columns stay; those named like the new ones are replaced.  An empty table gives an empty table.
    """
    kept = [c for c in docs.columns if c not in (lang_col, score_col)]
    rows = docs.select(*[F.col(f"`{c}`") for c in kept], letters_only(F.col(f"`{text_col}`")).alias("_letters"))
    schema = StructType([*rows.schema[:-1], StructField(lang_col, StringType()), StructField(score_col, DoubleType())])
    names = np.array([*model.languages, UNKNOWN], dtype=object)

    def judge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            best, sure = [np.zeros(0, np.int64)], [np.zeros(0)]
            for block in text_blocks(batch.column(batch.num_columns - 1)):
                words = np.diff(block.word_offsets)
                if not model.languages:
                    words = np.zeros_like(words)
                votes = model.votes(block) if words.any() else np.zeros((block.rows, 1))
                share = np.exp(votes - votes.max(axis=1, keepdims=True))
                best.append(np.where(words > 0, votes.argmax(axis=1), len(names) - 1))
                sure.append(np.where(words > 0, 1 / share.sum(axis=1), 0.0))
            new = [pa.array(names[np.concatenate(best)], pa.string()), pa.array(np.concatenate(sure))]
            yield pa.RecordBatch.from_arrays([*batch.columns[:-1], *new], schema.names)

    return rows.mapInArrow(judge, schema)
