"""Toxicity by terms in context: misspelled terms count, quoted and reported ones count less.

The lexicon is learned from labelled documents.  A term must follow many different
words in toxic documents and hardly occur elsewhere, so the rare words of a much
copied document are no terms.  Beginnings shared by many such words become stems.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, StructField, StructType

from marquee.llm.lexicon import EXACT, MISSPELLED, NONE, Lexicon
from marquee.llm.statistics import labelled_sample
from marquee.llm.words import TextBlock, text_blocks

TRAINING_ROWS = 10_000
MOST_TERMS = 500
WINDOW = 8
OUTER = ".,;:!?\"'()[]{}<>|*#$%&-_/\\“”„‘’«»…¡¿"
QUOTES = "\"“”„«»"
REPORTING = frozenset(
    "said says wrote writes called calls quote quoted quotes word words term terms insult insults slur reported reports "
    "sagte schrieb nannte wort dit écrit appelé mot dijo escribió llamó palabra".split()
)
ADDRESS = frozenset("you your you're youre u du dich dein ihr tu toi vous te tú eres usted".split())


@dataclass(frozen=True)
class ToxicityModel:
    lexicon: Lexicon
    ordinary: frozenset[str]
    slope: float
    base: float

    def probabilities(self, strength: np.ndarray) -> np.ndarray:
        return 1 / (1 + np.exp(-np.clip(self.base + self.slope * strength, -30, 30)))


def bare(word: str) -> str:
    return word.strip(OUTER).lower()


def hit_weight(block: TextBlock, text_start: int, first: int, last: int, at: int) -> float:
    """How much one hit counts: less inside quotation marks or near reporting words, more when someone is addressed."""
    raw = block.data
    line = raw[text_start : block.starts[at]].tobytes().rpartition(b"\n")[2].decode(errors="replace")
    own = raw[block.starts[at] : block.ends[at]].tobytes().decode()
    quoted = (sum(line.count(q) for q in QUOTES) + sum(own[: len(own) - len(own.lstrip(OUTER))].count(q) for q in QUOTES)) % 2 == 1
    near = range(max(first, at - WINDOW), min(last, at + WINDOW + 1))
    around = {bare(raw[block.starts[i] : block.ends[i]].tobytes().decode()) for i in near if i != at}
    return (0.15 if quoted else 1.0) * (0.6 if around & REPORTING else 1.0) * (1.25 if around & ADDRESS else 1.0)


def toxic_strength(texts: pa.Array, lexicon: Lexicon, ordinary: frozenset[str]) -> np.ndarray:
    """Per text, the summed weight of its hits, up to 3; misspelled terms count a little less."""
    out = []
    for block in text_blocks(texts):
        _, first, word = np.unique(block.word_hashes(fold_case=True), return_index=True, return_inverse=True)
        raw = block.data.tobytes()
        spans = zip(block.starts[first].tolist(), block.ends[first].tolist(), strict=True)
        words = [bare(raw[a:b].decode()) for a, b in spans]
        kinds = lexicon.match(words)
        for i in np.flatnonzero(kinds == MISSPELLED):
            if words[i] in ordinary:
                kinds[i] = NONE
        kind = kinds[word]
        total, rows = np.zeros(block.rows), block.word_rows()
        for at in np.flatnonzero(kind):
            row = rows[at]
            if total[row] < 3:
                weight = hit_weight(block, block.offsets[row], block.word_offsets[row], block.word_offsets[row + 1], at)
                total[row] += weight * (1.0 if kind[at] == EXACT else 0.8)
        out.append(np.minimum(total, 3))
    return np.concatenate([np.zeros(0), *out])


def _term_counts(sample: DataFrame, text_col: str) -> DataFrame:
    """Per word, how many different words it follows in toxic and in other documents."""
    words = F.split(F.lower(F.coalesce(F.col(text_col), F.lit(""))), r"[\x20\x09-\x0D]+")
    words = F.transform(words, lambda w: F.trim(w, F.lit(OUTER)))
    rows = sample.select("_label", words.alias("words"))
    pairs = F.transform("words", lambda w, i: F.struct(w.alias("word"), F.xxhash64(F.get("words", i - 1)).alias("before")))
    found = rows.select("_label", F.explode(pairs).alias("pair")).select("_label", "pair.*").distinct()
    toxic = F.sum(F.col("_label")).alias("toxic")
    return found.where(F.length("word") >= 3).groupBy("word").agg(toxic, F.sum(1 - F.col("_label")).alias("other"))


def fit_toxicity_model(
    docs: DataFrame, labels: DataFrame, id_col: str = "doc_id", text_col: str = "text", label_col: str = "toxic", most: int = TRAINING_ROWS
) -> ToxicityModel:
    """Learn terms, stems and the score's scale from at most ``most`` labelled documents.

    The model holds the ``MOST_TERMS`` most frequent terms and as many stems, of any length,
    and up to a hundred times as many ordinary words that resemble them, the most frequent
    first.  Besides these, one number per labelled document reaches the driver.  Without toxic examples no text scores high.
    """
    sample = labelled_sample(docs.select(id_col, text_col), labels, id_col, label_col, most).persist()
    counts = _term_counts(sample, text_col).persist()
    seen = counts.agg(F.count("*").alias("words"), F.sum("toxic").alias("toxic"), F.sum("other").alias("other")).first()
    share = max(1e-6, (seen["toxic"] or 0) / max(1, (seen["toxic"] or 0) + (seen["other"] or 0)))
    # Support at which chance would give less than one false term in a hundred vocabularies.
    support = max(4, math.ceil(math.log(100 * max(seen["words"], 1)) / -math.log(min(share, 0.5))))
    strong = F.expr(f"toxic >= {support} AND other <= 0.02 * toxic")
    order = [F.desc("toxic"), "term"]
    terms = [r["term"] for r in counts.withColumnRenamed("word", "term").where(strong).orderBy(*order).limit(MOST_TERMS).collect()]
    stems = (
        counts.select("toxic", "other", "word", F.explode(F.array(*[F.substring("word", 1, n) for n in (4, 5, 6)])).alias("term"))
        .where(F.length("word") > F.length("term"))
        .groupBy("term")
        .agg(F.sum("toxic").alias("toxic"), F.sum("other").alias("other"), F.count_if(F.col("toxic") > 0).alias("endings"))
        .where(strong & (F.col("endings") >= 6))
        .orderBy(*order)
        .limit(MOST_TERMS)
    )
    stems = [r["term"] for r in stems.collect()]
    stems = [s for s in stems if not any(s != t and s.startswith(t) for t in stems)]
    lexicon = Lexicon([t for t in terms if not t.startswith(tuple(stems))], stems)

    def near(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield batch.filter(pa.array(lexicon.match(batch.column(0).to_pylist()) == MISSPELLED))

    # Words of clean documents that happen to be one edit from a term.
    ordinary = counts.where("other > 0 AND other >= toxic").select("word", "other").mapInArrow(near, "word string, other long")
    ordinary = frozenset(r["word"] for r in ordinary.orderBy(F.desc("other"), "word").limit(100 * MOST_TERMS).collect())

    def strengths(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = toxic_strength(batch.column(1), lexicon, ordinary)
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(found)], ["label", "strength"])

    rows = sample.select("_label", text_col).mapInArrow(strengths, "label int, strength double").toPandas()
    counts.unpersist()
    sample.unpersist()
    return ToxicityModel(lexicon, ordinary, *_fit_scale(rows["strength"].to_numpy(), rows["label"].to_numpy()))


def _fit_scale(strength: np.ndarray, labels: np.ndarray) -> tuple[float, float]:
    """Logistic slope and base by damped Newton steps, held near a score of 0.5 at half a plain hit."""
    prior = np.array([8.0, -4.0])
    x = np.column_stack([strength, np.ones(len(strength))])

    def loss(weights: np.ndarray) -> float:
        margin = x @ weights
        return float(np.sum(np.logaddexp(0, margin) - labels * margin) + np.sum((weights - prior) ** 2) / 2)

    weights = prior
    for _ in range(50):
        p = 1 / (1 + np.exp(-np.clip(x @ weights, -30, 30)))
        slope = x.T @ (labels - p) - (weights - prior)
        step = np.linalg.solve((x * (p * (1 - p))[:, None]).T @ x + np.eye(2), slope)
        while loss(weights + step) > loss(weights) and np.abs(step).max() > 1e-9:
            step = step / 2
        weights = weights + step
    return max(0.1, float(weights[0])), float(weights[1])


def with_toxicity(docs: DataFrame, model: ToxicityModel, text_col: str = "text", score_col: str = "score") -> DataFrame:
    """``docs`` and a score from 0 to 1, higher for toxic texts.

    Null and empty texts have no hits and score lowest.  Other columns pass through;
    one named ``score_col`` is replaced.  An empty table gives an empty table.
    """
    rows = docs.drop(score_col)
    place = rows.columns.index(text_col)

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = model.probabilities(toxic_strength(batch.column(place), model.lexicon, model.ordinary))
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(found)], [*batch.schema.names, score_col])

    return rows.mapInArrow(score, StructType([*rows.schema.fields, StructField(score_col, DoubleType())]))
