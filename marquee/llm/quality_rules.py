"""Quality rules learned from labelled documents and emitted as Spark conditions.

Sequential covering: a rule grows by the threshold that best separates low-quality
documents from the rest, loses trailing conditions that don't hold up on documents
set aside, and is kept if it is precise there.  What it covers is taken out, and the
next rule is learned from what remains.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from marquee.llm.boosted_trees import midpoints
from marquee.llm.statistics import COUNTS, SHARES, labelled_sample, share_matrix, with_counts

TRAINING_ROWS = 20_000
NAMES = ("n_words", *SHARES)


@dataclass(frozen=True)
class Condition:
    name: str
    above: bool
    threshold: float

    def holds(self, rows: np.ndarray) -> np.ndarray:
        column = rows[:, NAMES.index(self.name)]
        return column > self.threshold if self.above else column <= self.threshold

    def column(self) -> Column:
        value = F.col("n_words").cast("double")
        if self.name in SHARES:
            over, under = SHARES[self.name]
            value = F.col(over) / F.greatest(F.col(under), F.lit(1))
        return value > F.lit(self.threshold) if self.above else value <= F.lit(self.threshold)


Rule = tuple[Condition, ...]


def _covers(rule: Rule, rows: np.ndarray) -> np.ndarray:
    return np.logical_and.reduce([c.holds(rows) for c in rule]) if rule else np.ones(len(rows), dtype=bool)


def _grown(rows: np.ndarray, bad: np.ndarray, most: int) -> Rule:
    rule: list[Condition] = []
    inside = np.ones(len(rows), dtype=bool)
    while len(rule) < most and bad[inside].any() and not bad[inside].all():
        hit, all_in = bad[inside].sum(), inside.sum()
        best, gain = None, 1e-9
        for i, name in enumerate(NAMES):
            values = rows[inside, i]
            for threshold in midpoints(values, 50):
                high = values > threshold
                for above, part in ((True, high), (False, ~high)):
                    p, n = bad[inside][part].sum(), part.sum()
                    if p and (g := p * (np.log2(p / n) - np.log2(hit / all_in))) > gain:
                        best, gain = Condition(name, above, float(threshold)), g
        if best is None:
            break
        rule.append(best)
        inside &= best.holds(rows)
    return tuple(rule)


def _pruned(rule: Rule, rows: np.ndarray, bad: np.ndarray) -> tuple[Rule, float, int]:
    """The beginning of a rule that does best on unseen rows, with its precision and hits there."""
    found = []
    for size in range(1, len(rule) + 1):
        inside = _covers(rule[:size], rows)
        hits, n = int(bad[inside].sum()), int(inside.sum())
        found.append(((2 * hits - n) / max(n, 1), -size, hits / max(n, 1), hits))
    worth, size, precision, hits = max(found, default=(0, 0, 0.0, 0))
    return rule[:-size], precision, hits


def learn_rules(rows: np.ndarray, bad: np.ndarray, precision: float = 0.95, most_rules: int = 20, most_conditions: int = 4) -> list[Rule]:
    """An ordered list of conjunctions that mark low quality; each is at least ``precision`` precise on rows it wasn't grown on."""
    aside = np.arange(len(rows)) % 3 == 2
    left, rules = np.ones(len(rows), dtype=bool), []
    while len(rules) < most_rules and bad[left & ~aside].any():
        rule = _grown(rows[left & ~aside], bad[left & ~aside], most_conditions)
        rule, right, hits = _pruned(rule, rows[left & aside], bad[left & aside])
        if not rule or right < precision or hits < 2:
            break
        rules.append(rule)
        left &= ~_covers(rule, rows)
    return rules


def fit_quality_rules(
    docs: DataFrame, labels: DataFrame, id_col: str = "doc_id", text_col: str = "text", label_col: str = "quality", most: int = TRAINING_ROWS
) -> list[Rule]:
    """Learn from at most ``most`` labelled documents; only their counts reach the driver.  Without labels there are no rules."""
    sample = labelled_sample(docs.select(id_col, text_col), labels, id_col, label_col, most)
    found = with_counts(sample.select(F.struct(id_col, "_label").alias("key"), text_col), "key", text_col)
    found = found.select("key._label", *COUNTS).orderBy(F.xxhash64("key"), "key").toPandas()
    return learn_rules(share_matrix({c: found[c].to_numpy() for c in COUNTS}), found["_label"].to_numpy() == 0)


def verdict(rules: list[Rule]) -> Column:
    """False for the first rule that holds, in order; true if none does."""
    out = F.lit(True)
    for rule in reversed(rules):
        holds = rule[0].column()
        for condition in rule[1:]:
            holds &= condition.column()
        out = F.when(holds, False).otherwise(out)
    return out


def with_quality_verdict(docs: DataFrame, rules: list[Rule], id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Per document its counts, ``base_failed`` and ``kept``.

    The base rules fail texts of under 50 words and texts more than half of which
    lies in repeated three-word windows; the learned rules judge the others.  Null
    texts count as empty and so fail.  Repeated ids give a row each.
    """
    failed = (F.col("n_words") < 50) | (100 * F.col("n_repeat_words") > 50 * F.col("n_words"))
    counts = with_counts(docs, id_col, text_col).withColumn("base_failed", failed)
    return counts.withColumn("kept", ~F.col("base_failed") & verdict(rules))
