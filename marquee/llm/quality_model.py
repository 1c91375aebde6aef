"""A learned quality score: boosted trees over the form of a text."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, StructField, StructType

from marquee.llm.boosted_trees import Forest, fit_forest
from marquee.llm.statistics import COUNTS, labelled_sample, share_matrix, text_counts, with_counts

TRAINING_ROWS = 20_000


def fit_quality_model(
    docs: DataFrame, labels: DataFrame, id_col: str = "doc_id", text_col: str = "text", label_col: str = "quality", most: int = TRAINING_ROWS
) -> Forest:
    """Fit on at most ``most`` labelled documents; only their counts reach the driver.  Without labels every score is 0.5."""
    sample = labelled_sample(docs.select(id_col, text_col), labels, id_col, label_col, most)
    found = with_counts(sample.select(F.struct(id_col, "_label").alias("key"), text_col), "key", text_col)
    found = found.select("key._label", *COUNTS).orderBy("key").toPandas()
    return fit_forest(share_matrix({c: found[c].to_numpy() for c in COUNTS}), found["_label"].to_numpy(dtype=np.float64))


def with_quality(docs: DataFrame, model: Forest, text_col: str = "text", score_col: str = "score") -> DataFrame:
    """``docs`` and a score from 0 to 1, higher for texts like those labelled 1.

    Null texts are scored as empty ones.  All other columns pass through; one named
    ``score_col`` is replaced.  An empty table gives an empty table.
    """
    rows = docs.drop(score_col)
    place = rows.columns.index(text_col)

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = model.probabilities(share_matrix(text_counts(batch.column(place))))
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(found)], [*batch.schema.names, score_col])

    return rows.mapInArrow(score, StructType([*rows.schema.fields, StructField(score_col, DoubleType())]))
