"""The corpus pipeline: from raw documents to packed training order, one stored table per stage.

    from corpus_pipeline import run
    packed = run(spark, "/path/to/tables")
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marquee.llm.line_dedup import drop_shared_lines
from marquee.llm.mixing import mix_sources, tempered_weights
from marquee.llm.near_dedup import near_duplicate_groups
from marquee.llm.packing import pack_sequences
from marquee.llm.quality_model import fit_quality_model, with_quality
from marquee.session import materialize
from marquee.sources.tables import read_table

QUALITY_THRESHOLD = 0.3


def keep_good_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents whose learned quality score reaches the threshold."""
    model = fit_quality_model(docs, read_table(spark, sf_dir, "labels"))
    # Longer than every column's name, so it replaces none.
    score = max(docs.columns, key=len) + "_quality"
    return with_quality(docs, model, score_col=score).where(F.col(f"`{score}`") >= QUALITY_THRESHOLD).drop(score)


def drop_repeated_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents without the lines that an earlier document holds."""
    return drop_shared_lines(docs).withColumn("n_chars", F.length("text").cast("long"))


def keep_one_of_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each group of near copies."""
    copies = near_duplicate_groups(docs).where("NOT kept").select("doc_id")
    return docs.join(copies, "doc_id", "left_anti").select(*docs.columns)


def mix_to_weights(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents repeated or left out by chance, so that small sources weigh more."""
    return mix_sources(docs, tempered_weights(docs))


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Every document's pieces in sequences of 2048 tokens, with their token ids."""
    return pack_sequences(docs, os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"), with_ids=True)


STAGES = [
    ("quality classifier", keep_good_quality),
    ("line dedup", drop_repeated_lines),
    ("near-duplicate removal", keep_one_of_near_copies),
    ("source mixing", mix_to_weights),
    ("packing", pack),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to ``documents``; each reads what the one before has stored."""
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = materialize(stage(spark, docs, sf_dir), name.replace(" ", "-"))
    return docs
