"""The corpus jobs by name: each takes a session and a folder of tables and returns its full result."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marquee.llm.filter_audit import audit_filters
from marquee.llm.html_text import with_main_text
from marquee.llm.language_id import fit_language_model, with_language
from marquee.llm.line_dedup import drop_shared_lines
from marquee.llm.mixing import mix_sources, tempered_weights
from marquee.llm.near_dedup import near_duplicate_groups
from marquee.llm.packing import pack_sequences
from marquee.llm.quality_model import fit_quality_model, with_quality
from marquee.llm.quality_rules import fit_quality_rules, with_quality_verdict
from marquee.llm.repeated_passages import drop_repeated_passages
from marquee.llm.token_alignment import align_tokenizers
from marquee.llm.top_k_search import search_top_k
from marquee.llm.toxicity import fit_toxicity_model, with_toxicity
from marquee.sources.tables import read_table


def shared_lines_dropped(spark: SparkSession, folder: str) -> DataFrame:
    """Per document, how many of its lines other documents hold first, and a digest of the text left."""
    docs = read_table(spark, folder, "documents").select("doc_id", "text")
    return drop_shared_lines(docs, counts=("n_lines", "n_dropped")).select(
        "doc_id", "n_lines", "n_dropped", F.sha2("text", 256).alias("kept_sha256")
    )


def near_duplicate_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Per document, the group of near copies it belongs to and whether it is the one to keep."""
    return near_duplicate_groups(read_table(spark, folder, "documents"), percent=85)


def repeated_passages_dropped(spark: SparkSession, folder: str) -> DataFrame:
    """Per document, how many words lie in 20-word passages found earlier, and a digest of the words left."""
    docs = read_table(spark, folder, "documents").select("doc_id", "text")
    return drop_repeated_passages(docs, counts=("n_words", "n_removed")).select(
        "doc_id", "n_words", "n_removed", F.sha2("text", 256).alias("kept_sha256")
    )


def sources_mixed_to_weights(spark: SparkSession, folder: str) -> DataFrame:
    """The corpus with its sources at tempered weights: each document as often as drawn for it, in random order."""
    docs = read_table(spark, folder, "documents")
    return mix_sources(docs, tempered_weights(docs), copy_col="copy")


def packed_sequences(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's place in sequences of 2048 tokens, similar documents side by side."""
    tokenizer = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    return pack_sequences(read_table(spark, folder, "documents"), tokenizer)


def quality_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's learned quality; a fifth of the labels is held out to measure it."""
    docs, labels = read_table(spark, folder, "documents").select("doc_id", "text"), read_table(spark, folder, "labels")
    held_out = F.crc32(F.col("doc_id").cast("string")) % 5 == 0
    model = fit_quality_model(docs, labels.where(~held_out))
    return with_quality(docs, model).select(
        "doc_id", held_out.alias("held_out"), "score", (F.col("score") >= 0.3).cast("int").alias("predicted")
    )


def quality_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's counts and whether fixed and learned quality rules keep it."""
    docs, labels = read_table(spark, folder, "documents"), read_table(spark, folder, "labels")
    rules = fit_quality_rules(docs, labels.where(F.crc32(F.col("doc_id").cast("string")) % 5 != 0))
    return with_quality_verdict(docs, rules).select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept"
    )


def toxicity_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's toxicity; a quarter of the labels is held out to measure it."""
    docs, labels = read_table(spark, folder, "documents").select("doc_id", "text"), read_table(spark, folder, "labels")
    held_out = F.crc32(F.col("doc_id").cast("string")) % 4 == 2
    model = fit_toxicity_model(docs, labels.where(~held_out))
    return with_toxicity(docs, model).select(
        "doc_id", held_out.alias("held_out"), "score", (F.col("score") >= 0.3).cast("int").alias("predicted")
    )


def main_text_of_pages(spark: SparkSession, folder: str) -> DataFrame:
    """Every page's main text, without menus, notices, adverts, comments and markup."""
    pages = read_table(spark, folder, "pages").select("page_id", "url", "html")
    return with_main_text(pages).withColumn("n_chars", F.length("text").cast("long"))


def documents_like_queries(spark: SparkSession, folder: str) -> DataFrame:
    """The ten documents that best match each fiftieth document, by BM25 over the whole corpus."""
    docs = read_table(spark, folder, "documents").select("doc_id", "text")
    return search_top_k(docs, docs.where("doc_id % 50 = 0"))


def filter_interactions(spark: SparkSession, folder: str) -> DataFrame:
    """Per source and order of five text filters, what each step removes, good and toxic documents among it."""
    labels = read_table(spark, folder, "labels")
    marks = labels.select("doc_id", (F.col("quality") == 1).alias("good"), (F.col("toxic") == 1).alias("toxic"))
    return audit_filters(read_table(spark, folder, "documents"), marks=marks)


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's language as read from its text; a fifth of the labels is held out to measure it."""
    docs = read_table(spark, folder, "documents")
    held_out = F.crc32(F.col("doc_id").cast("string")) % 5 == 0
    model = fit_language_model(docs.where(~held_out))
    return with_language(docs.select("doc_id", "text"), model).select("doc_id", held_out.alias("held_out"), "lang_pred", "score")


def tokenizer_alignment(spark: SparkSession, folder: str) -> DataFrame:
    """Per document, how the tokens of a byte-level and a piece tokenizer correspond."""
    files = [os.path.join(os.environ["TOKENIZER_DIR"], name) for name in ("byte_bpe_50k.json", "piece_bpe_32k.model")]
    return align_tokenizers(read_table(spark, folder, "documents"), *files)
