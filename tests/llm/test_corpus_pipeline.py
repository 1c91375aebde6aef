"""Each stage of the corpus pipeline on what the one before kept, odd rows included."""

import os

from corpus_pipeline import STAGES
from pyspark.sql import functions as F

from marquee.llm.near_dedup import near_duplicate_groups
from marquee.session import materialize
from marquee.sources.tables import read_table


def test_each_stage_takes_effect_and_keeps_the_columns(spark):
    folder = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001")
    stored = read_table(spark, folder, "documents")
    # Rows made up for the test: without text, empty, blank, and without a source.
    odd = spark.createDataFrame([(10**9 + i, t, None, None, 0) for i, t in enumerate([None, "", " \n ", "one"])], stored.schema)
    # Near copies made up from a good text: on one line each, so that line removal leaves them whole.
    labels = read_table(spark, folder, "labels")
    good_text = stored.join(labels.where("quality = 1"), "doc_id", "left_semi").orderBy(F.length("text").desc()).first().text
    copies = [(2 * 10**9 + i, " ".join([*good_text.split(), word]), "en", "copies", 0) for i, word in enumerate(["once", "twice"])]
    odd = odd.union(spark.createDataFrame(copies, stored.schema))
    docs = materialize(stored.union(odd).withColumn("_quality", F.lit("own")), "odd-documents")
    kept = [docs]
    for _, stage in STAGES:
        kept.append(materialize(stage(spark, kept[-1], folder), "kept"))
    good, lines, single, mix, packed = kept[1:]
    assert all(k.columns == docs.columns and k.where("_quality = 'own'").count() == k.count() > 0 for k in kept[1:5])

    labels = labels.join(docs.select("doc_id"), "doc_id")
    share = lambda quality: labels.where(f"quality = {quality}").join(good, "doc_id", "left_semi").count() / labels.where(f"quality = {quality}").count()
    assert share(1) > 0.9 > 0.5 > share(0)

    ids = lambda df: {r.doc_id for r in df.select("doc_id").distinct().collect()}
    assert ids(lines) == ids(good) and lines.where("n_chars != length(text)").count() == 0
    assert lines.agg(F.sum("n_chars")).first()[0] < good.agg(F.sum(F.length("text"))).first()[0]
    assert ids(single) == ids(near_duplicate_groups(lines).where("kept")) < ids(lines)
    assert ids(packed) == ids(mix) <= ids(single)
    assert packed.groupBy("sequence_id").agg(F.sum("length").alias("n")).where("n > 2048").count() == 0
