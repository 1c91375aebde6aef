"""The feature store with further features, and the table that is refreshed split by split."""

import os
import tempfile
from dataclasses import replace

import pytest
from pyspark.sql import functions as F

from marquee.plans import refresh
from marquee.plans.features import title_feature_table
from marquee.plans.store import add_column_feature, add_features, assemble_from_store, feature_store_rows, read_feature_store, write_feature_store
from marquee.plans.titles import good_titles
from marquee.session import materialize
from marquee.sources.tables import load_movie_tables


@pytest.fixture(scope="module")
def tables(spark):
    return load_movie_tables(spark, os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001"))


def _rows(df, columns):
    return sorted(tuple(map(repr, r)) for r in df.select(*columns).collect())


def test_every_stored_feature_becomes_a_column(spark, tables):
    path = tempfile.mkdtemp(prefix="marquee-store-") + "/store"
    good = materialize(good_titles(tables.titles), "good-titles")
    write_feature_store(feature_store_rows(tables, good), path)
    before = assemble_from_store(read_feature_store(spark, path))
    old = _rows(before, before.columns)
    few = good.where("pmod(xxhash64(tconst), 3) = 0")
    add_column_feature(good, path, "initial", "primaryTitle", lambda title: F.substring(title, 1, 1))
    add_features(few.select("split", "tconst", F.lit(3).alias("ownRatings")), path)
    wide = assemble_from_store(read_feature_store(spark, path))
    assert set(wide.columns) == {*before.columns, "initial", "ownRatings"} and dict(wide.dtypes)["initial"] == "string"
    assert _rows(wide, before.columns) == old
    assert wide.where("ownRatings = 3").count() == few.count()
    # A required feature that only some titles of one split have drops the others of that split.
    add_features(few.where("split = 'test'").select("split", "tconst", F.lit(True).cast("int").alias("checked")), path)
    found = {r.split: r["count"] for r in assemble_from_store(read_feature_store(spark, path)).groupBy("split").count().collect()}
    sizes = {r.split: r["count"] for r in good.groupBy("split").count().collect()}
    assert found == {**sizes, "test": few.where("split = 'test'").count()}


def test_stored_rows_are_computed_once(spark):
    computed = spark.sparkContext.accumulator(0)

    @F.udf("double")
    def value(number):
        computed.add(1)
        return float(number)

    rows = spark.range(50).select(
        F.lit("test").alias("split"), F.lit("size").alias("feature"), F.format_string("tt%07d", "id").alias("tconst"),
        value("id").alias("num_value"), F.lit(None).cast("string").alias("text_value"),
    )
    path = tempfile.mkdtemp(prefix="marquee-store-") + "/store"
    write_feature_store(rows, path)
    assert computed.value == 50
    assert sorted(r.num_value for r in read_feature_store(spark, path).collect()) == list(range(50))


def test_digests_tell_a_moved_null(spark):
    rows = [("train", "a", None, "x"), ("train", "b", "x", None)]
    found = refresh.shard_digests(spark.createDataFrame(rows, "split string, shard string, p string, q string")).collect()
    assert found[0].digest != found[1].digest
