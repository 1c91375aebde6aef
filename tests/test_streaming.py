"""Streaming jobs: files land in steps, the job stops and restarts, and the final tables equal batch results."""

import os
import tempfile
from dataclasses import replace

import pytest
from marquee.plans.features import FeatureLookups, title_feature_table
from marquee.plans.ratings import crosswalk_rating_means, tweet_rating_means
from marquee.plans.titles import good_titles

DAY = 86400
# Feed rows below are made up for the test.
# Rows 0-3 arrive first; the second landing repeats a row and brings one 40 days late.
TWEETS_1 = [(1, 137429, 8.0, 100 * DAY), (2, 137429, None, 100 * DAY + 5), (3, 12345678, 6.0, 101 * DAY), (3, 5, 4.0, 101 * DAY)]
TWEETS_2 = [(1, 137429, 8.0, 100 * DAY), (4, 137429, 10.0, 61 * DAY), (5, 99, 7.0, 102 * DAY)]
SECOND_1 = [(9, 10, 4.0, 1), (9, 10, 3.0, 2), (9, 12, 1.0, 3)]
SECOND_2 = [(8, 11, 5.0, 4), (8, 13, 2.0, 5), (8, 10, None, 6)]
LINKS = [(10, 137429, None), (11, 12345678, None), (13, 137429, None), (12, None, None)]


def _land(spark, rows, schema, folder):
    spark.createDataFrame(rows, schema).coalesce(1).write.mode("append").parquet(folder)


def _rows(df):
    return sorted(tuple(r) for r in df.collect())


def _land_shard(folder, name, lines):
    with open(f"{folder}/{name}", "w") as f:
        f.write("tconst,primaryTitle,originalTitle,startYear,endYear,runtimeMinutes,numVotes\n" + "".join(f"{x}\n" for x in lines))


def test_few_titles_need_few_rows_of_the_lookups(spark):
    """A title with credits, one whose director is unknown, and one without any."""
    titles = spark.createDataFrame([("test", "tt1"), ("test", "tt2"), ("test", "tt3")], "split string, tconst string")
    by_title = lambda value: spark.createDataFrame([(f"tt{n}", float(n)) for n in range(1, 9)], f"tconst string, {value} double")
    by_split = spark.createDataFrame([("train", 1.0)], "split string, __fill double")
    credits = lambda person: spark.createDataFrame([("tt1", "nm1"), ("tt2", None), ("tt7", "nm7")], f"tconst string, {person} string")
    people = [("train", person, 1.0) for person in ("nm1", "nm7", "nm8", None)]
    values = lambda person: spark.createDataFrame(people, f"split string, {person} string, value double")
    lookups = FeatureLookups(
        by_split, by_title("mt_mean"), by_title("ml_mean"), credits("director"), credits("writer"),
        values("director"), by_split, values("writer"), values("writer"), by_split,
    )
    own = lookups.needed_by(titles)
    assert sorted(r.tconst for r in own.tweet_means.collect()) == sorted(r.tconst for r in own.crosswalk_means.collect()) == ["tt1", "tt2", "tt3"]
    assert {r.tconst for r in own.first_director.collect()} == {r.tconst for r in own.first_writer.collect()} == {"tt1", "tt2"}
    for found in (own.director_values, own.writer_sums, own.writer_credits):
        assert sorted(r[1] or "" for r in found.collect()) == ["", "nm1"]
    assert own.means.count() == own.director_fill.count() == own.writer_fill.count() == 1
