"""Caller column functions, headed CSV inference, JSON Lines credits and per-group scaling."""

import os
import tempfile

import pandas as pd
from pyspark.sql import functions as F

from marquee.operators.columns import map_column, map_column_python, project_feature
from marquee.plans.features import scaling_statistics, standardized

# Rows below are made up for the test.
ROWS = [("train", "tt1", "a b"), ("test", "tt2", "c d"), ("validation", "tt3", None)]


def test_map_column_only_in_chosen_splits(spark):
    df = spark.createDataFrame(ROWS, "split string, tconst string, t string")
    got = {r.tconst: r.t for r in map_column(df, "t", F.upper, ["train", "test"]).collect()}
    assert got == {"tt1": "A B", "tt2": "C D", "tt3": None}


def test_map_column_python_is_vectorised(spark):
    df = spark.createDataFrame(ROWS, "split string, tconst string, t string")

    def words(s: pd.Series) -> pd.Series:
        return s.str.split().str.len().astype("float64")

    got = {r.tconst: r.t for r in map_column_python(df, "t", words, "double", ["train"]).collect()}
    assert got == {"tt1": 2.0, "tt2": None, "tt3": None}


def test_project_feature(spark):
    df = spark.createDataFrame(ROWS, "split string, tconst string, t string")
    assert sorted(tuple(r) for r in project_feature(df, "tconst", "t", ["test"]).collect()) == [("test", "tt2", "c d")]


def test_per_group_standardisation(spark):
    df = spark.createDataFrame([("a", 1.0), ("a", 3.0), ("b", 5.0), ("b", 5.0), ("b", None)], "split string, x double")
    stats = scaling_statistics(df, ["x"], by=["split"])
    got = sorted(((r.split, r.z_x) for r in standardized(df, stats, ["x"], by=["split"]).collect()), key=str)
    assert got == sorted([("a", -1.0), ("a", 1.0), ("b", None), ("b", 0.0), ("b", 0.0)], key=str)
