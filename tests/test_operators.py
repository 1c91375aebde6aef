"""Operators against brute-force pandas versions, with odd rows and several partitionings."""

import random

import pandas as pd
import pytest

from marquee.operators.keys import first_row_per_key, repeated_keys
from marquee.operators.ordinal import number_within_groups


def _rows(n=400, seed=7):
    rng = random.Random(seed)
    out = []
    for i in range(n):
        key = rng.choice(["hot"] * 6 + ["a", "b", None])
        out.append((key, rng.choice(["s1", "s2", "s3"]), i * 3 + rng.randint(0, 2), rng.random()))
    return out


@pytest.mark.parametrize("partitions", [1, 5])
@pytest.mark.parametrize("block_rows", [4, 1 << 16])
def test_number_within_groups_matches_brute_force(spark, partitions, block_rows):
    rows = _rows()
    df = spark.createDataFrame(rows, "k string, o string, seq bigint, x double").repartition(partitions)
    got = number_within_groups(df, ["k"], ["o"], "seq", "n", start=1, block_rows=block_rows).toPandas()
    pdf = pd.DataFrame(rows, columns=["k", "o", "seq", "x"])
    pdf["kk"] = pdf["k"].fillna("<null>")
    pdf = pdf.sort_values(["kk", "o", "seq"])
    pdf["n"] = pdf.groupby("kk").cumcount() + 1
    want = {(r.k, r.seq): r.n for r in pdf.itertuples()}
    assert len(got) == len(rows)
    assert {(r.k, r.seq): r.n for r in got.itertuples()} == want


def test_first_row_per_key_keeps_smallest_order(spark):
    rows = [("x", "b", 1, "late"), ("x", "a", 9, "first"), ("x", "a", 10, "second"), ("y", "c", 1, None), ("y", "c", 1, None)]
    df = spark.createDataFrame(rows, "k string, shard string, line bigint, v string")
    got = {r.k: (r.shard, r.line, r.v) for r in first_row_per_key(df, ["k"], ["shard", "line"]).collect()}
    assert got == {"x": ("a", 9, "first"), "y": ("c", 1, None)}


def test_repeated_keys_identical_with_nulls_and_nan(spark):
    nan = float("nan")
    rows = [
        ("s", "t1", "f1", 1, None, nan), ("s", "t1", "f2", 4, None, nan),
        ("s", "t2", "f1", 2, "a", 1.0), ("s", "t2", "f1", 3, "b", 1.0),
        ("s", "t3", "f1", 5, "a", 2.0),
    ]
    df = spark.createDataFrame(rows, "split string, tconst string, shard string, line bigint, v string, w double")
    got = {r.tconst: (r.n_rows, r.kept_shard, r.kept_line, r.identical) for r in repeated_keys(df, ["split", "tconst"], ["shard", "line"]).collect()}
    assert got == {"t1": (2, "f1", 1, True), "t2": (2, "f1", 2, False)}
