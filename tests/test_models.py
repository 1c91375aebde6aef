"""The fallback pair on sf0.01: one score per input row, identical scores after reload, useful accuracy."""

import os
import shutil
import tempfile
from collections import Counter
from dataclasses import replace

import pytest
from pyspark.sql import functions as F
from marquee.operators import permute
from marquee.sources.sinks import read_numbered_lines


def test_permutation_deals_every_value_once(spark, monkeypatch):
    monkeypatch.setattr(permute, "ROWS_PER_BUCKET", 40)
    rows = spark.range(500).select(F.col("id"), F.when(F.col("id") % 7 != 0, F.col("id") % 50).alias("value")).repartition(5)
    got = permute.permuted_rows(rows, "id", ["value"]).collect()
    assert sorted(r.id for r in got) == list(range(500))
    assert Counter(r.other.value for r in got) == Counter(r.value for r in got)
    assert sum(r.other.value == r.value for r in got) < 100
