"""Writers: round trips keep values and order, and reruns replace content."""

import glob
import math
import tempfile

from marquee.plans import append
from marquee.sources import sinks
from marquee.sources.sinks import (
    read_feature_csv,
    read_numbered_lines,
    write_feature_csv,
    write_prediction_lines,
)

NAN = float("nan")
# Title rows below are made up for the test, with deliberately odd values.
ROWS = [
    ("tt1", "", None, "2000", "\\N", " 88", NAN, True, "train", "train-001.csv", 1),
    ("tt2", "Ωμέγα  x ", "NA", None, "1990", "95.0", None, None, "test", "test_hidden-001.csv", 1),
    ("tt3", "Straße", "Straße", "1999", "\\N", "90", 12.5, False, "train", "train-001.csv", 2),
]


def test_feature_csv_keeps_full_precision(spark):
    path = tempfile.mkdtemp(prefix="marquee-sink-") + "/w"
    values = [("train", "tt1", 1 / 3), ("train", "tt2", None), ("test", "tt3", 123456789.123456789), ("test", "tt4", 1e-300)]
    df = spark.createDataFrame(values, "split string, tconst string, writers double")
    write_feature_csv(df, path, "tconst", "writers")
    back = sorted(tuple(r) for r in read_feature_csv(spark, path, "tconst", "writers").collect())
    assert back == sorted(values, key=lambda r: (r[0], r[1]))


def test_prediction_lines_in_order_in_one_file_per_split(spark, monkeypatch):
    path = tempfile.mkdtemp(prefix="marquee-sink-") + "/p"
    n = 3000
    rows = [("test" if i % 3 else "validation", i, i % 7 == 0) for i in range(n)]
    df = spark.createDataFrame(rows, "split string, ord bigint, prediction boolean").repartition(7)
    monkeypatch.setattr(sinks, "LINES_PER_BLOCK", 256)
    write_prediction_lines(df, path)
    write_prediction_lines(df, path)
    for split in ("test", "validation"):
        assert len(glob.glob(f"{path}/split={split}/*.txt")) == 1
    back = read_numbered_lines(spark, path).collect()
    want = {}
    for split in ("test", "validation"):
        ordered = sorted((o, p) for s, o, p in rows if s == split)
        for i, (_, p) in enumerate(ordered):
            want[(split, i + 1)] = "True" if p else "False"
    assert {(r.split, r.line_no): r.text for r in back} == want
