"""The command line builds the stored feature table, predicts, and scores with saved models."""

import os
import tempfile

from marquee.__main__ import main
from marquee.sources.sinks import read_numbered_lines


def test_features_command_writes_tables(spark, capsys):
    out = tempfile.mkdtemp(prefix="marquee-cli-")
    tables = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001")
    main(["--shuffle-partitions", "8", "features", "--tables", tables, "--out", out])
    assert f"features: {out}/features" in capsys.readouterr().out
    features = spark.read.parquet(f"{out}/features")
    assert features.count() > 0
    assert sorted(r.split for r in features.select("split").distinct().collect()) == ["test", "train", "validation"]
