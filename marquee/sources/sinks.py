"""Writers for stored tables, keyed CSV features and prediction text files.

All writes go through Spark's commit protocol: output becomes visible only when
the job commits, and ``overwrite`` replaces an earlier run's content, so a
rerun after a failure leaves complete files.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marquee.operators.ordinal import number_scanned_rows, number_within_groups
from marquee.sources.schemas import TITLES_COLUMNS

NA = "NA"
LINES_PER_BLOCK = 1 << 16


def write_split_table(df: DataFrame, path: str) -> None:
    """Store rows as parquet partitioned by ``split``, replacing earlier content."""
    df.write.mode("overwrite").partitionBy("split").parquet(path)


def read_split_table(spark: SparkSession, path: str, columns=TITLES_COLUMNS) -> DataFrame:
    return spark.read.parquet(path).select(*columns)


def write_feature_csv(df: DataFrame, path: str, key: str, value: str) -> None:
    """One headed CSV file set per split of (key, value), NA for missing."""
    out = df.select("split", key, value)
    out.write.mode("overwrite").partitionBy("split").options(header="true", nullValue=NA).csv(path)


def read_feature_csv(spark: SparkSession, path: str, key: str, value: str) -> DataFrame:
    schema = f"{key} STRING, {value} DOUBLE, split STRING"
    return spark.read.schema(schema).options(header="true", nullValue=NA).csv(path).select("split", key, value)


def prediction_text(flag) -> F.Column:
    return F.when(flag, F.lit("True")).otherwise(F.lit("False"))


def write_prediction_lines(df: DataFrame, path: str, flag: str = "prediction") -> None:
    """One file per split with a 'True'/'False' line per row in ``ord`` order; no header, no key.

    Runs of ``LINES_PER_BLOCK`` positions are sorted and joined into one text
    each, in parallel.  The task that writes a split's file only puts these
    few texts in order.
    """
    line = F.struct("ord", prediction_text(F.col(flag)).alias("value"))
    block = F.floor(F.col("ord") / F.lit(LINES_PER_BLOCK)).alias("block")
    blocks = df.groupBy("split", block).agg(F.array_sort(F.collect_list(line)).alias("lines"))
    texts = blocks.select("split", "block", F.array_join("lines.value", "\n").alias("value"))
    in_order = texts.repartition("split").sortWithinPartitions("split", "block")
    in_order.select("split", "value").write.mode("overwrite").partitionBy("split").text(path)


def read_numbered_lines(spark: SparkSession, path: str) -> DataFrame:
    """Lines of a split-partitioned text folder as (split, line_no, text), line_no from 1 in file order."""
    scan = spark.read.text(path)
    in_file = number_scanned_rows(scan, "__line_in_file", start=1)
    numbered = number_within_groups(in_file, ["split"], ["__file"], "__line_in_file", "line_no", start=1)
    return numbered.select("split", "line_no", F.col("value").alias("text"))
