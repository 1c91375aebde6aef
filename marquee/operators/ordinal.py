"""Dense numbering of rows within groups, in a given order, at any group size.

A window partitioned by the group key alone would sort each whole group in one
task, so a group holding most rows (a split, a hot movie) would serialise the
job.  Instead each group is cut into blocks by a bounded range of an integer
sequence column (a line number, a file position) that is unique within the
group: rows are numbered inside their block by a window whose partitions hold
at most ``block_rows`` rows, and a small table of per-block counts supplies
each block's offset.  Everything is a deterministic function of the data, so
a recomputed task after an executor loss yields the same numbers.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from marquee.operators.keys import join_null_safe
from marquee.session import materialize

DEFAULT_BLOCK_ROWS = 1 << 16


def number_within_groups(
    df: DataFrame,
    keys: Sequence[str],
    order: Sequence[str],
    seq: str,
    name: str,
    start: int = 0,
    block_rows: int = DEFAULT_BLOCK_ROWS,
) -> DataFrame:
    """Add ``name`` = start, start+1, ... within each ``keys`` group ordered by (order..., seq).

    ``seq`` is an integer column unique within ``keys + order`` (rows that tie
    on it must be identical); the blocks are ``floor(seq / block_rows)``.
    """
    group = [*keys, *order]
    tagged = df.withColumn("__blk", F.floor(F.col(seq) / F.lit(block_rows)))
    inside = Window.partitionBy(*group, "__blk").orderBy(seq)
    local = tagged.withColumn("__r", F.row_number().over(inside))
    counts = tagged.groupBy(*group, "__blk").agg(F.count(F.lit(1)).alias("__n"))
    earlier = Window.partitionBy(*keys).orderBy(*order, "__blk").rowsBetween(Window.unboundedPreceding, -1)
    offsets = counts.withColumn("__before", F.coalesce(F.sum("__n").over(earlier), F.lit(0))).drop("__n")
    joined = join_null_safe(local, offsets, [*group, "__blk"])
    numbered = joined.withColumn(name, (F.col("__before") + F.col("__r") - F.lit(1) + F.lit(start)).cast("bigint"))
    return numbered.drop("__blk", "__r", "__before")


def number_scanned_rows(df: DataFrame, name: str, start: int = 1, file_col: str = "__file", through: bool = False) -> DataFrame:
    """Number the rows of each file of a freshly scanned DataFrame in file order.

    With ``through``, numbers run on from file to file, in the order of their paths.

    Must be applied directly to a file scan: a scan partition reads each file
    split front to back, so the position of a row inside its split is its
    ``monotonically_increasing_id`` minus the smallest one of the split.  Split
    offsets come from per-split counts ordered by the split's start byte.
    Spark cuts files by the cores it has when it plans a scan, so the tagged rows
    are stored once and both branches read the same splits.
    Adds ``file_col`` (the file path) and ``name``.
    """
    scanned = df.withColumns(
        {
            file_col: F.col("_metadata.file_path"),
            "__split_start": F.col("_metadata.file_block_start"),
            "__pos": F.monotonically_increasing_id(),
        }
    )
    tagged = materialize(scanned, "scanned-rows")
    splits = tagged.groupBy(file_col, "__split_start").agg(
        F.min("__pos").alias("__first"), F.count(F.lit(1)).alias("__n")
    )
    # One row per split, so one task can hold them all.
    ordered = Window.orderBy(file_col, "__split_start") if through else Window.partitionBy(file_col).orderBy("__split_start")
    earlier = ordered.rowsBetween(Window.unboundedPreceding, -1)
    splits = splits.withColumn("__before", F.coalesce(F.sum("__n").over(earlier), F.lit(0))).drop("__n")
    joined = tagged.join(splits, [file_col, "__split_start"])
    numbered = joined.withColumn(
        name, (F.col("__before") + F.col("__pos") - F.col("__first") + F.lit(start)).cast("bigint")
    )
    return numbered.drop("__split_start", "__pos", "__first", "__before")
