"""A random permutation of a table's rows, at any size."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from marquee.session import materialize

ROWS_PER_BUCKET = 1 << 16


def random_places(df: DataFrame, key: str, seed: int, name: str, buckets: int) -> DataFrame:
    """Number the rows 0, 1, ... in a random order that ``seed`` and the unique ``key`` fix.

    Rows are dealt into buckets by a hash and ordered inside them; only the buckets'
    sizes meet in one task.
    """
    order = F.xxhash64(F.lit(seed), key)
    rows = df.withColumns({"__order": order, "__bucket": F.pmod(order, F.lit(buckets))})
    sizes = rows.groupBy("__bucket").agg(F.count("*").alias("__size"))
    earlier = Window.orderBy("__bucket").rowsBetween(Window.unboundedPreceding, -1)
    sizes = sizes.select("__bucket", F.coalesce(F.sum("__size").over(earlier), F.lit(0)).alias("__before"))
    inside = F.row_number().over(Window.partitionBy("__bucket").orderBy("__order", key)) - 1
    return rows.withColumn("__inside", inside).join(sizes, "__bucket").withColumn(name, F.col("__before") + F.col("__inside")).drop(
        "__order", "__bucket", "__inside", "__before"
    )


def permuted_rows(df: DataFrame, key: str, columns: Sequence[str], seed: int = 1) -> DataFrame:
    """``df`` with ``other``, a struct of another row's ``columns``: each row's values are dealt to exactly one row.

    ``key`` is unique.  Missing values are dealt like any others.
    """
    rows = materialize(df, "rows-to-permute")
    buckets = max(1, rows.count() // ROWS_PER_BUCKET)
    takers = random_places(rows, key, 2 * seed, "__place", buckets)
    givers = random_places(rows.select(key, F.struct(*columns).alias("other")), key, 2 * seed + 1, "__place", buckets)
    return takers.join(givers.select("__place", "other"), "__place").drop("__place")
