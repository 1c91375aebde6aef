"""Keyed upsert of streaming results into a table that holds each key once.

Each micro-batch carries the current values of the keys it touched (streaming
aggregation in update mode).  Keys are dealt over a fixed number of parts by their hash;
a batch merges its rows into the parts it touches and leaves the others as they are.
The merged parts become visible together, as the table's next version, so a stop at any
moment loses no key, and a replayed batch finds its version done or writes it anew.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marquee.sources.versions import file_system, latest_version, read_version, write_version

PARTS = 16


def upsert_batch(batch: DataFrame, table: str, keys: list[str], batch_id: int, parts: int = PARTS) -> None:
    """Make the rows of ``batch`` the current ones of their keys; batch n gives version n + 1.

    A table belongs to one stream: a batch whose version is there already has been merged.
    """
    spark, table = batch.sparkSession, table.rstrip("/")
    if latest_version(spark, table).number > batch_id:
        return
    rows = batch.withColumn("part", F.pmod(F.xxhash64(*keys), F.lit(parts)).cast("int")).persist()
    try:
        # At most one value per part.
        touched = [str(r.part) for r in rows.select("part").distinct().collect()]
        merged = rows
        if latest_version(spark, table).number:
            held = read_version(spark, table, touched)
            merged = held.join(rows.select(*keys), keys, "left_anti").select(*rows.columns).unionByName(rows)
        write_version(merged.repartition("part"), table, "part", batch_id + 1)
    finally:
        rows.unpersist()


def drop_replaced(spark: SparkSession, table: str, made: list[int]) -> None:
    """Remove the data of those versions in ``made``, all written by this run, that neither the latest version uses nor is the one before it."""
    table = table.rstrip("/")
    latest = latest_version(spark, table)
    used = {folder.partition("/")[0] for folder in latest.parts.values()} | {f"version={latest.number - 1}"}
    for number in [n for n in made if f"version={n}" not in used]:
        folder, files = file_system(spark, f"{table}/data/version={number}")
        files.delete(folder, True)
        made.remove(number)


def read_upserted(spark: SparkSession, table: str) -> DataFrame:
    """Every key's current row."""
    return read_version(spark, table.rstrip("/")).drop("part")
