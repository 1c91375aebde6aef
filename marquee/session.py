"""Session construction and the shared working folder.

Jobs that write intermediate or final tables need a folder that every executor
can reach.  On a cluster that folder is the one named by ``spark.checkpoint.dir``;
it is read from the running session and only set here when it is missing (as
in local tests).
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import SparkSession

CHECKPOINT_DIR_KEY = "spark.checkpoint.dir"


def build_session(master: str | None = "local[*]", shuffle_partitions: int = 8, app_name: str = "marquee") -> SparkSession:
    """A session tuned for the feature jobs: AQE with skew-join splitting, UTC, no UI.

    With ``master=None`` the master comes from ``spark-submit``.
    """
    builder = SparkSession.builder if master is None else SparkSession.builder.master(master)
    spark = (
        builder
        .appName(app_name)
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.sql.shuffle.partitions", str(shuffle_partitions))
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.sql.execution.arrow.pyspark.enabled", "true")
        .config(
            "spark.sql.streaming.stateStore.providerClass",
            "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
        )
        .getOrCreate()
    )
    spark.sparkContext.setLogLevel("ERROR")
    return spark


def shared_dir(spark: SparkSession) -> str:
    """The cluster-wide folder for checkpoints and job outputs.

    Taken from ``spark.checkpoint.dir``.  Only a local-mode session without one
    gets a fresh local folder; on a cluster a machine-local folder would not be
    visible to the executors, so the setting is required there.
    """
    context = spark.sparkContext
    base = spark.conf.get(CHECKPOINT_DIR_KEY, None) or context.getCheckpointDir()
    if not base:
        if not context.master.startswith("local"):
            raise ValueError(f"set {CHECKPOINT_DIR_KEY} to a folder every executor can reach")
        # Spark keeps the folder itself; a running session can't change the setting.
        context.setCheckpointDir(tempfile.mkdtemp(prefix="marquee-"))
        base = context.getCheckpointDir()
    if context.getCheckpointDir() is None:
        context.setCheckpointDir(base)
    return base.rstrip("/")


def run_dir(spark: SparkSession, name: str) -> str:
    """A fresh, unique folder under the shared folder for one run of a job."""
    return f"{shared_dir(spark)}/{name}/run-{uuid.uuid4().hex[:12]}"


def shuffle_partitions(spark: SparkSession) -> int:
    return int(spark.conf.get("spark.sql.shuffle.partitions", "200"))


def materialize(df, name: str):
    """Write ``df`` as parquet under a fresh run folder of the shared folder and read it back.

    Used where several branches of one plan read the same derived table: the
    table is computed once, lineage is cut (a lost executor re-reads files
    instead of recomputing), and readers keep column pruning and pushdown.  The
    folder is removed when the application ends.
    """
    spark = df.sparkSession
    path = run_dir(spark, name)
    df.write.parquet(path)
    delete_at_exit(spark, path)
    return spark.read.schema(df.schema).parquet(path)


def delete_at_exit(spark: SparkSession, path: str) -> None:
    """Have the file system remove ``path``, a folder made by this run, when the application ends."""
    folder = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    folder.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).deleteOnExit(folder)
