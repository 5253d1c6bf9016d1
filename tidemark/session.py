"""Session settings and shared working folders.

Jobs that write side outputs, intermediates or checkpoints put them under the
folder named by ``spark.checkpoint.dir`` (a shared file system on a cluster),
or under the session's table location when that is unset.  Each run takes a
fresh sub-folder, so nothing written earlier is touched.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession

# Settings every job in this package relies on.  Time windows are computed on
# epoch values and are zone independent; the zone only affects how timestamps
# print, and UTC keeps printed values equal to the stored instants.
RECOMMENDED_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.streaming.stateStore.providerClass":
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
    # Commit only the state changes of each micro-batch, not full snapshots.
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}

#: Target bytes of one shuffle partition after adaptive coalescing.
TARGET_PARTITION_BYTES = 256 * 1024 * 1024


def sizing_conf(input_bytes: int, cores: int,
                target_bytes: int = TARGET_PARTITION_BYTES) -> dict[str, str]:
    """Shuffle settings for an input of ``input_bytes`` on ``cores`` cores.

    The initial shuffle partition count is sized so each holds about
    ``target_bytes`` (and at least two waves of tasks); adaptive execution
    then coalesces small partitions and splits skewed ones at run time.  Scan
    splits use the same target.  Stateful streams keep the partition count of
    their first run, so size them before the first start.
    """
    partitions = max(2 * cores, -(-int(input_bytes) // target_bytes))
    return {
        "spark.sql.shuffle.partitions": str(partitions),
        "spark.sql.adaptive.coalescePartitions.initialPartitionNum": str(partitions),
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": str(target_bytes),
        "spark.sql.files.maxPartitionBytes": str(target_bytes),
    }


def apply_recommended_conf(spark: SparkSession) -> SparkSession:
    """Set the runtime settings above on a live session."""
    for key, value in RECOMMENDED_CONF.items():
        spark.conf.set(key, value)
    return spark


def shared_dir(spark: SparkSession) -> str:
    """The cluster's shared folder for checkpoints and job outputs, as the
    session configures it: ``spark.checkpoint.dir``, else the context's
    checkpoint folder, else the session's table location
    (``spark.sql.warehouse.dir``, where Spark writes managed tables)."""
    path = spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getCheckpointDir()
    if not path:
        path = spark.conf.get("spark.sql.warehouse.dir", None)
    if not path:
        raise RuntimeError("no shared folder is configured: set spark.checkpoint.dir")
    return path.rstrip("/")


def run_dir(spark: SparkSession, job: str) -> str:
    """A fresh folder for one run of ``job`` under the shared folder."""
    return f"{shared_dir(spark)}/tidemark/{job}/{uuid.uuid4().hex}"


def materialize(df: DataFrame, job: str) -> DataFrame:
    """Write an intermediate result once as Parquet under the shared folder
    and continue from the written table.

    Multi-pass jobs use this between passes: later passes read the table
    (columnar, pruned, with real statistics for the planner) instead of
    recomputing the earlier passes, and a lost executor costs a re-read, not a
    re-run of the lineage.
    """
    spark = df.sparkSession
    path = run_dir(spark, job)
    df.write.mode("errorifexists").parquet(path)
    return spark.read.parquet(path)
