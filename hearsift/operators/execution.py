"""Utilities for checkpointing, caching, partitioning and running Spark actions."""

import tempfile
import uuid
from collections.abc import Callable, Iterator
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from typing import Any

from pyspark import inheritable_thread_target
from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F


def get_checkpoint_dir(spark: SparkSession) -> str:
    """Return the shared checkpoint directory, setting it on the SparkContext if needed.

    Uses `spark.checkpoint.dir`, then the context's checkpoint directory. If neither is set, a local
    session falls back to a temporary directory and any other session raises `RuntimeError`.
    """
    sc = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    )
    if not checkpoint_dir:
        if sc.master.partition("[")[0] != "local":
            raise RuntimeError(
                "set spark.checkpoint.dir to a folder that all executors share"
            )
        checkpoint_dir = tempfile.mkdtemp(prefix="hearsift-")
    if not sc.getCheckpointDir():
        sc.setCheckpointDir(checkpoint_dir)
    return checkpoint_dir.rstrip("/")


def new_scratch_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique path under the checkpoint directory."""
    return f"{get_checkpoint_dir(spark)}/{prefix}-{uuid.uuid4().hex}"


def checkpoint_eagerly(rows: DataFrame) -> DataFrame:
    """Eagerly checkpoint `rows` to shared storage so the data survives executor loss."""
    get_checkpoint_dir(rows.sparkSession)
    return rows.checkpoint()


def checkpoint_with_metric(rows: DataFrame, metric: Column) -> tuple[DataFrame, Any]:
    """Checkpoint `rows` and compute an aggregate metric in the same pass."""
    observation = Observation()
    return (
        checkpoint_eagerly(rows.observe(observation, metric.alias("figure"))),
        observation.get["figure"],
    )


@contextmanager
def cached(rows: DataFrame) -> Iterator[DataFrame]:
    """Cache a DataFrame for the duration of a `with` block.

    The DataFrame must be deterministic, because lost partitions are recomputed.
    """
    rows.persist()
    try:
        yield rows
    finally:
        rows.unpersist()


def target_partition_count(spark: SparkSession) -> int:
    """Return a partition count that uses all cores and is at least the initial shuffle count."""
    config_keys = (
        "shuffle.partitions",
        "adaptive.coalescePartitions.initialPartitionNum",
    )
    configured_counts = [
        int(spark.conf.get(f"spark.sql.{key}") or 0) for key in config_keys
    ]
    return max(4 * spark.sparkContext.defaultParallelism, *configured_counts)


def estimate_size_bytes(rows: DataFrame) -> int:
    """Return the optimizer's size estimate. This runs no job and is not a guaranteed bound."""
    return int(str(rows._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()))


def repartition_if_small(scan_df: DataFrame, key: str) -> DataFrame:
    """Repartition a plain scan by `key` if it has fewer partitions than the cluster has cores.

    Use this before expensive per-row work. Large scans have enough partitions and are not shuffled.
    """
    num_cores = scan_df.sparkSession.sparkContext.defaultParallelism
    return (
        scan_df.repartition(num_cores, key)
        if scan_df.rdd.getNumPartitions() < num_cores
        else scan_df
    )


def with_columns_once(rows: DataFrame, **columns: Column) -> DataFrame:
    """Add expensive columns, evaluating each only once per row.

    With `withColumns`, the optimizer inlines a column's expression into every filter that uses it.
    Wrapping the expressions in a generator prevents this.
    """
    columns_struct = F.struct(*(expr.alias(name) for name, expr in columns.items()))
    return rows.select("*", F.inline(F.array(columns_struct)))


def run_in_parallel(spark: SparkSession, *actions: Callable[[], Any]) -> list[Any]:
    """Run independent Spark actions concurrently and return their results in input order."""
    with ThreadPoolExecutor(max_workers=max(len(actions), 1)) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(action)) for action in actions
        ]
        return [future.result() for future in futures]
