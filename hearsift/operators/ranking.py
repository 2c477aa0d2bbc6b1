"""Top-N selection and row numbering that avoid shuffling an entire group to one task."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from hearsift.functions.arithmetic import ColumnOrName
from hearsift.operators.execution import checkpoint_eagerly
from hearsift.operators.joins import broadcast_if_small


def top_n_per_group(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[ColumnOrName],
    n: int,
    rank_col: str,
) -> DataFrame:
    """Return the first `n` rows of each group, numbered from 1 in `rank_col`.

    For a small `n`, Spark applies the row number limit both before and after the shuffle, so a
    skewed group shuffles at most `n` rows per input partition.
    """
    window = Window.partitionBy(*keys).orderBy(*order_by)
    return df.withColumn(rank_col, F.row_number().over(window)).where(
        F.col(rank_col) <= n
    )


def first_per_key(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[ColumnOrName]
) -> DataFrame:
    """Deduplicate on `keys`, keeping the first row according to `order_by`."""
    return top_n_per_group(df, keys, order_by, 1, "_rank").drop("_rank")


def with_row_numbers(
    df: DataFrame,
    order_by: Sequence[ColumnOrName],
    output_col: str,
    within: Sequence[str] = (),
) -> DataFrame:
    """Add consecutive row numbers starting at 1, either globally or per `within` group.

    Rows are range partitioned, then sorted and numbered within each partition. Only the partition
    row counts are brought together, to compute each partition's offset. Range boundaries come from
    a sample, so the sorted rows are checkpointed to ensure that the counts and the row numbers use
    the same partitioning.
    """
    segment_key = F.struct(*within, F.spark_partition_id().alias("_range"))
    sorted_df = checkpoint_eagerly(
        df.repartitionByRange(*within, *order_by)
        .sortWithinPartitions(*within, *order_by)
        .withColumns({"_run": segment_key, "_place": F.monotonically_increasing_id()})
    )
    cumulative_window = Window.partitionBy(*(f"_run.{key}" for key in within)).orderBy(
        "_run._range"
    )
    offsets = (
        sorted_df.groupBy("_run")
        .agg(F.count("*").alias("size"), F.max("_place").alias("last"))
        .select(
            "_run",
            (F.sum("size").over(cumulative_window) - F.col("last")).alias("_offset"),
        )
    )
    # Without groups there is only one offset per shuffle partition, so broadcasting is safe.
    offsets = broadcast_if_small(offsets) if within else F.broadcast(offsets)
    row_number = F.col("_offset") + F.col("_place")
    return sorted_df.join(offsets, "_run").select(
        *df.columns, row_number.alias(output_col)
    )
