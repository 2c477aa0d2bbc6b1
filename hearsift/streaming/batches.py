"""Read feeds as streams, and apply each micro-batch to the warehouse exactly once."""

from collections.abc import Callable, Mapping
from typing import Any

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamReader, StreamingQuery

from hearsift.schema import Table
from hearsift.sources.filesystem import literal_path
from hearsift.warehouse import Transaction, Warehouse

# Arguments for `DataStreamWriter.trigger`.
Trigger = Mapping[str, Any]
AVAILABLE_NOW_TRIGGER: Trigger = {"availableNow": True}
PROCESSING_TIME_TRIGGER: Trigger = {"processingTime": "0 seconds"}

FILES_PER_BATCH = 10_000


def file_stream_reader(spark: SparkSession, files_per_batch: int) -> DataStreamReader:
    """Return a stream reader that recursively reads all files under a directory.

    By default Spark would treat `key=value` subdirectories as partitions, and would ignore a file
    that is moved in with a modification time over a week old.
    """
    return spark.readStream.options(
        recursiveFileLookup=True,
        maxFileAge="36500d",
        maxFilesPerTrigger=files_per_batch,
    )


def read_parquet_stream(
    spark: SparkSession, path: str, table: Table, files_per_batch: int = FILES_PER_BATCH
) -> DataFrame:
    """Stream the Parquet files that arrive anywhere under `path`, using the table's schema."""
    return (
        file_stream_reader(spark, files_per_batch)
        .schema(table.schema)
        .parquet(literal_path(path))
    )


def apply_exactly_once(
    stream_df: DataFrame,
    warehouse: Warehouse,
    name: str,
    apply_batch: Callable[[Transaction, DataFrame], Any],
    trigger: Trigger,
    on_commit: Callable[[Any], None] = lambda result: None,
) -> StreamingQuery:
    """Start a query that calls `apply_batch` on each micro-batch in a separate transaction.

    Spark replays the last batch if it stopped before checkpointing its completion. The batch id is
    committed atomically with the batch's changes, so replays are detected and skipped. The
    checkpoint is stored in the warehouse, under `name`, because the two must stay in sync.
    After each commit, `on_commit` is called with the return value of `apply_batch`.
    """
    bookmark_key = f"stream:{name}"

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        with warehouse.transaction() as transaction:
            last_batch_id = transaction.bookmarks.get(bookmark_key, -1)
            if batch_id < last_batch_id:
                raise RuntimeError(
                    f"the checkpoint of {name} is older than the warehouse's tables"
                )
            if batch_id == last_batch_id:
                return
            result = apply_batch(transaction, batch_df)
            transaction.bookmarks[bookmark_key] = batch_id
        on_commit(result)

    return (
        stream_df.writeStream.foreachBatch(process_batch)
        .option("checkpointLocation", f"{warehouse.location}/_streams/{name}")
        .trigger(**trigger)
        .start()
    )
