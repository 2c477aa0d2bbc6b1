"""Delete feedback and cascade the deletion to its results."""

from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hearsift.ingest.dedupe import ITEM_KEY
from hearsift.operators.execution import checkpoint_eagerly, run_in_parallel
from hearsift.operators.joins import IdFilter, skewed_lookup_join
from hearsift.operators.rules import find_duplicate_keys
from hearsift.plans.common import result_counts
from hearsift.tables import PROCESSED_FEEDBACK, RAW_FEEDBACK
from hearsift.warehouse import Transaction, Warehouse


def delete_feedback(warehouse: Warehouse, requests: DataFrame) -> None:
    """Delete the items whose feedback_id is in `requests`. Null and unknown ids are ignored.

    Only files containing matching rows are rewritten. The rows are deleted from the tables
    immediately, but stay on disk until `Warehouse.unused_paths` are removed. If a deletion runs
    concurrently with a job that writes results, the later one raises `ConcurrentWrite`, which
    prevents orphaned results.
    """
    with warehouse.transaction() as transaction:
        _delete_by_ids(transaction, IdFilter.of(requests))


def delete_duplicate_feedback(warehouse: Warehouse) -> DataFrame:
    """Deduplicate stored feedback, keeping the earliest ingested row of each item.

    Returns the deleted rows as given by `find_duplicate_feedback`, each with the number of results
    deleted with it.
    """
    with warehouse.transaction() as transaction:
        results = transaction.read(PROCESSED_FEEDBACK)
        duplicates = checkpoint_eagerly(
            find_duplicate_feedback(transaction.read(RAW_FEEDBACK))
        )
        _delete_by_ids(transaction, deleted_ids := IdFilter.of(duplicates))
    deleted_result_counts = result_counts(deleted_ids.select(results))
    return duplicates.join(deleted_result_counts, "feedback_id", "left").select(
        *duplicates.columns, F.zeroifnull("result_count").alias("results_deleted")
    )


def find_duplicate_feedback(feedback: DataFrame) -> DataFrame:
    """Return all but each item's earliest ingested row, with that row's id as `kept_feedback_id`."""
    item_key = F.concat_ws(":", F.octet_length("source"), *ITEM_KEY)
    keyed_df = feedback.where("source_id IS NOT NULL").withColumn("item", item_key)
    earliest_id = F.min(F.struct("ingested_at", "feedback_id"))["feedback_id"].alias(
        "kept_feedback_id"
    )
    duplicate_keys = find_duplicate_keys(keyed_df, ["item"], earliest_id)
    return (
        skewed_lookup_join(keyed_df, duplicate_keys, "item", spread_by="feedback_id")
        .where("feedback_id != kept_feedback_id")
        .select("feedback_id", *ITEM_KEY, "kept_feedback_id")
    )


def _delete_by_ids(transaction: Transaction, ids: IdFilter) -> None:
    if ids.count:
        tables = (RAW_FEEDBACK, PROCESSED_FEEDBACK)
        # A concurrent job may be writing a result for an item that does not have one yet.
        transaction.claim(PROCESSED_FEEDBACK)
        run_in_parallel(
            transaction.spark,
            *(partial(transaction.delete, table, ids) for table in tables),
        )
