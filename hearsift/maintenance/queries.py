"""Run the maintenance jobs against a shallow clone of a data directory's tables."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hearsift.maintenance.deletion import delete_feedback, delete_duplicate_feedback
from hearsift.maintenance.tidying import reconcile_processed_flags, deduplicate_results
from hearsift.plans.common import result_counts
from hearsift.tables import DELETE_REQUESTS, PROCESSED_FEEDBACK, RAW_FEEDBACK
from hearsift.warehouse.data_folders import read_table, shallow_clone


def cascade_delete(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply the delete requests and return the remaining items with their result counts."""
    warehouse = shallow_clone(spark, data_dir, RAW_FEEDBACK, PROCESSED_FEEDBACK)
    delete_feedback(warehouse, read_table(spark, data_dir, DELETE_REQUESTS))
    snapshot = warehouse.snapshot()
    return (
        snapshot.read(RAW_FEEDBACK)
        .join(result_counts(snapshot.read(PROCESSED_FEEDBACK)), "feedback_id", "left")
        .select(
            "feedback_id", "source", F.zeroifnull("result_count").alias("result_count")
        )
    )


def dedupe_stored_feedback(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate stored feedback and return the deleted rows."""
    return delete_duplicate_feedback(
        shallow_clone(spark, data_dir, RAW_FEEDBACK, PROCESSED_FEEDBACK)
    )


def keep_latest_result(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate the results and return the latest one for each item."""
    latest_results = deduplicate_results(
        shallow_clone(spark, data_dir, PROCESSED_FEEDBACK)
    )
    return latest_results.select(
        "feedback_id", *latest_results.drop("feedback_id").columns
    )


def mark_processed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile the processed flags and return each item's flag before and after."""
    warehouse = shallow_clone(spark, data_dir, RAW_FEEDBACK, PROCESSED_FEEDBACK)
    return reconcile_processed_flags(warehouse).select(
        "feedback_id", "was_processed", "is_processed"
    )
