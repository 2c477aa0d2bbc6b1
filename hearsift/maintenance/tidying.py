"""Restore the invariant that a processed item has one result and a pending item has none.

Both jobs compute their changes from a narrow projection and rewrite only the affected files.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hearsift.operators.joins import IdFilter, broadcast_if_small, salted_join
from hearsift.operators.rules import find_duplicate_keys
from hearsift.plans.common import result_counts
from hearsift.tables import PROCESSED_FEEDBACK, RAW_FEEDBACK
from hearsift.warehouse import Warehouse


def deduplicate_results(warehouse: Warehouse) -> DataFrame:
    """Keep only the latest result for each item, so that retries do not inflate reports.

    Returns the remaining rows, with the number of duplicates deleted per item in `results_dropped`.
    """
    with warehouse.transaction() as transaction:
        results = transaction.read(PROCESSED_FEEDBACK)
        latest_id = F.max(F.struct("processed_at", "processed_id"))[
            "processed_id"
        ].alias("latest_id")
        duplicate_keys = broadcast_if_small(
            find_duplicate_keys(results, ["feedback_id"], latest_id)
        )
        duplicates = salted_join(
            results, duplicate_keys, "feedback_id", spread_by="processed_id"
        )
        superseded_ids = IdFilter.of(
            duplicates.where("processed_id != latest_id"), "processed_id"
        )
        transaction.delete(PROCESSED_FEEDBACK, superseded_ids)
    latest_results = transaction.read(PROCESSED_FEEDBACK).join(
        duplicate_keys, "feedback_id", "left"
    )
    return latest_results.selectExpr(
        *results.columns, "coalesce(row_count - 1, 0) AS results_dropped"
    )


def reconcile_processed_flags(warehouse: Warehouse) -> DataFrame:
    """Set the stored `is_processed` flag to whether each item has a result.

    Returns the updated feedback, with the flag as readers previously saw it in `was_processed`.
    """
    with warehouse.transaction() as transaction:
        original_df = transaction.read(RAW_FEEDBACK)
        corrections = broadcast_if_small(
            transaction.read_stored(RAW_FEEDBACK)
            .join(
                result_counts(transaction.read(PROCESSED_FEEDBACK)),
                "feedback_id",
                "left",
            )
            .where("is_processed = (result_count IS NULL)")
            .selectExpr("feedback_id", "NOT is_processed AS corrected")
            .join(
                original_df.selectExpr("feedback_id", "is_processed AS earlier"),
                "feedback_id",
            )
        )

        def find_mismatched_rows(df: DataFrame) -> DataFrame:
            return df.join(corrections, "feedback_id", "left_semi")

        def apply_corrections(df: DataFrame) -> DataFrame:
            flag = F.coalesce("corrected", "is_processed")
            return df.join(corrections, "feedback_id", "left").withColumn(
                "is_processed", flag
            )

        if files := transaction.files_with(RAW_FEEDBACK, find_mismatched_rows):
            transaction.rewrite(RAW_FEEDBACK, files, apply_corrections)
            transaction.trust_stored_flags()
    updated_df = transaction.read(RAW_FEEDBACK).join(corrections, "feedback_id", "left")
    return updated_df.selectExpr(
        *original_df.columns, "coalesce(earlier, is_processed) AS was_processed"
    )
