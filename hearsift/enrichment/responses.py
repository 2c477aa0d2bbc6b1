"""Validate and store responses from an external model."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hearsift.operators.execution import cached
from hearsift.operators.joins import IdFilter, exclude_matching_keys
from hearsift.operators.ranking import first_per_key
from hearsift.operators.rules import filter_valid, filter_invalid, with_violations
from hearsift.tables import (
    MODEL_RESPONSES,
    NEW_RESULTS,
    PROCESSED_FEEDBACK,
    RAW_FEEDBACK,
)
from hearsift.warehouse import Transaction, Warehouse
from hearsift.warehouse.quarantine import quarantine
from hearsift.warehouse.runs import logged_run

_FEEDBACK_KEY = ["feedback_id"]


def store_responses(warehouse: Warehouse, responses: DataFrame) -> DataFrame:
    """Store the earliest valid response for each item that has no result, and log the run.

    Invalid responses are quarantined. Returns the new results, each with its `response_id`.
    """
    with logged_run(warehouse) as run:
        feedback_ids = IdFilter.of(responses)
        with (
            warehouse.transaction() as transaction,
            cached(
                validate_responses(transaction, responses, feedback_ids)
            ) as validated,
        ):
            rejected_count = quarantine_responses(transaction, validated)
            earliest = first_per_key(
                filter_valid(validated), _FEEDBACK_KEY, ["responded_at", "response_id"]
            )
            existing_results = feedback_ids.narrow(transaction.read(PROCESSED_FEEDBACK))
            new_results = exclude_matching_keys(
                earliest, existing_results, _FEEDBACK_KEY
            )
            stored = transaction.append_results(new_results, keep=["response_id"])
        run.rows_processed += stored.count
        run.rows_failed += rejected_count
    return stored.rows


def validate_responses(
    transaction: Transaction, responses: DataFrame, feedback_ids: IdFilter
) -> DataFrame:
    """Add violations to the responses for `feedback_ids`, including feedback foreign key checks."""
    feedback = feedback_ids.narrow(transaction.read_stored(RAW_FEEDBACK))
    return with_violations(responses, NEW_RESULTS, {RAW_FEEDBACK.name: feedback})


def quarantine_responses(transaction: Transaction, validated: DataFrame) -> int:
    """Quarantine invalid responses, deduplicating repeat deliveries by `response_id`."""
    rejected = filter_invalid(validated).dropDuplicates(["response_id"])
    return quarantine(
        transaction, rejected, F.lit(MODEL_RESPONSES.name), "response_id", once=True
    )
