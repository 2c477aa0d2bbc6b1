"""Bookmarks for refreshing materialized reports incrementally.

Ids increase across commits, so the last id is a valid high-water mark as long as results are
append-only. A rewrite, such as a deletion, requires a full refresh.
"""

from typing import Any

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hearsift.operators.joins import IdFilter
from hearsift.plans.common import join_feedback_results
from hearsift.tables import PROCESSED_FEEDBACK, RAW_FEEDBACK
from hearsift.warehouse import Snapshot


def results_bookmark(snapshot: Snapshot) -> dict[str, Any]:
    """Return the bookmark a report saves after processing all results in a snapshot."""
    return {
        "history": _history_token(snapshot),
        "last_id": snapshot.last_id(PROCESSED_FEEDBACK),
    }


def new_results_predicate(
    snapshot: Snapshot, bookmark: dict[str, Any] | None
) -> Column | None:
    """Return a predicate for results added since `bookmark`, or None if it is absent or invalid."""
    if bookmark is None or bookmark["history"] != _history_token(snapshot):
        return None
    return F.col("processed_id") > bookmark["last_id"]


def read_new_pairs(snapshot: Snapshot, is_new: Column) -> DataFrame:
    """Join new results to their feedback, reading only feedback within their id ranges."""
    results_df = snapshot.read(PROCESSED_FEEDBACK).where(is_new)
    return join_feedback_results(
        IdFilter.of(results_df).narrow(snapshot.read_stored(RAW_FEEDBACK)), results_df
    )


def _history_token(snapshot: Snapshot) -> str:
    return f"{snapshot.location}#{snapshot.state(PROCESSED_FEEDBACK).rewrites}"
