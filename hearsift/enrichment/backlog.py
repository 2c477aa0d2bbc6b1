"""Find and enrich the backlog of pending feedback."""

from dataclasses import dataclass

from pyspark.sql import DataFrame, Observation
from pyspark.sql import functions as F

from hearsift.enrichment.model import Model
from hearsift.operators.joins import IdFilter, exclude_matching_keys
from hearsift.operators.ranking import with_row_numbers
from hearsift.operators.rules import (
    VIOLATIONS,
    row_violations,
    filter_valid,
    filter_invalid,
)
from hearsift.tables import FIRST_VERSION, NEW_RESULTS, PROCESSED_FEEDBACK, RAW_FEEDBACK
from hearsift.warehouse import Snapshot, Transaction, Warehouse, Written
from hearsift.warehouse.quarantine import quarantine
from hearsift.warehouse.runs import Run, logged_run

# Bookmark key for the high watermark: no item at or below that feedback_id is pending.
_BACKLOG_WATERMARK = "worked_off"


@dataclass(frozen=True)
class EnrichmentResult:
    """The stored results, and the rejected responses with their violations."""

    stored: Written
    failed: DataFrame
    failed_count: int
    example_failure: str | None = None

    def add_to(self, run: Run) -> None:
        """Add these counts to `run`, marking it failed if all its items so far have failed."""
        run.rows_processed += self.stored.count
        run.rows_failed += self.failed_count
        if self.failed_count:
            run.note(
                f"the model failed on {self.failed_count} items: {self.example_failure}"
            )
        if self.failed_count or self.stored.count:
            run.has_failed = not run.rows_processed


def get_backlog(feedback: DataFrame, results: DataFrame) -> DataFrame:
    """Return feedback that is not flagged as processed and has no result."""
    return exclude_matching_keys(
        feedback.where("NOT is_processed"), results, ["feedback_id"]
    )


def read_pending_feedback(snapshot: Snapshot) -> DataFrame:
    """Read the backlog incrementally, so cost scales with its size rather than the full history.

    Pending ids above the watermark are found using only narrow columns. Full rows are fetched
    afterwards, which avoids shuffling the text of items that already have a result.
    """
    feedback, results = map(snapshot.read_stored, (RAW_FEEDBACK, PROCESSED_FEEDBACK))
    watermark = snapshot.bookmarks.get(_BACKLOG_WATERMARK)
    if watermark and watermark["history"] == _backlog_invalidation_key(snapshot):
        is_above_watermark = F.col("feedback_id") > watermark["through"]
        feedback = feedback.where(is_above_watermark)
        results = results.where(is_above_watermark)
    return IdFilter.of(get_backlog(feedback, results)).select(feedback)


def build_work_queue(feedback: DataFrame, results: DataFrame) -> DataFrame:
    """Return the backlog with a `queue_position`, numbered oldest first."""
    pending = get_backlog(feedback, results).select(
        "feedback_id", "source", "ingested_at"
    )
    return with_row_numbers(pending, ["ingested_at", "feedback_id"], "queue_position")


def enrich_backlog(
    warehouse: Warehouse, model: Model, version: str = FIRST_VERSION
) -> EnrichmentResult:
    """Store one result for each pending item, and log the run.

    Items with a model error or an invalid response keep their queue position; if all items fail,
    the run is logged as failed. Results and processed flags are committed atomically, so rerunning
    after an interruption creates no duplicate results.
    """
    with logged_run(warehouse) as run:
        with warehouse.transaction() as transaction:
            enrichment = enrich(
                transaction, read_pending_feedback(transaction), model, version
            )
            # The last id is unknown for an attached feedback table, and not worth a scan.
            if (watermark_id := transaction.state(RAW_FEEDBACK).last_id) is not None:
                if enrichment.failed_count:
                    watermark_id = (
                        enrichment.failed.agg(F.min("feedback_id")).first()[0] - 1
                    )
                watermark = {
                    "history": _backlog_invalidation_key(transaction),
                    "through": watermark_id,
                }
                transaction.bookmarks[_BACKLOG_WATERMARK] = watermark
        enrichment.add_to(run)
    return enrichment


def _backlog_invalidation_key(snapshot: Snapshot) -> list[int]:
    """Return the table rewrite counts, which change whenever old items may be pending again."""
    return [
        snapshot.state(table).rewrites for table in (RAW_FEEDBACK, PROCESSED_FEEDBACK)
    ]


def enrich(
    transaction: Transaction, feedback: DataFrame, model: Model, version: str
) -> EnrichmentResult:
    """Run the model on `feedback`, append valid responses and idempotently quarantine the rest."""
    # Rebalance: pending rows span only a few files, and inference costs far more than a shuffle.
    texts = feedback.select("feedback_id", "raw_text").hint("rebalance", "feedback_id")
    responses = model.answer(texts).withColumns(
        {"ai_model_used": F.lit(model.name), "processing_version": F.lit(version)}
    )
    violations = F.when(F.isnotnull("error_message"), "model:error").otherwise(
        row_violations(NEW_RESULTS, responses.columns)
    )
    validated = responses.withColumn(VIOLATIONS, violations)

    # Count rejected rows during the write, so a run with none scans the responses only once.
    observation = Observation()
    observed = validated.observe(
        observation, F.expr(f"count_if({VIOLATIONS} != '') AS refused")
    )
    stored = transaction.append_results(filter_valid(observed))
    if not (rejected_count := observation.get["refused"]):
        return EnrichmentResult(stored, validated.limit(0), 0)
    rejected = filter_invalid(validated)
    quarantine(transaction, rejected, F.lit(model.name), "feedback_id", once=True)
    example_failure = rejected.select(F.coalesce("error_message", VIOLATIONS)).first()[
        0
    ]
    return EnrichmentResult(stored, rejected, rejected_count, example_failure)
