"""Streaming feedback enrichment and model response ingestion."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import DecimalType

from hearsift.enrichment.backlog import EnrichmentResult, get_backlog, enrich
from hearsift.enrichment.model import Model
from hearsift.enrichment.responses import validate_responses, quarantine_responses
from hearsift.operators.execution import cached
from hearsift.operators.joins import IdFilter
from hearsift.operators.ranking import first_per_key
from hearsift.operators.rules import filter_valid
from hearsift.schema import Field, Table
from hearsift.streaming.batches import (
    AVAILABLE_NOW_TRIGGER,
    Trigger,
    apply_exactly_once,
)
from hearsift.streaming.logged import LoggedStream
from hearsift.streaming.upserts import KeyedTable
from hearsift.tables import (
    BIGINT,
    FIRST_VERSION,
    PROCESSED_FEEDBACK,
    RAW_FEEDBACK,
    STRING,
    TIMESTAMP,
)
from hearsift.warehouse import Transaction, Warehouse
from hearsift.warehouse.runs import Run


def _latest_response_per_item(responses: DataFrame) -> DataFrame:
    newest_first = [F.desc("responded_at"), F.desc("response_id")]
    return first_per_key(responses, ["feedback_id"], newest_first)


LATEST_RESPONSES = KeyedTable(
    Table(
        "latest_responses",
        (
            Field("feedback_id", BIGINT),
            Field("response_id", BIGINT),
            Field("sentiment", STRING),
            Field("sentiment_score", DecimalType(4, 3)),
            Field("topic_label", STRING),
            Field("topic_confidence", DecimalType(4, 3)),
            Field("ai_model_used", STRING),
            Field("responded_at", TIMESTAMP),
        ),
        order=("feedback_id",),
    ),
    _latest_response_per_item,
)


def enrich_feedback_stream(
    warehouse: Warehouse,
    feedback: DataFrame,
    model: Model,
    version: str = FIRST_VERSION,
    trigger: Trigger = AVAILABLE_NOW_TRIGGER,
    triggered_by: str = "manual",
) -> LoggedStream:
    """Write one result per unprocessed item in a stream of stored feedback, and log the run.

    Redelivered items are deduplicated within and across micro-batches. If the warehouse also
    stores the feedback, items that have been deleted from it are skipped.
    """
    input_df = feedback.select("feedback_id", "raw_text", "ingested_at", "is_processed")
    unprocessed_df = input_df.where("NOT is_processed")
    run = Run.start(warehouse, triggered_by)

    def process_batch(transaction: Transaction, batch: DataFrame) -> EnrichmentResult:
        id_filter = IdFilter.of(batch)
        backlog_df = get_backlog(
            batch, id_filter.narrow(transaction.read(PROCESSED_FEEDBACK))
        )
        deduped_df = first_per_key(backlog_df, ["feedback_id"], ["ingested_at"])
        if transaction.paths(RAW_FEEDBACK):
            stored_df = id_filter.narrow(transaction.read_stored(RAW_FEEDBACK))
            deduped_df = deduped_df.join(stored_df, "feedback_id", "left_semi")
        return enrich(transaction, deduped_df, model, version)

    def start_query() -> StreamingQuery:
        return apply_exactly_once(
            unprocessed_df,
            warehouse,
            "enrichment",
            process_batch,
            trigger,
            lambda result: result.add_to(run),
        )

    return LoggedStream(run, start_query)


def track_latest_responses(
    warehouse: Warehouse, responses: DataFrame, trigger: Trigger = AVAILABLE_NOW_TRIGGER
) -> StreamingQuery:
    """Upsert each item's latest valid response into `LATEST_RESPONSES`; quarantine invalid ones."""

    def process_batch(transaction: Transaction, batch: DataFrame) -> None:
        with cached(
            validate_responses(transaction, batch, IdFilter.of(batch))
        ) as validated_df:
            LATEST_RESPONSES.upsert(transaction, filter_valid(validated_df))
            quarantine_responses(transaction, validated_df)

    return apply_exactly_once(
        responses, warehouse, "latest_responses", process_batch, trigger
    )
