"""Schemas for the warehouse tables and their input feeds."""

from dataclasses import replace

from pyspark.sql.types import (
    ArrayType,
    BooleanType,
    DateType,
    DecimalType,
    LongType,
    StringType,
    TimestampType,
)

from hearsift.schema import Field, Table
from hearsift.vocabulary import RUN_STATUSES, SENTIMENTS, SEVERITIES, SOURCES, TOPICS

BIGINT = LongType()
BOOLEAN = BooleanType()
DATE = DateType()
STRING = StringType()
STRINGS = ArrayType(StringType())
TIMESTAMP = TimestampType()

NOW = "current_timestamp()"
FIRST_VERSION = "v1.0"

# One row per ingested feedback item.
RAW_FEEDBACK = Table(
    "raw_feedback",
    (
        Field("feedback_id", BIGINT, required=True),
        Field("source", STRING, required=True, max_length=50, allowed=SOURCES),
        Field("source_id", STRING, max_length=100),
        Field("raw_text", STRING, required=True),
        Field("rating", DecimalType(2, 1), bounds=(1, 5)),
        Field("author", STRING, max_length=200),
        Field("feedback_date", DATE),
        Field("product_name", STRING, max_length=300),
        Field("ingested_at", TIMESTAMP, required=True, default=NOW),
        Field("is_processed", BOOLEAN, required=True, default="false"),
    ),
    id_column="feedback_id",
    order=("feedback_id",),
)

# One row per model result for a feedback item.
PROCESSED_FEEDBACK = Table(
    "processed_feedback",
    (
        Field("processed_id", BIGINT, required=True),
        Field("feedback_id", BIGINT, required=True, references=RAW_FEEDBACK.name),
        Field("sentiment", STRING, required=True, max_length=20, allowed=SENTIMENTS),
        Field("sentiment_score", DecimalType(4, 3), bounds=(-1, 1)),
        Field("topic_label", STRING, required=True, max_length=100),
        Field("topic_confidence", DecimalType(4, 3), bounds=(0, 1)),
        Field("extracted_keywords", STRINGS),
        Field("summary_sentence", STRING),
        Field("ai_model_used", STRING, max_length=100),
        Field("processed_at", TIMESTAMP, required=True, default=NOW),
        Field(
            "processing_version", STRING, max_length=20, default=f"'{FIRST_VERSION}'"
        ),
    ),
    id_column="processed_id",
    order=("feedback_id", "processed_id"),
)

# New results are also validated against `TOPICS`; historical rows are exempt.
NEW_RESULTS = replace(
    PROCESSED_FEEDBACK,
    fields=tuple(
        replace(field, allowed=TOPICS) if field.name == "topic_label" else field
        for field in PROCESSED_FEEDBACK.fields
    ),
)

# One row per week and source; a null source marks the rollup across all sources.
WEEKLY_SUMMARY = Table(
    "weekly_summary",
    (
        Field("summary_id", BIGINT, required=True),
        Field("week_start", DATE, required=True),
        Field("source", STRING, max_length=50),
        Field("total_feedback", BIGINT, required=True, default="0"),
        Field("positive_count", BIGINT, required=True, default="0"),
        Field("neutral_count", BIGINT, required=True, default="0"),
        Field("negative_count", BIGINT, required=True, default="0"),
        Field("positive_pct", DecimalType(5, 2)),
        Field("negative_pct", DecimalType(5, 2)),
        Field("avg_sentiment_score", DecimalType(5, 3)),
        Field("top_topic", STRING, max_length=100),
        Field("top_topic_count", BIGINT),
        Field("computed_at", TIMESTAMP, required=True, default=NOW),
    ),
    id_column="summary_id",
    unique=("week_start", "source"),
)

# One row per week and topic with a volume spike.
TOPIC_SPIKE_ALERTS = Table(
    "topic_spike_alerts",
    (
        Field("alert_id", BIGINT, required=True),
        Field("detected_at", TIMESTAMP, required=True, default=NOW),
        Field("week_start", DATE, required=True),
        Field("topic_label", STRING, required=True, max_length=100),
        Field("current_count", BIGINT, required=True),
        Field("previous_count", BIGINT, required=True),
        Field("pct_change", DecimalType(18, 2), required=True),
        Field(
            "severity",
            STRING,
            required=True,
            default="'warning'",
            max_length=20,
            allowed=SEVERITIES,
        ),
        Field("is_acknowledged", BOOLEAN, required=True, default="false"),
    ),
    id_column="alert_id",
    unique=("week_start", "topic_label"),
)

# One row per run of a load or enrichment job.
RUN_LOG = Table(
    "run_log",
    (
        Field("run_id", BIGINT, required=True),
        Field("run_started_at", TIMESTAMP, required=True, default=NOW),
        Field("run_completed_at", TIMESTAMP),
        Field("rows_ingested", BIGINT, default="0"),
        Field("rows_processed", BIGINT, default="0"),
        Field("rows_failed", BIGINT, default="0"),
        Field(
            "status",
            STRING,
            required=True,
            default="'running'",
            max_length=20,
            allowed=RUN_STATUSES,
        ),
        Field("error_message", STRING),
        Field("triggered_by", STRING, max_length=50, default="'manual'"),
    ),
    id_column="run_id",
    order=("run_id",),
)

WAREHOUSE_TABLES = (
    RAW_FEEDBACK,
    PROCESSED_FEEDBACK,
    WEEKLY_SUMMARY,
    TOPIC_SPIKE_ALERTS,
    RUN_LOG,
)

# Tables that cannot be derived from others and so must be migrated to a new warehouse.
HISTORY_TABLES = (RAW_FEEDBACK, PROCESSED_FEEDBACK, RUN_LOG)

# One row per rejected record: its source file or feed, position, rejection reasons and content.
QUARANTINE = Table(
    "quarantine",
    (
        Field("origin", STRING, required=True),
        Field("position", BIGINT),
        Field("reasons", STRINGS, required=True),
        Field("content", STRING),
        Field("quarantined_at", TIMESTAMP, required=True, default=NOW),
    ),
    order=("origin", "position"),
)

# One row per load of an export file. Size and modification time identify the file version. If a
# row limit stopped the load early, `stopped_after` is the last record consumed.
LOADED_FILES = Table(
    "loaded_files",
    (
        Field("path", STRING, required=True),
        Field("size", BIGINT, required=True),
        Field("modified", BIGINT, required=True),
        Field("layout", STRING),
        Field("rows_inserted", BIGINT, required=True),
        Field("loaded_at", TIMESTAMP, required=True, default=NOW),
        Field("stopped_after", BIGINT),
    ),
    order=("path",),
)

# One row per archived export file.
EXPORT_FILES = Table(
    "export_files",
    (
        Field("file_path", STRING),
        Field("header_line", STRING),
        Field("copied_at", TIMESTAMP),
    ),
)

# Unparsed CSV records from archived exports; `record_id` gives the order within the file.
EXPORT_RECORDS = Table(
    "export_records",
    (
        Field("record_id", BIGINT),
        Field("file_path", STRING),
        Field("record_text", STRING),
    ),
)

# Unvalidated feedback rows from an upstream system; `stage_id` gives the arrival order.
STAGED_FEEDBACK = Table(
    "staged_feedback",
    (
        Field("stage_id", BIGINT),
        Field("source", STRING),
        Field("source_id", STRING),
        Field("raw_text", STRING),
        Field("rating", DecimalType(9, 3)),
        Field("author", STRING),
        Field("feedback_date", DATE),
        Field("product_name", STRING),
        Field("ingested_at", TIMESTAMP),
    ),
)

# Unvalidated responses from an external model. Delivery is at-least-once, so duplicates can occur.
MODEL_RESPONSES = Table(
    "model_responses",
    (
        Field("response_id", BIGINT),
        Field("feedback_id", BIGINT),
        Field("sentiment", STRING),
        Field("sentiment_score", DecimalType(9, 5)),
        Field("topic_label", STRING),
        Field("topic_confidence", DecimalType(9, 5)),
        Field("extracted_keywords", STRINGS),
        Field("summary_sentence", STRING),
        Field("ai_model_used", STRING),
        Field("responded_at", TIMESTAMP),
        Field("error_message", STRING),
    ),
)

# One row per request to delete a feedback item.
DELETE_REQUESTS = Table(
    "delete_requests",
    (
        Field("feedback_id", BIGINT),
        Field("requested_at", TIMESTAMP),
        Field("reason", STRING),
    ),
)

# One row per analyst acknowledgement of the alert for a week and topic.
ALERT_ACKS = Table(
    "alert_acks",
    (
        Field("week_start", DATE),
        Field("topic_label", STRING),
        Field("acknowledged_at", TIMESTAMP),
        Field("acknowledged_by", STRING),
    ),
)

# One row per feedback item collected and labelled by a branch.
BRANCH_FEEDBACK = Table(
    "branch_feedback",
    (
        Field("item_id", BIGINT),
        Field("source", STRING),
        Field("raw_text", STRING),
        Field("feedback_date", DATE),
        Field("ingested_at", TIMESTAMP),
        Field("topic_label", STRING),
    ),
)

# One row per help desk update on a support ticket; `resolved_at` is null while the ticket is open.
TICKET_OUTCOMES = Table(
    "ticket_outcomes",
    (
        Field("outcome_id", BIGINT),
        Field("feedback_id", BIGINT),
        Field("staff_priority", STRING),
        Field("opened_at", TIMESTAMP),
        Field("resolved_at", TIMESTAMP),
        Field("recorded_at", TIMESTAMP),
    ),
)

# The built-in model's lexicon; `kind` is positive, negative, stop or topic.
CUE_TERMS = Table(
    "cue_terms",
    (Field("term", STRING), Field("kind", STRING), Field("topic_label", STRING)),
)
