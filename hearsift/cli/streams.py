"""File streaming commands. Each processes the available data and exits unless `--every` is set."""

from argparse import Namespace

from hearsift.cli.commands import TRIGGERED_BY, CommandGroup, argument
from hearsift.cli.labelling import DROP_FOLDER, resolve_model, model_arguments
from hearsift.cli.loading import LAYOUTS
from hearsift.ingest.exports import LoadOptions
from hearsift.streaming.batches import AVAILABLE_NOW_TRIGGER, read_parquet_stream
from hearsift.streaming.enrichment import enrich_feedback_stream, track_latest_responses
from hearsift.streaming.exports import watch_drop_folder
from hearsift.streaming.reports import (
    track_keyword_counts,
    track_topic_changes,
    track_weekly_trend,
)
from hearsift.tables import MODEL_RESPONSES, PROCESSED_FEEDBACK, RAW_FEEDBACK
from hearsift.warehouse import Warehouse

commands = CommandGroup()

TRIGGER_INTERVAL = argument(
    "--every",
    dest="trigger",
    type=lambda interval: {"processingTime": interval},
    default=AVAILABLE_NOW_TRIGGER,
    metavar="INTERVAL",
    help="keep going at this interval, such as '1 minute'",
)
FEEDBACK_FEED = argument(
    "feedback", help="the folder in which feedback arrives as Parquet"
)
RESULTS_FEED = argument("results", help="the folder in which results arrive as Parquet")


@commands(DROP_FOLDER, LAYOUTS, TRIGGER_INTERVAL, TRIGGERED_BY)
def watch(warehouse: Warehouse, args: Namespace) -> None:
    """Incrementally load new exports from a drop folder."""
    kwargs = {"trigger": args.trigger, "triggered_by": args.triggered_by}
    options = LoadOptions(args.layouts)
    watch_drop_folder(warehouse, args.folder, options, **kwargs).awaitTermination()


@commands(FEEDBACK_FEED, model_arguments, TRIGGER_INTERVAL, TRIGGERED_BY)
def enrich_feed(warehouse: Warehouse, args: Namespace) -> None:
    """Label feedback as it arrives."""
    feedback = read_parquet_stream(warehouse.spark, args.feedback, RAW_FEEDBACK)
    model = resolve_model(warehouse, args)
    kwargs = {"trigger": args.trigger, "triggered_by": args.triggered_by}
    enrich_feedback_stream(warehouse, feedback, model, **kwargs).awaitTermination()


@commands(
    argument("responses", help="the folder in which answers arrive as Parquet"),
    TRIGGER_INTERVAL,
)
def track_responses(warehouse: Warehouse, args: Namespace) -> None:
    """Track the latest valid model response for each item."""
    responses = read_parquet_stream(warehouse.spark, args.responses, MODEL_RESPONSES)
    track_latest_responses(warehouse, responses, args.trigger).awaitTermination()


@commands(FEEDBACK_FEED, RESULTS_FEED, TRIGGER_INTERVAL)
def track_trend(warehouse: Warehouse, args: Namespace) -> None:
    """Incrementally update the weekly sentiment trend."""
    feedback = read_parquet_stream(warehouse.spark, args.feedback, RAW_FEEDBACK)
    results = read_parquet_stream(warehouse.spark, args.results, PROCESSED_FEEDBACK)
    track_weekly_trend(warehouse, feedback, results, args.trigger).awaitTermination()


@commands(RESULTS_FEED, TRIGGER_INTERVAL)
def track_topics(warehouse: Warehouse, args: Namespace) -> None:
    """Incrementally update each topic's week-on-week change."""
    results = read_parquet_stream(warehouse.spark, args.results, PROCESSED_FEEDBACK)
    track_topic_changes(warehouse, results, args.trigger).awaitTermination()


@commands(RESULTS_FEED, TRIGGER_INTERVAL)
def track_keywords(warehouse: Warehouse, args: Namespace) -> None:
    """Incrementally update the keyword counts."""
    results = read_parquet_stream(warehouse.spark, args.results, PROCESSED_FEEDBACK)
    track_keyword_counts(warehouse, results, args.trigger).awaitTermination()
