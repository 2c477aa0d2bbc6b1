"""Commands for feedback enrichment and model training."""

from argparse import ArgumentParser, Namespace
from datetime import date

from hearsift.cli.commands import DATABASE, TODAY, TRIGGERED_BY, CommandGroup, argument
from hearsift.enrichment import responses
from hearsift.enrichment.backlog import enrich_backlog
from hearsift.enrichment.hosted import ChatClient, build_hosted_model
from hearsift.enrichment.model import Model
from hearsift.enrichment.reprocessing import reprocess_outdated
from hearsift.enrichment.starter_terms import build_starter_terms
from hearsift.enrichment.word_list import WordListModel
from hearsift.functions.dates import utc_midnight
from hearsift.learning.model import LearnedModel, train_all
from hearsift.learning.targets import TARGETS
from hearsift.learning.training import train_and_evaluate
from hearsift.sources.parquet import read_parquet
from hearsift.tables import (
    CUE_TERMS,
    FIRST_VERSION,
    MODEL_RESPONSES,
    PROCESSED_FEEDBACK,
    RAW_FEEDBACK,
)
from hearsift.warehouse import Warehouse
from hearsift.warehouse.runs import logged_run
from hearsift.workflows import exports_to_trend, scheduled_refresh

commands = CommandGroup()

DROP_FOLDER = argument("folder", help="the drop folder")


def model_arguments(parser: ArgumentParser) -> None:
    parser.add_argument("--cue-terms", help="Parquet data with your own word list")
    model_group = parser.add_mutually_exclusive_group()
    model_group.add_argument(
        "--learned", help="label with the classifiers in this folder"
    )
    model_group.add_argument(
        "--hosted", nargs=2, metavar=("URL", "MODEL"), help="ask a hosted model"
    )
    parser.add_argument(
        "--key-variable", help="with --hosted: the variable that holds the API key"
    )


def resolve_model(warehouse: Warehouse, args: Namespace) -> Model:
    if args.hosted:
        return build_hosted_model(
            ChatClient(*args.hosted, key_variable=args.key_variable)
        )
    spark = warehouse.spark
    terms_path = args.cue_terms
    word_list = WordListModel(
        read_parquet(spark, terms_path, CUE_TERMS)
        if terms_path
        else build_starter_terms(spark)
    )
    return LearnedModel(spark, args.learned, word_list) if args.learned else word_list


@commands(
    model_arguments,
    argument(
        "--version", default=FIRST_VERSION, help="the processing version to record"
    ),
    TRIGGERED_BY,
)
def enrich(warehouse: Warehouse, args: Namespace) -> None:
    """Label all pending feedback."""
    with logged_run(warehouse, args.triggered_by):
        enrich_backlog(warehouse, resolve_model(warehouse, args), args.version)


@commands(argument("version"), model_arguments, TRIGGERED_BY)
def reprocess(warehouse: Warehouse, args: Namespace) -> None:
    """Reprocess feedback whose result does not match the given version."""
    with logged_run(warehouse, args.triggered_by):
        reprocess_outdated(warehouse, resolve_model(warehouse, args), args.version)


@commands(argument("path", help="Parquet data with the answers"), TRIGGERED_BY)
def store_responses(warehouse: Warehouse, args: Namespace) -> None:
    """Store responses from an external model."""
    with logged_run(warehouse, args.triggered_by):
        model_responses = read_parquet(warehouse.spark, args.path, MODEL_RESPONSES)
        responses.store_responses(warehouse, model_responses)


@commands(DROP_FOLDER, model_arguments, TRIGGERED_BY)
def run(warehouse: Warehouse, args: Namespace) -> None:
    """Load new exports, label them and show the latest weeks of the trend."""
    with logged_run(warehouse, args.triggered_by):
        trend = exports_to_trend(warehouse, args.folder, resolve_model(warehouse, args))
    trend.show(truncate=False)


@commands(DROP_FOLDER, model_arguments, TODAY, DATABASE, TRIGGERED_BY)
def refresh(warehouse: Warehouse, args: Namespace) -> None:
    """Load and label new feedback, then refresh the summary, alerts, views and dashboard data."""
    with logged_run(warehouse, args.triggered_by):
        model = resolve_model(warehouse, args)
        scheduled_refresh(warehouse, args.folder, args.today, model, args.database)


@commands(
    argument("folder", help="a new folder for the classifiers"),
    argument(
        "--test-from",
        type=date.fromisoformat,
        help="hold out what came from this day on",
    ),
)
def train(warehouse: Warehouse, args: Namespace) -> None:
    """Train sentiment, score and topic models on the stored results."""
    snapshot = warehouse.snapshot()
    feedback = snapshot.read(RAW_FEEDBACK)
    results = snapshot.read(PROCESSED_FEEDBACK)
    if args.test_from:
        cutoff = utc_midnight(args.test_from)
        for target in TARGETS:
            train_and_evaluate(feedback, results, target, cutoff, args.folder)
    else:
        train_all(feedback, results, args.folder)
