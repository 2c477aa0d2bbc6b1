"""Watch the drop folder and load exports as they arrive."""

import hashlib
import json
from contextlib import suppress
from dataclasses import asdict, replace
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hearsift.enrichment.backlog import EnrichmentResult, enrich
from hearsift.enrichment.model import Model
from hearsift.ingest.drop_folder import find_exports, unfinished
from hearsift.ingest.exports import LoadOptions, load_files
from hearsift.ingest.reports import LoadReport
from hearsift.sources.filesystem import FileInfo, FileSystem, literal_path
from hearsift.streaming.batches import (
    AVAILABLE_NOW_TRIGGER,
    Trigger,
    apply_exactly_once,
    file_stream_reader,
)
from hearsift.streaming.logged import LoggedStream
from hearsift.tables import FIRST_VERSION
from hearsift.warehouse import Transaction, Warehouse
from hearsift.warehouse.runs import Run

_FILE_SCHEMA = "path string, modificationTime timestamp, length bigint, content binary"
_NOTIFICATION_SCHEMA = "path string, size bigint, modified bigint"


def watch_drop_folder(
    warehouse: Warehouse,
    folder: str,
    options: LoadOptions = LoadOptions(),
    trigger: Trigger = AVAILABLE_NOW_TRIGGER,
    model: Model | None = None,
    triggered_by: str = "manual",
) -> LoggedStream:
    """Load each new top-level `.csv` file in `folder` exactly once, quarantining bad records.

    The stream emits only file metadata. Each micro-batch of files goes through the batch loader,
    so every file is parsed with its own header and layout, and large files are read in parallel.
    Files already fully loaded by a batch job are skipped. Files must appear atomically: upload
    with a different extension, then rename. If `model` is given, new feedback is committed
    together with its enrichment results.
    """
    spark, options = warehouse.spark, replace(options, quarantine_bad_records=True)
    folder = FileSystem(spark, folder).qualify(folder)
    notices = f"{warehouse.location}/_streams/drop_folder_notices"
    run = Run.start(warehouse, triggered_by)

    def process_batch(
        transaction: Transaction, batch: DataFrame
    ) -> list[LoadReport | EnrichmentResult]:
        discovered = sorted({FileInfo(*row) for row in batch.collect()})
        files, _ = unfinished(
            transaction, [file for file in discovered if file.folder == folder]
        )
        if not files:
            return []
        report = load_files(transaction, files, options)
        if not model:
            return [report]
        return [report, enrich(transaction, report.inserted(), model, FIRST_VERSION)]

    def record_metrics(results: list[LoadReport | EnrichmentResult]) -> None:
        for result in results:
            result.add_to(run)

    def start_query():
        new_files_df = _stream_new_files(
            spark, folder, notices, options.files_per_commit
        )
        return apply_exactly_once(
            new_files_df,
            warehouse,
            "drop_folder",
            process_batch,
            trigger,
            record_metrics,
        )

    return LoggedStream(
        run, start_query, partial(_write_file_notifications, spark, folder, notices)
    )


def _stream_new_files(
    spark: SparkSession, folder: str, notices: str, files_per_batch: int
) -> DataFrame:
    """Return a stream with the path, size and modification time of each new export."""
    listed_df = file_stream_reader(spark, files_per_batch).load(
        literal_path(folder), "binaryFile", _FILE_SCHEMA, pathGlobFilter="*.csv"
    )
    notifications_df = file_stream_reader(spark, files_per_batch).load(
        literal_path(notices), "json", _NOTIFICATION_SCHEMA, pathGlobFilter="*.json"
    )
    return notifications_df.union(
        listed_df.select("path", "length", F.unix_millis("modificationTime"))
    )


def _write_file_notifications(spark: SparkSession, folder: str, notices: str) -> None:
    """Write a notification for each export whose name Spark's file source treats as hidden."""
    file_system = FileSystem(spark, notices)
    file_system.make_folder(notices)
    for file in find_exports(spark, folder)[0]:
        payload = json.dumps(asdict(file))
        path = f"{notices}/{hashlib.sha256(payload.encode()).hexdigest()}.json"
        if file.is_hidden and not file_system.exists(path):
            with suppress(FileExistsError):
                file_system.create_text(path, payload)
