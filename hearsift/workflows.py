"""End-to-end pipelines."""

from datetime import date

from pyspark.sql import DataFrame

from hearsift.enrichment.backlog import enrich_backlog
from hearsift.enrichment.model import Model
from hearsift.enrichment.starter_terms import build_starter_terms
from hearsift.enrichment.word_list import WordListModel
from hearsift.functions.dates import utc_today
from hearsift.ingest.drop_folder import find_exports
from hearsift.ingest.exports import LoadOptions, load_exports
from hearsift.plans.views import weekly_sentiment_trend
from hearsift.snapshots.alerts import refresh_alerts
from hearsift.snapshots.live_views import define_live_views
from hearsift.snapshots.publishing import refresh_dashboard, read_stored_pairs
from hearsift.snapshots.weekly_summary import refresh_weekly_summary
from hearsift.warehouse import Snapshot, Warehouse
from hearsift.warehouse.runs import logged_run
from hearsift.warehouse.setup import initialize_warehouse

_INCREMENTAL_LOAD_OPTIONS = LoadOptions(quarantine_bad_records=True, resume=True)


def exports_to_trend(warehouse: Warehouse, drop_folder: str, model: Model) -> DataFrame:
    """Load new files from a drop folder, enrich the backlog and return the weekly trend.

    Creates the warehouse if needed, quarantines bad records and logs all steps as one run.
    Previously loaded files are skipped, so it is safe to run on a schedule.
    """
    initialize_warehouse(warehouse)
    with logged_run(warehouse):
        load_exports(warehouse, drop_folder, _INCREMENTAL_LOAD_OPTIONS)
        enrich_backlog(warehouse, model)
    return weekly_sentiment_trend(read_stored_pairs(warehouse.snapshot()))


def scheduled_refresh(
    warehouse: Warehouse,
    drop_folder: str,
    today: date | None = None,
    model: Model | None = None,
    database: str | None = None,
) -> Snapshot:
    """Ingest new data and refresh all reports.

    Loads any new files from the drop folder, enriches the backlog, and updates the weekly summary,
    the spike alerts and the live views in `database`. Writes the dashboard datasets to the
    warehouse's `dashboard` subdirectory and returns them. `model` defaults to the built-in word
    list. All steps are logged as one run, but each commits separately and later runs resume from
    those commits, so it is safe to rerun after an interruption.
    """
    initialize_warehouse(warehouse)
    with logged_run(warehouse):
        if any(find_exports(warehouse.spark, drop_folder)):
            load_exports(warehouse, drop_folder, _INCREMENTAL_LOAD_OPTIONS)
        enrich_backlog(
            warehouse, model or WordListModel(build_starter_terms(warehouse.spark))
        )
        refresh_weekly_summary(warehouse)
        refresh_alerts(warehouse)
        define_live_views(warehouse, today, database)
        return refresh_dashboard(
            warehouse, today or utc_today(), f"{warehouse.location}/dashboard"
        )
