"""Migrate stored results to a new processing version."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hearsift.enrichment.backlog import enrich
from hearsift.enrichment.model import Model
from hearsift.operators.joins import IdFilter, exclude_matching_keys
from hearsift.plans.common import latest_results
from hearsift.tables import PROCESSED_FEEDBACK, RAW_FEEDBACK
from hearsift.warehouse import Warehouse
from hearsift.warehouse.runs import logged_run


def reprocess_outdated(warehouse: Warehouse, model: Model, version: str) -> DataFrame:
    """Reprocess feedback so each processed item has one result at `version`, and log the run.

    An item keeps its latest result if that is already at `version`; otherwise a new result replaces
    all its existing ones. If reprocessing fails, e.g. on a model error, the latest result is kept.
    Only files containing superseded results are rewritten. Returns the updated table, with
    `reprocessed` set on the new rows.
    """
    is_current = F.col("processing_version").eqNullSafe(version)
    with logged_run(warehouse) as run:
        with warehouse.transaction() as transaction:
            existing = transaction.read(PROCESSED_FEEDBACK)
            last_existing_id = transaction.last_id(PROCESSED_FEEDBACK)
            latest = latest_results(existing)
            outdated_ids = IdFilter.of(latest.where(~is_current))
            feedback = outdated_ids.select(transaction.read_stored(RAW_FEEDBACK))
            enrichment = enrich(transaction, feedback, model, version)

            retained = exclude_matching_keys(
                latest, enrichment.stored.rows, ["feedback_id"]
            )
            superseded = exclude_matching_keys(existing, retained, ["processed_id"])
            transaction.delete(
                PROCESSED_FEEDBACK, IdFilter.of(superseded, "processed_id")
            )
        enrichment.add_to(run)
    is_new = F.col("processed_id") > last_existing_id
    return transaction.read(PROCESSED_FEEDBACK).withColumn("reprocessed", is_new)
