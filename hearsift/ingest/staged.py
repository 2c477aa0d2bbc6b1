"""Load rows staged by an upstream system."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hearsift.ingest.dedupe import new_items
from hearsift.operators.execution import run_in_parallel
from hearsift.operators.rules import filter_valid, filter_invalid, with_violations
from hearsift.tables import RAW_FEEDBACK, STAGED_FEEDBACK
from hearsift.warehouse import Warehouse
from hearsift.warehouse.quarantine import quarantine
from hearsift.warehouse.runs import logged_run


def load_staged(warehouse: Warehouse, staged: DataFrame) -> DataFrame:
    """Append valid staged rows that are not already stored, and quarantine invalid rows.

    Deduplication keeps the row with the lowest stage_id for each item. Returns the appended rows,
    each with its stage_id.
    """
    validated = with_violations(staged, RAW_FEEDBACK)
    origin = F.lit(STAGED_FEEDBACK.name)
    with logged_run(warehouse) as run:
        with warehouse.transaction() as transaction:
            existing = transaction.read(RAW_FEEDBACK)
            new_rows = new_items(
                filter_valid(validated), existing, ["stage_id"], staged.count()
            )
            inserted, quarantined_count = run_in_parallel(
                warehouse.spark,
                lambda: transaction.append(RAW_FEEDBACK, new_rows, keep=["stage_id"]),
                lambda: quarantine(
                    transaction, filter_invalid(validated), origin, "stage_id"
                ),
            )
        run.rows_ingested += inserted.count
        run.rows_failed += quarantined_count
    return inserted.rows.select("stage_id", *RAW_FEEDBACK.columns)
