"""The run log: one row per execution of a batch or streaming load or enrichment job.

The row is written with status `running` before work begins, so killed runs are still recorded.
"""

import logging
from collections.abc import Iterator
from contextlib import contextmanager
from contextvars import ContextVar
from dataclasses import dataclass, field
from datetime import datetime

from pyspark.sql import functions as F

from hearsift.functions.dates import utc_now
from hearsift.sources.parquet import create_local_df
from hearsift.tables import RUN_LOG
from hearsift.warehouse.store import ConcurrentWrite, Warehouse
from hearsift.warehouse.transaction import Transaction

log = logging.getLogger(__name__)

# All jobs share the run log, so concurrent writes may conflict and need to be retried.
_MAX_WRITE_ATTEMPTS = 8

# A stream may run for months, so notes beyond this limit go only to the application log.
_MAX_NOTES = 100


@dataclass
class Run:
    """A run in progress. `notes` are deduplicated and written to its `error_message` column.

    A job sets `has_failed` if none of its work succeeded, even though it hit no fatal error.
    """

    warehouse: Warehouse
    triggered_by: str
    started_at: datetime = field(default_factory=utc_now)
    rows_ingested: int = 0
    rows_processed: int = 0
    rows_failed: int = 0
    notes: list[str] = field(default_factory=list)
    has_failed: bool = False
    run_id: int | None = None
    _folder: str | None = None

    @classmethod
    def start(cls, warehouse: Warehouse, triggered_by: str) -> "Run":
        run = cls(warehouse, triggered_by)
        run._store("running")
        return run

    def note(self, message: str) -> None:
        log.warning(message)
        if message not in self.notes and len(self.notes) < _MAX_NOTES:
            self.notes.append(message)

    @contextmanager
    def ending(self) -> Iterator[None]:
        """End the run when the block exits, marking it failed if the block raises."""
        try:
            yield
        except BaseException as error:
            self.end(error)
            raise
        self.end()

    def end(self, error: BaseException | None = None) -> None:
        """Record the final status: failed if `error` or `has_failed` is set, otherwise success."""
        if error:
            self.notes.append(str(error) or type(error).__name__)
        status = "failed" if error or self.has_failed else "success"
        counts = (self.rows_ingested, self.rows_processed, self.rows_failed)
        log.info("%s: %d rows ingested, %d processed, %d failed", status, *counts)
        self._store(status)

    def _store(self, status: str) -> None:
        for attempts_left in reversed(range(_MAX_WRITE_ATTEMPTS)):
            try:
                with self.warehouse.transaction() as transaction:
                    run_id = self.run_id or transaction.last_id(RUN_LOG) + 1
                    folder = self._write_row(transaction, run_id, status)
            except ConcurrentWrite:
                if not attempts_left:
                    raise
            else:
                self.run_id, self._folder = run_id, folder
                return

    def _write_row(self, transaction: Transaction, run_id: int, status: str) -> str:
        """Upsert the run's row and return the folder it was written to."""
        row = {
            "run_id": run_id,
            "run_started_at": self.started_at,
            "run_completed_at": None if status == "running" else utc_now(),
            "rows_ingested": self.rows_ingested,
            "rows_processed": self.rows_processed,
            "rows_failed": self.rows_failed,
            "status": status,
            "error_message": "; ".join(self.notes) or None,
            "triggered_by": self.triggered_by,
        }
        # The previous row is the only one in its folder, unless the log has since been compacted.
        if self._folder and not transaction.withdraw(RUN_LOG, self._folder):
            is_this_run = F.col("run_id") == run_id
            files = transaction.files_with(RUN_LOG, lambda df: df.where(is_this_run))
            transaction.rewrite(RUN_LOG, files, lambda df: df.where(~is_this_run))
        run_df = create_local_df(transaction.spark, [row], RUN_LOG.schema)
        return transaction.append(RUN_LOG, run_df).folder


_current_run: ContextVar[Run | None] = ContextVar("current_run", default=None)


@contextmanager
def logged_run(warehouse: Warehouse, triggered_by: str = "manual") -> Iterator[Run]:
    """Log a block as a single run, marking it failed if the block raises.

    Jobs called inside the block add their counts to this run instead of logging their own.
    """
    parent_run = _current_run.get()
    if parent_run and parent_run.warehouse.location == warehouse.location:
        yield parent_run
        return
    run = Run.start(warehouse, triggered_by)
    token = _current_run.set(run)
    try:
        with run.ending():
            yield run
    finally:
        _current_run.reset(token)
