"""Record each execution of a streaming query as one run in the run log."""

from collections.abc import Callable
from concurrent.futures import Future, wait
from threading import Thread
from typing import Any

from pyspark.sql.streaming import StreamingQuery

from hearsift.warehouse.runs import Run

POLL_SECONDS = 10


class LoggedStream:
    """A `StreamingQuery` wrapper that ends `run` when the query terminates for any reason.

    `poll` is called before the query starts and then every `POLL_SECONDS`. If it raises, the query
    is stopped and fails with that error.
    """

    def __init__(
        self,
        run: Run,
        start: Callable[[], StreamingQuery],
        poll: Callable[[], None] = lambda: None,
    ):
        self._poll, self._logged = poll, Future()
        try:
            poll()
            self._query = start()
        except BaseException as error:
            run.end(error)
            raise
        Thread(target=self._supervise, args=[run], daemon=True).start()

    def awaitTermination(self, timeout: float | None = None) -> bool:
        """Wait until the query has terminated and its run is logged. Raise if it failed."""
        if not wait([self._logged], timeout).done:
            return False
        self._logged.result()
        return True

    def processAllAvailable(self) -> None:
        self._poll()
        self._query.processAllAvailable()

    def stop(self) -> None:
        self._query.stop()
        wait([self._logged])

    def __getattr__(self, name: str) -> Any:
        return getattr(self._query, name)

    def _supervise(self, run: Run) -> None:
        try:
            with run.ending():
                try:
                    while not self._query.awaitTermination(POLL_SECONDS):
                        self._poll()
                finally:
                    self._query.stop()
        except Exception as error:
            self._logged.set_exception(error)
        else:
            self._logged.set_result(None)
