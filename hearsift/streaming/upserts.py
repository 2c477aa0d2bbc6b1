"""Copy-on-write upserts that rewrite only the files affected by a batch."""

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame

from hearsift.operators.execution import checkpoint_eagerly
from hearsift.operators.joins import IdFilter, broadcast_if_small
from hearsift.schema import Table
from hearsift.tables import BIGINT
from hearsift.warehouse import Transaction


@dataclass(frozen=True)
class KeyedTable:
    """A table with one row per key. `combine` reduces any set of its rows to one per key.

    The table must be sorted by a non-null key column.
    """

    table: Table
    combine: Callable[[DataFrame], DataFrame]

    def upsert(self, transaction: Transaction, updates_df: DataFrame) -> None:
        batch = checkpoint_eagerly(self.combine(self.table.conform(updates_df)))

        def merge_batch(stored_df: DataFrame) -> DataFrame:
            return self.table.in_ranges(self.combine(stored_df.union(batch)))

        affected_files = transaction.files_with(
            self.table, lambda df: self._near(df, batch)
        )
        transaction.rewrite(self.table, affected_files, merge_batch)

    def _near(self, stored_df: DataFrame, batch: DataFrame) -> DataFrame:
        """Return the stored rows that match the batch on the leading key column."""
        key = self.table.order[0]
        if batch.schema[key].dataType == BIGINT:
            return IdFilter.of(batch, key).select(stored_df)
        return stored_df.join(broadcast_if_small(batch.select(key)), key, "left_semi")
