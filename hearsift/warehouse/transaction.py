"""Transactional write operations on the warehouse."""

import uuid
from collections.abc import Callable, Sequence
from dataclasses import dataclass, replace
from itertools import takewhile
from typing import Any

from pyspark.sql import DataFrame, Observation
from pyspark.sql import functions as F

from hearsift.operators.execution import target_partition_count
from hearsift.operators.joins import IdFilter
from hearsift.schema import Table
from hearsift.sources.filesystem import FileInfo, FileSystem
from hearsift.tables import PROCESSED_FEEDBACK, RAW_FEEDBACK
from hearsift.warehouse.snapshot import FLAGS_WATERMARK_KEY, Snapshot, TableState

MAX_ROWS_PER_FILE = 5_000_000


@dataclass(frozen=True)
class Written:
    """The result of a write, with its rows read back from the output directory."""

    rows: DataFrame
    count: int
    folder: str
    first_id: int | None


class Transaction(Snapshot):
    """Changes to multiple tables that are committed atomically.

    Reads see the transaction's own changes. Different tables may be written from different threads.
    """

    def create(self, table: Table) -> None:
        """Create the table if it does not exist."""
        self.tables[table.name] = self.state(table)

    def attach(self, table: Table, *paths: str) -> None:
        """Register existing Parquet data as a table's contents. It is never copied or modified."""
        warehouse_fs = FileSystem(self.spark, self.location)
        qualified = [warehouse_fs.beside(path).qualify(path) for path in paths]
        self._update(
            table,
            paths=qualified,
            last_id=None,
            rewrites=self.state(table).rewrites + 1,
        )

    def claim(self, table: Table) -> None:
        """Mark the table as written so that this transaction conflicts with concurrent writers."""
        self._update(table, claims=self.state(table).claims + 1)

    def last_id(self, table: Table) -> int:
        if self.state(table).last_id is None:
            self._update(table, last_id=super().last_id(table))
        return self.state(table).last_id

    def append(
        self, table: Table, rows: DataFrame, keep: Sequence[str] = ()
    ) -> Written:
        """Append rows, filling in defaults and generating ids if the id column is missing.

        Extra columns named in `keep` are stored with the table's columns and included in the
        result, so a job can report the source of each new row.
        """
        last_id = self.last_id(table)
        result = self._write(table, rows, keep)
        # Incremental readers would miss rows with explicit ids at or below their high-water mark.
        if result.first_id is not None and result.first_id <= last_id:
            self._update(table, rewrites=self.state(table).rewrites + 1)
        return result

    def append_results(self, results: DataFrame, keep: Sequence[str] = ()) -> Written:
        """Append enrichment results. Subsequent reads flag their feedback as processed."""
        self.bookmarks.setdefault(FLAGS_WATERMARK_KEY, self.last_id(PROCESSED_FEEDBACK))
        return self.append(PROCESSED_FEEDBACK, results, keep)

    def clear(self, table: Table) -> None:
        """Truncate a table. DataFrames previously read from it are unaffected."""
        self.tables[table.name] = TableState(
            table.schema.jsonValue(),
            last_id=self.last_id(table),
            rewrites=self.state(table).rewrites + 1,
        )
        if table == RAW_FEEDBACK:
            self.trust_stored_flags()

    def trust_stored_flags(self) -> None:
        """Advance the watermark to mark the stored `is_processed` flags as up to date."""
        if FLAGS_WATERMARK_KEY in self.bookmarks:
            self.bookmarks[FLAGS_WATERMARK_KEY] = self.last_id(PROCESSED_FEEDBACK)

    def replace(
        self, table: Table, rows: DataFrame, keep: Sequence[str] = ()
    ) -> Written:
        """Overwrite a table with `rows`, which may be derived from the table itself."""
        self.clear(table)
        return self.append(table, rows, keep)

    def rewrite(
        self,
        table: Table,
        files: Sequence[FileInfo],
        transform: Callable[[DataFrame], DataFrame],
        same_rows: bool = False,
    ) -> Written:
        """Rewrite the given data `files`, applying `transform` to their rows.

        Set `same_rows` if the data is unchanged, so incremental reports can skip a full refresh.
        """
        replaced = {file.path for file in files}
        affected = replaced | {file.folder for file in files}
        paths = self.paths(table)
        expanded = [
            file.path
            for file in self._list([path for path in paths if path in affected])
        ]
        self._update(
            table,
            last_id=self.last_id(table),
            paths=[
                p.removeprefix(f"{self.location}/")
                for p in paths + expanded
                if p not in affected
            ],
            rewrites=self.state(table).rewrites + (not same_rows),
        )
        return self._write(table, transform(self._scan(sorted(replaced), table.schema)))

    def delete(self, table: Table, ids: IdFilter) -> None:
        """Delete the rows matching `ids`, rewriting only the files that contain them."""
        if ids.count and (files := self.files_with(table, ids.select)):
            self.rewrite(table, files, ids.exclude)

    def withdraw(self, table: Table, directory: str) -> bool:
        """Revert a write by unregistering its directory. Return False if it has been rewritten."""
        state = self.state(table)
        if directory not in state.paths:
            return False
        remaining_paths = [path for path in state.paths if path != directory]
        self._update(table, paths=remaining_paths, rewrites=state.rewrites + 1)
        return True

    def with_new_ids(self, table: Table, rows: DataFrame) -> DataFrame:
        """Assign ids to rows that have none. The returned DataFrame must be written exactly once.

        Each partition generates ids above the last id with a shared stride and its own offset. This
        avoids a sort or second pass, and a retried task cannot collide with another task. Ids may
        have gaps.
        """
        stride = target_partition_count(self.spark)
        # The low 33 bits of this id are the row's index within its partition.
        row_idx = f"monotonically_increasing_id() % {2**33}"
        new_id = F.expr(
            f"{self.last_id(table) + 1}L + {row_idx} * {stride} + spark_partition_id()"
        )
        if table.id_column in rows.columns:
            new_id = F.coalesce(table.id_column, new_id)
        return rows.coalesce(stride).withColumn(table.id_column, new_id)

    def _write(
        self, table: Table, rows: DataFrame, keep: Sequence[str] = ()
    ) -> Written:
        # Generated ids increase within each partition, so they are consistent with this sort order.
        if sort_columns := list(takewhile(set(rows.columns).__contains__, table.order)):
            rows = rows.sortWithinPartitions(sort_columns)
        if table.id_column and table.id_column not in rows.columns:
            rows = self.with_new_ids(table, rows)
        rows = table.conform(rows, *keep)
        id_col = F.expr(table.id_column or "bigint(NULL)")
        out_dir = f"{table.name}/{uuid.uuid4().hex}"
        observation = Observation()
        metrics = F.array(F.count("*"), F.min(id_col), F.max(id_col)).alias("figures")
        writer = rows.observe(observation, metrics).write.option(
            "maxRecordsPerFile", MAX_ROWS_PER_FILE
        )
        writer.parquet(self._resolve(out_dir))

        count, first_id, last_id = observation.get["figures"]
        paths = self.state(table).paths
        # Register an empty write only if it is the table's first directory, to expose the schema.
        updated_paths = [*paths, out_dir] if count or not paths else paths
        self._update(
            table, last_id=max(self.last_id(table), last_id or 0), paths=updated_paths
        )
        return Written(
            self._scan([self._resolve(out_dir)], rows.schema), count, out_dir, first_id
        )

    def _update(self, table: Table, **changes: Any) -> None:
        self.tables[table.name] = replace(self.state(table), **changes)
