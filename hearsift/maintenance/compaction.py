"""Compact the small files left by frequent loads and streaming writes into fewer, sorted files.

After compaction no two files have overlapping sort key ranges, so Parquet statistics prune a lookup
by id to one file. Files that are already sorted and close to the target size are not rewritten.
"""

import math
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from functools import partial
from itertools import groupby
from urllib.parse import unquote

from pyspark.sql import functions as F

from hearsift.operators.execution import run_in_parallel
from hearsift.schema import Table
from hearsift.sources.filesystem import FileInfo
from hearsift.warehouse import Snapshot, Transaction, Warehouse

TARGET_FILE_BYTES = 128 * 1024 * 1024


@dataclass(frozen=True, order=True)
class FileKeyRange:
    """A file's minimum and maximum sort key, both empty if it has no rows."""

    first: tuple
    last: tuple
    rows: int
    file: FileInfo


@dataclass(frozen=True)
class CompactionResult:
    table_name: str
    files_before: int
    files_after: int
    rows_before: int
    rows_after: int


def compact_tables(
    warehouse: Warehouse, tables: Sequence[Table], target_bytes: int = TARGET_FILE_BYTES
) -> list[CompactionResult]:
    """Compact `tables` in one atomic commit. Readers see no change before it or after an abort."""
    with warehouse.transaction() as transaction:
        jobs = [partial(compact, transaction, table, target_bytes) for table in tables]
        return run_in_parallel(warehouse.spark, *jobs)


def compact(
    transaction: Transaction, table: Table, target_bytes: int = TARGET_FILE_BYTES
) -> CompactionResult:
    """Rewrite each group of adjacent undersized, oversized or overlapping files in a table."""
    ranges = read_file_key_ranges(transaction, table)
    row_delta = 0
    for group in _find_compaction_groups(ranges, transaction.location, target_bytes):
        files = [entry.file for entry in group]
        num_partitions = math.ceil(sum(file.size for file in files) / target_bytes)
        partition_by_range = partial(table.in_ranges, partitions=num_partitions)
        written = transaction.rewrite(table, files, partition_by_range, same_rows=True)
        row_delta += written.count - sum(entry.rows for entry in group)
    num_rows = sum(entry.rows for entry in ranges)
    return CompactionResult(
        table.name,
        len(ranges),
        len(transaction.files(table)),
        num_rows,
        num_rows + row_delta,
    )


def read_file_key_ranges(snapshot: Snapshot, table: Table) -> list[FileKeyRange]:
    """Return each file's key range, sorted by minimum key. Reads only the sort key columns."""
    files = snapshot.files(table)
    if not files:
        return []
    # Prefix each value with a not-null flag so that keys containing nulls are comparable in Python.
    key = F.struct(
        *(part for name in table.order for part in (F.isnotnull(name), name))
    )
    stats_df = (
        snapshot.read_stored(table)
        .groupBy("_metadata.file_path")
        .agg(F.min(key), F.max(key), F.count("*"))
    )
    stats_by_path = {unquote(uri): stats for uri, *stats in stats_df.collect()}
    return sorted(
        FileKeyRange(*stats_by_path.get(file.path, ((), (), 0)), file) for file in files
    )


def _find_compaction_groups(
    ranges: Sequence[FileKeyRange], location: str, target_bytes: int
) -> Iterator[list[FileKeyRange]]:
    clusters: list[list[FileKeyRange]] = []
    max_key = ()
    for entry in ranges:
        if not clusters or entry.first >= max_key:
            clusters.append([])
        clusters[-1].append(entry)
        max_key = max(max_key, entry.last)

    def is_compacted(entries: list[FileKeyRange], min_bytes: int) -> bool:
        """Check for a single warehouse-written (and therefore sorted) file within the size limits."""
        file = entries[0].file
        size_in_range = min_bytes <= file.size <= 2 * target_bytes
        return (
            len(entries) == 1 and size_in_range and file.path.startswith(f"{location}/")
        )

    for already_compacted, run in groupby(
        clusters, partial(is_compacted, min_bytes=target_bytes // 2)
    ):
        group = [entry for cluster in run for entry in cluster]
        if not already_compacted and not is_compacted(group, min_bytes=0):
            yield group
