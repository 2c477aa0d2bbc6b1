"""Read a snapshot of the warehouse at a given commit."""

from collections.abc import Callable, Sequence
from dataclasses import dataclass, field
from typing import Any
from urllib.parse import unquote

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from hearsift.schema import Table
from hearsift.sources.filesystem import FileInfo, FileSystem, literal_path
from hearsift.sources.parquet import create_local_df
from hearsift.tables import PROCESSED_FEEDBACK, RAW_FEEDBACK

# Bookmark key for the highest processed_id reflected in the stored is_processed flags. Feedback
# with later results is flagged at read time, so enrichment need not rewrite it to update the flag.
FLAGS_WATERMARK_KEY = "flags_cover"


@dataclass(frozen=True)
class TableState:
    """Table metadata recorded in a commit.

    `paths` lists directories, or individual files if the rest of their directory was rewritten.
    `last_id` is None for attached data that has not been scanned yet. `rewrites` counts changes
    other than appends with new ids, and `claims` counts requests for exclusive write access.
    """

    schema: dict[str, Any]
    paths: list[str] = field(default_factory=list)
    last_id: int | None = 0
    rewrites: int = 0
    claims: int = 0

    @classmethod
    def from_json(cls, entry: dict[str, Any]) -> "TableState":
        # Commits written by version 0.1 store the paths under `folders`.
        kwargs = {name: value for name, value in entry.items() if name != "folders"}
        return cls(**{"paths": list(entry.get("folders", ()))} | kwargs)


class Snapshot:
    """A view of the warehouse as of one commit. Jobs track their progress in `bookmarks`."""

    def __init__(self, spark: SparkSession, location: str, commit: dict[str, Any]):
        self.spark = spark
        self.location = location
        self.version: int = commit["version"]
        self.tables = {
            name: TableState.from_json(meta) for name, meta in commit["tables"].items()
        }
        self.bookmarks: dict[str, Any] = dict(commit["bookmarks"])

    def state(self, table: Table | str) -> TableState:
        """Return a table's state, which is empty if the table is declared but not yet stored."""
        if isinstance(table, str):
            return self.tables[table]
        return self.tables.get(table.name) or TableState(table.schema.jsonValue())

    def paths(self, table: Table | str) -> list[str]:
        """Return a table's Parquet directories and files, for tools that read them directly."""
        return [self._resolve(path) for path in self.state(table).paths]

    def files(self, table: Table | str) -> list[FileInfo]:
        """List a table's Parquet data files."""
        return self._list(self.paths(table))

    def files_with(
        self, table: Table, filter_fn: Callable[[DataFrame], DataFrame]
    ) -> list[FileInfo]:
        """List the data files that contain at least one row matching `filter_fn`."""
        if not self.state(table).paths:
            return []
        df = self.read_stored(table).select("*", "_metadata.file_name")
        matches = filter_fn(df).select("file_name").distinct().collect()
        file_names = {unquote(row.file_name) for row in matches}
        return [file for file in self.files(table) if file.name in file_names]

    def read_stored(self, table: Table | str) -> DataFrame:
        """Read a table as stored, without the join that updates `is_processed`."""
        schema = getattr(table, "schema", None) or StructType.fromJson(
            self.state(table).schema
        )
        return self._scan(self.paths(table), schema)

    def read(self, table: Table | str) -> DataFrame:
        """Read a table. Feedback is flagged as processed as soon as its result is stored."""
        df = self.read_stored(table)
        if (
            table not in (RAW_FEEDBACK, RAW_FEEDBACK.name)
            or FLAGS_WATERMARK_KEY not in self.bookmarks
        ):
            return df
        # The join keys are distinct, so Spark eliminates this join when the flag is unused.
        above_watermark = F.col("processed_id") > self.bookmarks[FLAGS_WATERMARK_KEY]
        ids_df = (
            self.read(PROCESSED_FEEDBACK)
            .where(above_watermark)
            .select("feedback_id")
            .distinct()
        )
        return (
            df.join(ids_df.withColumn("marked", F.lit(True)), "feedback_id", "left")
            .withColumn("is_processed", F.expr("is_processed OR marked IS NOT NULL"))
            .drop("marked")
        )

    def last_id(self, table: Table) -> int:
        """Return the highest id ever assigned in a table. Ids of deleted rows are not reused."""
        recorded_id = self.state(table).last_id
        if recorded_id is not None or not table.id_column:
            return recorded_id or 0
        return max(
            self.read_stored(table).agg(F.max(table.id_column)).first()[0] or 0, 0
        )

    def _resolve(self, path: str) -> str:
        return path if ":/" in path else f"{self.location}/{path}"

    def _list(self, paths: Sequence[str]) -> list[FileInfo]:
        warehouse_fs = FileSystem(self.spark, self.location)
        data_files = []
        for path in paths:
            fs = (
                warehouse_fs
                if path.startswith(self.location)
                else warehouse_fs.beside(path)
            )
            for file in fs.files(path, recursive=True):
                if "=" in file.folder[len(path) :]:
                    raise ValueError(f"the files of {path} lack its partition columns")
                if path in (file.path, file.folder) and not file.is_hidden:
                    data_files.append(file)
        return data_files

    def _scan(self, paths: Sequence[str], schema: StructType) -> DataFrame:
        if not paths:
            return create_local_df(self.spark, [], schema)
        return self.spark.read.schema(schema).parquet(*map(literal_path, paths))
