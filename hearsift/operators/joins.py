"""Join helpers for large tables: size-checked broadcasts, prefiltering and hot key salting."""

import math
from collections.abc import Hashable, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hearsift.operators.execution import (
    target_partition_count,
    checkpoint_with_metric,
    estimate_size_bytes,
)

MAX_BROADCAST_BYTES = 64 * 1024 * 1024

# The equivalent threshold as a count of item keys, whose length is capped by the table rules.
MAX_BROADCAST_KEYS = 500_000

_BYTES_PER_ID = 16

# IDs are bucketed into at most this many ranges, with buckets at least one file's worth of IDs wide.
_MAX_ID_RANGES = 32
_MIN_RANGE_WIDTH = 1_000_000

# The most data a single task should join. A key with more rows is considered hot.
ROWS_PER_TASK = 500_000
BYTES_PER_TASK = 64 * 1024 * 1024

# Only this many of the hottest keys are salted. Any other key has under 0.1% of the rows.
_MAX_HOT_KEYS = 1000

# The expected number of sampled rows for a key right at the hot key threshold.
_SAMPLES_PER_HOT_KEY = 100

# Salt buckets are hash partitioned, so keep them small enough for several to share a task.
_SALTS_PER_TASK = 16


def broadcast_if_small(df: DataFrame) -> DataFrame:
    """Materialize a narrow DataFrame and add a broadcast hint if its measured size is small enough.

    Adaptive query execution would only learn the size after shuffling both sides of the join, and
    the other side here is a full table including its text columns.
    """
    df, is_small = _materialize_and_check_size(df)
    return F.broadcast(df) if is_small else df


def salted_join(
    rows: DataFrame,
    others: DataFrame,
    on: str,
    spread_by: str,
    how: str = "inner",
    most_per_key: int | None = None,
) -> DataFrame:
    """Inner- or left-join `rows` to `others`, salting any join keys that are skewed in `rows`.

    Rows with a hot key are salted by a hash of `spread_by`, and only their matches in `others` are
    replicated per salt. Without hot keys, this is a plain join. Hot key detection is skipped if all
    rows of any key fit in one task, based on the upper bound `most_per_key` if given and on Spark's
    size estimate for `rows` otherwise. The result is the same in every case.
    """
    if most_per_key is None:
        fits_in_task = estimate_size_bytes(rows) <= BYTES_PER_TASK
    else:
        fits_in_task = most_per_key <= ROWS_PER_TASK
    if fits_in_task or not (hot_keys := _find_hot_keys(rows, on, spread_by)):
        return rows.join(others, on, how)

    num_tasks = min(
        math.ceil(max(hot_keys.values()) / ROWS_PER_TASK),
        target_partition_count(rows.sparkSession),
    )
    num_salts = num_tasks * _SALTS_PER_TASK
    is_hot = F.col(on).isin(list(hot_keys))
    salt = F.pmod(F.hash(spread_by), F.lit(num_salts))
    salted_df = rows.withColumn(
        "_salt", F.when(is_hot | F.isnull(on), salt).otherwise(0)
    )
    salt_values = F.sequence(F.lit(0), F.when(is_hot, num_salts - 1).otherwise(0))
    replicated_df = others.withColumn("_salt", F.explode(salt_values))
    return salted_df.join(replicated_df, [on, "_salt"], how).drop("_salt")


def _find_hot_keys(rows: DataFrame, on: str, spread_by: str) -> dict[Hashable, int]:
    """Return the hottest join keys with their row counts, estimated from a sample."""
    sample_interval = max(ROWS_PER_TASK // _SAMPLES_PER_HOT_KEY, 1)
    sample = rows.where(F.xxhash64(spread_by) % sample_interval == 0)
    key_counts = sample.groupBy(on).agg((F.count("*") * sample_interval).alias("_rows"))
    hot_keys = key_counts.where(F.col("_rows") > ROWS_PER_TASK)
    return dict(map(tuple, hot_keys.orderBy(F.desc("_rows")).take(_MAX_HOT_KEYS)))


def skewed_lookup_join(
    rows: DataFrame, lookup_df: DataFrame, on: str, spread_by: str
) -> DataFrame:
    """Left-join rows with a skewed join key to a lookup table.

    Broadcasts the lookup table if it is small enough, and falls back to `salted_join` otherwise.
    """
    lookup_df, is_small = _materialize_and_check_size(lookup_df)
    if is_small:
        return rows.join(F.broadcast(lookup_df), on, "left")
    return salted_join(rows, lookup_df, on, spread_by, "left")


def _materialize_and_check_size(rows: DataFrame) -> tuple[DataFrame, bool]:
    json_size = F.zeroifnull(F.sum(F.octet_length(F.to_json(F.struct(rows.columns)))))
    rows, size_bytes = checkpoint_with_metric(rows, json_size)
    return rows, size_bytes <= MAX_BROADCAST_BYTES


@dataclass(frozen=True)
class IdFilter:
    """Filters a large table by a batch of IDs while minimizing the data scanned.

    The ID `ranges` are pushed down to the scan to skip files and row groups. A small set of IDs is
    also broadcast, so non-matching rows are dropped before any shuffle.
    """

    ids: DataFrame
    count: int
    ranges: Sequence[tuple[int, int]]

    @classmethod
    def of(cls, batch_df: DataFrame, id_col: str = "feedback_id") -> "IdFilter":
        id_stats = F.array(F.count("*"), F.min(id_col), F.max(id_col))
        ids, (count, min_id, max_id) = checkpoint_with_metric(
            batch_df.select(id_col).dropna(), id_stats
        )
        if not count or max_id - min_id < _MIN_RANGE_WIDTH:
            return cls(ids, count, [(min_id, max_id)] if count else [])
        bucket_width = max(
            (max_id - min_id) // (_MAX_ID_RANGES - 1) + 1, _MIN_RANGE_WIDTH
        )
        ranges = ids.groupBy(F.expr(f"{id_col} div {bucket_width}")).agg(
            F.min(id_col), F.max(id_col)
        )
        return cls(ids, count, sorted(row[1:] for row in ranges.collect()))

    def narrow(self, table_df: DataFrame) -> DataFrame:
        """Prefilter `table_df` for a join without a shuffle. Non-matching rows may remain."""
        return self.select(table_df) if self._is_small else self._in_ranges(table_df)

    def select(self, table_df: DataFrame) -> DataFrame:
        """Return exactly the rows whose ID is in the batch."""
        return self._in_ranges(table_df).join(self._side, self.ids.columns, "left_semi")

    def exclude(self, table_df: DataFrame) -> DataFrame:
        """Return exactly the rows whose ID is not in the batch."""
        return table_df.join(self._side, self.ids.columns, "left_anti")

    @property
    def _is_small(self) -> bool:
        return self.count * _BYTES_PER_ID <= MAX_BROADCAST_BYTES

    @property
    def _side(self) -> DataFrame:
        return F.broadcast(self.ids) if self._is_small else self.ids.distinct()

    def _in_ranges(self, table_df: DataFrame) -> DataFrame:
        predicates = (
            f"{self.ids.columns[0]} BETWEEN {low}L AND {high}L"
            for low, high in self.ranges
        )
        return table_df.where(" OR ".join(predicates) or "false")


def prefilter_for_join(
    table_df: DataFrame,
    batch_df: DataFrame,
    on: Sequence[str],
    max_batch_rows: int | None,
) -> DataFrame:
    """Prefilter `table_df` for a join with a batch of at most `max_batch_rows` rows.

    A small batch is applied as a broadcast semi join, so only matching rows are shuffled. If the
    batch is large or its size is unknown, `table_df` is returned unchanged. The subsequent join
    gives the same result either way.
    """
    if max_batch_rows is None or max_batch_rows > MAX_BROADCAST_KEYS:
        return table_df
    return table_df.join(F.broadcast(batch_df.select(*on)), list(on), "left_semi")


def exclude_matching_keys(
    rows: DataFrame, others: DataFrame, on: Sequence[str]
) -> DataFrame:
    """Return the rows whose key is not in `others`, which may contain any number of duplicates.

    Uses a left outer join because the optimizer would push an anti join below a `first_per_key` in
    `rows`, which would shuffle all rows of a hot key to a single task.
    """
    existing_keys = others.select(*on).distinct().withColumn("_taken", F.lit(True))
    return (
        rows.join(existing_keys, list(on), "left")
        .where("_taken IS NULL")
        .select(rows.columns)
    )
