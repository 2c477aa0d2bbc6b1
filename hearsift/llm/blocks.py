"""Partition texts into size-bounded blocks that look up corpus-wide aggregates by key.

Joining one row per word window back to its document would shuffle several times the corpus size.
Instead, each block sends its distinct keys once through an `Exchange` and matches the responses by
position. The texts are shuffled only once, regardless of the number of queries.
"""

import math
from collections.abc import Callable
from functools import reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from hearsift.llm.exchange import (
    MESSAGE_SCHEMA,
    Exchange,
    Reduction,
    answers_in_order,
    group_round_robin,
)

# A task needs about 30 times this much memory. Larger blocks produce fewer, larger messages.
BLOCK_BYTES = 4 * 1024 * 1024

# Frequencies are quantized to one byte: round(STEPS_PER_DOUBLING * log2(count)). Only 1 maps to 0.
STEPS_PER_DOUBLING = 6

_BYTES_PER_ROW = 64
_BLOCKS_PER_BUCKET = 2

# Kept low so that a task's input fits in its Python worker's socket buffer. If the buffer overflows
# while the worker is writing, some Linux kernels stall the connection permanently.
_BLOCKS_PER_TASK = 4

# Cap on the size-based task count. Raise `spark.sql.shuffle.partitions` to exceed it.
_MAX_TASKS = 50_000

_FREQUENCY = Reduction(
    np.uint32,
    np.add,
    answer=lambda local, total: (STEPS_PER_DOUBLING * np.log2(total)).round(),
    pass_on=lambda local, total, response: response,
)
_IS_LOWEST = Reduction(
    np.int64,
    np.minimum,
    answer=lambda local, minimum: local == minimum,
    pass_on=lambda local, minimum, response: response & (local == minimum),
)

# Maps a block's rows and prior query responses to ascending hashes and arrays aligned with them.
BlockQuery = Callable[..., tuple[np.ndarray, ...]]


class Blocks:
    """A DataFrame with a `text` column, partitioned into blocks of about `block_bytes` of text.

    Rows with the same `partition_key` share a block. `rows` must be deterministic. Queries receive
    a block's rows in arbitrary order and must return the same keys regardless of that order.
    """

    def __init__(
        self, rows: DataFrame, partition_key: Column, block_bytes: int = BLOCK_BYTES
    ):
        spark = rows.sparkSession
        cores = spark.sparkContext.defaultParallelism
        row_bytes = F.zeroifnull(F.octet_length("text")).cast("long") + _BYTES_PER_ROW
        min_blocks = math.ceil(
            (rows.agg(F.sum(row_bytes)).first()[0] or 0) / block_bytes
        )
        num_blocks = max(min_blocks, 3 * cores)
        min_tasks = int(spark.conf.get("spark.sql.shuffle.partitions"))
        self._tasks = max(
            min_tasks, cores, min(math.ceil(num_blocks / _BLOCKS_PER_TASK), _MAX_TASKS)
        )
        self._buckets = max(self._tasks, num_blocks // _BLOCKS_PER_BUCKET)
        block_id = F.pmod(F.xxhash64(partition_key), F.lit(num_blocks))
        self._blocks = group_round_robin(
            rows.withColumn("block", block_id), "block", self._tasks
        )

    def map(
        self, func: Callable, schema: StructType | str, *responses: DataFrame
    ) -> DataFrame:
        """Apply `func(rows, *responses)` to each block. It must return columns keyed by name."""
        schema = StructType.fromDDL(schema) if isinstance(schema, str) else schema
        arrow_schema = to_arrow_schema(schema)
        num_queries = len(responses)

        def map_block(rows: pa.Table) -> pa.Table:
            return pa.table(func(rows)).cast(arrow_schema)

        def map_block_with_responses(rows: pa.Table, received: pa.Table) -> pa.Table:
            by_query = (
                received.filter(pc.equal(received["question"], i))
                for i in range(num_queries)
            )
            return pa.table(func(rows, *map(answers_in_order, by_query))).cast(
                arrow_schema
            )

        if not responses:
            return self._blocks.applyInArrow(map_block, schema)
        indexed = (
            df.withColumn("question", F.lit(i)) for i, df in enumerate(responses)
        )
        by_block = group_round_robin(
            reduce(DataFrame.union, indexed), "sender", self._tasks
        )
        return self._blocks.cogroup(by_block).applyInArrow(
            map_block_with_responses, schema
        )

    def frequencies(self, query: BlockQuery, *prior_responses: DataFrame) -> DataFrame:
        """Return the corpus-wide, log-quantized count for each key in a block's (hashes, counts).

        Keys are identified by their bucket plus 32 more bits, so a few in 10,000 collide and are
        counted with another key. Counts are never underestimated, and equal keys get equal counts.
        """

        def query_with_tags(*args) -> tuple[np.ndarray, ...]:
            hashes, counts = query(*args)
            return hashes, hashes.astype(np.uint32), counts.astype(np.uint32)

        return self._ask(query_with_tags, prior_responses, _FREQUENCY)

    def minima(self, query: BlockQuery, *prior_responses: DataFrame) -> DataFrame:
        """For each block's (hashes, second hashes, ranks), return 1 where no block ranks lower.

        Keys are identified by their bucket plus all 64 bits of the second, independent hash.
        """
        return self._ask(query, prior_responses, _IS_LOWEST)

    def _ask(
        self, query: BlockQuery, prior_responses: tuple, reduction: Reduction
    ) -> DataFrame:
        exchange = Exchange(self._buckets, self._tasks, reduction)

        def build_messages(rows: pa.Table, *responses: np.ndarray) -> pa.Table:
            return exchange.pack(rows["block"][0], *query(rows, *responses))

        return exchange.answers(
            self.map(build_messages, MESSAGE_SCHEMA, *prior_responses)
        )
