"""Aggregate values by key across many senders and return the results to each sender.

Shuffling one row per key would cost many times the key size. Instead, each sender packs its
distinct keys into one binary *message* per address and gets one byte per key back, in order.

Keys are hash-partitioned into *buckets*. With very many buckets, messages would shrink to single
keys, so they are routed through *relays*, each serving a subset of senders and one bucket group.
Relays also pre-aggregate by key, so a hot key reaches its bucket only once per relay.
"""

import math
from collections.abc import Callable
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, GroupedData
from pyspark.sql import functions as F

from hearsift.llm.arrays import to_binary_array, flatten_bytes, run_starts
from hearsift.llm.words import DistinctValues

# Maximum number of buckets that are addressed directly, without relays.
MAX_ADDRESSES = 16_384

# `tags` identify keys within a bucket; `places` hold each key's bucket index within its group.
MESSAGE_SCHEMA = "sender long, address long, tags binary, values binary, places binary"
_RESPONSE_SCHEMA = "sender long, address long, answers binary"


@dataclass(frozen=True)
class Reduction:
    """Defines the per-key aggregation and the response to senders. Tags and values are `unit`-typed.

    `answer` takes the senders' local values and the aggregated values. `pass_on` takes the same for
    a relay's senders, plus the responses the relay received for its aggregated values.
    """

    unit: type[np.integer]
    combine: np.ufunc
    answer: Callable[[np.ndarray, np.ndarray], np.ndarray]
    pass_on: Callable[[np.ndarray, np.ndarray, np.ndarray], np.ndarray]


class Exchange:
    """One message round trip to `num_buckets` buckets, using `num_tasks` shuffle partitions."""

    def __init__(self, num_buckets: int, num_tasks: int, reduction: Reduction):
        self._buckets = num_buckets
        self._tasks = num_tasks
        self._reduction = reduction
        self._district = 1 if num_buckets <= MAX_ADDRESSES else math.isqrt(num_buckets)

    def pack(
        self,
        sender: pa.Scalar,
        hashes: np.ndarray,
        tags: np.ndarray,
        values: np.ndarray,
    ) -> pa.Table:
        """Pack one sender's keys into `MESSAGE_SCHEMA` rows. `hashes` must be sorted ascending."""
        bucket = ((hashes >> 32) * np.uint64(self._buckets)) >> 32
        address, bucket_offset = np.divmod(bucket.view(np.int64), self._district)
        bucket_offsets = bucket_offset.astype(np.uint16) if self._district > 1 else None
        return _parcels(sender, address, tags, values, bucket_offsets)

    def answers(self, messages: DataFrame) -> DataFrame:
        """Return one (sender, address, answers) response row per message."""
        if self._district == 1:
            return self._answered_by_buckets(messages)
        group_size = self._district
        reduction = self._reduction

        def forward_messages(received: pa.Table) -> pa.Table:
            keys = _ReducedKeys(received, reduction)
            first_idx = keys.distinct.firsts()
            start = received["address"][0].as_py() * group_size
            buckets = start + keys.places[first_idx]
            return _parcels(
                received["relay"][0], buckets, keys.tags[first_idx], keys.combined, None
            )

        def fan_out_responses(received: pa.Table, responses: pa.Table) -> pa.Table:
            keys = _ReducedKeys(received, reduction)
            per_key = answers_in_order(responses)[keys.distinct.place]
            return keys.reply(
                reduction.pass_on(keys.values, keys.combined_for_each(), per_key)
            )

        relay_id = F.expr(
            f"sender div {group_size} * {math.ceil(self._buckets / group_size)} + address"
        )
        relays = group_round_robin(
            messages.withColumn("relay", relay_id), "relay", self._tasks
        )
        responses = self._answered_by_buckets(
            relays.applyInArrow(forward_messages, MESSAGE_SCHEMA)
        )
        cogrouped = relays.cogroup(group_round_robin(responses, "sender", self._tasks))
        return cogrouped.applyInArrow(fan_out_responses, _RESPONSE_SCHEMA)

    def _answered_by_buckets(self, messages: DataFrame) -> DataFrame:
        reduction = self._reduction

        def respond(received: pa.Table) -> pa.Table:
            keys = _ReducedKeys(received, reduction)
            return keys.reply(reduction.answer(keys.values, keys.combined_for_each()))

        return group_round_robin(messages, "address", self._tasks).applyInArrow(
            respond, _RESPONSE_SCHEMA
        )


def group_round_robin(df: DataFrame, group_col: str, num_tasks: int) -> GroupedData:
    """Group by a column of consecutive integers, assigning groups to partitions round-robin.

    With so few, large groups, hash partitioning would give some tasks several times their share.
    """
    assigned = df.withColumn("task", (F.col(group_col) % num_tasks).cast("int"))
    return assigned.repartitionById(num_tasks, "task").groupBy("task", group_col)


def answers_in_order(answered: pa.Table) -> np.ndarray:
    """Return one sender's responses in the order its keys were packed."""
    return flatten_bytes(answered.sort_by("address")["answers"])[0]


def _parcels(
    sender: pa.Scalar,
    addresses: np.ndarray,
    tags: np.ndarray,
    values: np.ndarray,
    bucket_offsets: np.ndarray | None,
) -> pa.Table:
    starts = run_starts(addresses)
    offsets = np.append(starts, len(addresses))
    nulls = pa.nulls(len(starts), pa.binary())
    return pa.table(
        {
            "sender": pa.repeat(sender, len(starts)),
            "address": addresses[starts],
            "tags": to_binary_array(tags, offsets),
            "values": to_binary_array(values, offsets),
            "places": (
                nulls
                if bucket_offsets is None
                else to_binary_array(bucket_offsets, offsets)
            ),
        }
    )


class _ReducedKeys:
    """The keys received by one bucket or relay, with the aggregated value of each distinct key."""

    def __init__(self, messages: pa.Table, reduction: Reduction):
        self._parcels, dtype = messages, reduction.unit
        tags, offsets = flatten_bytes(messages["tags"])
        self.tags = tags.view(dtype)
        self._bounds = offsets // np.dtype(dtype).itemsize
        self.values = flatten_bytes(messages["values"])[0].view(dtype)
        self.places = (
            flatten_bytes(messages["places"])[0].view(np.uint16).astype(np.int64)
        )
        self.distinct = DistinctValues(self.tags)
        if len(self.places):
            self.distinct = DistinctValues(self.places << 32 | self.distinct.place)
        combined = self.distinct.reduce(reduction.combine, self.values)
        self.combined = np.minimum(combined, np.iinfo(dtype).max).astype(dtype)

    def combined_for_each(self) -> np.ndarray:
        return self.combined[self.distinct.place]

    def reply(self, responses: np.ndarray) -> pa.Table:
        packed = to_binary_array(responses.astype(np.uint8), self._bounds)
        return self._parcels.select(["sender", "address"]).append_column(
            "answers", packed
        )
