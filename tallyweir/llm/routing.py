"""Routes numeric rows to a large number of shards and returns sums, batched into large packets.

If every text slice wrote to every shard, the packet count would grow quadratically with corpus
size until each packet held a single token. Each sender is therefore limited to `fan_out` addresses.
When there are more shards than that, an address covers a range of shards, and a relay merges
packets from many senders and repartitions them into narrower ranges, as in a radix sort. Each hop
is one shuffle, and the number of hops does not affect the result.
"""

import math
from collections.abc import Callable, Iterator, Sequence
from functools import partial
from itertools import count, groupby
from operator import itemgetter
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql.functions import expr, spark_partition_id

from tallyweir.llm.kernels.arrays import mark_run_starts, groups, iter_runs, splitmix64
from tallyweir.llm.kernels.packets import (
    Columns,
    sum_by_key,
    pack_columns,
    concat_tables,
    unpack,
)
from tallyweir.session import get_shuffle_parallelism

Batches = Iterator[pa.RecordBatch]
# Opens a shard and returns a lookup function that maps key columns to one integer per row.
ShardReader = Callable[[int], Callable[[Columns], np.ndarray]]

FAN_OUT = 2048
PACKET_SCHEMA = "shard BIGINT, packet ARRAY<BINARY>"
MESSAGE_SCHEMA = f"{PACKET_SCHEMA}, sender BIGINT"

# Sentinel address for the requester metadata packet that accompanies a sender's requests.
_REQUESTER_METADATA_SHARD = -1
_ROWS_PER_LOOKUP = 2**18
_ROWS_PER_RELAY = 2**20
_HOP_SHIFT, _TASK_SHIFT = 56, 28


def pack_by_shard(shard_ids: np.ndarray, table: Columns) -> pa.RecordBatch:
    """Pack the rows of `table` into a `PACKET_SCHEMA` batch with one packet per shard."""
    shards, packets = [], []
    for shard, row_indices in groups(shard_ids):
        shards.append(shard)
        packets.append(pack_columns([column[row_indices] for column in table]))
    return pa.record_batch({"shard": shards, "packet": packets})


def iter_packets(batches: Batches) -> Iterator[list[bytes]]:
    """Yield the packets in `batches` one at a time."""
    return (packet.as_py() for batch in batches for packet in batch["packet"])


def generate_sender_ids(hop: int = 0) -> Iterator[int]:
    """Yield sender ids that are unique across tasks and hops, and stable across task retries."""
    return count((hop << _HOP_SHIFT) | (TaskContext.get().partitionId() << _TASK_SHIFT))


class Routes(NamedTuple):
    """Routing plan for `shards` shards. `strides` holds the shard count per address at each hop."""

    shards: int
    strides: Sequence[int]

    @classmethod
    def to(cls, num_shards: int, fan_out: int = FAN_OUT) -> "Routes":
        """Plan the fewest hops that `fan_out` allows, with a similar branching factor at each."""
        if fan_out < 2:
            raise ValueError(f"a sender needs at least two addresses, not {fan_out}")
        num_hops = next(n for n in count(1) if fan_out**n >= num_shards)
        branching_factor = next(n for n in count(1) if n**num_hops >= num_shards)
        return cls(
            num_shards,
            [branching_factor**hops_left for hops_left in reversed(range(num_hops))],
        )

    @property
    def relays(self) -> range:
        """Indices of the hops that start at a relay."""
        return range(1, len(self.strides))

    def address(self, keys: np.ndarray, hop: int) -> np.ndarray:
        """Return each row's destination address at `hop`, given its first key column `keys`."""
        return splitmix64(keys) % self.shards // self.strides[hop]

    def counts(self, table: Columns, hop: int = 0) -> pa.RecordBatch:
        """Sum the counts in the last column by key and pack them into a `PACKET_SCHEMA` batch."""
        aggregated = sum_by_key(table)
        return pack_by_shard(self.address(aggregated[0], hop), aggregated)

    def questions(
        self, sender: int, requesters: Columns, table: Columns, hop: int = 0
    ) -> Batches:
        """Yield lookup requests and requester metadata as `MESSAGE_SCHEMA` batches.

        Each row of `table` holds an index into `requesters` followed by a key. Rows must be in
        ascending index order.
        """
        for batch in (
            pack_by_shard(self.address(table[1], hop), table),
            pa.record_batch(
                {
                    "shard": [_REQUESTER_METADATA_SHARD],
                    "packet": [pack_columns(requesters)],
                }
            ),
        ):
            yield batch.append_column("sender", pa.repeat(sender, len(batch)))


def _shuffle_messages(messages: DataFrame, routes: Routes, hop: int) -> DataFrame:
    """Shuffle for `hop`. Any task can serve any address, so each address spans several tasks."""
    num_partitions = get_shuffle_parallelism(messages.sparkSession)
    num_salts = max(4, math.ceil(num_partitions * routes.strides[hop] / routes.shards))
    salt_expr = f"pmod(xxhash64(sender), if(shard = {_REQUESTER_METADATA_SHARD}, {num_partitions}, {num_salts}))"
    partition_id = expr(
        f"int(pmod(shard * {num_salts} + {salt_expr}, {num_partitions}))"
    )
    # Sort so that a retried relay task merges and numbers its packets deterministically.
    return messages.repartitionById(num_partitions, partition_id).sortWithinPartitions(
        "shard", "sender"
    )


def _unpack_in_chunks(messages: Iterator[dict], chunk_rows: int) -> Iterator[Columns]:
    """Unpack messages into chunks of about `chunk_rows` rows, prepending a sender column."""
    tables, num_rows = [], 0
    for message in messages:
        table = unpack(message["packet"])
        tables.append([np.full(len(table[0]), message["sender"]), *table])
        num_rows += len(table[0])
        if num_rows >= chunk_rows:
            yield concat_tables(tables)
            tables, num_rows = [], 0
    if tables:
        yield concat_tables(tables)


def _dispatch_messages(
    batches: Batches, handler: Callable[[int, Iterator[dict]], Batches]
) -> Batches:
    """Call `handler` with each address and its messages, passing requester metadata through."""
    all_messages = (message for batch in batches for message in batch.to_pylist())
    for address, messages in groupby(all_messages, key=itemgetter("shard")):
        if address == _REQUESTER_METADATA_SHARD:
            yield from (pa.RecordBatch.from_pylist([message]) for message in messages)
        else:
            yield from handler(address, messages)


def _relay_counts(batches: Batches, routes: Routes, hop: int) -> Batches:
    def merge_counts(_: int, messages: Iterator[dict]) -> Batches:
        return (
            routes.counts(table, hop)
            for _, *table in _unpack_in_chunks(messages, _ROWS_PER_RELAY)
        )

    return _dispatch_messages(batches, merge_counts)


def route_counts(packets: DataFrame, routes: Routes) -> DataFrame:
    """Relay packets from `Routes.counts` until each targets one shard, merging duplicate keys."""
    for hop in routes.relays:
        shuffled_df = _shuffle_messages(
            packets.withColumn("sender", spark_partition_id()), routes, hop - 1
        )
        packets = shuffled_df.mapInArrow(
            partial(_relay_counts, routes=routes, hop=hop), PACKET_SCHEMA
        )
    return packets


def _relay_requests(batches: Batches, routes: Routes, hop: int) -> Batches:
    """Forward each chunk of requests under a new sender id, on behalf of the original requesters."""
    sender_ids = generate_sender_ids(hop)

    def merge_requests(_: int, messages: Iterator[dict]) -> Batches:
        for senders, requesters, *keys in _unpack_in_chunks(messages, _ROWS_PER_RELAY):
            is_run_start = mark_run_starts(senders) | mark_run_starts(requesters)
            merged_requesters = [senders[is_run_start], requesters[is_run_start]]
            yield from routes.questions(
                next(sender_ids),
                merged_requesters,
                [is_run_start.cumsum() - 1, *keys],
                hop,
            )

    return _dispatch_messages(batches, merge_requests)


def _build_responses(
    senders: np.ndarray, requesters: np.ndarray, values: np.ndarray
) -> pa.RecordBatch:
    """Build a `MESSAGE_SCHEMA` response for each sender, with `values` summed per requester."""
    run_starts = np.flatnonzero(mark_run_starts(senders) | mark_run_starts(requesters))
    senders, requesters, sums = (
        senders[run_starts],
        requesters[run_starts],
        np.add.reduceat(values, run_starts),
    )
    packets = [pack_columns([requesters[run], sums[run]]) for run in iter_runs(senders)]
    return pa.record_batch(
        {
            "shard": [0] * len(packets),
            "packet": packets,
            "sender": senders[mark_run_starts(senders)],
        }
    )


def _handle_requests(batches: Batches, read_shard: ShardReader) -> Batches:
    def respond(shard: int, messages: Iterator[dict]) -> Batches:
        lookup = read_shard(shard)
        for senders, requesters, *keys in _unpack_in_chunks(messages, _ROWS_PER_LOOKUP):
            yield _build_responses(senders, requesters, lookup(keys))

    return _dispatch_messages(batches, respond)


def sum_by_requester(messages: pa.Table) -> tuple[Columns, np.ndarray]:
    """Aggregate all responses to one sender, returning its requesters and the total for each."""
    metadata, *responses = messages.sort_by("shard")["packet"].to_pylist()
    requesters = unpack(metadata)
    totals = np.zeros(len(requesters[0]), np.int64)
    for indices, sums in map(unpack, responses):
        totals[indices] += sums
    return requesters, totals


def _route_responses(responses: DataFrame, hop: int) -> DataFrame:
    """Route responses for the relay senders created at `hop` back to their upstream senders."""

    def split_responses(messages: pa.Table) -> pa.Table:
        if messages["sender"][0].as_py() >> _HOP_SHIFT != hop:
            return messages
        (senders, requesters), totals = sum_by_requester(messages)
        return pa.Table.from_batches([_build_responses(senders, requesters, totals)])

    return responses.groupBy("sender").applyInArrow(split_responses, MESSAGE_SCHEMA)


def run_distributed_lookup(
    requests: DataFrame, routes: Routes, read_shard: ShardReader
) -> DataFrame:
    """Return the responses to `Routes.questions`. Group them by `sender` for `sum_by_requester`."""
    requests = _shuffle_messages(requests, routes, 0)
    for hop in routes.relays:
        relayed_df = requests.mapInArrow(
            partial(_relay_requests, routes=routes, hop=hop), MESSAGE_SCHEMA
        )
        requests = _shuffle_messages(relayed_df, routes, hop)
    responses = requests.mapInArrow(
        partial(_handle_requests, read_shard=read_shard), MESSAGE_SCHEMA
    )
    for hop in reversed(routes.relays):
        responses = _route_responses(responses, hop)
    return responses
