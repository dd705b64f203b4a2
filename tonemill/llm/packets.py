"""Pack many small records into one binary row (a packet) and range-partition them across shards by hashed key.

One row per token or bigram would shuffle several times the size of the corpus. Instead, each task sends one packet
to each shard, and Spark shuffles and groups the packets.

Task and shard counts both grow with the corpus, so at scale each packet would hold only a record or two. In that
case a task sends one packet per range of shards. One shard in the range acts as a relay: it merges its input and
repartitions it into narrower ranges. The packet count then grows linearly with the corpus, not quadratically.
"""

from __future__ import annotations

import json
import math
import zlib
from collections.abc import Callable, Iterable, Iterator, Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame

from tonemill.llm.batches import lookup_sorted

PACKET_SCHEMA = "shard bigint, sender bigint, packet binary"


def pack(*arrays: np.ndarray) -> bytes:
    """Serialize and compress arrays one byte plane at a time, so that small or sorted numbers compress well."""
    header = (
        json.dumps([(array.dtype.str, array.shape) for array in arrays]).encode()
        + b"\n"
    )
    stream = zstandard.ZstdCompressor(level=1).compressobj(
        len(header) + sum(array.nbytes for array in arrays)
    )
    chunks = [stream.compress(header)]
    for array in arrays:
        for plane in array.ravel().view(np.uint8).reshape(-1, array.itemsize).T:
            chunks += stream.compress(plane.copy()), stream.flush(
                zstandard.COMPRESSOBJ_FLUSH_BLOCK
            )
    return b"".join([*chunks, stream.flush()])


def unpack(packet: pa.Scalar) -> list[np.ndarray]:
    payload = zstandard.decompress(packet.as_buffer())
    arrays, offset = [], payload.index(b"\n") + 1
    for dtype, shape in json.loads(payload[:offset]):
        arrays.append(array := np.empty(shape, dtype))
        for plane in array.reshape(-1).view(np.uint8).reshape(-1, array.itemsize).T:
            plane[:] = np.frombuffer(payload, np.uint8, math.prod(shape), offset)
            offset += len(plane)
    return arrays


def packet_table(rows: Iterable[tuple[int, int, bytes]]) -> pa.Table:
    """Build an Arrow table matching `PACKET_SCHEMA` from (shard, sender, packet) tuples."""
    schema = pa.schema(
        {"shard": pa.int64(), "sender": pa.int64(), "packet": pa.binary()}
    )
    return pa.Table.from_pylist([dict(zip(schema.names, row)) for row in rows], schema)


class Hop(NamedTuple):
    """A shuffle stage that splits the `shards` into `ranges` contiguous ranges and routes each key to its range."""

    shards: int
    ranges: int

    def parts(self, sender: int, keys: np.ndarray) -> Iterator[tuple[int, slice]]:
        """Split a sender's sorted, uniformly distributed 64-bit keys into (destination shard, slice) pairs."""
        range_ids = (
            ((keys >> 32) * self.shards >> 32).astype(np.int64)
            * self.ranges
            // self.shards
        )
        starts = np.flatnonzero(np.diff(range_ids, prepend=-1)).tolist()
        start_shards, end_shards = (
            -(-(range_ids[starts] + offset) * self.shards // self.ranges)
            for offset in (0, 1)
        )
        receivers = start_shards + zlib.crc32(str(sender).encode()) % (
            end_shards - start_shards
        )
        return zip(receivers.tolist(), map(slice, starts, [*starts[1:], len(keys)]))

    def deal(self, sender: int, keys: np.ndarray, *counts: np.ndarray) -> pa.Table:
        """Build one packet per slice from `parts`, holding its keys and the matching columns of each count matrix."""
        return packet_table(
            (
                shard,
                sender,
                pack(keys[key_slice], *(matrix[:, key_slice] for matrix in counts)),
            )
            for shard, key_slice in self.parts(sender, keys)
        )


def plan_hops(num_shards: int, fan_out: int) -> list[Hop]:
    """Plan the fewest hops needed to reach any shard with at most `fan_out` packets sent per task."""
    num_hops = 1
    while fan_out**num_hops < num_shards:
        num_hops += 1
    branching_factor = min(math.ceil(num_shards ** (1 / num_hops)), fan_out)
    return [
        *(Hop(num_shards, branching_factor**depth) for depth in range(1, num_hops)),
        Hop(num_shards, num_shards),
    ]


def sum_counts_by_key(packets: pa.Table) -> list[np.ndarray]:
    """Return the sorted distinct keys and their summed counts from packets built by `Hop.deal`."""
    keys, *counts = (
        np.concatenate(chunks, axis=-1)
        for chunks in zip(*map(unpack, packets["packet"]))
    )
    unique_keys, key_indices = np.unique(keys, return_inverse=True)
    return [
        unique_keys,
        *(
            np.array([np.bincount(key_indices, row) for row in matrix], np.int64)
            for matrix in counts
        ),
    ]


def _sum_and_partition(hop: Hop, relay: int, packets: pa.Table) -> pa.Table:
    return hop.deal(relay, *sum_counts_by_key(packets))


def relay_packets(
    packets: DataFrame,
    hops: Sequence[Hop],
    relay_fn: Callable[[Hop, int, pa.Table], pa.Table] = _sum_and_partition,
) -> list[DataFrame]:
    """Relay first-hop packets and return one DataFrame per hop. In the last, each key is at the shard that owns it."""

    def apply_hop(incoming_df: DataFrame, hop: Hop) -> DataFrame:
        def relay_group(received: pa.Table) -> pa.Table:
            return relay_fn(hop, received["shard"][0].as_py(), received)

        return incoming_df.groupBy("shard").applyInArrow(relay_group, PACKET_SCHEMA)

    hop_dfs = [packets]
    for hop in hops[1:]:
        hop_dfs.append(apply_hop(hop_dfs[-1], hop))
    return hop_dfs


def answers(replies: pa.Table) -> np.ndarray:
    """Concatenate the values returned by the shards, in the order of the requested keys."""
    return np.concatenate(
        [unpack(packet)[0] for packet in replies.sort_by("sender")["packet"]], axis=-1
    )


def _build_replies(
    requests: pa.Table, keys: np.ndarray, values: np.ndarray
) -> pa.Table:
    return packet_table(
        (
            sender.as_py(),
            shard.as_py(),
            pack(lookup_sorted(keys, values, unpack(packet)[0])),
        )
        for shard, sender, packet in zip(
            requests["shard"], requests["sender"], requests["packet"]
        )
    )


def route_replies(hop_dfs: Sequence[DataFrame], replies: DataFrame) -> DataFrame:
    """Route replies from the final hop of `relay_packets` back to the original senders."""

    def relay_replies(shard_requests: pa.Table, shard_replies: pa.Table) -> pa.Table:
        return _build_replies(
            shard_requests, sum_counts_by_key(shard_requests)[0], answers(shard_replies)
        )

    for hop_df in reversed(hop_dfs[:-1]):
        replies = (
            hop_df.groupBy("shard")
            .cogroup(replies.groupBy("shard"))
            .applyInArrow(relay_replies, PACKET_SCHEMA)
        )
    return replies


def look_up(
    requests: DataFrame, lookup_df: DataFrame, hops: Sequence[Hop]
) -> DataFrame:
    """Look up each packet of keys and return a packet of values to its sender, using 0 for missing keys.

    `requests` must be partitioned by the first hop. `lookup_df` has one packet of sorted keys and values per shard.
    """

    def look_up_shard(shard_requests: pa.Table, shard_lookup: pa.Table) -> pa.Table:
        return _build_replies(shard_requests, *unpack(shard_lookup["packet"][0]))

    hop_dfs = relay_packets(requests, hops)
    return route_replies(
        hop_dfs,
        hop_dfs[-1]
        .groupBy("shard")
        .cogroup(lookup_df.groupBy("shard"))
        .applyInArrow(look_up_shard, PACKET_SCHEMA),
    )
