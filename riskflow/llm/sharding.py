"""Sharding by consistent hashing with bounded loads.

Each shard owns many virtual nodes on a 64-bit hash ring, and a key maps to the next node clockwise. A shard retains
its own keys up to its capacity; the rest overflow clockwise to the first shard with spare capacity.

All keys in an arc probe the same nodes, so overflow is computed from per-arc counts, whose number depends only on the
ring size. Each row is then assigned a shard based on its rank in ring order.
"""

import hashlib
import math
from collections.abc import Sequence
from itertools import accumulate

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, get, xxhash64

from riskflow.functions.scalars import complex_literal, bisect_array
from riskflow.llm.rows import unnest_columns, nest_columns
from riskflow.operators.ordered import Running, with_running_aggregates

MAX_RING_NODES = 1 << 20


def assign_shards(
    docs: DataFrame,
    num_shards: int,
    *,
    key: str = "doc_id",
    virtual_nodes: int = 128,
    slack: float = 0.0,
) -> DataFrame:
    """Add each row's ``shard`` and its ``slot``, a contiguous zero-based index within the shard.

    No shard gets more than ``1 + slack`` times the mean row count, rounded up; with no slack, row counts differ by at
    most one. Higher slack reassigns fewer rows when shards or rows are added.

    Every row is assigned, regardless of its text. Rows with duplicate or null keys hash to the same ring position, are
    ordered by content hash, and overflow like any other rows. Empty input produces empty output.
    """
    if (
        min(num_shards, virtual_nodes) < 1
        or num_shards * virtual_nodes > MAX_RING_NODES
        or slack < 0
    ):
        raise ValueError(
            f"The ring needs 1 to {MAX_RING_NODES} nodes, and the slack can't be negative."
        )
    positions, owners = build_hash_ring(num_shards, virtual_nodes)
    hashed_df = nest_columns(docs, position=xxhash64(key)).withColumn(
        "content", xxhash64(col("row").cast("string"))
    )
    arc_counts = dict(
        hashed_df.groupBy(_count_below(positions, col("position"))).count().collect()
    )
    # Keys past the last node form an extra arc that wraps around to the first node.
    arcs = [
        (owner, arc_counts.get(arc, 0))
        for arc, owner in enumerate([*owners, owners[0]])
    ]
    runs = rebalance_arcs(
        arcs, compute_shard_capacities(sum(arc_counts.values()), num_shards, slack)
    )

    last_ranks = list(accumulate(count for _, count in runs))
    shard_sizes = [0] * num_shards
    slot_offsets = []
    for (shard, count), last_rank in zip(runs, last_ranks):
        shard_sizes[shard] += count
        slot_offsets.append(shard_sizes[shard] - 1 - last_rank)
    ranked_df = with_running_aggregates(
        hashed_df, [], ["position", "content"], rank=Running.count()
    )
    with_run_df = ranked_df.withColumn("run", _count_below(last_ranks, col("rank")))
    shard = get(complex_literal([shard for shard, _ in runs], "array<int>"), "run")
    slot = col("rank") + get(complex_literal(slot_offsets, "array<long>"), "run")
    return unnest_columns(
        with_run_df.withColumns({"shard": shard, "slot": slot}), "shard", "slot"
    )


def build_hash_ring(
    num_shards: int, virtual_nodes: int
) -> tuple[Sequence[int], Sequence[int]]:
    """Return the sorted virtual node positions and their shards. Each position is independent of the other nodes."""

    def hash_node(shard: int, node: int) -> int:
        return int.from_bytes(
            hashlib.blake2b(f"{shard}/{node}".encode(), digest_size=8).digest(),
            signed=True,
        )

    nodes = sorted(
        (hash_node(shard, node), shard)
        for shard in range(num_shards)
        for node in range(virtual_nodes)
    )
    return tuple(zip(*nodes))


def compute_shard_capacities(num_rows: int, num_shards: int, slack: float) -> list[int]:
    if slack:
        return [math.ceil((1 + slack) * num_rows / num_shards)] * num_shards
    return [
        num_rows // num_shards + (shard < num_rows % num_shards)
        for shard in range(num_shards)
    ]


def rebalance_arcs(
    arcs: Sequence[tuple[int, int]], capacities: Sequence[int]
) -> list[tuple[int, int]]:
    """Convert (owner, count) arcs into (shard, count) runs that cover the same keys in ring order.

    An overloaded shard sheds the same fraction of each of its arcs, which spreads its overflow around the ring.
    """
    free_capacity = list(capacities)
    pending_counts = [0] * len(capacities)
    retained_counts = []
    for owner, count in arcs:
        pending_counts[owner] += count
    for owner, count in arcs:
        retained_counts.append(
            min(count, count * free_capacity[owner] // max(pending_counts[owner], 1))
        )
        free_capacity[owner] -= retained_counts[-1]
        pending_counts[owner] -= count

    runs, node = [], 0
    for arc, ((owner, count), num_retained) in enumerate(zip(arcs, retained_counts)):
        runs.append((owner, num_retained))
        # Nodes skipped by an earlier arc's overflow are still full.
        overflow = count - num_retained
        node = max(node, arc + 1)
        while overflow:
            shard = arcs[node % len(arcs)][0]
            num_assigned = min(overflow, free_capacity[shard])
            runs.append((shard, num_assigned))
            free_capacity[shard] -= num_assigned
            overflow -= num_assigned
            node += overflow > 0
    return [run for run in runs if run[1]]


def _count_below(sorted_values: Sequence[int], value: Column) -> Column:
    return bisect_array(
        complex_literal(sorted_values, "array<long>"), lambda item: item < value
    )
