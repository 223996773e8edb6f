"""Sharding on a consistent-hash ring with virtual nodes and bounded loads.

Every shard stands on the ring at many places, its virtual nodes. A row belongs to the next node
clockwise of its key's hash. A shard takes no more rows than its share; what overflows continues
clockwise to the next shard with room. So shards are equally large, and when their number changes
most rows stay where they were.

Rows between two neighbouring nodes share their way around the ring, so it is enough to deal out
their counts: Spark sorts and numbers the rows along the ring, and a table of stretches, as long as the
ring and the sort's partitions, says which shard takes which numbers.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from xxhash import xxh3_64_intdigest

from peerlake.session import Workspace

SHARDS, VIRTUAL_NODES = 40, 512


@dataclass
class Ring:
    """Virtual nodes in clockwise order: where each stands, as a signed 64-bit number, and its shard."""

    points: np.ndarray
    owners: np.ndarray

    @classmethod
    def of(cls, shards: int, nodes: int = VIRTUAL_NODES) -> Ring:
        owners = np.repeat(np.arange(shards), nodes)
        points = np.array([xxh3_64_intdigest(f"{s}/{n}".encode()) for s in range(shards) for n in range(nodes)], np.uint64)
        order = np.argsort(points.view(np.int64), kind="stable")
        return cls(points.view(np.int64)[order], owners[order])

    def node(self, keys: np.ndarray) -> np.ndarray:
        """The next node clockwise of each key."""
        return np.searchsorted(self.points, keys) % len(self.points)


def capacities(rows: int, shards: int, slack: float) -> list[int]:
    """How many rows each shard takes at most: its even share, and ``slack`` of it more."""
    room = rows + int(rows * slack)
    return [room // shards + (s < room % shards) for s in range(shards)]


def deal(counts: dict[int, int], ring: Ring, room: list[int]) -> dict[int, list[tuple[int, int]]]:
    """For each node, the shards that take its rows, in order: (shard, rows).

    First all shards take rows of their own nodes; then what was too much goes on clockwise.
    """
    room, taken, left = list(room), {}, []
    for node in sorted(counts):
        shard = int(ring.owners[node])
        own = min(counts[node], room[shard])
        room[shard] -= own
        taken[node] = [(shard, own)] if own else []
        if own < counts[node]:
            left.append((node, counts[node] - own))
    for node, rest in left:
        at = node
        while rest:
            at = (at + 1) % len(ring.owners)
            shard = int(ring.owners[at])
            more = min(rest, room[shard])
            if more:
                room[shard] -= more
                rest -= more
                taken[node].append((shard, more))
    return taken


def stretches(pieces: list[tuple[int, int, int]], taken: dict[int, list[tuple[int, int]]]) -> tuple[np.ndarray, ...]:
    """Cut ``pieces`` (first number, node, rows), sorted, into stretches for one shard each.

    Returns three arrays: the first number of each stretch, its shard, and its first slot in the shard.
    """
    queues = {node: [list(t) for t in reversed(parts)] for node, parts in taken.items()}
    filled, out = {}, []
    for start, node, rows in pieces:
        while rows:
            shard, open_rows = queues[node][-1]
            n = min(rows, open_rows)
            out.append((start, shard, filled.get(shard, 0)))
            filled[shard] = filled.get(shard, 0) + n
            start, rows = start + n, rows - n
            if n == open_rows:
                queues[node].pop()
            else:
                queues[node][-1][1] -= n
    return tuple(np.array(column, np.int64) for column in zip(*out)) if out else (np.zeros(0, np.int64),) * 3


def ring_shards(docs: DataFrame, shards: int = SHARDS, slack: float = 0.0, key: str = "doc_id") -> DataFrame:
    """Return one row per row of ``docs``: ``doc`` (a struct of all its columns), ``shard`` and ``slot``,
    the row's place in its shard, gapless from 0.

    With no slack, the shards' numbers of rows differ by one at most; more slack moves fewer rows when a
    shard is added. Rows with equal keys, NULL among them, stand at one point of the ring, in the order of
    their contents, and fill as many shards as they need. An empty table gives an empty result.
    """
    work, ring = Workspace(docs.sparkSession, "shards"), Ring.of(shards)
    rows = work.store(docs.select(F.struct(*[docs[c] for c in docs.columns]).alias("doc"), F.xxhash64(docs[key]).alias("point"),
                                  F.xxhash64(*[docs[c] for c in docs.columns]).alias("content"),
                                  F.monotonically_increasing_id().alias("row")), "rows")
    around = ["point", "content", "row"]
    placed = work.store(rows.repartitionByRange(*around).sortWithinPartitions(*around)
                        .select("doc", "point", F.monotonically_increasing_id().alias("number"), F.spark_partition_id().alias("part")), "ring")
    work.drop("rows")
    node = F.arrow_udf(lambda p: pa.array(ring.node(p.to_numpy())), "bigint")
    pieces = sorted((r.start, r.node, r.n) for r in placed.groupBy("part", node("point").alias("node")).agg(
        F.min("number").alias("start"), F.count("*").alias("n")).collect())
    counts = {}
    for _, at, n in pieces:
        counts[at] = counts.get(at, 0) + n
    starts, owners, slots = stretches(pieces, deal(counts, ring, capacities(sum(counts.values()), shards, slack)))

    def place(numbers: pa.Array) -> pa.Array:
        numbers = numbers.to_numpy()
        at = np.searchsorted(starts, numbers, "right") - 1
        return pa.StructArray.from_arrays([pa.array(owners[at].astype(np.int32)), pa.array(slots[at] + numbers - starts[at])], ["shard", "slot"])

    return (placed.withColumn("at", F.arrow_udf(place, "struct<shard:int,slot:bigint>")("number"))
            .select("doc", "at.shard", "at.slot"))


def write_shards(docs: DataFrame, folder: str, shards: int = SHARDS, slack: float = 0.0) -> None:
    """Write ``docs`` as one folder ``shard=<n>`` of Parquet files per shard."""
    ring_shards(docs, shards, slack).hint("rebalance", "shard").write.partitionBy("shard").parquet(folder)
