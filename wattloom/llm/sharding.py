"""Sharding by consistent hashing with bounded loads (Mirrokni, Thorup and Zadimoghaddam, 2018).

Keys and the virtual nodes of all shards are hashed onto a ring. Each key is assigned to the first virtual node
clockwise whose shard has spare capacity, with the shortest ring distances assigned first. The ring is divided into a
fixed number of cells whose keys are routed together, so routing needs only one count per cell, and the rows themselves
are shuffled once.
"""

import bisect
import hashlib
import heapq
import math
from collections import defaultdict

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_max,
    broadcast,
    col,
    expr,
    lit,
    monotonically_increasing_id,
    pmod,
    row_number,
    xxhash64,
)

from wattloom.llm.rows import pack_rows
from wattloom.sources.scratch import materialize

RING_SIZE = 1 << 64

# A cell is hot (skewed by a repeated key) if it exceeds both this row count and this multiple of the mean cell size.
HOT_CELL_MIN_ROWS = 1_000
HOT_CELL_SKEW_FACTOR = 8

ROUTES_SCHEMA = "cell long, lane long, stops array<struct<first_rank: long, shard: int, first_slot: long>>"

Lane = tuple[int, int]


def assign_shards(
    rows: DataFrame,
    num_shards: int,
    key: str = "doc_id",
    slack: float = 0.0,
    virtual_nodes: int = 256,
    cells: int = 1 << 16,
) -> DataFrame:
    """Add each row's ``shard`` and its ``slot`` within that shard, both numbered consecutively from 0.

    Every row is assigned, regardless of its other columns; existing ``shard`` and ``slot`` columns are replaced. Rows
    with the same key, including null, hash to the same ring position but each take a slot and may overflow to different
    shards. If keys are unique, the result depends only on the set of keys. Empty input produces empty output.

    Args:
        rows: Any deterministic DataFrame. It is scanned twice, the first time for its keys only.
        num_shards: Number of shards. Adding a shard moves few rows other than those assigned to the new shard.
        key: Column whose hash determines a row's position on the ring.
        slack: Fraction by which a shard's row count may exceed the mean. With 0, counts differ by at most one.
            More slack means less overflow, and less data movement when rows or shards are added.
        virtual_nodes: Number of points on the ring per shard.
        cells: Ring resolution, which bounds the data collected and broadcast. Keep it well above ``num_shards``.
    """
    if min(num_shards, virtual_nodes, cells) < 1 or slack < 0:
        raise ValueError(
            "shards, virtual_nodes and cells must be positive, and slack must not be negative"
        )
    hashed = pack_rows(rows.drop("shard", "slot"), xxhash64(key).alias("position"))
    hashed, lane_counts = _assign_lanes(
        hashed.withColumn("cell", pmod("position", lit(cells))), cells
    )
    routes = _route_lanes_to_shards(
        lane_counts,
        build_hash_ring(num_shards, virtual_nodes),
        compute_shard_capacities(sum(lane_counts.values()), num_shards, slack),
        cells,
    )
    columns = {
        "cell": [cell for cell, _ in routes],
        "lane": [lane for _, lane in routes],
        "stops": [*routes.values()],
    }
    route_table = rows.sparkSession.createDataFrame(pa.table(columns), ROUTES_SCHEMA)

    lane_window = Window.partitionBy("cell", "lane").orderBy(
        "position", xxhash64(col("row").cast("string"))
    )
    assignment = array_max(
        F.filter("stops", lambda candidate: candidate.first_rank <= col("rank"))
    )
    return (
        hashed.withColumn("rank", row_number().over(lane_window) - 1)
        .join(broadcast(route_table), ["cell", "lane"])
        .withColumn("stop", assignment)
        .select(
            "row.*",
            "stop.shard",
            expr("stop.first_slot + rank - stop.first_rank").alias("slot"),
        )
    )


def write_shards(sharded: DataFrame, path: str) -> None:
    """Write the output of :func:`assign_shards` as Parquet, with a new directory per shard and rows in slot order."""
    ordered = sharded.repartitionByRange("shard", "slot").sortWithinPartitions(
        "shard", "slot"
    )
    ordered.write.partitionBy("shard").parquet(path)


def build_hash_ring(num_shards: int, virtual_nodes: int) -> list[tuple[int, int]]:
    """Return each virtual node's ``(position, shard)``, clockwise. A shard's positions don't depend on other shards."""
    return sorted(
        (
            int.from_bytes(
                hashlib.blake2b(f"{shard}/{node}".encode(), digest_size=8).digest()
            ),
            shard,
        )
        for shard in range(num_shards)
        for node in range(virtual_nodes)
    )


def compute_shard_capacities(
    total_rows: int, num_shards: int, slack: float
) -> list[int]:
    """Return the maximum row count of each shard."""
    base_capacity, remainder = divmod(
        total_rows + math.ceil(total_rows * slack), num_shards
    )
    return [base_capacity + (shard < remainder) for shard in range(num_shards)]


def _assign_lanes(hashed: DataFrame, cells: int) -> tuple[DataFrame, dict[Lane, int]]:
    """Assign each row a ``lane`` (a salt within its cell) and count the rows per lane.

    There are fewer than 1.25 times as many lanes as cells, and only hot cells have more than one. Their rows are
    distributed round-robin, which separates even identical rows, and are materialized so that the counts remain valid
    if a task is retried.
    """

    def count_by_lane(rows: DataFrame) -> dict[Lane, int]:
        return {
            (cell, lane): size
            for cell, lane, size in rows.groupBy("cell", "lane").count().collect()
        }

    hashed = hashed.withColumn("lane", lit(0).cast("long"))
    lane_counts = count_by_lane(hashed)
    hot_threshold = max(
        HOT_CELL_MIN_ROWS, HOT_CELL_SKEW_FACTOR * sum(lane_counts.values()) / cells
    )
    lanes_per_hot_cell = {
        cell: math.ceil(size / hot_threshold)
        for (cell, _), size in lane_counts.items()
        if size > hot_threshold
    }
    if not lanes_per_hot_cell:
        return hashed, lane_counts
    hot_cells = broadcast(
        hashed.sparkSession.createDataFrame(
            pa.table(
                {"cell": [*lanes_per_hot_cell], "lanes": [*lanes_per_hot_cell.values()]}
            )
        )
    )
    salted = hashed.join(hot_cells, "cell").withColumn(
        "lane", pmod(monotonically_increasing_id(), "lanes")
    )
    salted = materialize(salted.drop("lanes"))
    unsalted_counts = {
        lane: size
        for lane, size in lane_counts.items()
        if lane[0] not in lanes_per_hot_cell
    }
    return hashed.join(hot_cells, "cell", "anti").unionByName(
        salted
    ), unsalted_counts | count_by_lane(salted)


def _route_lanes_to_shards(
    lane_counts: dict[Lane, int],
    ring: list[tuple[int, int]],
    capacities: list[int],
    cells: int,
) -> dict[Lane, list[dict]]:
    """Map each lane to its shard assignments, each giving the first rank in the lane and first slot in the shard."""
    positions = [position for position, _ in ring]

    def make_heap_entry(
        lane: Lane, node: int, num_assigned: int
    ) -> tuple[int, Lane, int, int]:
        wraparounds, index = divmod(node, len(ring))
        return (
            wraparounds * RING_SIZE + positions[index] - lane[0] * RING_SIZE // cells,
            lane,
            node,
            num_assigned,
        )

    heap = sorted(
        make_heap_entry(
            lane, bisect.bisect_left(positions, lane[0] * RING_SIZE // cells), 0
        )
        for lane in lane_counts
    )
    loads = [0] * len(capacities)
    routes = defaultdict(list)
    while heap:
        _, lane, node, num_assigned = heapq.heappop(heap)
        shard = ring[node % len(ring)][1]
        num_accepted = min(
            lane_counts[lane] - num_assigned, capacities[shard] - loads[shard]
        )
        if num_accepted:
            routes[lane].append(
                {"first_rank": num_assigned, "shard": shard, "first_slot": loads[shard]}
            )
            loads[shard] += num_accepted
        if num_assigned + num_accepted < lane_counts[lane]:
            heapq.heappush(
                heap, make_heap_entry(lane, node + 1, num_assigned + num_accepted)
            )
    return routes
