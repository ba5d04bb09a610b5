"""Approximate nearest-neighbour search over the meters' daily load shapes, without an all-pairs comparison.

Shapes are sorted along several Z-order curves, each on a randomly rotated and shifted grid
(Liao, Lopez and Leutenegger, 2001). Similar shapes tend to be close on a curve, so each meter is compared only
within its own block of each curve. The work per meter is constant, and the curves are range-partitioned as in
a global sort, so even a large number of identical shapes does not cause partition skew.
"""

from collections.abc import Callable, Iterator, Sequence

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql.functions import asc, avg, col, count

from wattloom.functions.clock import HOURS_PER_DAY
from wattloom.functions.vectors import dot, aggregate_elementwise
from wattloom.operators.ranking import top_per_group

CURVE_POSITIONS_SCHEMA = "meter_id string, shape array<double>, curve int, place binary"
CANDIDATES_SCHEMA = "meter_id string, neighbour_id string, distance double"

# Batch functions are closures, which Spark serializes by value, so executors need numpy and pandas but not this package.
BatchFunction = Callable[[Iterator[pd.DataFrame]], Iterator[pd.DataFrame]]


def find_nearest_neighbours(
    shapes_df: DataFrame,
    k: int = 5,
    num_curves: int = 8,
    stretch: int = 512,
    seed: int = 0,
) -> DataFrame:
    """Return ``k`` approximate nearest neighbours per meter, ranked by exact distance.

    Args:
        shapes_df: Rows of ``meter_id`` and ``shape``. It is read several times, so it should be materialized.
        k: Number of neighbours per meter. Every meter gets ``k`` if there are enough other meters.
        num_curves: Number of Z-order curves. More curves improve recall at a proportional cost.
        stretch: Block size, i.e. the number of consecutive meters on a curve that are compared with each other.
        seed: Random seed for the rotations and shifts.
    """
    shape = col("shape")
    stats_df = shapes_df.agg(
        count("*"), aggregate_elementwise("avg", "shape"), avg(dot(shape, shape))
    )
    meter_count, mean_shape, mean_squared_norm = stats_df.first()
    centroid = np.array(mean_shape if meter_count else np.zeros(HOURS_PER_DAY))
    scale = np.sqrt(max((mean_squared_norm or 0) - centroid @ centroid, 1e-18))

    # This minimum block size guarantees enough distinct meters even when a block crosses a curve boundary.
    stretch = max(stretch, num_curves * (k + 1))
    max_partitions = int(
        shapes_df.sparkSession.conf.get("spark.sql.shuffle.partitions")
    )
    num_partitions = min(
        max(meter_count * num_curves // (2 * stretch), 1), max_partitions
    )
    sort_keys = ["curve", "place", "meter_id"]
    candidates_df = (
        shapes_df.select("meter_id", "shape")
        .mapInPandas(
            _make_z_order_encoder(centroid, scale, num_curves, seed),
            CURVE_POSITIONS_SCHEMA,
        )
        .repartitionByRange(num_partitions, *sort_keys)
        .sortWithinPartitions(*sort_keys)
        .select("meter_id", "shape")
        .mapInPandas(_make_block_searcher(stretch, k), CANDIDATES_SCHEMA)
        .repartition("meter_id")
        .dropDuplicates(["meter_id", "neighbour_id"])
    )
    nearest_df = top_per_group(
        candidates_df, ["meter_id"], [asc("distance"), asc("neighbour_id")], k
    )
    return nearest_df.select("meter_id", "position", "neighbour_id", "distance")


def _make_z_order_encoder(
    centroid: Sequence[float], scale: float, num_curves: int, seed: int
) -> BatchFunction:
    """Return a function that emits each row once per curve, with its grid cell's Z-order (Morton) code as ``place``."""
    rng = np.random.default_rng(seed)
    rotations = [
        np.linalg.qr(rng.normal(size=(HOURS_PER_DAY, HOURS_PER_DAY)))[0]
        for _ in range(num_curves)
    ]
    shifts = rng.normal(size=(num_curves, HOURS_PER_DAY)) / np.sqrt(HOURS_PER_DAY)

    def encode_batches(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            points = (np.stack(batch["shape"]) - centroid) / scale
            for curve, (rotation, shift) in enumerate(zip(rotations, shifts)):
                cells = (
                    (np.arctan(points @ rotation + shift) / np.pi + 0.5) * 0xFFFF
                ).astype(">u2")
                bits = np.unpackbits(cells[:, :, None].view(np.uint8), axis=2)
                z_codes = np.packbits(
                    bits.transpose(0, 2, 1).reshape(len(batch), -1), axis=1
                )
                yield batch.assign(
                    curve=curve, place=[z_code.tobytes() for z_code in z_codes]
                )

    return encode_batches


def _make_block_searcher(stretch: int, k: int) -> BatchFunction:
    """Return a function that splits sorted rows into blocks and emits each meter's ``k`` nearest neighbours per block."""

    def search_block(block: pd.DataFrame) -> pd.DataFrame:
        block = block.drop_duplicates("meter_id")
        meter_ids = block["meter_id"].to_numpy()
        points = np.stack(block["shape"])
        centred = points - points.mean(axis=0)
        # Squared distances minus a per-row constant, which does not affect the ranking within a row.
        distance_scores = (centred**2).sum(axis=1) - 2 * centred @ centred.T
        np.fill_diagonal(distance_scores, np.inf)
        num_neighbours = min(k, len(block) - 1)
        meter_idx = np.repeat(np.arange(len(block)), num_neighbours)
        neighbour_idx = distance_scores.argpartition(num_neighbours)[
            :, :num_neighbours
        ].ravel()
        distances = np.linalg.norm(points[meter_idx] - points[neighbour_idx], axis=1)
        return pd.DataFrame(
            {
                "meter_id": meter_ids[meter_idx],
                "neighbour_id": meter_ids[neighbour_idx],
                "distance": distances,
            }
        )

    def search_batches(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        buffer = None
        for batch in batches:
            buffer = pd.concat([buffer, batch])
            while len(buffer) >= 2 * stretch:
                yield search_block(buffer.iloc[:stretch])
                buffer = buffer.iloc[stretch:]
        if buffer is not None:
            yield search_block(buffer)

    return search_batches
