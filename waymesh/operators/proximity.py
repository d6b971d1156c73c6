"""Spatial joins implemented as equi-joins on grid cells.

Callers deduplicate by coordinates first, so a placeholder location shared by a third of all rows is joined
only once. Cells that are still skewed are spread across all partitions. No candidate is ever dropped.
"""

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import struct

from waymesh.functions.frames import with_computed
from waymesh.functions.geodesy import (
    TIE_TOLERANCE_M,
    CoordinateColumns,
    cartesian_sql,
    distance_m,
)
from waymesh.operators.skew import join_many_to_many
from waymesh.session import hot_key_rows

_HOT_KEY_TO_HOT_CELL_RATIO = 20


def hot_cell_threshold(spark: SparkSession) -> int:
    """Return a lower hot-key threshold for many-to-many joins, whose cost is quadratic in the rows per key."""
    return max(hot_key_rows(spark) // _HOT_KEY_TO_HOT_CELL_RATIO, 1)


def join_on_cells(left: DataFrame, right: DataFrame) -> DataFrame:
    """Join rows that share a `cell`."""
    return join_many_to_many(
        left, right, "cell", hot_cell_threshold(left.sparkSession)
    ).drop("cell")


def pairs_within(
    left: DataFrame,
    right: DataFrame,
    radius_m: float,
    coordinates: Mapping[str, tuple[CoordinateColumns, CoordinateColumns]],
    same: Sequence[str] = (),
) -> DataFrame:
    """Return the row pairs for which every (left, right) coordinate pair is at most `radius_m` apart.

    The keys of `coordinates` name the output distance columns, and `same` lists additional join keys. Each right
    row maps to one cube of an earth-centred grid, and each left row is exploded to the few cubes within its radius.
    """
    cell_size_m = 4 * radius_m * len(coordinates)
    radius_sql = f"{1.001 * radius_m / cell_size_m}D"
    exploded, right_keys, left_keys = left, [], []
    for left_coords, right_coords in coordinates.values():
        right_keys += [
            f"floor({axis})" for axis in cartesian_sql(right_coords, cell_size_m)
        ]
        for axis in cartesian_sql(left_coords, cell_size_m):
            left_keys.append(f"cube_{len(left_keys)}")
            exploded = exploded.selectExpr(
                "*",
                f"explode(sequence(floor({axis} - {radius_sql}), floor({axis} + {radius_sql}))) AS {left_keys[-1]}",
            )
    pairs = join_on_cells(
        exploded.selectExpr(
            *left.columns, f"xxhash64({', '.join([*same, *left_keys])}) AS cell"
        ),
        right.selectExpr(
            "*", f"xxhash64({', '.join([*same, *right_keys])}) AS cell"
        ).drop(*same),
    )
    with_distances = with_computed(
        pairs,
        **{name: distance_m(*endpoints) for name, endpoints in coordinates.items()},
    )
    return with_distances.where(
        " AND ".join(f"{name} <= {radius_m}" for name in coordinates)
    )


def nearest(
    candidates: DataFrame,
    keys: Sequence[str],
    distance: str,
    tie_order: Sequence[str],
    tolerance: float = TIE_TOLERANCE_M,
) -> DataFrame:
    """Return the nearest candidate per key, breaking ties within `tolerance` of the `least` distance by `tie_order`.

    All ties fall in the two lowest non-empty distance buckets of width `2 * tolerance`. Spark applies this rank
    limit before the shuffle, so only a few rows are shuffled even for a key with many candidates.
    """
    partition_sql = f"PARTITION BY {', '.join(keys)}"
    rank_sql = f"dense_rank() OVER ({partition_sql} ORDER BY floor({distance} / {2 * tolerance}D)) AS distance_step"
    return (
        candidates.selectExpr(*keys, *tie_order, distance, rank_sql)
        .where("distance_step <= 2")
        .selectExpr("*", f"min({distance}) OVER ({partition_sql}) AS least")
        .where(f"{distance} <= least + {tolerance}D")
        .groupBy(*keys)
        .agg(F.min(struct(*tie_order, distance, "least")).alias("best"))
        .select(*keys, "best.*")
    )
