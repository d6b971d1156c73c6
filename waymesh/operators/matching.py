"""Spatial matching for cases that id joins miss: nodes and segments near points, and redrawn ways."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import count, expr

from waymesh.functions.frames import with_computed
from waymesh.functions.geodesy import HERE, place
from waymesh.functions.geometry import explode_line_segments, shape_length_m
from waymesh.operators.proximity import nearest, pairs_within
from waymesh.operators.skew import salted_join
from waymesh.operators.strokes import SEGMENT_ENDPOINTS, join_nearby_segments
from waymesh.operators.topology import place_nodes
from waymesh.operators.ways import filter_linked_ways
from waymesh.sources.scratch import stage, stage_concurrently


def find_nearest_nodes(
    points: DataFrame, links: DataFrame, radius_m: float
) -> DataFrame:
    """Return the `point_count` and nearest node within `radius_m` per location whose point key matches no node."""
    point_locations = points.groupBy(*HERE, "point_key").agg(
        count("*").alias("point_count")
    )
    nodes, point_locations = stage_concurrently(place_nodes(links), point_locations)
    unmatched_locations, node_locations = stage_concurrently(
        point_locations.join(
            nodes.selectExpr("node_id AS point_key"), "point_key", "left_anti"
        ).drop("point_key"),
        nodes.groupBy(*HERE)
        .agg(F.min("node_id"))
        .toDF("node_lon", "node_lat", "node_id"),
    )
    candidates = pairs_within(
        unmatched_locations,
        node_locations,
        radius_m,
        {"distance_m": (HERE, place("node_"))},
    )
    return unmatched_locations.join(
        nearest(candidates, HERE, "distance_m", ["node_id"]).drop("least"),
        list(HERE),
        "left",
    )


def locate_on_ways(
    points: DataFrame, validated_ways: DataFrame, radius_m: float
) -> DataFrame:
    """Find the nearest segment within `radius_m` for each distinct location of the keyed points.

    Distances within a millimetre count as ties, broken by the lowest (`way_id`, `position`).
    """
    segments = explode_line_segments(
        filter_linked_ways(validated_ways), "way_id"
    ).groupBy(*SEGMENT_ENDPOINTS)
    segments = segments.agg(expr("min(struct(way_id, position)) AS owner")).select(
        *SEGMENT_ENDPOINTS, "owner.*"
    )
    locations, segments = stage_concurrently(points.select(*HERE).distinct(), segments)
    candidates = join_nearby_segments(locations, segments, radius_m)
    nearest_segments = nearest(
        candidates, HERE, "distance_m", ["way_id", "position"], tolerance=0.001
    )
    matches = nearest_segments.selectExpr(
        *HERE, "way_id", "position", "int(round(least * 100)) AS distance_cm"
    )
    return locations.join(matches, list(HERE), "left")


def _summarise_valid_ways(validated_ways: DataFrame) -> DataFrame:
    """Return the `way_id`, endpoints and `length_m` of each valid way with a positive length."""
    ways_with_length = with_computed(
        validated_ways.where("fault IS NULL"), length_m=shape_length_m()
    ).where("length_m > 0")
    endpoint_columns = (
        f"element_at(vertices, {index}).{axis} AS {endpoint}_{axis}"
        for endpoint, index in (("from", 1), ("to", -1))
        for axis in HERE
    )
    return ways_with_length.selectExpr("way_id", *endpoint_columns, "length_m")


def match_redrawn_ways(
    validated_new: DataFrame,
    validated_known: DataFrame,
    radius_m: float,
    min_length_ratio: float,
) -> DataFrame:
    """Return the candidate count and best match among the known ways for each new way.

    A candidate has a similar length and both endpoints within `radius_m` of the new way's endpoints.
    """
    geometry_keys = [*SEGMENT_ENDPOINTS, "length_m"]
    known_ways = (
        _summarise_valid_ways(validated_known)
        .groupBy(*geometry_keys)
        .agg(F.min("way_id").alias("known_id"), count("*").alias("ways"))
    )
    new_ways, known_ways = stage_concurrently(
        _summarise_valid_ways(validated_new), known_ways
    )
    both_directions = known_ways.selectExpr(
        "known_id",
        "ways",
        "length_m AS known_m",
        """stack(2, false, from_lon, from_lat, to_lon, to_lat, true, to_lon, to_lat, from_lon, from_lat)
            AS (reversed, start_lon, start_lat, end_lon, end_lat)""",
    )
    endpoint_pairs = {
        "start_gap": (place("from_"), place("start_")),
        "end_gap": (place("to_"), place("end_")),
    }
    candidates = (
        pairs_within(
            new_ways.select(*geometry_keys).distinct(),
            both_directions,
            radius_m,
            endpoint_pairs,
        )
        .where(
            f"least(length_m, known_m) >= {min_length_ratio}D * greatest(length_m, known_m)"
        )
        .selectExpr(
            *geometry_keys,
            "known_id",
            "ways",
            "reversed",
            "start_gap + end_gap AS gap_m",
        )
        .transform(stage)
    )
    undirected_candidates = candidates.select(
        *geometry_keys, "known_id", "ways"
    ).distinct()
    candidate_counts = undirected_candidates.groupBy(*geometry_keys).agg(
        F.sum("ways").alias("ways")
    )
    best_matches = nearest(
        candidates, geometry_keys, "gap_m", ["known_id", "reversed"]
    ).join(candidate_counts, geometry_keys)
    return salted_join(new_ways, best_matches, geometry_keys, how="left").selectExpr(
        "way_id",
        "int(coalesce(ways, 0)) AS candidate_count",
        "known_id",
        "reversed",
        "gap_m",
    )
