"""Metrics for the nodes, ways and edges of a stored network."""

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_max,
    arrow_udf,
    collect_list,
    count,
    countDistinct,
    expr,
    get,
    lit,
    percentile_approx,
    posexplode,
    size,
)

from waymesh.functions.geodesy import EARTH_RADIUS_M
from waymesh.functions.geometry import shape_length_m, with_parsed_geometry
from waymesh.operators.network import Network
from waymesh.operators.skew import salted_join
from waymesh.session import hot_key_rows
from waymesh.sources.scratch import stage

_PAIRS_PER_STEP = 1 << 19


def degrees(network: Network) -> DataFrame:
    """Return the degree, way count, in-degree, out-degree and role of each node that has a location."""
    is_segment = "from_node != to_node"
    incidences = network.road_steps().selectExpr(f"""stack(3,
        to_node, 'way', way_id, false, false,
        to_node, 'edge', if({is_segment}, from_node, NULL), forward, backward,
        from_node, 'edge', if({is_segment}, to_node, NULL), backward, forward
        ) AS (node_id, kind, other, inward, outward)""")
    grouped = incidences.where("other IS NOT NULL").groupBy(
        "node_id", expr("kind = 'edge' AS is_edge"), "other"
    )
    counts = (
        grouped.agg(F.max("inward").alias("inward"), F.max("outward").alias("outward"))
        .groupBy("node_id")
        .agg(
            expr("count_if(is_edge) AS degree"),
            expr("count_if(NOT is_edge) AS way_count"),
            expr("count_if(inward) AS in_degree"),
            expr("count_if(outward) AS out_degree"),
        )
    )
    role = "CASE degree WHEN 0 THEN 'isolated' WHEN 1 THEN 'dead_end' WHEN 2 THEN 'through' ELSE 'junction' END AS role"
    return (
        network.places()
        .select("node_id")
        .join(counts, "node_id", "left")
        .fillna(0)
        .selectExpr("*", role)
    )


def way_shapes(network: Network) -> DataFrame:
    """Return each stored way's total and distinct node counts, consecutive repeats, length and `shape`."""
    metrics = (
        network.steps()
        .groupBy("way_id")
        .agg(
            expr("int(count(*)) AS course_size"),
            expr("int(count(DISTINCT to_node)) AS node_count"),
            expr("int(count_if(from_node = to_node)) AS stutters"),
            F.sum("length_m").alias("length_m"),
            expr("min_by(to_node, step) = max_by(to_node, step) AS closed"),
        )
    )
    shape = """CASE WHEN node_count = 0 THEN 'empty'
                    WHEN node_count = 1 THEN 'single'
                    WHEN node_count = course_size - stutters THEN 'open'
                    WHEN node_count = course_size - stutters - 1 AND closed THEN 'ring'
                    ELSE 'self_touching' END AS shape"""
    return (
        network.ways.select("way_id")
        .join(metrics, "way_id", "left")
        .fillna(0)
        .selectExpr("*", shape)
        .drop("closed")
    )


def duplicates(network: Network) -> DataFrame:
    """Find ways with the same node sequence, in either direction, and the way to keep from each group.

    Sequences are compared by a 128-bit hash of their numbered segments. The hash is an aggregate, so no
    way is ever collected into a list.
    """
    segments = network.segments().select("way_id", "step", "from_node", "to_node")
    numbered = network.along_ways(
        segments, "step", running={"number": "1"}, totals={"total": "1"}
    )

    def build_hash_sql(segment_columns: str) -> str:
        return f"array(bit_xor(xxhash64(1, {segment_columns})), bit_xor(xxhash64(2, {segment_columns})))"

    hashes = numbered.groupBy("way_id").agg(
        expr(f"{build_hash_sql('number, from_node, to_node')} AS onward"),
        expr(f"{build_hash_sql('total + 1 - number, to_node, from_node')} AS back"),
    )
    ways = stage(hashes.selectExpr("way_id", "onward", "least(onward, back) AS course"))
    groups = ways.groupBy("course").agg(
        expr("min(struct(way_id, onward)) AS kept"), count("*").alias("group_size")
    )
    return salted_join(ways, groups.where("group_size > 1"), "course").selectExpr(
        "way_id",
        "kept.way_id AS keep_way_id",
        "group_size",
        "onward != kept.onward AS reversed",
    )


def overlaps(network: Network) -> DataFrame:
    """Find edges shared by multiple ways and flag conflicts in road class or direction."""
    segments = network.road_segments().selectExpr(
        "least(from_node, to_node) AS node_a",
        "greatest(from_node, to_node) AS node_b",
        "way_id",
        "length_m",
        "highway",
        "if(from_node < to_node, 1, -1) * (int(forward) - int(backward)) AS direction",
    )
    edges = segments.groupBy("node_a", "node_b").agg(
        countDistinct("way_id").alias("way_count"),
        F.min("way_id").alias("first_way_id"),
        F.min("length_m").alias("length_m"),
        expr("coalesce(min(highway) != max(highway), false) AS class_conflict"),
        expr("min(direction) != max(direction) AS direction_conflict"),
    )
    return edges.where("way_count > 1")


def length_quantiles(network: Network, percentiles: tuple[int, ...]) -> DataFrame:
    """Return approximate segment length percentiles per road class, with a relative rank error of at most 1/2,000."""
    quantiles = [percentile / 100 for percentile in percentiles]
    by_class = network.road_segments().groupBy(expr("coalesce(highway, '') AS highway"))
    length_stats = by_class.agg(
        count("*").alias("segment_count"),
        percentile_approx("length_m", quantiles, 2000).alias("lengths"),
    )
    return length_stats.select(
        "highway", "segment_count", posexplode("lengths").alias("index", "length_m")
    ).select(
        "highway",
        get(lit(list(percentiles)), "index").alias("pct"),
        "segment_count",
        "length_m",
    )


def drift(network: Network) -> DataFrame:
    """Compare each stored way's source geometry with its node sequence by size, length and Hausdorff distance."""
    chunk = expr(f"step div {hot_key_rows(network.ways.sparkSession)} AS chunk")
    node_chunks = (
        network.steps()
        .groupBy("way_id", chunk)
        .agg(
            count("*").alias("entries"),
            F.sum("length_m").alias("length_m"),
            expr("collect_list(named_struct('lon', to_lon, 'lat', to_lat)) AS places"),
        )
    )
    geometries = with_parsed_geometry(network.ways.repartition("way_id")).select(
        "way_id", "vertices", shape_length_m().alias("geom_length_m")
    )
    nearest_distances_udf = arrow_udf(_nearest_distances, "ARRAY<DOUBLE>")
    join_keys = ["way_id"]
    if network.hot_ways:
        node_chunks = stage(node_chunks)
        join_keys = ["way_id", "chunk"]
        geometries = geometries.join(
            node_chunks.select(*join_keys), "way_id", "left"
        ).repartition(*join_keys)
    chunk_distances = geometries.join(node_chunks, join_keys, "left").select(
        "way_id",
        size("vertices").alias("vertex_count"),
        "geom_length_m",
        "entries",
        "length_m",
        nearest_distances_udf("vertices", "places").alias("vertex_gaps"),
        array_max(nearest_distances_udf("places", "vertices")).alias("node_gap"),
    )
    ways = chunk_distances.groupBy("way_id", "vertex_count", "geom_length_m").agg(
        expr("int(coalesce(sum(entries), 0)) AS course_size"),
        expr("coalesce(sum(length_m), 0) AS course_length_m"),
        collect_list("vertex_gaps").alias("by_chunk"),
        F.max("node_gap").alias("node_gap"),
    )
    max_vertex_distance = "array_max(reduce(by_chunk, by_chunk[0], (a, b) -> zip_with(a, b, (x, y) -> least(x, y))))"
    return ways.selectExpr(
        "*",
        f"bigint(round(100 * greatest(node_gap, {max_vertex_distance}))) AS drift_cm",
    ).drop("by_chunk", "node_gap")


def _unit_vectors(places: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the row index and earth-centred unit vector of each point in a list column."""
    points = places.flatten()
    lon, lat = (np.radians(points.field(axis).to_numpy()) for axis in ("lon", "lat"))
    rows = np.repeat(
        np.arange(len(places)), places.value_lengths().fill_null(0).to_numpy()
    )
    return rows, np.column_stack(
        [np.cos(lat) * np.cos(lon), np.cos(lat) * np.sin(lon), np.sin(lat)]
    )


def _nearest_distances(places: pa.Array, targets: pa.Array) -> pa.Array:
    """Return each point's distance in metres to the nearest target in its row; rows without targets get an empty list.

    Targets are sorted by their projection onto a fixed axis. The search expands from each point's own projection
    and stops once the projected distance to the next target exceeds the best distance found so far.
    """
    (rows, points), (target_rows, target_points) = _unit_vectors(places), _unit_vectors(
        targets
    )
    has_targets = np.isin(rows, target_rows)
    rows = rows[has_targets]
    points = points[has_targets]
    direction = np.array([0.48, 0.6, 0.64])
    sorted_targets = np.unique(
        np.column_stack([target_rows, target_points @ direction, target_points]), axis=0
    )
    target_rows = sorted_targets[:, 0]
    target_projections = sorted_targets[:, 1]
    target_points = sorted_targets[:, 2:]
    projections = points @ direction
    start = np.searchsorted(
        target_rows + 1j * target_projections, rows + 1j * projections
    )
    first = np.searchsorted(target_rows, rows)
    last = np.searchsorted(target_rows, rows, "right") - 1

    min_chords = np.full(len(rows), np.inf)
    for stride in (1, -1):
        active = np.arange(len(rows))
        cursor = start + min(stride, 0)
        width = 1
        while len(active):
            clamped = np.clip(cursor, first[active], last[active])
            can_improve = (cursor == clamped) & (
                np.abs(target_projections[clamped] - projections[active])
                < min_chords[active]
            )
            active = active[can_improve]
            cursor = cursor[can_improve]
            candidate_idx = np.clip(
                cursor[:, None] + stride * np.arange(width),
                first[active, None],
                last[active, None],
            )
            window_min = np.linalg.norm(
                points[active, None] - target_points[candidate_idx], axis=2
            ).min(axis=1)
            min_chords[active] = np.minimum(min_chords[active], window_min)
            cursor = cursor + stride * width
            width = min(2 * width, 1 + _PAIRS_PER_STEP // (len(active) + 1))
    offsets = np.searchsorted(rows, np.arange(len(places) + 1)).astype(np.int32)
    return pa.ListArray.from_arrays(
        offsets, 2 * EARTH_RADIUS_M * np.arcsin(np.minimum(min_chords / 2, 1))
    )
