"""Derive routing data from a network: pieces between junctions, turns and simplified geometries."""

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf, col, count, expr, lit, max_by, min_by, size

from waymesh.functions.frames import union_all
from waymesh.functions.geodesy import FROM, TO, bearing
from waymesh.functions.tags import non_null_tags
from waymesh.operators.network import Network, with_locality
from waymesh.operators.proximity import hot_cell_threshold
from waymesh.operators.skew import hot_keys, salted_join
from waymesh.session import block_edges
from waymesh.sources.scratch import stage, stage_with_count

_SPAN_KEYS = ("piece_no", "span")


def _assign_piece_numbers(
    network: Network, stops: DataFrame, pinned_nodes: DataFrame | None = None
) -> DataFrame:
    """Assign each stop the 1-based `piece_no` of its incoming segment.

    A piece ends at every node that occurs more than once among all stops, and at every node in `pinned_nodes`.
    """
    stops = stage(stops)
    split_nodes = (
        stops.groupBy(col("to_node").alias("node_id"))
        .count()
        .where("count > 1")
        .select("node_id")
    )
    split_nodes = (
        split_nodes
        if pinned_nodes is None
        else split_nodes.union(pinned_nodes).distinct()
    )
    flagged = network.join_by_node(
        stops, split_nodes.withColumn("is_cut", lit(True)), "to_node", "left"
    )
    flagged = flagged.withColumn(
        "ends_piece", expr("int(is_cut IS NOT NULL AND from_node IS NOT NULL)")
    )
    counted = network.along_ways(
        flagged, "step", running={"pieces_ended": "ends_piece"}
    )
    return counted.selectExpr(
        *stops.columns, "int(pieces_ended - ends_piece + 1) AS piece_no"
    )


def pieces(network: Network) -> DataFrame:
    """Split ways at junctions into one row per piece, with its endpoints, length, directions, class and `locality`."""
    stops = (
        network.along_ways(network.stops(), "step", totals={"stops": "1"})
        .where("stops > 1")
        .drop("stops")
    )
    segments = _assign_piece_numbers(network, stops).where("from_node IS NOT NULL")
    merged = (
        with_locality(segments)
        .groupBy("way_id", "piece_no")
        .agg(
            min_by("from_node", "step").alias("from_node"),
            max_by("to_node", "step").alias("to_node"),
            expr("int(count(*)) AS segment_count"),
            F.sum("length_m").alias("length_m"),
            F.min("locality").alias("locality"),
        )
    )
    return network.join_by_way(
        merged, network.roads().select("way_id", "forward", "backward", "highway")
    )


def turns(network: Network) -> DataFrame:
    """Return every permitted turn at nodes of degree 3 or more, with its angle (0 is straight, right is positive).

    Node 0 is excluded because it does not represent a single location.
    """
    segments = network.road_segments().withColumns(
        {"onward": bearing(FROM, TO), "back": bearing(TO, FROM)}
    )
    incident_edges = segments.selectExpr(
        """stack(2, from_node, to_node, onward, backward, forward, to_node, from_node, back, forward, backward)
            AS (via_node, neighbour, bearing, inward, outward)"""
    )
    incident_edges = incident_edges.where("via_node != 0").groupBy(
        "via_node", "neighbour"
    )
    incident_edges = stage(
        incident_edges.agg(
            *(F.max(name).alias(name) for name in ("bearing", "inward", "outward"))
        )
    )
    junctions = (
        incident_edges.groupBy("via_node")
        .count()
        .where("count >= 3")
        .select("via_node")
    )
    hot_nodes = hot_keys(
        incident_edges, "via_node", hot_cell_threshold(incident_edges.sparkSession)
    )

    incoming = incident_edges.where("inward").selectExpr(
        "via_node", "neighbour AS from_node", "bearing AS from_bearing"
    )
    outgoing = incident_edges.where("outward").selectExpr(
        "via_node", "neighbour AS to_node", "bearing AS to_bearing"
    )
    incoming = salted_join(incoming, junctions, "via_node", hot_nodes, "left_semi")
    angle = "int(pmod(bigint(round(to_bearing - from_bearing - 180)) + 179, 360) - 179) AS angle"
    edge_pairs = salted_join(incoming, outgoing, "via_node", hot_nodes).where(
        "from_node != to_node"
    )
    return edge_pairs.selectExpr("from_node", "via_node", "to_node", angle)


def simplify(network: Network, tolerance_degrees: float) -> DataFrame:
    """Simplify ways with Douglas-Peucker and return the retained links, renumbered, with their way's `size_before`.

    Endpoints, junctions and tagged nodes are always retained, which preserves connectivity. Each piece between
    them is simplified independently. A piece too long for one task is first split where the algorithm would split it.
    """
    tagged_nodes = (
        network.places()
        .where("tags IS NOT NULL")
        .where(size(non_null_tags()) > 0)
        .select("node_id")
    )
    to_point = (
        "named_struct('step', step, 'node_id', to_node, 'lon', to_lon, 'lat', to_lat)"
    )
    from_point = "named_struct('step', NULL, 'node_id', from_node, 'lon', from_lon, 'lat', from_lat)"
    line = f"array_prepend(sort_array(collect_list(if(is_dropped, NULL, {to_point}))), min_by({from_point}, step))"
    stops = _assign_piece_numbers(network, network.stops(), tagged_nodes).selectExpr(
        "*", "0L AS span", "false AS is_dropped"
    )
    if network.hot_ways:
        stops = _split_long_spans(network, stops, tolerance_degrees)
    lines = stops.groupBy("way_id", *_SPAN_KEYS).agg(
        expr(f"filter({line}, point -> point.node_id IS NOT NULL) AS line"),
        count("*").alias("stops"),
    )

    def simplify_batch(batch: pa.Array) -> pa.Array:
        return _douglas_peucker(batch, tolerance_degrees)

    simplified = lines.select(
        "way_id",
        "stops",
        arrow_udf(simplify_batch, lines.schema["line"].dataType.simpleString())(
            "line"
        ).alias("line"),
    )
    retained = simplified.selectExpr(
        "way_id", "stops", "size(line) AS size", "posexplode(line) AS (index, stop)"
    )
    retained = retained.selectExpr(
        "way_id", "stop.*", "if(index = size - 1, stops, 0) AS stops"
    ).where("step IS NOT NULL")
    numbered = network.along_ways(
        retained, "step", running={"position": "1"}, totals={"size_before": "stops"}
    )
    return numbered.selectExpr(
        "way_id", "int(position)", "node_id", "lon", "lat", "int(size_before)"
    )


def _split_long_spans(
    network: Network, stops: DataFrame, tolerance: float
) -> DataFrame:
    """Run the first levels of Douglas-Peucker as aggregations until each span's remaining stops fit in one task.

    Stops after a span's farthest stop take its step as their `span`. If the farthest stop is within the tolerance,
    all interior stops are marked `is_dropped` instead.
    """
    first_point = "named_struct('lon', coalesce(from_lon, to_lon), 'lat', coalesce(from_lat, to_lat))"
    last_point = "named_struct('step', step, 'lon', to_lon, 'lat', to_lat)"
    is_interior = "from_node IS NOT NULL AND step < last.step"
    x = "(to_lon - first.lon)"
    y = "(to_lat - first.lat)"
    dx = "(last.lon - first.lon)"
    dy = "(last.lat - first.lat)"
    projection = f"least(greatest(try_divide({x} * {dx} + {y} * {dy}, {dx} * {dx} + {dy} * {dy}), 0), 1)"
    deviation = f"named_struct('gap', hypot({x} - {projection} * {dx}, {y} - {projection} * {dy}), 'earliness', -step)"
    completed = []
    max_stops = max(block_edges(stops.sparkSession), 2)
    while True:
        stops = stage(stops)
        spans = stops.groupBy("way_id", *_SPAN_KEYS).agg(
            expr(f"min_by({first_point}, step) AS first"),
            expr(f"max({last_point}) AS last"),
            expr("count_if(NOT is_dropped) AS size"),
        )
        spans, long_span_count = stage_with_count(spans.where(col("size") > max_stops))
        if not long_span_count:
            return union_all(*completed, stops)
        completed.append(network.join_by_way(stops, spans, "left_anti", _SPAN_KEYS))
        long_span_stops = network.join_by_way(stops, spans, also_on=_SPAN_KEYS)
        farthest = stage(
            long_span_stops.where(is_interior)
            .groupBy("way_id", *_SPAN_KEYS)
            .agg(expr(f"max({deviation}) AS farthest"))
        )
        should_split = f"farthest.gap > {tolerance}D"
        stops = (
            network.join_by_way(long_span_stops, farthest, also_on=_SPAN_KEYS)
            .withColumn(
                "span",
                expr(
                    f"if({should_split} AND step > -farthest.earliness, -farthest.earliness, span)"
                ),
            )
            .withColumn("is_dropped", expr(f"NOT {should_split} AND {is_interior}"))
            .select(*stops.columns)
        )


def _douglas_peucker(lines: pa.Array, tolerance: float) -> pa.Array:
    """Simplify a batch of lines with vectorized Douglas-Peucker, one recursion level per iteration."""
    points = lines.flatten()
    xy = np.column_stack([points.field(axis).to_numpy() for axis in ("lon", "lat")])
    offsets = np.r_[0, np.cumsum(lines.value_lengths().to_numpy())]
    keep_mask = np.zeros(len(xy), bool)
    first, last = offsets[:-1], offsets[1:] - 1
    keep_mask[first] = keep_mask[last] = True
    while (has_interior := last - first > 1).any():
        first = first[has_interior]
        last = last[has_interior]
        interior_counts = last - first - 1
        span_idx = np.repeat(np.arange(len(interior_counts)), interior_counts)
        span_start = np.cumsum(interior_counts) - interior_counts
        point_idx = (
            first[span_idx] + 1 + np.arange(len(span_idx)) - span_start[span_idx]
        )
        chord = (xy[last] - xy[first])[span_idx]
        relative_xy = xy[point_idx] - xy[first][span_idx]
        chord_length_sq = (chord * chord).sum(axis=1)
        projection = np.clip(
            (relative_xy * chord).sum(axis=1)
            / np.where(chord_length_sq > 0, chord_length_sq, 1),
            0,
            1,
        )
        distance = np.hypot(*(relative_xy - projection[:, None] * chord).T)
        max_distance = np.maximum.reduceat(distance, span_start)
        farthest = np.minimum.reduceat(
            np.where(distance == max_distance[span_idx], point_idx, len(xy)), span_start
        )
        should_split = max_distance > tolerance
        keep_mask[farthest[should_split]] = True
        first = np.r_[first[should_split], farthest[should_split]]
        last = np.r_[farthest[should_split], last[should_split]]
    return pa.ListArray.from_arrays(
        np.r_[0, np.cumsum(keep_mask)][offsets].astype(np.int32),
        points.filter(keep_mask),
    )
