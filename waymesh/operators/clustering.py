"""Single-linkage clustering of nodes by distance."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import avg, expr

from waymesh.functions.geodesy import (
    FROM,
    HERE,
    TO,
    distance_m,
    enclosing_cube,
    z_order,
)
from waymesh.graph.blocks import Graph
from waymesh.graph.components import component_labels, with_component_stats
from waymesh.operators.proximity import hot_cell_threshold, pairs_within
from waymesh.operators.skew import join_many_to_many, salted_join
from waymesh.sources.scratch import stage, stage_with_count, stage_concurrently


def cluster_nearby_nodes(nodes: DataFrame, tolerance_m: float) -> DataFrame:
    """Cluster nodes transitively within `tolerance_m`, returning each with its cluster's lowest id, size and centroid.

    Nodes in one small grid cube are all within tolerance, so each cube is represented by a single leader, however
    dense it is. Cubes whose leaders are within tolerance are merged first. Members are compared only between cubes
    that are still in different components and near enough to contain a matching pair.
    """
    binned = nodes.select(
        "node_id", "lon", "lat", enclosing_cube(HERE, tolerance_m).alias("cube")
    )
    cubes = binned.groupBy("cube").agg(
        expr("min(struct(node_id, lon, lat)) AS leader"),
        expr("int(min(lon) != max(lon) OR min(lat) != max(lat)) AS varied"),
    )
    cubes = stage(
        cubes.selectExpr(
            "cube", "leader.node_id AS node", "leader.lon", "leader.lat", "varied"
        )
    )
    members = salted_join(binned, cubes.select("cube", "node"), "cube").drop("cube")
    members, candidates = stage_concurrently(
        members, _find_candidate_leader_pairs(cubes.drop("cube"), tolerance_m)
    )

    leader_graph = Graph.of(candidates.where("is_close").drop("is_close"))
    labels = component_labels(leader_graph)
    unmerged, n_unmerged = stage_with_count(
        _filter_unmerged_pairs(candidates.where("NOT is_close"), labels)
    )
    if n_unmerged:
        new_edges = (
            _filter_by_member_distance(unmerged, members, tolerance_m)
            .select(*leader_graph.edges.columns)
            .distinct()
        )
        labels = component_labels(Graph.of(leader_graph.edges.union(new_edges)))

    clusters, _ = with_component_stats(
        members, labels, centre_lon=avg("lon"), centre_lat=avg("lat")
    )
    return clusters.selectExpr(
        "node_id",
        "group_id AS cluster_id",
        "group_size AS cluster_size",
        "centre_lon",
        "centre_lat",
    )


def _find_candidate_leader_pairs(leaders: DataFrame, tolerance_m: float) -> DataFrame:
    """Return leader pairs whose cubes could contain a match, flagging leaders within tolerance as `is_close`."""
    sides = leaders.toDF("src", *FROM, "src_varied"), leaders.toDF(
        "dst", *TO, "dst_varied"
    )
    return (
        pairs_within(*sides, 3 * tolerance_m, {"gap_m": (FROM, TO)})
        .where(f"src < dst AND gap_m <= {tolerance_m} * (1 + src_varied + dst_varied)")
        .select(
            "src",
            "dst",
            z_order(FROM).alias("locality"),
            expr(f"gap_m <= {tolerance_m} AS is_close"),
        )
    )


def _filter_unmerged_pairs(pairs: DataFrame, labels: DataFrame) -> DataFrame:
    for endpoint in ("src", "dst"):
        pairs = pairs.join(
            labels.selectExpr(f"node AS {endpoint}", f"label AS {endpoint}_label"),
            endpoint,
            "left",
        )
    return pairs.where("coalesce(src_label, src) != coalesce(dst_label, dst)")


def _filter_by_member_distance(
    pairs: DataFrame, members: DataFrame, tolerance_m: float
) -> DataFrame:
    points = stage(members.select("node", "lon", "lat").distinct())
    for endpoint, coords in (("src", FROM), ("dst", TO)):
        pairs = join_many_to_many(
            pairs,
            points.toDF(endpoint, *coords),
            endpoint,
            hot_cell_threshold(points.sparkSession),
        )
    return pairs.where(distance_m(FROM, TO) <= tolerance_m)
