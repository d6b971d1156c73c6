"""Detect undershoots: dead ends that stop just short of another way's node.

Dead ends are joined to *sites* (distinct node locations) rather than to individual nodes, because one
site may contain very many nodes. The excluded nodes (`mates`), which share a way with the dead end, are
few. A site's size and their ranks determine both the candidate count and the lowest-ranked candidate.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import collect_set, expr

from waymesh.functions.geodesy import HERE, TIE_TOLERANCE_M, place
from waymesh.operators.network import Network
from waymesh.operators.ordering import with_window_columns
from waymesh.operators.proximity import pairs_within
from waymesh.operators.skew import hot_keys, salted_join
from waymesh.sources.scratch import stage


def find_near_misses(network: Network, radius_m: float) -> DataFrame:
    """Return the candidate count and nearest candidate for each dead end that has any.

    Candidates are network nodes within `radius_m` that share no way with the dead end.
    """
    unpivot_sql = "stack(2, from_node, to_node, from_lon, from_lat, to_node, from_node, to_lon, to_lat)"
    endpoints = stage(
        network.segments().selectExpr(
            "way_id", f"{unpivot_sql} AS (node_id, other, lon, lat)"
        )
    )
    nodes = stage(_rank_nodes_by_site(endpoints))
    sites = nodes.where("rank = 1").selectExpr(
        "site", "size", "lon AS site_lon", "lat AS site_lat"
    )
    dead_ends = stage(_with_excluded_neighbours(network, endpoints, nodes, radius_m))

    def find_candidate_sites(query_nodes: DataFrame) -> DataFrame:
        pairs = pairs_within(
            query_nodes, sites, radius_m, {"gap_m": (HERE, place("site_"))}
        )
        return pairs.withColumn(
            "free", expr("size - coalesce(mates[site].taken, 0)")
        ).where("free > 0")

    # Compute the pairs twice and reduce them immediately, so pairs in dense areas are never staged or shuffled.
    candidate_stats = (
        find_candidate_sites(dead_ends)
        .groupBy("node_id")
        .agg(F.sum("free"), F.min("gap_m"))
    )
    matched_dead_ends = stage(
        dead_ends.join(
            candidate_stats.toDF("node_id", "candidate_count", "least"), "node_id"
        )
    )
    nearest_sites = (
        find_candidate_sites(matched_dead_ends)
        .where(f"gap_m <= least + {TIE_TOLERANCE_M}D")
        .selectExpr(
            "node_id",
            "candidate_count",
            "gap_m",
            "site",
            "coalesce(mates[site].first_free, 1) AS rank",
        )
        .transform(stage)
    )
    nearest_nodes = salted_join(
        nearest_sites,
        nodes.selectExpr("site", "rank", "node_id AS near_node_id"),
        ["site", "rank"],
    )
    best_matches = nearest_nodes.groupBy("node_id", "candidate_count").agg(
        expr("min(struct(near_node_id, gap_m)) AS near")
    )
    return best_matches.select("node_id", "candidate_count", "near.*")


def _rank_nodes_by_site(endpoints: DataFrame) -> DataFrame:
    """Return each network node with a `dead_end` flag, its `site`, its `rank` by id there, and the site's `size`."""
    nodes = endpoints.groupBy("node_id", *HERE).agg(
        expr("min(other) = max(other) AS dead_end")
    )
    nodes = stage(nodes.withColumn("site", expr("concat(lon, ' ', lat)")))
    is_skewed = bool(hot_keys(nodes, "site"))
    return with_window_columns(
        nodes,
        "site",
        ["node_id"],
        split=is_skewed,
        running={"rank": "1"},
        totals={"size": "1"},
    )


def _with_excluded_neighbours(
    network: Network, endpoints: DataFrame, nodes: DataFrame, radius_m: float
) -> DataFrame:
    """Return each dead end with `mates`, a map from nearby site to its excluded node count and first eligible rank.

    The excluded nodes are the dead end itself and the nodes within `radius_m` that share a way with it.
    """
    way_nodes = stage(
        network.join_by_node(endpoints.select("way_id", "node_id").distinct(), nodes)
    )
    dead_ends = way_nodes.where("dead_end").select("way_id", "node_id", *HERE)
    way_sites = way_nodes.selectExpr(
        "way_id", "site", "rank", "lon AS site_lon", "lat AS site_lat"
    )
    first_eligible_rank = (
        "array_min(array_except(sequence(1L, size(ranks) + 1), ranks))"
    )
    map_entry = f"struct(site, struct(size(ranks) AS taken, {first_eligible_rank} AS first_free))"
    return (
        pairs_within(
            dead_ends,
            way_sites,
            radius_m,
            {"gap_m": (HERE, place("site_"))},
            same=["way_id"],
        )
        .groupBy("node_id", *HERE, "site")
        .agg(collect_set("rank").alias("ranks"))
        .groupBy("node_id", *HERE)
        .agg(expr(f"map_from_entries(collect_list({map_entry})) AS mates"))
    )
