"""Count the ways that share a node with each way, without enumerating way pairs at high-degree nodes."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_xor,
    concat_ws,
    count,
    explode,
    expr,
    lit,
    xxhash64,
)

from waymesh.functions.frames import union_all
from waymesh.operators.proximity import hot_cell_threshold
from waymesh.operators.skew import join_many_to_many, salted_join
from waymesh.sources.scratch import stage


def count_neighbours(links: DataFrame, hub_threshold: int = 32) -> DataFrame:
    """For each way in `links`, return the exact number of other ways sharing a node with it and their minimum id.

    Way pairs are enumerated only at non-hub nodes. Neighbours at hubs are counted from node degrees, and a pair that
    also shares a hub is counted only there. A node with `hub_threshold` ways or fewer is never a hub.
    """
    way_nodes = stage(links.select("way_id", "node_id").distinct())
    shared_nodes = (
        way_nodes.groupBy("node_id")
        .agg(count("*").alias("size"), F.min("way_id").alias("lowest"))
        .where("size > 1")
    )
    shared_links = stage(salted_join(way_nodes, shared_nodes, "node_id"))
    high_degree_links = _find_high_degree_nodes(
        shared_links.where(f"size > {hub_threshold}")
    )
    hubs_by_size_desc = expr(
        "sort_array(collect_list(struct(size, node_id)), false) AS hubs"
    )
    hubs_by_way = stage(
        high_degree_links.where("is_hub").groupBy("way_id").agg(hubs_by_size_desc)
    )

    non_hub_links = union_all(
        shared_links.where(f"size <= {hub_threshold}"),
        high_degree_links.where("NOT is_hub"),
    )
    links_with_hubs = salted_join(
        non_hub_links.select("way_id", "node_id"), hubs_by_way, "way_id", how="left"
    )
    ways_by_node = links_with_hubs.groupBy("node_id").agg(
        expr(
            "collect_list(named_struct('way_id', way_id, 'hubs', hubs.node_id)) AS ways"
        )
    )
    non_hub_neighbours_sql = "filter(ways, other -> other.way_id != way_id AND arrays_overlap(other.hubs, hubs) IS NOT TRUE).way_id"
    non_hub_pairs = (
        ways_by_node.selectExpr("ways", "inline(ways)")
        .selectExpr("way_id", f"explode({non_hub_neighbours_sql}) AS other")
        .distinct()
    )

    partial_results = union_all(
        way_nodes.select("way_id"),
        non_hub_pairs.selectExpr("way_id", "1L AS neighbours"),
        _count_hub_neighbours(hubs_by_way),
        shared_links.where("way_id != lowest").selectExpr(
            "stack(2, way_id, lowest, lowest, way_id) AS (way_id, other)"
        ),
    )
    return partial_results.groupBy("way_id").agg(
        expr("coalesce(sum(neighbours), 0) AS neighbour_count"),
        F.min("other").alias("first_neighbour"),
    )


def _find_high_degree_nodes(way_nodes: DataFrame) -> DataFrame:
    """Add an `is_hub` flag to the links of high-degree nodes, deduplicating nodes with identical sets of ways.

    Per way, enumerating pairs scales with the node's degree, while counting scales with the way's number of hubs.
    A node is therefore a hub only if its degree exceeds the average number of high-degree nodes on its ways.
    """
    digests = (
        bit_xor(xxhash64(lit(hash_part), "way_id")).alias(hash_part)
        for hash_part in ("high", "low")
    )
    nodes_by_digest = (
        way_nodes.groupBy("node_id", "size")
        .agg(*digests)
        .groupBy("size", "high", "low")
    )
    way_nodes = stage(
        salted_join(
            way_nodes,
            nodes_by_digest.agg(F.min("node_id").alias("node_id")),
            "node_id",
            how="left_semi",
        )
    )
    counts_by_node = salted_join(
        way_nodes, way_nodes.groupBy("way_id").count(), "way_id"
    ).groupBy("node_id")
    return stage(
        salted_join(
            way_nodes,
            counts_by_node.agg(expr("count(*) > avg(count) AS is_hub")),
            "node_id",
        )
    )


def _count_hub_neighbours(hubs_by_way: DataFrame) -> DataFrame:
    """Count each way's `neighbours` at its hubs, attributing each neighbour to the largest hub the two share.

    At a given hub, only a way's larger hubs matter. Ways with the same prefix of larger hubs form a group (`party`),
    and only groups are compared, so the k-th largest hub has at most 2^(k-1) groups regardless of its degree.
    """
    hub_prefixes = hubs_by_way.selectExpr(
        "way_id", "hubs.node_id AS ids", "posexplode(hubs) AS (rank, hub)"
    ).selectExpr(
        "way_id",
        "hub.*",
        "slice(ids, 1, rank) AS larger",
        "unhex(md5(string(slice(ids, 1, rank + 1)))) AS party",
    )
    prefix_groups = (
        hub_prefixes.where("size(larger) > 0")
        .groupBy("party", "node_id", "larger")
        .agg(count("*").alias("members"))
    )
    groups_by_hub = stage(prefix_groups).select(
        "party", "members", "node_id", explode("larger").alias("hub")
    )
    groups_by_hub = groups_by_hub.select(
        "party", "members", concat_ws(" ", "node_id", "hub").alias("hub_pair")
    )
    other_groups = groups_by_hub.withColumnRenamed("party", "other")
    group_pairs = join_many_to_many(
        groups_by_hub.drop("members"),
        other_groups,
        "hub_pair",
        hot_cell_threshold(hubs_by_way.sparkSession),
    )
    overlap_counts = (
        group_pairs.drop("hub_pair")
        .distinct()
        .groupBy("party")
        .agg(F.sum("members").alias("counted"))
    )
    hub_counts = salted_join(
        hub_prefixes.drop("larger"), overlap_counts, "party", how="left"
    )
    return hub_counts.groupBy("way_id").agg(
        expr("sum(size - coalesce(counted, 0)) - 1 AS neighbours")
    )
