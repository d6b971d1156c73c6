"""Diagnostics for snapping raw ways to a grid: connectivity, displacement, layer separation and id collisions."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    countDistinct,
    explode,
    expr,
    hll_sketch_agg,
    inline,
    lit,
    min_by,
    pmod,
    size,
    spark_partition_id,
    struct,
    when,
)

from waymesh.functions.frames import union_all
from waymesh.functions.geodesy import HERE, distance_m, place
from waymesh.functions.grid import DEFAULT_GRID, TILE_CELLS, Grid
from waymesh.operators.network import join_with_commas
from waymesh.operators.points import valid_points
from waymesh.operators.skew import salted_join
from waymesh.operators.topology import place_nodes
from waymesh.operators.ways import (
    validate_ways,
    filter_linked_ways,
    overflows,
    way_links,
    way_refs,
)
from waymesh.sources.scratch import stage

_MERGE_BUCKETS = 256


def _node_owners(node_refs: DataFrame, *keys: str) -> DataFrame:
    """Return each node's `links` count and `owner`: the only way that uses it, or null if it is shared."""
    return node_refs.groupBy(*keys, "node_id").agg(
        count("*").alias("links"),
        expr("CASE WHEN min(way_id) = max(way_id) THEN min(way_id) END AS owner"),
    )


def shared_nodes(validated_ways: DataFrame, grid: Grid = DEFAULT_GRID) -> DataFrame:
    """Return each linked way's `refs`, distinct node count and number of nodes shared with other ways.

    The shared count is the total minus the nodes exclusive to the way. An exclusive node belongs to exactly
    one way, so this avoids a skewed join between links and hot nodes.
    """
    ways = stage(
        filter_linked_ways(validated_ways).select(
            "way_id", way_refs(grid).alias("refs")
        )
    )
    owners = _node_owners(ways.selectExpr("way_id", "explode(refs) AS node_id")).where(
        "owner IS NOT NULL"
    )
    exclusive_counts = owners.groupBy(col("owner").alias("way_id")).agg(
        count("*").alias("own")
    )
    node_counts = ways.select(
        "way_id",
        join_with_commas("refs").alias("refs"),
        expr("size(array_distinct(refs)) AS node_count"),
    )
    return node_counts.join(exclusive_counts, "way_id", "left").selectExpr(
        *node_counts.columns, "int(node_count - coalesce(own, 0)) AS shared_count"
    )


def id_collisions(links: DataFrame) -> DataFrame:
    """Find node ids that map to more than one (cell, layer) pair, with the cause and extent of each collision."""
    links = stage(links.select("node_id", "way_id", "position", "x", "y", "layer"))
    spans = links.groupBy("node_id").agg(
        *(
            expr(f"bigint(max({column})) - min({column}) AS {column}_span")
            for column in ("x", "y", "layer")
        )
    )
    colliding_links = salted_join(
        links, spans.where("x_span > 0 OR y_span > 0 OR layer_span > 0"), "node_id"
    )
    return colliding_links.groupBy("node_id").agg(
        countDistinct("x", "y", "layer").alias("place_count"),
        count("*").alias("link_count"),
        countDistinct("way_id").alias("way_count"),
        expr(
            "if(any(layer = 0), 'zero_layer', if(max(layer_span) > 0, 'cross_layer', 'same_layer')) AS cause"
        ),
        F.max("x_span").alias("x_span"),
        F.max("y_span").alias("y_span"),
    )


def displacement(links: DataFrame, threshold_m: float = 1.0) -> DataFrame:
    """Measure how many of each way's vertices move, and how far, when they are snapped to their nodes."""
    links = stage(links.select("node_id", "way_id", "position", *HERE))
    nodes = place_nodes(links).withColumnsRenamed(
        {"lon": "node_lon", "lat": "node_lat"}
    )
    shifts = salted_join(links, nodes, "node_id").withColumn(
        "shift_m", distance_m(HERE, place("node_"))
    )
    return shifts.groupBy("way_id").agg(
        expr("int(count(*)) AS link_count"),
        expr("int(count_if(lon != node_lon OR lat != node_lat)) AS moved_links"),
        expr(f"int(count_if(shift_m > {threshold_m})) AS far_links"),
        F.max("shift_m").alias("max_shift_m"),
    )


def separated_cells(links: DataFrame) -> DataFrame:
    """Find cells with links on multiple layers, and report those layers and the lowest way id on the top one."""
    layer_ranges = links.groupBy("way_id", "x", "y").agg(
        F.min("layer").alias("low"), F.max("layer").alias("high")
    )
    cells = layer_ranges.groupBy("x", "y").agg(
        expr("sort_array(array_union(collect_set(low), collect_set(high))) AS layers"),
        count("*").alias("way_count"),
        expr("min(struct(-bigint(high), way_id)).way_id AS top_way_id"),
    )
    return cells.where("size(layers) > 1").withColumn(
        "layers", join_with_commas("layers")
    )


def find_layer_end_gaps(
    validated_ways: DataFrame, grid: Grid = DEFAULT_GRID
) -> DataFrame:
    """Find way endpoints whose node is not shared even though other ways pass through the same cell.

    The other ways must be on different layers, or they would share the node. Each endpoint therefore needs only
    the cell's way count and its two lowest way ids, one of which may be the endpoint's own way.
    """
    links = way_links(
        validated_ways.withColumn("size", size("vertices")), grid, keep=("size",)
    )
    links = stage(
        links.selectExpr(
            "way_id",
            "position",
            "layer",
            "node_id",
            "x",
            "y",
            "position IN (1, size) AS is_end",
        )
    )
    end_sql = "CASE WHEN is_end THEN struct(way_id, position, layer, x, y) END"
    unshared_endpoints = (
        links.groupBy("node_id")
        .agg(
            expr("min(way_id) = max(way_id) AS unshared"),
            expr(f"array(min({end_sql}), max({end_sql})) AS ends"),
        )
        .where("unshared")
        .selectExpr("node_id", "inline(array_distinct(array_compact(ends)))")
    )
    cell_ways = links.groupBy("x", "y", col("way_id").alias("other_way_id")).agg(
        min_by("layer", "position").alias("other_layer")
    )
    shared_cells = (
        cell_ways.groupBy("x", "y")
        .agg(expr("count(*) - 1 AS other_ways"))
        .where("other_ways > 0")
    )
    lowest_two_ways = (
        cell_ways.selectExpr(
            "*", "row_number() OVER (PARTITION BY x, y ORDER BY other_way_id) AS rank"
        )
        .where("rank <= 2")
        .groupBy("x", "y")
        .agg(
            expr(
                "sort_array(collect_list(struct(other_way_id, other_layer))) AS lowest"
            )
        )
    )
    gaps = unshared_endpoints.join(
        shared_cells.join(lowest_two_ways, ["x", "y"]), ["x", "y"]
    )
    other_way_sql = (
        "filter(lowest, visitor -> visitor.other_way_id != way_id)[0] AS other"
    )
    return gaps.selectExpr("*", other_way_sql).select(
        "way_id", "position", "layer", "node_id", "other_ways", "other.*"
    )


def _validate_per_grid(ways: DataFrame, grids: Sequence[Grid]) -> list[DataFrame]:
    """Return, for each grid, the ways that are valid or fail only with an id overflow. Ways are decoded once."""
    candidates = validate_ways(ways, grids[0]).where(
        "fault IS NULL OR fault = 'id_overflow'"
    )
    decoded = stage(
        candidates.select(
            "way_id", "arc_uuid", "status", "vertices", "way_layer", "start_layer"
        )
    )
    return [
        decoded.withColumn("fault", when(overflows(grid), "id_overflow"))
        for grid in grids
    ]


def _sweep_values(
    ways: DataFrame, column: str, values: Sequence[int], data_type: str
) -> DataFrame:
    """Return one row per value of a parameter sweep, so that values with no remaining ways are still reported."""
    return ways.sparkSession.range(0, 1, 1, 1).select(
        explode(array(*(lit(value).cast(data_type) for value in values))).alias(column)
    )


def compare_resolutions(
    ways: DataFrame, points: DataFrame, grids: Sequence[Grid]
) -> DataFrame:
    """Compute connectivity metrics and collapsed link counts for each grid resolution."""
    refs_by_way = union_all(
        *(
            filter_linked_ways(df).select(
                lit(grid.resolution).alias("resolution"),
                "way_id",
                way_refs(grid).alias("refs"),
            )
            for grid, df in zip(grids, _validate_per_grid(ways, grids))
        )
    )
    refs_by_way = stage(refs_by_way)
    nodes = stage(
        _node_owners(
            refs_by_way.selectExpr("resolution", "way_id", "explode(refs) AS node_id"),
            "resolution",
        )
    )
    join_keys = array(
        *(
            struct(
                lit(grid.resolution).alias("resolution"),
                grid.node_id().alias("node_id"),
            )
            for grid in grids
        )
    )
    point_counts = (
        valid_points(points.distinct())
        .select(inline(join_keys))
        .groupBy("resolution", "node_id")
        .count()
    )
    exclusive_link_counts = (
        nodes.where("owner IS NOT NULL")
        .groupBy("resolution", col("owner").alias("way_id"))
        .agg(F.sum("links").alias("size"))
    )
    collapsed_count_sql = "size(filter(refs, (id, index) -> id = get(refs, index - 1)))"
    metrics = union_all(
        _sweep_values(ways, "resolution", [grid.resolution for grid in grids], "int"),
        nodes.selectExpr(
            "resolution",
            "links AS link_count",
            "1 AS node_count",
            "int(owner IS NULL) AS shared_nodes",
        ),
        refs_by_way.selectExpr(
            "resolution", f"{collapsed_count_sql} AS collapsed_links"
        ),
        refs_by_way.selectExpr("resolution", "way_id", "size(refs) AS size")
        .join(exclusive_link_counts, exclusive_link_counts.columns)
        .selectExpr("resolution", "1 AS isolated_ways"),
        point_counts.join(nodes, ["resolution", "node_id"], "left_semi").selectExpr(
            "resolution", "count AS matched_points"
        ),
    )
    return metrics.groupBy("resolution").agg(
        *(expr(f"coalesce(sum({name}), 0) AS {name}") for name in metrics.columns[1:])
    )


def compare_primes(ways: DataFrame, grids: Sequence[Grid]) -> DataFrame:
    """Count id overflows and collisions for each grid prime. Layer 0 links are excluded: they collide for any prime."""
    validated_dfs = [
        df.withColumn("prime", lit(grid.prime).cast("long"))
        for grid, df in zip(grids, _validate_per_grid(ways, grids))
    ]
    links = union_all(
        *(
            way_links(df, grid, keep=("prime",))
            for grid, df in zip(grids, validated_dfs)
        )
    )
    node_cells = (
        links.where("layer != 0")
        .select("prime", "node_id", "x", "y", "layer")
        .distinct()
    )
    metrics = union_all(
        _sweep_values(ways, "prime", [grid.prime for grid in grids], "long"),
        union_all(*validated_dfs).where("fault IS NOT NULL").select("prime", "fault"),
        node_cells.groupBy("prime", "node_id").agg(count("*").alias("places")),
    )
    return metrics.groupBy("prime").agg(
        count("fault").alias("overflow_ways"),
        expr("coalesce(sum(places), 0) AS place_count"),
        count("node_id").alias("node_count"),
        expr("count_if(places > 1) AS colliding_nodes"),
        F.min("node_id").alias("min_node_id"),
        F.max("node_id").alias("max_node_id"),
    )


def estimate_nodes_per_tile(links: DataFrame) -> DataFrame:
    """Count links and estimate distinct nodes (HLL sketch, standard error under 1%) per map tile and for `all`."""
    tile = expr(
        f"concat(floor(x / {TILE_CELLS}), '/', floor(y / {TILE_CELLS})) AS tile"
    )
    tiles = stage(
        links.groupBy(tile).agg(
            count("*").alias("link_count"), hll_sketch_agg("node_id", 14).alias("nodes")
        )
    )
    return union_all(
        tiles.selectExpr(
            "tile", "link_count", "hll_sketch_estimate(nodes) AS node_estimate"
        ),
        tiles.selectExpr(
            "'all' AS tile",
            "coalesce(sum(link_count), 0) AS link_count",
            "hll_sketch_estimate(hll_union_agg(nodes)) AS node_estimate",
        ),
    )


def estimate_hot_nodes(links: DataFrame, support_denominator: int = 1000) -> DataFrame:
    """Find node ids with at least 1 / `support_denominator` of all links, using a one-pass frequent-items sketch.

    The sketch error is under a quarter of that threshold. Filtering at three quarters of it therefore reports
    every id that meets the threshold and none below half of it.
    """
    max_tracked = 16 * support_denominator
    # Merge the sketches in two stages so that no single task receives a sketch from every other task.
    buckets = links.withColumn(
        "lane", pmod(spark_partition_id(), _MERGE_BUCKETS)
    ).groupBy("lane")
    sketches = buckets.agg(
        expr(f"approx_top_k_accumulate(node_id, {max_tracked}) AS sketch"),
        count("*").alias("links"),
    )
    # Group by a constant key: in a global aggregation, a task with no sketch makes the merge fail.
    merged = sketches.groupBy(expr("lane >= 0")).agg(
        expr(f"approx_top_k_combine(sketch, {max_tracked}) AS sketch"),
        F.sum("links").alias("total_links"),
    )
    top_k_sql = f"inline(approx_top_k_estimate(sketch, {2 * support_denominator})) AS (node_id, link_estimate)"
    estimates = merged.selectExpr(top_k_sql, "total_links")
    return estimates.where(
        f"link_estimate * {4 * support_denominator} >= 3 * total_links"
    )
