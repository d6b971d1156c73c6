"""Render an OSM document as a sorted DataFrame of XML fragments."""

from collections.abc import Sequence
from dataclasses import replace
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_position,
    coalesce,
    col,
    concat_ws,
    count,
    expr,
    lit,
    posexplode,
    when,
)

from waymesh.functions.frames import union_all
from waymesh.functions.geodesy import has_valid_coordinates_sql, unlocated
from waymesh.functions.tags import exported_tags, non_null_tags
from waymesh.functions.xml import (
    XmlStyle,
    bounds_xml,
    escape_xml,
    node_xml,
    relation_xml,
    way_xml,
)
from waymesh.operators.network import Network
from waymesh.operators.ordering import rank_rows, with_window_columns, slice_number_sql
from waymesh.operators.skew import repartition_if_small

HEADER, NODES, WAYS, RELATIONS, FOOTER = range(5)


class Bounds(NamedTuple):
    min_lat: float
    min_lon: float
    max_lat: float
    max_lon: float


def compute_bounds(nodes: DataFrame, *keys: str) -> DataFrame:
    """Compute the nodes' bounding box per key as the columns of `Bounds`, which are null if there are no nodes."""
    return nodes.groupBy(*keys).agg(
        *(expr(f"{field[:3]}({field[4:]}) AS {field}") for field in Bounds._fields)
    )


def union_osm_elements(
    nodes: DataFrame, ways: DataFrame, keys: Sequence[str] = ()
) -> DataFrame:
    """Union located nodes and assembled ways in file order, distinguished by `section`.

    Ways are much more expensive to render than nodes, so each section is sorted separately across all tasks.
    The union preserves the partition order of its inputs.
    """
    sections = (
        nodes.selectExpr(
            *keys,
            f"{NODES} AS section",
            "node_id AS id",
            "0 AS chunk",
            "lon",
            "lat",
            "tags",
        ),
        ways.selectExpr(
            *keys,
            f"{WAYS} AS section",
            "way_id AS id",
            "chunk",
            "closes",
            "refs",
            "tags",
        ),
    )
    return union_all(*(section.orderBy(*keys, "id", "chunk") for section in sections))


def render_osm_document(
    nodes: DataFrame,
    ways: DataFrame,
    style: XmlStyle,
    bounds: Bounds | None = None,
    key: str | None = None,
    relations: DataFrame | None = None,
) -> DataFrame:
    """Render the header, nodes, ways, relations and footer as `xml`, ordered by `section`, `id` and `chunk`.

    `nodes` must have valid coordinates and `ways` must be assembled. `bounds` defaults to the nodes' bounding box.
    With a `key` column in both tables there is one document per key, each with its own bounds. XML is
    rendered after the sort, so only ids, coordinates and raw tags are shuffled.
    """
    keys = [key] if key else []
    if bounds is None or key:
        bounding_boxes = compute_bounds(nodes, *keys)
    else:
        bounds_columns = (
            lit(float(value)).alias(field) for field, value in bounds._asdict().items()
        )
        bounding_boxes = nodes.sparkSession.range(0, 1, 1, 1).select(*bounds_columns)
    header_xml = concat_ws("\n", lit(style.opening("osm")), bounds_xml())
    header = bounding_boxes.select(
        *keys, lit(HEADER).alias("section"), header_xml.alias("text")
    )
    footer = bounding_boxes.selectExpr(
        *keys, f"{FOOTER} AS section", "'</osm>' AS text"
    )

    sort_columns = [*keys, "section", "id", "chunk"]
    xml = when(expr(f"section = {NODES}"), node_xml(style)).when(
        expr(f"section = {WAYS}"), way_xml(style)
    )
    body = [union_osm_elements(nodes, ways, keys)]
    if relations is not None:
        relation_columns = (
            lit(RELATIONS).alias("section"),
            "id",
            relation_xml(style).alias("text"),
        )
        body.append(relations.orderBy(*keys, "id").select(*keys, *relation_columns))
    document = union_all(header, *body, footer)
    if key:
        # Spark does not track a union's ordering. A partitioned write would sort by the key alone and lose it.
        document = document.sortWithinPartitions(*sort_columns)
    return document.select(*sort_columns, xml.otherwise(col("text")).alias("xml"))


def find_unrenderable_nodes(nodes: DataFrame) -> DataFrame:
    """Return the `node_id` and `reason` of each node that an export skips."""
    reason = "if(lon IS NULL OR lat IS NULL, 'no_coordinate', 'not_on_earth') AS reason"
    return nodes.where(unlocated()).selectExpr("node_id", reason)


def find_skipped_elements(network: Network) -> DataFrame:
    """Return the `kind`, `id` and `reason` of each stored node and way that an export skips."""
    links = network.join_by_node(
        network.links,
        network.nodes.selectExpr("node_id", "true AS resolves"),
        how="left",
    )
    ways = network.ways.join(
        links.groupBy("way_id").agg(count("resolves").alias("refs")), "way_id", "left"
    )
    return union_all(
        find_unrenderable_nodes(network.nodes).selectExpr(
            "'node' AS kind", "node_id AS id", "reason"
        ),
        ways.where("coalesce(refs, 0) = 0").selectExpr(
            "'way' AS kind",
            "way_id AS id",
            "if(refs IS NULL, 'no_links', 'only_missing_nodes') AS reason",
        ),
    )


def union_element_tags(nodes: DataFrame, ways: DataFrame) -> DataFrame:
    """Return the `kind`, `id` and `tags` of all nodes and ways."""
    return union_all(
        nodes.selectExpr("'node' AS kind", "node_id AS id", "tags"),
        ways.selectExpr("'way' AS kind", "way_id AS id", "tags"),
    )


def explode_escaped_tags(elements: DataFrame) -> DataFrame:
    """Return one XML-escaped row per exported tag, numbered in export order, with and without double quotes."""
    tags = repartition_if_small(elements.where("tags IS NOT NULL")).select(
        "kind", "id", posexplode(exported_tags()).alias("index", "tag")
    )
    return tags.select(
        "kind",
        "id",
        expr("index + 1 AS ordinal"),
        escape_xml("tag.key").alias("k"),
        escape_xml("tag.value").alias("v_kept"),
        escape_xml("tag.value", quotes="drop").alias("v_dropped"),
    )


def count_elements(network: Network) -> DataFrame:
    """Count the stored and exported rows per `kind`."""
    ref_counts = (
        network.resolved_links().groupBy("way_id").agg(count("*").alias("refs"))
    )
    unpivot_sql = """inline(array(
        named_struct('kind', 'way', 'stored', stored, 'exported', exported),
        named_struct('kind', 'link', 'stored', 0L, 'exported', coalesce(refs, 0))))"""
    counts = union_all(
        network.nodes.selectExpr(
            "'node' AS kind",
            "count(*) AS stored",
            f"count_if({has_valid_coordinates_sql()}) AS exported",
        ),
        network.links.selectExpr(
            "'link' AS kind", "count(*) AS stored", "0L AS exported"
        ),
        network.ways.join(ref_counts, "way_id", "left")
        .selectExpr(
            "count(*) AS stored", "count(refs) AS exported", "sum(refs) AS refs"
        )
        .selectExpr(unpivot_sql),
    )
    return counts.groupBy("kind").agg(
        F.sum("stored").alias("stored_count"), F.sum("exported").alias("exported_count")
    )


def assign_slices(df: DataFrame, key: str, num_slices: int) -> DataFrame:
    """Add each row's rank `seq` by `key` and its `slice_no`. Slices are contiguous; sizes differ by at most one."""
    ranked, row_count = rank_rows(df, [key], "seq")
    return ranked.withColumn(
        "slice_no", expr(slice_number_sql("seq", row_count, num_slices))
    )


def assign_ref_slices(network: Network, num_slices: int) -> DataFrame:
    """Return the exported links with their way's `slice_no` and their rank `seq` in it. Ways never span slices."""
    way_slices = assign_slices(
        network.ways.select("way_id"), "way_id", num_slices
    ).drop("seq")
    refs = network.join_by_way(network.resolved_links(), way_slices)
    return with_window_columns(
        refs,
        "slice_no",
        ["way_id", "position", "node_id"],
        split=True,
        running={"seq": "1"},
    )


def page(
    df: DataFrame, key: str, limit: int | None = None, offset: int = 0
) -> DataFrame:
    """Return up to `limit` rows after the first `offset` in `key` order, with their rank `seq`.

    Unlike `offset` and `limit` on a DataFrame, this does not send the skipped rows through a single task.
    """
    ranked, _ = rank_rows(df, [key], "seq")
    return ranked.where(
        f"seq > {offset}"
        if limit is None
        else f"seq BETWEEN {offset + 1} AND {offset + limit}"
    )


def paginate_refs(
    network: Network, limit: int | None = None, offset: int = 0
) -> DataFrame:
    """Return the exported links for one page of ways, in export order."""
    ways = page(network.ways.select("way_id"), "way_id", limit, offset)
    return network.join_by_way(network.resolved_links(), ways, "left_semi").orderBy(
        "way_id", "position", "node_id"
    )


def reconcile(network: Network, exported: DataFrame) -> DataFrame:
    """Compare every stored node and way with the elements read back from a file."""
    refs = exported.where("kind = 'way'").selectExpr("id", "explode(refs) AS node_id")
    refs = refs.groupBy("id", "node_id").agg(count("*").alias("uses"))
    dangling_refs = network.join_by_node(
        refs,
        exported.where("kind = 'node'").selectExpr("id AS node_id"),
        how="left_anti",
    )
    way_counts = (
        union_all(
            network.links.selectExpr("way_id AS id", "1 AS stored"),
            dangling_refs.select("id", "uses"),
        )
        .groupBy(lit("way").alias("kind"), "id")
        .agg(count("stored").alias("stored_refs"), F.sum("uses").alias("dangling"))
    )
    joined = (
        union_element_tags(network.nodes, network.ways)
        .join(
            exported.selectExpr(
                "kind", "id", "refs", "tags AS written_tags", "true AS found"
            ),
            ["kind", "id"],
            "left",
        )
        .join(way_counts, ["kind", "id"], "left")
        .withColumn("stored_tags", non_null_tags())
    )
    return joined.selectExpr(
        "kind",
        "id",
        "found IS NOT NULL AS in_file",
        "CASE WHEN found THEN int(if(kind = 'way', stored_refs - size(refs), 0)) END AS lost_refs",
        "CASE WHEN found THEN int(coalesce(dangling, 0)) END AS dangling_refs",
        "CASE WHEN found THEN size(array_except(stored_tags, written_tags)) END AS changed_tags",
    )


def render_change_document(changes: DataFrame, style: XmlStyle) -> DataFrame:
    """Render an osmChange document as `xml` in file order. Nodes precede ways, except among deletions."""
    actions = ["create", "modify", "delete"]
    delimiters = [
        f"{style.opening('osmChange')}\n<create>",
        "</create>\n<modify>",
        "</modify>\n<delete>",
        "</delete>\n</osmChange>",
    ]
    delimiter_rows = changes.sparkSession.range(0, 1, 1, 1).select(
        posexplode(lit(delimiters)).alias("section", "text")
    )
    elements = changes.withColumn(
        "section", array_position(lit(actions), col("action")) - 1
    ).selectExpr(
        "*",
        "(kind = 'node') = (action = 'delete') AS comes_second",
        "0 AS chunk",
        "true AS closes",
    )

    def render_element(version: int) -> Column:
        versioned_style = replace(style, version=version)
        return when(expr("kind = 'node'"), node_xml(versioned_style)).otherwise(
            way_xml(versioned_style)
        )

    xml = when(expr("action = 'create'"), render_element(style.version)).otherwise(
        render_element(style.version + 1)
    )
    return (
        union_all(elements, delimiter_rows)
        .orderBy("section", "comes_second", "id")
        .select(coalesce("text", xml).alias("xml"))
    )
