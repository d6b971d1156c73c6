"""Tests for the output tables that jobs write, and for rerunning jobs into the same directory."""

import pytest

from tests.brute_force import raw, stored, terms
from tests.brute_force.tables import ReferenceTables
from tests.comparing import (
    assert_job_matches_reference,
    assert_same_rows,
    parse_osm_file,
    collect_rows,
)
from waymesh.operators.collapsed import split_nodes
from waymesh.plans import building, editing, exporting, routing
from waymesh.sources import schemas
from waymesh.sources.stores import FolderStore


def assert_columns(df, schema):
    assert df.dtypes == [
        (name, dtype.lower().removesuffix("_ltz")) for name, dtype in schema.items()
    ]


@pytest.mark.parametrize(
    "job",
    [editing.apply_way_edits, editing.retag_stored_nodes],
    ids=lambda job: job.__name__,
)
def test_merging_a_feed_is_idempotent(spark, odd, tmp_path, job):
    for _ in range(2):
        assert_job_matches_reference(job, spark, odd, output_dir=str(tmp_path))


def test_unmatched_point_edits_are_stored(spark, odd, tmp_path):
    editing.retag_stored_nodes(spark, odd, str(tmp_path))
    tables = ReferenceTables(odd)
    unmatched_df = FolderStore(spark, tmp_path).load("missed_edits")
    assert_columns(
        unmatched_df, schemas.POINT_EDITS | {"node_id": "BIGINT", "reason": "STRING"}
    )
    expected = (
        edit
        for edit in tables.point_edits
        if terms.point_key(edit.geom) not in tables.nodes
    )
    assert_same_rows(
        unmatched_df.select("edit_id", "geom", "tags"),
        {(edit.edit_id, edit.geom, edit.tags) for edit in expected},
    )


def test_renumbered_nodes_keep_their_content_and_order(spark, odd, tmp_path):
    exporting.renumber_nodes(spark, odd, str(tmp_path))
    store = FolderStore(spark, tmp_path)
    nodes = sorted(ReferenceTables(odd).stored_nodes)
    assert_columns(store.load("topo_nodes"), schemas.TOPOLOGY_NODES)
    assert_columns(
        store.load("node_id_map"), {"node_id": "BIGINT", "new_node_id": "BIGINT"}
    )
    assert_same_rows(
        store.load("topo_nodes"),
        [(new_id, *node[1:]) for new_id, node in enumerate(nodes, 1)],
    )
    assert_same_rows(
        store.load("node_id_map"),
        [(node[0], new_id) for new_id, node in enumerate(nodes, 1)],
    )


def test_simplified_topology_contains_only_retained_links_and_their_nodes(
    spark, odd, tmp_path
):
    routing.simplify_ways(spark, odd, str(tmp_path))
    tables = ReferenceTables(odd)
    store = FolderStore(spark, tmp_path)
    links = [
        (way_id, int(ref), position)
        for way_id, *_, refs in stored.simplify_ways(tables)
        for position, ref in enumerate(refs.split(","), 1)
    ]
    assert_columns(store.load("topo_links"), schemas.TOPOLOGY_LINKS)
    assert_same_rows(
        store.load("topo_links").select("way_id", "node_id", "position"), links
    )
    assert_same_rows(
        store.load("topo_nodes"), {tables.nodes[node_id] for _, node_id, _ in links}
    )


def test_each_way_version_matches_its_source_edit(spark, odd, tmp_path):
    editing.way_version_history(spark, odd, str(tmp_path))
    edits = {edit.edit_id: edit for edit in ReferenceTables(odd).way_edits}
    versions = (
        FolderStore(spark, tmp_path)
        .load("way_history")
        .select("edit_id", "arc_uuid", "geom", "tags")
        .collect()
    )
    assert versions and all(
        row[1:] == edits[row[0]][-3:]
        for row in versions
        if edits[row[0]].op != "delete"
    )


@pytest.mark.parametrize(
    "session, tables", [("spark", "odd"), ("crowded", "small"), ("spark", "empty")]
)
def test_parts_are_exported_as_relation_members_with_no_dangling_refs(
    request, tmp_path, session, tables
):
    spark, data_dir = map(request.getfixturevalue, (session, tables))
    result, tables = collect_rows(
        building.multipart_relations(spark, data_dir, str(tmp_path))
    ), ReferenceTables(data_dir)
    assert_same_rows([row[:2] + row[3:] for row in result], raw.parts(tables))
    input_ids = {way.osm_id for way in tables.input_ways}
    assert all(
        way_id not in input_ids if kind else way_id == osm_id
        for osm_id, _, way_id, _, kind, _ in result
    )
    assert FolderStore(spark, tmp_path).load("quarantine").count() == len(
        tables.built.faults
    )

    element_types = ["node", "way", "relation"]
    elements = [
        element
        for element in parse_osm_file(tmp_path / "parts.osm")[0]
        if element.tag in element_types
    ]
    sort_keys = [
        (element_types.index(element.tag), int(element.get("id")))
        for element in elements
    ]
    assert sort_keys == sorted(set(sort_keys))
    for (type_index, id_), element in zip(sort_keys, elements):
        assert all(
            (type_index - 1, int(child.get("ref"))) in sort_keys
            for child in element
            if child.tag != "tag"
        )
        tags = {tag.get("k"): tag.get("v") for tag in element.iter("tag")}
        expected = (
            dict(terms.get_round_trip_tags(tables.built.sound[id_].tags))
            if type_index and id_ in input_ids
            else {}
        )
        assert tags == (
            expected | {"type": tags["type"]} if element.tag == "relation" else expected
        )


@pytest.mark.parametrize(
    "session, tables", [("spark", "odd"), ("crowded", "small"), ("spark", "empty")]
)
def test_splitting_collapsed_nodes_creates_one_node_per_cell_and_is_idempotent(
    request, tmp_path, session, tables
):
    def get_cell(row):
        return (
            (terms.cell(row.lon), terms.cell(row.lat))
            if row and terms.is_valid_coordinate(row.lon, row.lat)
            else None
        )

    spark, data_dir = map(request.getfixturevalue, (session, tables))
    result = collect_rows(editing.split_collapsed_nodes(spark, data_dir, str(tmp_path)))
    tables = ReferenceTables(data_dir)
    links_by_node = terms.group(tables.stored_links, lambda link: link.node_id)
    new_ids = {row[:3]: row[4] for row in result}
    expected, new_nodes = [], []
    for node_id, links in links_by_node.items():
        node, cells = tables.nodes.get(node_id), set(map(get_cell, links)) - {None}
        split_cells = cells - {get_cell(node)} if len(cells) > 1 else set()
        for split_cell, cell_links in terms.group(
            links, lambda link: get_cell(link) in split_cells and get_cell(link)
        ).items():
            anchor = (
                min(cell_links, key=lambda link: (link.way_id, link.position))
                if split_cell
                else node
            )
            id_ = (
                new_ids[anchor.way_id, anchor.position, node_id]
                if split_cell
                else node_id
            )
            node_fields = (
                node_id,
                bool(split_cell),
                id_,
                anchor and anchor.lon,
                anchor and anchor.lat,
                len(cell_links),
            )
            expected += [
                (link.way_id, link.position, *node_fields) for link in cell_links
            ]
            new_nodes += [(id_, anchor.lon, anchor.lat, None)] if split_cell else []
    assert_same_rows(result, expected)
    assert len(
        {node[0] for node in new_nodes} - {*links_by_node, *tables.nodes}
    ) == len(new_nodes)

    nodes, links = (
        FolderStore(spark, tmp_path).load(name) for name in ("topo_nodes", "topo_links")
    )
    assert_same_rows(nodes, [*tables.stored_nodes, *new_nodes])
    assert (
        split_nodes(nodes, links.drop("old_node_id"))[1]
        .where("node_id != old_node_id")
        .isEmpty()
    )
