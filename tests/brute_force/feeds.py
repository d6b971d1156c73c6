"""Reference implementations of the jobs that process edit feeds."""

from datetime import timedelta
from itertools import combinations

from tests.brute_force import terms
from tests.brute_force.raw import compute_node_usage
from tests.brute_force.tables import ReferenceTopology, Way, validate_and_link_way
from tests.brute_force.terms import group, shape


def sort_unique_edits(edits):
    return sorted(set(edits), key=lambda edit: (edit.edited_at, edit.edit_id))


def _merged(ways, edits):
    latest_edits = {edit.osm_id: edit for edit in sort_unique_edits(edits)}
    unedited = [(*way, None) for way in set(ways) if way.osm_id not in latest_edits]
    return unedited + [
        (e.osm_id, e.arc_uuid, e.geom, e.tags, e.edit_id)
        for e in latest_edits.values()
        if e.op != "delete"
    ]


def rebuild_topology(ways, edits, points=()):
    return ReferenceTopology([Way(*row[:4]) for row in _merged(ways, edits)], points)


def apply_way_edits(t):
    return _merged(t.input_ways, t.way_edits)


def update_topology_incrementally(t):
    initial = t.built
    updated = rebuild_topology(t.input_ways, t.way_edits)
    yield from (
        (node, "removed", None, None, None, None)
        for node in initial.nodes.keys() - updated.nodes.keys()
    )
    for node, lon, lat, link_count, _ in compute_node_usage(updated):
        previous = initial.nodes.get(node)
        change_type = (
            "added"
            if previous is None
            else "kept" if (previous.lon, previous.lat) == (lon, lat) else "moved"
        )
        yield node, change_type, lon, lat, link_count, node in initial.points


def publish_edited_topology(t):
    def build_snapshot(topology):
        rows = {
            ("topo_nodes", None, node_id, None): (node.lon, node.lat)
            for node_id, node in topology.nodes.items()
        }
        for way, row in topology.sound.items():
            uuid = row.arc_uuid and row.arc_uuid.lower()
            rows["topo_ways", way, None, None] = (
                uuid,
                row.geom,
                "{}" if row.tags is None else row.tags,
            )
            for link in topology.by_way.get(way, ()):
                rows["topo_links", way, link.node_id, link.position] = (
                    uuid,
                    link.lon,
                    link.lat,
                )
        return rows

    before = build_snapshot(t.built)
    after = build_snapshot(rebuild_topology(t.input_ways, t.way_edits))
    for key in before | after:
        if before.get(key) != after.get(key):
            yield *key, (
                "added"
                if key not in before
                else "changed" if key in after else "removed"
            )


def osm_change_file(t):
    def build_snapshot(topology):
        nodes = {
            ("node", node_id): (node.lon, node.lat)
            for node_id, node in topology.nodes.items()
        }
        refs = {
            way: [link.node_id for link in links]
            for way, links in topology.by_way.items()
        }
        return nodes | {
            ("way", way): (refs[way], terms.exported(topology.sound[way].tags))
            for way in refs
        }

    before = build_snapshot(t.built)
    after = build_snapshot(rebuild_topology(t.input_ways, t.way_edits))
    for element in before | after:
        if before.get(element) != after.get(element):
            yield *element, (
                "create"
                if element not in before
                else "modify" if element in after else "delete"
            )


def way_version_history(t):
    def get_coordinates(edit):
        return [vertex[1:] for vertex in shape(edit.geom).vertices]

    for way, edits in group(
        sort_unique_edits(t.way_edits), lambda edit: edit.osm_id
    ).items():
        for version, (prev_edit, edit, next_edit) in enumerate(
            zip([None, *edits], edits, [*edits[1:], None]), 1
        ):
            change_flags = None, None
            if prev_edit and "delete" not in (prev_edit.op, edit.op):
                change_flags = get_coordinates(prev_edit) != get_coordinates(
                    edit
                ), terms.get_non_null_tags(prev_edit.tags) != terms.get_non_null_tags(
                    edit.tags
                )
            yield way, version, edit.edit_id, edit.edited_at, next_edit and next_edit.edited_at, edit.op == "delete", *change_flags


def _get_edits_by_node(t):
    edits_by_key = group(
        sort_unique_edits(t.point_edits), lambda edit: terms.point_key(edit.geom)
    )
    return {node: edits for node, edits in edits_by_key.items() if node in t.nodes}


def _apply_tag_edits(node, edits):
    tags = {
        key: (value, None) for key, value in terms.get_non_null_tags(node.tags).items()
    }
    for edit in edits:
        tags |= {
            key: (terms.text(value), edit.edit_id)
            for key, value in (terms.tag_object(edit.tags) or {}).items()
        }
    return [
        (node.node_id, key, value, edit_id)
        for key, (value, edit_id) in tags.items()
        if value is not None
    ]


def retag_stored_nodes(t):
    edits_by_node = _get_edits_by_node(t)
    for node_id, node in t.nodes.items():
        yield from (
            (*tag, "stored" if edit_id is None else "point")
            for *tag, edit_id in _apply_tag_edits(
                node, edits_by_node.get(node_id, [])[-1:]
            )
        )


def stream_node_tags(t):
    return [
        tag
        for node, edits in _get_edits_by_node(t).items()
        for tag in _apply_tag_edits(t.nodes[node], edits)
    ]


def stream_edit_links(t):
    for edit in set(t.way_edits):
        for link in validate_and_link_way(edit)[1] if edit.op != "delete" else ():
            yield edit.edit_id, link.position, edit.osm_id, link.layer, link.node_id, link.lon, link.lat


def stream_live_topology(t):
    return compute_node_usage(rebuild_topology([], t.way_edits))


def stream_edit_activity(t):
    def get_hour_and_tile(edit):
        vertices = shape(edit.geom).vertices
        return edit.edited_at.replace(minute=0, second=0, microsecond=0), (
            "%d/%d" % terms.tile(vertices[0]) if vertices else "none"
        )

    for key, edits in group(set(t.way_edits), get_hour_and_tile).items():
        delete_count = sum(edit.op == "delete" for edit in edits)
        late_count = sum(
            edit.received_at - edit.edited_at > timedelta(seconds=600) for edit in edits
        )
        invalid_count = sum(
            edit.op != "delete" and validate_and_link_way(edit)[0] is not None
            for edit in edits
        )
        yield *key, len(edits), len(
            {edit.osm_id for edit in edits}
        ), delete_count, late_count, invalid_count


def stream_changesets(t):
    for editor, edits in group(
        sort_unique_edits(t.way_edits), lambda edit: edit.editor
    ).items():
        sessions = []
        for edit in edits if editor is not None else ():
            if not sessions or edit.edited_at - sessions[-1][-1].edited_at > timedelta(
                hours=1
            ):
                sessions.append([])
            sessions[-1].append(edit)
        for session in sessions:
            vertices = [
                vertex for edit in session for vertex in shape(edit.geom).vertices
            ]
            bbox = [
                agg((vertex[axis] for vertex in vertices), default=None)
                for agg in (min, max)
                for axis in (1, 2)
            ]
            yield editor, session[0].edited_at, session[-1].edited_at, len(
                session
            ), len({edit.osm_id for edit in session}), *bbox


def stream_edit_conflicts(t):
    for way, edits in group(
        (edit for edit in sort_unique_edits(t.way_edits) if edit.editor is not None),
        lambda edit: edit.osm_id,
    ).items():
        for first, second in combinations(edits, 2):
            gap = second.edited_at - first.edited_at
            if first.editor != second.editor and gap <= timedelta(seconds=600):
                yield first.edit_id, second.edit_id, way, gap.seconds, "delete" in (
                    first.op,
                    second.op,
                )
