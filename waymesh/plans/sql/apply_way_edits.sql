SELECT osm_id, arc_uuid, geom, tags, last_edit_id FROM edited_ways
