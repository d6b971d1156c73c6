SELECT edit_id, position, way_id AS osm_id, layer, node_id, lon, lat FROM row_links WHERE origin = 'edit'
