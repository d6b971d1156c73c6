SELECT osm_id AS way_id, lower(arc_uuid) AS arc_uuid, geom, coalesce(tags, '{}') AS tags, way_layer, start_layer,
    (SELECT count(*) FROM links WHERE links.way_id = osm_id)::INT AS link_count
FROM way_rows JOIN row_faults USING (row_id)
WHERE origin = 'input' AND NOT clashes AND fault IS NULL
