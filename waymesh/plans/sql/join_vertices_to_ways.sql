SELECT DISTINCT osm_id AS way_id, lower(way.arc_uuid) AS arc_uuid, path[1] AS position,
    if(path[1] = 1, start_layer, way_layer) AS layer, TRY_CAST(cell_id::HUGEINT * layer AS BIGINT) AS node_id, lon, lat
FROM arc_vertices AS vertex
JOIN cells USING (lon, lat)
JOIN way_rows AS way ON origin = 'input' AND lower(way.arc_uuid) = lower(vertex.arc_uuid)
WHERE path[1] >= 1 AND way_layer IS NOT NULL AND start_layer IS NOT NULL AND node_id IS NOT NULL
