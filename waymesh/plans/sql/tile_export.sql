WITH
homes AS (
    SELECT floor(x / 50000)::INT AS tile_x, floor(y / 50000)::INT AS tile_y, node_id, lon, lat
    FROM places JOIN cells USING (lon, lat)
),
held AS (SELECT DISTINCT tile_x, tile_y, way_id FROM homes JOIN courses USING (node_id))
SELECT tile_x, tile_y, count(lon) AS home_nodes, count(DISTINCT node_id) - count(lon) AS guest_nodes,
    count(DISTINCT way_id) AS way_count,
    min(lon) AS min_lon, min(lat) AS min_lat, max(lon) AS max_lon, max(lat) AS max_lat
FROM (FROM homes UNION ALL BY NAME SELECT held.*, node_id FROM held JOIN courses USING (way_id))
GROUP BY ALL
