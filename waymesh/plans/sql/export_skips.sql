SELECT 'node' AS kind, node_id AS id, if(lon IS NULL OR lat IS NULL, 'no_coordinate', 'not_on_earth') AS reason
FROM stored_nodes ANTI JOIN places USING (node_id)
UNION ALL
SELECT 'way', way_id, if(way_id IN (SELECT way_id FROM stored_links), 'only_missing_nodes', 'no_links')
FROM stored_ways ANTI JOIN refs USING (way_id)
