SELECT 'missing_node' AS rule, way_id, node_id, position FROM stored_links ANTI JOIN stored_nodes USING (node_id)
UNION ALL SELECT 'missing_way', way_id, node_id, position FROM stored_links ANTI JOIN stored_ways USING (way_id)
UNION ALL SELECT 'unlocated_node', NULL, node_id, NULL FROM stored_nodes ANTI JOIN places USING (node_id)
UNION ALL SELECT 'unused_node', NULL, node_id, NULL FROM stored_nodes ANTI JOIN stored_links USING (node_id)
UNION ALL SELECT 'way_without_refs', way_id, NULL, NULL FROM stored_ways ANTI JOIN refs USING (way_id)
UNION ALL SELECT 'tied_position', way_id, NULL, position FROM stored_links GROUP BY ALL HAVING count(*) > 1
UNION ALL SELECT 'position_gap', way_id, NULL, NULL FROM stored_links GROUP BY way_id
    HAVING list(DISTINCT position ORDER BY position) != generate_series(1, count(DISTINCT position))
