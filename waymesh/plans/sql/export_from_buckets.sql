SELECT 'node' AS kind, node_id AS id, NULL AS refs FROM places
UNION ALL
SELECT 'way', way_id, string_agg(node_id, ',' ORDER BY position, node_id) FROM refs GROUP BY way_id
