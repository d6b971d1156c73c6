SELECT 'node' AS kind, node_id AS id, NULL AS refs, 0 AS tables_rebuilt FROM links GROUP BY node_id
UNION ALL
SELECT 'way', way_id, string_agg(node_id, ',' ORDER BY position), 0 FROM links GROUP BY way_id
