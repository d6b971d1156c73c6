SELECT 'node' AS kind, count(*) AS stored_count, (SELECT count(*) FROM places) AS exported_count FROM stored_nodes
UNION ALL SELECT 'way', count(*), (SELECT count(DISTINCT way_id) FROM refs) FROM stored_ways
UNION ALL SELECT 'link', count(*), (SELECT count(*) FROM refs) FROM stored_links
