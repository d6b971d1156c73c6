SELECT way_id, stored_ways.arc_uuid, count(node_id) AS link_count, count(DISTINCT node_id) AS node_count
FROM stored_ways LEFT JOIN stored_links USING (way_id)
GROUP BY ALL
ORDER BY link_count DESC, way_id
LIMIT 100
