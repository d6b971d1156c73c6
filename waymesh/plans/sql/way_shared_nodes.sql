SELECT way_id, string_agg(node_id::VARCHAR, ',' ORDER BY position) AS refs,
    count(DISTINCT node_id)::INT AS node_count,
    (count(DISTINCT node_id) FILTER (users > 1))::INT AS shared_count
FROM links JOIN (SELECT node_id, count(DISTINCT way_id) AS users FROM links GROUP BY node_id) USING (node_id)
GROUP BY way_id
