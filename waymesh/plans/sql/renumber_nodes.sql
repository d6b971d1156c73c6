SELECT way_id, position, node_id, new_node_id
FROM stored_links
LEFT JOIN (SELECT node_id, row_number() OVER (ORDER BY node_id) AS new_node_id FROM stored_nodes) USING (node_id)
