SELECT way_id, min(way_id) OVER twins AS keep_way_id, count(*) OVER twins AS group_size,
    nodes != arg_min(nodes, way_id) OVER twins AS reversed
FROM (
    SELECT way_id, list(node_id ORDER BY position, node_id) AS nodes
    FROM courses WHERE node_before IS DISTINCT FROM node_id GROUP BY way_id HAVING count(*) > 1
)
WINDOW twins AS (PARTITION BY least(nodes, list_reverse(nodes)))
QUALIFY group_size > 1
