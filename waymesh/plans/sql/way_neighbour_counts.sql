WITH uses AS (SELECT DISTINCT way_id, node_id FROM stored_links)
SELECT own.way_id, count(DISTINCT other.way_id) - 1 AS neighbour_count,
    min(nullif(other.way_id, own.way_id)) AS first_neighbour
FROM uses AS own JOIN uses AS other USING (node_id)
GROUP BY own.way_id
