SELECT tip.way_id, tip.position, tip.layer, tip.node_id, count(DISTINCT other.way_id) AS other_ways,
    min(other.way_id) AS other_way_id, first(other.layer ORDER BY other.way_id, other.position) AS other_layer
FROM (FROM links QUALIFY position IN (1, max(position) OVER (PARTITION BY way_id))) AS tip
JOIN links AS other ON other.x = tip.x AND other.y = tip.y AND other.way_id != tip.way_id AND other.layer != tip.layer
WHERE NOT EXISTS (FROM links WHERE links.node_id = tip.node_id AND links.way_id != tip.way_id)
GROUP BY ALL
