SELECT node_id, count(DISTINCT (x, y, layer)) AS place_count, count(*) AS link_count,
    count(DISTINCT way_id) AS way_count,
    CASE WHEN bool_or(layer = 0) THEN 'zero_layer'
         WHEN count(DISTINCT layer) > 1 THEN 'cross_layer'
         ELSE 'same_layer' END AS cause,
    max(x) - min(x) AS x_span, max(y) - min(y) AS y_span
FROM links
GROUP BY node_id
HAVING place_count > 1
