SELECT x, y, array_to_string(list(DISTINCT layer ORDER BY layer), ',') AS layers,
    count(DISTINCT way_id) AS way_count, first(way_id ORDER BY layer DESC, way_id) AS top_way_id
FROM links
GROUP BY x, y
HAVING count(DISTINCT layer) > 1
