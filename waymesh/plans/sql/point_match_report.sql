SELECT geom, tags, copies, point_key, CASE
    WHEN point_key IS NULL THEN 'unusable'
    WHEN point_key IN (SELECT node_id FROM links)
        THEN if(row_number() OVER (PARTITION BY point_key ORDER BY tags NULLS LAST, geom) = 1, 'applied', 'outranked')
    WHEN EXISTS (FROM links WHERE links.x = points.x AND links.y = points.y) THEN 'other_layer'
    ELSE 'no_node'
END AS status
FROM points
