WITH nodes AS (
    SELECT origin, node_id, first([lon, lat] ORDER BY way_id, position) AS place, count(*) AS link_count
    FROM row_links WHERE NOT clashes GROUP BY ALL
)
SELECT node_id,
    CASE WHEN earlier.place IS NULL THEN 'added' WHEN later.place IS NULL THEN 'removed'
         WHEN earlier.place != later.place THEN 'moved' ELSE 'kept' END AS change,
    later.place[1] AS lon, later.place[2] AS lat, later.link_count,
    CASE WHEN later.place IS NOT NULL THEN EXISTS (FROM points WHERE point_key = later.node_id) END AS tagged
FROM (FROM nodes WHERE origin = 'input') AS earlier
FULL JOIN (FROM nodes WHERE origin = 'edited') AS later USING (node_id)
