WITH sound_ways AS (
    SELECT origin, osm_id AS way_id, lower(arc_uuid) AS arc_uuid, geom, coalesce(tags, '{}') AS tags
    FROM way_rows JOIN row_faults USING (row_id)
    WHERE origin != 'edit' AND NOT clashes AND fault IS NULL
),
table_rows AS (
    SELECT 'topo_ways' AS table_name, * FROM sound_ways
    UNION ALL BY NAME
    SELECT 'topo_links' AS table_name, origin, way_id, node_id, position, arc_uuid, [lon, lat] AS place
    FROM row_links JOIN sound_ways USING (origin, way_id)
    UNION ALL BY NAME
    SELECT 'topo_nodes' AS table_name, origin, node_id, first([lon, lat] ORDER BY way_id, position) AS place
    FROM row_links SEMI JOIN sound_ways USING (origin, way_id) GROUP BY origin, node_id
),
one_sided AS (
    SELECT * EXCLUDE (origin), min(origin) AS side FROM table_rows GROUP BY ALL HAVING count(*) = 1
)
SELECT table_name, way_id, node_id, position,
    CASE WHEN count(*) = 2 THEN 'changed' WHEN min(side) = 'input' THEN 'removed' ELSE 'added' END AS change
FROM one_sided GROUP BY table_name, way_id, node_id, position
