SELECT 'way' AS source, osm_id, geom, tags, if(clashes, 'duplicate_id', fault) AS reason, copies
FROM way_rows JOIN row_faults USING (row_id)
WHERE origin = 'input' AND reason IS NOT NULL
UNION ALL
SELECT 'point', NULL, geom, tags,
    CASE WHEN is_bad THEN 'bad_geometry'
         WHEN geom IN (SELECT geom FROM vertices) THEN 'not_point'
         ELSE 'no_geometry' END,
    copies
FROM points LEFT JOIN shapes USING (geom)
WHERE point_key IS NULL
