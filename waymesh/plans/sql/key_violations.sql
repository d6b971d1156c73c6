SELECT 'repeated_way_id' AS rule, osm_id::VARCHAR AS offender, count(*) AS n FROM input_ways GROUP BY ALL HAVING n > 1
UNION ALL SELECT 'null_uuid', osm_id::VARCHAR, count(*) FROM input_ways WHERE arc_uuid IS NULL GROUP BY ALL
UNION ALL SELECT 'shared_uuid', lower(arc_uuid), count(DISTINCT osm_id) AS n
    FROM input_ways WHERE arc_uuid IS NOT NULL GROUP BY ALL HAVING n > 1
UNION ALL SELECT 'repeated_link', concat_ws('/', way_id, node_id, position), sum(copies)::BIGINT AS n
    FROM row_links WHERE origin = 'input' GROUP BY ALL HAVING n > 1
