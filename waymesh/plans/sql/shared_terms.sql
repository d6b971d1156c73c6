WITH
edits AS (SELECT DISTINCT * FROM way_edits),
last_edits AS (
    SELECT * FROM edits QUALIFY row_number() OVER (PARTITION BY osm_id ORDER BY edited_at DESC, edit_id DESC) = 1
),
edited_ways AS (
    SELECT osm_id, arc_uuid, geom, tags, edit_id AS last_edit_id FROM last_edits WHERE op != 'delete'
    UNION ALL
    SELECT DISTINCT osm_id, arc_uuid, geom, tags, NULL FROM input_ways ANTI JOIN last_edits USING (osm_id)
),

-- Text geometries. One is taken as readable if it has only known words, whole pairs and balanced brackets.
geometry_texts AS (
    SELECT geom, regexp_replace(upper(geom), '^\s*SRID\s*=\s*\d+\s*;', '') AS text
    FROM (SELECT geom FROM input_ways UNION SELECT geom FROM way_edits UNION SELECT geom FROM input_points)
    WHERE geom IS NOT NULL
),
written_pairs AS (
    SELECT geom, generate_subscripts(pairs, 1)::INT AS position, regexp_split_to_array(unnest(pairs), '\s+') AS pair
    FROM (SELECT geom, regexp_extract_all(text, '[(,]\s*([-+.\dE]+\s+[-+.\dE]+)', 1) AS pairs FROM geometry_texts)
),
written_vertices AS (
    SELECT geom, position, TRY_CAST(pair[1] AS DOUBLE) AS lon, TRY_CAST(pair[2] AS DOUBLE) AS lat FROM written_pairs
),
shapes AS (
    SELECT geom, regexp_matches(text, '^\s*POINT') AS is_point,
        NOT regexp_matches(text, '(\)|EMPTY)\s*$')
        OR length(replace(text, '(', '')) != length(replace(text, ')', ''))
        OR NOT regexp_full_match(text, '((MULTI)?(POINT|LINESTRING|POLYGON)|GEOMETRYCOLLECTION|EMPTY|[ZM(),\s]'
            || '|[-+.\dE]+(\s+[-+.\dE]+){1,3}\s*[,)])+')
        OR geom IN (SELECT geom FROM written_vertices WHERE (abs(lon) <= 180 AND abs(lat) <= 90) IS NOT TRUE) AS is_bad
    FROM geometry_texts
),

-- Cells and layer-1 ids of all places, at resolution 6 and prime 8005121.
cells AS (
    SELECT lon, lat,
        (round(printf('%.14e', lon)::DECIMAL(28, 20), 6) * 1000000)::BIGINT AS x,
        (round(printf('%.14e', lat)::DECIMAL(28, 20), 6) * 1000000)::BIGINT AS y,
        y + 8005121 * (x + 8005121) AS cell_id
    FROM (
        SELECT lon, lat FROM written_vertices
        UNION SELECT lon, lat FROM arc_vertices
        UNION SELECT lon, lat FROM stored_nodes
    )
    WHERE isfinite(lon + lat) AND abs(lon) <= 180 AND abs(lat) <= 90
),
vertices AS (SELECT * FROM written_vertices JOIN shapes USING (geom) JOIN cells USING (lon, lat) WHERE NOT is_bad),

-- Way rows of the input, of single edits and of the edited input, with their faults and links.
way_rows AS MATERIALIZED (
    SELECT *, row_number() OVER () AS row_id,
        origin != 'edit' AND count(*) OVER (PARTITION BY origin, osm_id) > 1 AS clashes,
        CASE WHEN json_valid(tags) THEN tags END AS valid_tags,
        coalesce(valid_tags ->> '$."topo:layer"', '1') AS way_text,
        coalesce(valid_tags ->> '$."topo:layer:start"', way_text) AS start_text,
        TRY_CAST(regexp_extract(way_text, '^ *([-+]?\d+) *$', 1) AS INT) AS way_layer,
        TRY_CAST(regexp_extract(start_text, '^ *([-+]?\d+) *$', 1) AS INT) AS start_layer
    FROM (
        SELECT 'input' AS origin, osm_id, arc_uuid, geom, tags, count(*) AS copies FROM input_ways GROUP BY ALL
        UNION ALL BY NAME
        SELECT 'edit' AS origin, osm_id, arc_uuid, geom, tags, edit_id FROM edits WHERE op != 'delete'
        UNION ALL BY NAME
        SELECT 'edited' AS origin, osm_id, arc_uuid, geom, tags FROM edited_ways
    )
),
row_vertices AS (
    SELECT *, CASE WHEN position = 1 THEN start_layer ELSE way_layer END AS layer, cell_id::HUGEINT * layer AS exact_id
    FROM way_rows JOIN vertices USING (geom)
),
row_faults AS (
    SELECT row_id, CASE
        WHEN is_bad THEN 'bad_geometry'
        WHEN way_layer IS NULL OR start_layer IS NULL THEN 'bad_layer'
        WHEN row_id IN (SELECT row_id FROM row_vertices WHERE TRY_CAST(exact_id AS BIGINT) IS NULL) THEN 'id_overflow'
    END AS fault
    FROM way_rows LEFT JOIN shapes USING (geom)
),
row_links AS (
    SELECT origin, clashes, copies, edit_id, osm_id AS way_id, position, layer, lon, lat, x, y,
        TRY_CAST(exact_id AS BIGINT) AS node_id
    FROM row_vertices JOIN row_faults USING (row_id)
    WHERE fault IS NULL AND arc_uuid IS NOT NULL
),
links AS (SELECT * FROM row_links WHERE origin = 'input' AND NOT clashes),
points AS (
    SELECT point.*, vertex.cell_id AS point_key, vertex.x, vertex.y
    FROM (SELECT geom, tags, count(*) AS copies FROM input_points GROUP BY ALL) AS point
    LEFT JOIN (SELECT * FROM vertices WHERE is_point) AS vertex USING (geom)
),

-- The stored topology as a network. Parquet statistics ignore NaN, so a range test alone may let it pass.
places AS (
    SELECT node_id, lon, lat FROM stored_nodes WHERE isfinite(lon + lat) AND abs(lon) <= 180 AND abs(lat) <= 90
),
refs AS (
    SELECT way_id, position, node_id
    FROM stored_links SEMI JOIN stored_ways USING (way_id) SEMI JOIN stored_nodes USING (node_id)
),
courses AS (
    SELECT *, lag(node_id) OVER (PARTITION BY way_id ORDER BY position, node_id) AS node_before
    FROM refs SEMI JOIN places USING (node_id)
),
segments AS (
    SELECT node_before, node_id, json_extract(CASE WHEN json_valid(tags) THEN tags END, '$.oneway') AS oneway_json,
        if(oneway_json::VARCHAR = 'true', 'True', coalesce(oneway_json ->> '$', '')) AS oneway
    FROM courses JOIN stored_ways USING (way_id)
    WHERE node_before != node_id
),
arcs AS (
    SELECT node_before AS src, node_id AS dst FROM segments WHERE oneway != '-1'
    UNION SELECT node_id, node_before FROM segments WHERE oneway NOT IN ('yes', 'True')
),
node_degree AS (
    SELECT src AS node_id, count(*) AS degree FROM (SELECT * FROM arcs UNION SELECT dst, src FROM arcs) GROUP BY src
)
