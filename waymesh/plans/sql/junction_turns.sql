WITH arms AS (
    SELECT src AS via_node, dst AS neighbour, radians(via.lat) AS here, radians(far.lat) AS there,
        radians(far.lon - via.lon) AS east,
        CASE WHEN east != 0 OR far.lat != via.lat THEN degrees(atan2(
            sin(east) * cos(there), cos(here) * sin(there) - sin(here) * cos(there) * cos(east))) END AS bearing
    FROM (SELECT * FROM arcs UNION SELECT dst, src FROM arcs)
    JOIN places AS via ON via.node_id = src
    JOIN places AS far ON far.node_id = dst
    WHERE src != 0 AND src IN (SELECT node_id FROM node_degree WHERE degree >= 3)
)
SELECT back.neighbour AS from_node, via_node, ahead.neighbour AS to_node,
    ((round(ahead.bearing - back.bearing - 180)::INT + 899) % 360 - 179)::INT AS angle
FROM (FROM arms SEMI JOIN arcs ON src = neighbour AND dst = via_node) AS back
JOIN (FROM arms SEMI JOIN arcs ON src = via_node AND dst = neighbour) AS ahead USING (via_node)
WHERE back.neighbour != ahead.neighbour
