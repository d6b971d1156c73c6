SELECT node_id, coalesce(degree, 0) AS degree,
    (SELECT count(DISTINCT way_id) FROM courses WHERE courses.node_id = places.node_id) AS way_count,
    (SELECT count(*) FROM arcs WHERE dst = places.node_id) AS in_degree,
    (SELECT count(*) FROM arcs WHERE src = places.node_id) AS out_degree,
    ['isolated', 'dead_end', 'through', 'junction'][least(coalesce(degree, 0), 3) + 1] AS role
FROM places LEFT JOIN node_degree USING (node_id)
