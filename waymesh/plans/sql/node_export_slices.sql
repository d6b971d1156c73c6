SELECT node_id, seq, slice_no::INT AS slice_no, lon, lat
FROM (SELECT *, row_number() OVER (ORDER BY node_id) AS seq, count(*) OVER () AS total FROM stored_nodes)
JOIN range(7) AS slices(slice_no) ON slice_no * total // 7 < seq AND seq <= (slice_no + 1) * total // 7
