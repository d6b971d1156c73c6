SELECT way_id, position, node_id, slice_no::INT AS slice_no,
    row_number() OVER (PARTITION BY slice_no ORDER BY way_id, position, node_id) AS seq
FROM (SELECT way_id, row_number() OVER (ORDER BY way_id) AS way_rank, count(*) OVER () AS total FROM stored_ways)
JOIN range(7) AS slices(slice_no) ON slice_no * total // 7 < way_rank AND way_rank <= (slice_no + 1) * total // 7
JOIN refs USING (way_id)
