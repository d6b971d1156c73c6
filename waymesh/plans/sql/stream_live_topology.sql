SELECT node_id, first(lon ORDER BY way_id, position) AS lon, first(lat ORDER BY way_id, position) AS lat,
    count(*) AS link_count, count(DISTINCT way_id) AS way_count
FROM row_links SEMI JOIN last_edits USING (edit_id)
GROUP BY node_id
