SELECT earlier.edit_id AS first_edit_id, later.edit_id AS second_edit_id, osm_id,
    ((epoch_us(later.edited_at) - epoch_us(earlier.edited_at)) // 1000000)::INT AS gap_seconds,
    'delete' IN (earlier.op, later.op) AS with_delete
FROM edits AS earlier JOIN edits AS later USING (osm_id)
WHERE earlier.editor != later.editor
    AND (earlier.edited_at, earlier.edit_id) < (later.edited_at, later.edit_id)
    AND epoch_us(later.edited_at) - epoch_us(earlier.edited_at) <= 600000000
