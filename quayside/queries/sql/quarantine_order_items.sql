SELECT * EXCLUDE (file_id, broken, own_fault, orphan_on_arrival, orphan_at_end), file_id::TEXT AS _batch_id
FROM screened_items
WHERE reject_reasons IS NOT NULL
