SELECT * EXCLUDE (file_id, broken), file_id::TEXT AS _batch_id FROM screened_orders WHERE reject_reasons IS NOT NULL
