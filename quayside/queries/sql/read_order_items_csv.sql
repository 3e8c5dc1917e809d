-- source: uploads
SELECT file_id AS upload_id, * EXCLUDE (file_id) FROM item_rows
