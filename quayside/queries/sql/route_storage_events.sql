SELECT DISTINCT
    event_id,
    object_key,
    nullif(regexp_extract(object_key, '^raw/(products|orders|order_items)/', 1), '') AS dataset,
    split_part(object_key, '/', -1) AS file_name,
    CASE WHEN dataset IS NULL THEN 'unknown_dataset' WHEN file_name = '' THEN 'ignore' ELSE 'load' END AS action,
    CASE WHEN action = 'load' THEN 'archived/' || dataset || '/' || file_name END AS archive_key
FROM storage_events
WHERE event_type = 'Object Created' AND bucket_name = 'shop-landing'
