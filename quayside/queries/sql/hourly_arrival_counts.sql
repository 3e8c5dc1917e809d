SELECT regexp_extract(object_key, '^raw/(products|orders|order_items)/', 1) AS dataset,
    date_trunc('hour', event_time) AS hour_start, count(*) AS files, sum(coalesce(size_bytes, 0))::BIGINT AS total_bytes
FROM (SELECT DISTINCT * FROM storage_events)
WHERE event_type = 'Object Created' AND bucket_name = 'shop-landing' AND dataset <> '' AND NOT ends_with(object_key, '/')
GROUP BY ALL
