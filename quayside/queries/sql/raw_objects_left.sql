WITH notices AS (
    SELECT DISTINCT *, regexp_extract(object_key, '^raw/(products|orders|order_items)/', 1) AS dataset
    FROM storage_events
    WHERE bucket_name = 'shop-landing' AND dataset <> '' AND NOT ends_with(object_key, '/')
),
created AS (
    SELECT object_key, dataset, max(event_time) AS created_at, count(*) AS times_created
    FROM notices WHERE event_type = 'Object Created' GROUP BY ALL
)
SELECT *, date_diff('microsecond', created_at, (SELECT max(event_time) FROM storage_events)) // 1000000 AS waiting_seconds
FROM created
WHERE NOT EXISTS (
    FROM notices WHERE event_type = 'Object Deleted' AND object_key = created.object_key AND event_time >= created_at
)
