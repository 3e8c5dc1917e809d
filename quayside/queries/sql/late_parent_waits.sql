WITH orphans AS (
    SELECT file_id, reject_reasons AS reason, if(reason = 'unknown_order_id', order_file, product_file) AS parent_file
    FROM screened_items LEFT JOIN first_orders USING (order_id) LEFT JOIN first_products USING (product_id)
    WHERE reject_reasons LIKE 'unknown%'
),
waits AS (
    SELECT orphans.*, date_diff('microsecond', own.arrived_at, parent.arrived_at) / 3600e6 AS hours
    FROM orphans
    LEFT JOIN landed_files AS own ON own.file_id = orphans.file_id
    LEFT JOIN landed_files AS parent ON parent.file_id = parent_file
)
SELECT file_id, reason, count(*) AS orphan_rows, count(parent_file) AS resolved_rows,
    avg(hours) AS mean_wait_hours, max(hours) AS max_wait_hours
FROM waits
GROUP BY ALL
