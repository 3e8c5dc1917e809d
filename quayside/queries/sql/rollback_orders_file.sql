WITH taken AS (
    SELECT file_id FROM upserts WHERE dataset = 'orders' GROUP BY ALL ORDER BY count(replaces) DESC, file_id DESC LIMIT 1
),
remaining AS (
    FROM accepted_orders ANTI JOIN taken USING (file_id) QUALIFY file_id = max(file_id) OVER (PARTITION BY order_id)
)
SELECT
    order_id,
    CASE WHEN remaining.file_id > own.file_id THEN 'superseded'
        WHEN remaining.file_id < own.file_id THEN 'restored'
        ELSE 'removed' END AS action,
    remaining.* EXCLUDE (order_id, file_id),
    if(action = 'removed', (SELECT count(*) FROM curated_items WHERE order_id = own.order_id), 0) AS orphaned_items
FROM (FROM accepted_orders SEMI JOIN taken USING (file_id)) AS own LEFT JOIN remaining USING (order_id)
