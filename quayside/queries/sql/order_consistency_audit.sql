WITH pairs AS (
    SELECT order_id, i.id, i.user_id AS item_user, i.date AS item_date, o.user_id, o.date, o.order_timestamp
    FROM curated_orders AS o LEFT JOIN curated_items AS i USING (order_id)
)
SELECT order_id, 'missing_order' AS finding, count(*) AS item_rows
FROM curated_items ANTI JOIN curated_orders USING (order_id) GROUP BY ALL
UNION ALL
SELECT order_id, 'no_items', 0 FROM pairs WHERE id IS NULL
UNION ALL
SELECT order_id, 'date_not_timestamp_day', count(id) FROM pairs WHERE date <> order_timestamp::DATE GROUP BY ALL
UNION ALL
SELECT order_id, 'item_user_differs', count(*) FROM pairs
WHERE id IS NOT NULL AND item_user IS DISTINCT FROM user_id GROUP BY ALL
UNION ALL
SELECT order_id, 'item_date_differs', count(*) FROM pairs WHERE item_date <> date GROUP BY ALL
