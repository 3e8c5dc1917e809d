SELECT order_id, count(*) AS item_rows
FROM item_rows ANTI JOIN curated_orders USING (order_id)
WHERE order_id IS NOT NULL
GROUP BY ALL
