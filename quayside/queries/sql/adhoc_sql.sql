SELECT date_trunc('week', o.date)::DATE AS week, department_id, count(*) AS item_rows,
    sum(reordered)::BIGINT AS reordered_rows
FROM curated_items JOIN curated_orders AS o USING (order_id) JOIN curated_products USING (product_id)
GROUP BY ALL
ORDER BY ALL
