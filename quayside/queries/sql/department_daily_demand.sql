SELECT o.date, department_id, count(*) AS item_rows, count(*) FILTER (reordered = 1) AS reordered_rows,
    count(DISTINCT order_id) AS orders, count(DISTINCT o.user_id) AS buyers
FROM curated_items JOIN curated_orders AS o USING (order_id) JOIN curated_products USING (product_id)
GROUP BY CUBE (o.date, department_id)
HAVING count(*) > 0
