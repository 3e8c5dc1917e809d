SELECT basket_size, count(*) AS orders, avg(amount) AS mean_amount, median(amount) AS median_amount
FROM (
    SELECT count(id) AS basket_size, CASE WHEN isfinite(total_amount) THEN total_amount END AS amount
    FROM curated_orders LEFT JOIN curated_items USING (order_id)
    GROUP BY order_id, total_amount
)
GROUP BY ALL
