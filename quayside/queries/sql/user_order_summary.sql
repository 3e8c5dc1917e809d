SELECT user_id, count(*) AS orders, sum(if(isfinite(total_amount), total_amount, 0)) AS revenue,
    min(date) AS first_date, max(date) AS last_date,
    ((SELECT max(date) FROM curated_orders) - max(date))::INT AS recency_days,
    last(order_id ORDER BY order_timestamp, order_id) AS last_order_id
FROM curated_orders
GROUP BY user_id
