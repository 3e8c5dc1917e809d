SELECT *, actual_days = stated_days AS agrees
FROM (
    SELECT order_id, user_id, lag(order_id) OVER history AS prior_order_id,
        (order_timestamp::DATE - lag(order_timestamp::DATE) OVER history)::INT AS actual_days
    FROM curated_orders
    WINDOW history AS (PARTITION BY user_id ORDER BY order_timestamp, order_id)
)
LEFT JOIN (SELECT order_id, min(days_since_prior_order) AS stated_days FROM curated_items GROUP BY ALL) USING (order_id)
