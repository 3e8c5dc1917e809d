SELECT product_id, count(id) AS item_rows, count(DISTINCT user_id) AS buyers, avg(reordered) AS reorder_rate,
    avg(add_to_cart_order) AS mean_cart_position, avg(days_since_prior_order) AS mean_days_since_prior
FROM curated_products LEFT JOIN curated_items USING (product_id)
GROUP BY ALL
