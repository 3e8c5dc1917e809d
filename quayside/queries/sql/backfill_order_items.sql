SELECT id, order_id, user_id, days_since_prior_order, product_id, add_to_cart_order, reordered,
    order_timestamp::TIMESTAMP AS order_timestamp, date::DATE AS date
FROM linked_items
WHERE own_fault IS NULL AND orphan_at_end IS NULL
QUALIFY file_id = max(file_id) OVER (PARTITION BY id)
