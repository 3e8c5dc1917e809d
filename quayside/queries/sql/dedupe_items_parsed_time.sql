SELECT item_rows.*
FROM item_rows LEFT JOIN real_times ON text = order_timestamp
QUALIFY id IS NULL OR row_number() OVER (
    PARTITION BY file_id, id
    ORDER BY text DESC, order_id DESC, user_id DESC, days_since_prior_order DESC, product_id DESC,
        add_to_cart_order DESC, reordered DESC, order_timestamp DESC, date DESC
) = 1
