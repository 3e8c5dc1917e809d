SELECT product_id, department_id, department, product_name, order_num, order_id, user_id, order_timestamp,
    total_amount, date, id, days_since_prior_order, add_to_cart_order, reordered, reject_reasons,
    file_id::TEXT AS _batch_id
FROM (FROM screened_products UNION ALL BY NAME FROM screened_orders UNION ALL BY NAME FROM screened_items)
WHERE reject_reasons IS NOT NULL
