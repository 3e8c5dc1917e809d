SELECT file_id, rule, count(*) AS checked_rows,
    count(*) FILTER (list_contains(string_split(broken, ','), rule)) AS failed_rows,
    failed_rows / checked_rows AS failure_rate
FROM checked_items, unnest([
    'null_id', 'null_order_id', 'null_product_id', 'invalid_order_timestamp', 'invalid_date',
    'invalid_add_to_cart_order', 'invalid_reordered', 'negative_days_since_prior_order'
]) AS rules (rule)
GROUP BY file_id, rule
