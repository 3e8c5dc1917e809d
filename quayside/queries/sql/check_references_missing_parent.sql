WITH totals AS (
    SELECT count(*) AS valid,
        count(*) FILTER (order_file IS NULL) AS no_order,
        count(*) FILTER (product_file IS NULL) AS no_product,
        count(*) FILTER (order_file IS NOT NULL AND product_file IS NULL) AS only_no_product
    FROM checked_items LEFT JOIN first_orders USING (order_id) LEFT JOIN first_products USING (product_id)
    WHERE broken IS NULL
)
SELECT 'both' AS parents, no_order AS unknown_order_rows, only_no_product AS unknown_product_rows,
    valid - no_order - only_no_product AS passed_rows
FROM totals
UNION ALL SELECT 'orders_only', no_order, 0, valid - no_order FROM totals
UNION ALL SELECT 'products_only', 0, no_product, valid - no_product FROM totals
UNION ALL SELECT 'neither', 0, 0, valid FROM totals
