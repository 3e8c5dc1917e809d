SELECT 'products' AS table_name, nullif(count(*), 0) AS row_count FROM curated_products
UNION ALL
SELECT 'orders', nullif(count(*), 0) FROM curated_orders
UNION ALL
SELECT 'order_items', nullif(count(*), 0) FROM curated_items
