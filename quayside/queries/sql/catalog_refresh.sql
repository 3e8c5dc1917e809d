SELECT 'products' AS table_name, 'all' AS partition_name, count(*) AS row_count FROM curated_products HAVING count(*) > 0
UNION ALL
SELECT 'orders', 'date=' || date, count(*) FROM curated_orders GROUP BY ALL
UNION ALL
SELECT 'order_items', 'date=' || date, count(*) FROM curated_items GROUP BY ALL
