-- The raw rows of the bulk files.
product_rows AS (SELECT * FROM raw_products),
order_rows AS (SELECT * FROM raw_orders),
item_rows AS (SELECT * FROM raw_order_items)
