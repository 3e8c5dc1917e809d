-- The raw rows of the bulk files that landed under their dataset's prefix.
product_rows AS (
    FROM raw_products SEMI JOIN (FROM landed_files WHERE starts_with(object_key, 'raw/products/')) USING (file_id)
),
order_rows AS (
    FROM raw_orders SEMI JOIN (FROM landed_files WHERE starts_with(object_key, 'raw/orders/')) USING (file_id)
),
item_rows AS (
    FROM raw_order_items SEMI JOIN (FROM landed_files WHERE starts_with(object_key, 'raw/order_items/')) USING (file_id)
)
