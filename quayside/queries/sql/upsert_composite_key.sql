SELECT order_id, add_to_cart_order, id, product_id, file_id
FROM item_rows
QUALIFY order_id IS NULL OR add_to_cart_order IS NULL
    OR row_number() OVER (PARTITION BY order_id, add_to_cart_order ORDER BY file_id DESC, id DESC, product_id DESC) = 1
