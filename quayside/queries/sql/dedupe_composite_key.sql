SELECT file_id, order_id, product_id, id, add_to_cart_order, order_timestamp, count(*) OVER line - 1 AS duplicates
FROM item_rows
WINDOW line AS (PARTITION BY file_id, order_id, product_id)
QUALIFY row_number() OVER (line ORDER BY order_timestamp DESC, id DESC, add_to_cart_order DESC) = 1
