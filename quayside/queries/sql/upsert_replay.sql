SELECT * EXCLUDE (file_id, replayed)
FROM (SELECT *, file_id = (SELECT min(file_id) FROM order_rows) AS replayed FROM accepted_orders)
QUALIFY row_number() OVER (PARTITION BY order_id ORDER BY replayed DESC, file_id DESC) = 1
