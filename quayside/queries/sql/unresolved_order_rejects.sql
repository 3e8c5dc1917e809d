SELECT order_id, count(*) AS rejected_rows, max(file_id) AS last_file_id,
    arg_max(reject_reasons, file_id) FILTER (reject_reasons <> 'duplicate:order_id') AS last_reasons,
    bool_or(broken IS NULL) AS had_good_row,
    (SELECT count(*) FROM screened_items AS item
        WHERE item.order_id = o.order_id AND item.reject_reasons = 'unknown_order_id') AS blocked_item_rows
FROM screened_orders AS o
WHERE order_id IS NOT NULL AND order_id NOT IN (SELECT order_id FROM accepted_orders)
GROUP BY order_id
