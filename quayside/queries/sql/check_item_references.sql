SELECT file_id, id, order_id, product_id, orphan_at_end AS reject_reasons
FROM linked_items
WHERE broken IS NULL AND orphan_at_end IS NOT NULL
