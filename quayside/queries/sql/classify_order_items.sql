SELECT file_id, id, order_id, product_id,
    coalesce(reject_reasons, CASE WHEN file_id = current_file_id THEN 'current' ELSE 'replaced' END) AS outcome,
    current_file_id
FROM (
    SELECT *, max(file_id) FILTER (reject_reasons IS NULL) OVER (PARTITION BY id) AS current_file_id FROM screened_items
)
