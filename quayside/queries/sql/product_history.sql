SELECT product_id, (row_number() OVER history)::INT AS version, department_id, department, product_name,
    file_id AS from_file_id, lead(file_id) OVER history AS to_file_id
FROM accepted_products
SEMI JOIN (
    SELECT key AS product_id, file_id FROM upserts WHERE dataset = 'products' AND replaces IS DISTINCT FROM content
) USING (product_id, file_id)
WINDOW history AS (PARTITION BY product_id ORDER BY file_id)
