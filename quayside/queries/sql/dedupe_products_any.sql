SELECT file_id, product_id, department_id, department, product_name,
    count(*) OVER (PARTITION BY file_id, product_id) - 1 AS duplicates
FROM screened_products
QUALIFY reject_reasons IS DISTINCT FROM 'duplicate:product_id'
