WITH layouts (dataset, names) AS (VALUES
    ('products', ['product_id', 'department_id', 'department', 'product_name']),
    ('orders', ['order_num', 'order_id', 'user_id', 'order_timestamp', 'total_amount', 'date']),
    ('order_items', ['id', 'order_id', 'user_id', 'days_since_prior_order', 'product_id', 'add_to_cart_order',
        'reordered', 'order_timestamp', 'date'])
),
cells AS (
    SELECT dataset, file_id, unnest(names) AS column_name, unnest(content) AS cell
    FROM verdicts JOIN layouts USING (dataset)
),
measured AS (
    SELECT *, if(column_name IN ('department', 'product_name', 'order_timestamp', 'date'),
        length(cell), nullif(try_cast(cell AS DOUBLE), 'NaN'::DOUBLE)) AS measure
    FROM cells
)
SELECT dataset, file_id, column_name, count(*) AS row_count, count(*) - count(cell) AS null_count,
    count(DISTINCT cell) AS distinct_count, min(measure) AS min_value, max(measure) AS max_value
FROM measured
GROUP BY ALL
